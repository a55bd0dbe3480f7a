import re
import unicodedata
from itertools import groupby, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from outskirts.llm.documents import sample_per_label
from outskirts.llm.words import split_on_whitespace, tokenize_casefolded, text_slices
from tests.support import rows_of

TEXTS = st.lists(
    st.text(
        st.sampled_from("aB ß\n\t\x0b\x1c\x85\xa0\0.1é́İ你😀")
        | st.characters(codec="utf-8")
    )
)


def to_word_lists(words) -> list[list[str]]:
    flat_words = words.vocabulary.take(words.ids).to_pylist()
    return [flat_words[start:end] for start, end in pairwise(words.bounds)]


@settings(deadline=None)
@given(TEXTS)
def test_splits_only_on_ascii_whitespace(texts):
    words = split_on_whitespace(pa.array(["skipped row", *texts])[1:])
    assert to_word_lists(words) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts
    ]


@settings(deadline=None)
@given(TEXTS)
def test_casefolded_tokens_are_runs_of_letters_marks_and_digits(texts):
    words = tokenize_casefolded(pa.array(texts, pa.string()))
    doc_runs = [
        [
            "".join(run)
            for is_word, run in groupby(
                text, lambda c: unicodedata.category(c)[0] in "LMN"
            )
            if is_word
        ]
        for text in texts
    ]
    assert to_word_lists(words) == [
        [unicodedata.normalize("NFC", run.casefold()) for run in runs]
        for runs in doc_runs
    ]
    assert [
        texts[row][a:b] for row, a, b in zip(words.owners, words.starts, words.ends)
    ] == sum(doc_runs, [])


def test_slices_cover_every_text_once():
    texts = pa.array(["", "x" * 50, "y", "", "z" * 7, "w" * 9])
    assert [
        text for rows in text_slices(texts, 10) for text in texts[rows].to_pylist()
    ] == texts.to_pylist()


def test_sample_is_bounded_distinct_and_independent_of_partitioning(table):
    rows = [(f"text {n % 40}", "large") for n in range(120)] + [
        ("one", "small"),
        (None, "small"),
        ("two", None),
    ]
    labelled = table(rows, "text string, label string")
    sample, repartitioned_sample = (
        rows_of(sample_per_label(df, 5)) for df in (labelled, labelled.repartition(3))
    )
    assert sample == repartitioned_sample and len(set(sample)) == len(sample) == 6
