from itertools import pairwise, product

import numpy as np
import pytest

from outskirts.llm import jobs
from outskirts.llm.crf import forward_backward
from outskirts.llm.language import (
    TrainingConfig,
    fit_languages,
    identify_languages,
    filter_by_language,
    language_spans,
)
from tests.llm.corpus import DOCS_SCHEMA, random_text, with_clashing_columns
from tests.support import assert_rows_equal, dirty_data_dir, physical_plan, rows_of

LABELLED_SCHEMA = "text string, lang string"

# Two synthetic languages that share the word "no".
VOCABULARIES = {
    "aa": ["no"] * 30
    + [
        "".join(parts)
        for parts in product(["ka", "ki", "ta", "tu", "ma", "mi"], repeat=3)
    ],
    "bb": ["no"] * 30
    + [
        "".join(parts)
        for parts in product(["sch", "ör", "ung", "el", "end", "ber"], repeat=3)
    ],
}


def random_language_text(language: str, n_words: int, seed: int = -1) -> str:
    return random_text(seed, n_words, VOCABULARIES[language])


@pytest.fixture(scope="module")
def model(table):
    rows = [
        (random_language_text(language, 100, seed), language)
        for language in VOCABULARIES
        for seed in range(30)
    ]
    return fit_languages(
        with_clashing_columns(
            table([*rows, (None, "cc"), ("123", "dd"), ("kaki", None)], LABELLED_SCHEMA)
        )
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3])
    potentials = rng.uniform(0.1, 2, (3, lengths.sum()))
    transitions = rng.uniform(0.1, 2, (3, 3))
    marginals = np.zeros_like(potentials)
    transition_counts = np.zeros_like(transitions)
    for start, end in pairwise([0, *lengths.cumsum()]):
        positions, paths = np.arange(start, end), [
            np.array(path, int) for path in product(range(3), repeat=end - start)
        ]
        weights = np.array(
            [
                potentials[p, positions].prod() * transitions[p[:-1], p[1:]].prod()
                for p in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[path, positions] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(potentials, transitions, lengths)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_spans_split_on_language_switches_and_resolve_shared_words_by_context(
    table, model
):
    aa_text = "Kakita no mituka tatami"
    bb_text = "elschör no no ungberend schelör"
    spans_df = language_spans(
        table(
            [(1, f"{aa_text}, ({bb_text}) {aa_text}."), (2, "12 ?"), (3, None)],
            DOCS_SCHEMA,
        ),
        model,
    )
    expected = [(1, 0, 23, "aa", 4), (1, 26, 57, "bb", 5), (1, 59, 82, "aa", 4)]
    assert_rows_equal(spans_df.where("probability > 0.8").drop("probability"), expected)


def test_handles_edge_case_rows(table, model):
    mixed_text = (
        f"{random_language_text('aa', 40_000)} {random_language_text('bb', 120_000)}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?́"),
        (4, mixed_text),
        (None, "KAKITA!"),
        *[(5, random_language_text("bb", 256))] * 2,
    ]
    docs_df = with_clashing_columns(table(rows, DOCS_SCHEMA))
    assert model.languages == ["aa", "bb"]
    expected = [
        *((n, "und", 0.0) for n in (1, 2, 3)),
        (4, "bb", 0.75),
        (None, "aa", 1.0),
        *[(5, "bb", 1.0)] * 2,
    ]
    assert_rows_equal(identify_languages(docs_df, model), expected, absolute=0.02)
    filtered_df = filter_by_language(docs_df, model, 0.9, ["bb"])
    assert filtered_df.columns == docs_df.columns and rows_of(
        filtered_df.select("doc_id")
    ) == [(5,), (5,)]
    assert physical_plan(filtered_df).count(
        "main_language("
    ) == 1 and "Exchange" not in physical_plan(filtered_df)


def test_language_is_undetermined_without_training_data(table):
    model = fit_languages(table([], LABELLED_SCHEMA))
    docs_df = table([(1, "word"), (2, "1")], DOCS_SCHEMA)
    assert_rows_equal(
        identify_languages(docs_df, model), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert_rows_equal(filter_by_language(docs_df, model), [(1, "word")])
    assert (
        language_spans(docs_df, model).count()
        == identify_languages(table([], DOCS_SCHEMA), model).count()
        == 0
    )


def test_rejects_too_many_distinct_labels(table):
    with pytest.raises(ValueError, match="3 different values"):
        fit_languages(
            table([("word", label) for label in "abc"], LABELLED_SCHEMA),
            TrainingConfig(max_languages=2),
        )


def test_job_is_accurate_on_held_out_documents(spark, tmp_path):
    docs_df = spark.read.parquet(f"{dirty_data_dir()}/documents.parquet")
    masked_df = docs_df.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 4 = 2, 'leak', lang) AS lang"
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    result = (
        jobs.document_languages(spark, str(tmp_path)).join(docs_df, "doc_id").toPandas()
    )
    assert (
        len(result) == docs_df.count()
        and result.score.between(0, 1).all()
        and "leak" not in set(result.lang_pred)
    )
    held_out = result[result.held_out].dropna(subset=["text", "lang"])
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
