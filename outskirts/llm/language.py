"""Word- and document-level language identification, with support for mixed-language text.

A conditional random field (CRF) is trained from document-level labels only. Passages in different languages are
concatenated into synthetic code-switched sequences, from which the model also learns how rarely the language changes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from outskirts.llm.crf import WordCrf, tokenize_letter_words
from outskirts.llm.documents import (
    prepare_for_arrow_udf,
    select_id_and_text,
    sanitize_text,
    sample_per_label,
)
from outskirts.llm.models import broadcast_model
from outskirts.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    split_batches,
    text_slices,
)

UNDETERMINED = "und"

# Texts are split into consecutive CRF chains of this many words, so long texts need no extra inference steps.
_CHAIN_WORDS = 256

# Bytes of text labelled at a time. The features use about 100 times as much memory. Does not affect results.
_SLICE_BYTES = 2**19

# A passage has up to 160 characters, and ends on a word boundary where possible.
_PASSAGE = r"(?s).{1,160}(?:\s|\z)|.{160}"
_PASSAGES_PER_CHAIN = 4
_PASSAGES_PER_STEP = 128
_MIN_STEPS = 100
_MAX_LEXICON_WORD_LENGTH = 40


@dataclass(frozen=True)
class TrainingConfig:
    """Limits on the training sample, which also bound the data collected to the driver.

    Up to ``documents_per_language`` distinct texts are sampled by hash for each language. The ``lexicon_words`` words
    with the highest document frequency form its lexicon, and ``passages_per_document`` short passages are sampled from
    anywhere in each text. Training fails if there are more than ``max_languages`` distinct labels.
    """

    documents_per_language: int = 500
    passages_per_document: int = 8
    lexicon_words: int = 500
    max_languages: int = 200


@dataclass(frozen=True)
class LanguageModel:
    """A fitted, broadcast CRF and the ``languages`` its labels correspond to."""

    languages: Sequence[str]
    crf: Broadcast


def fit_languages(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows missing either. With no usable rows, it has no languages."""
    sample = sample_per_label(
        labelled_docs.selectExpr("text", "string(lang) AS label"),
        config.documents_per_language,
    )
    if (n_labels := sample.select("label").distinct().count()) > config.max_languages:
        raise ValueError(
            f"lang has {n_labels} different values, and max_languages is {config.max_languages}"
        )
    hashed_passages = F.transform(
        F.regexp_extract_all("text", F.lit(_PASSAGE), 0), _with_sample_hash
    )
    passages = sample.select(
        "label",
        F.inline(
            F.slice(F.sort_array(hashed_passages), 1, config.passages_per_document)
        ),
    )
    passages = sorted(passages.filter(F.col("text").rlike(r"\p{L}")).collect())
    lexicons = _build_lexicons(sample, config.lexicon_words)
    languages = sorted({passage.label for passage in passages})
    crf = WordCrf([lexicons.get(language, []) for language in languages])
    crf.fit(_code_switched_batches(passages, languages))
    return LanguageModel(languages, broadcast_model(labelled_docs.sparkSession, crf))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from all words in its text, returning ``doc_id``, ``lang_pred`` and ``score``.

    The prediction is the language with the largest expected share of the words, with ties broken alphabetically, and
    the score is that share. Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Duplicate rows are preserved.
    """
    texts = prepare_for_arrow_udf(select_id_and_text(docs), "doc_id")
    return texts.select(
        "doc_id", _predict_main_language(F.col("text"), model).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` and scores at least ``min_score``, with all columns.

    All of the model's languages are allowed by default. If the model has none, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    allowed_languages = list(model.languages if languages is None else languages)
    prediction = F.array(_predict_main_language(sanitize_text(), model))
    # Bind the prediction to a lambda variable so the CRF runs once for both conditions.
    return prepare_for_arrow_udf(docs).filter(
        F.exists(
            prediction,
            lambda x: x.lang_pred.isin(allowed_languages) & (x.score >= min_score),
        )
    )


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Find spans of consecutive words with the same most probable language. Texts without letters have no spans.

    Returns ``doc_id``, the character offsets ``start`` and ``end`` (zero-based, end exclusive), ``lang``, ``n_words``
    and the words' mean ``probability``.
    """
    schema = "doc_id bigint, start bigint, end bigint, lang string, n_words bigint, probability double"
    texts = prepare_for_arrow_udf(select_id_and_text(docs), "doc_id").filter(
        F.lit(bool(model.languages))
    )
    return texts.mapInArrow(partial(_extract_spans, model), schema)


def _with_sample_hash(passage: Column) -> Column:
    return F.struct(F.xxhash64("draw", passage).alias("draw"), passage.alias("text"))


def _build_lexicons(sample: DataFrame, max_words: int) -> dict[str, list[str]]:
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]+"), 0)
    )
    doc_freqs = (
        sample.select("label", F.explode(words).alias("word"))
        .groupBy("label", "word")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(F.desc("count"), "word")
    )
    ranked_words = doc_freqs.filter(
        f"count >= 3 AND length(word) <= {_MAX_LEXICON_WORD_LENGTH}"
    ).withColumn("rank", rank)
    return dict(
        ranked_words.filter(F.col("rank") <= max_words)
        .groupBy("label")
        .agg(F.collect_list("word"))
        .collect()
    )


def _code_switched_batches(
    passages: Sequence[Row], languages: Sequence[str]
) -> Iterator[tuple[TokenizedTexts, np.ndarray, np.ndarray]]:
    """Yield mini-batches of tokens, labels and chain lengths from shuffled passages, oversampling small inputs."""
    if not passages:
        return
    texts = pa.array([passage.text for passage in passages])
    labels = np.array([languages.index(passage.label) for passage in passages])
    shuffled_indices = np.random.default_rng(0).permutation(
        max(len(texts), _MIN_STEPS * _PASSAGES_PER_STEP)
    ) % len(texts)
    for start in range(0, len(shuffled_indices), _PASSAGES_PER_STEP):
        batch_indices = shuffled_indices[start : start + _PASSAGES_PER_STEP]
        tokens = tokenize_letter_words(texts.take(batch_indices))
        yield tokens, labels[batch_indices][tokens.owners], np.bincount(
            tokens.owners // _PASSAGES_PER_CHAIN
        )


def _label_words(texts: pa.Array, crf: WordCrf) -> tuple[TokenizedTexts, np.ndarray]:
    tokens = tokenize_letter_words(texts)
    n_chains = tokens.counts // _CHAIN_WORDS + 1
    chain_lengths = np.full(n_chains.sum(), _CHAIN_WORDS)
    chain_lengths[sizes_to_offsets(n_chains)[1:] - 1] = tokens.counts % _CHAIN_WORDS
    return tokens, crf.marginals(tokens, chain_lengths)


def _predict_main_language(text: Column, model: LanguageModel) -> Column:
    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        shares = np.zeros((len(texts), 1 + len(model.languages)))
        for row_slice in text_slices(texts, _SLICE_BYTES) if model.languages else ():
            tokens, marginals = _label_words(texts[row_slice], model.crf.value)
            shares[row_slice, 1:] = (
                tokens.totals(marginals.T) / np.maximum(tokens.counts, 1)[:, None]
            )
        predictions = pa.array([UNDETERMINED, *model.languages]).take(
            shares.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, shares.max(axis=1).clip(0, 1).round(5)],
            ["lang_pred", "score"],
        )

    return predict_language(F.when(text.rlike(r"\p{L}"), text).otherwise(""))


def _extract_spans(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        tokens, marginals = _label_words(batch["text"], model.crf.value)
        labels = marginals.argmax(axis=0)
        doc_indices = tokens.owners
        span_starts = np.flatnonzero(
            np.diff(labels, prepend=-1) | np.diff(doc_indices, prepend=-1)
        )
        span_lengths = np.diff(span_starts, append=len(labels))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices[span_starts]),
                "start": tokens.starts[span_starts],
                "end": tokens.ends[span_starts + span_lengths - 1],
                "lang": pa.array(model.languages).take(labels[span_starts]),
                "n_words": span_lengths,
                "probability": np.add.reduceat(
                    marginals.max(axis=0), span_starts, dtype=np.float64
                )
                / span_lengths,
            }
        )
