"""Score document toxicity using the log-likelihood ratio of toxic and non-toxic language models.

Spark counts the n-grams of the labelled documents once, per class and fold. Each fold is scored by models trained on
the other folds, so the ratio is calibrated on held-out texts. The final models are trained on all folds.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.llm.documents import (
    prepare_for_arrow_udf,
    select_id_and_text,
    sample_per_label,
)
from outskirts.llm.kneser_ney import ClassModels, NgramCounts
from outskirts.llm.models import broadcast_model
from outskirts.llm.words import tokenize_casefolded, split_batches
from outskirts.scratch import checkpoint_and_free_shuffles

_FOLDS = (0, 1, 2)
_TRAINING_FOLDS = (
    *(tuple(fold for fold in _FOLDS if fold != held_out) for held_out in _FOLDS),
    _FOLDS,
)
_FOLD_LABEL_COUNTS = tuple(
    f"count_if(fold = {fold} AND label = {label}) AS n{fold}_{label}"
    for fold in _FOLDS
    for label in (0, 1)
)

# Shuffled n-grams take several times the disk space of the source text, so a large sample is counted in passes, one per
# hash shard of the vocabulary. Every pass tokenizes all texts again, so the number of passes is capped.
_TEXT_BYTES_PER_PASS = 2**24
_MAX_PASSES = 4


@dataclass(frozen=True)
class Training:
    """Limits on the training sample and the model size.

    Up to ``documents_per_class`` distinct texts per class are sampled by hash. Of the n-grams in at least two of them,
    the top ``max_words`` and ``max_bigrams`` by document frequency are kept; the rest are handled by backoff.
    """

    documents_per_class: int = 10_000
    max_words: int = 200_000
    max_bigrams: int = 200_000


@dataclass(frozen=True)
class ToxicityModel:
    """The broadcast class models. The log-odds of toxicity are ``intercept + slope * asinh(log_ratio / spread)``."""

    models: Broadcast
    spread: float
    slope: float
    intercept: float


def fit_toxicity(labelled: DataFrame, training: Training = Training()) -> ToxicityModel:
    """Fit a model on ``text`` and the 0/1 label ``toxic``. Rows without text, or with any other label, are ignored.

    If a class has no examples, every text gets the same score: the smoothed fraction of toxic examples.
    """
    labelled = labelled.selectExpr("text", "int(toxic) AS label").where(
        "label IN (0, 1) AND text != ''"
    )
    sample = sample_per_label(labelled, training.documents_per_class)
    sample = sample.withColumn("fold", F.expr(f"int(pmod(draw, {len(_FOLDS)}))"))
    *fold_models, models = map(ClassModels, _counts_per_training_set(sample, training))

    score_held_out = partial(
        _out_of_fold_ratios, broadcast_model(sample.sparkSession, fold_models)
    )
    held_out = prepare_for_arrow_udf(sample, "draw").mapInArrow(
        score_held_out, "label int, log_ratio double"
    )
    held_out = checkpoint_and_free_shuffles(held_out).toArrow().sort_by("log_ratio")
    sizes = dict(labelled.groupBy("label").count().collect())
    calibration = _calibrate(
        held_out["log_ratio"].to_numpy(),
        held_out["label"].to_numpy(),
        [sizes.get(0, 0), sizes.get(1, 0)],
    )
    return ToxicityModel(broadcast_model(sample.sparkSession, models), *calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability ``score``, and ``predicted`` (1 if ``score >= threshold``).

    Also returns ``n_words`` and ``log_ratio``, the toxic minus the non-toxic log-likelihood per word of the whole text.
    A text that is null or has no words scores 0. Duplicate rows are preserved.
    """
    texts = prepare_for_arrow_udf(select_id_and_text(docs), "doc_id")
    ratios = texts.mapInArrow(
        partial(_score_batches, model.models),
        "doc_id bigint, n_words bigint, log_ratio double",
    )
    log_odds = model.intercept + model.slope * F.asinh(
        F.col("log_ratio") / model.spread
    )
    score = F.when(F.col("n_words") > 0, 1 / (1 + F.exp(-log_odds))).otherwise(0.0)
    predicted = (score >= threshold).cast("int")
    return ratios.select(
        "doc_id",
        score.alias("score"),
        predicted.alias("predicted"),
        "n_words",
        "log_ratio",
    )


def _counts_per_training_set(
    sample: DataFrame, training: Training
) -> Iterator[NgramCounts]:
    """Yield the n-gram counts of each training set in ``_TRAINING_FOLDS``."""
    totals = sample.selectExpr(
        *_FOLD_LABEL_COUNTS, "coalesce(sum(octet_length(text)), 0) AS n_bytes"
    )
    class_sizes, n_bytes = totals.selectExpr(
        _training_set_array_sql("{}"), "n_bytes"
    ).first()
    n_passes = min(n_bytes // _TEXT_BYTES_PER_PASS + 1, _MAX_PASSES)
    shards = (
        checkpoint_and_free_shuffles(_count_repeated_ngrams(sample, shard, n_passes))
        for shard in range(n_passes)
    )
    ngram_counts = reduce(DataFrame.union, shards)
    unigrams = (
        ngram_counts.where("context IS NULL")
        .orderBy(F.desc("n"), "word")
        .limit(training.max_words)
    )
    unigrams = unigrams.select("word", "n_uses", "documents", "predecessors").toArrow()
    bigrams = ngram_counts.where("context IS NOT NULL").orderBy(
        F.desc("n"), "context", "word"
    )
    # Estimate the number of distinct words preceding each bigram by linear counting on its 64-bit bitmap.
    variety = "least(1, -64 * ln(1 - bit_count(preceding) / 64) / n) AS variety"
    bigrams = (
        bigrams.limit(training.max_bigrams)
        .selectExpr("context", "word", "documents", variety)
        .toArrow()
    )

    for set_index, folds in enumerate(_TRAINING_FOLDS):
        doc_counts, predecessor_counts, bigram_doc_counts = (
            column.combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(_TRAINING_FOLDS), 2)[:, set_index]
            .astype(float)
            for column in (
                unigrams["documents"],
                unigrams["predecessors"],
                bigrams["documents"],
            )
        )
        unigram_mask = doc_counts.sum(axis=1) > 1
        vocabulary = pd.Index(unigrams["word"].to_numpy()[unigram_mask])
        context_ids, word_ids = (
            vocabulary.get_indexer(bigrams[name].to_numpy())
            for name in ("context", "word")
        )
        bigram_mask = (
            (context_ids >= 0) & (word_ids >= 0) & (bigram_doc_counts.sum(axis=1) > 1)
        )
        yield NgramCounts(
            n_documents=np.reshape(class_sizes, (-1, 2))[set_index],
            words=vocabulary.to_numpy(),
            documents=doc_counts[unigram_mask],
            predecessors=predecessor_counts[unigram_mask],
            n_uses=unigrams["n_uses"].to_numpy()[unigram_mask]
            * len(folds)
            / len(_FOLDS),
            firsts=context_ids[bigram_mask],
            seconds=word_ids[bigram_mask],
            pair_documents=bigram_doc_counts[bigram_mask],
            variety=bigrams["variety"].to_numpy()[bigram_mask],
        )


def _count_repeated_ngrams(sample: DataFrame, share: int, n_shares: int) -> DataFrame:
    """Count the words in shard ``share`` and the bigrams ending in them, keeping those in at least two documents.

    Most bigrams occur in only one document. They count towards their word's ``n_uses`` and ``predecessors``, but get
    no row of their own.
    """
    schema = "fold int, label int, context bigint, word bigint, before bigint"
    predecessor_bitmap = "bit_or(shiftleft(1L, int(before & 63))) AS preceding"
    return (
        prepare_for_arrow_udf(sample, "draw")
        .mapInArrow(partial(_extract_ngrams, share, n_shares), schema)
        .groupBy("context", "word")
        .agg(*map(F.expr, ("count(*) AS n", predecessor_bitmap, *_FOLD_LABEL_COUNTS)))
        .selectExpr(
            "*",
            "explode(if(context IS NOT NULL AND n > 1, array(NULL, context), array(NULL))) AS adds_to",
        )
        .selectExpr("*", "adds_to <=> context AS own")
        .groupBy(F.col("adds_to").alias("context"), "word")
        .agg(
            F.expr("sum(if(own, n, 0)) AS n"),
            F.expr("sum(if(own, 0, n)) AS n_uses"),
            F.expr("bit_or(if(adds_to IS NULL, 0L, preceding)) AS preceding"),
            F.expr(_training_set_array_sql("sum(if(own, {}, 0))")).alias("documents"),
            F.expr(_training_set_array_sql("count_if(NOT own AND {} > 0)")).alias(
                "predecessors"
            ),
        )
        .where("n > 1")
    )


def _training_set_array_sql(template: str) -> str:
    """Build a SQL array applying ``template`` to the summed ``_FOLD_LABEL_COUNTS`` of each training set and class."""
    sums = (
        " + ".join(f"n{fold}_{label}" for fold in folds)
        for folds in _TRAINING_FOLDS
        for label in (0, 1)
    )
    return f"array({', '.join(f'int({template.format(total)})' for total in sums)})"


def _calibrate(
    ratios: np.ndarray, labels: np.ndarray, class_sizes: Sequence[int]
) -> tuple[float, float, float]:
    """Fit Platt scaling with smoothed targets (Platt, 1999) by Newton's method. Return spread, slope and intercept.

    The inverse hyperbolic sine keeps the extreme ratios of very short texts from flattening the curve. The weights
    correct for the per-class sampling.
    """
    sample_sizes = np.bincount(labels, minlength=2)
    slope = 0.0
    intercept = float(np.log((class_sizes[1] + 1) / (class_sizes[0] + 1)))
    if not sample_sizes.all():
        return 1.0, slope, intercept
    spread = max(float(np.quantile(np.abs(ratios), 0.9)), 1e-6)
    inputs = np.arcsinh(ratios / spread)
    weights = (class_sizes / sample_sizes)[labels]
    targets = np.array([1 / (sample_sizes[0] + 2), 1 - 1 / (sample_sizes[1] + 2)])[
        labels
    ]
    for _ in range(200):
        scores = (1 + np.tanh((intercept + slope * inputs) / 2)) / 2
        errors = weights * (targets - scores)
        curvature = weights * scores * (1 - scores) + 1e-12
        centre = np.average(inputs, weights=curvature)
        step = np.clip(
            (errors * (inputs - centre)).sum()
            / ((curvature * (inputs - centre) ** 2).sum() + 1e-3),
            -1,
            1,
        )
        # Keep the slope non-negative so that a higher ratio never lowers the score, even with very few examples.
        step = max(step, -slope)
        slope = slope + step
        intercept = (
            intercept + np.clip(errors.sum() / curvature.sum(), -1, 1) - step * centre
        )
    return spread, float(slope), float(intercept)


def _extract_ngrams(
    share: int, n_shares: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct bigrams, with one preceding word in ``before``, and unigrams, with a null context.

    Only n-grams whose last word hashes to shard ``share`` are emitted.
    """
    for batch in split_batches(batches):
        tokens = tokenize_casefolded(batch["text"])
        hashes = tokens.hashes().view(np.int64)
        text_ids = tokens.owners
        contexts = tokens.previous(hashes, 0)
        rows = pa.table(
            {
                "text": text_ids,
                "context": contexts,
                "word": hashes,
                "before": tokens.previous(contexts, 0),
            }
        )
        in_shard = hashes % n_shares == share
        bigrams = rows.filter(in_shard & (np.diff(text_ids, prepend=-1) == 0))
        unigrams = rows.set_column(
            1, "context", pa.nulls(len(rows), pa.int64())
        ).filter(in_shard)
        grouped = pa.concat_tables([bigrams, unigrams]).group_by(
            ["text", "context", "word"], use_threads=False
        )
        for ngrams in grouped.aggregate([("before", "min")]).to_batches():
            doc_columns = {
                name: batch[name].take(ngrams["text"]) for name in ("fold", "label")
            }
            ngram_columns = {
                "context": ngrams["context"],
                "word": ngrams["word"],
                "before": ngrams["before_min"],
            }
            yield pa.record_batch(doc_columns | ngram_columns)


def _log_ratios(models: ClassModels, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens = tokenize_casefolded(texts)
    non_toxic, toxic = models.mean_log_likelihoods(tokens).T
    return tokens.counts, toxic - non_toxic


def _out_of_fold_ratios(
    models: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        for fold, fold_models in zip(_FOLDS, models.value):
            rows = batch.filter(batch["fold"].to_numpy() == fold)
            yield pa.record_batch(
                {
                    "label": rows["label"],
                    "log_ratio": _log_ratios(fold_models, rows["text"])[1],
                }
            )


def _score_batches(
    models: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        n_words, ratios = _log_ratios(models.value, batch["text"])
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_words": n_words, "log_ratio": ratios}
        )
