"""Shared input helpers for corpus operators: normalisation, row identification, sampling and filtering."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outskirts.frames import repartition_small_scan, unique_column_name
from outskirts.operators.joins import join_lookup
from outskirts.scratch import (
    checkpointed,
    checkpoint_with_totals,
    checkpoint_and_free_shuffles,
)

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of ``text``, treating null as an empty string."""
    return F.unhex(F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256))


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as bigint, the sanitized ``text`` and any extra columns."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sanitize_text().alias("text"),
        *extra_cols
    )


def prepare_for_arrow_udf(df: DataFrame, *key_cols: str) -> DataFrame:
    """Prepare long texts for Python workers: cap the Arrow batch size and repartition small scans by ``key_cols``.

    By default Spark sends batches of up to 64 MB and holds several copies off-heap. Unless the session already has a
    limit configured, this sets it to 8 MB, and the setting persists for the rest of the session.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES, "8m")
    return repartition_small_scan(df, *key_cols) if key_cols else df


def checkpoint_with_row_id(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` with a row id ``serial`` that is unique even for duplicate rows and stable across retries."""
    return checkpointed(df.withColumn("serial", F.monotonically_increasing_id()))


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that ``verdicts`` rejects, preserving all columns.

    Each verdict identifies a row by ``doc_id`` and ``text_sha256`` and has a ``kept`` flag. If rows with the same key
    have conflicting verdicts, only the first is kept, ordered by the remaining column values.
    """
    key_col, any_kept_col, rank_col = (
        unique_column_name(name, docs) for name in ("_key", "_keeps_one", "_rank")
    )
    rejected_keys, _, n_conflicts = checkpoint_with_totals(
        verdicts.groupBy(_row_key(F.unhex("text_sha256")).alias(key_col))
        .agg(
            F.bool_or("kept").alias(any_kept_col), F.bool_and("kept").alias("keeps_all")
        )
        .filter("NOT keeps_all")
        .drop("keeps_all"),
        any_kept_col,
    )
    joined = join_lookup(
        docs.withColumn(key_col, _row_key(text_digest())),
        rejected_keys,
        [key_col],
        "left",
    )
    filtered_docs = joined.filter(F.col(any_kept_col).isNull())
    if n_conflicts:
        dedup_window = Window.partitionBy(key_col).orderBy(F.to_json(F.struct("*")))
        conflicts = joined.filter(any_kept_col).withColumn(
            rank_col, F.row_number().over(dedup_window)
        )
        filtered_docs = filtered_docs.union(
            conflicts.filter(F.col(rank_col) == 1).drop(rank_col)
        )
    return filtered_docs.drop(key_col, any_kept_col)


def _row_key(digest: Column) -> Column:
    # A struct makes the join key null-safe: unlike top-level nulls, null struct fields compare as equal.
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), digest.alias("digest")
    )


def sample_per_label(labelled_docs: DataFrame, max_per_label: int) -> DataFrame:
    """Sample up to ``max_per_label`` distinct texts per label.

    Returns a checkpointed DataFrame of ``text``, ``label`` and the text's hash, ``draw``. Texts with the lowest hashes
    are selected, so the sample is independent of ids, row order and partitioning. Rows with no label or no text are
    excluded. Each label's cutoff comes from a log-scale histogram of its hashes, which avoids sorting its rows but may
    leave the sample a few percent below the limit.
    """
    candidates = (
        labelled_docs.select(sanitize_text().alias("text"), "label")
        .filter("label IS NOT NULL AND text != ''")
        .withColumn("draw", F.xxhash64("text"))
    )
    bucket = F.expr("floor(16 * log2(shiftrightunsigned(draw, 1) + 1D))")
    cutoffs = (
        candidates.select("label", "draw")
        .distinct()
        .groupBy("label", bucket.alias("level"))
        .count()
        .withColumn(
            "taken", F.sum("count").over(Window.partitionBy("label").orderBy("level"))
        )
        .filter(F.col("taken") <= max_per_label)
        .groupBy("label")
        .agg(F.max("level").alias("cut"))
    )
    sampled = join_lookup(candidates, cutoffs, ["label"]).filter(bucket <= F.col("cut"))
    return checkpoint_and_free_shuffles(
        sampled.drop("cut").dropDuplicates(["label", "draw"])
    )
