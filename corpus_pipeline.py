"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the table directory. All stages except the last return a
subset of their input rows with the columns unchanged. Ids may be null or duplicated, texts are never truncated, extra
columns pass through regardless of their names, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from outskirts.llm.decontamination import drop_contaminated
from outskirts.llm.exact_dedup import drop_exact_duplicates
from outskirts.llm.language import fit_languages, filter_by_language
from outskirts.llm.near_dedup import drop_near_duplicates
from outskirts.llm.packing import packing_manifest
from outskirts.scratch import new_scratch_path
from outskirts.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half their words in one language, using a model trained on rows with a ``lang``.

    Null texts and texts with no letters are dropped. If no row has a ``lang``, all other documents are kept.
    """
    return filter_by_language(docs, fit_languages(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null is treated as empty, and identical rows are kept once."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (0.8 similarity on five-word shingles).

    Texts with no words belong to no cluster and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, with up to 25% of its words edited."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence. A null text yields only its end token."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output is written as Parquet to a new directory ``<output_dir>/<stage>`` and read back as the next
    stage's input. ``output_dir`` defaults to a path in the session's shared scratch directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
