"""Job entry points that run each corpus operator on the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html), each stored as ``<data_dir>/<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.frames import literal_rows
from outskirts.llm import language, licences, toxicity
from outskirts.llm.decontamination import MatchConfig, contamination_report
from outskirts.llm.exact_dedup import DigestIndex
from outskirts.llm.lm_scoring import BigramConfig, cross_entropy_difference
from outskirts.llm.near_dedup import find_near_duplicates
from outskirts.llm.packing import packing_manifest
from outskirts.llm.preferences import ChatTemplate, build_preference_pairs
from outskirts.llm.shingles import SimilarityConfig
from outskirts.llm.warc import Archive, WriteOptions
from outskirts.operators.joins import join_lookup
from outskirts.scratch import checkpointed, new_scratch_path
from outskirts.sources.tables import table_path


def benchmark_contamination(
    spark: SparkSession, data_dir: str, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Report whether and where each document contains a benchmark item, including edited copies."""
    return contamination_report(
        _read_table(spark, data_dir, "documents"),
        _read_table(spark, data_dir, "benchmark"),
        matching,
    )


def sequence_packing(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Pack documents into training sequences. Returns one row per chunk, with its position and token id checksum."""
    return packing_manifest(
        _read_table(spark, data_dir, "documents"), tokenizer_path, capacity, end_id
    )


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.7,
    training: toxicity.Training = toxicity.Training(),
) -> DataFrame:
    """Score every document for toxicity. One third, marked ``held_out``, is excluded from training."""
    is_held_out = _in_fold(1, of=3)
    model = toxicity.fit_toxicity(
        _read_labelled_documents(spark, data_dir, "toxic", "inner").filter(
            ~is_held_out
        ),
        training,
    )
    scores = toxicity.score_toxicity(
        _read_table(spark, data_dir, "documents"), model, threshold
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def quality_scores(
    spark: SparkSession, data_dir: str, settings: BigramConfig = BigramConfig()
) -> DataFrame:
    """Score documents by cross-entropy difference: lower is closer to the high-quality set than to the full corpus."""
    return cross_entropy_difference(
        _read_labelled_documents(spark, data_dir, "quality", "left"),
        F.col("quality") == 1,
        settings,
    )


def licence_scan(
    spark: SparkSession,
    data_dir: str,
    confirmation: licences.ConfirmationThresholds = licences.ConfirmationThresholds(),
) -> DataFrame:
    """Detect each document's declared licence from the paragraphs where the classifier and a template match agree."""
    documents = _read_table(spark, data_dir, "documents")
    model = licences.fit_licences(licences.build_training_examples(documents))
    return licences.document_licences(
        licences.classify_paragraphs(documents, model, confirmation)
    )


def document_languages(
    spark: SparkSession,
    data_dir: str,
    training: language.TrainingConfig = language.TrainingConfig(),
) -> DataFrame:
    """Predict every document's language. One quarter, marked ``held_out``, is excluded from training."""
    documents = _read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    predictions = language.identify_languages(
        documents, language.fit_languages(documents.filter(~is_held_out), training)
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def formatted_preferences(
    spark: SparkSession,
    chosen_path: str,
    rejected_path: str,
    tokenizer_path: str,
    chat: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Render two Parquet tables of conversation turns as shared prompts with masked chosen and rejected completions."""
    return build_preference_pairs(
        spark.read.parquet(chosen_path),
        spark.read.parquet(rejected_path),
        tokenizer_path,
        chat,
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents and keep the first of each group."""
    return find_near_duplicates(
        _read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words, threshold),
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    layout: WriteOptions = WriteOptions(),
) -> DataFrame:
    """Write all pages to indexed WARC files, read every record back, and return the record metadata for each page."""
    archive = Archive(spark, archive_dir or new_scratch_path(spark, "archive"))
    records = archive.read(archive.write(_read_table(spark, data_dir, "pages"), layout))
    records = checkpointed(
        records.withColumn("n_bytes", F.length("payload").cast("bigint")).drop(
            "payload", "url"
        )
    )
    referenced_ids = records.selectExpr("refers_to AS record_id").dropna().distinct()
    originals = join_lookup(records, referenced_ids, ["record_id"], "semi")
    originals = originals.selectExpr(
        "record_id AS refers_to", "struct(page_id, n_bytes) AS original"
    )
    return join_lookup(records, originals, ["refers_to"], "left").selectExpr(
        "page_id",
        "coalesce(n_bytes, original.n_bytes) AS payload_bytes",
        "payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def exact_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Flag documents whose text is already indexed or also appears under a larger id, and index the rest."""
    return DigestIndex(spark, index_dir).add(
        _read_table(spark, data_dir, "documents"), delivery
    )


def compact_digest_index(spark: SparkSession, index_dir: str) -> DataFrame:
    """Compact a digest index into one file per bucket, and list the directories that are now safe to delete."""
    return literal_rows(
        spark, zip(DigestIndex(spark, index_dir).compact()), "folder string"
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _read_labelled_documents(
    spark: SparkSession, data_dir: str, name: str, how: str
) -> DataFrame:
    """Join document ids and texts to one column of ``labels``, using the maximum if an id has several labels."""
    labels = (
        _read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(name).alias(name))
    )
    return join_lookup(
        _read_table(spark, data_dir, "documents").select("doc_id", "text"),
        labels,
        ["doc_id"],
        how,
        reused=True,
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
