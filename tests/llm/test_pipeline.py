import corpus_pipeline
from outskirts.llm.__main__ import main
from tests.llm.corpus import apply_random_edits, random_text, with_clashing_columns
from tests.support import assert_rows_equal, rows_of

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = random_text(99, 20)


def write_tables(table, folder, rows) -> list[str]:
    docs = with_clashing_columns(
        table(
            [(doc_id, text, lang, None, None) for doc_id, text, lang in rows],
            DOCUMENTS_SCHEMA,
        )
    )
    docs.write.parquet(str(folder / "documents.parquet"))
    table(
        [(1, BENCHMARK_ITEM), (None, None)], "item_id bigint, text string"
    ).write.parquet(str(folder / "benchmark.parquet"))
    return docs.columns


def test_each_stage_filters_only_expected_documents(spark, table, tmp_path):
    rows = [
        (1, None, "aa"),
        (2, "12 34", None),
        (3, random_text(3, 200), "aa"),
        (4, random_text(3, 200), None),
        (5, apply_random_edits(random_text(3, 200), 2, 0), "aa"),
        (6, f"{random_text(6, 50)} {apply_random_edits(BENCHMARK_ITEM, 3, 0)}", "aa"),
        (7, random_text(7, 50_000), "aa"),
        *[(8, random_text(8, 30), "aa")] * 2,
        (None, random_text(9, 30), "aa"),
    ]
    columns = write_tables(table, tmp_path, rows)
    packed = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    for stage, expected_ids in {
        "language_id": [3, 4, 5, 6, 7, 8, 8, None],
        "exact_dedup": [4, 5, 6, 7, 8, None],
        "near_dedup": [4, 6, 7, 8, None],
        "decontamination": [4, 7, 8, None],
    }.items():
        docs = spark.read.parquet(str(tmp_path / "out" / stage))
        assert docs.columns == columns and set(
            rows_of(docs.select("doc_id", "text", "lang"))
        ) <= set(rows)
        assert_rows_equal(docs.select("doc_id"), zip(expected_ids))
    assert_rows_equal(packed.filter("piece = 0").select("doc_id"), zip([4, 7, 8, None]))


def test_pipeline_handles_empty_corpus(spark, table, tmp_path):
    write_tables(table, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_job_runs_from_cli(spark, table, tmp_path):
    write_tables(
        table,
        tmp_path,
        [
            (1, BENCHMARK_ITEM, "aa"),
            (2, apply_random_edits(BENCHMARK_ITEM, 3, 0), "aa"),
        ],
    )
    output_path = str(tmp_path / "saved")
    main(
        [
            "benchmark_contamination",
            "--data-dir",
            str(tmp_path),
            "--error-rate",
            "0",
            "--save",
            output_path,
        ],
        spark,
    )
    assert_rows_equal(
        spark.read.parquet(output_path).select("doc_id", "contaminated"),
        [(1, True), (2, False)],
    )
