from contextlib import suppress
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from outskirts.llm import jobs, toxicity
from outskirts.llm.toxicity import fit_toxicity, score_toxicity
from outskirts.scratch import get_shared_folder
from tests.llm.corpus import DOCS_SCHEMA, random_text, with_clashing_columns
from tests.support import assert_rows_equal, dirty_data_dir, data_dir, rows_of

LABELLED_SCHEMA = "text string, toxic int"


def make_toxic_text(seed: int, insult: str, n_repeats: int = 3) -> str:
    return " ".join(
        f"{random_text(1000 * seed + n, 20)} {insult}" for n in range(n_repeats)
    )


@pytest.fixture(scope="module")
def model(table):
    # Synthetic insults: "grobnik" is always toxic, while "wet sock" is toxic only in that word order.
    rows = [
        (make_toxic_text(n, "grobnik" if n % 2 else "wet sock"), 1) for n in range(120)
    ]
    rows += [
        (make_toxic_text(n, "sock wet" if n % 2 else "fine"), 0)
        for n in range(120, 600)
    ]
    edge_cases = [(None, 1), ("", 0), ("grobnik", None), ("grobnik", 7), *rows[:5]]
    return fit_toxicity(
        with_clashing_columns(table(rows + edge_cases, LABELLED_SCHEMA))
    )


def test_probabilities_sum_to_one_for_each_class_and_context(model):
    models = model.models.value
    word_ids = np.arange(len(models.log_unigram))
    for context in word_ids:
        assert np.allclose(
            np.exp(
                models.log_probabilities(np.full(len(word_ids), context), word_ids)
            ).sum(axis=0),
            1,
        )


def test_predictions_use_words_and_word_order_regardless_of_length(table, model):
    expected = [
        (1, make_toxic_text(900, "GROBNIK!"), 1),
        (2, make_toxic_text(901, "wet sock"), 1),
        (3, make_toxic_text(901, "sock wet"), 0),
        (4, make_toxic_text(902, "fine", 10_000), 0),
        (
            5,
            make_toxic_text(903, "fine", 1000) + make_toxic_text(904, "grobnik", 9000),
            1,
        ),
        (None, "entirely unseen wording", 0),
        *[(6, "grobnik", 1)] * 2,
    ]
    scores = score_toxicity(
        with_clashing_columns(table([row[:2] for row in expected], DOCS_SCHEMA)), model
    )
    assert_rows_equal(
        scores.where("score BETWEEN 0 AND 1").select("doc_id", "predicted"),
        [row[::2] for row in expected],
    )


def test_texts_without_words_score_zero(table, model):
    scores = score_toxicity(table([(1, None), (2, ""), (3, "?!")], DOCS_SCHEMA), model)
    assert_rows_equal(scores, [(n, 0.0, 0, 0, 0.0) for n in (1, 2, 3)])
    assert score_toxicity(table([], DOCS_SCHEMA), model).count() == 0


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.5), ([("a b", 0), ("a b c", 0)], 0.25)]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(table, rows, score):
    scores = score_toxicity(
        table([(1, "a b"), (2, "x")], DOCS_SCHEMA),
        fit_toxicity(table(rows, LABELLED_SCHEMA)),
    )
    assert_rows_equal(scores.select("score"), [(score,)] * 2)


def test_disk_usage_after_fit_is_under_twice_the_text_size(spark, table):
    # Use random numbers as words so that nearly every bigram is unique.
    texts = [
        " ".join(map(str, words))
        for words in np.random.default_rng(3).integers(10_000, 13_000, (300, 500))
    ]
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    folders = [
        urlparse(get_shared_folder(spark)).path,
        *(folder.getPath() for folder in block_manager.localDirs()),
    ]

    def list_scratch_files() -> set[Path]:
        return {
            path
            for folder in folders
            for pattern in ("part-*", "shuffle_*")
            for path in Path(folder).rglob(pattern)
        }

    existing_files = list_scratch_files()
    fit_toxicity(
        table([(text, n % 2) for n, text in enumerate(texts)], LABELLED_SCHEMA)
    )
    n_bytes = 0
    for path in list_scratch_files() - existing_files:
        with suppress(FileNotFoundError):
            n_bytes += path.stat().st_size
    assert n_bytes < 2 * sum(map(len, texts))


@pytest.mark.parametrize("bytes_per_pass", [1, 1000])
def test_single_pass_and_multi_pass_counts_match(table, monkeypatch, bytes_per_pass):
    monkeypatch.setattr(toxicity, "_TEXT_BYTES_PER_PASS", bytes_per_pass)
    rows = [
        ("a b a b", 0, 0),
        ("c a b", 1, 1),
        ("d b c", 1, 2),
        ("b a", 0, 2),
        ("e b", 0, 0),
        ("a b", 0, 1),
    ]
    sample = table(rows, "text string, label int, fold int").selectExpr(
        "*", "xxhash64(text) AS draw"
    )
    *_, counts = toxicity._counts_per_training_set(
        sample, toxicity.Training(max_bigrams=1)
    )
    # The vocabulary is b, a, c. Only "a b" is kept, but "b a" and single-document bigrams still add to word counts.
    assert counts.documents.tolist() == [[4, 2], [3, 1], [0, 2]]
    assert counts.predecessors.tolist() == [[2, 2], [1, 1], [0, 1]]
    assert counts.n_uses.tolist() == [5, 3, 1]
    assert (
        counts.firsts.tolist(),
        counts.seconds.tolist(),
        counts.pair_documents.tolist(),
    ) == ([1], [0], [[2, 1]])


def test_job_has_high_precision_and_recall_on_held_out_documents(spark):
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    scored = (
        jobs.toxicity_scores(spark, data_dir("sf0.1"))
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    true_positives = (scored.predicted & scored.toxic).sum()
    assert (
        true_positives > 0.9 * scored.toxic.sum()
        and true_positives > 0.9 * scored.predicted.sum()
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    for name, columns in {
        "documents": ["doc_id", "text"],
        "labels": [
            "doc_id",
            "if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic",
        ],
    }.items():
        df = spark.read.parquet(f"{dirty_data_dir()}/{name}.parquet").selectExpr(
            *columns
        )
        df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_rows_equal(
        jobs.toxicity_scores(spark, str(tmp_path)),
        rows_of(jobs.toxicity_scores(spark, dirty_data_dir())),
    )
