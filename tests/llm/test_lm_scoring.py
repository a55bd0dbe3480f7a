import math
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from outskirts.llm import jobs
from outskirts.llm.lm_scoring import BigramConfig, cross_entropy_difference
from tests.llm.corpus import random_text, with_clashing_columns
from tests.support import assert_rows_equal, dirty_data_dir

ROWS = "doc_id bigint, text string, good boolean"


def leave_one_out_losses(
    rows: list[tuple], min_count: int, prior_weight: float
) -> list[tuple]:
    """Compute each row's expected losses, recounting the bigrams from all other rows."""
    texts = [(text or "").split() for _, text, _ in rows]
    vocab = {
        token for token, count in Counter(sum(texts, [])).items() if count >= min_count
    }
    bigrams = [
        list(pairwise(["<s>", *(token if token in vocab else "<?>" for token in text)]))
        for text in texts
    ]
    training_sets = [[n for n, row in enumerate(rows) if row[2]], range(len(rows))]
    unigrams = [
        Counter(word for n in indices for _, word in bigrams[n])
        for indices in training_sets
    ]
    expected = []
    for held_out, (doc_id, _, good) in enumerate(rows):
        losses = []
        for indices, word_counts in (
            zip(training_sets, unigrams) if bigrams[held_out] else ()
        ):
            counts = Counter(
                bigram for n in indices if n != held_out for bigram in bigrams[n]
            )
            context_counts, size = (
                Counter(prev for prev, _ in counts.elements()),
                unigrams[0].total(),
            )
            scale = size / max(word_counts.total(), 1)
            probabilities = (
                (
                    scale * counts[prev, word]
                    + prior_weight
                    * (scale * word_counts[word] + 1)
                    / (size + len(vocab) + 1)
                )
                / (scale * context_counts[prev] + prior_weight)
                for prev, word in bigrams[held_out]
            )
            losses.append(-sum(map(math.log, probabilities)) / len(bigrams[held_out]))
        scores = (*losses, losses[0] - losses[1]) if losses else (None, None, None)
        expected.append((doc_id, bool(good), len(bigrams[held_out]), *scores))
    return expected


@pytest.mark.parametrize("broadcast_bigrams", [0, 40, 10**6])
def test_losses_match_reference_for_any_bigram_broadcast_limit(
    table, broadcast_bigrams
):
    rows = [
        (n, random_text(n, 10 + n, "aabbcdefgh" if n % 2 else "AAAbcdxyz#"), n % 4 == 1)
        for n in range(24)
    ]
    rows += [
        (30, None, True),
        (31, " ", False),
        (None, "a rare b", None),
        (32, random_text(0, 20_000), False),
        rows[1],
    ]
    docs = with_clashing_columns(table(rows, ROWS))
    config = BigramConfig(1000, 3, 5.0, broadcast_bigrams)
    assert_rows_equal(
        cross_entropy_difference(docs, F.col("good"), config),
        leave_one_out_losses(rows, 3, 5.0),
    )


@pytest.mark.parametrize("broadcast_tokens", [0, 40])
def test_non_broadcast_tokens_keep_individual_counts(table, broadcast_tokens):
    rows = [(n, random_text(n, 60 + n), n % 3 == 1) for n in range(30)]
    rows += [(30, None, True), (31, " ", False), (None, "a rare b", None), rows[1]]
    docs = table(rows, ROWS).repartition(40)
    config = BigramConfig(broadcast_tokens, 3, 5.0, 40)
    assert_rows_equal(
        cross_entropy_difference(docs, F.col("good"), config),
        leave_one_out_losses(rows, 3, 5.0),
    )


def test_default_vocabulary_scales_with_corpus(table):
    vocabulary = [f"w{n}" for n in range(45_000)]
    rows = [(n, random_text(n, 80_000, vocabulary), n < 2) for n in range(4)]
    counts = Counter(token for _, text, _ in rows for token in text.split())
    assert sum(count >= 5 for count in counts.values()) > 32_000
    assert_rows_equal(
        cross_entropy_difference(table(rows, ROWS), F.col("good")),
        leave_one_out_losses(rows, 5, 200.0),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, True)], [(1, "a a a a a b", False), (2, "a b", False)]]
)
def test_handles_empty_target_corpus(table, rows):
    assert_rows_equal(
        cross_entropy_difference(table(rows, ROWS), F.col("good")),
        leave_one_out_losses(rows, 5, 200.0),
    )


def test_job_ranks_held_out_good_documents_before_bad_ones(spark, tmp_path):
    docs, labels = (
        spark.read.parquet(f"{dirty_data_dir()}/{name}.parquet")
        for name in ("documents", "labels")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.where("doc_id % 2 = 0").write.parquet(str(tmp_path / "labels.parquet"))
    scored = (
        jobs.quality_scores(spark, str(tmp_path))
        .where("NOT in_target")
        .join(labels, "doc_id")
        .toPandas()
        .dropna()
    )
    good, bad = (
        scored.score[scored.quality == quality].to_numpy() for quality in (1, 0)
    )
    assert (good[:, None] < bad).mean() > 0.9
