import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from outskirts.llm import jobs
from outskirts.llm.components import find_connected_components
from outskirts.llm.lsh_forest import search_forest
from outskirts.llm.near_dedup import find_near_duplicates
from outskirts.llm.prefix_filter import find_candidate_pairs
from outskirts.llm.shingles import SimilarityConfig, shingle_sets, compute_sketches
from outskirts.scratch import checkpointed
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCS_SCHEMA,
    apply_random_edits,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, dirty_data_dir, rows_of


def families() -> list[tuple[int, str]]:
    """Generate near-threshold copies (with and without the original), an edit chain and texts sharing a passage."""
    texts = [
        apply_random_edits(random_text(1, 120), seed % 7, seed) for seed in range(300)
    ]
    texts += [apply_random_edits(random_text(2, 100), 2, seed) for seed in range(150)]
    texts += [
        f"{random_text(3, 80)} {random_text(1000 + seed, 4 + seed % 30)}"
        for seed in range(100)
    ]
    texts.append(random_text(4, 90))
    for seed in range(60):
        texts.append(apply_random_edits(texts[-1], 1 + seed % 3, seed))
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def build_sketches(table, docs, similarity):
    docs_df = table(docs, DOCS_SCHEMA).withColumn("digest", F.lit(b""))
    return checkpointed(
        compute_sketches(docs_df, similarity).withColumnRenamed("doc_id", "node")
    )


def test_job_matches_brute_force(spark):
    docs = rows_of(
        spark.read.parquet(f"{dirty_data_dir()}/documents.parquet").select(
            "doc_id", "text"
        )
    )
    actual = jobs.near_duplicate_groups(spark, dirty_data_dir())
    assert_rows_equal(
        actual.drop("text_sha256"), brute_force.near_duplicates(docs, 3, "0.85")
    )


@pytest.mark.parametrize(
    ("words", "threshold", "leaf_size"), [(3, "0.85", 8), (5, "0.8", 2)]
)
def test_dense_clusters_match_brute_force(table, words, threshold, leaf_size):
    actual = find_near_duplicates(
        table(families(), DOCS_SCHEMA),
        SimilarityConfig(words, float(threshold)),
        leaf_size,
    )
    assert_rows_equal(
        actual.drop("text_sha256"),
        brute_force.near_duplicates(families(), words, threshold),
    )


def test_large_cluster_has_few_candidate_pairs_per_document(table):
    docs = [
        (seed, apply_random_edits(random_text(1, 150), 1 + seed % 3, seed))
        for seed in range(1500)
    ]
    result = search_forest(build_sketches(table, docs, SimilarityConfig(3, 0.85)), 8)
    assert result.crowded.count() == 1500 and result.pairs.count() < 8 * 1500


def test_prefix_filter_finds_all_similar_pairs_across_components(table):
    docs = families()[:250]
    similarity = SimilarityConfig(3, 0.85)
    sets = shingle_sets(table(docs, "node bigint, text string"), similarity)
    sets = sets.join(build_sketches(table, docs, similarity), "node")
    candidates = set(
        rows_of(
            find_candidate_pairs(
                checkpointed(sets.withColumn("component", F.col("node") % 5)),
                similarity,
            )
        )
    )
    ngrams = [brute_force.shingles(text, 3) for _, text in docs]
    cross_pairs = [(b, a) for a, b in combinations(range(250), 2) if (a - b) % 5]
    edges = {
        (a, b)
        for a, b in cross_pairs
        if 100 * len(ngrams[a] & ngrams[b]) >= 85 * len(ngrams[a] | ngrams[b])
    }
    assert (
        edges
        and edges <= candidates <= set(cross_pairs)
        and len(candidates) < 1.5 * len(edges)
    )


def test_handles_edge_case_rows(table, tiny_limits):
    long_text = random_text(5, 200_000)
    numbers = [str(n) for n in range(22)]
    expected = [
        (1, None, 1, True),
        (2, "", 2, True),
        (3, " \n\t", 3, True),
        (4, "Two WORDS", 4, True),
        (5, "two\n words ", 4, False),
        (6, "É", 6, True),
        (7, "é", 7, True),
        (None, "two words", 4, False),
        (None, "nameless", None, True),
        (8, "twice", 8, True),
        (8, "twice", 8, False),
        (-9, long_text, -9, True),
        (9, apply_random_edits(long_text, 50, 0), -9, False),
        (10, long_text[:600_000], 10, True),
        # Sharing 17 of 20 shingles meets the threshold exactly; 16 of 20 falls below it.
        (11, " ".join(numbers), 11, True),
        (12, " ".join(numbers[:19]), 11, False),
        (13, " ".join(numbers[4:]), 13, True),
    ]
    docs = with_clashing_columns(table([row[:2] for row in expected], DOCS_SCHEMA))
    actual = find_near_duplicates(docs, SimilarityConfig(3, 0.85)).select(
        "doc_id", "component_id", "kept"
    )
    assert_rows_equal(actual, [(doc_id, *result) for doc_id, _, *result in expected])


def test_connected_components_of_shuffled_chain_and_star(table):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((300, leaf) for leaf in range(200, 260)),
        (7, 7),
        (500, 501),
        (501, 500),
    ]
    labels = brute_force.connected_components(
        [node for edge in edges for node in edge], edges
    )
    actual = find_connected_components(table(edges, "a bigint, b bigint"))
    assert_rows_equal(
        actual, [(node, label) for node, label in labels.items() if node != label]
    )
