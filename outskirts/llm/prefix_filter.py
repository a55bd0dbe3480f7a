"""Exact search for the remaining edges between connected components, using prefix filtering (Xiao et al., 2008).

Under a global shingle ordering, two sets that meet the similarity threshold must share a shingle in their prefixes.
Rare shingles sort first, so frequent ones are seldom examined. Sets in the same component are never paired.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.llm.shingles import SimilarityConfig, to_bigint_lists
from outskirts.scratch import checkpointed

# Shingles are ordered by hashed frequency counters. Collisions slow the search but never cause a missed match.
_NUM_COUNTERS = 2**21


def find_candidate_pairs(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return candidate pairs (``a``, ``b``) that include every match between different components.

    ``sets`` must have ``node``, ``component``, ``size``, ``parity`` and ``shingles``, and is scanned twice.
    """
    counts = sets.select("shingles").mapInArrow(
        _count_shingles, "counter int, n bigint"
    )
    totals = (
        counts.groupBy("counter").agg(F.sum("n").alias("n")).filter("n > 1").toArrow()
    )
    frequency = np.ones(_NUM_COUNTERS, np.float32)
    frequency[totals["counter"].to_numpy()] = totals["n"].to_numpy()
    extract_prefixes = partial(
        _extract_prefixes,
        sets.sparkSession.sparkContext.broadcast(frequency),
        similarity,
    )
    schema = "node bigint, component bigint, size bigint, parity array<bigint>, n_shared bigint, prefix array<bigint>"
    postings = (
        checkpointed(sets.mapInArrow(extract_prefixes, schema))
        .selectExpr("*", "posexplode(prefix) AS (place, shingle)")
        .selectExpr(
            "shingle", "node", "component", "size", "parity", "n_shared - place AS rest"
        )
    )

    shared_shingles = checkpointed(
        postings.groupBy("shingle", "component")
        .agg(F.count("*").alias("n"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            F.max_by("component", "n").alias("largest"),
            F.min("size").alias("least_size"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
        .drop("n")
    )
    # Positional filter: at two sets' first common shingle, the shingles remaining in either set bound their overlap.
    candidates = checkpointed(
        postings.join(shared_shingles, "shingle").filter(
            similarity.reached_by("rest", "size", "least_size")
        )
    )
    columns = ("component", "size", "parity", "rest")
    left = candidates.filter("component != largest")
    left = left.selectExpr(
        "shingle", "node AS a", *(f"{name} AS {name}_a" for name in columns)
    )
    right = candidates.selectExpr(
        "shingle", "largest", "node AS b", *(f"{name} AS {name}_b" for name in columns)
    )
    return (
        left.join(right, "shingle")
        .filter("component_b = largest OR component_b < component_a")
        .filter(
            f"{similarity.reached_by('least(rest_a, rest_b)')} AND {similarity.may_be_reached()}"
        )
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _counter_indices(shingles: pa.ListArray) -> np.ndarray:
    return shingles.flatten().to_numpy() & (_NUM_COUNTERS - 1)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counters, counts = np.unique(
            _counter_indices(batch["shingles"]), return_counts=True
        )
        yield pa.record_batch({"counter": counters.astype(np.int32), "n": counts})


def _extract_prefixes(
    frequency: Broadcast,
    similarity: SimilarityConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Take enough of each set's rarest shingles that any match must share one, then drop those unique to the set."""
    for batch in filter(len, batches):
        shingles = batch["shingles"].flatten().to_numpy()
        counts = frequency.value[_counter_indices(batch["shingles"])]
        prefixes, n_shared = [], []
        for start, end in pairwise(batch["shingles"].offsets.to_pylist()):
            size = end - start
            n_unique = np.count_nonzero(counts[start:end] == 1)
            order = start + np.lexsort((shingles[start:end], counts[start:end]))
            prefixes.append(
                shingles[
                    order[n_unique : size - math.ceil(similarity.ratio * size) + 1]
                ]
            )
            n_shared.append(size - n_unique)
        metadata = batch.select(["node", "component", "size", "parity"])
        yield metadata.append_column("n_shared", pa.array(n_shared)).append_column(
            "prefix", to_bigint_lists(prefixes)
        )
