"""Compute corpus-wide counts for the keys in each block of texts, at any key cardinality.

Each block's pre-aggregated counts are hash-partitioned into buckets, whose number scales with the corpus. Each bucket
sums them and returns the totals to each block in request order, so even a hot key costs only one entry per block.
Entries are shuffled as compressed arrays, because one row per entry would take several times the disk space and time.
"""

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from outskirts.llm.words import extend_hashes, sizes_to_offsets
from outskirts.scratch import checkpoint_and_free_shuffles

_BUCKET_ENTRIES = 2**19
_HEADER_FORMAT = "<BqB"

# A row with a null block is a bucket summary: its most frequent keys with their totals, and its aggregate sums.
_RESPONSE_SCHEMA = pa.schema(
    {
        "bucket": "int64",
        "block": "int64",
        "totals": "binary",
        "head": "binary",
        "sums": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class CountSpec:
    """Defines a count aggregation. ``count`` returns a block's distinct keys and an ``(n_counts, n_keys)`` matrix.

    A key is known if its first count totals at least ``min_count``; all other keys get totals of 0. ``with_ids``
    appends a row to the totals with nearly contiguous ids for the known keys, starting at 1. Totals for up to
    ``broadcast_keys`` frequent keys are stored once and shared by all blocks, which does not affect the results.
    """

    name: str
    count: Callable[[dict], tuple[np.ndarray, np.ndarray]]
    n_counts: int
    broadcast_keys: int
    min_count: int = 1
    with_ids: bool = False


@dataclass(frozen=True)
class GlobalCounts:
    """Totals shared by all blocks. ``known`` and ``unknown`` sum each count over the known and unknown keys."""

    name: str
    n_buckets: int
    head_keys: pd.Index
    head_totals: np.ndarray
    n_known: int
    known: np.ndarray
    unknown: np.ndarray

    def totals(self, block: dict, keys: np.ndarray) -> np.ndarray:
        """Return a column of totals per key. ``keys`` must be exactly the keys the block counted, in the same order."""
        head_indices = self.head_keys.get_indexer(keys)
        totals = np.empty((len(self.head_totals), len(keys)), np.int64)
        totals[:, head_indices >= 0] = self.head_totals[
            :, head_indices[head_indices >= 0]
        ]
        if len(unmatched := np.flatnonzero(head_indices < 0)):
            order = np.argsort(_buckets(keys[unmatched], self.n_buckets), kind="stable")
            totals[:, unmatched[order]] = np.hstack(
                [decompress_integers(part) for part in block[self.name]]
            )
        return totals


def with_global_counts(
    blocks: DataFrame, counting: CountSpec, n_entries: int
) -> tuple[DataFrame, GlobalCounts]:
    """Return the blocks with compressed totals in column ``counting.name``, and the ``GlobalCounts`` to decode them.

    ``block`` must be a unique numeric id that is stable across retries. ``n_entries`` estimates the sum of the blocks'
    distinct key counts and is only used to size the buckets.
    """
    n_buckets = max(
        blocks.sparkSession.sparkContext.defaultParallelism,
        n_entries // _BUCKET_ENTRIES + 1,
    )
    responses = checkpoint_and_free_shuffles(
        blocks.mapInArrow(
            partial(_emit_count_requests, counting, n_buckets),
            "bucket bigint, block bigint, keys binary, counts binary",
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda requests: _aggregate_count_requests(counting, n_buckets, requests),
            from_arrow_schema(_RESPONSE_SCHEMA),
        )
    )
    head_rows = responses.where("head IS NOT NULL").select("head", "totals").collect()
    head = [
        np.vstack([decompress_integers(keys), decompress_integers(totals)])
        for keys, totals in head_rows
    ]
    head = np.hstack(
        [np.empty((1 + counting.n_counts + counting.with_ids, 0), np.int64), *head]
    )
    sum_exprs = (
        f"coalesce(sum(sums[{index}]), 0)" for index in range(1 + 2 * counting.n_counts)
    )
    n_known, *sums = responses.selectExpr(*sum_exprs).first()
    global_counts = GlobalCounts(
        counting.name,
        n_buckets,
        pd.Index(head[0]),
        head[1:],
        n_known,
        *np.reshape(sums, (2, -1)),
    )

    sorted_totals = F.sort_array(
        F.collect_list(F.struct("bucket", "totals"))
    ).totals.alias(counting.name)
    totals_by_block = (
        responses.where("block IS NOT NULL").groupBy("block").agg(sorted_totals)
    )
    return blocks.join(totals_by_block.hint("merge"), "block", "left"), global_counts


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict, converting one row at a time."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()
    pa.default_memory_pool().release_unused()


def compress_integers(values: np.ndarray) -> bytes:
    """Compress a 1-D or 2-D integer array with zstd, grouping bytes by significance for a better compression ratio."""
    values = np.ascontiguousarray(np.atleast_2d(values), "<i8")
    width = (int(values.view("<u8").max(initial=1)).bit_length() + 7) // 8
    planes = values.reshape(-1, 1).view(np.uint8).T[:width]
    return struct.pack(_HEADER_FORMAT, *values.shape, width) + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def decompress_integers(data: bytes) -> np.ndarray:
    """Decompress the output of :func:`compress_integers` into a 2-D array."""
    n_rows, n_cols, width = struct.unpack_from(_HEADER_FORMAT, data)
    planes = pa.decompress(
        data[struct.calcsize(_HEADER_FORMAT) :],
        n_rows * n_cols * width,
        "zstd",
        asbytes=True,
    )
    values = np.zeros((n_rows * n_cols, 8), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(planes, np.uint8).reshape(width, -1)
    ):
        values[:, byte_index] = plane
    return values.view("<i8").reshape(n_rows, n_cols)


def _buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    hashes = extend_hashes(keys.view(np.uint64), np.uint64(0)) >> np.uint64(32)
    return (hashes % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))


def _emit_count_requests(
    counting: CountSpec, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        keys, counts = counting.count(block)
        if len(keys):
            buckets = _buckets(keys, n_buckets)
            order = np.argsort(buckets, kind="stable")
            indices_by_bucket = np.split(
                order, np.flatnonzero(np.diff(buckets[order])) + 1
            )
            yield pa.record_batch(
                {
                    "bucket": [
                        int(buckets[indices[0]]) for indices in indices_by_bucket
                    ],
                    "block": [block["block"]] * len(indices_by_bucket),
                    "keys": [
                        compress_integers(keys[indices])
                        for indices in indices_by_bucket
                    ],
                    "counts": [
                        compress_integers(counts[:, indices])
                        for indices in indices_by_bucket
                    ],
                }
            )


def _aggregate_count_requests(
    counting: CountSpec, n_buckets: int, requests: pa.Table
) -> pa.Table:
    bucket = requests["bucket"][0].as_py()
    keys_by_block = [
        decompress_integers(part)[0] for part in requests["keys"].to_pylist()
    ]
    key_indices, keys = pd.factorize(np.concatenate(keys_by_block))
    counts = np.hstack(
        [decompress_integers(part) for part in requests["counts"].to_pylist()]
    )
    totals = np.array([np.bincount(key_indices, row) for row in counts], np.int64)
    known = totals[0] >= counting.min_count
    summary = {
        "bucket": bucket,
        "sums": [
            known.sum(),
            *totals[:, known].sum(axis=1),
            *totals[:, ~known].sum(axis=1),
        ],
    }
    if counting.with_ids:
        totals = np.vstack([totals, np.cumsum(known) * n_buckets - bucket])
    totals *= known

    in_head = np.zeros(len(keys), bool)
    if top_k := min(counting.broadcast_keys // n_buckets, len(keys)):
        in_head[np.argpartition(totals[0], -top_k)[-top_k:]] = True
        summary |= {
            "head": compress_integers(keys[in_head]),
            "totals": compress_integers(totals[:, in_head]),
        }
    rows = [summary]
    for block, (start, end) in zip(
        requests["block"].to_pylist(),
        pairwise(sizes_to_offsets([len(part) for part in keys_by_block])),
    ):
        indices = key_indices[start:end]
        rows.append(
            {
                "bucket": bucket,
                "block": block,
                "totals": compress_integers(totals[:, indices[~in_head[indices]]]),
            }
        )
    return pa.Table.from_pylist(rows, _RESPONSE_SCHEMA)
