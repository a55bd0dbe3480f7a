"""Compute word shingle sets and compact sketches for Jaccard similarity search."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from outskirts.llm.words import (
    split_on_whitespace,
    extend_hashes,
    ngram_hashes,
    sizes_to_offsets,
    split_batches,
)

# Number of MinHash values per LSH tree that are hashed into its ``root`` key, and stored in its ``tail`` (a byte each).
ROOT_DEPTH = 4
TAIL_DEPTH = 8

_PARITY_WORDS = 16
_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: documents match if the Jaccard similarity of their shingle sets meets ``threshold``.

    Text is ASCII-lowercased and split on ASCII whitespace. Each shingle spans ``shingle_words`` words and is stored as
    a 64-bit hash; a shorter text is a single shingle. ``miss_chance`` bounds the false negative probability for a pair
    exactly at the threshold and determines the number of LSH trees.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0.5 <= self.threshold <= 1
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(
                f"Need shingle_words >= 1, a threshold from 0.5 to 1 and a miss_chance below 1: {self}"
            )

    @property
    def n_trees(self) -> int:
        """Number of trees needed for a matching pair to share a root key with probability >= ``1 - miss_chance``."""
        tree_miss_prob = 1 - self.threshold**ROOT_DEPTH
        return (
            math.ceil(math.log(self.miss_chance) / math.log(tree_miss_prob))
            if tree_miss_prob
            else 1
        )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that rounding errors cannot exclude a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def reached_by(
        self, overlap: str, size_a: str = "size_a", size_b: str = "size_b"
    ) -> str:
        """Return a SQL predicate for whether sets of these sizes sharing ``overlap`` shingles meet the threshold."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return f"{numerator + denominator}L * ({overlap}) >= {numerator}L * ({size_a} + {size_b})"

    def may_be_reached(self) -> str:
        """Return a SQL prefilter that keeps every matching pair, using only each side's ``size`` and ``parity``.

        Each bit that differs between two parity bitmaps implies a shingle found in only one set (Sandes et al., 2020).
        """
        hamming_distance = " + ".join(
            f"bit_count(parity_a[{word}] ^ parity_b[{word}])"
            for word in range(_PARITY_WORDS)
        )
        return self.reached_by(
            f"least(size_a, size_b, (size_a + size_b - ({hamming_distance})) DIV 2)"
        )


def compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute a shingle set sketch for each row of ``doc_id``, ``digest`` and ``text``.

    A sketch has the set's ``size``, a ``set_key`` fingerprint shared by identical sets, the ``roots`` and ``tails`` of
    its MinHash label in each tree, and a ``parity`` bitmap marking the hash buckets with an odd number of shingles.
    """
    array_fields = "roots array<bigint>, tails array<bigint>, parity array<bigint>"
    schema = (
        f"doc_id bigint, digest binary, size bigint, set_key binary, {array_fields}"
    )
    return texts.mapInArrow(partial(_sketch_batches, similarity), schema)


def shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``node`` with the distinct ``shingles`` of its ``text``."""
    return texts.mapInArrow(
        partial(_shingle_batches, similarity), "node bigint, shingles array<bigint>"
    )


def to_bigint_lists(arrays: list[np.ndarray] | np.ndarray) -> pa.ListArray:
    """Convert arrays of 64-bit integers to an ``array<bigint>`` column."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(list(map(len, arrays))), np.concatenate(arrays).view(np.int64)
    )


def _hash_shingles(texts: pa.Array, n: int) -> list[np.ndarray]:
    words = split_on_whitespace(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    ngrams, sets = ngram_hashes(word_hashes, n), []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start <= n:
            sets.append(ngram_hashes(word_hashes[start:end], end - start))
        else:
            sorted_ngrams = np.sort(ngrams[start : end - n + 1])
            sets.append(
                sorted_ngrams[
                    np.concatenate([[True], sorted_ngrams[1:] != sorted_ngrams[:-1]])
                ]
            )
    return sets


def _shingle_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = _hash_shingles(batch["text"], similarity.shingle_words)
        yield pa.record_batch(
            {"node": batch["node"], "shingles": to_bigint_lists(sets)}
        )


def _sketch_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shape = (similarity.n_trees, ROOT_DEPTH + TAIL_DEPTH)
    # Shingles are already hashed, so multiplying by an odd number is a sufficient MinHash permutation.
    permutations = (
        np.random.default_rng(0).integers(2**32, size=math.prod(shape), dtype=np.uint32)
        | 1
    )
    for batch in split_batches(batches):
        sets = _hash_shingles(batch["text"], similarity.shingle_words)
        signatures = np.full((len(sets), len(permutations)), 2**32 - 1, np.uint32)
        parity = np.zeros((len(sets), 64 * _PARITY_WORDS), np.uint8)
        for shingles, signature, bits in zip(sets, signatures, parity):
            low, high = shingles.view(np.uint32).reshape(-1, 2).T
            bits[:] = np.bincount(low % len(bits), minlength=len(bits)) & 1
            for start in range(0, len(high), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    signature,
                    (
                        high[start : start + _SHINGLE_BATCH_SIZE, None] * permutations
                    ).min(0),
                    out=signature,
                )
        roots, tails = _build_tree_labels(
            signatures.reshape(len(sets), *shape).astype(np.uint64)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "size": pa.array(map(len, sets), pa.int64()),
                "set_key": pa.array(map(xxh3_128_digest, sets), pa.binary()),
                "roots": to_bigint_lists(roots),
                "tails": to_bigint_lists(tails),
                "parity": to_bigint_lists(np.packbits(parity, axis=1).view(np.uint64)),
            }
        )


def _build_tree_labels(signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash each tree's index and leading MinHash values into a root, and pack the rest into a tail, high byte first."""
    roots = np.arange(signatures.shape[1], dtype=np.uint64)
    tails = np.zeros(signatures.shape[:2], np.uint64)
    for depth in range(ROOT_DEPTH):
        roots = extend_hashes(roots, signatures[:, :, depth])
    for depth in range(ROOT_DEPTH, ROOT_DEPTH + TAIL_DEPTH):
        tails = tails << 8 | signatures[:, :, depth] % 251
    return roots, tails
