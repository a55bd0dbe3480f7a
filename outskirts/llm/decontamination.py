"""Detect benchmark contamination in documents with approximate string matching.

An item that allows ``k`` edits is split into ``k + 1`` pieces. Any match must contain at least one unedited piece, so
exact piece matches locate every candidate (Wu and Manber, 1992), which is then verified with bit-parallel edit distance
(Myers, 1999). The benchmark is broadcast in size-limited blocks, so the corpus is scanned but never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.frames import literal_rows
from outskirts.llm.documents import (
    prepare_for_arrow_udf,
    select_id_and_text,
    sanitize_text,
    text_digest,
)
from outskirts.llm.models import broadcast_model
from outskirts.llm.words import (
    tokenize_casefolded,
    ngram_hashes,
    split_batches,
    text_slices,
)
from outskirts.operators.joins import join_lookup
from outskirts.scratch import checkpointed

_LEAK_COLUMNS = ("item_id", "item_length", "distance", "start", "end")
_LEAK_SCHEMA = "doc_id bigint, digest binary, " + ", ".join(
    f"{name} bigint" for name in _LEAK_COLUMNS
)
_FILTER_BITS = 24


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    Texts are tokenized by word, or ``by_character`` for scripts without spaces, ignoring case, punctuation and
    whitespace. An item of ``n`` tokens may differ by up to ``floor(error_rate * n)`` insertions, deletions and
    substitutions. ``block_bytes`` limits the benchmark data searched per corpus scan and does not affect results.
    """

    error_rate: float = 0.25
    by_character: bool = False
    block_bytes: int = 16 * 2**20

    def __post_init__(self):
        if not 0 <= self.error_rate < 1:
            raise ValueError(
                f"error_rate must be at least 0 and below 1, not {self.error_rate}"
            )

    def budget(self, length: int) -> int:
        """Return the maximum edit distance allowed for an item of the given length."""
        return math.floor(self.error_rate * length + 1e-9)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found anywhere in its text.

    The columns are ``doc_id``, the text's ``digest``, ``item_id``, ``item_length``, the minimum edit ``distance``, and
    the character offsets ``start`` and ``end`` (zero-based, end exclusive) of the first match at that distance.
    Documents and items that are null or have no words never match. Ids may be null, and duplicate input rows produce
    duplicate results.
    """
    texts = prepare_for_arrow_udf(
        select_id_and_text(docs, text_digest().alias("digest")), "doc_id", "digest"
    )
    scans = (
        texts.mapInArrow(partial(_scan_for_leaks, block), _LEAK_SCHEMA)
        for block in _broadcast_block_indexes(benchmark, config)
    )
    return reduce(
        DataFrame.union, scans, literal_rows(docs.sparkSession, [], _LEAK_SCHEMA)
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match from :func:`find_leaks` for each row.

    The match columns are null for clean documents. Ties are broken by the lowest item id, and duplicate items are
    counted once. If the benchmark is empty, every document is clean.
    """
    join_key = F.struct("doc_id", "digest").alias("key")
    best_match = F.min(
        F.struct(F.expr("distance / item_length AS error_rate"), *_LEAK_COLUMNS)
    )
    leaks = find_leaks(docs, benchmark, config).distinct()
    leak_summary = leaks.groupBy(join_key).agg(
        F.count("*").alias("n_items"), best_match.alias("closest")
    )
    doc_keys = select_id_and_text(docs, text_digest().alias("digest")).select(
        "doc_id", join_key
    )
    return join_lookup(doc_keys, leak_summary, ["key"], "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        *(f"closest.{name}" for name in _LEAK_COLUMNS),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_leaks` finds a benchmark item, preserving all columns."""
    for i, block in enumerate(_broadcast_block_indexes(benchmark, config)):
        # Checkpoint between blocks; otherwise a single task would hold all of them in memory at once.
        docs = prepare_for_arrow_udf(checkpointed(docs) if i else docs).filter(
            _is_clean(block)
        )
    return docs


def find_best_substring_match(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, and the first such match's end.

    Each column of the edit distance matrix is stored as two bit vectors, marking the cells whose vertical delta is +1
    (``v_pos``) or -1 (``v_neg``). Python's arbitrary-precision integers allow patterns of any length.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos, v_neg, distance = mask, 0, len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = (v_neg | ~(diag_zero | v_pos)) & mask
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit) - (h_neg >> last_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & mask
        v_neg = h_pos << 1 & diag_zero & mask
        if distance < best[0]:
            best = (distance, end)
            if not distance:
                break
    return best


def _broadcast_block_indexes(
    benchmark: DataFrame, config: MatchConfig
) -> Iterator[Broadcast]:
    for block in _split_into_blocks(benchmark, config.block_bytes):
        yield broadcast_model(benchmark.sparkSession, _PieceIndex(block, config))


def _split_into_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Yield benchmark items in blocks of at most ``block_bytes``. An oversized item gets its own block."""
    block, size = [], 0
    for item_id, text in benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text()
    ).toLocalIterator():
        item_bytes = len(text.encode()) + 8
        if block and size + item_bytes > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += item_bytes
    if block:
        yield block


class _PieceIndex:
    """An index of the pieces in one block of benchmark items, sorted by hash."""

    def __init__(self, items: Sequence[tuple[int | None, str]], config: MatchConfig):
        words = tokenize_casefolded(
            pa.array([text for _, text in items]), by_character=config.by_character
        )
        self.matching = config
        self.item_ids = [item_id for item_id, _ in items]
        self.symbols = words.hashes()
        self.bounds = words.bounds
        pieces = [
            (item, start, end - start)
            for item, length in enumerate(words.counts.tolist())
            if length
            for start, end in pairwise(
                _even_split_offsets(length, config.budget(length) + 1)
            )
        ]
        items, offsets, lengths = np.array(pieces, np.int64).reshape(-1, 3).T
        self.lengths = np.unique(lengths).tolist()
        hashes = np.zeros(len(pieces), np.uint64)
        for length in self.lengths:
            mask = lengths == length
            hashes[mask] = ngram_hashes(self.symbols, length)[
                self.bounds[items[mask]] + offsets[mask]
            ]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.items = items[order]
        self.offsets = offsets[order]

    @cached_property
    def _may_be_piece(self) -> np.ndarray:
        """A prefilter on the leading hash bits that lets most positions skip the binary search."""
        slots = np.zeros(2**_FILTER_BITS, bool)
        slots[_filter_slots(self.hashes)] = True
        return slots

    def hits(self, symbols: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (position, piece index) for every exact match of a piece."""
        for length in self.lengths:
            ngrams = ngram_hashes(symbols, length)
            positions = np.flatnonzero(self._may_be_piece[_filter_slots(ngrams)])
            left, right = (
                np.searchsorted(self.hashes, ngrams[positions], side)
                for side in ("left", "right")
            )
            for position, start, end in np.stack([positions, left, right], axis=1)[
                left < right
            ].tolist():
                yield from ((position, piece) for piece in range(start, end))

    def leaks(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield the row index followed by the ``_LEAK_COLUMNS`` values for each item found in each text."""
        words = tokenize_casefolded(texts, by_character=self.matching.by_character)
        symbols = words.hashes()
        row_indices = words.owners
        candidate_starts = defaultdict(set)
        for position, piece in self.hits(symbols):
            candidate_starts[row_indices[position], self.items[piece]].add(
                position - self.offsets[piece]
            )
        for (row, item), starts in candidate_starts.items():
            pattern = self.symbols[self.bounds[item] : self.bounds[item + 1]].tolist()
            max_edits = self.matching.budget(len(pattern))
            best_distance = max_edits + 1
            window_start = 0
            end = 0
            for low, high in _merge_candidate_windows(
                sorted(starts), len(pattern), max_edits, *words.bounds[row : row + 2]
            ):
                distance, end_offset = find_best_substring_match(
                    pattern, symbols[low:high].tolist()
                )
                if distance < best_distance:
                    best_distance = distance
                    window_start = low
                    end = low + end_offset
                if not best_distance:
                    break
            if best_distance <= max_edits:
                start = (
                    end
                    - find_best_substring_match(
                        pattern[::-1], symbols[window_start:end][::-1].tolist()
                    )[1]
                )
                yield row, self.item_ids[item], len(
                    pattern
                ), best_distance, words.starts[start], words.ends[end - 1]


def _even_split_offsets(length: int, n_parts: int) -> list[int]:
    return [length * part // n_parts for part in range(n_parts + 1)]


def _merge_candidate_windows(
    starts: Sequence[int], length: int, max_edits: int, low: int, high: int
) -> list[list[int]]:
    """Return the search windows around the candidate starts, merging overlaps so that no text is scanned twice."""
    windows = []
    for start in starts:
        window_start = max(start - max_edits, low)
        window_end = min(start + length + max_edits, high)
        if windows and window_start <= windows[-1][1]:
            windows[-1][1] = window_end
        else:
            windows.append([window_start, window_end])
    return windows


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def _is_clean(block: Broadcast) -> Column:
    @F.arrow_udf("boolean")
    def is_clean(texts: pa.Array) -> pa.Array:
        clean_mask = np.ones(len(texts), bool)
        for row_slice in text_slices(texts):
            clean_mask[
                [
                    row_slice.start + row
                    for row, *_ in block.value.leaks(texts[row_slice])
                ]
            ] = False
        return pa.array(clean_mask)

    return is_clean(sanitize_text())


def _scan_for_leaks(
    block: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        if leaks := list(block.value.leaks(batch["text"])):
            row_indices, *values = (
                pa.array(column, pa.int64()) for column in zip(*leaks)
            )
            key_columns = {
                name: batch[name].take(row_indices) for name in ("doc_id", "digest")
            }
            yield pa.record_batch(key_columns | dict(zip(_LEAK_COLUMNS, values)))
