"""Vectorized tokenization of text batches inside a task.

Each batch is tokenized as a whole. Per-word work runs once on its vocabulary and is mapped to the tokens by indexing.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Bytes of text processed at once. Working memory is about 20 times this, or 20 times the longest text if that is larger.
SLICE_BYTES = 2**21

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens of a batch: text ``t`` is ``vocabulary[i] for i in ids[bounds[t]:bounds[t + 1]]``.

    ``starts`` and ``ends``, if available, are each token's character offsets within its text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return self.vocabulary_hashes()[self.ids]

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag the per-token ``values`` by one token, using ``fill_value`` at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1][self.counts > 0]] = fill_value
        return shifted

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token ``values`` for each text."""
        sums = np.zeros((len(self.counts), *values.shape[1:]))
        non_empty = self.counts > 0
        sums[non_empty] = np.add.reduceat(
            values, self.bounds[:-1][non_empty], dtype=np.float64
        )
        return sums


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, without normalization."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(non_empty).dictionary_encode()
    bounds = sizes_to_offsets(non_empty)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def tokenize_casefolded(
    texts: pa.Array, categories: str = "LMN", by_character: bool = False
) -> TokenizedTexts:
    """Tokenize into case-folded, NFC-normalized runs of characters in the Unicode ``categories``, with their offsets.

    By default a token consists of letters, marks and digits. With ``by_character`` each of them is a separate token.
    """
    strings = texts.to_pylist()
    codes = code_points("\0".join([*strings, ""]))
    unique_codes = np.flatnonzero(np.bincount(codes, minlength=1))
    allowed = np.zeros(codes.max(initial=0) + 1, bool)
    allowed[unique_codes] = [
        unicodedata.category(chr(code))[0] in categories for code in unique_codes
    ]
    in_token = allowed[codes]
    if by_character:
        starts = np.flatnonzero(in_token)
        ends = starts + 1
        token_codes = np.stack(
            [codes[starts], np.zeros(len(starts), np.uint32)], axis=1
        ).ravel()
    else:
        starts, ends = np.flatnonzero(np.diff(in_token, prepend=False)).reshape(-1, 2).T
        token_codes = (codes * in_token)[in_token | np.roll(in_token, 1)]

    # Tokens are NUL-terminated so that the whole vocabulary can be decoded and case-folded as one string.
    buffers = [
        None,
        pa.py_buffer(4 * sizes_to_offsets(ends - starts + 1)),
        pa.py_buffer(token_codes),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    vocabulary_bytes = (
        encoded.dictionary.buffers()[2][: encoded.dictionary.total_values_length]
        if len(starts)
        else b""
    )
    normalized = unicodedata.normalize(
        "NFC", str(vocabulary_bytes, "utf-32-le").casefold()
    )
    vocabulary = pc.split_pattern(
        pa.array([normalized], pa.large_string()), "\0"
    ).flatten()[:-1]

    text_starts = sizes_to_offsets(
        np.array([len(string) + 1 for string in strings], np.int64)
    )
    bounds = np.searchsorted(starts, text_starts)
    base_offsets = np.repeat(text_starts[:-1], np.diff(bounds))
    return TokenizedTexts(
        vocabulary,
        encoded.indices.to_numpy(),
        bounds,
        starts - base_offsets,
        ends - base_offsets,
    )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def extend_hashes(hashes: np.ndarray, next_symbols: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending its next symbol."""
    return (hashes ^ (hashes >> np.uint64(29))) * _ODD_MULTIPLIER + next_symbols


def ngram_hashes(symbols: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``symbols``."""
    hashes = symbols
    for shift in range(1, n):
        hashes = extend_hashes(hashes[:-1], symbols[shift:])
    return hashes


def slices_by_size(
    sizes: np.ndarray, target_size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split rows into consecutive slices whose ``sizes`` sum to about ``target_size``."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // target_size, prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Group texts into consecutive slices of about ``target_bytes``. A single text is never split."""
    return slices_by_size(pc.binary_length(texts).to_numpy(), target_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` of ``text``."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], target_bytes):
            yield batch[row_slice]
    # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain the freed memory.
    pa.default_memory_pool().release_unused()
