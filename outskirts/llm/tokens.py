"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import os
import re
import string
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from outskirts.llm.words import split_on_whitespace, sizes_to_offsets

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_CACHED_WORDS = 600_000
_WORDS_PER_CALL = 500
_PROBE_TEXT = " It's  A Test,\n\nwith 12 34\twords'll end?! . . e\u0301 \u0301x ΟΔΟΣ 你好 \r\n\x0b\x0c(Last) \n"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(
    spark: SparkSession, path: str, special_tokens: Sequence[str] = ()
) -> Broadcast:
    """Broadcast a local tokenizer as JSON, so executors do not need the file. Padding and truncation are disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.add_special_tokens(list(special_tokens))
    return spark.sparkContext.broadcast(tokenizer.to_str())


def load_task_tokenizer(tokenizer_broadcast: Broadcast) -> Tokenizer:
    """Load the broadcast tokenizer with parallelism disabled, since each task has a single core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(tokenizer_broadcast.value)


class Encoder:
    """Encodes texts as token ids without adding special tokens.

    Two tokenizer types encode words independently of context. For these, ids are cached per distinct word, which is
    several times faster. Other tokenizers, and any that fail validation on a probe text, fall back to full texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        candidates = (
            cls(tokenizer)
            for cls in (_WordEndEncoder, _LeadingSpaceEncoder)
            if cls.suits(tokenizer)
        )
        expected = whole_ids(tokenizer, [_PROBE_TEXT])
        self._by_word = next(
            (
                encode
                for encode in candidates
                if encode(pa.array([_PROBE_TEXT])) == expected
            ),
            None,
        )

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as ``ID_TYPE`` bytes."""
        return (
            self._by_word(texts)
            if self._by_word
            else whole_ids(self._tokenizer, texts.to_pylist())
        )


def whole_ids(tokenizer: Tokenizer, texts: Sequence[str]) -> list[bytes]:
    """Return each text's token ids as ``ID_TYPE`` bytes, calling the tokenizer once per text."""
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts
    )
    return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]


class _CachedWordEncoder(ABC):
    """Keeps a bounded cache of token ids per word and encodes cache misses in batches."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._forget()

    @abstractmethod
    def _can_be_joined(self, word: str) -> bool:
        """Return whether the word can be joined with other such words without changing its token ids."""

    @abstractmethod
    def _encode_together(self, words: Sequence[str]) -> tuple[bytes, np.ndarray]:
        """Return the words' concatenated token ids and the word boundary offsets, from 0 to the total token count."""

    def _forget(self) -> None:
        # Two Arrow arrays use a fraction of the memory of a dict of Python objects.
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_binary()
        )

    def _ids_of(self, distinct_words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        if len(self._words) > _CACHED_WORDS:
            self._forget()
        input_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = pa.array(
            self._encode_new(new_words.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def _encode_new(self, words: Sequence[str]) -> list[bytes]:
        ids_by_word = {}
        joinable_words = list(filter(self._can_be_joined, words))
        for start in range(0, len(joinable_words), _WORDS_PER_CALL):
            batch = joinable_words[start : start + _WORDS_PER_CALL]
            ids, offsets = self._encode_together(batch)
            if len(offsets) == len(batch) + 1:
                ids_by_word.update(
                    zip(
                        batch,
                        (
                            ids[a:b]
                            for a, b in pairwise((ID_TYPE.itemsize * offsets).tolist())
                        ),
                    )
                )
        remaining_words = [word for word in words if word not in ids_by_word]
        ids_by_word.update(
            zip(remaining_words, whole_ids(self._tokenizer, remaining_words))
        )
        return [ids_by_word[word] for word in words]

    def _per_token(self, value_fn: Callable[[str], int]) -> np.ndarray:
        vocab = self._tokenizer.get_vocab()
        values = np.zeros(max(vocab.values()) + 1, np.int32)
        values[list(vocab.values())] = list(map(value_fn, vocab))
        return values


class _WordEndEncoder(_CachedWordEncoder):
    """Encoder for tokenizers that mark word ends, drop whitespace and lowercase. Splits off trailing punctuation."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = self._per_token(lambda token: token.endswith(suffix))

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        return bool(getattr(tokenizer.model, "end_of_word_suffix", None))

    def __call__(self, texts: pa.Array) -> list[bytes]:
        words = split_on_whitespace(texts)
        parts = _split_trailing_punctuation(words.vocabulary).dictionary_encode()
        ids = self._ids_of(parts.dictionary).take(parts.indices)
        ids_by_word = _concat_by_offsets(ids, np.arange(0, len(ids) + 1, 2))
        return _concat_by_offsets(ids_by_word.take(words.ids), words.bounds).to_pylist()

    def _can_be_joined(self, word: str) -> bool:
        return word.isalpha()

    def _encode_together(self, words: Sequence[str]) -> tuple[bytes, np.ndarray]:
        (ids,) = whole_ids(self._tokenizer, [" ".join(words)])
        return ids, np.append(
            0, np.flatnonzero(self._ends_word[np.frombuffer(ids, ID_TYPE)]) + 1
        )


class _LeadingSpaceEncoder(_CachedWordEncoder):
    """Encoder for byte-level tokenizers, whose regex never merges a non-whitespace character with a following space."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._n_bytes = self._per_token(len)
        # True for bytes that never end a UTF-8 whitespace character. Unicode has no whitespace above U+3000.
        self._is_visible = np.ones(256, bool)
        self._is_visible[
            [char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()]
        ] = False

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
            )
            and all(
                re.fullmatch("[!-~]+", token.content)
                and not (token.lstrip or token.rstrip)
                for token in added_tokens
            )
        )

    def __call__(self, texts: pa.Array) -> list[bytes]:
        data = b"".join(texts.cast(pa.large_binary()).to_pylist())
        byte_values = np.frombuffer(data, np.uint8)
        text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        is_boundary = np.zeros(len(byte_values) + 1, bool)
        is_boundary[1:-1] = self._is_visible[byte_values[:-1]] & (
            byte_values[1:] == ord(" ")
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        return _concat_by_offsets(
            self._ids_of(words.dictionary).take(words.indices),
            np.searchsorted(word_offsets, text_offsets),
        ).to_pylist()

    def _can_be_joined(self, word: str) -> bool:
        return word[0] == " " and not word[-1].isspace()

    def _encode_together(self, words: Sequence[str]) -> tuple[bytes, np.ndarray]:
        (ids,) = whole_ids(self._tokenizer, ["".join(words)])
        token_starts = sizes_to_offsets(self._n_bytes[np.frombuffer(ids, ID_TYPE)])
        return ids, np.searchsorted(
            token_starts, sizes_to_offsets([len(word.encode()) for word in words])
        )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Return two strings per word: its lowercased stem and trailing punctuation, or (word, "") if unsafe to split."""
    words = words.cast(pa.large_string())
    stems = pc.ascii_rtrim(words, string.punctuation)
    lengths = pc.binary_length(words)
    # Normalisation can turn an uppercase or rarer-script letter into a combining mark that merges with the punctuation.
    last_char = pc.ascii_lower(pc.utf8_slice_codeunits(stems, -1))
    can_split = pc.and_(
        pc.utf8_is_alpha(stems),
        pc.and_(pc.utf8_is_lower(last_char), pc.less(pc.binary_length(last_char), 3)),
    )
    split_points = pc.if_else(can_split, pc.binary_length(stems), lengths).to_numpy()
    offsets = sizes_to_offsets(
        np.stack([split_points, lengths.to_numpy() - split_points], axis=1).ravel()
    )
    parts = pa.Array.from_buffers(
        pa.large_string(),
        2 * len(words),
        [None, pa.py_buffer(offsets), words.buffers()[2]],
    )
    return pc.if_else(pc.utf8_is_alpha(parts), pc.ascii_lower(parts), parts)


def _concat_by_offsets(
    values: pa.LargeBinaryArray, bounds: np.ndarray
) -> pa.LargeBinaryArray:
    """Concatenate the values between consecutive ``bounds`` without copying the data buffer."""
    _, offsets, data = values.buffers()
    merged_offsets = pa.py_buffer(np.frombuffer(offsets, np.int64)[bounds])
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, merged_offsets, data]
    )
