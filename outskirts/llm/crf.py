"""A linear-chain conditional random field (CRF) over words (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from outskirts.llm.words import (
    TokenizedTexts,
    code_points,
    extend_hashes,
    tokenize_casefolded,
    sizes_to_offsets,
)

_HASH_BITS = 18
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 5
_LEARNING_RATE = 0.1


def tokenize_letter_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into the words the CRF labels: case-folded runs of Unicode letters and marks."""
    return tokenize_casefolded(texts, "LM")


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities, with shape (labels, words), and the expected transition counts.

    The words form consecutive sequences of the given ``lengths``; ``potentials`` and ``transitions`` are exponentiated
    scores. Words are put in time-major order, longest sequence first, so each step is vectorized across sequences.
    """
    starts = sizes_to_offsets(lengths)[:-1][np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = sizes_to_offsets(batch_sizes)
    step_indices = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    order = (
        starts[np.arange(step_offsets[-1]) - step_offsets[step_indices]] + step_indices
    )
    step_ranges = list(pairwise(step_offsets.tolist()))

    beliefs = potentials.take(order, axis=1)
    predicted = np.ones_like(beliefs)
    for step, (start, end) in enumerate(step_ranges):
        if step:
            predicted[:, start:end] = (
                transitions.T @ beliefs[:, step_ranges[step - 1][0] :][:, : end - start]
            )
        forward = beliefs[:, start:end]
        forward *= predicted[:, start:end]
        forward /= forward.sum(axis=0)

    unweighted_counts = np.zeros_like(transitions)
    for (prev_start, _), (start, end) in reversed(list(pairwise(step_ranges))):
        backward = beliefs[:, start:end] / predicted[:, start:end]
        prev_beliefs = beliefs[:, prev_start : prev_start + end - start]
        unweighted_counts += prev_beliefs @ backward.T
        prev_beliefs *= transitions @ backward
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return beliefs.take(inverse_order, axis=1), unweighted_counts * transitions


class WordCrf:
    """A CRF that labels words using character n-grams, affixes, lexicon membership and neighbouring labels."""

    def __init__(self, lexicons: Sequence[Sequence[str]]):
        """Initialize an untrained model with one label per lexicon."""
        entries = tokenize_letter_words(pa.array(map(" ".join, lexicons), pa.string()))
        hashes, inverse = np.unique(entries.hashes(), return_inverse=True)
        self._lexicon = pd.Index(hashes)
        self._listed = np.zeros((len(hashes), len(lexicons)), bool)
        self._listed[inverse, entries.owners] = True
        self.weights = np.zeros(
            (len(lexicons), 2**_HASH_BITS + len(lexicons) + len(hashes)), np.float32
        )
        self.transitions = np.zeros((len(lexicons), len(lexicons)), np.float32)

    def marginals(self, words: TokenizedTexts, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probabilities, with shape (labels, words), for sequences of the given lengths."""
        return self._infer(words, lengths, *self._features(words))[0]

    def fit(
        self, batches: Iterable[tuple[TokenizedTexts, np.ndarray, np.ndarray]]
    ) -> None:
        """Train by maximum likelihood, with one AdaGrad step per batch of (words, labels, sequence lengths)."""
        weight_grad_sq = np.ones_like(self.weights)
        transition_grad_sq = np.ones_like(self.transitions)
        for words, labels, lengths in batches:
            word_ids, feature_ids = self._features(words)
            marginals, expected_counts = self._infer(
                words, lengths, word_ids, feature_ids
            )
            # The gradient is the observed feature counts minus the model's expected counts.
            residuals = (labels == np.arange(len(self.weights))[:, None]) - marginals
            active_features, inverse = np.unique(feature_ids, return_inverse=True)
            gradient = np.stack(
                [
                    np.bincount(inverse, np.bincount(words.ids, row)[word_ids])
                    for row in residuals
                ]
            )
            weight_grad_sq[:, active_features] += gradient**2
            self.weights[:, active_features] += (
                _LEARNING_RATE * gradient / np.sqrt(weight_grad_sq[:, active_features])
            )

            non_start_positions = np.setdiff1d(
                np.arange(len(labels)), sizes_to_offsets(lengths)
            )
            gradient = -expected_counts
            np.add.at(
                gradient,
                (labels[non_start_positions - 1], labels[non_start_positions]),
                1,
            )
            transition_grad_sq += gradient**2
            # Each word has dozens of features but only one transition, so transitions need a higher learning rate.
            self.transitions += (
                10 * _LEARNING_RATE * gradient / np.sqrt(transition_grad_sq)
            )

    def _infer(
        self,
        words: TokenizedTexts,
        lengths: np.ndarray,
        word_ids: np.ndarray,
        feature_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = np.stack(
            [np.bincount(word_ids, row[feature_ids]) for row in self.weights]
        ).astype(np.float32)
        potentials = np.exp(np.maximum(scores - scores.max(axis=0), -30))
        return forward_backward(
            potentials.take(words.ids, axis=1), np.exp(self.transitions), lengths
        )

    def _features(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Extract sparse features as two parallel arrays: vocabulary indices and feature ids."""
        # Wrap each word in boundary markers, so that n-grams containing a marker are its prefixes and suffixes.
        vocab = words.vocabulary.to_numpy(zero_copy_only=False)
        codes = code_points(
            "".join(["<", "><".join(vocab), ">"]) if len(vocab) else ""
        ).astype(np.uint64)
        sizes = pc.utf8_length(words.vocabulary).to_numpy() + 2
        offsets = sizes_to_offsets(sizes)
        char_to_word = np.repeat(np.arange(len(sizes)), sizes)
        word_ids = []
        feature_ids = []
        hashes = np.zeros(len(codes) + 1, np.uint64)
        for n in range(1, _MAX_AFFIX_LENGTH + 2):
            hashes = extend_hashes(hashes[:-1], codes[n - 1 :])
            if n <= _MAX_NGRAM_LENGTH:
                positions = np.flatnonzero(
                    char_to_word[: len(hashes)] == char_to_word[n - 1 :]
                )
            else:
                positions = np.concatenate(
                    [offsets[:-1][sizes >= n], offsets[1:][sizes > n] - n]
                )
            word_ids.append(char_to_word[positions])
            feature_ids.append(
                (extend_hashes(hashes[positions], 0) >> (64 - _HASH_BITS)).view(
                    np.int64
                )
            )

        entry_ids = self._lexicon.get_indexer(words.vocabulary_hashes())
        known_word_ids = np.flatnonzero(entry_ids >= 0)
        rows, lexicon_ids = np.nonzero(self._listed[entry_ids[known_word_ids]])
        word_ids += [known_word_ids[rows], known_word_ids]
        feature_ids += [
            2**_HASH_BITS + lexicon_ids,
            2**_HASH_BITS + len(self.weights) + entry_ids[known_word_ids],
        ]
        return np.concatenate(word_ids), np.concatenate(feature_ids)
