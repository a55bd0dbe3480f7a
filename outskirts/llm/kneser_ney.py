"""Interpolated Kneser-Ney bigram models for non-toxic and toxic text, with shared backoff counts.

Most rare n-grams occur in only one class by chance, and two independent models would treat each as evidence. Each
class therefore interpolates between its class-specific count and the pooled count, weighted by how significantly the
classes differ on that n-gram. Both models ultimately back off to the pooled continuation counts.

Count arrays have the non-toxic class in column 0 and the toxic class in column 1.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from outskirts.llm.words import TokenizedTexts

_DISCOUNT = 0.75

# The G statistic at which class-specific and pooled counts get equal weight. Corresponds to p = 0.001.
_EVEN_EVIDENCE = 10.83

# Rates within this factor are treated as equal. Otherwise, with enough text, any difference in topic or language would
# be significant.
_TOLERATED_RATIO = 2.0


@dataclass(frozen=True)
class NgramCounts:
    """Unigram and bigram statistics used to estimate the models. Each n-gram is counted once per document.

    Per word: its hash, its document frequency (``documents``), its number of distinct ``predecessors``, and ``n_uses``,
    the total count of its bigrams, including pruned ones. Per retained bigram: the vocabulary indices of its two words,
    its document frequency (``pair_documents``), and its ``variety``, the number of distinct preceding words per
    document. Variety is near 0 if all the bigram's documents copy the same passage, and is at most 1.
    """

    n_documents: np.ndarray
    words: np.ndarray
    documents: np.ndarray
    predecessors: np.ndarray
    n_uses: np.ndarray
    firsts: np.ndarray
    seconds: np.ndarray
    pair_documents: np.ndarray
    variety: np.ndarray


class ClassModels:
    """The non-toxic and toxic bigram models. All out-of-vocabulary words map to the last entry of each array."""

    def __init__(self, counts: NgramCounts):
        # Use the smaller weight: duplicates inflate document frequencies, and one long document inflates predecessor
        # counts.
        class_sizes = counts.predecessors.sum(axis=0)
        weights = np.minimum(
            _class_specific_weight(counts.documents, counts.n_documents),
            _class_specific_weight(counts.predecessors, class_sizes),
        )
        pooled_probs = (
            np.append(counts.predecessors.sum(axis=1), len(counts.words))[:, None] + 1
        )
        pooled_probs = pooled_probs / pooled_probs.sum()
        continuation_counts = _interpolate_counts(
            counts.predecessors, weights, class_sizes
        )
        unigram_probs = np.maximum(continuation_counts - _DISCOUNT, 0) / (
            continuation_counts.sum(axis=0) + 1
        )
        unigram_probs = (
            np.vstack([unigram_probs, [0, 0]])
            + (1 - unigram_probs.sum(axis=0)) * pooled_probs
        )

        effective_counts = counts.pair_documents * counts.variety[:, None]
        weights = np.maximum(
            counts.variety
            * _class_specific_weight(effective_counts, counts.n_documents),
            weights[counts.seconds],
        )
        bigram_counts = _interpolate_counts(counts.pair_documents, weights, class_sizes)
        retained_totals = _sum_per_context(counts.pair_documents, counts).sum(axis=1)
        context_totals = (
            _sum_per_context(bigram_counts, counts)
            + np.maximum(np.append(counts.n_uses, 0) - retained_totals, 1)[:, None]
        )
        bigram_probs = (
            np.maximum(bigram_counts - _DISCOUNT, 0) / context_totals[counts.firsts]
        )
        backoff = 1 - _sum_per_context(bigram_probs, counts)

        self.log_unigram = np.log(unigram_probs)
        self.log_backoff = np.log(backoff)
        self._words = pd.Index(counts.words)
        self._pairs = pd.Index(counts.firsts * len(unigram_probs) + counts.seconds)
        # Log-probability gain of each retained bigram over its backoff estimate.
        self._gain = np.vstack(
            [
                np.log1p(
                    bigram_probs
                    / (backoff[counts.firsts] * unigram_probs[counts.seconds])
                ),
                [0, 0],
            ]
        )

    def log_probabilities(
        self, context_ids: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the per-class log-probability of each word given its context. Both inputs are vocabulary indices."""
        bigram_ids = self._pairs.get_indexer(
            context_ids * len(self.log_unigram) + word_ids
        )
        return (
            self.log_backoff.take(context_ids, 0)
            + self.log_unigram.take(word_ids, 0)
            + self._gain.take(bigram_ids, 0)
        )

    def mean_log_likelihoods(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return the mean log-likelihood per word for each text and class, or 0 for a text with no words."""
        word_ids = (
            self._words.get_indexer(tokens.vocabulary_hashes().view(np.int64))
            % len(self.log_unigram)
        )[tokens.ids]
        log_probs = self.log_probabilities(
            tokens.previous(word_ids, len(self._words)), word_ids
        )
        return tokens.totals(log_probs) / np.maximum(tokens.counts, 1)[:, None]


def _class_specific_weight(counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Return a weight in [0, 1] per row, from a G-test of how far its counts deviate from the class proportions."""
    total = counts.sum(axis=1)
    min_share, max_share = (
        class_sizes[1]
        / max(class_sizes[1] + class_sizes[0] * _TOLERATED_RATIO**power, 1)
        for power in (1, -1)
    )
    expected_toxic = np.clip(counts[:, 1], min_share * total, max_share * total)
    ratios = np.divide(
        counts,
        np.stack([total - expected_toxic, expected_toxic], axis=1),
        out=np.ones(counts.shape),
        where=counts > 0,
    )
    g_statistic = 2 * (counts * np.log(ratios)).sum(axis=1)
    return 1 / (1 + np.exp((_EVEN_EVIDENCE - g_statistic) / 2))


def _interpolate_counts(
    counts: np.ndarray, weights: np.ndarray, class_sizes: np.ndarray
) -> np.ndarray:
    """Scale each class's counts to the combined class size, then interpolate them with the pooled counts."""
    scaled_counts = counts * class_sizes.sum() / np.maximum(class_sizes, 1)
    return (
        weights[:, None] * scaled_counts + ((1 - weights) * counts.sum(axis=1))[:, None]
    )


def _sum_per_context(values: np.ndarray, counts: NgramCounts) -> np.ndarray:
    return np.stack(
        [
            np.bincount(counts.firsts, column, len(counts.words) + 1)
            for column in values.T
        ],
        axis=1,
    )
