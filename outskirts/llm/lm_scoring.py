"""Score documents by their cross-entropy difference under two language models (Moore and Lewis, 2010).

A target bigram model is fitted on the target documents and a background model on all documents. To keep them
comparable, they share a vocabulary and smoothing method, and the background counts are scaled to the target's size.
With ``c`` for those counts and ``u`` for their add-one smoothed unigram probability,

    P(word | previous) = (c(previous, word) + prior_weight * u(word)) / (c(previous) + prior_weight)

The vocabulary and bigram table grow with the corpus, so they stay distributed. The most frequent entries, which nearly
every block of texts needs, are broadcast. The rest are joined to the blocks, so no counts are dropped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.llm.documents import prepare_for_arrow_udf, select_id_and_text
from outskirts.llm.models import broadcast_model
from outskirts.llm.tallies import (
    CountSpec,
    iter_blocks,
    compress_integers,
    with_global_counts,
    decompress_integers,
)
from outskirts.llm.words import (
    SLICE_BYTES,
    TokenizedTexts,
    split_on_whitespace,
    split_batches,
)
from outskirts.scratch import checkpoint_with_totals

_MODELS = ("target", "background")
_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, in_target array<boolean>, hashes binary, ids binary, bounds binary,"
    " n_distinct bigint, n_tokens bigint"
)

# Each model's row in the count arrays. Token counts have two more rows, in the same order, for end-of-text counts.
_MODEL_ROW_INDEX = {"background": 0, "target": 1}

# A bigram key packs two token ids. The lowest id is reserved for unknown tokens and the highest for start-of-text.
_ID_BITS = 32
_START_TOKEN_ID = 2**_ID_BITS - 1


@dataclass(frozen=True)
class BigramConfig:
    """Settings shared by the target and background models.

    Text is split on whitespace without normalization, so case and punctuation matter. Tokens that occur at least
    ``min_count`` times in the corpus form the vocabulary; the rest map to a single unknown token. At most
    ``broadcast_tokens`` tokens and ``broadcast_bigrams`` bigrams are broadcast; these limits do not affect the result.
    """

    broadcast_tokens: int = 32_000
    min_count: int = 5
    prior_weight: float = 200.0
    broadcast_bigrams: int = 1_000_000


def cross_entropy_difference(
    docs: DataFrame, is_target: Column, config: BigramConfig = BigramConfig()
) -> DataFrame:
    """Return ``doc_id``, ``in_target``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` for each row.

    Losses are in nats per token over the full text. The score is the target loss minus the background loss, so lower
    means more similar to the target. Scoring is leave-one-out: a row's own bigrams are excluded from the counts to
    prevent leakage. A null ``is_target`` is treated as false. Texts that are null or have no tokens get null losses and
    score. Duplicate rows are counted and returned once per occurrence. With no target rows, both models are uniform.
    """
    spark = docs.sparkSession
    texts = prepare_for_arrow_udf(
        select_id_and_text(
            docs, F.coalesce(is_target, F.lit(False)).alias("in_target")
        ),
        "doc_id",
    )
    blocks = texts.mapInArrow(_tokenize_blocks, _BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )
    blocks, _, n_distinct, n_tokens = checkpoint_with_totals(
        blocks, "n_distinct", "n_tokens"
    )

    count_spec = CountSpec(
        "tokens",
        _count_tokens,
        4,
        config.broadcast_tokens,
        config.min_count,
        with_ids=True,
    )
    blocks, tokens = with_global_counts(blocks, count_spec, n_distinct)
    tokens = broadcast_model(spark, tokens)
    count_spec = CountSpec(
        "bigrams", partial(_count_bigrams, tokens), 2, config.broadcast_bigrams
    )
    blocks, bigrams = with_global_counts(blocks, count_spec, n_tokens)

    loss_fn = partial(
        _total_losses, tokens, broadcast_model(spark, bigrams), config.prior_weight
    )
    mean_losses = (f"try_divide({name}, n_tokens) AS {name}_loss" for name in _MODELS)
    return (
        blocks.mapInArrow(
            loss_fn,
            "doc_id bigint, in_target boolean, n_tokens bigint, background double, target double",
        )
        .selectExpr("doc_id", "in_target", "n_tokens", *mean_losses)
        .withColumn("score", F.col("target_loss") - F.col("background_loss"))
    )


def _tokenize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize texts in blocks, yielding one row of compressed tokens per block."""
    for batch in split_batches(batches, 2 * SLICE_BYTES):
        words = split_on_whitespace(batch["text"])
        yield pa.record_batch(
            {
                "doc_ids": pa.array(
                    [batch["doc_id"].to_pylist()], pa.list_(pa.int64())
                ),
                "in_target": [batch["in_target"].to_pylist()],
                "hashes": [compress_integers(words.vocabulary_hashes().view(np.int64))],
                "ids": [compress_integers(words.ids)],
                "bounds": [compress_integers(words.bounds)],
                "n_distinct": [len(words.vocabulary)],
                "n_tokens": [len(words.ids)],
            }
        )


def _decode_block_tokens(block: dict) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the block's tokens, with a hashed vocabulary, and a mask of the tokens that belong to target texts."""
    hashes, ids, bounds = (
        decompress_integers(block[name])[0] for name in ("hashes", "ids", "bounds")
    )
    words = TokenizedTexts(pa.array(hashes), ids, bounds)
    return words, np.repeat(block["in_target"], words.counts)


def _index_bigrams(
    words: TokenizedTexts, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct bigram keys and each token's index into them. ``ids`` holds one id per token."""
    if ids.max(initial=0) >= _START_TOKEN_ID:
        raise OverflowError(f"The known tokens need ids of more than {_ID_BITS} bits")
    return np.unique(
        words.previous(ids, _START_TOKEN_ID) << _ID_BITS | ids, return_inverse=True
    )


def _count_tokens(block: dict) -> tuple[np.ndarray, np.ndarray]:
    words, in_target = _decode_block_tokens(block)
    end_indices = words.bounds[1:][words.counts > 0] - 1
    subsets = (
        words.ids,
        words.ids[in_target],
        words.ids[end_indices],
        words.ids[end_indices[in_target[end_indices]]],
    )
    return words.vocabulary.to_numpy(), np.array(
        [np.bincount(ids, minlength=len(words.vocabulary)) for ids in subsets]
    )


def _count_bigrams(tokens: Broadcast, block: dict) -> tuple[np.ndarray, np.ndarray]:
    words, in_target = _decode_block_tokens(block)
    keys, indices = _index_bigrams(
        words, tokens.value.totals(block, words.vocabulary.to_numpy())[-1][words.ids]
    )
    return keys, np.array(
        [
            np.bincount(subset, minlength=len(keys))
            for subset in (indices, indices[in_target])
        ]
    )


def _count_within_document(words: TokenizedTexts, values: np.ndarray) -> np.ndarray:
    """For each token, count the tokens in its document that have the same value."""
    groups, _ = pd.factorize(words.owners << _ID_BITS | values)
    return np.bincount(groups)[groups]


def _total_losses(
    tokens: Broadcast,
    bigrams: Broadcast,
    prior_weight: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each text's negative log-likelihood under both models, summed over its tokens."""
    vocabulary = tokens.value
    corpus_sizes, n_texts = (vocabulary.known + vocabulary.unknown).reshape(2, -1)
    target_size = corpus_sizes[_MODEL_ROW_INDEX["target"]]
    for block in iter_blocks(batches):
        words, in_target = _decode_block_tokens(block)
        totals = vocabulary.totals(block, words.vocabulary.to_numpy())
        token_counts, end_counts = np.split(
            np.where(totals[-1] > 0, totals[:-1], vocabulary.unknown[:, None]), 2
        )
        ids = totals[-1][words.ids]
        keys, indices = _index_bigrams(words, ids)
        bigram_counts = bigrams.value.totals(block, keys)
        doc_bigrams = _count_within_document(words, indices)
        doc_contexts = _count_within_document(
            words, words.previous(ids, _START_TOKEN_ID)
        )

        doc_ids = pa.array(block["doc_ids"], pa.int64())
        result = {
            "doc_id": doc_ids,
            "in_target": block["in_target"],
            "n_tokens": words.counts,
        }
        for (name, row), in_model in zip(_MODEL_ROW_INDEX.items(), (1, in_target)):
            scale = target_size / max(corpus_sizes[row], 1)
            priors = (
                prior_weight
                * (scale * token_counts[row] + 1)
                / (target_size + vocabulary.n_known + 1)
            )
            context_counts = words.previous(
                (token_counts[row] - end_counts[row])[words.ids], n_texts[row]
            )
            numerator = priors[words.ids] + scale * (
                bigram_counts[row][indices] - in_model * doc_bigrams
            )
            denominator = prior_weight + scale * (
                context_counts - in_model * doc_contexts
            )
            result[name] = words.totals(np.log(denominator / numerator))
        yield pa.record_batch(result)
