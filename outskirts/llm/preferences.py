"""Build preference training examples from pairs of chosen and rejected conversations.

The common prefix of turns is rendered and tokenised once, as the prompt. Each side's remaining turns form its
completion, with a loss mask that marks the tokens to train on.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.llm.documents import prepare_for_arrow_udf, sanitize_text
from outskirts.llm.tokens import (
    ID_TYPE,
    Encoder,
    broadcast_tokenizer,
    load_task_tokenizer,
    whole_ids,
)
from outskirts.llm.words import sizes_to_offsets, slices_by_size
from outskirts.operators.joins import join_lookup
from outskirts.scratch import checkpointed, checkpoint_with_totals

_SIDES = ("chosen", "rejected")
_SECTIONS = ("prompt", *_SIDES)
_SCHEMA = """
    conv_id bigint, part bigint, usable boolean, n_prompt_turns int, prompt string, chosen string, rejected string,
    prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<boolean>,
    rejected_ids array<int>, rejected_mask array<boolean>"""


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``start``, role, newline, text, ``end``, newline. Defaults to ChatML.

    Both markers are special tokens, added to the vocabulary if missing. Markers inside a text are tokenised as plain
    text to prevent turn injection. The loss mask covers the text and ``end`` token of turns from ``trained_roles``.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_roles: Sequence[str] = ("assistant",)


def build_preference_pairs(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Pair two tables of turns (``conv_id``, ``turn``, ``role``, ``text``) by conversation and turn number.

    The prompt ends before the first turn that differs in role or text, or is missing on one side. Returns ``conv_id``,
    ``part``, ``usable``, ``n_prompt_turns``, the texts ``prompt``, ``chosen`` and ``rejected``, their ``*_ids``, and
    ``chosen_mask`` and ``rejected_mask``. Each pair is one row with part 0, unless its turn numbers reach
    ``turns_per_part``; it is then split into multiple parts, so that no conversation has to fit in a single task.

    A pair is ``usable`` if both completions have a trained turn and no turn is ambiguous. Identical and one-sided
    conversations are therefore returned but not usable. Exact duplicate rows are deduplicated. Conflicting rows make a
    turn ambiguous, and the maximum by (role, text) is rendered. Null text defaults to empty, a null role to ``unknown``
    and a null turn number to -1. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    rows = _combine_sides(chosen, rejected)
    # Use only the key columns to find pairs that fit in one task. Their texts are shuffled once and never checkpointed.
    is_long = f"max(abs(turn DIV {turns_per_part})) > 0"
    has_duplicates = "count(*) / 2 > 1D + max(turn) - min(turn)"
    size_flags = rows.groupBy("pair").agg(
        F.expr(f"{is_long} OR {has_duplicates} AS is_unbounded")
    )
    unbounded_keys, n_unbounded = checkpoint_with_totals(
        size_flags.filter("is_unbounded").select("pair")
    )
    bounded_rows = (
        join_lookup(rows, unbounded_keys, ["pair"], "anti", at_most=n_unbounded)
        if n_unbounded
        else rows
    )
    parts = _align_turns(bounded_rows.repartition("pair"), template, turns_per_part)
    if n_unbounded:
        unbounded_rows = join_lookup(
            rows, unbounded_keys, ["pair"], "semi", at_most=n_unbounded
        )
        parts = parts.unionByName(
            _with_conversation_stats(
                _align_turns(unbounded_rows, template, turns_per_part)
            )
        )
    turns = prepare_for_arrow_udf(parts).selectExpr(
        "pair.conv_id",
        "part",
        "coalesce(last_chosen >= fork AND last_rejected >= fork AND NOT ambiguous, false) AS usable",
        "filter(turns, t -> fork IS NULL OR t.turn < fork).chosen AS prompt_turns",
        *(
            f"filter(turns, t -> t.turn >= fork AND t.{side} IS NOT NULL).{side} AS {side}_turns"
            for side in _SIDES
        ),
    )
    rendered = turns.withColumn("n_prompt_turns", F.size("prompt_turns")).withColumns(
        {
            section: _render_turns(F.col(f"{section}_turns"), template)
            for section in _SECTIONS
        }
    )
    tokenizer = broadcast_tokenizer(
        chosen.sparkSession, tokenizer_path, [template.start, template.end]
    )
    return rendered.mapInArrow(partial(_with_tokens, tokenizer, template), _SCHEMA)


def _combine_sides(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Union both sides into rows of ``pair``, ``turn`` and a (role, text) struct named after the source side."""
    role = F.when(F.col("role").isNull(), "unknown").otherwise(sanitize_text("role"))
    left, right = (
        turns.select(
            F.struct(F.col("conv_id").cast("bigint").alias("conv_id")).alias("pair"),
            F.coalesce(F.col("turn").cast("bigint"), F.lit(-1)).alias("turn"),
            F.struct(role.alias("role"), sanitize_text().alias("text")).alias(side),
        )
        for side, turns in zip(_SIDES, (chosen, rejected))
    )
    return left.unionByName(right, allowMissingColumns=True)


def _align_turns(
    rows: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Align turns per ``pair`` and ``part``, and find the first divergent turn and each side's last trained turn."""
    hashes = [F.when(F.col(side).isNotNull(), F.xxhash64(side)) for side in _SIDES]
    is_ambiguous = F.greatest(
        *(F.min(side_hash) != F.max(side_hash) for side_hash in hashes)
    )
    is_trained = {
        side: F.col(f"{side}.role").isin(list(template.trained_roles))
        for side in _SIDES
    }
    return (
        rows.groupBy("pair", "turn")
        .agg(
            *(F.max(side).alias(side) for side in _SIDES),
            is_ambiguous.alias("ambiguous"),
        )
        .groupBy("pair", F.expr(f"turn DIV {turns_per_part} AS part"))
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", *_SIDES))).alias("turns"),
            F.expr("min(if(chosen <=> rejected, NULL, turn)) AS fork"),
            F.bool_or("ambiguous").alias("ambiguous"),
            *(
                F.max(F.when(is_trained[side], F.col("turn"))).alias(f"last_{side}")
                for side in _SIDES
            ),
        )
    )


def _with_conversation_stats(parts: DataFrame) -> DataFrame:
    """Replace each part's statistics with aggregates over the whole conversation."""
    parts = checkpointed(parts)
    max_aggs = (
        F.max(name).alias(name)
        for name in ("ambiguous", "last_chosen", "last_rejected")
    )
    pair_stats = parts.groupBy("pair").agg(F.min("fork").alias("fork"), *max_aggs)
    return join_lookup(parts.select("pair", "part", "turns"), pair_stats, ["pair"])


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def render(turn: Column) -> Column:
        return F.concat(
            F.lit(template.start),
            turn.role,
            F.lit("\n"),
            turn.text,
            F.lit(f"{template.end}\n"),
        )

    return F.array_join(F.transform(turns, render), "")


class _TurnEncoder:
    """Tokenises each turn independently, so that a prompt's token ids do not depend on its completion."""

    def __init__(self, tokenizer_broadcast: Broadcast, template: ChatTemplate):
        tokenizer = load_task_tokenizer(tokenizer_broadcast)
        tokenizer.encode_special_tokens = True
        self._tokenizer = tokenizer
        self._encode = Encoder(tokenizer)
        self._trained_roles = template.trained_roles
        marker_ids = (
            tokenizer.token_to_id(marker) for marker in (template.start, template.end)
        )
        self._start, self._end = (
            np.array(marker_id, ID_TYPE).tobytes() for marker_id in marker_ids
        )
        (self._line_break,) = whole_ids(tokenizer, ["\n"])

    def __call__(self, turn_lists: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the token ids and loss mask for each list of turns."""
        turns = turn_lists.flatten()
        roles = turns.field("role").to_pylist()
        distinct_roles = list(set(roles))
        headers = dict(
            zip(
                distinct_roles,
                whole_ids(self._tokenizer, [f"{name}\n" for name in distinct_roles]),
            )
        )
        segments, segment_mask = [], []
        for role, text_ids in zip(roles, self._encode(turns.field("text"))):
            segments += [
                self._start + headers[role],
                text_ids + self._end,
                self._line_break,
            ]
            segment_mask += [False, role in self._trained_roles, False]
        sizes = np.array(list(map(len, segments)), np.int64) // ID_TYPE.itemsize
        offsets = sizes_to_offsets(sizes)[
            3 * sizes_to_offsets(turn_lists.value_lengths().to_numpy())
        ]
        ids = np.frombuffer(b"".join(segments), "<i4")
        mask = np.repeat(np.array(segment_mask, bool), sizes)
        return pa.ListArray.from_arrays(offsets, ids), pa.ListArray.from_arrays(
            offsets, mask
        )


def _with_tokens(
    tokenizer: Broadcast, template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = _TurnEncoder(tokenizer, template)
    for batch in batches:
        for row_slice in slices_by_size(
            sum(pc.binary_length(batch[section]).to_numpy() for section in _SECTIONS)
        ):
            pairs = batch[row_slice]
            for section in _SECTIONS:
                ids, mask = encode(pairs[f"{section}_turns"])
                pairs = pairs.drop_columns(f"{section}_turns").append_column(
                    f"{section}_ids", ids
                )
                if section in _SIDES:
                    pairs = pairs.append_column(f"{section}_mask", mask)
            yield pairs
