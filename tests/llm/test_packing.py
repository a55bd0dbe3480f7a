import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from outskirts.llm import jobs
from outskirts.llm.linear_grouping import plan_packing
from outskirts.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    pack,
    tokenize_into_pieces,
)
from outskirts.llm.tokens import Encoder, tokenizer_file
from tests.llm.brute_force import count_best_fit_bins
from tests.llm.corpus import DOCS_SCHEMA, random_text, with_clashing_columns
from tests.support import assert_rows_equal, dirty_data_dir, rows_of

FRAGMENTS = [
    *" \n\t\x1c\xa0.,!'<=>|1aAéİΣ你😀̸́",
    "'s",
    "'LL",
    "Word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(DEFAULT_TOKENIZER))


def encode_to_bytes(tokenizer: Tokenizer, text: str | None, *extra_ids: int) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *extra_ids], "<u4"
    ).tobytes()


def count_gapless_bins(placements, capacity: int) -> int:
    bin_loads = defaultdict(int)
    for bin_id, offset, length in sorted(placements):
        assert offset == bin_loads[bin_id] and offset + length <= capacity
        bin_loads[bin_id] += length
    assert sorted(bin_loads) == list(range(len(bin_loads)))
    return len(bin_loads)


def count_planned_bins(
    lengths, capacity: int, n_groups: int, large_share: float
) -> int:
    length_by_rank, placements = {}, []
    for run in plan_packing(Counter(lengths), capacity, n_groups, large_share):
        for item in range(run.n_items):
            length_by_rank[run.first_rank + item] = run.length
            bin_index, slot = divmod(item, run.per_bin)
            placements.append(
                (
                    run.first_bin + bin_index,
                    run.first_offset + slot * run.length,
                    run.length,
                )
            )
    assert len(placements) == len(lengths) and length_by_rank == dict(
        enumerate(sorted(lengths, reverse=True))
    )
    return count_gapless_bins(placements, capacity)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name):
    reference = Tokenizer.from_file(tokenizer_file(name))
    encode = Encoder(reference)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
                "".join
            )
        )
    )
    @example(["İ. aİ! \u0958. \U00031350! Word'. <|endoftext|>."])
    def check(texts):
        assert encode(pa.array(texts, pa.string())) == [
            encode_to_bytes(reference, text) for text in texts
        ]

    check()


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 60), max_size=200),
    st.integers(1, 20),
    st.sampled_from([0, 0.1, 1 / 3, 1]),
)
def test_plan_assigns_each_item_exactly_once(lengths, n_groups, large_share):
    assert count_planned_bins(lengths * 3, 60, n_groups, large_share) >= math.ceil(
        3 * sum(lengths) / 60
    )


def test_plan_uses_fewer_bins_than_best_fit_on_adversarial_input():
    lengths = [51, 27, 26] * 60 + [23] * 120
    assert (
        count_planned_bins(lengths, 100, 5, 0.2),
        count_best_fit_bins(lengths, 100),
    ) == (90, 110)


def test_trillion_item_plan_is_compact_with_high_bin_utilization():
    rng = random.Random(0)
    histogram = Counter(
        min(2048, 1 + int(rng.lognormvariate(6.3, 0.9))) for _ in range(100_000)
    )
    plan = plan_packing(
        {length: count * 10**7 for length, count in histogram.items()}, 2048, 256, 1 / 3
    )
    n_bins = max(run.first_bin + run.n_items // run.per_bin for run in plan)
    assert len(plan) < 20_000 and sum(run.n_items for run in plan) == 10**12
    assert sum(run.length * run.n_items for run in plan) > 0.998 * 2048 * n_bins


def test_job_splits_and_packs_all_documents(spark, tokenizer):
    expected = []
    for doc_id, text in rows_of(
        spark.read.parquet(f"{dirty_data_dir()}/documents.parquet").select(
            "doc_id", "text"
        )
    ):
        ids = encode_to_bytes(tokenizer, text, 0)
        pieces = [
            ids[start : start + 4 * 2048] for start in range(0, len(ids), 4 * 2048)
        ]
        expected += [
            (doc_id, n, 2048 * n, len(piece) // 4, zlib.crc32(piece))
            for n, piece in enumerate(pieces)
        ]
    packed = jobs.sequence_packing(spark, dirty_data_dir()).toArrow()
    assert packed.column_names == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert_rows_equal(packed.select(range(5)), expected)
    n_sequences = count_gapless_bins(
        rows_of(packed.select(["sequence_id", "offset", "length"])), 2048
    )
    assert n_sequences <= 1.005 * sum(row[3] for row in expected) / 2048


def test_edge_case_rows_round_trip_through_packed_sequences(
    table, tokenizer, either_method
):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, random_text(0, 30_000)),
        (None, "b c"),
    ]
    rows += [(6, "same")] * 70
    pieces = tokenize_into_pieces(
        with_clashing_columns(table(rows, DOCS_SCHEMA)),
        tokenizer_file(DEFAULT_TOKENIZER),
        64,
        end_id=7,
    )
    actual = Counter()
    for sequence in assemble_sequences(
        pack(with_clashing_columns(pieces), 64)
    ).collect():
        assert len(sequence.ids) == 4 * sequence.length <= 4 * 64
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], sequence.length]
        ):
            actual[doc_id, bytes(sequence.ids[4 * start : 4 * end])] += 1
    encoded = [(doc_id, encode_to_bytes(tokenizer, text, 7)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, ids[n : n + 256])
        for doc_id, ids in encoded
        for n in range(0, len(ids), 256)
    )


def test_pack_rejects_invalid_lengths(table):
    with pytest.raises(ValueError, match="3 rows"):
        pack(table([(0,), (None,), (9,), (8,)], "length int"), 8)
