"""Pack tokenised documents into training sequences, splitting only documents that exceed the sequence length."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.frames import literal_rows
from outskirts.llm.documents import (
    prepare_for_arrow_udf,
    select_id_and_text,
    checkpoint_with_row_id,
)
from outskirts.llm.linear_grouping import Placement, plan_packing
from outskirts.llm.tokens import (
    ID_TYPE,
    Encoder,
    broadcast_tokenizer,
    load_task_tokenizer,
    tokenizer_file,
)
from outskirts.llm.words import split_batches
from outskirts.operators.joins import join_lookup
from outskirts.operators.ordering import with_global_row_number

DEFAULT_TOKENIZER = "word_bpe_49k.json"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split the result into pieces of ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). Only a document's last piece may be shorter. Null or empty text yields one piece containing
    only ``end_id``. Every input row produces its own pieces, including duplicates and rows with a null id.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, not {capacity}")
    tokenize = partial(
        _tokenize_and_split,
        broadcast_tokenizer(docs.sparkSession, tokenizer_path),
        capacity,
        end_id,
    )
    pieces = prepare_for_arrow_udf(select_id_and_text(docs), "doc_id").mapInArrow(
        tokenize, "doc_id bigint, piece int, ids binary"
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) DIV {ID_TYPE.itemsize} AS length",
        "ids",
    )


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    n_groups: int = 256,
    large_share: float = 1 / 3,
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0, filled contiguously, and hold at most ``capacity`` tokens. Only the length histogram
    is collected to the driver, where :func:`~outskirts.llm.linear_grouping.plan_packing` computes placements by rank
    (see it for ``n_groups`` and ``large_share``). Ranking uses a range sort to avoid skew on frequent lengths.

    Ties in length are broken by row hash, and duplicate rows are placed separately. Existing ``sequence_id`` and
    ``offset`` columns are replaced. Empty input gives empty output. Lengths outside 1 to ``capacity`` raise an error.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = checkpoint_with_row_id(
        pieces.selectExpr(
            "struct(*) AS row", "bigint(length) AS length", "xxhash64(*) AS draw"
        )
    )
    valid_length = F.expr(f"if(length BETWEEN 1 AND {capacity}, length, NULL)")
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} rows have a length outside 1 to {capacity}"
        )
    placements = plan_packing(histogram, capacity, n_groups, large_share)
    plan = literal_rows(
        pieces.sparkSession,
        placements,
        ", ".join(f"{name} bigint" for name in Placement._fields),
    )

    ranked, _ = with_global_row_number(
        rows.withColumn("room", capacity - F.col("length")), ["room", "draw", "serial"]
    )
    return (
        join_lookup(ranked, plan, ["length"], at_most=len(placements))
        .withColumn("place", F.expr("position - 1 - first_rank"))
        .filter("place >= 0 AND place < n_items")
        .selectExpr(
            "row.*",
            "first_bin + place DIV per_bin AS sequence_id",
            "first_offset + place % per_bin * length AS offset",
        )
    )


def packing_manifest(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Pack the output of :func:`tokenize_into_pieces`, replacing ``ids`` with the checksum ``ids_crc32``.

    Token ids are never shuffled. The manifest is sufficient for a data loader that tokenises on read.
    """
    pieces = tokenize_into_pieces(
        docs, tokenizer_path or tokenizer_file(DEFAULT_TOKENIZER), capacity, end_id
    )
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces from :func:`tokenize_into_pieces` into one row per sequence.

    Returns ``sequence_id``, ``length``, the unpadded ``ids``, and the pieces' ``doc_ids`` and ``offsets``, which a
    trainer uses to build attention masks.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts.ids, X'', (head, ids) -> concat(head, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _tokenize_and_split(
    tokenizer: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = Encoder(load_task_tokenizer(tokenizer))
    end_token = np.array(end_id, ID_TYPE).tobytes()
    bytes_per_piece = capacity * ID_TYPE.itemsize
    for batch in split_batches(batches):
        encoded_docs = (ids + end_token for ids in encode(batch["text"]))
        pieces = [
            (row_index, piece_index, ids[start : start + bytes_per_piece])
            for row_index, ids in enumerate(encoded_docs)
            for piece_index, start in enumerate(range(0, len(ids), bytes_per_piece))
        ]
        row_indices, piece_indices, ids = zip(*pieces)
        columns = [
            batch["doc_id"].take(list(row_indices)),
            pa.array(piece_indices, pa.int32()),
            pa.array(ids, pa.binary()),
        ]
        yield pa.record_batch(columns, names=["doc_id", "piece", "ids"])
