"""Exact distance from every row to its k-th nearest neighbour.

Distinct points are sorted along a Z-order curve and split into equal-sized tiles, so dense regions get more
tiles instead of larger ones. A local search in each point's own (``home``) tile gives an upper bound on its
distance. The points are then routed through a tree of tile bounding boxes to only those tiles that could contain
a closer neighbour. Candidates from those tiles are shuffled back to the home tile, where the final distances
are computed. Distance lists are never shuffled.

Query points are routed in batches, as flat arrays of ``probes`` with their upper ``bounds``. Batches are split
but never merged, so they stay small even for a tile that every point queries.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outskirts import limits
from outskirts.functions.sql import quoted
from outskirts.operators.columnwise import filter_finite_rows, nullify_non_finite
from outskirts.operators.density.space import FeatureSpace
from outskirts.operators.joins import join_lookup
from outskirts.operators.ordering import with_global_row_number
from outskirts.operators.scaling import (
    apply_minmax_scaler,
    fit_minmax_scaler,
    scaled_column_names,
)
from outskirts.scratch import checkpointed, checkpoint_with_totals
from outskirts.session import changed_settings

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TILE_POINTS = 512
_FAN_OUT = 64
_BITS_PER_AXIS = 30
# Probes are processed in blocks so that the distance matrix fits in the CPU cache.
_BLOCK_PROBES = 32
# A home tile merges candidates from this many tiles at a time, regardless of how many tiles contribute.
_TILE_BATCH_SIZE = 16
# Approximate size of each Arrow batch sent to or from a Python worker, regardless of partition size.
_TRANSFER_BYTES = 2**20
# Estimated Python object overhead per field, excluding array data.
_OBJECT_BYTES = 128


def with_neighbour_distance(
    df: DataFrame, features: Sequence[str], k: int
) -> DataFrame:
    """Add ``neighbour_distance`` to the rows whose features are all finite.

    A row and its duplicates count as its own neighbours. The distance is null if there are fewer than k rows.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    space = FeatureSpace(features)
    rows = filter_finite_rows(df, features)
    # The whole search runs under this setting, because join_lookup checkpoints the distances.
    with changed_settings(
        df.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": _TRANSFER_BYTES}
    ):
        distances = _knn_distances(rows, space, k)
        return join_lookup(
            rows.selectExpr("*", f"{space.point} AS _point"), distances, ["_point"]
        ).drop("_point")


def _knn_distances(rows: DataFrame, space: FeatureSpace, k: int) -> DataFrame:
    """Compute the ``neighbour_distance`` of each distinct ``_point``."""
    tiles, n_tiles = _build_tiles(
        rows, space, size=max(4 * k, min(_TILE_POINTS, limits.task_rows(rows)))
    )
    home_tiles = tiles.selectExpr("tile AS home", "points", "weights")
    array_fields = ", ".join(
        f"{name} array<double>" for name in ("probes", "bounds", "low", "high")
    )
    local_bounds = checkpointed(
        _map_rows(
            home_tiles,
            partial(_compute_local_bounds, k),
            f"home bigint, {array_fields}",
        )
    )
    routed_probes = _route_probes_to_tiles(local_bounds, tiles, n_tiles, space).join(
        tiles.hint("merge"), "tile"
    )
    remote_candidates = _map_rows(
        routed_probes.select("home", "probes", "bounds", "points", "weights"),
        partial(_find_candidate_neighbours, k),
        "home bigint, points array<double>, weights array<bigint>",
    )
    candidates = (
        home_tiles.selectExpr("*", "true AS is_own")
        .union(remote_candidates.selectExpr("*", "false"))
        .repartition("home")
        .sortWithinPartitions("home", F.desc("is_own"))
        .drop("is_own")
    )
    result_schema = "answers array<struct<point: array<double>, squared: double>>"
    return (
        _map_partitions(
            candidates, partial(_merge_candidate_neighbours, k), result_schema
        )
        .selectExpr("inline(answers)")
        .selectExpr(
            "point AS _point",
            "sqrt(nullif(squared, double('inf'))) AS neighbour_distance",
        )
    )


def _build_tiles(
    rows: DataFrame, space: FeatureSpace, size: int
) -> tuple[DataFrame, int]:
    """Return each ``tile`` with its flattened ``points``, ``weights`` and bounding ``box``, plus the tile count."""
    point_counts = (
        nullify_non_finite(rows, space.features)
        .groupBy(*space.features)
        .agg(F.expr("count(*) AS _weight"))
    )
    scaled_cols = scaled_column_names(space.features)
    points = apply_minmax_scaler(
        point_counts, space.features, fit_minmax_scaler(rows, space.features)
    ).selectExpr(
        f"{space.point} AS point",
        "_weight AS weight",
        *(
            f"bigint({quoted(name)} * {2**_BITS_PER_AXIS - 1}) AS axis{i}"
            for i, name in enumerate(scaled_cols)
        ),
    )
    z_keys = _z_order([f"axis{i}" for i in range(len(scaled_cols))])
    ordered, _ = with_global_row_number(
        points.withColumns(z_keys).select(*z_keys, "point", "weight"),
        [*z_keys, "point"],
    )
    return checkpoint_with_totals(
        ordered.groupBy(F.expr(f"(position - 1) DIV {size} AS tile"))
        .agg(F.expr("collect_list(struct(point, weight)) AS members"), space.box())
        .selectExpr(
            "tile",
            "flatten(members.point) AS points",
            "members.weight AS weights",
            "box",
        )
    )


def _z_order(axes: Sequence[str]) -> dict[str, Column]:
    """Build Z-order sort keys by interleaving the bits of integer coordinates, most significant first."""
    # A lookup table spreads a few bits of one axis at a time, and each key packs as many of these digits as fit.
    bits = min(5, 62 // len(axes))
    spread_bits = (
        sum((value >> bit & 1) << bit * len(axes) for bit in range(bits))
        for value in range(2**bits)
    )
    lookup_table = f"array({', '.join(f'{entry}L' for entry in spread_bits)})"
    digits_per_key = 62 // (bits * len(axes))
    keys = {}
    for digit, shift in enumerate(reversed(range(0, _BITS_PER_AXIS, bits))):
        bit_position = (digits_per_key - 1 - digit % digits_per_key) * bits * len(axes)
        for offset, axis in enumerate(axes):
            entry = f"{lookup_table}[int(shiftright({axis}, {shift}) & {2**bits - 1})]"
            keys.setdefault(f"curve{digit // digits_per_key}", []).append(
                f"shiftleft({entry}, {bit_position + offset})"
            )
    return {name: F.expr(" | ".join(terms)) for name, terms in keys.items()}


def _route_probes_to_tiles(
    batches: DataFrame, tiles: DataFrame, n_tiles: int, space: FeatureSpace
) -> DataFrame:
    """Split the batches at each tree level until each targets one non-home ``tile`` that its probes must search."""
    spans = [1]
    while spans[-1] * _FAN_OUT < n_tiles:
        spans.append(spans[-1] * _FAN_OUT)
    corners = tiles.selectExpr("tile", "explode(array(box.low, box.high)) AS point")
    leaves = batches.selectExpr("home AS child", "struct(low, high) AS box")

    batches = batches.selectExpr(
        f"home DIV {spans[-1] * _FAN_OUT} AS node", "home", "probes", "bounds"
    )
    for span in reversed(spans):
        boxes = (
            leaves
            if span == 1
            else corners.groupBy(F.expr(f"tile DIV {span} AS child")).agg(space.box())
        )
        nodes = boxes.groupBy(F.expr(f"child DIV {_FAN_OUT} AS node")).agg(
            F.expr("collect_list(struct(child, box.low, box.high)) AS children")
        )
        joined = join_lookup(
            batches, nodes, ["node"], at_most=n_tiles // span + 1
        ).selectExpr(
            "home",
            "probes",
            "bounds",
            "children.child",
            "flatten(children.low)",
            "flatten(children.high)",
        )
        schema = "node bigint, home bigint, probes array<double>, bounds array<double>"
        batches = _map_rows(
            joined, partial(_split_batch, (n_tiles - 1) // span), schema
        )
    return batches.where("node != home").withColumnRenamed("node", "tile")


def _map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, passing fields as arguments and array columns as NumPy arrays."""
    return _map_partitions(
        df,
        lambda rows: (output_row for row in rows for output_row in func(*row)),
        schema,
    )


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's row iterator, converting fields as in :func:`_map_rows`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def from_arrow(value: pa.Scalar) -> object:
        return (
            value.values.to_numpy()
            if isinstance(value, pa.ListScalar)
            else value.as_py()
        )

    def to_arrow(values: Sequence, field: pa.Field) -> pa.Array:
        if not pa.types.is_list(field.type):
            return pa.array(values, field.type)
        return _to_list_array(
            pa.concat_arrays(list(map(pa.array, values))), list(map(len, values))
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            tuple(map(from_arrow, row))
            for batch in batches
            for row in zip(*batch.columns)
        )
        for rows in _chunk_rows(func(input_rows)):
            yield pa.record_batch(
                list(map(to_arrow, zip(*rows), arrow_schema)), arrow_schema.names
            )

    return df.toDF(*(f"field{i}" for i in range(len(df.columns)))).mapInArrow(
        process_batches, schema
    )


def _chunk_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group consecutive rows into chunks of about ``_TRANSFER_BYTES``."""
    chunk, chunk_bytes = [], 0
    for row in rows:
        chunk.append(row)
        chunk_bytes += sum(_OBJECT_BYTES + getattr(value, "nbytes", 0) for value in row)
        if chunk_bytes >= _TRANSFER_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _compute_local_bounds(
    k: int, home: int, points: np.ndarray, weights: np.ndarray
) -> Iterator[tuple]:
    """Yield a tile's points as probes, their k-th smallest squared distances within it, and its bounding boxes."""
    probes = points.reshape(len(weights), -1)
    nearest, _ = _search_tile(k, probes, np.full(len(probes), np.inf), probes, weights)
    yield home, points, nearest.max(axis=1), *_split_bounding_boxes(probes)


def _split_bounding_boxes(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split a tile at the largest gap between consecutive points and return both boxes' flat low and high corners.

    The Z-order curve is discontinuous, and one box spanning a jump would match the probes of all tiles in between.
    """
    gaps = np.abs(np.diff(points, axis=0, prepend=points[:1])).sum(axis=1)
    starts = [0, gaps.argmax()]
    return (
        np.minimum.reduceat(points, starts).ravel(),
        np.maximum.reduceat(points, starts).ravel(),
    )


def _split_batch(
    last: int,
    home: int,
    probes: np.ndarray,
    bounds: np.ndarray,
    children: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> Iterator[tuple]:
    """Yield, for each child node, the probes whose distance to one of its bounding boxes is below their bound."""
    probes = probes.reshape(len(bounds), -1)
    low, high = (
        corners.reshape(len(children), -1, probes.shape[1]) for corners in (low, high)
    )
    search_low, search_high = _search_bounding_box(probes, bounds)
    overlaps = ((low <= search_high) & (high >= search_low)).all(axis=2).any(axis=1)
    children, low, high = children[overlaps], low[overlaps], high[overlaps]
    axes = [(x, low[..., [axis]], high[..., [axis]]) for axis, x in enumerate(probes.T)]
    min_sq_dists = sum(np.square(x - x.clip(start, end)) for x, start, end in axes).min(
        axis=1
    )

    # Every child except the last in its level has at least k points, so its farthest corner is also an upper bound.
    # Without it, a probe that is isolated in its home tile would fetch candidates from every tile.
    max_sq_dists = sum(
        np.square(np.maximum(x - start, end - x)) for x, start, end in axes
    ).max(axis=1)
    bounds = np.minimum(
        bounds,
        np.nextafter(
            max_sq_dists[children != last].min(axis=0, initial=np.inf), np.inf
        ),
    )
    for child, probe_mask in zip(children, min_sq_dists < bounds):
        if probe_mask.any():
            yield child, home, probes[probe_mask].ravel(), bounds[probe_mask]


def _find_candidate_neighbours(
    k: int,
    home: int,
    probes: np.ndarray,
    bounds: np.ndarray,
    points: np.ndarray,
    weights: np.ndarray,
) -> Iterator[tuple]:
    """Yield the tile's points that could lower a probe's k-th distance, deduplicated across probes."""
    points = points.reshape(len(weights), -1)
    _, is_candidate = _search_tile(
        k, probes.reshape(len(bounds), -1), bounds, points, weights
    )
    if is_candidate.any():
        yield home, points[is_candidate].ravel(), weights[is_candidate]


def _merge_candidate_neighbours(k: int, candidates: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each home tile's points with their k-th smallest squared distance.

    ``candidates`` must be grouped by home tile, with the tile's own row first.
    """
    for _, tile_rows in groupby(candidates, itemgetter(0)):
        _, points, weights = home_row = next(tile_rows)
        probes, rows = points.reshape(len(weights), -1), chain([home_row], tile_rows)
        nearest = np.full((len(probes), k), np.inf)
        while chunk := [row[1:] for row in islice(rows, _TILE_BATCH_SIZE)]:
            points, weights = map(np.concatenate, zip(*chunk))
            chunk_nearest, _ = _search_tile(
                k, probes, nearest[:, -1], points.reshape(len(weights), -1), weights
            )
            nearest = np.sort(np.hstack([nearest, chunk_nearest]))[:, :k]
        fields = [
            _to_list_array(probes.flatten(), np.full(len(probes), probes.shape[1])),
            nearest.max(axis=1),
        ]
        yield (pa.StructArray.from_arrays(fields, ["point", "squared"]),)


def _search_tile(
    k: int,
    probes: np.ndarray,
    bounds: np.ndarray,
    points: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each probe's k smallest squared distances and a mask of the points at those distances.

    Only distances below a probe's bound are guaranteed to be exact, and only those count towards the mask.
    """
    point_indices = np.arange(len(points)).repeat(weights.clip(max=k))
    axes = points.T.take(point_indices, axis=1)
    nearest = np.full((len(probes), k), np.inf)
    is_candidate = np.full(len(points), False)
    for start in range(0, len(probes), _BLOCK_PROBES):
        block = slice(start, start + _BLOCK_PROBES)
        low, high = _search_bounding_box(probes[block], bounds[block])
        in_box = np.flatnonzero(
            ((axes >= low[:, None]) & (axes <= high[:, None])).all(axis=0)
        )
        sq_dists = sum(
            np.square(probes[block, axis, None] - x[in_box])
            for axis, x in enumerate(axes)
        )
        smallest = np.partition(sq_dists, k - 1)[:, :k] if len(in_box) > k else sq_dists
        nearest[block, : smallest.shape[1]] = np.sort(smallest)
        improves_bound = (sq_dists <= nearest[block, -1:]) & (
            sq_dists < bounds[block, None]
        )
        is_candidate[point_indices[in_box[improves_bound.any(axis=0)]]] = True
    return nearest, is_candidate


def _search_bounding_box(
    probes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the low and high corners of a bounding box that covers every probe's search radius."""
    radii = 1.001 * np.sqrt(bounds)[:, None]
    return (probes - radii).min(axis=0), (probes + radii).max(axis=0)


def _to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
