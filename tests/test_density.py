import weakref

import numpy as np
import pytest

from outskirts import limits
from outskirts.operators.density.components import connected_components
from outskirts.operators.density.dbscan import dbscan
from outskirts.operators.density.model import DensityModel
from outskirts.operators.density.neighbours import (
    _map_rows,
    _split_batch,
    _z_order,
    with_neighbour_distance,
)
from outskirts.operators.density.reports import inlier_outlier_profile
from outskirts.operators.density.space import FeatureSpace
from outskirts.operators.density.touching import find_pairs_within_distance
from outskirts.operators.isolation import flag_top_fraction, with_isolation_score
from outskirts.session import changed_settings
from outskirts.sources.store import Store
from tests import brute_force
from tests.support import assert_rows_equal, rows_of, shuffle_sizes


def make_points_df(table, points: np.ndarray):
    """Return a DataFrame of the points, with their index as ``id``, and the feature column names."""
    features = [f"x{axis}" for axis in range(points.shape[1])]
    schema = ", ".join(["id bigint", *(f"{name} double" for name in features)])
    return (
        table([(index, *point) for index, point in enumerate(points)], schema),
        features,
    )


def diagonal_lines(rng, gap: float, n: int = 400) -> np.ndarray:
    """Generate two dense parallel lines whose cell bounding boxes are closer than any of their points."""
    along = np.concatenate(
        [[0.1], rng.random(n - 1) * 0.3, [0.1], rng.random(n - 1) * 0.3]
    )
    across = np.repeat([0, gap], n)
    return np.column_stack([along - across, along + across]) / 2**0.5


def check_dbscan(table, cases: dict, collapse: bool = False) -> None:
    """Run each (points, radius, min_points) case as one group of a single job and compare with brute force."""
    rows, expected = [], []
    for name, (points, radius, min_points) in cases.items():
        labels, is_core = brute_force.dbscan(points, radius, min_points)
        rows += [
            (name, radius, min_points, index, *point)
            for index, point in enumerate(points)
        ]
        expected += zip(
            [name] * len(points), range(len(points)), labels.tolist(), is_core.tolist()
        )
    features = [f"x{axis}" for axis in range(len(rows[0]) - 4)]
    schema = ", ".join(
        [
            "name string, eps double, minimum int, id int",
            *(f"{f} double" for f in features),
        ]
    )
    group_cols = ["name", "eps", "minimum"]
    clustering = dbscan(
        table(rows, schema).repartition(3),
        features,
        ["id"],
        "eps",
        "minimum",
        group_cols,
        collapse,
    )
    assert_rows_equal(
        clustering.rows().select("name", "id", "label", "is_core"), expected
    )
    assert sum(row.n_rows for row in clustering.sizes().collect()) == len(rows)


def plane_cases() -> dict:
    rng = np.random.default_rng(9)
    x_coords = np.array([0, 1, 2, 4, 8, 12, 14, 15, 16, 40.0])
    blobs = rng.permutation(
        rng.random((8, 2)).repeat(80, axis=0) + rng.normal(0, 0.04, (640, 2))
    )
    bridged_lines = np.concatenate(
        [diagonal_lines(rng, 0.1001), diagonal_lines(rng, 0.1, 1)]
    )
    return {
        "border between two clusters": (
            np.column_stack([x_coords, x_coords * 0]),
            4.0,
            4,
        ),
        "twenty copies": (np.ones((20, 2)), 0.1, 20),
        "nineteen copies": (np.ones((19, 2)), 0.1, 20),
        "blobs": (blobs, 0.05, 12),
        "uniform around zero": (rng.uniform(-1, 1, (700, 2)), 0.09, 5),
        "exactly a radius apart": (rng.integers(0, 11, (150, 2)) / 10, 0.1, 7),
        "every point is core": (rng.random((60, 2)), 0.1, 1),
        "near miss": (diagonal_lines(rng, 0.1001), 0.1, 5),
        None: (bridged_lines, 0.1, 5),
    }


@pytest.mark.parametrize("collapse", [False, True])
def test_dbscan_matches_brute_force(table, collapse):
    check_dbscan(table, plane_cases(), collapse)


def test_dbscan_without_broadcast_or_small_graph_optimizations(table, tiny_limits):
    cases = plane_cases()
    check_dbscan(
        table,
        {
            name: cases[name]
            for name in ("border between two clusters", "twenty copies", "blobs")
        },
    )


@pytest.mark.parametrize(("dimensions", "radius"), [(1, 0.004), (3, 0.12), (4, 0.22)])
def test_dbscan_in_other_dimensions(table, dimensions, radius):
    rng = np.random.default_rng(dimensions)
    check_dbscan(table, {"skewed": (rng.random((900, dimensions)) ** 2, radius, 8)})


def test_dbscan_drops_rows_with_null_or_non_finite_features(table):
    df = table([(1, None), (2, float("nan")), (3, float("inf"))], "id int, x double")
    assert_rows_equal(dbscan(df, ["x"], ["id"]).rows(), [])


def test_refinement_finds_set_pairs_within_distance(spark, table):
    rng = np.random.default_rng(10)
    lines = [diagonal_lines(rng, gap, 200) for gap in (0.09999, 0.10001, 0.05, 0.5)]
    points = [
        (2 * n + i // 200, list(point))
        for n, line in enumerate(lines)
        for i, point in enumerate(line)
    ]
    pairs_df = table(
        [(2 * n, 2 * n + 1, 0.01) for n in range(4)], "a bigint, b bigint, reach double"
    )
    with changed_settings(spark, {limits.TASK_ROWS: 100}):
        result_df = find_pairs_within_distance(
            pairs_df,
            table(points, "set bigint, point array<double>"),
            FeatureSpace(["x", "y"]),
        )
    assert_rows_equal(result_df, [(0, 1), (4, 5)])


@pytest.mark.parametrize("task_rows", [40, 10_000])
def test_connected_components_of_chain_star_and_self_loop(spark, table, task_rows):
    chain = np.random.default_rng(11).permutation(300).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((-1, -leaf) for leaf in range(2, 200)),
        (999, 999),
    ]
    with changed_settings(spark, {limits.TASK_ROWS: task_rows}):
        components_df = connected_components(table(edges, "a bigint, b bigint"))
    nodes_by_component = {}
    for node, component in rows_of(components_df):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(-199, 0)),
        list(range(300)),
        [999],
    ]


@pytest.mark.parametrize(("k", "task_rows"), [(20, 10_000), (7, 5)])
def test_neighbour_distance_matches_brute_force(spark, table, k, task_rows):
    rng = np.random.default_rng(12)
    duplicates = rng.random((6, 3)).repeat([2, 6, 7, 19, 20, 700], axis=0)
    points = np.concatenate(
        [
            rng.lognormal(size=(1500, 3)),
            rng.integers(0, 4, (200, 3)),
            duplicates,
            [[-500] * 3],
        ]
    )
    df, features = make_points_df(table, points)
    with changed_settings(spark, {limits.TASK_ROWS: task_rows}):
        result_df = with_neighbour_distance(df, features, k).select(
            "id", "neighbour_distance"
        )
    assert_rows_equal(
        result_df,
        enumerate(np.sort(brute_force.pairwise_distances(points, points))[:, k - 1]),
    )


def test_neighbour_distance_handles_invalid_duplicate_and_empty_input(
    table, either_method
):
    rows = [
        (1, 0.0, 0),
        (1, -0.0, 0),
        (None, 3.0, 4),
        (2, None, 1),
        (3, np.nan, 1),
        (4, np.inf, 1),
        (5, 1.0, None),
    ]
    df = table(rows, "id int, x double, y int")
    result_df = with_neighbour_distance(df, ["x", "y"], 2).select(
        "id", "neighbour_distance"
    )
    assert_rows_equal(result_df, [(1, 0.0), (1, 0.0), (None, 5.0)])
    assert_rows_equal(with_neighbour_distance(df.filter("id > 1"), ["x", "y"], 2), [])


def test_bigints_that_cast_to_same_double_have_zero_distance(table):
    df = table([(2**60,), (2**60 + 1,)], "x bigint")
    assert_rows_equal(
        with_neighbour_distance(df, ["x"], 2), [(2**60, 0.0), (2**60 + 1, 0.0)]
    )


def test_neighbour_search_shuffles_fewer_than_k_distances_per_point(table, checkpoints):
    n, k = 10_000, 50
    df, features = make_points_df(table, np.random.default_rng(16).random((n, 2)))
    with_neighbour_distance(df, features, k)
    assert 0 < sum(shuffle_sizes(*checkpoints)) < n * k * 8


def test_z_order_discontinuity_does_not_inflate_probe_shuffle(table, checkpoints):
    n = 50_000
    df, features = make_points_df(
        table, np.random.default_rng(17).lognormal(size=(n, 2))
    )
    with_neighbour_distance(df, features, 5)
    # A point takes 24 bytes. It is shuffled twice with its tile, once per probe visit, and once per routing target.
    assert 0 < sum(shuffle_sizes(checkpoints[-1])) < 5 * n * 24


def test_unbounded_probe_visits_only_adjacent_children():
    children = np.arange(64)
    lower_bounds = np.arange(64.0)

    def get_visited_children(x: float) -> list[int]:
        return [
            row[0]
            for row in _split_batch(
                63,
                0,
                np.array([x]),
                np.array([np.inf]),
                children,
                lower_bounds,
                lower_bounds + 0.5,
            )
        ]

    assert get_visited_children(10.75) == [10, 11]
    # The last child may hold too few points.
    assert get_visited_children(99) == [62, 63]


def test_neighbour_search_streams_large_partition_in_small_arrow_batches(
    spark, monkeypatch
):
    grid_df = spark.range(100_000).selectExpr("id % 400 AS x", "id DIV 400 AS y")
    original_map_in_arrow = type(grid_df).mapInArrow

    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 2**21:
                raise MemoryError(f"{batch.nbytes} bytes at once")
            yield batch

    def patched_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df,
            lambda batches: check_batch_sizes(func(check_batch_sizes(batches))),
            schema,
        )

    monkeypatch.setattr(type(grid_df), "mapInArrow", patched_map_in_arrow)
    batch_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with changed_settings(
        spark, {"spark.sql.shuffle.partitions": 1, batch_bytes_key: "64m"}
    ):
        result_df = with_neighbour_distance(grid_df, ["x", "y"], 3)
        assert_rows_equal(
            result_df.groupBy("neighbour_distance").count(), [(1.0, 100_000)]
        )
        assert spark.conf.get(batch_bytes_key) == "64m"


def test_map_rows_streams_fan_out_results(spark):
    def fan_out(_):
        live_arrays = weakref.WeakValueDictionary()
        for index in range(65):
            live_arrays[index] = values = np.zeros(2**16)
            yield index, len(live_arrays), values

    result_df = _map_rows(
        spark.range(1), fan_out, "number int, n_alive int, values array<double>"
    )
    assert_rows_equal(
        result_df.selectExpr("number", "n_alive <= 8", "size(values)"),
        [(n, True, 2**16) for n in range(65)],
    )


def test_z_order_interleaves_coordinate_bits(table):
    cells = [
        tuple(cell)
        for cell in np.random.default_rng(15).integers(0, 2**30, (200, 3)).tolist()
    ]
    cells += [(x % 64, y % 64, z % 64) for x, y, z in cells]
    sorted_df = table(cells, "x bigint, y bigint, z bigint").orderBy(
        *_z_order(["x", "y", "z"]).values()
    )
    expected = sorted(
        cells,
        key=lambda cell: list(zip(*(f"{value:030b}" for value in reversed(cell)))),
    )
    assert sorted_df.collect() == expected


def test_neighbour_distance_is_null_with_fewer_than_k_rows(table):
    df, features = make_points_df(table, np.array([[0.0], [0.0], [1.0]]))
    assert_rows_equal(
        with_neighbour_distance(df, features, 4).select("neighbour_distance"),
        [(None,)] * 3,
    )


def test_reloaded_model_predicts_lowest_core_neighbour_label(spark, table, tmp_path):
    rng = np.random.default_rng(13)
    centres = np.array([[0, 0], [11, 0], [0, 11], [60, 60]]).repeat(150, axis=0)
    train = rng.permutation(centres + rng.normal(0, 1.2, centres.shape))
    test = np.concatenate(
        [rng.uniform(-10, 20, (1500, 2)), train[:50], [[1e150, 0], [60, 66]]]
    )
    labels, is_core = brute_force.dbscan(brute_force.scale(train, train), 0.06, 20)
    in_radius = (
        brute_force.pairwise_distances(
            brute_force.scale(test, train), brute_force.scale(train[is_core], train)
        )
        <= 0.06
    )
    candidates = [set(labels[is_core][row].tolist()) for row in in_radius]
    assert any(len(label_set) > 1 for label_set in candidates)

    store, (train_df, features) = Store(spark, str(tmp_path)), make_points_df(
        table, train
    )
    store.publish(
        DensityModel.fit(train_df, features, ["id"], radius=0.06).to_table(),
        partition_by=["part"],
    )
    predictions_df = DensityModel.from_table(store.read()).predict(
        make_points_df(table, test)[0]
    )
    assert_rows_equal(
        predictions_df.select("id", "label"),
        enumerate(min(label_set, default=-1) for label_set in candidates),
    )


@pytest.mark.parametrize(("all_clusters", "inliers"), [(False, 1), (True, 2)])
def test_inliers_are_first_cluster_unless_all_clusters_is_set(
    table, all_clusters, inliers
):
    profile_df = inlier_outlier_profile(
        table([(1, 0), (3, 1)], "x int, label int"), ["x"], all_clusters
    )
    assert_rows_equal(
        profile_df.select("segment", "n"),
        [("population", 2), ("inliers", inliers), ("outliers", 0)],
    )


def test_isolation_detects_injected_outliers_regardless_of_partitioning(table):
    rng = np.random.default_rng(14)
    outliers = rng.choice([-1, 1], (10, 4)) * rng.uniform(6, 9, (10, 4))
    df, features = make_points_df(
        table, np.concatenate([outliers, np.zeros((30, 4)), rng.normal(size=(960, 4))])
    )
    scored_df = with_isolation_score(df, features).select("id", "score")
    assert rows_of(
        with_isolation_score(df.repartition(3), features).select("id", "score")
    ) == rows_of(scored_df)
    actual = rows_of(flag_top_fraction(scored_df, "score", 0.01))
    assert [row_id for row_id, _, is_outlier in actual if is_outlier] == list(range(10))
    assert len({score for _, score, _ in actual[10:40]}) == 1
    assert all(0 < score < 1 for _, score, _ in actual)


@pytest.mark.parametrize("n", [0, 1, 5])
def test_identical_rows_tie_on_isolation_score_and_are_all_flagged(table, n):
    df, features = make_points_df(table, np.ones((n, 2)))
    actual = rows_of(
        flag_top_fraction(with_isolation_score(df, features), "score", 0.01)
    )
    assert len(actual) == n and all(
        0 <= score <= 1 and is_outlier for *_, score, is_outlier in actual
    )
