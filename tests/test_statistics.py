"""Test quantiles, summary statistics, IQR bounds and sigma rules against NumPy and known results."""

import numpy as np
import pytest

from outskirts.operators import fences, missing, sigma
from outskirts.operators.charts import box_stats, kernel_density, scatter_bins
from outskirts.operators.frequency import (
    conditional_probabilities,
    count_matrix,
    top_values,
)
from outskirts.operators.profile import (
    describe_categories,
    describe_numbers,
    get_first_rows,
)
from outskirts.operators.quantiles import exact_quantiles
from outskirts.operators.scaling import (
    apply_minmax_scaler,
    fit_minmax_scaler,
    minmax_scale,
)
from tests.support import assert_rows_equal

NAN, INF = float("nan"), float("inf")


def test_quantiles_match_numpy(table, either_method):
    rng = np.random.default_rng(1)
    groups = {
        "normal": rng.normal(size=3001),
        "wild tails": rng.normal(size=2000) * 10.0 ** rng.integers(-8, 9, 2000),
        "one hot value": np.concatenate([np.full(1000, 0.5), rng.random(2000)]),
        "neighbouring doubles": 1 + np.arange(100) * 2.0**-52,
        "constant": np.full(100, -3.0),
        "single": np.array([7.0]),
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    rows += [
        ("normal", None),
        ("normal", NAN),
        ("normal", -INF),
        ("nothing", NAN),
        (None, 1.0),
    ]
    probabilities = {"least": 0, "q1": 0.25, "third": 1 / 3, "median": 0.5, "most": 1}
    result = exact_quantiles(
        table(rows, "g string, x double"), ["x"], probabilities, by=["g"]
    )
    expected = [
        (name, "x", *np.quantile(values, list(probabilities.values())))
        for name, values in groups.items()
    ]
    assert_rows_equal(result, expected, absolute=0)


def test_weighted_quantiles_treat_weights_as_frequencies(table, either_method):
    values = np.arange(100.0)
    weights = np.arange(100) % 7 + 1
    result = exact_quantiles(
        table(zip(values, weights), "x double, w bigint"), ["x"], weight="w"
    )
    assert_rows_equal(
        result, [("x", *np.quantile(np.repeat(values, weights), [0.25, 0.5, 0.75]))]
    )


def test_describe_numbers_includes_columns_without_finite_values(table):
    df = table([(1, 5.0, None), (3, NAN, INF)], "`a b` int, one double, none double")
    expected = [
        ("a b", 2, 2.0, 2**0.5, 1.0, 1.5, 2.0, 2.5, 3.0),
        ("one", 1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0),
        ("none", 0, *[None] * 7),
    ]
    assert_rows_equal(describe_numbers(df, df.columns), expected)
    assert_rows_equal(describe_numbers(df.limit(0), ["one"]), [("one", 0, *[None] * 7)])


def test_describe_categories_compares_exact_strings(table):
    df = table(
        [("b", True, None), ("B", True, None), ("", False, None), (None,) * 3],
        "t string, f boolean, e int",
    )
    expected = [("t", 3, 3, "", 1), ("f", 3, 2, "true", 2), ("e", 0, 0, None, None)]
    assert_rows_equal(describe_categories(df, df.columns), expected)


def test_get_first_rows_with_fewer_rows_than_limit(table):
    assert_rows_equal(
        get_first_rows(table([("b", 2), (None, 1)], "v string, k int"), ["k"]),
        [(1, None, 1), (2, "b", 2)],
    )


def test_iqr_bounds_and_outliers(table):
    df = table([(x, None) for x in (1, 2, 3, 4, 100)], "x int, none double")
    assert_rows_equal(
        fences.iqr_bounds(df, df.columns),
        [("x", 1.5, 2.0, 4.0, -1.0, 7.0), ("none", 1.5, *[None] * 4)],
    )
    assert_rows_equal(
        fences.iqr_outliers(df, df.columns), [("x", 1.5, 100.0, -1.0, 7.0, "high")]
    )


def test_iqr_outliers_per_group(table, either_method):
    groups = {
        "on the fence": [-1, 2, 3, 4, 7],
        "no range": [5, 5, 5, 5, 4],
        None: [1, 1, 1, 1, 99],
    }
    df = table(
        [(g, x) for g, values in groups.items() for x in values], "g string, x int"
    )
    assert_rows_equal(
        fences.iqr_outliers(df, ["x"], by=["g"]),
        [("no range", "x", 1.5, 4.0, 5.0, 5.0, "low")],
    )


def test_sigma_rule_uses_inclusive_threshold_and_skips_constant_columns(table):
    df = table([(x, 0.1) for x in (2, 4, 4, 4, 5, 5, 7, 9, None)], "x int, flat double")
    assert_rows_equal(sigma.sigma_outliers(df, df.columns), [("x", 9.0, 2.0)])
    expected = [
        (x, constant, None if x is None else (x - 5) / 2, None)
        for x, constant in df.collect()
    ]
    assert_rows_equal(sigma.with_zscores(df, df.columns), expected)


def test_zscores_per_group(table):
    df = table([("a", 1), ("a", 3), ("b", 5), (None, 9)], "g string, x int")
    expected = [("a", 1, -1.0), ("a", 3, 1.0), ("b", 5, None), (None, 9, None)]
    assert_rows_equal(sigma.with_zscores(df, ["x"], by=["g"]), expected)


def test_sigma_outliers_can_be_restricted_to_normally_distributed_columns(table):
    rng = np.random.default_rng(3)
    values = zip(1e9 + rng.normal(size=2000), rng.exponential(size=2000), [0.1] * 2000)
    df = table(values, "bell double, skewed double, flat double")
    normality = sigma.compute_normality_stats(df, df.columns).selectExpr(
        "measure", "is_normal", "jarque_bera IS NULL"
    )
    assert_rows_equal(
        normality,
        [("bell", True, False), ("skewed", False, False), ("flat", False, True)],
    )
    assert_rows_equal(
        sigma.sigma_outliers(df, df.columns, only_normal=True)
        .select("measure")
        .distinct(),
        [("bell",)],
    )


def test_sigma_clip_matches_numpy_reference(table):
    values = np.concatenate(
        [np.random.default_rng(4).normal(size=500), 10.0 ** np.arange(1, 16, 2), [-40]]
    )
    inliers, iterations = values, 0
    while (
        is_outlier := np.abs(inliers - inliers.mean()) / inliers.std() + 1e-9 >= 3
    ).any():
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    df = table(
        [(x, 9.0 if x == -40 else 1.0, None) for x in values],
        "x double, flat double, none double",
    )
    expected = [
        (
            "x",
            iterations,
            len(inliers),
            len(values) - len(inliers),
            inliers.mean(),
            inliers.std(),
            inliers.min(),
            inliers.max(),
        ),
        ("flat", 1, len(values) - 1, 1, 1.0, 0.0, 1.0, 1.0),
        ("none", 0, 0, 0, None, None, None, None),
    ]
    assert_rows_equal(sigma.sigma_clip(df, df.columns), expected)


def test_merged_moments_match_full_dataset(table):
    values = 1e9 + np.random.default_rng(5).normal(size=300)
    df = table(enumerate(values), "i int, x double")
    first, second, empty = (
        sigma.moments(df.filter(predicate), ["x"])
        for predicate in ("i < 70", "i >= 70", "i < 0")
    )
    expected = [("x", 300, values.mean(), values.std(), values.min(), values.max())]
    assert_rows_equal(
        sigma.merge_moments(first.union(second).union(empty)), expected, absolute=1e-6
    )
    assert_rows_equal(sigma.merge_moments(empty), [("x", 0, None, None, None, None)])


def test_missing_values_are_null_and_nan_only(table):
    df = table([(0.0, ""), (NAN, "x"), (None, None), (INF, "")], "x double, t string")
    assert_rows_equal(missing.nulls_by_column(df), [("x", 2, 0.5), ("t", 1, 0.25)])
    assert_rows_equal(missing.nulls_by_row(df), [(0, 2, 0.0), (1, 1, 0.5), (2, 1, 1.0)])
    assert_rows_equal(
        missing.nulls_by_column(df.limit(0)), [("x", 0, None), ("t", 0, None)]
    )


def test_prune_missing_rounds_half_to_even_and_drops_columns_before_rows(table):
    rows = [
        (1, 1.0, 1),
        (2, 2.0, None),
        (3, NAN, None),
        (4, None, None),
        (None, None, None),
    ]
    pruned = missing.prune_missing(table(rows, "id int, two double, one int"))
    assert_rows_equal(pruned, [(1, 1.0), (2, 2.0), (3, NAN), (4, None)])


def test_median_and_constant_imputation(table):
    df = table(
        [(0.0, None, 2.0), (5.0, None, NAN), (INF, NAN, None)],
        "x double, none double, units double",
    )
    expected = [(0.0, None, 2.0, 0), (5.0, None, 1.0, 1), (2.5, None, 1.0, 2)]
    assert_rows_equal(missing.fill_numbers(df, ["x", "none"], {"units": 1}), expected)


def test_minmax_scaling(table):
    df = table([(10, 3), (20, 3), (30, 3)], "x int, flat int")
    assert_rows_equal(
        minmax_scale(df, df.columns),
        [(10, 3, 0.0, 0.0), (20, 3, 0.5, 0.0), (30, 3, 1.0, 0.0)],
    )
    scaled = apply_minmax_scaler(
        table([(0, 3), (30, 3), (20, 5)], df.schema),
        df.columns,
        fit_minmax_scaler(df, df.columns),
    )
    assert_rows_equal(
        scaled,
        [(0, 3, -0.5, 0.0, True), (30, 3, 1.0, 0.0, False), (20, 5, 0.5, 2.0, True)],
    )


def test_top_values_keep_ties(table, either_method):
    df = table(zip([*"aaabbccd", None, None, None, None]), "v string")
    assert_rows_equal(
        top_values(df, ["v"], k=2),
        [("v", "a", 3, 1), ("v", "b", 2, 2), ("v", "c", 2, 2)],
    )


def test_count_matrix_and_lift(table):
    df = table(
        [("a", 200), ("a", 200), ("a", 404), ("b", 200), ("c", None)],
        "ip string, status int",
    )
    matrix = count_matrix(df, "ip", "status")
    assert matrix.columns == ["ip", "status_200", "status_404"]
    assert_rows_equal(matrix, [("a", 2, 1), ("b", 1, None)])
    expected = [
        ("a", 200, 2, 2 / 3, 0.75, 8 / 9),
        ("a", 404, 1, 1 / 3, 0.25, 4 / 3),
        ("b", 200, 1, 1.0, 0.75, 4 / 3),
    ]
    assert_rows_equal(conditional_probabilities(df, "status", "ip"), expected)


def test_whiskers_are_min_and_max_within_iqr_bounds(table):
    df = table([("g", x) for x in (-1, 2, 3, 4, 100, None)], "g string, x int")
    assert_rows_equal(
        box_stats(df, "x", ["g"]), [("g", 5, 2.0, 3.0, 4.0, -1.0, 4.0, 1)]
    )


def test_kernel_density_matches_brute_force_sum(table, either_method):
    heavy_tailed = np.concatenate(
        [np.random.default_rng(6).integers(0, 300, 2000), [50_000]]
    ).astype(float)
    groups = {"heavy": heavy_tailed, "pair": np.array([1.0, 2.0])}
    expected = []
    for name, values in groups.items():
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        for index, point in enumerate(
            np.linspace(values.min() - 2 * bandwidth, values.max() + 2 * bandwidth, 100)
        ):
            kernel_mean = np.exp(
                -(((point - values) / bandwidth) ** 2) / 2
            ).mean() / np.sqrt(2 * np.pi)
            expected.append(
                (
                    name,
                    index,
                    bandwidth,
                    point,
                    kernel_mean / bandwidth if kernel_mean >= 1e-12 else 0.0,
                )
            )
    rows = (
        [(name, x) for name, values in groups.items() for x in values]
        + [("flat", 1.0)] * 3
        + [("pair", None)]
    )
    assert_rows_equal(
        kernel_density(table(rows, "g string, x double"), "x", ["g"]),
        expected,
        absolute=0,
    )


def test_max_value_falls_in_last_scatter_bin(table):
    df = table(
        [(0.0, 1.0, 0), (0.35, 0.999, -1), (0.01, 0.96, 0)],
        "scaled_x double, scaled_y double, label int",
    )
    assert_rows_equal(
        scatter_bins(df, ["x"], "y", "label"), [("x", 0, 19, 0, 2), ("x", 7, 19, -1, 1)]
    )


def test_invalid_parameters_are_rejected(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(spark.range(1), ["id"], {"q": 25})
    with pytest.raises(ValueError, match="exceed 1"):
        sigma.sigma_clip(spark.range(1), ["id"], 1)


def test_sigma_clip_is_numerically_stable_with_large_offset_and_extreme_outlier(table):
    values = 1e9 + np.arange(50) / 8
    clipped = sigma.sigma_clip(
        table([(x,) for x in [*values, *values, 1e30]], "x double"), ["x"]
    )
    assert_rows_equal(
        clipped, [("x", 1, 100, 1, values.mean(), values.std(), values[0], values[-1])]
    )
