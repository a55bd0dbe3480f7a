"""Check that approximate jobs stay within their documented error bounds."""

import numpy as np
import pytest

from outskirts.definitions import expand_references
from outskirts.plans.activity.profile import approx_daily_visitors, approx_heavy_hitters
from outskirts.plans.customers.outliers import SPEND_COLUMNS, isolation_scores
from outskirts.plans.measurements.outliers import approx_iqr_bounds
from outskirts.plans.properties.outliers import approx_density_outliers
from outskirts.plans.web.sizes import approx_size_quantiles
from outskirts.sources.tables import read_table
from tests import brute_force
from tests.support import data_dir, rows_of, run_sql


def exact_sql_rows(sql: str, input_dir: str) -> list[tuple]:
    return rows_of(run_sql(expand_references(sql), input_dir))


def assert_rank_error(quartiles, values: np.ndarray, relative_error: float) -> None:
    assert values.min() <= quartiles[0] <= quartiles[1] <= quartiles[2] <= values.max()
    for p, estimate in zip((0.25, 0.5, 0.75), quartiles):
        assert (values < estimate).sum() <= (p + relative_error) * len(values) + 1
        assert (values <= estimate).sum() >= (p - relative_error) * len(values) - 1


def test_approx_iqr_bounds(spark):
    input_dir = data_dir("sf0.1")
    values_by_measure = dict(
        exact_sql_rows(
            "SELECT measure, list(value) FROM ${measurements_long} GROUP BY ALL",
            input_dir,
        )
    )
    actual = rows_of(approx_iqr_bounds(spark, input_dir))
    assert [row[0] for row in actual] == list(values_by_measure)
    for measure, n, q1, median, q3, lower, upper, n_outside in actual:
        values = np.array(values_by_measure[measure])
        assert_rank_error((q1, median, q3), values, 0.001)
        assert (lower, upper) == pytest.approx(
            (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        )
        assert (n, n_outside) == (
            len(values),
            ((values < lower - 1e-9) | (values > upper + 1e-9)).sum(),
        )


def test_approx_size_quantiles_per_ip(spark):
    input_dir = data_dir("sf0.1")
    sizes_by_ip = dict(
        exact_sql_rows(
            "SELECT ip, list(size) FROM ${clean_requests} WHERE size IS NOT NULL GROUP BY ip",
            input_dir,
        )
    )
    actual = rows_of(approx_size_quantiles(spark, input_dir))
    assert [row[0] for row in actual] == list(sizes_by_ip)
    for ip, n, min_size, *quartiles, max_size in actual:
        assert (n, min_size, max_size) == (
            len(sizes_by_ip[ip]),
            min(sizes_by_ip[ip]),
            max(sizes_by_ip[ip]),
        )
        assert_rank_error(quartiles, np.array(sizes_by_ip[ip]), 0.01)


@pytest.fixture(scope="module", params=["given", "diverse"])
def hits_folder(request, spark, tmp_path_factory) -> str:
    """Return a directory of either the sample hits or synthetic hits whose cardinality far exceeds sketch capacity."""
    if request.param == "given":
        return data_dir("sf0.1")
    input_dir = tmp_path_factory.mktemp("diverse")
    spark.range(0, 300_000, 1, 6).selectExpr(
        "id AS row_id",
        "concat('2024-01-0', 1 + id % 7) AS hit_date",
        "'12:00:00' AS hit_time",
        "CASE WHEN id % 100 = 0 THEN '' WHEN id % 210 = 1 THEN 'nearly' ELSE string(id) END AS endpoint",
        "CASE WHEN id % 7 = 0 THEN NULL WHEN id > 296000 THEN 5 ELSE id END AS user_id",
        "1L AS cohort_id",
        "string(NULL) AS ip",
    ).write.parquet(str(input_dir / "page_hits.parquet"))
    spark.read.parquet(f"{data_dir('sf0.001')}/cohorts.parquet").write.parquet(
        str(input_dir / "cohorts.parquet")
    )
    return str(input_dir)


def test_approx_daily_visitors(spark, hits_folder):
    sql = """SELECT datetime::DATE, count(*), count(DISTINCT user_id), count(DISTINCT ip), count(DISTINCT endpoint)
             FROM ${clean_activity_log} WHERE datetime IS NOT NULL GROUP BY ALL"""
    expected, actual = exact_sql_rows(sql, hits_folder), rows_of(
        approx_daily_visitors(spark, hits_folder)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    expected, actual = (
        np.array([row[2:] for row in rows]) for rows in (expected, actual)
    )
    assert (abs(actual - expected) <= 0.05 * expected).all()


def test_approx_heavy_hitters(spark, hits_folder):
    sql = """SELECT name, value, count(*) AS n, (sum(n) OVER (PARTITION BY name))::BIGINT AS total
             FROM (SELECT user_id::VARCHAR AS user_id, ip, endpoint FROM page_hits)
                  UNPIVOT (value FOR name IN (user_id, ip, endpoint))
             GROUP BY name, value QUALIFY n >= 0.005 * total"""
    allowed = {
        (name, value): (n, total)
        for name, value, n, total in exact_sql_rows(sql, hits_folder)
    }
    actual = {
        (name, value): n
        for name, value, n in rows_of(approx_heavy_hitters(spark, hits_folder))
    }
    required = {key for key, (n, total) in allowed.items() if n >= 0.01 * total}
    assert required and required <= actual.keys() <= allowed.keys()
    assert all(
        abs(n - allowed[key][0]) <= 0.0025 * allowed[key][1]
        for key, n in actual.items()
    )


def test_approx_clusters_are_bounded_by_exact_dbscan_at_tight_and_loose_radii(spark):
    input_dir = data_dir("sf0.01")
    sales = exact_sql_rows(
        "SELECT parcelid, logerror, bedrooms, square_feet FROM ${property_features}",
        input_dir,
    )
    actual = sorted(rows_of(approx_density_outliers(spark, input_dir)))
    assert [row[:2] for row in actual] == [row[:2] for row in sales]
    labels, points = np.array([row[2] for row in actual]), np.array(
        [row[1:] for row in sales]
    )
    points = brute_force.scale(points, points)
    (tight_labels, tight_core), (loose_labels, loose_core) = (
        brute_force.dbscan(points, radius, 20) for radius in (0.09, 0.11)
    )

    assert (labels[loose_labels == -1] == -1).all() and (
        labels[tight_labels != -1] != -1
    ).all()
    assert all(
        len(set(labels[tight_core & (tight_labels == cluster)])) == 1
        for cluster in range(tight_labels.max() + 1)
    )
    assert all(
        len(set(loose_labels[loose_core & (labels == cluster)])) == 1
        for cluster in range(labels.max() + 1)
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_extreme_customers_have_higher_isolation_scores(spark, scale):
    columns = ", ".join(SPEND_COLUMNS)
    sql = f"SELECT customer_id, {columns} FROM grocery_customers WHERE {' + '.join(SPEND_COLUMNS)} IS NOT NULL"
    customers = np.array(exact_sql_rows(sql, data_dir(scale)))
    ids, scores, flags = map(
        np.array, zip(*rows_of(isolation_scores(spark, data_dir(scale))))
    )
    assert (ids == customers[:, 0]).all()

    spend = customers[:, 1:]
    is_extreme = (abs(spend - spend.mean(axis=0)) >= 3 * spend.std(axis=0)).any(axis=1)
    inlier_scores = np.sort(scores[~is_extreme])
    assert np.searchsorted(inlier_scores, scores[is_extreme]).mean() >= 0.95 * len(
        inlier_scores
    )
    n_higher = len(scores) - np.searchsorted(np.sort(scores), scores, side="right")
    assert (flags == (100 * n_higher < len(scores))).all()


def test_single_extreme_amount_flags_customer(spark, table, tmp_path):
    customers_df = read_table(spark, data_dir("sf0.1"), "grocery_customers")
    medians = customers_df.selectExpr(
        *(f"bigint(median({name}))" for name in SPEND_COLUMNS)
    ).first()
    outliers = [
        (-1 - axis, 1, 1, *medians[:axis], 10**12, *medians[axis + 1 :])
        for axis in range(6)
    ]
    customers_df.union(table(outliers, customers_df.schema)).write.parquet(
        str(tmp_path / "grocery_customers.parquet")
    )
    flagged_ids = [
        row.customer_id
        for row in isolation_scores(spark, str(tmp_path)).filter("is_outlier").collect()
    ]
    assert (
        set(range(-6, 0)) <= set(flagged_ids)
        and len(flagged_ids) < 0.0101 * customers_df.count()
    )
