"""Edge-case tests that run jobs on small synthetic datasets and compare against hand-computed results."""

import math
from datetime import date

import pytest
from pyspark.sql.types import StringType, StructType

from outskirts.cli import find_jobs
from outskirts.plans.properties.sales import CODE_KINDS
from outskirts.sources.tables import SCHEMAS
from tests.samples import access_line, cohort, make_hit, page_line
from tests.support import assert_rows_equal

JOBS = find_jobs()
MONDAY = "2024-01-01"
FRIDAY = "2024-01-05"
LARGEST = 2**63 - 1


@pytest.fixture
def run(spark, raw_tables):
    """Run a job by name on the given raw tables."""
    return lambda job_name, **tables: JOBS[job_name](spark, raw_tables(**tables))


ACTIVITY_TABLES = {
    "cohorts": [cohort(1, "Adamant"), cohort(2, "Florenceholt"), cohort(3, None)],
    "page_hits": [
        make_hit(1, MONDAY, "09:00:00", 1, "a", LARGEST),
        make_hit(2, MONDAY, "09:59:59", 2, "a", LARGEST, endpoint=""),
        make_hit(3, MONDAY, "10:00:00", 9, "", LARGEST, endpoint=None),
        make_hit(4, FRIDAY, "09:30:00", None, "b", None),
        make_hit(5, FRIDAY, "23:00:00", 3, None, None),
        make_hit(6, "2023-02-30", "09:00:00", 1, "a", LARGEST),
        make_hit(7, MONDAY, "24:00:00", None, "c", 5),
    ],
}


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            "weekday_activity",
            [
                ("Friday", 1, 2, 2, 0, 1, 0, 1, 0),
                ("Monday", 2, 3, 2, 3, 3, 2, 3, 3 * LARGEST),
            ],
        ),
        (
            "weekday_hour_activity",
            [("Monday", 9, 2), ("Monday", 10, 1), ("Friday", 9, 1), ("Friday", 23, 0)],
        ),
        ("segment_hourly_activity", [(9, 3, 1), (10, 1, 0), (23, 0, 0)]),
        ("user_ip_spread", [(LARGEST, 4, 2, 1, 3, 0.25), (5, 1, 1, 1, 1, 0.0)]),
        (
            "cohortless_users",
            [(LARGEST, 4, 0, 1, False), (None, 2, 1, 0, False), (5, 1, 1, 0, True)],
        ),
    ],
)
def test_activity_counts(run, job, expected):
    assert_rows_equal(run(job, **ACTIVITY_TABLES), expected)


def test_activity_schema_profile(run):
    column_specs = """row_id bigint 0, hit_date string 0, hit_time string 0, endpoint string 1, user_id bigint 2,
        cohort_id bigint 2, ip string 1, id bigint 3, cohort string 4, datetime timestamp_ntz 2, year int 2,
        month int 2, day int 2, hour int 2, weekday string 2, is_data_science boolean 0"""
    assert_rows_equal(
        run("activity_schema_profile", **ACTIVITY_TABLES), profile_rows(column_specs, 7)
    )


def profile_rows(column_specs: str, row_count: int) -> list[tuple]:
    columns = [spec.split() for spec in column_specs.split(",")]
    return [
        (
            name,
            position,
            data_type,
            row_count - int(null_count),
            int(null_count),
            row_count,
            len(columns),
        )
        for position, (name, data_type, null_count) in enumerate(columns, start=1)
    ]


def test_split_timeline_counts_null_timestamps_toward_split_only(run):
    # Seven of cohort 1's ten hits go to the training set, including the null-timestamp hit; the last hit arrives late.
    hits = [
        make_hit(0, time=None),
        *(
            make_hit(row_id, ip=ip)
            for row_id, ip in zip(range(1, 6), ["a", "a", "A", "", None])
        ),
    ]
    hits += [
        make_hit(6, FRIDAY, cohort_id=2),
        make_hit(7, FRIDAY),
        make_hit(8, FRIDAY),
        make_hit(9, FRIDAY),
        make_hit(10, ip=None),
    ]
    monday = date(2024, 1, 1)
    friday = date(2024, 1, 5)
    expected = [
        ("train", monday, 5, 3),
        ("train", friday, 1, 1),
        ("test", friday, 2, 1),
        ("test", monday, 1, 0),
    ]
    assert_rows_equal(
        run("split_timeline", page_hits=hits, cohorts=ACTIVITY_TABLES["cohorts"]),
        expected,
    )


def test_density_cluster_requires_twenty_similar_users(run):
    hits = [make_hit(0, user=user) for user in [*range(39), 0, None]]
    hits += [
        make_hit(0, FRIDAY, ip="", user=user, endpoint="Page") for user in range(20, 39)
    ]
    hits.append(make_hit(0, time="noon", ip=None, user=50, endpoint=None))
    expected = [(user, 1, 1, 1, 0) for user in range(20)] + [
        (user, 2, 2, 2, -1) for user in range(20, 39)
    ]
    assert_rows_equal(
        run("user_density_outliers", page_hits=hits), [*expected, (50, 0, 0, 0, -1)]
    )


WEB_TABLES = {
    "access_log_lines": list(
        enumerate(
            [
                access_line("a", "/x?page=1"),
                access_line("a", "/x?page=22"),
                access_line("b", "/X", day=31),
                'c - - [17/Jun/2024:23:30:00 -0100] "-" 400 - "" "-"',
                "cut off",
            ]
        )
    ),
    "manual_requests": [
        ("d", "[18/Jun/2024:03:00:00+0000]", "GET /x", None, 5, None, '"kit"')
    ],
}


def test_request_frequency_report(run):
    expected = [
        ("GET /x", 3, 0.6, 2, 3, 0, 3),
        ("GET /X", 1, 0.2, 1, 1, 0, 1),
        (None, 1, 0.2, 1, 0, 1, 0),
    ]
    assert_rows_equal(run("request_frequency_report", **WEB_TABLES), expected)


def test_request_schema_profile(run):
    column_specs = """timestamp timestamp 1, ip string 0, request_method string 1, status int 1, size bigint 1,
        destination string 4, request_agent string 1, size_mb double 1"""
    assert_rows_equal(
        run("request_schema_profile", **WEB_TABLES), profile_rows(column_specs, 5)
    )


def test_daily_series_alignment_distinguishes_zero_from_missing(run):
    lines = [
        page_line(1, 1),
        page_line(1, 1),
        "2024-06-17 12:00:00  1 1 a",
        "2024-06-18 cut",
    ]
    expected = [
        (date(2024, 1, 1), 2, None),
        (date(2024, 6, 17), 0, 2),
        (date(2024, 6, 18), None, 2),
    ]
    assert_rows_equal(
        run(
            "daily_series_alignment",
            page_log_lines=list(enumerate(lines)),
            **WEB_TABLES,
        ),
        expected,
    )


def test_breach_day_drilldown_detects_new_ips_by_date_not_line_order(run):
    lines = [
        page_line(1, 20, page, ip)
        for page, ip in zip("aaAbbb", ["new", "new", "late", "10.0.0.1", "", "later"])
    ]
    lines += [page_line(1, day) for day in range(1, 20)] + [
        page_line(1, 3, "", "late"),
        page_line(1, 21, ip="later"),
    ]
    result_df = run("breach_day_drilldown", page_log_lines=list(enumerate(lines)))
    assert_rows_equal(
        result_df.filter("pct_b > 1").drop("pct_b"),
        [(1, date(2024, 1, 20), 6, 3, 4, 2)],
    )


def test_band_parameter_sweep(run):
    # After 30 constant days, a change of any size has an absolute z-score of 1.60, 2.44 and 3.48 at spans 7, 14 and 30.
    days_by_user = {
        1: [*range(1, 32), 31],
        2: [*range(1, 31), *range(1, 32)],
        3: range(1, 32),
    }
    lines = [
        page_line(user, day) for user, days in days_by_user.items() for day in days
    ]
    expected = [
        (
            span,
            weight,
            2,
            int(weight < z_score),
            int(weight < z_score),
            2 * (weight < z_score),
        )
        for span, z_score in ((7, 1.60), (14, 2.44), (30, 3.48))
        for weight in (1.5, 2.0, 3.0)
    ]
    assert_rows_equal(
        run("band_parameter_sweep", page_log_lines=list(enumerate(lines))), expected
    )


def make_customers(
    frozen_spend: list, region: int = 1, first_id: int = 0
) -> list[tuple]:
    return [
        (customer_id, 1, region, 0, 0, 0, amount, 0, 7)
        for customer_id, amount in enumerate(frozen_spend, start=first_id)
    ]


def test_density_parameter_sweep(run):
    # After scaling, there are 18 points at 0, two at 0.1, one at 0.2 and five at 1.
    spend = [0] * 18 + [10, 10, 20, None] + [100] * 5
    expected = [
        (0.05, 5, 2, 23, 0, 3),
        (0.05, 20, 0, 0, 0, 26),
        (0.1, 5, 2, 25, 1, 0),
        (0.1, 20, 1, 20, 1, 5),
        (0.2, 5, 2, 26, 0, 0),
        (0.2, 20, 1, 21, 0, 5),
    ]
    assert_rows_equal(
        run("density_parameter_sweep", grocery_customers=make_customers(spend)),
        expected,
    )


def test_detector_agreement(run):
    # Q1 is 0 and Q3 is 10, so the upper IQR fence is 25. The mean is 29 and the standard deviation is 147.
    rows = make_customers([0, 10] * 20 + [25, 26, 1000, None]) + make_customers(
        [10], region=3, first_id=50
    )
    expected = [
        (41, True, False, False, 1),
        (42, True, True, True, 3),
        (50, False, False, True, 1),
    ]
    assert_rows_equal(run("detector_agreement", grocery_customers=rows), expected)


DEFAULT_HOME = {
    "fips": 6037.9,
    "propertylandusetypeid": 261,
    "bedroomcnt": 4,
    "bathroomcnt": 2,
    "calculatedfinishedsquarefeet": 1000,
    "lotsizesquarefeet": 21_780,
    "yearbuilt": 2000,
    "taxvaluedollarcnt": 400_000,
    "structuretaxvaluedollarcnt": 182_200,
    "landtaxvaluedollarcnt": 217_800,
    "taxamount": 5000,
    "regionidcity": 12447,
    **{
        f"{kind}typeid": None
        for kind in CODE_KINDS
        if kind not in ("heatingorsystem", "propertylanduse")
    },
}


def make_parcel(parcel_id: int, **overrides) -> tuple:
    values = DEFAULT_HOME | {"parcelid": parcel_id} | overrides
    schema = StructType.fromDDL(SCHEMAS["parcels"])
    return tuple(
        values.get(field.name, "x" if field.dataType == StringType() else 1)
        for field in schema
    )


@pytest.mark.parametrize("job", ["property_features", "live_property_features"])
def test_property_features(run, job):
    # A row must be non-null in at least 24 of the 34 columns left after pruning. These ten are ignored or have a default.
    optional_columns = """id calculatedbathnbr finishedsquarefeet12 fullbathcnt censustractandblock rawcensustractandblock
        propertycountylandusecode propertyzoningdesc unitcnt buildingqualitytypeid""".split()
    default_features = {
        **{
            "logerror": 0.5,
            "fips": 6037,
            "latitude": 1.0,
            "longitude": 1.0,
            "bedrooms": 4.0,
            "bathrooms": 2.0,
        },
        **{
            "area": 1000.0,
            "value": 400_000.0,
            "land": 217_800.0,
            "structure": 182_200.0,
            "tax": 5000.0,
            "age": 17.0,
        },
        **{
            "acres": 0.5,
            "rate": 1.25,
            "per_area": 182.2,
            "per_lot": 10.0,
            "ratio": 0.5,
            "cola": 1,
        },
    }
    cases = [
        ({}, {}),
        ({"calculatedfinishedsquarefeet": 499}, None),
        ({"calculatedfinishedsquarefeet": 500}, {"area": 500.0, "per_area": 364.4}),
        (
            {"calculatedfinishedsquarefeet": 10_000},
            {"area": 10_000.0, "per_area": 18.22},
        ),
        ({"taxvaluedollarcnt": 5_000_000}, None),
        (
            {"taxvaluedollarcnt": 0, "lotsizesquarefeet": 0},
            {"value": 0.0, "rate": None, "acres": 0.0, "per_lot": None},
        ),
        (
            {"lotsizesquarefeet": math.nan},
            {"acres": 7313 / 43_560, "per_lot": 217_800 / 7313},
        ),
        ({"regionidcity": 5, "heatingorsystemtypeid": None}, {"cola": 0}),
        ({"propertylandusetypeid": 274}, None),
        ({"bedroomcnt": 0}, None),
        ({"unitcnt": 2}, None),
        ({"regionidzip": None}, None),
        (dict.fromkeys(optional_columns), {}),
        (dict.fromkeys([*optional_columns, "lotsizesquarefeet"]), None),
    ]
    result_df = run(
        job,
        parcels=[make_parcel(i, **overrides) for i, (overrides, _) in enumerate(cases)],
        parcel_transactions=[
            (i, 0.5, date(2017, 1, day)) for i in range(len(cases)) for day in (1, 2)
        ],
        property_codes=[
            ("heatingorsystem", 1, "Floor"),
            ("propertylanduse", 261, "House"),
        ],
    )
    assert_rows_equal(
        result_df,
        [
            (i, *(default_features | expected).values())
            for i, (_, expected) in enumerate(cases)
            if expected is not None
        ],
    )


def test_county_summary_defaults_unknown_fips_to_ventura(run):
    fips_value_pairs = [
        (6037, 0),
        (6037, 300),
        (6037, math.inf),
        (6059, None),
        (6111, 10),
        (None, 20),
        (math.nan, 60),
    ]
    parcels = [
        make_parcel(i, fips=fips, taxvaluedollarcnt=value)
        for i, (fips, value) in enumerate(fips_value_pairs)
    ]
    expected = [
        ("Los_Angeles", 3, 0, 150.0),
        ("Orange", 1, 0, None),
        ("Ventura", 3, 2, 30.0),
    ]
    assert_rows_equal(run("county_summary", parcels=parcels), expected)
