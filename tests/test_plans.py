"""Tests for the physical plan properties that keep jobs fast on large tables."""

import re

import pytest

from outskirts.cli import find_jobs
from outskirts.operators.profile import describe_numbers
from outskirts.operators.sigma import sigma_clip
from outskirts.plans.properties.sales import (
    CODE_KINDS,
    extract_sales,
    live_property_features,
    live_sales,
)
from outskirts.session import changed_settings
from outskirts.sources.tables import SCHEMAS, read_table
from tests.support import assert_rows_equal, data_dir, physical_plan


def get_job_plan(spark, job: str) -> str:
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        return physical_plan(find_jobs()[job](spark, data_dir("sf0.001")))


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("weekday_hour_activity", {"hit_date", "hit_time", "ip"}),
        ("cohortless_users", {"user_id", "cohort_id", "id"}),
        ("county_summary", {"fips", "taxvaluedollarcnt"}),
        ("event_band_breaches", {"ts", "user_id", "event_type"}),
    ],
)
def test_scans_prune_unused_columns(spark, job, columns):
    schemas = " ".join(
        re.findall(r"ReadSchema: struct<(.*)>", get_job_plan(spark, job))
    )
    assert set(re.findall(r"(\w+):", schemas)) == columns


def test_land_use_filter_is_pushed_down(spark):
    assert re.search(
        r"PushedFilters: \[In\(propertylandusetypeid", get_job_plan(spark, "live_sales")
    )


def test_property_codes_are_scanned_once_for_all_kinds(spark):
    extract = live_sales(spark, data_dir("sf0.001"))
    extract.collect()
    plan = physical_plan(extract).partition("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet [kind") == 1


def test_shared_lookup_matches_by_kind_and_ignores_null_codes(table):
    type_id_schema = ", ".join(f"{kind}typeid int" for kind in CODE_KINDS)
    parcel_row = (1, 0.0, 0.0, 1, 1, None, -1, 261, 2**31 - 1, 0)
    parcels = table(
        [parcel_row],
        f"parcelid bigint, latitude double, longitude double, {type_id_schema}",
    )
    codes = [
        ("airconditioning", 1, "Central"),
        ("buildingclass", None, "No code"),
        ("heatingorsystem", -1, "Negative"),
        *[("propertylanduse", 261, "House")] * 2,
        ("story", 2**31 - 1, "Largest"),
        ("unlisted", 1, "Other kind"),
        (None, 1, "No kind"),
    ]
    transactions = table([(1, None, None)], SCHEMAS["parcel_transactions"])
    extract = extract_sales(
        parcels, transactions, table(codes, SCHEMAS["property_codes"])
    )
    expected = ("Central", None, None, "Negative", "House", "Largest", None)
    assert_rows_equal(
        extract.select(*(f"{kind}desc" for kind in CODE_KINDS)), [expected] * 2
    )


def test_timestamps_are_parsed_once_and_only_if_used(spark):
    assert get_job_plan(spark, "segment_hourly_activity").count("RLIKE") == 1
    assert "gettimestamp" not in get_job_plan(spark, "approx_size_quantiles")


@pytest.mark.parametrize(
    "job", ["live_activity_log", "measurements_long", "measurement_zscores"]
)
def test_row_level_jobs_do_not_shuffle(spark, job):
    assert "Exchange hashpartitioning" not in get_job_plan(spark, job)


def test_property_jobs_prune_columns_before_join_and_checkpoint(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    checkpointed_dfs = []
    checkpoint = dataframe_cls.checkpoint

    def spy_checkpoint(df):
        checkpointed_dfs.append(df)
        return checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    live_property_features(spark, data_dir("sf0.001"), ["parcelid", "square_feet"])
    assert [df.columns for df in checkpointed_dfs] == [
        ["parcelid", "square_feet", "_gaps", "_within_caps"]
    ]
    post_join_plan = physical_plan(checkpointed_dfs[0]).partition("Join [parcelid")[0]
    assert (
        "propertyzoningdesc" not in post_join_plan
        and "regionidzip" not in post_join_plan
    )


@pytest.mark.parametrize(
    ("operator", "scans"), [(sigma_clip, 1), (describe_numbers, 2)]
)
def test_operators_avoid_redundant_scans(spark, operator, scans):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(0, 100, 1, 1).selectExpr("pow(1.5, id) AS x")
    operator(df.mapInArrow(count_rows, df.schema), ["x"]).collect()
    assert rows_read.value == 100 * scans


def test_hot_parcel_key_triggers_aqe_skew_join(spark):
    parcels, codes = (
        read_table(spark, data_dir("sf0.001"), name)
        for name in ("parcels", "property_codes")
    )
    parcel_id = (
        parcels.filter(
            "propertylandusetypeid = 261 AND latitude + longitude IS NOT NULL"
        )
        .first()
        .parcelid
    )
    transactions = spark.range(20_000).selectExpr(
        f"if(id % 2 = 0, {parcel_id}, -id) AS parcelid",
        "sin(id) AS logerror",
        "date'2017-01-01' AS transactiondate",
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": 3000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 20_000,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 20_000,
    }
    with changed_settings(spark, skew_join_conf):
        extract = extract_sales(parcels, transactions, codes)
        assert len(extract.collect()) == 10_000
    assert "SortMergeJoin(skew=true)" in physical_plan(extract)
