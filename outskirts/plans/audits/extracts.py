"""Rebuild the activity and property extracts, and reconcile every source row as saved, merged or dropped."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from outskirts.frames import literal_rows, repartition_small_scan
from outskirts.operators.columnwise import nullify_non_finite
from outskirts.plans.activity.log import with_cohorts
from outskirts.plans.properties.sales import EXTRACTED_LAND_USES, extract_sales
from outskirts.scratch import checkpoint_with_totals, new_scratch_path
from outskirts.sources.store import get_named_store
from outskirts.sources.tables import fetch_once

_TABLES = ("page_hits", "cohorts", "parcels", "parcel_transactions", "property_codes")
_HIT_OUTCOMES = {
    "no_cohort": "cohort_id IS NULL",
    "unknown_cohort": "cohort_id IS NOT NULL AND id IS NULL",
    "matched": "cohort_id IS NOT NULL AND id IS NOT NULL",
}
_SALE_OUTCOMES = ("unknown_parcel", "unlocated", "other_land_use", "extracted")


class ReconciliationError(RuntimeError):
    """Raised when an extract does not contain the rows expected from its source."""


def extract_reconciliation(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rebuild the activity and property extracts, and return source and saved row counts per outcome.

    ``source`` is a directory of raw tables, or a ``jdbc:`` URL with connection ``properties``. ``output_dir`` can be
    reused as either extract's ``cache_dir``, and its ``dropped_sales`` store records why each sale was excluded. Both
    extracts are staged and read back before publishing: if either fails reconciliation, the job aborts and the previous
    versions remain in place.
    """
    output_dir = output_dir or new_scratch_path(spark, "extracts")
    hits, cohorts, parcels, transactions, codes = (
        fetch_once(spark, source, name, properties) for name in _TABLES
    )
    activity_store = get_named_store(spark, output_dir, "activity_log_extract", "csv")
    property_store = get_named_store(spark, output_dir, "property_extract", "csv")
    source_metrics = Observation()
    join_metrics = Observation()
    count_exprs = (
        F.expr(f"count_if({condition}) AS {outcome}")
        for outcome, condition in _HIT_OUTCOMES.items()
    )
    observed_hits = repartition_small_scan(hits, "row_id").observe(
        source_metrics, F.expr("count(*) AS n_hits")
    )
    with (
        activity_store.on_trial(
            with_cohorts(observed_hits, cohorts).observe(join_metrics, *count_exprs)
        ) as saved_hits,
        property_store.on_trial(
            extract_sales(parcels, transactions, codes)
        ) as saved_sales,
    ):
        hit_report_rows = _reconcile_hits(
            _count_source_hits(hits, cohorts, source_metrics, join_metrics), saved_hits
        )
        sales, sale_report_rows = _reconcile_sales(
            _classify_sale_outcomes(transactions, parcels, saved_sales)
        )
        report_rows = [*hit_report_rows, *sale_report_rows]
        dropped_sales = sales.filter("outcome != 'extracted'").withColumn(
            "n_merged", F.expr("n_source - 1")
        )
        get_named_store(spark, output_dir, "dropped_sales").publish(
            dropped_sales.drop("n_source", "n_saved")
        )
    return literal_rows(
        spark,
        report_rows,
        "source_table string, outcome string, n_source bigint, n_saved bigint",
    )


def _count_source_hits(
    hits: DataFrame,
    cohorts: DataFrame,
    source_metrics: Observation,
    join_metrics: Observation,
) -> list[int]:
    """Count source hits per outcome, rescanning only if the row counts before and after the join differ."""
    counts = join_metrics.get
    if not counts["matched"] or sum(counts.values()) == source_metrics.get["n_hits"]:
        return [counts[outcome] for outcome in _HIT_OUTCOMES]
    # Duplicate cohort IDs cause join fan-out. Recount the source against distinct IDs to expose the mismatch.
    return _count_hits_by_outcome(
        with_cohorts(
            hits.groupBy("cohort_id").count(), cohorts.select("id").distinct()
        ),
        "count",
    )


def _count_hits_by_outcome(df: DataFrame, weight: str = "1") -> list[int]:
    sum_exprs = (
        f"coalesce(sum(if({condition}, {weight}, 0)), 0)"
        for condition in _HIT_OUTCOMES.values()
    )
    return list(df.selectExpr(*sum_exprs).first())


def _reconcile_hits(source_counts: list[int], saved_hits: DataFrame) -> list[tuple]:
    report_rows = list(
        zip(_HIT_OUTCOMES, source_counts, _count_hits_by_outcome(saved_hits))
    )
    if mismatches := [
        f"{actual} {outcome} hits instead of {expected}"
        for outcome, expected, actual in report_rows
        if expected != actual
    ]:
        raise ReconciliationError(
            f"The activity extract holds {', '.join(mismatches)}, so neither copy was published"
        )
    return [("page_hits", *row) for row in report_rows]


def _classify_sale_outcomes(
    transactions: DataFrame, parcels: DataFrame, saved_sales: DataFrame
) -> DataFrame:
    """Return the latest date, source and saved row counts, and outcome per ``parcelid`` and ``logerror``."""
    sale_columns = ["parcelid", "logerror", "transactiondate"]
    sales = (
        nullify_non_finite(transactions, ["logerror"])
        .selectExpr(*sale_columns, "true AS in_source")
        .union(saved_sales.selectExpr(*sale_columns, "false"))
        .groupBy("parcelid", "logerror")
        .agg(
            F.expr("max(transactiondate) AS transactiondate"),
            F.expr("count_if(in_source) AS n_source"),
            F.expr("count_if(NOT in_source) AS n_saved"),
        )
    )
    outcomes = nullify_non_finite(parcels, ["latitude", "longitude"]).select(
        "parcelid",
        F.when(F.expr("latitude IS NULL OR longitude IS NULL"), "unlocated")
        .when(F.col("propertylandusetypeid").isin(*EXTRACTED_LAND_USES), "extracted")
        .otherwise("other_land_use")
        .alias("outcome"),
    )
    return sales.join(outcomes, "parcelid", "left").fillna(
        "unknown_parcel", ["outcome"]
    )


def _reconcile_sales(sales: DataFrame) -> tuple[DataFrame, list[tuple]]:
    """Checkpoint and reconcile the sales in a single pass, returning them with their row counts per outcome."""
    # A sale's first row counts towards its outcome; any duplicates count as merged.
    count_templates = {
        outcome: f"int(outcome = '{outcome}' AND {{}} > 0)"
        for outcome in _SALE_OUTCOMES
    }
    count_templates["merged"] = "greatest({} - 1, 0)"
    count_exprs = (
        template.format(column)
        for template in count_templates.values()
        for column in ("n_source", "n_saved")
    )
    is_mismatch = "n_saved != int(outcome = 'extracted' AND n_source > 0)"
    sales, _, n_mismatches, *totals = checkpoint_with_totals(
        sales, is_mismatch, *count_exprs
    )
    if n_mismatches:
        parcel_id = sales.filter(is_mismatch).agg(F.min("parcelid")).first()[0]
        raise ReconciliationError(
            f"{n_mismatches} sales, the first of parcel {parcel_id}, are missing, repeated or out of place in the property "
            "extract, so neither copy was published"
        )
    return sales, [
        ("parcel_transactions", *row)
        for row in zip(count_templates, totals[::2], totals[1::2])
    ]
