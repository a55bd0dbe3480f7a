"""Detect unusually rare or frequent IP addresses, requests and status codes."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.frames import literal_rows
from outskirts.functions.sql import quoted
from outskirts.operators.frequency import (
    MAX_RARE_COUNT,
    conditional_probabilities,
    count_matrix,
    group_counts,
    top_values,
    with_share,
)
from outskirts.operators.joins import with_statistics
from outskirts.operators.rarity import rarity_scores
from outskirts.operators.sigma import moment_aggregates, zscore_threshold_sql
from outskirts.plans.web.requests import (
    clean_requests,
    live_requests,
    parse_manual_requests,
)
from outskirts.scratch import checkpointed
from outskirts.sources.store import get_named_store
from outskirts.sources.tables import SCHEMAS, read_table

SCORED_FIELDS = ("ip", "request_method", "status", "destination", "request_agent")

_DETAIL_COLUMNS = ["status", "size", "destination", "request_agent"]


def ip_frequency_report(
    spark: SparkSession, data_dir: str, max_rare_count: int = MAX_RARE_COUNT
) -> DataFrame:
    """Return the request count, traffic share and non-null counts per IP address, flagging rare addresses."""
    counts = group_counts(
        live_requests(spark, data_dir),
        ["ip"],
        ["request_method", *_DETAIL_COLUMNS],
        "requests",
    )
    return with_share(counts, "requests").selectExpr(
        "ip",
        "requests",
        "share",
        f"requests <= {max_rare_count} AS is_rare",
        *counts.columns[2:],
    )


def request_frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and non-null counts per request, ignoring page numbers so rare requests stand out."""
    counts = group_counts(
        live_requests(spark, data_dir), ["request_method"], _DETAIL_COLUMNS, "requests"
    )
    return with_share(counts, "requests").select(
        "request_method", "requests", "share", *counts.columns[2:]
    )


def request_rarity_scores(
    spark: SparkSession,
    data_dir: str,
    manual_requests: DataFrame | None = None,
    fields: Sequence[str] = SCORED_FIELDS,
    max_rare_count: int = MAX_RARE_COUNT,
    text_files: bool = False,
) -> DataFrame:
    """Score each request by the rarity of its values in ``fields``, and identify the rarest field.

    Reads the raw log table in ``data_dir``, or the log files there if ``text_files`` is set. Manually entered rows
    (``manual_requests``, defaulting to the table of that name) are counted and scored along with the log.
    """
    requests = live_requests(spark, data_dir, manual_requests, text_files)
    return rarity_scores(
        requests.select(*dict.fromkeys(["timestamp", *fields])), fields, max_rare_count
    )


def top_ips_and_requests(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` IP addresses and requests by count, including ties."""
    return top_values(
        live_requests(spark, data_dir), ["ip", "request_method"], k, "requests"
    )


def ip_status_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statuses: Sequence[int] = (200, 301, 304, 404, 499, 500),
) -> DataFrame:
    """Write request counts per IP address pivoted by status; return the given statuses and the sum of the others."""
    store = get_named_store(spark, output_dir, "ip_status_matrix")
    matrix = store.read(
        store.publish(count_matrix(live_requests(spark, data_dir), "ip", "status"))
    )
    status_columns = [f"status_{status}" for status in statuses]
    other_columns_sql = ", ".join(
        [
            "0L",
            *(
                quoted(name)
                for name in matrix.columns[1:]
                if name not in status_columns
            ),
        ]
    )
    return matrix.selectExpr(
        "ip",
        *(
            name if name in matrix.columns else f"bigint(NULL) AS {name}"
            for name in status_columns
        ),
        f"nullif(aggregate(array({other_columns_sql}), 0L, (total, n) -> total + coalesce(n, 0)), 0) AS status_other",
    )


def status_given_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the conditional probability of each status given an IP address with its overall probability."""
    return conditional_probabilities(
        live_requests(spark, data_dir), "status", "ip", "requests"
    )


def planted_request_check(
    spark: SparkSession,
    data_dir: str,
    injected_requests: DataFrame | Iterable[Sequence] | None = None,
) -> DataFrame:
    """Inject known suspicious requests into the log and report whether the rarity or two-sigma rule detects each.

    ``injected_requests`` is a DataFrame or literal rows with the ``manual_requests`` schema, defaulting to that table.
    """
    if injected_requests is None:
        injected_requests = read_table(spark, data_dir, "manual_requests")
    elif not isinstance(injected_requests, DataFrame):
        injected_requests = literal_rows(
            spark, injected_requests, SCHEMAS["manual_requests"]
        )

    # Grouping sets compute the per-IP, per-request and global aggregates in a single pass over the log.
    size_aggregates = moment_aggregates("double(size)")
    totals = checkpointed(
        live_requests(spark, data_dir, injected_requests)
        .groupingSets([["ip"], ["request_method"], []], "ip", "request_method")
        .agg(
            F.expr("grouping(ip) = 0 AS per_ip"),
            F.expr("grouping(request_method) = 0 AS per_request"),
            F.expr("count(*) AS requests"),
            F.expr(f"{size_aggregates['mean']} AS mean"),
            F.expr(f"{size_aggregates['std']} AS std"),
        )
    )
    ip_counts = totals.filter("per_ip").selectExpr("ip", "requests AS ip_requests")
    request_counts = totals.filter("per_request").selectExpr(
        "request_method AS request", "requests AS same_requests"
    )
    global_stats = totals.filter("NOT per_ip AND NOT per_request").selectExpr(
        "max(mean) AS mean", "max(std) AS std"
    )
    return (
        with_statistics(
            clean_requests(parse_manual_requests(injected_requests)), global_stats
        )
        .join(ip_counts, "ip")
        .join(request_counts, F.expr("request_method <=> request"))
        .withColumn("size_z", F.expr("try_divide(size - mean, std)"))
        .select(
            "ip",
            "timestamp",
            "request_method",
            "size",
            "ip_requests",
            "same_requests",
            "size_z",
        )
        .withColumn(
            "is_caught",
            F.expr(
                f"(ip_requests <= {MAX_RARE_COUNT} OR {zscore_threshold_sql('size_z', 2)}) IS TRUE"
            ),
        )
    )
