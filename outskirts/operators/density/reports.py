"""A helper that combines scaling and clustering, and summary reports for evaluating the result."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.frames import literal_rows
from outskirts.functions.sql import double, quoted
from outskirts.operators.columnwise import filter_finite_rows
from outskirts.operators.density.dbscan import (
    MIN_SAMPLES,
    NOISE,
    RADIUS,
    Clustering,
    dbscan,
)
from outskirts.operators.profile import describe_numbers
from outskirts.operators.scaling import minmax_scale, scaled_column_names
from outskirts.scratch import checkpointed


def scale_and_cluster(
    df: DataFrame,
    features: Sequence[str],
    order_by: Sequence[str],
    radius: float = RADIUS,
    min_samples: int = MIN_SAMPLES,
    by: Sequence[str] = (),
    collapse: bool = False,
) -> Clustering:
    """Min-max scale the rows whose features are all finite, and run DBSCAN on the ``scaled_`` columns."""
    scaled_df = minmax_scale(filter_finite_rows(df, features), features, by)
    return dbscan(
        scaled_df,
        scaled_column_names(features),
        order_by,
        radius,
        min_samples,
        by,
        collapse,
    )


def inlier_outlier_profile(
    labelled: DataFrame, features: Sequence[str], all_clusters: bool = False
) -> DataFrame:
    """Compute summary statistics per ``feature`` for the ``population``, ``inliers`` and ``outliers`` segments.

    Inliers are the rows of the first cluster, or of any cluster if ``all_clusters`` is set. Empty segments still
    appear in the output.
    """
    segments_expr = f"""array('population', CASE WHEN label = {NOISE} THEN 'outliers'
                                            WHEN label = 0 OR {all_clusters} THEN 'inliers' END)"""
    segment_rows = checkpointed(labelled.select(*features, "label")).selectExpr(
        f"explode({segments_expr}) AS segment", *map(quoted, features)
    )
    stats = describe_numbers(segment_rows, features, ["segment"]).withColumnRenamed(
        "measure", "feature"
    )
    pairs = product(("population", "inliers", "outliers"), features)
    expected_keys = literal_rows(
        labelled.sparkSession, pairs, "segment string, feature string"
    )
    return expected_keys.join(stats, expected_keys.columns, "left").fillna(0, ["n"])


def sweep_parameters(
    df: DataFrame,
    features: Sequence[str],
    radii: Sequence[float],
    min_samples: Sequence[int],
) -> DataFrame:
    """Count clusters and core, border and noise rows for every combination of ``eps`` and ``min_samples``.

    Each combination is a group in a single clustering job, so extra combinations do not add input scans.
    """
    param_grid = list(
        product(dict.fromkeys(map(float, radii)), dict.fromkeys(min_samples))
    )
    params_df = literal_rows(df.sparkSession, param_grid, "eps double, min_samples int")
    param_structs = ", ".join(
        f"struct({double(radius)} AS eps, {min_pts} AS min_samples)"
        for radius, min_pts in param_grid
    )
    scaled_cols = scaled_column_names(features)
    rows = minmax_scale(filter_finite_rows(df, features), features).select(
        *scaled_cols, F.expr(f"inline(array({param_structs}))")
    )
    counts = (
        dbscan(
            rows,
            scaled_cols,
            scaled_cols[:1],
            "eps",
            "min_samples",
            by=params_df.columns,
        )
        .sizes()
        .groupBy(*params_df.columns)
        .agg(
            F.expr(f"int(count_if(label != {NOISE})) AS n_clusters"),
            F.expr("sum(n_core) AS n_core"),
            F.expr(f"sum(n_rows - n_core) FILTER (WHERE label != {NOISE}) AS n_border"),
            F.expr(f"sum(n_rows) FILTER (WHERE label = {NOISE}) AS n_noise"),
        )
    )
    return params_df.join(counts, params_df.columns, "left").fillna(0)
