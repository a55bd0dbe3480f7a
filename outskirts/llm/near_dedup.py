"""Cluster near-duplicate documents by the similarity of their word shingle sets.

Documents with identical sets are collapsed into one node. An LSH forest generates a bounded number of candidate pairs
per node, and each pair is verified against the full sets. Where the forest had to split an oversized region, an exact
search then looks for edges between the components found so far, so bounding the candidates does not reduce recall.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.llm.components import find_connected_components
from outskirts.llm.documents import (
    prepare_for_arrow_udf,
    select_id_and_text,
    filter_by_verdicts,
    checkpoint_with_row_id,
    text_digest,
)
from outskirts.llm.lsh_forest import search_forest
from outskirts.llm.prefix_filter import find_candidate_pairs
from outskirts.llm.shingles import SimilarityConfig, shingle_sets, compute_sketches
from outskirts.operators.joins import join_lookup
from outskirts.scratch import checkpointed, checkpoint_with_totals


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    leaf_size: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_sha256`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and the row with that id is kept. Texts that
    are null or have no words never match. Texts are compared in full, regardless of length. Null ids sort last, and
    exactly one row is kept on a tie. Empty input gives empty output. ``leaf_size`` is the maximum size of a forest
    region before it is split; it affects performance but not the result.
    """
    if leaf_size < 2:
        raise ValueError(f"leaf_size must be at least 2, not {leaf_size}")
    texts = select_id_and_text(docs, text_digest().alias("digest"))
    sketches = checkpoint_with_row_id(
        compute_sketches(prepare_for_arrow_udf(texts, "doc_id", "digest"), similarity)
    )
    nodes = _deduplicate_shingle_sets(sketches)
    components = _find_components(nodes, texts, similarity, leaf_size)
    return join_lookup(
        sketches, _select_representatives(nodes, components), ["set_key"], "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(keeper IS NULL, doc_id, keeper.doc_id) AS component_id",
        "coalesce(serial = keeper.serial, true) AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicates` marks as kept, with all their columns."""
    return filter_by_verdicts(docs, find_near_duplicates(docs, similarity))


def _deduplicate_shingle_sets(df: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-empty shingle set, with its sketch, ``first`` row and row count."""
    first = F.min(
        F.struct(
            F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest", "serial"
        )
    )
    sketch_cols = (
        F.any_value(name).alias(name) for name in ("size", "roots", "tails", "parity")
    )
    nodes = (
        df.filter("size > 0")
        .groupBy("set_key")
        .agg(first.alias("first"), F.count("*").alias("n_rows"), *sketch_cols)
    )
    return checkpointed(nodes.withColumn("node", F.col("first.serial")))


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, leaf_size: int
) -> DataFrame:
    candidates = search_forest(nodes, leaf_size)
    sketches = nodes.select("node", "size", "parity")
    pairs = checkpointed(
        _join_pair_nodes(candidates.pairs, sketches)
        .filter(similarity.may_be_reached())
        .select("a", "b")
    )

    # Full shingle sets are as large as the texts, so recompute them only for the few nodes that need them.
    node_ids = pairs.selectExpr("explode(array(a, b)) AS node")
    node_ids = (
        node_ids if candidates.crowded is None else node_ids.union(candidates.crowded)
    ).distinct()
    node_keys = nodes.join(node_ids, "node", "semi").selectExpr(
        "struct(first.doc_id, first.digest) AS key", "node"
    )
    node_texts = join_lookup(
        texts.selectExpr("struct(doc_id, digest) AS key", "text"), node_keys, ["key"]
    ).drop("key")
    sets = checkpointed(shingle_sets(node_texts.dropDuplicates(["node"]), similarity))

    components = find_connected_components(
        _verify_candidate_pairs(pairs, sets, similarity)
    )
    if candidates.crowded is None:
        return components
    overflow_nodes = (
        candidates.crowded.join(sets, "node")
        .join(sketches, "node")
        .join(components, "node", "left")
    )
    overflow_nodes = checkpointed(
        overflow_nodes.withColumn("component", F.coalesce("component", "node"))
    )
    edges, n_edges = checkpoint_with_totals(
        _verify_candidate_pairs(
            find_candidate_pairs(overflow_nodes, similarity), sets, similarity
        )
    )
    return find_connected_components(edges.union(components)) if n_edges else components


def _join_pair_nodes(pairs: DataFrame, node_attrs: DataFrame) -> DataFrame:
    """Join node attributes to both sides of each pair, using plain joins so that Spark can split skewed keys."""
    for side in ("a", "b"):
        aliased_cols = (
            f"{name} AS {name}_{side}" for name in node_attrs.columns if name != "node"
        )
        pairs = pairs.join(
            node_attrs.selectExpr(f"node AS {side}", *aliased_cols), side
        )
    return pairs


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    overlap = "size(array_intersect(shingles_a, shingles_b))"
    meets_threshold = similarity.reached_by(
        overlap, "size(shingles_a)", "size(shingles_b)"
    )
    return _join_pair_nodes(pairs, sets).filter(meets_threshold).select("a", "b")


def _select_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each ``set_key`` that has exact or near duplicates to its component's representative row."""
    members = components.union(
        components.selectExpr("component AS node", "component").distinct()
    )
    duplicates = checkpointed(
        nodes.select("node", "set_key", "first", "n_rows")
        .join(members, "node", "left")
        .filter("n_rows > 1 OR component IS NOT NULL")
        .selectExpr("set_key", "first", "coalesce(component, node) AS component")
    )
    representatives = checkpointed(
        duplicates.groupBy("component").agg(F.min("first").alias("keeper"))
    )
    return duplicates.join(representatives, "component").select("set_key", "keeper")
