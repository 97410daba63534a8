"""Find groups or pairs of near-duplicate documents using exact Jaccard similarity.

Identical shingle sets are deduplicated into one node. Candidate nodes are grouped into neighbourhoods, and each
is joined by recursive Voronoi partitioning. For groups, only enough edges to connect each component are written,
so the output stays linear in the corpus size even if one group contains a third of the corpus.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.jaccard.neighbourhoods import assign_regions, filter_candidate_sets
from lotledger.llm.jaccard.regions import join_regions
from lotledger.llm.jaccard.shingles import (
    SET_KEY,
    SimilarityConfig,
    shingle_set_column,
    summarize_sets,
)
from lotledger.llm.rows import (
    ROW_KEY,
    join_as_struct,
    row_sort_key,
    unique_column_name,
    replicate_rows,
)
from lotledger.operators.graphs import connected_components
from lotledger.operators.skew import LookupTable, salted_join
from lotledger.sources.scratch import materialize


class JoinResult(NamedTuple):
    """The similar `pairs` (`doc_a`, `doc_b`, in either order) and the `representative` of each row in `members`."""

    pairs: DataFrame
    members: DataFrame


def find_similar_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates, returning `ROW_KEY`, `n_shingles`, `component_id` and `is_first` for each row.

    `component_id` is the smallest `doc_id` in the row's connected component, and is null only if all of its ids
    are null. `is_first` marks the row with that id (ties are broken by smallest row hash) and its exact
    duplicates. Null, empty or blank text has no shingles and matches nothing. Text is never truncated, the
    similarity threshold is inclusive, and other columns are used only to distinguish rows. Shingles are
    compared by 64-bit hashes.
    """
    summaries, nodes, shingle_sets = _deduplicate_sets(docs, config)
    components = connected_components(
        join_regions(assign_regions(shingle_sets, config), shingle_sets, config)
    )

    nodes_with_roots = materialize(
        nodes.join(components, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    first_per_component = nodes_with_roots.groupBy("root").agg(
        F.min("first").alias("first")
    )
    set_representatives = salted_join(
        nodes_with_roots.select("root", *SET_KEY), first_per_component, ["root"]
    )
    representative = F.coalesce("first", row_sort_key())
    return salted_join(summaries, set_representatives, SET_KEY, "left").select(
        *ROW_KEY,
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (representative == row_sort_key()).alias("is_first"),
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> JoinResult:
    """Find all similar pairs of distinct shingle sets, identifying each set by its smallest `doc_id`.

    Pairs are not expanded to other documents with the same set. Edge cases are handled as in `find_similar_groups`,
    and a row without words is its own representative. A cluster of n near-duplicates has
    up to n² / 2 pairs, so prefer `find_similar_groups` when only the groups are needed.
    """
    summaries, nodes, shingle_sets = _deduplicate_sets(docs, config)
    edges = join_regions(
        assign_regions(shingle_sets, config), shingle_sets, config, every_link=True
    )
    pairs = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    pairs = materialize(pairs.distinct())
    for side in ("a", "b"):
        pairs = salted_join(
            pairs,
            nodes.select("node", "first.doc_id").toDF(side, f"doc_{side}"),
            [side],
        )

    representative = F.coalesce("first", row_sort_key())["doc_id"].alias(
        "representative"
    )
    members = salted_join(
        summaries, nodes.select(*SET_KEY, "first"), SET_KEY, "left"
    ).select(*ROW_KEY, representative)
    return JoinResult(pairs.select("doc_a", "doc_b"), members)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one copy of each group's first row, with all its columns. Documents without words form their own groups."""
    representative_keys = (
        find_similar_groups(docs, config).filter("is_first").select(*ROW_KEY).distinct()
    )
    return replicate_rows(docs, representative_keys.withColumn("copies", F.lit(1)))


def _deduplicate_sets(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row summaries, one `node` per distinct set with its `first` row, and the candidate shingle sets."""
    summaries = materialize(summarize_sets(docs, config.words))
    non_empty = summaries.filter(F.col("n_shingles") > 0)
    distinct_sets = non_empty.groupBy(*SET_KEY, "n_shingles").agg(
        F.min(row_sort_key()).alias("first")
    )
    nodes = materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )
    return (
        summaries,
        nodes,
        _build_shingle_sets(docs, filter_candidate_sets(docs, nodes, config), config),
    )


def _build_shingle_sets(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute the `shingles` of each `node` from the text of its first row."""
    node_lookup = LookupTable.measure(
        materialize(nodes.select("node", "first.doc_id", "first.row_hash"))
    )
    struct_name = unique_column_name(docs, "wanted")
    matched_docs = join_as_struct(
        docs,
        F.broadcast(node_lookup.rows) if node_lookup.is_small else node_lookup.rows,
        struct_name,
        "inner",
    )
    texts = matched_docs.select(
        F.col(struct_name)["node"].alias("node"), "text"
    ).dropDuplicates(["node"])
    return materialize(
        texts.select("node", shingle_set_column("text", config.words).alias("shingles"))
    )
