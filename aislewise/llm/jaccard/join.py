"""Exact Jaccard similarity self-join of documents, and near-duplicate removal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.common.components import connected_components
from aislewise.llm.common.frames import (
    align_columns,
    join_ids,
    deduplicate_by_key,
    sanitize_text,
    with_computed_columns,
)
from aislewise.llm.jaccard.neighbourhoods import (
    deduplicate_sets,
    assign_neighbourhoods,
    build_shingle_profiles,
)
from aislewise.llm.jaccard.regions import MEMBERS_PER_TASK, join_regions
from aislewise.llm.jaccard.shingles import NEAR_DUPLICATES, Similarity
from aislewise.operators.skew import skew_join
from aislewise.sources.scratch import keeping_only_result, materialize


def similarity_join(
    documents: DataFrame,
    similarity: Similarity = NEAR_DUPLICATES,
    task_members: int = MEMBERS_PER_TASK,
) -> DataFrame:
    """Link documents by Jaccard similarity and assign each to a connected component.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per document.
    ``component_id`` is the smallest id in the component, including the document's own, and
    ``n_links`` counts its direct neighbours. The join is exact and the threshold is inclusive.

    Null text is treated as empty. Rows with a null id are dropped, and the rest are deduplicated
    by id, keeping the greatest text. Other columns are ignored. ``task_members`` limits the work
    per task and does not affect the result.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").dropna(
        subset="doc_id"
    )
    return _join_texts(
        deduplicate_by_key(texts, "doc_id", "text"), similarity, task_members
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = NEAR_DUPLICATES
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, with all its columns.

    Rows are first deduplicated by id, keeping the greatest text. Documents with no words or a
    null id are always retained.
    """
    deduped = deduplicate_by_key(documents, "doc_id", "text")
    texts = deduped.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    duplicates = _join_texts(texts, similarity, MEMBERS_PER_TASK).where(
        "doc_id != component_id"
    )
    result = join_ids(
        deduped,
        materialize(duplicates.select("doc_id"), "surplus"),
        "doc_id",
        "left_anti",
    )
    return align_columns(result, documents)


def _join_texts(
    texts: DataFrame, similarity: Similarity, task_members: int
) -> DataFrame:
    """Join one ``node`` per distinct shingle set, then propagate its result to all ``copies``."""
    documents = _with_nodes(texts, similarity)
    nodes = documents.where(F.col("is_candidate") & (F.col("doc_id") == F.col("node")))
    links = _links(texts, nodes.select("doc_id", "copies"), similarity, task_members)
    components = connected_components(links.select("node", "reached"))
    node_stats = components.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node"
    )
    return skew_join(
        documents, materialize(node_stats, "linked"), "node", "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "node").alias("component_id"),
        (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
    )


@keeping_only_result
def _with_nodes(texts: DataFrame, similarity: Similarity) -> DataFrame:
    profiles = materialize(build_shingle_profiles(texts, similarity), "profiles")
    distinct_sets = materialize(deduplicate_sets(profiles), "sets")
    return skew_join(profiles, distinct_sets, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("node", "doc_id").alias("node"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
        "is_candidate",
    )


@keeping_only_result
def _links(
    texts: DataFrame, nodes: DataFrame, similarity: Similarity, task_members: int
) -> DataFrame:
    """Find similarity links between candidate nodes.

    Full shingle sets are built only for candidates, from their text, which is smaller than the set.
    """
    candidates = with_computed_columns(
        join_ids(texts, nodes, "doc_id").withColumnRenamed("doc_id", "node"),
        sanitize_text(),
        lambda block: [similarity.sets(block).to_lists()],
        "shingles array<long>",
    )
    members = assign_neighbourhoods(
        materialize(candidates.drop("text"), "candidates"), similarity
    )
    return join_regions(members, similarity, task_members)
