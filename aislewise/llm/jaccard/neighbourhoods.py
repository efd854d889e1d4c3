"""Prefix filtering to build the similarity join's initial regions without pairwise comparisons.

Unrelated texts are all at distance 1 from each other, so pivots sampled from the whole corpus
would replicate every document to every region. The join instead starts from neighbourhoods that
are guaranteed to contain every matching pair, by the prefix filtering principle (Chaudhuri, Ganti
and Kaushik, "A primitive operator for similarity joins in data cleaning", 2006): under any fixed
global shingle order, matching sets have overlapping prefixes. Frequent shingles are only
aggregated, so they never produce a large group.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.llm.common.frames import sanitize_text, with_computed_columns
from aislewise.llm.common.ragged import Ragged, concat_ranges
from aislewise.llm.jaccard.shingles import Similarity
from aislewise.operators.skew import skew_join
from aislewise.sources.scratch import materialize

# Add one extra probe per this many shingles, so that sharing a common line or passage is not
# enough to make a set a candidate.
SHINGLES_PER_EXTRA_PROBE = 12


def build_shingle_profiles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute ``n_shingles``, ``fingerprint``, ``probes`` and ``may_be_private`` per ``doc_id``.

    The probes are a set's smallest hashes: as many as a matching set can be missing, plus some
    extras. Matching sets share at least as many probes as the smaller set has extras, which gives
    ``may_be_private``, the maximum number of probes that can be unique to a set with a match.
    """

    def count_extra_probes(sizes: np.ndarray) -> np.ndarray:
        return -(-sizes // SHINGLES_PER_EXTRA_PROBE)

    def profile_block(block: pa.Array) -> tuple:
        sets = similarity.sets(block)
        sizes = sets.sizes
        min_overlap = similarity.least_shared(sets.sizes)
        n_probes = np.minimum(sizes - min_overlap + count_extra_probes(sizes), sizes)
        probes = Ragged.from_sizes(
            sets.values[concat_ranges(sets.starts, n_probes)], n_probes
        )
        fingerprints = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        return (
            sizes,
            fingerprints,
            probes.to_lists(),
            n_probes - count_extra_probes(min_overlap),
        )

    ddl = "n_shingles long, fingerprint binary, probes array<long>, may_be_private long"
    return with_computed_columns(texts, sanitize_text(), profile_block, ddl).drop(
        "text"
    )


def deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set.

    The columns are ``fingerprint``, ``node`` (the minimum ``doc_id``), ``copies`` and
    ``is_candidate``. A set is not a match candidate if too many of its probes are unique to it.
    """
    node = F.min("doc_id").alias("node")
    doc_count = F.count("*").alias("copies")
    non_empty = profiles.where(F.col("n_shingles") > 0)
    sets = non_empty.groupBy("fingerprint", "may_be_private").agg(node, doc_count)
    probes = non_empty.select("doc_id", F.explode("probes").alias("probe"))
    # A probe is unique to a set if both have the same minimum doc_id and document count.
    unique_counts = (
        probes.groupBy("probe").agg(node, doc_count).groupBy("node", "copies").count()
    )
    is_candidate = F.zeroifnull("count") <= F.col("may_be_private")
    joined = sets.join(unique_counts, ["node", "copies"], "left")
    return joined.select(
        "fingerprint", "node", "copies", is_candidate.alias("is_candidate")
    )


def assign_neighbourhoods(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each candidate to every ``region`` in which it may have a match.

    ``candidates`` holds materialized rows of ``node``, ``copies`` and ``shingles``. A shingle's
    anchor is the smallest node containing it. With shingles ordered by ascending frequency, the
    first shingle that two matching sets share is in both prefixes, so both are assigned to its
    anchor's region. ``marks`` lists a member's earlier regions, so that pairs occurring in several
    regions can be deduplicated.
    """
    postings = candidates.select("node", F.explode("shingles").alias("shingle"))
    frequency = F.count("*").alias("holders")
    anchor = F.min("node").alias("anchor")
    shingle_stats = postings.groupBy("shingle").agg(frequency, anchor)
    shared = materialize(shingle_stats.where(F.col("holders") > 1), "shared-shingles")
    bands = (
        skew_join(postings, shared, "shingle")
        .groupBy("node", "holders", "anchor")
        .count()
    )

    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("holders"), F.desc("anchor")
    )
    bands = bands.withColumn("from_here", F.sum("count").over(frequency_window))
    band_list = F.collect_list(F.struct("anchor", "from_here")).alias("bands")
    bands = bands.groupBy("node").agg(band_list)
    size = F.size("shingles").cast("long")
    prefix_bands = F.filter(
        "bands", lambda band: similarity.is_enough(band["from_here"], size)
    )
    regions = F.sort_array(F.array_distinct(prefix_bands["anchor"])).cast(
        "array<string>"
    )
    assignments = F.transform(
        "regions",
        lambda name, i: F.struct(
            name.alias("region"), F.slice("regions", 1, i).alias("marks")
        ),
    )
    assigned = candidates.join(bands, "node").withColumn("regions", regions)
    return assigned.select("node", "copies", "shingles", F.inline(assignments))
