"""Exact Jaccard similarity join on word shingles, implemented as a metric-space join.

``shingles``         shingle sets and the similarity threshold for linking two sets
``neighbourhoods``   initial regions, around the documents containing a set's rarest shingles
``voronoi``          in-memory partitioning with pivots, regions and windows within a single task
``regions``          the same partitioning on Spark, for regions too large for a single task
``join``             the similarity join and near-duplicate removal
"""
