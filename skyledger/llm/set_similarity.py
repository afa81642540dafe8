"""Exact Jaccard similarity on a table of sets, with the columns ``node`` and ``shingles``."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.runtime import materialize_lookup, checkpoint


def verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the node pairs ``(a, b)`` whose exact similarity meets the threshold. Put high-degree nodes in ``b``."""

    def join_side(name: str) -> DataFrame:
        # Force a sort-merge join: Spark cannot estimate array sizes and might otherwise broadcast the sets.
        return sets.select(
            F.col("node").alias(name), F.col("shingles").alias(f"{name}_set")
        ).hint("merge")

    joined = pairs.join(join_side("a"), "a").join(join_side("b"), "b")
    overlap = F.size(F.array_intersect("a_set", "b_set"))
    return joined.filter(
        F.size("b_set") <= _max_partner_size(F.size("a_set"), overlap, threshold)
    ).select("a", "b")


def find_cross_component_candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs ``(a, b)`` that include every similar pair of sets with different ``component`` values.

    Shingles are ordered by ascending frequency, and a shared shingle yields a candidate only if enough shingles follow
    it in both sets (the positional filter of Xiao et al., "Efficient similarity joins for near duplicate detection",
    2008). This prunes pairs that share only boilerplate. Members of the largest component in a shingle's posting list
    are not used as probes, which avoids a self-join of a large duplicate cluster.
    """
    exploded = sets.select(
        "node",
        "component",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    frequencies = exploded.groupBy("shingle").agg(
        F.count("*").alias("frequency"), F.min("component"), F.max("component")
    )
    frequencies = materialize_lookup(
        frequencies.filter("`min(component)` < `max(component)`").select(
            "shingle", "frequency"
        )
    )

    max_overlap = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("frequency"), "shingle")
    )
    postings = exploded.join(frequencies, "shingle").withColumn(
        "reach", _max_partner_size(F.col("size"), max_overlap, threshold)
    )
    ratio = Fraction(str(threshold))
    postings = postings.filter(
        F.col("reach") * ratio.denominator
        >= F.col("size").cast("long") * ratio.numerator
    )
    postings = checkpoint(postings.drop("frequency"))

    size_bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
    component_stats = postings.groupBy("shingle", "component").agg(
        F.count("*").alias("members"), *size_bounds
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max_by("component", "members").alias("component"), *size_bounds
    )
    probes = materialize_lookup(
        _join_candidates(postings, materialize_lookup(shingle_stats)).select("a.*")
    )
    nodes = F.col("a.node"), F.col("b.node")
    return (
        _join_candidates(probes, postings)
        .select(F.least(*nodes).alias("a"), F.greatest(*nodes).alias("b"))
        .distinct()
    )


def _join_candidates(left: DataFrame, right: DataFrame) -> DataFrame:
    condition = "a.shingle = b.shingle AND a.component != b.component AND a.size <= b.reach AND b.size <= a.reach"
    return left.alias("a").join(right.alias("b"), F.expr(condition))


def _max_partner_size(size: Column, overlap: Column, threshold: float) -> Column:
    """Return the largest size of a set that meets the threshold with this overlap, using exact integer arithmetic."""
    ratio = Fraction(str(threshold))
    max_size_sum = F.call_function(
        "div",
        overlap.cast("long") * sum(ratio.as_integer_ratio()),
        F.lit(ratio.numerator),
    )
    return max_size_sum - size
