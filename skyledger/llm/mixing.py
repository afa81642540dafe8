"""Curriculum-based data mixing, with source weights that change over the course of training.

Training runs from position 0 to 1. A *schedule* has the columns ``source`` and ``weights``. Weights are given at
evenly spaced positions and linearly interpolated; a single weight is constant. The integral of that curve determines
how much of a source is sampled. Its shape determines when: each document is placed where the normalized cumulative
weight equals the fraction of the source's target that precedes it (inverse CDF).
"""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import let, prefix_scan, unpack_row, pack_row, word_count
from skyledger.llm.running_totals import (
    compute_bucket_offsets,
    with_hash_bucket,
    with_range_bucket,
    with_exclusive_prefix_sum,
)
from skyledger.runtime import checkpoint


def build_ramped_schedule(docs: DataFrame, mean_weights: Sequence[float]) -> DataFrame:
    """Build a schedule where all sources start at the same weight and ramp linearly to average ``mean_weights``.

    Mean weights are assigned round-robin to the sources in ``docs``, sorted by code point with nulls last.
    """
    order = F.col("source").asc_nulls_last()
    ranked = with_exclusive_prefix_sum(
        with_range_bucket(docs.select("source").distinct(), order), F.lit(1), order
    )
    mean_weight = F.get(
        F.lit([float(weight) for weight in mean_weights]),
        (F.col("before") % len(mean_weights)).cast("int"),
    )
    initial_weight = F.lit(float(min(mean_weights)))
    return ranked.select(
        "source",
        F.array(initial_weight, 2 * mean_weight - initial_weight).alias("weights"),
    )


def assign_positions(
    docs: DataFrame,
    schedule: DataFrame,
    budget: float | None = None,
    max_epochs: float = 3.0,
    size: Column | None = None,
    key: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, the per-source ``source_size`` and ``target``, and ``positions`` (one per sampled occurrence).

    ``size`` defaults to the word count. ``budget`` defaults to the total size of all documents and is allocated to
    sources by mean weight. Each source is capped at ``max_epochs`` times its size, and the excess is redistributed.

    Each source is sampled cyclically in a deterministic order set by ``key`` and ``seed``. Documents are never split,
    so the sampled size is within half a document of the target.

    A null source is treated as a regular source. Zero-size documents and sources missing from the schedule are never
    sampled. Null, negative and non-finite weights count as 0. If a source has multiple schedule rows, the
    lexicographically greatest ``weights`` array is used.
    """
    size = word_count("text") if size is None else size
    # Structs with null fields compare equal, so wrapping the source gives a null-safe join key.
    source_key = F.struct("source").alias("origin")
    df = docs.select(
        pack_row(),
        source_key,
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(seed), *key).alias("draw"),
    )
    df = with_hash_bucket(df, "draw")
    bucket_offsets = checkpoint(compute_bucket_offsets(df, F.col("size"), "origin"))
    sources = bucket_offsets.groupBy("origin").agg(
        F.sum("bucket_total").alias("source_size")
    )
    weight_curves = _integrate_schedule(
        schedule.groupBy(source_key).agg(F.max("weights").alias("weights"))
    )
    sources = _with_targets(
        checkpoint(sources.join(weight_curves, "origin", "left")), budget, max_epochs
    )

    df = with_exclusive_prefix_sum(
        df,
        F.col("size"),
        F.col("draw"),
        "origin",
        starts=bucket_offsets.join(sources, "origin"),
    )
    midpoint = F.col("before") + F.col("size") / 2
    epochs = F.sequence(
        F.lit(0),
        F.ceil((F.col("target") - midpoint) / F.col("source_size")).cast("int") - 1,
    )
    positions = F.transform(
        epochs,
        lambda epoch: _inverse_cdf(
            (epoch * F.col("source_size") + midpoint) / F.col("target")
        ),
    )
    is_sampled = (F.col("size") > 0) & (midpoint < F.col("target"))
    df = df.withColumn("positions", F.when(is_sampled, positions).otherwise(F.array()))
    return unpack_row(df, "size", "source_size", "target", "positions")


def build_training_mix(
    positioned_docs: DataFrame,
    ties: Sequence[str] = ("source",),
    keep_unused: bool = False,
) -> DataFrame:
    """Explode the output of ``assign_positions`` into one row per document and ``epoch``, sorted by ``position``.

    ``ties`` lists the tie-breaker columns. With ``keep_unused``, unsampled documents are included last, with a null
    epoch and position.
    """
    explode = F.posexplode_outer if keep_unused else F.posexplode
    samples = positioned_docs.select(
        pack_row(), explode("positions").alias("epoch", "position")
    )
    samples = unpack_row(samples, "epoch", "position").drop("positions")
    return samples.orderBy(F.col("position").asc_nulls_last(), *ties)


def _integrate_schedule(schedule: DataFrame) -> DataFrame:
    """Sanitize ``weights``, then add ``areas`` (the cumulative trapezoidal integral) and the mean ``weight``."""
    weights = F.transform(
        F.col("weights").cast("array<double>"),
        lambda w: F.when((w > 0) & (w < float("inf")), w).otherwise(0.0),
    )
    weights = F.when(F.size("weights") == 1, F.concat(weights, weights)).otherwise(
        weights
    )
    n_segments = F.size("weights") - 1
    areas = F.zip_with(
        F.slice("weights", 1, n_segments),
        F.slice("weights", 2, n_segments),
        lambda a, b: (a + b) / 2,
    )
    return (
        schedule.filter(F.size("weights") > 0)
        .withColumn("weights", weights)
        .withColumn("areas", prefix_scan(areas, operator.add))
        .withColumn("weight", F.element_at("areas", -1) / n_segments)
    )


def _with_targets(
    sources: DataFrame, budget: float | None, max_epochs: float
) -> DataFrame:
    """Add ``target`` by water-filling: scale up allocations until uncapped sources absorb the remaining budget."""
    weight = F.coalesce("weight", F.lit(0.0))
    max_size = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_size
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_size).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            ((total_size if budget is None else budget) - capped_size) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", F.least(max_size, weight * scale))
        scale = next_scale


def _inverse_cdf(fraction: Column) -> Column:
    """Return the position where the area under the source's weight curve reaches ``fraction`` of its total."""
    weights, areas = F.col("weights"), F.col("areas")

    def solve_in_segment(target_area: Column, segment: Column) -> Column:
        w0 = F.get(weights, segment)
        w1 = F.get(weights, segment + 1)
        remaining_area = target_area - F.coalesce(F.get(areas, segment - 1), F.lit(0.0))
        # Solve w0 * x + (w1 - w0) * x^2 / 2 = remaining_area, in a form that is also valid when w0 == w1.
        weight_at_root = F.sqrt(
            F.greatest(w0 * w0 + 2 * (w1 - w0) * remaining_area, F.lit(0.0))
        )
        return (segment + 2 * remaining_area / (w0 + weight_at_root)) / F.size(areas)

    def invert(target_area: Column) -> Column:
        return let(
            F.size(F.filter(areas, lambda area: area < target_area)),
            lambda segment: solve_in_segment(target_area, segment),
        )

    return let(F.least(fraction, F.lit(1.0)) * F.element_at(areas, -1), invert)
