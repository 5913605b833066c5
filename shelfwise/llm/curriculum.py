"""Curriculum mixing: sample sources to target weights that vary over training.

A source's schedule defines its weight over training time, from 0 to 1. The schedule's integral
determines how many words the source contributes, and its cumulative integral how many are consumed
by a given time. Each source's documents are ordered by a seeded hash, and that order repeats every
epoch. Inverting the cumulative integral at a copy's word offset gives the copy's training time,
called its position.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    element_at,
    explode,
    forall,
    greatest,
    least,
    lit,
    raise_error,
    regexp_count,
    regexp_extract,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfwise.llm import frames
from shelfwise.llm.frames import skew_safe_join, let, materialize
from shelfwise.operators.numbering import with_offset

# Upper limit on the target number of documents per window partition. Doesn't affect the order.
DOCS_PER_SLICE = 100_000

_SHUFFLE_KEY_BITS = 31


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Plan how often and when each document (``doc_id``, ``text``, ``source``) is trained on.

    ``schedules`` has one row per ``source``, whose ``weights`` are two or more non-negative numbers
    at evenly spaced times, linearly interpolated. A budget of ``volume`` times the corpus word
    count is allocated to the sources in proportion to their mean weights. Each target is capped at
    ``max_epochs`` times the source's word count, and the excess is redistributed to the other
    sources. Documents are never split, so a source misses its target by at most half a document.

    Returns one row per document: the ``carry`` columns in a ``doc`` struct, its ``size`` in words,
    its source's ``source_size`` and ``target``, and the ``positions`` of its copies. A null source
    is treated like any other. Texts without words and sources without a schedule are never sampled.
    """
    word_count = regexp_count(
        frames.text_or_empty(), lit(f"[^{frames.WHITE_SPACE}]+")
    ).cast("long")
    shuffle_key = xxhash64(lit(seed), frames.row_key())
    sized_docs = docs.select(
        struct(*carry).alias("doc"),
        _null_safe_source_key(),
        word_count.alias("size"),
        shuffle_key.alias("lot"),
    )
    sliced_docs = _with_slices(sized_docs)
    slices = materialize(sliced_docs.groupBy("slice").agg(F.sum("size").alias("words")))
    slices = with_offset(slices, ["slice"], "offset", weight=col("words"))
    targets = _allocate_source_targets(
        slices, _with_schedule_integrals(schedules), volume, max_epochs
    )
    slice_starts = skew_safe_join(
        slices.withColumn("key", col("slice.key")), targets, "key", "inner"
    )
    slice_starts = materialize(
        slice_starts.withColumn("start", col("offset") - col("source_offset"))
    )

    running_window = (
        Window.partitionBy("slice")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    doc_offsets = sliced_docs.withColumn(
        "in_slice", F.sum("size").over(running_window) - col("size")
    )
    joined = skew_safe_join(doc_offsets, slice_starts, "slice", "inner")
    midpoint = col("start") + col("in_slice") + col("size") / 2
    return joined.select(
        "doc", "size", "source_size", "target", _copy_positions(midpoint)
    )


def to_training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan into one row per copy, sorted by position, with the documents' columns."""
    copies = plan.select("doc", explode("positions").alias("position"))
    return copies.orderBy("position", "doc.source", "doc.doc_id").select("doc.*")


def with_training_step(docs: DataFrame, output: str = "step") -> DataFrame:
    """Add or replace ``output``, the zero-based row number in a saved ``to_training_order`` result.

    A scan bin-packs Parquet files by size, which loses their order. The row number is therefore
    computed as the row's index within its file plus the row count of the files written by earlier
    tasks, without shuffling the documents. Input that isn't file-backed is materialized first.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        docs = materialize(docs)
        metadata = docs.metadataColumn("_metadata")
    indexed_docs = docs.select(
        struct(docs["*"]).alias("doc"),
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("index"),
    )
    partition_id = regexp_extract("file", r"/part-(\d+)[^/]*$", 1).try_cast("long")
    file_offsets = with_offset(
        indexed_docs.groupBy("file").count(),
        [partition_id, "file"],
        "start",
        col("count"),
    )
    joined = skew_safe_join(indexed_docs, materialize(file_offsets), "file", "inner")
    step = col("start") + col("index")
    return joined.select(col("doc").withField(output, step).alias("doc")).select(
        "doc.*"
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("key")


def _with_slices(sized_docs: DataFrame) -> DataFrame:
    """Split each source into shuffle-key ranges so that a skewed source is spread across tasks."""
    counts = materialize(sized_docs.groupBy("key").count())
    target_size = frames.total(counts, "count") / (
        4 * frames.get_shuffle_partitions(sized_docs.sparkSession)
    )
    n_slices = F.ceil(col("count") / max(1, min(DOCS_PER_SLICE, ceil(target_size))))
    key_prefix = shiftright("lot", 64 - _SHUFFLE_KEY_BITS) + 2 ** (
        _SHUFFLE_KEY_BITS - 1
    )
    slice_index = shiftright(key_prefix * n_slices, _SHUFFLE_KEY_BITS).alias("number")
    joined = skew_safe_join(sized_docs, counts, "key", "inner")
    return joined.select(
        "doc", "size", "lot", struct("key", slice_index).alias("slice")
    )


def _with_schedule_integrals(schedules: DataFrame) -> DataFrame:
    """Add each schedule's cumulative integral at its knots (``areas``) and its mean ``weight``."""
    weights = col("weights").cast("array<double>")
    is_valid = (size(weights) >= 2) & forall(
        weights, lambda w: (w >= 0) & (w < float("inf"))
    )
    error = raise_error(
        lit("A schedule needs two or more finite, non-negative weights")
    )
    validated = schedules.select(
        _null_safe_source_key(),
        when(is_valid, weights).otherwise(error).alias("weights"),
    )

    def integrate_to_knot(weight: Column, knot: Column) -> Column:
        prefix_sum = aggregate(
            F.slice("weights", 1, knot + 1), lit(0.0), lambda acc, x: acc + x
        )
        return prefix_sum - (col("weights")[0] + weight) / 2

    integrated = validated.withColumn("areas", transform("weights", integrate_to_knot))
    return integrated.withColumn(
        "weight", element_at("areas", -1) / (size("areas") - 1)
    )


def _allocate_source_targets(
    slices: DataFrame, schedules: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by water-filling: uncapped sources absorb capped sources' excess."""
    source_sizes = slices.groupBy("slice.key").agg(
        F.sum("words").alias("source_size"), F.min("offset").alias("source_offset")
    )
    sources = materialize(
        source_sizes.join(schedules, "key", "left").fillna({"weight": 0.0})
    )
    budget = volume * frames.total(sources, "source_size")
    cap = max_epochs * col("source_size")
    weight = col("weight")
    rate = 0.0
    while True:
        is_capped = weight * rate > cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap).otherwise(0)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (next_rate := (budget - capped_words) / uncapped_weight) <= rate
        ):
            return sources.withColumn(
                "target", least(weight * rate, cap).cast("double")
            )
        rate = next_rate


def _copy_positions(midpoint: Column) -> Column:
    """Return the position of each copy whose midpoint falls within the source's word target."""
    n_epochs = F.ceil((col("target") - midpoint) / col("source_size")).cast("int")
    positions = transform(
        sequence(lit(0), n_epochs - 1),
        lambda epoch: _inverse_schedule_cdf(
            (midpoint + epoch * col("source_size")) / col("target")
        ),
    )
    is_sampled = (col("size") > 0) & (midpoint < col("target"))
    return when(is_sampled, positions).otherwise(array()).alias("positions")


def _inverse_schedule_cdf(fraction: Column) -> Column:
    """Solve a quadratic for the time at which the schedule reaches ``fraction`` of its integral."""
    weights, areas = col("weights"), col("areas")
    n_segments = size(areas) - 1

    def solve_for_time(area: Column) -> Column:
        knot = (
            least(size(F.filter(areas, lambda knot_area: knot_area < area)), n_segments)
            - 1
        )
        remainder = area - areas[knot]
        intercept = weights[knot]
        slope = weights[knot + 1] - weights[knot]
        sqrt_discriminant = sqrt(
            greatest(intercept * intercept + 2 * slope * remainder, lit(0.0))
        )
        return (knot + 2 * remainder / (intercept + sqrt_discriminant)) / n_segments

    return let(fraction * element_at(areas, -1), solve_for_time)
