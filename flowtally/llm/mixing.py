"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots, each filled by one block of words from one source. Slot ``i`` maps
to the point ``i`` times the golden ratio, modulo 1, and is assigned the source whose cumulative
weight interval contains that point. Any contiguous range of slots therefore matches the weights
much more closely than random sampling would. Each source's documents are shuffled and split into
fixed-size blocks, and its n-th slot receives its n-th block.

All ranks and running totals are computed blockwise, so neither documents nor sources are collected
into a single partition.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.lambdas import let
from flowtally.functions.literals import collection_literal
from flowtally.functions.numbers import or_zero
from flowtally.llm.columns import document_key, words
from flowtally.operators.ordered import (
    add_row_numbers,
    add_running_aggregates,
    add_running_totals,
)
from flowtally.operators.sieve import split_by_possible_match
from flowtally.operators.skew import lookup
from flowtally.plans.scratch import materialize
from flowtally.plans.sizing import get_parallelism

Weights = Mapping[str | None, float] | Sequence[float]

_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_STRIDE_CANDIDATES = 64


def _div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


def golden_stride(n_slots: int) -> int:
    """Return a stride such that ``stride / n_slots`` approximates the golden ratio modulo 1.

    The stride is coprime to ``n_slots``, so each multiple of ``1 / n_slots`` occurs once and each
    source gets its exact allocation. Small continued fraction terms keep the discrepancy low.
    """

    def continued_fraction_sum(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(n_slots * _INVERSE_GOLDEN_RATIO)
    candidates = range(max(ideal - _STRIDE_CANDIDATES, 1), ideal + _STRIDE_CANDIDATES)
    coprime = (stride for stride in candidates if math.gcd(stride, n_slots) == 1)
    return min(
        coprime,
        key=lambda stride: (continued_fraction_sum(stride), abs(stride - ideal)),
    )


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        weight_map = collection_literal(
            {k: v for k, v in weights.items() if k is not None}, "map<string, double>"
        )
        weight = F.when(source.isNull(), weights.get(None)).otherwise(
            weight_map[source]
        )
        return sources_df.withColumn("weight", or_zero(weight))
    sort_key = F.coalesce(F.concat(F.lit("0"), source), F.lit("1"))
    ranked_df = add_row_numbers(
        sources_df.withColumn("in_order", sort_key), "rank", ["in_order"]
    )
    weight = collection_literal(list(weights), "array<double>")[
        (F.col("rank") - 1) % len(weights)
    ]
    return materialize(ranked_df.select(*sources_df.columns, weight.alias("weight")))


def _allocate_targets(
    sources_df: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling: its weight times a common level, up to its cap.

    Sources saturate in order of cap-to-weight ratio. For each source, assuming that only the
    preceding sources are capped gives a lower bound on the level. The largest bound is exact.
    """
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    total_words, total_weight = sources_df.agg(
        or_zero(F.sum("source_size")), or_zero(F.sum(weight))
    ).first()
    weighted_df = sources_df.filter(weight > 0).withColumn("room", cap / weight)
    cumulative_df = add_running_totals(
        weighted_df, ["room"], {"caps": cap, "weights": weight}
    )
    remaining_words = share * total_words - (F.col("caps") - cap)
    remaining_weight = F.greatest(total_weight - (F.col("weights") - weight), weight)
    (level,) = cumulative_df.agg(
        or_zero(F.max(remaining_words / remaining_weight))
    ).first()
    return sources_df.withColumn("target", F.least(cap.cast("double"), weight * level))


def _assign_slots(sources_df: DataFrame, block_words: int) -> DataFrame:
    """Assign an ``origin`` and a ``block`` index to every ``slot``."""
    n_blocks = _div(F.col("quota") + block_words - 1, block_words)
    allocations_df = sources_df.filter(F.col("quota") > 0).select(
        "origin", F.to_json("origin").alias("name"), n_blocks.alias("blocks")
    )
    n_slots, n_sources = allocations_df.agg(
        or_zero(F.sum("blocks")), F.count("*")
    ).first()

    # Binned range join: with as many equal-width bins as sources, a point averages two candidates.
    bin_width = max(n_slots // max(n_sources, 1), 1)
    bins = F.sequence(_div(F.col("low"), bin_width), _div(F.col("high") - 1, bin_width))
    intervals_df = (
        add_running_totals(allocations_df, ["name"], {"high": F.col("blocks")})
        .withColumn("low", F.col("high") - F.col("blocks"))
        .select("origin", "low", "high", F.explode(bins).alias("cell"))
    )
    spark = sources_df.sparkSession
    strided_id = F.col("id").cast("decimal(19, 0)") * golden_stride(n_slots)
    point = (strided_id % max(n_slots, 1)).cast("long")
    points_df = spark.range(0, n_slots, 1, get_parallelism(spark)).select(
        F.col("id").alias("slot"),
        point.alias("point"),
        _div(point, bin_width).alias("cell"),
    )
    matched_df = lookup(points_df, materialize(intervals_df), ["cell"]).filter(
        "low <= point and point < high"
    )
    ranked_df = add_row_numbers(
        matched_df.select("slot", "origin"), "rank", ["slot"], ["origin"]
    )
    return ranked_df.select("slot", "origin", (F.col("rank") - 1).alias("block"))


def _split_into_blocks(docs: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split documents into the segments that make up each ``block`` of each source."""
    size = F.col("size")
    quota = F.col("quota")
    epoch = F.col("epoch")
    epochs = F.sequence(F.lit(0), F.expr("int((quota - 1) div source_size)"))
    doc_epochs_df = (
        docs.filter((size > 0) & (quota > 0))
        .withColumn("epoch", F.explode(epochs))
        .withColumn("draw", F.xxhash64("key", epoch, F.lit(seed)))
    )
    cumulative_df = add_running_aggregates(
        doc_epochs_df, ["draw", "row"], ["origin", "epoch"], sums={"passed": size}
    )
    start = epoch * F.col("source_size") + F.col("passed") - size
    end = F.least(start + size, quota)
    blocks = F.sequence(_div(start, block_words), _div(end - 1, block_words))
    block_start = F.col("block") * block_words
    segment_start = F.greatest(start, block_start)
    return (
        cumulative_df.filter(start < quota)
        .withColumn("block", F.explode(blocks))
        .select(
            *("origin", "block", "row", "key", "epoch"),
            (segment_start - block_start).alias("offset"),
            (segment_start - start).alias("first_word"),
            (F.least(end, block_start + block_words) - segment_start).alias("n_words"),
        )
    )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix; see :func:`mix_sources`."""

    _docs: DataFrame
    _sized: DataFrame
    _schedule: DataFrame

    def usage(self) -> DataFrame:
        """Report each input row's ``size``, words ``taken``, and source size and ``target``."""
        usage_df = self._schedule.groupBy("row").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self._sized.join(usage_df, "row", "left").select(
            *("key.doc_id", "size", "source_size", "target"),
            or_zero("taken").alias("taken"),
            *("origin.source", "first_slot"),
        )

    def texts(self) -> DataFrame:
        """Return the mixed text segments. Sort by ``slot`` and ``offset`` to read them in order.

        Each row is the segment of a document assigned to one slot. Its ``text`` holds ``n_words``
        words starting at ``first_word``, preserving the whitespace after each word. ``epoch`` is
        the number of times the document was used before.
        """
        fields = ["slot", "offset", "epoch", "first_word", "n_words"]
        by_row = self._schedule.groupBy("row", "key", "origin")
        scheduled_df = materialize(
            by_row.agg(F.collect_list(F.struct(*fields)).alias("pieces"))
        )
        candidates_df, _ = split_by_possible_match(
            self._docs.select(document_key().alias("key"), "text"), scheduled_df, "key"
        )
        texts_df = candidates_df.dropDuplicates(["key"])

        def extract_segments(spaced_words: Column) -> Column:
            def with_text(segment: Column) -> Column:
                start, n_words = (
                    segment[name].cast("int") for name in ("first_word", "n_words")
                )
                text = F.array_join(F.slice(spaced_words, start + 1, n_words), "")
                return segment.withField("text", text)

            return F.transform("pieces", with_text)

        segments = let(
            F.regexp_extract_all("text", F.lit(r"\S+\s*"), 0), extract_segments
        )
        return scheduled_df.join(texts_df, "key").select(
            "key.doc_id", "origin.source", F.inline(segments)
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a weighted mix of sources with ``share`` times the total word count of ``docs``.

    ``weights`` is either a mapping from ``source`` to weight (0 if missing) or a sequence assigned
    cyclically to the sources in code-point order. No document is used more than ``max_epochs``
    times; any shortfall is redistributed to the other sources by weight. Each source contributes
    its target, rounded to whole words, so only its last block can be shorter than ``block_words``.

    Null is treated as a separate source and sorts last. Null or empty text has size 0 and is never
    sampled. Rows with null or duplicate IDs are processed normally, other columns are ignored, and
    empty input produces an empty mix. The result is deterministic for the same rows and ``seed``.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0 or min(max_epochs, block_words) < 1:
        raise ValueError(
            "weights must be given and not negative, and the sizes at least 1"
        )
    doc_sizes_df = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            document_key().alias("key"),
            F.struct("source").alias("origin"),
            F.size(words("text")).cast("long").alias("size"),
        )
    )
    sources_df = materialize(
        doc_sizes_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
    )
    sources_df = _allocate_targets(
        _with_weights(sources_df, weights), share, max_epochs
    )
    sources_df = sources_df.withColumn("quota", F.round("target").cast("long"))
    enriched_df = lookup(doc_sizes_df, sources_df, ["origin"])
    segments_df = _split_into_blocks(enriched_df, block_words, seed)
    return MixPlan(
        docs,
        enriched_df,
        segments_df.join(_assign_slots(sources_df, block_words), ["origin", "block"]),
    )
