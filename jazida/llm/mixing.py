"""Mix sources to target weights by upsampling and downsampling their documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from jazida.llm.corpus import uniform, pack_row, words
from jazida.operators.lookup import Lookup
from jazida.operators.ordered import OrderedGroups
from jazida.sources.workspace import spill

Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row by its count from :func:`sample_copy_counts`, preserving all columns."""
    copy_counts = sample_copy_counts(docs, weights, budget, max_rate, seed)
    return copy_counts.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def sample_copy_counts(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Sample the number of ``copies`` of each ``row`` to include in the mix.

    A document gets ``floor(rate)`` copies, plus one with probability equal to the fractional part
    of its source's rate. Sampling hashes ``seed``, id and text, so it is deterministic across
    reruns, task retries and duplicate rows. Null or empty texts have ``size`` 0 and are sampled
    normally. Rows also include ``source_size`` and ``target``; see :func:`compute_source_rates`.
    """
    rates = spill(compute_source_rates(docs, weights, budget, max_rate))
    # Wrap the source in a struct to make the join null-safe.
    join_key = struct("source").alias("key")
    rows = docs.select(
        pack_row(),
        join_key,
        F.size(words("text")).cast("bigint").alias("size"),
        uniform(lit(seed), "doc_id", "text").alias("draw"),
    )
    with_rates = Lookup(
        rates.select(join_key, "source_size", "target", "rate"), ["key"]
    ).join(rows)
    copies = floor("rate") + (col("draw") < col("rate") % 1).cast("int")
    return with_rates.select(
        "row", "size", "source_size", "target", copies.cast("int").alias("copies")
    )


def compute_source_rates(
    docs: DataFrame, weights: Weights, budget: float = 1.0, max_rate: float = 3
) -> DataFrame:
    """Compute the word count (``source_size``), ``target`` and sampling ``rate`` per ``source``.

    ``budget`` times the corpus word count is allocated by weight. Each source is capped at
    ``max_rate`` times its size, and the excess is redistributed to the others. ``weights`` is
    either a mapping by source, defaulting to 0, or a sequence cycled over the sources in code point
    order. Null is a separate source and sorts last. A source with no words has rate 0.
    """
    size = F.sum(F.size(words("text"))).alias("source_size")
    sources = _with_weights(
        spill(docs.groupBy("source").agg(size, lit(0).alias("all"))), weights
    )
    capacity = col("source_size") * float(max_rate)
    words_per_weight = _words_per_weight(sources.withColumn("room", capacity), budget)
    target = least(capacity, col("weight") * words_per_weight)
    rate = zeroifnull(try_divide(target, "source_size"))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below 0")
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    with_null_flag = sources.withColumn("unnamed", isnull("source"))
    ordered = OrderedGroups(with_null_flag, ["all"], ["unnamed", "source"])
    numbered = ordered.with_running({"sources": lit(1)})
    index = (col("sources_before") % len(values)).cast("int")
    return spill(
        numbered.withColumn("weight", get(lit(list(map(float, values))), index))
    )


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute the words allocated per unit of weight to sources below capacity (water-filling).

    Sources saturate in order of capacity per weight. Assuming too few or too many are saturated
    can only lower the allocation for the rest, so the maximum over all cutoffs is the true value.
    """
    word_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weighted = sources.filter("weight > 0").withColumn(
        "full_at", try_divide("room", "weight")
    )
    cumulative = OrderedGroups(weighted, ["all"], ["full_at", "source"]).with_running(
        {"room": col("room"), "weight": col("weight")}
    )
    remaining_weight = greatest(col("weight_total") - col("weight_before"), "weight")
    return (
        cumulative.agg(
            F.max((word_budget - col("room_before")) / remaining_weight)
        ).first()[0]
        or 0.0
    )
