"""Exact similarity joins that use blocking to avoid a cross join.

Each item is assigned to a few blocks, both as an *indexed* entry and as a *probe*, so that any two
similar items are guaranteed to share a block. An oversized block, such as that of a common first
name, is split by applying the same blocking rule to the remainder of each item. No block or pair
is ever dropped.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    left,
    length,
    levenshtein,
    lit,
    reverse,
    sequence,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from jazida.operators.frames import (
    explode_structs,
    make_struct,
    get_shuffle_partitions,
    union_all,
)
from jazida.operators.lookup import Lookup
from jazida.sources.workspace import materialize, spill

MAX_BLOCK_PAIRS = 20_000

# Larger sets are blocked on at most two shared elements, since they have too many triples.
_SMALL_SET_SIZE = 14


def edit_distance_pairs(strings: DataFrame, max_edits: int) -> DataFrame:
    """Find the unique pairs of values in a column with an edit distance of 1 to ``max_edits``.

    Returns ``item_a``, ``item_b`` and ``distance``. One of the shorter string's ``max_edits + 1``
    segments must appear unchanged at a nearby offset in the longer (Li et al., "Pass-Join", 2011).
    """
    roles = [make_struct(is_probe=False, excess=0)]
    roles += [
        make_struct(is_probe=True, excess=length_diff)
        for length_diff in range(max_edits + 1)
    ]
    entries = materialize(strings.toDF("item").dropna().distinct()).select(
        "item", col("item").alias("rest"), explode_structs(roles)
    )
    entries = entries.withColumn("block", length("item") - col("excess"))
    candidates = _generate_candidate_pairs(
        _split_blocks_by_segment(entries, max_edits),
        split=lambda oversized: _split_blocks_by_segment(
            _strip_common_affixes(oversized), max_edits
        ),
    )
    is_canonical = struct(length("item_a"), "item_a") < struct(
        length("item_b"), "item_b"
    )
    distance = when(is_canonical, levenshtein("item_a", "item_b", max_edits))
    return candidates.withColumn("distance", distance).filter("distance > 0").distinct()


def _split_blocks_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Split blocks by one segment of each entry's ``rest``, removing that segment from ``rest``."""
    segment_count = max_edits + 1
    alignments = [
        make_struct(segment=segment, shift=shift)
        for segment in range(segment_count)
        for shift in range(-segment, segment + 1)
    ]
    segment = col("segment")
    shift = col("shift")
    length_diff = col("excess")
    within_edit_budget = F.abs(length_diff - shift) <= max_edits - segment
    indexed_length = length("rest") - length_diff
    start = (segment * indexed_length / segment_count).cast("int") + shift
    end = ((segment + 1) * indexed_length / segment_count).cast("int") + shift
    return (
        entries.select("*", explode_structs(alignments))
        .filter(within_edit_budget & (col("is_probe") | (shift == 0)))
        .filter((start >= 0) & (end <= length("rest")))
        .select(
            "item",
            "is_probe",
            "excess",
            xxhash64("block", segment, substr("rest", start + 1, end - start)).alias(
                "block"
            ),
            concat(left("rest", start), substr("rest", end + 1)).alias("rest"),
            (indexed_length - (end - start) >= segment_count).alias("can_split"),
        )
    )


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each block's common prefix and suffix from ``rest``, which preserves edit distances."""

    def common_prefix_length(text: Column) -> Column:
        # A prefix shared by the lexicographic min and max is shared by every string between them.
        min_text, max_text = F.min(text), F.max(text)
        lengths = sequence(lit(0), F.min(length(text)))
        return array_max(
            F.filter(lengths, lambda n: left(min_text, n) == left(max_text, n))
        )

    affix_lengths = entries.groupBy("block").agg(
        common_prefix_length(col("rest")).alias("head"),
        common_prefix_length(reverse("rest")).alias("tail"),
        F.min(length("rest")).alias("shortest"),
    )
    stripped = expr(
        "substr(rest, head + 1, length(rest) - least(head + tail, shortest))"
    )
    return (
        Lookup(materialize(affix_lengths), ["block"])
        .join(entries)
        .withColumn("rest", stripped)
    )


def jaccard_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Find the unique pairs of items with a Jaccard similarity of at least ``threshold``.

    ``sets`` has a unique ``item`` and its distinct ``elements``. Returns ``item_a``, ``item_b`` and
    ``similarity``. Uses prefix filtering: with the rarest elements first, a similar set's next
    shared element is at most a few positions away (Xiao et al., "Efficient Similarity Joins", 2008).
    """
    exact_threshold = Fraction(str(threshold))
    sets = materialize(_sort_elements_by_frequency(sets))
    size = F.size("elements")

    def max_unmatched(min_overlap: Fraction) -> Column:
        return size - ceil(size * min_overlap.numerator / min_overlap.denominator).cast(
            "int"
        )

    # The smaller set of a pair is the indexed one, so it needs a higher overlap fraction.
    roles = [
        make_struct(
            is_probe=False,
            spare=max_unmatched(2 * exact_threshold / (1 + exact_threshold)),
        ),
        make_struct(is_probe=True, spare=max_unmatched(exact_threshold)),
    ]
    initial_state = {"block": lit(0), "position": lit(0), "depth": lit(0)}
    entries = sets.select("*", explode_structs(roles)).withColumns(initial_state)
    candidates = _generate_candidate_pairs(
        _split_blocks_by_element(entries), split=_split_blocks_by_element
    )
    pairs = (
        _canonicalize_pairs(candidates, "item_a", "item_b")
        .distinct()
        .join(sets.toDF("item_a", "elements_a"), "item_a")
        .join(sets.toDF("item_b", "elements_b"), "item_b")
    )
    overlap = F.size(array_intersect("elements_a", "elements_b"))
    similarity = overlap / (F.size("elements_a") + F.size("elements_b") - overlap)
    scored = pairs.select("item_a", "item_b", similarity.alias("similarity"))
    return scored.filter(col("similarity") >= threshold)


def _sort_elements_by_frequency(sets: DataFrame) -> DataFrame:
    occurrences = sets.select("item", explode("elements").alias("element"))
    frequencies = occurrences.groupBy("element").count().filter("count > 1")
    with_counts = Lookup(frequencies, ["element"]).join(occurrences)
    # collect_list is bounded here: it only reassembles the elements of one input row.
    sorted_elements = sort_array(collect_list(struct("count", "element")))["element"]
    return with_counts.groupBy("item").agg(sorted_elements.alias("elements"))


def _split_blocks_by_element(entries: DataFrame) -> DataFrame:
    """Split blocks by the next shared element (or none), skipping up to ``spare`` elements."""
    size = F.size("elements")
    index = col("position") + col("skipped")
    skip_counts = sequence(lit(0), least("spare", size - col("position")))
    return entries.withColumn("skipped", explode(skip_counts)).select(
        "item",
        "elements",
        "is_probe",
        xxhash64("block", get("elements", index)).alias("block"),
        least(index + 1, size).alias("position"),
        (col("spare") - col("skipped")).alias("spare"),
        (col("depth") + 1).alias("depth"),
        ((index < size) & ((size <= _SMALL_SET_SIZE) | (col("depth") == 0))).alias(
            "can_split"
        ),
    )


def _generate_candidate_pairs(
    entries: DataFrame, split: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pair each indexed ``item_a`` with every probe ``item_b`` in the same block."""
    indexed_count = count_if(~col("is_probe"))
    probe_count = count_if("is_probe")
    candidate_dfs = []
    while True:
        block_stats = entries.groupBy("block").agg(
            ((indexed_count + 1.0) * (probe_count + 1) > MAX_BLOCK_PAIRS).alias(
                "is_crowded"
            ),
            (least(indexed_count, probe_count) > 0).alias("has_pairs"),
            F.max("can_split").alias("splits"),
        )
        oversized_blocks = materialize(block_stats.filter("is_crowded"))
        if oversized_blocks.isEmpty():
            return union_all([*candidate_dfs, _join_within_blocks(entries)])
        flagged = Lookup(oversized_blocks, ["block"]).join(entries)
        candidate_dfs.append(_join_within_blocks(flagged.filter(isnull("is_crowded"))))
        pending = spill(flagged.filter("has_pairs"))
        if not oversized_blocks.filter("has_pairs AND NOT splits").isEmpty():
            candidate_dfs.append(
                _join_within_blocks(pending.filter("NOT splits"), is_crowded=True)
            )
        entries = split(pending.filter("splits"))


def _join_within_blocks(entries: DataFrame, is_crowded: bool = False) -> DataFrame:
    indexed = entries.filter("NOT is_probe").select(
        "block", col("item").alias("item_a")
    )
    probes = entries.filter("is_probe").select("block", col("item").alias("item_b"))
    if is_crowded:
        return (
            Lookup(indexed, ["block"])
            .join(_repartition_by_key(probes, "item_b"), "inner")
            .drop("block")
        )
    # Force a sort-merge join: Spark estimates rows at their pre-explode size and may broadcast.
    indexed = _repartition_by_key(indexed, "block").hint("merge")
    return indexed.join(_repartition_by_key(probes, "block"), "block").drop("block")


def _repartition_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out, even if the input is small."""
    return rows.repartition(get_shuffle_partitions(rows), key)


def expand_to_member_pairs(
    members: DataFrame, item_pairs: DataFrame, exact_match_score: object
) -> DataFrame:
    """Expand item pairs into pairs of member rows: ``id_a`` < ``id_b`` and a score.

    ``members`` has a unique ``id`` and its ``item``. Rows with the same item are also paired, with
    ``exact_match_score``. Duplicate items are compared once and fan out into result rows only here.
    """
    (score_col,) = set(item_pairs.columns) - {"item_a", "item_b"}
    duplicate_items = members.groupBy("item").count().filter("count > 1")
    all_item_pairs = item_pairs.select("item_a", "item_b", score_col).union(
        duplicate_items.select("item", "item", lit(exact_match_score))
    )
    member_lookup = Lookup(members, ["item"])

    def join_members(rows: DataFrame, side: str) -> DataFrame:
        joined = member_lookup.join(
            rows.withColumn("item", col(f"item_{side}")), "inner"
        )
        return joined.withColumnRenamed("id", f"id_{side}")

    with_id_a = join_members(materialize(all_item_pairs), "a")
    member_pairs = join_members(_repartition_by_key(with_id_a, "id_a"), "b").filter(
        "item_a != item_b OR id_a < id_b"
    )
    return _canonicalize_pairs(
        member_pairs.select("id_a", "id_b", score_col), "id_a", "id_b"
    )


def _canonicalize_pairs(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    ordered = {
        left_col: least(left_col, right_col),
        right_col: greatest(left_col, right_col),
    }
    return pairs.filter(col(left_col) != col(right_col)).withColumns(ordered)
