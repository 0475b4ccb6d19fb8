"""Near-duplicate line removal based on the Jaccard similarity of word sets.

This is an exact set-similarity join using built-in Spark functions:

1. Sort words by ascending frequency. Two similar lines must share one of their rarest words, the
   *prefix*. Deduplicate lines with identical word sets, keeping the first.
2. Self-join on prefix words with the length and positional filters of Xiao et al. (2008) and the
   bitmap filter of Sandes et al. (2017). A semi join keeps the lines that have a candidate match.
3. For skewed words, which many candidates share, verify each line against its predecessor.
4. Verify the unmatched lines against all earlier lines that pass the filters. Lines of a skewed
   word are joined in batches of increasing size, and matched lines skip later batches, so a near
   duplicate is compared with only a few lines of its cluster, regardless of the cluster's size.
"""

from fractions import Fraction
from math import log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lag,
    lit,
    pmod,
    posexplode,
    regexp_replace,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from jazida.llm.corpus import (
    DOCUMENT_KEY,
    WORD,
    document_key,
    let,
    unpack_with_text,
    uniform,
    pack_row,
)
from jazida.operators.frames import get_shuffle_partitions
from jazida.operators.lookup import Lookup, broadcast_if_small
from jazida.operators.ranges import any_of
from jazida.sources.workspace import Materializer, spill, working_tables

# Word counts use about one hash bucket per two documents, capped at a 16 MB table sent to every task.
# Collisions overestimate word frequencies, which costs time but never loses a match.
MAX_BUCKET_BITS = 21

# A word is a hot key if its lines could overload a task. This is the minimum count to qualify.
MIN_HOT_COUNT = 1_000

# If more candidates than this share a word, they are first compared with their predecessors.
MAX_PAIRED_LINES = 16

# Per-batch growth factor for the cumulative number of lines compared for a skewed word.
_WAVE_GROWTH = 16

# A word's rank is its hash with the top byte replaced by a frequency level, 2 * log2(count).
# The top 40 bits of a rank are its token.
_LEVEL_SHIFT = 56
_TOKEN_SHIFT = 24

_LINE_KEY = [*DOCUMENT_KEY, "line_no"]
_BITMAPS = ("bitmap_0", "bitmap_1")
_OTHER_SPACES = "\t\x0b\x0c\r"
_LINES_PER_SALT = 64


def drop_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Drop lines whose word-set Jaccard similarity to an earlier line is at least ``threshold``.

    Lines are split on ``\\n`` and ordered by ``doc_id`` (nulls last), then by line number. The
    earlier line may be in the same document, and may itself be dropped. Blank lines are kept.

    Documents that lose all their words are dropped; those already null, empty or blank are kept.
    All columns are preserved, with ``text`` and ``n_chars`` updated. Different texts with the same
    id are ordered by hash. Rows with the same id and text count as one document and all get the
    same result. Lines and texts may have any length.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    with working_tables(docs.sparkSession) as store:
        retained_lines = _find_lines_to_keep(
            docs, Fraction(threshold).limit_denominator(10**6), store
        )
        per_document = retained_lines.repartition(*DOCUMENT_KEY).groupBy(*DOCUMENT_KEY)
        retained_by_doc = spill(per_document.agg(collect_list("line_no").alias("kept")))
    rows = docs.select(pack_row(), *document_key())
    joined = rows.join(broadcast_if_small(retained_by_doc), DOCUMENT_KEY, "left")
    text = col("row.text")
    line_numbers = col("kept")
    retained_docs = joined.filter(
        line_numbers.isNotNull() | text.isNull() | ~text.rlike(WORD)
    )
    return unpack_with_text(
        retained_docs, coalesce(_keep_lines(text, line_numbers), text)
    )


def _find_lines_to_keep(
    docs: DataFrame, threshold: Fraction, store: Materializer
) -> DataFrame:
    """Return the keys of non-blank lines that match no earlier line."""
    lines = _explode_lines(docs)
    bucket_bits = min(int(log2(docs.count() + 2**14)), MAX_BUCKET_BITS)
    words = lines.select(explode(split("content", " ")).alias("word"))
    counts = store(
        words.groupBy(_bucket(xxhash64("word"), bucket_bits).alias("bucket")).count()
    )
    sets = store(
        _deduplicate_word_sets(_rank_words(lines, counts, bucket_bits), threshold)
    )

    candidates = store(
        _find_candidate_sets(
            sets, threshold, _first_hot_token(counts, threshold), store
        )
    )
    candidate_keys = broadcast_if_small(candidates.select("line.*", "set_hash"))
    contents = store(
        lines.join(candidate_keys, _LINE_KEY)
        .select(_line_position(), "set_hash", "content")
        .distinct()
    )
    entries = _explode_prefix_entries(candidates, threshold)
    skewed_tokens = Lookup(store(_find_skewed_tokens(entries)), ["token"])
    matched = store(
        _verified(
            _pair_with_predecessors(entries, skewed_tokens, threshold),
            contents,
            threshold,
        )
    )

    join_condition = expr("b.doc_order <= a.doc_order") & _passes_filters(threshold)
    for batch in _split_into_waves(entries, skewed_tokens, store):
        unmatched = _explode_prefix_entries(
            candidates.join(broadcast_if_small(matched), "line", "anti"), threshold
        )
        pairs = unmatched.alias("a").join(batch.alias("b"), join_condition)
        matched = matched.union(store(_verified(pairs, contents, threshold)))
    return sets.select("line.*").join(
        broadcast_if_small(matched.select("line.*")), _LINE_KEY, "anti"
    )


def _line_position() -> Column:
    """Return a line's position in the corpus as a sortable struct."""
    return struct(*_LINE_KEY).alias("line")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Explode texts into lines, normalizing whitespace because single-character splits are fastest."""
    text = col("text")
    replaced = regexp_replace(text, f"[{_OTHER_SPACES}]", " ")
    normalized = when(any_of(map(text.contains, _OTHER_SPACES)), replaced).otherwise(
        text
    )
    lines = posexplode(split(normalized, "\n")).alias("line_no", "content")
    return docs.select(*document_key(), text).select(*DOCUMENT_KEY, lines)


def _bucket(word_hash: Column, bits: int) -> Column:
    return shiftrightunsigned(word_hash, 64 - bits)


def _rank_words(lines: DataFrame, counts: DataFrame, bits: int) -> DataFrame:
    """Return each non-blank ``line`` with the sorted ``ranks`` of its distinct words.

    Tasks compute ranks from a lookup array that holds each bucket's XOR mask for the word hash.
    """
    buckets = (
        counts.sparkSession.range(2**bits).toDF("bucket").join(counts, "bucket", "left")
    )
    level = floor(2 * F.log2(coalesce("count", lit(1))))
    packed_mask = shiftleft("bucket", 8) + level.bitwiseXOR(
        shiftright("bucket", bits - 8)
    )
    sorted_masks = sort_array(collect_list(packed_mask))
    xor_masks = buckets.agg(
        transform(sorted_masks, lambda mask: shiftleft(mask, _LEVEL_SHIFT))
    ).scalar()

    def compute_rank(word_hash: Column) -> Column:
        # Spark uses a primitive sort for arrays with non-nullable elements.
        return zeroifnull(word_hash.bitwiseXOR(col("flips")[_bucket(word_hash, bits)]))

    hashes = transform(split("content", " "), lambda word: xxhash64(word))
    distinct_hashes = array_except(hashes, array(xxhash64(lit(""))))
    # The generator enables codegen here; inlined into the next expression, this would be interpreted.
    hashed = lines.select(
        _line_position(), explode(array(distinct_hashes)).alias("hashes")
    )
    ranks = sort_array(transform("hashes", compute_rank)).alias("ranks")
    return (
        hashed.filter(size("hashes") > 0)
        .withColumn("flips", xor_masks)
        .select("line", ranks)
    )


def _first_hot_token(counts: DataFrame, threshold: Fraction) -> int:
    """Return the hot-key cutoff: the token where word counts exceed the prefix entries per task."""
    estimated_entries = (counts.agg(F.sum("count")).first()[0] or 0) * (1 - threshold)
    hot_count = max(estimated_entries / get_shuffle_partitions(counts), MIN_HOT_COUNT)
    return int(2 * log2(hot_count)) << (_LEVEL_SHIFT - _TOKEN_SHIFT)


def _deduplicate_word_sets(ranked_lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the first ``line`` per word set, with its ``size``, ``prefix``, hash and bitmaps.

    Each word flips one of 128 bits, so Hamming distance is a lower bound on the differing words.
    """
    numerator, denominator = threshold.as_integer_ratio()
    prefix = f"slice(ranks, 1, int(size(ranks) * {denominator - numerator}L DIV {denominator}) + 1)"

    def build_bitmap_sql(half: int) -> str:
        masks = ", ".join(
            f"shiftleft({bit // 64 == half:d}L, {bit})" for bit in range(128)
        )
        return (
            f"aggregate(ranks, 0L, (bits, rank) -> bits ^ array({masks})[rank & 127])"
        )

    sets = ranked_lines.selectExpr(
        "line",
        "xxhash64(ranks) AS set_hash",
        "size(ranks) AS size",
        f"transform({prefix}, rank -> shiftright(rank, {_TOKEN_SHIFT})) AS prefix",
        *(f"{build_bitmap_sql(half)} AS {name}" for half, name in enumerate(_BITMAPS)),
    )
    window = Window.partitionBy("set_hash", *_BITMAPS, col("prefix")[0]).orderBy("line")
    return (
        sets.withColumn("copy", row_number().over(window))
        .filter("copy = 1")
        .drop("copy")
    )


def _explode_prefix_entries(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per prefix ``token``.

    ``reach`` is the maximum size of a matching set if this is the first shared token.
    """
    numerator, denominator = threshold.as_integer_ratio()
    max_size = expr(
        f"(size - place) * {numerator + denominator}L DIV {numerator} - size"
    ).alias("reach")
    tokens = sets.select(
        "*", "line.doc_order", posexplode("prefix").alias("place", "token")
    )
    return tokens.select("token", "set_hash", *_BITMAPS, "size", max_size, "doc_order")


def _passes_filters(threshold: Fraction) -> Column:
    """Build the prefix, length, positional and bitmap filters for entries ``a`` and ``b``."""
    numerator, denominator = threshold.as_integer_ratio()
    hamming_sql = " + ".join(f"bit_count(a.{name} ^ b.{name})" for name in _BITMAPS)
    return expr(
        "a.token = b.token AND b.size <= a.reach AND a.size <= b.reach"
        f" AND ({hamming_sql}) * {denominator + numerator}L <= (a.size + b.size) * {denominator - numerator}L"
        " AND a.set_hash != b.set_hash"
    )


def _find_candidate_sets(
    sets: DataFrame, threshold: Fraction, min_hot_token: int, store: Materializer
) -> DataFrame:
    """Return sets that pass the filters with another set. Sets with a hot token are always included."""
    entries = _explode_prefix_entries(sets, threshold).filter(
        col("token") < min_hot_token
    )
    matched = entries.alias("a").join(
        entries.alias("b"), _passes_filters(threshold), "semi"
    )
    hashes = store(matched.select("set_hash", lit(True).alias("passed")).distinct())
    flagged = sets.join(broadcast_if_small(hashes), "set_hash", "left")
    return flagged.filter(
        col("passed") | (element_at("prefix", -1) >= min_hot_token)
    ).drop("passed")


def _find_skewed_tokens(entries: DataFrame) -> DataFrame:
    """Return tokens with over ``MAX_PAIRED_LINES`` entries, with their ``count`` and ``first_doc``."""
    token_stats = entries.groupBy("token").agg(
        count("*").alias("count"), F.min("doc_order").alias("first_doc")
    )
    return token_stats.filter(col("count") > MAX_PAIRED_LINES)


def _split_into_waves(
    entries: DataFrame, skewed_tokens: Lookup, store: Materializer
) -> list[DataFrame]:
    """Split the entries into batches, starting with only a few entries per token.

    A token's earliest document goes in the first batch, as it likely holds a cluster's original line.
    """
    position = when(
        col("doc_order") > col("first_doc"), uniform("set_hash") * col("count")
    )
    batch_id = ceil(
        F.log2(greatest(position / MAX_PAIRED_LINES, lit(1))) / log2(_WAVE_GROWTH)
    )
    batched = store(
        skewed_tokens.join(entries).select(*entries.columns, batch_id.alias("wave"))
    )
    last_batch = batched.agg(F.max("wave")).first()[0] or 0
    return [
        batched.filter(col("wave") == i).drop("wave") for i in range(last_batch + 1)
    ]


def _pair_with_predecessors(
    entries: DataFrame, skewed_tokens: Lookup, threshold: Fraction
) -> DataFrame:
    """Pair each entry ``a`` of a skewed token with its predecessor ``b`` in a salted window."""
    salt = pmod(xxhash64("token", "set_hash"), ceil(col("count") / _LINES_PER_SALT))
    window = Window.partitionBy("token", salt).orderBy("doc_order", "set_hash")
    entry = struct(*entries.columns)
    skewed_entries = skewed_tokens.join(entries, "inner")
    return skewed_entries.select(
        entry.alias("a"), lag(entry).over(window).alias("b")
    ).filter(_passes_filters(threshold))


def _verified(pairs: DataFrame, contents: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the later ``line`` of each pair whose exact Jaccard similarity meets the threshold."""
    joined = pairs.selectExpr("a.set_hash AS hash_a", "b.set_hash AS hash_b").distinct()
    for side in "ab":
        side_contents = contents.toDF(f"line_{side}", f"hash_{side}", side)
        joined = joined.join(side_contents, f"hash_{side}")
    words = (
        array_except(split(side, " "), array(lit(""))).alias(side) for side in "ab"
    )
    # The generator prevents the filter from re-evaluating the split for each reference.
    tokenized = joined.select("line_a", "line_b", inline(array(struct(*words))))
    numerator, denominator = threshold.as_integer_ratio()
    is_similar = f"size(array_intersect(a, b)) * {numerator + denominator}L >= (size(a) + size(b)) * {numerator}L"
    return (
        tokenized.filter(is_similar)
        .select(greatest("line_a", "line_b").alias("line"))
        .distinct()
    )


def _keep_lines(text: Column, line_numbers: Column) -> Column:
    """Keep blank lines and those in ``line_numbers``. Return null if ``line_numbers`` is null."""

    def select_lines(lines: Column) -> Column:
        blank_indices = array_compact(
            transform(lines, lambda line, i: when(~line.rlike(WORD), i))
        )
        return transform(
            sort_array(concat(line_numbers, blank_indices)), lambda i: lines[i]
        )

    return array_join(let(split(text, "\n"), select_lines), "\n")
