"""Self-join a corpus on the Jaccard similarity of word n-grams, using MinHash LSH.

Identical texts are deduplicated first. Texts that match on a band are shuffled to the same bucket,
where their full n-gram sets are compared; a pair is counted only in its first matching band. Large
buckets are split into blocks, and each pair of blocks forms a tile. A task holds one tile at a time
and emits a count and one edge per text rather than all pairs, so the output stays linear even with
many near duplicates.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from jazida.llm.corpus import doc_order, pack_row
from jazida.llm.minhash import Banding, band_hashes, build_ngram_sets, jaccard_matrix
from jazida.llm.tasks import map_chunks
from jazida.operators.frames import union_all
from jazida.operators.graph import connected_components
from jazida.operators.keyed import latest_per_key
from jazida.operators.lookup import Lookup
from jazida.sources.workspace import Materializer, spill, working_tables

# Approximate limits on the number of texts and n-grams per block.
BLOCK_TEXTS = 512
BLOCK_GRAMS = 1_000_000

_BUCKET = ["band", "band_hash"]
_TILE = [*_BUCKET, "low", "high"]

Compare = Callable[[DataFrame, Column, Column, Column], DataFrame]


class Similarity(NamedTuple):
    """Match settings: texts match if their word ``n``-gram Jaccard similarity meets ``threshold``.

    A match at the threshold is found with probability ``recall``, and closer matches far more
    reliably. There are no false positives. Raising ``max_hashes`` reduces unnecessary comparisons.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128


def find_duplicate_clusters(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id``, cluster (``class_id``) and count of other matching rows (``n_links``).

    A cluster is a connected component of matches, identified by its smallest non-null id. Identical
    texts and duplicate rows all match. A text under ``n`` words only matches texts with the same
    words. Null, empty and blank texts match nothing. Texts are compared without truncation.
    """
    rows = docs.select("doc_id", _digest())
    clustered = Lookup(
        _cluster_texts(docs, similarity, _find_all_edges), ["digest"]
    ).join(rows)
    return clustered.select(
        "doc_id",
        coalesce("leader.doc_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by :func:`find_duplicate_clusters`.

    The row with the smallest id is kept, with ties broken by row content. Match counts are not
    needed, so a large cluster of near duplicates takes only linear time.
    """
    rows = docs.select(pack_row(), doc_order().alias("doc_order"), _digest())
    clustered = Lookup(
        _cluster_texts(docs, similarity, _find_spanning_edges), ["digest"]
    ).join(rows)
    candidates = clustered.filter(
        "doc_order = leader.doc_order AND digest = leader.digest"
    )
    row_hash = xxhash64(col("row").cast("string"))
    representatives = latest_per_key(
        candidates.withColumn("content", row_hash), ["digest"], ["content"]
    )
    return (
        clustered.filter("leader IS NULL")
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def _digest() -> Column:
    return unhex(substring(sha2("text", 256), 1, 32)).alias("digest")


def _cluster_texts(
    docs: DataFrame, similarity: Similarity, find_edges: Callable
) -> DataFrame:
    """Return each matched text's ``digest``, match count and cluster representative (``leader``)."""
    with working_tables(docs.sparkSession) as store:
        texts = store(_deduplicate_texts(docs, similarity))
        compare = partial(_compare_in_tiles, docs, texts, similarity, store)
        edges = find_edges(_bucket_members(texts, store), compare, store)
        exact_matches = texts.select(
            "digest", "first", (col("copies") - 1).alias("links")
        )
        by_digest = union_all(
            [exact_matches, edges.drop("parent"), _find_component_roots(edges)]
        ).groupBy("digest")
        matched = store(
            by_digest.agg(
                F.sum("links").alias("n_links"),
                F.max("first").alias("first"),
                coalesce(F.max("root"), "digest").alias("root"),
            ).filter("n_links > 0")
        )
        representative = F.min(struct("first.*", "digest")).alias("leader")
        representatives = Lookup(
            store(matched.groupBy("root").agg(representative)), ["root"]
        )
        return spill(
            representatives.join(matched).select("digest", "n_links", "leader")
        )


def _find_component_roots(edges: DataFrame) -> DataFrame:
    return connected_components(edges.select("digest", "parent")).toDF("digest", "root")


def _deduplicate_texts(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``copies``, ``first`` id, ``n_grams`` and ``bands`` per distinct non-blank text."""
    banding = Banding.for_recall(
        similarity.threshold, similarity.recall, similarity.max_hashes
    )

    def compute_signatures(texts: pa.Array) -> tuple[np.ndarray, list]:
        sets = build_ngram_sets(texts, similarity.n)
        non_empty = [ngrams for ngrams in sets if len(ngrams)]
        bands = list(band_hashes(non_empty, banding)) if non_empty else []
        return np.flatnonzero(list(map(len, sets))), [list(map(len, non_empty)), bands]

    passthrough_cols = [
        _digest(),
        struct(doc_order().alias("doc_order"), "doc_id").alias("place"),
    ]
    signatures = map_chunks(
        docs, compute_signatures, "n_grams int, bands array<bigint>", passthrough_cols
    )
    return signatures.groupBy("digest").agg(
        count("*").alias("copies"),
        F.min("place").alias("first"),
        any_value("n_grams").alias("n_grams"),
        any_value("bands").alias("bands"),
    )


def _blocks(texts: Column, ngrams: Column) -> Column:
    return least(ceil(greatest(texts / BLOCK_TEXTS, ngrams / BLOCK_GRAMS)), texts)


def _assign_block(block_count_col: str) -> Column:
    """Hash a text to a block, salted by band so it is grouped with different texts in each band."""
    return pmod(xxhash64("digest", "band"), block_count_col)


def _bucket_members(texts: DataFrame, store: Materializer) -> DataFrame:
    """Return the members of each bucket with multiple texts, and the number of ``blocks`` it needs.

    A bucket with the same members as one in an earlier band adds no new pairs and is skipped.
    """
    postings = texts.select("digest", "n_grams", posexplode("bands").alias(*_BUCKET))
    buckets = postings.groupBy(*_BUCKET).agg(
        count("*").alias("texts"),
        F.sum("n_grams").alias("grams"),
        bit_xor(xxhash64("digest")).alias("members"),
    )
    candidate_buckets = (
        buckets.filter("texts > 1")
        .groupBy("members", "texts", "grams")
        .agg(
            F.min("band").alias("band"), min_by("band_hash", "band").alias("band_hash")
        )
        .select(*_BUCKET, _blocks(col("texts"), col("grams")).alias("blocks"))
    )
    return Lookup(store(candidate_buckets), _BUCKET).join(postings, "inner")


def _find_all_edges(members: DataFrame, compare: Compare, _: Materializer) -> DataFrame:
    """Compare all pairs of blocks in each bucket, including each block with itself."""
    return compare(members, _assign_block("blocks"), lit(0), col("blocks") - 1)


def _find_spanning_edges(
    members: DataFrame, compare: Compare, store: Materializer
) -> DataFrame:
    """Find enough edges to connect each cluster.

    Comparing within blocks connects most of a large bucket. Any further merge involves a text
    outside its largest cluster, so those texts are assigned to the first blocks, and only those
    blocks are compared with all others.
    """
    block_id = _assign_block("blocks")
    edges = compare(members, block_id, block_id, block_id)
    skewed_members = members.filter("blocks > 1")
    if skewed_members.isEmpty():
        return edges
    with_roots = skewed_members.join(_find_component_roots(edges), "digest", "left")
    clustered = store(with_roots.withColumn("root", coalesce("root", "digest")))
    size_aggs = count("*").alias("texts"), F.sum("n_grams").alias("grams")
    largest = F.max(struct("texts", "grams", "root"))
    num_minority_blocks = _blocks(
        F.sum("texts") - largest["texts"], F.sum("grams") - largest["grams"]
    )
    clusters = clustered.groupBy(*_BUCKET, "root").agg(*size_aggs).groupBy(*_BUCKET)
    mixed_buckets = clusters.agg(
        largest["root"].alias("main"), num_minority_blocks.alias("outside")
    ).filter("outside > 0")
    main_block = when(col("root") == col("main"), col("outside") + block_id)
    last_partner = (
        col("outside") + when(main_block.isNull(), col("blocks")).otherwise(0) - 1
    )
    unresolved = Lookup(store(mixed_buckets), _BUCKET).join(clustered, "inner")
    block = coalesce(main_block, _assign_block("outside"))
    return edges.union(compare(unresolved, block, lit(0), last_partner))


def _compare_in_tiles(
    docs: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    store: Materializer,
    members: DataFrame,
    block: Column,
    first_partner: Column,
    last_partner: Column,
) -> DataFrame:
    """Compare each member's ``block`` with blocks ``first_partner`` through ``last_partner``.

    Return the number of matching rows (``links``) and a ``parent`` text per tile and matched text.
    """
    bounds = first_partner.alias("first"), last_partner.alias("last")
    assignments = collect_list(struct(*_BUCKET, block.alias("block"), *bounds)).alias(
        "places"
    )
    metadata = texts.select("digest", "copies", "bands")
    candidates = store(
        members.groupBy("digest").agg(assignments).join(metadata, "digest")
    )
    rows = Lookup(candidates.select("digest"), ["digest"]).join(
        docs.select(_digest(), "text"), "semi"
    )
    contents = rows.dropDuplicates(["digest"]).join(candidates, "digest")

    def serialize_ngrams(chunk: pa.Array) -> tuple[None, list]:
        return None, [
            [ngrams.tobytes() for ngrams in build_ngram_sets(chunk, similarity.n)]
        ]

    sets = map_chunks(contents, serialize_ngrams, "grams binary", candidates.columns)
    exploded = sets.select("*", inline("places"))
    tiles = exploded.withColumn("partner", explode(sequence("first", "last"))).select(
        *_BUCKET,
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
        *("block", "digest", "copies", "grams"),
        F.slice("bands", 1, col("band")).alias("earlier_bands"),
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, similarity.threshold)

    schema = "digest binary, parent binary, links bigint"
    return store(tiles.groupBy(*_TILE).applyInArrow(compare, schema))


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("digest")
    blocks = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left, right = np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)
    pair_mask = (left[:, None] < right) | (low != high)
    for hashes in np.stack(tile["earlier_bands"].to_numpy()).T:
        pair_mask &= hashes[left, None] != hashes[right]
    if pair_mask.any():
        rows = pair_mask.any(axis=1)
        columns = pair_mask.any(axis=0)
        left, right, pair_mask = left[rows], right[columns], pair_mask[rows][:, columns]
        sets = list(
            map(partial(np.frombuffer, dtype=np.uint64), tile["grams"].to_pylist())
        )
        pair_mask &= jaccard_matrix(sets, left, right) >= threshold
    left_matches, right_matches = (
        side[indices] for side, indices in zip((left, right), np.nonzero(pair_mask))
    )
    src = np.concatenate([left_matches, right_matches])
    dst = np.concatenate([right_matches, left_matches])
    match_counts = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
        np.int64
    )
    parents = tile["digest"].take(_label_components(src, dst, len(tile)))
    return pa.table(
        {"digest": tile["digest"], "parent": parents, "links": match_counts}
    ).filter(match_counts > 0)


def _label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the smallest node in its component. Edges must be given in both directions."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots
