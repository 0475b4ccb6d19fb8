"""Substring deduplication: remove passages of a minimum length that repeat within a corpus."""

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, bit_or, col, collect_list, count, expr

from jazida.llm.corpus import DOCUMENT_KEY, WORD, document_key
from jazida.llm.rolling_hash import hash_windows
from jazida.llm.tasks import map_chunks
from jazida.operators.frames import union_all
from jazida.operators.lookup import broadcast_if_small
from jazida.sources.workspace import spill, working_tables

_WORD = re.compile(WORD)
_MASK_BITS = 64
_WINDOW_SCHEMA = "hash bigint, check int, start int, seen boolean"
_INTERVAL_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, removed array<struct<start: int, end: int>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, passes: int = 2
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document. Each output row has the
    ``doc_id``, the remaining ``text``, the original ``n_words``, and the merged word index
    intervals ``removed`` (end exclusive). Passages in duplicate rows count as repeats. Texts
    shorter than one window, including null and empty texts, are unchanged.

    Windows are compared by a 96-bit hash, giving about a 1% chance of a single collision in
    100 TB. They are counted in ``passes`` sequential shards; each pass rereads the texts and
    shuffles about 22 bytes per window in its shard.
    """
    if window < 1 or passes < 1:
        raise ValueError("window and passes must be at least 1")
    with working_tables(docs.sparkSession) as store:
        shards = [
            store(_find_repeated_starts(docs, window, shard, passes))
            for shard in range(passes)
        ]
        by_block = (
            union_all(shards).repartition(*DOCUMENT_KEY).groupBy(*DOCUMENT_KEY, "block")
        )
        by_document = by_block.agg(bit_or("mask").alias("mask")).groupBy(*DOCUMENT_KEY)
        duplicate_masks = spill(
            by_document.agg(collect_list(array("block", "mask")).alias("masks"))
        )
    texts = docs.select(col("doc_id").cast("bigint"), "text", *document_key())
    texts_with_masks = texts.join(
        broadcast_if_small(duplicate_masks), DOCUMENT_KEY, "left"
    ).drop(*DOCUMENT_KEY)
    return texts_with_masks.mapInArrow(
        partial(_remove_passages_from_batches, window=window), _RESULT_SCHEMA
    )


def _find_repeated_starts(
    docs: DataFrame, window: int, share: int, passes: int
) -> DataFrame:
    """Return one shard's duplicate window start offsets as a bit ``mask`` per word ``block``."""
    hash_shard = partial(_hash_shard_windows, window=window, share=share, passes=passes)
    windows = map_chunks(docs, hash_shard, _WINDOW_SCHEMA, document_key())
    window_counts = windows.withColumn(
        "copies", count("*").over(Window.partitionBy("hash", "check"))
    )
    block = expr(f"start DIV {_MASK_BITS}").alias("block")
    mask = bit_or(expr(f"shiftleft(1L, start % {_MASK_BITS})")).alias("mask")
    return (
        window_counts.filter("seen OR copies > 1")
        .groupBy(*DOCUMENT_KEY, block)
        .agg(mask)
    )


def _hash_shard_windows(
    texts: pa.Array, window: int, share: int, passes: int
) -> tuple[np.ndarray, list]:
    """Hash the windows in shard ``share``, flagging duplicates within this chunk as ``seen``.

    Only the first occurrence needs to be matched against other chunks. The rest get a salted
    ``check``, so that a very frequent passage does not skew the shuffle toward one task.
    """
    text_indices, starts, (hashes, check_hashes) = hash_windows(texts, window, lanes=2)
    selected = np.flatnonzero((hashes >> np.uint64(32)) % np.uint64(passes) == share)
    hashes = hashes[selected]
    check_hashes = check_hashes[selected]
    order = np.argsort(hashes, kind="stable")
    duplicate_positions = (
        np.flatnonzero(
            (np.diff(hashes[order]) == 0) & (np.diff(check_hashes[order]) == 0)
        )
        + 1
    )
    is_duplicate = np.zeros(len(selected), bool)
    is_duplicate[order[duplicate_positions]] = is_duplicate[
        order[duplicate_positions - 1]
    ] = True
    check = (check_hashes >> np.uint64(32)).astype(np.int32)
    check[order[duplicate_positions]] += duplicate_positions.astype(np.int32)
    return text_indices[selected], [
        hashes.view(np.int64),
        check,
        starts[selected],
        is_duplicate,
    ]


def _remove_passages_from_batches(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        removed = [
            _masks_to_intervals(masks, window) for masks in batch["masks"].to_pylist()
        ]
        texts = batch["text"].to_pylist()
        columns = {
            "doc_id": batch["doc_id"],
            "text": pa.array(
                list(map(_remove_word_intervals, texts, removed)), pa.string()
            ),
            "n_words": pa.array([len((text or "").encode().split()) for text in texts]),
            "removed": pa.array(removed, pa.list_(_INTERVAL_TYPE)),
        }
        yield pa.record_batch(columns)


def _masks_to_intervals(
    masks: list[list[int]] | None, window: int
) -> list[tuple[int, int]]:
    """Convert bit masks to word intervals, merging overlapping or adjacent windows."""
    if not masks:
        return []
    blocks, bits = np.array(sorted(masks)).T
    rows, offsets = np.nonzero(bits[:, None] >> np.arange(_MASK_BITS) & 1)
    starts = blocks[rows] * _MASK_BITS + offsets
    runs = np.split(starts, np.flatnonzero(np.diff(starts) > window) + 1)
    return [(int(run[0]), int(run[-1]) + window) for run in runs]


def _remove_word_intervals(
    text: str | None, intervals: list[tuple[int, int]]
) -> str | None:
    """Remove the words in ``intervals`` from the text, along with their trailing whitespace."""
    if not intervals:
        return text
    offsets = [*map(re.Match.start, _WORD.finditer(text)), len(text)]
    boundaries = [
        0,
        *(offsets[index] for interval in intervals for index in interval),
        len(text),
    ]
    return "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
