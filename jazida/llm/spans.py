"""Text spans reported by the PII and secret scanners."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    concat_ws,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

SPAN_SCHEMA = "struct<start: int, end: int, kind: string, by_pattern: boolean>"


class Span(NamedTuple):
    """A code point range ``[start, end)``; ``by_pattern`` is true if a fixed pattern matched it."""

    start: int
    end: int
    kind: str
    by_pattern: bool


def summarize_spans(detections: DataFrame, pattern_kinds: Sequence[str]) -> DataFrame:
    """Summarize each row's pattern matches (``n_<kind>``, ``base_sha256``) and list all ``spans``.

    Spans are serialized as comma-separated ``kind:start:end`` entries, sorted by start offset and
    then by position in ``pattern_kinds``, with other kinds last.
    """

    def to_sortable_struct(span: Column) -> Column:
        kind_position = array_position(lit(list(pattern_kinds)), span["kind"])
        kind_rank = when(kind_position > 0, kind_position).otherwise(
            len(pattern_kinds) + 1
        )
        serialized = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(
            span["start"], kind_rank.alias("place"), serialized.alias("written")
        )

    def serialize_spans(spans: Column | str) -> Column:
        return array_join(
            sort_array(transform(spans, to_sortable_struct))["written"], ","
        )

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return detections.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in pattern_kinds),
        sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )
