"""Secret detection, including multi-part credentials whose parts look harmless in isolation.

Strong pattern matches are always reported. A username, short password or host is inconclusive on
its own, so these weak candidates are reported only if their scope contains a complementary part.
An identifier or endpoint requires a secret, and a secret requires an identifier or endpoint.
"""

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    inline,
    sort_array,
)

from jazida.llm.corpus import DOCUMENT_KEY, document_key
from jazida.llm.spans import SPAN_SCHEMA, Span
from jazida.llm.tasks import map_texts
from jazida.operators.frames import make_struct
from jazida.sources.workspace import spill

PATTERN_KINDS = ("assign", "access", "hex")

_ROLES = {"assign": "secret", "access": "identifier", "hex": "secret"}

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 12
_STANDALONE_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
}

# Matches a key-value setting whose key indicates the credential role of its value.
_SETTING = re.compile(
    r"""(?:(?P<identifier>user(?:[_-]?(?:name|id))?|login|\buid|(?:client|key|account)[_-]?s?id)
        |(?P<secret>pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|access|secret|private)[_-]?key)
        |(?P<endpoint>host(?:name)?|server|endpoint))
    ["']?\x20*+[:=]\x20*+["']?(?![a-z]{2,20}://)(?P<value>[^\s"';,&<>{}$*][^\s"';,&]{2,})""",
    re.IGNORECASE | re.ASCII | re.VERBOSE,
)
_URL = re.compile(
    r"://(?:(?P<identifier>[^\s:/@]*+)(?::(?P<secret>[^\s/@]++))?@)?"
    r"(?P<endpoint>[\w-]++(?:\.[\w-]++)*(?::[0-9]+)?)"
)
_CANDIDATE_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{16,}")

# Temporary AWS access key ids and Twilio account SIDs.
_ACCOUNT_ID = re.compile(r"ASIA[A-Z0-9]{16}|AC[0-9a-f]{32}")
_MIN_ENTROPY_BITS = 3.8

# A blank line, a section header or a document separator starts a new scope.
_SCOPE_BOUNDARY = re.compile(r"\n[\x20\t\r]*(?=\n|\[[^\]\n]*\]\s|---)")

_PARTS_SCHEMA = (
    "array<struct<start: int, end: int, role: string, scope: int, is_weak: boolean>>"
)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and sorted ``spans`` of secrets and linked credential parts.

    Parts are linked if they share a scope and do not overlap, regardless of distance. A linked weak
    part uses its role as the span kind. Texts are never truncated, null or empty text produces no
    spans, and duplicate rows get identical spans.
    """
    schema = f"spans array<{SPAN_SCHEMA}>, parts {_PARTS_SCHEMA}"
    passthrough_columns = ["doc_id", *document_key()]
    scanned_df = spill(map_texts(docs, _scan, schema, passthrough_columns))
    parts_df = scanned_df.select(*DOCUMENT_KEY, inline("parts")).distinct()
    span = make_struct(
        start=col("start"), end=col("end"), kind=col("role"), by_pattern=False
    )
    linked_df = (
        _find_linked_parts(parts_df)
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(span).alias("linked"))
    )
    spans = sort_array(concat("spans", coalesce("linked", array())))
    return scanned_df.join(linked_df, DOCUMENT_KEY, "left").select(
        "doc_id", spans.alias("spans")
    )


def _find_linked_parts(parts_df: DataFrame) -> DataFrame:
    """Find weak parts with a complementary part in the same scope, using an interval join.

    A non-overlapping complement exists if and only if the earliest-ending complement precedes the
    part or the latest-starting one follows it. Each part therefore joins to at most one aggregated
    row, regardless of how many parts its scope contains.
    """
    join_keys = [*DOCUMENT_KEY, "scope", "is_secret"]
    is_secret = col("role") == "secret"
    bounds = F.min("end").alias("first_end"), F.max("start").alias("last_start")
    bounds_df = (
        parts_df.withColumn("is_secret", is_secret).groupBy(*join_keys).agg(*bounds)
    )
    joined_df = (
        parts_df.filter("is_weak")
        .withColumn("is_secret", ~is_secret)
        .join(bounds_df, join_keys)
    )
    return joined_df.filter("first_end <= start OR end <= last_start")


def _scan(text: str) -> tuple[list[Span], list[tuple]]:
    """Return the strong spans and, if there are weak candidates, all credential parts.

    Weak candidates that duplicate a strong match are dropped.
    """
    token_matches = list(_CANDIDATE_TOKEN.finditer(text))
    strong_spans = list(_find_strong_spans(text, token_matches))
    strong_keys = {(span.end, _ROLES[span.kind]) for span in strong_spans}
    weak_spans = [
        span
        for span in _find_weak_spans(text, token_matches)
        if (span.end, span.kind) not in strong_keys
    ]
    if not weak_spans:
        return strong_spans, []
    scope_boundaries = [match.start() for match in _SCOPE_BOUNDARY.finditer(text)]
    return strong_spans, [
        (
            start,
            end,
            _ROLES.get(kind, kind),
            bisect_right(scope_boundaries, start),
            not by_pattern,
        )
        for start, end, kind, by_pattern in strong_spans + weak_spans
    ]


def _find_strong_spans(text: str, token_matches: list[re.Match]) -> Iterator[Span]:
    for match in _ASSIGNMENT_PATTERN.finditer(text) if _has_settings(text) else ():
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
            yield Span(*match.span(), "assign", True)
    for token in token_matches:
        for kind, pattern in _STANDALONE_PATTERNS.items():
            yield from (
                Span(*m.span(), kind, True)
                for m in pattern.finditer(text, *token.span())
            )


def _find_weak_spans(text: str, token_matches: list[re.Match]) -> Iterator[Span]:
    if _has_settings(text):
        for setting in _SETTING.finditer(text):
            role = next(role for role, name in setting.groupdict().items() if name)
            yield Span(*setting.span("value"), role, False)
        for url in _URL.finditer(text):
            matched_roles = [role for role, value in url.groupdict().items() if value]
            yield from (Span(*url.span(role), role, False) for role in matched_roles)
    for token in token_matches:
        if _ACCOUNT_ID.fullmatch(token[0]):
            yield Span(*token.span(), "identifier", False)
        elif _looks_random(token[0]):
            yield Span(*token.span(), "secret", False)


def _has_settings(text: str) -> bool:
    return ":" in text or "=" in text


def _looks_random(value: str) -> bool:
    """Return True if the value has digits, mixed-case letters and high per-character entropy."""
    if not all(
        any(map(predicate, value))
        for predicate in (str.isdigit, str.isupper, str.islower)
    ):
        return False
    probabilities = [count / len(value) for count in Counter(value).values()]
    return -sum(p * log2(p) for p in probabilities) >= _MIN_ENTROPY_BITS
