"""PII detection using fixed patterns and a semi-Markov conditional random field (CRF).

The patterns detect emails, IP addresses, card numbers and international phone numbers. The model
adds entities that need context or have no fixed format: local phone numbers, national ids, birth
dates, names and street addresses. It scores whole spans, so it can use their shape and check digits.

The model only scans runs of words that contain a digit or ``@`` or start with an uppercase letter,
including initials and all-caps words. Short lowercase words such as "da" or "van der" may connect
them. Other text, such as an all-lowercase name, is only checked against the patterns.
"""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from jazida.llm import semi_crf
from jazida.llm.corpus import sample_texts
from jazida.llm.pii_examples import CONTEXT_CUES, PARTICLES, Example, generate_examples
from jazida.llm.pii_patterns import (
    is_card_number,
    is_valid_cpf,
    is_ip_address,
    find_pattern_spans,
)
from jazida.llm.semi_crf import MAX_TOKENS, Lattice
from jazida.llm.spans import SPAN_SCHEMA, Span
from jazida.llm.tasks import map_texts

MAX_ENTITY_CHARS = 128
MAX_ENTITY_WORDS = 5

_CAPITAL = "A-ZÀ-ÖØ-Þ"
_SMALL = "a-zß-öø-ÿ"
_CONNECTOR = re.compile(rf"(?<!\S)(?:[{_SMALL}]{{1,3}}|d[ae]ll[aeo]|degli) ")
_CANDIDATE_WORD = rf"(?:(?:[{_SMALL}]{{1,4}}+['’-])?[{_CAPITAL}]|[^\s0-9@]*+[0-9@])\S*+"
_CANDIDATE_RUN = re.compile(
    rf"(?<!\S){_CANDIDATE_WORD}(?: (?:{_CONNECTOR.pattern})*+{_CANDIDATE_WORD})*+"
)
_TOKEN = re.compile(r"[^\W_]+|\S")
_WORD = re.compile(r"\w+")

# Capitalization is uninformative at a sentence start. The period in a title does not end a sentence.
_NO_SENTENCE_END = "|".join(
    f"(?<={end} .)" for end in (r"[\w,:]", *map(re.escape, CONTEXT_CUES["title"]))
)
_MID_SENTENCE_CAPITAL = re.compile(f"[{_CAPITAL}](?<= .)(?:{_NO_SENTENCE_END})")

_CUE_ENDINGS = {
    name: tuple(f" {cue.lower()} " for cue in cues)
    for name, cues in CONTEXT_CUES.items()
}

_SHAPES = [
    (re.compile(rf"(?![{_CAPITAL}])[^\W\d_]+"), "a"),
    (re.compile(rf"[{_CAPITAL}]+a?"), lambda match: "A" if len(match[0]) > 1 else "I"),
    (re.compile(r"\d"), "9"),
]
_NUMBER = re.compile(r"9+")
_CONTEXT_CHARS = 32
_MIN_FEATURE_EXAMPLES = 3


class PiiModel(NamedTuple):
    """A trained model: the entity type of each nonzero label, the feature vocabulary and weights."""

    kinds: list[str]
    feature_ids: dict[tuple, int]
    weights: semi_crf.Weights

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the entity spans from the highest-scoring labelling of ``text``."""
        for tokens in _find_candidate_runs(text):
            lattice = _build_lattice(
                len(tokens), _generate_candidates(text, tokens), self.feature_ids
            )
            for (start, end), label in semi_crf.viterbi_decode(
                self.weights, lattice
            ).items():
                yield Span(
                    tokens[start][0], tokens[end - 1][1], self.kinds[label - 1], False
                )


def find_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return ``doc_id`` and the sorted PII ``spans`` for each row.

    The result includes all pattern matches, plus model predictions that do not overlap them. Texts
    are scanned without truncation, null or empty texts have no spans, and duplicate rows get the
    same spans. On tied scores, the model prefers to predict no entity.
    """

    def detect_spans(text: str) -> tuple[list[Span]]:
        pattern_spans = sorted(find_pattern_spans(text))
        running_max_end = [0, *accumulate((span.end for span in pattern_spans), max)]

        def has_no_overlap(span: Span) -> bool:
            return (
                running_max_end[bisect_left(pattern_spans, (span.end,))] <= span.start
            )

        return (sorted([*pattern_spans, *filter(has_no_overlap, model.spans(text))]),)

    return map_texts(docs, detect_spans, f"spans array<{SPAN_SCHEMA}>")


def fit_to_corpus(
    docs: DataFrame, examples: int = 4_000, sample_documents: int = 100, seed: int = 0
) -> PiiModel:
    """Train on ``examples`` synthetic passages using words from up to ``sample_documents`` documents."""
    texts = sample_texts(docs, sample_documents, seed).collect()
    words = [word for row in texts for word in re.findall(r"\b[a-z]{2,12}\b", row.text)]
    return fit_pii_model(generate_examples(words, examples, seed))


def fit_pii_model(examples: Iterable[Example]) -> PiiModel:
    """Train on fully annotated passages. Spans that match no candidate are ignored."""
    runs, feature_counts = [], Counter()
    for text, spans in examples:
        annotations = {(span.start, span.end): span.kind for span in spans}
        for tokens in _find_candidate_runs(text):
            candidates = list(_generate_candidates(text, tokens))
            token_spans = {
                (tokens[a][0], tokens[b - 1][1]): (a, b) for (a, b), _ in candidates
            }
            entities = {
                token_spans[offsets]: kind
                for offsets, kind in annotations.items()
                if offsets in token_spans
            }
            runs.append((len(tokens), candidates, entities))
            feature_counts.update(
                {
                    feature
                    for _, features in candidates
                    for feature in enumerate(features)
                }
            )
    vocabulary = sorted(
        (f for f, n in feature_counts.items() if n >= _MIN_FEATURE_EXAMPLES), key=repr
    )
    feature_ids = {feature: index for index, feature in enumerate(vocabulary, start=1)}
    kinds = sorted({kind for _, _, entities in runs for kind in entities.values()})
    training_data = [
        (
            _build_lattice(length, candidates, feature_ids),
            {s: kinds.index(kind) + 1 for s, kind in entities.items()},
        )
        for length, candidates, entities in runs
    ]
    return PiiModel(
        kinds,
        feature_ids,
        semi_crf.train(training_data, len(feature_ids) + 1, len(kinds) + 1),
    )


class _Features(NamedTuple):
    """Model features for a candidate span."""

    bias: None
    shape: str
    outline: str
    checks: tuple
    email_like: tuple
    left_edge: str
    right_edge: str
    cue: tuple
    previous_word: tuple
    first_word: tuple
    last_word: tuple
    connectors: tuple


def _find_candidate_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Yield the token offsets of each run of words that may contain an entity."""
    if _has_digit_or_at(text) or _MID_SENTENCE_CAPITAL.search(text):
        for run in _CANDIDATE_RUN.finditer(text):
            start, end = run.span()
            if _has_digit_or_at(run[0]) or _MID_SENTENCE_CAPITAL.search(
                text, start, end
            ):
                yield [token.span() for token in _TOKEN.finditer(text, start, end)]


def _has_digit_or_at(text: str) -> bool:
    return any(char in text for char in "0123456789@")


def _generate_candidates(
    text: str, tokens: list[tuple[int, int]]
) -> Iterator[tuple[tuple, _Features]]:
    for token_start, (start, _) in enumerate(tokens):
        if text[start].isalnum() or text[start] in "+(":
            for token_end, (_, end) in enumerate(
                tokens[token_start : token_start + MAX_TOKENS], start=token_start + 1
            ):
                if end - start > MAX_ENTITY_CHARS:
                    break
                word_gaps = text.count(" ", start, end) - len(
                    _CONNECTOR.findall(text, start, end)
                )
                if text[end - 1].isalnum() and word_gaps < MAX_ENTITY_WORDS:
                    yield (token_start, token_end), _extract_features(text, start, end)


def _extract_features(text: str, start: int, end: int) -> _Features:
    value = text[start:end]
    left_context = text[max(start - _CONTEXT_CHARS, 0) : start]
    normalized_context = " " + left_context.lower().replace("\n", " ")
    shape = _word_shape(value)
    words = _WORD.findall(value.lower())
    short_shape = _NUMBER.sub("9", shape)
    num_digits = shape.count("9")
    cues = [
        name
        for name, suffixes in _CUE_ENDINGS.items()
        if normalized_context.endswith(suffixes)
    ]
    is_valid = num_digits >= 4 and (
        is_ip_address(value) or is_card_number(value) or is_valid_cpf(value)
    )
    return _Features(
        bias=None,
        shape=shape,
        outline=short_shape,
        checks=(short_shape, is_valid),
        email_like=(value.count("@"), "." in value.partition("@")[2], " " in value),
        left_edge=_NUMBER.sub("9", _word_shape(left_context))[-2:],
        right_edge=_word_shape(text[end : end + 2]),
        cue=(*cues, num_digits > 0),
        previous_word=(*normalized_context.split()[-1:], num_digits > 0),
        first_word=(words[0], short_shape[-1]),
        last_word=(words[-1], short_shape[0]),
        connectors=tuple(
            word.strip() in PARTICLES for word in _CONNECTOR.findall(value)
        ),
    )


@lru_cache(4_096)
def _word_shape(value: str) -> str:
    """Map digits to 9, initials to I, lowercase words to a, and capitalized words to A."""
    for pattern, replacement in _SHAPES:
        value = pattern.sub(replacement, value)
    return value


def _build_lattice(
    num_tokens: int, candidates: Iterable[tuple], feature_ids: dict[tuple, int]
) -> Lattice:
    """Build the lattice of candidate spans. Features that were rare or unseen in training get id 0."""
    rows = (
        [*span, *(feature_ids.get(f, 0) for f in enumerate(features))]
        for span, features in candidates
    )
    table = np.fromiter(rows, (np.int32, 2 + len(_Features._fields)))
    return Lattice(num_tokens, table[:, :2], table[:, 2:])
