"""Document quality rules, evaluated in order and short-circuiting at the first rejection.

The rules are profiled on a sample to measure their cost and which texts they reject, then ordered
by rejections per second. The order affects the run time and which rule is reported for a text that
fails several, but never whether a text is kept.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import filterfalse
from time import perf_counter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from jazida.llm.corpus import sample_texts
from jazida.llm.tasks import map_texts

_SYMBOLS = b"#*$%&|<>"


class TextMetrics:
    """Quality metrics for a single text, computed lazily and cached."""

    def __init__(self, text: str):
        self.content = text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        """The words of the text, split on ASCII whitespace."""
        return self.content.split()

    @cached_property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The total number of code points in all words."""
        return len(b"".join(self.words).decode())

    @cached_property
    def n_symbols(self) -> int:
        """The number of symbols typical of markup and tables."""
        return len(self.content) - len(self.content.translate(None, _SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return list(filter(bytes.strip, self.content.split(b"\n")))

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by word trigrams that occur more than once."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        starts = [start for start, n in enumerate(map(counts.get, trigrams)) if n > 1]
        return len({start + offset for start in starts for offset in range(3)})

    @cached_property
    def n_letterless_words(self) -> int:
        """The number of words with no alphabetic character in any script."""
        candidates = map(bytes.decode, filterfalse(bytes.islower, self.words))
        return sum(not any(map(str.isalpha, word)) for word in candidates)

    @cached_property
    def n_upper_words(self) -> int:
        """The number of all-uppercase words."""
        return sum(
            word.decode().isupper() for word in filterfalse(bytes.islower, self.words)
        )


class Rule(NamedTuple):
    """A named quality rule whose predicate returns True for texts to reject."""

    name: str
    rejects: Callable[[TextMetrics], bool]


# Based on Rae et al., "Scaling Language Models" (2021), excluding the English-specific rules.
RULES = (
    Rule("too_short", lambda text: text.n_words < 50),
    Rule("repeated_words", lambda text: 2 * text.n_repeat_words > text.n_words),
    Rule("repeated_lines", lambda text: 2 * text.n_dup_lines > len(text.lines)),
    Rule("symbols", lambda text: 10 * text.n_symbols > text.n_words),
    Rule(
        "word_length",
        lambda text: not 3 * text.n_words <= text.word_chars <= 10 * text.n_words,
    ),
    Rule("few_letters", lambda text: 5 * text.n_letterless_words > text.n_words),
    Rule("shouting", lambda text: 2 * text.n_upper_words > text.n_words),
)

SAMPLE_DOCUMENTS = 500


def evaluate_documents(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    measures: Sequence[str] = (),
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``rejected_by`` and the :class:`TextMetrics` named in ``measures``.

    ``rejected_by`` is the first failed rule, or null if all pass. Each row is evaluated
    independently on its full text, so duplicate rows get the same result. A null text is treated
    as empty, which the default rules reject as too short.
    """
    ordered_rules = order_rules(docs, rules, sample_documents)

    def evaluate_text(content: str) -> tuple:
        metrics = TextMetrics(content)
        return _first_failed_rule(ordered_rules, metrics), *(
            getattr(metrics, name) for name in measures
        )

    columns = ["rejected_by string", *(f"{name} bigint" for name in measures)]
    return map_texts(docs, evaluate_text, ", ".join(columns))


def keep_good_documents(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_documents`, with all columns and no shuffle."""
    ordered_rules = order_rules(docs, rules, sample_documents)

    @udf("boolean", useArrow=True)
    def passes_rules(content: str | None) -> bool:
        return _first_failed_rule(ordered_rules, TextMetrics(content or "")) is None

    return docs.filter(passes_rules("text"))


def order_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> list[Rule]:
    """Order the rules by profiling them on a sample of at most ``sample_documents`` texts.

    Each step greedily picks the rule with the most rejections per second among the texts that
    passed the earlier rules. Ties, such as rules with nothing left to reject, go to the cheapest.
    """

    def profile_rules(content: str) -> tuple[list[bool], list[float]]:
        rejections, seconds = [], []
        for rule in rules:
            metrics = TextMetrics(content)
            start_time = perf_counter()
            rejections.append(bool(rule.rejects(metrics)))
            seconds.append(perf_counter() - start_time)
        return rejections, seconds

    sample = sample_texts(docs, sample_documents, seed=0)
    schema = "rejects array<boolean>, seconds array<double>"
    profiles = map_texts(sample, profile_rules, schema, carried=()).collect()
    costs = {
        i: sum(profile.seconds[i] for profile in profiles) or 1.0
        for i in range(len(rules))
    }
    ordered_rules = []
    while costs:
        best = max(
            costs,
            key=lambda i: (sum(p.rejects[i] for p in profiles) / costs[i], -costs[i]),
        )
        profiles = [profile for profile in profiles if not profile.rejects[best]]
        ordered_rules.append(rules[best])
        del costs[best]
    return ordered_rules


def _first_failed_rule(rules: Sequence[Rule], text: TextMetrics) -> str | None:
    return next((rule.name for rule in rules if rule.rejects(text)), None)
