"""Label rows by the conditions they match."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, coalesce, lit, when


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as a sorted, possibly empty array."""
    return non_empty_labels(
        when(conditions[label], label) for label in sorted(conditions)
    )


def non_empty_labels(labels: Iterable[Column]) -> Column:
    """Return the non-null, non-empty labels. Unlike ``array_compact``, this supports codegen."""
    empty_string = lit("")
    return array_remove(array(*(coalesce(label, empty_string) for label in labels)), "")


def first_matching_label(conditions: Mapping[str, Column], default: str) -> Column:
    """Return the label of the first true condition, or ``default`` if none matches."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(default))
