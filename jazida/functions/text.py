"""Text normalization and classification."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    create_map,
    lit,
    lower,
    nullif,
    regexp_replace,
    sort_array,
    split,
    translate,
    trim,
    try_element_at,
    upper,
)

_WHITESPACE = r"\p{IsWhite_Space}"
# The lookbehind ensures each whitespace run is tried once, keeping matching linear on long strings.
_PADDING = rf"\A{_WHITESPACE}+|(?<!{_WHITESPACE}){_WHITESPACE}++\z"

# Accented letters in Portuguese and Spanish names, and their ASCII equivalents.
_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
_UNACCENTED = "aaaaaeeeeiiiiooooouuuucn"


def normalize_code(text: Column | str) -> Column:
    """Trim and uppercase a status or category code."""
    return upper(trim(text))


def normalize_email(text: Column | str) -> Column:
    """Trim and lowercase an email address."""
    return lower(trim(text))


def normalize_name(text: Column | str) -> Column:
    """Trim and lowercase a name, collapsing repeated spaces."""
    return regexp_replace(trim(lower(text)), " {2,}", " ")


def fold_name(text: Column | str) -> Column:
    """Normalize a name and strip accents, whether precomposed or combining marks."""
    without_marks = regexp_replace(normalize_name(text), r"\p{M}", "")
    return translate(without_marks, _ACCENTED, _UNACCENTED)


def distinct_words(text: Column | str) -> Column:
    """Split on ASCII whitespace and return the sorted, distinct lowercase words."""
    return sort_array(array_remove(array_distinct(split(lower(text), r"\s+")), ""))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, including tabs and line breaks."""
    return regexp_replace(text, _PADDING, "")


def strip_sql(expression: str) -> str:
    """Return the Spark SQL equivalent of :func:`strip`."""
    return f"regexp_replace({expression}, r'{_PADDING}', '')"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def ascii_digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0 to 9."""
    return regexp_replace(text, "[^0-9]", "")


def hide_digits(text: Column | str) -> Column:
    """Mask each digit with an asterisk, preserving the string length."""
    return regexp_replace(text, "[0-9]", "*")


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def recode(value: Column, mapping: Mapping[object, object]) -> Column:
    """Look up a value in a small static mapping, returning null if it is unmapped."""
    entries = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*entries), value)
