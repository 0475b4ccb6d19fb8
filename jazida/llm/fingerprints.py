"""Document fingerprints from which the paragraphs that differ between versions can be read off.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011). The digest of
each distinct paragraph is added to one cell in each of three rows. Subtracting two tables cancels
all that the versions share, however long they are. A cell left with a single digest gives it away,
and taking that out of its other cells frees further ones. If this peeling stalls, the table was too
small for the difference, and one twice as wide is tried.

All of it is column expressions on a single row, so nothing is shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    conv,
    flatten,
    forall,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from jazida.llm.corpus import WORD, let
from jazida.operators.frames import make_struct

# Cells per row of a stored fingerprint. It resolves about twice as many differing paragraphs.
WIDTH = 8

_ROWS = 3
_MAX_PEELS = 48
_MAX_DOUBLINGS = 25

# The hexadecimal digits of each field of a cell.
_CELL_DIGITS = {"count": 8, "digest": 16, "check": 8}


def fingerprint_documents(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id`` and :func:`fingerprint` for every row, repeated rows included."""
    return docs.select("doc_id", fingerprint(col("text"), width).alias("fingerprint"))


def fingerprint(text: Column, width: int = WIDTH) -> Column:
    """The table of a text of any length as ``96 * width`` hexadecimal digits.

    It depends only on the set of paragraphs. That of a null, empty or blank text is all zeros.
    """

    def spell(cell: Column) -> Column:
        return concat(
            *(lpad(F.hex(cell[name]), n, "0") for name, n in _CELL_DIGITS.items())
        )

    table = _build_table(_digests_to_cells(paragraph_digests(text), 1), lit(width))
    return lower(array_join(transform(table, spell), ""))


def paragraph_digests(text: Column) -> Column:
    """The distinct ``xxhash64`` of a text's paragraphs, which are its lines that have a word."""
    paragraphs = F.filter(
        split(coalesce(text, lit("")), "\n"), lambda line: line.rlike(WORD)
    )
    return array_distinct(transform(paragraphs, lambda paragraph: xxhash64(paragraph)))


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Compare two stored fingerprints without their texts; see :func:`compare_versions`.

    The result is null if either is null, if their widths differ, or if they are too narrow for the
    difference.
    """
    comparison = _compare_tables(_parse_fingerprint(old), _parse_fingerprint(new))
    return when(F.length(old) == F.length(new), comparison)


def compare_versions(old: Column, new: Column, width: int = WIDTH) -> Column:
    """Compare two texts by their fingerprints, doubling the ``width`` until peeling succeeds.

    The struct has the sorted digests of the paragraphs ``removed`` and ``added``, the ``width``
    that it took, and the ``likeness``: shared paragraphs over all paragraphs. A null text has no
    paragraph, and two texts without any have the likeness 1.
    """

    def attempts(versions: Column) -> Column:
        def attempt(cells: Column) -> Column:
            return _compare_tables(
                *(_build_table(versions[i], cells) for i in range(2))
            )

        widths = array(
            *(lit(width << k) for k in range(_MAX_DOUBLINGS) if width << k < 2**29)
        )
        return aggregate(
            widths, _null_comparison(), lambda got, w: coalesce(got, attempt(w))
        )

    return let(
        array(*(_digests_to_cells(paragraph_digests(text), 1) for text in (old, new))),
        attempts,
    )


def _null_comparison() -> Column:
    return lit(None).cast(
        "struct<removed: array<bigint>, added: array<bigint>, width: int, likeness: double>"
    )


def _cell(count: Column | int, digest: Column, check: Column) -> Column:
    return make_struct(count=count, digest=digest, check=check)


def _empty_cell() -> Column:
    zero = lit(0).cast("bigint")
    return _cell(0, zero, zero)


def _checksum(digest: Column) -> Column:
    return shiftrightunsigned(xxhash64(digest), 32)


def _digests_to_cells(digests: Column, sign: int) -> Column:
    """Digests as the cells that they would make alone."""
    return transform(digests, lambda digest: _cell(sign, digest, _checksum(digest)))


def _combine_cells(cell: Column, other: Column, count: Column) -> Column:
    return _cell(
        count, *(cell[name].bitwiseXOR(other[name]) for name in ("digest", "check"))
    )


def _subtract_tables(table: Column, other: Column) -> Column:
    return zip_with(
        table, other, lambda a, b: _combine_cells(a, b, a["count"] - b["count"])
    )


def _build_table(items: Column, width: Column) -> Column:
    """Sum items into their cells.

    Arrays cannot be updated in place, so the pairs of cell and item number are sorted instead. Each
    cell also gets the empty item 0, which marks where its run begins.
    """

    def fill(numbered: Column) -> Column:
        def pairs(item: Column, number: Column) -> Column:
            spots = (xxhash64(item["digest"], width, lit(row)) for row in range(_ROWS))
            own = array(
                *(row * width + pmod(spot, width) for row, spot in enumerate(spots))
            )
            cells = when(number > 0, own).otherwise(sequence(lit(0), _ROWS * width))
            return transform(cells, lambda cell: shiftleft(cell, 32) + number)

        ordered = sort_array(flatten(transform(numbered, pairs)))
        placed = transform(ordered, lambda pair: numbered[pair.bitwiseAND(2**32 - 1)])
        return let(placed, _sum_runs)

    return let(concat(array(_empty_cell()), items), fill)


def _sum_runs(placed: Column) -> Column:
    """The sum of the items between each two empty ones."""

    def add(total: Column, i: Column) -> Column:
        return _combine_cells(total, placed[i], total["count"] + placed[i]["count"])

    def between(marks: Column) -> Column:
        runs = sequence(lit(1), size(marks) - 1)
        return transform(
            runs,
            lambda k: aggregate(
                sequence(marks[k - 1] + 1, marks[k]), _empty_cell(), add
            ),
        )

    marked = transform(placed, lambda item, i: when(item["count"] == 0, i))
    return let(F.filter(marked, lambda i: i.isNotNull()), between)


def _compare_tables(old: Column, new: Column) -> Column:
    """Subtract two tables and peel the rest; null unless that empties it."""

    def peel_all(before: Column) -> Column:
        def conclude(state: Column) -> Column:
            held = (
                aggregate(before["count"], lit(0.0), lambda total, n: total + n) / _ROWS
            )
            shared = try_divide(
                held - size(state["removed"]), held + size(state["added"])
            )
            comparison = make_struct(
                removed=sort_array(state["removed"]),
                added=sort_array(state["added"]),
                width=_table_width(before),
                likeness=coalesce(shared, lit(1.0)),
            )
            return when(
                forall(state["rest"], lambda cell: cell == _empty_cell()), comparison
            )

        none = array().cast("array<bigint>")
        start = make_struct(
            rest=_subtract_tables(before, new), removed=none, added=none, stalled=False
        )
        peels = sequence(lit(1), lit(_MAX_PEELS))
        return aggregate(
            peels,
            start,
            lambda s, _: when(s["stalled"], s).otherwise(_peel(s)),
            conclude,
        )

    return let(old, peel_all)


def _peel(state: Column) -> Column:
    """Take every digest that is alone in some cell out of the table."""
    rest = state["rest"]

    def alone(sign: int) -> Column:
        pure = F.filter(
            rest,
            lambda c: (c["count"] == sign) & (c["check"] == _checksum(c["digest"])),
        )
        return array_distinct(pure["digest"])

    def take_out(found: Column) -> Column:
        stalled = size(found[0]) + size(found[1]) == 0
        taken = _build_table(
            concat(_digests_to_cells(found[0], 1), _digests_to_cells(found[1], -1)),
            _table_width(rest),
        )
        return make_struct(
            rest=when(stalled, rest).otherwise(_subtract_tables(rest, taken)),
            removed=concat(state["removed"], found[0]),
            added=concat(state["added"], found[1]),
            stalled=stalled,
        )

    return let(array(alone(1), alone(-1)), take_out)


def _table_width(table: Column) -> Column:
    return (size(table) / _ROWS).cast("int")


def _parse_fingerprint(spelled: Column) -> Column:
    def read(digits: Column) -> Column:
        fields, start = [], 1
        for length in _CELL_DIGITS.values():
            fields.append(
                conv(substring(digits, start, length), 16, -10).cast("bigint")
            )
            start += length
        return _cell(fields[0].cast("int"), *fields[1:])

    cells = regexp_extract_all(spelled, lit(f".{{{sum(_CELL_DIGITS.values())}}}"), 0)
    return transform(cells, read)
