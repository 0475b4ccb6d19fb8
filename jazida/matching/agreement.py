"""Pairwise customer agreement on name, email and CPF, without an all-pairs comparison.

Edit distances are computed once per pair of distinct values, on the full strings. Customers with
the same three values form one profile, identified by their smallest id.
"""

from collections.abc import Iterator
from enum import IntEnum
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    greatest,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    struct,
    when,
)

from jazida.functions.cpf import normalize_cpf
from jazida.functions.text import fold_name, null_if_empty
from jazida.matching.entities import usable_email
from jazida.operators.frames import get_shuffle_partitions, union_all
from jazida.operators.lookup import Lookup
from jazida.operators.similarity import edit_distance_pairs
from jazida.session import run_in_parallel
from jazida.sources.workspace import materialize

# Maximum edit distance treated as a typo in each field.
MAX_EDITS = {"nome": 2, "email": 1, "cpf": 1}
FIELDS = tuple(MAX_EDITS)

# Agreement on a value shared by more profiles than this gets its own level: ``WIDESPREAD``.
MAX_BLOCK_SIZE = 20

_CHARACTERS_PER_EDIT = 8


class Agreement(IntEnum):
    """Agreement level of a field. ``LOOSE`` is within the edit limit but too short to rely on."""

    DIFFERENT = 0
    WIDESPREAD = 1
    LOOSE = 2
    SIMILAR = 3
    EQUAL = 4


def lookup_by_pattern(table: np.ndarray) -> Column:
    """Look up each row's agreement pattern in an array indexed by name, email and CPF level."""
    index = sum(
        col(field) * len(Agreement) ** power for power, field in enumerate(FIELDS[::-1])
    )
    return lit(table.ravel().tolist())[index]


class Comparison:
    """Customer pairs that agree on at least one field.

    ``identified`` holds the pairs that agree on a low-frequency email or CPF, and links each
    profile's smallest id to its other ids. All other pairs agree only on names and high-frequency
    values. They are counted per block, split by each additional matching field, and generated
    on demand.
    """

    def __init__(self, records: DataFrame, max_frequency: int = MAX_BLOCK_SIZE):
        self._max_holders = max_frequency
        values = struct(
            null_if_empty(fold_name("nome")).alias("nome"),
            usable_email("email").alias("email"),
            normalize_cpf("cpf").alias("cpf"),
        )
        customers = materialize(
            records.select("cliente_id", values.alias("values")).distinct()
        )
        profile_ids = customers.groupBy("values").agg(F.min("cliente_id").alias("id"))
        profiles = materialize(profile_ids.select("*", "values.*"))
        value_counts = {
            field: materialize(_count_by_value(profiles, field)) for field in FIELDS
        }
        for field, counts in value_counts.items():
            profiles = Lookup(counts.toDF(field, f"{field}_holders"), [field]).join(
                profiles
            )
        self._profiles = materialize(profiles)

        tasks = [partial(self._agreeing_values, *item) for item in value_counts.items()]
        self._values = dict(zip(FIELDS, run_in_parallel(records.sparkSession, tasks)))
        members = Lookup(self._profiles.select("values", "id"), ["values"]).join(
            customers
        )
        links = [self._links(field) for field in ("email", "cpf")]
        links.append(
            members.filter("id < cliente_id").selectExpr("id AS a", "cliente_id AS b")
        )
        self._profile_of = materialize(members.select("cliente_id", "id"))
        self.identified = materialize(self._compared(union_all(links).distinct()))

        # Larger field sets come first because their pair counts are subtracted from their subsets'.
        block_fields = [
            field for field in FIELDS if not self._block_values(field).isEmpty()
        ]
        field_sets = [
            fields for size in (3, 2, 1) for fields in combinations(block_fields, size)
        ]
        self._blocks = {fields: self._agreeing_groups(fields) for fields in field_sets}
        self._pairs, self._twins, self._link_shares = self._count()

    def pattern_counts(self) -> np.ndarray:
        """Return the pair count per agreement pattern, indexed by name, email and CPF level."""
        return self._pairs + self._twins

    def training_counts(self) -> np.ndarray:
        """Return ``pattern_counts`` with multi-field blocks weighted by their spanning link count.

        Otherwise, one person with n ids would contribute O(n^2) pairs and dominate all other
        duplicates.
        """
        return self._pairs * self._link_shares + self._twins

    def unidentified(
        self, requested: np.ndarray, sure: np.ndarray
    ) -> Iterator[DataFrame]:
        """Yield the pairs outside ``identified`` whose pattern is set in the ``requested`` mask.

        A block containing only ``sure`` pairs is linked through its smallest ids, which gives the
        same connected components as emitting all its pairs. Other blocks emit every pair.
        """
        for fields, blocks in self._blocks.items():
            emit_mask = np.zeros_like(requested)
            sure_mask = np.zeros_like(requested)
            for pattern in map(tuple, np.argwhere(requested & (self._pairs > 0))):
                if fields == tuple(
                    field for field, level in zip(FIELDS, pattern) if level
                ):
                    emit_mask[pattern] = True
                    sure_mask[pattern] = (sure | (self._pairs == 0))[
                        _superset_pattern_indices(pattern)
                    ].all()
            if emit_mask.any():
                selected = blocks.filter(lookup_by_pattern(emit_mask)).withColumn(
                    "is_sure", lookup_by_pattern(sure_mask)
                )
                yield self._compared(self._block_links(fields, selected)).filter(
                    lookup_by_pattern(emit_mask)
                )

    def _count(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return profile pair counts, exact duplicate counts and link-to-pair ratios by pattern."""
        pairs, duplicates = np.zeros([2, *[len(Agreement)] * len(FIELDS)])
        link_ratios = np.ones_like(pairs)
        for *levels, is_same_profile, n in (
            self.identified.groupBy(*FIELDS, "is_twin").count().collect()
        ):
            (duplicates if is_same_profile else pairs)[tuple(levels)] = n
        for fields, blocks in self._blocks.items():
            for *levels, n, links in (
                blocks.groupBy(*FIELDS).sum("pairs", "links").collect()
            ):
                pattern = tuple(levels)
                pairs[pattern] = n - pairs[_superset_pattern_indices(pattern)].sum()
                link_ratios[pattern] = links / n if len(fields) > 1 else 1
        profile_count = self._profiles.count()
        pairs[0, 0, 0] = profile_count * (profile_count - 1) / 2 - pairs.sum()
        return pairs, duplicates, link_ratios

    def _level(
        self, field: str, left: Column, right: Column, frequency: Column
    ) -> Column:
        distance = levenshtein(left, right, MAX_EDITS[field])
        is_short = least(length(left), length(right)) < _CHARACTERS_PER_EDIT * distance
        return (
            when(
                isnull(left) | isnull(right) | (distance < 0), Agreement.DIFFERENT.value
            )
            .when(frequency > self._max_holders, Agreement.WIDESPREAD.value)
            .when(distance == 0, Agreement.EQUAL.value)
            .when(is_short, Agreement.LOOSE.value)
            .otherwise(Agreement.SIMILAR.value)
        )

    def _agreeing_values(self, field: str, value_counts: DataFrame) -> DataFrame:
        """Return matching value pairs and their ``level``; repeated values also self-match."""
        similar = edit_distance_pairs(
            value_counts.select(field), MAX_EDITS[field]
        ).drop("distance")
        pairs = materialize(
            similar.union(value_counts.filter("count > 1").select(field, field))
        )
        count_lookup = Lookup(value_counts, [field])
        for side in "ab":
            pairs = count_lookup.join(pairs.withColumn(field, col(f"item_{side}")))
            pairs = pairs.withColumnRenamed("count", side)
        left, right, left_count, right_count = map(col, ("item_a", "item_b", "a", "b"))
        level = self._level(
            field, left, right, greatest(left_count, right_count)
        ).alias("level")
        return materialize(pairs.select(left, right, level))

    def _links(self, field: str) -> DataFrame:
        """Return the id pairs (``a`` < ``b``) of profiles that agree on low-frequency values."""
        matches = self._values[field].filter(col("level") > Agreement.WIDESPREAD.value)
        eligible_profiles = self._profiles.filter(
            col(f"{field}_holders") <= self._max_holders
        )
        for side in "ab":
            ids = eligible_profiles.select(field, "id").toDF(f"item_{side}", side)
            matches = matches.join(ids, f"item_{side}")
        unique_pairs = matches.filter("item_a != item_b OR a < b")
        return unique_pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")

    def _block_values(self, field: str) -> DataFrame:
        """Return the matching value pairs not covered by ``identified``, in both directions."""
        values = self._values[field]
        if field != "nome":
            values = values.filter(col("level") == Agreement.WIDESPREAD.value)
        return values.union(
            values.filter("item_a != item_b").select("item_b", "item_a", "level")
        )

    def _agreeing_groups(self, fields: tuple[str, ...]) -> DataFrame:
        """Build the blocks: pairs of groups that agree on all ``fields``, including self-pairs.

        A group is the set of profiles sharing a blocking ``key``, and ``first`` is its smallest id.
        """
        groups = self._profiles.dropna(subset=list(fields)).groupBy(
            array(*fields).alias("key")
        )
        groups = materialize(
            groups.agg(count("*").alias("size"), F.min("id").alias("first"))
        )
        blocks = groups.toDF("key_a", "size_a", "first_a")
        for field in reversed(fields):
            matches = Lookup(
                self._block_values(field).toDF("value", f"{field}_b", field), ["value"]
            )
            with_join_key = blocks.withColumn(
                "value", col("key_a")[fields.index(field)]
            )
            blocks = matches.join(with_join_key, "inner")
        blocks = blocks.withColumn("key_b", array(*(f"{field}_b" for field in fields)))
        blocks = blocks.join(groups.toDF("key_b", "size_b", "first_b"), "key_b")
        block_counts = blocks.filter("first_a <= first_b").selectExpr(
            *(f"{column}_{side}" for column in ("key", "first") for side in "ab"),
            *(field if field in fields else f"0 AS {field}" for field in FIELDS),
            "if(first_a = first_b, size_a / 2 * (size_a - 1), double(size_a) * size_b) AS pairs",
            "if(first_a = first_b, size_a, size_a + size_b) - 1 AS links",
        )
        return materialize(block_counts.filter("pairs > 0"))

    def _block_links(self, fields: tuple[str, ...], blocks: DataFrame) -> DataFrame:
        """Expand blocks into id pairs (``a`` < ``b``).

        Blocks flagged ``is_sure`` emit only the pairs that include a group's smallest id.
        """
        members = Lookup(
            self._profiles.select(array(*fields).alias("key"), "id"), ["key"]
        )
        certain = blocks.filter("is_sure")
        uncertain = blocks.filter("NOT is_sure")
        sides = [
            certain.select("first_a", "key_b"),
            certain.select("first_b", "key_a"),
            members.join(uncertain.withColumnRenamed("key_a", "key"), "inner").select(
                "id", "key_b"
            ),
        ]
        left_ids = materialize(union_all([side.toDF("one", "key") for side in sides]))
        pairs = members.join(
            left_ids.repartition(get_shuffle_partitions(blocks), "one"), "inner"
        )
        links = pairs.filter("one != id").selectExpr(
            "least(one, id) AS a", "greatest(one, id) AS b"
        )
        return links.distinct()

    def _compared(self, links: DataFrame) -> DataFrame:
        """Compute each link's per-field agreement levels and same-profile and same-CPF flags."""
        profile = struct(*self._profiles.drop("values").columns).alias("profile")
        enriched = Lookup(self._profiles.select("id", profile), ["id"]).join(
            self._profile_of
        )
        profile_lookup = Lookup(materialize(enriched.drop("id")), ["cliente_id"])
        pairs = materialize(links.toDF("cliente_id_a", "cliente_id_b"))
        for side in "ab":
            pairs = profile_lookup.join(
                pairs.withColumn("cliente_id", col(f"cliente_id_{side}"))
            )
            pairs = pairs.withColumnRenamed("profile", side)

        def compare_field(field: str) -> Column:
            frequency = greatest(f"a.{field}_holders", f"b.{field}_holders")
            return self._level(
                field, col(f"a.{field}"), col(f"b.{field}"), frequency
            ).alias(field)

        is_same_profile = expr("a.id = b.id").alias("is_twin")
        shares_cpf = expr("a.cpf = b.cpf").alias("shares_cpf")
        levels = map(compare_field, FIELDS)
        return pairs.select(
            "cliente_id_a", "cliente_id_b", *levels, is_same_profile, shares_cpf
        )


def _superset_pattern_indices(pattern: tuple[int, ...]) -> tuple:
    """Return an index selecting ``pattern`` and every pattern that also agrees on other fields."""
    return tuple(level or slice(None) for level in pattern)


def _count_by_value(profiles: DataFrame, field: str) -> DataFrame:
    return profiles.dropna(subset=field).groupBy(field).count()
