"""Unsupervised probabilistic customer matching with the Fellegi-Sunter model.

A pair's agreement levels on name, email and CPF form its agreement pattern. The model is fitted
to the pair count of each pattern, over all pairs in the register. A large group that agrees on
several fields is weighted by its record count rather than its pair count.
"""

from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from jazida.matching.agreement import (
    FIELDS,
    MAX_BLOCK_SIZE,
    Agreement,
    Comparison,
    lookup_by_pattern,
)
from jazida.matching.entities import store_entities, assign_entity_ids
from jazida.operators.frames import create_literal_df, make_struct, union_all
from jazida.plans.staging import read_register
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.workspace import materialize

MATCH_WEIGHTS = TableSpec("silver", "cliente", "slv_cliente__pesos_pareamento")
MERGED_CUSTOMERS = TableSpec("silver", "cliente", "slv_cliente__unificados")
REVIEW_QUEUE = TableSpec("silver", "cliente", "slv_cliente__fila_revisao")

MERGE_PROBABILITY = 0.95
REVIEW_PROBABILITY = 0.2

LEVELS = tuple(level.name.lower() for level in Agreement)
PATTERNS = tuple(product(range(len(LEVELS)), repeat=len(FIELDS)))

_EM_STEPS = 500
_PSEUDOCOUNT = 0.5


class MatchModel(NamedTuple):
    """Match prior and per-field agreement probabilities for matches (m) and non-matches (u)."""

    duplicate_share: float
    among_duplicates: np.ndarray
    among_strangers: np.ndarray

    def probabilities(self) -> np.ndarray:
        """Return the posterior match probability of each pattern in ``PATTERNS``."""
        indices = np.arange(len(FIELDS)), np.array(PATTERNS)
        p_match = self.duplicate_share * self.among_duplicates[indices].prod(axis=1)
        p_non_match = (1 - self.duplicate_share) * self.among_strangers[indices].prod(
            axis=1
        )
        return p_match / (p_match + p_non_match)


def fit(counts: np.ndarray) -> MatchModel:
    """Fit the match model to per-pattern pair counts by expectation maximization."""
    has_level = np.array(PATTERNS)[:, :, None] == np.arange(len(LEVELS))

    def estimate_probs(pair_counts: np.ndarray) -> np.ndarray:
        totals = np.tensordot(pair_counts, has_level, axes=1) + _PSEUDOCOUNT
        return totals / totals.sum(axis=1, keepdims=True)

    # Initialize by treating pairs that agree on at least two fields as matches.
    probabilities = np.count_nonzero(PATTERNS, axis=1) >= 2
    for _ in range(_EM_STEPS):
        matches = counts * probabilities
        prior = (matches.sum() + _PSEUDOCOUNT) / (counts.sum() + 2 * _PSEUDOCOUNT)
        model = MatchModel(
            prior, estimate_probs(matches), estimate_probs(counts - matches)
        )
        probabilities = model.probabilities()
    return model


def classify_links(
    comparison: Comparison,
    model: MatchModel,
    merge_probability: float,
    review_probability: float,
) -> DataFrame:
    """Return the links to ``merge`` or ``review``, with agreement levels and match probability.

    Merging requires agreement on at least two fields. A shared CPF always qualifies for review,
    however many customers have it, because a CPF should be unique to one person.
    """
    levels = np.indices([len(LEVELS)] * len(FIELDS))
    probabilities = model.probabilities().reshape(levels.shape[1:])
    review_mask = probabilities >= review_probability
    merge_mask = (probabilities >= merge_probability) & (
        np.count_nonzero(levels, axis=0) >= 2
    )
    candidate_mask = review_mask | (levels[FIELDS.index("cpf")] != Agreement.DIFFERENT)
    pairs = union_all(
        [
            comparison.identified,
            *comparison.unidentified(candidate_mask, merge_mask & review_mask),
        ]
    )
    return pairs.filter(lookup_by_pattern(review_mask) | col("shares_cpf")).select(
        "cliente_id_a",
        "cliente_id_b",
        *(lit(list(LEVELS))[col(name)].alias(f"{name}_agreement") for name in FIELDS),
        lookup_by_pattern(probabilities).alias("match_probability"),
        when(lookup_by_pattern(merge_mask), "merge")
        .otherwise("review")
        .alias("decision"),
    )


def build_weight_table(spark: SparkSession, model: MatchModel) -> DataFrame:
    """Return the match weight, ``log2(m / u)``, of each field and agreement level."""
    log_ratios = np.log2(model.among_duplicates / model.among_strangers).tolist()
    weights = (
        make_struct(field=name, agreement=level, weight=weight)
        for name, field_weights in zip(FIELDS, log_ratios)
        for level, weight in zip(LEVELS, field_weights)
    )
    return create_literal_df(spark, weights)


def learned_customer_matching(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    merge_probability: float = MERGE_PROBABILITY,
    review_probability: float = REVIEW_PROBABILITY,
    max_holders: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Fit a match model, merge high-confidence duplicates and queue uncertain pairs for review.

    Stores the weights, each customer's entity id and the review queue, and returns the classified
    links. A value shared by more than ``max_holders`` distinct records gets its own weight, as it
    may be a placeholder; those records are still compared like any others.
    """
    lake = Lakehouse(spark, output_dir)
    register = read_register(spark, data_dir, output_dir)
    comparison = Comparison(register, max_holders)
    model = fit(comparison.training_counts().ravel())
    lake.table(MATCH_WEIGHTS).replace(build_weight_table(spark, model))
    links = materialize(
        classify_links(comparison, model, merge_probability, review_probability)
    )
    merge_links = links.filter("decision = 'merge'").select(
        "cliente_id_a", "cliente_id_b"
    )
    entities = assign_entity_ids(register.select("cliente_id").distinct(), merge_links)
    merged = store_entities(lake, MERGED_CUSTOMERS, entities)

    for side in "ab":
        entity_lookup = merged.select("cliente_id", "entity_id")
        links = links.join(
            entity_lookup.toDF(f"cliente_id_{side}", f"entity_id_{side}"),
            f"cliente_id_{side}",
        ).select(*links.columns, f"entity_id_{side}")
    pending_review = links.filter("decision = 'review' AND entity_id_a != entity_id_b")
    return links.filter("decision = 'merge'").union(
        lake.store(REVIEW_QUEUE, pending_review)
    )
