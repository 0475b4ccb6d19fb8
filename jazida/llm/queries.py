"""Reports that run one operator over all documents in a data directory, one row per document.

When an operator's output is as large as the text itself, the report returns its SHA-256 digest
instead, so that runs can be compared.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    isnull,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from jazida.llm import credentials, pii_patterns
from jazida.llm.bpe import Vocabulary, round_trip
from jazida.llm.corpus import read_documents
from jazida.llm.language_id import fit_language_model, identify_languages
from jazida.llm.line_dedup import drop_similar_lines
from jazida.llm.mixing import sample_copy_counts
from jazida.llm.ngram_join import find_duplicate_clusters
from jazida.llm.pii import find_personal_data, fit_to_corpus
from jazida.llm.quality_rules import evaluate_documents
from jazida.llm.spans import summarize_spans
from jazida.llm.substring_dedup import remove_repeated_passages
from jazida.operators.frames import ensure_parallelism

# Mixing weights, assigned to the sources in code point order and cycled as needed.
SOURCE_WEIGHTS = (5, 2, 1)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning the token count and a digest of both outputs."""
    tokens = round_trip(
        ensure_parallelism(read_documents(spark, data_dir)),
        Vocabulary.load(spark, tokenizer),
    )
    return tokens.select(
        "doc_id",
        expr("length(packed_ids) DIV 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    return drop_similar_lines(read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the PII in each document."""
    docs = read_documents(spark, data_dir)
    detections = find_personal_data(ensure_parallelism(docs), fit_to_corpus(docs))
    return summarize_spans(detections, pii_patterns.PATTERN_KINDS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets and linked credential parts in each document."""
    detections = credentials.find_secrets(
        ensure_parallelism(read_documents(spark, data_dir))
    )
    return summarize_spans(detections, credentials.PATTERN_KINDS)


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate cluster and link count for each document."""
    return find_duplicate_clusters(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on a 75% split and predict the language of every document."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        ensure_parallelism(docs), fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the sources by weight and report the number of words sampled per document."""
    copy_counts = sample_copy_counts(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return copy_counts.select(
        "row.doc_id", "size", "source_size", "target", sampled_words
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the quality rules.

    ``base_failed`` flags texts that are too short or too repetitive, regardless of the other rules.
    """
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_documents(
        ensure_parallelism(read_documents(spark, data_dir)), measures=metric_names
    )
    return evaluated.select(
        "doc_id",
        *metric_names,
        expr("n_words < 50 OR 2 * n_repeat_words > n_words").alias("base_failed"),
        isnull("rejected_by").alias("kept"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages, count the removed words and hash the rest, joined by spaces."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    text = coalesce("text", lit(""))
    normalized_text = trim(
        regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        expr("aggregate(removed, 0L, (n, cut) -> n + cut.end - cut.start)").alias(
            "n_removed"
        ),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
