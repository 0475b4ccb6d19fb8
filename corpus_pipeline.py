"""Turn raw documents into training tokens: filter, deduplicate, mix and encode.

Each stage takes the session, the previous stage's output and the data directory. Its result is
written as Parquet to the shared directory and read back, so losing an executor recomputes at most
part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from jazida.llm.bpe import Vocabulary, encode_documents
from jazida.llm.corpus import read_documents
from jazida.llm.line_dedup import drop_similar_lines
from jazida.llm.mixing import mix_sources
from jazida.llm.ngram_join import drop_near_duplicates
from jazida.llm.quality_rules import keep_good_documents
from jazida.llm.queries import SOURCE_WEIGHTS
from jazida.sources.workspace import spill


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones."""
    return keep_good_documents(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, then drop documents with no words left."""
    return drop_similar_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target word share."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including upsampled copies, as ``token_ids``. Null text has no tokens."""
    return encode_documents(docs, Vocabulary.load(spark))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = spill(stage(spark, docs, sf_dir))
    return docs
