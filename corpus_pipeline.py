"""From raw documents to packed training sequences, in five stages.

Each stage takes what its predecessor kept, stored as Parquet, and all but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import WORD
from tidemark.llm.line_dedup import dedup_lines
from tidemark.llm.mixing import mix_documents, repeat_documents
from tidemark.llm.ngram_join import keep_one_of_each
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality_rules import judge_documents
from tidemark.llm.queries import byte_bpe
from tidemark.session import cut_lineage


def pass_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep; the labels table sets the rules' cutoffs."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return judge_documents(docs, labels).where("kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that an earlier document or line has; ``n_chars`` follows the text.

    Documents of which no word is left are copies as a whole and go.
    """
    left = dedup_lines(docs).where(F.col("text").rlike(WORD))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_each(docs).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of their source takes them."""
    return repeat_documents(mix_documents(docs)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the tokenised documents with their place in sequences of 1024 tokens."""
    return pack_documents(docs, byte_bpe())


STAGES = [
    ("quality rules", pass_quality_rules),
    ("line dedup", drop_repeated_lines),
    ("n-gram join", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
