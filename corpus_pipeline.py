"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the input columns,
including any extra ones. Every stage processes texts of any length without truncation and returns
an empty result for empty input. A corpus directory contains the Parquet tables `documents`,
`labels` and `benchmark`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.corpus import read_table
from ratebook.llm.decontamination import Decontaminator
from ratebook.llm.line_dedup import remove_duplicate_lines
from ratebook.llm.packing import pack_documents
from ratebook.llm.quality_rules import QualityRules
from ratebook.llm.simhash import drop_near_duplicates
from ratebook.llm.tokens import Tokenizer
from ratebook.storage.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    A null language forms its own stratum, and a signal equal to its threshold passes. Duplicate
    rows are kept or dropped together.
    """
    return QualityRules().filter(docs, read_table(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents. All rows are kept, and null text becomes empty.

    Rows with the same id count as one document, so a line is kept or removed in all of them. Rows
    with a null id are excluded from the counts and have all duplicate lines removed.
    """
    return remove_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Duplicate rows also form groups, as do texts with no words (including null texts). Null ids sort
    last, and ties are broken by text hash.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or a whole shorter item.

    Null and empty texts are kept. Each row is evaluated on its own text, so null or duplicate ids
    have no effect and duplicate rows are kept or dropped together.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return Decontaminator(benchmark, containment=1.0, verbatim=True).filter(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return one row per training sequence, with its `tokens` and `pieces`.

    Null or empty text encodes to just the end token, null ids stay null, and duplicate rows are all
    packed. Pieces of equal length are placed in id order.
    """
    return pack_documents(docs, Tokenizer())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
