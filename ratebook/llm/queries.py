"""Queries that run each operator on a corpus directory with its standard settings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.corpus import read_table
from ratebook.llm.decontamination import Decontaminator
from ratebook.llm.divergence import SourceAudit
from ratebook.llm.html_text import extract_main_text
from ratebook.llm.licenses import scan_licenses
from ratebook.llm.line_dedup import deduplicate_lines
from ratebook.llm.manifest import Manifest, verify_proofs
from ratebook.llm.packing import pack_documents
from ratebook.llm.ppm import PpmModel
from ratebook.llm.pseudonyms import pseudonymise
from ratebook.llm.quality_classifier import QualityClassifier
from ratebook.llm.quality_rules import QualityRules
from ratebook.llm.simhash import near_duplicate_groups
from ratebook.llm.tokens import Tokenizer
from ratebook.llm.top_k import quantise, top_k
from ratebook.llm.unigram import UnigramModel

log = logging.getLogger(__name__)

PSEUDONYM_KEY_SETTING = "spark.ratebook.pseudonyms.secret"

# For demos only. This key is public, so pseudonyms derived from it offer no protection.
EXAMPLE_PSEUDONYM_KEY = "example"

MIN_GOOD_SCORE = 0.3


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses referenced or quoted in each document, with supporting evidence."""
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    return scanned.withColumn("n_findings", F.size("findings").cast("bigint"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PPM (`score`) and unigram (`base_score`) log10 probabilities.

    Both models are trained on six of seven folds. The remaining fold is flagged as `held_out`.
    """
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=7)
    train_docs = docs.filter(~held_out)
    unigram = UnigramModel.train(train_docs)
    baseline = unigram.score(docs).withColumnRenamed("log10_probability", "base_score")
    scores = (
        PpmModel.train(train_docs)
        .score(docs)
        .withColumnRenamed("log10_probability", "score")
    )
    return baseline.join(
        scores.drop("doc_id").dropDuplicates(["document"]), "document"
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_symbol",
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a hash of the remaining text."""
    return deduplicate_lines(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_lines",
        F.size("dropped").cast("bigint").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def html_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page as a single line."""
    extracted = extract_main_text(read_table(spark, folder, "pages"), separator=" ")
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymise the PII in each document using the key set in `PSEUDONYM_KEY_SETTING`."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, EXAMPLE_PSEUDONYM_KEY)
    if key == EXAMPLE_PSEUDONYM_KEY:
        log.warning("anyone can undo these pseudonyms; set %s", PSEUDONYM_KEY_SETTING)
    pseudonymised = pseudonymise(read_table(spark, folder, "documents"), key)
    return pseudonymised.withColumn("n_replaced", F.size("replacements").cast("bigint"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    benchmark = read_table(spark, folder, "benchmark")
    decontaminator = Decontaminator(benchmark, containment=1.0, verbatim=True)
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return decontaminator.report(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences, with their tokens and source documents."""
    return pack_documents(read_table(spark, folder, "documents"), Tokenizer())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being good quality, holding out one of five folds."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    model = QualityClassifier.train(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language's calibrated rules."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = QualityRules().judge(docs, labels)
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_rules"
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's divergence from same-language sources and its distinctive terms."""
    audit = SourceAudit.of(read_table(spark, folder, "documents"))
    pairs = audit.divergences().select(
        "stratum", "source", F.lit("pair"), "peer", "divergence", "rank"
    )
    terms = audit.distinctive_terms().select(
        "stratum", "source", F.lit("term"), "term", "contribution", "rank"
    )
    return pairs.union(terms).toDF("lang", "source", "part", "item", "value", "rank")


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's digest and its inclusion proof against the corpus digest."""
    proofs = Manifest.build(read_table(spark, folder, "documents")).proofs()
    return verify_proofs(proofs).withColumnsRenamed(
        {"key": "doc_id", "section": "lang"}
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th embedding."""
    vectors = quantise(read_table(spark, folder, "embeddings"))
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
