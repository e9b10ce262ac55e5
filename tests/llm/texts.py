"""Synthetic text and DataFrames for testing the corpus operators."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

FUNCTION_WORDS = "the of and to a in is that it for".split()
SYLLABLES = "ba be ko ku la li mo na ne ri sa so ta te vi zu".split()

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    """document _document row item count value words shard position start number
    parts fingerprint group copy judged stratum kept quality label score blocks tokens n_tokens
    n_words measures findings replacements window item_id""".split()
)


def prose(seed: int, num_words: int = 80) -> str:
    """Generate seeded random text of pseudo-words and about one-third English function words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.33
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c "),
    (904, "ÉCOLE École İ ß \U0001f4a1\x00 A b\x1c\x85Z\r\n\nEND"),
    (905, prose(905, 60_000)),
    (906, "x" * 300_000),
    (907, prose(907)),
    (907, prose(907)),
    (908, prose(908)),
    (908, prose(909)),
    (None, prose(910)),
    (None, None),
    (-(2**63), "one"),
]


def make_text_df(
    spark: SparkSession, rows: Iterable[tuple], id_name="doc_id", text_name="text"
) -> DataFrame:
    """Create a DataFrame from `(id, text)` rows."""
    rows = list(rows)
    ids, texts = ([row[index] for row in rows] for index in (0, 1))
    table = pa.table(
        {id_name: pa.array(ids, pa.int64()), text_name: pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(2)


def documents(
    spark: SparkSession, rows: Iterable[tuple], **column_names: str
) -> DataFrame:
    """Create a DataFrame from `(id, text)` rows and add every column in `CLASHING_COLUMNS`."""
    extra_columns = (f"'extra' AS `{name}`" for name in CLASHING_COLUMNS)
    return make_text_df(spark, rows, **column_names).selectExpr("*", *extra_columns)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def connect_duckdb(corpus_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the corpus tables registered as views."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for name in ("documents", "benchmark", "embeddings"):
        connection.read_parquet(str(corpus_dir / f"{name}.parquet")).create_view(name)
    return connection
