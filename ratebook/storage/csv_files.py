"""Read and write spreadsheet-compatible CSV that round-trips losslessly.

The dialect is RFC 4180 in UTF-8. Nulls are empty fields and empty strings are a pair of quotes.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField

# A worksheet holds at most 1,048,576 rows. The limit also preserves read parallelism, since
# multiline CSV files are not splittable.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop when adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write CSV files with headers to a new directory. `rows_per_file=0` disables the limit."""
    formatted_df = df.select(*map(_format_plain_decimal, df.schema))
    formatted_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(
        path
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files written by `write_csv`, failing on a header mismatch or malformed value."""
    # Spark reads empty fields as `nullValue`, then converts every matching value to null. Using a
    # sentinel that never occurs in the data preserves quoted empty strings.
    options = {
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **options, multiLine="true")
        .csv(path)
    )


def _format_plain_decimal(column: StructField) -> Column | str:
    """Format decimals without scientific notation; the writer would output zero as 0E-10."""
    if not isinstance(column.dataType, DecimalType):
        return column.name
    return F.col(column.name).try_cast("string").alias(column.name)
