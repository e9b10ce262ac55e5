"""String comparison that matches the source database's collation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Lowercase text and trim trailing spaces, preserving accents and all other whitespace."""
    return F.lower(F.rtrim(text))


def text_equals(col_name: str, value: str, exact: bool = False) -> Column:
    """Compare a column with a value, ignoring case and trailing spaces unless `exact` is set."""
    if exact:
        return F.col(col_name) == value
    return normalize_text(col_name) == normalize_text(F.lit(value))
