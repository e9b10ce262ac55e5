"""Helper for inspecting a query's physical plan."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_formatted_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including AQE changes once `df` has been collected."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
