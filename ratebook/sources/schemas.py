"""Declared schemas of the input tables.

The source database has no constraints: any value may be null and any row may be duplicated.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.numbers import AMOUNT_TYPE
from ratebook.functions.periods import in_years

CODE_KEYS = (
    "nature",
    "nature_detail",
    "det1",
    "det2",
    "det3",
    "tariff_group",
    "group_detail",
    "tariff_type",
    "subgroup",
    "time_band",
    "unit",
    "consumer_unit",
)
PROCESS_KEYS = ("agent_id", "process_date")
LINE_KEYS = (*PROCESS_KEYS, *CODE_KEYS)
SERIES_KEYS = ("agent_id", *CODE_KEYS)

CODE_COLUMNS = dict.fromkeys(CODE_KEYS, "int")
PROCESS_COLUMNS = {"agent_id": "bigint", "process_date": "date"}

# Partition column for tables partitioned by year.
YEAR_PARTITION_COLUMN = "source_year"


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


@dataclass(frozen=True)
class TableSchema:
    """A table's name and typed columns.

    `period` names the date or year column used for time filtering, and `value` names the column
    summed in control totals.
    """

    name: str
    columns: Mapping[str, str]
    period: str | None = None
    value: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def check(self, df: DataFrame, timed_dates: bool = True) -> DataFrame:
        """Validate the declared columns and types, and return `df`. Extra columns are allowed.

        With `timed_dates`, a date column may be `timestamp_ntz`. Joins and grouping then use the
        full timestamp.
        """
        actual = dict(df.dtypes)
        errors = [
            (
                f"{name} is {actual[name]}, expected {dtype}"
                if name in actual
                else f"{name} is missing"
            )
            for name, dtype in self.columns.items()
            if actual.get(name) != dtype
            and not (
                timed_dates and (dtype, actual.get(name)) == ("date", "timestamp_ntz")
            )
        ]
        if errors:
            raise SchemaError(f"table {self.name}: " + "; ".join(errors))
        return df

    @property
    def is_dated(self) -> bool:
        """Whether the period column holds dates rather than years."""
        return self.columns[self.period] == "date"

    def year(self) -> Column:
        """Return the year of the period column."""
        return F.year(self.period) if self.is_dated else F.col(self.period)

    def in_years(self, years: Collection[int]) -> Column:
        """Return a filter on the given years that supports predicate pushdown."""
        return (
            in_years(self.period, years)
            if self.is_dated
            else F.col(self.period).isin(*years)
        )

    def control_value(self) -> Column:
        """Return the column summed in control totals, or null if the table has no value column."""
        return F.col(self.value) if self.value else F.lit(None).cast(AMOUNT_TYPE)


FACTS = TableSchema(
    "facts",
    {
        "agent_name": "string",
        "process_date": "date",
        "agent_id": "bigint",
        "agent_alt_id": "int",
        **CODE_COLUMNS,
        "amount": AMOUNT_TYPE,
        "registered_at": "timestamp_ntz",
    },
    period="process_date",
    value="amount",
)
UPLOADS = TableSchema(
    "uploads",
    {**PROCESS_COLUMNS, "version": "int", "registered_at": "timestamp_ntz"},
    period="process_date",
)
ACTS = TableSchema(
    "acts",
    {
        "agent_id": "bigint",
        "effective_date": "date",
        "act_type": "string",
        "act_number": "int",
        "act_ref": "string",
    },
    period="effective_date",
)
APPLIED_TARIFFS = TableSchema(
    "applied_tariffs",
    {
        "agent_id": "bigint",
        "ref_year": "int",
        "event_code": "int",
        "tariff_base": "string",
        "subgroup_name": "string",
        "modality": "string",
        "class_name": "string",
        "subclass_name": "string",
        "detail": "string",
        "tusd": AMOUNT_TYPE,
        "te": AMOUNT_TYPE,
    },
    period="ref_year",
    value="tusd",
)
PETITIONS = TableSchema(
    "petitions",
    {**PROCESS_COLUMNS, "letter": "string", "process_type": "string"},
    period="process_date",
)
NETWORK_TARIFFS = TableSchema(
    "network_tariffs",
    {
        "tariff_agent_id": "bigint",
        "agent_id": "bigint",
        "ref_year": "int",
        "time_band": "int",
        "subgroup": "int",
        "tariff_code": "string",
        "unit1": "int",
        "unit2": "int",
        "unit3": "int",
        "base_code": "int",
        "tariff": AMOUNT_TYPE,
    },
    period="ref_year",
    value="tariff",
)
REQUESTS = TableSchema(
    "requests",
    {
        "request_id": "bigint",
        "req_year": "int",
        "req_month": "int",
        "slot": "int",
        "agent_raw": "double",
    },
)
CODE_PROFILES = TableSchema(
    "code_profiles", {"profile": "string", "dimension": "string", "code": "int"}
)
CODE_LABELS = TableSchema(
    "code_labels", {"dimension": "string", "code": "int", "label": "string"}
)

# The six tables that come from the tariff database.
SOURCE_TABLES = {
    table.name: table
    for table in (FACTS, UPLOADS, ACTS, APPLIED_TARIFFS, PETITIONS, NETWORK_TARIFFS)
}
REPORT_INPUTS = {
    **SOURCE_TABLES,
    REQUESTS.name: REQUESTS,
    CODE_PROFILES.name: CODE_PROFILES,
}
INPUT_TABLES = {**REPORT_INPUTS, CODE_LABELS.name: CODE_LABELS}
