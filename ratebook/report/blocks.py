"""Schemas and builders for the seven report blocks."""

from pyspark.sql import DataFrame

from ratebook.functions.numbers import AMOUNT_TYPE
from ratebook.plans import extracts
from ratebook.session import run_concurrently
from ratebook.sources.schemas import CODE_COLUMNS, TableSchema
from ratebook.sources.tables import InputTables
from ratebook.storage.scratch import materialize

_SLOT_COLUMNS = {"request_id": "bigint", "slot": "int"}
_AGENT_COLUMNS = {
    "agent_name": "string",
    "year": "int",
    "agent_id": "bigint",
    "agent_alt_id": "int",
}
_FACT_COLUMNS = {
    **_SLOT_COLUMNS,
    **_AGENT_COLUMNS,
    **CODE_COLUMNS,
    "amount": AMOUNT_TYPE,
    "registered_at": "timestamp_ntz",
}

PROCESS_FACTS = TableSchema("process_facts", _FACT_COLUMNS, value="amount")
LATEST_UPLOADS = TableSchema(
    "latest_uploads",
    {
        **_SLOT_COLUMNS,
        "agent_id": "bigint",
        "version": "int",
        "registered_at": "timestamp_ntz",
    },
)
FINANCIAL_COMPONENTS = TableSchema(
    "financial_components", _FACT_COLUMNS, value="amount"
)
B1_RESOLUTIONS = TableSchema(
    "b1_resolutions",
    {
        "request_id": "bigint",
        **_AGENT_COLUMNS,
        "amount": AMOUNT_TYPE,
        "resolution": "string",
    },
    value="amount",
)
PRIOR_B1_TARIFFS = TableSchema(
    "prior_b1_tariffs",
    {
        **_SLOT_COLUMNS,
        "agent_id": "bigint",
        "ref_year": "int",
        "tariff_base": "string",
        "subgroup_name": "string",
        "tusd": AMOUNT_TYPE,
        "te": AMOUNT_TYPE,
    },
    value="tusd",
)
AGENT_PETITIONS = TableSchema(
    "agent_petitions",
    {
        **_SLOT_COLUMNS,
        "year": "int",
        "agent_id": "bigint",
        "letter": "string",
        "process_type": "string",
    },
)
CURRENT_NETWORK_TARIFFS = TableSchema(
    "current_network_tariffs",
    {
        **_SLOT_COLUMNS,
        "tariff_agent_id": "bigint",
        "time_band": "int",
        "subgroup": "int",
        "ref_year": "int",
        "agent_id": "bigint",
        "tariff": AMOUNT_TYPE,
    },
    value="tariff",
)

# Listed in worksheet order.
BLOCKS = {
    block.name: block
    for block in (
        PROCESS_FACTS,
        LATEST_UPLOADS,
        FINANCIAL_COMPONENTS,
        B1_RESOLUTIONS,
        PRIOR_B1_TARIFFS,
        AGENT_PETITIONS,
        CURRENT_NETWORK_TARIFFS,
    )
}

_SLOT_EXTRACTORS = {
    PROCESS_FACTS.name: extracts.process_facts,
    LATEST_UPLOADS.name: extracts.latest_uploads,
    FINANCIAL_COMPONENTS.name: extracts.financial_components,
    PRIOR_B1_TARIFFS.name: extracts.prior_b1_tariffs,
    AGENT_PETITIONS.name: extracts.agent_petitions,
    CURRENT_NETWORK_TARIFFS.name: extracts.current_network_tariffs,
}


def get_block_sort_column(name: str) -> str:
    """Return the column used to sort a block's rows within each request."""
    return "agent_name" if name == B1_RESOLUTIONS.name else "slot"


def build_block(
    tables: InputTables, name: str, served: DataFrame | None = None
) -> DataFrame:
    """Build one block for all requests as a lazy, unsorted DataFrame.

    `served` contains previously processed rows of the same requests. It only affects the B1 list,
    which is produced once per request rather than per slot.
    """
    if name == B1_RESOLUTIONS.name:
        return extracts.build_b1_list_by_request(tables, served=served)
    return _SLOT_EXTRACTORS[name](tables.spark, tables)


def build_blocks(
    tables: InputTables, served: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build all seven blocks, keyed by name. The three fact-based blocks share one table scan."""
    tables = tables.checked().with_filters_loaded()
    tables = tables.replacing(facts=materialize(extracts.scan_report_facts(tables)))
    return run_concurrently(
        tables.spark, BLOCKS, lambda name: build_block(tables, name, served)
    )
