"""Builders for synthetic input rows. Default rows pass every filter of an April 2020 request."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ratebook import rules
from ratebook.sources.schemas import CODE_KEYS, INPUT_TABLES

PROCESS_DATE = dt.date(2020, 4, 22)

# `nature` distinguishes the profiles: 1 matches only general, 2 also financial and 7 also B1.
_SHARED_CODES = {
    **dict.fromkeys(CODE_KEYS, (1,)),
    "det1": (1, 2),
    "det3": (1, 2, 3, 4, 5, 6, 7),
    "tariff_group": (1, 2, 3, 4, 99),
}
PROFILES = {
    "general": {
        **_SHARED_CODES,
        "nature": (1, 2, 7),
        "consumer_unit": (1, 69, 391, 396, 5216),
    },
    "financial": {**_SHARED_CODES, "nature": (2,)},
    "b1": {**_SHARED_CODES, "nature": (7,)},
}
PROFILE_ROWS = [
    {"profile": profile, "dimension": dimension, "code": code}
    for profile, codes_by_dimension in PROFILES.items()
    for dimension, codes in codes_by_dimension.items()
    for code in codes
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(28,10)": pa.decimal128(28, 10),
}


def at(hour: int, minute: int = 0, microsecond: int = 0) -> dt.datetime:
    """Return a timestamp three weeks before the default process date."""
    return dt.datetime(2020, 4, 1, hour, minute, microsecond=microsecond)


def make_fact(amount=1, **changes) -> dict:
    return {
        "agent_name": "ALFA",
        "process_date": PROCESS_DATE,
        "agent_id": 7,
        "agent_alt_id": 1,
        **dict.fromkeys(CODE_KEYS, 1),
        "amount": None if amount is None else Decimal(amount),
        "registered_at": at(10),
        **changes,
    }


def make_financial_fact(amount=1, **changes) -> dict:
    return make_fact(amount, nature=2, **changes)


def make_b1_fact(amount=500, **changes) -> dict:
    return make_fact(amount, nature=7, **changes)


def upload(version=1, registered_at=at(10), **changes) -> dict:
    row = {"agent_id": 7, "process_date": PROCESS_DATE, **changes}
    return {**row, "version": version, "registered_at": registered_at}


def make_act(**changes) -> dict:
    return {
        "agent_id": 7,
        "effective_date": PROCESS_DATE,
        "act_type": "Ordinário",
        "act_number": 12,
        "act_ref": "R-2020",
        **changes,
    }


def make_applied_tariff(**changes) -> dict:
    row = {"agent_id": 7, "ref_year": 2019, "event_code": 0, **rules.RESIDENTIAL_CLASS}
    return {**row, "tusd": Decimal(250), "te": Decimal(150), **changes}


def petition(letter="L-1", **changes) -> dict:
    row = {"agent_id": 7, "process_date": PROCESS_DATE, "process_type": "Reajuste"}
    return {**row, "letter": letter, **changes}


def make_network_tariff(**changes) -> dict:
    return {
        "tariff_agent_id": 7,
        "agent_id": 8,
        "ref_year": 2020,
        "time_band": 1,
        "subgroup": 3,
        "tariff_code": "7705010010188",
        "unit1": 2,
        "unit2": 2,
        "unit3": 3,
        "base_code": 5,
        "tariff": Decimal(9),
        **changes,
    }


def make_request(*agents, request_id=1, year=2020, month=4) -> list[dict]:
    period = {"request_id": request_id, "req_year": year, "req_month": month}
    return [
        {**period, "slot": slot, "agent_raw": agent}
        for slot, agent in enumerate(agents)
    ]


def add_file(folder: Path, table_name: str, rows: list[dict]) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_path = folder / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    columns = INPUT_TABLES[table_name].columns
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in columns.items()
    )
    file_path = table_path / f"part-{len(list(table_path.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), file_path)


def write_tables(folder: Path, **tables: list[dict]) -> Path:
    """Write all input tables. Omitted tables are empty, except for `code_profiles`."""
    tables.setdefault("code_profiles", PROFILE_ROWS)
    for name in INPUT_TABLES:
        add_file(folder, name, tables.get(name, []))
    return folder
