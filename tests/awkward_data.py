"""Synthetic edge-case tables with nulls, ties, duplicates and boundary values.

Every column is sampled from a small set of values to force the collisions that jobs must handle.
"""

import datetime as dt
import random
from decimal import Decimal

from ratebook.sources.schemas import CODE_KEYS
from tests import builders

AGENTS = [7, 7, 7, 8, 9, -7, 0, 5_000_000_001, -(2**63), 2**63 - 1]
AGENT_CELLS = [
    7.0,
    7.9,
    8.0,
    9.2,
    -7.9,
    -0.5,
    5_000_000_001.0,
    404.0,
    -(2.0**63),
    2.0**63,
]
BLANK_CELLS = [None, float("nan"), float("inf"), -1e30]
YEARS = [2017, 2018, 2019, 2019, 2020, 2020, 2022, 2023, -(2**31), 2**31 - 1]
DATES = [
    dt.date(2017, 10, 15),
    dt.date(2018, 11, 4),
    dt.date(2019, 12, 31),
    dt.date(2020, 1, 1),
    dt.date(2020, 4, 2),
    dt.date(2020, 4, 22),
    dt.date(2023, 7, 31),
    dt.date(2024, 2, 29),
]
# Offsets from midnight of the process date. DST skips that hour on the first two dates in São Paulo.
DELAYS = [
    dt.timedelta(days=-15, hours=23),
    dt.timedelta(days=-14),
    dt.timedelta(minutes=-30),
    dt.timedelta(minutes=30),
    dt.timedelta(minutes=90, microseconds=1),
    dt.timedelta(days=1, microseconds=-1),
    dt.timedelta(days=1),
    dt.timedelta(days=400),
]
AMOUNTS = [
    Decimal(text)
    for text in (
        "0",
        "1",
        "-1",
        "20",
        "400",
        "0.0000000001",
        "-123456789012.3456789012",
    )
]
NAMES = ["ÁGUA", "água ", "água\t", "A\u0301GUA", "", " ", "\U0001f4a1", "\uffee"]
ACT_TYPES = [
    "Ordinário",
    "ORDINÁRIO  ",
    "Ordinario",
    "Ordinário\u00a0",
    "Extraordinário",
]
LETTERS = [
    "",
    " 007 ",
    'a,"b"',
    "line\nbreak",
    "line\r\nbreak",
    "back\\",
    "\t",
    "null",
    '""',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def generate_registration() -> dict:
        date = choice(DATES)
        timestamp = dt.datetime.combine(date, dt.time()) + choice(DELAYS)
        return {
            "agent_id": choice(AGENTS),
            "process_date": date,
            "registered_at": timestamp,
        }

    def generate_fact() -> dict:
        codes = {"nature": choice([1, 2, 2, 7])}
        if rng.random() < 0.6:
            codes["det3"] = rng.randint(1, 7)
            codes["tariff_group"] = choice([1, 2, 3, 4, 99])
        elif codes["nature"] == 1:
            codes["consumer_unit"] = choice([69, 396, 5216, 1000041, 1000042])
        if rng.random() < 0.1:
            codes[choice(CODE_KEYS)] = choice([2, -1])
        agent = {
            "agent_name": choice(NAMES),
            "agent_alt_id": choice([199, 200, 220, 221]),
        }
        return builders.make_fact(
            choice(AMOUNTS), **generate_registration(), **codes, **agent
        )

    def generate_upload() -> dict:
        return builders.upload(
            choice([-(2**31), 1, 2, 2, 3, 99, 100, 2**31 - 1]),
            **generate_registration(),
        )

    def generate_act() -> dict:
        return builders.make_act(
            agent_id=choice([*AGENTS, 11]),
            effective_date=choice([*DATES, dt.date(2021, 5, 5)]),
            act_type=choice(ACT_TYPES),
            act_number=choice([1, 12, -3]),
            act_ref=choice(["R-2020", "20", "", "2020 ", "a\U0001f4a1bcd"]),
        )

    def generate_applied_tariff() -> dict:
        return builders.make_applied_tariff(
            agent_id=choice(AGENTS),
            ref_year=choice(YEARS),
            event_code=choice([0, 0, 0, 1]),
            tariff_base=choice(
                ["Tarifa de Aplicação", "TARIFA DE APLICAÇÃO ", "Base Econômica"]
            ),
            subgroup_name=choice(["B1", "b1 ", "b1", " b1"]),
            detail=choice(["Não se aplica", "não se aplica", "nao se aplica"]),
            tusd=choice(AMOUNTS),
            te=choice(AMOUNTS),
        )

    def generate_petition() -> dict:
        return builders.petition(
            choice(LETTERS),
            agent_id=choice(AGENTS),
            process_date=choice(DATES),
            process_type=choice(["Reajuste", "REAJUSTE ", "Revisão", ""]),
        )

    def generate_network_tariff() -> dict:
        return builders.make_network_tariff(
            tariff_agent_id=choice(AGENTS),
            agent_id=choice(AGENTS),
            ref_year=choice(YEARS),
            time_band=choice([1, 1, 4, 3]),
            tariff_code=choice(["050100101", "7705010010188", "50100101"]),
            base_code=choice([5, 5, 5, 4]),
            tariff=choice(AMOUNTS),
        )

    def generate_dirty_rows(make_row, count: int) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        for row in rng.sample(rows, count // 4):
            row[choice(list(row))] = None
        rows += [dict.fromkeys(rows[0]), *rng.choices(rows, k=count // 5)]
        rng.shuffle(rows)
        return rows

    periods = [(date.year, date.month) for date in DATES]
    periods += [(2020, 0), (2020, 13), (20, 4), (None, 4), (2020, None), (2021, 5)]
    periods += [(-(2**31), 1), (2**31 - 1, 12), (2020, 4), (2020, 4)]
    requests = []
    for request_id, (year, month) in enumerate(periods):
        cells = rng.choices(AGENT_CELLS + BLANK_CELLS, k=rng.randint(3, 9))
        requests += builders.make_request(
            *cells, request_id=request_id, year=year, month=month
        )
    # Give the last request inconsistent years, then add a request with no agents.
    requests[-1]["req_year"], requests[-2]["req_year"] = 2021, 2019
    requests += builders.make_request(None, request_id=-1)

    return {
        "facts": generate_dirty_rows(generate_fact, 900),
        "uploads": generate_dirty_rows(generate_upload, 250),
        "acts": generate_dirty_rows(generate_act, 70),
        "applied_tariffs": generate_dirty_rows(generate_applied_tariff, 250),
        "petitions": generate_dirty_rows(generate_petition, 90),
        "network_tariffs": generate_dirty_rows(generate_network_tariff, 120),
        "requests": requests,
        "code_profiles": builders.PROFILE_ROWS
        + rng.choices(builders.PROFILE_ROWS, k=10),
    }
