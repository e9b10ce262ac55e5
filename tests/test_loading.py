import datetime as dt
from pathlib import Path

import pytest

from ratebook.definitions import load_sql_definition
from ratebook.loading.current_facts import upsert_current_facts
from tests.awkward_data import generate_edge_case_tables
from tests.builders import make_act, make_applied_tariff, make_fact
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 1, 0, 2)])
def test_upsert_is_idempotent_and_order_independent(
    spark, source_of, awkward_source, target, order
):
    facts = generate_edge_case_tables(seed=1)["facts"]
    batches = [facts[:500], facts[500:-2], facts[-2:]]
    for batch_index in order:
        target_df = upsert_current_facts(
            spark, source_of(facts=batches[batch_index]), target
        )
    assert_matches_sql(target_df, awkward_source, load_sql_definition("current_lines"))
