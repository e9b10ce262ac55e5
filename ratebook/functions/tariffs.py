"""The report's business rules, as column expressions over the source tables."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratebook import rules
from ratebook.functions.logic import all_of
from ratebook.functions.numbers import TOTAL_TYPE
from ratebook.functions.text import text_equals


def recode(col_name: str, mapping: Mapping[int, int]) -> Column:
    """Replace values in a code column according to `mapping`. Replacements do not chain."""
    code = F.col(col_name)
    return F.coalesce(*(F.when(code == old, new) for old, new in mapping.items()), code)


def is_eligible_upload() -> Column:
    """Match uploads that count as results: those with a non-null, non-trial version."""
    return F.col("version") < rules.FIRST_TRIAL_VERSION


def days_until_process_date(timestamp: Column | str = "registered_at") -> Column:
    """Return calendar days from registration to the process date, negative if registered later."""
    return F.datediff("process_date", timestamp)


def is_late() -> Column:
    """Match rows registered on a day after their process date. Null timestamps are not late."""
    return F.coalesce(days_until_process_date() < 0, F.lit(False))


def is_ordinary_act(exact_text: bool = False) -> Column:
    """Match acts that conclude a regular process. A null `act_type` counts as ordinary."""
    return F.isnull("act_type") | text_equals(
        "act_type", rules.ORDINARY_ACT_TYPE, exact_text
    )


def act_year_text() -> Column:
    """Extract the last four characters of `act_ref`, which are normally the act's year."""
    return F.right("act_ref", F.lit(4))


def resolution_label() -> Column:
    """Build an act's label, such as `REH 3012/2022`. Null parts are left empty."""
    act_number = F.col("act_number").cast("string")
    return F.concat_ws(
        "", F.lit(rules.RESOLUTION_PREFIX), act_number, F.lit("/"), act_year_text()
    )


def is_on_b1_list() -> Column:
    """Match fact rows whose `agent_alt_id` qualifies the agent for the B1 resolution list."""
    alt_id = F.col("agent_alt_id")
    return (alt_id < rules.B1_LIST_ALT_ID_UPPER_BOUND) | alt_id.isin(
        *rules.B1_LIST_EXTRA_ALT_IDS
    )


def is_ordinary_event() -> Column:
    """Match applied tariffs set by the regular annual process."""
    return F.col("event_code") == rules.ORDINARY_EVENT_CODE


def is_residential_class(exact_text: bool = False) -> Column:
    """Match applied tariffs for the standard residential customer class."""
    return all_of(
        text_equals(col_name, value, exact_text)
        for col_name, value in rules.RESIDENTIAL_CLASS.items()
    )


def full_tariff() -> Column:
    """Return the total customer tariff: the network tariff (TUSD) plus the energy tariff (TE)."""
    return (F.col("tusd") + F.col("te")).cast(TOTAL_TYPE)


def has_network_tariff_code() -> Column:
    """Match network tariffs in the reported code family."""
    return F.col("tariff_code").contains(rules.NETWORK_TARIFF_CODE_PART)


def is_reported_network_tariff() -> Column:
    """Match network tariffs with the reported code family, time bands, units and base."""
    return has_network_tariff_code() & all_of(
        F.col(col_name).isin(*allowed)
        for col_name, allowed in rules.NETWORK_TARIFF_ALLOWED.items()
    )
