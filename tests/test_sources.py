import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratebook.functions import periods
from ratebook.plans import allow_lists, extracts, progress
from ratebook.sources.profiles import CodeProfiles
from ratebook.sources.schemas import SchemaError
from ratebook.sources.tables import open_tables
from tests.builders import make_fact, make_request
from tests.compare import to_multiset


def test_schema_error_lists_missing_and_mistyped_columns(spark, small_source, tmp_path):
    uploads = open_tables(spark, small_source)["uploads"]
    invalid_df = uploads.drop("version").withColumn(
        "agent_id", F.col("agent_id").cast("string")
    )
    invalid_df.write.parquet(str(tmp_path / "uploads.parquet"))
    expected_message = "agent_id is string, expected bigint; version is missing"
    with pytest.raises(SchemaError, match=expected_message):
        open_tables(spark, tmp_path)["uploads"]
    with pytest.raises(SchemaError, match=expected_message):
        open_tables(spark, tmp_path).stream("uploads")
    with pytest.raises(SchemaError, match=expected_message):
        open_tables(spark, {"uploads": invalid_df})


def test_extra_columns_and_column_order_are_ignored(spark, small_source):
    uploads = open_tables(spark, small_source)["uploads"]
    reordered_df = uploads.select(F.lit(1).alias("extra"), *reversed(uploads.columns))
    assert to_multiset(
        open_tables(spark, {"uploads": reordered_df})["uploads"]
    ) == to_multiset(uploads)


def test_empty_directory_is_read_as_empty_table(spark, tmp_path):
    (tmp_path / "acts.parquet").mkdir()
    assert open_tables(spark, tmp_path)["acts"].count() == 0


def test_missing_table_raises_key_error_with_table_name(spark):
    with pytest.raises(KeyError, match="facts"):
        open_tables(spark, {})["facts"]


def test_batch_dataframe_is_rejected_as_streaming_source(spark, small_source):
    tables = open_tables(spark, small_source)
    with pytest.raises(TypeError, match="stream"):
        tables.replacing(uploads=tables["uploads"].limit(1)).stream("uploads")


@pytest.mark.parametrize(
    "query",
    [
        extracts.process_facts,
        allow_lists.profile_coverage,
        allow_lists.profile_rejections,
    ],
)
def test_profiles_too_large_to_inline_give_the_same_result(
    spark, awkward_source, query
):
    tables = open_tables(spark, awkward_source)
    tables.profiles = CodeProfiles(tables["code_profiles"], max_inline=3)
    assert to_multiset(query(spark, tables)) == to_multiset(
        query(spark, awkward_source)
    )


def test_coverage_without_any_profile_is_empty(spark, source_of):
    source = source_of(facts=[make_fact()], code_profiles=[])
    assert allow_lists.profile_coverage(spark, source).isEmpty()


@pytest.mark.parametrize("query", [progress.request_readiness, extracts.b1_resolutions])
def test_coarser_period_filters_give_the_same_result(
    spark, awkward_source, monkeypatch, query
):
    expected = to_multiset(query(spark, awkward_source))
    monkeypatch.setattr(periods, "MAX_RANGES", 1)
    assert to_multiset(query(spark, awkward_source)) == expected


def test_two_digit_year_is_not_expanded(spark, source_of):
    facts = [make_fact(1), make_fact(2, process_date=dt.date(20, 4, 22))]
    source = source_of(requests=make_request(7, year=20), facts=facts)
    assert to_multiset(extracts.process_facts(spark, source), "year", "amount") == {
        (20, 2): 1
    }
