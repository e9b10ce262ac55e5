import datetime as dt
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ratebook.sources.schemas import SchemaError, TableSchema
from ratebook.storage import store as store_module
from ratebook.storage.csv_files import read_csv, write_csv
from ratebook.storage.scratch import SCRATCH_DIR_CONF_KEY, materialize, new_scratch_path
from ratebook.storage.store import Change, TableStore
from ratebook.storage.versions import VersionedFolder
from tests.compare import to_multiset
from tests.plan_text import get_formatted_plan

TABLES = [
    TableSchema("first", {"id": "bigint"}),
    TableSchema("second", {"id": "bigint"}),
]


@pytest.fixture
def open_store(spark, target):
    return lambda **options: TableStore(spark, target, TABLES, "id", **options)


def test_latest_version_is_the_last_one_published(spark, target):
    folder = VersionedFolder(spark, target)
    assert folder.latest() is None
    for version in range(1, 12):
        with folder.next_version() as path:
            pass
        assert (folder.latest().number, folder.current_path()) == (version, path)


def test_failed_run_publishes_nothing(spark, target):
    folder = VersionedFolder(spark, target)
    with pytest.raises(InterruptedError), folder.next_version():
        raise InterruptedError
    with pytest.raises(FileNotFoundError):
        folder.current_path()


def test_unwritten_and_truncated_tables_preserve_schema(spark, open_store):
    store = open_store()
    store.commit(Change(replace={"first": spark.range(3)}))
    store.commit(Change(replace={"first": spark.range(0)}))
    for name in ("first", "second"):
        df = open_store().read(name)
        assert (df.dtypes, df.count()) == ([("id", "bigint")], 0)


def test_only_affected_buckets_are_rewritten(spark, open_store):
    store = open_store()
    store.commit(Change(replace={"first": spark.range(100)}))
    files_before = set(store.read("first").inputFiles())
    buckets = store.buckets_of(spark.range(1))
    remaining_df = store.read("first", buckets).filter("id <> 0")
    store.commit(Change(replace={"first": remaining_df}, buckets=buckets))
    assert to_multiset(store.read("first")) == to_multiset(spark.range(1, 100))
    assert len(files_before - set(store.read("first").inputFiles())) == 1
    assert open_store(version=1).read("first").count() == 100


def test_superseded_folders_exclude_referenced_versions_and_drafts(
    spark, open_store, target
):
    store = open_store()
    versions = VersionedFolder(spark, target)
    for name in ("first", "second", "second", "second"):
        store.commit(Change(replace={name: spark.range(3)}))
    Path(versions.path(versions.draft(after=versions.latest()))).mkdir()
    v2_path, v3_path = (versions.path(versions.version(number)) for number in (2, 3))
    assert versions.superseded() == [v2_path, v3_path]
    assert versions.superseded(keep=2) == [v2_path]


def test_multi_table_commit_is_atomic(spark, open_store):
    store = open_store()
    store.commit(Change(replace={"first": spark.range(3)}))
    failing_df = spark.range(3).filter(F.raise_error("disk full").isNull())
    with pytest.raises(Exception, match="disk full"):
        store.commit(Change(replace={"first": spark.range(9), "second": failing_df}))
    assert open_store().read("first").count() == 3


def test_commit_from_stale_snapshot_is_rejected(spark, open_store):
    store, stale_store = open_store(), open_store()
    store.commit(Change(append={"first": spark.range(3)}))
    with pytest.raises(FileExistsError):
        stale_store.commit(Change(append={"first": spark.range(9)}))
    assert open_store().read("first").count() == 3


def test_commit_rejects_schema_mismatch(spark, open_store):
    with pytest.raises(SchemaError):
        open_store().commit(Change(replace={"first": spark.sql("SELECT 'one' AS id")}))


def test_many_appends_are_compacted(spark, open_store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_APPENDS", 2)
    store = open_store()
    for _ in range(5):
        store.commit(Change(append={"first": spark.range(1)}))
    assert to_multiset(store.read("first")) == {(0,): 5}
    assert len(store.read("first").inputFiles()) <= 2


def test_merge_on_read_table_is_compacted_without_rewriting_large_base_files(
    spark, open_store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_APPENDS", 3)
    store = open_store(folds={"first": lambda df: df.distinct()})
    store.commit(Change(append={"first": spark.range(10_000)}))
    base_files = set(store.read("first").inputFiles())
    for _ in range(3):
        store.commit(Change(append={"first": spark.range(1)}))
    unmerged_df = open_store().read("first")
    assert (store.read("first").count(), unmerged_df.count()) == (10_000, 10_001)
    assert base_files < set(unmerged_df.inputFiles())


def test_read_around_prunes_scan_to_batch_dates(spark, target):
    store = TableStore(spark, target, [TableSchema("days", {"day": "date"})], "day")
    days = spark.range(1000).selectExpr("date_add(DATE '2020-01-01', int(id)) AS day")
    store.commit(Change(append={"days": days}))
    batch_df = days.filter("day IN ('2020-02-29', '2020-12-31')")
    result_df = store.read_around("days", batch_df)
    assert to_multiset(result_df) == to_multiset(batch_df)
    assert all("bucket=2020" in file for file in result_df.inputFiles())
    assert "GreaterThanOrEqual(day,2020-02-29)" in get_formatted_plan(result_df)


def test_bucket_count_is_fixed_at_first_commit(spark, open_store, configure):
    open_store().commit(Change(replace={"first": spark.range(50)}))
    configure({store_module.BUCKETS_CONF_KEY: "7"})
    store = open_store()
    for key in range(4):
        buckets = store.buckets_of(spark.range(key, key + 1))
        assert (key,) in to_multiset(store.read("first", buckets))


def test_materialize_writes_to_scratch_dir(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(spark.conf.get(SCRATCH_DIR_CONF_KEY) in file for file in files)


def test_scratch_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SCRATCH_DIR_CONF_KEY):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_csv_round_trip_preserves_special_characters(spark, target):
    alphabet = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "0",
        "\0",
        "\ufeff",
        "\U0001f4a1",
    ]
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product(alphabet, repeat=length)
    ]
    texts += [None, "null", "\\N", "\u2028\x85", "ç" * 100_000]
    df = spark.createDataFrame(
        [(row_id, text, text) for row_id, text in enumerate(texts)],
        "id int, a string, b string",
    )
    write_csv(df, target)
    assert to_multiset(read_csv(spark, target, df.schema.toDDL())) == to_multiset(df)


def test_csv_round_trip_preserves_decimal_and_timestamp_precision(spark, target):
    df = spark.createDataFrame(
        [
            (
                1,
                Decimal("-999999999999999999.9999999999"),
                dt.datetime(2018, 11, 4, 0, 30, 0, 1),
            ),
            (2, Decimal(0), dt.datetime(20, 1, 1)),
            (3, None, None),
        ],
        "id int, amount decimal(28,10), time timestamp_ntz",
    )
    write_csv(df.coalesce(1), target)
    assert to_multiset(read_csv(spark, target, df.schema.toDDL())) == to_multiset(df)
    assert next(Path(target).glob("*.csv")).read_text().splitlines() == [
        "id,amount,time",
        "1,-999999999999999999.9999999999,2018-11-04 00:30:00.000001",
        "2,0.0000000000,0020-01-01 00:00:00.000000",
        "3,,",
    ]
