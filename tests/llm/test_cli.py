import inspect

from ratebook.llm import queries
from ratebook.llm.__main__ import JOBS, main
from tests.compare import to_multiset


def test_all_public_queries_are_registered_as_commands():
    functions = inspect.getmembers(queries, inspect.isfunction)
    public_functions = (
        function for name, function in functions if not name.startswith("_")
    )
    assert set(JOBS) == {
        function
        for function in public_functions
        if function.__module__ == queries.__name__
    }


def test_command_writes_all_result_rows(spark, small_source, target):
    main(["license_scan", "--source", str(small_source), "--output", target])
    expected = queries.license_scan(spark, small_source)
    columns = ("doc_id", "n_findings")
    assert to_multiset(spark.read.parquet(target), *columns) == to_multiset(
        expected, *columns
    )
