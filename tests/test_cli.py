import json

import pytest

from ratebook.catalog import all_jobs
from ratebook.cli import main
from tests.builders import make_fact, petition
from tests.compare import to_multiset


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_reports_missing_required_target(capsys):
    with pytest.raises(SystemExit):
        main(["refresh_report", "--source", "anywhere"])
    assert "--target" in capsys.readouterr().err


def test_rejects_unknown_input_table(spark, empty_source):
    with pytest.raises(SystemExit, match="unknown input 'upload'"):
        main(
            [
                "upload_history",
                "--source",
                str(empty_source),
                "--input",
                "upload",
                "log.csv",
            ]
        )


def test_parses_options_into_typed_parameters(spark, source_of, target):
    source = str(source_of(facts=[make_fact(5)]))
    period_args = ["--year", "2020", "--month", "4"]
    main(["period_extract", "--source", source, *period_args, "--output", target])
    assert to_multiset(spark.read.parquet(target), "amount") == {(5,): 1}


def test_prints_result_when_output_is_omitted(spark, source_of, capsys):
    source = str(source_of(petitions=[petition("L-42")]))
    main(["petitions_between", "--source", source, "--first-day", "2020-04-22"])
    assert "L-42" in capsys.readouterr().out
