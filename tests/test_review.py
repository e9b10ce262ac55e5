import datetime as dt

from ratebook.report.review import FINDING_COUNTS, request_review
from ratebook.storage.versions import VersionedFolder
from tests.builders import (
    PROCESS_DATE,
    at,
    make_fact,
    make_financial_fact,
    petition,
    make_request,
    upload,
)
from tests.compare import to_multiset


def test_review_counts_stored_findings_and_overwrites_on_rerun(
    spark, source_of, target
):
    historical_facts = [
        make_fact(10, process_date=dt.date(year, 4, 22)) for year in (2017, 2018, 2019)
    ]
    anomalous_facts = [
        make_fact(det3=2, process_date=dt.date(2019, 4, 22)),
        make_fact(10),
        make_fact(10_000),
        make_financial_fact(registered_at=dt.datetime(2020, 4, 23)),
    ]
    source = source_of(
        requests=make_request(7, 7, 8, 9, 10)
        + make_request(7, request_id=2)
        + make_request(7, request_id=3, month=0),
        facts=historical_facts + anomalous_facts + [make_fact(agent_id=8)] * 2,
        uploads=[upload(1, at(9)), upload(3), upload(agent_id=8)],
        petitions=[petition(agent_id=9)],
    )
    flagged_row = (7, PROCESS_DATE, "calculated", 1, 1, 1, 1, 1, "facts_ahead", False)
    assert to_multiset(request_review(spark, source, target)) == {
        (1, *flagged_row): 1,
        (2, *flagged_row): 1,
        (1, 8, PROCESS_DATE, "calculated", 0, 0, 0, 0, 0, "in_step", True): 1,
        (1, 9, PROCESS_DATE, "petitioned", 0, 0, 0, 0, 0, None, False): 1,
        (1, 10, None, "missing", 0, 0, 0, 0, 0, None, False): 1,
    }

    def read_findings() -> list:
        version_path = VersionedFolder(spark, target).current_path()
        finding_dfs = (
            spark.read.parquet(f"{version_path}/{check}")
            for check, _ in FINDING_COUNTS.values()
        )
        return [to_multiset(df, "request_id", "agent_id") for df in finding_dfs]

    assert read_findings() == [{(1, 7): 1, (2, 7): 1}] * len(FINDING_COUNTS)
    assert request_review(spark, source_of(), target).isEmpty() and not any(
        read_findings()
    )
