from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ratebook.llm.packing import explode_pieces, unpack_documents
from ratebook.llm.tokens import Tokenizer
from ratebook.storage.scratch import materialize
from tests.compare import to_multiset
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_text_df, prose

FOOTER = "Subscribe to our weekly letter"
QUESTION = prose(500, 14)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus that exercises every stage and return its directory."""
    rows = [(doc_id, prose(doc_id)) for doc_id in range(70)]
    rows += [(70, "too short"), (71, prose(71).replace(" ", "### ")), (72, None)]
    rows += [(doc_id, f"{prose(doc_id)}\n{FOOTER}") for doc_id in (73, 74, 75)]
    # Document 76, the last to contain the footer, is filtered out before line deduplication.
    rows += [(76, FOOTER), (77, prose(73).upper()), (78, f"{prose(78)} {QUESTION}")]
    path = tmp_path_factory.mktemp("corpus")
    with_metadata(make_text_df(spark, rows)).write.parquet(f"{path}/documents.parquet")
    make_text_df(spark, [(1, QUESTION)], id_name="item_id").write.parquet(
        f"{path}/benchmark.parquet"
    )
    labels = spark.range(72).selectExpr("id AS doc_id", "int(id < 70) AS quality")
    labels.write.parquet(f"{path}/labels.parquet")
    return str(path)


def with_metadata(docs):
    source = F.lit(None).cast("string")
    n_chars = F.length("text").cast("bigint")
    return docs.withColumns({"lang": F.lit("en"), "source": source, "n_chars": n_chars})


def test_each_stage_receives_previous_stage_output(spark, folder, monkeypatch):
    inputs = []

    def make_spy(stage):
        return lambda session, docs, path: inputs.append(docs) or stage(
            session, docs, path
        )

    stages = [(name, make_spy(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed = corpus_pipeline.run(spark, folder)

    assert all(docs.dtypes == inputs[0].dtypes for docs in inputs)
    snapshots = [{row.doc_id: row for row in docs.collect()} for docs in inputs]
    dropped_ids = [
        before.keys() - after.keys() for before, after in zip(snapshots, snapshots[1:])
    ]
    assert dropped_ids == [{70, 71, 72, 76}, set(), {77}, {78}]
    assert [doc_id for doc_id, row in snapshots[-1].items() if FOOTER in row.text] == [
        75
    ]
    assert all(row.n_chars == len(row.text) for row in snapshots[-1].values())
    cleaned = Counter((doc_id, row.text) for doc_id, row in snapshots[-1].items())
    assert to_multiset(unpack_documents(packed, Tokenizer())) == cleaned


@pytest.mark.parametrize(
    ("name", "rows_out"),
    [
        ("quality_rules", 6),
        ("line_dedup", 13),
        ("simhash_near_dedup", 9),
        ("benchmark_decontamination", 13),
        ("best_fit_packing", 13),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, rows_out):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = with_metadata(documents(spark, EDGE_CASE_ROWS))
    result = stage(spark, docs, folder)
    if name == "best_fit_packing":
        result = explode_pieces(result).filter("token_start = 0")
    else:
        assert result.dtypes == docs.dtypes
    assert result.count() == rows_out
    assert stage(spark, materialize(docs.limit(0)), folder).count() == 0
