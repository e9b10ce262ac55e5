import base64
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from ratebook.llm import packing
from ratebook.llm.packing import (
    SEQUENCE_COSTS,
    pack_best_fit,
    pack_documents,
    explode_pieces,
    unpack_documents,
)
from ratebook.llm.queries import packed_documents
from ratebook.llm.tokens import Tokenizer
from ratebook.storage.scratch import materialize
from tests.compare import to_multiset
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose
from tests.plan_text import get_formatted_plan

END = 256

# Length 10 has the lowest cost per token.
COSTS = {4: 6, 10: 11, 20: 30}


@pytest.fixture(scope="module")
def byte_tokenizer(tmp_path_factory) -> Tokenizer:
    """Return a tokenizer with no BPE merges, so each byte is one token."""
    path = tmp_path_factory.mktemp("vocabulary") / "bytes.tiktoken"
    path.write_bytes(
        b"\n".join(b"%b %d" % (base64.b64encode(bytes([n])), n) for n in range(256))
    )
    return Tokenizer(str(path))


def test_best_fit_picks_tightest_sequence_across_lengths():
    # After three pieces, the length-20 sequence has 5 free slots; the length-10 ones have 2 and 4.
    assert pack_best_fit([15, 8, 6, 4, 2], COSTS) == (
        [0, 1, 2, 2, 1],
        [0, 0, 0, 6, 8],
        [20, 10, 10],
    )


def test_best_fit_opens_cheapest_length_per_token_and_short_final_sequence():
    assert pack_best_fit([3] * 7, COSTS)[2] == [10, 10, 4]


def test_best_fit_downsizes_underfilled_sequences():
    assert pack_best_fit([6, 6, 6], {6: 8, 10: 10})[2] == [6, 6, 6]


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_pieces_do_not_overlap_and_sequence_lengths_are_minimal(sizes):
    sequences, offsets, lengths = pack_best_fit(sizes, COSTS)
    filled = [0] * len(lengths)
    for size, sequence, offset in zip(sizes, sequences, offsets, strict=True):
        assert offset == filled[sequence]
        filled[sequence] += size
    assert lengths == [
        min(length for length in COSTS if length >= used) for used in filled
    ]


def test_mixed_lengths_cost_less_than_max_length_only():
    rng = random.Random(1)
    sizes = sorted(
        (min(int(rng.lognormvariate(6.5, 1)) + 1, 8192) for _ in range(3000)),
        reverse=True,
    )
    mixed_length_cost, single_length_cost = (
        sum(SEQUENCE_COSTS[length] for length in pack_best_fit(sizes, costs)[2])
        for costs in (SEQUENCE_COSTS, {8192: SEQUENCE_COSTS[8192]})
    )
    assert mixed_length_cost < 0.98 * single_length_cost


def test_packing_matches_brute_force_best_fit(spark, byte_tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "TOKENS_AT_ONCE", 100)
    rng = random.Random(2)
    rows = [(doc_id, prose(doc_id)[: rng.randrange(45)]) for doc_id in range(150)]
    encoded = [[*text.encode(), END] for _, text in rows]
    pieces = [
        tokens[i : i + 20] for tokens in encoded for i in range(0, len(tokens), 20)
    ]
    pieces.sort(key=len, reverse=True)

    bins = []
    for index, piece in enumerate(pieces):
        candidates = [
            (size, tokens) for size, tokens in bins if size - len(tokens) >= len(piece)
        ]
        if candidates:
            min(candidates, key=lambda b: b[0] - len(b[1]))[1].extend(piece)
        else:
            remaining, lengths = sum(map(len, pieces[index:])), [
                n for n in COSTS if n >= len(piece)
            ]
            bins.append(
                (min(lengths, key=lambda n: COSTS[n] / min(n, remaining)), piece)
            )
    padded = [
        (tokens + [END] * 20)[: min(n for n in COSTS if n >= len(tokens))]
        for _, tokens in bins
    ]
    sequences = pack_documents(documents(spark, rows), byte_tokenizer, COSTS).collect()
    assert [row.tokens for row in sequences] == padded
    assert [row.n_tokens for row in sequences] == [len(tokens) for _, tokens in bins]


def test_packing_round_trips_edge_case_rows(spark, byte_tokenizer):
    rows = EDGE_CASE_ROWS + [(1, "x" * 8191), (2, "x" * 8192), (3, "a <|end|> b")]
    packed = materialize(
        pack_documents(documents(spark, rows), byte_tokenizer, shard_pieces=30)
    )
    sequences = {row.sequence_id: row for row in packed.collect()}
    assert all(len(row.tokens) == row.sequence_length for row in sequences.values())
    doc_tokens = defaultdict(list)
    for piece in explode_pieces(packed).orderBy("token_start").collect():
        span = sequences[piece.sequence_id].tokens[
            piece.offset : piece.offset + piece.n_tokens
        ]
        doc_tokens[piece.doc_id, piece.text_hash, piece["copy"]] += span
    assert all(tokens[-1] == END for tokens in doc_tokens.values())
    texts = Counter(
        (key[0], bytes(tokens[:-1]).decode()) for key, tokens in doc_tokens.items()
    )
    assert texts == Counter((doc_id, text or "") for doc_id, text in rows)
    assert texts == to_multiset(unpack_documents(packed, byte_tokenizer))
    assert to_multiset(explode_pieces(packed).filter("doc_id IN (1, 2)"), "doc_id") == {
        (1,): 1,
        (2,): 2,
    }


def test_plan_tokenizes_once_and_shuffles_once(spark, byte_tokenizer):
    docs = documents(spark, [(n, prose(n, 5)) for n in range(200)])
    plan = get_formatted_plan(pack_documents(docs, byte_tokenizer, shard_pieces=10))
    assert re.findall(r"^\(\d+\) (Exchange|MapInArrow)", plan, re.M) == [
        "MapInArrow",
        "Exchange",
    ]


def test_missing_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        Tokenizer()


def test_whitespace_runs_of_any_length_match_reference_tokenizer(spark):
    lengths = (1, 2, 255, 256, 257, 258, 512, 513)
    texts = [
        f"a{space * n}{suffix}"
        for space in " \n"
        for n in lengths
        for suffix in ("", "word")
    ]
    texts.append("a" + "\n" * 1_100_001 + " word")
    reference = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    encoded = Tokenizer().encode(documents(spark, enumerate(texts))).collect()
    assert len(encoded) == len(texts)
    for document, tokens in encoded:
        assert (
            tokens[:-1]
            == reference.encode(texts[document.doc_id], add_special_tokens=False).ids
        )


def test_tie_breaking_is_independent_of_input_partitioning(spark, byte_tokenizer):
    docs = documents(spark, [(n, prose(n % 3, 2)) for n in range(60)])
    baseline, repartitioned = (
        pack_documents(df, byte_tokenizer, COSTS, shard_pieces=16)
        for df in (docs, docs.repartition(5))
    )
    assert sorted(baseline.collect()) == sorted(repartitioned.collect())


def test_duplicate_rows_are_distributed_across_shards(spark, byte_tokenizer):
    docs = documents(spark, [(1, "ab")] * 900)
    packed = explode_pieces(
        pack_documents(docs, byte_tokenizer, COSTS, shard_pieces=100)
    )
    assert (
        max(to_multiset(packed.selectExpr("shiftright(sequence_id, 32)")).values())
        < 150
    )
    assert to_multiset(packed, "copy") == Counter((copy,) for copy in range(900))


def test_handles_empty_input_and_rejects_empty_costs(spark, byte_tokenizer):
    assert pack_documents(documents(spark, []), byte_tokenizer).count() == 0
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), byte_tokenizer, costs={})


def test_sample_is_packed_with_little_padding(spark, sample_source):
    pieces = (
        explode_pieces(packed_documents(spark, sample_source)).drop("tokens").collect()
    )
    capacity = sum(
        {piece.sequence_id: piece.sequence_length for piece in pieces}.values()
    )
    assert 0.99 < sum(piece.n_tokens for piece in pieces) / capacity <= 1
    source_count = spark.read.parquet(f"{sample_source}/documents.parquet").count()
    assert len({piece.doc_id for piece in pieces}) == source_count
