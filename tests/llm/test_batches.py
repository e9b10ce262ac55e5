import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ratebook.llm.batches import (
    BATCH_SETTING,
    split_batch_by_weight,
    hash_ngrams,
    hash_words,
    concat_ranges,
    split_words,
)
from ratebook.llm.unigram import UnigramModel
from tests.llm.texts import make_text_df, words_of

TEXTS = st.lists(st.text("ab é\t\n\x0b\x0c\r\x1c\x85\xa0\x00", max_size=12), max_size=5)


@settings(deadline=None)
@given(TEXTS)
def test_split_words_splits_only_on_ascii_whitespace(texts):
    words, row_indices = split_words(pa.array(["left out", *texts], pa.string())[1:])
    expected = [
        (row_index, word)
        for row_index, text in enumerate(texts)
        for word in words_of(text)
    ]
    assert list(zip(row_indices, words.to_pylist())) == expected


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_hashes_map_one_to_one_to_ngrams_within_text_boundaries(texts, size):
    words, row_indices = split_words(pa.array(texts, pa.string()))
    _, hashes = hash_ngrams(hash_words(words), row_indices, size)
    tokenized_texts = map(words_of, texts)
    ngrams = [
        tuple(tokens[i : i + size])
        for tokens in tokenized_texts
        for i in range(len(tokens) - size + 1)
    ]
    assert len(hashes) == len(ngrams)
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


@settings(deadline=None)
@given(st.lists(st.integers(0, 30)))
def test_split_batch_preserves_rows_and_bounds_chunk_weight(weights):
    batch = pa.record_batch({"weight": pa.array(weights, pa.int64())})
    chunks = [
        chunk["weight"].to_pylist()
        for chunk in split_batch_by_weight(batch, np.array(weights), 10)
    ]
    assert [weight for chunk in chunks for weight in chunk] == weights
    assert all(chunk and sum(chunk[1:]) <= 10 for chunk in chunks)


def test_concat_ranges_preserves_order():
    assert concat_ranges(np.array([5, 0, 2]), np.array([2, 0, 3])).tolist() == [
        5,
        6,
        2,
        3,
        4,
    ]


def test_training_leaves_session_batch_size_unchanged(spark, configure):
    configure({BATCH_SETTING: "1m"})
    spark.conf.unset(BATCH_SETTING)
    assert UnigramModel.train(make_text_df(spark, [(1, "a b a")])).distinct_tokens == 3
    assert spark.conf.get(BATCH_SETTING, None) is None
