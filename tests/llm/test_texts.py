import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex, when

from lapledger.llm import frames
from lapledger.llm.ragged import split_by_size, sum_lists
from lapledger.llm.texts import (
    TextBuffer,
    WordSpans,
    hash_ngrams,
    tokenize_alphanumeric,
    tokenize_whitespace,
    map_text_column,
)
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import documents, to_string_array

TEXTS = st.lists(st.text("aAbé\x00 \n\x0b", max_size=40), max_size=6)


def to_word_lists(words: WordSpans) -> list[list[str]]:
    flat_words = [
        words.raw[start : start + length].decode()
        for start, length in zip(words.starts, words.lengths)
    ]
    return [
        flat_words[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
    ]


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_ngram_hashes_match_iff_words_match(texts, n):
    words = tokenize_whitespace(TextBuffer.of(to_string_array(["skipped", *texts])[1:]))
    expected = [re.findall("[^ \n\x0b]+", text.replace("A", "a")) for text in texts]
    assert to_word_lists(words) == expected
    ngrams = [
        tuple(tokens[i : i + n])
        for tokens in expected
        if tokens
        for i in range(max(len(tokens) - n + 1, 1))
    ]
    hashes, _ = hash_ngrams(words.hashes(), words.offsets, n)
    assert len(hashes) == len(ngrams)
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


def test_long_word_hashes_depend_on_every_byte_and_block_order():
    variants = ["x" * i + "y" + "x" * (40 - i) for i in range(41)] + [
        "x" * length for length in range(1, 42)
    ]
    assert len(
        set(tokenize_whitespace(TextBuffer.of(to_string_array(variants))).hashes())
    ) == len(variants)


def test_tokenize_alphanumeric_ignores_unicode_case_and_punctuation():
    actual = to_word_lists(
        tokenize_alphanumeric(
            to_string_array(["«Été»—it’s 42\u00a0km!", "", "汉字abc"])
        )
    )
    assert actual == [["été", "it", "s", "42", "km"], [], ["汉", "字", "abc"]]


def test_split_by_size_respects_limit_and_isolates_oversized_items():
    assert list(split_by_size(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_empty_lists_sum_to_zero_at_any_position():
    assert sum_lists(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


def test_map_text_column_treats_null_as_empty_and_replaces_invalid_utf8(spark):
    # Synthetic test data with deliberately invalid UTF-8.
    texts_df = spark.range(2).select(
        when(col("id") == 1, unhex(lit("61ff")).cast("string")).alias("text")
    )
    assert collect_sorted_rows(
        texts_df.select(
            map_text_column("text", lambda batch: batch, "string", slice_bytes=1)
        )
    ) == [
        ("",),
        ("a\ufffd",),
    ]


def test_join_by_id_broadcasts_only_within_threshold(
    spark, like_a_cluster, monkeypatch
):
    docs_df = documents(spark, [(1, "a"), (2, "b"), (None, "c")])
    ids_df = spark.range(2, 5).toDF("doc_id")
    broadcast_df = frames.join_by_id(docs_df, ids_df, "left_anti")
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 2)
    shuffle_df = frames.join_by_id(docs_df, ids_df, "left_anti")
    assert "Broadcast" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(shuffle_df)
    assert broadcast_df.columns == shuffle_df.columns == docs_df.columns
    assert (
        collect_sorted_rows(broadcast_df, "text")
        == collect_sorted_rows(shuffle_df, "text")
        == [("a",), ("c",)]
    )
