import sys
import zlib
from itertools import accumulate
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext, cloudpickle
from tokenizers import Tokenizer

from lapledger.llm import queries, token_store
from lapledger.llm.dac import (
    CHUNK_WIDTHS,
    DirectlyAddressableCodes,
    choose_chunk_widths,
)
from lapledger.llm.pieces import read_tokenizer
from lapledger.llm.token_store import Shard, TokenStore, build_library_encoder
from tests.builders import make_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, to_string_array, text_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pytest.fixture(scope="module")
def tokenizer_json() -> str:
    return read_tokenizer(queries.WORD_TOKENIZER)


def reference_token_ids(tokenizer_json: str, texts) -> list[list[int]]:
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@given(
    st.lists(st.sampled_from(CHUNK_WIDTHS), min_size=1, max_size=4),
    st.integers(0, 2_100),
    st.integers(0, 99),
)
@settings(deadline=None)
def test_dac_round_trips_values_and_ranges(widths, count, seed):
    rng = np.random.default_rng(seed)
    bits = sum(widths)
    values = (
        rng.integers(0, 2**bits, count) >> rng.integers(0, bits + 1, count)
    ).astype(np.uint32)
    codes = DirectlyAddressableCodes.encode(values, tuple(widths))
    positions = rng.permutation(count)
    assert np.array_equal(codes.at(positions), values[positions])
    for start, stop in [(0, count), sorted(rng.integers(0, count + 1, 2))]:
        assert np.array_equal(codes.between(start, stop), values[start:stop])


def test_point_lookup_is_independent_of_other_blocks():
    values = np.arange(5_000, dtype=np.uint32)
    codes = DirectlyAddressableCodes.encode(values, (8, 8))
    codes.levels[0].continues[:64] = 0
    codes.levels[0].chunks[:4_321] = 0
    assert codes.at(np.array([4_321])).tolist() == [4_321]


def test_chunk_widths_adapt_to_frequencies_and_overflow_raises():
    assert choose_chunk_widths(np.ones(256)) == (8,)
    assert choose_chunk_widths(np.array([10**6, 10**6, *[1] * 254]))[0] == 1
    with pytest.raises(ValueError, match="more than 4 bits"):
        DirectlyAddressableCodes.encode(np.array([16], np.uint32), (2, 2))


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_piecewise_encoding_matches_full_text_encoding(name):
    rng = np.random.default_rng(0)
    alphabet = list("".join(filter(None, EDGE_CASE_TEXTS))) + ["<|endoftext|>"] * 5
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(alphabet[i] for i in rng.integers(0, len(alphabet), 30))
            for _ in range(3_000)
        ),
    ]
    encode = build_library_encoder(read_tokenizer(name))
    unbatched = [encode(to_string_array([text])).to_pylist()[0] for text in texts[:500]]
    assert unbatched + encode(
        to_string_array(texts[500:])
    ).to_pylist() == reference_token_ids(read_tokenizer(name), texts)


def test_repeated_word_is_tokenized_once(tokenizer_json, monkeypatch):
    tokenizer_spy = Mock(wraps=Tokenizer.from_str(tokenizer_json))
    monkeypatch.setattr(
        token_store, "Tokenizer", Mock(from_str=lambda text: tokenizer_spy)
    )
    encode = build_library_encoder(tokenizer_json)
    for seed in range(3):
        encode(to_string_array([text_of(seed, 50) + " again" * 1_000]))
    assert str(tokenizer_spy.encode.call_args_list).count("again") == 1


def test_stores_edge_case_rows_in_order_with_random_access(
    spark, like_a_cluster, tmp_path, tokenizer_json
):
    texts = [
        *EDGE_CASE_TEXTS,
        text_of(0, 300_000),
        *(text_of(seed, 40) for seed in range(60)),
    ]
    rows = [(None, "no id"), *enumerate(texts, -3), (999, "twice"), (999, "twice")]
    store = TokenStore(spark, str(tmp_path / "a store"))
    store.write(
        documents(spark, reversed(rows)), tokenizer_json, end_id=2, shard_tokens=500
    )

    token_ids = [
        [*ids, 2]
        for ids in reference_token_ids(tokenizer_json, [text for _, text in rows])
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    assert collect_sorted_rows(store.read(), "start", "doc_id", "ids") == list(
        zip(offsets, [doc_id for doc_id, _ in rows], token_ids)
    )
    assert store.index().where("tokens > 500 AND documents > 1").isEmpty()
    flat_ids = np.concatenate(token_ids)
    for position in (0, 777_777, len(flat_ids) - 1):
        shard, local_offset = store.shard_at(position)
        assert shard.tokens_at([local_offset]) == flat_ids[position]
    with pytest.raises(IndexError):
        store.shard_at(len(flat_ids))
    with pytest.raises(FileExistsError):
        store.write(documents(spark, rows), tokenizer_json, end_id=2)


def test_tokens_at_looks_up_positions_across_shards(
    spark, like_a_cluster, tmp_path, tokenizer_json
):
    rows = [
        (None, "no id"),
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                text_of(0, 900),
                *(text_of(seed, 9) for seed in range(20)),
            ]
        ),
    ]
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, rows), tokenizer_json, end_id=2, shard_tokens=100)

    token_ids = reference_token_ids(tokenizer_json, [text for _, text in rows])
    tokens = [
        (doc_id, token)
        for (doc_id, _), ids in zip(rows, token_ids)
        for token in (*ids, 2)
    ]
    positions = [*range(-2, len(tokens) + 2), *[7] * 2_000, None, 2**63 - 1, -(2**63)]
    positions_df = make_dataframe(
        spark,
        "position long, start long, file string",
        [(position, 1, "clash") for position in positions],
    )
    result_df = store.tokens_at(positions_df)
    assert collect_sorted_rows(result_df) == [
        (position, *token) for position, token in enumerate(tokens)
    ]


def test_ignores_orphan_files_from_failed_task_attempts(
    spark, tmp_path, tokenizer_json, monkeypatch
):
    original_write = token_store._write_shards

    def write_then_fail_first_attempt(*args):
        yield from original_write(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is gone")

    monkeypatch.setattr(token_store, "_write_shards", write_then_fail_first_attempt)
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, [(1, "a"), (2, "b")]), tokenizer_json, end_id=2)
    assert len(list(tmp_path.glob("shards/*.dac"))) == 2 * store.index().count()
    assert collect_sorted_rows(store.read(), "doc_id", "start") == [(1, 0), (2, 2)]


def test_empty_input_creates_empty_store(spark, tmp_path, tokenizer_json):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), tokenizer_json, end_id=2)
    assert (
        store.read().count()
        == store.tokens_at(spark.range(3).toDF("position")).count()
        == 0
    )


def test_shard_compresses_ids_and_detects_truncation(tmp_path):
    token_ids = np.random.default_rng(0).zipf(1.3, 200_000) * 7 % 49_000
    shard_path = tmp_path / "one.dac"
    Shard.of(pa.array([1]), token_ids, np.array([0, len(token_ids)])).save(
        str(shard_path)
    )
    assert shard_path.stat().st_size < 1.5 * len(token_ids)
    (tmp_path / "cut.dac").write_bytes(shard_path.read_bytes()[:-8])
    with pytest.raises(ValueError, match="incomplete"):
        Shard.open(str(tmp_path / "cut.dac"))


def test_token_files_matches_reference_tokenizer(spark, data_dir, tokenizer_json):
    table = pq.read_table(data_dir / "sf0.01" / "documents.parquet").sort_by("doc_id")
    token_ids = [
        np.array([*ids, 2], "<u4")
        for ids in reference_token_ids(tokenizer_json, table["text"].to_pylist())
    ]
    expected = zip(
        table["doc_id"].to_pylist(),
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert collect_sorted_rows(
        queries.token_files(spark, str(data_dir / "sf0.01"))
    ) == list(expected)
