from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lapledger.llm import queries
from lapledger.llm.bpe import BytePairCodec
from lapledger.llm.pieces import PieceCache, read_tokenizer
from tests.builders import make_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    update_json_fields,
    documents,
    to_string_array,
    text_of,
)


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec(read_tokenizer(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(queries.BYTE_TOKENIZER))


def reference_token_ids(tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("cache_bytes", [50, 2**20])
def test_token_ids_match_reference_with_and_without_cache_overflow(
    codec, library, cache_bytes
):
    rng = np.random.default_rng(0)
    cache = PieceCache(codec.encode_pieces, cache_bytes)
    alphabet = list("".join(filter(None, EDGE_CASE_TEXTS))) + ["<|endoftext|>"] * 5
    for _ in range(3):
        texts = [
            "".join(alphabet[i] for i in rng.integers(0, len(alphabet), size % 40))
            for size in range(1_000)
        ]
        assert cache.encode(to_string_array(texts)).to_pylist() == reference_token_ids(
            library, texts
        )


def test_unicode_tokenization_matches_reference(codec, library):
    characters = [
        chr(code_point)
        for code_point in range(0, 0x34000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"{character}'s 1{character}'t" for character in characters]
    assert codec.encode_pieces(texts).to_pylist() == reference_token_ids(library, texts)


def test_decoding_random_ids_matches_reference(codec, library):
    rng = np.random.default_rng(0)
    id_lists = [
        rng.integers(0, limit, 12).tolist()
        for limit in (256, 50_257, 60_000)
        for _ in range(300)
    ]
    assert codec.decode_lists(pa.array(id_lists)).to_pylist() == library.decode_batch(
        id_lists, skip_special_tokens=False
    )


def test_round_trip_preserves_edge_case_and_long_texts(spark, codec, library):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, text_of(0, 200_000), "ab" * 100_000]
    encoded_df = documents(spark, enumerate(texts)).withColumn(
        "ids", codec.encode("text")
    )
    actual = collect_sorted_rows(
        encoded_df.withColumn("back", codec.decode("ids")), "doc_id", "ids", "back"
    )
    assert actual == list(
        zip(
            range(len(texts)),
            reference_token_ids(library, texts),
            [text or "" for text in texts],
        )
    )


def test_handles_null_ids_unknown_ids_and_empty_input(spark, codec):
    ids_df = make_dataframe(
        spark, "ids array<int>", [(None,), ([],), ([None, -1, 64, 10**6],)]
    )
    assert collect_sorted_rows(ids_df.select(codec.decode("ids"))) == [
        ("",),
        ("",),
        ("a",),
    ]
    assert (
        collect_sorted_rows(documents(spark, []).select(codec.round_trip("text"))) == []
    )


@pytest.mark.parametrize(
    "change",
    [{"normalizer": {"type": "NFC"}}, {"pre_tokenizer": {"type": "Whitespace"}}],
)
def test_rejects_unsupported_tokenizers(change):
    with pytest.raises(ValueError, match="supported"):
        BytePairCodec(
            update_json_fields(read_tokenizer(queries.BYTE_TOKENIZER), **change)
        )


def test_query_digests_match_reference(spark, data_dir, library):
    table = pq.read_table(data_dir / "sf0.01" / "documents.parquet").sort_by("doc_id")
    texts = table["text"].to_pylist()
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in zip(
            table["doc_id"].to_pylist(), texts, reference_token_ids(library, texts)
        )
    ]
    assert (
        collect_sorted_rows(queries.bpe_round_trips(spark, str(data_dir / "sf0.01")))
        == expected
    )
