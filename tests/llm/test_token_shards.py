import os
import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from plantlake.llm import queries, tokenization
from plantlake.llm.corpus import TOKENIZER_FILE
from plantlake.llm.huffman import (
    BLOCK_TOKENS,
    MAX_CODE_LENGTH,
    Code,
    compute_code_lengths,
)
from plantlake.llm.token_shards import read_shards, write_shards
from plantlake.llm.tokenization import tokenize
from plantlake.sources.folders import Folder
from tests.llm.corpora import make_df, generate_prose, read
from tests.support.compare import values


def tokenizer_file(name=TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def encode_unchunked(texts, name=TOKENIZER_FILE, end_id=1):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, end_id], "<u4") for encoding in encodings]


def test_shards_match_unchunked_encoding_in_document_order(result_of, corpus_dir):
    docs = read(corpus_dir)
    expected = [
        {"doc_id": doc["doc_id"], "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids)}
        for doc, ids in zip(docs, encode_unchunked(doc["text"] for doc in docs))
    ]
    actual = sorted(
        result_of(queries.token_shards, corpus_dir), key=lambda row: row["start"]
    )
    columns = "doc_id", "n_tokens", "ids_crc32"
    assert values(actual, *columns) == values(expected, *columns)
    doc_ids = [row["doc_id"] for row in actual]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    offsets = list(accumulate((row["n_tokens"] for row in actual), initial=0))
    assert [row["start"] for row in actual] == offsets[:-1]


@pytest.mark.parametrize("remembered_bytes", [0, 1 << 20])
def test_cached_word_tokenization_matches_unchunked_encoding(
    spark, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(tokenization, "MAX_REMEMBERED_BYTES", remembered_bytes)
    monkeypatch.setattr(tokenization, "_CHUNK_BYTES", 1)
    texts = [
        None,
        " ",
        *(generate_prose(n % 3, 9 + n) for n in range(9)),
        "It's\u00a0<|endoftext|>É \u0301",
    ]
    docs = make_df(spark, list(enumerate(texts * 2))).coalesce(1)
    tokens = tokenize(docs, tokenizer_file(), end_id=1, by_word=True)
    expected = [
        ids.astype(tokens.dtype).tobytes() for ids in encode_unchunked(texts * 2)
    ]
    assert values(tokens.rows, "doc_id", "ids") == list(enumerate(expected))


def test_wide_ids_round_trip_across_shards_and_truncated_shard_raises(
    spark, tmp_path, at_scale
):
    texts = [generate_prose(n, n) for n in range(80)]
    name = "byte_bpe_50k.json"
    tokens = tokenize(
        make_df(spark, list(enumerate(texts))), tokenizer_file(name), end_id=70_000
    )
    folder = Folder(spark, tmp_path / "token ids")
    write_shards(tokens, folder, max_code_length=10, tokens_per_shard=1_000)

    expected = encode_unchunked(texts, name, 70_000)
    offsets = accumulate(map(len, expected), initial=0)
    assert values(read_shards(folder), "start", "ids") == list(
        zip(offsets, map(bytes, expected))
    )
    shards = list((tmp_path / "token ids").glob("*.huff"))
    assert len(shards) > 4
    shards[0].write_bytes(shards[0].read_bytes()[:-1])
    with pytest.raises(PythonException, match="cut off"):
        read_shards(folder).collect()


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.integers(1, 500), min_size=1, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_length):
    def is_decodable(lengths):
        return sum(0.5 ** int(length) for length in lengths) <= 1

    lengths = compute_code_lengths(np.array([0, *counts]), max_length)
    candidates = filter(
        is_decodable, product(range(1, max_length + 1), repeat=len(counts))
    )
    assert lengths[0] == 0 and lengths.max() <= max_length and is_decodable(lengths[1:])
    assert np.dot(counts, lengths[1:]) == min(
        np.dot(counts, candidate) for candidate in candidates
    )


def test_codes_are_canonical():
    data, _ = Code(np.array([2, 1, 0, 3, 3], np.uint8)).encode(np.array([0, 1, 3, 4]))
    assert data == bytes([0b10_0_110_11, 0b1_0000000])


@pytest.mark.parametrize("n_ids", [0, 1, BLOCK_TOKENS, 200_001])
def test_blocks_decode_independently_at_max_code_length(n_ids):
    code = Code(compute_code_lengths(2 ** np.arange(40), MAX_CODE_LENGTH))
    ids = np.random.default_rng(n_ids).integers(0, 40, n_ids)
    data, checkpoints = code.encode(ids)
    assert code.width == MAX_CODE_LENGTH
    assert np.array_equal(code.decode(data, checkpoints, n_ids), ids)
    for block in range(0, len(checkpoints), 130):
        expected = ids[block * BLOCK_TOKENS :][:BLOCK_TOKENS]
        assert np.array_equal(
            code.decode(data, checkpoints[block : block + 1], len(expected)), expected
        )


def test_rejects_infeasible_length_limit_and_ids_without_a_code():
    with pytest.raises(ValueError, match="at most 2 bits"):
        compute_code_lengths(np.ones(5, np.int64), 2)
    with pytest.raises(ValueError, match="no code"):
        Code(np.array([1, 0], np.uint8)).encode(np.array([1]))
