import os
import random
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from roadflow.llm.pieces import (
    find_best_path,
    decode,
    encode,
    encode_with_roundtrip_check,
    broadcast_model,
)
from roadflow.llm.queries import PIECE_MODEL_FILE
from tests.llm.corpus import EDGE_CASE_ROWS, as_multiset, make_documents_df, random_text

# Appending these protobuf bytes to a serialized model sets its type to unigram, keeping its pieces and scores.
AS_UNIGRAM = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def proto():
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE).read_bytes()


def edge_case_texts():
    rng = random.Random(4)
    random_strings = [
        "".join(rng.choices(alphabet, k=700))
        for alphabet in ("acgt", "ab", "-= ", "the ", "語𠀀é\n")
    ]
    return [
        *random_strings,
        "a" * 501,
        " " * 203,
        "-" * 129,
        " " + random_text(1, 300),
        "internationalization" * 20,
    ]


@pytest.mark.parametrize("count", [1, 2, 5, 6])
def test_best_path_matches_brute_force(count):
    rng = np.random.default_rng(count)
    sizes = rng.integers(1, 4, count + 1)
    matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:])]
    best_path = max(
        product(*map(range, sizes)),
        key=lambda path: sum(m[a, b] for m, a, b in zip(matrices, path, path[1:])),
    )
    assert find_best_path(matrices) == list(best_path)


@pytest.mark.parametrize("chunk_chars", [33, 150])
def test_chunked_encoding_matches_unchunked_encoding(spark, proto, chunk_chars):
    rows = [*enumerate(edge_case_texts()), *EDGE_CASE_ROWS]
    encoded_df = encode(
        make_documents_df(spark, rows), broadcast_model(spark, proto), chunk_chars
    ).select("doc_id", "token_ids")
    tokenizer = SentencePieceProcessor(model_proto=proto)
    assert as_multiset(encoded_df) == as_multiset(
        (doc_id, tokenizer.encode(text or "")) for doc_id, text in rows
    )


def test_unigram_encoding_achieves_optimal_score(spark, proto):
    rows = list(
        enumerate(
            [
                "".join(random.Random(5).choices("acgt", k=400)),
                "internationalization" * 20,
            ]
        )
    )
    tokenizer = SentencePieceProcessor(model_proto=proto + AS_UNIGRAM)
    for row in encode(
        make_documents_df(spark, rows), broadcast_model(spark, proto + AS_UNIGRAM), 40
    ).collect():
        assert tokenizer.decode(row.token_ids) == rows[row.doc_id][1]
        assert sum(tokenizer.get_score(row.token_ids)) == sum(
            tokenizer.get_score(tokenizer.encode(rows[row.doc_id][1]))
        )


def test_roundtrip_is_lossless_except_for_whitespace_marker(spark, proto):
    rows = [
        *enumerate(edge_case_texts()),
        *EDGE_CASE_ROWS,
        (50, random_text(2, 40_000)),
        (51, "the mark ▁ itself"),
    ]
    encoded_df = encode_with_roundtrip_check(
        make_documents_df(spark, rows), broadcast_model(spark, proto)
    )
    assert as_multiset(encoded_df.select("doc_id", "lossless")) == as_multiset(
        (doc_id, doc_id != 51) for doc_id, _ in rows
    )


def test_decodes_edge_case_token_ids(spark, proto):
    tokenizer = SentencePieceProcessor(model_proto=proto)
    hello_ids = tokenizer.encode("hello")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [tokenizer.piece_to_id("<0xC3>")],
        [-1, None, 10**6],
    ]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded = [
        row[0]
        for row in ids_df.select(decode("ids", broadcast_model(spark, proto))).collect()
    ]
    assert decoded == [None, "", "hello", "�", tokenizer.decode([0, 0, 0])]


def test_empty_input(spark, proto):
    assert (
        encode_with_roundtrip_check(
            make_documents_df(spark, []), broadcast_model(spark, proto)
        ).collect()
        == []
    )
