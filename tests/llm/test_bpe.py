"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from tabwright.llm import jobs
from tabwright.llm.bpe import SPLIT_PATTERN, BytePairTokenizer, merge_bytes
from tabwright.llm.perfect_hash import PerfectHash
from tests.llm.corpus import (
    numbered,
    collect_sorted_rows,
    read_sample_rows,
    with_conflicting_columns,
)

SINGLE_BYTE_VOCAB = {bytes([code]): code for code in range(256)}


@pytest.fixture(scope="module")
def standard() -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], jobs.DEFAULT_RANKS).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(st.lists(st.binary(max_size=6), min_size=1, max_size=200, unique=True))
def test_perfect_hash_is_minimal_and_collision_free(keys):
    assert sorted(PerfectHash.of(keys).slots(keys)) == list(range(len(keys)))


def test_equal_ranks_merge_left_to_right():
    assert merge_bytes({**SINGLE_BYTE_VOCAB, b"aa": 256, b"aaaa": 257}, b"a" * 7) == [
        257,
        256,
        97,
    ]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, standard):
    rng = random.Random(0)
    alphabet = "ab e'sT 09\n\t\r\x00\x1c\x1f\x85\xa0\u2003\u2028\ufeff.!éß漢😀\u0301½٣"
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "it's IT'S",
        "same",
        "same",
        "a" * 30_001,
        " " * 5000,
    ]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(500)]
    texts += ["".join(rng.choices("abcdefgh ", k=1_200_000))]
    tokenizer = jobs.load_tokenizer(spark)
    docs = with_conflicting_columns(numbered(spark, texts))
    encoded = docs.withColumn("ids", tokenizer.encode("text"))
    actual = collect_sorted_rows(
        encoded.select("doc_id", "ids", tokenizer.decode("ids"))
    )
    expected_texts = [text or "" for text in texts]
    assert actual == [
        (i, standard.encode_ordinary(t), t.encode())
        for i, t in enumerate(expected_texts)
    ]
    assert (
        numbered(spark, []).select(tokenizer.decode(tokenizer.encode("text"))).collect()
        == []
    )


def test_round_trip_returns_ids_and_bytes_in_one_python_stage(spark, standard):
    texts = [None, "", " the", "Größe isn't 漢字\n"]
    round_trip_df = numbered(spark, texts).withColumn(
        "trip", jobs.load_tokenizer(spark).round_trip("text")
    )
    actual = round_trip_df.select("doc_id", "trip.ids", "trip.decoded")
    expected_docs = enumerate(text or "" for text in texts)
    assert (
        actual._jdf.queryExecution().executedPlan().toString().count("EvalPython") == 1
    )
    assert collect_sorted_rows(actual) == [
        (i, standard.encode_ordinary(t), t.encode()) for i, t in expected_docs
    ]


def test_pre_token_in_vocabulary_is_used_even_if_unreachable_by_merges(spark):
    tokenizer = BytePairTokenizer.of({**SINGLE_BYTE_VOCAB, b"xyz": 300})
    encoded = numbered(spark, ["xyz", "xyzx"]).select(
        "doc_id", tokenizer.encode("text")
    )
    assert collect_sorted_rows(encoded) == [(0, [300]), (1, list(b"xyzx"))]


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    invalid_df = spark.sql("SELECT string(x'61ff') AS text")
    (ids,) = invalid_df.select(
        BytePairTokenizer.of(SINGLE_BYTE_VOCAB).encode("text")
    ).first()
    assert bytes(ids).decode() == "a\N{REPLACEMENT CHARACTER}"


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[104, 300], [104, 299], [301], [-1], [None], [], None]
    ids_df = spark.createDataFrame(list(enumerate(id_lists)), "id int, ids array<int>")
    decoded = ids_df.select(
        "id", BytePairTokenizer.of({**SINGLE_BYTE_VOCAB, b"i!": 300}).decode("ids")
    )
    assert [text for _, text in collect_sorted_rows(decoded)] == [
        b"hi!",
        None,
        None,
        None,
        None,
        b"",
        b"",
    ]


def test_vocabulary_must_contain_every_byte():
    with pytest.raises(ValueError, match="every single byte"):
        BytePairTokenizer.of({b"a": 0})


def test_job_hashes_token_ids_and_bytes_of_sample_documents(spark, tables, standard):
    expected = []
    for doc_id, text in sorted(read_sample_rows(tables, "documents", "doc_id", "text")):
        ids = standard.encode_ordinary(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_rows(jobs.token_round_trip(spark, tables)) == expected
