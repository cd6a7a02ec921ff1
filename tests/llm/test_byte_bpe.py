"""Token ids against the tiktoken library, and round trips."""

import random

import pytest
import tiktoken

from dailymart.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def codec():
    return byte_bpe.Codec(byte_bpe.read_ranks())


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


def made_up_texts(n):
    rng = random.Random(4)
    parts = ["'", "'", "s", "t", "re", "ve", "ll", "d", " ", " ", "\n", "\t", "!", "a", "é", "7", "漢", "　", "😀", "'S", "\r"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(n)]


def split(codec, texts):
    ids, ends, starts = codec.encode([t.encode() for t in texts])
    return [(ids[a:b].tolist(), ends[a:b].tolist()) for a, b in zip(starts, starts[1:])]


def test_ids_are_those_of_the_library(codec, library):
    texts = [*made_up_texts(4000), "!" * 3000 + "ab" * 2000 + " " * 500, "it's the '90s, we'll've '' 's's"]
    for text, (ids, ends) in zip(texts, split(codec, texts)):
        assert ids == library.encode_ordinary(text), text[:80]
        assert codec.decode(ids) == text.encode() and ends[-1:] == [len(text.encode())][: len(ids)]
        for end, upto in zip(ends[:5], range(1, 6)):
            assert codec.decode(ids[:upto]) == text.encode()[:end]


def test_every_code_point_has_the_right_class(codec, library):
    texts = [f"a{chr(c)}1{chr(c)} " for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    for at in range(0, len(texts), 5000):
        some = texts[at : at + 5000]
        assert [ids for ids, _ in split(codec, some)] == [library.encode_ordinary(t) for t in some]


def test_tables_round_trip(spark):
    rows = [(i, t, "x") for i, t in enumerate([None, "", "the same", "the same", "b" * 100_000, *made_up_texts(50)])] + [(None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, Ids string")
    encoded = byte_bpe.encode(docs)
    assert encoded.columns == ["doc_id", "text", "ids", "ends"]
    back = byte_bpe.decode(encoded.drop("text")).select("doc_id", "text").collect()
    assert sorted((r.doc_id or -1, r.text) for r in back) == sorted((i or -1, t or "") for i, t, _ in rows)
    assert byte_bpe.encode(docs.limit(0)).count() == 0
