"""Byte-level BPE against the tiktoken library, and round trips; all texts are made up for the test."""

import hashlib
import os
import random

import pytest
import tiktoken

from trailmark.llm.byte_bpe import SPLIT, StreamDecoder, decode_ids, encode_texts, encoder, read_ranks, token_digests


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def vocabulary(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def library(path):
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})


def odd_texts(path):
    rng = random.Random(3)
    tokens = sorted(read_ranks(path))
    glued = [b"".join(rng.choices(tokens, k=rng.randint(1, 7))).decode("utf-8", "ignore") for _ in range(3000)]
    letters = ["".join(rng.choices("aeinrst' \n", k=40)) for _ in range(500)]
    return [None, "", " ", "\r\n\t  x  ", "<|endoftext|>", "a" * 50_000, "ab" * 9_999, "日本語のテキスト👩‍👩‍👧 é é",
            "\x1c\x85᠎ 　 1²Ⅷ٣", *glued, *letters]


def test_equals_library_and_decodes_to_the_text(spark, vocabulary):
    texts = odd_texts(vocabulary)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, token_ids int")
    got = {r.doc_id: r for r in decode_ids(encode_texts(docs, vocabulary), vocabulary).collect()}
    encode = library(vocabulary).encode_ordinary
    for i, text in enumerate(texts):
        assert got[i].token_ids == encode(text or "")
        assert got[i].decoded == (text or "")


def test_stream_decoder_holds_back_unfinished_characters(vocabulary):
    tokens = {rank: token for token, rank in read_ranks(vocabulary).items()}
    stream = StreamDecoder([tokens.get(i, b"") for i in range(max(tokens) + 1)])
    single = {token: rank for rank, token in tokens.items() if len(token) == 1}
    parts = [stream.feed([single[bytes([b])]]) for b in "é👩".encode()]
    assert parts == ["", "é", "", "", "", "👩"]
    assert stream.feed([single["é".encode()[:1]]]) == "" and stream.feed([], last=True) == "�"


def test_digests_and_odd_rows(spark, vocabulary):
    docs = spark.createDataFrame([(1, "two words"), (1, "two words"), (None, None)], "doc_id long, text string")
    rows = token_digests(decode_ids(encode_texts(docs, vocabulary), vocabulary)).collect()
    ids = library(vocabulary).encode_ordinary("two words")
    digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), "two words", "")]
    assert sorted(map(tuple, rows), key=str) == [(1, len(ids), *digests[:2])] * 2 + [(None, 0, digests[2], digests[2])]
    assert encode_texts(docs.limit(0), vocabulary).count() == 0


def test_long_white_space(vocabulary):
    assert len(encoder(vocabulary)(" " * 1_000_000)) % 4 == 0
