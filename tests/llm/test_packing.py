"""Packing: every token lies in one piece, sequences have no gaps and little padding."""

import os

import numpy as np
from tokenizers import Tokenizer

from trailmark.llm.packing import pack_documents, packed_digests, shares


def test_packs_every_token_once(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    extra = [(-1, None), (-2, ""), (-3, "a" * 30_000), (-4, " " * 30_000), (-5, "<|endoftext|>  é日本"), (-6, "x\r\n\t y  "),
             (-7, "a <|endoftext|> b"), (-8, "a" + " \n" * 500_000 + "b<|endoftext|>")]
    docs = docs.unionByName(spark.createDataFrame(extra, "doc_id long, text string"))
    pieces = pack_documents(docs).toPandas()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = docs.collect()
    want = {r.doc_id: [*x.ids, 0] for r, x in
            zip(rows, tokenizer.encode_batch([r.text or "" for r in rows], add_special_tokens=False), strict=True)}
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own["ids"]])
        assert ids.tolist() == want.pop(doc_id)
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert (own["doc_tokens"] == len(ids)).all()
    assert not want

    filled = pieces.sort_values("offset").groupby("sequence_id")
    for _, own in filled:
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
    used = filled["length"].sum()
    assert used.max() <= 1024
    assert used.sum() > 0.97 * 1024 * len(used)


def test_empty_table_and_shares(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, ids string")
    assert packed_digests(pack_documents(docs)).count() == 0
    for length in range(1, 1025):
        assert sum(piece for piece, _ in shares(length)) == length
        assert all(piece * k <= 1024 for piece, k in shares(length))
