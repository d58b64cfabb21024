"""Documents as token sequences of one length, packed by reciprocal classes.

A piece of length L belongs to class k = capacity // L: k pieces of it fill a sequence.  Every worker
fills the sequences of each class with exactly k pieces, on its own and in one pass, without a shuffle.
Where a piece would leave much of its share unused, the largest full share is cut off first, so little
padding remains.  What is left open at the end of a partition is joined end to end.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.byte_bpe import SPLIT, encoder, read_ranks

CAPACITY = 1024
#: A piece may leave this part of its share of a sequence unused before it is cut.
SLACK = 0.03
#: The text that the vocabulary reserves for the end of a document.
CONTROL = "<|endoftext|>"
#: The library's pattern gives up on much longer runs of white space; such texts go through our own transducer.
_LONG_SPACE = 100_000
PACKED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_BATCH_PIECES = 4096


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids.  The control token's text gives its one id, the first after all ranks."""
    ranks = read_ranks(path)
    control = max(ranks.values()) + 1
    library = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={CONTROL: control})

    def encode(text: str) -> np.ndarray:
        if len(text) < _LONG_SPACE or not re.search(r"\s{%d}" % _LONG_SPACE, text):
            return library.encode_to_numpy(text, allowed_special="all")
        ids = np.uint32(control).tobytes().join(map(encoder(path), text.split(CONTROL)))
        return np.frombuffer(ids, "<u4")

    return encode


@lru_cache(maxsize=None)
def shares(length: int, capacity: int = CAPACITY) -> tuple[tuple[int, int], ...]:
    """How a length of at most the capacity is cut: (piece length, pieces in a sequence of its class)."""
    out = []
    while length:
        k = capacity // length
        if capacity // k - length > SLACK * length and length >= 32:
            k += 1
            piece = capacity // k
        else:
            piece = length
        out.append((piece, k))
        length -= piece
    return tuple(out)


class _Sequences:
    """The sequences of one worker; ``rows`` gathers finished pieces."""

    def __init__(self, first_id: int, capacity: int):
        self.next_id, self.capacity = first_id, capacity
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.rows: list[tuple] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        total, start = len(ids), 0
        while total - start >= self.capacity:
            self._close([(doc_id, start, ids[start:start + self.capacity], total)])
            start += self.capacity
        for piece, k in shares(total - start, self.capacity):
            self.open[k].append((doc_id, start, ids[start:start + piece], total))
            start += piece
            if len(self.open[k]) == k:
                self._close(self.open.pop(k))

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def finish(self) -> None:
        """Joins all open pieces end to end and cuts them at the capacity."""
        pieces, room = [], self.capacity
        for doc_id, start, ids, total in (p for k in sorted(self.open) for p in self.open[k]):
            while len(ids):
                pieces.append((doc_id, start, ids[:room], total))
                taken = len(pieces[-1][2])
                ids, start, room = ids[taken:], start + taken, room - taken
                if not room:
                    self._close(pieces)
                    pieces, room = [], self.capacity
        if pieces:
            self._close(pieces)
        self.open.clear()

    def take(self) -> pa.RecordBatch:
        columns = zip(*self.rows, strict=True) if self.rows else [[]] * 7
        self.rows = []
        kinds = [pa.binary() if name == "ids" else pa.int64() for name in _NAMES]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=_NAMES)


_NAMES = [field.split()[0] for field in PACKED.split(", ")]


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` are the piece's token ids as little-endian unsigned 32-bit numbers, ``start`` its place in the
    document's ids, which end with ``end_id``, ``offset`` its place in the sequence.  Documents are read
    in the order in which partitions hold them.  A null or empty text is the end id alone; a null id and
    repeated rows are packed like any others; an empty table gives no rows; other columns are ignored.
    ``vocabulary`` is a file of byte-level token ranks, readable on every worker.
    """
    path = vocabulary or default_vocabulary()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(path)
        out = _Sequences(TaskContext.get().partitionId() << 32, capacity)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                out.add(doc_id, np.append(encode(text.as_py()), end_id).astype("<u4"))
                if len(out.rows) >= _BATCH_PIECES:
                    yield out.take()
        out.finish()
        yield out.take()

    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text")).mapInArrow(pack, PACKED)


def packed_digests(packed: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
