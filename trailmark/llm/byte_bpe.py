"""Byte-level BPE as a finite-state transducer, and decoding that is safe at any cut.

A sequence of tokens is what merging by rank gives exactly when every two neighbours stay apart if merged
alone.  So the merges compile into a transducer that reads one byte at a time.  Any token may begin at any
byte; determinised, all those ways are one state: the longest end of the text read that begins a token.  A
state and its moves are made when a text first needs them, and kept.  For each byte the transducer notes
the one token that ends there in the encoding of the text so far.  A token is settled once all places where
an unfinished one may have begun agree on it, which takes no more than a few of the longest tokens.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The pattern that splits a text for the byte-level vocabularies of 50,257 ids.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_KEPT_PAIRS = 1 << 19
_KEPT_WORDS = 1 << 18
_LONG_WORD = 64
#: Rows encoded or decoded at a time, so that few texts are held twice.
_ROWS = 512
_STREAM_IDS = 4096
_NEVER = 1 << 40
_SETTLED_EVERY = 1 << 12


class _Token(dict):
    """A token; as a mapping, whether the token of a rank stays apart from it when it follows."""

    def __init__(self, token: bytes, rank: int, stays_apart: Callable[[bytes, int], bool]):
        super().__init__()
        self.token, self.rank, self.size, self._stays_apart = token, rank, len(token), stays_apart

    def __missing__(self, rank: int) -> bool:
        apart = self[rank] = self._stays_apart(self.token, rank)
        return apart


class _State(dict):
    """The longest end of the text read that begins a token; as a mapping, the state after each further byte.

    ``ends`` holds the tokens that may end here, the longest first: how far back each begins, its rank and itself.
    """

    def __init__(self, begun: bytes, ends: tuple[tuple[int, int, _Token], ...], move: Callable[[bytes, int], _State]):
        super().__init__()
        self.begun, self.ends, self._move = begun, ends, move

    def __missing__(self, byte: int) -> _State:
        state = self[byte] = self._move(self.begun, byte)
        return state


class Transducer:
    """Encodes the bytes of one match of the split pattern at a time.

    ``ranks`` come from BPE training, so that a token has a higher rank than the two it is merged from.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._begins = {token[:i] for token in ranks for i in range(1, len(token) + 1)}
        self._edge = lru_cache(maxsize=1 << 16)(self._edge_parts)
        self._tokens = {rank: _Token(token, rank, self._stay_apart) for token, rank in ranks.items()}
        self._nothing = _Token(b"", _NEVER, self._stay_apart)
        self._start = _State(b"", (), self._move)
        self._states: dict[bytes, _State] = {}
        self._pairs = 0

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge gives the token; None if merging by rank never gives it."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranks = [self.ranks.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            rank = min(ranks)
            if rank == _NEVER:
                return None
            i = ranks.index(rank)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def _edge_parts(self, token: bytes, side: int) -> tuple[tuple[bytes, int], ...] | None:
        """What lies at the left (0) or right (1) edge of a token while it is merged, each with the rank that ends it."""
        if len(token) == 1:
            return ((token, _NEVER),)
        halves = self._halves(token)
        inner = halves and self._edge(halves[side], side)
        return inner and (*inner[:-1], (inner[-1][0], self.ranks[token]), (token, _NEVER))

    def _stay_apart(self, before: bytes, rank: int) -> bool:
        """Whether merging the bytes of both gives the two tokens again: no merge across their border comes first."""
        self._pairs += 1
        token = self._tokens[rank].token
        lefts, rights = self._edge(before or token, 1), self._edge(token, 0)
        if not (before and lefts and rights):
            return bool(lefts and rights)
        i = j = 0
        while True:
            (left, left_ends), (right, right_ends) = lefts[i], rights[j]
            merged = self.ranks.get(left + right, _NEVER)
            if merged < left_ends and merged <= right_ends:
                return False
            if left_ends == right_ends == _NEVER:
                return True
            if left_ends <= right_ends:
                i += 1
            else:
                j += 1

    def _move(self, begun: bytes, byte: int) -> _State:
        begun += bytes([byte])
        while begun not in self._begins:
            begun = begun[1:]
        if begun not in self._states:
            ranks = [(i - len(begun), self.ranks[begun[i:]]) for i in range(len(begun)) if begun[i:] in self.ranks]
            self._states[begun] = _State(begun, tuple((back, rank, self._tokens[rank]) for back, rank in ranks), self._move)
        return self._states[begun]

    @staticmethod
    def _settled(last: list[_Token], unfinished: int) -> int:
        """Up to where all places in which an unfinished token may have begun share their tokens."""
        places = set(range(len(last) - 1 - unfinished, len(last)))
        while len(places) > 1:
            place = max(places)
            places.remove(place)
            places.add(place - last[place].size)
        return places.pop()

    @staticmethod
    def _ids(last: list[_Token], place: int) -> list[int]:
        ids = []
        while place:
            ids.append(last[place].rank)
            place -= last[place].size
        return ids[::-1]

    def encode(self, text: bytes) -> list[int]:
        """The ids of one match; a match that is a token as a whole is that token."""
        if text in self.ranks:
            return [self.ranks[text]]
        if self._pairs > _KEPT_PAIRS:
            self._pairs = 0
            for token in self._tokens.values():
                token.clear()
        ids, last, state = [], [self._nothing], self._start
        for first in range(0, len(text), _SETTLED_EVERY):
            if first:
                place = self._settled(last, len(state.begun))
                ids.extend(self._ids(last, place))
                last = last[place:]  # the token that ends there still decides what may follow it
            for byte in text[first:first + _SETTLED_EVERY]:
                state = state[byte]
                for back, rank, token in state.ends:
                    if last[back][rank]:
                        last.append(token)
                        break
        return ids + self._ids(last, len(last) - 1)


class _Words(dict):
    """Encoded matches as little-endian 32-bit ids; those not met before go through the transducer."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self._encode = transducer.encode

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self._encode(word.encode()), "<u4").tobytes()
        if len(word) <= _LONG_WORD:
            if len(self) >= _KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a vocabulary file (a line each: token in base 64, rank) with their ranks, which are their ids."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[str], bytes]:
    """A function from a text to its ids as little-endian 32-bit numbers."""
    words, split = _Words(Transducer(read_ranks(path))), regex.compile(SPLIT)
    return lambda text: b"".join(map(words.__getitem__, split.findall(text)))


class StreamDecoder:
    """Text from ids that arrive in parts.

    The bytes pass through an incremental UTF-8 state machine: a character whose bytes lie in several tokens,
    or in several parts, is given out when its last byte is there.  Bytes that form no character give U+FFFD.
    """

    def __init__(self, tokens: list[bytes]):
        self._tokens = tokens
        self._machine = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: list[int], last: bool = False) -> str:
        return self._machine.decode(b"".join(map(self._tokens.__getitem__, ids)), last)


@lru_cache(maxsize=2)
def _tokens(path: str) -> list[bytes]:
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(first, _ROWS) for first in range(0, len(batch), _ROWS))


def encode_texts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id, token_ids``, the ids of the whole text under a byte-level vocabulary.

    ``vocabulary`` is a file of token ranks, readable on every worker.  Strings that other tools use as
    control tokens are ordinary text.  A null or empty text has no ids; null and repeated ids stay as they
    are; an empty table gives no rows; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = encoder(vocabulary)
        for batch in _parts(batches):
            ids = [to_ids(text.as_py() or "") for text in batch["text"]]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32())
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "token_ids"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text")).mapInArrow(encode, "doc_id long, token_ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, token_ids`` and the ``decoded`` text of the ids; null ids give an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(vocabulary)
        for batch in _parts(batches):
            texts = []
            for ids in batch["token_ids"]:
                own = ids.values.to_pylist() if ids.is_valid else []
                stream = StreamDecoder(tokens)
                parts = [stream.feed(own[i:i + _STREAM_IDS]) for i in range(0, len(own), _STREAM_IDS)]
                texts.append("".join([*parts, stream.feed([], last=True)]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, token_ids array<int>, decoded string")


def token_digests(decoded: DataFrame) -> DataFrame:
    """Per document the number of its tokens and digests of the ids and of the decoded text."""
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
