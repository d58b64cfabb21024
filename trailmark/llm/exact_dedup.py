"""An index of live content digests that documents can enter and leave, and exact dedup over it.

The index is a table with one row per shard of the digest space: a cuckoo filter of 16-bit
fingerprints, and the digests themselves with the document that stays and the size of the group.
A digest that the filter doesn't know is new.  A hit may be chance, so it is looked up among the
shard's digests.  Unlike a Bloom filter, a cuckoo filter can forget, so content can be taken out again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_DIGESTS = 2048
_SLOTS = 4
_KICKS = 200
_NO_ID = (1 << 63) - 1
_INDEX = "shard long, filter binary, entries array<struct<digest:binary,keep_id:long,group_size:long>>"
_ENTRIES = pa.list_(pa.struct([("digest", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())]))


class CuckooFilter:
    """Fingerprints of digests, each in one of two buckets of four slots; 0 marks a free slot."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def holding(cls, digests: list[bytes], buckets: int = 64) -> CuckooFilter:
        """A filter of the given digests, of twice the size as long as one finds no place."""
        while True:
            made = cls(np.zeros((buckets, _SLOTS), np.uint16))
            if buckets * _SLOTS >= len(digests) and all(map(made.add, digests)):
                return made
            buckets *= 2

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[8:10], "little") or 1
        first = int.from_bytes(digest[10:18], "little") % len(self.table)
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 % len(self.table))

    def __contains__(self, digest: bytes) -> bool:
        mark, a, b = self._places(digest)
        return mark in self.table[a] or mark in self.table[b]

    def add(self, digest: bytes) -> bool:
        """False if it found no place; the filter must then be built anew, larger."""
        mark, a, b = self._places(digest)
        for bucket in (a, b):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        for kick in range(_KICKS):
            slot = (mark + kick) % _SLOTS
            mark, self.table[b, slot] = int(self.table[b, slot]), mark
            b = self._other(b, mark)
            free = np.flatnonzero(self.table[b] == 0)
            if len(free):
                self.table[b, free[0]] = mark
                return True
        return False

    def remove(self, digest: bytes) -> None:
        """Takes out one copy of a digest that the filter holds."""
        mark, a, b = self._places(digest)
        for bucket in (a, b):
            held = np.flatnonzero(self.table[bucket] == mark)
            if len(held):
                self.table[bucket, held[0]] = 0
                return


def _shard_of(digest: str, shards: int):
    return F.pmod(F.xxhash64(digest), F.lit(shards)).alias("shard")


def _changed(held: pa.Table, changes: pa.Table) -> pa.Table:
    """One shard after its changes; what is entered comes before what is taken out."""
    entries = {e["digest"]: [e["keep_id"], e["group_size"]] for row in held["entries"].to_pylist() for e in row}
    if held.num_rows:
        known = CuckooFilter(np.frombuffer(held["filter"][0].as_py(), np.uint16).reshape(-1, _SLOTS).copy())
    else:
        known = CuckooFilter.holding([])
    rows = sorted(zip(*(changes[c].to_pylist() for c in ("removed", "digest", "keep_id", "group_size")), strict=True),
                  key=lambda r: r[0])
    for removed, digest, keep_id, size in rows:
        entry = entries.get(digest) if digest in known else None
        if removed:
            if entry:
                known.remove(digest)
                del entries[digest]
        elif entry:
            entry[:] = min(entry[0], keep_id), entry[1] + size
        else:
            entries[digest] = [keep_id, size]
            if not known.add(digest):
                known = CuckooFilter.holding(list(entries), 2 * len(known.table))
    shard = (held if held.num_rows else changes)["shard"][0].as_py()
    return pa.table({
        "shard": pa.array([shard], pa.int64()), "filter": pa.array([known.table.tobytes()], pa.binary()),
        "entries": pa.array([[{"digest": d, "keep_id": k, "group_size": n} for d, (k, n) in entries.items()]], _ENTRIES)})


def empty_index(like: DataFrame) -> DataFrame:
    """An index that holds nothing."""
    return like.sparkSession.createDataFrame([], _INDEX)


def change_index(index: DataFrame, shards: int, entered: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """The index after digests were entered (``digest, doc_id``) and others taken out (``digest``).

    ``shards`` must stay the same over an index's life.  Copies are counted before they travel: however
    many documents share a digest, at most 64 rows of it reach its shard.  Entering a live digest again
    adds to its group; taking out one that isn't live changes nothing.
    """
    parts = []
    if entered is not None:
        parts.append(entered.groupBy("digest", F.pmod("doc_id", F.lit(64)).alias("part")).agg(
            F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).select(
            _shard_of("digest", shards), "digest", "keep_id", "group_size", F.lit(False).alias("removed")))
    if removed is not None:
        parts.append(removed.select("digest").distinct().select(
            _shard_of("digest", shards), "digest", F.lit(0).cast("long").alias("keep_id"),
            F.lit(0).cast("long").alias("group_size"), F.lit(True).alias("removed")))
    changes = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return index.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(_changed, _INDEX)


def live_entries(index: DataFrame) -> DataFrame:
    """``digest, keep_id, group_size`` of all that the index holds."""
    return index.select(F.explode("entries").alias("e")).select("e.*")


def normalised(text_column: str = "text"):
    """A text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text_column), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256``: one row per document.

    Texts are equal when they are identical after each run of white space became one space; null counts
    as empty.  Of equal texts the one with the smallest id stays, and so do rows that repeat its id and
    all rows without an id; where no row of a group has an id, ``keep_id`` is null.  Other columns are
    ignored; an empty table gives an empty result.
    """
    digests = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("doc_id"),
                          F.unhex(F.sha2(normalised(text_column), 256)).alias("digest")).checkpoint()
    shards = digests.count() // SHARD_DIGESTS + 1
    live = live_entries(change_index(empty_index(docs), shards, entered=digests))
    return digests.join(live, "digest").select(
        F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), F.nullif("keep_id", F.lit(_NO_ID)).alias("keep_id"),
        "group_size", F.col("doc_id").isin(F.col("keep_id"), _NO_ID).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def keep_first_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without those that copy one with a smaller id; all columns stay."""
    dropped = find_copies(docs, id_column, text_column).filter(~F.col("kept")).select(F.col("doc_id").alias(id_column))
    return docs.join(dropped, id_column, "left_anti").select(docs.columns)
