"""Exact similarity join of documents on the Jaccard similarity of their word shingles.

1. **Count.** Blocks of documents ask tasks that own a range of hashes in how many documents each
   shingle occurs.  A document that links with another must share one of its rarest shingles: with a
   threshold of 90 %, one of the rarest tenth and one more.  Shingles that no other document has lead
   nowhere, so ordinary documents are done here.
2. **Collapse.** Documents with one and the same set are linked; one of them stands for all.
3. **Groups.** Documents that share a rare shingle are compared with the first of them.  The links found
   put similar documents into groups.
4. **Token-group matrix.** A document may still link with members of another group.  Where many small groups
   share a shingle, they are bundled into groups of bounded size; large ones are cut into parts.  Each stores the union of its
   members' shingles.  What a document shares with that union bounds what it shares with any member, so only
   groups that reach the threshold are opened.

A group of thousands of near copies is thus compared with one document each, not in pairs, and hundreds of
small groups around one frequent shingle are met as a few bundles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.components import connected
from trailmark.llm.hashing import from_planes, planes, range_edges, split_words, text_bytes, word_windows

BLOCK_BYTES = 8 << 20
#: Members of one part of a group, and documents compared with it in one task.
GROUP_MEMBERS, GROUP_QUERIES = 64, 256
_NONE = np.zeros(1, np.uint64)
_OTHER = np.uint64(0x9FB21C651E98DF25)


def _shingle_sets(column: pa.ChunkedArray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row in order of row and hash, and the row of each."""
    data, bounds = text_bytes(column)
    found = word_windows(split_words(data, bounds, fold_case=True), words, short_rows=True)
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(found.rows))
    order = np.argsort(found.hashes, kind="stable")
    order = order[np.argsort(rows[order].astype(np.uint16 if len(bounds) < 1 << 16 else np.int64), kind="stable")]
    hashes, rows = found.hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], rows[new]


def _row_edges(rows: np.ndarray, n: int) -> np.ndarray:
    return np.searchsorted(rows, np.arange(n + 1))


def candidates(texts: DataFrame, words: int, percent: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, n_shingles, mark_a, mark_b, rare, text`` of ``doc_id, text``.

    The marks are a 128-bit digest of the shingle set.  ``rare`` holds those of the document's rarest
    shingles that other documents have too; without any, the text is left out.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        hashes, counts = np.unique(_shingle_sets(table["text"], words)[0], return_counts=True)
        edges = range_edges(hashes, blocks)
        used = np.flatnonzero(np.diff(edges))
        parts = [slice(edges[i], edges[i + 1]) for i in used]
        return pa.table({
            "hash_range": pa.array(used, pa.int64()),
            "block": pa.array(np.full(len(used), key[0].as_py()), pa.int64()),
            "hashes": pa.array([planes(np.diff(hashes[p], prepend=_NONE)) for p in parts], pa.binary()),
            "counts": pa.array([planes(counts[p]) for p in parts], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        hashes = [np.cumsum(from_planes(x, np.uint64)) for x in table["hashes"].to_pylist()]
        counts = np.concatenate([from_planes(x, np.int64) for x in table["counts"].to_pylist()])
        _, place = np.unique(np.concatenate(hashes), return_inverse=True)
        total = np.bincount(place, counts)[place]
        level = np.log2(total).astype(np.uint8)  # 0: one document only
        ends = np.cumsum([len(x) for x in hashes])
        return pa.table({"hash_range": table["hash_range"], "block": table["block"],
                         "levels": pa.array([x.tobytes() for x in np.split(level, ends[:-1])], pa.binary())})

    def choose(table: pa.Table, answers: pa.Table) -> pa.Table:
        n = table.num_rows
        hashes, rows = _shingle_sets(table["text"], words)
        distinct, place = np.unique(hashes, return_inverse=True)
        edges, levels = range_edges(distinct, blocks), np.zeros(len(distinct), np.uint8)
        for i, x in zip(answers["hash_range"].to_pylist(), answers["levels"].to_pylist(), strict=True):
            levels[edges[i]:edges[i + 1]] = np.frombuffer(x, np.uint8)
        level = levels[place]
        firsts = _row_edges(rows, n)
        sizes = np.diff(firsts)
        sums = [np.concatenate((_NONE, np.cumsum(x))) for x in (hashes * _OTHER, (hashes ^ (hashes >> np.uint64(29))) * _OTHER)]
        marks = [(x[firsts[1:]] - x[firsts[:-1]]).view(np.int64) for x in sums]

        order = np.argsort(level, kind="stable")
        order = order[np.argsort(rows[order].astype(np.uint16 if n < 1 << 16 else np.int64), kind="stable")]
        rank = np.arange(len(rows)) - np.repeat(firsts[:-1], sizes)
        spare = sizes - -(-sizes * percent // 100) + 1  # so many of the rarest must hold a shared one
        rare = order[(rank < np.repeat(spare, sizes)) & (level[order] > 0)]
        ends = _row_edges(rows[rare], n)
        shared = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[rare].view(np.int64)))
        texts = pc.if_else(pa.array(np.diff(ends) > 0), table["text"], pa.scalar(None, table["text"].type))
        return pa.table({"doc_id": table["doc_id"], "n_shingles": pa.array(sizes, pa.int64()),
                         "mark_a": pa.array(marks[0]), "mark_b": pa.array(marks[1]), "rare": shared, "text": texts})

    asked = dealt.groupBy("block").applyInArrow(ask, "hash_range long, block long, hashes binary, counts binary")
    answers = asked.groupBy("hash_range").applyInArrow(answer, "hash_range long, block long, levels binary")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        choose, "doc_id long, n_shingles long, mark_a long, mark_b long, rare array<long>, text string")


def _find(roots: dict[int, int], label: int) -> int:
    while roots.setdefault(label, label) != label:
        roots[label] = label = roots[roots[label]]
    return label


def open_groups(queries: DataFrame, members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` between documents and members of groups, without those that join what is joined already.

    Both tables hold ``group, part, doc_id, label``: who asks, and who is in a group's part.  Documents of one
    label are known to be connected.  A part is opened for a document only if the union of its members'
    shingles holds enough of the document's.
    """
    busy = queries.groupBy("group", "part").agg(F.ceil(F.count(F.lit(1)) / GROUP_QUERIES).alias("lanes"))
    lanes = busy.select("group", "part", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane"))
    asking = queries.join(busy, ["group", "part"]).withColumn("lane", F.pmod(F.xxhash64("doc_id"), F.col("lanes")))
    keys = ["group", "part", "lane"]

    def link(own: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if own.num_rows and held.num_rows:
            asked, rows = _shingle_sets(own["text"], words)
            hashes, holder = _shingle_sets(held["held_text"], words)
            union, place = np.unique(hashes, return_inverse=True)
            sizes = np.bincount(holder, minlength=held.num_rows)
            ids, labels = held["held_doc_id"].to_pylist(), held["held_label"].to_numpy()
            roots: dict[int, int] = {}
            sets = np.split(asked, _row_edges(rows, own.num_rows)[1:-1])
            for doc_id, label, x in zip(own["doc_id"].to_pylist(), own["label"].to_pylist(), sets, strict=True):
                at = np.minimum(np.searchsorted(union, x), len(union) - 1)
                at = at[union[at] == x]
                if 100 * len(at) < percent * len(x):
                    continue
                shared = np.zeros(len(union), bool)
                shared[at] = True
                both = np.bincount(holder[shared[place]], minlength=len(sizes))
                linked = np.flatnonzero(100 * both >= percent * (len(x) + sizes - both))
                for other, i in zip(*np.unique(labels[linked], return_index=True), strict=True):
                    one, two = _find(roots, label), _find(roots, int(other))
                    if one != two:
                        roots[one] = two
                        out.append((doc_id, ids[linked[i]]))
        return pa.table({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})

    own = asking.join(texts, "doc_id").select(*keys, "doc_id", "label", "text")
    held = members.join(lanes, ["group", "part"]).join(texts, "doc_id").select(
        *(F.col(c).alias(f"held_{c}") for c in (*keys, "doc_id", "label", "text")))
    return own.groupBy(keys).cogroup(held.groupBy([f"held_{k}" for k in keys])).applyInArrow(link, "a long, b long")


def join_similar(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                 text_column: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, n_shingles, component_id``: one row per document.

    A document's set holds its distinct shingles of so many words, A-Z taken as a-z; a shorter text's whole
    word sequence is its one shingle.  Two documents link when the shared shingles are at least so many
    per cent of all of theirs.  ``component_id`` is the smallest id that links lead to.

    A text that is null, empty or only white space has no shingles and links with nothing.  Rows with a
    null id are left by themselves with a null component.  Repeated ids are taken as one document's
    versions: their links count for that id.  Other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    sets = candidates(texts, words, percent, block_bytes).checkpoint()
    usable = sets.where("n_shingles > 0 and doc_id is not null")
    marks = ["n_shingles", "mark_a", "mark_b"]
    groups = usable.groupBy(marks).agg(F.min("doc_id").alias("first_id"))
    first = usable.where(F.size("rare") > 0).join(groups, marks).where("doc_id = first_id").dropDuplicates(["doc_id", *marks])
    bodies = first.select("doc_id", "text")

    rare = first.select("doc_id", "n_shingles", F.explode("rare").alias("shingle"))
    held = rare.groupBy("shingle").agg(F.min("doc_id").alias("group"), F.max("doc_id").alias("last")).where("group < last")
    shared = rare.join(held.select("shingle", "group"), "shingle").checkpoint()
    stars = shared.where("doc_id <> group").select("doc_id", "group").distinct().withColumns(
        {"part": F.lit(0), "label": F.col("doc_id")})
    heads = stars.select("group", "part").distinct().withColumns({"doc_id": F.col("group"), "label": F.col("group")})
    links = open_groups(stars, heads, bodies, words, percent).checkpoint()

    labels = connected(links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    known = labels.join(sizes, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("label"), "size")
    at = shared.select("shingle", "doc_id", "n_shingles").join(known, "doc_id", "left").withColumns(
        {"label": F.coalesce("label", "doc_id"), "size": F.coalesce("size", F.lit(1))})
    # Shingles that lead from one group to another.  Where many small groups share one, they are bundled.
    small = F.col("size") <= GROUP_MEMBERS
    mixed = at.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                      F.count_if(small).alias("in_small")).where("low < high")
    bundled = small & (F.col("in_small") > GROUP_MEMBERS)
    bundle = F.pmod(F.xxhash64("label"), F.ceil(F.greatest("in_small", F.lit(1)) / GROUP_MEMBERS))
    at = at.join(mixed.select("shingle", "in_small"), "shingle").select(
        "shingle", "doc_id", "n_shingles", "label", bundled.alias("bundled"),
        F.when(bundled, F.concat_ws("/", F.lit("mixed"), "shingle", bundle)).otherwise(F.concat_ws("/", F.lit("group"), "label")).alias("group"),
        F.when(bundled, 0).otherwise(F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("size") / GROUP_MEMBERS))).alias("part")).checkpoint()
    # First which groups a document meets at all, then the parts of those groups: a large group has many.
    # Of two groups the later name asks, so bundles ask large groups; only bundles are asked by their own members.
    fits = f"100 * n_shingles >= {percent} * least and 100 * most >= {percent} * n_shingles"
    span = (F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    met = at.select("shingle", "doc_id", "n_shingles", "label", "bundled", F.col("group").alias("own")).join(
        at.groupBy("shingle", "group").agg(*span), "shingle").where(f"(own > group or own = group and bundled) and {fits}").select(
        "doc_id", "n_shingles", "label", "group").distinct()
    crossing = met.join(at.groupBy("group", "part").agg(*span), "group").where(fits).select("doc_id", "label", "group", "part")
    members = at.select("group", "part", "doc_id", "label").distinct()
    links = links.union(open_groups(crossing, members, bodies, words, percent))

    labels = connected(links.union(_versions(usable, groups, marks)))
    return sets.select("doc_id", "n_shingles", *marks[1:]).join(
        groups.withColumnRenamed("first_id", "set_id"), marks, "left").join(
        labels.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "set_id", "doc_id")).alias("component_id"))


def _versions(usable: DataFrame, groups: DataFrame, marks: list[str]) -> DataFrame:
    """Links between the sets of rows that repeat an id with other texts."""
    repeated = usable.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    sets = usable.join(repeated, "doc_id", "left_semi").join(groups, marks)
    return sets.select(F.col("first_id").alias("a"), F.col("doc_id").alias("b"))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with one left of each component, the one with the smallest id; all columns stay."""
    joined = join_similar(docs, words, percent, id_column, text_column)
    dropped = joined.where("doc_id <> component_id").select(F.col("doc_id").alias(id_column)).distinct()
    return docs.join(dropped, id_column, "left_anti").select(docs.columns)
