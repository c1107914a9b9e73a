"""Near duplicates by Jaccard similarity of word shingles, found with a chosen-path join.

Every distinct text becomes the set of its 5-word shingles and a MinHash signature of that
set. Starting from all texts, each node of a recursion tree picks a few signature
positions at random and splits its texts by their values there, so similar texts stay
together on some path. Buckets that are small enough are compared by brute force, larger
ones are split again. A pair may be missed by one tree; the trees are repeated until the
wanted recall is reached.

Buckets only propose links. Texts linked directly or through others form candidate
classes, and inside each class all pairs are compared exactly, in blocks that are spread over
tasks. Only counts and one link for each text leave a block, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from landfall.llm.common import add_text_result, batch_of, map_groups, map_texts, store
from landfall.llm.components import components
from landfall.llm.licenses import words_of

POSITIONS = 64  # signature length
BUCKET = 64  # largest bucket compared by brute force
DEPTH = 4  # levels of a tree
PIVOTS = 8  # texts that tie the parts of a dense bucket together
BLOCK = 512  # texts in one side of an exact comparison
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes, size: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of all runs of ``size`` words. A shorter text is one shingle and
    a text without words the empty run, so texts with equal words always have equal sets."""
    import xxhash

    words = words_of(text)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = np.zeros(max(len(words) - size + 1, 1), np.uint64)
    for k in range(min(size, len(words))):
        runs = _mix(runs + MIX + codes[k : k + len(runs)])
    return np.unique(runs)


SEEDS = _mix(np.arange(1, POSITIONS + 1, dtype=np.uint64) * MIX) | np.uint64(1)


def signature(text: bytes, size: int = 5) -> bytes:
    """Smallest shingle hash under each of ``POSITIONS`` hash functions, 32 bits of each."""
    runs = shingles(text, size)
    out = np.full(POSITIONS, np.iinfo(np.uint64).max)
    for at in range(0, len(runs), 4096):
        part = runs[at : at + 4096]
        out = np.minimum(out, np.array([((part ^ seed) * (seed | np.uint64(1))).min() for seed in SEEDS]))
    return _mix(out).astype("<u4").tobytes()


def chosen(paths: np.ndarray, similarity: float) -> np.ndarray:
    """For each node, which signature positions it splits on: ``1 / similarity`` on average."""
    draws = _mix(paths[:, None] + np.arange(1, POSITIONS + 1, dtype=np.uint64) * MIX)
    return draws < np.uint64(min(2.0**64 / (similarity * POSITIONS), 2.0**64 - 2048))


def trees_needed(recall: float, depth: int = DEPTH) -> int:
    """Trees after which a pair just at the similarity shares a bucket at full depth with
    probability ``recall``. At each level such a pair stays together on one path on average."""
    together = 1.0
    for _ in range(depth):
        together = 1 - math.exp(-together)
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def _signatures(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").reshape(-1, POSITIONS)


def _split(rows: DataFrame, similarity: float, trees: int | None = None) -> DataFrame:
    """Send texts (``key``, ``signature`` and, below the root, ``path``) to child nodes."""
    schema = pa.schema([("path", pa.int64()), ("key", pa.int64())])

    def work(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            signatures, keys = _signatures(batch.column("signature")), batch.column("key").to_numpy()
            if trees:  # every text is at the root of every tree
                roots = _mix(np.arange(1, trees + 1, dtype=np.uint64) * MIX)
                tree, position = np.nonzero(chosen(roots, similarity))
                row = np.tile(np.arange(len(keys)), len(tree))
                path, position = np.repeat(roots[tree], len(keys)), np.repeat(position, len(keys))
            else:
                paths = batch.column("path").to_numpy().view(np.uint64)
                row, position = np.nonzero(chosen(paths, similarity))
                path = paths[row]
            child = _mix(_mix(path + position.astype(np.uint64) * MIX) + signatures[row, position])
            yield batch_of(schema, child.view(np.int64), keys[row])

    return rows.mapInArrow(work, "path bigint, key bigint")


def _lowest_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric 0/1 matrix the first row of its component."""
    label = np.arange(len(linked))
    reach = linked | np.eye(len(linked), dtype=bool)
    while True:
        lower = np.where(reach, label[None, :], len(label)).min(1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def propose_links(texts: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Pairs ``a, b`` of keys that connect texts which look similar. ``texts`` has a unique
    ``key`` and its ``signature``."""
    buckets, leaves, dense = _split(texts, similarity, trees_needed(recall)), [], None
    for level in range(1, DEPTH + 1):
        buckets = store(buckets, "buckets")
        sizes = buckets.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
        shared = store(buckets.join(sizes, "path"), "shared-buckets")
        leaves.append(shared.where(F.col("n") <= BUCKET).select("path", "key"))
        large = shared.where(F.col("n") > BUCKET)
        if large.isEmpty():
            break
        if level < DEPTH:
            buckets = _split(large.select("path", "key").join(texts, "key").select("path", "key", "signature"), similarity)
            continue
        # What is still large holds texts that are nearly all alike. It is cut into parts
        # at random, and a few of its texts join every part.
        dense = large
        large = large.withColumn("parts", F.ceil(F.col("n") / BUCKET))
        leaves.append(large.select(F.xxhash64("path", F.pmod(F.xxhash64("key", "path"), "parts")).alias("path"), "key"))
        # They are those with the smallest keys, which tie the parts of other buckets together too.
        smallest = Window.partitionBy("path").orderBy("key")
        pivots = large.withColumn("rank", F.row_number().over(smallest)).where(F.col("rank") <= PIVOTS)
        pivots = pivots.select("path", "key", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
        leaves.append(pivots.select(F.xxhash64("path", "part").alias("path"), "key"))

    # Estimates scatter by 0.05, so the limit is set lower; exact comparison comes later.
    schema, least = pa.schema([("a", pa.int64()), ("b", pa.int64())]), (similarity - 0.15) * POSITIONS

    def compare(rows: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        signatures, keys = _signatures(rows.column("signature")), rows.column("key").to_numpy()
        a, b = [], []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)]):
            own, names = signatures[start:end], keys[start:end]
            if len(own) == 2:
                if (own[0] == own[1]).sum() >= least:
                    a.append(names[1:]), b.append(names[:1])
                continue
            low = _lowest_linked(np.stack([(own == one).sum(1) >= least for one in own]))
            moved = low != np.arange(len(low))
            a.append(names[moved]), b.append(names[low[moved]])
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
        return batch_of(schema, join(a), join(b))

    def links(members: DataFrame) -> DataFrame:
        # In order of keys, so that texts which share many buckets are linked to the same few texts.
        whole = members.join(texts, "key").select("path", "key", "signature")
        return map_groups(whole, "path", compare, "a bigint, b bigint", then=["key"]).where("a <> b").distinct()

    members = leaves[0]
    for more in leaves[1:]:
        members = members.unionByName(more)
    if dense is None:
        return links(members)
    found = store(links(members), "proposed-links")
    rest = _not_compared(dense, found)
    return found if rest is None else found.unionByName(links(rest))


def _not_compared(dense: DataFrame, found: DataFrame) -> DataFrame | None:
    """Groups ``path, key`` that bring together all pairs of texts of the ``dense`` buckets
    (``path``, ``key``, ``n``) which no links connect yet; None where all are connected.

    In each bucket most texts hang together by now. The others are compared with the whole
    bucket, in blocks."""
    known = dense.join(components(found).withColumnRenamed("node", "key"), "key", "left").select("path", "key", "n", F.coalesce("root", "key").alias("root"))
    known = store(known, "dense-buckets")
    sizes = known.groupBy("path", "root").agg(F.count("*").alias("size"))
    main = sizes.groupBy("path").agg(F.max_by("root", "size").alias("main"), (F.sum("size") - F.max("size")).alias("apart")).where("apart > 0")
    rows = store(known.join(main, "path"), "texts-apart")
    if rows.isEmpty():
        return None

    def block(size: str) -> Column:
        return F.pmod(F.xxhash64("key"), F.ceil(F.col(size) / BLOCK))

    def each(size: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col(size) / BLOCK) - 1))

    apart = rows.where("root <> main").select("path", "key", block("apart").alias("one"), each("n").alias("other"))
    whole = rows.select("path", "key", block("n").alias("other"), each("apart").alias("one"))
    return apart.unionByName(whole).select(F.xxhash64("path", "one", "other").alias("path"), "key")


def _sets_of(rows: DataFrame, keys: DataFrame, shingle_words: int, bits: int = 1 << 26) -> DataFrame:
    """``doc_id, key, shingles`` of the ``rows`` whose key may be among ``keys``.

    A bitmap of fixed size (8 MB) tells most other rows apart, so their texts are never
    shuffled. Where it fills up, more rows pass; the caller joins with ``keys`` anyway."""
    slot = F.pmod(F.xxhash64("key"), F.lit(bits))
    words = keys.select(F.floor(slot / 64).alias("word"), F.expr("1L").alias("one"), F.pmod(slot, F.lit(64)).cast("int").alias("bit"))
    words = words.groupBy("word").agg(F.expr("bit_or(shiftleft(one, bit))").alias("marks")).toArrow()
    bitmap = np.zeros(bits // 64, np.uint64)
    bitmap[words.column("word").to_numpy()] = words.column("marks").to_numpy().view(np.uint64)
    shared = rows.sparkSession.sparkContext.broadcast(bitmap)
    schema = pa.schema([("doc_id", pa.int64()), ("key", pa.int64()), ("shingles", pa.binary())])

    def work(batches):
        marks = shared.value
        for batch in batches:
            at = batch.column("slot").to_numpy()
            kept = batch.filter(pa.array((marks[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1))
            sets = [shingles(t.as_py(), shingle_words).astype("<u8").tobytes() for t in kept.column("text")]
            yield batch_of(schema, kept.column("doc_id"), kept.column("key"), sets)

    return map_texts(rows.withColumn("slot", slot), work, "doc_id bigint, key bigint, shingles binary")


def _compare_exactly(sets: DataFrame, similarity: float) -> DataFrame:
    """All pairs within each candidate class: ``key, n_links, other`` with the number of texts
    that reach ``similarity`` in one block pair and one text linked there (null: none).

    ``sets`` has ``key``, ``root`` (the class) and ``shingles``."""
    sizes = sets.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    rows = sets.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    rows = rows.select(F.xxhash64("root", F.least("block", "with"), F.greatest("block", "with")).alias("pair"), "key", "block", "shingles")
    schema = pa.schema([("key", pa.int64()), ("n_links", pa.int64()), ("other", pa.int64())])

    def links(sets: list[np.ndarray], block: np.ndarray) -> np.ndarray:
        """Which texts reach the similarity, as a symmetric matrix."""
        n, size = len(sets), np.array([len(s) for s in sets])
        if n == 2:
            both = len(np.intersect1d(*sets, assume_unique=True))
            hit = both >= similarity * (size.sum() - both) - 1e-9
            return np.array([[False, hit], [hit, False]])
        _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(n), size)
        kept = counts[codes] > 1  # a shingle of one text is in no intersection
        column = np.cumsum(counts > 1)[codes[kept]] - 1
        owner, both = owner[kept], np.zeros((n, n), np.float32)
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            low, high = np.searchsorted(column, [first, first + 4096])
            part = np.zeros((n, 4096), np.float32)
            part[owner[low:high], column[low:high] - first] = 1
            both += part @ part.T
        hit = both >= similarity * (size[:, None] + size[None, :] - both) - 1e-6
        np.fill_diagonal(hit, False)
        if (block != block[0]).any():  # pairs within one block are compared elsewhere
            hit &= block[:, None] != block[None, :]
        return hit

    def compare(rows: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        keys, block = rows.column("key").to_numpy(), rows.column("block").to_numpy()
        column, counts, others = rows.column("shingles"), [], []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)]):
            sets = [np.frombuffer(s, "<u8") for s in column[start:end].to_pylist()]
            if len(sets) == 1:
                counts.append(np.zeros(1, np.int64))
                others.extend([None])
                continue
            hit = links(sets, block[start:end])
            low = _lowest_linked(hit)
            counts.append(hit.sum(1))
            others.extend(int(keys[start + k]) if k != at else None for at, k in enumerate(low.tolist()))
        return batch_of(schema, keys, np.concatenate(counts), others)

    return map_groups(rows, "pair", compare, "key bigint, n_links bigint, other bigint")


def near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = 0.99, shingle_words: int = 5) -> DataFrame:
    """Classes of near duplicates: one row for each row of ``docs`` (``doc_id``, ``text``) with
    ``doc_id, text_key, class_id, n_links, n_copies, stays``.

    ``class_id`` is the smallest ``doc_id`` among documents linked directly or through others;
    ``n_links`` counts the other texts whose shingles reach ``similarity``, ``n_copies`` the
    rows with exactly this text. ``stays`` marks the document that represents its class; a row
    repeated with the same id is marked with it.

    Texts are told apart by a 64-bit hash. A null text counts as empty; texts without
    words are alike. Rows without an id can be linked, but an id of the class represents it
    where there is one. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), F.xxhash64(text).alias("key"))
    signed = store(add_text_result(slim, "signature", BinaryType(), lambda: lambda t: signature(t, shingle_words)), "signatures")
    # Copies of a text share one signature, so any of them will do.
    texts = store(signed.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"), F.first("signature").alias("signature")), "texts")
    classes = components(propose_links(texts.select("key", "signature"), similarity, recall))
    members = store(classes.withColumnRenamed("node", "key").join(texts.select("key", "first_id"), "key"), "class-members")

    sets = _sets_of(slim, members.select("key"), shingle_words)
    sets = sets.join(members.withColumnRenamed("key", "member"), (F.col("key") == F.col("member")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
    sets = store(sets.select("key", "root", "shingles").dropDuplicates(["key"]), "shingle-sets")
    found = store(_compare_exactly(sets, similarity), "links")
    exact = components(found.where("other IS NOT NULL").select(F.col("key").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("key").agg(F.sum("n_links").alias("n_links"))

    named = texts.select("key", "first_id", "n_copies").join(exact.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    class_ids = named.groupBy("root").agg(F.min("first_id").alias("class_id"), F.min(F.when(F.col("first_id").isNull(), F.col("key"))).alias("unnamed"))
    known = (
        named.join(class_ids, "root")
        .join(counts, "key", "left")
        .select("key", "class_id", "first_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies", "unnamed")
    )
    return signed.select("doc_id", "key").join(known, "key").select(
        "doc_id", F.col("key").alias("text_key"), "class_id", "n_links", "n_copies",
        F.coalesce(F.col("doc_id") == F.col("class_id"), F.col("class_id").isNull() & (F.col("key") == F.col("unnamed"))).alias("stays"),
    )


def keep_one_each(docs: DataFrame, **settings) -> DataFrame:
    """One document of every class of near duplicates, with its own columns."""
    found = near_duplicates(docs, **settings).where("stays").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("_key"), F.col("doc_id").cast("bigint").alias("_id"))
    joined = row.join(found.withColumnsRenamed({"_id": "_found", "_key": "_found_key"}), (F.col("_key") == F.col("_found_key")) & F.col("_id").eqNullSafe(F.col("_found")))
    # A kept row can be repeated with the same id and text: the first of them stays.
    first = Window.partitionBy("_key", "_id").orderBy("_key")
    return joined.withColumn("_rank", F.row_number().over(first)).where("_rank = 1").select("row.*")
