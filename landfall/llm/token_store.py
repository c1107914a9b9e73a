"""Token-id files with random access, as directly addressable codes.

A segment holds the ids of consecutive documents. Each id is cut into 8-bit chunks: all
first chunks form level 0, the second chunks of the ids that need one form level 1, and
so on. A bitmap for each level marks which entries continue, and a rank directory
counts the marks before every 512th entry, so the id at any position is read by following
its chunks down the levels, without decoding what stands before it.

A token table is a Parquet folder with one row for each segment (``part``, ``first``: the
position of its first id within the part, document ids and lengths, ``payload``). Parquet
gives atomic commits and works on every file system Spark reaches. Parts and segments
follow ascending ``doc_id``.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.common import batch_of

MAGIC = b"DACS"
BLOCK = 512
WORDS = BLOCK // 64


def encode_segment(ids: np.ndarray) -> bytes:
    """Ids (unsigned 32-bit) as levels of chunks, bitmaps and rank directories."""
    rest, levels = ids.astype(np.uint32), []
    while True:
        more = rest > 0xFF
        bits = np.zeros(-(-len(rest) // BLOCK) * BLOCK, bool)
        bits[: len(rest)] = more
        packed = np.packbits(bits, bitorder="little")
        marks = np.bitwise_count(packed.view("<u8")).reshape(-1, WORDS).sum(1, dtype=np.uint32)
        ranks = np.concatenate([[0], np.cumsum(marks)[:-1]]).astype("<u4") if len(marks) else np.zeros(0, "<u4")
        levels.append((len(rest), (rest & 0xFF).astype(np.uint8).tobytes(), packed.tobytes(), ranks.tobytes()))
        if not more.any():
            break
        rest = rest[more] >> 8
    head = MAGIC + struct.pack("<I", len(levels)) + b"".join(struct.pack("<Q", n) for n, *_ in levels)
    return head + b"".join(part for _, *parts in levels for part in parts)


class Segment:
    """Reads ids from an encoded segment."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token segment")
        (count,) = struct.unpack_from("<I", data, 4)
        at, self.levels = 8 + 8 * count, []
        for n in struct.unpack_from(f"<{count}Q", data, 8):
            blocks = -(-n // BLOCK)
            chunks = np.frombuffer(data, np.uint8, n, at)
            bits = np.frombuffer(data, np.uint8, blocks * BLOCK // 8, at + n)
            ranks = np.frombuffer(data, np.uint8, blocks * 4, at + n + len(bits)).view("<u4")
            self.levels.append((chunks, bits, ranks))
            at += n + len(bits) + 4 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def take(self, positions) -> np.ndarray:
        """The ids at ``positions``, each found on its own through the rank directories."""
        at = np.asarray(positions, np.int64)
        out = np.zeros(len(at), np.uint32)
        todo = np.arange(len(at))
        for level, (chunks, bits, ranks) in enumerate(self.levels):
            out[todo] |= chunks[at].astype(np.uint32) << np.uint32(8 * level)
            words = np.frombuffer(bits, "<u8")
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            more = (words[word] >> bit) & np.uint64(1) == 1
            todo, at, word, bit = todo[more], at[more], word[more], bit[more]
            if not len(todo):
                break
            rank = ranks[at // BLOCK].astype(np.int64) + np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            for k in range(WORDS - 1):  # whole words of the block before this one
                earlier = word // WORDS * WORDS + k
                rank += np.where(earlier < word, np.bitwise_count(words[earlier]), 0)
            at = rank
        return out

    def all(self) -> np.ndarray:
        """Every id, level by level."""
        out = None
        for chunks, bits, _ in reversed(self.levels):
            ids = chunks.astype(np.uint32)
            if out is not None:
                ids[np.unpackbits(bits, count=len(ids), bitorder="little").view(bool)] |= out << np.uint32(8)
            out = ids
        return out


PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class _Pieces(dict):
    """Ids of text pieces that follow a space (or, with an empty ``prefix``, anything else), as
    little-endian 32-bit integers.

    A byte-level tokenizer starts a new token at a space before a visible character, at a
    line break between visible characters and where punctuation follows letters. A text can be
    cut there and each word encoded once. The first ``most`` words are remembered, which
    keeps the common ones."""

    def __init__(self, tokenizer, prefix: str, bare: _Pieces | None = None, most: int = 1_000_000):
        self.tokenizer, self.prefix, self.bare, self.most = tokenizer, prefix, self if bare is None else bare, most
        self.line_break = self._encode("\n")

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace():
            raise LookupError("no token starts here")
        if "\n" in piece:
            line, _, rest = piece.partition("\n")
            if line and rest and not line[-1].isspace() and not rest[0].isspace():
                return self[line] + self.line_break + self.bare[rest]
        word = piece.rstrip(PUNCTUATION)
        if len(word) < len(piece) and word.isalpha():
            ids = self[word] + self.bare[piece[len(word) :]]
        else:
            ids = self._encode(self.prefix + piece)
        if len(self) < self.most and len(piece) < 64:
            self[piece] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes whole texts with a tokenizer file of the ``tokenizers`` library."""

    def __init__(self, content: str, plain_specials: bool = False):
        """With ``plain_specials`` the strings of special tokens are ordinary text."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = plain_specials
        rules = json.loads(content)
        pre = rules["pre_tokenizer"] or {}
        plain = pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space") and pre.get("use_regex", True) and rules["normalizer"] is None
        # An added token must not reach over a cut.
        added = [] if plain_specials else self.tokenizer.get_added_tokens_decoder().values()
        self.by_piece = plain and not any(t.lstrip or t.rstrip or t.content[0] not in PUNCTUATION or len(t.content.split()) > 1 for t in added)
        self.pieces = _Pieces(self.tokenizer, " ", _Pieces(self.tokenizer, "", most=50_000))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if not self.by_piece:
            return self._whole(text)
        first, *rest = text.split(" ")
        try:
            return (self.pieces.bare[first] if first else b"") + b"".join(map(self.pieces.__getitem__, rest))
        except LookupError:
            return self._whole(text)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, segment_ids: int = 1 << 18) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``) and write a token table to ``path``.

    ``end_id`` follows each document. Documents stand in ascending ``doc_id`` order, rows
    without an id first (they share a task), rows with the same id in the order of their
    texts' hashes. A null text counts as empty. Texts of any length are encoded whole. An empty
    table gives an empty token table. Other columns are ignored. The tokenizer file is read by the driver and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        held = docs.sparkSession.sparkContext.broadcast({"file": f.read()})
    schema = pa.schema([
        ("part", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())), ("payload", pa.binary()),
    ])
    end = np.array([end_id], "<u4").tobytes()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A broadcast value lives as long as the worker process, so the words that an encoder
        # remembers serve all its later tasks.
        if "encoder" not in held.value:
            held.value["encoder"] = Encoder(held.value["file"])
        encoder, part = held.value["encoder"], TaskContext.get().partitionId()
        first, size, doc_ids, texts = 0, 0, [], []

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            return batch_of(schema, [part], [first], [len(ids)], [doc_ids], [[len(t) // 4 for t in texts]], [encode_segment(ids)])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                texts.append(encoder.encode(text.as_py() or "") + end)
                doc_ids.append(doc_id)
                size += len(texts[-1]) // 4
                if size >= segment_ids:
                    yield segment()
                    first, size, doc_ids, texts = first + size, 0, [], []
        if texts:
            yield segment()

    # Range bounds are sampled from doc_id alone, so no text is read twice.
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    fields = "part int, first bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, payload binary"
    ordered.mapInArrow(work, fields).write.parquet(path)


def part_starts(segments: DataFrame) -> DataFrame:
    """``part, before``: ids in all earlier parts. One row for each written part."""
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))


def read_documents(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Read a token table back: ``doc_id, start, n_tokens, ids_crc32, ids``, where ``start``
    counts the ids of all documents before and ``ids`` holds unsigned 32-bit integers. Every id
    is decoded for the checksum, also without the column ``ids``."""
    schema = pa.schema([
        ("part", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary()),
    ])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                data = Segment(row["payload"]).all().astype("<u4").tobytes()
                ids = [data[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist())]
                shown = ids if with_ids else [None] * len(ids)
                yield batch_of(schema, np.full(len(ids), row["part"], np.int32), row["doc_ids"], row["first"] + ends - lengths, lengths, [zlib.crc32(i) for i in ids], shown)

    segments = spark.read.parquet(path)
    rows = segments.mapInArrow(work, "part int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids binary")
    # One row for each part that was written, so this side stays far below a broadcast's limit.
    rows = rows.join(F.broadcast(part_starts(segments)), "part")
    return rows.select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)


def read_positions(spark: SparkSession, path: str, positions: DataFrame) -> DataFrame:
    """The ids at the given global ``position`` values: ``position, id``.

    Only segments that hold a wanted position are opened, and only at those positions."""
    segments = spark.read.parquet(path)
    bounds = segments.select("part", "first", "n_ids").join(F.broadcast(part_starts(segments)), "part")
    bounds = bounds.select("part", "first", (F.col("first") + F.col("before")).alias("low"), (F.col("first") + F.col("before") + F.col("n_ids")).alias("high"))
    wanted = positions.select("position").distinct().join(bounds, F.expr("position >= low AND position < high"))
    wanted = wanted.groupBy("part", "first", "low").agg(F.collect_list("position").alias("positions"))
    schema = pa.schema([("position", pa.int64()), ("id", pa.int64())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at = np.array(row["positions"], np.int64)
                yield batch_of(schema, at, Segment(row["payload"]).take(at - row["low"]).astype(np.int64))

    return segments.join(wanted, ["part", "first"]).select("positions", "low", "payload").mapInArrow(work, "position bigint, id bigint")
