"""Alignment of the tokens of two tokenizers over the same texts.

Both tokenizers cut the same bytes. Each token's start finds the other side's token that
covers it (an as-of merge keyed by document), and the finds of both directions together are
all pairs of tokens that overlap. Places where tokens of both sides end cut a document into
groups, the smallest stretches that both sides spell with whole tokens.

How often two ids meet is counted over the whole corpus. Documents are aligned in blocks; a
block asks for the counts of its distinct id pairs only, so what is shuffled grows with the
blocks' vocabulary and not with their tokens.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.common import batch_of
from landfall.llm.token_store import Encoder
from landfall.session import run_dir

PIECE_BYTES = 1 << 18
BLOCK_BYTES = 8 << 20
BLOCKS = 4  # that one task weighs


def _byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: visible Latin-1
    characters stand for themselves, the other bytes take the characters from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteLevelSide:
    """Tokens of a byte-level tokenizer file for a space and the text."""

    def __init__(self, content: str):
        self.encoder = Encoder(content, plain_specials=True)
        symbols, vocabulary = _byte_symbols(), self.encoder.tokenizer.get_vocab()
        self.bytes_of = [b""] * (max(vocabulary.values()) + 1)
        for token, k in vocabulary.items():
            known = all(c in symbols for c in token)
            self.bytes_of[k] = bytes(symbols[c] for c in token) if known else token.encode()

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        return [np.frombuffer(self.encoder.encode(" " + t), "<u4") for t in texts]


class PieceSide:
    """Tokens of a SentencePiece model, which puts a space before the text itself.

    Where no piece of the vocabulary holds a space after another character, a token starts at
    every space that follows a word, so each word is encoded once and remembered. ``most``
    bounds the characters remembered."""

    most = 6_000_000

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        self.bytes_of = [bytes([int(p[3:5], 16)]) if self.model.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces) and self.model.encode("a  b ", out_type=str) == ["▁a", "▁", "▁b", "▁"]
        self.known, self.held = {}, 0

    def _ids(self, texts: Sequence[str]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in self.model.encode(list(texts), num_threads=1)]

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        words = [t.split(" ") if self.by_word else [""] for t in texts]
        whole = [k for k, w in enumerate(words) if "" in w]  # more than one space between words
        for k in whole:
            words[k] = []
        if self.held > self.most:
            self.known, self.held = {}, 0
        new = [*set().union(*words).difference(self.known)]
        self.known.update(zip(new, self._ids(new), strict=True))
        self.held += sum(map(len, new))
        ids = [b"".join(map(self.known.__getitem__, w)) for w in words]
        for k, found in zip(whole, self._ids([texts[k] for k in whole]), strict=True):
            ids[k] = found
        return [np.frombuffer(i, "<u4") for i in ids]


def load_sides(byte_level: str, pieces: bytes) -> tuple[ByteLevelSide, PieceSide]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteLevelSide(byte_level), PieceSide(pieces)


class _Tokens:
    """One side's tokens of several documents, laid end to end."""

    def __init__(self, side, ids: list[np.ndarray]):
        self.ids = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int64)
        self.counts = np.array([len(i) for i in ids], np.int64)
        self.doc = np.repeat(np.arange(len(ids)), self.counts)
        self.offsets = np.concatenate([[0], np.cumsum(self.counts)])
        sizes = side.sizes[self.ids]
        self.starts = np.cumsum(sizes) - sizes

    def frame(self) -> pd.DataFrame:
        return pd.DataFrame({"at": self.starts, "doc": self.doc, "token": np.arange(len(self.ids))})


def covering(tokens: _Tokens, other: _Tokens) -> np.ndarray:
    """For each token, the other side's token of its document that covers its first byte."""
    return pd.merge_asof(tokens.frame(), other.frame().rename(columns={"token": "cover"}), on="at", by="doc")["cover"].to_numpy(np.int64)


class Aligner:
    """Aligns the texts of a piece of a table."""

    def __init__(self, a, b):
        self.a, self.b = a, b
        for side in (a, b):
            side.sizes = np.array([len(t) for t in side.bytes_of], np.int64)
            side.spelled = np.array([*side.bytes_of, b""], object)[:-1]
        # Ids as decimal text after each separator: the next id of a side, a new group, the other side.
        longest = max(len(a.bytes_of), len(b.bytes_of))
        self.written = np.array([sign + str(k).encode() for sign in (b",", b";", b"|") for k in range(longest)], object)
        self.longest = longest

    def _faithful(self, side, ids: np.ndarray, spelled: bytes) -> bool:
        return int(side.sizes[ids].sum()) == len(spelled) and b"".join(side.spelled[ids].tolist()) == spelled

    def align(self, texts: Sequence[bytes]) -> tuple[dict[str, np.ndarray], list[bytes], np.ndarray, np.ndarray]:
        """Counts per document, the written groups of each, and per link its document and id pair."""
        strings = [t.decode() for t in texts]
        sides = []
        for side in (self.a, self.b):
            sides.append([i if t else i[:0] for i, t in zip(side.encode(strings), texts, strict=True)])
        for k, text in enumerate(texts):
            if text and not (self._faithful(self.a, sides[0][k], b" " + text) and self._faithful(self.b, sides[1][k], b" " + text)):
                sides[0][k], sides[1][k] = sides[0][k][:0], sides[1][k][:0]
        a, b = _Tokens(self.a, sides[0]), _Tokens(self.b, sides[1])
        if not len(a.ids):
            none = np.zeros(len(texts), np.int64)
            return dict.fromkeys(("n_a", "n_b", "n_groups", "n_links"), none), [b""] * len(texts), none[:0], none[:0]
        of_a, of_b = covering(a, b), covering(b, a)
        # A group begins where tokens of both sides begin, which is where tokens of both sides ended.
        opens_a, opens_b = b.starts[of_a] == a.starts, a.starts[of_b] == b.starts
        inside = ~opens_b  # links of tokens that begin together were found from the first side
        link_a, link_b = np.concatenate([np.arange(len(a.ids)), of_b[inside]]), np.concatenate([of_a, np.flatnonzero(inside)])
        docs = a.doc[link_a]
        counts = {
            "n_a": a.counts, "n_b": b.counts, "n_groups": np.bincount(a.doc[opens_a], minlength=len(texts)),
            "n_links": np.bincount(docs, minlength=len(texts)),
        }
        return counts, self._groups(a, b, opens_a, opens_b), docs, a.ids[link_a] << 32 | b.ids[link_b]

    def _groups(self, a: _Tokens, b: _Tokens, opens_a: np.ndarray, opens_b: np.ndarray) -> list[bytes]:
        """Each document's groups as ``a1,a2|b1;a3|b2``: tokens of both sides put in group order."""
        first_a, first_b = np.append(np.flatnonzero(opens_a), len(a.ids)), np.append(np.flatnonzero(opens_b), len(b.ids))
        group_a, group_b = np.cumsum(opens_a) - 1, np.cumsum(opens_b) - 1
        order = np.empty(len(a.ids) + len(b.ids), np.int64)
        order[np.arange(len(a.ids)) + first_b[group_a]] = a.ids + self.longest * opens_a
        order[np.arange(len(b.ids)) + first_a[group_b + 1]] = b.ids + 2 * self.longest * opens_b
        ends = (a.offsets + b.offsets).tolist()
        return [b"".join(self.written[order[low:high]].tolist())[1:] for low, high in zip(ends[:-1], ends[1:])]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and whole texts in pieces of about ``PIECE_BYTES``."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids.append(doc_id)
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= PIECE_BYTES or len(ids) >= 10_000:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


BLOCK = pa.schema([
    ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), *[(c, pa.list_(pa.int64())) for c in ("n_a", "n_b", "n_groups", "n_links")],
    ("groups_sha256", pa.list_(pa.string())), ("groups", pa.list_(pa.string())), ("pairs", pa.list_(pa.int64())), ("n_docs", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("places", pa.list_(pa.int32())), ("uses", pa.list_(pa.int32())),
])
BLOCK_FIELDS = (
    "block bigint, doc_ids array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_links array<bigint>, groups_sha256 array<string>, "
    "groups array<string>, pairs array<bigint>, n_docs array<bigint>, lengths array<bigint>, places array<int>, uses array<int>"
)


class _Block:
    """Aligned documents and, for each, its distinct id pairs with their number of links."""

    def __init__(self, with_groups: bool):
        self.with_groups, self.size = with_groups, 0
        self.columns = {c: [] for c in ("doc_ids", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "groups", "lengths")}
        self.pairs, self.uses = [], []

    def add(self, doc_ids: list, texts: list[bytes], aligner: Aligner) -> None:
        counts, groups, docs, pairs = aligner.align(texts)
        order = np.lexsort((pairs, docs))
        docs, pairs = docs[order], pairs[order]
        new = np.flatnonzero(np.append(True, (docs[1:] != docs[:-1]) | (pairs[1:] != pairs[:-1]))) if len(docs) else docs
        self.pairs.append(pairs[new])
        self.uses.append(np.diff(np.append(new, len(docs))))
        for name, values in counts.items():
            self.columns[name] += values.tolist()
        self.columns["doc_ids"] += doc_ids
        self.columns["lengths"] += np.bincount(docs[new], minlength=len(texts)).tolist()
        self.columns["groups_sha256"] += [hashlib.sha256(g).hexdigest() if g else "" for g in groups]
        self.columns["groups"] += [g.decode() for g in groups] if self.with_groups else []
        self.size += sum(map(len, texts))

    def row(self, block: int) -> pa.RecordBatch:
        pairs, places, n_docs = np.unique(np.concatenate(self.pairs), return_inverse=True, return_counts=True)
        values = {"block": block, **self.columns, "pairs": pairs, "n_docs": n_docs, "places": places.astype(np.int32), "uses": np.concatenate(self.uses).astype(np.int32)}
        return batch_of(BLOCK, *[[values[name]] for name in BLOCK.names])


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the corpus-wide counts of each document's links."""
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups"]
    for batch in batches:
        for k in range(batch.num_rows):
            def array(name: str, k: int = k, batch: pa.RecordBatch = batch) -> pa.Array:
                return batch.column(name)[k].values

            def numbers(name: str) -> np.ndarray:
                return array(name).to_numpy(zero_copy_only=False)

            sums = np.zeros((2, len(array("doc_ids"))), np.int64)
            if batch.column("answers")[k].is_valid:
                answers = array("answers")
                order = np.argsort(answers.field("pair").to_numpy())
                count, best = answers.field("n").to_numpy()[order], answers.field("best").to_numpy(zero_copy_only=False)[order]
                places, uses = numbers("places"), numbers("uses").astype(np.int64)
                ends = np.cumsum(numbers("lengths"))
                for out, worth in zip(sums, (best.astype(np.int64), count)):
                    total = np.concatenate([[0], np.cumsum(worth[places] * uses)])
                    out[:] = total[ends] - total[ends - numbers("lengths")]
            groups = array("groups") if len(array("groups")) else pa.nulls(sums.shape[1], pa.string())
            columns = [array("doc_ids"), *[array(c) for c in names[1:5]], pa.array(sums[0]), pa.array(sums[1]), array("groups_sha256"), groups]
            yield pa.RecordBatch.from_arrays(columns, names=names)


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str, with_groups: bool = False) -> DataFrame:
    """Align the tokens of two tokenizers over every text of ``docs`` (``doc_id``, ``text``).

    Side A is a byte-level tokenizer file applied to a space and the text, side B a
    SentencePiece model applied to the text. Special tokens inside texts are plain text.
    The files are read by the driver and sent to the tasks.

    Returns for each row ``doc_id, n_a, n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of
    tokens that overlap), ``n_best`` (links whose id pair is linked in as many documents as any
    pair of its A id), ``count_sum`` (over the links: documents in which the id pair is
    linked), ``groups_sha256`` and, where asked for, ``groups`` as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that one side does not spell byte by byte, have no tokens:
    zeros and an empty ``groups_sha256``. Repeated rows count as documents of their own. A
    text is processed whole and needs about 200 bytes of memory for each of its bytes. Other
    columns are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    with open(byte_level_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        held = spark.sparkContext.broadcast({"files": (f.read(), g.read())})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "aligner" not in held.value:  # lives as long as the worker process, with the words it remembers
            held.value["aligner"] = Aligner(*load_sides(*held.value["files"]))
        number, block = TaskContext.get().partitionId() << 32, _Block(with_groups)
        for doc_ids, texts in _pieces(batches):
            block.add(doc_ids, texts, held.value["aligner"])
            if block.size >= BLOCK_BYTES:
                yield block.row(number)
                number, block = number + 1, _Block(with_groups)
        if block.columns["doc_ids"]:
            yield block.row(number)

    path = run_dir(spark, "aligned")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    rows.mapInArrow(work, BLOCK_FIELDS).write.option("compression", "zstd").parquet(path)
    blocks = spark.read.parquet(path)

    asked = blocks.select("block", F.explode(F.arrays_zip("pairs", "n_docs")).alias("p")).select("block", F.col("p.pairs").alias("pair"), "p.n_docs")
    counts = asked.groupBy("pair").agg(F.sum("n_docs").alias("n"))
    # An A id has at most as many pairs as the other vocabulary has ids.
    highest = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.select("pair", "n", (F.col("n") == highest).alias("best"))
    # The blocks of a task are in memory together, so tasks get more with the input, not larger.
    tasks = math.ceil(blocks.count() / BLOCKS) or 1
    answers = asked.select("block", "pair").join(counts, "pair").repartition(tasks, "block")
    answers = answers.groupBy("block").agg(F.collect_list(F.struct("pair", "n", "best")).alias("answers"))
    result = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string, groups string"
    aligned = blocks.drop("pairs", "n_docs").repartition(tasks, "block").join(answers.hint("merge"), "block", "left").mapInArrow(_weigh, result)
    return aligned if with_groups else aligned.drop("groups")
