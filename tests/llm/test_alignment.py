"""Tokenizer alignment against comparing all token pairs. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

from landfall.llm import alignment

TEXTS = [
    None, "", "Plain words, and some more words.", "words", "words", " lead  and\ttabs\n\n", "naïve 漢字 😀 ½", "<|endoftext|> and </s> <s>", "a▁b",
    "x" * 3000, "The internationalisation of 12345 tokenizers isn't trivial!", "the the the", "\x00 zero",
]


def spans(ids, bytes_of):
    out, at = [], 0
    for k in ids:
        out.append((at, at + len(bytes_of[k]), k))
        at = out[-1][1]
    return out


def brute_force(texts, files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    byte_level, pieces = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    byte_level.encode_special_tokens = True
    sides = alignment.load_sides(open(files[0], encoding="utf-8").read(), open(files[1], "rb").read())
    rows, pairs = [], []
    for text in texts:
        a = spans(byte_level.encode(" " + text, add_special_tokens=False).ids, sides[0].bytes_of) if text else []
        b = spans(pieces.encode(text), sides[1].bytes_of) if text else []
        if text and not all(b"".join(side.bytes_of[k] for *_, k in t) == b" " + text.encode() for side, t in zip(sides, (a, b))):
            a, b = [], []
        links = [(i, j) for low, high, i in a for left, right, j in b if low < right and left < high]
        cuts = sorted({high for _, high, _ in a} & {high for _, high, _ in b})
        groups = [";".join("|".join(",".join(str(k) for low, high, k in t if left <= low < right) for t in (a, b)) for left, right in zip([0, *cuts], cuts))]
        rows.append([len(a), len(b), len(cuts), len(links), groups[0]])
        pairs.append(links)
    documents = Counter(p for links in pairs for p in set(links))
    highest = {}
    for (i, _), n in documents.items():
        highest[i] = max(n, highest.get(i, 0))
    return [(*r[:4], sum(documents[p] == highest[p[0]] for p in links), sum(documents[p] for p in links), r[4]) for r, links in zip(rows, pairs)]


def test_alignment_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 100)
    monkeypatch.setattr(alignment, "PIECE_BYTES", 50)
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, `n.a` int")
    rows = alignment.align_tokenizers(docs, *files, with_groups=True).orderBy("doc_id").collect()
    got = [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in rows]
    assert got == brute_force(TEXTS, files)
    assert [r.groups_sha256 for r in rows] == [hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "" for r in rows]
    assert got[8][:2] == (0, 0) and got[7][0] > 5
    assert alignment.align_tokenizers(docs.limit(0), *files).collect() == []
    assert alignment.align_tokenizers(docs.where("text IS NULL").selectExpr("cast(null as bigint) doc_id", "text"), *files).collect()[0].n_links == 0


def test_a_task_weighs_few_blocks(spark, monkeypatch):
    monkeypatch.setattr(alignment, "PIECE_BYTES", 20)
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 20)
    sizes = spark.sparkContext.accumulator(0)
    weigh = alignment._weigh

    def counted(batches):
        held = list(batches)
        sizes.add(sum(b.num_rows for b in held) ** 2)
        return weigh(iter(held))

    monkeypatch.setattr(alignment, "_weigh", counted)
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(i, f"some words and number {i}") for i in range(200)], "doc_id long, text string").coalesce(1)
    assert alignment.align_tokenizers(docs, *files).count() == 200
    assert sizes.value < 200 * 4 * alignment.BLOCKS  # 40,000 for all blocks in one task
