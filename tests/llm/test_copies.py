"""Exact copies against grouping in plain Python. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from landfall.llm import copies


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    out = []
    for doc_id, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        out.append((doc_id, min(groups[bare])[2], len(groups[bare]), hashlib.sha256(bare.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("filter_bits", [1 << 29, 4000])
def test_groups_equal_plain_grouping(spark, filter_bits):
    rng = random.Random(1)
    texts = [None, "", " \n", "a b", "ab", "a\x0bb ", "a b", "é é", "éé", "x" * 300_000, "x " * 300_000]
    texts += [f"text {rng.randrange(400)}" for _ in range(500)] + ["the same\ttext"] * 300
    rows = list(enumerate(texts)) + [(3, "a b")]
    docs = spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id long, text string, `keep.id` string")
    got = copies.mark_copies(docs, filter_bits).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == expected(rows)
    kept = [r for r in got if r.kept]
    assert len(kept) == len({r.text_sha256 for r in got}) and all(r.doc_id == r.keep_id for r in kept)


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (5, "ab"), (None, "c")], "doc_id long, text string")
    got = copies.mark_copies(docs).collect()
    assert sorted((r.group_size, r.kept) for r in got) == [(1, True), (3, False), (3, False), (3, True)]
    assert copies.mark_copies(docs.limit(0)).collect() == []


def test_only_possible_copies_are_flagged(spark):
    rows = spark.range(20_000).selectExpr("id", "sha2(cast(if(id < 500, 0, id) as string), 256) text_sha256")
    flagged = copies.flag_repeats(rows, 20_000 * copies.BITS_PER_ROW)
    assert flagged.where("id < 500 AND NOT repeated").count() == 0
    assert flagged.where("id >= 500 AND repeated").count() < 1000
