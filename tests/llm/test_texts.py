"""Text operators against brute force and exact round trips. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from landfall.llm import decontamination, jaccard_join, licenses, mixing, ordinal, revisits, rules, shards, token_store, url_lists

DOCS = "doc_id long, text string, lang string, shard string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(texts)], DOCS)


def _prose(rng, n):
    return " ".join(rng.choice("abcdefghijklmnop") + str(rng.randrange(60)) for _ in range(n))


def test_shards_hold_equal_counts_and_gapless_slots(spark):
    rows = shards.assign_shards(_docs(spark, [None, "", *map(str, range(201)), "7", "7"]), shards=8).collect()
    assert len(rows) == 205
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [25, 25, 25, 26, 26, 26, 26, 26]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.assign_shards(_docs(spark, ["a"]).limit(0)).count() == 0


def test_segment_gives_back_every_id():
    ids = np.array([0, 255, 256, 65535, 65536, 2**32 - 1] * 700, np.uint32)
    segment = token_store.Segment(token_store.encode_segment(ids))
    assert np.array_equal(segment.all(), ids)
    at = np.random.default_rng(1).integers(0, len(ids), 500)
    assert np.array_equal(segment.take(at), ids[at])


def test_token_table_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["The end.\nOf  it", None, "", "it's 5,000 é&&& words \n\n x", " lead", "tail ", "a" * 5000]
    token_store.write_tokens(_docs(spark, texts), str(tmp_path / "t"), file, 2)
    start, plain = 0, Tokenizer.from_file(file)
    every = []
    for row, text in zip(token_store.read_documents(spark, str(tmp_path / "t")).orderBy("doc_id").collect(), texts, strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
        every += ids.tolist()
    wanted = spark.createDataFrame([(0,), (7,), (start - 1,)], "position long")
    assert {r.position: r.id for r in token_store.read_positions(spark, str(tmp_path / "t"), wanted).collect()} == {p: every[p] for p in (0, 7, start - 1)}


@pytest.mark.parametrize("plain_specials", [False, True])
def test_encoding_by_words_equals_plain_encoding(plain_specials):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, plain = token_store.Encoder(open(file, encoding="utf-8").read(), plain_specials), Tokenizer.from_file(file)
    plain.encode_special_tokens = plain_specials
    assert encoder.by_piece
    rng = random.Random(2)
    parts = [" ", " ", "\n", "\r", "\t", "\u00a0", "\u2003", "\x85", "\x1c", "a", "Word", "don't", "'ll", "'", ",", ".", "$$$", "(", "12", "é", "漢", "ß", "😀", "\u0301", "<|endoftext|>", "_", "²"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 12)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_measures_and_binomial():
    measures = dict(zip(rules.MEASURES, rules.measure_text("a b c x\n\na b c x\n# é".encode())))
    assert measures == {"n_words": 10, "word_chars": 10, "n_symbols": 1, "n_punctuation": 1, "n_capitals": 0, "n_lines": 3, "n_dup_lines": 1, "n_repeat_words": 8}
    assert rules.binomial_at_most(1, 10, 0.3) == pytest.approx(0.7**10 + 10 * 0.3 * 0.7**9)


def test_reordered_passage_is_found(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    texts = ["x y seven eight nine ten eleven twelve z One two, three four five six q", "one two three four nothing", None, item]
    found = decontamination.match_benchmark(_docs(spark, texts), spark.createDataFrame([(7, item), (8, None)], "item_id long, text string"))
    found = {r.doc_id: r.matches for r in found.collect()}
    assert [len(found[k]) for k in range(4)] == [1, 0, 0, 1]
    assert found[0][0].coverage == 1.0 and len(found[0][0].tiles) == 2


def test_texts_of_a_bucket_that_never_splits_are_all_compared(spark):
    # Signatures agree wherever the trees look, and the two of a pair everywhere.
    rng = np.random.default_rng(0)
    rows = np.repeat(rng.integers(0, 2**32, (300, jaccard_join.POSITIONS), dtype=np.uint32), 2, axis=0)
    paths, seen = jaccard_join._mix(np.arange(1, jaccard_join.trees_needed(0.7) + 1, dtype=np.uint64) * jaccard_join.MIX), set()
    for _ in range(jaccard_join.DEPTH):
        node, position = np.nonzero(jaccard_join.chosen(paths, 0.8))
        paths = jaccard_join._mix(jaccard_join._mix(paths[node] + position.astype(np.uint64) * jaccard_join.MIX) + rows[0, position])
        seen |= set(position.tolist())
    assert len(paths) and len(seen) < 40
    rows[:, sorted(seen)] = rows[0, sorted(seen)]
    texts = spark.createDataFrame([(k, row.astype("<u4").tobytes()) for k, row in enumerate(rows)], "key long, signature binary").cache()
    links = {frozenset(r) for r in jaccard_join.propose_links(texts, 0.8, 0.7).collect()}
    assert links == {frozenset((k, k + 1)) for k in range(0, 600, 2)}


def test_near_copies_of_one_text_are_linked_to_few_others(spark):
    # Each text differs from the common one in two places of its signature.
    rng = np.random.default_rng(1)
    rows = np.tile(rng.integers(0, 2**32, jaccard_join.POSITIONS, dtype=np.uint32), (600, 1))
    for row in rows:
        row[rng.integers(0, jaccard_join.POSITIONS, 2)] = rng.integers(0, 2**32, 2, dtype=np.uint32)
    keys = rng.permutation(600).tolist()
    texts = spark.createDataFrame([(k, row.astype("<u4").tobytes()) for k, row in zip(keys, rows)], "key long, signature binary").cache()
    links = {frozenset(r) for r in jaccard_join.propose_links(texts, 0.8, 0.99).collect()}
    assert set().union(*links) == set(keys)
    assert len(links) < 6 * len(keys)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", "two words", "two words"]
    for _ in range(40):
        words = _prose(rng, 120).split()
        texts.append(" ".join(words))
        for _ in range(rng.randrange(4)):
            copy = list(words)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = [set(jaccard_join.shingles((t or "").encode()).tolist()) for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    rows = {r.doc_id: r for r in jaccard_join.near_duplicates(_docs(spark, texts), recall=0.9999).collect()}
    assert [rows[k].class_id for k in range(len(texts))] == root
    for k, t in enumerate(texts):
        others = {u or "" for j, u in enumerate(texts) if (u or "") != (t or "") and len(sets[k] & sets[j]) >= 0.8 * len(sets[k] | sets[j])}
        assert rows[k].n_links == len(others)
    assert jaccard_join.keep_one_each(_docs(spark, texts)).count() == len(set(root))


def test_license_notices(spark):
    texts = ["a. Released under the MIT License.", "Apache licence", None, "This work is licensed under the GNU General Public License, version 3."]
    rows = {r.doc_id: r for r in licenses.scan_licenses(_docs(spark, texts)).collect()}
    assert [rows[k].labels for k in range(4)] == ["mit", "", "", "gpl"]
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word) == (6, 1, 4)


def test_dated_list_and_revisits(spark):
    changes = spark.createDataFrame([("l", "bad.com", "add", "2024-01-02"), ("l", "bad.com", "remove", "2024-01-04")], "list_name string, pattern string, action string, changed_at string")
    captures = spark.createDataFrame([(k, "http://a.bad.com/x", f"2024-01-0{k}") for k in range(1, 6)] + [(9, None, None)], "id int, url string, fetched_at string")
    verdicts = url_lists.judge_captures(captures.selectExpr("id", "url", "cast(fetched_at as timestamp) fetched_at"), changes.selectExpr("list_name", "pattern", "action", "cast(changed_at as timestamp) changed_at"))
    assert {r.id for r in verdicts.collect() if r.blocked} == {2, 3}

    rows = [(1, "http://A.com", "2024-01-01 00:10:00", 200, {"ETag": "x", "Age": "1"}), (2, "https://a.com/#f", "2024-01-01 00:20:00", 304, {"etag": 'W/x', "age": "2"}),
            (3, "http://a.com/", "2024-01-03 00:00:00", 304, {"ETag": "y"}), (4, "http://b.com/", "2024-01-03 00:00:00", 304, None)]
    crawl = spark.createDataFrame(rows, "capture_id long, url string, fetched_at string, status int, headers map<string,string>").selectExpr("capture_id", "url", "cast(fetched_at as timestamp) fetched_at", "status", "headers")
    found = {r.capture_id: (r.response_id, r.outcome, r.headers) for r in revisits.resolve_revisits(crawl).collect()}
    assert found == {2: (1, "resolved", {"etag": "W/x", "age": "2"}), 3: (1, "validator_mismatch", None), 4: (None, "no_response", None)}


def _domain_docs(spark, sizes):
    """Made-up documents of some domains, each with words of its own, and labels for a half of them."""
    rng = random.Random(3)
    names = [name for name, n in sizes.items() for _ in range(n)]
    docs = _docs(spark, [" ".join(rng.choice([name, "the"]) + str(rng.randrange(30)) for _ in range(60)) for name in names])
    return docs, spark.createDataFrame([(i, name) for i, name in enumerate(names) if i % 2], "doc_id long, domain string"), names


@pytest.mark.parametrize("empty", ["poor", "toxic", "clean"])
def test_mixture_without_documents_of_a_domain(spark, empty):
    sizes = {"clean": 600, "poor": 80, "toxic": 80} | {empty: 0}
    docs, labels, names = _domain_docs(spark, sizes)
    rows = mixing.mixture(docs, labels, {"clean": 0.97, "poor": 0.02, "toxic": 0.01}).collect()
    main = "poor" if empty == "clean" else "clean"
    used = [r.copies for r in rows if names[r.doc_id] == main]
    assert sum(c > 0 for c in used) >= 0.9 * len(used) and max(used) <= 2 and sum(rows[0].shares) == pytest.approx(1)


@pytest.mark.parametrize("wanted, reached", [(0.06, 0.06), (0.3, None)])
def test_scarce_domain_is_repeated_up_to_the_limit(spark, wanted, reached):
    docs, labels, names = _domain_docs(spark, {"clean": 1200, "poor": 40, "toxic": 80})
    rows = mixing.mixture(docs, labels, {"clean": 0.99 - wanted, "poor": wanted, "toxic": 0.01}, most_repeats=3.0).collect()
    rates = {name: np.mean([r.rate for r in rows if names[r.doc_id] == name]) for name in ("clean", "poor")}
    assert 0.9 < rates["clean"] < 1.1 and max(r.rate for r in rows) <= 3.0
    if reached:
        assert rows[0].shares[1] == pytest.approx(reached, rel=0.02)
    else:
        assert rates["poor"] > 2.8 and 0.07 < rows[0].shares[1] < 0.12


def test_copies_meet_the_target_shares(spark):
    docs, labels, _ = _domain_docs(spark, {"clean": 3000, "poor": 1000, "toxic": 1000})
    want = [0.9, 0.06, 0.04]
    rows = mixing.mixture(docs, labels, dict(zip(("clean", "poor", "toxic"), want))).collect()
    assert rows[0].shares == pytest.approx(want, rel=0.02)
    rated = sum(r.rate * r.n_tokens * np.array(r.posterior) for r in rows)
    assert rated / rated.sum() == pytest.approx(rows[0].shares, abs=1e-6)
    tokens = sum(r.copies * r.n_tokens * np.array(r.posterior) for r in rows)
    assert tokens / tokens.sum() == pytest.approx(want, abs=0.012)


def test_licenses_equal_a_plain_search(spark):
    """Made-up texts of template words and whole phrases in any order."""
    rng, slack = random.Random(6), 5
    templates = licenses.TEMPLATES
    pool = [w for t in templates for w in licenses.words_of(t.text)]
    phrases = [p for t in templates for p in t.phrases]
    texts = [None, "", *(t.text for t in templates)]
    for _ in range(300):
        parts = [rng.choice([rng.choice(phrases), rng.choice(templates).text, *[rng.choice(pool).decode() for _ in range(12)]]) for _ in range(rng.randrange(1, 40))]
        texts.append(" ".join(parts))

    def starts(words, phrase):
        return [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]

    def label_found(words, t):
        template, needed = licenses.words_of(t.text), [licenses.words_of(p) for p in t.phrases]
        begins = {i - j for p in needed for j in starts(template, p) for i in starts(words, p)}
        return any(all(any(b - slack <= i <= b + len(template) + 2 * slack - len(p) for i in starts(words, p)) for p in needed) for b in begins)

    base = {p: label for p, label in licenses.BASE_PHRASES.items()}
    for r in licenses.scan_licenses(_docs(spark, texts)).collect():
        words = licenses.words_of(texts[r.doc_id])
        at = {label: starts(words, licenses.words_of(p)) for p, label in base.items()}
        every = sorted(i for places in at.values() for i in places)
        labels = {k for k, v in at.items() if v} | {t.label for t in templates if label_found(words, t)}
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(every), every[0] if every else None, every[-1] if every else None)
        assert r.labels == ",".join(sorted(labels)) and 0 <= r.score <= 1


def test_revisits_equal_a_plain_search(spark):
    """Made-up histories with repeated rows, ports, URLs without host and equal times."""
    rng = random.Random(8)
    resource = {"http://a.com/": 0, "https://A.com:443/#x": 0, "http://a.com:80": 0, "http://a.com:443/": 1, "http://u@a.com:8080/": 2, "//a.com:8080/": 2, "http://[::1]/": 3, "http://[::2]/": 4, "foo": None, "mailto:x": None, None: None}
    rows = []
    for k in range(300):
        at = rng.choice([None, *[f"2024-01-0{rng.randrange(1, 4)} 0{rng.randrange(3)}:{rng.randrange(3)}0:00"] * 9])
        rows += [(k, rng.choice(list(resource)), at, rng.choice([200, 304, 304, 404]), {"ETag": rng.choice("xy")})] * rng.choice([1, 1, 2])
    crawl = spark.createDataFrame(rows, "capture_id long, url string, t string, status int, headers map<string,string>").selectExpr("capture_id", "url", "cast(t as timestamp) fetched_at", "status", "headers", "1 as `a.b`")
    want = []
    for k, url, at, status, headers in rows:
        if status == 304:
            full = [(t, i, h["ETag"]) for i, u, t, s, h in rows if s == 200 and at and t and t < at and resource[u] is not None and resource[u] == resource[url]]
            response = max(full, default=None)
            want.append((k, response and response[1], "no_response" if not full else "resolved" if response[2] == headers["ETag"] else "validator_mismatch"))
    got = [(r.capture_id, r.response_id, r.outcome) for r in revisits.resolve_revisits(crawl).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and any(w[2] == "resolved" for w in want)
    assert revisits.resolve_revisits(crawl.limit(0)).count() == 0


def test_odd_columns_and_empty_tables(spark):
    """Extra columns with dots or the operators' own names, and tables without rows."""
    docs = _docs(spark, ["one two three four five six", None, ""]).selectExpr("*", "1 as `a.b`", "2 as rate", "3 as mix", "4 as _found", "5 as copies")
    labels = spark.createDataFrame([(0, "clean", 1)], "doc_id long, domain string, grade int")
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    for rows in (docs, docs.limit(0)):
        n = rows.count()
        found = decontamination.match_benchmark(rows, items)
        assert found.count() == n and {"a.b", "_found", "rate"} <= set(found.columns)
        kept = decontamination.remove_contaminated(rows, items)
        assert kept.columns == docs.columns and kept.count() == max(n - 1, 0)
        mixed = mixing.mixture(rows, labels, {"clean": 0.9, "poor": 0.1})
        assert mixed.count() == n and len(set(mixed.columns)) == len(mixed.columns)
        assert mixing.mix_documents(rows, labels, {"clean": 0.9, "poor": 0.1}).columns == docs.columns
        assert ordinal.grade_texts(rows, labels.select("doc_id", "grade")).count() == n
        assert licenses.scan_licenses(rows).count() == n


def test_license_phrase_far_from_rarer_words():
    index = licenses.TemplateIndex(licenses.TEMPLATES, {b"public": 90, b"license": 90, b"the": 99, b"of": 99, b"to": 99, b"v": 99, b"2": 99, b"0": 99}, 100)
    words = licenses.words_of("the subject " + "filler " * 50 + "under the Mozilla Public License " + "filler " * 50 + "terms")
    assert [(label, share > 0) for label, _, share in index.find(words, index.phrase_places(words))] == [("mpl", True)]


def test_list_entries_for_single_pages(spark):
    entries = ["bad.com/x.html", "bad.com/ads", "bad.com/dir/", "bad.com/p?id=1"]
    changes = spark.createDataFrame([("l", e, "add") for e in entries], "list_name string, pattern string, action string").selectExpr("*", "timestamp '2024-01-01' changed_at")
    blocked = ["http://bad.com/X.html", "http://bad.com/x.html?a=1#f", "http://bad.com/ads", "http://bad.com/ads/", "http://bad.com/dir", "http://bad.com/dir/y", "http://bad.com/p?id=1"]
    free = ["http://bad.com/", "http://bad.com/x.htm", "http://bad.com/p?id=2", "http://bad.com/ads.html", "http://a.bad.com/ads"]
    captures = spark.createDataFrame([(u,) for u in blocked + free], "url string").selectExpr("url", "timestamp '2024-02-01' fetched_at")
    assert {r.url for r in url_lists.judge_captures(captures, changes).collect() if r.blocked} == set(blocked)


def test_grades_rank_texts_that_were_not_rated(spark):
    rng = random.Random(5)
    pools = [[f"{name}{i}" for i in range(40)] for name in ("low", "middle", "high")]
    shared = [f"word{i}" for i in range(200)]
    grades = [i % 3 for i in range(360)]
    texts = [" ".join(rng.choice(pools[g] if rng.random() < 0.3 else shared) for _ in range(60)) for g in grades]
    ratings = spark.createDataFrame([(i, g) for i, g in enumerate(grades) if i < 240], "doc_id long, grade int")
    held = [r for r in ordinal.grade_texts(_docs(spark, texts), ratings).collect() if r.doc_id >= 240]
    assert len(held) == 120
    right = [a.expected_grade < b.expected_grade for a in held for b in held if grades[a.doc_id] < grades[b.doc_id]]
    assert np.mean(right) > 0.95
    assert np.mean([r.selected == (grades[r.doc_id] == 2) for r in held]) > 0.9
    assert all(0 <= r.tail_probability <= 1 and 0 <= r.expected_grade <= 2 for r in held)
