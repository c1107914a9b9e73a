"""Licence notices in texts, found through a positional index of rare words.

Every phrase that a notice must hold is indexed by its rarest word, where the document frequency
over the whole corpus tells how rare a word is, and by that word's position in the phrase and
in the licence template. Only these words are looked up in a text. Each of their places gives a relative
position at which the phrase, and with it the template, would start; the phrase is then verified
there. A template is found where an alignment holds all of its mandatory phrases.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import batch_of, map_texts

# Words are runs of ASCII letters, digits and non-ASCII characters, in lower case.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)


@dataclass(frozen=True)
class Template:
    """A licence notice: its label, its wording and the phrases that must be present."""

    label: str
    text: str
    phrases: tuple[str, ...]


TEMPLATES = (
    Template("mit", "released under the MIT license", ("mit license",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        ("permission is hereby granted free of charge", "to deal in the software without restriction"),
    ),
    Template("apache", "licensed under the Apache License, Version 2.0", ("apache license",)),
    Template("gpl", "this work is licensed under the GNU General Public License, version 3", ("general public license",)),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
        ("redistribution and use in source and binary forms", "following conditions are met"),
    ),
    Template("mpl", "subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license",)),
    Template("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
    Template("cc-by", "licensed under CC BY 4.0", ("cc by 4 0",)),
    Template("cc-by-nc", "licensed under CC BY-NC 4.0", ("cc by nc",)),
    Template("cc-by-sa", "licensed under CC BY-SA 4.0", ("cc by sa",)),
)

# Phrases counted wherever they stand, with the label each one gives.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def words_of(text: bytes | str | None) -> list[bytes]:
    text = text.encode() if isinstance(text, str) else text or b""
    return text.translate(WORD_BYTES).split()


def phrase_starts(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Every position at which the words of ``phrase`` stand one after another."""
    starts, at = [], -1
    try:
        while True:
            at = words.index(phrase[0], at + 1)
            if words[at : at + len(phrase)] == phrase:
                starts.append(at)
    except ValueError:
        return starts


class TemplateIndex:
    """Postings of the rarest words of licence phrases, and templates weighted by how rare their
    words are in the corpus.

    ``phrases`` are looked up besides those of the templates. ``slack`` is how many words a phrase may
    be off its place in the template.
    """

    def __init__(self, templates: tuple[Template, ...], frequency: dict[bytes, int], n_docs: int, phrases: tuple[str, ...] = (), slack: int = 5):
        self.templates, self.slack = templates, slack
        self.words = [words_of(t.text) for t in templates]
        self.needed = [[tuple(words_of(p)) for p in t.phrases] for t in templates]
        self.phrases = {p for needed in self.needed for p in needed} | {tuple(words_of(p)) for p in phrases}
        self.vocabulary = frozenset(w for words in [*self.words, *self.phrases] for w in words)
        self.idf = {w: math.log((1 + n_docs) / (1 + frequency.get(w, 0))) + 1e-9 for w in self.vocabulary}
        self.offsets = [[(phrase, there) for phrase in needed for there in phrase_starts(words, list(phrase)) or [0]] for words, needed in zip(self.words, self.needed)]
        # Rarest word of each phrase, and its position there.
        self.postings: dict[bytes, list[tuple[int, tuple[bytes, ...]]]] = defaultdict(list)
        for phrase in sorted(self.phrases):
            rarest = min(phrase, key=lambda w: (-self.idf[w], w))
            self.postings[rarest].append((phrase.index(rarest), phrase))

    def phrase_places(self, words: list[bytes]) -> dict[tuple[bytes, ...], list[int]]:
        """Every position at which an indexed phrase stands in ``words``, in ascending order."""
        places: dict[tuple[bytes, ...], list[int]] = defaultdict(list)
        for word in self.postings.keys() & set(words):
            for here in phrase_starts(words, [word]):
                for position, phrase in self.postings[word]:
                    start = here - position
                    if start >= 0 and tuple(words[start : start + len(phrase)]) == phrase:
                        places[phrase].append(start)
        return places

    def find(self, words: list[bytes], places: dict[tuple[bytes, ...], list[int]]) -> list[tuple[str, int, float]]:
        """``(label, first word, share)`` of each template found in ``words``, given the places of
        phrases there: ``share`` is the IDF-weighted part of the template that stands at its
        relative position."""
        found = []
        for label, template, needed, offsets in zip((t.label for t in self.templates), self.words, self.needed, self.offsets):
            if not all(phrase in places for phrase in needed):
                continue
            best = None
            for start in sorted({here - there for phrase, there in offsets for here in places[phrase]}):
                first, last = start - self.slack, start + len(template) + 2 * self.slack
                if all(_any_between(places[phrase], first, last - len(phrase)) for phrase in needed):
                    hit = sum(self.idf[w] for i, w in enumerate(template) if 0 <= start + i < len(words) and words[start + i] == w)
                    share = min(hit / sum(self.idf[w] for w in template), 1.0)
                    if best is None or share > best[2]:
                        best = (label, max(start, 0), share)
            if best:
                found.append(best)
        return found


def _any_between(places: list[int], first: int, last: int) -> bool:
    """Whether one of the ascending ``places`` lies from ``first`` to ``last``."""
    at = bisect_left(places, first)
    return at < len(places) and places[at] <= last


def word_frequency(docs: DataFrame, vocabulary: frozenset[bytes]) -> tuple[dict[bytes, int], int]:
    """Over all of ``docs``: how many texts hold each word of ``vocabulary``, and the number
    of texts. The result has at most one entry for each word of the templates."""
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(vocabulary.intersection(words_of(text.as_py())))
            counts[b""] += batch.num_rows
        yield batch_of(schema, list(counts.keys()), list(counts.values()))

    rows = map_texts(docs.select("text"), work, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {bytes(r.word): r.n for r in rows}
    return counts, counts.pop(b"", 0)


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, base_phrases: dict[str, str] = BASE_PHRASES) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``): ``doc_id, n_words, n_base,
    first_word, last_word, base_labels, labels, score, notices``.

    ``n_base`` counts the places of the base phrases, ``first_word`` and ``last_word`` are
    the smallest and largest word position at which one starts (null: none). ``labels``
    joins the base labels and those of the templates found; ``notices`` lists the
    templates with their first word and share, ``score`` is the largest share (0: none).
    A null text has no words, texts of any length are read whole, an empty table gives an empty
    result and repeated rows a row each; other columns are ignored.
    """
    frequency, n_docs = word_frequency(docs, TemplateIndex(templates, {}, 0, tuple(base_phrases)).vocabulary)
    phrases = [(tuple(words_of(p)), label) for p, label in base_phrases.items()]
    notice = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("share", pa.float64())])
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
         ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("notices", pa.list_(notice))]
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates, frequency, n_docs, tuple(base_phrases))
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                places = index.phrase_places(words)
                found = index.find(words, places)
                starts, labels = [], set()
                for phrase, label in phrases:
                    at = places.get(phrase, [])
                    starts += at
                    labels |= {label} if at else set()
                rows.append((
                    len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)),
                    ",".join(sorted(labels | {f[0] for f in found})), max((f[2] for f in found), default=0.0),
                    [{"label": f[0], "first_word": f[1], "share": f[2]} for f in found],
                ))
            if rows:
                yield batch_of(schema, batch.column("doc_id"), *zip(*rows))

    return map_texts(docs.select(F.col("doc_id").cast("bigint"), "text"), work,
                     "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
                     "labels string, score double, notices array<struct<label:string,first_word:bigint,share:double>>")
