"""Quality rules whose cutoffs are chosen under a guaranteed limit on false rejections.

Each text gets a few measures (symbols, punctuation, capitals, repeated lines, repeated
wording). A document's severity is the largest ratio of a measure to its reference
value, so one factor scales the cutoffs of all rules together. For each stratum (by
default the language) labelled good documents test the factors one after another, from
lenient to strict: a factor is certified when an exact binomial test rules out that more
than ``max_false_rejection`` of good documents would be rejected. Testing in a fixed
order stops at the first failure, which keeps the error of a stratum at its level; the
level is divided by the number of strata (Bonferroni). Of the certified factors the one
that separates labelled bad from good documents best is used.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from landfall.llm.common import add_text_result, store

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_punctuation", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")

# Reference value of each rule: severity 1 is a text that just reaches one of them.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.5),
    "punctuation": ("n_punctuation", "n_words", 1.0),
    "capitals": ("n_capitals", "word_chars", 0.5),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.5),
    "repeated_wording": ("n_repeat_words", "n_words", 0.5),
}

# Severity is compared on a scale of quarter octaves, from 16 down to 1/16.
STEPS_PER_OCTAVE, TOP_STEP, LOW_STEP = 4, 16, -16


def repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur twice or more, first occurrence included.

    Windows are compared by a 64-bit hash."""
    n = len(words)
    if n < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    mix = np.uint64(0x9E3779B97F4A7C15)
    windows = (h[:-2] * mix ^ (h[:-2] >> np.uint64(31))) + h[1:-1]
    windows = (windows * mix ^ (windows >> np.uint64(31))) + h[2:]
    order = np.argsort(windows)
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    repeated = np.zeros(n - 2, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(n, bool)
    for k in range(3):
        covered[k : n - 2 + k] |= repeated
    return int(covered.sum())


def measure_text(text: bytes | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one UTF-8 text; null counts as empty."""
    text = text or b""
    words = text.split()
    without = lambda chars: len(text) - len(text.translate(None, chars))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - without(SPACES + CONTINUATION_BYTES),
        without(SYMBOLS),
        without(PUNCTUATION),
        without(CAPITALS),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def measure(docs: DataFrame, into: str = "measures") -> DataFrame:
    """Replace ``text`` by struct column ``into`` with its measures."""

    def prepare():
        return lambda text: dict(zip(MEASURES, measure_text(text)))

    return add_text_result(docs, into, StructType([StructField(m, LongType()) for m in MEASURES]), prepare)


def severity(measures: str = "measures") -> Column:
    """Largest ratio of a rule's measure to its reference value."""
    m = F.col(measures)
    return F.greatest(*[m[top].cast("double") / F.greatest(m[under], F.lit(1)) / ref for top, under, ref in RULES.values()])


def basic_failure(measures: str = "measures", min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Too few words, or too much repeated wording."""
    m = F.col(measures)
    return (m.n_words < min_words) | (100 * m.n_repeat_words > max_repeat_percent * m.n_words)


def _step(value: Column) -> Column:
    """Number of the severity step that ``value`` reaches."""
    step = F.floor(F.log2(F.greatest(value, F.lit(2.0**-30))) * STEPS_PER_OCTAVE)
    return F.greatest(F.least(step, F.lit(TOP_STEP)), F.lit(LOW_STEP - 1)).cast("int")


def binomial_at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), exact up to rounding; 1 where k reaches the mean."""
    if k >= n * p:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    for j in range(k, -1, -1):
        total += term
        if term < total * 1e-17:
            break
        term *= j * (1 - p) / ((n - j + 1) * p)
    return min(total, 1.0)


def certified_step(good: dict[int, int], bad: dict[int, int], limit: float, level: float) -> int | None:
    """Severity step from which to reject, or None where no step can be certified.

    ``good`` and ``bad`` count labelled documents by the step they reach. Steps are tested
    from the most lenient on and testing stops at the first failure."""
    n_good, n_bad = sum(good.values()), sum(bad.values())
    best, choice, lost, caught = 0.0, None, 0, 0
    for step in range(TOP_STEP, LOW_STEP - 1, -1):
        lost += good.get(step, 0)
        caught += bad.get(step, 0)
        if binomial_at_most(lost, n_good, limit) > level:
            break
        gain = caught / max(n_bad, 1) - lost / max(n_good, 1)
        if gain > best:
            best, choice = gain, step
    return choice


def calibrate(
    measured: DataFrame, labels: DataFrame, stratum: str = "lang", max_false_rejection: float = 0.02, error: float = 0.05, max_strata: int = 1000
) -> DataFrame:
    """Choose the severity step from which each stratum rejects: ``stratum, reject_from``.

    ``measured`` holds ``doc_id``, the stratum column and ``measures``; ``labels`` holds
    ``doc_id`` and ``quality`` (1 good, 0 bad; null rows are ignored, of repeated labels
    the lowest counts). Documents that fail the basic rules take no part. A stratum with too few
    labels for a certificate gets no row and rejects nothing. The histogram that
    reaches the driver has at most ``max_strata`` times 34 rows; more strata are an error.
    """
    spark = measured.sparkSession
    labelled = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("_quality"))
    counts = (
        measured.where(~basic_failure())
        .select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), _step(severity()).alias("step"))
        .join(labelled, "doc_id")
        .groupBy("stratum", "step")
        .agg(F.sum((F.col("_quality") >= 1).cast("int")).alias("good"), F.sum((F.col("_quality") < 1).cast("int")).alias("bad"))
    )
    most = max_strata * (TOP_STEP - LOW_STEP + 2)
    rows = counts.take(most + 1)
    if len(rows) > most:
        raise ValueError(f"column {stratum} has more than {max_strata} strata")
    strata = sorted({r.stratum for r in rows})
    chosen = []
    for name in strata:
        own = [r for r in rows if r.stratum == name]
        step = certified_step({r.step: r.good for r in own}, {r.step: r.bad for r in own}, max_false_rejection, error / len(strata))
        if step is not None:
            chosen.append((name, step))
    return spark.createDataFrame(chosen, "stratum string, reject_from int")


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed``, ``severity``, ``cutoff`` (null: none) and ``kept`` to measured rows.

    ``cutoffs`` comes from :func:`calibrate` and so has a checked number of rows."""
    by = F.coalesce(F.col(f"`{stratum}`").cast("string"), F.lit(""))
    return (
        measured.withColumn("_stratum", by)
        .join(F.broadcast(cutoffs.withColumnRenamed("stratum", "_stratum")), "_stratum", "left")
        .withColumn("base_failed", basic_failure())
        .withColumn("severity", severity())
        .withColumn("cutoff", F.pow(F.lit(2.0), F.col("reject_from") / STEPS_PER_OCTAVE))
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(_step(F.col("severity")) >= F.col("reject_from"), F.lit(False)))
        .drop("_stratum", "reject_from")
    )


def keep_good(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """The documents that pass the basic and the certified rules, with their own columns.

    Texts are measured twice, once for the cutoffs and once while filtering, so that they
    never need a shuffle. Columns of any name pass through; null texts are rejected."""
    measured = store(measure(docs.select("doc_id", "lang", "text")), "rule-measures")
    cutoffs = calibrate(measured, labels, **settings)
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "lang", "text")
    return judge(measure(packed), cutoffs).where("kept").select("row.*")
