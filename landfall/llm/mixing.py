"""Mixing documents to target weights when their domain is only known as a probability.

A classifier fitted on a table of labelled documents gives every document a posterior
over the domains. Each document then gets a nonnegative rate, the expected number of times it
enters the mixture, such that the expected tokens of each domain meet their targets and the
rates stay as near to 1 as they can. The rates solve this least-squares problem by projected
gradient steps. A gradient needs one number for each domain, the gap between its tokens and its target,
and the gradients of all steps add up to one pull for each domain. So a document's rate follows from its
posterior and the pulls, projected onto the allowed range; a step is one distributed
aggregation and nothing is stored for each document in between.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from landfall.llm.common import add_text_result, store
from landfall.llm.features import SIZE, Descent, Sparse, feature_ids, labelled_sample, score
from landfall.llm.licenses import words_of


def fit_domains(rows: list[np.ndarray], domains: np.ndarray, n_domains: int, steps: int = 200, rate: float = 2.0, penalty: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights (features x domains) and biases of a softmax classifier. A domain without
    examples gets bias minus infinity and so posterior 0, unless no domain has any."""
    seen = np.bincount(domains, minlength=n_domains) > 0
    weights, bias = Descent(np.zeros((SIZE, n_domains)), rate), Descent(np.where(seen | ~seen.any(), 0.0, -np.inf), 0.1)
    if not len(domains):
        return weights.value, bias.value
    x, truth = Sparse(rows), np.eye(n_domains)[domains]
    for _ in range(steps):
        wrong = (_softmax(np.stack([x.times(w) for w in weights.value.T], 1) + bias.value) - truth) / len(domains)
        weights.step(np.stack([x.transposed_times(g) for g in wrong.T], 1) + penalty * weights.value)
        bias.step(wrong.sum(0))
    return weights.value, bias.value


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def sharpness(rows: list[np.ndarray], domains: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> float:
    """The factor on the scores that makes held-out labels likeliest, so that posteriors can be
    summed as expected shares."""
    if not len(domains):
        return 1.0
    scores = np.array([score(r, weights) + bias for r in rows])
    factors = 2.0 ** np.linspace(-2, 2, 33)
    lost = [-np.log(np.maximum(_softmax(scores * f)[np.arange(len(domains)), domains], 1e-12)).mean() for f in factors]
    return float(factors[int(np.argmin(lost))])


def domain_posteriors(docs: DataFrame, labels: DataFrame, domains: tuple[str, ...], sample_rows: int = 10_000) -> DataFrame:
    """``docs`` without its text, with struct column ``mix``: ``n_tokens`` (words) and ``posterior``.

    ``labels`` has ``doc_id`` and ``domain`` (a name of ``domains``; others are ignored). The
    classifier is fitted on four fifths of at most ``sample_rows`` labelled documents and its
    posteriors are calibrated on the rest."""
    index = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    known = labels.where(F.col("domain").isin(*domains)).select("doc_id", index.cast("int").alias("domain"))
    rows, truth = labelled_sample(docs, known, "domain", sample_rows)
    held = np.arange(len(truth)) % 5 == 4
    weights, bias = fit_domains([r for r, h in zip(rows, held) if not h], truth[~held], len(domains))
    known_held = held & np.isfinite(bias[truth])
    factor = sharpness([r for r, h in zip(rows, known_held) if h], truth[known_held], weights, bias)
    weights, bias = weights * factor, bias * factor
    shared = docs.sparkSession.sparkContext.broadcast((weights.astype(np.float32), bias))

    def prepare():
        weights, bias = shared.value
        return lambda text: {"n_tokens": len(words_of(text)), "posterior": _softmax(score(feature_ids(text), weights) + bias).tolist()}

    kind = StructType([StructField("n_tokens", LongType()), StructField("posterior", ArrayType(DoubleType()))])
    return add_text_result(docs, "mix", kind, prepare)


def rate_of(posterior: Column, pulls: np.ndarray, most_repeats: float) -> Column:
    """The rate under the given pulls of the domains, between 0 and ``most_repeats``."""
    moved = sum((posterior[k] * float(pull) for k, pull in enumerate(pulls)), F.lit(0.0))
    return F.greatest(F.lit(0.0), F.least(F.lit(float(most_repeats)), 1.0 - moved))


def reachable_targets(have: np.ndarray, own: np.ndarray, weights: np.ndarray, scarce: int, most_repeats: float) -> np.ndarray:
    """Tokens wanted of each domain so that domain ``scarce`` is used once.

    ``have`` are the expected tokens of each domain, ``own`` those of them in documents that most
    likely belong to it. Where ``scarce`` has no tokens, the domain with the largest weight
    that has some takes its place. A domain that would need more than ``most_repeats`` uses of its
    own documents gets what that many uses give."""
    if not have[scarce]:
        scarce = max(range(len(have)), key=lambda k: (have[k] > 0 and weights[k], have[k]))
    if not have[scarce] or not weights[scarce]:
        return have
    most = np.where(np.arange(len(have)) == scarce, np.inf, have - own + most_repeats * own)
    return np.minimum(have[scarce] * weights / weights[scarce], most)


def fit_pulls(totals: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, float]], targets: np.ndarray, tolerance: float = 0.002) -> np.ndarray:
    """Pulls under which every domain meets its target to within the share ``tolerance`` of it.

    ``totals`` gives, for some pulls, the expected tokens of each domain, their overlap (tokens
    times the products of posteriors) in documents whose rate is within its range, and half the
    squared distance of the rates from 1. The gradient is scaled by the inverse of the
    overlap, so that a step meets the targets at once unless rates leave their range.
    Targets that no rates can meet exactly are met as nearly as a slight spring on the pulls allows."""
    spring = np.diag(1e-3 * targets**2 / max(targets.sum(), 1.0))

    def state(pulls: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        tokens, overlap, distance = totals(pulls)
        gap = tokens - targets
        return gap - spring @ pulls, overlap + spring, distance + pulls @ gap - pulls @ spring @ pulls / 2

    pulls = np.zeros(len(targets))
    gradient, overlap, gain = state(pulls)
    while (np.abs(gradient) > tolerance * np.maximum(targets, 1e-6 * targets.sum())).any():
        step, length = np.linalg.pinv(overlap) @ gradient, 1.0
        tried = state(pulls + step)
        while tried[2] <= gain and length > 1e-4:
            length /= 4
            tried = state(pulls + length * step)
        if tried[2] <= gain:
            break
        pulls, (gradient, overlap, gain) = pulls + length * step, tried
    return pulls


def fit_targets(totals: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, float]], lost: Callable[[np.ndarray], float],
                have: np.ndarray, targets: np.ndarray, most_lost: float = 0.05) -> np.ndarray:
    """Pulls that meet ``targets`` without costing more than the share ``most_lost`` of the main
    domain. Where the classifier cannot tell the domains apart well enough for that, the targets move
    towards the tokens that the domains ``have``, by one eighth of the ratio at a time, until it holds."""
    for eighths in range(8):
        wanted = targets ** (1 - eighths / 8) * have ** (eighths / 8)
        pulls = fit_pulls(totals, wanted)
        if lost(pulls) <= most_lost and (np.abs(totals(pulls)[0] - wanted) <= 0.02 * wanted).all():
            return pulls
    return np.zeros(len(targets))


def mixture(
    docs: DataFrame, labels: DataFrame, weights: dict[str, float], scarce: str | None = None, sample_rows: int = 10_000, most_repeats: float = 4.0
) -> DataFrame:
    """Rates for every row of ``docs``: its columns but ``text``, and ``n_tokens``,
    ``posterior`` (in the order of ``weights``), ``rate``, ``copies`` and ``shares``.

    ``weights`` gives each domain its share of the mixture's tokens. The mixture is as large as
    the tokens of domain ``scarce`` (the first one by default) allow without repeating them.
    No document enters more than ``most_repeats`` times on average, so a domain with few tokens may
    stay below its share, and an uncertain classifier does not cost documents of the main domain
    (see :func:`reachable_targets` and :func:`fit_targets`). ``shares``, equal in all rows, are the
    shares that the rates reach. ``copies`` rounds the rate up or down by a hash of the row's
    id, so that its mean is the rate.

    Texts of any length count whole. Texts without words have no tokens and take the rate of their
    posterior. A table without tokens keeps rate 1; an empty table gives an empty result. Input columns
    with the names of the added ones are replaced.
    """
    names, share = tuple(weights), np.array(list(weights.values()), float)
    added = ("n_tokens", "posterior", "rate", "copies", "shares")
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (*added, "mix")])
    mixed = store(domain_posteriors(docs, labels, names, sample_rows), "posteriors")
    tokens, posterior = F.col("mix.n_tokens"), F.col("mix.posterior")

    def sums(values: list[Column]) -> np.ndarray:
        return np.array([x or 0.0 for x in mixed.agg(*[F.sum(tokens * v) for v in values]).first()], float)

    likeliest = F.array_position(posterior, F.array_max(posterior)) - 1
    have, own = sums([posterior[k] for k in range(len(names))] + [F.when(likeliest == k, posterior[k]) for k in range(len(names))]).reshape(2, -1)
    held = np.flatnonzero(have)
    targets = reachable_targets(have, own, share, names.index(scarce or names[0]), most_repeats)
    used = F.array(*[posterior[int(k)] for k in held]) if len(held) else posterior

    def totals(pulls: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        n, rate = len(held), rate_of(used, pulls, most_repeats)
        free = ((rate > 0) & (rate < most_repeats)).cast("int")
        pairs = [(i, j) for i in range(n) for j in range(i + 1)]
        found = sums([used[i] * rate for i in range(n)] + [used[i] * used[j] * free for i, j in pairs] + [(rate - 1) * (rate - 1) / 2])
        overlap = np.zeros((n, n))
        for (i, j), value in zip(pairs, found[n:]):
            overlap[i, j] = overlap[j, i] = value
        return found[:n], overlap, found[-1]

    def lost(pulls: np.ndarray) -> float:
        main = F.when(likeliest == int(np.argmax(own)), 1.0).otherwise(0.0)
        gone, whole = sums([F.when(rate_of(used, pulls, most_repeats) < 0.5, main).otherwise(0.0), main])
        return gone / max(whole, 1.0)

    pulls = fit_targets(totals, lost, have[held], targets[held]) if len(held) else np.zeros(0)
    rate = rate_of(used, pulls, most_repeats)
    reached = np.zeros(len(names))
    if len(held):
        reached[held] = totals(pulls)[0]
        reached /= max(reached.sum(), 1e-12)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mixture")), F.lit(1 << 30)) / float(1 << 30)
    return (
        mixed.withColumn("rate", rate)
        .withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))
        .select(*[f"`{c}`" for c in mixed.columns if c != "mix"], "mix.n_tokens", "mix.posterior", "rate", "copies", F.array(*[F.lit(float(x)) for x in reached]).alias("shares"))
    )


def mix_documents(docs: DataFrame, labels: DataFrame, weights: dict[str, float], **settings) -> DataFrame:
    """The mixture itself: every document as often as its ``copies`` say, with its own columns."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "text")
    mixed = mixture(packed, labels, weights, **settings).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
