"""Quality classifier for graded ratings: ordinal regression with a cumulative link.

One vector of weights over hashed text features scores a text; ordered thresholds cut the
score into grades, so that P(grade > k) = logistic(score - threshold k). All grades share the
weights, which uses the order of the ratings and needs no model for each grade. The model
gives an expected grade and the probability of reaching a wanted grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from landfall.llm.common import add_text_result
from landfall.llm.features import SIZE, Descent, Sparse, feature_ids, labelled_sample, score


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: bytes) -> list[float]:
        """P(grade > k) for every grade but the highest."""
        return _logistic(score(feature_ids(text), self.weights) - self.thresholds).tolist()


def fit(rows: list[np.ndarray], grades: np.ndarray, n_grades: int, steps: int = 200, rate: float = 2.0, penalty: float = 1e-5) -> OrdinalModel:
    """Fit weights and thresholds by maximum likelihood. ``grades`` run from 0 to
    ``n_grades`` - 1. Thresholds stay ordered because their distances are exponentials."""
    if not len(grades):
        return OrdinalModel(np.zeros(SIZE), np.zeros(n_grades - 1))
    x = Sparse(rows)
    above = np.array([(grades > k).mean() for k in range(n_grades - 1)]).clip(1e-3, 1 - 1e-3)
    cuts = np.maximum.accumulate(np.log((1 - above) / above) + 1e-3 * np.arange(n_grades - 1))
    weights = Descent(np.zeros(SIZE), rate)
    shape = Descent(np.concatenate([cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-3))]), 0.05)

    def thresholds() -> np.ndarray:
        return shape.value[0] + np.concatenate([[0], np.cumsum(np.exp(shape.value[1:]))])

    for _ in range(steps):
        f, edges = x.times(weights.value), np.concatenate([[-np.inf], thresholds(), [np.inf]])
        low, high = _logistic(edges[grades] - f), _logistic(edges[grades + 1] - f)  # P(grade < g), P(grade <= g)
        p = np.maximum(high - low, 1e-12)
        d_low, d_high = low * (1 - low) / p, high * (1 - high) / p
        weights.step(x.transposed_times((d_high - d_low) / len(grades)) + penalty * weights.value)
        by_edge = np.array([d_low[grades == k + 1].sum() - d_high[grades == k].sum() for k in range(n_grades - 1)]) / len(grades)
        gaps = np.exp(shape.value[1:])
        shape.step(np.concatenate([[by_edge.sum()], [by_edge[k + 1 :].sum() * gaps[k] for k in range(len(gaps))]]))
    return OrdinalModel(weights.value, thresholds())


def grade_texts(
    docs: DataFrame, ratings: DataFrame, n_grades: int = 3, wanted_grade: int = 2, least_probability: float = 0.5, sample_rows: int = 20_000
) -> DataFrame:
    """Grade every row of ``docs``: its columns but ``text``, and ``expected_grade``,
    ``tail_probability`` (of ``wanted_grade`` or better) and ``selected``.

    ``ratings`` has ``doc_id`` and ``grade`` (0 to ``n_grades`` - 1). The model is fitted on at
    most ``sample_rows`` rated documents and applied to all. A text is selected unless its tail
    probability is below ``least_probability``. Without ratings every text gets even odds. A null
    text is graded as an empty one.
    """
    model = fit(*labelled_sample(docs, ratings.where(F.col("grade").between(0, n_grades - 1)), "grade", sample_rows), n_grades)
    shared = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.thresholds))
    graded = add_text_result(docs, "_tails", ArrayType(DoubleType()), lambda: OrdinalModel(*shared.value).tails)
    tail = F.element_at("_tails", wanted_grade)
    return graded.withColumns({
        "expected_grade": F.aggregate("_tails", F.lit(0.0), lambda total, p: total + p),
        "tail_probability": tail,
        "selected": tail >= least_probability,
    }).drop("_tails")
