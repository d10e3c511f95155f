"""Quality classifier: a regularised quadratic discriminant over statistics of the text.

Each class is a normal distribution of the transformed statistics. Its covariance is shrunk towards
the pooled variances, so that classes with few texts, or statistics that hardly vary, still have a
usable one. A text's score is the probability of class 1 by the difference of the two log densities,
each a Mahalanobis distance computed with the covariance's Cholesky factor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivergrid.llm.quality_rules import SYMBOL_CLASS, split_words

#: Weight of the pooled variances in a class's covariance.
SHRINKAGE = 0.1
#: Least variance of a statistic.
LEAST_VARIANCE = 1e-4


N_STATISTICS = 6


def text_statistics(text: Column) -> Column:
    """The transformed statistics of a text as an array of numbers; null and empty texts have them too.

    Counts are taken as logarithms and shares as square roots, which brings them closer to a normal
    distribution.
    """
    text = F.coalesce(text, F.lit(""))
    words = split_words(text)
    n = F.greatest(F.size(words), F.lit(1))
    return F.array(
        F.log1p(F.size(words).cast("double")),
        F.log1p(F.length(text) / n),
        F.sqrt(F.size(F.array_distinct(words)) / n),
        F.sqrt(F.regexp_count(text, F.lit(SYMBOL_CLASS)) / n),
        F.sqrt(F.regexp_count(text, F.lit(r"\p{Lu}")) / n),
        F.sqrt(F.regexp_count(text, F.lit(r"[.!?]")) / n),
    )


@dataclass(frozen=True)
class Discriminant:
    """Means, inverse Cholesky factors and log offsets of the two classes."""

    means: tuple[np.ndarray, np.ndarray]
    factors: tuple[np.ndarray, np.ndarray]
    offsets: tuple[float, float]

    def score(self, stats: Column) -> Column:
        """Probability of class 1."""
        density = []
        for mean, factor, offset in zip(self.means, self.factors, self.offsets):
            part = F.lit(0.0)
            for i, row in enumerate(factor):
                z = sum((F.lit(float(row[j])) * (F.get(stats, F.lit(j)) - float(mean[j])) for j in range(i + 1)), F.lit(0.0))
                part = part + z * z
            density.append(F.lit(offset) - part / 2)
        return 1 / (1 + F.exp(F.least(F.greatest(density[0] - density[1], F.lit(-700.0)), F.lit(700.0))))


def fit_discriminant(examples: DataFrame) -> Discriminant | None:
    """Fit to ``examples`` (stats, label 0 or 1); other labels are left out, and None comes back if a
    class has no example.

    Spark sums counts, products and squares per class; only these sums reach the driver.
    """
    size = N_STATISTICS
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    x = lambda i: F.get("stats", F.lit(i))
    sums = {r.label: r for r in examples.where(F.col("label").isin(0, 1)).groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(x(i)).alias(f"s{i}") for i in range(size)],
        *[F.sum(x(i) * x(j)).alias(f"s{i}_{j}") for i, j in pairs]).collect()}
    if set(sums) != {0, 1}:
        return None
    means, scatter = [], []
    for label in (0, 1):
        r = sums[label]
        mean = np.array([r[f"s{i}"] for i in range(size)]) / r.n
        square = np.zeros((size, size))
        for i, j in pairs:
            square[i, j] = square[j, i] = r[f"s{i}_{j}"] / r.n
        means.append(mean)
        scatter.append(square - np.outer(mean, mean))
    n = np.array([sums[0].n, sums[1].n], float)
    pooled = np.maximum(np.diag(n[0] * scatter[0] + n[1] * scatter[1]) / n.sum(), LEAST_VARIANCE)
    factors, offsets = [], []
    for share, own in zip(n / n.sum(), scatter):
        cholesky = np.linalg.cholesky((1 - SHRINKAGE) * own + SHRINKAGE * np.diag(pooled))
        factors.append(np.linalg.inv(cholesky))
        offsets.append(float(np.log(share) - np.log(np.diag(cholesky)).sum()))
    return Discriminant(tuple(means), tuple(factors), tuple(offsets))
