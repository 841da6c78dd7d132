"""Multiple linear regression over measures and labels, from one aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.functions.stats import t_two_sided_p

# Terms count as linearly dependent if, at unit length, they span a direction shorter than this share of the longest.
DEPENDENT = 1e-7


def linear_effects(rows: DataFrame, target: str, measures: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """Least-squares fit of ``target`` on a constant, ``measures`` and a 0/1 term for each label but a column's first.

    One row per term: ``feature, label, n, coefficient, std_error, t_statistic, p_value``. The last four are null if there
    aren't more rows than terms or the terms are linearly dependent. No value may be null.

    Spark sums up count, means and covariances for each combination of labels, and only these reach the
    driver, so the columns in ``labels`` must have few distinct values. A fit to the sums equals a fit to the rows.
    """
    numbers = [*measures, target]
    pairs = list(combinations_with_replacement(range(len(numbers)), 2))
    groups = rows.groupBy(*labels).agg(
        F.count("*").alias("n"), F.array(*(F.avg(c) for c in numbers)).alias("means"),
        F.array(*(F.covar_pop(numbers[i], numbers[j]) for i, j in pairs)).alias("spread")).collect()
    terms = [("constant", None), *((m, None) for m in measures)]
    terms += [(c, label) for c in labels for label in sorted({g[c] for g in groups})[1:]]
    n, width = sum(g["n"] for g in groups), len(measures)
    table = []
    for g in groups:
        own = [float(g[c] == label) for c, label in terms[1 + width:]]
        table.append(np.sqrt(g["n"]) * np.array([1.0, *g["means"][:-1], *own, g["means"][-1]]))
        spread = np.zeros((width + 1, width + 1))
        for (i, j), value in zip(pairs, g["spread"]):
            spread[i, j] = spread[j, i] = g["n"] * value
        if np.isfinite(spread).all():
            size, direction = np.linalg.eigh(spread)
            within = np.sqrt(np.maximum(size, 0))[:, None] * direction.T
            table.extend(np.concatenate([[0.0], row[:-1], np.zeros(len(own)), row[-1:]]) for row in within)
    fitted = _fit(np.array(table), n) if n > len(terms) else None
    found = [(*term, n, *(map(float, fitted[k]) if fitted is not None else (None, None))) for k, term in enumerate(terms)]
    result = rows.sparkSession.createDataFrame(
        found, "feature string, label string, n long, coefficient double, std_error double")
    t = F.try_divide("coefficient", "std_error")
    return result.withColumn("t_statistic", t).withColumn(
        "p_value", t_two_sided_p(F.col("t_statistic"), F.lit(float(n - len(terms)))))


def _fit(table: np.ndarray, n: int) -> np.ndarray | None:
    """Coefficient and standard error of each column but the last, which is the target; None if they depend on each other."""
    x, y = table[:, :-1], table[:, -1]
    length = np.sqrt((x**2).sum(axis=0))
    if not np.isfinite(table).all() or not length.all():
        return None
    left, size, right = np.linalg.svd(x / length, full_matrices=False)
    if len(size) < x.shape[1] or size[-1] <= DEPENDENT * size[0]:
        return None
    coefficient = right.T @ (left.T @ y / size) / length
    variance = ((y - x @ coefficient) ** 2).sum() / (n - x.shape[1])
    error = np.sqrt(variance * ((right.T / size) ** 2).sum(axis=1)) / length
    return np.column_stack([coefficient, error])
