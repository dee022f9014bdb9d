"""Proportional hazards: how traits change the risk of an event over time, when
many have not had the event yet."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMS = "time double, place int, total double"


def _risk_sums(centre: np.ndarray, scale: np.ndarray, weights: np.ndarray):
    """Spark task: per time, the numbers from which likelihood, gradient and
    curvature follow: the risks, their first and second moments, the events and
    their features. One set for each time of a partition."""
    upper = np.triu_indices(len(centre))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[float, np.ndarray] = {}
        for batch in batches:
            time, event = (batch.column(c).to_numpy() for c in ("time", "event"))
            x = np.column_stack([c.to_numpy() for c in batch.columns[2:]])
            x = (x - centre) / scale
            risk = np.exp(x @ weights)
            for t in np.unique(time):
                at = time == t
                part, weighted = x[at], x[at] * risk[at, None]
                found = [[risk[at].sum(), event[at].sum()], weighted.sum(0), event[at] @ part, (weighted.T @ part)[upper]]
                sums[t] = sums.get(t, 0) + np.concatenate(found)
        for t, total in sums.items():
            yield pa.RecordBatch.from_pydict({"time": np.full(len(total), t), "place": np.arange(len(total), dtype=np.int32), "total": total})

    return task


def _evaluate(rows: DataFrame, n: int, centre, scale, weights, penalty: float):
    """Penalised log partial likelihood per row, its gradient and curvature."""
    size = len(weights)
    parts = rows.mapInArrow(_risk_sums(centre, scale, weights), _SUMS).groupBy("time", "place").agg(F.sum("total").alias("total"))
    totals = parts.groupBy("time").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "total"))), lambda p: p["total"]).alias("totals"))
    table = np.array([r.totals for r in totals.orderBy(F.desc("time")).collect()])
    events, features = table[:, 1], table[:, 2 + size : 2 + 2 * size].sum(0)
    table = table.cumsum(0)  # at risk at a time: all who are observed that long or longer
    risk, mean = table[:, 0], table[:, 2 : 2 + size] / table[:, :1]
    square = np.zeros((len(table), size, size))
    square[:, *np.triu_indices(size)] = table[:, 2 + 2 * size :] / table[:, :1]
    both = square + np.triu(square, 1).transpose(0, 2, 1)
    value = (features @ weights - events @ np.log(risk)) / n - penalty * weights @ weights
    gradient = (features - events @ mean) / n - 2 * penalty * weights
    spread = np.einsum("t,tij->ij", events, both - mean[:, :, None] * mean[:, None, :])
    return value, gradient, spread / n + 2 * penalty * np.eye(size)


def hazard_ratios(df: DataFrame, time: str, event: str, features: list[str], penalty: float = 0.005) -> dict[str, float]:
    """The factor by which one unit more of each feature multiplies the risk.

    ``event`` is 1 if the event came at ``time`` and 0 if it hadn't come by then.
    The model maximises the log partial likelihood per row (ties by Breslow)
    less ``penalty`` times the squared coefficients of the features, scaled to
    mean 0 and standard deviation 1. A constant feature has the ratio 1, and so
    has every feature of an empty table.

    Each Newton step is one pass that sums up every partition per time, so
    ``time`` should be coarse (years, months, days), and the sums that reach the
    driver are those of the different times only. No column may hold NULL.
    """
    columns = [F.col(f"`{c}`").cast("double").alias(f"x{i}") for i, c in enumerate(features)]
    rows = df.select(F.col(time).cast("double").alias("time"), F.col(event).cast("double").alias("event"), *columns).persist()
    try:
        names = rows.columns[2:]
        stats = rows.agg(
            F.count(F.lit(1)), *[F.avg(c) for c in names], *[F.stddev_pop(c) for c in names], *[F.max(c) > F.min(c) for c in names]
        ).first()
        n, varies = stats[0], [i for i in range(len(names)) if stats[1 + 2 * len(names) + i]]
        ratios = dict.fromkeys(features, 1.0)
        if not varies:
            return ratios
        centre = np.array([stats[1 + i] for i in varies])
        scale = np.array([stats[1 + len(names) + i] for i in varies])
        used = rows.select("time", "event", *[names[i] for i in varies])
        weights = np.zeros(len(varies))
        value, gradient, curvature = _evaluate(used, n, centre, scale, weights, penalty)
        while True:
            step = np.linalg.solve(curvature, gradient)
            if np.abs(step).max() < 1e-6:
                break
            after = _evaluate(used, n, centre, scale, weights + step, penalty)
            while not after[0] >= value - 1e-12:  # too far, perhaps beyond doubles; a shorter step gains, as the likelihood is concave
                step /= 2
                after = _evaluate(used, n, centre, scale, weights + step, penalty)
            weights, (value, gradient, curvature) = weights + step, after
        return ratios | {features[i]: float(np.exp(w / s)) for i, w, s in zip(varies, weights, scale, strict=True)}
    finally:
        rows.unpersist()
