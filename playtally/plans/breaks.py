"""Dates on which a market's daily players or revenue moved to a new lasting level.

Each daily series is split into runs of at least a week so that the squared
distance to the runs' means, plus a price for each run, is as small as can be. The
price follows from how much neighbouring days differ, so noisy markets need
larger moves.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_DAY = dt.date(2026, 2, 1)
LAST_DAY = dt.date(2026, 12, 31)
LEAST_DAYS = 7
RUN_PRICE = 5.0
METRICS = ("dau", "total_revenue")


def best_runs(values: np.ndarray, least: int = LEAST_DAYS) -> list[tuple[int, int]]:
    """The cheapest split of a series into runs [start, end) of at least ``least`` values."""
    size = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if size > 1 else 0.0
    if noise == 0 or size < 2 * least:
        return [(0, size)]
    price = RUN_PRICE * noise * np.log(size)
    centred = values.astype(np.longdouble) - values.mean()
    sums, squares = (np.concatenate([[0], np.cumsum(v)]) for v in (centred, centred**2))
    # cost[k] and start[k]: the cheapest split of the first k values, and where its last run begins.
    cost, start = np.full(size + 1, np.inf, np.longdouble), np.zeros(size + 1, int)
    cost[0] = 0
    for end in range(least, size + 1):
        begin = np.arange(end - least + 1)
        inside = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        total = cost[begin] + inside + price
        start[end] = total.argmin()
        cost[end] = total[start[end]]
    runs, end = [], size
    while end:
        runs.append((int(start[end]), end))
        end = start[end]
    return runs[::-1]


def kpi_breaks(dau_dashboard: DataFrame, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """One row per run of each platform's and country's daily players and revenue.

    Days without rows count as 0. A series has one value per day from ``first`` to ``last``, however many players there are.
    """
    daily = dau_dashboard.groupBy("platform", "country", "date").agg(*[F.sum(m).cast("double").alias(m) for m in METRICS])
    series = daily.unpivot(["platform", "country", "date"], list(METRICS), "metric", "value")
    days = pd.date_range(first, last)

    def split(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values = pd.Series(rows["value"].to_numpy(), pd.to_datetime(rows["date"])).reindex(days, fill_value=0.0).to_numpy()
        runs = best_runs(values)
        found = pd.DataFrame({"level": [values[a:b].mean() for a, b in runs]})
        found["change"] = found["level"].diff()
        found["run_start"], found["run_end"] = ([days[k].date() for k in at] for at in ([a for a, _ in runs], [b - 1 for _, b in runs]))
        found["platform"], found["country"], found["metric"] = key
        return found

    columns = "platform string, country string, metric string, run_start date, run_end date, level double, change double"
    found = series.groupBy("platform", "country", "metric").applyInPandas(split, columns)
    return found.withColumn("change", F.when(~F.isnan("change"), F.col("change")))
