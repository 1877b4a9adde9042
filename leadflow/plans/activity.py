"""Days on which a junior's daily number of calls changed for good."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.operators.parts import spread

# Python workers get the functions of this module by value, so they need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Days that a level lasts at least.
LEAST_DAYS = 28


def find_shifts(y: np.ndarray, least: int = LEAST_DAYS) -> tuple[int, ...]:
    """Where the mean of a series changes: the first places of all levels after the first.

    The levels make the squared distances from their means smallest, plus a
    price for every level that grows with the noise between neighbouring values.
    Equal costs go to fewer levels, then to earlier shifts.
    """
    n = len(y)
    if n < 2 * least:
        return ()
    price = 3 * np.mean(np.diff(y) ** 2) / 2 * np.log(n)
    total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (y, y * y))
    cost, shifts = np.full(n + 1, np.inf), {0: ()}
    cost[0] = -price  # the first level is free
    for end in range(least, n + 1):
        start = np.arange(end - least + 1)
        costs = cost[start] + price + squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
        cost[end] = costs.min()
        ties = np.flatnonzero(costs <= cost[end] + 1e-9 * max(1.0, squares[n]))
        shifts[end] = min((shifts[s] + ((s,) if s else ()) for s in ties.tolist()), key=lambda cuts: (len(cuts), cuts))
    return shifts[n]


def junior_activity_shifts(calls: DataFrame) -> DataFrame:
    """Lasting changes of a junior's calls per day: ``jnr_sm_id, shift_date, calls_before, calls_after``.

    Calls are first counted by junior and day, so a junior's series has one
    value for each day of the calendar and fits into one task.
    """
    dated = calls.where(F.col("jnr_sm_id").isNotNull() & F.col("call_done_date").isNotNull()).select("jnr_sm_id", "call_done_date", "call_id")
    daily = spread(dated, calls, "jnr_sm_id", "call_done_date").distinct().groupBy("jnr_sm_id", "call_done_date").agg(
        F.count("call_id").alias("calls"))

    def shifts(days: pd.DataFrame) -> pd.DataFrame:
        at = pd.to_datetime(days["call_done_date"])
        y = np.zeros((at.max() - at.min()).days + 1)
        y[(at - at.min()).dt.days] = days["calls"]
        cuts = find_shifts(y)
        means = [part.mean() for part in np.split(y, cuts)]
        return pd.DataFrame({"jnr_sm_id": days["jnr_sm_id"].iloc[0], "shift_date": pd.Series([(at.min() + pd.Timedelta(days=c)).date() for c in cuts], dtype=object),
                             "calls_before": means[:-1], "calls_after": means[1:]})

    return daily.groupBy("jnr_sm_id").applyInPandas(shifts, "jnr_sm_id string, shift_date date, calls_before double, calls_after double")
