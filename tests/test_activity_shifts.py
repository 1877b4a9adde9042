"""Lasting changes of daily call numbers, against all ways to cut a series and on made-up juniors."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from leadflow.plans import activity
from leadflow.sources.tables import CALLS_SCHEMA


@pytest.mark.parametrize("seed", range(12))
def test_shifts_equal_the_best_of_all_cuts(seed):
    rng = random.Random(seed)
    y = np.array([rng.randrange(3) + 4 * (seed % 3) * (i > 9) for i in range(15)], float)
    price = 3 * np.mean(np.diff(y) ** 2) / 2 * math.log(len(y))
    ways = [c for k in range(4) for c in itertools.combinations(range(1, 15), k) if all(b - a >= 4 for a, b in itertools.pairwise([0, *c, 15]))]
    cost = lambda c: sum(((p - p.mean()) ** 2).sum() for p in np.split(y, c)) + price * len(c)
    assert activity.find_shifts(y, 4) == min(ways, key=lambda c: (round(cost(c), 6), len(c), c))


def test_planted_shifts_are_found_and_none_in_flat_series(spark):
    rng, rows = random.Random(2), []
    for junior, level in (("grows", lambda n: 3 if n < 60 else 9), ("flat", lambda n: 5), ("short", lambda n: 0 if n < 27 else 9), (None, lambda n: n)):
        for n in range(55 if junior == "short" else 150):
            for _ in range(max(0, level(n) + (rng.randrange(3) - 1 if junior == "grows" else 0)) or (n == 0)):
                rows += [(len(rows), 1, junior, "lead", "successful", "callback", dt.date(2024, 1, 1) + dt.timedelta(n), None)] * rng.choice((1, 2))
    got = activity.junior_activity_shifts(spark.createDataFrame(rows, CALLS_SCHEMA)).collect()
    assert [(r.jnr_sm_id, r.shift_date) for r in got] == [("grows", dt.date(2024, 3, 1))]
    assert got[0].calls_before == pytest.approx(3, abs=0.3) and got[0].calls_after == pytest.approx(9, abs=0.3)
    assert activity.junior_activity_shifts(spark.createDataFrame([], CALLS_SCHEMA)).count() == 0
