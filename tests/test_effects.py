"""How long leads stay open and what a demo adds, on hand-worked and made-up leads."""

import datetime as dt
import random

import pytest

from leadflow.plans import effects
from leadflow.sources.tables import CALLS_SCHEMA, DEMOS_SCHEMA, LEADS_SCHEMA

START = dt.date(2023, 1, 1)


def day(n: int) -> dt.date:
    return START + dt.timedelta(n)


def moment(n: int) -> dt.datetime:
    return dt.datetime(2023, 1, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(n)


def lead(i, registered=0, source="ads", updated=None, gender="other", education="school", age=20):
    return (i, age, gender, "Avon", education, "business", source, moment(registered), moment(registered if updated is None else updated))


def call(i, n, reason="successful_conversion", status="successful"):
    return (i * 1000 + n if i else n, i, "J1", "conversion", status, reason, day(n), moment(n))


def test_survival_of_hand_worked_leads(spark):
    """Five ads leads: one converts on day 2, one on day 4, the others are open when the log ends on day 10."""
    leads = [lead(1), lead(1), lead(2), lead(3), lead(4, 7), lead(5, 9), lead(6, source=None), lead(7, 5, "old"), lead(7, 5, "new", updated=6), lead(None), lead(8, 3, "late")]
    calls = [call(1, 2), call(1, 2), call(1, 9), call(2, 4), call(6, 0), call(7, 10), call(8, 1), call(99, 3), call(3, 5, status="unsuccessful"), call(None, 10, "callback")]
    got = effects.conversion_survival(spark.createDataFrame(leads, LEADS_SCHEMA), spark.createDataFrame(calls, CALLS_SCHEMA)).collect()
    # Leads 4 and 5 are watched for 3 and 1 days, so four are at risk on day 2 and two on day 4.
    assert {(r.lead_gen_source, r.days): (r.at_risk, r.converted, round(r.open_share, 9)) for r in got} == {
        ("ads", 2): (4, 1, 0.75), ("ads", 4): (2, 1, 0.375), (None, 0): (1, 1, 0.0), ("new", 5): (1, 1, 0.0), ("late", 0): (1, 1, 0.0)}


@pytest.fixture(scope="module")
def course(spark):
    """Made-up leads: graduates like demos and convert more often anyway; a demo adds 20 points to everyone."""
    rng = random.Random(5)
    leads, demos, calls = [], [], [call(None, 200, "callback")]
    for i in range(1, 12_001):
        graduate, female = rng.random() < 0.5, rng.random() < 0.4
        leads.append(lead(i, gender="female" if female else None, education="graduate" if graduate else "school", age=40 if female else 20 + 10 * (i % 2)))
        watches = rng.random() < (0.8 if graduate else 0.2)
        if watches:
            demos += [(i, day(3), "en", 50)] * 2
        if rng.random() < (0.5 if graduate else 0.1) + 0.2 * watches:
            calls.append(call(i, 30))
    return spark.createDataFrame(leads, LEADS_SCHEMA), spark.createDataFrame(demos, DEMOS_SCHEMA), spark.createDataFrame(calls, CALLS_SCHEMA)


def shares(rows):
    return {(r.attribute, r.value): tuple(r)[2:] for r in rows.collect()}


def test_demo_effect_is_recovered(course):
    got = shares(effects.demo_effect(*course))
    viewers, others, weighted_viewers, weighted_others = got["converted", "true"]
    assert viewers - others > 0.4 and abs(weighted_viewers - weighted_others - 0.2) < 0.03
    assert got["current_education", "graduate"][0] > 0.75
    for (attribute, _), row in got.items():
        assert attribute == "converted" or abs(row[2] - row[3]) < 0.02
    assert set(a for a, _ in got) == {*effects.ATTRIBUTES, "converted"} and ("gender", None) in got


def test_many_groups_give_the_same_effect(course, monkeypatch):
    """Above the bound the regression runs in Spark."""
    want = shares(effects.demo_effect(*course))
    monkeypatch.setattr(effects, "DRIVER_GROUPS", 0)
    got = shares(effects.demo_effect(*course))
    assert got.keys() == want.keys() and all(x == pytest.approx(y, abs=1e-5) for k in got for x, y in zip(got[k], want[k]))


def test_who_counts_for_the_demo_effect(spark):
    """The 90 days must be over, the first fortnight without a conversion, and the demo within it."""
    leads = [lead(1), lead(2), lead(3), lead(4), lead(5, 12), lead(6, 11)]
    demos = [(1, day(13), "en", 1), (2, day(14), "en", 1), (3, day(0), "en", 1), (None, day(1), "en", 1), (6, day(11), "en", None)]
    calls = [call(1, 14), call(2, 89), call(3, 13), call(4, 90), call(None, 100)]
    groups = effects.demo_groups(spark.createDataFrame(leads, LEADS_SCHEMA), spark.createDataFrame(demos, DEMOS_SCHEMA), spark.createDataFrame(calls, CALLS_SCHEMA))
    assert [tuple(r)[5:] for r in groups.collect()] == [(2, 2, 1, 1)]
    nobody = effects.demo_effect(spark.createDataFrame([], LEADS_SCHEMA), spark.createDataFrame(demos, DEMOS_SCHEMA), spark.createDataFrame(calls, CALLS_SCHEMA))
    assert [tuple(r) for r in nobody.collect()] == [("converted", "true", None, None, None, None)]
