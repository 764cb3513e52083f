import pandas as pd
import pytest

from reelhouse.plans import reports
from reelhouse.plans.inputs import Inputs


@pytest.fixture(scope="module")
def fact(spark, odd_dir):
    rows = reports.fact_rows(Inputs(spark, odd_dir)).select("user_id", "device", "month").toPandas()
    return rows.assign(month=pd.PeriodIndex(pd.to_datetime(rows.month), freq="M"))


def test_device_share_by_month(spark, odd_dir, fact):
    counts = fact.groupby(["month", "device"]).size()
    shares = counts / counts.groupby("month").transform("sum")
    got = {(pd.Period(r.month, "M"), r.device): (r.reviews, r.share) for r in reports.device_share_by_month(spark, odd_dir).collect()}
    assert got == {k: (counts[k], pytest.approx(shares[k])) for k in counts.index}


def test_author_retention(spark, odd_dir, fact):
    months = {user: set(rows) for user, rows in fact.dropna().groupby("user_id").month}
    expected = {}
    for seen in months.values():
        for month in seen:
            key = min(seen), (month - min(seen)).n
            expected[key] = expected.get(key, 0) + 1
    got = reports.author_retention(spark, odd_dir).collect()
    assert {(pd.Period(r.cohort_month, "M"), r.months_since): r.active for r in got} == expected
    assert all(r.authors == expected[pd.Period(r.cohort_month, "M"), 0] and r.retention == r.active / r.authors for r in got)
