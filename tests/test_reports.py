import datetime as dt

import pandas as pd
import pytest

from reelhouse.plans import reports
from reelhouse.plans.enrich import enriched_from_raw
from reelhouse.plans.inputs import Inputs


@pytest.fixture(scope="module")
def enriched(spark, odd_dir):
    return enriched_from_raw(Inputs(spark, odd_dir)).toPandas()


@pytest.fixture(scope="module")
def fact(enriched):
    rows = enriched.dropna(subset=["log_date", "device", "location", "os", "browser"]).copy()
    rows["month"] = rows.log_date.map(lambda d: d.replace(day=1))
    rows["season"] = rows.log_date.map(lambda d: {12: "Winter", 1: "Winter", 2: "Winter", 3: "Spring", 4: "Spring",
                                                  5: "Spring", 6: "Summer", 7: "Summer", 8: "Summer"}.get(d.month, "Fall"))
    return rows


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_location_shares(spark, odd_dir, fact):
    g = fact.groupby("location").positive_review.agg(["count", "sum"])
    expected = sorted((loc, int(c), int(s)) for loc, (c, s) in g.iterrows())
    assert _rows(reports.positive_share_by_location(spark, odd_dir), ["location", "reviews", "positives"]) == expected


def test_rolling_seven_days(spark, odd_dir, fact):
    daily = fact.groupby(["location", "log_date"]).positive_review.agg(["count", "sum"]).reset_index()
    expected = []
    for _, r in daily.iterrows():
        window = daily[(daily.location == r.location) & (daily.log_date <= r.log_date)
                       & (daily.log_date >= r.log_date - dt.timedelta(days=6))]
        expected.append((r.location, r.log_date, int(window["count"].sum()), int(window["sum"].sum())))
    got = _rows(reports.rolling_7day_positive_share(spark, odd_dir), ["location", "log_date", "reviews_7d", "positives_7d"])
    assert got == sorted(expected)


def test_monthly_rank_and_trend(spark, odd_dir, fact):
    monthly = fact.groupby(["month", "location"]).size().reset_index(name="reviews")
    monthly["rank"] = monthly.groupby("month").reviews.rank(method="dense", ascending=False).astype(int)
    expected = sorted(tuple(x) for x in monthly[["month", "location", "reviews", "rank"]].itertuples(index=False))
    assert _rows(reports.location_monthly_rank(spark, odd_dir), ["month", "location", "reviews", "rank"]) == expected
    m = fact.groupby("month").positive_review.agg(["count", "sum"]).sort_index()
    share = m["sum"] / m["count"]
    got = {r.month: r for r in reports.monthly_positive_trend(spark, odd_dir).collect()}
    for i, month in enumerate(m.index):
        assert got[month].reviews == m.loc[month, "count"]
        change = None if i == 0 else share.iloc[i] - share.iloc[i - 1]
        assert (got[month].share_change is None) if change is None else abs(got[month].share_change - change) < 1e-12
    yoy = {r.month: r for r in reports.year_over_year_month(spark, odd_dir).collect()}
    for month in m.index:
        earlier = month.replace(year=month.year - 1)
        if earlier in m.index:
            assert yoy[month].prev_year_reviews == m.loc[earlier, "count"]
        else:
            assert yoy[month].prev_year_reviews is None and yoy[month].reviews_growth is None


def test_cube_totals(spark, odd_dir, fact):
    cube = reports.cube_positive_by_dims(spark, odd_dir).toPandas()
    total = cube[cube.year.isna() & cube.season.isna() & cube.browser.isna()]
    assert int(total.reviews.iloc[0]) == len(fact) and int(total.positives.iloc[0]) == int(fact.positive_review.sum())
    by_browser = cube[cube.year.isna() & cube.season.isna() & cube.browser.notna()].set_index("browser").reviews
    assert by_browser.to_dict() == fact.groupby("browser").size().to_dict()
    fact = fact.assign(year=fact.log_date.map(lambda d: d.year))
    full = cube.dropna(subset=["year", "season", "browser"])
    assert len(full) == fact.groupby(["year", "season", "browser"]).ngroups


def test_drop_reasons_partition_rows(spark, odd_dir, enriched, fact):
    got = {r.reason: r.rows for r in reports.fact_drop_reasons(spark, odd_dir).collect()}
    assert sum(got.values()) == len(enriched) and got["kept"] == len(fact)


def test_quality_counts_add_up(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    logs = reports.log_quality_by_batch(spark, odd_dir).toPandas()
    assert logs["rows"].sum() == inputs.logs.count()
    from reelhouse.plans.logs import log_rejects

    assert logs["rejected"].sum() == log_rejects(spark, odd_dir).count()
    revs = reports.review_quality_by_batch(spark, odd_dir).toPandas()
    assert revs["rows"].sum() == inputs.reviews.count()
    raw = inputs.reviews.toPandas()
    assert revs["null_id"].sum() == raw.id_review.isna().sum()
    assert revs["repeats"].sum() == len(raw) - len(raw.drop_duplicates())


def test_top_lists(spark, odd_dir, fact):
    shares = fact.groupby("location").positive_review.agg(["count", "sum"])
    shares = shares[shares["count"] >= 20].assign(share=lambda d: d["sum"] / d["count"]).reset_index()
    shares = shares.sort_values(["share", "count", "location"], ascending=[False, False, True]).head(5)
    got = [(r.rank, r.location) for r in reports.top_locations_by_positive_share(spark, odd_dir).collect()]
    assert sorted(got) == list(enumerate(shares.location, start=1))
    assert pd.notna(shares.share).all()
