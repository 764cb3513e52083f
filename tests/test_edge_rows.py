import datetime as dt

import pytest

from reelhouse.plans import enrich, history, logs
from reelhouse.schemas import RAW_LOGS, RAW_REVIEWS, STOP_WORDS
from reelhouse.session import work_dir

T0 = dt.datetime(2023, 5, 1, 12, 0, 0)


def _log(os_name):
    return f"<reviewlog><log><logDate>05-01-2023</logDate><device>Mobile</device><os>{os_name}</os></log></reviewlog>"


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up deliveries: an id reviewed twice and logged three times, NULL ids on both
    # sides, and a newest log that is broken so the previous well-formed one stays current.
    reviews = [(7, 1, "good", T0), (7, 1, "good", T0), (None, 2, "good", T0), (8, 3, "meh", T0)]
    logs_rows = [(7, _log("Linux"), T0), (7, _log("Linux"), T0), (7, _log("Apple iOS"), T0 + dt.timedelta(hours=1)),
                 (None, _log("Linux"), T0), (8, _log("Linux"), T0), (8, "<reviewlog><log><os>x</os>", T0 + dt.timedelta(days=1)),
                 (None, None, T0), (9, None, T0)]
    root = work_dir(spark, "edge-rows")
    spark.createDataFrame([(i, c, t, a.date(), a) for i, c, t, a in reviews], RAW_REVIEWS).write.parquet(
        f"{root}/movie_reviews.parquet")
    spark.createDataFrame([(i, x, a.date(), a) for i, x, a in logs_rows], RAW_LOGS).write.parquet(
        f"{root}/review_logs.parquet")
    spark.createDataFrame([("the", "en")], STOP_WORDS).write.parquet(f"{root}/stop_words.parquet")
    return root


def test_bag_join_multiplies_repeats(spark, tables):
    rows = enrich.join_reviews_logs(spark, tables)
    counts = {r.review_id: r["count"] for r in rows.groupBy("review_id").count().collect()}
    assert counts == {7: 2 * 3, 8: 1}


def test_latest_log_skips_broken_newest(spark, tables):
    latest = {r.id_review: r for r in history.latest_logs(spark, tables).collect()}
    assert latest[7].os == "Apple iOS" and latest[7].versions == 2
    assert latest[8].os == "Linux" and latest[8].versions == 1
    assert latest[9].os is None and None not in latest


def test_reject_reasons_in_order(spark, tables):
    reasons = sorted((r.id_review or 0, r.reason) for r in logs.log_rejects(spark, tables).collect())
    assert reasons == [(0, "null_id"), (0, "null_id"), (8, "malformed"), (9, "null_log")]


def test_enriched_uses_current_versions(spark, tables):
    rows = {r.review_id: r for r in enrich.enrich_reviews(spark, tables).collect()}
    assert set(rows) == {7, 8}
    assert rows[7].browser == "Safari" and rows[7].positive_review == 1
    assert rows[8].browser == "Firefox" and rows[8].positive_review == 0 and rows[8].location is None
    assert rows[7].log_date == dt.date(2023, 5, 1)
