import datetime as dt
import math
import os

import duckdb
import pytest

from reelhouse.plans import history, oracles, reports, reviews

QUERIES = {
    "score_reviews": reviews.score_reviews,
    "user_review_stats": reports.user_review_stats,
    "top_reviewers": reports.top_reviewers,
    "hot_user_share": reports.hot_user_share,
    "duplicate_versions": reports.duplicate_versions,
    "review_quality_by_batch": reports.review_quality_by_batch,
    "reviews_without_logs": reports.reviews_without_logs,
    "logs_without_reviews": reports.logs_without_reviews,
    "retain_recent_batches": reports.retain_recent_batches,
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, odd_dir, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("movie_reviews", "review_logs", "review_labels", "stop_words"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(odd_dir, table)}.parquet')")
    expected = con.execute(oracles.BY_QUERY[name]).fetchall()
    got = QUERIES[name](spark, odd_dir).collect()
    assert _bag(got) == _bag(expected)


def test_latest_reviews_against_sql(spark, odd_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    path = os.path.join(odd_dir, "movie_reviews.parquet")
    expected = con.execute(f"""
        SELECT id_review, arg_max_null(cid, arrived_at), arg_max_null(review_str, arrived_at), arg_max_null(batch_date, arrived_at),
               max(arrived_at), count(DISTINCT arrived_at), count(*)
        FROM read_parquet('{path}') WHERE id_review IS NOT NULL GROUP BY id_review""").fetchall()
    assert _bag(history.latest_reviews(spark, odd_dir).collect()) == _bag(expected)
