"""Releases of the warehouse: all tables at once, earlier ones unchanged, failures without effect."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse.plans.enrich import ENRICHED_COLUMNS
from reelhouse.plans.releases import Releases, publish_warehouse_releases
from reelhouse.plans.warehouse import declared_tables
from reelhouse.schemas import WAREHOUSE_TABLES
from reelhouse.session import work_dir

ENRICHED = "user_id long, log_date date, location string, device string, os string, positive_review int, review_id long, browser string"


def _tables(spark, reviews):
    rows = [(7, dt.date(2023, 1, 1 + i % 3), "Oslo", "Mobile", "Linux", 1, i, "Firefox") for i in range(reviews)]
    return declared_tables(spark.createDataFrame(rows, ENRICHED).select(*ENRICHED_COLUMNS).checkpoint(eager=True))


def test_readers_see_whole_releases(spark):
    releases = Releases(spark, work_dir(spark, "test-releases"))
    with pytest.raises(ValueError, match="no release"):
        releases.read("dim_os")
    first, second = dt.date(2022, 12, 31), dt.date(2023, 12, 31)
    assert releases.publish(_tables(spark, 2), first) == 1
    assert releases.publish(_tables(spark, 5), second) == 2
    assert releases.publish(_tables(spark, 5), second) == 2 and releases.publish(_tables(spark, 2), first) == 1
    broken = _tables(spark, 9)
    fact = broken["fact_movie_analytics"]
    broken["fact_movie_analytics"] = fact.withColumn("review_score", F.raise_error(F.lit("stop")).cast(fact.schema["review_score"].dataType))
    with pytest.raises(Exception, match="stop"):
        releases.publish(broken, second)
    assert releases.read("dim_date").count() == 3 and releases.read("fact_movie_analytics").count() == 5
    assert releases.read("dim_date", 1).count() == 2 and releases.read("fact_movie_analytics", 1).count() == 2
    assert releases.all().count() == 2 * len(WAREHOUSE_TABLES)
    assert releases.publish(_tables(spark, 6), second) == 3
    with pytest.raises(ValueError, match="no release 4"):
        releases.read("dim_os", 4)


def test_yearly_releases_grow(spark, data_root):
    rows = publish_warehouse_releases(spark, f"{data_root}/sf0.001").collect()
    fact = sorted((r.release, r.as_of, r.row_count) for r in rows if r.table_name == "fact_movie_analytics")
    assert [f[0] for f in fact] == list(range(1, len(fact) + 1)) and all(a[1] < b[1] and a[2] <= b[2] for a, b in zip(fact, fact[1:]))
    assert len(rows) == len(fact) * len(WAREHOUSE_TABLES)
