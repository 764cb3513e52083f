import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from reelhouse.plans.enrich import JoinedHistory, enrich_reviews
from reelhouse.plans.inputs import Inputs
from reelhouse.session import work_dir
from reelhouse.sources.bucketed import BucketedStaging


@pytest.fixture(scope="module")
def dataset(spark):
    name = f"history_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{work_dir(spark, name)}'")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_is_joined_without_a_shuffle(spark, odd_dir, dataset):
    inputs, history = Inputs(spark, odd_dir), JoinedHistory(spark, dataset, buckets=4)
    newest = F.lit(inputs.reviews.agg(F.max("batch_date")).first()[0])
    history.stage(inputs, F.col("batch_date") < newest)
    for _ in range(2):
        history.stage(inputs, F.col("batch_date") >= newest)
    got, expected = history.enriched(), enrich_reviews(spark, odd_dir)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "Exchange" in _plan(enrich_reviews(spark, odd_dir))
        assert "Exchange" not in _plan(history.enriched())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_only_named_dates_are_replaced(spark, dataset):
    def rows(*values):
        return spark.createDataFrame([(i, v, dt.date.fromisoformat(d)) for i, v, d in values], "id long, value string, batch_date date")

    def found():
        return sorted((str(r.batch_date), r.value) for r in table.read().collect())

    table = BucketedStaging(spark, f"{dataset}.made_up", "id", buckets=3)
    table.replace(rows((1, "a", "2022-01-05"), (None, "b", "2022-01-05"), (1, "c", "2022-01-06"), (2, "d", "2022-02-01")))
    table.replace(rows((3, "e", "2022-01-05"), (3, "e", "2022-01-05")))
    assert found() == [("2022-01-05", "e"), ("2022-01-05", "e"), ("2022-01-06", "c"), ("2022-02-01", "d")]
    table.replace(rows(), dates=["2022-02-01", "2022-01-06"])
    assert found() == [("2022-01-05", "e"), ("2022-01-05", "e")]
    table.replace(rows((4, "f", "2022-02-01")))
    assert found()[-1] == ("2022-02-01", "f")
    assert table.read().columns == ["id", "value", "batch_date"]
