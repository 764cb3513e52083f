"""Stored tables that batches bring up to date, and joins that split a dominant key."""

import datetime as dt

from pyspark.sql import functions as F

from reelhouse.operators.upsert import StoredTable
from reelhouse.plans import history, sequence
from reelhouse.session import work_dir

REVIEWS = "id_review long, cid long, review_str string, batch_date date, arrived_at timestamp"
LOGS = "id_review long, log string, batch_date date, arrived_at timestamp"
DAYS = [dt.date(2023, 1, d) for d in (1, 2, 3)]


def _review(i, text, day):
    return i, 7, text, DAYS[day], dt.datetime.combine(DAYS[day], dt.time(i))


def _log(i, os, day, place="Oslo"):
    # A made-up activity log.
    log = f"<reviewlog><log><logDate>01-01-2023</logDate><device>Mobile</device><location>{place}</location><os>{os}</os></log></reviewlog>"
    return i, log, DAYS[day], dt.datetime.combine(DAYS[day], dt.time(i))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_fact_follows_batches(spark):
    tables = history.CurrentTables(spark, work_dir(spark, "test-current"))

    def load(reviews, logs):
        parsed = history._parsed(spark.createDataFrame(logs, LOGS))
        return _rows(tables.merge_fact(spark.createDataFrame(reviews, REVIEWS), parsed, []))

    day = DAYS[0]
    first = load([_review(1, "good", 0), _review(2, "bad", 0)], [_log(1, "Linux", 0), _log(2, "Linux", 0), _log(3, "Apple iOS", 0)])
    # Keys follow the value order inside a batch: Apple iOS 0, Linux 1.
    assert [r[:2] + (r[3], r[5]) for r in first] == [(1, day, 1, 1), (2, day, 1, 0)]
    batch = [_review(2, "now good", 1), _review(3, "good", 1)], [_log(1, "Unheard Of", 1), _log(4, "Apple MacOS", 1, "Bergen")]
    second = load(*batch)
    # Review 1 is incomplete now and goes; review 2 is corrected; review 3 meets its earlier log.
    assert [(r[0], r[3], r[5]) for r in second] == [(2, 1, 1), (3, 0, 1)]
    assert load(*batch) == second
    members = {(r.dimension, r.value): r.member_key for r in tables.members.read().collect()}
    assert members["os", "Apple iOS"] == 0 and members["os", "Linux"] == 1 and members["location", "Oslo"] == 0
    assert members["os", "Apple MacOS"] == 2 and members["os", "Unheard Of"] == 3 and members["location", "Bergen"] == 1
    assert load([], []) == second


def test_failed_change_leaves_table(spark):
    table = StoredTable(spark, work_dir(spark, "test-stored"), ["id"], buckets=4)
    assert table.read() is None
    table.change(spark.range(3), lambda old: spark.range(3))
    try:
        table.change(spark.range(3), lambda old: old.select(F.raise_error(F.lit("stop")).cast("long").alias("id")))
    except Exception as error:
        assert "stop" in str(error)
    assert table.read().count() == 3
    assert table.change(spark.range(1), lambda old: old.where("id > 0")).count() == 2
    assert table.change(table.read(), lambda old: old.limit(0)).count() == 0
    assert _rows(table.append(spark.range(7, 9))) == [(7,), (8,)]


def test_small_batch_leaves_other_files(spark):
    tables = history.CurrentTables(spark, work_dir(spark, "test-buckets"), buckets=16)
    first = spark.createDataFrame([_review(i % 24, "good", 0)[1:] + (i,) for i in range(400)],
                                  "cid long, review_str string, batch_date date, arrived_at timestamp, id_review long")
    tables.merge_reviews(first)
    before = set(tables.reviews.read().inputFiles())
    assert len(before) == 16
    batch = spark.createDataFrame([_review(3, "better", 1), _review(4, "worse", 1)], REVIEWS)
    merged = tables.merge_reviews(batch)
    after = set(tables.reviews.read().inputFiles())
    assert 14 <= len(before & after) < 16 and len(after) == 16
    assert merged.count() == 400
    assert {r.id_review: (r.review_str, r.versions) for r in merged.where("id_review in (3, 4, 5)").collect()} == {3: ("better", 2), 4: ("worse", 2), 5: ("good", 1)}
    members = tables.merge_members(history._parsed(spark.createDataFrame([_log(1, "Linux", 0)], LOGS)))
    files = set(members.inputFiles())
    assert files <= set(tables.merge_members(history._parsed(spark.createDataFrame([_log(1, "Apple iOS", 1)], LOGS))).inputFiles())


def test_sequence_splits_dominant_group(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = spark.range(60_000).select(F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id")).alias("user"), F.col("id").alias("at"))
        got = sequence.sequence_within(rows, "user", ["at"], ["at"])
        got.collect()
        assert "skew=true" in got._jdf.queryExecution().executedPlan().toString()
        assert got.where("user = 1").agg(F.max("seq")).first()[0] == rows.where("user = 1").count()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
