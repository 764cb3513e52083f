import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse.operators.upsert import StoredTable
from reelhouse.plans import history, logs, reviews
from reelhouse.schemas import RAW_LOGS, RAW_REVIEWS, STOP_WORDS
from reelhouse.session import work_dir
from reelhouse.streaming import fact, jobs

T0 = dt.datetime(2022, 3, 1, 8, 0, 0)


def _log(os_name, day="03-01-2022", device="Mobile", location="Fox &amp; Hollow"):
    return (f"<reviewlog><log><logDate>{day}</logDate><device>{device}</device><location>{location}</location>"
            f"<os>{os_name}</os><phoneNumber>555-0100</phoneNumber></log></reviewlog>")


# Made-up deliveries: repeats, a correction that flips the score, a log re-sent with a new
# system, a broken log, a log without review and a log that arrives weeks late.
REVIEWS = [
    (1, 10, "good film", T0), (1, 10, "good film", T0), (2, 11, "bad", T0 + dt.timedelta(hours=1)),
    (3, 12, "fine", T0 + dt.timedelta(days=1)), (1, 10, "not so good.", T0 + dt.timedelta(days=40)),
    (None, 13, "good", T0), (4, None, "GOOD", T0 + dt.timedelta(days=41)),
]
LOGS = [
    (1, _log("Linux"), T0 + dt.timedelta(hours=2)), (2, _log("FreeBSD"), T0 + dt.timedelta(hours=3)),
    (2, _log("Apple iOS"), T0 + dt.timedelta(days=39)), (3, "<reviewlog><log><os>Linux</OS></log></reviewlog>", T0),
    (9, _log("Linux"), T0), (4, _log("Microsoft Windows", day="01-02-2022"), T0 + dt.timedelta(days=41)),
    (3, _log("Linux", device="Tablet"), T0 + dt.timedelta(days=1, hours=1)),
]


@pytest.fixture(scope="module")
def setup(spark):
    root = work_dir(spark, "stream-test")
    review_rows = [(i, c, t, a.date(), a) for i, c, t, a in REVIEWS]
    log_rows = [(i, x, a.date(), a) for i, x, a in LOGS]
    tables = f"{root}/tables"
    spark.createDataFrame(review_rows, RAW_REVIEWS).write.parquet(f"{tables}/movie_reviews.parquet")
    spark.createDataFrame(log_rows, RAW_LOGS).write.parquet(f"{tables}/review_logs.parquet")
    spark.createDataFrame([("the", "en")], STOP_WORDS).write.parquet(f"{tables}/stop_words.parquet")
    spark.createDataFrame([], "id_review long, annotator string, sentiment int, labelled_at timestamp").write.parquet(
        f"{tables}/review_labels.parquet")
    return root, tables, review_rows, log_rows


def _land(spark, rows, schema, folder, month_filter):
    chunk = [r for r in rows if month_filter(r[-1])]
    spark.createDataFrame(chunk, schema).coalesce(1).write.mode("errorifexists").parquet(folder)


def _two_legs(spark, root, setup_rows, start):
    """Land March drops, run; land April drops, run again from the same checkpoint."""
    _, _, review_rows, log_rows = setup_rows
    for leg, keep in enumerate((lambda a: a.month == 3, lambda a: a.month != 3)):
        _land(spark, review_rows, RAW_REVIEWS, f"{root}/reviews/drop-{leg}", keep)
        _land(spark, log_rows, RAW_LOGS, f"{root}/logs/drop-{leg}", keep)
        for query in start(root):
            jobs.run(query)


def _bag_equal(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stateless_streams_equal_batch_jobs(spark, setup):
    base, tables, *_ = setup
    root = f"{base}/stateless"
    _two_legs(spark, root, setup, lambda r: [
        jobs.extract_logs_stream(spark, f"{r}/logs", f"{r}/logs-out", f"{r}/ck-logs", 1),
        jobs.score_reviews_stream(spark, f"{r}/reviews", ["the"], f"{r}/reviews-out", f"{r}/ck-reviews", 1)])
    staged = spark.read.parquet(f"{root}/logs-out").where(F.col("outcome") == "staged").select(
        "log_id", "log_date", "device", "location", "os", "phone_number")
    assert _bag_equal(staged, logs.extract_review_logs(spark, tables))
    assert spark.read.parquet(f"{root}/logs-out").where(F.col("outcome") == "quarantined").count() == 1
    scored = spark.read.parquet(f"{root}/reviews-out").select("user_id", "positive_review", "review_id")
    assert _bag_equal(scored, reviews.score_reviews(spark, tables))


def test_dedup_keeps_first_arrival(spark, setup):
    base, *_ = setup
    root = f"{base}/dedup"
    _two_legs(spark, root, setup, lambda r: [jobs.dedup_reviews_stream(spark, f"{r}/reviews", f"{r}/out", f"{r}/ck", 1)])
    got = {r.id_review: r.review_str for r in spark.read.schema(RAW_REVIEWS).parquet(f"{root}/out").collect()}
    assert got == {1: "good film", 2: "bad", 3: "fine", 4: "GOOD"}


def test_join_and_counts(spark, setup):
    base, *_ = setup
    root = f"{base}/join"
    _two_legs(spark, root, setup, lambda r: [
        jobs.join_reviews_logs_stream(spark, f"{r}/reviews", f"{r}/logs", ["the"], f"{r}/pairs", f"{r}/ck-j",
                                      max_files_per_trigger=1),
        jobs.daily_log_counts_stream(spark, f"{r}/logs", f"{r}/counts", f"{r}/ck-c", max_files_per_trigger=1)])
    pairs = sorted((r.review_id, r.os) for r in spark.read.parquet(f"{root}/pairs").collect())
    # Review 1 pairs with its Linux log (2 copies x 1 log); review 2 with FreeBSD; 3 with the Tablet log;
    # 4 with its log; the later correction of 1 and the re-sent log of 2 are 39-40 days away.
    assert pairs == [(1, "Linux"), (1, "Linux"), (2, "FreeBSD"), (3, "Linux"), (4, "Microsoft Windows")]
    counts = {r.log_date: r.ids for r in spark.read.parquet(f"{root}/counts").collect()}
    # The log of 01-02-2022 arrived weeks late and is not counted; id 2's re-sent log arrived 39 days late.
    assert counts == {dt.date(2022, 3, 1): 4}


def test_join_leaves_behind_only_what_may_still_find_a_partner(spark):
    root = work_dir(spark, "join-state")

    def day(n):
        return T0 + dt.timedelta(days=n)

    # Made-up deliveries. The log of review 1 comes when its three days are long over.
    drops = [([(1, day(0)), (2, day(10))], [(7, day(10))]), ([(3, day(12))], [(2, day(12)), (1, day(1)), (3, day(12))])]
    for leg, (reviews_now, logs_now) in enumerate(drops):
        spark.createDataFrame([(i, 10, "good", a.date(), a) for i, a in reviews_now], RAW_REVIEWS).write.parquet(f"{root}/reviews/drop-{leg}")
        spark.createDataFrame([(i, _log("Linux"), a.date(), a) for i, a in logs_now], RAW_LOGS).write.parquet(f"{root}/logs/drop-{leg}")
        jobs.run(jobs.join_reviews_logs_stream(spark, f"{root}/reviews", f"{root}/logs", ["the"], f"{root}/pairs", f"{root}/checkpoint"))
    pairs = spark.read.parquet(f"{root}/pairs").select("review_id", "review_arrived_at", "log_arrived_at").collect()
    assert sorted(tuple(p) for p in pairs) == [(2, day(10), day(12)), (3, day(12), day(12))]
    held = spark.read.parquet(f"{root}/checkpoint/deliveries/1").where("not is_new")
    assert sorted(r.id for r in held.collect()) == [2, 7]


def test_state_has_no_more_parts_than_task_slots(spark, setup):
    base, *_ = setup
    slots, key = spark.sparkContext.defaultParallelism, "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(slots + 5))
    try:
        _two_legs(spark, f"{base}/parts", setup, lambda r: [jobs.daily_log_counts_stream(spark, f"{r}/logs", f"{r}/counts", f"{r}/checkpoint")])
        assert spark.conf.get(key) == str(slots + 5)
    finally:
        spark.conf.set(key, before)
    parts = spark.read.format("statestore").load(f"{base}/parts/checkpoint").select("partition_id")
    assert parts.rdd.getNumPartitions() <= slots
    assert {r.ids for r in spark.read.parquet(f"{base}/parts/counts").collect()} == {4}


@pytest.mark.parametrize("fold_every", [1, 50])
def test_streamed_fact_equals_merged_fact(spark, setup, fold_every):
    base, tables, *_ = setup
    root = f"{base}/fact-{fold_every}"
    _two_legs(spark, root, setup, lambda r: jobs.upsert_fact_stream(
        spark, f"{r}/reviews", f"{r}/logs", ["the"], f"{r}/state", f"{r}/ck", 1, fold_every=fold_every))
    got = fact.current_fact(spark, f"{root}/state/changes", f"{root}/state/members")
    merged = history.merge_fact_by_review(spark, tables)
    cols = ["review_id", "log_date", "review_score"]
    assert _bag_equal(got.select(*cols), merged.select(*cols))
    assert {r.review_id: r.review_score for r in got.collect()} == {1: 0, 2: 0, 3: 0, 4: 1}
    keys = {(r.dimension, r.value): r.member_key for r in StoredTable(spark, f"{root}/state/members").read().collect()}
    # In order of first arrival; review 9's log and review 3's broken one came first.
    assert [keys["os", name] for name in ("Linux", "FreeBSD", "Apple iOS", "Microsoft Windows")] == [0, 1, 2, 3]
    assert [keys["device", name] for name in ("Mobile", "Tablet")] == [0, 1]
    assert {r.review_id: r.os_key for r in got.collect()} == {1: 0, 2: 2, 3: 0, 4: 3}


def test_changes_are_folded_and_may_come_again(spark):
    def changes(*rows):
        return spark.createDataFrame([(i, (T0, score), None, 0) for i, score in rows], fact.CHANGES).drop("batch")

    def found():
        return {r.review_id: r.review.score for r in log.latest().collect()}

    log = fact.ChangeLog(spark, work_dir(spark, "changes"), fold_every=2)
    assert found() == {}
    log.save(changes((1, 0), (2, 0)), 0)
    log.save(changes((1, 1)), 1)
    log.save(changes(), 2)
    log.save(changes(), 3)
    log.save(changes((2, 1), (3, 0)), 4)
    assert found() == {1: 1, 2: 1, 3: 0}
    assert log.table.read().count() == 2
    read = {f.split("/changes-")[1].split("/")[1] for f in log.latest().inputFiles()}
    assert read == {"folded", "recent"} and not any("/recent/0/" in f or "/recent/1/" in f for f in log.latest().inputFiles())
    log.save(changes((2, 1), (3, 0)), 4)
    log.save(changes((3, 1)), 5)
    log.save(changes((3, 1)), 5)
    assert found() == {1: 1, 2: 1, 3: 1}
