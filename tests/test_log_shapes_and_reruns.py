"""Odd XML shapes, reruns of a date, and empty tables; all rows are made up for the tests."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from reelhouse.functions.xml import parse_logs
from reelhouse.plans import history, logs, reviews
from reelhouse.schemas import RAW_LOGS, RAW_REVIEWS, STOP_WORDS
from reelhouse.session import work_dir
from reelhouse.sources.sinks import append_staged

LOG = "<reviewlog><log><logDate>04-25-2021</logDate><os>Linux</os><device>Mobile</device><location>Rome</location></log></reviewlog>"
DAY, ARRIVED = dt.date(2021, 4, 26), dt.datetime(2021, 4, 26, 5)


def test_log_shapes(spark):
    shapes = {
        LOG + " " * 200_000: "ok",
        "\n" * 100_000 + LOG: "ok",
        "<!DOCTYPE reviewlog>" + LOG: "ok",
        LOG + "<!-- </reviewlog> -->\n": "ok",
        LOG + LOG: "malformed",
        LOG + "<other/>" + LOG: "malformed",
        LOG + "tail": "malformed",
        "": "malformed",
    }
    rows = spark.createDataFrame(list(enumerate(shapes)), "n int, log string")
    got = {r.n: r.log_status for r in parse_logs(rows).collect()}
    assert [got[i] for i in range(len(shapes))] == list(shapes.values())


class Tables:
    def __init__(self, spark, log_rows, review_rows):
        self.logs = spark.createDataFrame(log_rows, RAW_LOGS)
        self.reviews = spark.createDataFrame(review_rows, RAW_REVIEWS)
        self.stop_list = ["the"]


def test_rerun_takes_back_a_log_that_became_malformed(spark):
    layout = history.Layout(work_dir(spark, "rerun-test"))
    review = [(1, 7, "good", DAY, ARRIVED)]
    history.load_batch(spark, Tables(spark, [(1, LOG, DAY, ARRIVED)], review), layout, str(DAY))
    assert logs.read_log_staging(spark, layout.logs).count() == 1
    history.load_batch(spark, Tables(spark, [(1, LOG[:-3], DAY, ARRIVED)], review), layout, str(DAY))
    assert logs.read_log_staging(spark, layout.logs).count() == 0
    assert logs.log_quarantine(spark, layout.logs).count() == 1


def test_empty_tables_give_empty_results(spark):
    folder = work_dir(spark, "empty-tables")
    for name, schema in (("movie_reviews", RAW_REVIEWS), ("review_logs", RAW_LOGS), ("stop_words", STOP_WORDS)):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    assert reviews.score_reviews(spark, folder).count() == 0
    assert logs.extract_review_logs(spark, folder).count() == 0
    assert history.load_daily_batch(spark, folder).agg(F.count("*")).first()[0] == 6


def test_a_large_date_is_written_in_several_files(spark):
    folder = work_dir(spark, "large-date")
    day = F.when(F.col("id") < 900, F.lit(DAY)).when(F.col("id") < 950, F.lit(DAY) + F.expr("interval 1 day"))
    rows = spark.range(1000).withColumn("batch_date", day.cast("date")).withColumn("n", F.col("id"))
    append_staged(rows, folder, target_rows=100)
    back = spark.read.parquet(folder)
    assert back.select("id", "n").exceptAll(rows.select("id", "n")).count() == 0 and back.count() == 1000
    files = Counter(r.batch_date for r in back.select("batch_date", F.input_file_name()).distinct().collect())
    assert files[DAY] > 1 and files[None] == 1 and len(files) == 3
