import datetime as dt

from pyspark.sql import functions as F

from reelhouse.functions.dates import parse_log_date, season
from reelhouse.functions.mapping import browser_for_os
from reelhouse.operators.keys import dense_keys, index_rows


def test_parse_log_date(spark):
    texts = ["04-25-2021", "4-5-2021", "2021-04-25", "02-30-2021", "", None, "13-01-2021", "12-31-2023"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_log_date("t")).collect()]
    assert got == [dt.date(2021, 4, 25), None, None, None, None, None, None, dt.date(2023, 12, 31)]


def test_season_boundaries(spark):
    days = []
    for month in range(1, 13):
        days.append(dt.date(2022, month, 1))
        days.append((dt.date(2022, month % 12 + 1, 1) - dt.timedelta(days=1)) if month < 12 else dt.date(2022, 12, 31))
    df = spark.createDataFrame([(d,) for d in days] + [(None,)], "d date")
    got = [r[0] for r in df.select(season("d")).collect()]
    expected = {12: "Winter", 1: "Winter", 2: "Winter", 3: "Spring", 4: "Spring", 5: "Spring",
                6: "Summer", 7: "Summer", 8: "Summer", 9: "Fall", 10: "Fall", 11: "Fall"}
    assert got == [expected[d.month] for d in days] + ["Fall"]


def test_browser_mapping_is_exact(spark):
    systems = ["Google Android", "Apple iOS", "Apple MacOS", "Linux", "Microsoft Windows", "linux", "Apple IOS",
               "Microsoft  Windows", "FreeBSD", None]
    df = spark.createDataFrame([(s,) for s in systems], "os string")
    got = [r[0] for r in df.select(browser_for_os("os")).collect()]
    assert got == ["Google Chrome", "Safari", "Safari", "Firefox", "Edge", None, None, None, None, None]


def test_index_rows_is_dense_and_partition_independent(spark):
    base = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    one = index_rows(base.repartition(1), ["k"], "ix").orderBy("k").collect()
    seven = index_rows(base.repartition(7), ["k"], "ix").orderBy("k").collect()
    assert [r.ix for r in one] == list(range(5000))
    assert [tuple(r) for r in one] == [tuple(r) for r in seven]


def test_dense_keys_null_first(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("b",), ("B",)], "v string")
    got = [tuple(r) for r in dense_keys(df, ["v"], "id_v").orderBy("id_v").collect()]
    assert got == [(0, None), (1, "B"), (2, "a"), (3, "b")]
