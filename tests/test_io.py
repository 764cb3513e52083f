import datetime as dt

from pyspark.sql import functions as F

from reelhouse.plans import io
from reelhouse.plans.inputs import CsvInputs, Inputs
from reelhouse.plans.logs import staged_logs
from reelhouse.schemas import RAW_REVIEWS
from reelhouse.session import work_dir
from reelhouse.sources.sinks import retain_partitions, write_clustered, write_interleaved
from reelhouse.sources.text import read_csv_text, read_raw_csv, write_csv_text


def _same_bag(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_raw_csv_round_trip_is_lossless(spark, odd_dir):
    assert _same_bag(io.raw_csv_roundtrip(spark, odd_dir), Inputs(spark, odd_dir).reviews)


def test_tricky_values_survive(spark):
    # Made-up review texts with separators, quotes, line breaks and other awkward characters.
    texts = [None, "", " ", "a,b", 'say "hi"', "l1\nl2", "cr\r\nlf", "only\rcr", "\ttab", "nb sp", "é ｇｏｏｄ 😀"]
    rows = [(2 ** 40 + i, None if i % 3 == 0 else i, t, dt.date(2021, 1, 1),
             dt.datetime(2021, 1, 1, 12, 0, 0, 123456)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, RAW_REVIEWS)
    target = work_dir(spark, "csv-test")
    write_csv_text(df, target)
    assert _same_bag(read_csv_text(spark, target, RAW_REVIEWS), df)
    assert read_raw_csv(spark, target).count() == len(rows)


def test_one_file_is_read_by_many_tasks(spark, tmp_path):
    """Made-up reviews with quotes and line breaks, in files cut at every few hundred bytes."""
    texts = ["plain", 'two\nlines and "quotes"', "", None, ",\n,\n" * 200, "a\n\nb", '"', "end"]
    schema = "id long, text string"
    rows = [(i, texts[i % len(texts)]) for i in range(300)]
    df = spark.createDataFrame(rows, schema)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in before:
            spark.conf.set(k, "700")
        for header in (True, False):
            write_csv_text(df.coalesce(1), str(tmp_path / f"lf-{header}"), header=header)
            got = read_csv_text(spark, str(tmp_path / f"lf-{header}"), df.schema, header=header)
            assert _same_bag(got, df)
        lines = spark.read.text(str(tmp_path / "lf-True"))
        assert lines.rdd.getNumPartitions() > 20
        (tmp_path / "windows.csv").write_bytes(b'id,text\r\n1,one\r\n2,"a\r\nb"\r\n\r\n3,\r\n')
        got = read_csv_text(spark, str(tmp_path / "windows.csv"), df.schema)
        assert sorted(map(tuple, got.collect())) == [(1, "one"), (2, "a\r\nb"), (3, None)]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_text_drops_are_parsed_once(spark, odd_dir):
    drops, reviews = work_dir(spark, "drops"), Inputs(spark, odd_dir).reviews
    write_csv_text(reviews, f"{drops}/movie_reviews.csv")
    read = CsvInputs(spark, odd_dir, drops).reviews
    assert read.inputFiles() and all(f.endswith(".parquet") for f in read.inputFiles())
    assert _same_bag(read, reviews)


def test_staged_csv_round_trip(spark, odd_dir):
    expected = staged_logs(Inputs(spark, odd_dir).logs).select(
        "log_id", "log_date", "device", "location", "os", "phone_number")
    assert _same_bag(io.staged_csv_roundtrip(spark, odd_dir), expected)


def test_partitioned_and_clustered_writes(spark, odd_dir):
    from reelhouse.plans.enrich import enriched_from_raw
    from reelhouse.plans.warehouse import fact_movie_analytics

    back = io.write_enriched_partitioned(spark, odd_dir)
    enriched = enriched_from_raw(Inputs(spark, odd_dir))
    assert _same_bag(back.drop("log_month"), enriched.select(*back.drop("log_month").columns))
    assert back.where(F.col("log_date").isNull() != F.col("log_month").isNull()).count() == 0
    assert back.where(F.col("log_month") != F.trunc("log_date", "month")).count() == 0
    clustered = io.write_fact_clustered(spark, odd_dir)
    assert _same_bag(clustered, fact_movie_analytics(spark, odd_dir))
    ranges = clustered.withColumn("f", F.input_file_name()).groupBy("f").agg(
        F.min(F.struct("id_location", "id_os")).alias("lo"), F.max(F.struct("id_location", "id_os")).alias("hi"))
    spans = sorted((tuple(r.lo), tuple(r.hi)) for r in ranges.collect())
    assert all(prev[1] < nxt[0] for prev, nxt in zip(spans, spans[1:]))


def test_retention_filter(spark, odd_dir):
    reviews = Inputs(spark, odd_dir).reviews
    kept = retain_partitions(reviews, "batch_date", 90, "2023-12-31")
    assert kept.where(F.col("batch_date") < F.lit(dt.date(2023, 10, 3))).count() == 0
    assert kept.count() == reviews.where(F.col("batch_date") >= F.lit(dt.date(2023, 10, 3))).count()


def test_interleaved_files_serve_filters_on_each_column(spark, odd_dir, tmp_path):
    rows = spark.range(20_000).select(
        (F.col("id") * 7919 % 1000).alias("a"), F.date_add(F.lit("2022-01-01"), (F.col("id") * 104729 % 997).cast("int")).alias("b"),
        F.when(F.col("id") % 50 > 0, F.col("id") % 3).alias("c")).checkpoint()
    share = {}
    for name, write in (("clustered", write_clustered), ("interleaved", write_interleaved)):
        write(rows, str(tmp_path / name), ["a", "b"], num_files=16)
        back = spark.read.parquet(str(tmp_path / name))
        assert _same_bag(back, rows)
        files = back.groupBy(F.input_file_name()).agg(*[f(c).alias(f"{f.__name__}_{c}") for c in "ab" for f in (F.min, F.max)])
        for c, value in (("a", F.lit(400)), ("b", F.lit(dt.date(2022, 9, 1)))):
            share[name, c] = files.agg(F.avg(value.between(F.col(f"min_{c}"), F.col(f"max_{c}")).cast("int"))).first()[0]
    assert share["clustered", "b"] == 1
    assert share["interleaved", "a"] <= 0.5 and share["interleaved", "b"] <= 0.5
    write_interleaved(rows, str(tmp_path / "nulls"), ["c", "a"], num_files=4)
    assert _same_bag(spark.read.parquet(str(tmp_path / "nulls")), rows)
    write_interleaved(rows.limit(0), str(tmp_path / "none"), ["a", "b"])
    assert spark.read.schema(rows.schema).parquet(str(tmp_path / "none")).count() == 0
    assert _same_bag(io.write_fact_interleaved(spark, odd_dir), io.fact_movie_analytics(spark, odd_dir))
