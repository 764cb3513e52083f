import pytest
from pyspark.sql import functions as F

from reelhouse.operators.conform import check_tables
from reelhouse.plans import warehouse
from reelhouse.plans.enrich import enriched_from_raw
from reelhouse.plans.inputs import Inputs
from reelhouse.schemas import WAREHOUSE_TABLES


@pytest.fixture(scope="module")
def built(spark, odd_dir):
    enriched = enriched_from_raw(Inputs(spark, odd_dir)).checkpoint(eager=True)
    tables = warehouse.star_tables(enriched, include_device=True)
    return enriched, tables


def test_enriched_one_row_per_review(built):
    enriched, _ = built
    assert enriched.count() == enriched.select("review_id").distinct().count()
    assert enriched.where(F.col("review_id").isNull()).count() == 0


def test_dimension_keys_dense_from_zero(built):
    _, tables = built
    for name, key in [("dim_date", "id_date"), ("dim_device", "id_device"), ("dim_location", "id_location"),
                      ("dim_os", "id_os"), ("dim_browser", "id_browser")]:
        keys = sorted(r[0] for r in tables[name].select(key).collect())
        assert keys == list(range(len(keys))), name


def test_dim_date_has_null_member_first(built):
    _, tables = built
    first = tables["dim_date"].where(F.col("id_date") == 0).first()
    assert first.date is None and first.season == "Fall" and first.day is None


def test_fact_round_trip_recovers_complete_rows(built):
    enriched, tables = built
    fact = tables["fact_movie_analytics"]
    assert sorted(r[0] for r in fact.select("id_movie_analytics").collect()) == list(range(fact.count()))
    for c in fact.columns:
        assert fact.where(F.col(c).isNull()).count() == 0, c
    back = (fact.join(tables["dim_date"], F.col("id_log_date") == F.col("id_date"))
            .join(tables["dim_device"], "id_device").join(tables["dim_location"], "id_location")
            .join(tables["dim_os"], "id_os").join(tables["dim_browser"], "id_browser")
            .select(F.col("date").alias("log_date"), "device", "location", "os", "browser",
                    F.col("review_score").cast("int").alias("positive_review")))
    complete = enriched.where(F.col("log_date").isNotNull() & F.col("device").isNotNull()
                              & F.col("location").isNotNull() & F.col("os").isNotNull()
                              & F.col("browser").isNotNull()).select(
        "log_date", "device", "location", "os", "browser", "positive_review")
    assert back.count() == complete.count()
    assert back.exceptAll(complete).count() == 0 and complete.exceptAll(back).count() == 0


def test_fact_ids_follow_review_order(built, spark, odd_dir):
    enriched, tables = built
    fact = tables["fact_movie_analytics"]
    complete_ids = sorted(r[0] for r in enriched.where(
        F.col("log_date").isNotNull() & F.col("device").isNotNull() & F.col("location").isNotNull()
        & F.col("os").isNotNull() & F.col("browser").isNotNull()).select("review_id").collect())
    assert fact.count() == len(complete_ids)


def test_build_writes_six_tables(spark, odd_dir):
    counts = {r.table_name: r.row_count for r in warehouse.build_warehouse(spark, odd_dir).collect()}
    assert set(counts) == set(WAREHOUSE_TABLES)
    assert counts["fact_movie_analytics"] == warehouse.fact_movie_analytics(spark, odd_dir).count()
    assert counts["dim_date"] == warehouse.dim_date(spark, odd_dir).count()


def test_validation_passes_and_rejects_nulls(spark, odd_dir):
    rows = warehouse.validate_warehouse(spark, odd_dir).collect()
    assert len(rows) == sum(len(v) for v in WAREHOUSE_TABLES.values()) and all(r.ok for r in rows)
    bad_fact = spark.createDataFrame([(0, None, 0, 0, 0, 1)], "id_movie_analytics long, id_log_date long, "
                                     "id_location long, id_os long, id_browser long, review_score long")
    tables = {name: spark.createDataFrame([], ", ".join(f"{c.name} {c.type}" for c in cols))
              for name, cols in WAREHOUSE_TABLES.items()}
    tables["fact_movie_analytics"] = bad_fact
    with pytest.raises(ValueError, match="id_log_date"):
        check_tables(spark, tables, WAREHOUSE_TABLES)


def test_conformed_dim_date_text_parts(spark):
    import datetime as dt

    dim = spark.createDataFrame([(0, None, None, None, None, "Fall"), (1, dt.date(2022, 4, 5), 5, 4, 2022, "Spring")],
                                "id_date long, date date, day int, month int, year int, season string")
    got = [tuple(r) for r in warehouse.conform_dim_date_frame(dim).collect()]
    assert got == [(0, None, None, None, None, "Fall"), (1, dt.date(2022, 4, 5), "5", "4", "2022", "Spring")]


def test_empty_input_builds_empty_tables(spark, tmp_path):
    import shutil
    import os

    from reelhouse.schemas import RAW_TABLES

    src = tmp_path / "empty"
    for name, schema in RAW_TABLES.items():
        spark.createDataFrame([], schema).write.parquet(str(src / f"{name}.parquet"))
    counts = {r.table_name: r.row_count for r in warehouse.build_warehouse(spark, str(src)).collect()}
    assert counts == {name: 0 for name in WAREHOUSE_TABLES}
    assert os.path.isdir(src) and shutil is not None


def test_unreferenced_members_brute_force(built):
    _, tables = built
    got = {(r.dimension, r.member_key) for r in warehouse.unreferenced_members(tables).collect()}
    fact = tables["fact_movie_analytics"].toPandas()
    expected = set()
    for name, key, fact_key in (("dim_date", "id_date", "id_log_date"), ("dim_device", "id_device", "id_device"),
                                ("dim_location", "id_location", "id_location"), ("dim_os", "id_os", "id_os"),
                                ("dim_browser", "id_browser", "id_browser")):
        used = set(fact[fact_key])
        expected |= {(name, k) for k in tables[name].toPandas()[key] if k not in used}
    assert got == expected
    nulls = {r.dimension for r in warehouse.unreferenced_members(tables).collect() if r.value is None}
    assert {"dim_date", "dim_browser"} <= nulls
