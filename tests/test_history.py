import datetime as dt

from pyspark.sql import functions as F

from reelhouse.operators.upsert import current_view, merge, summarise
from reelhouse.plans import history, warehouse
from reelhouse.plans.enrich import current_logs, current_reviews, enrich
from reelhouse.plans.inputs import Inputs
from reelhouse.plans.logs import staged_logs
from reelhouse.plans.reviews import staged_reviews
from reelhouse.session import work_dir

PAYLOAD = ["cid", "review_str", "batch_date"]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sequential_merge_equals_merge_at_once(spark, odd_dir):
    reviews = Inputs(spark, odd_dir).reviews
    cuts = [dt.date(2022, 1, 1), dt.date(2023, 1, 1), dt.date(2024, 1, 1)]
    state = None
    bounds = [dt.date(1900, 1, 1)] + cuts + [dt.date(2100, 1, 1)]
    for lo, hi in zip(bounds, bounds[1:]):
        batch = reviews.where((F.col("batch_date") >= lo) & (F.col("batch_date") < hi))
        state = merge(state, summarise(batch, "id_review", "arrived_at", PAYLOAD), "id_review").checkpoint(eager=True)
        if lo == cuts[0]:
            # Merging the same batch again changes nothing.
            again = merge(state, summarise(batch, "id_review", "arrived_at", PAYLOAD), "id_review")
            assert _rows(current_view(again, "id_review", PAYLOAD, "arrived_at")) == \
                _rows(current_view(state, "id_review", PAYLOAD, "arrived_at"))
    sequential = current_view(state, "id_review", PAYLOAD, "arrived_at")
    assert _rows(sequential) == _rows(history.latest_reviews(spark, odd_dir))


def test_latest_reviews_counts(spark, odd_dir):
    reviews = Inputs(spark, odd_dir).reviews.where(F.col("id_review").isNotNull())
    latest = history.latest_reviews(spark, odd_dir)
    assert latest.count() == reviews.select("id_review").distinct().count()
    assert latest.agg(F.sum("deliveries")).first()[0] == reviews.count()
    assert latest.agg(F.sum("versions")).first()[0] == reviews.select("id_review", "arrived_at").distinct().count()


def test_daily_load_is_idempotent_and_matches_full_build(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    layout = history.Layout(work_dir(spark, "test-load"))
    day = "2023-06-30"
    history.stage(spark, inputs, layout, date_range=("0001-01-01", "2023-06-29"))
    first = _rows(history.load_batch(spark, inputs, layout, day))
    assert _rows(history.load_batch(spark, inputs, layout, day)) == first
    upto = F.col("batch_date") <= F.lit(day).cast("date")
    enriched = enrich(current_reviews(staged_reviews(inputs.reviews.where(upto), inputs.stop_list)),
                      current_logs(staged_logs(inputs.logs.where(upto))))
    expected = {name: df.count() for name, df in warehouse.declared_tables(enriched).items()}
    assert dict(first) == expected


def test_cumulative_share_matches_rebuilds(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    series = {r.batch_date: r for r in history.current_positive_share_by_batch(spark, odd_dir).collect()}
    for day in [min(series), dt.date(2022, 6, 30), dt.date(2023, 3, 1), max(series)]:
        if day not in series:
            continue
        upto = F.col("batch_date") <= F.lit(day)
        enriched = enrich(current_reviews(staged_reviews(inputs.reviews.where(upto), inputs.stop_list)),
                          current_logs(staged_logs(inputs.logs.where(upto))))
        fact = enriched.where(F.col("log_date").isNotNull() & F.col("device").isNotNull()
                              & F.col("location").isNotNull() & F.col("os").isNotNull()
                              & F.col("browser").isNotNull())
        assert series[day].fact_rows == fact.count(), day
        assert series[day].positives == fact.where(F.col("positive_review") == 1).count(), day


def test_member_keys_stable_across_batches(spark, odd_dir):
    from reelhouse.plans.logs import extracted_logs, stageable

    logs = stageable(extracted_logs(Inputs(spark, odd_dir).logs))
    cut = F.col("batch_date") < F.lit(dt.date(2022, 7, 1))
    state = history.merge_members(None, logs.where(cut)).checkpoint(eager=True)
    again = history.merge_members(state, logs.where(cut))
    assert _rows(again) == _rows(state)
    final = history.merge_members(state, logs.where(~cut))
    assert _rows(final) == _rows(history.upsert_dimension_members(spark, odd_dir))
    before = {(r.dimension, r.value): r.member_key for r in state.collect()}
    after = {(r.dimension, r.value): r.member_key for r in final.collect()}
    assert all(after[k] == v for k, v in before.items())
