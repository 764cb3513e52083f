import contextlib
import io

import pytest

from reelhouse.plans import enrich, logs, reports, reviews, sequence


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", [
    reviews.score_reviews, logs.xml_log_fields, enrich.enrich_reviews, enrich.join_reviews_logs,
    reports.positive_share_by_location, reports.user_review_stats, reports.review_quality_by_batch,
    sequence.user_review_sequence,
])
def test_no_python_udf_or_cartesian(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_each_log_is_parsed_once(spark, small_dir):
    from reelhouse.plans.inputs import Inputs

    plan = _plan(logs.staged_logs(Inputs(spark, small_dir).logs))
    assert plan.count("from_xml(") == 1


def test_enrich_join_reuses_aggregate_partitioning(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(enrich.enrich_reviews(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One hash exchange per current-version aggregate (reviews, logs); the join adds none.
    assert plan.count("Arguments: hashpartitioning(") == 2, plan
    assert "SortMergeJoin" in plan


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    plan = _plan(reports.retain_recent_batches(spark, small_dir))
    assert "PushedFilters: [IsNotNull(batch_date), GreaterThan(batch_date," in plan
    plan = _plan(reports.logs_without_reviews(spark, small_dir))
    assert "ReadSchema: struct<id_review:bigint,batch_date:date>" in plan
    assert "ReadSchema: struct<id_review:bigint>" in plan
