"""Plan shape: filters reach the scans, Python runs only Arrow-batched, windows stay partitioned."""

import pytest

from capstan.plans import capacity, propensity, series
from tests.conftest import tables_dir

JOBS = {
    "daily_listing_volume": (capacity, ["GreaterThanOrEqual(approval_date,2017-01-01)",
                                        "LessThanOrEqual(approval_date,2024-06-14)"]),
    "daily_call_volume": (capacity, ["EqualTo(skill,Verification Active Answer)",
                                     "LessThanOrEqual(call_date,2024-06-14)"]),
    "daily_decision_counts": (capacity, ["LessThanOrEqual(submit_date,2024-06-14)"]),
    "reviewer_daily_load": (capacity, ["GreaterThanOrEqual(review_ts,2023-12-15T00:00)",
                                       "LessThan(review_ts,2024-06-14T00:00)", "IsNotNull(reviewer)"]),
    "eligible_candidates": (propensity, ["EqualTo(doc_status,None)",
                                         "GreaterThanOrEqual(approval_date,2024-05-17)"]),
    "monthly_plan_totals": (capacity, ["EqualTo(kpi_category,gross TILA #)"]),
}

ALL = [(capacity, "capacity_plan_baseline"), (capacity, "weekly_decision_history"),
       (propensity, "candidate_feature_rollup"), (propensity, "propensity_ranking_baseline"),
       (series, "walk_forward_cls"), (series, "arima_fit_mle"), (series, "series_autocorrelation"),
       (series, "residual_kernel_density"), (series, "walk_forward_mle")]


@pytest.fixture(autouse=True)
def full_metadata(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", sorted(JOBS))
def test_filters_reach_the_scan(spark, job):
    module, pushed = JOBS[job]
    plan = _plan(getattr(module, job)(spark, tables_dir("sf0.001")))
    for f in pushed:
        assert f in plan, (f, plan)


@pytest.mark.parametrize("module,job", ALL)
def test_no_row_at_a_time_python(spark, module, job):
    plan = _plan(getattr(module, job)(spark, tables_dir("sf0.001")))
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("module,job", [(capacity, "daily_volume_share"), (series, "walk_forward_cls"),
                                        (series, "series_head"), (series, "series_chronological_split")])
def test_windows_are_partitioned(spark, module, job):
    plan = _plan(getattr(module, job)(spark, tables_dir("sf0.001")))
    assert "Window" in plan and "SinglePartition" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(capacity.daily_call_volume(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<call_id:bigint,call_date:date,skill:string>" in plan
