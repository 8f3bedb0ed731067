"""Model laws, planted signals, and the writing jobs (publication, registry, merge)."""

import math
import os
import tempfile
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from capstan.operators import models as ml
from capstan.operators import series as so
from capstan.plans import capacity, propensity
from tests.conftest import duck, run_sql, tables_dir


def test_holdout_split_bound_and_stability(spark):
    tables = tables_dir("sf0.01")
    split = propensity.holdout_split(spark, tables)
    rows = split.collect()
    n = len(rows)
    share = sum(r["is_test"] for r in rows) / n
    assert abs(share - 0.33) <= 4 * math.sqrt(0.33 * 0.67 / n) + 1 / n
    again = {r["listing_id"]: r["is_test"] for r in split.repartition(5).collect()}
    assert again == {r["listing_id"]: r["is_test"] for r in rows}
    ids = spark.read.parquet(os.path.join(tables, "dialer_training.parquet")).select("listing_id").distinct()
    assert ids.count() == n


def test_forest_forecasts_follow_their_laws(spark):
    tables = tables_dir("sf0.01")
    hist = capacity.CapacityHistory(spark, tables, materialize=True)
    shares = hist.shares.agg(F.min("daily_share"), F.max("daily_share")).first()
    pred = capacity.share_model_forecast(spark, tables).join(hist.calendar, "date").collect()
    assert len(pred) == 92
    assert all(shares[0] <= r["predicted_share"] <= shares[1] for r in pred)
    by_key = {}
    for r in pred:
        by_key.setdefault((r["weekday"], r["days_in_month"]), set()).add(r["predicted_share"])
    assert all(len(v) == 1 for v in by_key.values())
    calls = hist.call_matrix.agg(F.min("calls"), F.max("calls")).first()
    for r in capacity.call_model_forecast(spark, tables).collect():
        assert r["predicted_calls"] is None or calls[0] <= r["predicted_calls"] <= calls[1]
    r2 = {r["model"]: r for r in capacity.forest_holdout_r2(spark, tables).collect()}
    assert set(r2) == {"share", "calls", "decisions"}
    assert r2["share"]["train_rows"] + r2["share"]["test_rows"] == hist.shares.count()
    assert r2["calls"]["train_rows"] + r2["calls"]["test_rows"] == hist.call_matrix.count()
    assert all(v["r2"] <= 1 for v in r2.values())


def test_forest_learns_a_planted_weekday_pattern(spark):
    # Three years of days: weekday volume three times weekend volume, calls 0.4 x volume.
    days = (spark.range(0, 3 * 365).select(F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int")).alias("date"))
            .withColumn("weekend", F.dayofweek("date").isin(1, 7))
            .withColumn("noise", (F.abs(F.xxhash64("date")) % 1000) / 1000.0)
            .withColumn("volume", F.when(F.col("weekend"), 100.0).otherwise(300.0) + 10 * F.col("noise"))
            .withColumn("observed_days", F.lit(30))
            .withColumn("calls", 0.4 * F.col("volume") + F.col("noise")))
    days = ml.random_split(days, "date", 0.2, 2)
    model = ml.fit_forest(days.where(~F.col("is_test")), ["volume", "observed_days"], "calls", 35, seed=2)
    scored = ml.predict(model, days.where(F.col("is_test")), ["volume", "observed_days"], "p")
    assert scored.agg(ml.r_squared("calls", "p")).first()[0] > 0.95


def test_boosted_trees_recover_a_planted_label(spark):
    # Label: amount above its median and code ADDR present, with 5% of labels flipped.
    rows = (spark.range(0, 4000)
            .withColumn("amount", (F.abs(F.xxhash64("id")) % 10000).cast("double"))
            .withColumn("n_addr", (F.abs(F.xxhash64(F.col("id") + 7)) % 2).cast("long"))
            .withColumn("flip", (F.abs(F.xxhash64(F.col("id") + 13)) % 100) < 5)
            .withColumn("clean", ((F.col("amount") >= 5000) & (F.col("n_addr") == 1)).cast("double"))
            .withColumn("label", F.when(F.col("flip"), 1 - F.col("clean")).otherwise(F.col("clean")))
            .withColumnRenamed("id", "listing_id"))
    rows = ml.random_split(rows, "listing_id", 0.33, 69)
    model = ml.fit_boosted(rows.where(~F.col("is_test")), ["amount", "n_addr"], "label", "listing_id", rounds=20)
    test = ml.positive_probability(model, rows.where(F.col("is_test")))
    predicted = test.withColumn("pred", (F.col("probability") >= 0.5).cast("double"))
    assert predicted.agg(ml.accuracy("clean", "pred")).first()[0] > 0.97
    probs = [r["probability"] for r in test.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_least_squares_recovers_planted_ar2(spark):
    # Many series of integrated AR(2) data with drift: d_t = 2 + 0.5 d_{t-1} - 0.3 d_{t-2} + e_t.
    rng = np.random.default_rng(3)
    rows = []
    for s in range(60):
        d = [0.0, 0.0]
        for _ in range(140):
            d.append(2 + 0.5 * d[-1] - 0.3 * d[-2] + rng.normal())
        y = 100 + np.cumsum(d[-108:])
        rows += [(f"s{s}", f"{1 + i // 12}-{1 + i % 12:02d}", float(v)) for i, v in enumerate(y)]
    raw = spark.createDataFrame(rows, "series_id string, period string, value double")
    fits = so.fit_cls(so.difference_lags(so.ingest(raw))).collect()
    phi = np.mean([f["phi"] for f in fits], axis=0)
    assert phi[:2] == pytest.approx([0.5, -0.3], abs=0.06)
    assert np.abs(phi[2:]).max() < 0.06
    mle = so.fit_mle(so.ingest(raw)).collect()
    assert np.mean([f["phi"] for f in mle], axis=0)[:2] == pytest.approx([0.5, -0.3], abs=0.06)


def test_capacity_publication_appends_once(spark):
    tables = tables_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="publish-")
    first = capacity.capacity_plan_publish(spark, tables, out=out)
    assert first.schema.simpleString() == capacity.PLAN_SCHEMA.simpleString()
    assert first.count() == 92
    assert {r["batch_id"] for r in first.collect()} == {14}
    gated = capacity.capacity_plan_publish(spark, tables, out=out)
    assert gated.count() == 0 and gated.schema.simpleString() == capacity.PLAN_SCHEMA.simpleString()
    assert spark.read.parquet(f"{out}/daily_forecast").count() == 92
    log = spark.read.parquet(f"{out}/forecast_publications").collect()
    assert [(r["batch_id"], r["rows_written"]) for r in log] == [(14, 92)]


def test_capacity_plan_laws(spark):
    tables = tables_dir("sf0.01")
    plan = capacity.capacity_plan_publish(spark, tables, out=tempfile.mkdtemp(prefix="publish-laws-"))
    rows = plan.collect()
    by_month = {}
    for r in rows:
        by_month.setdefault(r["month_start"], []).append(r)
    for month, days in by_month.items():
        if days[0]["plan_volume"] is None:
            assert all(d["daily_volume"] is None for d in days)
            continue
        for d in days:
            assert d["daily_volume"] == pytest.approx(d["plan_volume"] * d["daily_share"])
            assert d["manual_volume"] == pytest.approx(d["daily_volume"] * d["manual_rate"])
            assert d["calls_lower"] >= 0
    assert all(r["published_date"] == date(2024, 6, 14) for r in rows)


def test_ranking_publication(spark):
    tables = tables_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="ranking-")
    first = propensity.propensity_ranking_publish(spark, tables, out=out).collect()
    base = propensity.propensity_ranking_baseline(spark, tables).collect()
    assert sorted(r["listing_id"] for r in first) == sorted(r["listing_id"] for r in base)
    assert {r["listing_id"]: r["amount"] for r in first} == {r["listing_id"]: r["amount"] for r in base}
    assert sorted(r["position"] for r in first) == list(range(len(first)))
    ordered = sorted(first, key=lambda r: r["position"])
    gains = [r["expected_gain"] for r in ordered]
    assert gains == sorted(gains, reverse=True)
    top = spark.read.parquet(os.path.join(tables, "model_registry.parquet")).agg(F.max("model_id")).first()[0]
    assert {r["model_id"] for r in first} == {top + 1}
    second = propensity.propensity_ranking_publish(spark, tables, out=out).collect()
    assert len(second) == len(first) and {r["model_id"] for r in second} == {top + 2}
    assert spark.read.parquet(f"{out}/ranking").count() == len(first)
    assert spark.read.parquet(f"{out}/model_registry").count() == 2


def test_registry_record(spark):
    tables = tables_dir("sf0.01")
    rec = propensity.model_registry_append(spark, tables, out=tempfile.mkdtemp(prefix="registry-")).collect()
    assert len(rec) == 1
    r = rec[0]
    _, want = run_sql(duck(tables), """
        SELECT (SELECT MAX(model_id) + 1 FROM model_registry), COUNT(DISTINCT t.listing_id),
               (SELECT MIN(approval_date) FROM loan_listings WHERE listing_id IN (SELECT listing_id FROM dialer_training)),
               (SELECT MAX(approval_date) FROM loan_listings WHERE approval_date <= '2024-06-14' AND listing_id IN (SELECT listing_id FROM dialer_training))
        FROM dialer_training t""")
    assert (r["model_id"], r["observations"], r["training_start"], r["training_end"]) == want[0]
    assert r["forecast_id"] == 20 and r["created_date"] == date(2024, 6, 14) and r["training_source"]


def test_propensity_laws(spark):
    tables = tables_dir("sf0.01")
    scores = propensity.propensity_scores(spark, tables).collect()
    cands = propensity.eligible_candidates(spark, tables).collect()
    assert sorted(r["listing_id"] for r in scores) == sorted(r["listing_id"] for r in cands)
    assert all(r["probability"] is not None and 0 <= r["probability"] <= 1 for r in scores)
    acc = propensity.propensity_holdout_accuracy(spark, tables).first()
    labelled = propensity.training_feature_rollup(spark, tables).where(F.col("label").isin(0.0, 1.0)).count()
    assert acc["train_rows"] + acc["test_rows"] == labelled
    assert 0 <= acc["accuracy"] <= 1


def test_actuals_merge_rewrites_only_changed_months(spark):
    tables = tables_dir("sf0.01")
    early = tempfile.mkdtemp(prefix="actuals-tables-")
    cut = F.lit("2024-03-01").cast("date")
    for name, col in [("loan_listings", "approval_date"), ("skill_calls", "call_date"),
                      ("review_decisions", "submit_date")]:
        df = spark.read.parquet(os.path.join(tables, f"{name}.parquet"))
        df.where(F.col(col) < cut).write.parquet(os.path.join(early, f"{name}.parquet"))
    target = os.path.join(tempfile.mkdtemp(prefix="actuals-"), "actuals")
    capacity.daily_operations_actuals(spark, early, target=target).count()
    before = {d: sorted(os.listdir(os.path.join(target, d))) for d in os.listdir(target) if d.startswith("year=")}
    merged = capacity.daily_operations_actuals(spark, tables, target=target)
    fresh = capacity.fresh_actuals(capacity.CapacityHistory(spark, tables))
    assert merged.exceptAll(fresh).count() == 0 and fresh.exceptAll(merged).count() == 0
    after = {d: sorted(os.listdir(os.path.join(target, d))) for d in os.listdir(target) if d.startswith("year=")}
    unchanged = [d for d in before if d < "year=2024"]
    assert unchanged and all(before[d] == after[d] for d in unchanged)
