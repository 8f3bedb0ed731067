"""Table sources and sinks, and results that stay exact when one key holds a third of the rows."""

import os
import tempfile
from datetime import date, datetime

from capstan.operators import features as fe
from capstan.operators import rollups as ru
from capstan.sources import read_source, read_table
from tests.conftest import tables_dir


def test_read_source_formats(spark):
    tables = tables_dir("sf0.001")
    direct = read_table(spark, tables, "plan_forecasts")
    by_path = read_source(spark, os.path.join(tables, "plan_forecasts.parquet"))
    assert by_path.count() == direct.count()
    direct.createOrReplaceTempView("plan_view")
    assert read_source(spark, "plan_view", fmt="table").count() == direct.count()
    folder = tempfile.mkdtemp(prefix="csv-")
    direct.select("batch_id", "kpi_category").write.csv(os.path.join(folder, "plan"), header=True)
    csv = read_source(spark, os.path.join(folder, "plan"), fmt="csv", header="true")
    assert csv.columns == ["batch_id", "kpi_category"] and csv.count() == direct.count()


def test_hot_reviewer_counts_stay_exact(spark):
    # One shared queue account holds a third of all rows, with many repeats.
    rows = []
    for i in range(3000):
        rows.append((datetime(2024, 6, 3, 9, 0), i % 400, "rv-queue-0000"))
    for i in range(6000):
        rows.append((datetime(2024, 6, 3 + i % 3, 10, 0), 10000 + i % 1500, f"rv-{i % 40:02d}"))
    reviews = spark.createDataFrame(rows, "review_ts timestamp_ntz, listing_id long, reviewer string").repartition(16)
    load = {(r["review_date"], r["reviewer"]): r["listings"]
            for r in ru.reviewer_days(reviews, datetime(2024, 6, 14, 12, 30)).collect()}
    assert load[(date(2024, 6, 3), "rv-queue-0000")] == 400
    want = {}
    for ts, lid, who in rows:
        want.setdefault((ts.date(), who), set()).add(lid)
    assert load == {k: len(v) for k, v in want.items() if len(v) > 10}


def test_hot_listing_rollup_stays_exact(spark):
    rows = [(1, float(i % 7), "ADDR" if i % 2 else "BANK", i % 3 == 0) for i in range(3000)]
    rows += [(100 + i, 5.0, None, True) for i in range(6000)]
    training = spark.createDataFrame(rows, "listing_id long, amount double, code string, is_originated boolean")
    out = {r["listing_id"]: r for r in fe.training_rollup(training.repartition(16), ["amount"], ["ADDR", "BANK"]).collect()}
    hot = out[1]
    assert (hot["n_addr"], hot["n_bank"]) == (1500, 1500)
    assert hot["amount"] == sum(i % 7 for i in range(3000)) / 3000
    assert hot["label"] == 1000 / 3000
    assert len(out) == 6001


def test_command_line_finds_jobs():
    from capstan.__main__ import find_job
    from capstan.plans import capacity
    from capstan.streaming import jobs
    assert find_job("capacity_plan_baseline") is capacity.capacity_plan_baseline
    assert find_job("call_volume_stream") is jobs.call_volume_stream
    import pytest
    with pytest.raises(SystemExit):
        find_job("batch_gate")
