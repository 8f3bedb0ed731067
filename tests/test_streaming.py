"""Streaming rollups equal the batch rollups whatever the batches, repeats and lateness."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from capstan.plans import capacity
from capstan.streaming import distinct_counts as dc
from capstan.streaming import jobs
from tests.conftest import assert_same_rows, tables_dir

CASES = [
    ("skill_calls", jobs.call_counts, capacity.daily_call_volume),
    ("review_decisions", jobs.decision_counts, capacity.daily_decision_counts),
    ("second_reviews", jobs.reviewer_load, capacity.reviewer_daily_load),
]


def _split_into_files(spark, table_df, folder, parts, seed):
    """Write the rows in ``parts`` shuffled files, with a slice of rows written twice."""
    shuffled = table_df.withColumn("_r", F.rand(seed)).withColumn("_part", (F.col("_r") * parts).cast("int"))
    repeats = table_df.sample(fraction=0.05, seed=seed).withColumn("_part", F.lit(parts - 1))
    rows = shuffled.drop("_r").unionByName(repeats)
    for p in range(parts):
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{p:02d}"))
    return [os.path.join(folder, f"part{p:02d}") for p in range(parts)]


def _stage(spark, files, landing, upto):
    """Move the first ``upto`` part folders' files into the landing folder the stream watches."""
    import shutil
    for src in files[:upto]:
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                dst = os.path.join(landing, f"{os.path.basename(src)}-{name}")
                if not os.path.exists(dst):
                    shutil.copy(os.path.join(src, name), dst)


@pytest.mark.parametrize("table,spec_of,batch_job", CASES)
def test_stream_equals_batch_across_restarts(spark, table, spec_of, batch_job):
    tables = tables_dir("sf0.01")
    source_df = spark.read.parquet(os.path.join(tables, f"{table}.parquet"))
    work = tempfile.mkdtemp(prefix="stream-")
    files = _split_into_files(spark, source_df, os.path.join(work, "parts"), 6, seed=7)
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    out = os.path.join(work, "out")
    spec = spec_of()
    # First run sees half the files, then stops; the second run resumes from its checkpoint.
    _stage(spark, files, landing, 3)
    dc.run(spark, dc.stream_source(spark, landing, source_df.schema, files_per_batch=1), spec, out)
    _stage(spark, files, landing, 6)
    got = dc.run(spark, dc.stream_source(spark, landing, source_df.schema, files_per_batch=1), spec, out)
    want = batch_job(spark, tables)
    rows = want.collect()
    assert_same_rows(got.select(*want.columns).collect(), want.columns,
                     (want.columns, [tuple(r) for r in rows]))


def test_replayed_batch_counts_once(spark):
    tables = tables_dir("sf0.01")
    source_df = spark.read.parquet(os.path.join(tables, "skill_calls.parquet"))
    out = tempfile.mkdtemp(prefix="stream-replay-")
    spec = jobs.call_counts()
    writer = dc.make_batch_writer(spark, spec, out)
    pairs = dc.first_seen_pairs(source_df, spec)
    early = pairs.where(F.col("call_date") < F.lit("2022-01-01").cast("date"))
    late = pairs.where(F.col("call_date") >= F.lit("2022-01-01").cast("date"))
    writer(early, 0)
    writer(early, 0)  # the same batch delivered again after a stop
    writer(late, 1)
    got = dc.result(spark, spec, out)
    want = capacity.daily_call_volume(spark, tables)
    assert_same_rows(got.collect(), want.columns, (want.columns, [tuple(r) for r in want.collect()]))


def test_registered_stream_reads_whole_table(spark):
    tables = tables_dir("sf0.01")
    got = jobs.decision_counts_stream(spark, tables, out=tempfile.mkdtemp(prefix="stream-job-"))
    want = capacity.daily_decision_counts(spark, tables)
    assert_same_rows(got.collect(), want.columns, (want.columns, [tuple(r) for r in want.collect()]))
