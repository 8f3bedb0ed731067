"""Publishing to catalog tables: stops, reruns and readers; stored classifiers."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from capstan.config import RUN_AS_OF
from capstan.plans import propensity, releases
from capstan.plans.capacity import CapacityHistory
from capstan.session import workspace
from capstan.sources import catalog
from tests.conftest import tables_dir

TABLES = tables_dir("sf0.001")


@pytest.fixture
def database(spark):
    name = catalog.open_database(spark, f"test_{workspace(spark, 'x')[-12:]}", workspace(spark, "catalog"))
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def ids(spark, table):
    return sorted(r[0] for r in spark.table(table).select("id").collect())


def test_partitions_are_replaced_and_others_stay(spark, database):
    table = f"{database}.parts"
    catalog.create_table(spark.range(3).withColumn("part", F.lit(0)), table, ["part"])
    for first in (10, 20):  # a publication that ran twice
        catalog.publish_partition(spark.range(first, first + 2), table, {"part": 1})
    assert ids(spark, table) == [0, 1, 2, 20, 21]


def test_readers_see_the_old_table_until_the_new_one_is_whole(spark, database):
    table = f"{database}.whole"
    catalog.replace_table(spark.range(3), table)
    reader = spark.table(table)
    broken = spark.range(9).withColumn("id", F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stopped")).cast("long")))
    with pytest.raises(Exception, match="stopped"):
        catalog.replace_table(broken, table)
    assert ids(spark, table) == [0, 1, 2]
    # A table may be replaced by rows read from itself, and queries that began before can end.
    catalog.replace_table(spark.table(table).filter("id > 0"), table)
    assert ids(spark, table) == [1, 2] and reader.count() == 3


def test_a_stop_between_forecast_and_log_leaves_no_second_copy(spark, monkeypatch):
    # The weekday stand-in predicts instead of the forests, which this doesn't depend on.
    monkeypatch.setattr(CapacityHistory, "forest_plan", lambda h: h.with_staffing(
        h.baseline_decisions(h.baseline_calls(h.baseline_allocation("linear")))))
    database = releases.open_releases(spark, TABLES)
    before = spark.table(f"{database}.forecasts").count()
    append = catalog.append
    monkeypatch.setattr(catalog, "append", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
    with pytest.raises(KeyboardInterrupt):
        releases.release_forecast(CapacityHistory(spark, TABLES), database)
    monkeypatch.setattr(catalog, "append", append)
    rows = {r.batch_id: r for r in releases.capacity_publication_history(spark, TABLES, database=database).collect()}
    batch = max(rows)
    assert sum(r.history_rows for r in rows.values()) == before + 92
    assert (rows[batch].history_rows, rows[batch].days, rows[batch].log_entries) == (92, 92, 1)
    assert rows[batch].last_published == RUN_AS_OF.date()
    given = spark.read.parquet(f"{TABLES}/published_forecasts.parquet").groupBy("batch_id").count().collect()
    assert {r.batch_id: r["count"] for r in given} == {b: r.history_rows for b, r in rows.items() if b != batch}
    # A batch that falls due again later is added to what it published before.
    spark.table(f"{database}.publications").createOrReplaceTempView("log_before")
    later = spark.createDataFrame([(batch - 1, RUN_AS_OF.date() + timedelta(days=1), RUN_AS_OF.date(), 92)],
                                  spark.table("log_before").schema)
    catalog.append(later, f"{database}.publications")
    assert releases.release_forecast(CapacityHistory(spark, TABLES), database) == 92
    assert spark.table(f"{database}.forecasts").filter(F.col("batch_id") == batch).count() == 184


def test_releases_replace_the_list_and_keep_the_classifier(spark):
    database = releases.open_releases(spark, TABLES)
    old = spark.createDataFrame([(0, -1, 1.0, 0.5, 40.0, 1, RUN_AS_OF)], "position long, listing_id long, expected_gain double, "
                                "probability double, amount double, model_id long, loaded_at timestamp_ntz")
    catalog.replace_table(old, f"{database}.call_list")
    highest = spark.read.parquet(f"{TABLES}/model_registry.parquet").agg(F.max("model_id")).first()[0]
    first, second = (releases.call_list_release(spark, TABLES, database=database).first() for _ in range(2))
    eligible = propensity.eligible_candidates(spark, TABLES)
    assert (first.model_id, second.model_id) == (highest + 1, highest + 2) and second.models == first.models + 1
    assert first.listings == second.listings == eligible.count() and first.total_amount == second.total_amount
    current = spark.table(f"{database}.call_list")
    assert current.filter((F.col("model_id") != second.model_id) | (F.col("loaded_at") != F.lit(RUN_AS_OF))).count() == 0

    # The stored classifier gives the published probabilities and registers nothing.
    again = releases.stored_scores(spark, TABLES, RUN_AS_OF, database)
    assert {(r.position, r.listing_id, r.probability) for r in again.collect()} == {
        (r.position, r.listing_id, r.probability) for r in current.collect()}
    assert spark.table(f"{database}.registry").agg(F.max("model_id")).first()[0] == second.model_id
    later = releases.stored_scores(spark, TABLES, RUN_AS_OF + timedelta(days=7), database)
    known = propensity.eligible_candidates(spark, TABLES, RUN_AS_OF + timedelta(days=7))
    assert sorted(r.listing_id for r in later.collect()) == sorted(r.listing_id for r in known.collect())
