"""Learned workflow-code features: against SQL, and over several trainings."""

import uuid

import pytest

from capstan.plans import sql, vocabulary
from capstan.plans.releases import keep_classifier
from capstan.session import workspace
from capstan.sources import catalog
from tests.conftest import assert_same_rows, duck, run_sql, tables_dir

ROWS = "listing_id long, code string, label double"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vocabulary_matches_sql(spark, folder):
    rows = vocabulary.workflow_code_vocabulary(spark, tables_dir(folder))
    assert_same_rows(rows.collect(), rows.columns, run_sql(duck(tables_dir(folder)), sql.load("workflow_code_vocabulary")))


def test_places_never_move(spark, monkeypatch):
    database = catalog.open_database(spark, f"test_{uuid.uuid4().hex}", workspace(spark, "catalog"))
    models = []

    def keep(spark, model, model_id, database):
        models.append(model)
        keep_classifier(spark, model, model_id, database)

    monkeypatch.setattr(vocabulary, "keep_classifier", keep)

    def train(rows):
        model_id = vocabulary.train_on_codes(spark.createDataFrame(rows, ROWS), database)
        kept = spark.table(f"{database}.vocabularies").filter(f"model_id = {model_id}").orderBy("position")
        return [(r.code, r.first_training) for r in kept.collect()]

    first = [(1, "b", 1.0), (1, "b", 1.0), (2, "B ", 0.0), (3, None, 0.0)]
    later = [*first, (4, "a", None), (5, "é", None), (5, "z", None)]
    assert train([]) == []
    assert train(first) == [("B ", 1), ("b", 1)]
    assert train(later) == [("B ", 1), ("b", 1), ("a", 2), ("z", 2), ("é", 2)]
    assert train(later[::-1]) == [("B ", 1), ("b", 1), ("a", 2), ("z", 2), ("é", 2)]
    assert [m.stages[0].vocabulary for m in models] == [["B ", "b"], *[["B ", "b", "a", "z", "é"]] * 2]
    spark.sql(f"DROP DATABASE {database} CASCADE")
