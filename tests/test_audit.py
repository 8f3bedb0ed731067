"""Spelling audit against its SQL statement and made-up spellings."""

import pytest

from capstan.__main__ import find_job
from capstan.plans import audit, sql
from tests.conftest import assert_same_rows, duck, run_sql, tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_matches_sql(spark, folder):
    rows = find_job("filter_spelling_audit")(spark, tables_dir(folder))
    assert_same_rows(rows.collect(), rows.columns, run_sql(duck(tables_dir(folder)), sql.load("filter_spelling_audit")))


def test_only_case_and_trailing_spaces_are_forgiven(spark):
    texts = ["Inc", "INC", "INC ", "INC", " INC", "INC\t", "ınc", None, "BANK"]
    rows = audit.spellings(spark.createDataFrame([(t,) for t in texts], "code string"), "code", ["INC", "TAX"])
    assert sorted(map(tuple, rows.collect())) == [("INC", "INC", 2, True), ("INC", "INC ", 1, False), ("INC", "Inc", 1, False)]
