"""Tests that every Spark query with a SQL equivalent returns the same result as DuckDB."""

import inspect
from importlib import import_module

import pytest

from tests import awkward
from tests.support import assert_same_rows, run_sql, write_folder

FIXED_ROW_COUNT_QUERIES = {
    "vote_accuracy",
    "classification_report",
    "confusion_matrix",
    "model_agreement",
    "fit_constellations",
}


def discover_queries_with_sql():
    for module_name in (
        "captures",
        "demodulation",
        "files",
        "link",
        "samples",
        "training",
        "votes",
    ):
        query_module = import_module(f"iqloom.plans.{module_name}")
        sql_module = import_module(f"iqloom.plans.{module_name}_sql")
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            if not name.startswith("_") and hasattr(sql_module, name.upper()):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize("query, sql", list(discover_queries_with_sql()))
@pytest.mark.parametrize("tables", ["awkward_folder", "recorded_folder"])
def test_query_matches_reference_sql(spark, request, tables, query, sql):
    folder = request.getfixturevalue(tables)
    expected = run_sql(folder, sql)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, folder).toArrow(), expected)


@pytest.mark.parametrize(
    "query, sql",
    [
        case
        for case in discover_queries_with_sql()
        if case.id in FIXED_ROW_COUNT_QUERIES
    ],
)
def test_fixed_row_count_queries_match_sql_on_empty_input(spark, tmp_path, query, sql):
    tables = {
        name: rows if name == "schemes" else []
        for name, rows in awkward.tables().items()
    }
    folder = write_folder(tmp_path, tables)
    assert_same_rows(query(spark, folder).toArrow(), run_sql(folder, sql))
