"""Every job that has reference SQL returns what the SQL states, on the
sf0.01 tables and on the odd tables (nulls, repeated rows, repeated keys)."""

import os

import pytest

from feedlens.plans import jobs
from feedlens.plans.oracle import oracle_queries, sql_names
from tests.helpers import data_root, duck, duck_rows, rows_equal, sf_dir, spark_rows

FOLDERS = {"sf0.01": lambda: sf_dir("0.01"), "odd": lambda: os.path.join(data_root(), "odd")}


@pytest.fixture(scope="module")
def connections():
    return {name: duck(folder()) for name, folder in FOLDERS.items()}


@pytest.mark.parametrize("folder", sorted(FOLDERS))
@pytest.mark.parametrize("name", sql_names())
def test_job_matches_reference_sql(spark, connections, folder, name):
    df = getattr(jobs, name)(spark, FOLDERS[folder]())
    cols, expected = duck_rows(connections[folder], oracle_queries()[name])
    assert df.columns == cols
    ok, msg = rows_equal(spark_rows(df), expected)
    assert ok, msg
