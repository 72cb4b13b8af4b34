"""Every job runs on the odd tables (nulls, repeated rows, repeated keys)."""

import inspect
import os

import pytest

from feedlens.plans import jobs
from tests.helpers import data_root

NAMES = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
               if f.__module__ == jobs.__name__ and not n.startswith("_")
               and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"])


@pytest.mark.parametrize("name", NAMES)
def test_runs_on_odd_tables(spark, name):
    rows = getattr(jobs, name)(spark, os.path.join(data_root(), "odd")).collect()
    assert rows is not None
