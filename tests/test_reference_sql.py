"""Every job with reference SQL gives exactly the SQL's rows on the shared tables."""

import pytest

from shopspark.operators.sql import available, reference_sql
from shopspark.plans import registry

from .compare import assert_same, duck

DATA_SETS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_root, data_set, name):
    tables_dir = f"{data_root}/{data_set}"
    job = registry.JOBS[name]
    assert_same(job(spark, tables_dir), duck(tables_dir), reference_sql(name))
