"""Every query with reference SQL returns exactly the rows the SQL states."""

import pytest

from ledgerloom.operators.reference_sql import available
from ledgerloom.plans import jobs

from .conftest import data_dir
from .oracle import assert_same_rows

QUERIES = available()


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql_small(spark, name):
    source = data_dir("sf0.001")
    df = getattr(jobs, name)(spark, source)
    assert_same_rows(df, source, name)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql_odd(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(df, odd_dir, name)
