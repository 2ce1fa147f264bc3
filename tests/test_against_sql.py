"""Each job's result equals what its SQL statement gives over the same tables."""

import pytest

from tabreg.plans import  profiling
from tabreg.plans.sql import statement

from conftest import data_dir
from oracle_support import assert_same_rows, duckdb_result


def test_joined_codes_match_sql(spark):
    folder = data_dir("odd")
    want, _ = duckdb_result(folder, statement("encode_categories"))
    assert_same_rows(profiling.encode_by_join(spark, folder, most_looked_up=3).collect(), want)
