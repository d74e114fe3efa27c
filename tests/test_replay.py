"""Tables built commit by commit, against the reference SQL over a few commits."""

import os

import duckdb
import pytest

from tests.compare import diff, duck, rows_of_spark, rows_of_sql
from tests.reference_cases import SLOW_CASES
from ticklake.operators.keyed import latest_by_key
from ticklake.sources import fs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def few_commits(request, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("few_commits"))
    source = f"SELECT * FROM '{data_root}/{request.param}/keyed_changes.parquet' WHERE _batch_id < 7 AND _batch_id <> 3"
    duckdb.execute(f"COPY ({source}) TO '{folder}/keyed_changes.parquet'")
    return folder


@pytest.mark.parametrize("name", sorted(SLOW_CASES))
def test_replay_jobs_match_reference_sql(spark, few_commits, name):
    job, query = SLOW_CASES[name]
    got, want = rows_of_spark(job(spark, few_commits)), rows_of_sql(duck(few_commits), query)
    assert got == want, diff(got, want)
