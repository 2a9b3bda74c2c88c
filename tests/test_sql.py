"""Jobs against the DuckDB SQL kept beside them."""

from __future__ import annotations

import duckdb
import pytest

from citygauge import jobs
from citygauge.sql import oracle_queries
from citygauge.sources.raw import SCHEMAS
from tests.compare import assert_same_rows

SQL = oracle_queries()


def run_duckdb(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, root, dataset, name):
    data = f"{root}/{dataset}"
    got = [tuple(r) for r in getattr(jobs, name)(spark, data).collect()]
    assert_same_rows(got, run_duckdb(data, SQL[name]))
