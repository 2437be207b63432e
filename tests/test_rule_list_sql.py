"""rule_list against its SQL statement run by DuckDB over the same table."""

import duckdb

from duebook import jobs
from duebook.plans.audit import RULE_LIST_SQL


def test_rule_list_matches_sql(spark, tables_root):
    path = tables_root / "sf0.001"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW rule_catalog AS SELECT * FROM read_parquet('{path}/rule_catalog.parquet')")
    want = sorted(con.execute(RULE_LIST_SQL).fetchall())
    got = sorted(tuple(r) for r in jobs.rule_list(spark, str(path)).collect())
    assert got == want
