"""Queries with reference SQL equal DuckDB's answer over the same Parquet tables."""

import duckdb
import pytest

from paytide import Payroll
from paytide.operators.quality import DQ_DOMAIN_SQL, DQ_NULLS_SQL, DQ_ORPHANS_SQL, DQ_UNIQUE_SQL
from paytide.sources.tables import SCHEMAS
from tests.conftest import data_dir

CASES = {"dq_orphans": DQ_ORPHANS_SQL, "dq_domain": DQ_DOMAIN_SQL, "dq_nulls": DQ_NULLS_SQL, "dq_unique": DQ_UNIQUE_SQL}


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, sf, name):
    folder = data_dir(sf)
    got = sorted(tuple(r) for r in getattr(Payroll.from_path(spark, folder), name)().collect())
    want = sorted(tuple(r) for r in duck(folder).execute(CASES[name]).fetchall())
    assert got == want


def test_operation_log_order_matches_sql(spark):
    folder = data_dir("sf0.001")
    got = [tuple(r) for r in Payroll.from_path(spark, folder).operation_log()
           .select("order_no", "op_date", "op_kind", "source_file", "seq", "doc").orderBy("order_no").collect()]
    sql = """
      WITH u AS (
        SELECT op_date, 'hire' AS op_kind, 1 AS r, source_file, seq, doc FROM hire_ops
        UNION ALL SELECT op_date, 'removal', 2, source_file, seq, doc FROM removal_ops
        UNION ALL SELECT op_date, CASE action WHEN 'attach' THEN 'attach' WHEN 'detach' THEN 'detach' END,
                         CASE action WHEN 'attach' THEN 3 ELSE 4 END, source_file, seq, doc FROM deduction_ops
        UNION ALL SELECT op_date, 'clock', 5, source_file, seq, doc FROM clock_marks
        UNION ALL SELECT op_date, 'shift', 6, source_file, seq, doc FROM shift_ops)
      SELECT row_number() OVER (ORDER BY op_date, r, source_file, seq) AS order_no,
             op_date, op_kind, source_file, seq, doc FROM u ORDER BY order_no"""
    want = [tuple(r) for r in duck(folder).execute(sql).fetchall()]
    assert len(got) == len(want)
    # identical copies may take either of their consecutive numbers
    assert sorted(got, key=lambda r: (r[0], str(r))) == sorted(want, key=lambda r: (r[0], str(r))) or \
        [r[1:] for r in got] == [r[1:] for r in want]
