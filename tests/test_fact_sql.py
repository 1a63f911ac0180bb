"""The fact assembly against SQL over the same cleaned silver tables."""

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from cleanledger.operators.fact import FACT_COLUMNS
from cleanledger.plans import reference_sql as R
from cleanledger.plans.gold import gold
from cleanledger.plans.retail_tables import Silver

SILVER = ("crm", "productos", "pedidos", "lineas_pedido", "ventas_pos", "devoluciones_online", "devoluciones_tienda")


def _norm(v):
    if isinstance(v, Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_fact_matches_sql_over_silver(spark, data_dir, folder_name):
    folder = os.path.join(data_dir, folder_name)
    out = tempfile.mkdtemp(prefix="silver-", dir="/tmp")
    s = Silver(spark, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SILVER:
        path = os.path.join(out, name)
        s.table(name).write.parquet(path)
        con.execute(f"CREATE VIEW silver_{name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    expected = con.execute(R.FACT_FROM_SILVER_SQL).fetchall()
    assert [d[0] for d in con.description] == FACT_COLUMNS
    got = gold(spark, folder).fact.select(*FACT_COLUMNS).collect()
    assert sorted((tuple(_norm(v) for v in r) for r in got), key=_key) == \
        sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
