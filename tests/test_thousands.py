from decimal import Decimal

from cleanledger.operators.conform import THOUSANDS_SETTING, project
from cleanledger.operators.profile import thousands_loss
from cleanledger.plans.retail_tables import SPECS

PRICES = ["€1.181,56", "1.234.567", "1,234.56", "2.073", "-1.000", "-1.000.000,5", "1.181,56\n", "N/A", None, "12,5"]


def test_thousands_marks_are_read_on_request(spark):
    cols = dict.fromkeys(f.raw for f in SPECS["productos"].fields)
    df = spark.createDataFrame([(p,) for p in PRICES], "precio_venta string")
    df = df.selectExpr(*[c if c == "precio_venta" else f"CAST(NULL AS STRING) AS {c}" for c in cols])

    def read():
        return [r[0] for r in project(df, SPECS["productos"]).select("precio_venta").collect()]

    plain = [None, None, None, Decimal("2.073"), Decimal(-1), None, None, None, None, Decimal("12.5")]
    assert read() == plain
    spark.conf.set(THOUSANDS_SETTING, "true")
    try:
        marked = read()
    finally:
        spark.conf.unset(THOUSANDS_SETTING)
    assert marked == [Decimal("1181.56"), Decimal(1234567), None, *plain[3:5], Decimal("-1000000.5"), *plain[6:]]
    (row,) = thousands_loss(df, "productos", ["precio_venta"]).collect()
    assert tuple(row) == ("productos", "precio_venta", 8, 3, 3, 2, 235748.06)
