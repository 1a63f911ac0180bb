"""Customer and product features from the transaction fact.

All of these are grouped aggregates (partial aggregation before the shuffle),
so a hot customer such as the walk-in GUEST is combined map-side. The one
global value, the recency anchor, is a scalar subquery: Spark computes it once
and ships a single value, with no eager job while the plan is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanledger.operators.fact import RETURN, SALE


def _sale() -> Column:
    return F.col("tipo_movimiento") == SALE


def _return() -> Column:
    return F.col("tipo_movimiento") == RETURN


def _sum_if(cond: Column, value: str) -> Column:
    return F.sum(F.when(cond, F.col(value)))


def recency_anchor(fact: DataFrame) -> DataFrame:
    """One row: the latest movement time, sales and returns alike."""
    return fact.agg(F.max("fecha_movimiento").alias("anchor"))


def customer_features(fact: DataFrame, anchor: Column | None = None) -> DataFrame:
    """Per non-null customer: spend, frequency, last purchase, refunds, returns,
    average basket, return rate and recency in days.

    `anchor` defaults to the latest movement time of the whole fact.
    """
    if anchor is None:
        anchor = recency_anchor(fact).scalar()
    agg = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.coalesce(_sum_if(_sale(), "importe_abs"), F.lit(0)).alias("_spend"),
            F.count_distinct(F.when(_sale(), F.col("doc_id"))).alias("frecuencia"),
            F.max(F.when(_sale(), F.col("fecha_movimiento"))).alias("ultima_compra"),
            F.coalesce(_sum_if(_return(), "importe_abs"), F.lit(0)).alias("_refunds"),
            F.count_if(_return()).alias("num_devoluciones"),
        )
    )
    spend = F.col("_spend").cast("double")
    refunds = F.col("_refunds").cast("double")
    return agg.select(
        "customer_id",
        spend.alias("gasto_total"),
        "frecuencia",
        "ultima_compra",
        refunds.alias("importe_devoluciones"),
        "num_devoluciones",
        F.when(F.col("frecuencia") > 0, spend / F.col("frecuencia")).alias("ticket_medio"),
        F.when(F.col("_spend") > 0, refunds / spend).otherwise(F.lit(0.0)).alias("tasa_devolucion_cliente"),
        F.datediff(F.to_date(anchor), F.to_date(F.col("ultima_compra"))).alias("recencia_dias"),
    )


def stock_risk(stock: DataFrame) -> DataFrame:
    """Per product: share of stock rows below the minimum, and mean closing stock."""
    below = F.coalesce(F.col("stock_cierre") < F.col("stock_minimo"), F.lit(False))
    return (
        stock.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            (F.count_if(below) / F.count(F.lit(1))).alias("riesgo_rotura_stock"),
            F.avg(F.col("stock_cierre").cast("double")).alias("stock_medio"),
        )
    )


PRODUCT_GRAIN = ("product_id", "descripcion_producto", "categoria", "subcategoria")


def product_features(fact: DataFrame, stock: DataFrame, grain=PRODUCT_GRAIN) -> DataFrame:
    """Per product grain: sales, margin, returns, units, return rate and the
    product's stock figures (repeated on every row of the product)."""
    agg = fact.groupBy(*grain).agg(
        F.coalesce(_sum_if(_sale(), "importe_abs"), F.lit(0)).alias("_ventas"),
        F.coalesce(_sum_if(_sale(), "margen_bruto"), F.lit(0)).alias("_margen"),
        F.coalesce(_sum_if(_return(), "importe_abs"), F.lit(0)).alias("_dev"),
        F.coalesce(_sum_if(_sale(), "cantidad_abs"), F.lit(0)).alias("_uds"),
    )
    risk = stock_risk(stock).withColumnRenamed("product_id", "_s_pid")
    j = agg.join(risk, agg["product_id"] == risk["_s_pid"], "left")
    ventas = F.col("_ventas").cast("double")
    return j.select(
        *grain,
        ventas.alias("ventas"),
        F.col("_margen").cast("double").alias("margen_bruto"),
        F.col("_dev").cast("double").alias("devoluciones"),
        F.col("_uds").cast("double").alias("unidades_vendidas"),
        F.when(F.col("_ventas") > 0, F.col("_dev").cast("double") / ventas).otherwise(F.lit(0.0)).alias(
            "tasa_devolucion_producto"
        ),
        "riesgo_rotura_stock",
        "stock_medio",
    )
