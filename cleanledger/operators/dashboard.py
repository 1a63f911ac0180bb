"""The dashboard's figures for every channel and category a user can choose.

The fact is read once and added up by its own channel and category. Only these
few sums meet the choices, each of which takes the values that fit it, so no
choice costs a scan of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanledger.functions.vocab import CATEGORIES
from cleanledger.operators.fact import RETURN, SALE
from cleanledger.operators.measures import customers_at_risk, ratio
from cleanledger.operators.ranking import TOP_K, at_risk

ANY_CHANNEL, ANY_CATEGORY = "TODOS", "TODAS"
CHANNELS = (ANY_CHANNEL, "POS", "ONLINE")
CATEGORY_CHOICES = (ANY_CATEGORY, *CATEGORIES)


def _fitting(value: str, choices: tuple[str, ...]) -> Column:
    """The choices that a row with this value belongs to: its own and the open one."""
    every, *named = choices
    both = F.array(F.lit(every), F.col(value))
    return F.explode(F.when(F.col(value).isin(*named), both).otherwise(F.array(F.lit(every))))


def _by_choice(sums: DataFrame) -> DataFrame:
    """Each row once per choice that it fits, as `filtro_canal` and `filtro_categoria`."""
    return sums.withColumn("filtro_canal", _fitting("canal_movimiento", CHANNELS)).withColumn(
        "filtro_categoria", _fitting("categoria", CATEGORY_CHOICES)
    )


def kpis_by_choice(fact: DataFrame, score: DataFrame) -> DataFrame:
    """One KPI row per choice, also where no movement fits it."""

    def total(kind: str, column: str) -> Column:
        return F.sum(F.when(F.col("tipo_movimiento") == kind, F.col(column)))

    sums = fact.groupBy("canal_movimiento", "categoria").agg(
        total(SALE, "importe_abs").alias("v"), total(SALE, "margen_bruto").alias("m"), total(RETURN, "importe_abs").alias("d")
    )
    found = _by_choice(sums).groupBy("filtro_canal", "filtro_categoria").agg(*(F.sum(c).alias(c) for c in "vmd"))
    choices = fact.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, CHANNELS))).alias("filtro_canal")).select(
        "filtro_canal", F.explode(F.array(*map(F.lit, CATEGORY_CHOICES))).alias("filtro_categoria")
    )
    return choices.join(found, ["filtro_canal", "filtro_categoria"], "left").select(
        F.col("filtro_canal").alias("canal"), F.col("filtro_categoria").alias("categoria"),
        F.col("v").cast("double").alias("ventas_netas"), F.col("m").cast("double").alias("margen_bruto"),
        ratio(F.col("d"), F.col("v")).alias("tasa_devolucion"), customers_at_risk(score).scalar().alias("clientes_en_riesgo"),
    )


def risk_lists_by_choice(fact: DataFrame, score: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per choice, the at-risk customers active in it, the top k with ties, with
    their dominant channel and preferred category among the choice's movements."""
    risky = at_risk(score).select("customer_id", "score", "recencia_dias", "gasto_total", "tasa_devolucion_cliente")
    sales = F.sum(F.when(F.col("tipo_movimiento") == SALE, F.col("importe_abs")))
    sums = fact.join(risky, "customer_id", "left_semi").groupBy("customer_id", "canal_movimiento", "categoria").agg(
        F.count("*").alias("n"), F.coalesce(sales, F.lit(0)).alias("v")
    )
    active = _by_choice(sums)
    key = ["filtro_canal", "filtro_categoria", "customer_id"]
    order = Window.partitionBy(*key[:2]).orderBy(F.col("score"), F.desc("recencia_dias"), F.desc("gasto_total"))
    top = active.select(*key).distinct().join(risky, "customer_id")
    top = top.withColumn("_rank", F.rank().over(order)).where(F.col("_rank") <= k)
    listed = active.join(top.select(*key), key, "left_semi")
    most_rows = F.struct(-F.col("n"), "canal_movimiento")
    channel = listed.groupBy(*key, "canal_movimiento").agg(F.sum("n").alias("n"))
    channel = channel.groupBy(*key).agg(F.min_by("canal_movimiento", most_rows).alias("canal"))
    most_sales = F.struct(-F.col("v"), F.col("categoria").isNotNull(), "categoria")
    category = listed.groupBy(*key, "categoria").agg(F.sum("v").alias("v"))
    category = category.groupBy(*key).agg(F.min_by("categoria", most_sales).alias("categoria_preferida"))
    return top.join(channel, key).join(category, key).select(
        *key, "canal", "score", "recencia_dias", "gasto_total", "tasa_devolucion_cliente", "categoria_preferida"
    )
