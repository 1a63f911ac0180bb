"""Questions that shops, buyers and marketing ask of the fact and its masters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanledger.functions import cleaning as C
from cleanledger.functions.vocab import map_tier
from cleanledger.operators.fact import FACT_COLUMNS, RETURN, SALE
from cleanledger.operators.features import stock_risk
from cleanledger.operators.keys import join_repeated, range_count
from cleanledger.operators.measures import ratio

STOCK_WINDOW_DAYS = 90
ROWS_COMPARED = 250_000  # by one task, when equal fact rows are sought


def _of(kind: str, value: Column | str) -> Column:
    return F.when(F.col("tipo_movimiento") == kind, F.col(value) if isinstance(value, str) else value)


def _sum(value: Column) -> Column:
    """A sum that is 0 when nothing adds."""
    return F.coalesce(F.sum(value), F.lit(0))


def store_month_returns(fact: DataFrame) -> DataFrame:
    """Return rate per physical store and month, beside the store's usual rate."""
    month = F.trunc(F.to_date("fecha_movimiento"), "month").alias("mes")
    months = fact.where("canal_movimiento = 'POS'").groupBy("store_id", month).agg(
        _sum(_of(SALE, "importe_abs")).alias("v"), _sum(_of(RETURN, "importe_abs")).alias("d"),
        F.count(_of(RETURN, F.lit(1))).alias("n_devoluciones"),
    )
    store = Window.partitionBy("store_id")  # a row per month, however many sales
    rated = months.withColumn("tasa_devolucion", ratio(F.col("d"), F.col("v"))).withColumn(
        "tasa_tienda", ratio(F.sum("d").over(store), F.sum("v").over(store))
    )
    return rated.select(
        "store_id", "mes", F.col("v").cast("double").alias("ventas"), F.col("d").cast("double").alias("devoluciones"),
        "n_devoluciones", "tasa_devolucion", "tasa_tienda",
        ratio(F.col("tasa_devolucion"), F.col("tasa_tienda")).alias("veces_lo_habitual"),
    )


def return_adjusted_margin(fact: DataFrame) -> DataFrame:
    """Margin per category after returns, whose goods come back at cost."""
    sums = fact.groupBy("categoria").agg(
        _sum(_of(SALE, "importe_abs")).alias("v"), _sum(_of(RETURN, "importe_abs")).alias("d"),
        _sum(_of(SALE, "margen_bruto")).alias("m"),
        _sum(_of(RETURN, F.col("importe_abs") - F.col("coste_total"))).alias("back"),
    )
    return sums.select(
        "categoria", F.col("v").cast("double").alias("ventas"), F.col("d").cast("double").alias("devoluciones"),
        ratio(F.col("d"), F.col("v")).alias("tasa_devolucion"), F.col("m").cast("double").alias("margen_bruto"),
        F.col("back").cast("double").alias("margen_devuelto"), (F.col("m") - F.col("back")).cast("double").alias("margen_ajustado"),
    )


def distinct_rows(fact: DataFrame) -> DataFrame:
    """The different rows of a stored fact. They are dealt by all columns, not by
    document: one that thousands of rows share would fill a task."""
    return fact.select(*FACT_COLUMNS).repartition(range_count(fact, ROWS_COMPARED), *FACT_COLUMNS).distinct()


def refund_audit(fact: DataFrame) -> DataFrame:
    """Documents refunded beyond what was sold or returned before the sale.

    Equal fact rows count once, so a repeated export raises no alarm. A sold
    total with an unreadable value is unknown and raises none either.
    """
    rows = distinct_rows(fact.where("doc_id IS NOT NULL"))

    def sold(column: str) -> Column:
        unknown = F.count_if((F.col("tipo_movimiento") == SALE) & F.col(column).isNull()) > 0
        return F.when(~unknown, _sum(_of(SALE, column)))

    day = F.to_date("fecha_movimiento")
    sums = rows.groupBy("doc_id").agg(
        sold("importe_abs").alias("importe_vendido"), _sum(_of(RETURN, "importe_abs")).alias("importe_devuelto"),
        sold("cantidad_abs").alias("unidades_vendidas"), _sum(_of(RETURN, "cantidad_abs")).alias("unidades_devueltas"),
        F.min(_of(SALE, day)).alias("_sold_on"), F.min(_of(RETURN, day)).alias("_returned_on"),
        F.count(_of(RETURN, F.lit(1))).alias("_returns"),
    ).where("_returns > 0")
    flags = {
        "exceso_importe": F.col("importe_devuelto") > F.col("importe_vendido"),
        "exceso_unidades": F.col("unidades_devueltas") > F.col("unidades_vendidas"),
        "antes_de_venta": F.col("_returned_on") < F.col("_sold_on"),
    }
    sums = sums.withColumns({name: F.coalesce(flag, F.lit(False)) for name, flag in flags.items()})
    totals = ("importe_vendido", "importe_devuelto", "unidades_vendidas", "unidades_devueltas")
    return sums.where(" OR ".join(flags)).select("doc_id", *(F.col(c).cast("double").alias(c) for c in totals), *flags)


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of products that share a ticket or order, with support, confidence and lift."""
    sold = fact.where((F.col("tipo_movimiento") == SALE) & F.col("doc_id").isNotNull() & F.col("product_id").isNotNull())
    baskets = sold.select("doc_id", "product_id").distinct()
    total = baskets.agg(F.count_distinct("doc_id")).scalar()
    a, b = (baskets.select("doc_id", F.col("product_id").alias(f"producto_{x}")) for x in "ab")
    together = join_repeated(a, b.withColumnRenamed("doc_id", "_doc"), "doc_id", "_doc", baskets, "doc_id")
    pairs = together.where("producto_a < producto_b").groupBy("producto_a", "producto_b").agg(F.count("*").alias("n_cestas"))
    uses = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    for x in "ab":
        pairs = pairs.join(uses.select(F.col("product_id").alias(f"producto_{x}"), F.col("n").alias(f"n_{x}")), f"producto_{x}")
    both = F.col("n_cestas")
    return pairs.select(
        "producto_a", "producto_b", "n_cestas", (both / total).alias("soporte"), (both / F.col("n_a")).alias("confianza_a_b"),
        (both / F.col("n_b")).alias("confianza_b_a"), (both / F.col("n_a") / (F.col("n_b") / total)).alias("lift"),
    )


def stock_cover_days(stock: DataFrame, pos_lines: DataFrame, *, day: str | None = None, window: int = STOCK_WINDOW_DAYS) -> DataFrame:
    """Days that the latest closing stock lasts at the sales rate of the last `window` days.

    `day` (yyyy-MM-dd) is the last day that counts, by default the latest in the stock table.
    """
    last = F.lit(day).cast("date") if day else stock.agg(F.max("fecha")).scalar()
    known = stock.where("product_id IS NOT NULL AND store_id IS NOT NULL AND stock_cierre IS NOT NULL")
    latest = known.where(F.col("fecha") <= last).groupBy("product_id", "store_id").agg(
        F.min(F.struct((-F.unix_date("fecha")).alias("back"), "stock_cierre", "fecha")).alias("s")
    )
    sold_on = F.to_date("fecha_hora")
    recent = pos_lines.where((sold_on <= last) & (sold_on > F.date_sub(last, window)))
    recent = recent.groupBy("product_id", "store_id").agg(F.sum("cantidad").cast("double").alias("sold"))
    units = F.coalesce("sold", F.lit(0.0))
    return (
        latest.join(recent, ["product_id", "store_id"], "left").join(stock_risk(stock), "product_id", "left")
        .select(
            "product_id", "store_id", F.col("s.fecha").alias("fecha_stock"), F.col("s.stock_cierre").alias("stock_cierre"),
            units.alias("unidades_recientes"),
            F.when(units > 0, F.col("s.stock_cierre").cast("double") / (units / window)).alias("dias_cobertura"),
            "riesgo_rotura_stock",
        )
    )


def tier_changes(raw_customers: DataFrame) -> DataFrame:
    """Changes of a customer's loyalty tier between exports, from all raw rows.
    Rows without a known customer, tier or time say nothing."""
    stated = raw_customers.select(
        C.clean_id("customer_id").alias("customer_id"), map_tier("tier_fidelizacion").alias("tier_nuevo"),
        C.parse_timestamp("ultima_actualizacion").alias("fecha_nueva"),
    ).dropna().groupBy("customer_id", "fecha_nueva").agg(F.min("tier_nuevo").alias("tier_nuevo"))
    history = Window.partitionBy("customer_id").orderBy("fecha_nueva")
    return stated.select(
        "customer_id", F.lag("tier_nuevo").over(history).alias("tier_anterior"),
        F.lag("fecha_nueva").over(history).alias("fecha_anterior"), "tier_nuevo", "fecha_nueva",
    ).where("tier_nuevo != tier_anterior")


def campaign_results(campaign: DataFrame, fact: DataFrame) -> DataFrame:
    """Per offer: who bought again after the first enrolment, how soon and for how much."""
    first = campaign.groupBy("customer_id").agg(F.min(F.struct("creado_el", "id", "oferta_sugerida")).alias("e")).select(
        "customer_id", "e.creado_el", "e.oferta_sugerida"
    )
    sales = fact.where(F.col("tipo_movimiento") == SALE).select("customer_id", "fecha_movimiento", "importe_abs")
    later = sales.join(first, "customer_id").where("fecha_movimiento > creado_el").groupBy("customer_id").agg(
        F.min("fecha_movimiento").alias("back_on"), F.sum("importe_abs").alias("spent")
    )
    days = F.datediff(F.to_date("back_on"), F.to_date("creado_el"))
    return first.join(later, "customer_id", "left").groupBy("oferta_sugerida").agg(
        F.count("*").alias("clientes"), F.count("back_on").alias("reactivados"),
        (F.count("back_on") / F.count("*")).alias("tasa_reactivacion"),
        _sum(F.col("spent")).cast("double").alias("ventas_posteriores"), F.avg(days).alias("dias_hasta_compra"),
    )


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """How many customers of each first month buy again, and for how much, month
    by month. Months in which none of them bought have no row."""
    dated = "tipo_movimiento = 'VENTA' AND customer_id IS NOT NULL AND fecha_movimiento IS NOT NULL"
    mes = F.trunc("fecha_movimiento", "month").alias("mes")
    months = fact.where(dated).groupBy("customer_id", mes).agg(F.sum("importe_abs").alias("importe"))
    # One row per customer and month, so no customer's window grows beyond the calendar.
    months = months.withColumn("cohorte", F.min("mes").over(Window.partitionBy("customer_id")))
    meses = F.months_between("mes", "cohorte").cast("int").alias("meses")
    active = months.groupBy("cohorte", meses).agg(
        F.count("*").alias("clientes_activos"), F.coalesce(F.sum("importe"), F.lit(0)).cast("double").alias("ventas")
    )
    size = F.max(F.when(F.col("meses") == 0, F.col("clientes_activos"))).over(Window.partitionBy("cohorte"))
    return active.withColumn("clientes_cohorte", size).select(
        "cohorte", "meses", "clientes_cohorte", "clientes_activos",
        (F.col("clientes_activos") / F.col("clientes_cohorte")).alias("retencion"), "ventas",
    )
