"""Retail jobs over a landing folder: each takes (spark, base_dir) and returns a
lazy DataFrame built from the landed tables.

`base_dir` holds one table per source, stored as `<name>.parquet` (CSV
exports saved as Parquet). Jobs that save tables write under a fresh folder
inside the session's shared checkpoint folder (spark.checkpoint.dir).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cleanledger.functions import cleaning as C
from cleanledger.functions import vocab as V
from cleanledger.operators import (
    approx,
    churn,
    contracts,
    dashboard,
    features,
    identity,
    insights,
    profile,
    scoring,
    summaries,
)
from cleanledger.operators.fact import (
    FACT_COLUMNS,
    movements_only,
    online_returns,
    online_sales,
    pos_sales,
    slice_fact,
    store_returns,
)
from cleanledger.operators.keys import number_rows, number_stored_rows, range_count
from cleanledger.plans.gold import gold
from cleanledger.plans.retail_tables import CAMPAIGN, SOURCES, Silver, read_source
from cleanledger.sources.tables import scratch_root, write_table

# Numeric columns of the landed tables (amounts, prices, costs, quantities,
# percentages, stock, points, sizes and coordinates).
NUMERIC_COLUMNS = {
    "crm": ("puntos_acumulados",),
    "productos": ("precio_venta", "coste_unitario", "iva_pct", "peso_kg", "largo_cm", "ancho_cm", "alto_cm"),
    "tiendas": ("metros_cuadrados", "lat", "lon"),
    "pedidos": ("importe_total", "gastos_envio"),
    "lineas_pedido": ("cantidad", "precio_unitario", "descuento_pct", "descuento_importe", "importe_linea", "iva_pct"),
    "ventas_pos": ("cantidad", "precio_unitario", "descuento_pct", "descuento_importe", "importe_linea"),
    "devoluciones_online": ("cantidad_devuelta", "importe_reembolsado"),
    "devoluciones_tienda": ("cantidad_devuelta", "importe_reembolsado"),
    "stock_diario": ("stock_cierre", "stock_reservado", "stock_en_transito", "stock_minimo"),
}

# Event-time columns (timestamps) and calendar-date columns.
TIMESTAMP_COLUMNS = {
    "ventas_pos": ("fecha_hora",),
    "pedidos": ("fecha_pedido", "ultima_actualizacion"),
    "crm": ("ultima_actualizacion",),
    "devoluciones_online": ("fecha_devolucion",),
    "devoluciones_tienda": ("fecha_devolucion",),
}
DATE_COLUMNS = {
    "crm": ("fecha_alta_programa", "fecha_nacimiento", "fecha_baja"),
    "productos": ("fecha_alta_catalogo",),
    "tiendas": ("fecha_apertura",),
    "stock_diario": ("fecha",),
}

# Label columns that vocabularies look up by match key.
LABEL_COLUMNS = {
    "crm": ("tier_fidelizacion", "consentimiento_marketing"),
    "productos": ("categoria",),
    "lineas_pedido": ("categoria",),
    "ventas_pos": ("categoria",),
    "pedidos": ("metodo_pago",),
    "devoluciones_tienda": ("metodo_reembolso", "motivo_devolucion"),
    "devoluciones_online": ("motivo_devolucion",),
}


def _is_id(column: str) -> bool:
    return column.endswith("_id") or column.endswith("_id_original")


def _raw_values(spark: SparkSession, base_dir: str, columns: dict[str, tuple[str, ...]] | None,
                keep_null: bool = False) -> DataFrame:
    """Distinct raw values of the given columns (all columns when None).

    One `explode` per table instead of one union branch per column.
    """
    parts = []
    names = SOURCES if columns is None else tuple(columns)
    for name in names:
        df = read_source(spark, base_dir, name)
        cols = df.columns if columns is None else list(columns[name])
        parts.append(df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("raw_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if not keep_null:
        out = out.where(F.col("raw_value").isNotNull())
    return out.distinct()


def _id_columns(spark: SparkSession, base_dir: str) -> dict[str, tuple[str, ...]]:
    out = {}
    for name in SOURCES:
        cols = tuple(c for c in read_source(spark, base_dir, name).columns if _is_id(c))
        if cols:
            out[name] = cols
    return out


# ---------------------------------------------------------------- cleaning


def clean_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw text value and its null-cleaned form."""
    return _raw_values(spark, base_dir, None).select("raw_value", C.clean_nulls("raw_value").alias("clean_value"))


def clean_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw identifier and its cleaned identifier."""
    vals = _raw_values(spark, base_dir, _id_columns(spark, base_dir))
    return vals.select("raw_value", C.clean_id("raw_value").alias("clean_id"))


def clean_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw text value with whitespace collapsed and nulls cleaned."""
    return _raw_values(spark, base_dir, None).select("raw_value", C.clean_text("raw_value").alias("clean_value"))


def clean_match_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw label value and its vocabulary match key."""
    vals = _raw_values(spark, base_dir, LABEL_COLUMNS)
    return vals.select("raw_value", C.match_key("raw_value").alias("match_key"))


def clean_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw email and its cleaned, lower-cased form."""
    vals = _raw_values(spark, base_dir, {"crm": ("email",)})
    return vals.select("raw_value", C.clean_email("raw_value").alias("clean_email"))


def clean_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw numeric text parsed as decimal(18,4)."""
    vals = _raw_values(spark, base_dir, NUMERIC_COLUMNS)
    return vals.select("raw_value", C.parse_amount("raw_value").alias("value"))


def clean_integers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw loyalty-points text parsed as an integer."""
    vals = _raw_values(spark, base_dir, {"crm": ("puntos_acumulados",)})
    return vals.select("raw_value", C.parse_integer("raw_value").alias("value"))


def clean_booleans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw yes/no text parsed as a boolean."""
    vals = _raw_values(spark, base_dir, {"crm": ("consentimiento_marketing",)})
    return vals.select("raw_value", C.parse_bool("raw_value").alias("value"))


def clean_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw event-time text parsed as a timestamp."""
    vals = _raw_values(spark, base_dir, TIMESTAMP_COLUMNS)
    return vals.select("raw_value", C.parse_timestamp("raw_value").alias("value"))


def clean_long_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct date texts that fit no numeric layout, parsed as long dates."""
    cols: dict[str, tuple[str, ...]] = {}
    for group in (TIMESTAMP_COLUMNS, DATE_COLUMNS):
        for t, cs in group.items():
            cols[t] = tuple(dict.fromkeys(cols.get(t, ()) + cs))
    vals = _raw_values(spark, base_dir, cols).where(~C.fits_numeric_layout("raw_value"))
    return vals.select("raw_value", C.parse_long_date("raw_value").alias("value"))


def clean_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw calendar-date text parsed as a date."""
    vals = _raw_values(spark, base_dir, DATE_COLUMNS)
    return vals.select("raw_value", C.parse_date("raw_value").alias("value"))


def map_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw category and its canonical category."""
    vals = _raw_values(spark, base_dir, {"productos": ("categoria",), "lineas_pedido": ("categoria",),
                                         "ventas_pos": ("categoria",)})
    return vals.select("raw_value", V.map_category("raw_value").alias("categoria"))


def map_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw loyalty tier and its canonical tier."""
    vals = _raw_values(spark, base_dir, {"crm": ("tier_fidelizacion",)})
    return vals.select("raw_value", V.map_tier("raw_value").alias("tier"))


def map_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw payment or refund method and its canonical method."""
    vals = _raw_values(spark, base_dir, {"pedidos": ("metodo_pago",), "devoluciones_tienda": ("metodo_reembolso",)})
    return vals.select("raw_value", V.map_payment("raw_value").alias("metodo_pago"))


def map_return_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct free-text return reason and its reason label."""
    vals = _raw_values(spark, base_dir, {"devoluciones_online": ("motivo_devolucion",),
                                         "devoluciones_tienda": ("motivo_devolucion",)})
    return vals.select("raw_value", V.map_return_reason("raw_value").alias("motivo_devolucion_norm"))


def flag_parse_success(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct refund text (null included): whether it parses, and its rows."""
    parts = [
        read_source(spark, base_dir, t).select(F.col("importe_reembolsado").alias("raw_value"))
        for t in ("devoluciones_online", "devoluciones_tienda")
    ]
    counts = parts[0].unionByName(parts[1]).groupBy("raw_value").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("raw_value", C.parse_ok("raw_value", C.parse_amount("raw_value")).alias("ok"), "n")


# ---------------------------------------------------------------- silver


def conform_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return Silver(spark, base_dir).crm


def conform_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return Silver(spark, base_dir).productos


def conform_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    return Silver(spark, base_dir).tiendas


def conform_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return Silver(spark, base_dir).pedidos


def conform_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return Silver(spark, base_dir).lineas_pedido


def conform_pos_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return Silver(spark, base_dir).ventas_pos


def conform_online_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return Silver(spark, base_dir).devoluciones_online


def conform_store_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return Silver(spark, base_dir).devoluciones_tienda


def conform_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return Silver(spark, base_dir).stock_diario


# ---------------------------------------------------------------- movements and fact


def movements_pos_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Silver(spark, base_dir)
    return movements_only(pos_sales(s.ventas_pos, s.productos))


def movements_online_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Silver(spark, base_dir)
    return movements_only(online_sales(s.lineas_pedido, s.pedidos, s.productos))


def movements_online_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Silver(spark, base_dir)
    return movements_only(online_returns(s.devoluciones_online, s.lineas_pedido, s.pedidos, s.productos))


def movements_store_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Silver(spark, base_dir)
    return movements_only(store_returns(s.devoluciones_tienda, s.ventas_pos, s.productos))


def fact_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored fact without surrogate IDs (what every analysis reads)."""
    return gold(spark, base_dir).fact


FACT_ORDER = ("source_file", "doc_id", "line_id", "return_id")


def with_fact_ids(fact: DataFrame) -> DataFrame:
    """Gapless F000001-style IDs, ordered by source file, document, line and return, for the stored fact."""
    return number_stored_rows(fact, FACT_ORDER).select(*FACT_COLUMNS, "fact_id")


def transaction_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build, number and save the fact, checked on its way to the table; return it."""
    return _checked_fact(spark, base_dir)[0]


def _checked_fact(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The saved fact and its saved contract report."""
    root = scratch_root(spark, "fact")
    saved, report = contracts.validate_while_saving(
        with_fact_ids(fact_rows(spark, base_dir)), contracts.FACT_GOLD,
        lambda fact: write_table(fact, "gold_fact_transacciones", root),
    )
    return saved, write_table(report, "dq_gold_fact_contract", root)


def one_write_numbering(spark: SparkSession, base_dir: str) -> DataFrame:
    """The IDs of `surrogate_ids`, given to the stored fact without a checkpoint."""
    return number_stored_rows(fact_rows(spark, base_dir), FACT_ORDER).select("fact_id", *FACT_ORDER)


def surrogate_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    keys = fact_rows(spark, base_dir).select(*FACT_ORDER)
    return number_rows(keys, FACT_ORDER, partitions=range_count(keys)).select("fact_id", *FACT_ORDER)


def recency_anchor(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.recency_anchor(fact_rows(spark, base_dir))


# ---------------------------------------------------------------- features and scores


def stock_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.stock_risk(Silver(spark, base_dir).stock_diario)


def customer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold(spark, base_dir).features


def product_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.product_features(fact_rows(spark, base_dir), Silver(spark, base_dir).stock_diario)


def score_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored customer scores."""
    return gold(spark, base_dir).score


def customer_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer scores, computed from the saved features and saved themselves."""
    return gold(spark, base_dir).score


def churn_threshold_tuning(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.tune_churn_thresholds(score_table(spark, base_dir), Silver(spark, base_dir).crm)


def approx_distinct_customers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.distinct_customers_by_month(fact_rows(spark, base_dir))


def approx_ticket_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.ticket_quantiles(fact_rows(spark, base_dir))


# ---------------------------------------------------------------- classification


# ---------------------------------------------------------------- measures and ranking


# ---------------------------------------------------------------- profiles and reports


def profile_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    names = SOURCES + (CAMPAIGN,)
    return profile.table_sizes({n: read_source(spark, base_dir, n) for n in names})


def profile_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.value_counts(read_source(spark, base_dir, "crm"), "tier_fidelizacion")


def profile_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    keys = {"crm": "customer_id", "productos": "product_id", "tiendas": "store_id",
            "devoluciones_online": "return_id", "devoluciones_tienda": "return_id"}
    return profile.duplicate_keys({t: (read_source(spark, base_dir, t), k) for t, k in keys.items()})


def profile_label_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.label_mapping(read_source(spark, base_dir, "crm"), "tier_fidelizacion", V.map_tier, "tier")


def customer_360(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per CRM customer: tier, consent, behaviour, score, risk and
    campaign enrolment."""
    crm = Silver(spark, base_dir).crm.where(F.col("customer_id").isNotNull())
    score = score_table(spark, base_dir).select(
        "customer_id", "gasto_total", "frecuencia", "recencia_dias", "score", "riesgo_fuga"
    )
    enrolled = (
        read_source(spark, base_dir, CAMPAIGN).select("customer_id").distinct().withColumn("_enrolled", F.lit(True))
    )
    return (
        crm.join(score, "customer_id", "left")
        .join(enrolled, "customer_id", "left")
        .select(
            "customer_id", V.map_tier("tier_fidelizacion_raw").alias("tier"), "consentimiento_marketing",
            "email", "gasto_total", "frecuencia", "recencia_dias", "score", "riesgo_fuga",
            F.coalesce(F.col("_enrolled"), F.lit(False)).alias("en_campania"),
        )
    )


# ---------------------------------------------------------------- contracts


def contract_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return contracts.validate(read_source(spark, base_dir, "crm"), contracts.CRM_BRONZE)


def contract_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    return contracts.validate(read_source(spark, base_dir, "tiendas"), contracts.STORES_BRONZE)


def contract_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return contracts.validate(fact_rows(spark, base_dir), contracts.FACT_GOLD)


def contracts_while_writing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report of `contract_fact`, counted while the numbered fact is saved."""
    return _checked_fact(spark, base_dir)[1]



# ---------------------------------------------------------------- single operators over the landed tables

MOVEMENT_KEY = ("source_file", "doc_id", "line_id", "return_id")


def signed_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantities and amounts with returns negated."""
    return fact_rows(spark, base_dir).select(*MOVEMENT_KEY, "tipo_movimiento", "es_devolucion", "cantidad_abs",
                                             "importe_abs", "cantidad_signed", "importe_signed")


def line_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line cost (unit cost x quantity) and margin (sales only; 0 on returns)."""
    return fact_rows(spark, base_dir).select(*MOVEMENT_KEY, "tipo_movimiento", "coste_unitario", "cantidad_abs",
                                             "coste_total", "importe_abs", "margen_bruto")


def movement_parse_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each movement has a parsed date and a parsed amount."""
    return fact_rows(spark, base_dir).select(*MOVEMENT_KEY, "fecha_movimiento", "importe_abs",
                                             "flag_fecha_parseada", "flag_importe_parseado")


def fact_slice(spark: SparkSession, base_dir: str, channel: str | None = None,
               category: str | None = None) -> DataFrame:
    """Fact rows of a dashboard slice (no filter by default)."""
    return slice_fact(fact_rows(spark, base_dir), channel, category)


def product_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale lines with description, category and subcategory from the line,
    else the product master, and the master's unit cost."""
    cols = ("source_file", "line_id", "product_id", "descripcion_producto", "categoria", "subcategoria",
            "coste_unitario")
    return movements_pos_sales(spark, base_dir).select(*cols).unionByName(
        movements_online_sales(spark, base_dir).select(*cols))


def order_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines with the date, customer, currency, status and origin of their header."""
    return movements_online_sales(spark, base_dir).select(
        "doc_id", "line_id", "fecha_movimiento", "customer_id", "moneda", "estado_pedido", "origen")


def _return_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    return movements_online_returns(spark, base_dir).unionByName(movements_store_returns(spark, base_dir))


def return_to_sale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Returns with the sold line they point to (price and product attributes)."""
    return _return_movements(spark, base_dir).select(
        "source_file", "return_id", "line_id", "precio_unitario", "descripcion_producto", "categoria", "subcategoria")


def return_fallback_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Returns with document, product, customer and store taken from the return,
    else from the sold line or order."""
    return _return_movements(spark, base_dir).select(
        "source_file", "return_id", "doc_id", "product_id", "customer_id", "store_id")


def integrity_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each movement's customer and product exist in their masters."""
    return fact_rows(spark, base_dir).select(*MOVEMENT_KEY, "customer_id", "product_id", "flag_customer_in_crm",
                                             "flag_product_in_master", "estado_producto_master")


def stock_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock-out risk and mean stock attached to each product feature row."""
    return product_features(spark, base_dir).select(
        "product_id", "descripcion_producto", "categoria", "subcategoria", "riesgo_rotura_stock", "stock_medio")


def active_at_risk(spark: SparkSession, base_dir: str, channel: str | None = None,
                   category: str | None = None) -> DataFrame:
    """At-risk customers with at least one movement in the slice."""
    sl = fact_slice(spark, base_dir, channel, category).where(F.col("customer_id").isNotNull())
    return score_table(spark, base_dir).where(F.col("riesgo_fuga")).join(
        sl.select("customer_id"), "customer_id", "left_semi").select("customer_id", "score", "recencia_dias")


def dedupe_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per master table: rows landed and rows kept, one per cleaned key."""
    parts = []
    for name in ("crm", "productos", "tiendas"):
        landed = read_source(spark, base_dir, name).agg(F.count(F.lit(1)).alias("rows_landed"))
        kept = Silver(spark, base_dir).table(name).agg(F.count(F.lit(1)).alias("rows_kept"))
        parts.append(landed.select(F.lit(name).alias("table_name"), "rows_landed",
                                   kept.scalar().alias("rows_kept")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def normalised_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend and frequency scaled by their maxima, inverted recency and returns."""
    return score_table(spark, base_dir).select("customer_id", "gasto_norm", "frecuencia_norm", "recencia_norm",
                                               "dev_norm")


def churn_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, score and the churn-risk flag per customer."""
    return score_table(spark, base_dir).select("customer_id", "recencia_dias", "score", "riesgo_fuga")


def preview_fact(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The first n fact rows in movement order (a checkable preview)."""
    fact = fact_rows(spark, base_dir)
    order = [F.col(c).asc_nulls_first() for c in MOVEMENT_KEY] + [F.col(c).asc_nulls_first() for c in
                                                                 ("fecha_movimiento", "customer_id", "product_id")]
    return fact.orderBy(*order).limit(n).select(*MOVEMENT_KEY, "tipo_movimiento", "fecha_movimiento", "customer_id",
                                                "product_id", "importe_abs")


def union_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four movement sources stacked in the 29-column shape, every row kept."""
    return (movements_pos_sales(spark, base_dir).unionByName(movements_online_sales(spark, base_dir))
            .unionByName(movements_online_returns(spark, base_dir))
            .unionByName(movements_store_returns(spark, base_dir)))


def _one_rule(df: DataFrame, suite: str, rule) -> DataFrame:
    return contracts.validate(df, contracts.Suite(suite, (rule,)))


def customer_ids_present(spark: SparkSession, base_dir: str) -> DataFrame:
    return _one_rule(read_source(spark, base_dir, "crm"), "crm_ids_present", contracts.not_null("customer_id"))


def customer_ids_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    return _one_rule(read_source(spark, base_dir, "crm"), "crm_ids_unique", contracts.unique("customer_id"))


def emails_well_formed(spark: SparkSession, base_dir: str) -> DataFrame:
    return _one_rule(read_source(spark, base_dir, "crm"), "crm_emails",
                     contracts.matches("email", contracts.EMAIL_PATTERN, 0.90))


def tiers_canonical(spark: SparkSession, base_dir: str) -> DataFrame:
    return _one_rule(read_source(spark, base_dir, "crm"), "crm_tiers",
                     contracts.in_set("tier_fidelizacion", ("Bronce", "Plata", "Oro", "Platino")))


def amounts_in_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return _one_rule(fact_rows(spark, base_dir), "fact_amounts", contracts.between("importe_abs", 0, 50000, 0.995))


def all_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw customer, raw store and fact suites in one report."""
    return (contract_customers(spark, base_dir).unionByName(contract_stores(spark, base_dir))
            .unionByName(contract_fact(spark, base_dir)))


# ---------------------------------------------------------------- dashboard choices and business questions


def dashboard_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.kpis_by_choice(fact_rows(spark, base_dir), score_table(spark, base_dir))


def dashboard_risk_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.risk_lists_by_choice(fact_rows(spark, base_dir), score_table(spark, base_dir))


def store_month_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.store_month_returns(fact_rows(spark, base_dir))


def return_adjusted_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.return_adjusted_margin(fact_rows(spark, base_dir))


def refund_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.refund_audit(fact_rows(spark, base_dir))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.products_bought_together(fact_rows(spark, base_dir))


def stock_cover_days(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Silver(spark, base_dir)
    return insights.stock_cover_days(s.stock_diario, s.ventas_pos)


def customer_tier_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.tier_changes(read_source(spark, base_dir, "crm"))


def campaign_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.campaign_results(read_source(spark, base_dir, CAMPAIGN), fact_rows(spark, base_dir))


# Columns that hold money.
MONEY_COLUMNS = {
    "productos": ("precio_venta", "coste_unitario"),
    "pedidos": ("importe_total", "gastos_envio"),
    "lineas_pedido": ("precio_unitario", "descuento_importe", "importe_linea"),
    "ventas_pos": ("precio_unitario", "descuento_importe", "importe_linea"),
    "devoluciones_online": ("importe_reembolsado",),
    "devoluciones_tienda": ("importe_reembolsado",),
}


def thousands_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money that goes unread because amounts have thousands marks, per column."""
    parts = [profile.thousands_loss(read_source(spark, base_dir, t), t, c) for t, c in MONEY_COLUMNS.items()]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- customers over time


def duplicate_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """People enrolled under several customer IDs, by shared email or phone."""
    return identity.duplicate_customers(Silver(spark, base_dir).crm)


def churn_model(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Who stops buying: trains a model and saves it, by default in a new folder,
    or scores with the one already saved at `path`."""
    return churn.churn_model(fact_rows(spark, base_dir), path or scratch_root(spark, "churn-model"))


def mergeable_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers and basket values of rolling years, from stored daily summaries."""
    path = scratch_root(spark, "daily-summaries")
    summaries.refresh_summaries(fact_rows(spark, base_dir), path)
    return summaries.rolling_years(summaries.stored_summaries(spark, path))


def customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers still buying, month by month after their first purchase."""
    return insights.customer_cohorts(fact_rows(spark, base_dir))
