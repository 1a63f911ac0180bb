"""Signed transaction fact: sales and returns of both channels in one shape.

Each source becomes rows of a common 29-column movement shape; the four are
stacked by name and enriched with integrity flags, signed amounts and margin.
All joins are left outer equi-joins on conformed keys, so no movement is lost
and orphans are flagged rather than dropped. Parent tables are filtered to the
keys the returns actually reference (a left-semi join Spark can broadcast when
the key set is small) before the lookup join, so the large sales tables are
not shuffled in full just to find a few sold lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanledger.functions.vocab import map_return_reason
from cleanledger.operators.keys import join_repeated

MONEY = "decimal(18,4)"

# The common movement shape: (column, type) in output order.
MOVEMENT_SCHEMA: tuple[tuple[str, str], ...] = (
    ("source_system", "string"), ("source_file", "string"), ("canal_origen", "string"),
    ("canal_movimiento", "string"), ("tipo_movimiento", "string"), ("es_devolucion", "boolean"),
    ("fecha_movimiento", "timestamp"), ("store_id", "string"), ("doc_tipo", "string"), ("doc_id", "string"),
    ("line_id", "string"), ("return_id", "string"), ("customer_id", "string"), ("product_id", "string"),
    ("descripcion_producto", "string"), ("categoria", "string"), ("subcategoria", "string"),
    ("cantidad_abs", MONEY), ("precio_unitario", MONEY), ("descuento_pct", "double"),
    ("descuento_importe", MONEY), ("importe_abs", MONEY), ("moneda", "string"), ("coste_unitario", MONEY),
    ("estado_pedido", "string"), ("origen", "string"), ("motivo_devolucion_norm", "string"),
    ("caja_id", "string"), ("cajero_id", "string"),
)
MOVEMENT_COLUMNS = [c for c, _ in MOVEMENT_SCHEMA]

# Columns added to movements by the fact, in output order.
FACT_SCHEMA: tuple[tuple[str, str], ...] = MOVEMENT_SCHEMA + (
    ("flag_customer_in_crm", "boolean"), ("flag_product_in_master", "boolean"),
    ("estado_producto_master", "string"), ("cantidad_signed", MONEY), ("importe_signed", MONEY),
    ("coste_total", MONEY), ("margen_bruto", MONEY), ("flag_fecha_parseada", "boolean"),
    ("flag_importe_parseado", "boolean"),
)
FACT_COLUMNS = [c for c, _ in FACT_SCHEMA]

# Master attributes carried next to each movement; the master is always found
# by the movement's own product_id, so the fact reuses this lookup.
_MASTER_HIDDEN = ("_estado_master", "_in_master")

SALE = "VENTA"
RETURN = "DEVOLUCION"


def _master(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("product_id").alias("_m_pid"),
        F.col("nombre_producto").alias("_m_desc"),
        F.col("categoria").alias("_m_cat"),
        F.col("subcategoria").alias("_m_sub"),
        F.col("coste_unitario").alias("_m_cost"),
        F.col("estado_producto").alias("_estado_master"),
        F.lit(True).alias("_in_master"),
    )


def _shape(values: dict[str, str]) -> list[str]:
    """Movement columns in order as SQL expressions; unspecified ones are typed nulls."""
    out = []
    for name, dtype in MOVEMENT_SCHEMA:
        out.append(f"CAST({values.get(name, 'NULL')} AS {dtype}) AS {name}")
    return out + list(_MASTER_HIDDEN)


def _needed(parent: DataFrame, key: str, child: DataFrame, child_key: str) -> DataFrame:
    """Parent rows whose key the child references."""
    keys = child.select(F.col(child_key).alias(key)).where(F.col(key).isNotNull())
    return parent.join(keys, key, "left_semi")


def pos_sales(pos: DataFrame, products: DataFrame, master: DataFrame | None = None) -> DataFrame:
    """Till lines as movements; product attributes fall back to the master."""
    m = master if master is not None else _master(products)
    j = pos.join(m, pos["product_id"] == m["_m_pid"], "left")
    return j.selectExpr(*_shape({
        "source_system": "'POS'", "source_file": "'ventas_pos.csv'",
        "canal_origen": "'POS'", "canal_movimiento": "'POS'",
        "tipo_movimiento": "'VENTA'", "es_devolucion": "false",
        "fecha_movimiento": "fecha_hora", "store_id": "store_id", "doc_tipo": "'TICKET'",
        "doc_id": "ticket_id", "line_id": "ticket_line_id", "customer_id": "customer_id",
        "product_id": "product_id",
        "descripcion_producto": "coalesce(descripcion_producto, _m_desc)",
        "categoria": "coalesce(categoria, _m_cat)",
        "subcategoria": "coalesce(subcategoria, _m_sub)",
        "cantidad_abs": "cantidad", "precio_unitario": "precio_unitario",
        "descuento_pct": "descuento_pct", "descuento_importe": "descuento_importe",
        "importe_abs": "importe_linea", "moneda": "moneda", "coste_unitario": "_m_cost",
        "caja_id": "caja_id", "cajero_id": "cajero_id",
    }))


def online_sales(lines: DataFrame, orders: DataFrame, products: DataFrame,
                 master: DataFrame | None = None) -> DataFrame:
    """Order lines as movements; date, customer, currency, status and origin
    come from every header row of the order (a repeated header repeats the line)."""
    o = orders.select(
        F.col("order_id").alias("_o_id"), F.col("fecha_pedido").alias("_o_fecha"),
        F.col("customer_id").alias("_o_cust"), F.col("moneda").alias("_o_moneda"),
        F.col("estado_pedido").alias("_o_estado"), F.col("origen").alias("_o_origen"),
    )
    m = master if master is not None else _master(products)
    j = join_repeated(lines, o, "order_id", "_o_id", orders, "order_id").join(m, F.col("product_id") == m["_m_pid"], "left")
    return j.selectExpr(*_shape({
        "source_system": "'ECOM'", "source_file": "'lineas_pedido.csv'",
        "canal_origen": "'ONLINE'", "canal_movimiento": "'ONLINE'",
        "tipo_movimiento": "'VENTA'", "es_devolucion": "false",
        "fecha_movimiento": "_o_fecha", "store_id": "'ONLINE'", "doc_tipo": "'ORDER'",
        "doc_id": "order_id", "line_id": "order_line_id", "customer_id": "_o_cust",
        "product_id": "product_id",
        "descripcion_producto": "coalesce(descripcion_producto, _m_desc)",
        "categoria": "coalesce(categoria, _m_cat)",
        "subcategoria": "coalesce(subcategoria, _m_sub)",
        "cantidad_abs": "cantidad", "precio_unitario": "precio_unitario",
        "descuento_pct": "descuento_pct", "descuento_importe": "descuento_importe",
        "importe_abs": "importe_linea", "moneda": "_o_moneda", "coste_unitario": "_m_cost",
        "estado_pedido": "_o_estado", "origen": "_o_origen",
    }))


def _reason(returns: DataFrame) -> Column:
    """Normalised reason by the rules alone; a classifier's label stays with the return."""
    return map_return_reason("motivo_devolucion_raw")


def online_returns(returns: DataFrame, lines: DataFrame, orders: DataFrame, products: DataFrame,
                   prefilter: bool = True, master: DataFrame | None = None) -> DataFrame:
    """Online returns as movements, linked to the sold line and its order.

    The order is found by the return's own order_id, else the sold line's; the
    product by the return's product_id, else the sold line's. The customer is
    the order's. `prefilter=False` skips narrowing the parents to referenced
    keys (needed when the returns are a stream).
    """
    r = returns.select(
        "return_id", "order_id", "order_line_id", "product_id", "fecha_devolucion", "cantidad_devuelta",
        "estado_devolucion", "importe_reembolsado", "moneda", _reason(returns).alias("_reason"),
    )
    sold = (_needed(lines, "order_line_id", r, "order_line_id") if prefilter else lines).select(
        F.col("order_line_id").alias("_l_line"), F.col("order_id").alias("_l_order"),
        F.col("product_id").alias("_l_pid"), F.col("descripcion_producto").alias("_l_desc"),
        F.col("categoria").alias("_l_cat"), F.col("subcategoria").alias("_l_sub"),
        F.col("precio_unitario").alias("_l_price"),
    )
    j = join_repeated(r, sold, "order_line_id", "_l_line", lines, "order_line_id")
    j = j.withColumn("_doc", F.coalesce(F.col("order_id"), F.col("_l_order")))
    j = j.withColumn("_pid", F.coalesce(F.col("product_id"), F.col("_l_pid")))
    o = (_needed(orders, "order_id", j, "_doc") if prefilter else orders).select(
        F.col("order_id").alias("_o_id"), F.col("customer_id").alias("_o_cust")
    )
    m = master if master is not None else _master(products)
    j = join_repeated(j, o, "_doc", "_o_id", orders, "order_id")
    j = j.join(m, j["_pid"] == m["_m_pid"], "left")
    return j.selectExpr(*_shape({
        "source_system": "'ECOM'", "source_file": "'devoluciones_online.csv'",
        "canal_origen": "'ONLINE'", "canal_movimiento": "'ONLINE'",
        "tipo_movimiento": "'DEVOLUCION'", "es_devolucion": "true",
        "fecha_movimiento": "fecha_devolucion", "store_id": "'ONLINE'", "doc_tipo": "'RETURN'",
        "doc_id": "_doc", "line_id": "order_line_id", "return_id": "return_id",
        "customer_id": "_o_cust", "product_id": "_pid",
        "descripcion_producto": "coalesce(_l_desc, _m_desc)",
        "categoria": "coalesce(_l_cat, _m_cat)",
        "subcategoria": "coalesce(_l_sub, _m_sub)",
        "cantidad_abs": "cantidad_devuelta", "precio_unitario": "_l_price",
        "importe_abs": "importe_reembolsado", "moneda": "moneda", "coste_unitario": "_m_cost",
        "estado_pedido": "estado_devolucion", "motivo_devolucion_norm": "_reason",
    }))


def store_returns(returns: DataFrame, pos: DataFrame, products: DataFrame, prefilter: bool = True,
                  master: DataFrame | None = None) -> DataFrame:
    """Store returns as movements, linked to the till line they return.

    The movement channel is POS; the origin channel is the declared one, else
    POS. An online order returned in store is not joined to that order.
    """
    r = returns.select(
        "return_id", "fecha_devolucion", "store_id", "ticket_id_original", "ticket_line_id_original",
        "order_id_original", "customer_id", "product_id", "cantidad_devuelta", "estado_devolucion",
        "importe_reembolsado", "moneda", "canal_origen_venta", _reason(returns).alias("_reason"),
    )
    sold = (_needed(pos, "ticket_line_id", r, "ticket_line_id_original") if prefilter else pos).select(
        F.col("ticket_line_id").alias("_v_line"), F.col("store_id").alias("_v_store"),
        F.col("customer_id").alias("_v_cust"), F.col("product_id").alias("_v_pid"),
        F.col("descripcion_producto").alias("_v_desc"), F.col("categoria").alias("_v_cat"),
        F.col("subcategoria").alias("_v_sub"), F.col("precio_unitario").alias("_v_price"),
    )
    j = join_repeated(r, sold, "ticket_line_id_original", "_v_line", pos, "ticket_line_id")
    j = j.withColumn("_pid", F.coalesce(F.col("product_id"), F.col("_v_pid")))
    m = master if master is not None else _master(products)
    j = j.join(m, j["_pid"] == m["_m_pid"], "left")
    return j.selectExpr(*_shape({
        "source_system": "'POS'", "source_file": "'devoluciones_tienda.csv'",
        "canal_origen": "coalesce(canal_origen_venta, 'POS')", "canal_movimiento": "'POS'",
        "tipo_movimiento": "'DEVOLUCION'", "es_devolucion": "true",
        "fecha_movimiento": "fecha_devolucion",
        "store_id": "coalesce(store_id, _v_store)", "doc_tipo": "'RETURN'",
        "doc_id": "coalesce(ticket_id_original, order_id_original)",
        "line_id": "ticket_line_id_original", "return_id": "return_id",
        "customer_id": "coalesce(customer_id, _v_cust)", "product_id": "_pid",
        "descripcion_producto": "coalesce(_v_desc, _m_desc)",
        "categoria": "coalesce(_v_cat, _m_cat)",
        "subcategoria": "coalesce(_v_sub, _m_sub)",
        "cantidad_abs": "cantidad_devuelta", "precio_unitario": "_v_price",
        "importe_abs": "importe_reembolsado", "moneda": "moneda", "coste_unitario": "_m_cost",
        "estado_pedido": "estado_devolucion", "motivo_devolucion_norm": "_reason",
    }))


def movements_only(df: DataFrame) -> DataFrame:
    """Drop the carried master attributes: the public 29-column shape."""
    return df.select(*MOVEMENT_COLUMNS)


def stack(*movements: DataFrame) -> DataFrame:
    """Stack movement frames by column name, keeping every row."""
    out = movements[0]
    for m in movements[1:]:
        out = out.unionByName(m, allowMissingColumns=True)
    return out


def enrich(movements: DataFrame, customers: DataFrame) -> DataFrame:
    """Integrity flags, signed amounts, cost, margin and parse flags.

    Nothing is dropped: orphans are flagged. The customer check is a left join
    to the distinct CRM keys (one row per key, so it cannot multiply rows).
    """
    crm = customers.select(F.col("customer_id").alias("_c_id"), F.lit(True).alias("_c_hit")).where(
        F.col("_c_id").isNotNull()
    )
    j = movements.join(crm, movements["customer_id"] == crm["_c_id"], "left")
    is_return = F.col("es_devolucion")
    cost = F.round(F.col("coste_unitario") * F.col("cantidad_abs"), 4).try_cast(MONEY)
    margin = F.when(
        F.col("tipo_movimiento") == SALE, (F.col("importe_abs") - F.col("coste_total")).try_cast(MONEY)
    ).otherwise(F.lit(0).cast(MONEY))
    return (
        j.select(
            *MOVEMENT_COLUMNS,
            F.coalesce(F.col("_c_hit"), F.lit(False)).alias("flag_customer_in_crm"),
            F.coalesce(F.col("_in_master"), F.lit(False)).alias("flag_product_in_master"),
            F.col("_estado_master").alias("estado_producto_master"),
            F.when(is_return, -F.col("cantidad_abs")).otherwise(F.col("cantidad_abs")).cast(MONEY).alias("cantidad_signed"),
            F.when(is_return, -F.col("importe_abs")).otherwise(F.col("importe_abs")).cast(MONEY).alias("importe_signed"),
            cost.alias("coste_total"),
        )
        .withColumn("margen_bruto", margin)
        .withColumn("flag_fecha_parseada", F.col("fecha_movimiento").isNotNull())
        .withColumn("flag_importe_parseado", F.col("importe_abs").isNotNull())
    )


def build_fact(pos, lines, orders, online_ret, store_ret, customers, products) -> DataFrame:
    """The 38 fact columns (no surrogate ID) from the conformed tables."""
    m = _master(products)
    movements = stack(
        pos_sales(pos, products, m),
        online_sales(lines, orders, products, m),
        online_returns(online_ret, lines, orders, products, master=m),
        store_returns(store_ret, pos, products, master=m),
    )
    return enrich(movements, customers)


def slice_fact(fact: DataFrame, channel: str | None = None, category: str | None = None) -> DataFrame:
    """Rows equal to each given value, AND-combined; None means no filter."""
    out = fact
    if channel is not None:
        out = out.where(F.col("canal_movimiento") == F.lit(channel))
    if category is not None:
        out = out.where(F.col("categoria") == F.lit(category))
    return out
