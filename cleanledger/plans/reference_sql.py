"""Reference SQL (DuckDB dialect) stating what some retail jobs return.

Each constant is a self-contained query over the landed tables, registered
as views under their names. Tests run them in DuckDB and compare the results
with the Spark jobs, so every rule here is written independently of the Spark
expressions it checks.
"""

from __future__ import annotations

from cleanledger.functions.cleaning import FALSE_WORDS, NULL_TOKENS, TRUE_WORDS
from cleanledger.functions.vocab import TIERS

_NULLS = ", ".join(f"'{t}'" for t in NULL_TOKENS)


def _clean_nulls(x: str) -> str:
    return f"(CASE WHEN trim({x}) IN ({_NULLS}) THEN NULL ELSE trim({x}) END)"


def _clean_text(x: str) -> str:
    return _clean_nulls(f"regexp_replace({x}, '[ \\t\\n\\r\\f\\v]+', ' ', 'g')")


def _match_key(x: str) -> str:
    return f"regexp_replace(translate(lower({_clean_text(x)}), 'áéíóúüñ', 'aeiouun'), '[^a-z0-9]+', '_', 'g')"


def _amount(x: str) -> str:
    s = f"translate({_clean_nulls(x)}, '€ \"', '')"
    t = f"(CASE WHEN strpos({s}, ',') > 0 AND strpos({s}, '.') = 0 THEN replace({s}, ',', '.') ELSE {s} END)"
    return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST({t} AS DECIMAL(18,4)) END)"


def _tier(x: str) -> str:
    k = _match_key(x)
    branches = " ".join(
        f"WHEN {k} IN ({', '.join(repr(v) for v in keys)}) THEN '{label}'" for label, keys in TIERS.items()
    )
    return f"(CASE {branches} END)"


def _bool(x: str) -> str:
    k = _match_key(x)
    t = ", ".join(f"'{w}'" for w in TRUE_WORDS)
    f = ", ".join(f"'{w}'" for w in FALSE_WORDS)
    return f"(CASE WHEN {k} IN ({t}) THEN true WHEN {k} IN ({f}) THEN false END)"


# Source column counts as landed.
_COLUMN_COUNTS = {
    "crm": 20, "productos": 18, "tiendas": 19, "pedidos": 11, "lineas_pedido": 12, "ventas_pos": 18,
    "devoluciones_online": 12, "devoluciones_tienda": 16, "stock_diario": 8, "campania_reactivacion": 8,
}

TABLE_SIZES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST({n} AS INTEGER) AS column_count FROM {t}"
    for t, n in _COLUMN_COUNTS.items()
)

TIER_VALUE_COUNTS_SQL = """
SELECT tier_fidelizacion AS raw_value, CAST(COUNT(*) AS BIGINT) AS n
FROM crm GROUP BY tier_fidelizacion ORDER BY raw_value NULLS FIRST
"""

_KEYS = {"crm": "customer_id", "productos": "product_id", "tiendas": "store_id",
         "devoluciones_online": "return_id", "devoluciones_tienda": "return_id"}

DUPLICATE_RAW_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, CAST(COUNT(*) AS BIGINT) AS n FROM {t} "
    f"GROUP BY {k} HAVING COUNT(*) > 1"
    for t, k in _KEYS.items()
)

TIER_MAPPING_COUNTS_SQL = f"""
SELECT tier_fidelizacion AS raw_value, {_tier('tier_fidelizacion')} AS tier, CAST(COUNT(*) AS BIGINT) AS n
FROM crm GROUP BY tier_fidelizacion
"""

TIER_LABELS_SQL = f"""
SELECT raw_value, {_tier('raw_value')} AS tier
FROM (SELECT DISTINCT tier_fidelizacion AS raw_value FROM crm WHERE tier_fidelizacion IS NOT NULL)
"""

CONSENT_FLAGS_SQL = f"""
SELECT raw_value, {_bool('raw_value')} AS value
FROM (SELECT DISTINCT consentimiento_marketing AS raw_value FROM crm WHERE consentimiento_marketing IS NOT NULL)
"""

CLEAN_EMAILS_SQL = f"""
SELECT raw_value, lower({_clean_text('raw_value')}) AS clean_email
FROM (SELECT DISTINCT email AS raw_value FROM crm WHERE email IS NOT NULL)
"""

_NUMERIC = {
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

AMOUNT_VALUES_SQL = f"""
SELECT raw_value, {_amount('raw_value')} AS value
FROM (
  {" UNION ".join(f"SELECT {c} AS raw_value FROM {t}" for t, cs in _NUMERIC.items() for c in cs)}
) WHERE raw_value IS NOT NULL
"""

REFUND_PARSE_FLAGS_SQL = f"""
SELECT raw_value, (raw_value IS NULL OR {_amount('raw_value')} IS NOT NULL) AS ok, CAST(COUNT(*) AS BIGINT) AS n
FROM (SELECT importe_reembolsado AS raw_value FROM devoluciones_online
      UNION ALL SELECT importe_reembolsado FROM devoluciones_tienda)
GROUP BY raw_value
"""


def _contract(suite: str, table: str, rules: list[tuple[str, str, float, str, str]]) -> str:
    """rules: (rule, column, mostly, judged condition, broken condition)."""
    parts = []
    for rule, col, mostly, judged, broken in rules:
        parts.append(
            f"SELECT '{rule}' AS rule, '{col}' AS column_name, CAST({mostly} AS DOUBLE) AS mostly, "
            f"CAST(SUM(CASE WHEN {judged} THEN 1 ELSE 0 END) AS BIGINT) AS element_count, "
            f"CAST(SUM(CASE WHEN {broken} THEN 1 ELSE 0 END) AS BIGINT) AS unexpected_count FROM {table}"
        )
    body = "\nUNION ALL\n".join(parts)
    return f"""
WITH r AS ({body}),
s AS (SELECT *, (element_count = 0 OR (element_count - unexpected_count) / element_count >= mostly) AS success FROM r)
SELECT '{suite}' AS suite, rule, column_name, mostly, element_count, unexpected_count, success,
       bool_and(success) OVER () AS suite_success
FROM s
"""


def _unique_rule(table: str, col: str) -> tuple[str, str, float, str, str]:
    repeated = f"{col} IN (SELECT {col} FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} HAVING COUNT(*) > 1)"
    return ("unique", col, 1.0, f"{col} IS NOT NULL", repeated)


STORES_CONTRACT_SQL = _contract("tiendas_bronze_contract", "tiendas", [
    ("not_null", "store_id", 1.0, "true", "store_id IS NULL"),
    _unique_rule("tiendas", "store_id"),
])

CUSTOMERS_CONTRACT_SQL = _contract("crm_bronze_contract", "crm", [
    ("not_null", "customer_id", 1.0, "true", "customer_id IS NULL"),
    _unique_rule("crm", "customer_id"),
    ("regex", "email", 0.9, "email IS NOT NULL",
     "email IS NOT NULL AND NOT regexp_matches(email, '^[^@]+@[^@]+\\.[^@]+$')"),
    ("in_set", "tier_fidelizacion", 1.0, "tier_fidelizacion IS NOT NULL",
     "tier_fidelizacion IS NOT NULL AND tier_fidelizacion NOT IN ('Bronce', 'Plata', 'Oro', 'Platino')"),
])

STOCK_RISK_SQL = f"""
WITH s AS (
  SELECT upper({_clean_nulls('product_id')}) AS product_id,
         {_amount('stock_cierre')} AS cierre, {_amount('stock_minimo')} AS minimo
  FROM stock_diario
)
SELECT product_id,
       SUM(CASE WHEN cierre IS NOT NULL AND minimo IS NOT NULL AND cierre < minimo THEN 1 ELSE 0 END)
         / COUNT(*) AS riesgo_rotura_stock,
       AVG(CAST(cierre AS DOUBLE)) AS stock_medio
FROM s WHERE product_id IS NOT NULL GROUP BY product_id
"""


# Columns of the landed source tables, as exported.
_SOURCE_COLUMNS = {
    "crm": ("customer_id", "nombre", "apellidos", "email", "telefono", "fecha_alta_programa", "tier_fidelizacion",
            "puntos_acumulados", "fecha_nacimiento", "genero", "ciudad", "provincia", "codigo_postal", "pais",
            "consentimiento_marketing", "estado_cliente", "fecha_baja", "origen_alta", "canal_preferido_declarado",
            "ultima_actualizacion"),
    "productos": ("product_id", "nombre_producto", "categoria", "subcategoria", "marca", "proveedor", "material",
                  "color", "precio_venta", "coste_unitario", "iva_pct", "peso_kg", "largo_cm", "ancho_cm", "alto_cm",
                  "fecha_alta_catalogo", "estado_producto", "ean"),
    "tiendas": ("store_id", "nombre_tienda", "tipo_ubicacion", "canal", "ciudad", "provincia", "direccion",
                "codigo_postal", "pais", "fecha_apertura", "metros_cuadrados", "telefono", "horario", "lat", "lon",
                "estado", "region", "gerente", "observaciones"),
    "pedidos": ("order_id", "fecha_pedido", "customer_id", "usuario_online_id", "importe_total", "moneda",
                "gastos_envio", "metodo_pago", "estado_pedido", "origen", "ultima_actualizacion"),
    "lineas_pedido": ("order_line_id", "order_id", "product_id", "descripcion_producto", "categoria",
                      "subcategoria", "cantidad", "precio_unitario", "descuento_pct", "descuento_importe",
                      "importe_linea", "iva_pct"),
    "ventas_pos": ("ticket_line_id", "ticket_id", "fecha_hora", "store_id", "caja_id", "cajero_id", "customer_id",
                   "product_id", "descripcion_producto", "categoria", "subcategoria", "cantidad", "precio_unitario",
                   "descuento_pct", "descuento_importe", "importe_linea", "moneda", "canal"),
    "devoluciones_online": ("return_id", "order_id", "order_line_id", "product_id", "fecha_devolucion",
                            "cantidad_devuelta", "motivo_devolucion", "metodo_devolucion", "estado_devolucion",
                            "importe_reembolsado", "moneda", "comentarios"),
    "devoluciones_tienda": ("return_id", "fecha_devolucion", "store_id", "ticket_id_original",
                            "ticket_line_id_original", "order_id_original", "customer_id", "product_id",
                            "cantidad_devuelta", "estado_devolucion", "importe_reembolsado", "moneda",
                            "metodo_reembolso", "motivo_devolucion", "canal_origen_venta", "comentarios"),
    "stock_diario": ("fecha", "store_id", "product_id", "stock_cierre", "stock_reservado", "stock_en_transito",
                     "stock_minimo", "fuente"),
}


def _distinct_values(columns: dict[str, tuple[str, ...]]) -> str:
    union = " UNION ".join(f"SELECT {c} AS raw_value FROM {t}" for t, cs in columns.items() for c in cs)
    return f"(SELECT DISTINCT raw_value FROM ({union}) WHERE raw_value IS NOT NULL)"


_ID_COLUMNS = {t: tuple(c for c in cs if c.endswith("_id") or c.endswith("_id_original"))
               for t, cs in _SOURCE_COLUMNS.items()}

NULL_CLEANED_VALUES_SQL = (
    f"SELECT raw_value, {_clean_nulls('raw_value')} AS clean_value FROM {_distinct_values(_SOURCE_COLUMNS)}"
)

CLEAN_IDS_SQL = f"SELECT raw_value, upper({_clean_nulls('raw_value')}) AS clean_id FROM {_distinct_values(_ID_COLUMNS)}"

CLEAN_TEXT_VALUES_SQL = (
    f"SELECT raw_value, {_clean_text('raw_value')} AS clean_value FROM {_distinct_values(_SOURCE_COLUMNS)}"
)

_LABEL_COLUMNS = {
    "crm": ("tier_fidelizacion", "consentimiento_marketing"), "productos": ("categoria",),
    "lineas_pedido": ("categoria",), "ventas_pos": ("categoria",), "pedidos": ("metodo_pago",),
    "devoluciones_tienda": ("metodo_reembolso", "motivo_devolucion"), "devoluciones_online": ("motivo_devolucion",),
}

MATCH_KEYS_SQL = f"SELECT raw_value, {_match_key('raw_value')} AS match_key FROM {_distinct_values(_LABEL_COLUMNS)}"

POINTS_SQL = (
    f"SELECT raw_value, TRY_CAST(trunc({_amount('raw_value')}) AS INTEGER) AS value "
    f"FROM {_distinct_values({'crm': ('puntos_acumulados',)})}"
)


def _lookup(x: str, vocabulary: dict) -> str:
    k = _match_key(x)
    branches = " ".join(f"WHEN {k} IN ({', '.join(repr(v) for v in keys)}) THEN '{label}'"
                        for label, keys in vocabulary.items())
    return f"(CASE {branches} END)"


def _categories() -> dict:
    from cleanledger.functions.vocab import CATEGORIES
    return CATEGORIES


def _payments() -> dict:
    from cleanledger.functions.vocab import PAYMENTS
    return PAYMENTS


CATEGORY_LABELS_SQL = (
    f"SELECT raw_value, {_lookup('raw_value', _categories())} AS categoria "
    f"FROM {_distinct_values({'productos': ('categoria',), 'lineas_pedido': ('categoria',), 'ventas_pos': ('categoria',)})}"
)

PAYMENT_LABELS_SQL = (
    f"SELECT raw_value, {_lookup('raw_value', _payments())} AS metodo_pago "
    f"FROM {_distinct_values({'pedidos': ('metodo_pago',), 'devoluciones_tienda': ('metodo_reembolso',)})}"
)


def _reason(x: str) -> str:
    from cleanledger.functions.vocab import RETURN_REASON_RULES

    k = _match_key(x)
    branches = " ".join(
        "WHEN " + " OR ".join(f"contains({k}, '{n}')" for n in needles) + f" THEN '{label}'"
        for label, needles in RETURN_REASON_RULES
    )
    return f"(CASE {branches} END)"


RETURN_REASON_LABELS_SQL = (
    f"SELECT raw_value, {_reason('raw_value')} AS motivo_devolucion_norm "
    f"FROM {_distinct_values({'devoluciones_online': ('motivo_devolucion',), 'devoluciones_tienda': ('motivo_devolucion',)})}"
)


# Reports over the stored fact, registered as a view named `fact`.
CUSTOMER_FEATURES_OVER_FACT_SQL = """
WITH a AS (SELECT MAX(fecha_movimiento) AS anchor FROM fact),
g AS (
  SELECT customer_id,
         COALESCE(SUM(CASE WHEN tipo_movimiento = 'VENTA' THEN importe_abs END), 0) AS spend,
         COUNT(DISTINCT CASE WHEN tipo_movimiento = 'VENTA' THEN doc_id END) AS frecuencia,
         MAX(CASE WHEN tipo_movimiento = 'VENTA' THEN fecha_movimiento END) AS ultima_compra,
         COALESCE(SUM(CASE WHEN tipo_movimiento = 'DEVOLUCION' THEN importe_abs END), 0) AS refunds,
         SUM(CASE WHEN tipo_movimiento = 'DEVOLUCION' THEN 1 ELSE 0 END) AS num_devoluciones
  FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, CAST(spend AS DOUBLE) AS gasto_total, CAST(frecuencia AS BIGINT) AS frecuencia, ultima_compra,
       CAST(refunds AS DOUBLE) AS importe_devoluciones, CAST(num_devoluciones AS BIGINT) AS num_devoluciones,
       CASE WHEN frecuencia > 0 THEN CAST(spend AS DOUBLE) / frecuencia END AS ticket_medio,
       CASE WHEN spend > 0 THEN CAST(refunds AS DOUBLE) / CAST(spend AS DOUBLE) ELSE 0.0 END AS tasa_devolucion_cliente,
       CAST(date_diff('day', CAST(ultima_compra AS DATE), CAST((SELECT anchor FROM a) AS DATE)) AS INTEGER) AS recencia_dias
FROM g
"""

DOMINANT_CHANNEL_OVER_FACT_SQL = """
SELECT customer_id, arg_min(canal_movimiento, (-n, canal_movimiento)) AS canal
FROM (SELECT customer_id, canal_movimiento, COUNT(*) AS n FROM fact WHERE customer_id IS NOT NULL
      GROUP BY customer_id, canal_movimiento)
GROUP BY customer_id
"""

PREFERRED_CATEGORY_OVER_FACT_SQL = """
SELECT customer_id,
       (array_agg(categoria ORDER BY v DESC, categoria IS NOT NULL, categoria))[1] AS categoria_preferida
FROM (SELECT customer_id, categoria,
             COALESCE(SUM(CASE WHEN tipo_movimiento = 'VENTA' THEN importe_abs END), 0) AS v
      FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id, categoria)
GROUP BY customer_id
"""

MONTH_CHANNEL_MEASURES_OVER_FACT_SQL = """
SELECT mes, canal_movimiento,
       CAST(v AS DOUBLE) AS ventas_netas, CAST(d AS DOUBLE) AS importe_devoluciones,
       CAST(d AS DOUBLE) / NULLIF(CAST(v AS DOUBLE), 0) AS tasa_devolucion,
       CAST(m AS DOUBLE) AS margen_bruto, CAST(m AS DOUBLE) / NULLIF(CAST(v AS DOUBLE), 0) AS margen_pct,
       CAST(v AS DOUBLE) / NULLIF(docs, 0) AS ticket_medio, CAST(u AS DOUBLE) AS unidades_vendidas
FROM (
  SELECT CAST(date_trunc('month', fecha_movimiento) AS DATE) AS mes, canal_movimiento,
         SUM(CASE WHEN tipo_movimiento = 'VENTA' THEN importe_abs END) AS v,
         SUM(CASE WHEN tipo_movimiento = 'DEVOLUCION' THEN importe_abs END) AS d,
         SUM(CASE WHEN tipo_movimiento = 'VENTA' THEN margen_bruto END) AS m,
         SUM(CASE WHEN tipo_movimiento = 'VENTA' THEN cantidad_abs END) AS u,
         COUNT(DISTINCT CASE WHEN tipo_movimiento = 'VENTA' THEN doc_id END)
           + MAX(CASE WHEN tipo_movimiento = 'VENTA' AND doc_id IS NULL THEN 1 ELSE 0 END) AS docs
  FROM fact GROUP BY 1, 2
)
"""


# The fact assembled from the silver tables (views silver_<name>), every
# movement kept, with flags, signed amounts, cost and margin.
FACT_FROM_SILVER_SQL = f"""
WITH p AS (
  SELECT product_id AS m_pid, nombre_producto AS m_desc, categoria AS m_cat, subcategoria AS m_sub,
         coste_unitario AS m_cost, estado_producto AS m_estado
  FROM silver_productos WHERE product_id IS NOT NULL
),
c AS (SELECT DISTINCT customer_id AS c_id FROM silver_crm WHERE customer_id IS NOT NULL),
pos AS (
  SELECT 'POS' AS source_system, 'ventas_pos.csv' AS source_file, 'POS' AS canal_origen, 'POS' AS canal_movimiento,
         'VENTA' AS tipo_movimiento, false AS es_devolucion, v.fecha_hora AS fecha_movimiento, v.store_id,
         'TICKET' AS doc_tipo, v.ticket_id AS doc_id, v.ticket_line_id AS line_id, CAST(NULL AS VARCHAR) AS return_id,
         v.customer_id, v.product_id, COALESCE(v.descripcion_producto, m_desc) AS descripcion_producto,
         COALESCE(v.categoria, m_cat) AS categoria, COALESCE(v.subcategoria, m_sub) AS subcategoria,
         v.cantidad AS cantidad_abs, v.precio_unitario, v.descuento_pct, v.descuento_importe,
         v.importe_linea AS importe_abs, v.moneda, m_cost AS coste_unitario, CAST(NULL AS VARCHAR) AS estado_pedido,
         CAST(NULL AS VARCHAR) AS origen, CAST(NULL AS VARCHAR) AS motivo_devolucion_norm, v.caja_id, v.cajero_id,
         m_pid IS NOT NULL AS in_master, m_estado
  FROM silver_ventas_pos v LEFT JOIN p ON v.product_id = m_pid
),
onl AS (
  SELECT 'ECOM', 'lineas_pedido.csv', 'ONLINE', 'ONLINE', 'VENTA', false, o.fecha_pedido, 'ONLINE', 'ORDER',
         l.order_id, l.order_line_id, CAST(NULL AS VARCHAR), o.customer_id, l.product_id,
         COALESCE(l.descripcion_producto, m_desc), COALESCE(l.categoria, m_cat), COALESCE(l.subcategoria, m_sub),
         l.cantidad, l.precio_unitario, l.descuento_pct, l.descuento_importe, l.importe_linea, o.moneda, m_cost,
         o.estado_pedido, o.origen, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
         m_pid IS NOT NULL, m_estado
  FROM silver_lineas_pedido l LEFT JOIN silver_pedidos o ON l.order_id = o.order_id
  LEFT JOIN p ON l.product_id = m_pid
),
ron AS (
  SELECT 'ECOM', 'devoluciones_online.csv', 'ONLINE', 'ONLINE', 'DEVOLUCION', true, r.fecha_devolucion, 'ONLINE',
         'RETURN', COALESCE(r.order_id, l.order_id), r.order_line_id, r.return_id, o.customer_id,
         COALESCE(r.product_id, l.product_id), COALESCE(l.descripcion_producto, m_desc),
         COALESCE(l.categoria, m_cat), COALESCE(l.subcategoria, m_sub), r.cantidad_devuelta, l.precio_unitario,
         CAST(NULL AS DOUBLE), CAST(NULL AS DECIMAL(18,4)), r.importe_reembolsado, r.moneda, m_cost,
         r.estado_devolucion, CAST(NULL AS VARCHAR), {_reason('r.motivo_devolucion_raw')}, CAST(NULL AS VARCHAR),
         CAST(NULL AS VARCHAR), m_pid IS NOT NULL, m_estado
  FROM silver_devoluciones_online r LEFT JOIN silver_lineas_pedido l ON r.order_line_id = l.order_line_id
  LEFT JOIN silver_pedidos o ON COALESCE(r.order_id, l.order_id) = o.order_id
  LEFT JOIN p ON COALESCE(r.product_id, l.product_id) = m_pid
),
rst AS (
  SELECT 'POS', 'devoluciones_tienda.csv', COALESCE(r.canal_origen_venta, 'POS'), 'POS', 'DEVOLUCION', true,
         r.fecha_devolucion, COALESCE(r.store_id, v.store_id), 'RETURN',
         COALESCE(r.ticket_id_original, r.order_id_original), r.ticket_line_id_original, r.return_id,
         COALESCE(r.customer_id, v.customer_id), COALESCE(r.product_id, v.product_id),
         COALESCE(v.descripcion_producto, m_desc), COALESCE(v.categoria, m_cat), COALESCE(v.subcategoria, m_sub),
         r.cantidad_devuelta, v.precio_unitario, CAST(NULL AS DOUBLE), CAST(NULL AS DECIMAL(18,4)),
         r.importe_reembolsado, r.moneda, m_cost, r.estado_devolucion, CAST(NULL AS VARCHAR),
         {_reason('r.motivo_devolucion_raw')}, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), m_pid IS NOT NULL, m_estado
  FROM silver_devoluciones_tienda r LEFT JOIN silver_ventas_pos v ON r.ticket_line_id_original = v.ticket_line_id
  LEFT JOIN p ON COALESCE(r.product_id, v.product_id) = m_pid
),
m AS (SELECT * FROM pos UNION ALL SELECT * FROM onl UNION ALL SELECT * FROM ron UNION ALL SELECT * FROM rst),
f AS (
  SELECT m.*, c_id IS NOT NULL AS flag_customer_in_crm,
         CAST(ROUND(coste_unitario * cantidad_abs, 4) AS DECIMAL(18,4)) AS coste_total
  FROM m LEFT JOIN c ON m.customer_id = c_id
)
SELECT source_system, source_file, canal_origen, canal_movimiento, tipo_movimiento, es_devolucion, fecha_movimiento,
       store_id, doc_tipo, doc_id, line_id, return_id, customer_id, product_id, descripcion_producto, categoria,
       subcategoria, cantidad_abs, precio_unitario, descuento_pct, descuento_importe, importe_abs, moneda,
       coste_unitario, estado_pedido, origen, motivo_devolucion_norm, caja_id, cajero_id, flag_customer_in_crm,
       in_master AS flag_product_in_master, m_estado AS estado_producto_master,
       CASE WHEN es_devolucion THEN -cantidad_abs ELSE cantidad_abs END AS cantidad_signed,
       CASE WHEN es_devolucion THEN -importe_abs ELSE importe_abs END AS importe_signed,
       coste_total,
       CASE WHEN tipo_movimiento = 'VENTA' THEN CAST(importe_abs - coste_total AS DECIMAL(18,4))
            ELSE CAST(0 AS DECIMAL(18,4)) END AS margen_bruto,
       fecha_movimiento IS NOT NULL AS flag_fecha_parseada, importe_abs IS NOT NULL AS flag_importe_parseado
FROM f
"""


# Date and time text: each numeric layout as a full-match shape and its
# strptime format (two-digit years get the century added first, as 2000-2099),
# then Spanish long dates.
_NUMERIC_LAYOUTS = (
    ("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"),
    ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
    ("[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y/%m/%d %H:%M:%S"),
    ("[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d"),
    ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%d/%m/%Y %H:%M:%S"),
    ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{2}:[0-9]{2}", "%d/%m/%Y %H:%M"),
    ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"),
)
_SHORT_YEAR_LAYOUTS = (
    ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} [0-9]{2}:[0-9]{2}", "%d/%m/%Y %H:%M"),
    ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}", "%d/%m/%Y"),
)
_MONTHS = ("enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto", "septiembre", "setiembre",
           "octubre", "noviembre", "diciembre")
_MONTH_NUMBERS = ("01", "02", "03", "04", "05", "06", "07", "08", "09", "09", "10", "11", "12")


def _long_date(t: str) -> str:
    s = f"lower({t})"
    for name, number in zip(_MONTHS, _MONTH_NUMBERS):
        s = f"replace({s}, '{name}', '{number}')"
    s = f"regexp_replace({s}, '^([0-9]{{1,2}}) de ([0-9]{{2}}) de ([0-9]{{4}})', '\\1/\\2/\\3')"
    return (f"(CASE WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({s}, '%d/%m/%Y %H:%M') "
            f"WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({s}, '%d/%m/%Y') END)")


def _fits_numeric(t: str) -> str:
    shapes = [s for s, _ in _NUMERIC_LAYOUTS] + [s for s, _ in _SHORT_YEAR_LAYOUTS]
    return "(" + " OR ".join(f"coalesce(regexp_full_match({t}, '{s}'), false)" for s in shapes) + ")"


def _timestamp(x: str) -> str:
    t = _clean_text(x)
    branches = [f"WHEN regexp_full_match({t}, '{shape}') THEN try_strptime({t}, '{fmt}')"
                for shape, fmt in _NUMERIC_LAYOUTS]
    for shape, fmt in _SHORT_YEAR_LAYOUTS:
        with_century = f"regexp_replace({t}, '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{2}})', '\\1/\\2/20\\3')"
        branches.append(f"WHEN regexp_full_match({t}, '{shape}') THEN try_strptime({with_century}, '{fmt}')")
    return f"(CASE {' '.join(branches)} ELSE {_long_date(t)} END)"


_TIMESTAMP_COLUMNS = {"ventas_pos": ("fecha_hora",), "pedidos": ("fecha_pedido", "ultima_actualizacion"),
                      "crm": ("ultima_actualizacion",), "devoluciones_online": ("fecha_devolucion",),
                      "devoluciones_tienda": ("fecha_devolucion",)}
_DATE_COLUMNS = {"crm": ("fecha_alta_programa", "fecha_nacimiento", "fecha_baja"),
                 "productos": ("fecha_alta_catalogo",), "tiendas": ("fecha_apertura",), "stock_diario": ("fecha",)}

TIMESTAMP_VALUES_SQL = (
    f"SELECT raw_value, {_timestamp('raw_value')} AS value FROM {_distinct_values(_TIMESTAMP_COLUMNS)}"
)

DATE_VALUES_SQL = (
    f"SELECT raw_value, CAST({_timestamp('raw_value')} AS DATE) AS value FROM {_distinct_values(_DATE_COLUMNS)}"
)

_ALL_DATE_COLUMNS = {t: tuple(dict.fromkeys(_TIMESTAMP_COLUMNS.get(t, ()) + _DATE_COLUMNS.get(t, ())))
                     for t in dict.fromkeys(list(_TIMESTAMP_COLUMNS) + list(_DATE_COLUMNS))}

LONG_DATE_VALUES_SQL = (
    f"SELECT raw_value, {_long_date(_clean_text('raw_value'))} AS value "
    f"FROM {_distinct_values(_ALL_DATE_COLUMNS)} WHERE NOT {_fits_numeric(_clean_text('raw_value'))}"
)


def _rule(rule: str, x: str) -> str:
    from cleanledger.functions.vocab import CATEGORIES, PAYMENTS

    return {
        "id": lambda: f"upper({_clean_nulls(x)})",
        "text": lambda: _clean_text(x),
        "money": lambda: _amount(x),
        "number": lambda: f"CAST({_amount(x)} AS DOUBLE)",
        "int": lambda: f"TRY_CAST(trunc({_amount(x)}) AS INTEGER)",
        "bool": lambda: _bool(x),
        "date": lambda: f"CAST({_timestamp(x)} AS DATE)",
        "timestamp": lambda: _timestamp(x),
        "email": lambda: f"lower({_clean_text(x)})",
        "category": lambda: _lookup(x, CATEGORIES),
        "payment": lambda: _lookup(x, PAYMENTS),
        "tier": lambda: _lookup(x, TIERS),
        "raw": lambda: x,
    }[rule]()


def _conformed(name: str) -> str:
    """A typed, cleaned table; master tables keep one row per key by row_number."""
    from cleanledger.plans.retail_tables import SPECS

    spec = SPECS[name]
    cols = ", ".join(f"{_rule(f.rule, f.raw)} AS {f.name}" for f in spec.fields)
    typed = f"SELECT {cols} FROM {name}"
    if not spec.key:
        return typed
    order = ([f"{spec.latest} DESC NULLS LAST"] if spec.latest else []) + [f"{c} ASC NULLS LAST" for c in spec.columns]
    names = ", ".join(spec.columns)
    return (f"SELECT {names} FROM (SELECT *, row_number() OVER (PARTITION BY {spec.key} ORDER BY {', '.join(order)}) "
            f"AS rn FROM ({typed})) WHERE rn = 1")


CUSTOMERS_SQL = _conformed("crm")
PRODUCTS_SQL = _conformed("productos")
STORES_SQL = _conformed("tiendas")
ORDERS_SQL = _conformed("pedidos")
ORDER_LINES_SQL = _conformed("lineas_pedido")
POS_LINES_SQL = _conformed("ventas_pos")
ONLINE_RETURNS_SQL = _conformed("devoluciones_online")
STORE_RETURNS_SQL = _conformed("devoluciones_tienda")
STOCK_SQL = _conformed("stock_diario")


# The whole fact from the landed tables: the conformed tables as CTEs feeding
# the fact assembly above.
_SILVER_CTES = ", ".join(
    f"silver_{n} AS ({_conformed(n)})"
    for n in ("crm", "productos", "pedidos", "lineas_pedido", "ventas_pos", "devoluciones_online", "devoluciones_tienda")
)
FACT_SQL = "WITH " + _SILVER_CTES + ", " + FACT_FROM_SILVER_SQL.strip()[len("WITH "):]

_MOVEMENT_COLUMNS = ("source_system, source_file, canal_origen, canal_movimiento, tipo_movimiento, es_devolucion, "
                     "fecha_movimiento, store_id, doc_tipo, doc_id, line_id, return_id, customer_id, product_id, "
                     "descripcion_producto, categoria, subcategoria, cantidad_abs, precio_unitario, descuento_pct, "
                     "descuento_importe, importe_abs, moneda, coste_unitario, estado_pedido, origen, "
                     "motivo_devolucion_norm, caja_id, cajero_id")


def _movements_of(source_file: str) -> str:
    return f"SELECT {_MOVEMENT_COLUMNS} FROM ({FACT_SQL}) WHERE source_file = '{source_file}'"


POS_SALE_MOVEMENTS_SQL = _movements_of("ventas_pos.csv")
ONLINE_SALE_MOVEMENTS_SQL = _movements_of("lineas_pedido.csv")
ONLINE_RETURN_MOVEMENTS_SQL = _movements_of("devoluciones_online.csv")
STORE_RETURN_MOVEMENTS_SQL = _movements_of("devoluciones_tienda.csv")

FACT_IDS_SQL = f"""
SELECT 'F' || lpad(CAST(row_number() OVER (ORDER BY source_file NULLS FIRST, doc_id NULLS FIRST,
                                           line_id NULLS FIRST, return_id NULLS FIRST) AS VARCHAR), 6, '0') AS fact_id,
       source_file, doc_id, line_id, return_id
FROM ({FACT_SQL})
"""

ANCHOR_SQL = f"SELECT MAX(fecha_movimiento) AS anchor FROM ({FACT_SQL})"


def over_landed_fact(query_over_fact: str) -> str:
    """A query written over a `fact` view, restated over the landed tables."""
    body = query_over_fact.strip()
    if body.upper().startswith("WITH "):
        return f"WITH fact AS ({FACT_SQL}), {body[len('WITH '):]}"
    return f"WITH fact AS ({FACT_SQL}) {body}"


CUSTOMER_FEATURES_SQL = over_landed_fact(CUSTOMER_FEATURES_OVER_FACT_SQL)
DOMINANT_CHANNEL_SQL = over_landed_fact(DOMINANT_CHANNEL_OVER_FACT_SQL)
PREFERRED_CATEGORY_SQL = over_landed_fact(PREFERRED_CATEGORY_OVER_FACT_SQL)
MONTH_CHANNEL_MEASURES_SQL = over_landed_fact(MONTH_CHANNEL_MEASURES_OVER_FACT_SQL)


# Scores from the customer features (view `feats`), then queries over `score`.
SCORE_OVER_FEATURES_SQL = """
WITH m AS (SELECT MAX(gasto_total) AS g, MAX(frecuencia) AS f, MAX(recencia_dias) AS r FROM feats),
n AS (
  SELECT feats.*,
         CASE WHEN m.g > 0 THEN gasto_total / m.g ELSE 0.0 END AS gasto_norm,
         CASE WHEN m.f > 0 THEN CAST(frecuencia AS DOUBLE) / m.f ELSE 0.0 END AS frecuencia_norm,
         CASE WHEN m.r > 0 THEN 1.0 - CAST(recencia_dias AS DOUBLE) / m.r ELSE 1.0 END AS recencia_norm,
         greatest(0.0, 1.0 - tasa_devolucion_cliente) AS dev_norm
  FROM feats, m
),
s AS (
  SELECT *, CAST(round(100.0 * (0.4 * gasto_norm + 0.3 * frecuencia_norm + 0.2 * recencia_norm + 0.1 * dev_norm))
                 AS INTEGER) AS score
  FROM n
)
SELECT *, (recencia_dias > 120 AND score < 40) AS riesgo_fuga FROM s
"""


def over_landed_score(query_over_score: str) -> str:
    """A query over `score` (and `fact`), restated over the landed tables."""
    body = query_over_score.strip()
    ctes = (f"fact AS ({FACT_SQL}), feats AS ({CUSTOMER_FEATURES_OVER_FACT_SQL.strip()}), "
            f"score AS ({SCORE_OVER_FEATURES_SQL.strip()})")
    if body.upper().startswith("WITH "):
        return f"WITH {ctes}, {body[len('WITH '):]}"
    return f"WITH {ctes} {body}"


CUSTOMER_SCORE_SQL = over_landed_score("SELECT * FROM score")
SCORE_SUMMARY_SQL = over_landed_score("""
SELECT CAST(COUNT(*) AS BIGINT) AS clientes_con_score,
       CAST(SUM(CASE WHEN riesgo_fuga THEN 1 ELSE 0 END) AS BIGINT) AS clientes_riesgo_fuga,
       CAST(ROUND(AVG(CAST(score AS DECIMAL(20,0))), 1) AS DOUBLE) AS score_medio
FROM score
""")
AT_RISK_COUNT_SQL = over_landed_score(
    "SELECT CAST(SUM(CASE WHEN riesgo_fuga THEN 1 ELSE 0 END) AS BIGINT) AS clientes_riesgo_fuga FROM score")
REACTIVATION_SQL = over_landed_score("""
SELECT customer_id, score, recencia_dias, gasto_total, tasa_devolucion_cliente FROM score WHERE riesgo_fuga
ORDER BY score ASC, recencia_dias DESC, customer_id ASC LIMIT 25
""")
TIES_SQL = over_landed_score("""
SELECT customer_id, score, recencia_dias, gasto_total, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (ORDER BY score ASC, recencia_dias DESC, gasto_total DESC) AS rk FROM score WHERE riesgo_fuga
) WHERE rk <= 25
""")
GOVERNED_MEASURES_SQL = over_landed_score("""
SELECT CAST(v AS DOUBLE) AS ventas_netas, CAST(d AS DOUBLE) AS importe_devoluciones,
       CAST(d AS DOUBLE) / NULLIF(CAST(v AS DOUBLE), 0) AS tasa_devolucion, CAST(m AS DOUBLE) AS margen_bruto,
       CAST(m AS DOUBLE) / NULLIF(CAST(v AS DOUBLE), 0) AS margen_pct,
       (SELECT CAST(COUNT(DISTINCT CASE WHEN riesgo_fuga THEN customer_id END) AS BIGINT) FROM score)
         AS clientes_en_riesgo,
       CAST(v AS DOUBLE) / NULLIF(docs, 0) AS ticket_medio, CAST(u AS DOUBLE) AS unidades_vendidas
FROM (
  SELECT SUM(CASE WHEN tipo_movimiento = 'VENTA' THEN importe_abs END) AS v,
         SUM(CASE WHEN tipo_movimiento = 'DEVOLUCION' THEN importe_abs END) AS d,
         SUM(CASE WHEN tipo_movimiento = 'VENTA' THEN margen_bruto END) AS m,
         SUM(CASE WHEN tipo_movimiento = 'VENTA' THEN cantidad_abs END) AS u,
         COUNT(DISTINCT CASE WHEN tipo_movimiento = 'VENTA' THEN doc_id END)
           + MAX(CASE WHEN tipo_movimiento = 'VENTA' AND doc_id IS NULL THEN 1 ELSE 0 END) AS docs
  FROM fact
)
""")
KPIS_SQL = over_landed_score("""
SELECT CAST(v AS DOUBLE) AS ventas_netas, CAST(m AS DOUBLE) AS margen_bruto,
       CAST(d AS DOUBLE) / NULLIF(CAST(v AS DOUBLE), 0) AS tasa_devolucion,
       (SELECT CAST(COUNT(DISTINCT CASE WHEN riesgo_fuga THEN customer_id END) AS BIGINT) FROM score)
         AS clientes_en_riesgo
FROM (SELECT SUM(CASE WHEN tipo_movimiento = 'VENTA' THEN importe_abs END) AS v,
             SUM(CASE WHEN tipo_movimiento = 'DEVOLUCION' THEN importe_abs END) AS d,
             SUM(CASE WHEN tipo_movimiento = 'VENTA' THEN margen_bruto END) AS m FROM fact)
""")
CAMPAIGN_STATUS_SQL = over_landed_score("""
SELECT s.customer_id, COALESCE(c.n, 0) > 0 AS en_campania, CAST(COALESCE(c.n, 0) AS BIGINT) AS n_enrolments
FROM score s LEFT JOIN (SELECT customer_id, COUNT(*) AS n FROM campania_reactivacion GROUP BY customer_id) c
  ON s.customer_id = c.customer_id
WHERE s.riesgo_fuga
""")

ORPHANS_SQL = over_landed_fact("""
SELECT source_file, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(SUM(CASE WHEN customer_id IS NOT NULL AND NOT flag_customer_in_crm THEN 1 ELSE 0 END) AS BIGINT)
         AS rows_customer_orphan,
       CAST(SUM(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS rows_anonymous,
       CAST(SUM(CASE WHEN NOT flag_product_in_master THEN 1 ELSE 0 END) AS BIGINT) AS rows_product_orphan,
       CAST(COUNT(DISTINCT CASE WHEN customer_id IS NOT NULL AND NOT flag_customer_in_crm THEN customer_id END)
            AS BIGINT) AS distinct_customer_orphans,
       CAST(COUNT(DISTINCT CASE WHEN NOT flag_product_in_master THEN product_id END) AS BIGINT)
         AS distinct_product_orphans
FROM fact GROUP BY source_file
""")
RETURN_REASONS_SQL = over_landed_fact("""
SELECT motivo_devolucion_norm, canal_movimiento, CAST(COUNT(*) AS BIGINT) AS n_devoluciones,
       CAST(SUM(importe_abs) AS DOUBLE) AS importe,
       CAST(SUM(importe_abs) AS DOUBLE)
         / NULLIF(CAST((SELECT SUM(importe_abs) FROM fact WHERE tipo_movimiento = 'DEVOLUCION') AS DOUBLE), 0)
         AS share
FROM fact WHERE tipo_movimiento = 'DEVOLUCION' GROUP BY motivo_devolucion_norm, canal_movimiento
""")


STORE_SALES_SQL = over_landed_fact(f"""
SELECT g.store_id, st.nombre_tienda, st.region, CAST(v AS DOUBLE) AS ventas, CAST(d AS DOUBLE) AS devoluciones,
       CAST(d AS DOUBLE) / NULLIF(CAST(v AS DOUBLE), 0) AS tasa_devolucion, n_tickets
FROM (SELECT store_id,
             COALESCE(SUM(CASE WHEN tipo_movimiento = 'VENTA' THEN importe_abs END), 0) AS v,
             COALESCE(SUM(CASE WHEN tipo_movimiento = 'DEVOLUCION' THEN importe_abs END), 0) AS d,
             CAST(COUNT(DISTINCT CASE WHEN tipo_movimiento = 'VENTA' THEN doc_id END) AS BIGINT) AS n_tickets
      FROM fact WHERE canal_movimiento = 'POS' GROUP BY store_id) g
LEFT JOIN ({_conformed("tiendas")}) st ON g.store_id = st.store_id
""")

_PRODUCT_FEATURES_OVER_FACT = f"""
WITH risk AS (
  SELECT product_id,
         SUM(CASE WHEN stock_cierre IS NOT NULL AND stock_minimo IS NOT NULL AND stock_cierre < stock_minimo
                  THEN 1 ELSE 0 END) / COUNT(*) AS riesgo_rotura_stock,
         AVG(CAST(stock_cierre AS DOUBLE)) AS stock_medio
  FROM ({_conformed("stock_diario")}) WHERE product_id IS NOT NULL GROUP BY product_id
),
g AS (
  SELECT product_id, descripcion_producto, categoria, subcategoria,
         COALESCE(SUM(CASE WHEN tipo_movimiento = 'VENTA' THEN importe_abs END), 0) AS v,
         COALESCE(SUM(CASE WHEN tipo_movimiento = 'VENTA' THEN margen_bruto END), 0) AS m,
         COALESCE(SUM(CASE WHEN tipo_movimiento = 'DEVOLUCION' THEN importe_abs END), 0) AS d,
         COALESCE(SUM(CASE WHEN tipo_movimiento = 'VENTA' THEN cantidad_abs END), 0) AS u
  FROM fact GROUP BY product_id, descripcion_producto, categoria, subcategoria
)
SELECT g.product_id, descripcion_producto, categoria, subcategoria, CAST(v AS DOUBLE) AS ventas,
       CAST(m AS DOUBLE) AS margen_bruto, CAST(d AS DOUBLE) AS devoluciones, CAST(u AS DOUBLE) AS unidades_vendidas,
       CASE WHEN v > 0 THEN CAST(d AS DOUBLE) / CAST(v AS DOUBLE) ELSE 0.0 END AS tasa_devolucion_producto,
       risk.riesgo_rotura_stock, risk.stock_medio
FROM g LEFT JOIN risk ON g.product_id = risk.product_id
"""
PRODUCT_FEATURES_SQL = over_landed_fact(_PRODUCT_FEATURES_OVER_FACT)
CATEGORY_MARGIN_SQL = f"""
WITH pf AS ({PRODUCT_FEATURES_SQL})
SELECT categoria,
       CAST(ROUND(SUM(CAST(ventas AS DECIMAL(24,4))), 2) AS DOUBLE) AS ventas,
       CAST(ROUND(SUM(CAST(margen_bruto AS DECIMAL(24,4))), 2) AS DOUBLE) AS margen,
       CAST(ROUND(SUM(CAST(devoluciones AS DECIMAL(24,4))), 2) AS DOUBLE) AS devoluciones,
       CAST(ROUND(SUM(CAST(devoluciones AS DECIMAL(24,4))) / NULLIF(SUM(CAST(ventas AS DECIMAL(24,4))), 0), 4)
            AS DOUBLE) AS tasa_devolucion
FROM pf GROUP BY categoria
"""

_OFFER = ("CASE categoria_preferida WHEN 'Muebles' THEN '10% en montaje y envio premium' "
          "WHEN 'Iluminacion' THEN 'Pack iluminacion con envio gratuito' "
          "WHEN 'Textil hogar' THEN 'Renovacion textil con descuento VIP' "
          "ELSE 'Campania de reactivacion personalizada' END")

SUGGEST_OFFERS_SQL = over_landed_score(f"""
WITH pref AS ({PREFERRED_CATEGORY_OVER_FACT_SQL.strip()})
SELECT s.customer_id, pref.categoria_preferida, {_OFFER} AS oferta_sugerida
FROM score s LEFT JOIN pref ON s.customer_id = pref.customer_id WHERE s.riesgo_fuga
""")

CUSTOMER_360_SQL = over_landed_score(f"""
SELECT c.customer_id, {_tier('c.tier_fidelizacion_raw')} AS tier, c.consentimiento_marketing, c.email,
       s.gasto_total, s.frecuencia, s.recencia_dias, s.score, s.riesgo_fuga,
       c.customer_id IN (SELECT customer_id FROM campania_reactivacion) AS en_campania
FROM ({_conformed("crm")}) c LEFT JOIN score s ON c.customer_id = s.customer_id
WHERE c.customer_id IS NOT NULL
""")

_EXAMPLES = ", ".join(f"('{k}', '{label}')" for label, keys in TIERS.items() for k in keys)


def _nearest_label(x: str) -> str:
    """Subquery giving (distance, label) of the nearest tier example to x's key."""
    return f"""(
  SELECT {{'distance': MIN(levenshtein(k, key)), 'label': arg_min(label, (levenshtein(k, key), label))}}
  FROM (SELECT {_match_key(x)} AS key), (VALUES {_EXAMPLES}) e(k, label) WHERE key IS NOT NULL
)"""


CLASSIFY_LABELS_SQL = f"""
SELECT raw_value, CAST(nl.distance AS INTEGER) AS distance,
       CASE WHEN nl.distance <= 2 THEN nl.label END AS label
FROM (SELECT raw_value, {_nearest_label('raw_value')} AS nl
      FROM (SELECT DISTINCT tier_fidelizacion AS raw_value FROM crm WHERE tier_fidelizacion IS NOT NULL))
"""

CATEGORY_BY_NAME_SQL = f"""
WITH names AS (SELECT DISTINCT {_match_key('nombre_producto')} AS name, {_lookup('categoria', _categories())} AS label FROM productos),
sold AS (SELECT raw_value, {_match_key('raw_value')} AS name
         FROM {_distinct_values({'ventas_pos': ('descripcion_producto',), 'lineas_pedido': ('descripcion_producto',)})}),
near AS (SELECT raw_value, levenshtein(sold.name, names.name) AS distance, label
         FROM sold, names WHERE label IS NOT NULL AND levenshtein(sold.name, names.name) <= 2),
best AS (SELECT * FROM near QUALIFY row_number() OVER (PARTITION BY raw_value ORDER BY distance, label) = 1)
SELECT raw_value, CAST(distance AS INTEGER) AS distance, label FROM sold LEFT JOIN best USING (raw_value)
"""

CLASSIFY_TIERS_SQL = f"""
SELECT customer_id, tier_fidelizacion_raw, ai AS tier_fidelizacion_ai,
       COALESCE(ai, {_tier('tier_fidelizacion_raw')}) AS tier_fidelizacion
FROM (SELECT c.*, CASE WHEN nl.distance <= 2 THEN nl.label END AS ai
      FROM (SELECT c0.*, {_nearest_label('c0.tier_fidelizacion_raw')} AS nl FROM ({_conformed("crm")}) c0) c)
"""

RISK_LIST_SQL = over_landed_score(f"""
WITH top AS (
  SELECT * FROM (SELECT *, rank() OVER (ORDER BY score ASC, recencia_dias DESC, gasto_total DESC) AS rk
                 FROM score WHERE riesgo_fuga AND customer_id IN (SELECT customer_id FROM fact))
  WHERE rk <= 25
),
dom AS ({DOMINANT_CHANNEL_OVER_FACT_SQL.strip()}),
pref AS ({PREFERRED_CATEGORY_OVER_FACT_SQL.strip()})
SELECT top.customer_id, dom.canal, top.score, top.recencia_dias, top.gasto_total, top.tasa_devolucion_cliente,
       pref.categoria_preferida
FROM top LEFT JOIN dom ON top.customer_id = dom.customer_id LEFT JOIN pref ON top.customer_id = pref.customer_id
""")

ACTIONABLE_SQL = f"""
SELECT customer_id, canal, score, recencia_dias, gasto_total, tasa_devolucion_cliente,
       NULLIF(categoria_preferida, '') AS categoria_preferida
FROM ({RISK_LIST_SQL})
WHERE customer_id IS NOT NULL AND customer_id <> '' AND canal IN ('POS', 'ONLINE')
  AND score IS NOT NULL AND recencia_dias IS NOT NULL AND isfinite(gasto_total) AND isfinite(tasa_devolucion_cliente)
"""

CHURN_TUNING_SQL = over_landed_score(f"""
WITH pop AS (
  SELECT s.recencia_dias, s.score, c.fecha_baja IS NOT NULL AS left_programme
  FROM score s JOIN ({_conformed("crm")}) c ON s.customer_id = c.customer_id
),
grid AS (SELECT * FROM (VALUES (60), (90), (120), (150), (180), (240), (365)) r(rt),
                       (VALUES (20), (25), (30), (35), (40), (45), (50), (60)) s(st)),
c AS (
  SELECT rt, st,
         SUM(CASE WHEN p AND left_programme THEN 1 ELSE 0 END) AS tp,
         SUM(CASE WHEN p AND NOT left_programme THEN 1 ELSE 0 END) AS fp,
         SUM(CASE WHEN NOT p AND left_programme THEN 1 ELSE 0 END) AS fn,
         SUM(CASE WHEN NOT p AND NOT left_programme THEN 1 ELSE 0 END) AS tn
  FROM (SELECT rt, st, left_programme, COALESCE(recencia_dias > rt AND score < st, false) AS p FROM grid, pop)
  GROUP BY rt, st
),
f AS (SELECT *, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1 FROM c)
SELECT CAST(rt AS INTEGER) AS recency_threshold, CAST(st AS INTEGER) AS score_threshold,
       CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn, f1,
       row_number() OVER (ORDER BY f1 DESC, rt ASC, st ASC) = 1 AS best
FROM f
""")


# Layer and input jobs whose output is fixed by the landed tables.
BRONZE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT 'bronze_{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, "
    f"CAST({n + 2} AS INTEGER) AS column_count FROM {t}"
    for t, n in _COLUMN_COUNTS.items() if t != "campania_reactivacion"
)

STORE_REGIONS_SQL = f"SELECT store_id, region FROM ({_conformed('tiendas')})"

RAW_ONLINE_RETURNS_SQL = "SELECT " + ", ".join(
    f"NULLIF({c}, '') AS {c}" for c in _SOURCE_COLUMNS["devoluciones_online"]) + " FROM devoluciones_online"

RETURN_MOVEMENTS_SQL = (f"SELECT {_MOVEMENT_COLUMNS} FROM ({FACT_SQL}) "
                        "WHERE source_file IN ('devoluciones_online.csv', 'devoluciones_tienda.csv')")


# Single operators, as projections of the fact, score and measures above.
_KEY = "source_file, doc_id, line_id, return_id"
_RETURN_FILES = "('devoluciones_online.csv', 'devoluciones_tienda.csv')"
_SALE_FILES = "('ventas_pos.csv', 'lineas_pedido.csv')"


def _from_fact(columns: str, where: str = "true") -> str:
    return f"SELECT {columns} FROM ({FACT_SQL}) WHERE {where}"


SIGNED_MOVEMENTS_SQL = _from_fact(f"{_KEY}, tipo_movimiento, es_devolucion, cantidad_abs, importe_abs, "
                                  "cantidad_signed, importe_signed")
LINE_MARGIN_SQL = _from_fact(f"{_KEY}, tipo_movimiento, coste_unitario, cantidad_abs, coste_total, importe_abs, "
                             "margen_bruto")
PARSE_FLAGS_SQL = _from_fact(f"{_KEY}, fecha_movimiento, importe_abs, flag_fecha_parseada, flag_importe_parseado")
INTEGRITY_FLAGS_SQL = _from_fact(f"{_KEY}, customer_id, product_id, flag_customer_in_crm, flag_product_in_master, "
                                 "estado_producto_master")
UNION_MOVEMENTS_SQL = _from_fact(_MOVEMENT_COLUMNS)
PRODUCT_FALLBACK_SQL = _from_fact("source_file, line_id, product_id, descripcion_producto, categoria, subcategoria, "
                                  "coste_unitario", f"source_file IN {_SALE_FILES}")
ORDER_HEADER_SQL = _from_fact("doc_id, line_id, fecha_movimiento, customer_id, moneda, estado_pedido, origen",
                              "source_file = 'lineas_pedido.csv'")
RETURN_TO_SALE_SQL = _from_fact("source_file, return_id, line_id, precio_unitario, descripcion_producto, categoria, "
                                "subcategoria", f"source_file IN {_RETURN_FILES}")
RETURN_KEYS_SQL = _from_fact("source_file, return_id, doc_id, product_id, customer_id, store_id",
                             f"source_file IN {_RETURN_FILES}")


def _measure(column: str) -> str:
    return f"SELECT {column} FROM ({GOVERNED_MEASURES_SQL})"


NET_SALES_SQL = _measure("ventas_netas")
RETURNS_AMOUNT_SQL = _measure("importe_devoluciones")
RETURN_RATE_SQL = _measure("tasa_devolucion")
GROSS_MARGIN_SQL = _measure("margen_bruto")
MARGIN_PCT_SQL = _measure("margen_pct")
AT_RISK_CUSTOMERS_SQL = _measure("clientes_en_riesgo")
AVERAGE_BASKET_SQL = _measure("ticket_medio")
UNITS_SOLD_SQL = _measure("unidades_vendidas")

NORMALISED_FEATURES_SQL = over_landed_score(
    "SELECT customer_id, gasto_norm, frecuencia_norm, recencia_norm, dev_norm FROM score")
CHURN_FLAGS_SQL = over_landed_score("SELECT customer_id, recencia_dias, score, riesgo_fuga FROM score")
ACTIVE_AT_RISK_SQL = over_landed_score(
    "SELECT customer_id, score, recencia_dias FROM score "
    "WHERE riesgo_fuga AND customer_id IN (SELECT customer_id FROM fact WHERE customer_id IS NOT NULL)")


# ---------------------------------------------------------------- customers over time

# People behind several customer IDs: contacts shared directly or through others.
PERSONAS_SQL = f"""
WITH RECURSIVE crm_clean AS ({CUSTOMERS_SQL}),
contacts AS (
    SELECT customer_id, email AS contact FROM crm_clean WHERE strpos(email, '@') > 0
    UNION ALL
    SELECT customer_id, right(regexp_replace(telefono, '[^0-9]', '', 'g'), 9) FROM crm_clean
    WHERE length(regexp_replace(telefono, '[^0-9]', '', 'g')) >= 9
),
ties AS (
    SELECT DISTINCT a.customer_id AS a, b.customer_id AS b
    FROM contacts a JOIN contacts b USING (contact) WHERE a.customer_id <> b.customer_id
),
reached AS (
    SELECT a, b FROM ties UNION SELECT r.a, t.b FROM reached r JOIN ties t ON r.b = t.a
)
SELECT a AS customer_id, min(b) AS persona_id, count(*) AS n_clientes FROM reached GROUP BY a
"""

PROBABLE_SALES_SQL = over_landed_fact("""
WITH sales AS (SELECT * FROM fact WHERE tipo_movimiento = 'VENTA'),
unsold AS (
    SELECT row_number() OVER () AS n, * FROM fact r WHERE tipo_movimiento = 'DEVOLUCION'
    AND NOT EXISTS (SELECT 1 FROM sales s WHERE s.line_id = r.line_id)
)
SELECT r.source_file, r.return_id, r.doc_id, r.customer_id, r.product_id, r.fecha_movimiento, r.importe_abs,
       s.doc_id AS venta_doc_id, s.line_id AS venta_line_id, s.fecha_movimiento AS fecha_venta
FROM unsold r LEFT JOIN sales s ON s.product_id = r.product_id AND s.fecha_movimiento <= r.fecha_movimiento
    AND (s.doc_id = r.doc_id OR s.customer_id = r.customer_id)
QUALIFY row_number() OVER (PARTITION BY r.n ORDER BY coalesce(s.doc_id = r.doc_id, false) DESC,
    s.fecha_movimiento DESC, s.doc_id NULLS LAST, s.line_id NULLS LAST) = 1
""")

COHORTS_SQL = over_landed_fact("""
WITH months AS (
    SELECT customer_id, date_trunc('month', fecha_movimiento)::DATE AS mes, sum(importe_abs) AS importe
    FROM fact WHERE tipo_movimiento = 'VENTA' AND customer_id IS NOT NULL AND fecha_movimiento IS NOT NULL GROUP BY ALL
),
firsts AS (SELECT customer_id, min(mes) AS cohorte FROM months GROUP BY ALL),
sizes AS (SELECT cohorte, count(*) AS clientes_cohorte FROM firsts GROUP BY ALL)
SELECT cohorte, date_diff('month', cohorte, mes)::INT AS meses, clientes_cohorte, count(*) AS clientes_activos,
       count(*) / clientes_cohorte AS retencion, coalesce(sum(importe), 0)::DOUBLE AS ventas
FROM months JOIN firsts USING (customer_id) JOIN sizes USING (cohorte) GROUP BY cohorte, mes, clientes_cohorte
""")
