"""The retail model: landed source tables and how each is conformed.

Column names are the exporters' Spanish names, which are the data contract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cleanledger.operators.conform import Field, TableSpec, conform

F_ = Field

CUSTOMERS = TableSpec(
    "crm",
    [
        F_("customer_id", "id"), F_("nombre", "text"), F_("apellidos", "text"), F_("email", "email"),
        F_("telefono", "text"), F_("fecha_alta_programa", "date"),
        F_("tier_fidelizacion_raw", "raw", "tier_fidelizacion"), F_("puntos_acumulados", "int"),
        F_("fecha_nacimiento", "date"), F_("genero", "text"), F_("ciudad", "text"), F_("provincia", "text"),
        F_("codigo_postal", "text"), F_("pais", "text"), F_("consentimiento_marketing", "bool"),
        F_("estado_cliente", "text"), F_("fecha_baja", "date"), F_("origen_alta", "text"),
        F_("canal_preferido_declarado", "text"), F_("ultima_actualizacion", "timestamp"),
    ],
    key="customer_id",
    latest="ultima_actualizacion",
)

PRODUCTS = TableSpec(
    "productos",
    [
        F_("product_id", "id"), F_("nombre_producto", "text"), F_("categoria", "category"),
        F_("subcategoria", "text"), F_("marca", "text"), F_("proveedor", "text"),
        F_("precio_venta", "money"), F_("coste_unitario", "money"), F_("iva_pct", "number"),
        F_("fecha_alta_catalogo", "date"), F_("estado_producto", "text"),
    ],
    key="product_id",
)

STORES = TableSpec(
    "tiendas",
    [
        F_("store_id", "id"), F_("nombre_tienda", "text"), F_("tipo_ubicacion", "text"), F_("canal", "text"),
        F_("ciudad", "text"), F_("provincia", "text"), F_("region", "text"), F_("fecha_apertura", "date"),
        F_("metros_cuadrados", "number"), F_("lat", "number"), F_("lon", "number"), F_("estado", "text"),
        F_("gerente", "text"),
    ],
    key="store_id",
)

ORDERS = TableSpec(
    "pedidos",
    [
        F_("order_id", "id"), F_("fecha_pedido", "timestamp"), F_("customer_id", "id"),
        F_("usuario_online_id", "id"), F_("importe_total", "money"), F_("moneda", "text"),
        F_("gastos_envio", "money"), F_("metodo_pago_raw", "text", "metodo_pago"),
        F_("metodo_pago", "payment"), F_("estado_pedido", "text"), F_("origen", "text"),
        F_("ultima_actualizacion", "timestamp"),
    ],
)

ORDER_LINES = TableSpec(
    "lineas_pedido",
    [
        F_("order_line_id", "id"), F_("order_id", "id"), F_("product_id", "id"),
        F_("descripcion_producto", "text"), F_("categoria", "category"), F_("subcategoria", "text"),
        F_("cantidad", "money"), F_("precio_unitario", "money"), F_("descuento_pct", "number"),
        F_("descuento_importe", "money"), F_("importe_linea", "money"), F_("iva_pct", "number"),
    ],
)

POS_LINES = TableSpec(
    "ventas_pos",
    [
        F_("ticket_line_id", "id"), F_("ticket_id", "id"), F_("fecha_hora", "timestamp"), F_("store_id", "id"),
        F_("caja_id", "id"), F_("cajero_id", "id"), F_("customer_id", "id"), F_("product_id", "id"),
        F_("descripcion_producto", "text"), F_("categoria", "category"), F_("subcategoria", "text"),
        F_("cantidad", "money"), F_("precio_unitario", "money"), F_("descuento_pct", "number"),
        F_("descuento_importe", "money"), F_("importe_linea", "money"), F_("moneda", "text"), F_("canal", "text"),
    ],
)

ONLINE_RETURNS = TableSpec(
    "devoluciones_online",
    [
        F_("return_id", "id"), F_("order_id", "id"), F_("order_line_id", "id"), F_("product_id", "id"),
        F_("fecha_devolucion", "timestamp"), F_("cantidad_devuelta", "money"),
        F_("motivo_devolucion_raw", "raw", "motivo_devolucion"), F_("metodo_devolucion", "text"),
        F_("estado_devolucion", "text"), F_("importe_reembolsado", "money"), F_("moneda", "text"),
        F_("comentarios", "text"),
    ],
)

STORE_RETURNS = TableSpec(
    "devoluciones_tienda",
    [
        F_("return_id", "id"), F_("fecha_devolucion", "timestamp"), F_("store_id", "id"),
        F_("ticket_id_original", "id"), F_("ticket_line_id_original", "id"), F_("order_id_original", "id"),
        F_("customer_id", "id"), F_("product_id", "id"), F_("cantidad_devuelta", "money"),
        F_("estado_devolucion", "text"), F_("importe_reembolsado", "money"), F_("moneda", "text"),
        F_("metodo_reembolso", "text"), F_("motivo_devolucion_raw", "raw", "motivo_devolucion"),
        F_("canal_origen_venta", "text"), F_("comentarios", "text"),
    ],
)

STOCK = TableSpec(
    "stock_diario",
    [
        F_("fecha", "date"), F_("store_id", "id"), F_("product_id", "id"), F_("stock_cierre", "money"),
        F_("stock_reservado", "money"), F_("stock_en_transito", "money"), F_("stock_minimo", "money"),
        F_("fuente", "text"),
    ],
)

SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (CUSTOMERS, PRODUCTS, STORES, ORDERS, ORDER_LINES, POS_LINES, ONLINE_RETURNS, STORE_RETURNS, STOCK)
}

# The nine landed source tables, in landing order.
SOURCES = tuple(SPECS)
CAMPAIGN = "campania_reactivacion"


def read_source(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One landed table stored as `<base_dir>/<name>.<fmt>`."""
    return spark.read.format(fmt).load(f"{base_dir.rstrip('/')}/{name}.{fmt}")


def conformed(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Silver form of one landed source."""
    return conform(read_source(spark, base_dir, name, fmt), SPECS[name])


class Silver:
    """Lazy access to the conformed tables of one landing folder.

    Each table is a lazy DataFrame, built once per instance: a job that uses
    the product master four times refers to one plan, so Spark can reuse its
    exchange instead of cleaning the same table four times.
    """

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark, self.base_dir, self.fmt = spark, base_dir, fmt
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = conformed(self.spark, self.base_dir, name, self.fmt)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SPECS:
            return self.table(name)
        raise AttributeError(name)
