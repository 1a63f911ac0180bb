"""The gold layer of one landing folder: the transaction fact, customer
features and customer scores, each written once as Parquet and read back.

Every report reads these stored tables, as a medallion pipeline does: the
fact is computed once instead of once per report, and a stored table cuts the
lineage, so a lost executor recomputes from Parquet rather than from the raw
exports. Within a session the layer is reused for the same landing folder as
long as its files are unchanged (same names, sizes and modification times).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cleanledger.operators import features, scoring
from cleanledger.operators.conform import reads_thousands
from cleanledger.operators.fact import build_fact
from cleanledger.plans.retail_tables import CAMPAIGN, SOURCES, Silver
from cleanledger.sources.tables import scratch_root, table_path


def fingerprint(spark: SparkSession, base_dir: str, names=SOURCES + (CAMPAIGN,), fmt: str = "parquet") -> tuple:
    """Names, sizes and modification times of the landed files (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{base_dir.rstrip('/')}/{name}.{fmt}")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            out.append((name, None))
            continue
        stats = fs.listStatus(path)
        out.append((name, tuple(sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in stats))))
    return tuple(out)


class RetailGold:
    """Stored fact, features and scores for one landing folder."""

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet", root: str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.silver = Silver(spark, base_dir, fmt)
        self.root = root or scratch_root(spark, "gold")
        self._tables: dict[str, DataFrame] = {}

    def _stored(self, name: str, build) -> DataFrame:
        if name not in self._tables:
            # By path only: the catalog's tables of these names belong to the full refresh.
            build().write.mode("overwrite").parquet(table_path(self.root, name))
            self._tables[name] = self.spark.read.parquet(table_path(self.root, name))
        return self._tables[name]

    def fact_plan(self) -> DataFrame:
        """The fact (without surrogate IDs) as a lazy plan over the raw exports."""
        s = self.silver
        return build_fact(s.ventas_pos, s.lineas_pedido, s.pedidos, s.devoluciones_online, s.devoluciones_tienda,
                          s.crm, s.productos)

    @property
    def fact(self) -> DataFrame:
        return self._stored("gold_movimientos", self.fact_plan)

    @property
    def features(self) -> DataFrame:
        return self._stored("gold_cliente_features", lambda: features.customer_features(self.fact))

    @property
    def score(self) -> DataFrame:
        return self._stored("gold_cliente_score", lambda: scoring.customer_score(self.features))


_LAYERS: dict[tuple, RetailGold] = {}


def gold(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> RetailGold:
    """The session's gold layer for a landing folder, rebuilt when its files change."""
    key = (spark.sparkContext.applicationId, base_dir, fmt, reads_thousands(spark))
    stamp = fingerprint(spark, base_dir, fmt=fmt)
    layer = _LAYERS.get(key)
    if layer is None or getattr(layer, "_stamp", None) != stamp:
        layer = RetailGold(spark, base_dir, fmt)
        layer._stamp = stamp
        _LAYERS[key] = layer
    return layer
