"""A model of which customers stop buying, learned from their own past.

The past is cut some months before the latest sale. What a customer had done by
then is the input; whether they have bought since is the answer to learn. The
same model, given all that is known today, tells who is about to leave.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 120
HELD_OUT = 5  # one customer in so many is not learned from
SCORES = "customer_id string, compras_previas long, se_fue boolean, en_prueba boolean, prob_fuga double, prob_hoy double"
INPUTS = {
    "desde_ultima": "ln(1 + dias_ultima)",
    "desde_primera": "ln(1 + dias_primera)",
    "veces": "ln(1 + compras)",
    "veces_recientes": "ln(1 + compras_horizonte)",
    "veces_ultimo_anio": "ln(1 + compras_anio)",
    "gasto_medio": "ln(1 + gasto / greatest(compras, 1))",
    # How overdue the next purchase is at the customer's own pace.
    "retraso": "ln(1 + dias_ultima * compras / (1 + dias_primera))",
}


def buying(fact: DataFrame) -> DataFrame:
    """Sales with a customer and a date: (customer_id, doc_id, dia, importe_abs)."""
    dated = "tipo_movimiento = 'VENTA' AND customer_id IS NOT NULL AND fecha_movimiento IS NOT NULL"
    return fact.where(dated).select("customer_id", "doc_id", F.to_date("fecha_movimiento").alias("dia"), "importe_abs")


def known_at(sales: DataFrame, day: date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """What each customer's sales up to `day` tell about them. Documents are added
    up before customers, so a very busy one is spread over many tasks."""
    documents = sales.where(F.col("dia") <= F.lit(day)).groupBy("customer_id", "doc_id").agg(
        F.min("dia").alias("primera"), F.max("dia").alias("ultima"), F.sum("importe_abs").alias("importe")
    )

    def since(days: int) -> Column:
        return F.count(F.when(F.col("ultima") > F.lit(day - timedelta(days=days)), F.col("doc_id")))

    return documents.groupBy("customer_id").agg(
        F.count("doc_id").alias("compras"),
        since(horizon).alias("compras_horizonte"),
        since(365).alias("compras_anio"),
        F.coalesce(F.greatest(F.sum("importe"), F.lit(0)), F.lit(0)).cast("double").alias("gasto"),
        F.datediff(F.lit(day), F.min("primera")).alias("dias_primera"),
        F.datediff(F.lit(day), F.max("ultima")).alias("dias_ultima"),
    )


def held_out(customer_id: str = "customer_id") -> Column:
    return F.pmod(F.xxhash64(customer_id), F.lit(HELD_OUT)) == 0


def train(labelled: DataFrame) -> PipelineModel:
    """Learn `se_fue` from the columns of `known_at`."""
    inputs = ", ".join(f"{expr} AS {name}" for name, expr in INPUTS.items())
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {inputs} FROM __THIS__"),
        VectorAssembler(inputCols=list(INPUTS), outputCol="inputs"),
        StandardScaler(inputCol="inputs", outputCol="scaled", withMean=True),
        LogisticRegression(featuresCol="scaled", labelCol="label", regParam=1e-4, maxIter=60),
    ]).fit(labelled.withColumn("label", F.col("se_fue").cast("double")))


def probability(model: PipelineModel, known: DataFrame, name: str) -> DataFrame:
    """(customer_id, `name`): the probability of no sale in the model's horizon."""
    return model.transform(known).select("customer_id", vector_to_array("probability")[1].alias(name))


def churn_model(fact: DataFrame, path: str, *, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Train a model, save it at `path` and score every customer with it.

    A model that is already at `path` is not trained again but used as it is.
    A fifth of the customers, chosen by a hash of their ID, is held out from
    training (`en_prueba`), so that `prob_fuga` can be compared with `se_fue`
    there. `prob_hoy` is from what is known on the day of the latest sale.
    Without sales the result is empty; sales that span less than `horizon` days
    teach nothing and raise an error.
    """
    sales = buying(fact)
    latest = sales.agg(F.max("dia")).first()[0]
    if latest is None:
        return fact.sparkSession.createDataFrame([], SCORES)
    cut = latest - timedelta(days=horizon)
    today, past = known_at(sales, latest, horizon), known_at(sales, cut, horizon)
    left = F.col("dias_ultima") >= horizon
    labelled = past.join(today.select("customer_id", left.alias("se_fue")), "customer_id").withColumn("en_prueba", held_out())
    saved = saved_model(fact, path)
    if saved is None:
        learned = labelled.where("NOT en_prueba")
        if learned.isEmpty():
            raise ValueError(f"nobody to learn from bought {horizon} days or more before the latest sale")
        train(learned).write().save(path)
        saved = PipelineModel.load(path)
    then = labelled.select("customer_id", "compras", "se_fue", "en_prueba").join(
        probability(saved, past, "prob_fuga"), "customer_id"
    )
    return probability(saved, today, "prob_hoy").join(then, "customer_id", "left").select(
        "customer_id", F.coalesce("compras", F.lit(0)).alias("compras_previas"), "se_fue", "en_prueba", "prob_fuga", "prob_hoy"
    )


def saved_model(df: DataFrame, path: str) -> PipelineModel | None:
    """The model saved at `path`, on any file system Spark reads."""
    sc = df.sparkSession.sparkContext
    place = sc._jvm.org.apache.hadoop.fs.Path(f"{path}/metadata/_SUCCESS")
    found = place.getFileSystem(sc._jsc.hadoopConfiguration()).exists(place)
    return PipelineModel.load(path) if found else None
