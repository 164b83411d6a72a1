"""Customer models with Spark ML: churn propensity, RFM k-means, 12-month value.

Features are per-customer aggregates computed with DataFrame operations; the
models are ``pyspark.ml`` estimators, so training is distributed and the
fitted pipelines can be saved and reloaded. Anything that looks at the label
window uses only orders purchased on or before the cutoff.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import as_date
from orderlens.operators.dedupe import current_orders
from orderlens.operators.scalars import with_row
from orderlens.plans.retention import order_payment_sums
from orderlens.session import cut_lineage

TS = "order_purchase_timestamp"
FEATURES = ["recency_days", "frequency", "monetary_log", "tenure_days", "avg_order_log", "orders_last_90d"]


def minus_months(day: dt.date, months: int) -> dt.date:
    """Calendar months before ``day``, clamped to the month's last day."""
    year, month0 = divmod(day.year * 12 + day.month - 1 - months, 12)
    last = calendar.monthrange(year, month0 + 1)[1]
    return dt.date(year, month0 + 1, min(day.day, last))


def rfm_features(shop_orders: DataFrame, payments: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per customer with a paid order on or before ``cutoff``: recency, frequency, spend."""
    orders = current_orders(shop_orders.select("order_id", "customer_id", TS, "ingested_at"))
    before = orders.where(F.col("customer_id").isNotNull() & (F.col(TS).cast("date") <= as_date(cutoff)))
    paid = before.join(order_payment_sums(payments), "order_id")
    cut = as_date(cutoff)
    per = paid.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum("paid").cast("double").alias("monetary"),
        F.max(TS).cast("date").alias("last_date"),
        F.min(TS).cast("date").alias("first_date"),
        F.count_if(F.col(TS).cast("date") > F.date_sub(cut, 90)).alias("orders_last_90d"))
    return per.select(
        "customer_id",
        F.datediff(cut, "last_date").cast("double").alias("recency_days"),
        F.col("frequency").cast("double").alias("frequency"),
        F.log1p(F.greatest(F.coalesce("monetary", F.lit(0.0)), F.lit(0.0))).alias("monetary_log"),
        F.datediff(cut, "first_date").cast("double").alias("tenure_days"),
        F.log1p(F.greatest(F.coalesce(F.col("monetary") / F.col("frequency"), F.lit(0.0)), F.lit(0.0)))
        .alias("avg_order_log"),
        F.col("orders_last_90d").cast("double").alias("orders_last_90d"))


def buyers_after(shop_orders: DataFrame, cutoff: dt.date, horizon_days: int = 90) -> DataFrame:
    """Customers with a current order in the ``horizon_days`` after ``cutoff``."""
    orders = current_orders(shop_orders.select("order_id", "customer_id", TS, "ingested_at"))
    cut = as_date(cutoff)
    bought = (orders.where((F.col(TS).cast("date") > cut) & (F.col(TS).cast("date") <= F.date_add(cut, horizon_days)))
              .select("customer_id").distinct().withColumn("_bought", F.lit(True)))
    return bought


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep")


def churn_propensity(shop_orders: DataFrame, payments: DataFrame, cutoff: dt.date,
                     model_dir: str | None = None, horizon_days: int = 90) -> DataFrame:
    """Train a logistic churn model on features up to ``cutoff`` and score everyone.

    Label: no current order in the ``horizon_days`` after the cutoff. Features use
    only orders purchased on or before the cutoff. The fitted pipeline is saved
    to ``model_dir`` when given.
    """
    features = cut_lineage(rfm_features(shop_orders, payments, cutoff))
    labelled = (features.join(buyers_after(shop_orders, cutoff, horizon_days), "customer_id", "left")
                .withColumn("label", F.when(F.col("_bought").isNull(), 1).otherwise(0).cast("int"))
                .drop("_bought"))
    pipeline = Pipeline(stages=[
        _assembler(),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(labelled.withColumn("label", F.col("label").cast("double")))
    if model_dir is not None:
        model.write().overwrite().save(model_dir)
    scored = model.transform(labelled.withColumn("label", F.col("label").cast("double")))
    return scored.select("customer_id", F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("churn_probability"))


def load_churn_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def _sq_dist(a: list[Column], b: list[Column]) -> Column:
    total = None
    for x, y in zip(a, b):
        term = (x - y) * (x - y)
        total = term if total is None else total + term
    return total


def nearest_cluster(point: list[Column], centres: list[list[float]]) -> tuple[Column, Column]:
    """Number of the centre nearest to ``point`` (the smallest of equal ones), and its squared distance."""
    distances = [_sq_dist(point, [F.lit(float(v)) for v in centre]) for centre in centres]
    nearest = F.array_min(F.array(*distances))
    return (F.array_position(F.array(*distances), nearest) - 1).cast("int"), nearest


def settle_clusters(points: DataFrame, columns: list[str], centres: list[list[float]], k: int,
                    max_rounds: int = 1000) -> DataFrame:
    """``points`` with ``cluster``: each is nearest to the mean of its own cluster.

    Only the k centres travel between rounds; a round is one aggregate over the points. An empty
    cluster starts again at a point far from its centre, so k clusters come out unless there
    are fewer different points. Raises when ``max_rounds`` don't suffice.
    """
    point = [F.col(c) for c in columns]
    for _ in range(max_rounds):
        cluster, distance = nearest_cluster(point, centres)
        tagged = points.withColumn("cluster", cluster)
        found = (tagged.withColumn("_distance", distance).groupBy("cluster")
                 .agg(F.array(*[F.avg(c) for c in columns]).alias("mean"), F.max("_distance").alias("reach"),
                      F.max_by(F.array(*point), "_distance").alias("farthest")).orderBy("cluster").collect())
        means = [row.mean for row in found]
        far = sorted((row for row in found if row.reach > 0), key=lambda row: -row.reach)
        fresh = [row.farthest for row in far[:k - len(means)]]
        moved = len(means) < len(centres) or any(
            abs(a - b) > 1e-12 for mean, centre in zip(means, centres, strict=True) for a, b in zip(mean, centre, strict=True))
        if not moved and not fresh:
            return tagged
        centres = means + fresh
    raise RuntimeError(f"clusters still change after {max_rounds} rounds")


def rfm_kmeans(metrics: DataFrame, as_of: dt.date, k: int = 5, seed: int = 11) -> DataFrame:
    """Cluster paying customers by standardised recency, frequency and log spend.

    Spark ML's k-means gives the first centres; ``settle_clusters`` goes on until every
    customer is nearest to its own cluster's mean. No customers give no rows.
    """
    base = metrics.where(F.col("total_revenue").isNotNull() & F.col("last_purchase_date").isNotNull()).select(
        "customer_id",
        F.datediff(as_date(as_of), "last_purchase_date").cast("long").alias("recency_days"),
        F.col("total_orders").cast("long").alias("frequency"),
        F.log1p(F.col("total_revenue").cast("double")).alias("monetary_log"))
    cols = ["recency_days", "frequency", "monetary_log"]
    stats = base.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols])
    z = [F.coalesce(F.try_divide(F.col(c) - F.col(f"m_{c}"), F.col(f"s_{c}")), F.lit(0.0)).alias(f"z_{c}")
         for c in cols]
    points = cut_lineage(with_row(base, stats).select("customer_id", *cols, *z))
    if points.isEmpty():
        return points.select("customer_id", *cols, F.lit(0).alias("cluster"))
    zcols = [f"z_{c}" for c in cols]
    model = KMeans(k=k, seed=seed, featuresCol="v", maxIter=50).fit(
        VectorAssembler(inputCols=zcols, outputCol="v").transform(points))
    centres = [[float(v) for v in centre] for centre in model.clusterCenters()]
    return settle_clusters(points, zcols, centres, k).select("customer_id", *cols, "cluster")


def clv_forecast(shop_orders: DataFrame, payments: DataFrame, as_of: dt.date,
                 horizon_months: int = 12) -> DataFrame:
    """Predicted revenue in the next ``horizon_months`` per customer.

    A gradient-boosted regression learns, from history, how features at one
    date relate to revenue in the following window: it is trained on features
    as of ``as_of - horizon`` with the actual revenue of the next window as the
    target, then applied to features as of ``as_of``.
    """
    train_cut = minus_months(as_of, horizon_months)
    orders = current_orders(shop_orders.select("order_id", "customer_id", TS, "ingested_at"))
    paid = orders.where(F.col("customer_id").isNotNull()).join(order_payment_sums(payments), "order_id")
    target = (paid.where((F.col(TS).cast("date") > F.lit(train_cut)) & (F.col(TS).cast("date") <= F.lit(as_of)))
              .groupBy("customer_id").agg(F.sum("paid").cast("double").alias("future_revenue")))
    train = (rfm_features(shop_orders, payments, train_cut).join(target, "customer_id", "left")
             .withColumn("future_revenue", F.coalesce("future_revenue", F.lit(0.0))))
    model = Pipeline(stages=[
        _assembler(),
        GBTRegressor(featuresCol="raw_features", labelCol="future_revenue", maxIter=30, maxDepth=4, seed=5),
    ]).fit(cut_lineage(train))
    current = rfm_features(shop_orders, payments, as_of)
    scored = model.transform(current)
    return scored.select("customer_id", "recency_days", "frequency", "monetary_log",
                         F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_revenue_12m"))
