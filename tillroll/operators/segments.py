"""Customer segments by how recently, how often and for how much customers bought."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.functions.measures import orders, revenue
from tillroll.sources.storage import stored

SEGMENTS_AS_OF = date(2025, 12, 1)
MEASURES = ["recency_days", "orders", "spend"]
STARTS, MOST_STARTS = 3, 20


def _scaled(customers: DataFrame) -> DataFrame:
    """Logarithm of each measure, with mean 0 and standard deviation 1 over all customers."""
    logs = {f"{m}_scaled": F.log1p(F.greatest(F.col(m), F.lit(0))) for m in MEASURES}
    logged = customers.withColumns(logs)
    moments = logged.agg(*[f(name).alias(f"{f.__name__}_{name}") for name in logs for f in (F.mean, F.stddev_pop)]).first()
    scaled = {
        name: (F.col(name) - moments[f"mean_{name}"]) / moments[f"stddev_pop_{name}"] if moments[f"stddev_pop_{name}"] else F.lit(0.0)
        for name in logs
    }
    return logged.withColumns(scaled)


def _best_model(points: DataFrame, k: int) -> KMeansModel:
    """The tightest of several k-means fits in which no segment is empty."""
    best = None
    for seed in range(MOST_STARTS):
        if best and seed >= STARTS:
            break
        # With few points only random starts are sure to take k different ones.
        start = "k-means||" if seed < STARTS else "random"
        model = KMeans(k=k, seed=seed, initMode=start, maxIter=200, tol=1e-7, weightCol="customers").fit(points)
        full = len(model.clusterCenters()) == k and min(model.summary.clusterSizes) > 0
        if full and (best is None or model.summary.trainingCost < best.summary.trainingCost):
            best = model
    if best is None:
        raise RuntimeError(f"no fit with {k} segments found in {MOST_STARTS} starts")
    return best


def customer_segments(sales: DataFrame, as_of: date | str = SEGMENTS_AS_OF, k: int = 4) -> DataFrame:
    """Every customer with their measures before ``as_of`` and one of ``k`` segments; segment 1 spends most on average.

    ``recency_days`` counts calendar days since the last purchase. Customers are grouped
    by k-means on the logarithms of the three measures. Equal customers are one weighted
    point, so they share a segment, and there are never more segments than such points.
    """
    day = F.lit(str(as_of)).cast("date")
    customers = stored(
        sales.filter(F.col("invoicedate") < day.cast("timestamp_ntz"))
        .groupBy("customerid")
        .agg(
            F.datediff(day, F.max("invoicedate").cast("date")).cast("bigint").alias("recency_days"),
            orders().alias("orders"),
            revenue().alias("spend"),
        ),
        "customers",
    )
    names = [f"{m}_scaled" for m in MEASURES]
    points = stored(_scaled(customers).groupBy(*MEASURES, *names).agg(F.count(F.lit(1)).alias("customers")), "points")
    distinct = points.select(*names).distinct().count()
    if min(k, distinct) < 2:
        return customers.withColumn("segment", F.lit(1))
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(points).cache()
    grouped = _best_model(vectors, min(k, distinct)).transform(vectors).select(*MEASURES, "customers", "prediction")
    spend = (F.sum(F.col("spend") * F.col("customers")) / F.sum("customers")).alias("mean_spend")
    ranked = grouped.groupBy("prediction").agg(spend).select(
        "prediction", F.row_number().over(W.orderBy(F.desc("mean_spend"), "prediction")).alias("segment")
    )
    segments = stored(grouped.join(F.broadcast(ranked), "prediction").select(*MEASURES, "segment"), "segments")
    vectors.unpersist()
    return customers.join(segments, MEASURES).select("customerid", *MEASURES, "segment")
