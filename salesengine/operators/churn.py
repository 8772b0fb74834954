"""Which customers will stop buying: a logistic model of their purchases so far."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesengine.session import save

AHEAD = 90
RECENT = (30, 90, 180)


def customer_features(sales: DataFrame, anchor: dt.date) -> DataFrame:
    """What is known of each customer on the day ``anchor``, as a vector ``features``."""
    age = F.datediff(F.lit(anchor), "date")
    counts = [F.count_if(age < days).alias(f"last_{days}") for days in RECENT]
    known = sales.where("customer_id is not null").where(F.col("date") <= F.lit(anchor)).groupBy("customer_id").agg(
        F.min(age).alias("recency"), F.max(age).alias("age"), F.count("*").alias("rows"), F.sum(F.greatest("total_amount", F.lit(0.0))).alias("spent"), *counts
    )
    usual_gap = (F.col("age") - F.col("recency")) / F.col("rows")
    columns = {
        "recency": F.col("recency") / AHEAD,
        "log_recency": F.log1p("recency"),
        "overdue": F.log1p(F.col("recency") / (usual_gap + 1)),
        **{f"log_{c}": F.log1p(F.coalesce(F.col(c), F.lit(0.0)).cast("double")) for c in ("age", "rows", "spent", *(f"last_{d}" for d in RECENT))},
    }
    described = known.select("customer_id", *[c.cast("double").alias(f"x_{name}") for name, c in columns.items()])
    return VectorAssembler(inputCols=[f"x_{name}" for name in columns], outputCol="features").transform(described).select("customer_id", "features")


def held_out(customer_id: Column) -> Column:
    """Three in sixteen customers are kept from training, by a checksum of their id."""
    return F.substring(F.md5(customer_id.cast("binary")), 1, 1).isin("0", "1", "2")


def churn_prediction(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How likely each customer is to buy nothing for 90 days: as of 90 days ago, and as of the latest date.

    The first table has the customers of that time with what then happened (``churned``), whether the model has seen them (``holdout``) and the
    ``churn_probability``. The second has the probability of every customer from now on. If all customers in
    training did the same, their share is everyone's probability.
    """
    spark = sales.sparkSession
    dated = sales.where("customer_id is not null and date is not null").select("customer_id", "date", "total_amount")
    dated, _ = save(dated, "customer-sales")
    latest = dated.agg(F.max("date")).first()[0]
    if latest is None:
        empty = spark.createDataFrame([], "customer_id string, churned boolean, holdout boolean, churn_probability double")
        return empty, empty.select("customer_id", "churn_probability")
    cut = latest - dt.timedelta(AHEAD)
    came_back = dated.where(F.col("date") > F.lit(cut)).select("customer_id").distinct().withColumn("back", F.lit(True))
    then = customer_features(dated, cut).join(came_back, "customer_id", "left")
    then = then.select("customer_id", "features", F.col("back").isNull().alias("churned"), held_out(F.col("customer_id")).alias("holdout"))
    then, _ = save(then, "customer-features")

    training = then.where("not holdout").withColumn("label", F.col("churned").cast("double"))
    n, lost = training.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < lost < n:
        model = LogisticRegression(maxIter=50, regParam=1e-4).fit(training)

        def scored(rows: DataFrame) -> DataFrame:
            return model.transform(rows).withColumn("churn_probability", vector_to_array("probability")[1])
    else:
        share = lost / n if n else 0.5

        def scored(rows: DataFrame) -> DataFrame:
            return rows.withColumn("churn_probability", F.lit(float(share)))

    now = scored(customer_features(dated, latest)).select("customer_id", "churn_probability")
    return scored(then).select("customer_id", "churned", "holdout", "churn_probability"), now
