"""Learned models over the warehouse, trained and applied with Spark ML on executors.

Features are built with DataFrame aggregations; models are Spark ML pipelines, so both
training and scoring are distributed. Every query returns scores together with the
inputs a reader needs to assess them; held-out evaluation lives in ``evaluate_*`` helpers.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import (HashingTF, IDF, IndexToString, OneHotEncoder, RegexTokenizer, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.plans import cleaning
from shopstar.plans.warehouse import Warehouse
from shopstar.session import staged
from shopstar.sources.tables import RawExports

SEED = 7


def _categorical(cols: list[str]) -> list:
    stages = []
    for c in cols:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_ix", outputCol=f"{c}_oh", handleInvalid="keep"))
    return stages


# ---- delivery delay ---------------------------------------------------------------------------

def order_features(wh: Warehouse) -> DataFrame:
    """One row per fact order: merchant, staff, basket size, units, timing and arrival promise."""
    fact = wh.fact_lines
    baskets = fact.groupBy("order_id").agg(
        F.min("merchant_id").alias("merchant_id"),
        F.min("staff_id").alias("staff_id"),
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("double").alias("units"),
        F.count_distinct("product_id").alias("products"), F.min("date_id").alias("date_id"))
    promise = wh.orders.groupBy("order_id").agg(F.min("estimated_arrival_in_days").alias("promised_days"))
    out = baskets.join(promise, "order_id", "left")
    return out.select(
        "order_id", F.coalesce("merchant_id", F.lit("none")).alias("merchant_id"),
        F.coalesce("staff_id", F.lit("none")).alias("staff_id"),
        F.col("lines").cast("double"), "units", F.col("products").cast("double"),
        F.coalesce(F.month("date_id"), F.lit(0)).cast("double").alias("month"),
        F.coalesce(F.dayofweek("date_id"), F.lit(0)).cast("double").alias("weekday"),
        F.coalesce(F.col("promised_days"), F.lit(-1)).cast("double").alias("promised_days"))


def delay_training_set(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """(labelled orders, unlabelled orders); the label is the mean recorded delay of the order."""
    labels = wh.delays.where(F.col("delay_in_days").isNotNull()).groupBy("order_id").agg(
        F.avg("delay_in_days").alias("label"))
    # Fitting reads the orders many times, so their features are computed once.
    orders = staged(order_features(wh).join(labels, "order_id", "left"), "order-features")
    return orders.where(F.col("label").isNotNull()), orders.where(F.col("label").isNull()).drop("label")


def delay_pipeline() -> Pipeline:
    numeric = ["lines", "units", "products", "month", "weekday", "promised_days"]
    assembler = VectorAssembler(inputCols=numeric + ["merchant_id_oh", "staff_id_oh"], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0)
    return Pipeline(stages=_categorical(["merchant_id", "staff_id"]) + [assembler, model])


def evaluate_delay_model(wh: Warehouse) -> dict[str, float]:
    """Held-out RMSE of the model and of always predicting the training mean."""
    labelled, _ = delay_training_set(wh)
    train, test = labelled.randomSplit([0.8, 0.2], seed=SEED)
    model = delay_pipeline().fit(train)
    rmse = RegressionEvaluator(labelCol="label", metricName="rmse").evaluate(model.transform(test))
    mean = train.agg(F.avg("label")).scalar()
    baseline = RegressionEvaluator(labelCol="label", predictionCol="mean", metricName="rmse").evaluate(
        test.withColumn("mean", mean))
    return {"rmse": rmse, "baseline_rmse": baseline}


def delay_prediction(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Predicted delay days for fact orders that have no delay record."""
    wh = Warehouse(RawExports(spark, raw_dir))
    labelled, unlabelled = delay_training_set(wh)
    model: PipelineModel = delay_pipeline().fit(labelled)
    scored = model.transform(unlabelled)
    return scored.select("order_id", "merchant_id", "staff_id", "promised_days",
                         F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_delay_days"))


# ---- discount uptake --------------------------------------------------------------------------

def campaign_order_features(wh: Warehouse) -> DataFrame:
    """Campaign transactions with basket size, units, timing and arrival promise."""
    baskets = wh.order_lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"),
                                                      F.sum("quantity").cast("double").alias("units"))
    co = wh.campaign_orders.join(baskets, "order_id", "left")
    return co.select(
        "order_id", F.coalesce("campaign_id", F.lit("none")).alias("campaign_id"), "availed",
        F.coalesce(F.col("lines"), F.lit(0)).cast("double").alias("lines"),
        F.coalesce(F.col("units"), F.lit(0.0)).alias("units"),
        F.coalesce(F.month("transaction_date"), F.lit(0)).cast("double").alias("month"),
        F.coalesce(F.dayofweek("transaction_date"), F.lit(0)).cast("double").alias("weekday"),
        F.coalesce(F.col("estimated_arrival_in_days"), F.lit(-1)).cast("double").alias("promised_days"))


def availed_pipeline() -> Pipeline:
    numeric = ["lines", "units", "month", "weekday", "promised_days"]
    assembler = VectorAssembler(inputCols=numeric + ["campaign_id_oh"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05)
    return Pipeline(stages=_categorical(["campaign_id"]) + [assembler, model])


def _availed_labelled(features: DataFrame) -> DataFrame:
    return features.where(F.col("availed").isNotNull()).withColumn(
        "label", F.col("availed").cast("double"))


def evaluate_availed_model(wh: Warehouse) -> dict[str, float]:
    """Held-out area under the ROC curve."""
    train, test = _availed_labelled(staged(campaign_order_features(wh), "campaign-features")).randomSplit([0.8, 0.2], seed=SEED)
    model = availed_pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    return {"auc": auc}


def availed_propensity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Chance that each campaign-touched order avails the discount."""
    wh = Warehouse(RawExports(spark, raw_dir))
    features = staged(campaign_order_features(wh), "campaign-features")  # fitting reads them many times
    model = availed_pipeline().fit(_availed_labelled(features))
    scored = model.transform(features)
    return scored.select("order_id", "campaign_id", "availed",
                         vector_to_array("probability")[1].alias("availed_probability"))


# ---- product types --------------------------------------------------------------------------

def product_type_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="product_type", outputCol="label", handleInvalid="keep"),
        RegexTokenizer(inputCol="product_name", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 14),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0),
    ])


def _listings(wh: Warehouse) -> DataFrame:
    return cleaning.catalog_listings(wh.raw.product_catalog).select(
        "product_id", F.coalesce("product_name", F.lit("")).alias("product_name"), "product_type")


def _known_type(c: F.Column) -> F.Column:
    return c.isNotNull() & ~c.isin(*cleaning.EXCLUDED_PRODUCT_TYPES)


def _type_accuracy(model: PipelineModel, rows: DataFrame) -> float:
    labels = model.stages[0].labels
    decoded = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels).transform(
        model.transform(rows))
    return decoded.agg(F.avg((F.col("predicted_type") == F.col("product_type")).cast("double"))).first()[0] or 0.0


def _majority_type(rows: DataFrame) -> tuple[str, int]:
    top = rows.groupBy("product_type").count().orderBy(F.desc("count"), "product_type").first()
    return top["product_type"], top["count"]


def select_product_type_model(known: DataFrame) -> tuple[PipelineModel | None, str, dict[str, float]]:
    """Fit the name model and choose it only if it beats the majority type on a validation split.

    Returns (model or None, majority type, validation scores); None means names carry no
    usable signal and the majority type is the better guess.
    """
    train, valid = known.randomSplit([0.8, 0.2], seed=SEED)
    model = product_type_pipeline().fit(train)
    accuracy = _type_accuracy(model, valid)
    majority, _ = _majority_type(train)
    total = valid.count()
    majority_accuracy = valid.where(F.col("product_type") == majority).count() / total if total else 0.0
    chosen = model if accuracy > majority_accuracy else None
    return chosen, majority, {"name_model_accuracy": accuracy, "majority_accuracy": majority_accuracy}


def evaluate_product_type_model(wh: Warehouse) -> dict[str, float]:
    """Held-out accuracy of the selected model and of always guessing the most common type."""
    known = _listings(wh).where(_known_type(F.col("product_type")))
    fit_rows, test = known.randomSplit([0.8, 0.2], seed=SEED + 1)
    model, majority, _ = select_product_type_model(fit_rows)
    total = test.count()
    majority_accuracy = test.where(F.col("product_type") == majority).count() / total if total else 0.0
    accuracy = _type_accuracy(model, test) if model is not None else majority_accuracy
    return {"accuracy": accuracy, "majority_accuracy": majority_accuracy}


def product_type_from_name(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Catalogue listings whose type is missing or OTHERS, with a learnt type.

    The name model is used when it beats the most common type on validation data;
    otherwise every listing gets the most common type. ``method`` says which was used.
    """
    wh = Warehouse(RawExports(spark, raw_dir))
    listings = _listings(wh)
    known = listings.where(_known_type(F.col("product_type")))
    unknown = listings.where(~_known_type(F.col("product_type")) | F.col("product_type").isNull())
    model, majority, _ = select_product_type_model(known)
    if model is None:
        return unknown.select("product_id", "product_name", F.col("product_type").alias("listed_type"),
                              F.lit(majority).alias("predicted_type"), F.lit("majority type").alias("method"))
    model = product_type_pipeline().fit(known)
    labels = model.stages[0].labels
    scored = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels).transform(
        model.transform(unknown))
    return scored.select("product_id", "product_name", F.col("product_type").alias("listed_type"),
                         "predicted_type", F.lit("name model").alias("method"))


# ---- demand forecast --------------------------------------------------------------------------

def weekly_units(wh: Warehouse) -> DataFrame:
    fact = wh.fact_lines.where(F.col("date_id").isNotNull()).join(
        wh.product_dimension.select("product_id", "product_type"), "product_id")
    return fact.groupBy("product_type", F.date_trunc("week", "date_id").cast("date").alias("week_start")).agg(
        F.sum("quantity").cast("double").alias("units"))


def weekly_demand_forecast(spark: SparkSession, raw_dir: str, horizon: int = 4) -> DataFrame:
    """Units per product type for the next ``horizon`` weeks from a least-squares trend.

    The trend is fitted per type over all its weeks with closed-form sums,
    so fitting is one grouped aggregation; weeks without sales count as zero units.
    """
    wh = Warehouse(RawExports(spark, raw_dir))
    weeks = weekly_units(wh)
    last = weeks.groupBy("product_type").agg(
        F.min("week_start").alias("first_week"), F.max("week_start").alias("last_week"))
    spine = last.select("product_type", "last_week", F.explode(F.sequence(
        F.col("first_week"), F.col("last_week"), F.expr("INTERVAL 7 DAYS")))
        .alias("week_start"))
    history = spine.join(weeks, ["product_type", "week_start"], "left").select(
        "product_type", "last_week", "week_start",
        (F.datediff("week_start", "last_week") / 7).cast("double").alias("t"),
        F.coalesce("units", F.lit(0.0)).alias("units"))
    n = F.count(F.lit(1))
    fit = history.groupBy("product_type", "last_week").agg(
        n.alias("n"), F.sum("t").alias("st"), F.sum("units").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("units")).alias("sty"))
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("weeks_ahead"))
    return ahead.select(
        "product_type", F.date_add("last_week", F.col("weeks_ahead") * 7).alias("week_start"), "weeks_ahead",
        F.greatest(F.col("intercept") + F.col("slope") * F.col("weeks_ahead"), F.lit(0.0)).alias("forecast_units"))
