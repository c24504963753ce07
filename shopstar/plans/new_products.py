"""Announced products beside those of the catalogue, with the types that suppliers left out learned from names."""

from __future__ import annotations

from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.plans import cleaning
from shopstar.plans.learning import product_type_pipeline
from shopstar.plans.warehouse import product_dimension

SCHEMA = ("product_id string, product_name string, product_type string, product_price decimal(10,2), "
          "is_new boolean, type_predicted boolean")
UNFILED = [cleaning.UNKNOWN_PRODUCT_TYPE, "Others"]


def predict_types(filed: DataFrame, named: DataFrame) -> DataFrame:
    """``named`` with a ``predicted_type``, one of the types of ``filed``, judged by the product names of both."""
    model = product_type_pipeline().fit(filed.where("product_name IS NOT NULL").select("product_name", "product_type"))
    decode = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=model.stages[0].labels)
    scored = decode.transform(model.transform(named.withColumnRenamed("product_type", "listed_type")))
    return scored.withColumnRenamed("listed_type", "product_type").select(*named.columns, "predicted_type")


def found_again(announced: DataFrame) -> DataFrame:
    """How many types of a tenth of the filed products come back if they are held back: one row."""
    filed = _filed(announced).where("product_name IS NOT NULL")
    tenth = F.pmod(F.xxhash64("product_id"), F.lit(10)) == 0
    known, held = filed.where(~tenth), filed.where(tenth)
    if known.isEmpty():
        return held.agg(F.count(F.lit(1)).alias("held_back"), F.lit(0).cast("long").alias("found_again"))
    return predict_types(known, held).agg(
        F.count(F.lit(1)).alias("held_back"), F.count_if(F.col("predicted_type") == F.col("product_type")).alias("found_again"))


def _filed(announced: DataFrame) -> DataFrame:
    return announced.where(~F.col("product_type").isin(UNFILED))


def announced_products(raw: DataFrame) -> DataFrame:
    """Announced products, cleaned like those of the catalogue; those without a type stay."""
    return product_dimension(cleaning.labelled_products(cleaning.catalog_listings(raw)))


def with_new_products(catalogue: DataFrame, announced: DataFrame) -> DataFrame:
    """The product dimension of both; a product in both comes from ``catalogue``.

    An announced product without a type, or under Others, gets the type that its name suggests. Without a name, or if no
    announced product has a type to learn from, its type is unknown.
    """
    filed = _filed(announced)
    known = catalogue.select(F.col("product_id").alias("_known"))
    new = announced.join(known, F.col("product_id").eqNullSafe(F.col("_known")), "left_anti")
    open_type = F.col("product_type").isin(UNFILED)
    guessable = open_type & F.col("product_name").isNotNull() & (F.col("product_name") != "")
    if filed.where("product_name IS NOT NULL").isEmpty():
        typed = new.withColumn("predicted_type", F.lit(None).cast("string"))
    else:
        typed = predict_types(filed, new.where(guessable)).unionByName(
            new.where(~F.coalesce(guessable, F.lit(False))), allowMissingColumns=True)
    predicted = F.col("predicted_type")
    labelled = typed.select(
        "product_id", "product_name",
        F.coalesce(predicted, F.when(open_type, cleaning.UNKNOWN_PRODUCT_TYPE).otherwise(F.col("product_type"))).alias("product_type"),
        "product_price", F.lit(True).alias("is_new"), predicted.isNotNull().alias("type_predicted"))
    return catalogue.withColumns({"is_new": F.lit(False), "type_predicted": F.lit(False)}).unionByName(labelled)
