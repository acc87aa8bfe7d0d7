"""Predict the probability that an order arrives after its estimated delivery date."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    when,
)

from lakewarden.commerce import DELIVERED, ESTIMATED_DELIVERY_AT, PURCHASED_AT, ZIP
from lakewarden.functions.times import SECONDS_PER_DAY, seconds_between, utc_date
from lakewarden.operators.joins import lookup_join
from lakewarden.plans.fulfilment import is_late_delivery
from lakewarden.sources.scratch import materialize

FEATURES = (
    "promised",
    "state_effect",
    "zip_effect",
    "slowest_seller_effect",
    "mean_seller_effect",
    "units",
    "heaviest",
)

# Target encodings are smoothed as if each group had this many extra orders of average speed.
_PRIOR_PSEUDOCOUNT = 5


def predict_late_probabilities(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Score orders purchased on or after `cutoff`, training on earlier orders that were delivered.

    A logistic regression combines the estimated delivery time with historical delivery times for
    the order's state, zip code and sellers. No post-purchase data from a scored order is used;
    `was_late` is returned for evaluation only.
    """
    dated_orders = orders.dropna(subset=[PURCHASED_AT, ESTIMATED_DELIVERY_AT])
    is_scored = utc_date(PURCHASED_AT) >= cutoff
    samples = dated_orders.select(
        "order_id",
        "customer_id",
        is_scored.alias("scored"),
        is_late_delivery().alias("was_late"),
        _log_days(PURCHASED_AT, ESTIMATED_DELIVERY_AT).alias("promised"),
        when(~is_scored, _log_days(PURCHASED_AT, DELIVERED)).alias("slowness"),
    ).filter("scored OR was_late IS NOT NULL")
    locations = customers.select("customer_id", "customer_state", ZIP)
    enriched = materialize(
        lookup_join(samples, locations, ["customer_id"], "left").drop("customer_id")
    )
    features_df = materialize(_build_features(enriched, items, products))

    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        features_df
    )
    train_df = assembled.filter("NOT scored").withColumn(
        "label", col("was_late").cast("double")
    )
    late_count, train_count = train_df.agg(count_if("was_late"), count("*")).first()
    new_orders = assembled.filter("scored")
    if 0 < late_count < train_count:
        model = LogisticRegression(regParam=1e-4, maxIter=50, tol=1e-4).fit(train_df)
        new_orders = model.transform(new_orders)
        probability = vector_to_array(col("probability"))[1]
    else:
        probability = lit((late_count + 1) / (train_count + 2))
    return new_orders.select(
        "order_id", probability.alias("late_probability"), "was_late"
    )


def _log_days(start_col: str, end_col: str) -> Column:
    days = seconds_between(start_col, end_col) / SECONDS_PER_DAY
    return when(days >= 0, log1p(days))


def _build_features(
    samples: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    global_mean = samples.agg(avg("slowness")).first()[0] or 0.0
    samples = samples.withColumn("slowness", col("slowness") - global_mean)
    encoded = _with_target_encoding(
        _with_target_encoding(samples, "customer_state", "state_effect"),
        ZIP,
        "zip_effect",
    )

    weights = products.select("product_id", "product_weight_g")
    parcels = (
        lookup_join(items, weights, ["product_id"], "left")
        .groupBy("order_id", "seller_id")
        .agg(count("*").alias("units"), F.max("product_weight_g").alias("heaviest"))
    )
    # Encode sellers on the residual delay, after removing the effect of the destination state.
    residuals = encoded.selectExpr("order_id", "slowness - state_effect AS slowness")
    shipments = materialize(lookup_join(parcels, residuals, ["order_id"]))
    shipment_features = (
        _with_target_encoding(shipments, "seller_id", "effect")
        .groupBy("order_id")
        .agg(
            F.max("effect").alias("slowest_seller_effect"),
            avg("effect").alias("mean_seller_effect"),
            log1p(F.sum("units")).alias("units"),
            log1p(greatest(F.max("heaviest"), lit(0))).alias("heaviest"),
        )
    )
    joined = encoded.join(shipment_features, "order_id", "left")
    return joined.select("order_id", "scored", "was_late", *FEATURES).fillna(
        0.0, list(FEATURES)
    )


def _with_target_encoding(df: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add the group's smoothed mean `slowness`, computed leave-one-out to avoid target leakage."""
    totals = df.groupBy(group_col).agg(
        coalesce(F.sum("slowness"), lit(0.0)).alias("_sum"),
        count("slowness").alias("_count"),
    )
    other_count = col("_count") - col("slowness").isNotNull().cast("int")
    encoding = (col("_sum") - coalesce("slowness", lit(0.0))) / (
        other_count + _PRIOR_PSEUDOCOUNT
    )
    return (
        lookup_join(df, totals, [group_col])
        .withColumn(output_col, encoding)
        .drop("_sum", "_count")
    )
