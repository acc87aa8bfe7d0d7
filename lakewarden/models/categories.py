"""Predicts product categories using only product measurements as features."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    log,
    pmod,
    struct,
    transform,
    var_pop,
    xxhash64,
)

from lakewarden.commerce import CATEGORY, PRODUCT_MEASURES, PRODUCTS
from lakewarden.model import LOAD_DATE
from lakewarden.operators.cleaning import deduplicate_by_key, filter_valid_rows
from lakewarden.operators.joins import lookup_join
from lakewarden.sources.scratch import materialize

# Score products against one block of categories at a time to bound row size. Results are the same.
CATEGORIES_PER_BLOCK = 1_000

# Shrink each category's variance toward the pooled variance, weighted as this many products. A
# misspelt category with one product then has no narrower a distribution than a real one, and a far
# lower prior.
_PRIOR_PSEUDOCOUNT = 3
_MIN_VARIANCE = 1e-6


def suggest_categories(raw: DataFrame, new_since: date) -> DataFrame:
    """Return a `predicted_category` for products that are uncategorized or new.

    A product is new if it was first loaded on or after `new_since`. A Gaussian naive Bayes model is
    trained on the log-transformed measurements of all other products and covers every category,
    however rare. Missing or invalid measurements are ignored during scoring.
    """
    products_df = deduplicate_by_key(
        filter_valid_rows(raw, PRODUCTS),
        PRODUCTS,
        also={"first_load": F.min(LOAD_DATE)},
    )
    features_df = materialize(
        products_df.select(
            "product_id",
            CATEGORY,
            (col(CATEGORY).isNull() | (col("first_load") >= new_since)).alias("wanted"),
            *(log(name).alias(name) for name in PRODUCT_MEASURES),
        )
    )
    model_df = materialize(_fit_naive_bayes(features_df.filter("NOT wanted")))
    num_blocks = max(1, math.ceil(model_df.count() / CATEGORIES_PER_BLOCK))
    blocks_df = model_df.groupBy(
        pmod("label", lit(num_blocks)).cast("int").alias("block")
    ).agg(collect_list(struct("label", "prior", *PRODUCT_MEASURES)).alias("categories"))
    scoring_df = features_df.filter("wanted").withColumn(
        "block", explode(lit(list(range(num_blocks))))
    )
    predictions_df = (
        lookup_join(scoring_df, blocks_df, ["block"], "left")
        .groupBy("product_id", CATEGORY)
        .agg(
            F.max(array_max(transform("categories", _log_posterior)))["label"].alias(
                "label"
            )
        )
    )
    label_names_df = model_df.select("label", col(CATEGORY).alias("predicted_category"))
    return lookup_join(predictions_df, label_names_df, ["label"], "left").drop("label")


def _fit_naive_bayes(training_df: DataFrame) -> DataFrame:
    """Return each category's `label`, log `prior`, and per-feature mean and variance."""
    moments = (
        struct(
            count(name).alias("n"),
            avg(name).alias("mean"),
            coalesce(var_pop(name) * count(name), lit(0.0)).alias("squares"),
        ).alias(name)
        for name in PRODUCT_MEASURES
    )
    category_stats_df = materialize(
        training_df.groupBy(CATEGORY).agg(count("*").alias("products"), *moments)
    )
    pooled_stats = category_stats_df.selectExpr(
        *(
            f"struct(coalesce(try_divide(sum({name}.n * {name}.mean), sum({name}.n)), 0), "
            f"coalesce(try_divide(sum({name}.squares), sum(greatest({name}.n - 1, 0))), 1))"
            for name in PRODUCT_MEASURES
        )
    ).first()

    def estimate_gaussian(
        name: str, pooled_mean: float, pooled_variance: float
    ) -> Column:
        stats = col(name)
        smoothed = (stats["squares"] + _PRIOR_PSEUDOCOUNT * pooled_variance) / (
            stats["n"] + _PRIOR_PSEUDOCOUNT
        )
        variance = greatest(smoothed, lit(_MIN_VARIANCE))
        return struct(
            coalesce(stats["mean"], lit(pooled_mean)).alias("mean"),
            variance.alias("variance"),
            log(variance).alias("log_variance"),
        ).alias(name)

    return category_stats_df.select(
        CATEGORY,
        xxhash64(CATEGORY).alias("label"),
        log("products").alias("prior"),
        *(
            estimate_gaussian(name, *values)
            for name, values in zip(PRODUCT_MEASURES, pooled_stats)
        ),
    )


def _log_posterior(category: Column) -> Column:
    """Return a category's unnormalized log posterior for the current product, with its label."""
    score = category["prior"]
    for name in PRODUCT_MEASURES:
        params = category[name]
        deviance = (
            F.pow(col(name) - params["mean"], 2) / params["variance"]
            + params["log_variance"]
        )
        score -= coalesce(deviance / 2, lit(0.0))
    return struct(score.alias("score"), category["label"].alias("label"))
