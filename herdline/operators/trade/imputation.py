"""Impute head counts from trade values, since filling missing counts with 0 inflates unit prices."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    greatest,
    least,
    lit,
    ln,
    map_from_entries,
    month,
    percentile_approx,
    regr_intercept,
    regr_slope,
    rint,
    struct,
    try_divide,
    try_element_at,
    year,
)

from herdline.runtime.hints import materialize_for_join
from herdline.runtime.workspace import checkpoint_table

_GROUP_KEY = ("commodity_label", "state", "_month", "_age")
# An effect estimated from this many records is shrunk by half.
_EFFECT_SHRINKAGE_ROWS = 8
# Prices that differ from their label's median by more than this log ratio are likely decimal point errors.
_MAX_LOG_RESIDUAL = math.log(2)


def predict_quantities(labelled: DataFrame, train_until: date) -> DataFrame:
    """Return the rows with a positive value, adding ``predicted_quantity``: value divided by expected price.

    Log price is modelled as the sum of a per-label level, a linear time trend, a seasonal effect per label and
    calendar month, and a partner state effect. These are fitted sequentially on the rows up to ``train_until``
    that have a positive quantity. Quantities are used only for training, not as a prediction input.
    Training rows are deduplicated so that redeliveries of a ``record_id`` cannot bias the fit.
    """
    valued_trade = labelled.filter(col("value") > 0).withColumns(
        {
            "_month": month("period"),
            "_age": (year("period") - train_until.year) * 12 + month("period"),
        }
    )
    group_prices = checkpoint_table(
        valued_trade.filter((col("quantity") > 0) & (col("period") <= train_until))
        .select(*_GROUP_KEY, "record_id", "value", "quantity")
        .distinct()
        .groupBy(*_GROUP_KEY)
        .agg(
            avg(ln(try_divide("value", "quantity"))).alias("log_price"),
            count("*").alias("weight"),
        )
    )
    label_levels = group_prices.groupBy("commodity_label").agg(
        percentile_approx("log_price", 0.5).alias("_level")
    )
    clipped_residual = greatest(
        least(col("log_price") - col("_level"), lit(_MAX_LOG_RESIDUAL)),
        lit(-_MAX_LOG_RESIDUAL),
    )
    residuals = checkpoint_table(
        group_prices.join(label_levels, "commodity_label").withColumn(
            "gap", clipped_residual
        )
    )

    global_fit = residuals.agg(
        avg("_level").alias("level"),
        regr_intercept("gap", "_age").alias("intercept"),
        regr_slope("gap", "_age").alias("slope"),
    )
    default_level, intercept, slope = global_fit.fillna(0.0).first()
    trend = col("_age") * slope + intercept

    season_key = ["commodity_label", "_month"]
    seasonal_effects = residuals.groupBy(*season_key, "_level").agg(
        _shrunk_mean_residual(col("gap") - trend).alias("season")
    )
    label_effects = seasonal_effects.groupBy("commodity_label", "_level").agg(
        map_from_entries(collect_list(struct("_month", "season"))).alias("_seasons")
    )
    partner_effects = (
        residuals.join(seasonal_effects, season_key)
        .groupBy("state")
        .agg(
            _shrunk_mean_residual(col("gap") - trend - col("season")).alias("_partner")
        )
    )

    log_price = (
        coalesce("_level", lit(default_level))
        + trend
        + coalesce(try_element_at("_seasons", "_month"), lit(0.0))
        + coalesce("_partner", lit(0.0))
    )
    predicted_quantity = greatest(rint(col("value") / exp(log_price)), lit(1.0))
    return (
        valued_trade.join(
            materialize_for_join(label_effects), "commodity_label", "left"
        )
        .join(materialize_for_join(partner_effects), "state", "left")
        .select(*labelled.columns, predicted_quantity.alias("predicted_quantity"))
    )


def _shrunk_mean_residual(residual: Column) -> Column:
    """Aggregate to the weighted mean residual, with stronger shrinkage towards 0 for smaller samples."""
    return F.sum(residual * col("weight")) / (F.sum("weight") + _EFFECT_SHRINKAGE_ROWS)
