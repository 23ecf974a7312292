"""Gravity model of cattle trade as a function of each partner's herd size and distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    ln,
    try_divide,
    upper,
    var_pop,
    when,
)

from herdline.functions.dates import month_start, trade_year
from herdline.functions.sphere import distance_to_km
from herdline.operators.rows import sums
from herdline.runtime.hints import materialize_for_join
from herdline.settings import PORT_OF_ENTRY, Location

# Two regressors are treated as collinear if their squared correlation is within this tolerance of 1.
_COLLINEARITY_TOLERANCE = 1e-10


def build_distance_panel(
    valid_trade: DataFrame, state_centroids: DataFrame, port: Location = PORT_OF_ENTRY
) -> DataFrame:
    """Aggregate monthly cattle trade by state and flow, adding each state's herd size and distance to the port.

    The join key is the upper-cased state name, to match the census. Partners without a herd centroid are dropped.
    """
    # Pre-aggregate so that case conversion runs once per state and month instead of once per row.
    monthly_trade = (
        valid_trade.filter(col("animal_type") == "Bovine")
        .groupBy("state", "flow_type", month_start("period").alias("month"))
        .agg(
            F.sum("value").alias("total_value"),
            F.sum("quantity").alias("total_quantity"),
        )
        .groupBy(upper("state").alias("state_name"), "flow_type", "month")
        .agg(*sums("total_value", "total_quantity"))
    )
    distance = distance_to_km(port, "weighted_lat", "weighted_lon").alias("distance_km")
    panel = monthly_trade.join(
        state_centroids.select("state_name", "total_head", distance), "state_name"
    )
    return panel.withColumn("head_km", col("total_quantity") * col("distance_km"))


def allocate_trade_to_counties(
    panel: DataFrame, county_herds: DataFrame, port: Location = PORT_OF_ENTRY
) -> DataFrame:
    """Allocate each state's cattle trade per trade year to its counties by herd size, with head-km to the port."""
    yearly_groups = panel.groupBy(
        "state_name", "flow_type", trade_year("month").alias("trade_year"), "total_head"
    )
    herd_share = col("head") / col("total_head")
    allocated_quantity = col("total_quantity") * herd_share
    return county_herds.join(
        materialize_for_join(yearly_groups.agg(*sums("total_value", "total_quantity"))),
        "state_name",
    ).select(
        "geoid",
        "flow_type",
        "trade_year",
        "state_name",
        (col("total_value") * herd_share).alias("allocated_value"),
        allocated_quantity.alias("allocated_quantity"),
        (
            allocated_quantity * distance_to_km(port, "centroid_lat", "centroid_lon")
        ).alias("head_km"),
    )


def fit_gravity(panel: DataFrame) -> DataFrame:
    """Fit an OLS regression of log quantity on log herd size and log distance for each flow.

    The two slopes are elasticities. They are solved in closed form from covariances computed in a single
    aggregation, and are null when the data does not identify them.
    """

    def has_variance(column: str) -> Column:
        return F.max(column) > F.min(column)

    log_panel = panel.filter(
        (col("total_quantity") > 0) & (col("distance_km") > 0)
    ).withColumns(
        {
            "trade": ln("total_quantity"),
            "herd": ln("total_head"),
            "far": ln("distance_km"),
        }
    )
    var_herd = var_pop("herd")
    var_dist = var_pop("far")
    cov_herd_dist = covar_pop("herd", "far")
    cov_herd_trade = covar_pop("herd", "trade")
    cov_dist_trade = covar_pop("far", "trade")
    determinant = var_herd * var_dist - cov_herd_dist * cov_herd_dist
    is_full_rank = (
        has_variance("herd")
        & has_variance("far")
        & (determinant > var_herd * var_dist * _COLLINEARITY_TOLERANCE)
    )
    herd_coef = when(
        is_full_rank,
        try_divide(
            var_dist * cov_herd_trade - cov_herd_dist * cov_dist_trade, determinant
        ),
    )
    dist_coef = when(
        is_full_rank,
        try_divide(
            var_herd * cov_dist_trade - cov_herd_dist * cov_herd_trade, determinant
        ),
    )
    r_squared = try_divide(
        herd_coef * cov_herd_trade + dist_coef * cov_dist_trade, var_pop("trade")
    )
    return log_panel.groupBy("flow_type").agg(
        count("*").alias("num_observations"),
        count_distinct("state_name").alias("num_states"),
        (avg("trade") - herd_coef * avg("herd") - dist_coef * avg("far")).alias(
            "intercept"
        ),
        herd_coef.alias("herd_elasticity"),
        dist_coef.alias("distance_elasticity"),
        when(has_variance("trade"), r_squared).alias("r_squared"),
    )
