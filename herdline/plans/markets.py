"""Cross-series trade analysis by partner, tariff code and price."""

from pyspark.sql import DataFrame, SparkSession

from herdline.operators.census.herds import state_centres
from herdline.operators.trade import gravity, markets, sketches
from herdline.plans import inputs
from herdline.runtime.workspace import materialize_as_parquet


def trade_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly exports, imports and net trade by partner and animal type."""
    return markets.compute_trade_balances(inputs.load_labelled_trade(spark, data_dir))


def partner_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partner share, partner rank and market concentration for each market and trade year."""
    return markets.compute_market_shares(inputs.load_labelled_trade(spark, data_dir))


def commodity_code_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up clean trade to each tariff code level, including unmapped and out-of-scope commodities."""
    return markets.roll_up_by_tariff_code(inputs.load_clean_trade(spark, data_dir))


def series_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much late-arriving rows revise each month's initially published totals."""
    return markets.compute_late_revisions(inputs.load_labelled_trade(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with a unit price above 4x or below 0.25x the median for their label and trade year."""
    return markets.find_price_outliers(inputs.load_labelled_trade(spark, data_dir))


def trade_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained monthly price index for each animal type and flow."""
    return markets.compute_chained_price_index(
        inputs.load_labelled_trade(spark, data_dir)
    )


def trade_growth_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each market's year-over-year change into series entry, series exit, volume and price effects."""
    return markets.decompose_growth(inputs.load_labelled_trade(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the price per head, by label and flow."""
    return sketches.estimate_price_quantiles(
        inputs.load_labelled_trade(spark, data_dir)
    )


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active series and partners per month, and distinct series over the trailing year."""
    return sketches.active_series(inputs.load_labelled_trade(spark, data_dir))


def trade_distance_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a panel of monthly cattle trade by state, with each state's herd size and distance from the port."""
    centres = state_centres(inputs.herds(spark, data_dir))
    return gravity.build_distance_panel(
        inputs.load_labelled_trade(spark, data_dir), centres
    )


def county_trade_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate county-level cattle trade by allocating each state's yearly trade in proportion to herd size."""
    herds = materialize_as_parquet(inputs.herds(spark, data_dir))
    panel = gravity.build_distance_panel(
        inputs.load_labelled_trade(spark, data_dir), state_centres(herds)
    )
    return gravity.allocate_trade_to_counties(panel, herds)


def gravity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a gravity model per flow to estimate the herd size and distance elasticities of cattle trade."""
    return gravity.fit_gravity(trade_distance_panel(spark, data_dir))
