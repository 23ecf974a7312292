"""Data quality checks on the raw trade feed for issues that the cleaning rules do not catch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    min_by,
    regexp_replace,
    struct,
    to_date,
    trim,
    when,
    xxhash64,
)

from herdline.functions.dates import month_start
from herdline.functions.keys import flow_type_from_code, tariff_code
from herdline.operators.rows import sums, total
from herdline.operators.trade.cleaning import is_complete, is_negative
from herdline.runtime.hints import materialize_for_join, with_columns_evaluated_once
from herdline.runtime.workspace import checkpoint_table
from herdline.settings import WINDOW, AnalysisWindow
from herdline.sources.tables import TRADE_COLUMNS


def find_duplicate_rows(trade: DataFrame) -> DataFrame:
    """Return one row per group of duplicates, with the value overcounted by the extra copies.

    ``num_ids`` is 1 for a plain redelivery and greater when the same trade arrived under several record IDs.
    Nearly all rows are unique, so row hashes are counted first and only rows sharing a hash are compared in full.
    """
    hashed = trade.withColumn("hash", xxhash64(*TRADE_COLUMNS))
    duplicate_hashes = (
        hashed.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    candidates = hashed.join(
        materialize_for_join(duplicate_hashes), "hash", "left_semi"
    )
    groups = candidates.groupBy(*TRADE_COLUMNS).agg(
        F.min("record_id").alias("first_record_id"),
        count("*").alias("num_rows"),
        count_distinct("record_id").alias("num_ids"),
    )
    surplus_value = (col("value") * (col("num_rows") - 1)).alias("surplus_value")
    return groups.filter(col("num_rows") > 1).select(
        "first_record_id",
        "period",
        "state",
        "commodity",
        "num_rows",
        "num_ids",
        surplus_value,
    )


def find_code_flow_mismatches(trade: DataFrame) -> DataFrame:
    """Return the row count and total value for each tariff code reported under the wrong flow type."""
    # Pre-aggregate by commodity so that the regex runs once per distinct string instead of once per row.
    commodity_totals = (
        trade.filter(isnotnull("flow_type"))
        .groupBy("commodity", "flow_type")
        .agg(count("*").alias("num_rows"), total("value").alias("total_value"))
    )
    return (
        with_columns_evaluated_once(commodity_totals, code=tariff_code("commodity"))
        .withColumn("expected_flow", flow_type_from_code("code"))
        .filter(isnotnull("code") & (col("flow_type") != col("expected_flow")))
        .groupBy("code", "flow_type", "expected_flow")
        .agg(*sums("num_rows", "total_value"))
    )


def daily_quality(
    trade: DataFrame, window: AnalysisWindow = WINDOW, late_after_days: int = 90
) -> DataFrame:
    """Count the rows received each day and how many fail each quality check. A row can fail several checks."""
    received_day = to_date("received_at")
    return trade.groupBy(received_day.alias("received_day")).agg(
        count("*").alias("num_rows"),
        count_if(~is_complete()).alias("missing_required"),
        count_if(~window.contains("period")).alias("outside_window"),
        count_if(is_negative()).alias("negative_rows"),
        count_if(datediff(received_day, "period") > late_after_days).alias("late_rows"),
    )


def find_frequent_lanes(trade: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the lanes (state and commodity pairs) with more than ``min_share`` of the rows where both are non-null.

    Counts are partially aggregated before the shuffle, so a hot key shuffles only one row per task.
    """
    lane_counts = (
        trade.dropna(subset=["state", "commodity"])
        .groupBy("state", "commodity")
        .count()
    )
    return lane_counts.select(
        "state",
        "commodity",
        col("count").alias("num_rows"),
        lane_counts.agg(F.sum("count")).scalar().alias("total_rows"),
    ).filter(col("num_rows") > col("total_rows") * min_share)


def find_partner_name_variants(trade: DataFrame) -> DataFrame:
    """Return state spellings that differ from a more frequent spelling only in case, accents or whitespace.

    Cleaning compares states exactly, so each variant ends up in separate series.
    ``usual_spelling`` is the most frequent spelling, with ties broken by ascending sort order.
    """
    normalized_state = trim(regexp_replace("state", r"[\s\p{Z}]+", " "))
    spellings = checkpoint_table(
        trade.filter(isnotnull("state"))
        .groupBy("state")
        .agg(count("*").alias("num_rows"), total("value").alias("total_value"))
        .withColumn("name", collate(normalized_state, "UNICODE_CI_AI"))
    )
    canonical_spelling = min_by("state", struct(-col("num_rows"), "state")).alias(
        "usual_spelling"
    )
    names_with_variants = (
        spellings.groupBy("name")
        .agg(canonical_spelling, count("*").alias("spellings"))
        .filter("spellings > 1")
    )
    return (
        spellings.join(materialize_for_join(names_with_variants), "name")
        .filter(col("state") != col("usual_spelling"))
        .select("state", "usual_spelling", "num_rows", "total_value")
    )


def compute_arrival_delays(
    trade: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute arrival delay percentiles for each trade month, in days since the start of the month.

    Rows are pre-aggregated by day, so the exact percentiles only need a window over the daily counts.
    """
    month = month_start("period")
    daily_counts = (
        trade.filter(isnotnull("period"))
        .groupBy(
            month.alias("month"), datediff(to_date("received_at"), month).alias("delay")
        )
        .count()
    )
    month_window = Window.partitionBy("month")
    cumulative_counts = daily_counts.withColumns(
        {
            "so_far": F.sum("count").over(month_window.orderBy("delay")),
            "num_rows": F.sum("count").over(month_window),
        }
    )

    def delay_at_percentile(percentile: int) -> Column:
        is_reached = col("so_far") * 100 >= col("num_rows") * percentile
        return F.min(when(is_reached, col("delay"))).alias(f"days_to_{percentile}")

    return cumulative_counts.groupBy("month", "num_rows").agg(
        *map(delay_at_percentile, percentiles), F.max("delay").alias("days_to_last")
    )
