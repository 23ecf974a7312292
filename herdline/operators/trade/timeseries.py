"""Monthly time series analysis of trade data.

Every analysis starts from ``aggregate_monthly``, which yields at most one row per series and month of the
analysis window. This bounds the size of window partitions and arrays, however many trade rows a series has.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    get,
    greatest,
    isnotnull,
    last,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from herdline.functions.keys import series_id
from herdline.runtime.tasks import runs_in_tasks
from herdline.settings import WINDOW, AnalysisWindow

SMOOTHING_WEIGHTS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)

# Floating-point tolerance, used to detect tied errors and to round near-zero results to 0.
_EPSILON = 1e-9


def aggregate_monthly(trades: DataFrame, window: AnalysisWindow = WINDOW) -> DataFrame:
    """Compute ``total_value`` and ``total_quantity`` for each ``series_id`` and ``month_no`` that has trade."""
    return trades.groupBy(
        series_id().alias("series_id"), window.month_no("period").alias("month_no")
    ).agg(
        F.sum("value").alias("total_value"), F.sum("quantity").alias("total_quantity")
    )


def fill_missing_months(
    monthly: DataFrame, keys: Sequence[str], months: int, min_observed: int = 1
) -> DataFrame:
    """Expand each group to one row per ``month_no`` below ``months``, with null measures for missing months.

    ``observed`` is true for original rows and false for added ones. Groups with fewer than ``min_observed``
    rows are dropped.
    """
    measures = struct(
        *(name for name in monthly.columns if name not in (*keys, "month_no"))
    )
    return (
        monthly.groupBy(*keys)
        .agg(by_month(measures).alias("by_month"))
        .filter(size("by_month") >= min_observed)
        .withColumn("month_no", explode(month_numbers(months)))
        .withColumn("measures", try_element_at("by_month", "month_no"))
        .select(
            *keys, "month_no", "measures.*", isnotnull("measures").alias("observed")
        )
    )


def by_month(value: Column | str) -> Column:
    """Aggregate a group into a map from ``month_no`` to ``value``. Expects at most one row per month."""
    return map_from_entries(collect_list(struct("month_no", value)))


def month_numbers(months: int) -> Column:
    """Return the array 0, 1, ..., ``months - 1``."""
    return sequence(lit(0), lit(months - 1))


def build_dense_panel(trades: DataFrame, window: AnalysisWindow = WINDOW) -> DataFrame:
    """Build one row per series and month, zero-filling missing totals and forward-filling the unit price."""
    unit_price = try_divide("total_value", "total_quantity")
    return _build_zero_filled_panel(aggregate_monthly(trades, window), window).select(
        "series_id",
        window.month_start("month_no").alias("month"),
        "total_value",
        "total_quantity",
        "observed",
        last(unit_price, ignorenulls=True)
        .over(_series_window())
        .alias("last_unit_price"),
    )


def find_gaps(trades: DataFrame, window: AnalysisWindow = WINDOW) -> DataFrame:
    """Find each series' runs of consecutive months without trade: ``leading``, ``inner`` or ``trailing``."""
    # Add sentinels before the first month and after the last, so every gap lies between two adjacent elements.
    boundaries = concat(
        lit([-1]), sort_array(collect_list("month_no")), lit([window.months])
    )
    gap_start = col("post") + 1
    gap_end = get("posts", col("position") + 1) - 1
    gap_kind = (
        when(gap_start == 0, "leading")
        .when(gap_end == window.months - 1, "trailing")
        .otherwise("inner")
    )
    return (
        aggregate_monthly(trades, window)
        .groupBy("series_id")
        .agg(boundaries.alias("posts"))
        .select("*", posexplode("posts").alias("position", "post"))
        .filter(gap_end >= gap_start)
        .select(
            "series_id",
            window.month_start(gap_start).alias("gap_start"),
            window.month_start(gap_end).alias("gap_end"),
            (gap_end - gap_start + 1).alias("gap_months"),
            gap_kind.alias("kind"),
        )
    )


def growth(trades: DataFrame, window: AnalysisWindow = WINDOW) -> DataFrame:
    """Compute month-over-month and year-over-year value ratios, and the trailing 12-month sum.

    Offsets are calendar months rather than rows, so a ratio is null when the earlier month has no value.
    """

    def rolling_value_sum(start: int, end: int) -> Column:
        return F.sum("total_value").over(_series_window().rangeBetween(start, end))

    return aggregate_monthly(trades, window).select(
        "series_id",
        window.month_start("month_no").alias("month"),
        "total_value",
        try_divide("total_value", rolling_value_sum(-1, -1)).alias("month_ratio"),
        try_divide("total_value", rolling_value_sum(-12, -12)).alias("year_ratio"),
        when(col("month_no") >= 11, rolling_value_sum(-11, 0)).alias("value_12m"),
    )


def decompose_seasonality(
    trades: DataFrame, window: AnalysisWindow = WINDOW, min_months: int = 12
) -> DataFrame:
    """Apply classical multiplicative decomposition to head counts of series with ``min_months`` or more active months.

    The trend is a centred 12-month moving average. Each calendar month's seasonal index is its mean ratio to
    the trend, normalized so that a series' indices average 1.
    """

    def rolling_quantity_sum(start: int, end: int) -> Column:
        return (
            F.sum("total_quantity")
            .over(_series_window().rowsBetween(start, end))
            .cast("double")
        )

    month_no = col("month_no")
    centred_mean = (rolling_quantity_sum(-6, 5) + rolling_quantity_sum(-5, 6)) / 24
    calendar_month_window = Window.partitionBy("series_id", month_no % 12)
    mean_ratio = avg(when(month_no < 12, col("ratio"))).over(
        Window.partitionBy("series_id")
    )
    return (
        _build_zero_filled_panel(
            aggregate_monthly(trades, window).drop("total_value"), window, min_months
        )
        .withColumn("trend", when(month_no.between(6, window.months - 7), centred_mean))
        .withColumn(
            "ratio",
            avg(try_divide("total_quantity", "trend")).over(calendar_month_window),
        )
        .withColumn("seasonal_index", try_divide("ratio", mean_ratio))
        .select(
            "series_id",
            window.month_start("month_no").alias("month"),
            "total_quantity",
            "trend",
            "seasonal_index",
            try_divide("total_quantity", "seasonal_index").alias("adjusted_quantity"),
        )
    )


def fit_exponential_smoothing(
    trades: DataFrame,
    window: AnalysisWindow = WINDOW,
    weights: Sequence[float] = SMOOTHING_WEIGHTS,
) -> DataFrame:
    """Select the smoothing weight that minimizes each series' one-step-ahead squared error in head count.

    Returns the best ``alpha``, its ``squared_error`` and the ``final_level``. Ties go to the smallest weight.
    """
    monthly_quantities = collect_list(struct("month_no", "total_quantity")).alias(
        "months"
    )
    histories = (
        aggregate_monthly(trades, window).groupBy("series_id").agg(monthly_quantities)
    )
    schema = "series_id string, alpha double, squared_error double, final_level double"
    return histories.mapInArrow(
        partial(_smooth_batches, window.months, sorted(weights)), schema
    )


def fit_linear_trends(trades: DataFrame, window: AnalysisWindow = WINDOW) -> DataFrame:
    """Fit a least-squares line to each series' monthly head counts, treating months without trade as 0.

    The zeros are accounted for in closed form, so missing months do not need to be filled.
    """
    months = window.months
    quantity = col("total_quantity").cast("double")
    active_months = col("active_months")
    mid_month = (months - 1) / 2
    time_sum_squares = months * (months**2 - 1) / 12
    moments = (
        aggregate_monthly(trades, window)
        .groupBy("series_id")
        .agg(
            count("*").cast("int").alias("active_months"),
            avg(quantity).alias("mean"),
            var_pop(quantity).alias("variance"),
            F.sum((col("month_no") - mid_month) * quantity).alias("covariation"),
            (
                F.max(quantity)
                > when(count("*") == months, F.min(quantity)).otherwise(0)
            ).alias("varies"),
        )
    )
    mean = col("mean")
    total_sum_squares = active_months * (
        col("variance") + mean * mean * (months - active_months) / months
    )
    slope = try_divide("covariation", lit(time_sum_squares))
    return moments.select(
        "series_id",
        "active_months",
        _snap_to_zero(slope).alias("slope"),
        _snap_to_zero(mean * active_months / months - slope * mid_month).alias(
            "intercept"
        ),
        _snap_to_zero(
            when(col("varies"), slope * slope * time_sum_squares / total_sum_squares)
        ).alias("r_squared"),
    )


def detect_level_shifts(
    trades: DataFrame,
    window: AnalysisWindow = WINDOW,
    min_months: int = 12,
    min_segment_months: int = 6,
) -> DataFrame:
    """Find the least-squares change point in each active series' head counts, and the means before and after it.

    Both segments span at least ``min_segment_months`` months. Ties go to the earliest split.
    """
    all_rows = Window.partitionBy("series_id")
    prior_rows = _series_window().rowsBetween(Window.unboundedPreceding, -1)
    months_before = col("month_no")
    months_after = window.months - col("month_no")
    # Subtract the first month for numerical stability: a constant series has zero error, however large its counts.
    delta = (col("total_quantity") - col("base")).cast("double")
    sum_before = col("before")
    sum_after = col("overall") - col("before")
    squared_error = (
        col("squares")
        - sum_before * sum_before / months_before
        - sum_after * sum_after / months_after
    )
    change_point = struct(
        window.month_start("month_no").alias("shift_month"),
        ((sum_before + col("base") * months_before) / months_before).alias(
            "mean_before"
        ),
        ((sum_after + col("base") * months_after) / months_after).alias("mean_after"),
    )
    return (
        _build_zero_filled_panel(
            aggregate_monthly(trades, window).drop("total_value"), window, min_months
        )
        .withColumn("base", first("total_quantity").over(_series_window()))
        .withColumns(
            {
                "before": F.sum(delta).over(prior_rows),
                "overall": F.sum(delta).over(all_rows),
                "squares": F.sum(delta * delta).over(all_rows),
            }
        )
        .filter(
            (months_before >= min_segment_months) & (months_after >= min_segment_months)
        )
        .withColumn("deviation", greatest(squared_error, lit(0.0)))
        .withColumn("least", F.min("deviation").over(all_rows))
        .filter(col("deviation") <= col("least") * (1 + _EPSILON))
        .groupBy("series_id")
        .agg(F.min(change_point).alias("split"))
        .select("series_id", "split.*")
    )


@runs_in_tasks
def _smooth_batches(
    months: int, weights: list[float], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run exponential smoothing vectorized over series and weights; window functions cannot express the recurrence."""
    alphas = np.array(weights, float)
    for batch in batches:
        totals = batch["months"].flatten()
        rows = np.arange(batch.num_rows)
        parent_rows = np.repeat(rows, batch["months"].value_lengths())
        quantities = np.zeros((months, batch.num_rows, 1))
        quantities[totals.field("month_no"), parent_rows, 0] = totals.field(
            "total_quantity"
        )

        level = quantities[0].repeat(len(alphas), axis=1)
        squared_error = 0.0
        for quantity in quantities:
            error = quantity - level
            level = level + alphas * error
            squared_error = squared_error + error**2
        best = (
            squared_error <= squared_error.min(axis=1, keepdims=True) * (1 + _EPSILON)
        ).argmax(axis=1)
        fits = {
            "alpha": alphas[best],
            "squared_error": squared_error[rows, best],
            "final_level": level[rows, best],
        }
        yield pa.record_batch({"series_id": batch["series_id"], **fits})


def _build_zero_filled_panel(
    monthly: DataFrame, window: AnalysisWindow, min_months: int = 1
) -> DataFrame:
    return fill_missing_months(
        monthly, ["series_id"], window.months, min_months
    ).fillna(0)


def _series_window() -> WindowSpec:
    return Window.partitionBy("series_id").orderBy("month_no")


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)
