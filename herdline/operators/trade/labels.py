"""Map commodities to labels using a lookup table.

The lookup maps each unique ``commodity`` string to a ``commodity_label``. The join requires an exact match.
A commodity is *labelled*, *excluded* (listed with a null label, so intentionally out of scope) or *unmapped*.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from herdline.operators.profiles import (
    SOURCE_ROW_COUNT_COLUMN,
    distinct_values,
    row_count,
)
from herdline.operators.trade.cleaning import MEASURES, clean, is_complete, is_negative
from herdline.runtime.hints import broadcast_if_small
from herdline.settings import WINDOW, AnalysisWindow
from herdline.sources.tables import TRADE_COLUMNS


def validate_unique_keys(lookup: DataFrame) -> None:
    """Raise ``ValueError`` if the lookup has a duplicate commodity, which would double-count its trade in the join."""
    duplicate = lookup.groupBy("commodity").count().filter(col("count") > 1).first()
    if duplicate:
        raise ValueError(f"the lookup lists {duplicate.commodity!r} more than once")


def with_labels(trade: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``commodity_label``, which is null for excluded and unmapped commodities."""
    labels = broadcast_if_small(lookup.select("commodity", "commodity_label"))
    return trade.join(labels, "commodity", "left").select(
        *trade.columns, "commodity_label"
    )


def drop_unlabelled(labelled: DataFrame) -> DataFrame:
    """Drop rows with a null ``commodity_label``."""
    return labelled.filter(isnotnull("commodity_label"))


def clean_and_label(
    trade: DataFrame, lookup: DataFrame, window: AnalysisWindow = WINDOW
) -> DataFrame:
    """Return the cleaned, labelled rows that feed the time series and all downstream analyses."""
    return drop_unlabelled(with_labels(clean(trade, window), lookup))


def pre_aggregate(
    trade: DataFrame, lookup: DataFrame, window: AnalysisWindow = WINDOW
) -> DataFrame:
    """Aggregate rows that every cleaning rule treats identically, recording their count in ``source_rows``.

    Measures of valid rows are summed. For rejected rows the rules only check whether a measure is null or
    negative, so it is reduced to null, -1 or 0 and cannot overflow a sum. The aggregated table yields the same
    audits and series as the raw table, so a job can compute all of them with a single scan of the raw rows.
    """
    passes_cleaning = (
        window.contains("period") & is_complete() & ~is_negative().eqNullSafe(True)
    )
    is_valid = passes_cleaning & isnotnull("commodity_label")
    measures = {
        name: when(is_valid, col(name)).otherwise(-(col(name) < 0).cast("int"))
        for name in MEASURES
    }
    group_keys = [
        col(name) < 0 if name in MEASURES else col(name) for name in TRADE_COLUMNS
    ]
    return (
        with_labels(trade, lookup)
        .groupBy(*group_keys)
        .agg(
            *(F.sum(measure).alias(name) for name, measure in measures.items()),
            row_count(trade).alias(SOURCE_ROW_COUNT_COLUMN),
        )
        .select(*TRADE_COLUMNS, SOURCE_ROW_COUNT_COLUMN)
    )


def filter_unmapped(trade: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the rows whose commodity is null or missing from the lookup."""
    return trade.join(
        broadcast_if_small(lookup.select("commodity")), "commodity", "left_anti"
    )


def unmapped_commodities(trade: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the sorted, distinct commodities missing from the lookup, including null."""
    return distinct_values(filter_unmapped(trade, lookup), "commodity")


def count_unmapped(trade: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return ``num_rows`` for each non-null commodity missing from the lookup."""
    unmapped = filter_unmapped(trade.filter(isnotnull("commodity")), lookup)
    return unmapped.groupBy("commodity").agg(row_count(trade).alias("num_rows"))


def excluded_commodities(trade: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the sorted, distinct out-of-scope commodities present in the trade rows."""
    excluded = lookup.filter(isnull("commodity_label")).select("commodity")
    return distinct_values(
        trade.join(broadcast_if_small(excluded), "commodity", "left_semi"), "commodity"
    )


def audit_labelling(labelled: DataFrame) -> DataFrame:
    """Return a one-row summary of labelling: the input, retained and dropped row counts."""
    return labelled.agg(
        row_count(labelled).alias("records_before"),
        row_count(labelled, isnotnull("commodity_label")).alias("records_retained"),
        row_count(labelled, isnull("commodity_label")).alias("records_dropped"),
    )


def with_cleaning_outcome(
    trade: DataFrame, lookup: DataFrame, window: AnalysisWindow = WINDOW
) -> DataFrame:
    """Add ``commodity_label`` and the outcome column ``fate``: ``kept``, or the first rule that rejects the row."""
    flagged_lookup = broadcast_if_small(
        lookup.select("commodity", "commodity_label", lit(True).alias("listed"))
    )
    outcome = (
        when(isnull("period"), "null_period")
        .when(~window.contains("period"), "outside_window")
        .when(~is_complete(), "missing_required")
        .when(is_negative(), "negative")
        .when(isnull("listed"), "unmapped")
        .when(isnull("commodity_label"), "excluded")
        .otherwise("kept")
    )
    labelled = trade.join(flagged_lookup, "commodity", "left")
    return labelled.select(*trade.columns, "commodity_label", outcome.alias("fate"))
