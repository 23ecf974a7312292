"""Market-level aggregations: trade balances, market shares, prices and revisions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    product,
    sqrt,
    struct,
    substring_index,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from herdline.functions.dates import month_start, trade_year
from herdline.functions.keys import SERIES_DIMENSIONS, tariff_code
from herdline.operators.ranking import compute_group_medians, rank_distinct_values
from herdline.operators.rows import sums, total
from herdline.operators.trade.timeseries import fill_missing_months
from herdline.runtime.hints import materialize_for_join
from herdline.runtime.workspace import checkpoint_table
from herdline.settings import WINDOW, AnalysisWindow


def compute_trade_balances(valid_trade: DataFrame) -> DataFrame:
    """Compute export, import and net value and quantity by partner, animal type and month."""

    def build_balance_columns(measure: str) -> list[Column]:
        exports = total(when(col("flow_type") == "Export", col(measure)))
        imports = total(when(col("flow_type") == "Import", col(measure)))
        return [
            exports.alias(f"export_{measure}"),
            imports.alias(f"import_{measure}"),
            (exports - imports).alias(f"net_{measure}"),
        ]

    return (
        valid_trade.filter(col("flow_type").isin("Export", "Import"))
        .groupBy("state", "animal_type", month_start("period").alias("month"))
        .agg(*build_balance_columns("value"), *build_balance_columns("quantity"))
    )


def compute_market_shares(valid_trade: DataFrame) -> DataFrame:
    """Compute each partner's share and rank within its market (trade year, animal type and flow).

    ``concentration`` is the market's Herfindahl index, the sum of its squared shares.
    """
    market_key = ["trade_year", "animal_type", "flow_type"]
    partner_totals = checkpoint_table(
        valid_trade.withColumn("trade_year", trade_year("period"))
        .groupBy(*market_key, "state")
        .agg(F.sum("value").alias("total_value"))
    )
    market_totals = partner_totals.groupBy(*market_key).agg(
        F.sum("total_value").alias("market_value"),
        F.sum(F.pow("total_value", 2)).alias("squares"),
    )
    value_ranks = rank_distinct_values(partner_totals, market_key, "total_value").join(
        market_totals, market_key
    )
    return partner_totals.join(value_ranks, [*market_key, "total_value"]).select(
        *market_key,
        "state",
        "total_value",
        try_divide("total_value", "market_value").alias("share"),
        col("rank").cast("int").alias("partner_rank"),
        try_divide("squares", F.pow("market_value", 2)).alias("concentration"),
    )


def roll_up_by_tariff_code(cleaned_trade: DataFrame) -> DataFrame:
    """Roll up totals by flow at four tariff code levels. Rows without a code are grouped under ``unknown``."""
    # Pre-aggregate by commodity so that only distinct strings are parsed and unpivoted to the four levels.
    commodity_totals = cleaned_trade.groupBy("flow_type", "commodity").agg(
        F.sum("value").alias("total_value"),
        F.sum("quantity").alias("total_quantity"),
        count("*").alias("num_rows"),
    )
    code = coalesce(tariff_code("commodity"), lit("unknown"))
    levels = {
        "all": lit("all"),
        "heading": substring_index(code, ".", 1),
        "subheading": substring_index(code, ".", 2),
        "full": code,
    }
    measures = ("total_value", "total_quantity", "num_rows")
    return (
        commodity_totals.withColumns(levels)
        .unpivot(["flow_type", *measures], list(levels), "level", "code")
        .groupBy("flow_type", "level", "code")
        .agg(*sums(*measures))
    )


def find_price_outliers(valid_trade: DataFrame, factor: float = 4.0) -> DataFrame:
    """Return records priced more than ``factor`` times above or below the median for their label and trade year."""
    group_key = ["commodity_label", "trade_year"]
    priced = valid_trade.filter((col("value") > 0) & (col("quantity") > 0)).select(
        "record_id",
        "commodity_label",
        trade_year("period").alias("trade_year"),
        try_divide("value", "quantity").alias("unit_price"),
    )
    medians = compute_group_medians(priced, group_key, "unit_price").withColumnRenamed(
        "median", "median_price"
    )
    price = col("unit_price")
    median = col("median_price")
    return (
        priced.join(materialize_for_join(medians), group_key)
        .filter((price > median * factor) | (price < median / factor))
        .select(*priced.columns, "median_price")
        .distinct()
    )


def compute_chained_price_index(
    valid_trade: DataFrame, window: AnalysisWindow = WINDOW
) -> DataFrame:
    """Compute a monthly chained Fisher price index for each animal type and flow, starting at 100.

    Each link compares only the items (partner and label pairs) priced in both months, so a change in product
    mix is not mistaken for a price change. The link is 1 for a month with no matched items.
    """
    market_key = ["animal_type", "flow_type"]
    item_window = Window.partitionBy(*SERIES_DIMENSIONS).orderBy("month_no")
    value = col("value")
    quantity = col("quantity")
    prev_value = col("last.value")
    prev_quantity = col("last.quantity")
    is_matched = (col("last.month_no") == col("month_no") - 1) & (
        least(value, quantity, prev_value, prev_quantity) > 0
    )

    def sum_matched(amount: Column) -> Column:
        return F.sum(when(is_matched, amount))

    laspeyres = sum_matched(try_divide(value, quantity) * prev_quantity) / sum_matched(
        prev_value
    )
    paasche = sum_matched(value) / sum_matched(
        try_divide(prev_value, prev_quantity) * quantity
    )
    links = (
        valid_trade.groupBy(
            *SERIES_DIMENSIONS, window.month_no("period").alias("month_no")
        )
        .agg(*sums("value", "quantity"))
        .withColumn(
            "last", lag(struct("month_no", "value", "quantity")).over(item_window)
        )
        .groupBy(*market_key, "month_no")
        .agg(
            count_if(is_matched).alias("matched_items"),
            sqrt(laspeyres * paasche).alias("link"),
        )
    )
    cumulative_window = Window.partitionBy(*market_key).orderBy("month_no")
    return (
        fill_missing_months(links, market_key, window.months)
        .fillna({"matched_items": 0, "link": 1.0})
        .select(
            *market_key,
            window.month_start("month_no").alias("month"),
            "matched_items",
            "link",
            (product("link").over(cumulative_window) * 100).alias("price_index"),
        )
    )


def compute_late_revisions(
    valid_trade: DataFrame, publication_lag_months: int = 3
) -> DataFrame:
    """Compare each month's first published value with its final value, by animal type and flow.

    A month is first published ``publication_lag_months`` months after it begins, using the rows received by then.
    """
    month = month_start("period")
    is_on_time = to_date("received_at") < add_months(month, publication_lag_months)
    return (
        valid_trade.groupBy(month.alias("month"), "animal_type", "flow_type")
        .agg(
            total(when(is_on_time, col("value"))).alias("first_value"),
            F.sum("value").alias("final_value"),
            count_if(~is_on_time).alias("late_rows"),
        )
        .withColumn("revision_ratio", try_divide("final_value", "first_value"))
    )


def decompose_growth(
    valid_trade: DataFrame, window: AnalysisWindow = WINDOW
) -> DataFrame:
    """Decompose each market's change in value from the previous trade year into additive components.

    Series that traded in only one of the two years contribute to ``from_entries`` or ``from_exits``. For continuing
    series, the change is split into ``from_volume`` (weighted by the two-year mean price) and ``from_price``
    (weighted by the two-year mean quantity). It is ``unexplained`` if either year has no quantity to derive a price.
    """
    market_key = ["trade_year", "animal_type", "flow_type"]

    def sum_for_year(years_back: int, measure: str) -> Column:
        return F.sum(when(col("years_back") == years_back, col(measure)))

    # Explode each yearly total into two rows: one for its own year and one as the base for the next.
    yearly_totals = (
        valid_trade.groupBy(*SERIES_DIMENSIONS, trade_year("period").alias("year"))
        .agg(*sums("value", "quantity"))
        .withColumn("years_back", explode(lit([0, 1])))
        .withColumn("trade_year", col("year") + col("years_back"))
        .filter(
            col("trade_year").between(
                trade_year(lit(window.start)) + 1, trade_year(lit(window.end))
            )
        )
        .groupBy("trade_year", *SERIES_DIMENSIONS)
        .agg(
            *(
                sum_for_year(0, measure).alias(measure)
                for measure in ("value", "quantity")
            ),
            *(
                sum_for_year(1, measure).alias(f"base_{measure}")
                for measure in ("value", "quantity")
            ),
        )
    )
    value_change = zeroifnull("value") - zeroifnull("base_value")
    price = try_divide("value", "quantity")
    base_price = try_divide("base_value", "base_quantity")
    quantity = col("quantity")
    base_quantity = col("base_quantity")
    is_continuing = isnotnull("value") & isnotnull("base_value")
    return yearly_totals.groupBy(*market_key).agg(
        F.sum(value_change).alias("value_change"),
        total(when(isnull("base_value"), value_change)).alias("from_entries"),
        total(when(isnull("value"), value_change)).alias("from_exits"),
        total((quantity - base_quantity) * (price + base_price) / 2).alias(
            "from_volume"
        ),
        total((price - base_price) * (quantity + base_quantity) / 2).alias(
            "from_price"
        ),
        total(when(is_continuing & isnull(price + base_price), value_change)).alias(
            "unexplained"
        ),
    )
