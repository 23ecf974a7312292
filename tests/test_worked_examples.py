"""Tests of the analyses on small synthetic inputs, with expected results calculated by hand from the definitions."""

import math
from datetime import date, datetime, timedelta

from pyspark.sql.functions import explode, lit, sequence

from herdline.commodities import build_label_lookup
from herdline.operators.census import figures, herds, withheld
from herdline.operators.spatial.adjacency import detect_hot_spots
from herdline.operators.trade import features, gravity, markets, quality, timeseries
from herdline.operators.trade.labels import clean_and_label
from tests.builders import LABELS, box, county, figure, month, table, trade
from tests.support import assert_same_rows, task_metrics


def kept(spark, rows):
    return clean_and_label(
        table(spark, "trade_records", rows), build_label_lookup(spark, LABELS)
    )


def test_price_index_chains_fisher_links(spark):
    def make_trade(month_index, state, price, quantity):
        return trade(
            month(month_index), state, value=price * quantity, quantity=quantity
        )

    rows = [
        make_trade(0, "A", 10, 1),
        make_trade(0, "B", 10, 3),
        make_trade(1, "A", 20, 4),
        make_trade(1, "B", 10, 1),
        make_trade(1, "New", 999, 9),
    ]
    rows += [make_trade(2, "A", 10, 7), make_trade(4, "A", 500, 1)]
    # Laspeyres is 50 / 40 and Paasche is 90 / 50, so the Fisher link is sqrt(1.25 * 1.8) = 1.5.
    expected = [
        (0, 1.0, 100.0),
        (2, 1.5, 150.0),
        (1, 0.5, 75.0),
        *[(0, 1.0, 75.0)] * 57,
    ]
    result_df = markets.compute_chained_price_index(kept(spark, rows)).select(
        "month", "matched_items", "link", "price_index"
    )
    assert_same_rows(result_df, [(month(i), *row) for i, row in enumerate(expected)])


def test_gravity_model_recovers_true_coefficients(spark):
    # Exports are 8 * herd / distance ** 2, observed once doubled and once halved. In log2 the fitted values are
    # 3, 5, 1 and 3 with residuals of +/-1, so R-squared is 2/3. With a single state the model is underdetermined.
    states = {
        "A": (1.0, 1.0, 8),
        "B": (4.0, 1.0, 32),
        "C": (1.0, 2.0, 2),
        "D": (4.0, 2.0, 8),
    }
    rows = [
        ("Export", name, *predictors, quantity)
        for name, (*predictors, fitted) in states.items()
        for quantity in (fitted * 2, fitted // 2)
    ]
    rows += [
        ("Export", "E", 9.0, 9.0, 0),
        ("Import", "A", 1.0, 1.0, 5),
        ("Import", "A", 1.0, 1.0, 6),
    ]
    panel_df = spark.createDataFrame(
        rows, ["flow_type", "state_name", "total_head", "distance_km", "total_quantity"]
    )
    expected = [
        ("Export", 8, 4, math.log(8), 1.0, -2.0, 2 / 3),
        ("Import", 2, 1, None, None, None, None),
    ]
    assert_same_rows(gravity.fit_gravity(panel_df), expected)


def test_seasonal_adjustment_fully_removes_pure_seasonality(spark):
    quantities = [130 if i % 12 == 3 else 10 for i in range(60)]
    rows = [trade(month(i), quantity=quantity) for i, quantity in enumerate(quantities)]
    rows += [trade(month(i), "Thin") for i in range(11)]
    # Every 12-month window sums to 240 head, so the trend is 20.
    trend = [None] * 6 + [20.0] * 48 + [None] * 6
    expected = [
        (month(i), quantity, trend[i], quantity / 20, 20.0)
        for i, quantity in enumerate(quantities)
    ]
    assert_same_rows(
        timeseries.decompose_seasonality(kept(spark, rows)).drop("series_id"), expected
    )


def test_level_shifts_require_six_months_per_segment_and_break_ties_by_earliest(spark):
    series = {
        "Step": [10] * 25 + [40] * 35,
        "Early": [70] * 2 + [10] * 58,
        "Bump": [0] * 20 + [8] * 20 + [0] * 20,
    }
    rows = [
        trade(month(i), name, quantity=quantity)
        for name in series
        for i, quantity in enumerate(series[name])
        if quantity
    ]
    expected = [
        ("Step", 25, 10.0, 40.0),
        ("Early", 6, 30.0, 10.0),
        ("Bump", 20, 0.0, 4.0),
    ]
    assert_same_rows(
        timeseries.detect_level_shifts(kept(spark, rows)),
        [
            (f"{state}_Bovine_Export_beta", month(month_index), *means)
            for state, month_index, *means in expected
        ],
    )


def test_partner_name_variants_map_to_most_frequent_spelling(spark):
    states = (
        ["New York"] * 3
        + ["NEW  YORK "] * 2
        + ["Nëw York", "Newyork", "utah", "Utah", None]
    )
    result_df = quality.find_partner_name_variants(
        table(spark, "trade_records", [trade(state=state) for state in states])
    )
    expected = [
        ("NEW  YORK ", "New York", 2, 200),
        ("Nëw York", "New York", 1, 100),
        ("utah", "Utah", 1, 100),
    ]
    assert_same_rows(result_df, expected)


def test_arrival_delays_are_measured_from_month_start(spark):
    delays = [35] * 50 + [40] * 39 + [60] * 10 + [400]
    rows = [
        trade(date(2020, 1, 15), received_at=datetime(2020, 1, 1, 23) + timedelta(days))
        for days in delays
    ]
    result_df = quality.compute_arrival_delays(
        table(spark, "trade_records", [*rows, trade(None)])
    )
    assert_same_rows(result_df, [(date(2020, 1, 1), 100, 35, 60, 60, 400)])


def test_growth_components_sum_to_total_change(spark):
    prior_year = {"Both": (100, 10), "Lost": (30, 1), "Uncounted": (5, 0)}
    current_year = {"Both": (400, 20), "New": (50, 1), "Uncounted": (12, 3)}
    rows = [
        trade(date(2020, 9, 1), state, "B", *totals)
        for state, totals in prior_year.items()
    ]
    rows += [
        trade(date(2020, 10, 1), state, "B", *totals)
        for state, totals in current_year.items()
    ]
    # Volume effect: 10 more head at a mean price of $15. Price effect: $10 more per head on a mean of 15 head.
    result_df = markets.decompose_growth(kept(spark, rows)).filter("trade_year = 2021")
    assert_same_rows(
        result_df, [(2021, "Bovine", "Export", 327, 50, -30, 150.0, 150.0, 7)]
    )


def test_reconciles_district_totals_with_county_sums(spark):
    county_values = {
        "10": ["600", "400"],
        "20": ["600", "(D)"],
        "30": ["600"],
        "40": ["1,001", "(D)"],
    }
    rows = [
        figure(
            county_ansi="", value="1,000", agg_level_desc="DISTRICT", district_code=code
        )
        for code in county_values
    ]
    rows += [
        figure(county_ansi=f"{code}{i}", value=value, district_code=code)
        for code, values in county_values.items()
        for i, value in enumerate(values)
    ]
    result_df = withheld.reconcile_districts(
        figures.build_figure_versions(table(spark, "census_records", rows))
    )
    outcomes = [
        (0.0, "balanced"),
        (400.0, "withheld"),
        (400.0, "shortfall"),
        (-1.0, "excess"),
    ]
    expected = [
        (f"30{code}", *outcome) for code, outcome in zip(county_values, outcomes)
    ]
    assert_same_rows(result_df.select("district", "remainder", "status"), expected)


def test_herd_centroid_shifts_one_degree_south(spark):
    counts = [
        ("30001", 1.0, 3.0),
        ("30003", 1.0, 1.0),
        ("30005", None, 99.0),
        ("16001", 2.0, 7.0),
    ]
    centroids = [
        ("30001", 44.0, -110.0),
        ("30003", 48.0, -110.0),
        ("30005", 40.0, -100.0),
        ("16001", 43.0, -115.0),
    ]
    changes_df = spark.createDataFrame(counts, "geoid string, then double, now double")
    centroids_df = spark.createDataFrame(
        centroids, ["geoid", "centroid_lat", "centroid_lon"]
    )
    expected = [("30", 2, 6371 * math.pi / 180, 180.0), ("16", 1, 0.0, None)]
    assert_same_rows(
        herds.compute_centre_shifts(changes_df, centroids_df, "then", "now"), expected
    )


def test_hot_spot_scores_for_strip_of_adjacent_counties(spark):
    shapes_df = table(
        spark,
        "county_boundaries",
        [county(name, [box(x, 0, x + 1, 1)]) for x, name in enumerate("abcdef")],
    )
    values_df = spark.createDataFrame(
        list(zip("abcde", [5.0, 5.0, 0.0, 0.0, 0.0])), ["geoid", "value"]
    )
    # The mean is 2 and the variance is 6, so a sum over two or three of the five values has a standard error of 3.
    expected = zip(
        "abcde",
        [1, 2, 2, 2, 1],
        [2.0, 4 / 3, -1 / 3, -2.0, -4 / 3],
        ["hot", None, None, "cold", None],
    )
    assert_same_rows(
        detect_hot_spots(values_df, shapes_df, "geoid", "value").drop("value"), expected
    )


def test_late_row_counts_in_target_but_not_in_features_until_received(spark):
    def make_trade(month_index, quantity, price, received_month, state="A"):
        received_at = datetime.combine(month(received_month), datetime.min.time())
        return trade(
            month(month_index),
            state,
            value=quantity * price,
            quantity=quantity,
            received_at=received_at,
        )

    rows = [
        make_trade(0, 1, 10, received_month=1),
        make_trade(10, 2, 20, 12),
        make_trade(12, 4, 30, 14),
        make_trade(11, 8, 40, 11, "B"),
    ]
    result_df = features.build_training_table(kept(spark, rows)).filter(
        "series_id LIKE 'A%' AND month < '2021-02-01'"
    )
    expected = [(0, 0, 1, 1, 9, 10.0, 4), (0, 2, 0, 2, 10, 20.0, 0)]
    expected += [(0, 0, 0, 2, 10, 20.0, 0), (0, 4, 0, 6, 14, 30.0, 0)]
    assert_same_rows(
        result_df.drop("series_id"),
        [(month(i), *row) for i, row in enumerate(expected, start=12)],
    )


def test_training_table_fan_out_is_distributed_across_tasks(spark, tmp_path):
    states = explode(sequence(lit(1), lit(20_000)).cast("array<string>"))
    trades_df = kept(spark, [trade(month(11))]).withColumn("state", states)
    with task_metrics(spark, tmp_path / "log") as tasks:
        assert features.build_training_table(trades_df).count() == 20_000 * 48
    assert max(task["Output Metrics"]["Records Written"] for task in tasks) <= 500_000
