"""Test fitted models and approximate queries using holdout accuracy and exact reference computations."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, signum

from herdline.commodities import build_label_lookup
from herdline.operators.trade import (
    anomalies,
    imputation,
    seasonality,
    suggestions,
    volume_model,
)
from herdline.operators.trade.labels import clean_and_label
from herdline.plans import inputs, markets, models, trade_audits
from herdline.plans.inputs_sql import TRADE_CTE
from tests.builders import LABELS, month, table, trade
from tests.support import assert_same_rows, run_sql, sample_dir

parametrize_sample_datasets = pytest.mark.parametrize(
    "data_dir", ["sf0.001", "sf0.01", "sf0.1"], indirect=True
)
parametrize_all_datasets = pytest.mark.parametrize(
    "data_dir", ["awkward", "sf0.001", "sf0.01", "sf0.1"], indirect=True
)


def kept(spark, rows):
    return clean_and_label(
        table(spark, "trade_records", rows), build_label_lookup(spark, LABELS)
    )


def edit_distance(a: str, b: str) -> int:
    previous = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        current = [i]
        for j, char_b in enumerate(b):
            current.append(
                min(
                    previous[j + 1] + 1,
                    current[-1] + 1,
                    previous[j] + (char_a != char_b),
                )
            )
        previous = current
    return previous[-1]


@parametrize_sample_datasets
def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    forecasts_df = models.series_forecast(spark, data_dir)
    errors = volume_model.forecast_errors(forecasts_df).first()
    assert errors.model_squared_error <= 0.8 * errors.naive_squared_error
    assert errors.actual_total / 2 <= errors.forecast_total <= errors.actual_total * 2
    assert (
        forecasts_df.where(col("forecast_quantity").between(0, 1e12)).count()
        == forecasts_df.count()
    )

    actuals_sql = f"""
        WITH {TRADE_CTE}, sums AS (SELECT series_id, month, sum(quantity)::BIGINT AS head FROM kept GROUP BY ALL)
        SELECT series_id, month,
               coalesce((SELECT head FROM sums WHERE series_id = g.series_id AND month = g.month), 0),
               coalesce((SELECT head FROM sums WHERE series_id = g.series_id AND month = g.month - to_years(1)), 0)
        FROM (SELECT series_id, unnest(range(DATE '2023-10-01', DATE '2024-10-01', to_months(1)))::DATE AS month
              FROM (SELECT DISTINCT series_id FROM kept WHERE period < DATE '2023-10-01')) AS g"""
    assert_same_rows(
        forecasts_df.drop("forecast_quantity"),
        run_sql(actuals_sql, data_dir).fetchall(),
    )


def test_forecast_ignores_holdout_year(spark):
    trade_df = inputs.load_labelled_trade(spark, sample_dir("sf0.001"))
    columns = ("series_id", "month", "forecast_quantity")
    training_only_df = volume_model.forecast_volumes(
        trade_df.where(col("period") <= models.TRAINING_END)
    )
    assert_same_rows(
        volume_model.forecast_volumes(trade_df).select(*columns),
        training_only_df.select(*columns),
    )


def test_forecast_captures_seasonality_and_ignores_disruption(spark):
    def quantity_for_month(month_index: int) -> int:
        return 1 if month_index in (6, 7) else 300 if month_index % 12 == 0 else 100

    rows = [
        trade(month(i), quantity=quantity_for_month(i))
        for i in range(60)
        for _ in range(100)
    ]
    for row in volume_model.forecast_volumes(kept(spark, rows)).collect():
        assert row.forecast_quantity == pytest.approx(row.actual_quantity, rel=0.05)


def test_detects_only_injected_anomalies(spark):
    rng = np.random.default_rng(1)
    rows = []
    for state in "ABCDEF":
        for i in range(60):
            mean_quantity = 150 if i % 12 < 3 else 50
            price = (1000 + 5 * i) * (10 if (state, i) == ("B", 40) else 1)
            num_records = 0 if (state, i) == ("A", 25) else 20
            rows += [
                trade(month(i), state, "B", int(quantity * price), int(quantity))
                for quantity in rng.poisson(mean_quantity, num_records)
            ]
    rows.append(trade(state="Rare", quantity=400))
    anomalies_df = anomalies.detect_anomalies(kept(spark, rows)).select(
        "series_id", "month", "measure", signum("score")
    )
    # The single record in the "Rare" series is not a volume anomaly, but 25 cents per head is a price anomaly.
    injected = [
        ("A", 25, "volume", -1.0),
        ("B", 40, "price", 1.0),
        ("Rare", 3, "price", -1.0),
    ]
    assert_same_rows(
        anomalies_df,
        [
            (f"{state}_Bovine_Export_beta", month(i), *rest)
            for state, i, *rest in injected
        ],
    )


def test_single_month_series_is_scored_against_label_prices(spark):
    rows = [trade(month(i), value=1000 + i) for i in range(60)]
    rows += [trade(month(9), "Fair", value=1100), trade(month(9), "Slip", value=11000)]
    anomalies_df = anomalies.detect_anomalies(kept(spark, rows)).select(
        "series_id", "month", "measure"
    )
    assert_same_rows(anomalies_df, [("Slip_Bovine_Export_beta", month(9), "price")])


def test_mild_disruption_across_series_is_detected_at_market_level(spark):
    rng = np.random.default_rng(9)
    rows = [
        trade(month(i), f"State {state}", value=1000, quantity=10)
        for state in range(60)
        for i in range(60)
        for _ in range(rng.poisson(3 if i == 30 else 6))
    ]
    anomalies_pdf = anomalies.detect_anomalies(kept(spark, rows)).toPandas()
    market_pdf = anomalies_pdf[anomalies_pdf.scope == "market"]
    series_pdf = anomalies_pdf[anomalies_pdf.scope == "series"]
    assert list(zip(market_pdf.series_id, market_pdf.month, market_pdf.score < 0)) == [
        ("Bovine_Export", month(30), True)
    ]
    assert series_pdf.month.value_counts().idxmax() == month(30)
    assert (series_pdf.market_wide == (series_pdf.month == month(30))).all()


@parametrize_sample_datasets
def test_imputation_beats_label_average_price_baseline(spark, data_dir):
    result_df = models.quantity_imputation(spark, data_dir)
    records_sql = f"""
        WITH {TRADE_CTE}
        SELECT DISTINCT record_id, kept.period, commodity_label, kept.value, trade_records.quantity
        FROM kept JOIN trade_records USING (record_id) WHERE kept.value > 0"""
    assert_same_rows(
        result_df.drop("predicted_quantity"), run_sql(records_sql, data_dir).fetchall()
    )

    result_pdf = result_df.toArrow().to_pandas()
    assert (result_pdf.predicted_quantity > 0).all() and np.isfinite(
        result_pdf.predicted_quantity
    ).all()
    reported = result_pdf[result_pdf.reported_quantity > 0]
    train_totals = (
        reported[reported.period <= models.TRAINING_END]
        .groupby("commodity_label")
        .sum(numeric_only=True)
    )
    holdout = reported[
        (reported.period > models.TRAINING_END)
        & reported.commodity_label.isin(train_totals.index)
    ]
    baseline = holdout.value / holdout.commodity_label.map(
        train_totals.value / train_totals.reported_quantity
    )

    def mean_abs_log_error(predicted):
        return np.log(predicted / holdout.reported_quantity).abs().mean()

    assert mean_abs_log_error(holdout.predicted_quantity) < 0.8 * mean_abs_log_error(
        baseline
    )


def test_imputation_weights_distinct_records_but_not_duplicates(spark):
    def predict_quantity(record_ids):
        rows = [
            trade(month(i), value=1000, quantity=10)
            for i in [*range(25), *[0, 12, 24] * 400]
        ]
        rows += [
            trade(month(12), "Dear", value=2000, quantity=10, record_id=-record_id)
            for record_id in record_ids
        ]
        rows.append(trade(month(49), "Dear", value=200_000, quantity=None))
        predictions_df = imputation.predict_quantities(
            kept(spark, rows), date(2023, 9, 30)
        )
        return (
            predictions_df.where(col("period") == month(49)).first().predicted_quantity
        )

    assert predict_quantity(range(100)) < 1200 and predict_quantity([1] * 100) > 1700


def test_imputation_does_not_leak_holdout_quantities(spark):
    def predict_holdout(holdout_quantity):
        rows = [trade(month(i), value=1000, quantity=10) for i in range(30)]
        rows.append(trade(month(50), value=5000, quantity=holdout_quantity))
        rows.append(
            trade(month(50), "Unseen", "AA", value=700, quantity=holdout_quantity)
        )
        predictions_df = imputation.predict_quantities(
            kept(spark, rows), date(2023, 9, 30)
        )
        return predictions_df.where(col("period") == month(50)).select(
            "value", "predicted_quantity"
        )

    for holdout_quantity in (1, 9999, None):
        assert_same_rows(predict_holdout(holdout_quantity), [(5000, 50.0), (700, 7.0)])


@parametrize_sample_datasets
def test_seasonal_clusters_cover_all_profiles_and_converge(spark, data_dir):
    active_series_sql = f"""
        WITH {TRADE_CTE}
        SELECT series_id, month(period) AS season, quantity::DOUBLE AS quantity FROM kept WHERE quantity > 0
        QUALIFY count(DISTINCT month) OVER (PARTITION BY series_id) >= 6"""
    monthly_totals = (
        run_sql(active_series_sql, data_dir)
        .df()
        .pivot_table("quantity", "series_id", "season", "sum", fill_value=0)
    )
    profiles = monthly_totals.div(monthly_totals.sum(axis=1), axis=0)
    result_pdf = (
        models.seasonal_clusters(spark, data_dir).toPandas().set_index("series_id")
    )
    assert sorted(result_pdf.index) == sorted(profiles.index)

    result_pdf = result_pdf.loc[profiles.index]
    centroids = profiles.groupby(result_pdf.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (result_pdf.peak_month == monthly_totals.idxmax(axis=1)).all()
    assert np.allclose(
        result_pdf.distance, distances[np.arange(len(result_pdf)), result_pdf.cluster]
    )
    assert (distances.argmin(axis=1) == result_pdf.cluster).mean() >= 0.99


def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark):
    def make_seasonal_trades(
        state: str, months: list[int], quantity: int | None
    ) -> list[dict]:
        return [
            trade(date(year, month_num, 15), state, quantity=quantity)
            for year in (2020, 2021, 2022)
            for month_num in months
        ]

    rows = (
        make_seasonal_trades("Spring", [3, 4], 1)
        + make_seasonal_trades("Big spring", [3, 4], 10**12)
        + make_seasonal_trades("Autumn", [9, 10], 5)
    )
    rows += (
        make_seasonal_trades("Too short", [1], 5) * 3
        + make_seasonal_trades("Uncounted", [1, 2], None)
        + make_seasonal_trades(None, [1, 2], 5)
    )
    clusters_df = seasonality.cluster_profiles(
        seasonality.build_seasonal_profiles(kept(spark, rows))
    )
    by_state = {row.series_id.split("_")[0]: row for row in clusters_df.collect()}
    assert {state: row.peak_month for state, row in by_state.items()} == {
        "Spring": 3,
        "Big spring": 3,
        "Autumn": 9,
    }
    assert (
        by_state["Spring"].cluster
        == by_state["Big spring"].cluster
        == 1 - by_state["Autumn"].cluster
    )
    assert all(row.distance == 0 for row in by_state.values())


@parametrize_sample_datasets
def test_label_model_predicts_labels_implied_by_commodity_codes(spark, data_dir):
    labels_by_code = {
        entry.commodity.split(" - ")[0]: entry.commodity_label or "excluded"
        for entry in inputs.lookup(spark, data_dir).collect()
    }
    rows = models.commodity_label_model(spark, data_dir).collect()
    unmapped_sql = """
        SELECT commodity, count(*) FROM trade_records ANTI JOIN commodity_lookup USING (commodity)
        WHERE commodity IS NOT NULL GROUP BY commodity"""
    assert_same_rows(
        [row[:2] for row in rows], run_sql(unmapped_sql, data_dir).fetchall()
    )
    assert all(
        row.predicted_label in labels_by_code.values() and 0 <= row.confidence <= 1
        for row in rows
    )

    ground_truth = [
        (row, labels_by_code.get(row.commodity.split(" - ")[0]))
        for row in rows
        if " - " in row.commodity
    ]
    assert (
        np.mean(
            [
                row.predicted_label == true_label
                for row, true_label in ground_truth
                if true_label
            ]
        )
        >= 0.95
    )


def test_label_model_ignores_codes_and_case(spark):
    lookup_df = build_label_lookup(
        spark, {"1.1.1 - Grass steers": "steer", "2.2.2 - Grass heifers": "heifer"}
    )
    texts = ["1.1.1 - grass hefers", "GRASS HEFERS", "2.2.2 - Graß steers", "", "zzz"]
    unmapped_df = spark.createDataFrame([(text,) for text in texts], "commodity string")
    rows = suggestions.predict_labels(
        unmapped_df, suggestions.train_label_model(lookup_df)
    ).collect()
    predictions = {row.commodity: (row.predicted_label, row.confidence) for row in rows}
    assert (
        predictions[texts[0]] == predictions[texts[1]]
        and predictions[texts[0]][0] == "heifer"
    )
    assert predictions[texts[2]] == ("steer", 1.0)
    assert (
        predictions[""] == predictions["zzz"]
        and predictions[""][0] in ("steer", "heifer")
        and predictions[""][1] == 0
    )


@pytest.mark.parametrize("data_dir", ["awkward", "sf0.001"], indirect=True)
def test_nearest_lookup_keys_match_brute_force_search(spark, data_dir):
    entries = inputs.lookup(spark, data_dir).collect()
    rows = trade_audits.nearest_lookup_keys(spark, data_dir).collect()
    assert rows
    for row in rows:
        best_match = min(
            (edit_distance(row.commodity.lower(), text.lower()), text, label)
            for text, label in entries
        )
        assert (
            row.edit_distance,
            row.nearest_commodity,
            row.suggested_label,
        ) == best_match


@pytest.mark.parametrize("block_rows", [1000, 7])
def test_nearest_lookup_keys_handle_edge_case_strings_at_any_block_size(
    spark, block_rows
):
    rng = np.random.default_rng(2)
    words = {
        "".join(rng.choice(list("abÉé– 🐂"), rng.integers(0, 14))) for _ in range(150)
    }
    keys = sorted(words)[1::4]
    texts = [*sorted(words)[::4], "ab" * 2000]
    unmapped_df = spark.createDataFrame([(text,) for text in texts], "commodity string")
    matches_df = suggestions.find_nearest_lookup_keys(
        unmapped_df, build_label_lookup(spark, dict.fromkeys(keys)), block_rows
    )
    expected = [
        (text, *min((edit_distance(text.lower(), key.lower()), key) for key in keys))
        for text in texts
    ]
    assert_same_rows(
        matches_df.select("commodity", "edit_distance", "nearest_commodity"), expected
    )


@parametrize_all_datasets
def test_price_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    sorted_prices_sql = f"""
        WITH {TRADE_CTE}
        SELECT commodity_label, flow_type, list_sort(list(value / quantity)) FROM kept WHERE quantity > 0
        GROUP BY ALL"""
    prices_by_group = {
        (label, flow): prices
        for label, flow, prices in run_sql(sorted_prices_sql, data_dir).fetchall()
    }
    rows = markets.approx_price_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(prices_by_group)
    for row in rows:
        prices = prices_by_group[row[:2]]
        assert row.num_rows == len(prices)
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            min_rank = math.floor((quantile - 0.01) * len(prices))
            max_rank = math.ceil((quantile + 0.01) * len(prices))
            assert prices[max(min_rank, 1) - 1] <= estimate <= prices[max_rank - 1]


@parametrize_all_datasets
def test_active_series_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_counts_sql = f"""
        WITH {TRADE_CTE}, active AS (SELECT DISTINCT month, series_id FROM kept)
        SELECT month, count(*), count(DISTINCT series_id), count(DISTINCT state),
               (SELECT count(DISTINCT series_id) FROM active
                WHERE month BETWEEN kept.month - to_months(11) AND kept.month)
        FROM kept GROUP BY month ORDER BY month"""
    rows = sorted(markets.approx_active_series(spark, data_dir).collect())
    for row, expected in zip(
        rows, run_sql(exact_counts_sql, data_dir).fetchall(), strict=True
    ):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.03, abs=1)
