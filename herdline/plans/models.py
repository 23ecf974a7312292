"""Model-fitting queries. These have no SQL equivalent, so they are tested on accuracy instead."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from herdline.jobs.reporting import report
from herdline.operators.trade import (
    anomalies,
    imputation,
    seasonality,
    suggestions,
    volume_model,
)
from herdline.operators.trade.labels import clean_and_label, count_unmapped
from herdline.plans import inputs
from herdline.runtime.workspace import checkpoint_table

# Hold out the last trade year of the analysis window so that predictions can be evaluated on unseen rows.
TRAINING_END = date(2023, 9, 30)


def series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' head counts for the last year of the analysis window from the previous four years.

    Logs the forecast errors of the model and of a seasonal naive baseline that repeats the previous year.
    """
    forecasts = checkpoint_table(
        volume_model.forecast_volumes(inputs.load_labelled_trade(spark, data_dir))
    )
    report({"forecast_errors": volume_model.forecast_errors(forecasts)})
    return forecasts


def series_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect months with anomalous market volume, series volume or series price."""
    return anomalies.detect_anomalies(inputs.load_labelled_trade(spark, data_dir))


def quantity_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict head count from value for each record with a value, keeping any reported count for comparison."""
    trade = inputs.trade(spark, data_dir).withColumn(
        "reported_quantity", col("quantity")
    )
    predictions = imputation.predict_quantities(
        clean_and_label(trade, inputs.lookup(spark, data_dir)), TRAINING_END
    )
    columns = (
        "record_id",
        "period",
        "commodity_label",
        "value",
        "reported_quantity",
        "predicted_quantity",
    )
    return predictions.select(*columns).distinct()


def seasonal_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the series into four groups by seasonal profile, such as spring or autumn peaks."""
    return seasonality.cluster_profiles(
        seasonality.build_seasonal_profiles(inputs.load_labelled_trade(spark, data_dir))
    )


def commodity_label_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a label for each unmapped commodity with a model trained on the lookup table's descriptions."""
    lookup = inputs.lookup(spark, data_dir)
    unmapped = count_unmapped(inputs.trade(spark, data_dir), lookup)
    return suggestions.predict_labels(unmapped, suggestions.train_label_model(lookup))
