"""Forecasting, backtesting and model training plans."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from roadflow.models import hour_ahead, zone_profiles
from roadflow.operators import forecasts
from roadflow.sources.dataset import Dataset, Workspace

# Historical readings end and the live stream starts at the forecast origin. The preceding four days are the test set.
FORECAST_ORIGIN = datetime(2025, 3, 17, tzinfo=UTC)
TEST_FROM = datetime(2025, 3, 13, tzinfo=UTC)


def _load_hourly_history(spark: SparkSession, data_folder: str) -> DataFrame:
    return forecasts.hourly_history(Dataset(spark, data_folder).timed_readings())


def forecast_linear_trend(
    spark: SparkSession, data_folder: str, origin: datetime = FORECAST_ORIGIN
) -> DataFrame:
    """Forecast the next three hours per zone from the linear trend of the last four weeks."""
    return forecasts.linear_trend(_load_hourly_history(spark, data_folder), origin)


def forecast_smoothing(
    spark: SparkSession, data_folder: str, origin: datetime = FORECAST_ORIGIN
) -> DataFrame:
    """Forecast the next 24 hours per zone from a smoothed level and daily seasonality."""
    return forecasts.seasonal_smoothing(
        _load_hourly_history(spark, data_folder), origin
    )


def forecast_seasonal_backtest(spark: SparkSession, data_folder: str) -> DataFrame:
    """Backtest naive forecasts (previous hour, day and week) to get baseline errors for the trained models."""
    return forecasts.backtest_baselines(_load_hourly_history(spark, data_folder))


def forecast_congestion_model(
    spark: SparkSession, data_folder: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Train and save an hour-ahead congestion model, and return its test set predictions."""
    return hour_ahead.train_congestion_model(
        _load_hourly_history(spark, data_folder),
        test_from,
        Workspace(spark).folder("model"),
    )


def predict_critical_hour(
    spark: SparkSession, data_folder: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Train and save a model that predicts critical windows an hour ahead, and return its test set predictions."""
    readings = Dataset(spark, data_folder).timed_readings()
    return hour_ahead.train_critical_hour_model(
        readings, test_from, Workspace(spark).folder("model")
    )


def zone_profile_clusters(spark: SparkSession, data_folder: str) -> DataFrame:
    """Group zones into five clusters by daily profile, such as morning, evening or night peaks."""
    return zone_profiles.cluster_zones(Dataset(spark, data_folder).timed_readings())
