"""Predefined model runs over a landing folder: train on January and February, evaluate on March."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from changewake.landing import QUARTER_START, read_events
from changewake.models import propensity, recommendations, segments
from changewake.models.periods import Forecast, Horizon
from changewake.plans.summaries import report_model_quality
from changewake.warehouse import Warehouse

log = logging.getLogger(__name__)

MARCH_HORIZON = Horizon(history_start=QUARTER_START, month=date(2024, 3, 1))


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's churn probability for March and the actual outcome."""
    return _report_forecast(
        "churn", propensity.predict_churn(read_events(spark, data_dir), MARCH_HORIZON)
    )


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's purchase probability for March and the actual outcome."""
    return _report_forecast(
        "purchase",
        propensity.predict_purchase(read_events(spark, data_dir), MARCH_HORIZON),
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-ranked products that each user has not interacted with yet."""
    forecast = recommendations.recommend_products(
        read_events(spark, data_dir), MARCH_HORIZON
    )
    return _report_forecast("recommendations", forecast)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity counts and one of five behavioural segments."""
    return segments.user_segments(read_events(spark, data_dir))


def _report_forecast(model_name: str, forecast: Forecast) -> DataFrame:
    warehouse = Warehouse.scratch(forecast.predictions.sparkSession)
    report_model_quality(warehouse, model_name, forecast.quality)
    log.info(
        "%s on March: %s, stored in %s", model_name, forecast.quality, warehouse.root
    )
    return forecast.predictions
