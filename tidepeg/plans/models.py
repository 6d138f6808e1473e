"""Model runs that are evaluated on held-out data, each with a stored report of its metrics."""

from datetime import datetime

from pyspark.sql import DataFrame

from tidepeg.models.address_types import classify_addresses, held_out_recall
from tidepeg.models.volume_forecast import forecast_errors, forecast_volume
from tidepeg.sinks.warehouse import Warehouse


def suggest_address_types(
    transfers: DataFrame, labels: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Predict a service type for every active address, and report recall on the held-out addresses."""
    classified = classify_addresses(transfers, labels)
    warehouse.report("held_out_recall", held_out_recall(classified))
    return classified


def backtest_volume_forecast(
    candles: DataFrame, warehouse: Warehouse, test_start: datetime
) -> DataFrame:
    """Forecast volume one hour ahead from ``test_start`` onward, and report the model and naive baseline errors."""
    forecasts = forecast_volume(candles, test_start)
    warehouse.report("forecast_errors", forecast_errors(forecasts))
    return forecasts
