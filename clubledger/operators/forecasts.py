"""Forecast records, as the forecast service returns them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.functions.columns import (
    SUMMARY_LABELS,
    add_days,
    celsius_to_fahrenheit,
    label_lookup,
    records_to_json,
)


def forecast_records(requests: DataFrame) -> DataFrame:
    """One record per request day: the forecast date, both temperature scales and the label."""
    return requests.select(
        "request_id",
        "day_offset",
        add_days("requested_at", "day_offset").alias("forecast_date"),
        "temperature_c",
        celsius_to_fahrenheit("temperature_c").alias("temperature_f"),
        label_lookup("summary_idx", SUMMARY_LABELS).alias("summary"),
    )


_LABELS_SQL = ", ".join(f"'{x}'" for x in SUMMARY_LABELS)

FORECAST_RECORDS_SQL = f"""
SELECT request_id, day_offset, requested_at + to_days(day_offset) AS forecast_date, temperature_c,
       CAST(32 + trunc(temperature_c / 0.5556) AS INTEGER) AS temperature_f,
       CASE WHEN summary_idx BETWEEN 0 AND 9 THEN [{_LABELS_SQL}][summary_idx + 1] END AS summary
FROM forecasts
"""


def iso_local_datetime(ts) -> F.Column:
    """``yyyy-MM-ddTHH:mm:ss`` plus ``.fraction`` without trailing zeros when the fraction is not zero."""
    return F.replace(ts.cast("string"), F.lit(" "), F.lit("T"))


def forecast_json(records: DataFrame) -> DataFrame:
    """Each record as one compact JSON object: date, temperatureC, temperatureF, summary."""
    return records.select(
        "request_id",
        "day_offset",
        records_to_json(
            iso_local_datetime(F.col("forecast_date")).alias("date"),
            F.col("temperature_c").alias("temperatureC"),
            F.col("temperature_f").alias("temperatureF"),
            F.col("summary").alias("summary"),
        ).alias("json"),
    )


def write_json_lines(json_rows: DataFrame, folder: str) -> None:
    """Write the ``json`` column as JSON-lines text files into ``folder``."""
    json_rows.select("json").write.mode("errorifexists").text(folder)
