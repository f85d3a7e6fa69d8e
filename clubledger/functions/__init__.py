"""Column expressions shared by the jobs; all but the Unicode normaliser run inside the JVM."""

from clubledger.functions.columns import (
    SUMMARY_LABELS,
    add_days,
    celsius_to_fahrenheit,
    digits_only,
    label_lookup,
    nfc,
    parse_compact_datetime,
    partition_number,
    records_to_json,
    squeeze_spaces,
    ts_literal,
    utf16_length,
)

__all__ = [
    "SUMMARY_LABELS",
    "add_days",
    "celsius_to_fahrenheit",
    "digits_only",
    "label_lookup",
    "nfc",
    "parse_compact_datetime",
    "partition_number",
    "records_to_json",
    "squeeze_spaces",
    "ts_literal",
    "utf16_length",
]
