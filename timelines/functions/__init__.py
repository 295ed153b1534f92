"""Scalar and aggregate column expressions."""

from timelines.functions.scalars import (
    DECIMAL_PATTERN, binary_flag, bmi, calendar_days, capped_age, col_of, compliance,
    day_of, elapsed_days, event_flag, first_valid, is_decimal_text, null_non_finite,
    oxygenation_ratio, parse_time, predicted_class, ratio, safe_name, smoking_recode,
    to_number, trimmed)

__all__ = ["DECIMAL_PATTERN", "binary_flag", "bmi", "calendar_days", "capped_age", "col_of",
           "compliance", "day_of", "elapsed_days", "event_flag", "first_valid",
           "is_decimal_text", "null_non_finite", "oxygenation_ratio", "parse_time",
           "predicted_class", "ratio", "safe_name", "smoking_recode", "to_number", "trimmed"]
