"""Column expressions that parse the raw text fields; all built-in Spark functions, no UDFs."""

from fieldwork.functions.parse import (
    bid_amount,
    count_number,
    epoch_day,
    decimal_number,
    epoch_to_date,
    is_valid_rating,
    modified_epoch_seconds,
    month_name,
    rating_reason,
    rating_value,
    report_date,
    row_to_line,
    strip_brackets,
    whole_number,
)
from fieldwork.functions.tokens import tokens

__all__ = [
    "bid_amount", "count_number", "decimal_number", "epoch_day", "epoch_to_date", "is_valid_rating", "modified_epoch_seconds",
    "month_name", "rating_reason", "rating_value", "report_date", "row_to_line",
    "strip_brackets", "tokens", "whole_number",
]
