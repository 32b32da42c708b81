"""Column functions: tokens, fields, numbers and quoting."""

from linewise.functions.fields import (
    csv_fields, cut_first, cut_last, epoch_seconds_to_timestamp, field, first_field,
    has_unclosed_quote, is_count, is_decimal, is_integer, join_tab, render_pair,
    split_fields, text_or_empty, to_double, to_long, unquote,
)
from linewise.functions.text import has_special_char, lower_tokens, tokenize

__all__ = [
    "csv_fields", "cut_first", "cut_last", "epoch_seconds_to_timestamp", "field",
    "first_field", "has_unclosed_quote", "is_count", "is_decimal", "is_integer",
    "join_tab", "render_pair", "split_fields", "text_or_empty", "to_double", "to_long", "unquote",
    "has_special_char", "lower_tokens", "tokenize",
]
