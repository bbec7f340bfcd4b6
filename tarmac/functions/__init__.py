"""Column expressions shared by the operators."""

from tarmac.functions.text import NULL_TOKENS, null_if_token, strip_ws, clean_code, clean_name, clean_plain_code, empty_to_null
from tarmac.functions.numbers import DECIMAL_PATTERN, parse_number, nan_to_null, to_double, round_half_away
from tarmac.functions.dates import parse_iso_date, parse_day_of_timestamp_text, date_key
from tarmac.functions.flags import TRUE_WORDS, reads_as_number, flag_from_number, flag_from_text

__all__ = [
    "NULL_TOKENS", "null_if_token", "strip_ws", "clean_code", "clean_name", "clean_plain_code", "empty_to_null",
    "DECIMAL_PATTERN", "parse_number", "nan_to_null", "to_double", "round_half_away",
    "parse_iso_date", "parse_day_of_timestamp_text", "date_key",
    "TRUE_WORDS", "reads_as_number", "flag_from_number", "flag_from_text",
]
