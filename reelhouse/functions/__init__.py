"""Column expressions: text, XML, dates and value mappings (all built-in Spark)."""

from reelhouse.functions.dates import date_parts, month_start, parse_log_date, season
from reelhouse.functions.mapping import OS_BROWSER, browser_for_os, map_values
from reelhouse.functions.text import (
    has_keyword,
    is_blank,
    remove_stop_words,
    to_flag,
    token_count,
    tokenize,
)
from reelhouse.functions.xml import LOG_FIELDS, parse_logs

__all__ = [
    "LOG_FIELDS", "OS_BROWSER", "browser_for_os", "date_parts", "has_keyword", "is_blank",
    "map_values", "month_start", "parse_log_date", "parse_logs", "remove_stop_words", "season",
    "to_flag", "token_count", "tokenize",
]
