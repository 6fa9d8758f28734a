"""Column expressions shared by the warehouse plans. All run JVM-side."""

from streamstar.functions.cleaning import clean_language, partner_flag
from streamstar.functions.times import calendar_part, calendar_parts, parse_stream_time
from streamstar.functions.titles import match_key, search_key, usable_title

__all__ = [
    "clean_language", "partner_flag", "calendar_part", "calendar_parts", "parse_stream_time",
    "match_key", "search_key", "usable_title",
]
