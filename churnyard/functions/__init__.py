"""Column expressions: parsing, hashing, casing, casts, calendar parts and repeatable draws."""

from churnyard.functions.columns import (
    FEED_DATE_FORMAT,
    calendar_parts,
    days_since,
    draw_below,
    flag_to_int,
    format_feed_timestamp,
    hash_email,
    mask_url_host,
    parse_feed_timestamp,
    scale_round,
    title_case,
    to_int,
    unit_draw,
)

__all__ = [
    "FEED_DATE_FORMAT",
    "calendar_parts",
    "days_since",
    "draw_below",
    "flag_to_int",
    "format_feed_timestamp",
    "hash_email",
    "mask_url_host",
    "parse_feed_timestamp",
    "scale_round",
    "title_case",
    "to_int",
    "unit_draw",
]
