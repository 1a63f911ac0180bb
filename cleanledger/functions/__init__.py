"""Column-level functions: cleaners, parsers and vocabularies."""

from cleanledger.functions.cleaning import (
    clean_email,
    clean_id,
    clean_nulls,
    clean_text,
    fits_numeric_layout,
    match_key,
    parse_amount,
    parse_bool,
    parse_date,
    parse_integer,
    parse_long_date,
    parse_number,
    parse_ok,
    parse_timestamp,
)
from cleanledger.functions.vocab import (
    map_category,
    map_label,
    map_payment,
    map_return_reason,
    map_tier,
    suggest_offer,
)

__all__ = [
    "clean_email", "clean_id", "clean_nulls", "clean_text", "fits_numeric_layout", "match_key",
    "parse_amount", "parse_bool", "parse_date", "parse_integer", "parse_long_date", "parse_number",
    "parse_ok", "parse_timestamp", "map_category", "map_label", "map_payment", "map_return_reason",
    "map_tier", "suggest_offer",
]
