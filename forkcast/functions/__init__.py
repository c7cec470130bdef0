"""Column expressions used by the jobs. All are native Spark expressions."""

from forkcast.functions.cuisine import CUISINE_RULES, cuisine_label, is_food_venue, is_vegas_city
from forkcast.functions.geo import web_mercator_x, web_mercator_y
from forkcast.functions.hashing import string_hash32
from forkcast.functions.refs import (
    is_valid_rating,
    is_valid_ref,
    parse_rating,
    parse_ref,
    trim_spaces,
)
from forkcast.functions.text import replace_commas

__all__ = [
    "CUISINE_RULES",
    "cuisine_label",
    "is_food_venue",
    "is_vegas_city",
    "web_mercator_x",
    "web_mercator_y",
    "string_hash32",
    "is_valid_rating",
    "is_valid_ref",
    "parse_rating",
    "parse_ref",
    "trim_spaces",
    "replace_commas",
]
