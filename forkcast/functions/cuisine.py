"""Venue selection and cuisine labels.

Both work on substrings of the lower-cased ``categories`` text, without
tokenising: "Seafood" counts as food, "Latin American" is American and
"North Las Vegas" is in Las Vegas. A null category list or city never passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Venue kinds kept as restaurants: any of these substrings of the
# lower-cased categories...
FOOD_TERMS = ("restaurant", "food", "pubs", "bars")
# ...and none of these (event planning, hotels & travel).
EXCLUDED_TERMS = ("plann", "travel")
# Substring of the lower-cased city that places a venue in the Las Vegas area.
CITY_TERM = "vegas"

# Cuisine labels in priority order: the first rule with any substring found
# in the lower-cased categories gives the label; no match gives "Others".
CUISINE_RULES = (
    ("Italian", ("italian",)),
    ("Mexican", ("mexican", "taco")),
    ("French", ("french",)),
    ("American", ("burgers", "american")),
    ("Thai", ("thai",)),
    ("Chinese", ("chinese",)),
    ("Korean", ("korean",)),
    ("Indian", ("indian",)),
    ("Pizza", ("pizza",)),
    ("Nightlife", ("nightlife",)),
    ("Middle eastern", ("middle eastern",)),
    ("Fast food", ("fast food",)),
    ("Spanish", ("tapas",)),
    ("Steakhouse", ("steak",)),
    ("Buffet", ("buffet",)),
    ("Desserts", ("dessert", "donut", "ice cream")),
    ("Bakery", ("baker",)),
    ("Japanese", ("japanese", "sushi")),
    ("Asian", ("asian",)),
    ("Cafe", ("cafe", "coffee", "sandwich")),
)
OTHER_LABEL = "Others"


def _contains_any(text: Column, terms) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(t) for t in terms])


def is_food_venue(categories: Column) -> Column:
    """True when the categories name a restaurant, food place, pub or bar and
    not event planning or travel. Null categories give null (filtered out)."""
    lowered = F.lower(categories)
    return _contains_any(lowered, FOOD_TERMS) & ~_contains_any(lowered, EXCLUDED_TERMS)


def is_vegas_city(city: Column) -> Column:
    """True when the lower-cased city contains 'vegas'."""
    return F.lower(city).contains(CITY_TERM)


def cuisine_label(categories: Column, rules=CUISINE_RULES, default: str = OTHER_LABEL) -> Column:
    """First matching cuisine label of a categories string, as one CASE WHEN."""
    lowered = F.lower(categories)
    expr = None
    for label, terms in rules:
        cond = _contains_any(lowered, terms)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)
