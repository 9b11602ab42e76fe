"""Geographic filters over mentions.

Arguments are trimmed and lower-cased once, on the driver; an absent or empty
argument is skipped.  Mentions are compared as they are (already lower-cased,
never trimmed), each argument against its own column.  The comparisons are
plain predicates, so Catalyst merges them and evaluates them right after the
mention generator, before any window copies or shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\r\f\v"  # trimmed from both ends of an argument


def normalize_argument(value: str | None) -> str:
    """Trim and lower-case a filter argument; None becomes ""."""
    return (value or "").strip(WHITE_SPACE).lower()


def geo_condition(country: str | None = None, state: str | None = None,
                  city: str | None = None) -> Column | None:
    """The AND of the non-empty place conditions, or None if there are none."""
    condition = None
    for column, value in (("country", country), ("state", state), ("city", city)):
        wanted = normalize_argument(value)
        if wanted:
            term = F.col(column) == F.lit(wanted)
            condition = term if condition is None else condition & term
    return condition


def filter_geo(mentions: DataFrame, country: str | None = None,
               state: str | None = None, city: str | None = None) -> DataFrame:
    """Keep mentions matching every given place argument; none given keeps all."""
    condition = geo_condition(country, state, city)
    return mentions if condition is None else mentions.where(condition)


def filter_country(mentions: DataFrame, country: str) -> DataFrame:
    return filter_geo(mentions, country=country)


def filter_state(mentions: DataFrame, state: str) -> DataFrame:
    return filter_geo(mentions, state=state)


def filter_city(mentions: DataFrame, city: str) -> DataFrame:
    return filter_geo(mentions, city=city)
