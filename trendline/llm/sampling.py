"""Bounded samples of tables of any size, the same ones in every run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_place(*by: str) -> Column:
    """Where a row stands among all 63-bit hashes of the columns ``by``."""
    return F.xxhash64(*by).bitwiseAND(F.lit(2**63 - 1))


def sample_end(wanted: int, total: int) -> int:
    """The last place that belongs to a sample of about ``wanted`` of ``total`` values.

    Places have 63 bits, so a sample of 10**11 rows has the wanted size too.
    """
    return min(wanted * 2**63 // max(total, 1), 2**63) - 1


def in_sample(wanted: int, total: int, *by: str) -> Column:
    """True for about ``wanted`` of ``total`` distinct values of the columns ``by``."""
    return sample_place(*by) <= F.lit(sample_end(wanted, total))
