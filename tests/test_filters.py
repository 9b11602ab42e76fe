"""Geographic filters: arguments trimmed and lower-cased, each column compared with its own."""

from tests.helpers import bag
from trendline.operators import filters as FL

COLS = "topic string, weight bigint, country string, state string, city string"
A = ("hiking", 1, "us", "TX", "Austin")
B = ("adventure", 1, "us", "TX", "Austin")
C = ("adventure", 1, "jp", "TK", "Tokyo")


def lower(row):
    return row[:2] + tuple(v.lower() for v in row[2:])


def run(spark, rows, **args):
    return bag(FL.filter_geo(spark.createDataFrame(rows, COLS), **args).collect())


def test_no_arguments_keeps_everything(spark):
    assert run(spark, [A, B]) == bag([A, B])


def test_country(spark):
    assert run(spark, [A, C], country="jp") == bag([C])


def test_country_and_unknown_state(spark):
    assert run(spark, [A, C], country="jp", state="TKX") == bag([])


def test_state_compares_the_state_column(spark):
    assert run(spark, [lower(A), lower(C)], state="TX") == bag([lower(A)])


def test_city_compares_the_city_column(spark):
    assert run(spark, [lower(A), lower(C)], city="Tokyo") == bag([lower(C)])


def test_arguments_are_trimmed_and_empty_ones_skipped(spark):
    padded = ("x", 1, "us", "tx", "austin ")
    rows = [lower(A), lower(C), padded]
    assert run(spark, rows, country=" US ", state="", city="AUSTIN") == bag([lower(A)])
    assert run(spark, rows, country=None, state="  ", city=None) == bag(rows)
