import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.parse import extract_decimal, extract_integer, parse_date, parse_event_time, utc_date
from ledgerline.functions.text import collapse_whitespace, norm, strip_outer_whitespace
from ledgerline.functions.vocab import CATEGORY_MAP, CITY_MAP, METHOD_MAP, STATUS_MAP, conform


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_whitespace_collapse_handles_tabs(spark):
    # made-up names and addresses for the test
    got = one_column(spark, ["Steel  Kettle ", "\tPune\t", " a \n b ", None], collapse_whitespace)
    assert got == ["Steel Kettle", "Pune", "a b", None]
    assert one_column(spark, ["\t HOME\tand  kitchen "], norm) == ["home and kitchen"]
    assert one_column(spark, [" A.B@Example.Com\t"], strip_outer_whitespace) == ["A.B@Example.Com"]


def test_conform_maps_aliases_and_nulls_the_rest(spark):
    assert one_column(spark, [" PUNE", "bangalore", "Bombay", "Atlantis", None], lambda c: conform(c, CITY_MAP)) == [
        "Pune", "Bengaluru", "Mumbai", None, None]
    assert one_column(spark, ["Home and Kitchen"], lambda c: conform(c, CATEGORY_MAP)) == ["Home & Kitchen"]
    assert one_column(spark, ["canceled", "delivred"], lambda c: conform(c, STATUS_MAP)) == ["Cancelled", None]
    assert one_column(spark, ["CreditCard", "cash on delivery"], lambda c: conform(c, METHOD_MAP)) == [
        "Credit Card", "COD"]


def test_numbers_from_dirty_text(spark):
    got = one_column(spark, ["Rs. 1202.45", "1,202.45", "-15", "n/a", "", "99999999999", "INR 99.6"],
                     lambda c: extract_decimal(c, 12, 2))
    assert got == [Decimal("1202.45"), Decimal("1202.45"), Decimal("-15.00"), None, None, None, Decimal("99.60")]
    assert one_column(spark, ["1,234", "12.7", "NA", None], extract_integer) == [1234, 12, None, None]


def test_dates_try_each_format(spark):
    got = one_column(spark, ["2025-03-05", "05/03/2025", "05-Mar-2025", "31/02/2025", None], parse_date)
    assert got == [dt.date(2025, 3, 5)] * 3 + [None, None]


def test_event_time_formats(spark):
    values = ["1704067200000", "2024-01-01T00:00:00.000Z", "2024-01-01T05:30:00+05:30", "2024-01-01T00:00:00Z",
              "soon", "", "99999999999999999999", "2026-02-30T00:00:00Z"]
    got = one_column(spark, values, lambda c: utc_date(parse_event_time(c)))
    assert got == [dt.date(2024, 1, 1)] * 4 + [None] * 4
