from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import as_multiset, make_df
from tripline.operators.summaries import sum_money_columns


def test_money_sums_are_exact_below_and_above_narrow_decimal_limit(spark):
    fare_strings = [
        "99999.999",
        "100000",
        "100000",
        "-100000",
        "-0.001",
        *["999999999999999.999"] * 20,
    ]
    fares = list(map(Decimal, fare_strings))
    rows = [(1, fare, Decimal(1)) for fare in fares] + [(None, fares[1], None)]
    trips_df = make_df(spark, "key int, fare decimal(18,3), tip decimal(18,3)", rows)
    totals_df = sum_money_columns(
        trips_df, ["key"], ["fare", "tip"], {"tipped": F.count("tip")}
    )
    assert as_multiset(totals_df) == as_multiset(
        [(1, sum(fares), 25, 25), (None, 100_000, None, 0)]
    )
    assert dict(totals_df.dtypes)["fare"] == "decimal(38,3)"
