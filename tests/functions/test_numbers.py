import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tests.support import evaluate_expression, make_df
from tripline.functions.numbers import (
    EARTH_RADIUS_MILES,
    exact_ratio,
    haversine,
    safe_subtract,
    to_decimal,
)


@pytest.mark.parametrize(
    "target", [DecimalType(18, 3), DecimalType(38, 9), DecimalType(6, 2)]
)
def test_to_decimal_matches_try_cast(spark, target):
    rng = random.Random(1)
    values = [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 16), n % 6) for n in range(3000)
    ]
    values += [None, math.nan, math.inf, -0.0, 0.0005, -0.0005, 1e10, 1e-320]
    conversions = F.struct(to_decimal("value", target), F.col("value").try_cast(target))
    assert all(
        actual == expected
        for actual, expected in evaluate_expression(
            spark, conversions, "double", values
        )
    )


def test_exact_ratio_rounds_half_up_without_double_rounding(spark):
    pairs = [
        (Decimal(total), 3) for total in ("0.015", "0.014999999999999", "-0.015", "10")
    ]
    df = make_df(spark, "total decimal(38,15), n bigint", [*pairs, (Decimal(1), 0)])
    ratios = [ratio for (ratio,) in df.select(exact_ratio(df.total, df.n)).collect()]
    cent = Decimal("0.01")
    assert ratios == [
        *((total / n).quantize(cent, ROUND_HALF_UP) for total, n in pairs),
        None,
    ]


def test_safe_subtract_treats_null_as_zero(spark):
    assert evaluate_expression(
        spark, safe_subtract(F.lit(5), F.col("value")), "int", [2, None]
    ) == [3, 5]


def test_haversine_from_identical_to_antipodal_points(spark):
    miles = haversine(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.col("value"))
    identical, quarter_circle, antipodal, missing = evaluate_expression(
        spark, miles, "double", [0.0, 90.0, 180.0, None]
    )
    assert (identical, missing) == (0, None)
    assert [2 * quarter_circle, antipodal] == pytest.approx(
        [math.pi * EARTH_RADIUS_MILES] * 2
    )
