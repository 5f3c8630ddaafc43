import pytest
from pyspark.sql import functions as F

from tests.support import at, evaluate_expression
from tripline.functions.parsing import (
    parse_epoch_millis,
    parse_number,
    parse_time,
    parse_whole,
)
from tripline.session import settings

# Synthetic malformed values, several of which Spark's built-in casts would accept.
INVALID_NUMBERS = [
    None,
    "",
    " ",
    ".",
    "+",
    "1e",
    "1 2",
    "1,5",
    "NaN",
    "inf",
    "1d",
    "0x1",
    "٣",
    "1\n",
]

CASES = {
    parse_number: {
        " 2 ": 2.0,
        "+.5": 0.5,
        "5.": 5.0,
        "-1.5E2": -150.0,
        "1e999": None,
        **dict.fromkeys(INVALID_NUMBERS),
    },
    parse_whole: {
        " +4 ": 4,
        "2.0": 2,
        "007": 7,
        "1.5e3": 1500,
        "20e-1": 2,
        "-9223372036854775808": -(2**63),
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775808": None,
        "2.5": None,
        "1.0000000000000000000001": None,
        "1e-30": None,
        **dict.fromkeys(INVALID_NUMBERS),
    },
    parse_time: {
        " 2020-02-29 23:59:59 ": at("2020-02-29 23:59:59"),
        "2020-03-08 02:30:00": at("2020-03-08 02:30:00"),
        "2019-02-29 00:00:00": None,
        "2020-01-01 24:00:00": None,
        "2020-01-01 00:00:60": None,
        "2020-01-01T00:00:00": None,
        "2020-01-01 00:00:00.5": None,
        "2020-1-1 0:0:0": None,
        "2020": None,
    },
    parse_epoch_millis: {
        "1999.9": at("1970-01-01 00:00:01.999"),
        "-1": at("1969-12-31 23:59:59.999"),
        "1.5e12": at("2017-07-14 02:40:00"),
        "1e18": None,
        "1e300": None,
        **dict.fromkeys(INVALID_NUMBERS),
    },
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("parse", CASES)
def test_parses_valid_input_and_returns_null_otherwise(spark, parse, ansi):
    expected = CASES[parse]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate_expression(spark, parse(F.col("value")), "string", expected)
    assert dict(zip(expected, parsed)) == expected
