import pytest
from pyspark.sql import functions as F

from tests.support import evaluate_expression
from tripline.functions.text import (
    base_code,
    is_valid_phone,
    last_token,
    url_host,
    url_path,
)

CASES = {
    base_code: {
        "B02884": "s/b44",
        "B00009": "a/009",
        "b 10 ": "e/00a",
        "B70000": "s/11170",
        "B" + "1" * 19: None,
        " B00009": None,
        "B": None,
    },
    last_token: {"a, b , c ": "c", " a ": "a", "a,": "", None: None},
    # These phone numbers are synthetic test data.
    is_valid_phone: {
        "(020) 7946-000": True,
        "０１２３４５６７８９": True,
        "123456789": False,
        None: False,
    },
    url_host: {
        "http://me@Host_1.example:80/a": "Host_1.example",
        "http://[::1]:80/": "[::1]",
        "http://a.example?to=me@b.example": "a.example",
        "file:///a": None,
        "a.example/b": None,
    },
    url_path: {
        "http://a.example": "",
        "http://a.example/b/#/c": "/b/",
        "http://a/b c": None,
    },
}


@pytest.mark.parametrize("function", CASES)
def test_text_function(spark, function):
    expected = CASES[function]
    results = evaluate_expression(spark, function(F.col("value")), "string", expected)
    assert dict(zip(expected, results)) == expected
