from pyspark.sql import functions as F

from tests.support import evaluate_expression
from tripline.functions.json_values import (
    allow_duplicate_json_keys,
    json_field,
    json_text_fields,
    extract_object_fields,
    parse_json,
)

# Synthetic malformed messages, several of which Spark's built-in parsers would accept.
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "1",
    "[{}]",
    "{",
    "{} x",
    "{}{}",
    "{},{}",
    "{'a':1}",
    '{"a":NaN}',
]


def test_both_parsers_require_single_object_and_match_keys_case_sensitively(spark):
    expected = {
        ' {"a": 1, "b": [2]}\n': ("1",),
        '{"a": "\\u00e9"}': ("é",),
        '{"a": null}': (None,),
        '{"A": 1}': (None,),
        '{"a": 1, "b": 0, "a": 2, "b": 0}': ("2",),
        **dict.fromkeys(INVALID_JSON_OBJECTS),
    }
    json_col = F.col("value")
    allow_duplicate_json_keys(spark)
    for fields in (
        extract_object_fields(json_col, ["a"]),
        json_text_fields(parse_json(json_col), ["a"]),
    ):
        assert (
            dict(zip(expected, evaluate_expression(spark, fields, "string", expected)))
            == expected
        )


def test_json_field_distinguishes_missing_from_null(spark):
    is_missing = json_field(parse_json(F.col("value")), "a.b").isNull()
    texts = ['{"a.b": null}', '{"a": {"b": 1}}']
    assert evaluate_expression(spark, is_missing, "string", texts) == [False, True]
