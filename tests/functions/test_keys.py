from hashlib import md5

from tests.support import at, make_df
from tripline.functions.keys import row_fingerprint, surrogate_key


def test_fingerprint_hashes_plain_text_without_separator(spark):
    schema = "vendor bigint, time timestamp_ntz, fare double, miles double"
    rows = [(1, at("2020-03-08 02:30:00.5"), 70.0, -0.25), (None, None, 1e7, 0.0)]
    df = make_df(spark, schema, rows)
    hash_inputs = ["12020-03-08 02:30:0070-0.25", "100000000"]
    fingerprints = df.select(row_fingerprint(df.schema, df.columns)).collect()
    assert fingerprints == [(md5(text.encode()).hexdigest(),) for text in hash_inputs]


def test_fingerprint_needs_separator_to_avoid_concatenation_collisions(spark):
    df = make_df(spark, "a bigint, b bigint", [(1, 23), (12, 3)])
    for separator, expected_count in (("", 1), ("|", 2)):
        fingerprints_df = df.select(row_fingerprint(df.schema, df.columns, separator))
        assert fingerprints_df.distinct().count() == expected_count


def test_surrogate_key_distinguishes_nulls_and_column_positions(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None)]
    df = make_df(spark, "a string, b string", rows)
    assert (
        df.select(surrogate_key(df.a, df.b).alias("id")).dropna().distinct().count()
        == 5
    )
