"""Column functions on small hand-made rows, including odd and malformed values."""

from __future__ import annotations

import ipaddress

import pytest

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlens.functions import int32_or_fail, int32_or_null, ipv4_to_long, is_dotted_quad, split_tokens, token_count, trim_control


def _one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_split_drops_trailing_empty_tokens(spark):
    values = ["a,b,,", ",a,,b", ",,", "", None, "a", "a,,b,"]
    got = _one_column(spark, values, split_tokens)
    assert got == [["a", "b"], ["", "a", "", "b"], [], [""], None, ["a"], ["a", "", "b"]]
    assert _one_column(spark, values, token_count) == [2, 4, 0, 1, None, 1, 3]


def test_split_on_multi_character_separator(spark):
    assert _one_column(spark, ["x###y###", "###"], lambda c: split_tokens(c, "###")) == [["x", "y"], []]


def test_ipv4_to_long_examples(spark):
    values = ["0.0.0.0", "255.255.255.255", "1.2.3", "1.2.3.256", "300.12.4.1", "182.91.190.221",
              None, "", " 58.12.3.4", "1..2.3", "1.2.3.", "::1", "abc", "10.0.0.1\n", "99999999999999999999.1"]
    got = _one_column(spark, values, ipv4_to_long)
    assert got == [0, 4294967295, 66051, 16909056, 5033952257, 3059465949,
                   None, None, None, None, None, None, None, None, None]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**32 - 1), min_size=1, max_size=20))
def test_ipv4_to_long_agrees_with_ipaddress(spark, numbers):
    texts = [str(ipaddress.IPv4Address(n)) for n in numbers]
    assert _one_column(spark, texts, ipv4_to_long) == numbers
    assert all(_one_column(spark, texts, is_dotted_quad))


def test_dotted_quad_validation(spark):
    values = ["1.2.3.4", "255.255.255.255", "256.1.1.1", "1.2.3", "01.2.3.4", "1.2.3.4.5", " 1.2.3.4", None, ""]
    assert _one_column(spark, values, is_dotted_quad) == [True, True, False, False, True, False, False, False, False]


def test_trim_and_int_parse(spark):
    assert _one_column(spark, ["\t 12 \n", "x", None], trim_control) == ["12", "x", None]
    values = ["42", "-7", "+3", "2147483647", "2147483648", "-2147483648", "4x", "", " 5", None]
    assert _one_column(spark, values, int32_or_null) == [42, -7, 3, 2147483647, None, -2147483648, None, None, None, None]


def test_strict_int_parse_fails_on_bad_text(spark):
    assert _one_column(spark, ["7", "-2147483648", None], int32_or_fail) == [7, -2147483648, None]
    with pytest.raises(Exception, match="not a 32-bit integer: 4x"):
        _one_column(spark, ["1", "4x"], int32_or_fail)
