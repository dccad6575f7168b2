"""Line parsers on hand-made lines, including malformed ones."""

from __future__ import annotations

from adlens.sources.parsers import (
    parse_hobby_lines,
    parse_ip_rules,
    parse_person_lines,
    parse_person_lines_strict,
)


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_ip_rules_reasons_and_duplicates(spark):
    good = "1.0.0.0|1.0.0.255|16777216|16777471|a|b|Prov|City|d|Isp|1|C|0|0"
    lines = [
        good,
        good,  # exact repeat gives one rule
        "x|y|10|20|a|b|P|C",  # short
        "x|y|1.2.3.4|20|a|b|P|C|d|I",  # not numeric
        "x|y|30|20|a|b|P|C|d|I",  # inverted
        "x|y|5|5|a|b|||d|",  # empty names stay empty
        "x|y|1|99999999999999999999|a|b|P|C|d|I",  # end beyond 64 bits
    ]
    parsed = parse_ip_rules(_lines(spark, lines))
    rows = sorted(tuple(r) for r in parsed.rows.collect())
    assert rows == [(5, 5, "", "", ""), (16777216, 16777471, "Prov", "City", "Isp")]
    reasons = sorted(r["reason"] for r in parsed.rejects.collect())
    assert reasons == ["inverted", "not_numeric", "not_numeric", "short"]


def test_person_lines_lenient_and_strict(spark):
    # made-up names for the test
    lines = ["Ann, 29", "Bo,\t19 ", "", "NoComma", "Cy, x", "Di, 30, extra", "Ed, -4", "Fa, 99999999999"]
    lenient = [tuple(r) for r in parse_person_lines(_lines(spark, lines)).collect()]
    assert lenient == [("Ann", 29), ("Bo", 19), ("", None), ("NoComma", None), ("Cy", None),
                       ("Di", 30), ("Ed", -4), ("Fa", None)]
    strict = parse_person_lines_strict(_lines(spark, lines))
    assert [tuple(r) for r in strict.rows.collect()] == [("Ann", 29), ("Bo", 19), ("Ed", -4)]
    reasons = {r["line"]: r["reason"] for r in strict.rejects.collect()}
    assert reasons == {"": "field_count", "NoComma": "field_count", "Cy, x": "bad_age",
                       "Di, 30, extra": "field_count", "Fa, 99999999999": "bad_age"}


def test_hobby_lines(spark):
    lines = ["ann###a,b,,", "bob###,,a", "cy###", "dee", "eve###x,y###z"]
    got = [tuple(r) for r in parse_hobby_lines(_lines(spark, lines)).collect()]
    assert got == [("ann", "a,b,,", 2), ("bob", ",,a", 3), ("cy", "", 1), ("dee", None, None), ("eve", "x,y", 2)]
