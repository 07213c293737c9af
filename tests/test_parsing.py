"""Typed text is read as a number only when it is exactly one."""

import pytest

from shelfwise.functions.parsing import parse_finite, parse_integral

WHOLE = {
    "7": 7, " 7 ": 7, "7.0": 7, "7.": 7, "+7": 7, "-7": -7, "1e3": 1000, "1.5e1": 15, "10e-1": 1, "0.07E2": 7, ".0": 0,
    "0e-40": 0, "7" + "." + "0" * 40: 7, "9223372036854775807": 2**63 - 1, "7\n": 7, "\t7": 7,
}
NOT_WHOLE = [
    "7.5", "7.0000000000000000001", "1e-30", "15e-1", "0.7", "abc", "12a", "-", "", ".", "e3", "1d", "NaN",
    "9223372036854775808", "1e99999999999", "7 7", None,
]


def test_integral_numbers_are_judged_by_their_digits(spark):
    rows = spark.createDataFrame([(t,) for t in [*WHOLE, *NOT_WHOLE]], "t string")
    got = dict(map(tuple, rows.select("t", parse_integral("t")).collect()))
    assert got == WHOLE | dict.fromkeys(NOT_WHOLE)


@pytest.mark.parametrize("text, value", [("7\n", 7.0), ("\t9", 9.0), ("7.5", 7.5), ("NaN", None), ("1d", None), ("", None)])
def test_finite_numbers_trim_the_same_white_space(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(parse_finite("t")).first()[0] == value
