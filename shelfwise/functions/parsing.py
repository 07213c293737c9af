"""Lenient parsing of typed-text fields into numbers, entirely in JVM expressions.

A field parses when, after trimming spaces, it is a plain decimal number with
an optional exponent. The shape is checked by a pattern first, because Java's
own number parser also accepts forms such as ``1d``, hexadecimal floats and
``Infinity``. Anything else becomes NULL rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, in three parts: the digits before the point, those
# after it, and the exponent. At least one digit stands before the exponent.
DECIMAL_PATTERN = r"^[+-]?(?=[0-9.]*[0-9])([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z"

# White space that may surround a number.
_SPACE = " \t\n\r\f\x0b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters a plain decimal number can contain.
_NUMBER_CHARS = "0123456789+-.eE"


def _only(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "") == ""


def _trimmed(c: Column | str) -> Column:
    return F.btrim(_col(c), F.lit(_SPACE))


def _is_whole(text: Column) -> Column:
    """True when the decimal number ``text`` has no fractional part, judged digit by digit.

    The point of 'a.bEn' belongs after ``len(a) + n`` digits of 'ab'. The
    number is whole when no digit other than 0 follows that place.
    """
    before, after, exponent = (F.regexp_extract(text, DECIMAL_PATTERN, i) for i in (1, 2, 3))
    shift = F.when(exponent == "", F.lit(0)).otherwise(exponent.try_cast("int"))
    digits = F.rtrim(F.concat(before, after), F.lit("0"))
    return (digits == "") | (F.length(before) + shift >= F.length(digits))


def parse_integral(c: Column | str) -> Column:
    """A ``bigint`` when the trimmed text is an integral number, else NULL.

    ``'7.0'`` and ``' 7 '`` give 7 and ``'1e3'`` gives 1000; ``'7.5'``,
    ``'1e-30'``, ``'abc'``, ``'12a'`` and values outside the ``bigint`` range
    give NULL. Plain digit strings take a direct integer cast; anything else
    passes through ``decimal(38,18)`` so large ids keep every digit.
    """
    text = _trimmed(c)
    direct = F.when(_only(text, "0123456789+-"), text.try_cast("bigint"))
    value = text.try_cast("decimal(38,18)").try_cast("bigint")
    return F.coalesce(direct, F.when(text.rlike(DECIMAL_PATTERN) & _is_whole(text), value))


def parse_finite(c: Column | str) -> Column:
    """A ``double`` when the trimmed text is a finite decimal number, else NULL.

    ``' 9'`` gives 9.0 and ``'7.5'``, ``'-1'`` and ``'11'`` keep their values;
    ``'NaN'``, ``'x'``, ``'1d'``, empty text and NULL give NULL. Text made only
    of digits, signs, points and exponent marks that casts to a number is
    exactly a plain decimal number, so no pattern match is needed.
    """
    text = _trimmed(c)
    value = text.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(value.isNotNull() & _only(text, _NUMBER_CHARS) & finite, value)
