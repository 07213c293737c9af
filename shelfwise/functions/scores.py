"""Row-level expressions for splitting and labelling ratings and recommendations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _bucket(seed: int, *ids: Column | str) -> Column:
    """The first 8 hex digits of ``md5('<seed>:<id>:...')`` read as an integer, modulo 100."""
    key = F.concat_ws(":", F.lit(str(seed)), *[_col(i).cast("string") for i in ids])
    return F.pmod(F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint"), F.lit(100))


def holdout_bucket(user: Column | str, book: Column | str, seed: int = 42) -> Column:
    """A number in 0..99 fixed by (seed, user, book).

    It depends on nothing but the three values, so a split built on it is
    reproducible on any partitioning, and all rows of one (user, book) pair
    land on the same side.
    """
    return _bucket(seed, user, book)


def user_bucket(user: Column | str, seed: int = 42) -> Column:
    """A number in 0..99 fixed by (seed, user), to split whole users."""
    return _bucket(seed, user)


def score_band(score: Column | str, high: float = 8.0, mid: float = 6.0) -> Column:
    """'green' at ``high`` or more, 'yellow' at ``mid`` or more, else 'red'; unrounded."""
    s = _col(score)
    return F.when(s >= high, "green").when(s >= mid, "yellow").when(s.isNotNull(), "red")
