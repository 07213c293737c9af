"""Editions of a work against comparing every two catalog rows. The catalog is made up for the tests."""

import itertools
import random

import pytest

from shelfwise.operators.editions import editions_of_a_work

SCHEMA = "isbn string, title string, author string"


def test_empty_catalog_has_no_works(spark):
    assert editions_of_a_work(spark.createDataFrame([], SCHEMA)).count() == 0
