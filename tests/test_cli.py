"""The command-line runner lists jobs and writes a job's result."""

import os

from shelfwise.__main__ import jobs, main
from shelfwise.session import new_work_dir


def test_list_and_run(spark, data_root, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "most_rated_books" in listed and "prepare_book_ratings" in listed
    assert all(fn.__doc__ for fn in jobs().values())
    out = new_work_dir(spark, "cli")
    assert main(["most_rated_books", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
