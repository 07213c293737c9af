"""Table and CSV sources and sinks."""

from shelfwise.sources.csv import (
    read_books_csv,
    read_ratings_csv,
    read_raw_ratings_csv,
    read_recs_csv,
    write_ratings_csv,
    write_recs_csv,
)
from shelfwise.sources.tables import (
    read_book_catalog,
    read_book_ratings,
    read_rating_lines,
    read_rec_requests,
    read_table,
    read_title_searches,
    require_columns,
)

__all__ = [
    "read_book_catalog",
    "read_book_ratings",
    "read_books_csv",
    "read_rating_lines",
    "read_ratings_csv",
    "read_raw_ratings_csv",
    "read_rec_requests",
    "read_recs_csv",
    "read_table",
    "read_title_searches",
    "require_columns",
    "write_ratings_csv",
    "write_recs_csv",
]
