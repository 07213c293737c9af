"""Reference SQL (DuckDB dialect) for the CSV export jobs: a round trip returns its input."""

CSV_ROUNDTRIP_BOOK_RATINGS_SQL = "SELECT user_id, book_id, rating, title FROM book_ratings"
