"""Reference SQL (DuckDB dialect) for the preparation jobs.

Each constant states, over the raw tables registered as views under their
own names, what the job of the same name returns. The tests run both and
compare. The statements share the parsing rules below.
"""

# A plain decimal number: optional sign, digits with optional fraction (or a
# bare fraction), optional exponent. Same rule as the Spark parser.
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

PARSED_LINES = f"""
parsed AS (
  SELECT seq, user_id AS raw_user_id, isbn, rating AS raw_rating, rated_at,
    CASE WHEN regexp_full_match(trim(user_id), '{_NUMBER}')
          AND TRY_CAST(trim(user_id) AS DOUBLE) = floor(TRY_CAST(trim(user_id) AS DOUBLE))
         THEN TRY_CAST(TRY_CAST(trim(user_id) AS DOUBLE) AS BIGINT) END AS uid,
    CASE WHEN regexp_full_match(trim(rating), '{_NUMBER}') AND isfinite(TRY_CAST(trim(rating) AS DOUBLE))
         THEN TRY_CAST(trim(rating) AS DOUBLE) END AS r
  FROM rating_lines),
coerced AS (
  SELECT seq, uid AS user_id, isbn, r AS rating, rated_at FROM parsed
  WHERE uid IS NOT NULL AND r IS NOT NULL AND isbn IS NOT NULL),
explicit AS (SELECT * FROM coerced WHERE rating <> 0)"""

ACTIVE_LINES = PARSED_LINES + """,
active AS (
  SELECT * FROM explicit
  WHERE user_id IN (SELECT user_id FROM explicit GROUP BY user_id HAVING count(*) >= 20))"""

SUPPORTED_LINES = ACTIVE_LINES + """,
supported AS (
  SELECT * FROM active
  WHERE isbn IN (SELECT isbn FROM active GROUP BY isbn HAVING count(*) >= 20))"""

DENSE_IDS = SUPPORTED_LINES + """,
ids AS (
  SELECT isbn, CAST(row_number() OVER (ORDER BY first_seq, isbn) AS BIGINT) AS book_id, first_seq
  FROM (SELECT isbn, min(seq) AS first_seq FROM supported GROUP BY isbn)),
catalog AS (
  SELECT isbn, min(title) AS title FROM book_catalog
  WHERE isbn IS NOT NULL AND title IS NOT NULL GROUP BY isbn),
prepared AS (
  SELECT s.user_id, i.book_id, CAST(s.rating AS FLOAT) AS rating, c.title
  FROM supported s JOIN ids i USING (isbn) JOIN catalog c USING (isbn))"""

COERCE_RATING_LINES_SQL = f"WITH {PARSED_LINES} SELECT seq, user_id, isbn, rating FROM coerced"

REJECTED_RATING_LINES_SQL = f"""WITH {PARSED_LINES}
SELECT seq, raw_user_id AS user_id, isbn, raw_rating AS rating,
  CASE WHEN uid IS NULL THEN 'user' WHEN isbn IS NULL THEN 'isbn' ELSE 'rating' END AS reason
FROM parsed WHERE uid IS NULL OR isbn IS NULL OR r IS NULL"""

EXPLICIT_RATINGS_SQL = f"WITH {PARSED_LINES} SELECT seq, user_id, isbn, rating FROM explicit"

USER_RATING_COUNTS_SQL = f"WITH {PARSED_LINES} SELECT user_id, count(*) AS n_lines FROM explicit GROUP BY user_id"

ACTIVE_USER_RATINGS_SQL = f"WITH {ACTIVE_LINES} SELECT seq, user_id, isbn, rating FROM active"

BOOK_RATING_COUNTS_SQL = f"""WITH {ACTIVE_LINES}
SELECT isbn, count(*) AS n_lines, count(DISTINCT user_id) AS n_users FROM active GROUP BY isbn"""

SUPPORTED_RATINGS_SQL = f"WITH {SUPPORTED_LINES} SELECT seq, user_id, isbn, rating FROM supported"

DENSE_BOOK_IDS_SQL = f"WITH {DENSE_IDS} SELECT isbn, book_id, first_seq FROM ids"

USERS_BELOW_MIN_AFTER_FILTER_SQL = f"""WITH {SUPPORTED_LINES},
b AS (SELECT user_id, count(*) AS n_before FROM active GROUP BY user_id),
a AS (SELECT user_id, count(*) AS n_after FROM supported GROUP BY user_id)
SELECT a.user_id, b.n_before, a.n_after FROM a JOIN b USING (user_id) WHERE a.n_after < 20"""

CLEAN_CATALOG_SQL = """SELECT isbn, min(title) AS title FROM book_catalog
WHERE isbn IS NOT NULL AND title IS NOT NULL GROUP BY isbn"""

PREPARE_BOOK_RATINGS_SQL = f"WITH {DENSE_IDS} SELECT user_id, book_id, rating, title FROM prepared"

PREPARE_STAGE_COUNTS_SQL = f"""WITH {DENSE_IDS}
SELECT 'lines' AS stage, count(*) AS n_rows, CAST(NULL AS BIGINT) AS n_users, CAST(NULL AS BIGINT) AS n_books
  FROM rating_lines
UNION ALL SELECT 'parsed', count(*), count(DISTINCT user_id), count(DISTINCT isbn) FROM coerced
UNION ALL SELECT 'explicit', count(*), count(DISTINCT user_id), count(DISTINCT isbn) FROM explicit
UNION ALL SELECT 'active_users', count(*), count(DISTINCT user_id), count(DISTINCT isbn) FROM active
UNION ALL SELECT 'supported', count(*), count(DISTINCT user_id), count(DISTINCT isbn) FROM supported
UNION ALL SELECT 'titled', count(*), count(DISTINCT user_id), count(DISTINCT book_id) FROM prepared"""

RATING_VALUE_DISTRIBUTION_SQL = f"""WITH {PARSED_LINES}
SELECT rating, count(*) AS n_lines, count(DISTINCT user_id) AS n_users FROM coerced GROUP BY rating"""

REPEATED_RATING_LINES_SQL = """SELECT seq, first_seq FROM (
  SELECT seq, min(seq) OVER (PARTITION BY user_id, isbn, rating, rated_at) AS first_seq FROM rating_lines)
WHERE seq > first_seq"""

LATE_RATING_LINES_SQL = """SELECT seq, rated_at, max_before,
  CAST(floor((epoch_us(max_before) - epoch_us(rated_at)) / 1000000) AS BIGINT) AS lateness_seconds
FROM (SELECT seq, rated_at,
        max(rated_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
      FROM rating_lines)
WHERE rated_at IS NOT NULL AND rated_at < max_before - INTERVAL 7 DAY"""

UNCATALOGUED_ISBNS_SQL = f"""WITH {PARSED_LINES}
SELECT isbn, count(*) AS n_lines, count(DISTINCT user_id) AS n_users FROM explicit
WHERE isbn NOT IN (SELECT isbn FROM book_catalog WHERE isbn IS NOT NULL AND title IS NOT NULL)
GROUP BY isbn"""

CATALOG_ISBN_CONFLICTS_SQL = """WITH t AS (
  SELECT isbn, list_sort(list(DISTINCT title)) AS titles FROM book_catalog
  WHERE title IS NOT NULL GROUP BY isbn HAVING count(DISTINCT title) >= 2)
SELECT t.isbn, count(*) AS n_rows, t.titles FROM t JOIN book_catalog c USING (isbn) GROUP BY t.isbn, t.titles"""

MONTHLY_RATING_TREND_SQL = f"""WITH {PARSED_LINES}
SELECT CAST(date_trunc('month', CAST(timezone('UTC', rated_at) AS DATE)) AS DATE) AS month,
  count(*) AS n_lines, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM explicit WHERE rated_at IS NOT NULL GROUP BY 1"""

RATING_CUBE_SQL = f"""WITH {PARSED_LINES},
dated AS (SELECT CAST(year(timezone('UTC', rated_at)) AS INTEGER) AS year, rating, isbn, user_id FROM explicit)
SELECT year, rating, isbn, grouping(year) = 1 AS all_years, grouping(rating) = 1 AS all_ratings, grouping(isbn) = 1 AS all_isbns,
  count(*) AS n_lines, count(DISTINCT user_id) AS n_users
FROM dated GROUP BY CUBE (year, rating, isbn)"""
