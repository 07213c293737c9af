"""Reference SQL (DuckDB dialect) for the streaming jobs: once all input has
arrived, each equals a batch query over the whole table."""

from shelfwise.plans.discovery_sql import BOOK_STATS_SQL
from shelfwise.plans.preparation_sql import EXPLICIT_RATINGS_SQL, PARSED_LINES

STREAM_CLEAN_RATING_LINES_SQL = EXPLICIT_RATINGS_SQL

STREAM_BOOK_RATING_COUNTS_SQL = f"""WITH {PARSED_LINES}
SELECT isbn, count(*) AS n_lines, count(DISTINCT user_id) AS n_users FROM explicit GROUP BY isbn"""

STREAM_DAILY_RATING_COUNTS_SQL = f"""WITH {PARSED_LINES}
SELECT CAST(timezone('UTC', rated_at) AS DATE) AS day, count(*) AS n_lines, count(DISTINCT user_id) AS n_users,
  avg(rating) AS avg_rating
FROM explicit WHERE rated_at IS NOT NULL GROUP BY 1"""

INCREMENTAL_BOOK_STATS_SQL = BOOK_STATS_SQL

STREAM_READING_SESSIONS_SQL = f"""WITH {PARSED_LINES},
timed AS (SELECT user_id, isbn, rated_at FROM explicit WHERE rated_at IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN rated_at - lag(rated_at) OVER w <= INTERVAL 7 DAY THEN 0 ELSE 1 END AS starts
  FROM timed WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY rated_at) AS session FROM flagged)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_lines, count(DISTINCT isbn) AS n_isbns
FROM numbered GROUP BY user_id, session"""
