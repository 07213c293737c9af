"""Reference SQL (DuckDB dialect) for the split and model-input jobs.

The hash split takes the first 8 hex digits of md5('42:<user_id>:<book_id>')
as an integer; a row is test when that number modulo 100 is at least 80.
"""

HASH_SPLIT = """split AS (
  SELECT user_id, book_id, rating, title,
    CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(user_id AS VARCHAR) || ':' || CAST(book_id AS VARCHAR)), 1, 8))
                   AS BIGINT) % 100 >= 80 THEN 'test' ELSE 'train' END AS split
  FROM book_ratings WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating IS NOT NULL)"""

HOLDOUT_SPLIT_HASH_SQL = f"WITH {HASH_SPLIT} SELECT * FROM split"

RELEVANT_ITEMS_SQL = f"""WITH {HASH_SPLIT}
SELECT user_id, list_sort(list(DISTINCT book_id)) AS books FROM split
WHERE split = 'test' AND rating >= 4 GROUP BY user_id"""

ALS_INPUT_RATINGS_SQL = """SELECT CAST(user_id AS INT) AS user_id, CAST(book_id AS INT) AS book_id, rating
FROM book_ratings WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating IS NOT NULL"""

REQUEST_COVERAGE_SQL = """SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS n_requests,
  count(*) FILTER (WHERE user_id IS NULL) AS n_blank,
  count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM book_ratings)) AS n_unknown_user,
  count(*) FILTER (WHERE user_id IN (SELECT user_id FROM book_ratings)) AS n_served,
  count(*) FILTER (WHERE user_id IN (SELECT user_id FROM book_ratings)) / count(*) AS served_share
FROM rec_requests GROUP BY 1"""

BASELINE_HOLDOUT_REPORT_SQL = f"""WITH {HASH_SPLIT},
train AS (SELECT * FROM split WHERE split = 'train'),
test AS (SELECT * FROM split WHERE split = 'test' AND user_id IN (SELECT user_id FROM train)),
books AS (SELECT book_id, avg(rating) AS book_mean, count(DISTINCT user_id) AS raters FROM train GROUP BY book_id),
errors AS (
  SELECT count(*) AS n_scored, sqrt(avg((rating - (SELECT avg(rating) FROM train)) ^ 2)) AS global_rmse,
    sqrt(avg((rating - book_mean) ^ 2)) AS book_rmse
  FROM test JOIN books USING (book_id)),
best AS (SELECT book_id, row_number() OVER (ORDER BY raters DESC, book_id) AS rank FROM books QUALIFY rank <= 10),
truth AS (SELECT DISTINCT user_id, book_id FROM test WHERE rating >= 4),
hits AS (
  SELECT user_id, rank, row_number() OVER (PARTITION BY user_id ORDER BY rank) AS nth
  FROM truth JOIN best USING (book_id)),
sizes AS (SELECT user_id, count(*) AS n FROM truth GROUP BY user_id),
per_user AS (
  SELECT n, count(rank) AS hits, coalesce(sum(nth / rank), 0) AS ap, coalesce(sum(1 / log2(rank + 1)), 0) AS dcg
  FROM sizes LEFT JOIN hits USING (user_id) GROUP BY user_id, n)
SELECT any_value(n_scored) AS n_scored, any_value(global_rmse) AS global_rmse, any_value(book_rmse) AS book_rmse,
  count(n) AS users, avg(hits / 10) AS precision_at_k, avg(hits / n) AS recall_at_k, avg(ap / n) AS map,
  avg(dcg / list_sum(list_transform(range(1, least(10, n) + 1), lambda i: 1 / log2(i + 1)))) AS ndcg_at_k
FROM errors LEFT JOIN per_user ON true"""
