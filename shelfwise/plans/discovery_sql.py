"""Reference SQL (DuckDB dialect) for the statistics, leaderboard and search jobs.

Searches use the default pattern of the jobs ('harbor'), a plain word, so
DuckDB's regular expressions agree with Java's here. Likes are ratings of at
least 8; the single-book jobs use book 1.
"""

BOOK_STATS = """book_stats AS (
  SELECT book_id, title, count(DISTINCT user_id) AS rated_by_users, avg(rating) AS avg_rating
  FROM book_ratings WHERE title IS NOT NULL GROUP BY book_id, title)"""

BOOK_STATS_SQL = f"WITH {BOOK_STATS} SELECT * FROM book_stats"

MOST_RATED_BOOKS_SQL = f"""WITH {BOOK_STATS}
SELECT CAST(row_number() OVER (ORDER BY rated_by_users DESC, book_id, title) AS INT) AS rank,
  book_id, title, rated_by_users, avg_rating
FROM book_stats ORDER BY rated_by_users DESC, book_id, title LIMIT 10"""

HIGHEST_RATED_BOOKS_SQL = f"""WITH {BOOK_STATS}
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, book_id, title) AS INT) AS rank,
  book_id, title, rated_by_users, avg_rating
FROM book_stats WHERE rated_by_users >= 20 AND avg_rating IS NOT NULL
ORDER BY avg_rating DESC, book_id, title LIMIT 10"""

POPULAR_LEADERBOARDS_SQL = f"""WITH {BOOK_STATS},
most AS (
  SELECT 'most_rated' AS board,
    CAST(row_number() OVER (ORDER BY rated_by_users DESC, book_id, title) AS INT) AS rank,
    book_id, title, rated_by_users, avg_rating
  FROM book_stats ORDER BY rated_by_users DESC, book_id, title LIMIT 10),
best AS (
  SELECT 'highest_rated' AS board,
    CAST(row_number() OVER (ORDER BY avg_rating DESC, book_id, title) AS INT) AS rank,
    book_id, title, rated_by_users, avg_rating
  FROM book_stats WHERE rated_by_users >= 20 AND avg_rating IS NOT NULL
  ORDER BY avg_rating DESC, book_id, title LIMIT 10)
SELECT * FROM most UNION ALL SELECT * FROM best"""

BOOK_TITLE_VARIANTS_SQL = """WITH t AS (
  SELECT book_id, list_sort(list(DISTINCT title)) AS titles FROM book_ratings
  WHERE title IS NOT NULL GROUP BY book_id HAVING count(DISTINCT title) >= 2)
SELECT t.book_id, t.titles, count(*) AS n_rows, count(DISTINCT b.user_id) AS n_users
FROM t JOIN book_ratings b USING (book_id) GROUP BY t.book_id, t.titles"""

MATCHES = """matches AS (
  SELECT book_id, title, count(DISTINCT user_id) AS rating_count, avg(rating) AS avg_rating
  FROM book_ratings WHERE title IS NOT NULL AND regexp_matches(title, 'harbor', 'i')
  GROUP BY book_id, title)"""

TITLE_MATCH_STATS_SQL = f"WITH {MATCHES} SELECT * FROM matches"

TITLE_MATCH_STATS_LITERAL_SQL = """SELECT book_id, title, count(DISTINCT user_id) AS rating_count,
  avg(rating) AS avg_rating
FROM book_ratings WHERE title IS NOT NULL AND contains(lower(title), lower('(Book 1)'))
GROUP BY book_id, title"""

SEARCH = f"""{MATCHES},
target AS (SELECT * FROM matches
  ORDER BY rating_count DESC, avg_rating DESC NULLS LAST, book_id, title LIMIT 1),
high AS (
  SELECT b.user_id, b.rating FROM book_ratings b JOIN target t ON b.book_id = t.book_id
  WHERE b.rating >= 8 AND b.title IS NOT NULL AND regexp_matches(b.title, 'harbor', 'i')),
liked AS (
  SELECT b.book_id, b.title, count(DISTINCT b.user_id) AS rated_by_users, avg(b.rating) AS avg_rating
  FROM book_ratings b
  WHERE b.user_id IN (SELECT user_id FROM high) AND b.rating >= 8 AND b.title IS NOT NULL
    AND b.book_id <> (SELECT book_id FROM target)
  GROUP BY b.book_id, b.title)"""

SEARCH_TARGET_BOOK_SQL = f"WITH {SEARCH} SELECT * FROM target"

SEARCH_TOP_MATCHES_SQL = f"""WITH {MATCHES}
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, avg_rating DESC NULLS LAST, book_id, title) AS INT)
  AS rank, book_id, title, rating_count, avg_rating
FROM matches ORDER BY rating_count DESC, avg_rating DESC NULLS LAST, book_id, title LIMIT 10"""

SEARCH_HIGH_RATERS_SQL = f"""WITH {SEARCH}
SELECT CAST(row_number() OVER (ORDER BY rating DESC, user_id) AS INT) AS rank, user_id, rating
FROM high ORDER BY rating DESC, user_id LIMIT 10"""

SEARCH_ALSO_LIKED_SQL = f"""WITH {SEARCH}
SELECT CAST(row_number() OVER (ORDER BY rated_by_users DESC, avg_rating DESC, book_id, title) AS INT) AS rank,
  book_id, title, rated_by_users, avg_rating
FROM liked ORDER BY rated_by_users DESC, avg_rating DESC, book_id, title LIMIT 10"""

HIGH_RATERS_OF_BOOK_SQL = "SELECT user_id, rating FROM book_ratings WHERE book_id = 1 AND rating >= 8"

CO_LIKED = """co_liked AS (
  SELECT book_id, title, count(DISTINCT user_id) AS rated_by_users, avg(rating) AS avg_rating
  FROM book_ratings
  WHERE user_id IN (SELECT user_id FROM book_ratings WHERE book_id = 1 AND rating >= 8)
    AND rating >= 8 AND book_id <> 1 AND title IS NOT NULL
  GROUP BY book_id, title)"""

CO_LIKED_BOOK_STATS_SQL = f"WITH {CO_LIKED} SELECT * FROM co_liked"

SIMILAR_BOOKS_SQL = f"""WITH {CO_LIKED}
SELECT CAST(row_number() OVER (ORDER BY rated_by_users DESC, avg_rating DESC, book_id, title) AS INT) AS rank,
  book_id, title, rated_by_users, avg_rating
FROM co_liked ORDER BY rated_by_users DESC, avg_rating DESC, book_id, title LIMIT 10"""

ALSO_LIKED_ALL_BOOKS_SQL = """WITH likes AS (SELECT user_id, book_id, title, rating FROM book_ratings WHERE rating >= 8),
anchors AS (SELECT DISTINCT book_id AS anchor, user_id FROM likes),
g AS (
  SELECT a.anchor, l.book_id, l.title, count(DISTINCT l.user_id) AS rated_by_users, avg(l.rating) AS avg_rating
  FROM anchors a JOIN likes l ON a.user_id = l.user_id AND l.book_id <> a.anchor AND l.title IS NOT NULL
  GROUP BY a.anchor, l.book_id, l.title),
r AS (SELECT *, row_number() OVER (PARTITION BY anchor
        ORDER BY rated_by_users DESC, avg_rating DESC, book_id, title) AS rk FROM g)
SELECT anchor AS book_id, CAST(rk AS INT) AS rank, book_id AS other_book_id, title AS other_title,
  rated_by_users, avg_rating
FROM r WHERE rk <= 10"""
