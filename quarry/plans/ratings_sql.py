"""Expected-result SQL (DuckDB dialect) for the ratings and catalogue jobs.

Each constant computes, over views ``ratings`` and ``movies``, the same table as the job of the
same name in ``quarry.plans.ratings``.  The time split uses the plain window form of the
percent rank, an independent statement of the rule the jobs compute with bucketed prefix sums.
"""

ITEM_GENRES_SQL = "SELECT item_id, unnest(string_split(genres, '|')) AS genre FROM movies"

GENRE_CATALOGUE_COUNTS_SQL = f"""
SELECT genre, count(DISTINCT item_id) AS n_films, count(*) AS n_entries FROM ({ITEM_GENRES_SQL}) GROUP BY genre
"""

RATINGS_WITH_GENRES_SQL = f"""
SELECT r.user_id, r.item_id, r.rating, r.ts, g.genre FROM ratings r JOIN ({ITEM_GENRES_SQL}) g USING (item_id)
"""

HIGH_RATINGS_SQL = "SELECT user_id, item_id, rating, ts FROM ratings WHERE rating >= 4.0"

GENRE_RATING_COUNTS_SQL = f"""
SELECT g.genre, count(*) AS n_ratings FROM ratings r JOIN ({ITEM_GENRES_SQL}) g USING (item_id)
WHERE r.rating >= 4.0 GROUP BY g.genre
"""

TOP_GENRES_OVERALL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, genre) AS INTEGER) AS rank, genre, n_ratings
FROM ({GENRE_RATING_COUNTS_SQL}) ORDER BY rank LIMIT 5
"""

GENRE_MEAN_RATINGS_SQL = f"""
SELECT g.genre, count(*) AS n_ratings, avg(r.rating) AS mean_rating
FROM ratings r JOIN ({ITEM_GENRES_SQL}) g USING (item_id) WHERE r.rating IS NOT NULL GROUP BY g.genre
"""

USER_ACTIVITY_STATS_SQL = """
SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings GROUP BY user_id
"""

ITEM_POPULARITY_SQL = """
SELECT r.item_id, m.title, count(*) AS n_ratings, count(DISTINCT r.user_id) AS n_users, avg(r.rating) AS mean_rating
FROM ratings r LEFT JOIN movies m USING (item_id) WHERE r.item_id IS NOT NULL GROUP BY r.item_id, m.title
"""

RATINGS_BY_YEAR_SQL = """
SELECT CAST(year(epoch_ms(ts * 1000)) AS INTEGER) AS year, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating
FROM ratings GROUP BY ALL
"""

RATING_VALUE_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM ratings GROUP BY rating
"""

RATINGS_NULL_AUDIT_SQL = """
SELECT user_id, item_id, rating, ts FROM ratings
WHERE user_id IS NULL OR item_id IS NULL OR rating IS NULL OR ts IS NULL
"""

RATINGS_DUPLICATE_PAIRS_SQL = """
SELECT user_id, item_id, count(*) AS n_rows, count(DISTINCT rating) AS n_values, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings WHERE item_id IS NOT NULL GROUP BY user_id, item_id HAVING count(*) >= 2
"""

RATINGS_INGEST_SQL = """
SELECT user_id, item_id, rating, ts FROM ratings
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
  AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
"""

MOVIES_INGEST_SQL = """
SELECT item_id, title, genres FROM movies
WHERE item_id IS NOT NULL AND item_id IN (SELECT item_id FROM movies GROUP BY item_id HAVING count(*) = 1)
"""

RATINGS_CSV_ROUNDTRIP_SQL = "SELECT user_id, item_id, rating, ts FROM ratings"

MOVIES_CSV_ROUNDTRIP_SQL = "SELECT item_id, title, genres FROM movies"

RATINGS_PERCENT_RANK_SQL = """
SELECT user_id, item_id, rating, ts, percent_rank() OVER (ORDER BY ts ASC NULLS FIRST) AS pr FROM ratings
"""

# Common table expressions: every rating once per fraction as `s`, flagged train or test, with
# "usable" rows (film and rating present).
SPLIT_CTE = f"""
ranked AS ({RATINGS_PERCENT_RANK_SQL}),
fractions(fraction) AS (VALUES (0.5::DOUBLE), (0.65::DOUBLE), (0.8::DOUBLE)),
s AS (SELECT f.fraction, r.user_id, r.item_id, r.rating, r.ts, r.pr <= f.fraction AS train,
             r.item_id IS NOT NULL AND r.rating IS NOT NULL AS usable
      FROM ranked r CROSS JOIN fractions f)
"""

RATINGS_TEMPORAL_SPLIT_SQL = f"""
WITH {SPLIT_CTE}
SELECT fraction, CASE WHEN train THEN 'train' ELSE 'test' END AS part, user_id, item_id, rating, ts FROM s
"""

_COLD = f"""
WITH {SPLIT_CTE},
tu AS (SELECT DISTINCT fraction, user_id FROM s WHERE train AND usable),
ti AS (SELECT DISTINCT fraction, item_id FROM s WHERE train AND usable),
flagged AS (
  SELECT s.*, tu.user_id IS NULL AS cold_user, ti.item_id IS NULL AS cold_item
  FROM s LEFT JOIN tu ON tu.fraction = s.fraction AND tu.user_id = s.user_id
         LEFT JOIN ti ON ti.fraction = s.fraction AND ti.item_id = s.item_id)
"""

SPLIT_SUMMARY_SQL = f"""
{_COLD}
SELECT fraction, max(CASE WHEN train THEN ts END) AS cutoff_ts,
       count(*) FILTER (WHERE train) AS n_train, count(*) FILTER (WHERE NOT train) AS n_test,
       count(DISTINCT user_id) FILTER (WHERE train) AS train_users,
       count(DISTINCT user_id) FILTER (WHERE NOT train) AS test_users,
       count(*) FILTER (WHERE NOT train AND usable AND cold_user) AS cold_users,
       count(*) FILTER (WHERE NOT train AND usable AND cold_item) AS cold_items
FROM flagged GROUP BY fraction
"""

SPLIT_COLD_START_ROWS_SQL = f"""
{_COLD}
SELECT fraction, user_id, item_id, rating, ts, cold_user, cold_item FROM flagged
WHERE NOT train AND usable AND (cold_user OR cold_item)
"""

ALS_SCORED_COVERAGE_SQL = f"""
{_COLD}
SELECT fraction, count(*) FILTER (WHERE NOT train AND usable) AS n_test,
       count(*) FILTER (WHERE NOT train AND usable AND NOT cold_user AND NOT cold_item) AS n_scored,
       count(*) FILTER (WHERE NOT train AND usable AND (cold_user OR cold_item)) AS n_cold
FROM flagged GROUP BY fraction
"""

ITEM_MEAN_BASELINE_METRICS_SQL = f"""
WITH {SPLIT_CTE},
means AS (SELECT fraction, item_id, avg(rating) AS pred FROM s WHERE train AND usable GROUP BY ALL),
tests AS (SELECT s.fraction, s.rating, m.pred FROM s LEFT JOIN means m USING (fraction, item_id)
          WHERE NOT s.train AND s.usable)
SELECT fraction, count(*) AS n_test, count(pred) AS n_scored,
       sqrt(avg((rating - pred) * (rating - pred))) AS rmse, avg((rating - pred) * (rating - pred)) AS mse,
       avg(abs(rating - pred)) AS mae
FROM tests GROUP BY fraction
"""

TOP_GENRES_BY_SPLIT_SQL = f"""
WITH {SPLIT_CTE},
counts AS (SELECT s.fraction, CASE WHEN train THEN 'train' ELSE 'test' END AS part, g.genre, count(*) AS n_ratings
           FROM s JOIN ({ITEM_GENRES_SQL}) g USING (item_id) WHERE s.rating >= 4.0 GROUP BY ALL),
top AS (SELECT *, row_number() OVER (PARTITION BY fraction, part ORDER BY n_ratings DESC, genre) AS rank FROM counts)
SELECT fraction, part, CAST(rank AS INTEGER) AS rank, genre, n_ratings FROM top WHERE rank <= 5
"""

FILMS_LIKED_TOGETHER_SQL = """
WITH liked AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE rating >= 4.0 AND item_id IS NOT NULL),
fans AS (SELECT item_id, count(*) AS n FROM liked GROUP BY item_id),
both_liked AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*) AS both_users
  FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL),
shares AS (
  SELECT p.*, both_users / (f.n + g.n - both_users) AS share
  FROM both_liked p JOIN fans f ON f.item_id = p.item_id JOIN fans g ON g.item_id = other_item_id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY share DESC, other_item_id) AS INTEGER) AS rank,
       other_item_id, both_users, share
FROM shares QUALIFY rank <= 10
"""

# The lists of most popular films only; the model's lists are learned.
POPULAR_RANKING_QUALITY_SQL = f"""
WITH {SPLIT_CTE},
train_rows AS (SELECT user_id, item_id FROM s WHERE fraction = 0.8 AND train AND usable),
targets AS (
  SELECT DISTINCT user_id, item_id FROM s WHERE fraction = 0.8 AND NOT train AND usable AND rating >= 4.0
    AND user_id IN (SELECT user_id FROM train_rows)
    AND (user_id, item_id) NOT IN (SELECT (user_id, item_id) FROM train_rows)),
popular AS (SELECT item_id, count(*) AS n FROM train_rows GROUP BY item_id),
listed AS (
  SELECT user_id, item_id FROM (SELECT DISTINCT user_id FROM targets) u CROSS JOIN popular p
  WHERE NOT EXISTS (SELECT 1 FROM train_rows t WHERE t.user_id = u.user_id AND t.item_id = p.item_id)
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, item_id) <= 10),
hits AS (
  SELECT t.user_id, count(l.item_id) AS n FROM targets t LEFT JOIN listed l USING (user_id, item_id) GROUP BY t.user_id)
SELECT count(*) AS n_users, avg(n / 10) AS popular_precision, avg((n > 0)::INTEGER) AS popular_hit_rate FROM hits
"""
