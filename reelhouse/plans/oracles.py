"""Reference SQL (DuckDB dialect) stating what some review-side queries return.

Each constant runs over views named after the raw tables and is compared
with its query in the tests. Logs need an XML parser, which this dialect
lacks, so only queries over reviews, labels and log ids have one.
"""

# Tokens contain 'good': split the lower-cased text, trailing whitespace removed,
# at space, tab, line feed, vertical tab, form feed and carriage return.
_POSITIVE = """CASE WHEN review_str IS NOT NULL AND list_contains(string_split_regex(
    regexp_replace(lower(review_str), '[ \\t\\n\\x0B\\f\\r]+$', ''), '[ \\t\\n\\x0B\\f\\r]'), 'good')
    THEN 1 ELSE 0 END"""

_CURRENT = f"""cur AS (
  SELECT id_review, arg_max_null(cid, arrived_at) AS cid, arg_max_null(batch_date, arrived_at) AS batch_date,
         arg_max_null(review_str, arrived_at) AS review_str, max(arrived_at) AS arrived_at
  FROM movie_reviews WHERE id_review IS NOT NULL GROUP BY id_review
), scored AS (SELECT *, {_POSITIVE} AS positive_review FROM cur)"""

SCORE_REVIEWS_SQL = f"""
SELECT cid AS user_id, {_POSITIVE} AS positive_review, id_review AS review_id FROM movie_reviews
"""

USER_REVIEW_STATS_SQL = f"""
WITH {_CURRENT}
SELECT cid AS user_id, count(*) AS reviews, sum(positive_review)::BIGINT AS positives,
       min(batch_date) AS first_batch_date, max(batch_date) AS last_batch_date
FROM scored WHERE cid IS NOT NULL GROUP BY cid
"""

TOP_REVIEWERS_SQL = f"""
WITH {_CURRENT}, stats AS (
  SELECT cid AS user_id, count(*) AS reviews, sum(positive_review)::BIGINT AS positives
  FROM scored WHERE cid IS NOT NULL GROUP BY cid)
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, user_id) AS INTEGER) AS rank, user_id, reviews, positives
FROM stats ORDER BY reviews DESC, user_id LIMIT 10
"""

HOT_USER_SHARE_SQL = f"""
WITH {_CURRENT}, stats AS (
  SELECT cid AS user_id, count(*) AS reviews, sum(positive_review) AS positives
  FROM scored WHERE cid IS NOT NULL GROUP BY cid),
totals AS (SELECT sum(reviews) AS r, sum(positives) AS p FROM stats)
SELECT user_id, reviews, reviews / r AS review_share, CASE WHEN p > 0 THEN positives / p END AS positive_share_of_all
FROM stats, totals WHERE reviews >= 0.01 * r
"""

DUPLICATE_VERSIONS_SQL = f"""
WITH rows AS (SELECT id_review, arrived_at, {_POSITIVE} AS score FROM movie_reviews WHERE id_review IS NOT NULL)
SELECT id_review, count(*) AS deliveries, count(DISTINCT arrived_at) AS versions,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       arg_min_null(score, arrived_at) <> arg_max_null(score, arrived_at) AS score_changed
FROM rows GROUP BY id_review HAVING count(*) > 1
"""

REVIEW_QUALITY_BY_BATCH_SQL = """
WITH firsts AS (SELECT id_review, min(arrived_at) AS first_at FROM movie_reviews
                WHERE id_review IS NOT NULL GROUP BY id_review),
distinct_rows AS (SELECT batch_date, count(*) AS n FROM (SELECT DISTINCT * FROM movie_reviews) GROUP BY batch_date)
SELECT m.batch_date, count(*) AS rows, count(*) FILTER (WHERE m.id_review IS NULL) AS null_id,
       count(*) FILTER (WHERE m.cid IS NULL) AS null_user,
       count(*) FILTER (WHERE m.review_str IS NULL OR regexp_full_match(m.review_str, '[ \\t\\n\\x0B\\f\\r]*'))
         AS blank_text,
       count(*) - any_value(d.n) AS repeats,
       count(*) FILTER (WHERE m.arrived_at > f.first_at) AS corrections
FROM movie_reviews m LEFT JOIN firsts f USING (id_review) JOIN distinct_rows d USING (batch_date)
GROUP BY m.batch_date
"""

REVIEWS_WITHOUT_LOGS_SQL = """
SELECT id_review, arg_max_null(cid, arrived_at) AS user_id, arg_max_null(batch_date, arrived_at) AS batch_date,
       max(arrived_at) AS arrived_at
FROM movie_reviews WHERE id_review IS NOT NULL
  AND id_review NOT IN (SELECT id_review FROM review_logs WHERE id_review IS NOT NULL)
GROUP BY id_review
"""

LOGS_WITHOUT_REVIEWS_SQL = """
SELECT id_review, count(*) AS log_rows, min(batch_date) AS first_batch_date, max(batch_date) AS last_batch_date
FROM review_logs WHERE id_review IS NOT NULL
  AND id_review NOT IN (SELECT id_review FROM movie_reviews WHERE id_review IS NOT NULL)
GROUP BY id_review
"""

RETAIN_RECENT_BATCHES_SQL = """
SELECT * FROM movie_reviews WHERE batch_date + INTERVAL 90 DAY > DATE '2023-12-31'
"""

_LABELS = """votes AS (SELECT DISTINCT id_review, annotator, sentiment FROM review_labels),
labels AS (SELECT id_review, CASE WHEN sum(sentiment) * 2 > count(*) THEN 1 ELSE 0 END AS label
           FROM votes GROUP BY id_review HAVING sum(sentiment) * 2 <> count(*))"""

KEYWORD_RULE_EVALUATION_SQL = f"""
WITH {_CURRENT}, {_LABELS},
pairs AS (SELECT label, positive_review AS predicted FROM labels JOIN scored USING (id_review)),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE predicted = 1 AND label = 1) AS tp,
             count(*) FILTER (WHERE predicted = 1 AND label = 0) AS fp,
             count(*) FILTER (WHERE predicted = 0 AND label = 0) AS tn,
             count(*) FILTER (WHERE predicted = 0 AND label = 1) AS fn FROM pairs)
SELECT n AS labelled_reviews, tp AS true_pos, fp AS false_pos, tn AS true_neg, fn AS false_neg,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN n > 0 THEN (tp + tn) / n END AS accuracy
FROM c
"""

LABEL_AGREEMENT_SQL = """
WITH votes AS (SELECT DISTINCT id_review, annotator, sentiment FROM review_labels),
pairs AS (SELECT a.annotator AS annotator_a, b.annotator AS annotator_b, a.id_review,
                 bool_and(a.sentiment = b.sentiment) AS same
          FROM votes a JOIN votes b ON a.id_review = b.id_review AND a.annotator < b.annotator
          GROUP BY ALL)
SELECT annotator_a, annotator_b, count(*) AS shared, count(*) FILTER (WHERE same) AS agreed,
       count(*) FILTER (WHERE same) / count(*) AS agreement
FROM pairs GROUP BY annotator_a, annotator_b
"""

BY_QUERY = {
    "score_reviews": SCORE_REVIEWS_SQL,
    "user_review_stats": USER_REVIEW_STATS_SQL,
    "top_reviewers": TOP_REVIEWERS_SQL,
    "hot_user_share": HOT_USER_SHARE_SQL,
    "duplicate_versions": DUPLICATE_VERSIONS_SQL,
    "review_quality_by_batch": REVIEW_QUALITY_BY_BATCH_SQL,
    "reviews_without_logs": REVIEWS_WITHOUT_LOGS_SQL,
    "logs_without_reviews": LOGS_WITHOUT_REVIEWS_SQL,
    "retain_recent_batches": RETAIN_RECENT_BATCHES_SQL,
}
