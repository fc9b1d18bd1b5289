"""Plain-SQL statements of the table queries, over views named after the tables.

They run in DuckDB and serve as an independent statement of what the DataFrame plans
compute; the tests compare the two. Queries whose results are learned (ALS) or
approximate have no statement here.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Item-based hold-out rows: user_id, movie_id, rating, prediction, source, abs_error.
ITEM_CF_HOLDOUT_SQL = (_HERE / "item_cf_holdout.sql").read_text()

# Current ratings (one per key), requested pairs, truth and train as common table
# expressions shared by the statements below.
SPLIT_CTES = """
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY rated_at DESC, loaded_at DESC, rating DESC) AS rn
    FROM movie_ratings WHERE rating IS NOT NULL),
r AS (SELECT user_id, movie_id, rating, rated_at, loaded_at FROM ranked WHERE rn = 1),
p AS (SELECT DISTINCT user_id, movie_id FROM holdout_pairs),
t AS (SELECT r.user_id, r.movie_id, r.rating FROM r WHERE EXISTS (
        SELECT 1 FROM p WHERE p.user_id = r.user_id AND p.movie_id = r.movie_id)),
train AS (SELECT r.user_id, r.movie_id, r.rating FROM r WHERE NOT EXISTS (
        SELECT 1 FROM p WHERE p.user_id = r.user_id AND p.movie_id = r.movie_id)),
st AS (SELECT movie_id, count(*) AS n, sum(rating) AS total, min(rating) AS lo,
              max(rating) AS hi FROM train GROUP BY movie_id),
ust AS (SELECT user_id, count(*) AS n, sum(rating) AS total FROM train GROUP BY user_id),
c AS (SELECT x.user_id, x.movie_id, x.rating * st.n - st.total AS c, st.n
      FROM train x JOIN st ON st.movie_id = x.movie_id),
ss AS (SELECT movie_id, sum(c * c) AS ss2 FROM c GROUP BY movie_id)
"""


def _with(body: str, extra: str = "") -> str:
    return "WITH " + SPLIT_CTES + (f", {extra}" if extra else "") + "\n" + body


DEDUPE_RATINGS_SQL = _with("SELECT user_id, movie_id, rating, rated_at, loaded_at FROM r")

HOLDOUT_TRUTH_SQL = _with("SELECT user_id, movie_id, rating FROM t")

TRAINING_SET_SQL = _with("SELECT user_id, movie_id, rating FROM train")

HOLDOUT_SPLIT_SUMMARY_SQL = _with("""
SELECT (SELECT count(*) FROM r) AS n_ratings, (SELECT count(*) FROM p) AS n_pairs,
       (SELECT count(*) FROM t) AS n_truth,
       (SELECT count(*) FROM p) - (SELECT count(*) FROM t) AS n_unrated_pairs,
       (SELECT count(*) FROM train) AS n_train,
       (SELECT count(DISTINCT user_id) FROM train) AS known_users,
       (SELECT count(DISTINCT movie_id) FROM train) AS known_movies""")

UNRATED_TEST_PAIRS_SQL = """
WITH rated AS (SELECT user_id, movie_id FROM movie_ratings WHERE rating IS NOT NULL),
p AS (SELECT DISTINCT user_id, movie_id FROM holdout_pairs)
SELECT p.user_id, p.movie_id,
       p.user_id IN (SELECT user_id FROM rated) AS user_rated,
       p.movie_id IN (SELECT movie_id FROM rated) AS movie_rated
FROM p WHERE NOT EXISTS (
    SELECT 1 FROM rated WHERE rated.user_id = p.user_id AND rated.movie_id = p.movie_id)"""

COLD_START_CLASSES_SQL = _with("""
SELECT t.user_id, t.movie_id, u.user_id IS NOT NULL AS user_known,
       m.movie_id IS NOT NULL AS movie_known,
       CASE WHEN u.user_id IS NOT NULL AND m.movie_id IS NOT NULL THEN 'warm'
            WHEN m.movie_id IS NOT NULL THEN 'cold_user'
            WHEN u.user_id IS NOT NULL THEN 'cold_item' ELSE 'cold_both' END AS class
FROM t LEFT JOIN ust u ON u.user_id = t.user_id LEFT JOIN st m ON m.movie_id = t.movie_id""")

USER_MEANS_SQL = _with("SELECT user_id, n AS n_ratings, total / n AS mean_rating FROM ust")

ITEM_MEANS_SQL = _with("SELECT movie_id, n AS n_ratings, total / n AS mean_rating FROM st")

CENTER_BY_ITEM_SQL = _with("""
SELECT x.user_id, x.movie_id, x.rating, (x.rating * st.n - st.total) / st.n AS centered
FROM train x JOIN st ON st.movie_id = x.movie_id""")

ITEM_NORMS_SQL = _with("""
SELECT st.movie_id, st.n AS n_ratings, CASE WHEN st.lo = st.hi THEN 0.0::DOUBLE
       ELSE ss.ss2 / (st.n * st.n) END AS ss
FROM st JOIN ss ON ss.movie_id = st.movie_id""")

ZERO_NORM_ITEMS_SQL = _with("SELECT movie_id, n AS n_ratings, lo AS rating FROM st WHERE lo = hi")

ITEM_DOT_PRODUCTS_SQL = _with("""
SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_common,
       sum(a.c * b.c) / (any_value(a.n) * any_value(b.n)) AS dot
FROM c a JOIN c b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY a.movie_id, b.movie_id""")

ITEM_SIMILARITY_ALL_PAIRS_SQL = _with("""
SELECT ma AS movie_id, mb AS other_movie_id, n_common, similarity,
       CASE WHEN similarity IS NULL THEN 0.000001::DOUBLE
            ELSE similarity * pow(abs(similarity), 1.5::DOUBLE) END AS weight
FROM s""", extra="""
d AS (SELECT a.movie_id AS ma, b.movie_id AS mb, count(*) AS n_common, sum(a.c * b.c) AS dot2
      FROM c a JOIN c b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
      GROUP BY a.movie_id, b.movie_id),
s AS (SELECT d.ma, d.mb, d.n_common,
             CASE WHEN sa.ss2 = 0 OR sb.ss2 = 0 THEN NULL
                  ELSE greatest(-1.0::DOUBLE, least(1.0::DOUBLE, d.dot2 / sqrt(sa.ss2 * sb.ss2)))
             END AS similarity
      FROM d JOIN ss sa ON sa.movie_id = d.ma JOIN ss sb ON sb.movie_id = d.mb)""")


def _over_item_cf(body: str, extra: str = "") -> str:
    more = f", {extra}" if extra else ""
    return f"WITH rows AS ({ITEM_CF_HOLDOUT_SQL}){more}\n{body}"


ITEM_CF_HOLDOUT_METRICS_SQL = _over_item_cf("""
SELECT count(*) AS n, avg(abs_error * abs_error) AS mse, sqrt(avg(abs_error * abs_error)) AS rmse
FROM rows""")

ITEM_CF_ERROR_HISTOGRAM_SQL = _over_item_cf("""
SELECT labels.bucket_order, labels.bucket, count(b.bucket_order) AS n
FROM labels LEFT JOIN b ON b.bucket_order = labels.bucket_order
GROUP BY labels.bucket_order, labels.bucket""", extra="""
b AS (SELECT CASE WHEN e < 1 THEN 1 WHEN e < 2 THEN 2 WHEN e < 3 THEN 3 WHEN e < 4 THEN 4
                  ELSE 5 END AS bucket_order
      FROM (SELECT abs(rating - round(prediction, 6)) AS e FROM rows) x),
labels AS (SELECT * FROM (VALUES (1, '>=0 and <1'), (2, '>=1 and <2'), (3, '>=2 and <3'),
                                 (4, '>=3 and <4'), (5, '>=4')) v(bucket_order, bucket))""")

ITEM_CF_PREDICTION_EXPORT_SQL = _over_item_cf("""
SELECT user_id AS "UserId", movie_id AS "MovieId", prediction AS "Pred_Rating" FROM rows
ORDER BY user_id, movie_id""")

PREDICTION_SOURCE_COUNTS_SQL = _over_item_cf("""
SELECT labels.source, count(rows.source) AS n
FROM labels LEFT JOIN rows ON rows.source = labels.source GROUP BY labels.source""", extra="""
labels AS (SELECT * FROM (VALUES ('model'), ('outlier'), ('no_signal'), ('cold_user'),
                                 ('cold_item'), ('cold_both')) v(source))""")

RMSE_BY_SOURCE_SQL = _over_item_cf("""
SELECT source, count(*) AS n, avg(abs_error * abs_error) AS mse,
       sqrt(avg(abs_error * abs_error)) AS rmse, avg(abs_error) AS mean_abs_error
FROM rows GROUP BY source""")

MEAN_IMPUTATION_SQL = _with("""
SELECT t.user_id, t.movie_id, t.rating,
       coalesce(m.total / m.n, u.total / u.n, 2.5::DOUBLE) AS prediction,
       CASE WHEN m.movie_id IS NOT NULL THEN 'item_mean'
            WHEN u.user_id IS NOT NULL THEN 'user_mean' ELSE 'default' END AS source,
       abs(t.rating - coalesce(m.total / m.n, u.total / u.n, 2.5::DOUBLE)) AS abs_error
FROM t LEFT JOIN st m ON m.movie_id = t.movie_id LEFT JOIN ust u ON u.user_id = t.user_id""")

IMPUTE_COLD_START_SQL = _with("""
SELECT t.user_id, t.movie_id,
       CASE WHEN u.user_id IS NULL AND m.movie_id IS NOT NULL THEN m.total / m.n
            WHEN u.user_id IS NOT NULL AND m.movie_id IS NULL THEN u.total / u.n
            ELSE 2.5::DOUBLE END AS prediction,
       CASE WHEN u.user_id IS NULL AND m.movie_id IS NOT NULL THEN 'cold_user'
            WHEN u.user_id IS NOT NULL AND m.movie_id IS NULL THEN 'cold_item'
            ELSE 'cold_both' END AS source
FROM t LEFT JOIN ust u ON u.user_id = t.user_id LEFT JOIN st m ON m.movie_id = t.movie_id
WHERE u.user_id IS NULL OR m.movie_id IS NULL""")

RATING_QUALITY_REPORT_SQL = """
SELECT 'null_rating' AS issue, count(*) FILTER (WHERE rating IS NULL) AS n FROM movie_ratings
UNION ALL SELECT 'out_of_range', count(*) FILTER (WHERE rating < 0 OR rating > 5) FROM movie_ratings
UNION ALL SELECT 'off_step', count(*) FILTER (WHERE rating >= 0 AND rating <= 5
                                               AND rating * 2 <> floor(rating * 2))
          FROM movie_ratings
UNION ALL SELECT 'exact_repeat', (SELECT count(*) FROM movie_ratings)
                                 - (SELECT count(*) FROM (SELECT DISTINCT * FROM movie_ratings))
UNION ALL SELECT 'key_conflict', count(*) FROM (
          SELECT user_id, movie_id FROM movie_ratings GROUP BY user_id, movie_id
          HAVING count(DISTINCT rating) >= 2)
UNION ALL SELECT 'orphan_movie', count(*) FROM movie_ratings
          WHERE movie_id NOT IN (SELECT movie_id FROM movies)"""

ORPHAN_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at, loaded_at FROM movie_ratings
WHERE movie_id NOT IN (SELECT movie_id FROM movies)"""

MOVIE_RATING_SUMMARY_SQL = _with("""
SELECT m.movie_id, m.title, m.genres, count(r.movie_id) AS n_ratings, avg(r.rating) AS mean_rating
FROM movies m LEFT JOIN r ON r.movie_id = m.movie_id GROUP BY m.movie_id, m.title, m.genres""")



# The item-based statement up to its final SELECT, so the intermediate steps (cand, wt,
# top, raw, pred) can be queried on their own.
_ITEM_CF_FINAL = ("SELECT user_id, movie_id, rating, prediction, source, "
                  "abs(rating - prediction) AS abs_error\nFROM pred")
ITEM_CF_CTES = ITEM_CF_HOLDOUT_SQL[:ITEM_CF_HOLDOUT_SQL.rindex(_ITEM_CF_FINAL)]


def _replace_once(text: str, old: str, new: str) -> str:
    if text.count(old) < 1:
        raise ValueError(f"statement fragment not found: {old!r}")
    return text.replace(old, new)


CANDIDATE_NEIGHBORS_SQL = ITEM_CF_CTES + """SELECT user_id, movie_id, nb AS neighbor_id,
       nr AS neighbor_rating, w AS weight FROM wt"""

TOP_K_NEIGHBORS_SQL = ITEM_CF_CTES + """SELECT user_id, movie_id, rk::INT AS rank, nb AS neighbor_id,
       nr AS neighbor_rating, w AS weight FROM top"""

WEIGHTED_PREDICTION_SQL = ITEM_CF_CTES + """SELECT user_id, movie_id, count(*)::INT AS n_neighbors,
       sum(nr * w) AS numerator, sum(abs(w)) AS denominator,
       CASE WHEN sum(abs(w)) = 0 THEN NULL ELSE sum(nr * w) / sum(abs(w)) END AS raw_prediction
FROM top GROUP BY user_id, movie_id"""

REPLACE_OUTLIERS_SQL = ITEM_CF_CTES + """SELECT raw.user_id, raw.movie_id,
       CASE WHEN raw.den = 0 THEN NULL ELSE raw.num / raw.den END AS raw_prediction,
       im.m AS item_mean,
       CASE WHEN raw.den = 0 OR raw.num / raw.den < 0 THEN im.m ELSE raw.num / raw.den END
           AS prediction,
       CASE WHEN raw.den = 0 THEN 'no_signal' WHEN raw.num / raw.den < 0 THEN 'outlier'
            ELSE 'model' END AS source
FROM raw JOIN im ON im.movie_id = raw.movie_id"""

ITEM_SIMILARITY_SQL = ITEM_CF_CTES + """SELECT DISTINCT movie_id, nb AS neighbor_id,
       sim.s AS similarity, w AS weight
FROM wt JOIN sim ON sim.a = least(wt.movie_id, wt.nb) AND sim.b = greatest(wt.movie_id, wt.nb)"""

ITEM_CF_RANGE_RULE_SQL = _replace_once(
    ITEM_CF_HOLDOUT_SQL, "WHEN raw.num / raw.den < 0 THEN",
    "WHEN raw.num / raw.den < 0 OR round(raw.num / raw.den, 6) > 5 THEN")

ITEM_CF_SCORE_PAIRS_SQL = _replace_once(_replace_once(_replace_once(
    ITEM_CF_CTES,
    "warm AS (SELECT t.user_id, t.movie_id FROM t\n", "warm AS (SELECT t.user_id, t.movie_id FROM p t\n"),
    "    SELECT t.user_id, t.movie_id, t.rating,\n",
    "    SELECT t.user_id, t.movie_id, NULL::DOUBLE AS rating,\n"),
    "    FROM t LEFT JOIN um ON um.user_id = t.user_id",
    "    FROM p t LEFT JOIN um ON um.user_id = t.user_id") + \
    "SELECT user_id, movie_id, prediction, source FROM pred"

SIMILAR_MOVIES_TOP20_SQL = f"""
WITH s AS ({ITEM_SIMILARITY_ALL_PAIRS_SQL}),
both_ways AS (SELECT movie_id, other_movie_id AS similar_movie_id, similarity, weight FROM s
              UNION ALL
              SELECT other_movie_id, movie_id, similarity, weight FROM s),
ranked AS (SELECT *, row_number() OVER (PARTITION BY movie_id
                                        ORDER BY weight DESC, similar_movie_id) AS rk
           FROM both_ways)
SELECT movie_id, rk::INT AS rank, similar_movie_id, similarity, weight FROM ranked WHERE rk <= 20"""

# Upload lines: normalised fields, the file's header, and the checks in order.
_BOM = chr(0xFEFF)
UPLOAD_CLASSES_CTES = f"""
WITH l AS (
    SELECT line_id, file_name, line_no, line, arrived_at,
           regexp_replace(regexp_replace(line, '\\r$', ''), '^{_BOM}', '') AS s
    FROM rating_uploads),
f AS (
    SELECT l.*, list_transform(
               list_transform(string_split(s, ','), lambda x: regexp_replace(x, '^[ \\t]+|[ \\t]+$', '', 'g')),
               lambda y: CASE WHEN length(y) >= 2 AND starts_with(y, '"') AND ends_with(y, '"')
                         THEN substring(y, 2, length(y) - 2) ELSE y END) AS fields
    FROM l),
h AS (SELECT file_name, fields AS header FROM f WHERE line_no = 1),
c AS (
    SELECT f.*,
           regexp_replace(s, '[ \\t]', '', 'g') = '' OR (h.header IS NOT NULL AND f.fields = h.header)
               AS dropped,
           len(fields) >= 4 AS enough,
           coalesce(regexp_full_match(fields[1], '[0-9]+') AND try_cast(fields[1] AS BIGINT) IS NOT NULL
                    AND regexp_full_match(fields[2], '[0-9]+')
                    AND try_cast(fields[2] AS BIGINT) IS NOT NULL, false) AS id_ok,
           coalesce(regexp_full_match(fields[3], '[+-]?[0-9]+(\\.[0-9]+)?')
                    AND try_cast(fields[3] AS DOUBLE) BETWEEN 0 AND 5, false) AS rating_ok,
           coalesce(regexp_full_match(fields[4], '[0-9]+')
                    AND try_cast(fields[4] AS BIGINT) <= 9223372036854, false) AS ts_ok
    FROM f LEFT JOIN h ON h.file_name = f.file_name)
"""

PARSE_RATING_UPLOADS_SQL = UPLOAD_CLASSES_CTES + """
SELECT line_id, file_name, line_no, fields[1]::BIGINT AS user_id, fields[2]::BIGINT AS movie_id,
       fields[3]::DOUBLE AS rating, to_timestamp(fields[4]::BIGINT) AS rated_at, arrived_at
FROM c WHERE NOT dropped AND enough AND id_ok AND rating_ok AND ts_ok"""

QUARANTINE_RATING_UPLOADS_SQL = UPLOAD_CLASSES_CTES + """
SELECT line_id, file_name, line_no, line,
       CASE WHEN NOT enough THEN 'field_count' WHEN NOT id_ok THEN 'bad_id'
            WHEN NOT rating_ok THEN 'bad_rating' ELSE 'bad_timestamp' END AS reason
FROM c WHERE NOT dropped AND NOT (enough AND id_ok AND rating_ok AND ts_ok)"""

MERGE_RATING_UPLOADS_SQL = f"""
WITH parsed AS ({PARSE_RATING_UPLOADS_SQL}),
allrows AS (SELECT user_id, movie_id, rating, rated_at, loaded_at FROM movie_ratings
            WHERE rating IS NOT NULL
            UNION ALL
            SELECT user_id, movie_id, rating, rated_at, arrived_at FROM parsed),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                        ORDER BY rated_at DESC, loaded_at DESC, rating DESC) AS rn
           FROM allrows)
SELECT user_id, movie_id, rating, rated_at, loaded_at FROM ranked WHERE rn = 1"""

def statements() -> dict[str, str]:
    """Query name -> SQL statement."""
    return {
        "dedupe_ratings": DEDUPE_RATINGS_SQL,
        "holdout_truth": HOLDOUT_TRUTH_SQL,
        "training_set": TRAINING_SET_SQL,
        "holdout_split_summary": HOLDOUT_SPLIT_SUMMARY_SQL,
        "unrated_test_pairs": UNRATED_TEST_PAIRS_SQL,
        "cold_start_classes": COLD_START_CLASSES_SQL,
        "user_means": USER_MEANS_SQL,
        "item_means": ITEM_MEANS_SQL,
        "center_by_item": CENTER_BY_ITEM_SQL,
        "item_norms": ITEM_NORMS_SQL,
        "zero_norm_items": ZERO_NORM_ITEMS_SQL,
        "item_dot_products": ITEM_DOT_PRODUCTS_SQL,
        "item_similarity_all_pairs": ITEM_SIMILARITY_ALL_PAIRS_SQL,
        "item_cf_holdout_job": ITEM_CF_HOLDOUT_SQL,
        "item_cf_holdout_metrics": ITEM_CF_HOLDOUT_METRICS_SQL,
        "item_cf_error_histogram": ITEM_CF_ERROR_HISTOGRAM_SQL,
        "item_cf_prediction_export": ITEM_CF_PREDICTION_EXPORT_SQL,
        "prediction_source_counts": PREDICTION_SOURCE_COUNTS_SQL,
        "rmse_by_source": RMSE_BY_SOURCE_SQL,
        "mean_imputation_holdout_job": MEAN_IMPUTATION_SQL,
        "impute_cold_start": IMPUTE_COLD_START_SQL,
        "rating_quality_report": RATING_QUALITY_REPORT_SQL,
        "orphan_ratings": ORPHAN_RATINGS_SQL,
        "movie_rating_summary": MOVIE_RATING_SUMMARY_SQL,
        "candidate_neighbors": CANDIDATE_NEIGHBORS_SQL,
        "top_k_neighbors": TOP_K_NEIGHBORS_SQL,
        "weighted_prediction": WEIGHTED_PREDICTION_SQL,
        "replace_outliers": REPLACE_OUTLIERS_SQL,
        "item_similarity": ITEM_SIMILARITY_SQL,
        "item_cf_range_rule_job": ITEM_CF_RANGE_RULE_SQL,
        "item_cf_score_pairs": ITEM_CF_SCORE_PAIRS_SQL,
        "similar_movies_top20": SIMILAR_MOVIES_TOP20_SQL,
        "parse_rating_uploads": PARSE_RATING_UPLOADS_SQL,
        "quarantine_rating_uploads": QUARANTINE_RATING_UPLOADS_SQL,
        "merge_rating_uploads": MERGE_RATING_UPLOADS_SQL,
    }
