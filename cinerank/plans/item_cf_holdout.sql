-- Item-based hold-out predictions, written out as plain SQL over the tables
-- movie_ratings and holdout_pairs (runs in DuckDB). Used to check the DataFrame plan.
-- Centred values are scaled by the movie's rating count (c = rating * n - total), which
-- keeps the sums exact for half-step ratings; the scale cancels in the cosine.
WITH ranked AS (
    SELECT user_id, movie_id, rating,
           row_number() OVER (PARTITION BY user_id, movie_id
                              ORDER BY rated_at DESC, loaded_at DESC, rating DESC) AS rn
    FROM movie_ratings WHERE rating IS NOT NULL),
r AS (SELECT user_id, movie_id, rating FROM ranked WHERE rn = 1),
p AS (SELECT DISTINCT user_id, movie_id FROM holdout_pairs),
t AS (SELECT r.* FROM r WHERE EXISTS (
        SELECT 1 FROM p WHERE p.user_id = r.user_id AND p.movie_id = r.movie_id)),
train AS (SELECT r.* FROM r WHERE NOT EXISTS (
        SELECT 1 FROM p WHERE p.user_id = r.user_id AND p.movie_id = r.movie_id)),
st AS (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM train GROUP BY movie_id),
um AS (SELECT user_id, sum(rating) / count(*) AS m FROM train GROUP BY user_id),
im AS (SELECT movie_id, total / n AS m FROM st),
c AS (SELECT x.user_id, x.movie_id, x.rating * st.n - st.total AS c
      FROM train x JOIN st ON st.movie_id = x.movie_id),
ss AS (SELECT movie_id, sum(c * c) AS ss2 FROM c GROUP BY movie_id),
warm AS (SELECT t.user_id, t.movie_id FROM t
         WHERE t.user_id IN (SELECT user_id FROM um) AND t.movie_id IN (SELECT movie_id FROM im)),
cand AS (SELECT w.user_id, w.movie_id, x.movie_id AS nb, x.rating AS nr
         FROM warm w JOIN train x ON x.user_id = w.user_id AND x.movie_id <> w.movie_id),
pairs AS (SELECT DISTINCT least(movie_id, nb) AS a, greatest(movie_id, nb) AS b FROM cand),
dots AS (SELECT pairs.a, pairs.b, sum(ca.c * cb.c) AS dot2
         FROM pairs JOIN c ca ON ca.movie_id = pairs.a
         JOIN c cb ON cb.movie_id = pairs.b AND cb.user_id = ca.user_id
         GROUP BY pairs.a, pairs.b),
sim AS (SELECT pairs.a, pairs.b,
               CASE WHEN sa.ss2 = 0 OR sb.ss2 = 0 THEN NULL
                    ELSE greatest(-1.0::DOUBLE, least(1.0::DOUBLE,
                         coalesce(dots.dot2, 0.0::DOUBLE) / sqrt(sa.ss2 * sb.ss2))) END AS s
        FROM pairs JOIN ss sa ON sa.movie_id = pairs.a JOIN ss sb ON sb.movie_id = pairs.b
        LEFT JOIN dots ON dots.a = pairs.a AND dots.b = pairs.b),
wt AS (SELECT cand.*, CASE WHEN sim.s IS NULL THEN 0.000001::DOUBLE
                           ELSE sim.s * pow(abs(sim.s), 1.5::DOUBLE) END AS w
       FROM cand JOIN sim ON sim.a = least(cand.movie_id, cand.nb)
                         AND sim.b = greatest(cand.movie_id, cand.nb)),
top AS (SELECT * FROM (SELECT wt.*, row_number() OVER (PARTITION BY user_id, movie_id
                                                     ORDER BY w DESC, nb ASC) AS rk FROM wt)
        WHERE rk <= 20),
raw AS (SELECT user_id, movie_id, sum(nr * w) AS num, sum(abs(w)) AS den
        FROM top GROUP BY user_id, movie_id),
pred AS (
    SELECT t.user_id, t.movie_id, t.rating,
           CASE WHEN um.m IS NULL AND im.m IS NULL THEN 2.5::DOUBLE
                WHEN um.m IS NULL THEN im.m
                WHEN im.m IS NULL THEN um.m
                WHEN raw.den IS NULL OR raw.den = 0 THEN im.m
                WHEN raw.num / raw.den < 0 THEN im.m
                ELSE raw.num / raw.den END AS prediction,
           CASE WHEN um.m IS NULL AND im.m IS NULL THEN 'cold_both'
                WHEN um.m IS NULL THEN 'cold_user'
                WHEN im.m IS NULL THEN 'cold_item'
                WHEN raw.den IS NULL OR raw.den = 0 THEN 'no_signal'
                WHEN raw.num / raw.den < 0 THEN 'outlier'
                ELSE 'model' END AS source
    FROM t LEFT JOIN um ON um.user_id = t.user_id LEFT JOIN im ON im.movie_id = t.movie_id
    LEFT JOIN raw ON raw.user_id = t.user_id AND raw.movie_id = t.movie_id)
SELECT user_id, movie_id, rating, prediction, source, abs(rating - prediction) AS abs_error
FROM pred
