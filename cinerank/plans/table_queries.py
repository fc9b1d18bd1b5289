"""Ready-to-run jobs over a folder of rating tables.

Each function takes a session and the folder holding ``movie_ratings``,
``holdout_pairs``, ``movies`` and ``rating_uploads`` (``<name>.parquet``), reads the
tables with their declared types and returns the result as a DataFrame. Jobs whose
work includes writing files (prediction exports, merged tables, saved models) write them
to a fresh folder under the session's shared output root
(:func:`cinerank.session.fresh_output_dir`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expressions import DEFAULT_K, DEFAULT_RHO, ZERO_NORM_WEIGHT, amplify
from ..operators import evaluation as ev
from ..operators import profiles as pr
from ..operators import quality as qu
from ..operators import split as sp
from ..operators.als import factor_table, fit_als, index_ratings, load_factor_model, score_pairs
from ..operators.fallback import impute_cold_start, replace_outliers, unscored_pairs
from ..operators.fold_in import fold_in_users
from ..operators.neighbors import known_requests, weighted_prediction, with_weights
from ..operators.neighbors import top_k_neighbors as rank_neighbors
from ..operators.similarity import all_pair_similarities, dot_product_table
from ..session import freeze, fresh_output_dir
from ..sources import uploads as up
from ..sources.csv_files import write_predictions
from ..sources.tables import read_movies, read_pairs, read_ratings, read_uploads
from ..sources.versions import current_version, publish
from . import als_job, bias_job, blend_job, item_cf, ranking_job
from .holdout import HoldoutSplit, split_ratings

KEYS = ["user_id", "movie_id"]
ALS_SEED = 42


def _split(spark: SparkSession, tables: str, materialize: bool = True) -> HoldoutSplit:
    return split_ratings(read_ratings(spark, tables), read_pairs(spark, tables),
                         materialize=materialize)


# ---------------------------------------------------------------- ratings and the split

def dedupe_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """One current rating per (user, movie): latest rated_at, loaded_at, then rating."""
    return sp.current_ratings(read_ratings(spark, tables))


def holdout_truth(spark: SparkSession, tables: str) -> DataFrame:
    """The true rating of each requested pair that has one."""
    return _split(spark, tables, materialize=False).truth


def training_set(spark: SparkSession, tables: str) -> DataFrame:
    """Current ratings left after removing every requested pair."""
    return _split(spark, tables, materialize=False).train


def holdout_split_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Sizes of the split: ratings, pairs, truth, unrated pairs, train, known users/movies."""
    return sp.split_summary(sp.current_ratings(read_ratings(spark, tables)),
                            read_pairs(spark, tables))


def unrated_test_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Requested pairs with no rating, and whether their user and movie are rated at all."""
    rated = read_ratings(spark, tables).where(F.col("rating").isNotNull())
    return sp.unrated_pairs(rated, read_pairs(spark, tables))


def cold_start_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Each held-out rating classed warm, cold_user, cold_item or cold_both."""
    s = _split(spark, tables)
    return sp.cold_start_classes(s.truth, s.train)


# ---------------------------------------------------------------- profiles and means

def user_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Each training user's (movie_id, rating) list."""
    return pr.user_profiles(_split(spark, tables, materialize=False).train)


def item_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Each training movie's (user_id, rating) list."""
    return pr.item_profiles(_split(spark, tables, materialize=False).train)


def user_means(spark: SparkSession, tables: str) -> DataFrame:
    """Count and mean of each user's training ratings."""
    return pr.user_means(_split(spark, tables, materialize=False).train)


def item_means(spark: SparkSession, tables: str) -> DataFrame:
    """Count and mean of each movie's training ratings."""
    return pr.item_means(_split(spark, tables, materialize=False).train)


def center_by_item(spark: SparkSession, tables: str) -> DataFrame:
    """Training ratings minus their movie's training mean."""
    return pr.center_by_item(_split(spark, tables).train)


def item_norms(spark: SparkSession, tables: str) -> DataFrame:
    """Squared norm of each movie's centred rating vector over all raters."""
    return pr.item_norms(_split(spark, tables, materialize=False).train)


def zero_norm_items(spark: SparkSession, tables: str) -> DataFrame:
    """Movies whose training ratings are all equal."""
    return pr.zero_norm_items(_split(spark, tables, materialize=False).train)


# ---------------------------------------------------------------- similarity

def item_dot_products(spark: SparkSession, tables: str) -> DataFrame:
    """Dot products of centred ratings for every co-rated movie pair."""
    return dot_product_table(_split(spark, tables).train)


def item_similarity_all_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Similarity and weight of every co-rated pair, written for later scoring runs."""
    sims = all_pair_similarities(_split(spark, tables).train)
    path = fresh_output_dir(spark, "item_similarity")
    sims.write.parquet(path)
    return spark.read.parquet(path)


def similar_movies_top20(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """Per training movie, the k co-rated movies with the highest weight."""
    sims = all_pair_similarities(_split(spark, tables).train)
    ends = [F.struct(F.col(a).alias("movie_id"), F.col(b).alias("similar_movie_id"))
            for a, b in (("movie_id", "other_movie_id"), ("other_movie_id", "movie_id"))]
    both = sims.select(F.explode(F.array(*ends)).alias("p"), "similarity", "weight").select("p.*", "similarity", "weight")
    order = Window.partitionBy("movie_id").orderBy(F.col("weight").desc(),
                                                   F.col("similar_movie_id").asc())
    return (both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("movie_id", F.col("rank").cast("int").alias("rank"), "similar_movie_id",
                    "similarity", "weight"))


def _warm_candidates(spark: SparkSession, tables: str):
    s = _split(spark, tables)
    with_means, cands = item_cf.warm_candidates(s.train, s.truth.select(*KEYS))
    return s, with_means, cands


def item_similarity(spark: SparkSession, tables: str) -> DataFrame:
    """Similarity and weight of each (held-out movie, other movie of its user) pair."""
    _, _, cands = _warm_candidates(spark, tables)
    pairs = cands.select("movie_id", F.col("neighbor_id"), "similarity").distinct()
    return pairs.select("movie_id", "neighbor_id", "similarity",
                        amplify("similarity", DEFAULT_RHO, ZERO_NORM_WEIGHT).alias("weight"))


def candidate_neighbors(spark: SparkSession, tables: str) -> DataFrame:
    """Every other training movie of the user of each warm held-out rating, with weight."""
    _, _, cands = _warm_candidates(spark, tables)
    return with_weights(cands).select(*KEYS, "neighbor_id", "neighbor_rating", "weight")


def top_k_neighbors(spark: SparkSession, tables: str, k: int = DEFAULT_K) -> DataFrame:
    """The k highest-weight candidates per warm held-out rating, ranked."""
    _, _, cands = _warm_candidates(spark, tables)
    return top_k_neighbors_of(with_weights(cands), k)


def top_k_neighbors_of(weighted: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    return rank_neighbors(weighted, k).select(
        *KEYS, F.col("rank").cast("int").alias("rank"), "neighbor_id", "neighbor_rating", "weight")


def weighted_prediction_query(spark: SparkSession, tables: str) -> DataFrame:
    """Raw neighbourhood prediction with its numerator and denominator."""
    _, _, cands = _warm_candidates(spark, tables)
    return weighted_prediction(rank_neighbors(with_weights(cands)))


def replace_outliers_query(spark: SparkSession, tables: str) -> DataFrame:
    """Raw predictions with the coded outlier and no-signal rules."""
    s, _, cands = _warm_candidates(spark, tables)
    raw = weighted_prediction(rank_neighbors(with_weights(cands)))
    return replace_outliers(raw, freeze(pr.item_means(s.train)))


def impute_cold_start_query(spark: SparkSession, tables: str) -> DataFrame:
    """Mean predictions for held-out ratings with an unknown user or movie."""
    s = _split(spark, tables)
    return impute_cold_start(s.truth, pr.user_means(s.train), freeze(pr.item_means(s.train)))


# ---------------------------------------------------------------- item-based job

def item_cf_rows(spark: SparkSession, tables: str,
                 params: item_cf.ItemCFParams = item_cf.ItemCFParams()) -> DataFrame:
    return item_cf.holdout_rows(_split(spark, tables), params)


def item_cf_holdout_job(spark: SparkSession, tables: str) -> DataFrame:
    """The whole item-based job: predictions file, MSE/RMSE and histogram written to a
    fresh output folder; returns the scored held-out rows."""
    out = fresh_output_dir(spark, "item_cf_holdout")
    result = item_cf.read_and_run(spark, tables, tables, out)
    return result.rows


def item_cf_holdout_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """n, MSE and RMSE of the item-based job."""
    return ev.accuracy(item_cf_rows(spark, tables))


def item_cf_error_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Five-bucket absolute-error histogram of the item-based job."""
    return ev.error_histogram(item_cf_rows(spark, tables))


def item_cf_prediction_export(spark: SparkSession, tables: str) -> DataFrame:
    """The ordered predictions of the item-based job, written as CSV part files in order."""
    return write_predictions(freeze(item_cf_rows(spark, tables)),
                             fresh_output_dir(spark, "item_cf_predictions"))


def item_cf_range_rule_job(spark: SparkSession, tables: str) -> DataFrame:
    """Item-based job with the documented [0, 5] outlier rule."""
    return item_cf_rows(spark, tables, item_cf.ItemCFParams(lower=0.0, upper=5.0))


def item_cf_score_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Item-based prediction for every distinct requested pair, rated or not."""
    s = _split(spark, tables)
    return item_cf.predict(s.train, s.requests).select(*KEYS, "prediction", "source")


def prediction_source_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out predictions per route, all six routes present."""
    return ev.source_counts(item_cf_rows(spark, tables))


def rmse_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Error of the item-based job per route that occurs."""
    return ev.accuracy_by_source(item_cf_rows(spark, tables))


def approx_error_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of the item-based absolute errors."""
    return ev.error_quantiles(item_cf_rows(spark, tables))


def item_cf_neighbourhood_sweep(spark: SparkSession, tables: str,
                                ks=(5, 10, 20, 40), rhos=(1.0, 2.5)) -> DataFrame:
    """Hold-out RMSE over a grid of neighbourhood sizes and amplification exponents.

    Candidates and similarities are computed and shuffled once. Each exponent gets one ranking
    window over them, every k is a conditional sum over that ranking, and all cells of the grid
    are finished in one wide row per held-out rating and reduced by a single aggregate.
    """
    s, with_means, cands = _warm_candidates(spark, tables)
    ranked, aggs = cands, []
    for ri, rho in enumerate(rhos):
        weight = amplify("similarity", rho, ZERO_NORM_WEIGHT)
        order = Window.partitionBy(*KEYS).orderBy(weight.desc(), F.col("neighbor_id").asc())
        ranked = ranked.withColumn(f"rank_{ri}", F.row_number().over(order))
        for k in ks:
            inside = F.col(f"rank_{ri}") <= k
            aggs += [F.sum(F.when(inside, F.col("neighbor_rating") * weight)).alias(f"num_{ri}_{k}"),
                     F.sum(F.when(inside, F.abs(weight))).alias(f"den_{ri}_{k}")]
    wide = ranked.groupBy(*KEYS).agg(*aggs)
    rows = (s.truth.join(with_means.select(*KEYS, "user_mean", "item_mean"), KEYS)
            .join(wide, KEYS, "left"))
    warm = F.col("user_mean").isNotNull() & F.col("item_mean").isNotNull()
    cold_pred = (F.when(F.col("user_mean").isNull() & F.col("item_mean").isNotNull(),
                        F.col("item_mean"))
                 .when(F.col("user_mean").isNotNull() & F.col("item_mean").isNull(),
                       F.col("user_mean"))
                 .otherwise(F.lit(item_cf.ItemCFParams().default_rating)))
    cells, stack_parts = [], []
    for ri, rho in enumerate(rhos):
        for k in ks:
            raw = F.try_divide(F.col(f"num_{ri}_{k}"), F.col(f"den_{ri}_{k}"))
            model = warm & raw.isNotNull() & (raw >= 0)
            pred = (F.when(~warm, cold_pred).when(model, raw).otherwise(F.col("item_mean")))
            err = F.col("rating") - pred
            tag = f"{ri}_{k}"
            cells += [F.avg(err * err).alias(f"mse_{tag}"),
                      F.count(F.when(model, 1)).alias(f"model_{tag}")]
            stack_parts.append(f"{k}, {float(rho)}D, model_{tag}, sqrt(mse_{tag})")
    reduced = rows.agg(F.count(F.lit(1)).alias("n"), *cells)
    expr = (f"stack({len(stack_parts)}, {', '.join(stack_parts)}) "
            "as (k, rho, n_model, rmse)")
    return (reduced.selectExpr("n", expr)
            .select(F.col("k").cast("int").alias("k"), F.col("rho").cast("double").alias("rho"),
                    "n", F.col("n_model").cast("bigint").alias("n_model"), "rmse"))


def mean_imputation_holdout_job(spark: SparkSession, tables: str) -> DataFrame:
    """Baseline: every held-out rating predicted by means alone; MSE, RMSE and the histogram
    are written to a fresh output folder."""
    out = fresh_output_dir(spark, "mean_imputation_holdout")
    return als_job.run_mean_imputation_job(_split(spark, tables), out).rows


def rating_bias_holdout_job(spark: SparkSession, tables: str) -> DataFrame:
    """Baseline: every held-out rating from its user's and its movie's offset, learned together."""
    return bias_job.run_bias_job(_split(spark, tables), fresh_output_dir(spark, "rating_bias_holdout"))


# ---------------------------------------------------------------- data quality

def rating_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of the six kinds of problem rows in the ratings table."""
    return qu.quality_report(read_ratings(spark, tables), read_movies(spark, tables))


def orphan_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Rating rows whose movie is missing from the catalogue."""
    return qu.orphan_ratings(read_ratings(spark, tables), read_movies(spark, tables))


def movie_rating_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per catalogue movie: title, genres, number and mean of current ratings."""
    return qu.movie_summary(sp.current_ratings(read_ratings(spark, tables)),
                            read_movies(spark, tables))


def genre_top_movies(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best-rated movies of each genre, for users without ratings."""
    return qu.genre_top_movies(sp.current_ratings(read_ratings(spark, tables)),
                               read_movies(spark, tables))


def approx_raters_per_movie(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog estimate of distinct raters per movie."""
    return qu.approx_raters(read_ratings(spark, tables))


# ---------------------------------------------------------------- uploads

def _classified(spark: SparkSession, tables: str) -> DataFrame:
    return up.classify_lines(read_uploads(spark, tables))


def parse_rating_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """Valid upload lines as typed rows; lands them and the quarantine in a fresh folder."""
    classified = _classified(spark, tables)
    out = fresh_output_dir(spark, "uploads")
    up.parsed_uploads(classified).write.parquet(f"{out}/landing")
    up.quarantined_uploads(classified).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/landing")


def quarantine_rating_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """Invalid upload lines with the first failing check."""
    return up.quarantined_uploads(_classified(spark, tables))


def _new_ratings(spark: SparkSession, tables: str) -> DataFrame:
    return up.upload_ratings(up.parsed_uploads(_classified(spark, tables)))


def merged_ratings(spark: SparkSession, tables: str) -> DataFrame:
    return qu.merge_ratings(read_ratings(spark, tables), _new_ratings(spark, tables))


def merge_into_current(spark: SparkSession, tables: str, folder: str) -> DataFrame:
    """Upsert valid uploads into the ratings table kept in ``folder`` and publish the result as
    its current version. The first merge starts from ``movie_ratings``; repeating a merge
    changes no row."""
    old = current_version(spark, folder)
    old = read_ratings(spark, tables) if old is None else old
    return publish(qu.merge_ratings(old, _new_ratings(spark, tables)), folder)


def merge_rating_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert valid uploads into the ratings and publish them as a new versioned table."""
    return merge_into_current(spark, tables, fresh_output_dir(spark, "merged_ratings"))


def item_cf_holdout_on_merged(spark: SparkSession, tables: str) -> DataFrame:
    """Item-based job on the ratings merged with the uploads."""
    merged = merge_rating_uploads(spark, tables)
    out = fresh_output_dir(spark, "item_cf_on_merged")
    result = item_cf.run_holdout_job(merged, read_pairs(spark, tables), out,
                                     already_current=True)
    item_cf.write_reports(result, out)
    return result.rows


def als_holdout_on_merged(spark: SparkSession, tables: str) -> DataFrame:
    """Model-based job on the ratings merged with the uploads."""
    merged = merge_rating_uploads(spark, tables)
    out = fresh_output_dir(spark, "als_on_merged")
    result, _ = als_job.run_holdout_job(merged, read_pairs(spark, tables), out,
                                        als_job.ALSParams(seed=ALS_SEED), already_current=True)
    return result.rows


# ---------------------------------------------------------------- factor model

def _als_split_and_model(spark: SparkSession, tables: str, params=None):
    params = params or als_job.ALSParams(seed=ALS_SEED)
    s = _split(spark, tables)
    fm = fit_als(s.train, params.rank, params.max_iter, params.reg_param, params.seed)
    return s, fm


def als_fit_factors(spark: SparkSession, tables: str) -> DataFrame:
    """Fit ALS on the training ratings, save the model, return the factor table."""
    _, fm = _als_split_and_model(spark, tables)
    fm.save(fresh_output_dir(spark, "als_model"))
    return factor_table(fm)


def als_predict_known_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Factor scores of the held-out pairs whose user and movie both have factors."""
    s, fm = _als_split_and_model(spark, tables)
    return score_pairs(fm, s.truth)


def als_score_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Model-based prediction for every distinct requested pair, with mean fallbacks."""
    s, fm = _als_split_and_model(spark, tables)
    return als_job.predict_with_factors(fm, s.train, s.requests)


def als_unscored_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out ratings that the factor model cannot score: it has factors for every user and
    movie of the training set, so no model needs to be fitted to find them."""
    s = _split(spark, tables)
    return unscored_pairs(s.truth, known_requests(sp.query_pairs(s.truth), s.train))


def als_rows(spark: SparkSession, tables: str, params=None) -> DataFrame:
    s, fm = _als_split_and_model(spark, tables, params)
    rows, _ = als_job.holdout_rows(s, params or als_job.ALSParams(seed=ALS_SEED), fm)
    return rows


def als_holdout_job(spark: SparkSession, tables: str) -> DataFrame:
    """The whole model-based job with its prediction file and reports."""
    out = fresh_output_dir(spark, "als_holdout")
    result, _ = als_job.run_holdout_job(read_ratings(spark, tables), read_pairs(spark, tables),
                                        out, als_job.ALSParams(seed=ALS_SEED))
    item_cf.write_reports(result, out)
    return result.rows


def als_holdout_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """n, MSE and RMSE of the model-based job."""
    return ev.accuracy(als_rows(spark, tables))


def als_error_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Five-bucket absolute-error histogram of the model-based job."""
    return ev.error_histogram(als_rows(spark, tables))


def als_prediction_export(spark: SparkSession, tables: str) -> DataFrame:
    """The ordered predictions of the model-based job, written as CSV part files in order."""
    return write_predictions(freeze(als_rows(spark, tables)),
                             fresh_output_dir(spark, "als_predictions"))


def als_range_rule_job(spark: SparkSession, tables: str) -> DataFrame:
    """Model-based job with factor scores outside [0, 5] replaced by the movie mean."""
    return als_rows(spark, tables, als_job.ALSParams(seed=ALS_SEED, lower=0.0, upper=5.0))


def als_rank_sweep(spark: SparkSession, tables: str, ranks=(5, 10, 20),
                   reg_params=(0.01, 0.06, 0.3)) -> DataFrame:
    """Hold-out RMSE of ALS over a grid of ranks and regularisation values.

    Ids are mapped and means attached once for all fits.
    """
    s = _split(spark, tables)
    indexed, with_means = index_ratings(s.train), freeze(als_job.requests_with_means(s.train, s.truth))
    outs = []
    for rank in ranks:
        for reg in reg_params:
            params = als_job.ALSParams(rank=rank, reg_param=reg, seed=ALS_SEED)
            fm = fit_als(indexed, params.rank, params.max_iter, params.reg_param, params.seed)
            rows, _ = als_job.holdout_rows(s, params, fm, with_means)
            outs.append(rows.agg(
                F.count(F.lit(1)).alias("n"),
                F.count(F.when(F.col("source") == "model", 1)).alias("n_model"),
                F.sqrt(F.avg(F.col("abs_error") * F.col("abs_error"))).alias("rmse"))
                .select(F.lit(rank).cast("int").alias("rank"), F.lit(float(reg)).alias("reg_param"),
                        "n", "n_model", "rmse"))
    result = outs[0]
    for extra in outs[1:]:
        result = result.unionByName(extra)
    return result


def model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Hold-out RMSE of the item-based job, ALS and mean imputation on the same ratings."""
    s = _split(spark, tables)
    rows = {
        "item_cf": item_cf.holdout_rows(s),
        "als": als_job.holdout_rows(s, als_job.ALSParams(seed=ALS_SEED))[0],
        "mean_imputation": als_job.mean_imputation_rows(s),
    }
    out = None
    for method, r in rows.items():
        one = ev.accuracy(r).select(F.lit(method).alias("method"), "n", "rmse")
        out = one if out is None else out.unionByName(one)
    return out


def als_recommend_top10(spark: SparkSession, tables: str) -> DataFrame:
    """Top 10 unrated movies per user by factor score, fitted on all current ratings."""
    current = sp.current_ratings(read_ratings(spark, tables))
    current = freeze(current.select(*KEYS, "rating"))
    fm = fit_als(current, seed=ALS_SEED)
    return als_job.recommend_unrated(fm, current, 10)


def als_fold_in_users(spark: SparkSession, tables: str) -> DataFrame:
    """Factors of all movies, and of users who appear in uploads only, without a new fit.

    The model is fitted on the ratings table and saved before uploads are read. New users get
    their factors from the saved movie factors, which uploads never change.
    """
    current = freeze(sp.current_ratings(read_ratings(spark, tables)).select(*KEYS, "rating"))
    path = fresh_output_dir(spark, "als_model")
    fit_als(current, seed=ALS_SEED).save(path)
    movies = freeze(load_factor_model(spark, path).movie_factors())
    new = merge_rating_uploads(spark, tables).join(current.select("user_id").distinct(), "user_id", "left_anti")
    users = fold_in_users(new, movies)
    return (movies.select(F.lit("movie").alias("side"), F.col("movie_id").alias("id"), "features")
            .unionByName(users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "features")))


def blend_holdout_job(spark: SparkSession, tables: str) -> DataFrame:
    """Both models blended over the held-out ratings, with a prediction file and the error of each."""
    return blend_job.run_blend_job(_split(spark, tables), fresh_output_dir(spark, "blend_holdout"), ALS_SEED)


def top10_ranking_holdout_job(spark: SparkSession, tables: str) -> DataFrame:
    """How well top-10 lists find held-out movies that users liked: factor model against popularity."""
    return ranking_job.rank_holdout(*_als_split_and_model(spark, tables))


def als_k_fold_rmse(spark: SparkSession, tables: str, folds: int = 3) -> DataFrame:
    """Cross-validated ALS RMSE: ratings dealt into folds by a hash of the key; each fold
    is held out once, with mean fallbacks for its cold starts."""
    current = freeze(sp.current_ratings(read_ratings(spark, tables)).select(*KEYS, "rating")
                     .withColumn("fold", F.pmod(F.xxhash64("user_id", "movie_id", F.lit(ALS_SEED)),
                                                F.lit(folds)).cast("int")))
    outs = []
    for f in range(folds):
        test = current.where(F.col("fold") == f).select(*KEYS, "rating")
        train = current.where(F.col("fold") != f).select(*KEYS, "rating")
        s = HoldoutSplit(current=current, requests=test.select(*KEYS), truth=test, train=train)
        rows, _ = als_job.holdout_rows(s, als_job.ALSParams(seed=ALS_SEED))
        outs.append(rows.agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("source") == "model", 1)).alias("n_model"),
            F.sqrt(F.avg(F.col("abs_error") * F.col("abs_error"))).alias("rmse"))
            .select(F.lit(f).cast("int").alias("fold"), "n", "n_model", "rmse"))
    result = outs[0]
    for extra in outs[1:]:
        result = result.unionByName(extra)
    return result


# ---------------------------------------------------------------- incremental refresh

def incremental_prediction_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Predictions for every requested pair after the uploads merge, recomputing only the
    requests whose movie, user or neighbour movies changed.

    The predictions of the ratings before the merge stand for the stored output of the
    previous run; they are computed and written first, then refreshed.
    """
    from .incremental import refresh_predictions
    pairs = read_pairs(spark, tables)
    before = freeze(sp.current_ratings(read_ratings(spark, tables)))
    after = freeze(merged_ratings(spark, tables))
    requests = sp.request_pairs(pairs)
    path = fresh_output_dir(spark, "item_cf_predictions_before")
    (item_cf.predict(sp.training_set(before, requests), requests)
     .select(*KEYS, "prediction", "source").write.parquet(path))
    return refresh_predictions(spark.read.parquet(path), before, after, pairs)
