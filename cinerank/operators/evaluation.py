"""Hold-out evaluation: errors, MSE/RMSE, the five-bucket histogram and breakdowns.

Every report is one aggregate pass; fixed row sets (buckets, sources) come from
conditional counts unpivoted with ``stack``, so empty categories still report 0 and
nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import BUCKET_LABELS, SOURCES, bucket_order, round6

KEYS = ["user_id", "movie_id"]


def prediction_errors(truth: DataFrame, predictions: DataFrame) -> DataFrame:
    """Truth joined with predictions: user_id, movie_id, rating, prediction, source,
    abs_error."""
    pred_cols = [c for c in ("prediction", "source") if c in predictions.columns]
    joined = truth.select(*KEYS, "rating").join(predictions.select(*KEYS, *pred_cols), KEYS)
    return joined.withColumn("abs_error", F.abs(F.col("rating") - F.col("prediction")))


def accuracy(scored: DataFrame) -> DataFrame:
    """One row: n, mse, rmse over ``abs_error`` (NULL mse and rmse when n is 0)."""
    e = F.col("abs_error")
    return (scored.agg(F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"))
            .withColumn("rmse", F.sqrt("mse")))


def _stack(counts: DataFrame, labels: list[str], key_name: str, with_order: bool) -> DataFrame:
    parts = []
    for i, label in enumerate(labels):
        quoted = label.replace("'", "\\'")
        parts.append(f"{i + 1}, '{quoted}', c{i}" if with_order else f"'{quoted}', c{i}")
    names = f"bucket_order, {key_name}, n" if with_order else f"{key_name}, n"
    expr = f"stack({len(labels)}, {', '.join(parts)}) as ({names})"
    out = counts.selectExpr(expr)
    if with_order:
        out = out.withColumn("bucket_order", F.col("bucket_order").cast("int"))
    return out


def error_histogram(scored: DataFrame) -> DataFrame:
    """Counts of |rating - round6(prediction)| in five buckets; always five rows."""
    b = bucket_order(F.abs(F.col("rating") - round6(F.col("prediction"))))
    counts = scored.agg(*[F.count(F.when(b == i + 1, 1)).alias(f"c{i}")
                          for i in range(len(BUCKET_LABELS))])
    return _stack(counts, BUCKET_LABELS, "bucket", with_order=True)


def source_counts(scored: DataFrame) -> DataFrame:
    """Rows per prediction route, all six routes always present."""
    s = F.col("source")
    counts = scored.agg(*[F.count(F.when(s == name, 1)).alias(f"c{i}")
                          for i, name in enumerate(SOURCES)])
    return _stack(counts, SOURCES, "source", with_order=False)


def accuracy_by_source(scored: DataFrame) -> DataFrame:
    """n, mse, rmse and mean absolute error per route that occurs."""
    e = F.col("abs_error")
    return (scored.groupBy("source")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"),
                 F.avg(e).alias("mean_abs_error"))
            .select("source", "n", "mse", F.sqrt("mse").alias("rmse"), "mean_abs_error"))


def error_quantiles(scored: DataFrame, quantiles=(0.5, 0.9, 0.99),
                    accuracy_param: int = 10000) -> DataFrame:
    """Approximate quantiles of ``abs_error`` with ``percentile_approx``: one pass with a
    mergeable sketch, rank error at most ``1 / accuracy_param`` of n."""
    qs = [float(q) for q in quantiles]
    approx = scored.agg(F.percentile_approx("abs_error", qs, accuracy_param).alias("v"))
    exploded = approx.select(F.posexplode(F.coalesce(F.col("v"), F.array(*[
        F.lit(None).cast("double") for _ in qs]))).alias("i", "abs_error"))
    q_arr = F.array(*[F.lit(q) for q in qs])
    return exploded.select(F.element_at(q_arr, F.col("i") + 1).alias("q"), "abs_error")
