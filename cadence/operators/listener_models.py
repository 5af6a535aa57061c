"""One recommendation model per listener, fitted and applied for all listeners in one job.

MLlib estimators fit one model per call, so per-listener models are built
from grouped aggregates instead.  Each listener's labelled tracks (at most
twice the labelling parameter, so every group is small) give:

* z-score statistics (mean and population deviation per feature), kept with
  the model so candidates are scaled with the listener's training statistics;
* a Gaussian naive Bayes member: per class, the prior and the mean and
  variance of every z-scored feature;
* a nearest-centroid member: the class probability falls with the squared
  distance to each class mean (a softmax over negative distances).

The two members' class-1 probabilities are averaged (soft voting, class 1 only
above 0.5).  Fitting is one ``groupBy`` aggregation giving one parameter row per
listener; scoring is an equi-join of candidates to that row, with array
arithmetic in the JVM.  A listener whose labelled tracks hold a single class has no model.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.schemas import MODEL_FEATURES

VARIANCE_FLOOR = 1e-3


def _features(names: Sequence[str]) -> Column:
    return F.array(*[F.col(f).cast("double") for f in names])


def _zscore(x: Column, mean: Column, std: Column) -> Column:
    return F.zip_with(F.zip_with(x, mean, lambda v, m: v - m), std, lambda d, s: d / s)


def _sigmoid(t: Column) -> Column:
    bounded = F.least(F.greatest(t, F.lit(-700.0)), F.lit(700.0))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-bounded))


def fit(training: DataFrame, group: str, target: str = "popularity",
        features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Per-group model parameters, one row per group that has both classes.

    Columns: the group, ``mean`` and ``std`` (scaling), and per class c in
    {0, 1}: ``prior_c``, ``mu_c`` and ``var_c`` (arrays over the features).

    One aggregation per group computes everything: the overall mean and
    population deviation of each raw feature, and per class its row count,
    mean and population variance.  Z-scoring is affine, so the class
    statistics of the z-scores follow from the raw ones:
    ``mu_c = (mean_c - mean) / std`` and ``var_c = variance_c / std ** 2``.
    """
    rows = training.select(group, F.col(target).cast("int").alias("cls"), _features(features).alias("x"))
    n = len(features)

    def of_class(c: int, i: int) -> Column:
        return F.when(F.col("cls") == c, F.col("x")[i])

    per_group = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("cls").alias("low"), F.max("cls").alias("high"),
        F.array(*[F.avg(F.col("x")[i]) for i in range(n)]).alias("mean"),
        F.array(*[F.coalesce(F.nullif(F.stddev_pop(F.col("x")[i]), F.lit(0.0)), F.lit(1.0))
                  for i in range(n)]).alias("std"),
        *[F.count(F.when(F.col("cls") == c, F.lit(1))).alias(f"count_{c}") for c in (0, 1)],
        *[F.array(*[F.avg(of_class(c, i)) for i in range(n)]).alias(f"raw_mu_{c}") for c in (0, 1)],
        *[F.array(*[F.var_pop(of_class(c, i)) for i in range(n)]).alias(f"raw_var_{c}") for c in (0, 1)])
    # Integer classes with minimum 0 and maximum 1: both classes are present.
    usable = per_group.where((F.col("low") == 0) & (F.col("high") == 1))
    mean, std = F.col("mean"), F.col("std")
    per_class = []
    for c in (0, 1):
        mu = F.zip_with(F.zip_with(F.col(f"raw_mu_{c}"), mean, lambda m, g: m - g), std, lambda d, s: d / s)
        var = F.zip_with(F.col(f"raw_var_{c}"), std,
                         lambda v, s: F.greatest(v / (s * s), F.lit(VARIANCE_FLOOR)))
        per_class += [(F.col(f"count_{c}") / F.col("rows")).alias(f"prior_{c}"),
                      mu.alias(f"mu_{c}"), var.alias(f"var_{c}")]
    return usable.select(group, "mean", "std", *per_class)


def _log_likelihood(z: Column, c: int) -> Column:
    terms = F.zip_with(F.zip_with(z, F.col(f"mu_{c}"), lambda a, b: (a - b) * (a - b)),
                       F.col(f"var_{c}"), lambda d, v: F.log(F.lit(2 * math.pi) * v) + d / v)
    return F.log(F.col(f"prior_{c}")) - F.lit(0.5) * F.aggregate(terms, F.lit(0.0), lambda a, t: a + t)


def _distance(z: Column, c: int) -> Column:
    squares = F.zip_with(z, F.col(f"mu_{c}"), lambda a, b: (a - b) * (a - b))
    return F.aggregate(squares, F.lit(0.0), lambda a, t: a + t)


def score(params: DataFrame, candidates: DataFrame, group: str,
          features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Both members' class-1 probabilities, their mean and the voted prediction per candidate.

    Candidates of a group without a model (a single-class group) get no row.
    """
    joined = candidates.withColumn("_x", _features(features)).join(params, group)
    z = _zscore(F.col("_x"), F.col("mean"), F.col("std"))
    with_z = joined.withColumn("_z", z)
    zc = F.col("_z")
    bayes = _sigmoid(_log_likelihood(zc, 1) - _log_likelihood(zc, 0))
    centroid = _sigmoid(_distance(zc, 0) - _distance(zc, 1))
    voted = (bayes + centroid) / F.lit(2.0)
    return with_z.select(*candidates.columns, bayes.alias("bayes_probability"),
                         centroid.alias("centroid_probability"), voted.alias("probability"),
                         (voted > F.lit(0.5)).cast("int").alias("prediction"))
