"""Soft voting and classification metrics as DataFrame aggregates.

Metrics are computed from the confusion counts: a single distributed
aggregation over the scored rows yields one count per (actual, predicted)
pair, at most the number of classes squared, and the metrics are arithmetic on
those few numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def soft_vote(df: DataFrame, probability_cols: Sequence[str], probability: str = "probability",
              prediction: str = "prediction") -> DataFrame:
    """Equal-weight mean of the members' class-1 probabilities; class 1 only above 0.5.

    A mean of exactly 0.5 goes to the lower class, 0.
    """
    mean = sum((F.col(c).cast("double") for c in probability_cols), F.lit(0.0)) / F.lit(
        float(len(probability_cols)))
    return (df.withColumn(probability, mean)
            .withColumn(prediction, (F.col(probability) > F.lit(0.5)).cast("int")))


def vote_classes(df: DataFrame, probability_cols: Sequence[str], classes: Sequence[str],
                 probability: str = "probability", prediction: str = "prediction") -> DataFrame:
    """Soft voting over any number of classes, from one array of class probabilities per member.

    The class with the greatest mean wins, the first one of equals.
    """
    total = F.col(probability_cols[0])
    for column in probability_cols[1:]:
        total = F.zip_with(total, F.col(column), lambda a, b: a + b)
    voted = df.withColumn("_total", total).withColumn("_best", F.array_max("_total"))
    place = F.array_position("_total", F.col("_best")).cast("int")
    return (voted.withColumn(prediction, F.element_at(F.array(*map(F.lit, classes)), place))
            .withColumn(probability, F.col("_best") / len(probability_cols)).drop("_total", "_best"))


def keep_liked(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Candidates predicted as class 1."""
    return scored.where(F.col(prediction) == 1)


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: scored rows, correct predictions and their share."""
    correct = F.sum((F.col(label) == F.col(prediction)).cast("long"))
    return (df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(correct, F.lit(0)).alias("correct"))
            .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows"))))


def confusion_counts(df: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> dict[tuple[int, int], int]:
    """Rows per (actual, predicted) pair, from one distributed aggregation.

    The result has at most (number of classes) squared entries, so it is
    brought to the driver; every metric below is arithmetic on it.
    """
    counts = (df.groupBy(F.col(label).cast("int").alias("actual"),
                         F.col(prediction).cast("int").alias("predicted"))
              .agg(F.count(F.lit(1)).alias("count")).collect())
    return {(r.actual, r.predicted): r["count"] for r in counts}


def _classes(counts: dict[tuple[int, int], int]) -> list[int]:
    return sorted({c for pair in counts for c in pair if c is not None})


MATRIX_SCHEMA = T.StructType([T.StructField("actual", T.IntegerType()),
                              T.StructField("predicted", T.IntegerType()),
                              T.StructField("count", T.LongType())])

REPORT_SCHEMA = T.StructType([T.StructField("label", T.StringType()),
                              T.StructField("precision", T.DoubleType()),
                              T.StructField("recall", T.DoubleType()),
                              T.StructField("f1", T.DoubleType()),
                              T.StructField("support", T.LongType())])


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (actual, predicted) over every class seen on either side, zeros included."""
    counts = confusion_counts(df, label, prediction)
    classes = _classes(counts)
    rows = [(a, p, int(counts.get((a, p), 0))) for a in classes for p in classes]
    return df.sparkSession.createDataFrame(rows, MATRIX_SCHEMA)


def _safe(num: float, den: float) -> float:
    return num / den if den else 0.0


def report_rows(counts: dict[tuple[int, int], int], include_accuracy: bool = False) -> list[tuple]:
    """Per-class precision, recall, F1 and support, then macro and weighted averages."""
    classes = _classes(counts)
    total = sum(v for (a, p), v in counts.items() if a is not None)
    rows = []
    for c in classes:
        tp = counts.get((c, c), 0)
        predicted = sum(v for (a, p), v in counts.items() if p == c)
        support = sum(v for (a, p), v in counts.items() if a == c)
        precision, recall = _safe(tp, predicted), _safe(tp, support)
        f1 = _safe(2 * precision * recall, precision + recall)
        rows.append((str(c), precision, recall, f1, support))
    if rows:
        macro = [sum(r[i] for r in rows) / len(rows) for i in (1, 2, 3)]
        weighted = [_safe(sum(r[i] * r[4] for r in rows), total) for i in (1, 2, 3)]
        rows.append(("macro avg", *macro, total))
        rows.append(("weighted avg", *weighted, total))
    if include_accuracy:
        correct = sum(v for (a, p), v in counts.items() if a == p and a is not None)
        share = _safe(correct, total)
        rows.append(("accuracy", share, share, share, total))
    return rows


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction",
                          include_accuracy: bool = False) -> DataFrame:
    """Precision, recall, F1 and support per class, then macro and weighted averages.

    Undefined ratios are 0.  ``include_accuracy`` adds an ``accuracy`` row with
    the share of correct predictions in every metric column.
    """
    rows = report_rows(confusion_counts(df, label, prediction), include_accuracy)
    return df.sparkSession.createDataFrame(rows, REPORT_SCHEMA)
