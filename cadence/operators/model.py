"""The recommendation model: a random forest and a neural network, soft-voted.

The fitted model is one MLlib ``PipelineModel``:

1. a ``SQLTransformer`` holding the training rows' means and population
   deviations as literals, so candidates are always scaled with *training*
   statistics, never their own;
2. a ``VectorAssembler`` that builds the feature vector by name, in one fixed
   order, for training and scoring alike;
3. a ``RandomForestClassifier`` and 4. a ``MultilayerPerceptronClassifier``,
   each writing its own probability column;
5. an ``IndexToString`` that keeps the names of the classes with the model.

:func:`score` applies the pipeline and averages the two class-1 probabilities;
:func:`predict_class` does so for every class and names the most likely one.
Every stage is a per-row JVM function, so a row scores the same alone or in a
batch, and the pipeline saves and loads with MLlib's own persistence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.evaluation import soft_vote, vote_classes
from cadence.operators.network import train_weights
from cadence.operators.split import standardize_sql, training_statistics
from cadence.schemas import MODEL_FEATURES

FOREST_PROBABILITY = "forest_probability"
NETWORK_PROBABILITY = "network_probability"


def ensemble_pipeline(stats: dict, trees: int = 200, max_depth: int = 30,
                      hidden: Sequence[int] = (100, 50), max_iter: int = 400, seed: int = 42,
                      classes: Sequence[str] = ("0", "1"), solver: str = "l-bfgs") -> Pipeline:
    """The unfitted pipeline for the given training statistics."""
    z_cols = [f"z_{f}" for f in stats]
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=trees, maxDepth=max_depth,
        featureSubsetStrategy="sqrt", seed=seed, predictionCol="forest_prediction",
        probabilityCol="forest_probability_vector", rawPredictionCol="forest_raw")
    network = MultilayerPerceptronClassifier(
        featuresCol="features", labelCol="label", layers=[len(z_cols), *hidden, len(classes)],
        maxIter=max_iter, seed=seed, solver=solver, predictionCol="network_prediction",
        probabilityCol="network_probability_vector", rawPredictionCol="network_raw")
    return Pipeline(stages=[
        SQLTransformer(statement=standardize_sql(stats)),
        VectorAssembler(inputCols=z_cols, outputCol="features", handleInvalid="error"),
        forest,
        network,
        IndexToString(inputCol="forest_prediction", outputCol="forest_class", labels=list(classes)),
    ])


def class_values(train: DataFrame, target: str, most: int = 1_000) -> list:
    """The distinct values of the target in ascending order, texts by code point.

    A null target is an error, and so are more than ``most`` classes: the network has an output for each.
    """
    values = [r[0] for r in train.select(target).distinct().limit(most + 1).collect()]
    if None in values:
        raise ValueError(f"training rows without a {target}")
    if len(values) > most:
        raise ValueError(f"{target} takes more than {most} values")
    if len(values) < 2:
        raise ValueError(f"training rows hold a single {target} value: {values}")
    return sorted(values)


def fit_ensemble(training: DataFrame, features: Sequence[str] = MODEL_FEATURES,
                 target: str = "popularity", flag: str = "is_train", order_by: str | None = None,
                 layout_partitions: int = 1, large: bool = False, **params) -> PipelineModel:
    """Fit scaling, forest and network on the training rows (``flag`` true).

    The target may hold numbers or texts of two or more classes; a single-class
    training set raises ``ValueError``.  ``order_by`` (a unique key) fixes the row layout
    (``layout_partitions`` range partitions, sorted) before fitting, so the
    forest's per-partition sampling and the network's summation order, and
    hence the fitted model, are the same on every run.  The training table of
    popularity is bounded by the labelling parameter (two sets of at most ``topn``
    tracks), so one partition is the default; larger tables need more.  With ``large`` the
    network's weights come from :func:`cadence.operators.network.train_weights`, which takes
    less time on many rows.
    """
    train = training.where(F.col(flag)) if flag in training.columns else training
    classes = class_values(train, target)
    stats = training_statistics(train, list(features), flag=None)
    label = F.array_position(F.array(*map(F.lit, classes)), F.col(target)) - 1
    prepared = train.select(*features, label.cast("double").alias("label"), *([order_by] if order_by else []))
    names = [str(c) for c in classes]
    # Without these names the members would refuse to infer more than 100 classes.
    nominal = {"ml_attr": {"type": "nominal", "name": "label", "vals": names}}
    prepared = prepared.withColumn("label", F.col("label").alias("label", metadata=nominal))

    def laid_out(partitions: int) -> DataFrame:
        return prepared.repartitionByRange(partitions, order_by).sortWithinPartitions(order_by) if order_by else prepared

    pipeline = ensemble_pipeline(stats, classes=names, **params)
    if large:
        scaling, assembler, _, network, _ = pipeline.getStages()
        # A Python task costs a tenth of a second in each of the hundreds of steps, so fewer do more.
        rows = laid_out(1 + layout_partitions // 5)
        weights = train_weights(network, assembler.transform(scaling.transform(rows)))
        network.setParams(initialWeights=Vectors.dense(weights), maxIter=0)
    return pipeline.fit(laid_out(layout_partitions))


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Member probabilities of class 1, their mean and the voted prediction."""
    scored = model.transform(df)
    members = scored.select(
        *keep,
        vector_to_array("forest_probability_vector").getItem(1).alias(FOREST_PROBABILITY),
        vector_to_array("network_probability_vector").getItem(1).alias(NETWORK_PROBABILITY))
    return soft_vote(members, [FOREST_PROBABILITY, NETWORK_PROBABILITY])


def predict_class(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The most likely class by the members' mean probabilities, as text, and that mean."""
    scored = model.transform(df).select(
        *keep, vector_to_array("forest_probability_vector").alias(FOREST_PROBABILITY),
        vector_to_array("network_probability_vector").alias(NETWORK_PROBABILITY))
    voted = vote_classes(scored, [FOREST_PROBABILITY, NETWORK_PROBABILITY], model.stages[-1].getLabels())
    return voted.select(*keep, "prediction", "probability")


def save_model(model: PipelineModel, folder: str, name: str | None = None) -> str:
    """Save under ``folder/name`` (default name ``ensemble``); returns the path."""
    path = f"{folder.rstrip('/')}/{name or 'ensemble'}"
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a model saved by :func:`save_model`."""
    return PipelineModel.load(path)
