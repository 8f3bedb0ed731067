"""Model operators on MLlib: seeded hash splits, forests, boosted trees and holdout metrics.

Fitting is MLlib's distributed tree learning. Training frames are
repartitioned by a fixed key and sorted first, so a seed gives the same
model on every run and every cluster size.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_draw(key: Column, seed: int) -> Column:
    """A uniform number in [0, 1) that depends only on (seed, key).

    The first 32 bits of ``md5("seed:key")``; any engine with md5 gives the
    same number, and reruns, repartitioning or added keys never move a key.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def random_split(df: DataFrame, key: str, test_fraction: float, seed: int,
                 out: str = "is_test") -> DataFrame:
    """Flag rows whose key draws below ``test_fraction`` as held out."""
    return df.withColumn(out, split_draw(F.col(key), seed) < F.lit(test_fraction))


def _stable(df: DataFrame, key: str, partitions: int | None) -> DataFrame:
    if partitions is None:
        return df.repartition(1).sortWithinPartitions(key)
    return df.repartition(partitions, key).sortWithinPartitions(key)


def fit_forest(train: DataFrame, features: list[str], label: str, trees: int, seed: int = 0,
               key: str = "date", max_depth: int = 8, max_bins: int = 64,
               partitions: int | None = None) -> PipelineModel:
    """Random-forest regressor on ``features``, every feature tried at every split.

    ``partitions=None`` gathers the rows in one sorted partition, which suits
    training sets bounded by the calendar (one row per day).
    """
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    forest = RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=trees,
                                   seed=seed, maxDepth=max_depth, maxBins=max_bins,
                                   featureSubsetStrategy="all", predictionCol="prediction")
    data = _stable(train.select(key, *features, F.col(label).cast("double").alias(label)),
                   key, partitions)
    return Pipeline(stages=[assembler, forest]).fit(data)


def predict(model: PipelineModel, df: DataFrame, features: list[str], out: str) -> DataFrame:
    """Model prediction as ``out``; rows with a NULL feature get NULL."""
    complete = F.lit(True)
    for c in features:
        complete = complete & F.col(c).isNotNull()
    scored = model.transform(df)
    return scored.withColumn(out, F.when(complete, F.col("prediction"))).drop("features", "prediction")


def fit_boosted(train: DataFrame, features: list[str], label: str, key: str, seed: int = 0,
                rounds: int = 30, max_depth: int = 3, step: float = 0.1,
                partition_rows: int = 50_000) -> PipelineModel:
    """Gradient-boosted tree classifier for a 0/1 label: ``rounds`` trees, each fitted on every row.

    Rows are sorted into one hash partition per ``partition_rows``, so a seed
    gives the same model on any cluster and training grows with the data.
    """
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol=label, maxIter=rounds, maxDepth=max_depth,
                        stepSize=step, seed=seed, maxBins=64)
    rows = train.select(key, *features, F.col(label).cast("double").alias(label))
    return Pipeline(stages=[assembler, gbt]).fit(_stable(rows, key, 1 + rows.count() // partition_rows))


def positive_probability(model: PipelineModel, df: DataFrame, out: str = "probability") -> DataFrame:
    """Probability of class 1 from a fitted classifier pipeline."""
    scored = model.transform(df.withColumnRenamed("probability", "_probability_in")
                             if "probability" in df.columns else df)
    return (scored.withColumn("_p", vector_to_array(F.col("probability"))[1])
            .drop("features", "rawPrediction", "probability", "prediction")
            .withColumnRenamed("_p", out))


def r_squared(actual: str, predicted: str) -> Column:
    """Aggregate column: ``1 - SSE / SST`` with SST around the mean of ``actual``."""
    sse = F.sum(F.pow(F.col(actual) - F.col(predicted), 2))
    sst = F.var_pop(actual) * F.count(actual)
    return F.lit(1.0) - F.try_divide(sse, sst)


def accuracy(actual: str, predicted: str) -> Column:
    """Aggregate column: share of rows whose prediction equals the label."""
    return F.avg((F.col(actual) == F.col(predicted)).cast("double"))
