"""The comment-count model: a regression tree over tracked-name counts and tone.

Features per post, in this order: kw1, kw2, kw3 (mentions containing each
tracked surname), polarity, subjectivity; the label is the comment count.
Rows are split 70/30 by a hash of ``post_id``, so a post lands on the same
side in every run, partitioning and data size. Features with at most four
distinct training values are indexed as categorical, with the indexer fitted on
training rows only and an extra bucket for values first seen in test rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("kw1", "kw2", "kw3", "polarity", "subjectivity")
MAX_CATEGORIES = 4
TRAIN_PERCENT = 70
SEED = 17


def features(keyword_counts: DataFrame, sentiment: DataFrame, posts: DataFrame) -> DataFrame:
    """post_id, outlet, kw1..kw3, polarity, subjectivity, label."""
    j = (keyword_counts.join(sentiment.select("post_id", "polarity", "subjectivity"), "post_id")
         .join(posts.select("post_id", "comments_count"), "post_id"))
    return j.select("post_id", "outlet", *FEATURES,
                    F.col("comments_count").cast("double").alias("label"))


def _bucket(post_id, salt: str, buckets: int):
    """A stable bucket of ``post_id`` in [0, buckets): first 8 hex digits of md5 mod buckets."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(salt), post_id)), 1, 8), 16, 10).cast("long")
    return F.pmod(h, F.lit(buckets))


def split_side(post_id) -> "F.Column":
    return F.when(_bucket(post_id, "", 100) < TRAIN_PERCENT, "train").otherwise("test")


def with_side(feature_rows: DataFrame) -> DataFrame:
    return feature_rows.withColumn("side", split_side(F.col("post_id")))


def category_index(train: DataFrame) -> DataFrame:
    """feature, position, distinct_values, categorical (<= 4 distinct training values)."""
    counts = train.agg(*[F.count_distinct(c).alias(c) for c in FEATURES]).first()
    spark = train.sparkSession
    rows = [(c, i, int(counts[c]), int(counts[c]) <= MAX_CATEGORIES) for i, c in enumerate(FEATURES)]
    return spark.createDataFrame(rows, "feature string, position int, distinct_values long, categorical boolean")


def tree_pipeline(max_depth: int = 5) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features")
    indexer = VectorIndexer(inputCol="raw_features", outputCol="features",
                            maxCategories=MAX_CATEGORIES, handleInvalid="keep")
    tree = DecisionTreeRegressor(featuresCol="features", labelCol="label", maxDepth=max_depth,
                                 maxBins=32, minInstancesPerNode=1, minInfoGain=0.0,
                                 impurity="variance", seed=SEED)
    return Pipeline(stages=[assembler, indexer, tree])


def fit(train: DataFrame, max_depth: int = 5) -> PipelineModel:
    return tree_pipeline(max_depth).fit(train)


def predict(model: PipelineModel, test: DataFrame) -> DataFrame:
    return model.transform(test).select("post_id", "label", "prediction")


def rmse_table(predictions: DataFrame, train: DataFrame) -> DataFrame:
    """rows, rmse, and mean_rmse (every prediction replaced by the mean training label)."""
    mean_label = train.agg(F.avg("label")).first()[0]
    mean = F.lit(mean_label if mean_label is not None else 0.0).cast("double")
    return predictions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(mean - F.col("label"), 2))).alias("mean_rmse"))


def tree_summary(model: PipelineModel) -> tuple[int, int, int]:
    tree = model.stages[-1]
    return int(tree.depth), int(tree.numNodes), int(tree.numFeatures)


def feature_importance(model: PipelineModel) -> list[tuple[str, float]]:
    imp = model.stages[-1].featureImportances
    return [(name, float(imp[i])) for i, name in enumerate(FEATURES)]


def depth_search(train: DataFrame, depths=(2, 3, 4, 5, 6, 8), folds: int = 3) -> list[tuple[int, float]]:
    """Mean held-out RMSE per depth over folds fixed by a hash of post_id."""
    tree = tree_pipeline()
    dt = tree.getStages()[-1]
    grid = ParamGridBuilder().addGrid(dt.maxDepth, list(depths)).build()
    cv = CrossValidator(estimator=tree, estimatorParamMaps=grid,
                        evaluator=RegressionEvaluator(metricName="rmse"),
                        numFolds=folds, foldCol="fold", seed=SEED)
    rows = train.withColumn("fold", _bucket(F.col("post_id"), "fold:", folds).cast("int"))
    model = cv.fit(rows)
    return [(int(g[dt.maxDepth]), float(m)) for g, m in zip(grid, model.avgMetrics)]
