"""Comment-count model jobs: features, split, fit, score, summarise, tune."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertone.models import engagement as eng
from covertone.operators import coverage
from covertone.plans.corpus import Corpus
from covertone.session import cut_lineage, work_dir


def feature_rows(c: Corpus) -> DataFrame:
    kw = coverage.keyword_counts(c.posts, c.mentions, c.tables.tracked_terms)
    return eng.features(kw, c.sentiment, c.posts)


def split_rows(c: Corpus) -> tuple[DataFrame, DataFrame]:
    """Materialised (train, test) feature rows; fitting reads them many times."""
    rows = cut_lineage(eng.with_side(feature_rows(c)))
    return rows.where(F.col("side") == "train"), rows.where(F.col("side") == "test")


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return split_rows(Corpus(spark, data_dir))


def engagement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """post_id, outlet, kw1, kw2, kw3, polarity, subjectivity, label."""
    return feature_rows(Corpus(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return eng.with_side(Corpus(spark, data_dir).posts).select("post_id", "side")


def feature_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _split(spark, data_dir)
    return eng.category_index(train)


def engagement_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _split(spark, data_dir)
    return eng.predict(eng.fit(train), test)


def engagement_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _split(spark, data_dir)
    return eng.rmse_table(eng.predict(eng.fit(train), test), train)


def engagement_tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _split(spark, data_dir)
    depth, nodes, feats = eng.tree_summary(eng.fit(train))
    return spark.createDataFrame([(depth, nodes, feats)], "depth int, nodes int, features int")


def engagement_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _split(spark, data_dir)
    return spark.createDataFrame(eng.feature_importance(eng.fit(train)), "feature string, importance double")


def engagement_model_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Features, split, fit (indexer on training rows only), score; saves model and predictions."""
    out = out_dir or work_dir(spark, "engagement_model_run")
    train, test = _split(spark, data_dir)
    model = eng.fit(train)
    model.write().overwrite().save(os.path.join(out, "model"))
    preds_path = os.path.join(out, "test_predictions")
    eng.predict(model, test).write.mode("overwrite").parquet(preds_path)
    preds = spark.read.parquet(preds_path)
    depth, nodes, _ = eng.tree_summary(model)
    scores = eng.rmse_table(preds, train).first()
    n_train = train.count()
    return spark.createDataFrame(
        [(n_train, int(scores["rows"]), scores["rmse"], scores["mean_rmse"], depth, nodes)],
        "train_rows long, test_rows long, rmse double, mean_rmse double, depth int, nodes int")


def engagement_model_per_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tree per outlet, each fitted and scored on that outlet's rows of the shared split.

    The loop runs over the outlets of the manifest (a bounded list); each fit
    is itself a distributed job.
    """
    train, test = _split(spark, data_dir)
    sizes = train.groupBy("outlet").count().withColumnRenamed("count", "n_train") \
        .join(test.groupBy("outlet").count().withColumnRenamed("count", "n_test"), "outlet")
    rows = []
    for r in sizes.orderBy("outlet").collect():
        tr, te = train.where(F.col("outlet") == r["outlet"]), test.where(F.col("outlet") == r["outlet"])
        s = eng.rmse_table(eng.predict(eng.fit(tr), te), tr).first()
        rows.append((r["outlet"], int(r["n_train"]), int(r["n_test"]), s["rmse"], s["mean_rmse"]))
    return spark.createDataFrame(
        rows, "outlet string, train_rows long, test_rows long, rmse double, mean_rmse double")


def engagement_depth_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _split(spark, data_dir)
    scores = eng.depth_search(train)
    best = min(scores, key=lambda x: (x[1], x[0]))[0]
    return spark.createDataFrame([(d, s, d == best) for d, s in scores],
                                 "depth int, cv_rmse double, chosen boolean")
