"""Regression jobs: elastic-net line, regression tree, held-out error."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.plans.splits import train_test_split
from rillet.sources.tables import read_table

DEAL_FEATURES = ["house_age", "distance_to_station", "convenience_stores"]


def assemble(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into a vector; rows with a null feature are left out."""
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="skip").transform(df)


def deal_features(deals: DataFrame) -> DataFrame:
    """(deal_id, features vector, price_per_area)."""
    return assemble(deals, DEAL_FEATURES).select("deal_id", "features", "price_per_area")


def assemble_features(deals: DataFrame) -> DataFrame:
    """(deal_id, features as an array of doubles, price_per_area)."""
    return deal_features(deals).select("deal_id", vector_to_array("features").alias("features"),
                                       "price_per_area")


def elastic_net_line(points: DataFrame, reg: float = 0.3, mix: float = 0.8,
                     x: str = "x", label: str = "label") -> DataFrame:
    """Closed-form elastic-net fit of one standardised feature, in one aggregate pass.

    slope = sign(rho) * max(|rho| - mix*reg/sy, 0) / (1 + (1-mix)*reg/sy) * sy/sx and
    intercept = mean(label) - slope * mean(x), with population deviations.
    """
    rows = points.where(F.col(x).isNotNull() & F.col(label).isNotNull())
    s = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(label).alias("my"),
                 F.stddev_pop(x).alias("sx"), F.stddev_pop(label).alias("sy"),
                 F.covar_pop(x, label).alias("cxy"))
    sx, sy = F.col("sx"), F.col("sy")
    # With ANSI arithmetic a zero deviation must not reach a division; try_divide gives
    # null there and the zero-deviation branch below sets the slope to 0.
    rho = F.try_divide(F.col("cxy"), sx * sy)
    shrunk = F.try_divide(F.greatest(F.abs(rho) - F.try_divide(F.lit(mix * reg), sy), F.lit(0.0)),
                          F.lit(1.0) + F.try_divide(F.lit((1 - mix) * reg), sy))
    slope = (F.when((sx == 0) | (sy == 0) | sx.isNull(), F.lit(0.0))
             .otherwise(F.signum(rho) * shrunk * F.try_divide(sy, sx)))
    return s.select(slope.alias("slope"), "mx", "my", "n").select(
        "slope", (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"), "n")


def fit_linear(train: DataFrame, max_iter: int = 10, reg: float = 0.3, mix: float = 0.8):
    lr = LinearRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg,
                          elasticNetParam=mix, standardization=True, fitIntercept=True)
    return lr.fit(train)


def linear_predictions(points: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(test predictions, train rows) of the elastic-net line on a seeded half split; with
    no train rows there is no line and predictions are null."""
    split = train_test_split(points.where(F.col("x").isNotNull()), "point_id", (0.5, 0.5), seed)
    data = assemble(split, ["x"])
    train = data.where(F.col("side") == "train")
    test = data.where(F.col("side") == "test")
    if train.isEmpty():
        pred = test.select("point_id", "label", F.lit(None).cast("double").alias("prediction"))
    else:
        pred = fit_linear(train).transform(test).select("point_id", "label", "prediction")
    return pred, train.select("point_id", "label")


def fit_tree(train: DataFrame, label: str = "price_per_area", seed: int = 42):
    """Regression tree: variance impurity, depth 5, 32 bins, one row per leaf at least."""
    tree = DecisionTreeRegressor(featuresCol="features", labelCol=label, maxDepth=5, maxBins=32,
                                 minInstancesPerNode=1, minInfoGain=0.0, impurity="variance", seed=seed)
    return tree.fit(train)


def tree_predictions(deals: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(test predictions, train rows) of a regression tree; a deal's rows share a side.
    With no train rows there is no tree and predictions are null."""
    data = train_test_split(deal_features(deals), "deal_id", (0.5, 0.5), seed)
    train = data.where(F.col("side") == "train")
    test = data.where(F.col("side") == "test")
    if train.isEmpty():
        pred = test.select("deal_id", "price_per_area", F.lit(None).cast("double").alias("prediction"))
    else:
        pred = fit_tree(train, seed=seed).transform(test).select("deal_id", "price_per_area", "prediction")
    return pred, train.select("deal_id", F.col("price_per_area").alias("label"))


def held_out_error(name: str, pred: DataFrame, label: str, train: DataFrame) -> DataFrame:
    """n_test, rmse, and the rmse of predicting the train mean label."""
    mean = train.agg(F.avg("label")).first()[0]
    return pred.agg(
        F.lit(name).alias("model"),
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col(label), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.lit(mean).cast("double") - F.col(label), 2))).alias("baseline_rmse"),
    )


def run_assemble_features(spark: SparkSession, root: str) -> DataFrame:
    return assemble_features(read_table(spark, root, "property_deals"))


def run_linear_regression_coefficients(spark: SparkSession, root: str) -> DataFrame:
    return elastic_net_line(read_table(spark, root, "points"))


def run_linear_regression_predictions(spark: SparkSession, root: str) -> DataFrame:
    return linear_predictions(read_table(spark, root, "points"))[0]


def run_tree_regression_predictions(spark: SparkSession, root: str) -> DataFrame:
    return tree_predictions(read_table(spark, root, "property_deals"))[0]


def run_regression_test_error(spark: SparkSession, root: str) -> DataFrame:
    lin_pred, lin_train = linear_predictions(read_table(spark, root, "points"))
    tree_pred, tree_train = tree_predictions(read_table(spark, root, "property_deals"))
    return held_out_error("linear", lin_pred, "label", lin_train).unionByName(
        held_out_error("tree", tree_pred, "price_per_area", tree_train))


ASSEMBLE_FEATURES_SQL = """
SELECT deal_id, [house_age, distance_to_station, CAST(convenience_stores AS DOUBLE)] AS features, price_per_area
FROM property_deals
WHERE house_age IS NOT NULL AND distance_to_station IS NOT NULL AND convenience_stores IS NOT NULL
"""

LINEAR_REGRESSION_COEFFICIENTS_SQL = """
WITH s AS (
  SELECT count(*) AS n, avg(x) AS mx, avg(label) AS my, stddev_pop(x) AS sx, stddev_pop(label) AS sy,
         corr(x, label) AS rho
  FROM points WHERE x IS NOT NULL
), f AS (
  SELECT n, mx, my, CASE WHEN sx = 0 OR sy = 0 OR sx IS NULL THEN 0.0
    ELSE sign(rho) * greatest(abs(rho) - 0.8 * 0.3 / sy, 0.0) / (1.0 + (1 - 0.8) * 0.3 / sy) * sy / sx END AS slope
  FROM s
)
SELECT slope, my - slope * mx AS intercept, n FROM f
"""
