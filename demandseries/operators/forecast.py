"""Random-forest forecasts: one forest per series, or one pooled over all series."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyspark import cloudpickle

from demandseries.functions import forest as _forest
from demandseries.functions.forest import fit_forest, predict_forest, series_seed
from demandseries.operators.features import FEATURES, scale_per_key
from demandseries.operators.series import DATE, KEY, VALUE

# The per-series model code travels with the task (pickled by value), so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(_forest)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Forest settings of the forecast run: 50 bagged trees, log2(9 features) = 3
# features per split, at least 5 rows per leaf, seed 2.
FOREST = {"n_trees": 50, "max_features": int(math.log2(len(FEATURES))), "min_leaf": 5, "seed": 2}

PER_KEY_SCHEMA = f"{KEY} string, {DATE} date, y double, y_forest double"


def _per_key_forecast(params):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(DATE)
        train = pdf[~pdf["is_test"]]
        test = pdf[pdf["is_test"]]
        key = pdf[KEY].iloc[0]
        seed = series_seed(params["seed"], key)
        trees = fit_forest(train[FEATURES].to_numpy(float), train["y"].to_numpy(float),
                           params["n_trees"], params["max_features"], params["min_leaf"], seed)
        pred = predict_forest(trees, test[FEATURES].to_numpy(float))
        return pd.DataFrame({KEY: test[KEY].to_numpy(), DATE: test[DATE].to_numpy(),
                             "y": test["y"].to_numpy(float), "y_forest": pred})
    return run


def _spread_groups(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by the group keys into twice the usual partition count.

    Model fitting is CPU-bound while its input is small, so adaptive execution
    would merge the groups into very few tasks by bytes. An explicit count keeps
    the fits spread over all cores, and more, smaller tasks even out uneven
    fit times. The count must differ from ``spark.sql.shuffle.partitions``:
    when the input is already hash-partitioned by the same keys into the same
    count, the planner drops this exchange and keeps the upstream one, which
    adaptive execution is free to coalesce.
    """
    spark = df.sparkSession
    n = 2 * max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *keys)


def forest_per_key(split: DataFrame, params: dict | None = None) -> DataFrame:
    """Fit one forest per series on its training rows and predict its test rows.

    ``split`` has the prepared features, ``y`` and ``is_test``. Rows are grouped
    by series key (one calendar at most per group) and every group is fitted in
    its own task; trees are invariant to the per-series standardisation, so the
    raw features are used.
    """
    p = dict(FOREST, **(params or {}))
    cols = [KEY, DATE, *FEATURES, "y", "is_test"]
    return (_spread_groups(split.select(*cols), KEY)
            .groupBy(KEY).applyInPandas(_per_key_forecast(p), PER_KEY_SCHEMA))


def _per_horizon_forecast(params):
    inner = _per_key_forecast(params)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = inner(pdf.drop(columns=["horizon"]))
        out.insert(1, "horizon", int(pdf["horizon"].iloc[0]))
        return out
    return run


def forest_per_key_and_horizon(stacked: DataFrame, params: dict | None = None) -> DataFrame:
    """One forest per series and horizon (``stacked`` has a ``horizon`` column)."""
    p = dict(FOREST, **(params or {}))
    cols = [KEY, "horizon", DATE, *FEATURES, "y", "is_test"]
    schema = f"{KEY} string, horizon int, {DATE} date, y double, y_forest double"
    return (_spread_groups(stacked.select(*cols), KEY, "horizon")
            .groupBy(KEY, "horizon").applyInPandas(_per_horizon_forecast(p), schema))


def _recursive_forecast(params, steps):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(DATE)
        train = pdf[~pdf["is_test"]]
        test = pdf[pdf["is_test"]]
        key = pdf[KEY].iloc[0]
        trees = fit_forest(train[FEATURES].to_numpy(float), train["y"].to_numpy(float),
                           params["n_trees"], params["max_features"], params["min_leaf"],
                           series_seed(params["seed"], key))
        x = test[FEATURES].iloc[0].to_numpy(float)
        origin = test[DATE].iloc[0]
        actual = test["y"].to_numpy(float)
        preds = []
        for _ in range(min(steps, len(test))):
            p_next = float(predict_forest(trees, x[None, :])[0])
            preds.append(p_next)
            x = np.concatenate([[p_next], x[:-1]])
        n = len(preds)
        return pd.DataFrame({KEY: [key] * n, "step": np.arange(1, n + 1, dtype=np.int32),
                             "origin": [origin] * n,
                             DATE: [origin + pd.Timedelta(days=i) for i in range(1, n + 1)],
                             "y": actual[:n], "y_forest": preds})
    return run


def recursive_forest(split: DataFrame, steps: int = 10, params: dict | None = None) -> DataFrame:
    """Forecast ``steps`` days from the first test day, feeding predictions back as lags.

    The forest is trained for one day ahead on the training rows; step ``s``
    uses the predictions of steps ``1..s-1`` in place of the unseen demand.
    """
    p = dict(FOREST, **(params or {}))
    cols = [KEY, DATE, *FEATURES, "y", "is_test"]
    schema = (f"{KEY} string, step int, origin date, {DATE} date, y double, "
              "y_forest double")
    return (_spread_groups(split.select(*cols), KEY)
            .groupBy(KEY).applyInPandas(_recursive_forecast(p, steps), schema))


def fit_pooled_forest(split: DataFrame, num_trees: int = 50, max_depth: int = 10,
                      max_bins: int = 64, seed: int = 2):
    """Fit one Spark ML forest over the training rows of all series.

    Features and the target are standardised with each series' training
    statistics (the target with those of ``order_demand``), so one model serves
    series of any size. Returns the fitted model and the assembled rows (train
    and test) it was fitted from.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    from demandseries.plans.reuse import materialize

    scaled = scale_per_key(split, FEATURES, target="y")
    assembled = VectorAssembler(inputCols=[f"scaled_{c}" for c in FEATURES],
                                outputCol="features").transform(scaled)
    # The learner scans its input several times (split finding, binning) and
    # the test rows are read once more, so the assembled table is computed once.
    # Its partitions stay as adaptive execution sized them: each tree-level task
    # holds node statistics of up to ``maxMemoryInMB``, so splitting a small
    # table over more tasks buys little and multiplies that memory.
    assembled = materialize(assembled)
    train = assembled.filter(~F.col("is_test"))
    rf = RandomForestRegressor(featuresCol="features", labelCol="scaled_y",
                               numTrees=num_trees, featureSubsetStrategy=str(FOREST["max_features"]),
                               minInstancesPerNode=FOREST["min_leaf"], impurity="variance",
                               bootstrap=True, seed=seed, maxDepth=max_depth, maxBins=max_bins)
    return rf.fit(train), assembled


def forest_pooled(split: DataFrame, num_trees: int = 50, max_depth: int = 10,
                  max_bins: int = 64, seed: int = 2) -> DataFrame:
    """One Spark ML forest over all series, with per-series scaling.

    Predictions are scaled back per series. This is a different model from the
    per-series forests: it shares splits across series.
    """
    model, assembled = fit_pooled_forest(split, num_trees, max_depth, max_bins, seed)
    test = model.transform(assembled.filter(F.col("is_test")))
    std = F.when(F.col(f"std_{VALUE}") == 0, F.lit(1.0)).otherwise(F.col(f"std_{VALUE}"))
    return test.select(KEY, DATE, "y",
                       (F.col("prediction") * std + F.col(f"mean_{VALUE}")).alias("y_forest"))


def pooled_feature_importance(split: DataFrame, **forest_args) -> DataFrame:
    """Importance of each feature in the pooled forest, largest first.

    Spark ML's impurity-based importances (normalised to sum to 1). The model
    holds one value per feature, so the result has as many rows as features.
    """
    model, _ = fit_pooled_forest(split, **forest_args)
    weights = model.featureImportances.toArray().tolist()
    rows = [(name, float(w)) for name, w in zip(FEATURES, weights)]
    df = split.sparkSession.createDataFrame(rows, "feature string, importance double")
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))
    return df.withColumn("rank", rank).orderBy("rank")
