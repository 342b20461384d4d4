"""How the failure model does on devices that it has not seen.

Devices are dealt to folds, each with all its readings. One balanced ensemble for
each fold, and for each training size, is trained without the fold's devices; all of
them are grown in the same Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.backtest import grouped_auc
from marketlens.operators.bagged_trees import FEATURES, LABEL, train_bagged_trees
from marketlens.operators.features import failure_features_final, final_feature_columns, spread_by_device
from marketlens.operators.sampling import dense_index
from marketlens.session import written


def device_folds(readings: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """Each device with its fold, from 1 to ``folds``.

    Devices that ever fail are spread evenly over the folds, and so are those that
    never do: their numbers in any two folds differ by one at most.
    """
    devices = written(readings.groupBy("device").agg((F.max("failure") == 1).alias("fails")), "devices")
    dealt = [dense_index(devices.filter(F.col("fails") == fails), "device", seed) for fails in (True, False)]
    return dealt[0].unionByName(dealt[1]).select("device", (F.col("idx") % folds + 1).cast("int").alias("fold"))


def out_of_fold_scores(readings: DataFrame, folds: int = 5, n_trees: int = 93, seed: int = 42) -> DataFrame:
    """Every reading with its chance of failure by a model that never saw its device.

    Returns device, date, fold, failure and score. The score is 0 where the other folds hold no failure.
    """
    features = failure_features_final(spread_by_device(readings))
    inputs = final_feature_columns(features)
    rows = features.select("device", "date", "failure", F.col("failure").alias(LABEL), F.array(*inputs).alias(FEATURES))
    rows = written(rows.join(device_folds(readings, folds, seed), "device").withColumn("fold", F.col("fold") - 1), "fold-inputs")
    model = train_bagged_trees(rows, [range(len(inputs))] * folds, n_trees, seed=seed, folds=folds)
    return model.score(rows, "score", F.col("fold")).select(
        "device", "date", (F.col("fold") + 1).alias("fold"), "failure", F.coalesce("score", F.lit(0.0)).alias("score"))


def learning_curve(frame: DataFrame, sizes: int = 10, folds: int = 5, n_trees: int = 93, seed: int = 42) -> DataFrame:
    """Mean and spread of the training and validation AUC over the folds, at ``sizes`` growing shares of the readings.

    ``frame`` holds the inputs, a label and the split; test rows take no part. Share
    i/sizes holds the first part of each class in a seeded order, so it keeps the class
    mix and contains the smaller shares. Each model trains on the share less one fold of
    devices, and is judged on all readings of that fold. A fold without both classes
    has no AUC and doesn't count; ``judged_folds`` says how many did.
    """
    inputs = final_feature_columns(frame)
    rows = frame.filter("split <> 'test'").select(
        "device", "date", F.col(LABEL).alias("failure"), LABEL, F.array(*inputs).alias(FEATURES),
        F.concat_ws("|", "device", F.col("date").cast("string")).alias("key"))
    rows = written(rows.join(device_folds(rows, folds, seed), "device").withColumn("fold", F.col("fold") - 1), "curve-inputs")
    places = None
    for row in rows.groupBy(LABEL).count().collect():  # one row for each class
        ranked = dense_index(rows.filter(F.col(LABEL) == row[LABEL]).select("key", LABEL), "key", seed)
        size = ranked.select("key", F.floor(F.col("idx") * sizes / row["count"]).cast("int").alias("size"))
        places = size if places is None else places.unionAll(size)
    if places is None:
        places = rows.select("key", F.lit(0).alias("size"))
    rows = written(rows.join(places, "key").withColumn("first_model", F.col("size") * folds), "curve-rows")
    # Model number: size * folds + the fold that it leaves out.
    model = train_bagged_trees(rows, [range(len(inputs))] * (sizes * folds), n_trees, seed=seed, folds=folds)
    number = F.col("model")
    judges = F.filter(F.sequence(F.lit(0), F.lit(sizes * folds - 1)), lambda n: (n % folds == F.col("fold")) | (n >= F.col("first_model")))
    # A reading goes to all of its models at once; only their scores become rows.
    judged = rows.withColumn("models", judges)
    judged = judged.select("fold", "failure", F.arrays_zip("models", model.scores(judged, F.col("models")).alias("scores")).alias("judged"))
    judged = judged.select("fold", "failure", F.inline("judged").alias("model", "score"))
    scored = written(judged.select("model", (number % folds == F.col("fold")).alias("held_out"), "failure", "score"), "curve-scores")
    held_out = F.col("held_out")
    each = grouped_auc(scored, "model", "held_out").join(scored.groupBy("model", "held_out").count(), ["model", "held_out"])
    gap = F.col("train_auc") - F.col("valid_auc")
    return each.groupBy((F.floor(number / folds) + 1).alias("step")).agg(
        F.avg(F.when(~held_out, F.col("count"))).alias("train_rows"),
        F.avg(F.when(~held_out, F.col("auc"))).alias("train_auc"), F.stddev_pop(F.when(~held_out, F.col("auc"))).alias("train_std"),
        F.avg(F.when(held_out, F.col("auc"))).alias("valid_auc"), F.stddev_pop(F.when(held_out, F.col("auc"))).alias("valid_std"),
        F.count(F.when(held_out, F.col("auc"))).alias("judged_folds"),
    ).select((F.col("step") / sizes).alias("share"), "train_rows", "train_auc", "train_std", "valid_auc", "valid_std", "judged_folds",
             gap.alias("gap"), F.when(gap <= 0.05, "good").when(gap <= 0.1, "moderate").when(gap > 0.1, "overfit").alias("grade"))
