"""Evaluation: confusion matrices, precision-recall and ROC areas, threshold
curves and regression errors, all as DataFrame aggregates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetflow.functions.ordered import cumulative_sums


def confusion_matrix(scored: DataFrame, actual: str = "actual", predicted: str = "predicted",
                     classes=("Car", "Bus"), positive: str = "Bus") -> DataFrame:
    """Counts of actual by predicted class (all pairs present), with the total
    and the error rate repeated on every row."""
    spark = scored.sparkSession
    pairs = spark.createDataFrame([(a, p) for a in classes for p in classes],
                                  "actual string, predicted string")
    counts = (scored.select(F.col(actual).alias("actual"), F.col(predicted).alias("predicted"))
              .groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("count")))
    full = pairs.join(counts, ["actual", "predicted"], "left").fillna(0, ["count"])
    everything = Window.partitionBy(F.lit(1))
    wrong = F.when(F.col("actual") != F.col("predicted"), F.col("count")).otherwise(0)
    total = F.sum("count").over(everything)
    return full.select("actual", "predicted", F.col("count").cast("long").alias("count"),
                       total.cast("long").alias("total"),
                       (F.sum(wrong).over(everything) / total).alias("error_rate"))


def hard_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: tp, fp, fn, tn of 0/1 labels and predictions."""
    lab, pred = F.col(label) == 1, F.col(prediction) == 1
    return scored.agg(F.count_if(lab & pred).alias("tp"), F.count_if(~lab & pred).alias("fp"),
                      F.count_if(lab & ~pred).alias("fn"), F.count_if(~lab & ~pred).alias("tn"))


def pr_area_from_counts(counts: DataFrame) -> DataFrame:
    """Trapezoid area under (0, P) -> (R, P) -> (1, prevalence) for hard predictions."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    precision = F.when(tp + fp > 0, tp / (tp + fp))
    recall = F.when(tp + fn > 0, tp / (tp + fn))
    prevalence = (tp + fn) / (tp + fp + fn + tn)
    area = recall * precision + (1 - recall) * (precision + prevalence) / 2
    return counts.select("tp", "fp", "fn", "tn", area.alias("area_under_pr"))


def area_under_pr(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Area under the precision-recall curve of hard 0/1 predictions."""
    return pr_area_from_counts(hard_counts(scored, label, prediction))


def score_counts(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Positives and negatives at each distinct score."""
    return (scored.groupBy(F.col(score).alias("score"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")))


def area_under_roc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Share of (positive, negative) pairs ordered correctly, ties counting half.

    Equal to the trapezoid area under the ROC curve over all distinct
    thresholds; computed from per-score counts and a distributed running sum.
    """
    counts = score_counts(scored, score, label)
    cum = cumulative_sums(counts, "score", ["neg"])
    wins = cum.agg(F.sum(F.col("pos") * (F.col("neg_cum") - F.col("neg"))
                         + 0.5 * F.col("pos") * F.col("neg")).alias("_w"),
                   F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    return wins.select(F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
                       F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
                       F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                              F.col("_w") / (F.col("positives") * F.col("negatives")))
                       .alias("area_under_roc"))


def area_under_pr_scores(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Trapezoid area under the precision-recall curve over all distinct scores.

    The curve starts at recall 0 with the first point's precision; the area is
    NULL without positives.
    """
    cum = cumulative_sums(score_counts(scored, score, label), "score", ["pos", "neg"], descending=True)
    tp, n = F.col("pos_cum"), F.col("pos_cum") + F.col("neg_cum")
    before = n - F.col("pos") - F.col("neg")
    precision = tp / n
    earlier = F.when(before > 0, (tp - F.col("pos")) / before).otherwise(precision)
    positives = F.coalesce(F.sum("pos"), F.lit(0))
    return cum.agg(positives.cast("long").alias("positives"),
                   F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"),
                   F.count("*").alias("thresholds"),
                   F.when(positives > 0, F.sum(F.col("pos") * (precision + earlier) / 2) / positives)
                   .alias("area_under_pr"))


def gaussian_fit_statistics(scored: DataFrame, parameters: int, label: str = "label",
                            prediction: str = "prediction") -> DataFrame:
    """Deviances, degrees of freedom, dispersion and AIC of a Gaussian model with
    ``parameters`` coefficients (the intercept included) on its training rows."""
    err = F.col(label) - F.col(prediction)
    n, deviance = F.col("n"), F.col("deviance")
    return (scored.agg(F.count("*").alias("n"), (F.var_pop(label) * F.count("*")).alias("null_deviance"),
                       F.sum(err * err).alias("deviance"))
            .select("n", F.when(n > parameters, deviance / (n - parameters)).alias("dispersion"), "null_deviance",
                    (n - 1).alias("df_null"), "deviance", (n - parameters).alias("df_residual"),
                    F.when(n > 0, n * (F.ln(2 * math.pi * deviance / n) + 1) + 2 + 2 * parameters).alias("aic")))


def threshold_curves(scored: DataFrame, score: str = "score", label: str = "label",
                     beta: float = 1.0) -> DataFrame:
    """Precision, recall, F-beta and false-positive rate at each distinct score,
    predicting positive when the score is at least the threshold."""
    counts = score_counts(scored, score, label)
    cum = cumulative_sums(counts, "score", ["pos", "neg"], descending=True)
    totals = counts.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    b2 = float(beta) ** 2
    tp, fp = F.col("pos_cum").cast("double"), F.col("neg_cum").cast("double")
    precision = F.when(tp + fp > 0, tp / (tp + fp))
    recall = F.when(F.col("_P") > 0, tp / F.col("_P"))
    fbeta = (F.when(precision + recall == 0, F.lit(0.0))
             .otherwise((1 + b2) * precision * recall / (b2 * precision + recall)))
    return (cum.crossJoin(totals)
            .select(F.col("score").cast("double").alias("threshold"),
                    F.col("pos_cum").cast("long").alias("tp"), F.col("neg_cum").cast("long").alias("fp"),
                    precision.alias("precision"), recall.alias("recall"), fbeta.alias("f_beta"),
                    F.when(F.col("_N") > 0, fp / F.col("_N")).alias("fpr")))


def regression_metrics(scored: DataFrame, by: list[str] | None = None, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """RMSE, MSE, centred R-squared and MAE, overall or per group."""
    err = F.col(label) - F.col(prediction)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"),
            F.avg(F.abs(err)).alias("mae"), F.sum(err * err).alias("_sse"),
            (F.var_pop(label) * F.count(F.lit(1))).alias("_sst")]
    grouped = scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)
    keys = list(by or [])
    return grouped.select(*keys, "n", F.sqrt("mse").alias("rmse"), "mse",
                          F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
                          "mae")


def edge_error_ranking(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """MAE and RMSE of the residual per edge, ranked worst RMSE first.

    The ranking window runs over one row per edge of the road network.
    """
    err = F.col(label) - F.col(prediction)
    per_edge = scored.groupBy("edge").agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
                                          F.sqrt(F.avg(err * err)).alias("rmse"))
    rank = F.row_number().over(Window.orderBy(F.col("rmse").desc(), F.col("edge").asc()))
    return per_edge.select("edge", "n", "mae", "rmse", rank.cast("int").alias("rank"))
