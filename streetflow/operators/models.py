"""Model training and scoring with MLlib pipelines.

Encoders are fitted inside each pipeline and saved with it, so scoring never
refits an index on the data being scored.  Fits are distributed MLlib jobs.
"""

from __future__ import annotations

from pyspark.errors import UnsupportedOperationException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (GBTRegressor, GeneralizedLinearRegression, LinearRegression,
                                   RandomForestRegressor)
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetflow.functions import draws
from streetflow.operators.forests import LargeForestClassifier

SEED = 5043
CLASSIFIER_FEATURES = ["maxSpeed", "averageSpeed", "turnsCount", "hour"]
EXPLORATORY_FEATURES = ["maxSpeed", "averageSpeed", "turnsCount", "hour", "minute",
                        "start_vertex_id", "stop_vertex_id"]
FORECAST_NUMERIC = ["t_0_density", "delta_1", "delta_2", "delta_3", "time_of_day_sin"]
FORECAST_FLAGS = ["border_edge", "two_way_edge"]
FORECAST_MODELS = ("linear", "gaussian", "poisson", "forest", "boosted")


def with_bus_label(df: DataFrame, type_col: str = "type", positive: str = "Bus") -> DataFrame:
    """Add ``label``: 1.0 for the positive class, 0.0 otherwise (NULL if no type)."""
    if type_col not in df.columns:
        return df.withColumn("label", F.lit(None).cast("double"))
    return df.withColumn("label", F.when(F.col(type_col).isNull(), None)
                         .when(F.col(type_col) == positive, 1.0).otherwise(0.0))


def assemble_features(cols, invalid: str = "error", output: str = "features") -> VectorAssembler:
    """Numeric columns into one vector; ``invalid`` is 'error', 'skip' or 'keep'."""
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid=invalid)


def forest_classifier(trees: int = 20, depth: int = 10, bins: int = 32,
                      impurity: str = "gini") -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=bins, impurity=impurity,
                                  seed=SEED, labelCol="label", featuresCol="features")


def large_forest_classifier(trees: int = 100, depth: int = 10, bins: int = 32) -> LargeForestClassifier:
    """The forest for single observations, of which there are far more than vehicles."""
    return LargeForestClassifier(trees, depth, bins, SEED)


def logistic_classifier(threshold: float = 0.5) -> LogisticRegression:
    return LogisticRegression(maxIter=100, regParam=0.02, elasticNetParam=0.8,
                              threshold=threshold, labelCol="label", featuresCol="features")


def svm_classifier() -> LinearSVC:
    return LinearSVC(maxIter=20, regParam=0.1, labelCol="label", featuresCol="features")


def classifier_pipeline(estimator, cols=CLASSIFIER_FEATURES, invalid: str = "error") -> Pipeline:
    return Pipeline(stages=[assemble_features(cols, invalid), estimator])


def fit_classifier(train: DataFrame, estimator, cols=CLASSIFIER_FEATURES) -> PipelineModel:
    """Fit ``estimator`` on labelled rows (Bus = 1)."""
    return classifier_pipeline(estimator, cols).fit(with_bus_label(train))


def score_probabilities(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` of the positive class and ``prediction`` (> 0.5)."""
    scored = model.transform(with_bus_label(df))
    prob = vector_to_array("probability")[1]
    return (scored.withColumn("_p", prob)
            .select(*df.columns, F.col("label").cast("int").alias("label"),
                    (F.col("_p") > 0.5).cast("int").alias("prediction"),
                    F.col("_p").alias("probability")))


def score_margins(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the raw margin ``score`` and ``prediction`` (score > 0)."""
    scored = model.transform(with_bus_label(df))
    margin = vector_to_array("rawPrediction")[1]
    return (scored.withColumn("_s", margin)
            .select(*df.columns, F.col("label").cast("int").alias("label"),
                    (F.col("_s") > 0).cast("int").alias("prediction"), F.col("_s").alias("score")))


def hard_pr_evaluator() -> BinaryClassificationEvaluator:
    """Area under precision-recall of hard 0/1 predictions."""
    return BinaryClassificationEvaluator(rawPredictionCol="prediction", labelCol="label",
                                         metricName="areaUnderPR")


def with_fold(rows: DataFrame, folds: int, id_col: str = "id") -> DataFrame:
    """Add ``fold``, which only the row's id decides."""
    return rows.withColumn("fold", F.floor(draws.uniform(SEED, "grid_fold", F.col(id_col)) * folds).cast("int"))


def tune_forest_classifier(train: DataFrame, cols=CLASSIFIER_FEATURES, bins=(20, 25, 30),
                           depths=(4, 6, 8, 10), folds: int = 3, parallelism: int = 4):
    """Cross-validated grid search of forest bins and depth by hard PR area.

    A vehicle is in the same fold however the rows are partitioned.
    Returns the refitted best pipeline and one row per grid point with its
    mean area; ties go to the smaller depth, then fewer bins.
    """
    forest = forest_classifier()
    pipeline = classifier_pipeline(forest, cols)
    grid = (ParamGridBuilder().addGrid(forest.maxBins, list(bins))
            .addGrid(forest.maxDepth, list(depths)).build())
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=hard_pr_evaluator(),
                        numFolds=folds, seed=SEED, parallelism=parallelism, foldCol="fold")
    fitted = cv.fit(with_fold(with_bus_label(train), folds))
    rows = []
    for params, metric in zip(grid, fitted.avgMetrics):
        rows.append((int(params[forest.maxBins]), int(params[forest.maxDepth]), float(metric)))
    best = sorted(rows, key=lambda r: (-r[2], r[1], r[0]))[0]
    spark = train.sparkSession
    table = spark.createDataFrame(
        [(b, d, m, (b, d) == (best[0], best[1])) for b, d, m in rows],
        "max_bins int, max_depth int, area_under_pr double, is_best boolean")
    best_model = classifier_pipeline(forest_classifier(bins=best[0], depth=best[1]), cols).fit(
        with_bus_label(train))
    return best_model, table


def persist_model(model, path: str) -> None:
    """Save a fitted model, overwriting what is there."""
    model.write().overwrite().save(path)


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def _flag_encoders(flags=FORECAST_FLAGS):
    indexers = [StringIndexer(inputCol=f, outputCol=f"{f}_index", stringOrderType="frequencyDesc")
                for f in flags]
    encoder = OneHotEncoder(inputCols=[f"{f}_index" for f in flags],
                            outputCols=[f"{f}_slot" for f in flags], dropLast=True)
    return indexers + [encoder]


def forecast_regressor(name: str, reg_param: float = 0.3):
    """The regressor for a model name; unknown names mean linear regression."""
    if name == "gaussian":
        return GeneralizedLinearRegression(family="gaussian", link="identity", maxIter=20,
                                           regParam=reg_param, labelCol="label")
    if name == "poisson":
        return GeneralizedLinearRegression(family="poisson", link="identity", maxIter=20,
                                           regParam=reg_param, labelCol="label")
    if name == "forest":
        return RandomForestRegressor(labelCol="label", featuresCol="indexed", seed=SEED)
    if name == "boosted":
        return GBTRegressor(maxIter=100, labelCol="label", featuresCol="indexed", seed=SEED)
    return LinearRegression(maxIter=20, regParam=reg_param, elasticNetParam=0.8, labelCol="label")


def forecast_pipeline(name: str, poisson_link: str = "identity", reg_param: float = 0.3) -> Pipeline:
    """Flag encoders, assembler (invalid rows skipped) and the named regressor.

    Tree models first mark vector slots with at most 20 values as categorical.
    """
    stages = _flag_encoders()
    stages.append(assemble_features(FORECAST_NUMERIC + [f"{f}_slot" for f in FORECAST_FLAGS],
                                    "skip"))
    regressor = forecast_regressor(name, reg_param)
    if name == "poisson":
        regressor.setLink(poisson_link)
    if name in ("forest", "boosted"):
        stages.append(VectorIndexer(inputCol="features", outputCol="indexed", maxCategories=20))
    stages.append(regressor)
    return Pipeline(stages=stages)


def fit_forecaster(train: DataFrame, name: str = "gaussian", poisson_link: str = "identity",
                   reg_param: float = 0.3) -> PipelineModel:
    return forecast_pipeline(name, poisson_link, reg_param).fit(train)


def forecast(model: PipelineModel, frame: DataFrame, keep=("edge", "interval_id", "label")) -> DataFrame:
    """Score frame rows: the kept columns plus ``prediction``."""
    return model.transform(frame).select(*keep, "prediction")


def linear_model_summary(model: PipelineModel) -> DataFrame:
    """Coefficients, standard errors, t and p values of a fitted GLM stage."""
    glm = model.stages[-1]
    summary = glm.summary
    names = feature_names(model)
    coefs = list(glm.coefficients.toArray()) + [glm.intercept]
    try:
        errors, tvals, pvals = (summary.coefficientStandardErrors, summary.tValues, summary.pValues)
    except UnsupportedOperationException:
        # A penalised fit has no standard errors.
        errors = tvals = pvals = [None] * len(coefs)
    rows = [(n, float(c), _f(e), _f(t), _f(p))
            for n, c, e, t, p in zip(names + ["intercept"], coefs, errors, tvals, pvals)]
    return _session().createDataFrame(rows, "feature string, coefficient double, std_error double, "
                                       "t_value double, p_value double")


def _f(v):
    return None if v is None else float(v)


def _session():
    from pyspark.sql import SparkSession
    return SparkSession.getActiveSession()


def feature_names(model: PipelineModel, column: str = "features") -> list[str]:
    """Names of the assembled vector's slots, from the assembler's inputs."""
    for stage in model.stages:
        if isinstance(stage, VectorAssembler):
            return list(stage.getInputCols())
    return []


def feature_importances(model: PipelineModel, label: str) -> DataFrame:
    """Importance of each named input feature of a tree model (sums to 1)."""
    tree = model.stages[-1]
    # A road flag's slot stands for the flag itself.
    names = [n.removesuffix("_slot") for n in feature_names(model)]
    values = list(tree.featureImportances.toArray())
    rows = [(label, n, float(v)) for n, v in zip(names, values)]
    return _session().createDataFrame(rows, "model string, feature string, importance double")
