"""Queries for preprocessing test results and training, evaluating and applying the yield model.

Models use the ``DESIGNED`` configuration's 1,500 trees unless another count is given. Each level of
each tree runs one Spark job, so training takes minutes even on a small table.
"""

from dataclasses import replace

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from waferlytics.functions import yields
from waferlytics.functions.values import to_finite_double_array, string_array_literal
from waferlytics.models.boosting import BASELINE, DESIGNED
from waferlytics.models.features import SCALED, fit_scaler
from waferlytics.models.yield_model import YieldModel
from waferlytics.operators import metrics, outliers
from waferlytics.operators.reshaping import unpivot
from waferlytics.plans.yield_prediction import YieldStudy, predict_new_wafers
from waferlytics.sources.scratch import create_scratch_folder
from waferlytics.sources.tables import read_table


def log_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wafer's label (log yield loss) and the yield from its inverse transform."""
    label = yields.log_yield(col("yield_pct"))
    return read_table(spark, data_dir, "yield_wafers").select(
        "wafer_id",
        "lot_id",
        label.alias("log_yield"),
        yields.restore_yield(label).alias("restored_yield"),
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the wafers in the 10% holdout set."""
    is_holdout = yields.is_holdout(col("wafer_id")).alias("is_holdout")
    return read_table(spark, data_dir, "yield_wafers").select(
        "wafer_id", "lot_id", is_holdout
    )


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wafers that remain after removing IQR outliers one feature at a time."""
    study = _load_study(spark, data_dir)
    inliers = outliers.iqr_filter(study.table, study.features)
    return inliers.select("wafer_id", "lot_id", "tested_at", "product_code")


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outlier fences and rejected rows for all features at once, by approximate quartiles."""
    study = _load_study(spark, data_dir)
    return outliers.ApproximateFences(study.table, study.features).report()


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the features of tested and new wafers with a min-max scaler fit on the tested ones."""
    study = _load_study(spark, data_dir)
    path = str(create_scratch_folder(spark, "scale") / "scaler")
    scaler = fit_scaler(study.table, study.features)
    scaler.save(path)

    def scale_table(table_name: str, transformer: SQLTransformer) -> DataFrame:
        table = read_table(spark, data_dir, table_name)
        return unpivot(
            transformer.transform(table).withColumn("origin", lit(table_name)),
            ["origin", "wafer_id"],
            feature=string_array_literal(study.features),
            raw_value=to_finite_double_array(table, study.features),
            scaled=col(SCALED),
        )

    return scale_table("yield_wafers", scaler).union(
        scale_table("new_wafers", SQLTransformer.load(path))
    )


def score_yield_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how reliably each feature explains the label between and within lots."""
    return _load_study(spark, data_dir).feature_scores()


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline that predicts each wafer's yield from the other wafers in its lot."""
    baseline = metrics.lot_mate_baseline(_load_study(spark, data_dir).labelled)
    return metrics.regression_metrics(baseline).drop("mse_log")


def quartic_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartic loss and its derivatives for the leave-one-out lot baseline."""
    baseline = metrics.lot_mate_baseline(_load_study(spark, data_dir).labelled)
    return metrics.with_quartic_loss(
        baseline.select("wafer_id", "lot_id", "label", "prediction")
    )


def train_yield_model(
    spark: SparkSession, data_dir: str, trees: int = DESIGNED.trees
) -> DataFrame:
    """Train and save the ``DESIGNED`` model, and return each valid wafer's predicted yield."""
    return _train_and_predict(_load_study(spark, data_dir), trees)


def train_quartic_model(
    spark: SparkSession, data_dir: str, trees: int = DESIGNED.trees
) -> DataFrame:
    """Like ``train_yield_model``, but use quartic loss to penalize large errors more heavily."""
    return _train_and_predict(_load_study(spark, data_dir), trees, "quartic")


def train_on_filtered_wafers(
    spark: SparkSession, data_dir: str, trees: int = DESIGNED.trees
) -> DataFrame:
    """Like ``train_yield_model``, but remove outlier wafers first."""
    return _train_and_predict(_load_study(spark, data_dir).without_outliers(), trees)


def evaluate_yield_model(
    spark: SparkSession, data_dir: str, trees: int = DESIGNED.trees
) -> DataFrame:
    """Compare the ``DESIGNED`` model with a default-settings baseline on the same holdout set."""
    candidates = {"designed": replace(DESIGNED, trees=trees), "baseline": BASELINE}
    return _load_study(spark, data_dir).compare(candidates)


def tune_yield_model(
    spark: SparkSession, data_dir: str, trees: int = DESIGNED.trees
) -> DataFrame:
    """Run five random and ten guided hyperparameter trials and return their holdout scores."""
    return _load_study(spark, data_dir).tune(replace(DESIGNED, trees=trees))


def feature_importance(
    spark: SparkSession, data_dir: str, trees: int = DESIGNED.trees
) -> DataFrame:
    """Return each feature's share of the total split gain in the ``DESIGNED`` model."""
    return (
        _load_study(spark, data_dir)
        .train(replace(DESIGNED, trees=trees))
        .importances(spark)
    )


def predict_yield(
    spark: SparkSession, data_dir: str, trees: int = DESIGNED.trees
) -> DataFrame:
    """Predict the yield of new wafers using a model that has been saved and reloaded."""
    model = YieldModel.load(spark, store_designed_model(spark, data_dir, trees))
    return predict_new_wafers(model, read_table(spark, data_dir, "new_wafers"))


def store_designed_model(
    spark: SparkSession, data_dir: str, trees: int = DESIGNED.trees
) -> str:
    """Train the ``DESIGNED`` model, save it to a scratch folder and return the path."""
    path = str(create_scratch_folder(spark, "model"))
    _load_study(spark, data_dir).train(replace(DESIGNED, trees=trees)).save(spark, path)
    return path


def _load_study(spark: SparkSession, data_dir: str) -> YieldStudy:
    return YieldStudy(read_table(spark, data_dir, "yield_wafers"))


def _train_and_predict(
    study: YieldStudy, trees: int, loss: str = "squared"
) -> DataFrame:
    path = str(create_scratch_folder(study.table.sparkSession, "model"))
    model = study.train_and_store(path, replace(DESIGNED, trees=trees), loss)
    columns = ("wafer_id", "lot_id", "yield_pct", "is_holdout", "predicted")
    return study.predictions(model).select(*columns, lit(model.trees).alias("trees"))
