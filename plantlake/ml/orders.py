"""Predict a work order's scrap rate, risk of high scrap and duration.

All three are linear models over the target-encoded machine and product plus a few numeric
features. Scrap rates and durations are multiplicative and long-tailed, so they are modeled on a
log scale, where the mean represents a typical order.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    when,
)

from plantlake.functions.times import timestamp_literal
from plantlake.ml.effects import fit_effects, with_effects
from plantlake.ml.evaluation import Backtest, record_evaluation
from plantlake.session import materialize
from plantlake.sources.folders import Folder

FACTORS = ("machine", "produit")
HIGH_SCRAP_PCT = 5
REGULARIZATION = 1e-3

# MLlib adds partial sums in task completion order. Rounding hides the resulting floating-point noise.
DECIMALS = 5

# The sentinel planned quantity for "no limit", and the quantity imputed for such an order.
UNLIMITED_PLAN = 999_999_999
NOMINAL_PLAN = 1_000

_HAS_PLAN = f"(qte_prevue > 0 AND qte_prevue < {UNLIMITED_PLAN}) IS TRUE"
_LOG_PLAN = f"ln(if({_HAS_PLAN}, qte_prevue, {NOMINAL_PLAN}))"
_LOG_SCRAP = "ln(1 + least(greatest(taux_rebut_pct, 0), 100))"
_PLANNING_FEATURES = (_LOG_PLAN, f"int({_HAS_PLAN})")


@dataclass(frozen=True)
class Task:
    """An order prediction task, defined by SQL expressions over the feature table.

    ``signal`` is the target used to fit the machine and product effects. A regression uses it as
    the label, and ``prediction`` converts the model's ``score`` back to the unit of ``actual``. A
    classifier uses ``actual`` as the label, and its ``score`` is a probability.
    """

    name: str
    eligible: str
    actual: str
    signal: str
    inputs: Sequence[str]
    prediction: str
    output_names: tuple[str, str]
    measure: Callable[[DataFrame, DataFrame], DataFrame]
    is_classifier: bool = False


def mean_absolute_error(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Compute the mean absolute error. The baseline always predicts the training median."""
    return _evaluate_against_median(
        scored, training, lambda pred: avg(F.abs(pred - col("actual")))
    )


def median_relative_error(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Compute the median relative error. The baseline always predicts the training median."""
    return _evaluate_against_median(
        scored,
        training,
        lambda pred: percentile_approx(F.abs(pred / col("actual") - 1), 0.5),
    )


def area_under_roc(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Compute ROC AUC, which is null unless both classes occur. The baseline is a constant risk."""
    labeled = scored.selectExpr("predicted AS rawPrediction", "double(actual) AS label")
    auc = (
        None if scored.isEmpty() else BinaryClassificationEvaluator().evaluate(labeled)
    )
    return scored.agg(
        when(F.min("actual") != F.max("actual"), lit(auc)).alias("value"),
        lit(0.5).alias("baseline"),
        count("*").alias("n_test"),
    )


def _loss_fraction(pct_col: str) -> str:
    return f"1 - least(greatest(coalesce({pct_col}, 90), 0), 150) / 100"


# An order's own scrap figures, quality and OEE are excluded from the features to avoid target leakage.
SCRAP_RATE = Task(
    name="scrap_rate",
    eligible="taux_rebut_pct IS NOT NULL",
    actual="taux_rebut_pct",
    signal=_LOG_SCRAP,
    inputs=(
        "ln(1 + greatest(qte_produite, 0))",
        "ln(1 + nb_arrets)",
        "ln(1 + nb_arrets_longs)",
        "ln(1 + duree_arrets_totale_min)",
        _loss_fraction("disponibilite_pct"),
        _loss_fraction("performance_pct"),
    ),
    prediction="least(greatest(exp(score) - 1, 0), 100)",
    output_names=("taux_rebut_pct", "predicted_pct"),
    measure=mean_absolute_error,
)
HIGH_SCRAP = Task(
    name="high_scrap",
    eligible="taux_rebut_pct IS NOT NULL",
    actual=f"taux_rebut_pct > {HIGH_SCRAP_PCT}",
    signal=_LOG_SCRAP,
    inputs=_PLANNING_FEATURES,
    prediction="score",
    output_names=("is_high_scrap", "risk"),
    measure=area_under_roc,
    is_classifier=True,
)
# The target is log minutes per planned piece, since that rate varies by machine and product.
DURATION = Task(
    name="duration",
    eligible="duree_of_min > 0 AND qte_prevue > 0 AND qte_produite > 0",
    actual="duree_of_min",
    signal=f"ln(duree_of_min) - {_LOG_PLAN}",
    inputs=_PLANNING_FEATURES,
    prediction=f"exp(least(greatest(score + {_LOG_PLAN}, -5), 25))",
    output_names=("duree_of_min", "predicted_min"),
    measure=median_relative_error,
)
TASKS = (SCRAP_RATE, HIGH_SCRAP, DURATION)


def deduplicate_orders(features: DataFrame) -> DataFrame:
    """Remove duplicates caused by product codes with several labels, keeping the label that sorts first."""
    group_cols = [name for name in features.columns if name != "produit"]
    return features.groupBy(*group_cols).agg(F.min("produit").alias("produit"))


def fit(task: Task, training: DataFrame, folder: Folder) -> None:
    """Train on orders (one row each) and save the model to a new folder."""
    effects = (folder / "effects").store(
        fit_effects(training, FACTORS, task.signal, "code_of")
    )
    label = expr(task.actual if task.is_classifier else task.signal).cast("double")
    encoded = _encode_features(task, training, effects, training=True)
    examples = materialize(encoded.select("inputs", label.alias("label")))
    estimator = LogisticRegression if task.is_classifier else LinearRegression
    model = estimator(regParam=REGULARIZATION).fit(_with_feature_vector(examples))
    model.save((folder / "linear").path)


def predict(task: Task, orders: DataFrame, folder: Folder) -> DataFrame:
    """Add ``predicted`` using a saved model. It is never null, even for missing or unseen values."""
    effects = orders.sparkSession.read.parquet((folder / "effects").path)
    model_type = (
        LogisticRegressionModel if task.is_classifier else LinearRegressionModel
    )
    model = model_type.load((folder / "linear").path)
    scored = model.transform(
        _with_feature_vector(_encode_features(task, orders, effects, training=False))
    )
    score = (
        vector_to_array("probability")[1] if task.is_classifier else col("prediction")
    )
    predicted = F.round(expr(task.prediction), DECIMALS)
    return scored.withColumn("score", score).select(
        *orders.columns, predicted.alias("predicted")
    )


def backtest(
    task: Task, features: DataFrame, cutoff: datetime, folder: Folder
) -> Backtest:
    """Train on the orders that started before the cutoff, and score the rest with the saved model.

    If the training set is empty, no model is saved and no predictions are returned.
    """
    orders = materialize(deduplicate_orders(features.filter(task.eligible)))
    orders = orders.withColumn("actual", expr(task.actual))
    is_before_cutoff = col("date_debut") < timestamp_literal(cutoff)
    training = orders.filter(is_before_cutoff)
    if training.isEmpty():
        scored = training.selectExpr("code_of", "actual", "double(NULL) AS predicted")
    else:
        fit(task, training, folder)
        predictions = predict(task, orders.filter(~is_before_cutoff), folder)
        scored = materialize(predictions.select("code_of", "actual", "predicted"))
    metrics = task.measure(scored, training)
    evaluation = record_evaluation(metrics, task.name, task.measure.__name__, folder)
    return Backtest(scored.toDF("code_of", *task.output_names), evaluation)


def _encode_features(
    task: Task, orders: DataFrame, effects: DataFrame, *, training: bool
) -> DataFrame:
    feature_exprs = (*(f"{factor}_effect" for factor in FACTORS), *task.inputs)
    encoded = with_effects(orders, effects, FACTORS, "code_of", training=training)
    return encoded.withColumn(
        "inputs", array(*(expr(f"double({sql})") for sql in feature_exprs))
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("inputs"))


def _evaluate_against_median(
    scored: DataFrame, training: DataFrame, error_metric: Callable[[Column], Column]
) -> DataFrame:
    median = training.selectExpr("double(percentile_approx(actual, 0.5))").first()[0]
    return scored.agg(
        error_metric(col("predicted")).alias("value"),
        error_metric(lit(median).cast("double")).alias("baseline"),
        count("*").alias("n_test"),
    )
