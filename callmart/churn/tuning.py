"""Tree depth tuning with k-fold cross-validation."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.churn.cases import CASE_PREDICTORS, LABEL
from callmart.churn.evaluation import area_under_roc
from callmart.churn.models import ChurnModel, TrainingSettings
from callmart.churn.preparation import FeaturePreprocessor
from callmart.operators.frames import small_frame
from callmart.session import map_concurrently

NUM_FOLDS = 3


@dataclass(frozen=True)
class Trial:
    """Validation metrics for one candidate on one fold. ``auc`` is ``None`` unless the fold has both classes."""

    settings: TrainingSettings
    fold: int
    fold_cases: int
    fold_churners: int
    auc: float | None


def cross_validate(
    train_df: DataFrame,
    candidates: Sequence[TrainingSettings],
    num_folds: int = NUM_FOLDS,
) -> list[Trial]:
    """Evaluate each candidate on each fold, fitting the preprocessor and model on the remaining folds.

    Folds are assigned by hash bucket. MLlib's ``CrossValidator`` is not used because it would refit the
    preprocessor for each candidate and does not report per-fold metrics.
    """
    spark = train_df.sparkSession
    fold_col = F.col("bucket") % num_folds
    count_rows = train_df.groupBy(fold_col).agg(F.count("*"), F.sum(LABEL)).collect()
    fold_sizes = {
        fold: (case_count, churner_count)
        for fold, case_count, churner_count in count_rows
    }
    fold_train_dfs = [train_df.filter(fold_col != fold) for fold in range(num_folds)]
    preprocessors = map_concurrently(
        spark, lambda df: FeaturePreprocessor.learn(df, CASE_PREDICTORS), fold_train_dfs
    )

    def run_trial(settings: TrainingSettings, fold: int) -> Trial:
        case_count, churner_count = fold_sizes.get(fold, (0, 0))
        if churner_count in (0, case_count):
            return Trial(settings, fold, case_count, churner_count, None)
        model = ChurnModel.train(fold_train_dfs[fold], settings, preprocessors[fold])
        return Trial(
            settings,
            fold,
            case_count,
            churner_count,
            area_under_roc(model.score(train_df.filter(fold_col == fold))),
        )

    return map_concurrently(
        spark, lambda args: run_trial(*args), product(candidates, range(num_folds))
    )


def select_best_settings(trials: Sequence[Trial], algorithm: str) -> TrainingSettings:
    """Return the algorithm's settings with the highest mean AUC, breaking ties by smallest ``max_depth``."""

    def mean_auc(settings: TrainingSettings) -> float:
        auc_scores = [
            trial.auc
            for trial in trials
            if trial.settings == settings and trial.auc is not None
        ]
        return fmean(auc_scores) if auc_scores else 0.0

    candidates = [
        trial.settings for trial in trials if trial.settings.algorithm == algorithm
    ]
    return max(
        candidates, key=lambda settings: (mean_auc(settings), -settings.max_depth)
    )


def build_trial_table(
    spark: SparkSession,
    trials: Sequence[Trial],
    best_settings: Sequence[TrainingSettings],
) -> DataFrame:
    """Return one row per trial, flagged as ``chosen`` if its settings are in ``best_settings``."""

    def to_row(trial: Trial) -> tuple:
        fold_metrics = (trial.fold, trial.fold_cases, trial.fold_churners, trial.auc)
        return (
            trial.settings.algorithm,
            trial.settings.max_depth,
            *fold_metrics,
            trial.settings in best_settings,
        )

    return small_frame(
        spark,
        map(to_row, trials),
        "model string, max_depth int, fold int, fold_cases bigint, fold_churners bigint, auc double, chosen boolean",
    )
