"""MLlib churn classifiers: decision tree, naive Bayes and random forest.

Tree models use MLlib regressors on the 0/1 label. Variance impurity then selects the same splits as Gini
impurity, and a leaf's mean is its churn rate. MLlib classifiers would merge sibling leaves that predict the
same class. When churn is rare, that prunes nearly all leaves and gives every case the same probability.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.churn.cases import LABEL
from callmart.churn.preparation import FeaturePreprocessor
from callmart.functions.flags import flag
from callmart.sources import files

DECISION_TREE = "decision_tree"
NAIVE_BAYES = "naive_bayes"
RANDOM_FOREST = "random_forest"
ALGORITHMS = (DECISION_TREE, NAIVE_BAYES, RANDOM_FOREST)

SCORE_COLUMNS = ["prediction", "probability", "churn_probability"]

# Tree models train on the minimum number of partitions plus one per CASES_PER_PARTITION cases.
MIN_TRAINING_PARTITIONS = 3
CASES_PER_PARTITION = 200_000

_MODEL_CLASSES = {
    DECISION_TREE: DecisionTreeRegressionModel,
    NAIVE_BAYES: NaiveBayesModel,
    RANDOM_FOREST: RandomForestRegressionModel,
}


@dataclass(frozen=True)
class TrainingSettings:
    """Algorithm and hyperparameters. Naive Bayes ignores the tree parameters."""

    algorithm: str
    max_depth: int = 5
    trees: int = 20
    min_cases_per_leaf: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.algorithm not in ALGORITHMS:
            raise ValueError(
                f"Unknown algorithm {self.algorithm}; choose from {', '.join(ALGORITHMS)}."
            )

    def estimator(self) -> Estimator:
        """Create an MLlib estimator with these settings."""
        if self.algorithm == NAIVE_BAYES:
            return NaiveBayes(labelCol=LABEL)
        tree_params = {
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_cases_per_leaf,
            "seed": self.seed,
        }
        if self.algorithm == DECISION_TREE:
            return DecisionTreeRegressor(labelCol=LABEL, **tree_params)
        return RandomForestRegressor(
            labelCol=LABEL,
            numTrees=self.trees,
            featureSubsetStrategy="sqrt",
            **tree_params,
        )


@dataclass(frozen=True)
class ChurnModel:
    """A trained model with its settings and feature preprocessor.

    If the training set does not contain both classes, ``fitted`` is ``None`` and every case is scored with
    the training churn rate.
    """

    settings: TrainingSettings
    preparation: FeaturePreprocessor
    fitted: Model | None

    @classmethod
    def train(
        cls,
        training: DataFrame,
        settings: TrainingSettings,
        preprocessor: FeaturePreprocessor,
    ) -> ChurnModel:
        """Train a model to predict ``churned``, using the same cases the preprocessor was fitted on."""
        if preprocessor.churner_count in (0, preprocessor.case_count):
            return cls(settings, preprocessor, None)
        examples = _with_features(training, settings, preprocessor)
        if settings.algorithm != NAIVE_BAYES:
            examples = _repartition_deterministically(
                examples, F.xxhash64(*training.columns), preprocessor.case_count
            )
        return cls(
            settings,
            preprocessor,
            settings.estimator().fit(examples.select(LABEL, "features")),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ChurnModel:
        """Load a model written by :meth:`save`."""
        settings = TrainingSettings(**files.read_json(spark, f"{folder}/settings.json"))
        fitted = None
        if "fitted" in files.list_names(spark, folder):
            fitted = (
                _MODEL_CLASSES[settings.algorithm]
                .read()
                .session(spark)
                .load(f"{folder}/fitted")
            )
        return cls(settings, FeaturePreprocessor.load(spark, folder), fitted)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save all artifacts needed for scoring to a new folder."""
        files.create_json(spark, f"{folder}/settings.json", asdict(self.settings))
        self.preparation.save(spark, folder)
        if self.fitted:
            self.fitted.write().session(spark).save(f"{folder}/fitted")

    def score(self, cases: DataFrame) -> DataFrame:
        """Add ``churn_probability``, the most likely class as ``prediction``, and that class's ``probability``."""
        if self.fitted is None:
            scored = cases
            estimate = F.lit(self.preparation.churn_rate)
        else:
            scored = self.fitted.transform(self.with_features(cases))
            is_bayes = self.settings.algorithm == NAIVE_BAYES
            estimate = (
                vector_to_array(F.col("probability"))[1]
                if is_bayes
                else F.col("prediction")
            )
        risk = F.col("churn_probability")
        return scored.select(
            *cases.columns, estimate.alias("churn_probability")
        ).select(
            *cases.columns,
            flag(risk > 0.5).alias("prediction"),
            F.greatest(risk, 1 - risk).alias("probability"),
            risk,
        )

    def with_features(self, cases: DataFrame) -> DataFrame:
        """Add the ``features`` vector expected by the fitted model."""
        return _with_features(cases, self.settings, self.preparation)


def _repartition_deterministically(
    examples: DataFrame, case_hash: Column, case_count: int
) -> DataFrame:
    """Repartition and sort by hash for reproducibility, since tree sampling depends on partitioning and row order."""
    num_partitions = MIN_TRAINING_PARTITIONS + case_count // CASES_PER_PARTITION
    hashed = examples.withColumn("position", case_hash)
    return hashed.repartition(num_partitions, "position").sortWithinPartitions(
        "position"
    )


def _with_features(
    cases: DataFrame, settings: TrainingSettings, preprocessor: FeaturePreprocessor
) -> DataFrame:
    encoded = preprocessor.with_codes(cases)
    if settings.algorithm == NAIVE_BAYES:
        return _with_one_hot_features(encoded, preprocessor)
    return encoded.withColumn(
        "features", array_to_vector(F.array(*preprocessor.columns.values()))
    )


def _with_one_hot_features(
    cases: DataFrame, preprocessor: FeaturePreprocessor
) -> DataFrame:
    """One-hot encode each predictor's bins so that multinomial naive Bayes acts as categorical naive Bayes."""
    vocabulary = [
        f"{name}={level}"
        for name, rule in preprocessor.rules.items()
        for level in range(rule.level_count)
    ]
    tokens = [
        F.concat(F.lit(f"{name}="), level)
        for name, level in preprocessor.levels.items()
    ]
    encoder = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="levels", outputCol="features"
    )
    return encoder.transform(cases.withColumn("levels", F.array(*tokens))).drop(
        "levels"
    )
