"""Measure how much each classifier's performance depends on data leakage from outside a case's month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart.churn import sampling
from callmart.churn.cases import CORRECTIONS, LABEL, build_base_cases, apply_corrections
from callmart.churn.evaluation import area_under_roc
from callmart.churn.models import ALGORITHMS
from callmart.functions import money
from callmart.operators.frames import materialize, small_frame
from callmart.periods import ObservationWindow
from callmart.plans.model_study import model_name, write_tested_models
from callmart.session import map_concurrently
from callmart.sources.store import Output, Store

STUDY_TABLE = "leakage_study"
VARIANTS = {"none": (), **{name: (name,) for name in CORRECTIONS}, "all": CORRECTIONS}
# When training a decision tree and a random forest, MLlib caches about 400 bytes per case and spills any excess to
# disk. Variants run concurrently only while their total cases per core stay within this limit.
CACHED_CASES_PER_CORE = 750_000

_STUDY_SCHEMA = (
    "correction string, model string, test_cases bigint, test_churners bigint, service_cases bigint, "
    "tenure_sum decimal(18,2), accuracy double, auc double"
)


def study_leakage(
    fact: DataFrame, customers: DataFrame, window: ObservationWindow, store: Store
) -> DataFrame:
    """Train and evaluate every algorithm with no leakage corrections, with each one alone, and with all of them.

    Publishes the models, their test predictions and a comparison table, which is also returned. The drop in ``auc``
    from the ``none`` baseline measures each leak's effect. ``auc`` is null unless the test set has both classes.
    """
    cases = materialize(
        sampling.with_split(build_base_cases(fact, customers, window)), "cases"
    )
    max_cached_cases = (
        CACHED_CASES_PER_CORE * store.spark.sparkContext.defaultParallelism
    )

    def run_variant(variant: str) -> tuple[list[Output], list[tuple]]:
        corrected_cases = apply_corrections(
            cases, VARIANTS[variant], keep=("bucket", "split")
        )
        test_set = sampling.select_test_set(corrected_cases)
        outputs = write_tested_models(
            store, sampling.training_set(corrected_cases), test_set, ALGORITHMS, variant
        )
        positive_counts = (
            F.count_if(F.col(name) == 1) for name in (LABEL, "made_custserv")
        )
        test_stats = test_set.agg(
            F.count("*"), *positive_counts, money.total("years_under_contract")
        ).first()
        outputs_by_name = {output.name: output for output in outputs}
        has_both_classes = 0 < test_stats[1] < test_stats[0]

        def evaluate_model(algorithm: str) -> tuple:
            predictions = store.scan(
                outputs_by_name[f"{model_name(algorithm, variant)}_predictions"]
            )
            accuracy = predictions.agg(
                F.avg((F.col("prediction") == F.col(LABEL)).cast("int"))
            ).first()[0]
            return (
                variant,
                algorithm,
                *test_stats,
                accuracy,
                area_under_roc(predictions) if has_both_classes else None,
            )

        return outputs, map_concurrently(store.spark, evaluate_model, ALGORITHMS)

    results = map_concurrently(
        store.spark,
        run_variant,
        VARIANTS,
        at_once=max(max_cached_cases // (cases.count() + 1), 1),
    )
    comparison = small_frame(
        store.spark, [row for _, rows in results for row in rows], _STUDY_SCHEMA
    ).coalesce(1)
    store.publish(
        store.write(STUDY_TABLE, comparison),
        *(output for outputs, _ in results for output in outputs),
    )
    return store.read(STUDY_TABLE)
