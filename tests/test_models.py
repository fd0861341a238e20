"""Tests for churn model preprocessing, training, evaluation and explainability."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from math import log, prod
from statistics import fmean
from unittest.mock import patch

import pytest
from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart.churn import explain, sampling
from callmart.churn import queries as churn_queries
from callmart.churn.cases import CASE_KEY, CASE_PREDICTORS, NUMERIC_PREDICTORS
from callmart.churn.evaluation import (
    area_under_roc,
    compute_confusion_matrix,
    compute_feature_drift,
    compute_lift_deciles,
    compute_risk_bands,
)
from callmart.churn.models import (
    ALGORITHMS,
    DECISION_TREE,
    NAIVE_BAYES,
    RANDOM_FOREST,
    ChurnModel,
    TrainingSettings,
)
from callmart.churn.preparation import LISTED_VALUES, FeaturePreprocessor
from callmart.operators.frames import small_frame
from callmart.periods import DEFAULT_WINDOW
from callmart.plans import model_study, retention
from callmart.sources.store import Store
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def cases(spark, large_folder) -> DataFrame:
    return churn_queries.churn_case_table(spark, large_folder)


@pytest.fixture(scope="module")
def split(cases) -> DataFrame:
    return sampling.with_split(cases)


@pytest.fixture(scope="module")
def monthly_cases(spark, large_folder) -> DataFrame:
    return churn_queries.churn_cases_point_in_time(spark, large_folder)


def train(train_df: DataFrame, algorithm: str) -> ChurnModel:
    return ChurnModel.train(
        train_df,
        TrainingSettings(algorithm),
        FeaturePreprocessor.learn(train_df, CASE_PREDICTORS),
    )


def pairwise_auc(scored: list) -> float:
    neg_scores = sorted(row.churn_probability for row in scored if not row.churned)
    pos_scores = [row.churn_probability for row in scored if row.churned]
    return fmean(
        (bisect_left(neg_scores, score) + bisect_right(neg_scores, score))
        / 2
        / len(neg_scores)
        for score in pos_scores
    )


def rounded_ratio(numerator: int, denominator: int) -> Decimal | None:
    return (
        (Decimal(numerator) / denominator).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        if denominator
        else None
    )


def test_preprocessing_preserves_numeric_order_and_distinct_categories(
    spark, split, tmp_path
):
    FeaturePreprocessor.learn(sampling.training_set(split), CASE_PREDICTORS).save(
        spark, str(tmp_path)
    )
    for name, feature_col in FeaturePreprocessor.load(
        spark, str(tmp_path)
    ).columns.items():
        pairs = collect_rows(
            split.select(name, feature_col.alias("prepared")).distinct().orderBy(name)
        )
        assert len({value for value, _ in pairs}) == len(pairs) and None not in [
            result for _, result in pairs
        ]
        results = [result for value, result in pairs if value is not None]
        assert len(set(results)) == len(results)
        assert name not in NUMERIC_PREDICTORS or results == sorted(results)


def test_preprocessing_is_independent_of_partitioning(split):
    train_df = sampling.training_set(split)
    baseline, repartitioned = (
        FeaturePreprocessor.learn(df, CASE_PREDICTORS)
        for df in (train_df, train_df.repartition(7))
    )
    assert baseline == repartitioned
    assert_same_rows(
        split.select(*baseline.columns.values()),
        split.select(*repartitioned.columns.values()),
    )
    assert_same_rows(
        compute_feature_drift(baseline, train_df, split),
        compute_feature_drift(repartitioned, train_df.repartition(7), split),
    )


def test_bin_edges_are_deciles(spark):
    df = spark.range(1, 101).selectExpr("id AS age", "0 AS churned")
    assert FeaturePreprocessor.learn(df, ["age"]).scales["age"].deciles == list(
        range(10, 100, 10)
    )


def test_supports_high_cardinality_categorical_features(spark, tmp_path):
    df = spark.range(60_000).selectExpr(
        "string(id % 20000)", "id % 3", "int(id % 5 = 0)"
    )
    df = df.toDF("nrs", "plan_id", "churned")
    FeaturePreprocessor.learn(df, ["plan_id", "nrs"]).save(spark, str(tmp_path))
    preprocessor = FeaturePreprocessor.load(spark, str(tmp_path))
    unseen_df = spark.sql("VALUES ('new', 1, 0), (NULL, 1, 0)")
    assert (tmp_path / "preparation.json").stat().st_size < 1_000
    encoded_df = preprocessor.with_codes(df.union(unseen_df)).select(
        preprocessor.columns["nrs"], preprocessor.levels["nrs"]
    )
    assert [
        encoded_df.select(encoded_df[index]).distinct().count() for index in (0, 1)
    ] == [20_001, LISTED_VALUES]
    for algorithm in ALGORITHMS:
        model = ChurnModel.train(df, TrainingSettings(algorithm), preprocessor)
        assert area_under_roc(model.score(df.union(unseen_df))) > 0.95


def test_inline_and_lookup_table_encodings_match(split):
    inline_encoder = FeaturePreprocessor.learn(split, ["county", "plan_id"])
    with patch("callmart.churn.preparation.LISTED_VALUES", 10):
        lookup_encoder = FeaturePreprocessor.learn(split, ["county", "plan_id"])
    assert (
        list(lookup_encoder.code_tables) == ["county"]
        and not inline_encoder.code_tables
    )
    assert_same_rows(
        *(
            encoder.prepared_values(split, ["county", "plan_id"]).distinct()
            for encoder in (inline_encoder, lookup_encoder)
        )
    )
    rules = explain.extract_tree_rules(
        ChurnModel.train(split, TrainingSettings(DECISION_TREE), lookup_encoder), split
    ).collect()
    counts = (
        lookup_encoder.with_codes(split)
        .agg(*(F.count_if(F.expr(rule.rule)) for rule in rules))
        .first()
    )
    assert list(counts) == [rule.case_count + rule.test_cases for rule in rules]


@pytest.mark.parametrize("algorithm", ALGORITHMS)
def test_model_predicts_holdout_churn_before_and_after_reload(
    spark, split, tmp_path, algorithm
):
    model = train(sampling.training_set(split), algorithm)
    test_df = sampling.select_test_set(split)
    scored = model.score(test_df).collect()
    assert pairwise_auc(scored) > 0.8
    assert area_under_roc(model.score(test_df)) == pytest.approx(pairwise_auc(scored))
    for row in scored:
        assert row.prediction == (row.churn_probability > 0.5)
        assert row.probability == (
            row.churn_probability if row.prediction else 1 - row.churn_probability
        )

    model.save(spark, str(tmp_path))
    reloaded = ChurnModel.load(spark, str(tmp_path))
    assert reloaded.settings == model.settings
    assert_same_rows(reloaded.score(test_df), scored)

    edge_case_df = test_df.withColumns(
        {"county": F.lit("Atlantis"), "age": F.lit(None), "total_calls": F.lit(10**12)}
    )
    assert reloaded.score(edge_case_df).filter(
        "churn_probability BETWEEN 0 AND 1"
    ).count() == len(scored)


@pytest.mark.parametrize("algorithm", [NAIVE_BAYES, RANDOM_FOREST])
def test_distributed_training_is_independent_of_input_partitioning(split, algorithm):
    with patch.object(
        Estimator, "fit", autospec=True, side_effect=Estimator.fit
    ) as fit_spy:
        baseline, repartitioned = (
            train(df, algorithm) for df in (split, split.repartition(7))
        )
    assert (
        fit_spy.call_args.args[1].select(F.spark_partition_id()).distinct().count() > 2
    )
    assert_same_rows(baseline.score(split), repartitioned.score(split))


def test_naive_bayes_matches_closed_form(split):
    model = train(split, NAIVE_BAYES)
    rows = collect_rows(
        model.score(split).select(
            "churn_probability", "churned", *model.preparation.levels.values()
        )
    )
    class_counts = Counter(row[1] for row in rows)
    feature_counts = Counter(
        (row[1], feature) for row in rows for feature in enumerate(row[2:])
    )
    total_levels = sum(rule.level_count for rule in model.preparation.rules.values())

    def unnormalized_posterior(label: int, levels: tuple) -> float:
        total = class_counts[label] * len(levels) + total_levels
        return (class_counts[label] + 1) * prod(
            (feature_counts[label, feature] + 1) / total
            for feature in enumerate(levels)
        )

    expected = [
        unnormalized_posterior(1, row[2:])
        / (unnormalized_posterior(0, row[2:]) + unnormalized_posterior(1, row[2:]))
        for row in rows
    ]
    assert [row[0] for row in rows] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("kept", "risk"), [("churned = 0", 0.0), ("churned = 1", 1.0), ("false", 0.0)]
)
def test_single_class_or_empty_training_set_predicts_base_rate(
    spark, split, tmp_path, kept, risk
):
    train(split.filter(kept), RANDOM_FOREST).save(spark, str(tmp_path))
    assert collect_rows(
        ChurnModel.load(spark, str(tmp_path))
        .score(split)[["churn_probability"]]
        .distinct()
    ) == [(risk,)]


def test_study_metrics_match_stored_predictions(spark, cases, split, store):
    model_study.study_models(cases, store)
    published = Store(spark, store.root)
    matrices = model_study.study_matrices(published).collect()
    training_filters = {
        "full": "bucket > 20",
        "undersampled": "bucket > if(churned = 1, 20, 80)",
    }

    summary = model_study.study_summary(published).collect()
    assert sorted(row[:2] for row in summary) == sorted(
        product(ALGORITHMS, training_filters)
    )
    for row in summary:
        name = model_study.model_name(row.model, row.training_set)
        predictions = published.read(f"{name}_predictions").collect()
        assert pairwise_auc(predictions) > 0.8
        cells = Counter((case.churned, case.prediction) for case in predictions)
        assert (
            Counter({cell[2:4]: cell.value for cell in matrices if cell[:2] == row[:2]})
            == cells
        )
        assert (
            row.training_cases
            == split.filter(training_filters[row.training_set]).count()
        )
        assert (
            row.training_cases
            == model_study.read_model(published, published[name]).preparation.case_count
        )
        assert row.test_cases == cells.total() == split.filter("bucket <= 20").count()
        assert row.baseline_accuracy == rounded_ratio(
            cells[0, 0] + cells[0, 1], row.test_cases
        )
        assert row.accuracy == rounded_ratio(cells[0, 0] + cells[1, 1], row.test_cases)
        assert row.churn_precision == rounded_ratio(
            cells[1, 1], cells[0, 1] + cells[1, 1]
        )
        assert row.churn_recall == rounded_ratio(cells[1, 1], row.test_churners)


def test_confusion_matrix_includes_zero_count_cells(spark):
    rows = [("a", 1, 0), ("a", 2, 1), ("b", 1, 0)]
    labels_df = small_frame(
        spark, rows, "phone_number string, month_num int, churned int"
    )
    matrix_df = compute_confusion_matrix(
        labels_df.withColumn("prediction", F.lit(0)), labels_df
    )
    assert collect_rows(matrix_df) == [
        (0, 0, 2, 2),
        (0, 1, 0, 2),
        (1, 0, 1, 1),
        (1, 1, 0, 1),
    ]


def test_tuning_selects_best_depth_without_using_test_set(split, store):
    masked_df = split.withColumn(
        "churned", F.when(F.col("split") == "train", F.col("churned"))
    )
    trials = model_study.tune_models(masked_df, store).collect()

    train_rows = sampling.training_set(split).collect()
    assert sorted(row[:3] for row in trials) == list(
        product([DECISION_TREE, RANDOM_FOREST], [3, 5, 8], [0, 1, 2])
    )
    for trial in trials:
        labels = [case.churned for case in train_rows if case.bucket % 3 == trial.fold]
        assert (trial.fold_cases, trial.fold_churners) == (
            len(labels),
            sum(labels),
        ) and trial.auc > 0.6
    for algorithm in (DECISION_TREE, RANDOM_FOREST):
        best_depth = max(
            [3, 5, 8],
            key=lambda depth: fmean(
                t.auc for t in trials if t[:2] == (algorithm, depth)
            ),
        )
        assert [t.max_depth for t in trials if t.model == algorithm and t.chosen] == [
            best_depth
        ] * 3
        tuned_model = model_study.read_model(store, store[f"{algorithm}_tuned"])
        assert (tuned_model.settings.max_depth, tuned_model.preparation.case_count) == (
            best_depth,
            len(train_rows),
        )


def test_feature_importance_ranks_predictive_feature_first(spark, split):
    synthetic_df = split.withColumns(
        {"churned": (F.col("total_calls") < 4).cast("int"), "nrs": F.lit("A")}
    )
    importances = {
        name: rest
        for name, *rest in collect_rows(
            explain.compute_feature_importance(
                spark, train(synthetic_df, RANDOM_FOREST)
            )
        )
    }
    assert set(importances) == set(CASE_PREDICTORS) and sum(
        score for score, _ in importances.values()
    ) == pytest.approx(1)
    assert importances["total_calls"][1] == 1 and importances["nrs"][0] == 0


def test_tree_rule_predicates_match_reported_counts(split):
    rules = explain.extract_tree_rules(
        train(sampling.training_set(split), DECISION_TREE), split
    ).collect()
    assert (
        len(rules) > 10
        and sum(rule.case_count + rule.test_cases for rule in rules) == split.count()
    )
    count_exprs = [
        F.struct(
            F.count_if(F.expr(r.rule)), F.count_if(F.expr(f"{r.rule} AND churned = 1"))
        )
        for r in rules
    ]
    assert list(sampling.training_set(split).agg(*count_exprs).first()) == [
        (r.case_count, r.churners) for r in rules
    ]


def test_lift_matches_churn_counts_per_decile(split, as_if_large):
    scored_df = train(sampling.training_set(split), RANDOM_FOREST).score(
        sampling.select_test_set(split)
    )
    labels = [
        row.churned
        for row in scored_df.orderBy(F.desc("churn_probability"), *CASE_KEY).collect()
    ]
    deciles = compute_lift_deciles(scored_df).collect()
    offset = 0
    for decile in deciles:
        assert decile.case_count == len(labels) // 10 + (
            decile.decile <= len(labels) % 10
        )
        decile_labels = labels[offset : offset + decile.case_count]
        offset = offset + decile.case_count
        assert (decile.churners, decile.lift) == (
            sum(decile_labels),
            pytest.approx(fmean(decile_labels) / fmean(labels)),
        )
    assert offset == len(labels) and deciles[0].lift > 4


def test_risk_bands(spark):
    scored_df = small_frame(
        spark,
        [(1.0, 1), (0.75, 0), (0.25, 1), (0.0, 0)],
        "churn_probability double, churned int",
    )
    assert collect_rows(compute_risk_bands(scored_df, bands=4)) == [
        (0.75, 2, 1, 0.875, 0.5, 0.5, 0.5),
        (0.25, 1, 1, 0.25, 1.0, 2 / 3, 1.0),
        (0.0, 1, 0, 0.0, 0.0, 0.5, 1.0),
    ]


def test_drift_is_nonzero_only_for_shifted_feature(split):
    preprocessor = FeaturePreprocessor.learn(split, CASE_PREDICTORS)
    roaming_rate = split.agg(F.avg("made_roaming")).first()[0]
    drifted_df = split.withColumn("made_roaming", 1 - F.col("made_roaming"))
    expected = dict.fromkeys(CASE_PREDICTORS, 0) | {
        "made_roaming": 2
        * (1 - 2 * roaming_rate)
        * log((1 - roaming_rate) / roaming_rate)
    }
    assert dict(
        collect_rows(compute_feature_drift(preprocessor, split, drifted_df))
    ) == pytest.approx(expected)


def test_backtest_auc_exceeds_threshold_every_month(monthly_cases):
    scored = retention.backtest(monthly_cases, DEFAULT_WINDOW).collect()
    assert (
        len(scored)
        == monthly_cases.filter(
            F.col("month_start") > DEFAULT_WINDOW.first_month
        ).count()
    )
    for month in DEFAULT_WINDOW.months[1:]:
        assert pairwise_auc([row for row in scored if row.month_start == month]) > 0.65


def test_retention_list_ranks_by_risk_without_label_leakage(
    spark, monthly_cases, store
):
    scoring_month = DEFAULT_WINDOW.last_month
    masked_df = monthly_cases.withColumn(
        "churned", F.when(F.col("month_start") < scoring_month, F.col("churned"))
    )
    retention.publish_retention_model(masked_df, store, scoring_month)
    retention_df = retention.publish_retention_list(
        masked_df, Store(spark, store.root), scoring_month
    )

    rows = retention_df.join(
        monthly_cases.filter(F.col("month_start") == scoring_month),
        "phone_number",
        "full",
    ).collect()
    scores = sorted(row.churn_probability for row in rows)
    assert all(
        row.risk_rank == 1 + len(scores) - bisect_right(scores, row.churn_probability)
        for row in rows
    )
    assert pairwise_auc(rows) > 0.65


def test_contributions_sum_to_score_and_reflect_predictive_feature(split):
    synthetic_df = split.withColumns(
        {"churned": (F.col("total_calls") < 4).cast("int"), "nrs": F.lit("A")}
    )
    model = train(synthetic_df, RANDOM_FOREST)
    sample_df = synthetic_df.filter("bucket = 0").withColumn("age", F.lit(None))
    reasons = defaultdict(dict)
    for row in explain.risk_reasons(model, sample_df, key="case_id").collect():
        reasons[row.case_id][row.attribute_name] = row
    for case in model.score(sample_df).collect():
        case_reasons, calls_reason = (
            reasons[case.case_id].values(),
            reasons[case.case_id]["total_calls"],
        )
        assert (
            len(case_reasons) == len(CASE_PREDICTORS)
            and calls_reason.churn_probability == case.churn_probability
        )
        assert calls_reason.base_probability + sum(
            row.contribution for row in case_reasons
        ) == pytest.approx(case.churn_probability)
        assert all(
            row.reason_rank
            == 1 + sum(other.contribution > row.contribution for other in case_reasons)
            for row in case_reasons
        )
        assert (calls_reason.contribution > 0) == case.churned and reasons[
            case.case_id
        ]["nrs"].contribution == 0
