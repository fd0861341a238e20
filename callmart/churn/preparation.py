"""Feature preprocessing: numeric scaling and categorical encoding, fitted on the training set only."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from callmart.churn.cases import LABEL, NUMERIC_PREDICTORS
from callmart.operators.frames import materialize, small_frame
from callmart.operators.joins import broadcast_if_small
from callmart.operators.ordering import with_rank
from callmart.operators.profile import profile_columns
from callmart.sources import files

NUM_BINS = 10
# Deciles use exact counts in log-scale bins about 0.5% wide, which limits a numeric feature to a few thousand bins.
HISTOGRAM_BINS_PER_LOG_UNIT = 200
# Maximum category values inlined in the query plan. Higher cardinalities use a lookup table with the same codes.
LISTED_VALUES = 128

_CODE_TABLE_SCHEMA = "value string, code long"


@dataclass(frozen=True)
class NumericScaler:
    """Min-max scaler that maps the training range to [0, 1] and imputes nulls with the training mean."""

    low: float = 0.0
    span: float = 1.0
    mean: float = 0.0
    deciles: Sequence[float] = ()

    @classmethod
    def of_cells(cls, bins: Sequence[Row]) -> NumericScaler:
        """Fit a scaler from sorted histogram bins with ``low``, ``high``, ``total`` (sum) and ``known`` (count)."""
        if not bins:
            return cls()
        cum_counts = list(accumulate(row.known for row in bins))
        deciles = {
            bins[bisect_left(cum_counts, cum_counts[-1] * step / NUM_BINS)].high
            for step in range(1, NUM_BINS)
        }
        mean = float(sum(row.total for row in bins) / cum_counts[-1])
        return cls(
            bins[0].low, (bins[-1].high - bins[0].low) or 1.0, mean, sorted(deciles)
        )

    @property
    def level_count(self) -> int:
        """The number of bins defined by the training deciles."""
        return len(self.deciles) + 1

    def apply(self, name: str) -> Column:
        """Return the scaled column, which is never null."""
        return (self._filled(name) - self.low) / self.span

    def level(self, name: str) -> Column:
        """Return the zero-based bin index of each value."""
        imputed = self._filled(name)
        return sum(
            ((imputed > decile).cast("int") for decile in self.deciles), F.lit(0)
        )

    def scaled(self, value: float) -> float:
        """Scale a single value."""
        return (value - self.low) / self.span

    def unscaled(self, value: float) -> float:
        """Convert a scaled value back to its original units."""
        return value * self.span + self.low

    def _filled(self, name: str) -> Column:
        return F.coalesce(F.col(name).cast("double"), F.lit(self.mean))


@dataclass(frozen=True)
class CategoryEncoder:
    """Ordinal encoder that assigns zero-based codes in order of training churn rate.

    For a binary label, the optimal categorical split follows this order, so a tree can treat the code as
    numeric. Nulls and unseen values map to the ``missing`` code. ``values`` lists the categories in code order,
    with ``None`` at the ``missing`` index; it is unset for high-cardinality features that use a code table.
    """

    count: int
    missing: int
    values: Sequence[str | None] | None = None

    @property
    def level_count(self) -> int:
        """The number of bins: one per code, or equal-width code ranges when a code table is used."""
        return min(self.count, LISTED_VALUES)

    def apply(self, name: str) -> Column:
        """Return the encoded column, which is never null."""
        return self._code(name).cast("double")

    def level(self, name: str) -> Column:
        """Return the zero-based bin index of each value."""
        return (self._code(name) * self.level_count / self.count).cast("long")

    def _code(self, name: str) -> Column:
        if self.values is None:
            return F.col(f"{name}_code")
        position = F.array_position(
            F.lit(list(self.values)).cast("array<string>"), F.col(name).cast("string")
        )
        return F.when(position > 0, position - 1).otherwise(self.missing)


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Scalers, encoders and label counts computed from the training set before model training."""

    predictors: Sequence[str]
    case_count: int
    churner_count: int
    scales: dict[str, NumericScaler]
    codes: dict[str, CategoryEncoder]
    code_tables: dict[str, DataFrame] = field(default_factory=dict, compare=False)

    @classmethod
    def learn(
        cls, training: DataFrame, predictors: Sequence[str]
    ) -> FeaturePreprocessor:
        """Fit all scalers in one aggregation and all encoders in another, independent of row order and partitioning.

        Supports empty training sets and categorical features of any cardinality.
        """
        numeric_cols = [name for name in predictors if name in NUMERIC_PREDICTORS]
        histograms = _compute_histograms(training, [LABEL, *numeric_cols])
        case_count, churner_count = (
            int(sum(row[stat] for row in histograms[LABEL]))
            for stat in ("known", "total")
        )
        scalers = {
            name: NumericScaler.of_cells(histograms[name]) for name in numeric_cols
        }
        categorical_cols = [
            name for name in predictors if name not in NUMERIC_PREDICTORS
        ]
        encoders, tables = _fit_category_encoders(
            training, categorical_cols, churner_count / max(case_count, 1)
        )
        return cls(
            list(predictors), case_count, churner_count, scalers, encoders, tables
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeaturePreprocessor:
        """Load a preprocessor written by :meth:`save`."""
        saved = files.read_json(spark, f"{folder}/preparation.json")
        scalers = {
            name: NumericScaler(**fields) for name, fields in saved["scales"].items()
        }
        encoders = {
            name: CategoryEncoder(**fields) for name, fields in saved["codes"].items()
        }
        lookup_cols = [name for name in encoders if encoders[name].values is None]
        tables = {
            name: spark.read.schema(_CODE_TABLE_SCHEMA).parquet(
                f"{folder}/{name}_codes"
            )
            for name in lookup_cols
        }
        return cls(
            **saved | {"scales": scalers, "codes": encoders, "code_tables": tables}
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the preprocessor as a JSON file and any code tables as Parquet."""
        for name, table in self.code_tables.items():
            table.write.parquet(f"{folder}/{name}_codes")
        files.create_json(
            spark, f"{folder}/preparation.json", asdict(replace(self, code_tables={}))
        )

    def with_codes(self, cases: DataFrame) -> DataFrame:
        """Add ``<feature>_code`` for each categorical feature that has a code table."""
        for name, table in self.code_tables.items():
            lookup = broadcast_if_small(table).toDF("_value", "_code")
            joined = cases.join(
                lookup, F.col(name).cast("string") == F.col("_value"), "left"
            )
            code = F.coalesce("_code", F.lit(self.codes[name].missing))
            cases = joined.withColumn(f"{name}_code", code).drop("_value", "_code")
        return cases

    @property
    def churn_rate(self) -> float:
        """The churn rate of the training set, or 0 if it was empty."""
        return self.churner_count / max(self.case_count, 1)

    @property
    def rules(self) -> dict[str, NumericScaler | CategoryEncoder]:
        """The scaler or encoder for each predictor, in predictor order."""
        return {name: (self.scales | self.codes)[name] for name in self.predictors}

    @cached_property
    def columns(self) -> dict[str, Column]:
        """Scaled or encoded column expressions, in predictor order. Apply :meth:`with_codes` to the input first."""
        return {name: rule.apply(name) for name, rule in self.rules.items()}

    @cached_property
    def levels(self) -> dict[str, Column]:
        """Bin index or code expressions, in predictor order. Apply :meth:`with_codes` to the input first."""
        return {name: rule.level(name) for name, rule in self.rules.items()}

    def prepared_values(self, cases: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Unpivot to one row per case and predictor, with ``id_cols``, ``attribute_name`` and ``prepared_value``."""
        feature_map = F.map_from_arrays(
            F.lit(list(self.predictors)), F.array(*self.columns.values())
        )
        return self.with_codes(cases).select(
            *id_cols, F.explode(feature_map).alias("attribute_name", "prepared_value")
        )


def profile_attributes(cases: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Profile each column of a case table: role, attribute type, and exact null and distinct counts."""
    name = F.col("column_name")
    role = (
        F.when(name == LABEL, "target")
        .when(name.isin(*predictors), "predictor")
        .otherwise("identifier")
    )
    return profile_columns(cases).select(
        name.alias("attribute_name"),
        role.alias("usage_type"),
        F.when(name.isin(NUMERIC_PREDICTORS), "numerical")
        .otherwise("categorical")
        .alias("attribute_type"),
        F.col("row_count").alias("case_count"),
        "null_count",
        "distinct_count",
    )


def _compute_histograms(
    training: DataFrame, numeric_cols: Sequence[str]
) -> dict[str, list[Row]]:
    # Sum as decimals so that the mean does not depend on row order.
    # High-precision decimals are slow, so group by value first and cast each distinct value once.
    counts = training.groupingSets(
        [[name] for name in numeric_cols], *numeric_cols
    ).agg(F.count("*").alias("cases"))
    decimal_values = counts.select(
        "cases", *(F.col(name).cast("decimal(24,2)") for name in numeric_cols)
    )
    value = F.col("value").cast("double")
    bins = (
        decimal_values.unpivot("cases", list(numeric_cols), "quantity", "value")
        .dropna()
        .groupBy(
            "quantity",
            F.floor(
                F.signum(value) * F.log1p(F.abs(value)) * HISTOGRAM_BINS_PER_LOG_UNIT
            ),
        )
        .agg(
            F.min(value),
            F.max(value),
            F.sum(F.col("value") * F.col("cases")),
            F.sum("cases"),
        )
        .toDF("quantity", "cell", "low", "high", "total", "known")
        .collect()
    )
    return {
        name: sorted(row for row in bins if row.quantity == name)
        for name in numeric_cols
    }


def _fit_category_encoders(
    training: DataFrame, categorical_cols: Sequence[str], overall_rate: float
) -> tuple[dict[str, CategoryEncoder], dict[str, DataFrame]]:
    if not categorical_cols:
        return {}, {}
    string_values = training.select(
        LABEL, *(F.col(name).cast("string") for name in categorical_cols)
    )
    null_rows = small_frame(
        training.sparkSession, [(name,) for name in categorical_cols], "category string"
    )
    # Smooth with one pseudo-observation at the overall rate so that rare values do not rank at the extremes.
    smoothed_rate = (F.count_if(F.col(LABEL) == 1) + overall_rate) / (
        F.count(LABEL) + 1
    )
    rates = (
        string_values.unpivot(LABEL, list(categorical_cols), "category", "value")
        .unionByName(null_rows, allowMissingColumns=True)
        .groupBy("category", "value")
        .agg(smoothed_rate.alias("rate"))
    )
    inline_rows, tables = rates.orderBy("category", "value").take(LISTED_VALUES + 1), {}
    if len(inline_rows) > LISTED_VALUES:
        rates = materialize(rates, "category-rates")
        sizes = {
            name: size
            for name, size in rates.groupBy("category").count().collect()
            if size > LISTED_VALUES
        }
        tables = {
            name: _build_code_table(rates.filter(F.col("category") == name), size)
            for name, size in sizes.items()
        }
        inline_rows = rates.filter(~F.col("category").isin(list(sizes))).collect()

    def build_encoder(name: str) -> CategoryEncoder:
        if name in tables:
            return CategoryEncoder(
                tables[name].count(),
                tables[name].filter(F.col("value").isNull()).first().code,
            )
        ranked = sorted(
            (row.rate, row.value is not None, row.value)
            for row in inline_rows
            if row.category == name
        )
        values = [value for _, _, value in ranked]
        return CategoryEncoder(len(values), values.index(None), values)

    return {name: build_encoder(name) for name in categorical_cols}, tables


def _build_code_table(rates: DataFrame, cardinality: int) -> DataFrame:
    ranked = with_rank(
        rates.withColumn("order", F.struct("rate", "value")),
        "from_the_top",
        "order",
        key="value",
    )
    return materialize(
        ranked.select("value", (cardinality - F.col("from_the_top")).alias("code")),
        "codes",
    )
