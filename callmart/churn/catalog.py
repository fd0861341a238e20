"""Save, load and list models as named store outputs."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame

from callmart.churn.models import ChurnModel
from callmart.operators.frames import small_frame
from callmart.sources.store import Output, Store


def write_model(store: Store, name: str, model: ChurnModel) -> Output:
    """Write a model to the store. It is not visible to readers until published."""
    return store.write_with(name, partial(model.save, store.spark))


def read_model(store: Store, output: Output) -> ChurnModel:
    """Load a model from the store."""
    return ChurnModel.load(store.spark, store.folder(output))


def build_model_catalog(store: Store) -> DataFrame:
    """Return one row per published model, with its settings, predictors and training case and churner counts."""

    def build_row(output: Output) -> tuple:
        model = read_model(store, output)
        settings = {name: str(value) for name, value in asdict(model.settings).items()}
        preprocessor = model.preparation
        return (
            output.name,
            settings,
            preprocessor.predictors,
            preprocessor.case_count,
            preprocessor.churner_count,
        )

    return small_frame(
        store.spark,
        [build_row(output) for output in store.outputs.values() if not output.is_table],
        "model string, settings map<string,string>, predictors array<string>, cases bigint, churners bigint",
    )
