"""Score batch or streaming DataFrames that contain the 15 input columns. Only large forests require a shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.experiments import EXPERIMENTS
from cohortlens.functions.features import feature_value
from cohortlens.functions.labels import predicted_label, served_salary
from cohortlens.functions.sql import array, literal, named, struct
from cohortlens.ml.model_store import AnyModel, LargeForest, load_models, save_models
from cohortlens.ml.models import LinearModel
from cohortlens.session import create_small_df

_SERVED_KEYS = [experiment.best_model_key for experiment in EXPERIMENTS]


class ServedModels(NamedTuple):
    """The classifier and regressor that serve prediction requests."""

    classifier: AnyModel
    regressor: AnyModel

    COLUMNS = ("p_placed", "placement_label", "salary_lpa")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ServedModels:
        """Load both models, or raise ``ModelNotFoundError`` listing the missing ones."""
        models = load_models(spark, path, required=_SERVED_KEYS, others=False)
        return cls(*(models[key] for key in _SERVED_KEYS))

    def publish(self, spark: SparkSession, path: str) -> None:
        """Replace both served models in one step."""
        save_models(spark, path, dict(zip(_SERVED_KEYS, self)))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``p_placed``, ``placement_label`` and ``salary_lpa`` columns."""
        scored_df = with_model_outputs(
            df, {"p_placed": self.classifier, "pred_log": self.regressor}
        )
        prediction_cols = named(
            placement_label=predicted_label("p_placed"),
            salary_lpa=served_salary("pred_log"),
        )
        return scored_df.select(*df.columns, "p_placed", *prediction_cols)


def with_model_outputs(df: DataFrame, models: Mapping[str, AnyModel]) -> DataFrame:
    """Add one output column per model, named after its key in ``models``."""
    scored_by_join = [
        name
        for name, model in models.items()
        if isinstance(model, LargeForest) and not df.isStreaming
    ]
    for name in scored_by_join:
        df = models[name].with_output(df, name)
    return df.withColumns(
        {
            name: model.output()
            for name, model in models.items()
            if name not in scored_by_join
        }
    )


def score_by_model(
    df: DataFrame, models: Mapping[str, AnyModel], keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols``, ``model_key`` and ``model_output`` for each input row and model, in a single scan."""
    scored_df = with_model_outputs(
        df, {f"output_{i}": model for i, model in enumerate(models.values())}
    )
    outputs_expr = array(
        struct(model_key=literal(key), model_output=f"output_{i}")
        for i, key in enumerate(models)
    )
    return scored_df.selectExpr(*keep_cols, f"inline({outputs_expr})")


def with_out_of_fold_output(
    df: DataFrame, models: Mapping[int, LinearModel]
) -> DataFrame:
    """Add ``model_output`` from the model for each row's ``fold_no``, or null if the fold has no model.

    The coefficients are broadcast-joined as a small lookup table, so one expression scores all folds.
    """
    features = sorted(
        {feature for model in models.values() for feature in model.features}
    )
    coef_rows = []
    for fold_no, model in models.items():
        slopes = model.weight / model.spread
        slope_by_feature = dict.fromkeys(features, 0.0) | dict(
            zip(model.features, slopes)
        )
        intercept = model.intercept - slopes @ model.centre
        coef_rows.append(
            {
                "fold_no": fold_no,
                "intercept": intercept,
                "slopes": list(slope_by_feature.values()),
            }
        )
    coef_df = create_small_df(
        df.sparkSession,
        coef_rows,
        "fold_no int, intercept double, slopes array<double>",
    )
    z = " + ".join(
        [
            "intercept",
            *(
                f"get(slopes, {i}) * {feature_value(name)}"
                for i, name in enumerate(features)
            ),
        ]
    )
    joined_df = df.join(F.broadcast(coef_df), "fold_no", "left")
    return joined_df.select(*df.columns, *named(model_output=f"1 / (1 + exp(-({z})))"))
