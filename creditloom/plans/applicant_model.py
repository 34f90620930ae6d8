"""A random forest bundled with its fitted preprocessing, for scoring raw applications."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creditloom.domain import APPLICANT_KEY, LABEL
from creditloom.functions import scalar
from creditloom.models import store
from creditloom.models.calibration import CalibratedModel, calibrate_sigmoid
from creditloom.models.forest import ForestGrid
from creditloom.models.matrix import assemble
from creditloom.operators.categories import Category
from creditloom.operators.ordering import number_rows
from creditloom.operators.preparation import Preparation
from creditloom.plans.features import build_feature_table, prefilter_history
from creditloom.plans.matrices import (
    PreparedTable,
    materialize_feature_inputs,
    align_features,
    prepare_features,
)
from creditloom.plans.scoring import DEFAULT_THRESHOLD
from creditloom.runtime import materialize, run_concurrently


@dataclass(frozen=True)
class ApplicantModel:
    """A calibrated forest with its history categories and fitted imputation, scaling and encoding."""

    shares: tuple[Category, ...]
    preparation: Preparation
    forest: CalibratedModel

    @classmethod
    def fit(
        cls,
        applications: DataFrame,
        history: Mapping[str, DataFrame],
        trees: int = 200,
        depth: int = 7,
    ) -> "ApplicantModel":
        """Fit the model on all labelled applications, using all features."""
        feature_table = build_feature_table(applications, history)
        features_df = materialize(feature_table.rows, "features")
        prepared = prepare_features(
            features_df, features_df, keep=(APPLICANT_KEY, LABEL)
        )
        param_grid = ForestGrid((trees,), (depth,))
        [forest] = calibrate_sigmoid(param_grid, prepared.lay_out().with_folds())
        return cls(feature_table.shares, prepared.preparation, forest)

    @classmethod
    def around(
        cls,
        forest: CalibratedModel,
        applications: DataFrame,
        history: Mapping[str, DataFrame],
    ) -> "ApplicantModel":
        """Wrap a trained forest, fitting only its preprocessing on all labelled applications."""
        feature_table = build_feature_table(applications, history)
        inputs_df = materialize_feature_inputs(feature_table, forest.features)
        return cls(
            feature_table.shares,
            prepare_features(
                inputs_df, inputs_df, keep=(APPLICANT_KEY, LABEL)
            ).preparation,
            forest,
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        run_concurrently(
            spark,
            lambda: store.save_categories(
                spark, self.shares, model_dir, store.SHARES_TABLE
            ),
            lambda: store.save_preparation(spark, self.preparation, model_dir),
            lambda: store.save_forest(spark, self.forest, model_dir),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ApplicantModel":
        """Load a model from :meth:`save` output or the training workflow's ``model`` directory."""
        return cls(
            *run_concurrently(
                spark,
                lambda: store.load_categories(spark, model_dir, store.SHARES_TABLE),
                lambda: store.load_preparation(spark, model_dir),
                lambda: store.load_forest(
                    spark, model_dir, store.load_features(spark, model_dir)
                ),
            )
        )

    def probabilities(self, features_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and predicted ``probability`` for each feature table row."""
        prepared = PreparedTable(
            self.preparation.transform(features_df, keep), self.preparation
        )
        matrix_df = assemble(
            align_features(prepared, self.shares, self.forest.features),
            self.forest.features,
        )
        return matrix_df.select(*keep, self.forest.probability().alias("probability"))

    def score(
        self, applications: DataFrame, history: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Return each applicant's row number, default probability and class, without refitting."""
        feature_table = build_feature_table(
            applications, prefilter_history(applications, history), self.shares
        )
        scored_df = self.probabilities(feature_table.rows, [APPLICANT_KEY])
        return number_rows(
            materialize(scored_df, "scores"), [], [APPLICANT_KEY], "applicant_no"
        ).select(
            APPLICANT_KEY,
            "applicant_no",
            "probability",
            scalar.predict_label("probability", DEFAULT_THRESHOLD).alias("predicted"),
        )
