"""Feature standardization and linear models that can be saved, loaded and explained."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.arithmetic import sample_stddev
from shopfloor.sources.folders import Folder

_MODEL_TYPES = {
    model_cls.__name__: model_cls
    for model_cls in (LogisticRegressionModel, LinearRegressionModel)
}


@dataclass(frozen=True)
class Scaling:
    """The mean and standard deviation of each feature in the training data."""

    moments: dict[str, Sequence[float | None]]

    @classmethod
    def fit(cls, train_df: DataFrame, feature_cols: Sequence[str]) -> "Scaling":
        unpivoted = train_df.select(
            [F.col(name).cast("double") for name in feature_cols]
        ).unpivot([], None, "name", "value")
        stats = dict(
            unpivoted.groupBy("name")
            .agg(F.array(F.avg("value"), sample_stddev("value")))
            .collect()
        )
        return cls({name: stats.get(name, [None, None]) for name in feature_cols})

    def scores(self) -> dict[str, Column]:
        """Return each feature's z-score, or 0 if the value is null or the feature had no variance in training."""
        return {
            name: (
                F.coalesce((F.col(name) - mean) / stddev, F.lit(0.0))
                if stddev
                else F.lit(0.0)
            )
            for name, (mean, stddev) in self.moments.items()
        }


@dataclass(frozen=True)
class LinearModel:
    """An MLlib regression on standardized features. Predicts the label mean if the training labels were constant."""

    scaling: Scaling
    label_mean: float
    regression: LogisticRegressionModel | LinearRegressionModel | None

    @classmethod
    def fit(
        cls,
        estimator: LogisticRegression | LinearRegression,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
    ) -> "LinearModel":
        moments = Scaling.fit(train_df, [*feature_cols, label_col]).moments
        label_mean, label_stddev = moments.pop(label_col)
        scaling = Scaling(moments)
        examples = train_df.select(
            _feature_vector(scaling).alias("features"),
            F.col(label_col).cast("double").alias("label"),
        )
        return cls(
            scaling,
            label_mean or 0.0,
            estimator.fit(examples) if label_stddev else None,
        )

    @classmethod
    def load(cls, folder: Folder) -> "LinearModel":
        metadata = json.loads((folder / "model.json").read_text())
        regression = metadata["type"] and _MODEL_TYPES[metadata["type"]].load(
            (folder / "regression").path
        )
        return cls(Scaling(metadata["moments"]), metadata["label_mean"], regression)

    @staticmethod
    def is_saved(folder: Folder) -> bool:
        """Check whether a saved model exists. Metadata is written last, so an interrupted save does not count."""
        return (folder / "model.json").exists()

    def save(self, folder: Folder) -> None:
        if self.regression:
            self.regression.write().overwrite().save((folder / "regression").path)
        model_type = type(self.regression).__name__ if self.regression else None
        metadata = {
            "type": model_type,
            "label_mean": self.label_mean,
            "moments": self.scaling.moments,
        }
        (folder / "model.json").write_text(json.dumps(metadata))

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. For a classifier, this is the probability of the positive class."""
        if self.regression is None:
            return df.withColumn(output_col, F.lit(self.label_mean))
        scored = self.regression.transform(
            df.withColumn("features", _feature_vector(self.scaling))
        )
        is_classifier = isinstance(self.regression, LogisticRegressionModel)
        prediction = (
            vector_to_array("probability")[1] if is_classifier else F.col("prediction")
        )
        return scored.select(*df.columns, prediction.alias(output_col))

    def weights(self) -> dict[str, float]:
        """Return each feature's standardized coefficient, the effect of one standard deviation."""
        if self.regression is None:
            return dict.fromkeys(self.scaling.moments, 0.0)
        return dict(
            zip(
                self.scaling.moments,
                self.regression.coefficients.toArray().tolist(),
                strict=True,
            )
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total absolute weight, in descending order."""
        abs_weights = {name: abs(weight) for name, weight in self.weights().items()}
        total = sum(abs_weights.values()) or 1.0
        return {
            name: round(abs_weights[name] / total, 4)
            for name in sorted(abs_weights, key=abs_weights.get, reverse=True)
        }

    def contributions(self) -> dict[str, Column]:
        """Return each feature's contribution to a row's linear score, relative to the training mean."""
        weights = self.weights()
        return {
            name: z_score * weights[name]
            for name, z_score in self.scaling.scores().items()
        }


def _feature_vector(scaling: Scaling) -> Column:
    return array_to_vector(F.array(*scaling.scores().values()))
