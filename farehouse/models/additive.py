"""Additive models, fitted with MLlib and scored as column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.arrays import constant_array

# Round weights for reproducibility: floating-point sums vary slightly between runs.
WEIGHT_DECIMALS = 5


@dataclass(frozen=True)
class CategoricalFeature:
    """A categorical feature with one coefficient for each `level` from 0 to `levels - 1`."""

    level: Column
    levels: int

    @classmethod
    def log_bands(
        cls, amount: Column, smallest: float, levels: int, ratio: float
    ) -> CategoricalFeature:
        """Bin `amount` on a log scale: level 0 up to `smallest`, then one per factor of `ratio`."""
        bin_index = F.ceil(F.log(ratio, F.greatest(amount, F.lit(smallest)) / smallest))
        return cls(F.least(bin_index, F.lit(levels - 1)), levels)


@dataclass(frozen=True)
class FeatureSpec:
    """The numeric and categorical features of a model. All must be non-null."""

    numbers: Sequence[Column]
    categories: Sequence[CategoricalFeature]

    def inputs(self) -> list[Column]:
        """Return the input columns, aliased to the names that `with_features` expects."""
        level_cols = [
            feature.level.cast("double").alias(
                name,
                metadata={"ml_attr": {"type": "nominal", "num_vals": feature.levels}},
            )
            for feature, name in zip(self.categories, self._names("level"), strict=True)
        ]
        return [
            *(feature.alias(f"number_{i}") for i, feature in enumerate(self.numbers)),
            *level_cols,
        ]

    def with_features(self, inputs_df: DataFrame) -> DataFrame:
        """Encode and assemble the `inputs()` columns into a sparse `features` vector."""
        encoder = OneHotEncoder(
            inputCols=self._names("level"),
            outputCols=self._names("one_hot"),
            dropLast=False,
        )
        input_cols = [f"number_{i}" for i in range(len(self.numbers))] + self._names(
            "one_hot"
        )
        assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
        return assembler.transform(encoder.fit(inputs_df).transform(inputs_df))

    def score(self, intercept: float, coefficients: Sequence[float]) -> Column:
        """Return the linear predictor as a column expression that needs no feature vector or UDF."""
        weights = [round(float(weight), WEIGHT_DECIMALS) for weight in coefficients]
        score = F.lit(round(intercept, WEIGHT_DECIMALS))
        for numeric_col in self.numbers:
            score += numeric_col * weights.pop(0)
        for feature in self.categories:
            level_weights = weights[: feature.levels]
            weights = weights[feature.levels :]
            score += F.get(
                constant_array(level_weights, "double"), feature.level.cast("int")
            )
        return score

    def _names(self, prefix: str) -> list[str]:
        return [f"{prefix}_{i}" for i in range(len(self.categories))]
