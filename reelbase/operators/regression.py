"""Linear or logistic regression on numeric and high-cardinality categorical features.

``df`` holds an ``id``, a ``target`` and the numeric features; ``categorical_df`` holds any number
of ``(id, trait, value)`` rows per id, where ``trait`` is the feature name. Categorical values, such
as person ids, are target encoded: a value's effect is the deviation of its mean target from the
global mean, shrunk towards zero. Effects are kept in a table, so the fitted model has only a few
weights regardless of cardinality.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from reelbase.plans.joins import lookup
from reelbase.sources.scratch import materialise
from reelbase.storage.warehouse import Warehouse

NUM_FOLDS = 5
RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class ModelSpec:
    """Model configuration. ``prior_rows`` is the row count at which smoothing halves an effect."""

    name: str
    features: tuple[str, ...]
    traits: tuple[str, ...]
    logistic: bool
    prior_rows: float
    default_target: float

    @property
    def terms(self) -> list[str]:
        return [*self.features, *(f"no_{name}" for name in self.features), *self.traits]


@dataclass(frozen=True)
class Model:
    design: ModelSpec
    weights: Mapping[str, float]
    effects: DataFrame

    def predict(self, df: DataFrame, categorical_df: DataFrame) -> DataFrame:
        """Add a non-null ``prediction`` column. Unseen categorical values are ignored."""
        score = lit(self.weights["intercept"])
        for term in self.design.terms:
            score += self.weights.get(term, 0.0) * col("_terms")[term]
        if self.design.logistic:
            score = 1 / (1 + exp(-score))
        encoded = lookup(categorical_df, self.effects, ["trait", "value"])
        return (
            _with_model_terms(self.design, df, encoded)
            .withColumn("prediction", score)
            .drop("_terms")
        )

    def save(self, warehouse: Warehouse) -> None:
        """Store the model as the tables ``models/NAME/weights`` and ``models/NAME/effects``."""
        pairs = [
            struct(lit(term).alias("term"), lit(weight).alias("weight"))
            for term, weight in self.weights.items()
        ]
        weights = warehouse.spark.range(1, numPartitions=1).select(
            inline(array(*pairs))
        )
        model_dir = f"models/{self.design.name}"
        warehouse.commit(
            {f"{model_dir}/weights": weights, f"{model_dir}/effects": self.effects}
        )

    @classmethod
    def load(cls, warehouse: Warehouse, spec: ModelSpec) -> "Model":
        model_dir = f"models/{spec.name}"
        weights = dict(warehouse[f"{model_dir}/weights"].collect())
        return cls(spec, weights, warehouse[f"{model_dir}/effects"])


def fit(spec: ModelSpec, df: DataFrame, categorical_df: DataFrame) -> Model:
    """Fit a model on ``df``, in which every row must have a target.

    Training uses out-of-fold effects to prevent target leakage, which would make the model overfit
    rare values. Returns an intercept-only model only if there are no rows or the target is
    constant.
    """
    target_varies = F.min("target") < F.max("target")
    num_rows, mean, has_variance = df.agg(
        count("*"), avg("target"), target_varies
    ).first()
    mean = spec.default_target if mean is None else mean
    fold = pmod(xxhash64("id"), lit(NUM_FOLDS)).alias("fold")
    labelled = materialise(
        lookup(categorical_df, df.select("id", "target", fold), "id")
    )
    fold_effects = materialise(
        _compute_out_of_fold_effects(labelled, mean, spec.prior_rows)
    )
    effects = fold_effects.groupBy("trait", "value").agg(
        F.max("overall").alias("effect")
    )

    if not has_variance:
        if spec.logistic:
            mean = math.log((num_rows * mean + 1) / (num_rows * (1 - mean) + 1))
        return Model(spec, {"intercept": mean}, effects)

    encoded = lookup(labelled.drop("target"), fold_effects, ["trait", "value", "fold"])
    train_df = materialise(
        _with_model_terms(spec, df, encoded).select("target", "_terms.*")
    )
    family = "binomial" if spec.logistic else "gaussian"
    estimator = GeneralizedLinearRegression(
        family=family, labelCol="target", regParam=RIDGE_PENALTY
    )
    assembler = VectorAssembler(
        inputCols=spec.terms, outputCol=estimator.getFeaturesCol()
    )
    fitted = estimator.fit(assembler.transform(train_df))
    weights = dict(
        zip(spec.terms, map(float, fitted.coefficients)), intercept=fitted.intercept
    )
    return Model(spec, weights, effects)


def _compute_out_of_fold_effects(
    labelled: DataFrame, mean: float, prior_rows: float
) -> DataFrame:
    """Compute the out-of-fold ``effect`` and the ``overall`` effect for each value and fold."""
    fold_stats = labelled.groupBy("trait", "value", "fold").agg(
        F.sum(col("target") - mean).alias("excess"), count("*").alias("size")
    )
    window = Window.partitionBy("trait", "value")
    residual_sum = F.sum("excess").over(window)
    size = F.sum("size").over(window) + prior_rows
    out_of_fold = (residual_sum - col("excess")) / (size - col("size"))
    return fold_stats.select(
        "trait",
        "value",
        "fold",
        out_of_fold.alias("effect"),
        (residual_sum / size).alias("overall"),
    )


def _with_model_terms(
    spec: ModelSpec, df: DataFrame, categorical_effects: DataFrame
) -> DataFrame:
    """Add a ``_terms`` struct of zero-imputed features, null flags and mean categorical effects."""
    effects = categorical_effects.groupBy("id").agg(
        *(
            avg(when(col("trait") == name, col("effect"))).alias(f"_{name}")
            for name in spec.traits
        )
    )
    values = [
        *(col(name) for name in spec.features),
        *(isnull(name) for name in spec.features),
        *(col(f"_{name}") for name in spec.traits),
    ]
    terms = (
        coalesce(value.cast("double"), lit(0.0)).alias(term)
        for term, value in zip(spec.terms, values)
    )
    return df.join(effects, "id", "left").select(
        *df.columns, struct(*terms).alias("_terms")
    )
