"""A classifier that proposes backfill values for entities missing the upstream prediction class (``predcd``)."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.sources.stored import StoredTable

CLASSES = ("A", "B", "C")

# Entities whose id is a multiple of this are held out from training to measure accuracy.
HOLDOUT_MODULUS = 5

# Model features: amounts, which span orders of magnitude, and low-cardinality categorical codes.
AMOUNT_FEATURES = ("totassd", "agi_amt", "tpi_amt", "tothrs")
CODE_FEATURES = ("risk", "arisk", "grade", "ageind", "casecode", "status")

_INPUT_COLUMNS = (*AMOUNT_FEATURES, *CODE_FEATURES)
_NUM_HASH_FEATURES = 4096

_log = logging.getLogger(__name__)


def with_split(entities: DataFrame) -> DataFrame:
    """Add the ``known_predcd`` label and a ``split`` column: train, test or unlabelled."""
    is_labelled = F.col("predcd").isin(*CLASSES)
    is_held_out = F.col("tinsid") % HOLDOUT_MODULUS == 0
    split = (
        F.when(is_labelled & is_held_out, "test")
        .when(is_labelled, "train")
        .otherwise("unlabelled")
    )
    return entities.withColumns(
        {"split": split, "known_predcd": F.when(is_labelled, F.col("predcd"))}
    )


def _log_magnitude(column: str) -> str:
    return f"if({column} > 0, log1p({column}), NULL)"


def _build_feature_expressions(log_means: Mapping[str, float | None]) -> dict[str, str]:
    """Build a SQL expression per feature. Each amount is encoded as its sign and mean-centred log magnitude."""
    magnitudes = {
        f"size_{name}": f"{_log_magnitude(name)} - {mean or 0:.3f}D"
        for name, mean in log_means.items()
    }
    signs = {f"sign_{name}": f"signum({name})" for name in AMOUNT_FEATURES}
    codes = {f"code_{name}": name for name in CODE_FEATURES}
    return {
        **magnitudes,
        **{
            name: f"coalesce(string({sql}), '')"
            for name, sql in {**signs, **codes}.items()
        },
    }


@dataclass(frozen=True)
class ClassModel:
    """A multinomial logistic regression; ``pipeline`` is ``None`` if the training set was empty."""

    pipeline: PipelineModel | None

    @classmethod
    def train(cls, entities: DataFrame) -> ClassModel:
        """Fit the model on the train split only."""
        train_df = with_split(entities).filter(F.col("split") == "train")
        mean_exprs = (f"avg({_log_magnitude(name)})" for name in AMOUNT_FEATURES)
        row_count, *log_means = train_df.selectExpr("count(*)", *mean_exprs).first()
        if row_count == 0:
            return cls(None)
        features = _build_feature_expressions(dict(zip(AMOUNT_FEATURES, log_means)))
        select_list = ", ".join(f"{sql} AS {name}" for name, sql in features.items())
        stages = [
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            FeatureHasher(
                inputCols=list(features),
                outputCol="features",
                numFeatures=_NUM_HASH_FEATURES,
            ),
            # Regularize more strongly on smaller training sets.
            LogisticRegression(
                family="multinomial", regParam=10 / row_count, maxIter=30, tol=1e-3
            ),
        ]
        label = F.array_position(F.lit(list(CLASSES)), F.col("predcd")) - 1
        return cls(
            Pipeline(stages=stages).fit(
                train_df.select(label.alias("label"), *_INPUT_COLUMNS)
            )
        )

    @classmethod
    def load(cls, path: str) -> ClassModel:
        """Load a model written by :meth:`save`, to score a later extract."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        if self.pipeline is None:
            raise ValueError(
                "there is no model to save, as no entity had a class to learn from"
            )
        self.pipeline.save(path)

    def score(self, entities: DataFrame) -> DataFrame:
        """Return each entity's split, known class, ``predicted`` class and prediction probability."""
        entities = with_split(entities)
        passthrough_columns = ("tinsid", "split", "known_predcd")
        if self.pipeline is None:
            null = F.lit(None)
            predicted = null.cast("string")
            confidence = null.cast("double")
        else:
            entities = self.pipeline.transform(
                entities.select(*passthrough_columns, *_INPUT_COLUMNS)
            )
            predicted = F.lit(list(CLASSES))[F.col("prediction").cast("int")]
            # Round off floating-point noise that depends on the order in which training tasks finished.
            confidence = F.round(F.array_max(vector_to_array(F.col("probability"))), 6)
        return entities.select(
            *passthrough_columns,
            predicted.alias("predicted"),
            confidence.alias("confidence"),
        )


def evaluate_holdout_accuracy(scored: DataFrame) -> DataFrame:
    """Return one row with the accuracy on the test split and its majority-class baseline."""
    is_correct = F.col("predicted") == F.col("known_predcd")
    by_class = scored.filter(F.col("split") == "test").groupBy("known_predcd")
    class_counts = by_class.agg(
        F.count("*").alias("rows"), F.count_if(is_correct).alias("right")
    )
    return class_counts.agg(
        F.zeroifnull(F.sum("rows")).alias("test_rows"),
        (F.sum("right") / F.sum("rows")).alias("accuracy"),
        (F.max("rows") / F.sum("rows")).alias("commonest_class_share"),
    )


class BackfillRun:
    """A training run that writes its model, ``proposals`` and ``accuracy`` to a new directory."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.model_path = f"{target}/model"
        self.proposals = StoredTable(spark, f"{target}/proposals")
        self.accuracy = StoredTable(spark, f"{target}/accuracy")

    def run(self, entities: DataFrame) -> ClassModel:
        """Train and save a model, score all entities, and report accuracy on the test split."""
        model = ClassModel.train(entities)
        if model.pipeline is not None:
            model.save(self.model_path)
        self.proposals.replace(model.score(entities))
        self.accuracy.replace(evaluate_holdout_accuracy(self.proposals.read()))
        _log.info("predcd model: %s", self.accuracy.read().first().asDict())
        return model
