"""Target encoding for high-cardinality categorical features, such as judges."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketmill.operators.skew import join_lookup
from docketmill.runtime import materialize

_NUM_FOLDS = 5
_NO_FOLD = -1
_PRIOR_CASES = 20


def aggregate_examples(cases: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Group cases by ``fold``, ``label`` and ``input_cols`` into training examples, with the case count as ``weight``.

    The inputs have few distinct values, so the cost of a training pass stops growing with the number of cases.
    """
    fold = F.pmod(F.hash("case_id"), F.lit(_NUM_FOLDS)).alias("fold")
    return materialize(
        cases.groupBy(fold, "label", *input_cols).agg(F.count("*").alias("weight"))
    )


def _category_key(category: str) -> Column:
    """Hash a category value to a compact join key. Null is hashed too, so it is treated as its own level."""
    return F.xxhash64(F.col(category).cast("string"))


@dataclass(frozen=True)
class TargetEncoding:
    """Encodes each category level as its mean deviation from the global mean label, with shrinkage for rare levels.

    The encoding is a DataFrame applied by joins, so it scales to any size. Training cases are encoded out-of-fold;
    otherwise a case's own label would leak into its features and the model would overfit rare
    levels. MLlib's encoder offers neither feature.
    """

    categories: Sequence[str]
    effects: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, categories: Sequence[str]) -> TargetEncoding:
        """Fit the effects on the output of ``aggregate_examples``. Empty input produces no effects."""
        label, weight = F.col("label"), F.col("weight")
        mean = examples.agg(F.sum(label * weight) / F.sum(weight)).first()[0] or 0.0
        fold_stats = (
            examples.withColumns({name: _category_key(name) for name in categories})
            .unpivot(["fold", "label", "weight"], list(categories), "category", "level")
            .groupBy("category", "level", "fold")
            .agg(
                F.sum(weight).alias("n"), F.sum((label - mean) * weight).alias("excess")
            )
        )
        level_window = Window.partitionBy("category", "level")
        excess = F.sum("excess").over(level_window)
        n = F.sum("n").over(level_window) + _PRIOR_CASES
        effects = fold_stats.withColumns(
            {
                "out_of_fold": (excess - F.col("excess")) / (n - F.col("n")),
                "overall": F.when(
                    F.col("fold") == F.min("fold").over(level_window), excess / n
                ),
            }
        ).selectExpr(
            "category",
            "level",
            f"stack(2, fold, out_of_fold, {_NO_FOLD}, overall) AS (fold, effect)",
        )
        return cls(categories, materialize(effects.dropna()))

    @property
    def columns(self) -> list[str]:
        return [f"{category}_effect" for category in self.categories]

    def encode_examples(self, examples: DataFrame) -> DataFrame:
        """Add the out-of-fold effect ``columns`` to the examples that the encoding was fitted on."""
        with_keys = examples.withColumns(
            {
                f"{category}_level": _category_key(category)
                for category in self.categories
            }
        )
        encoded = with_keys
        for category, column in zip(self.categories, self.columns):
            join_keys = [f"{category}_level", "fold"]
            effects = self.effects.filter(F.col("category") == category).select(
                "level", "fold", "effect"
            )
            encoded = join_lookup(
                encoded,
                effects.toDF(*join_keys, column),
                join_keys,
                "left",
                like=with_keys,
            )
        return encoded.select(*examples.columns, *self.columns).fillna(
            0.0, self.columns
        )

    def encode(self, cases: DataFrame) -> DataFrame:
        """Add the effect ``columns`` to cases outside the training set. Unseen levels are encoded as zero."""
        return self.encode_examples(cases.withColumn("fold", F.lit(_NO_FOLD))).drop(
            "fold"
        )
