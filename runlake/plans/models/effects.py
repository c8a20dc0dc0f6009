"""Regression on high-cardinality categorical features, such as task ids across all accounts.

The prediction is the global mean plus one effect for each grouping that a row belongs to. Groupings are
fitted sequentially, from coarse to fine, each on the residuals of the previous ones. A group's effect is its
mean residual, shrunk towards zero according to its sampling noise (empirical Bayes), so a rare or
unseen task falls back on a coarser grouping, such as its integration. There are no hyperparameters.

The number of effects grows with the data, so they are joined as tables, not held in an in-memory coefficient vector.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlake.functions.measures import all_not_null, sum_or_zero
from runlake.operators.joins import salted_join
from runlake.session import reliable_checkpoint

_SUMMARY_SCHEMA = "mean double, groupings array<array<string>>"


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model, as saved by ``fit_effects``."""

    mean: float
    effects: tuple[DataFrame, ...]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> EffectsModel:
        summary = (
            spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{folder}/summary").first()
        )
        return cls(
            summary.mean,
            tuple(
                spark.read.parquet(_effects_folder(folder, g))
                for g in summary.groupings
            ),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a non-null ``prediction`` column. ``df`` must contain ``id`` and the grouping columns."""
        scored = df.withColumn("prediction", F.lit(self.mean))
        for effects in self.effects:
            scored = (
                salted_join(
                    scored,
                    effects,
                    effects.drop("effect").columns,
                    spread_by="id",
                    keys_from=df,
                )
                .withColumn(
                    "prediction", F.col("prediction") + F.coalesce("effect", F.lit(0.0))
                )
                .drop("effect")
            )
        return scored


def fit_effects(
    df: DataFrame, target: str, groupings: Sequence[Sequence[str]], folder: str
) -> None:
    """Fit the model and save it to a new ``folder``. A row with a null grouping key gets no effect from that grouping."""
    columns = list(
        dict.fromkeys(column for grouping in groupings for column in grouping)
    )
    # Rows with identical grouping keys get the same prediction, so pre-aggregate them and scan the input only once.
    cell_stats = reliable_checkpoint(
        df.groupBy(*columns)
        .agg(
            F.count("*").alias("n"),
            F.avg(target).alias("residual"),
            F.var_pop(target).alias("variance"),
        )
        .withColumn("cell", F.xxhash64(*columns))
    )
    n, residual = F.col("n"), F.col("residual")
    mean = cell_stats.agg(F.sum(n * residual) / F.sum(n)).first()[0] or 0.0
    cell_stats = cell_stats.withColumn("residual", residual - mean)
    for grouping in groupings:
        effects = _estimate_shrunken_effects(cell_stats, grouping)
        effects_path = _effects_folder(folder, grouping)
        effects.write.parquet(effects_path)
        if grouping != groupings[-1]:
            saved_effects = df.sparkSession.read.schema(effects.schema).parquet(
                effects_path
            )
            with_effects = salted_join(
                cell_stats, saved_effects, grouping, spread_by="cell"
            )
            cell_stats = with_effects.withColumn(
                "residual", residual - F.coalesce("effect", F.lit(0.0))
            )
            cell_stats = reliable_checkpoint(cell_stats.drop("effect"))
    # Write the summary last so that a partially fitted model cannot be loaded.
    summary_columns = F.lit(mean).alias("mean"), F.lit(
        [list(grouping) for grouping in groupings]
    ).alias("groupings")
    df.sparkSession.range(1, numPartitions=1).select(*summary_columns).write.parquet(
        f"{folder}/summary"
    )


def _estimate_shrunken_effects(
    cell_stats: DataFrame, grouping: Sequence[str]
) -> DataFrame:
    """Estimate each group's effect, using method-of-moments estimates of the within- and between-group variances."""
    n = F.col("n")
    residual = F.col("residual")
    total = F.col("total")
    group_stats = (
        cell_stats.filter(all_not_null(*grouping))
        .groupBy(*grouping)
        .agg(
            F.sum(n).alias("n"),
            F.sum(n * residual).alias("total"),
            F.sum(n * (F.col("variance") + residual**2)).alias("squares"),
        )
    )
    sums = (sum_or_zero(value) for value in (n, F.col("squares"), total**2 / n))
    group_count, row_count, total_sum_squares, between_sum_squares = group_stats.agg(
        F.count("*"), *sums
    ).first()
    within_variance = max(total_sum_squares - between_sum_squares, 0.0) / max(
        row_count - group_count, 1
    )
    between_variance = (between_sum_squares - group_count * within_variance) / max(
        row_count, 1
    )
    effect = (
        total / (n + within_variance / between_variance)
        if between_variance > 0
        else F.lit(0.0)
    )
    return group_stats.select(*grouping, effect.alias("effect"))


def _effects_folder(folder: str, grouping: Sequence[str]) -> str:
    return f"{folder}/effects-by-{'-'.join(grouping)}"
