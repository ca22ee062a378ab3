"""Target encoding: each machine's or product's effect on a target, relative to the global mean."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr

from plantlake.operators.joins import join_lookups

FOLDS = 5

# Pseudo-count of average rows added to every level, which shrinks rare levels toward the global mean.
PRIOR_ROWS = 2


def fit_effects(
    training: DataFrame, factors: Sequence[str], target: str, id_col: str
) -> DataFrame:
    """Fit target encodings, returning one row per ``factor`` and ``level`` with an ``effects`` array.

    Entry ``i`` excludes fold ``i`` to prevent target leakage when encoding training rows. The last
    entry uses all rows. Sums use decimals, so they do not depend on row order.
    """
    df = training.selectExpr(
        *factors,
        f"CAST({target} AS decimal(18,9)) AS target",
        f"{_fold_index(id_col)} AS fold",
    )
    global_mean = df.agg(avg("target")).first()[0] or 0
    effects_sql = ", ".join(
        f"double(sum(if(fold = {fold}, 0, target - {global_mean:f})))"
        f" / (count_if(fold <> {fold}) + {PRIOR_ROWS})"
        for fold in range(FOLDS + 1)
    )
    return (
        df.unpivot(["target", "fold"], list(factors), "factor", "level")
        .filter("level IS NOT NULL")
        .groupBy("factor", "level")
        .agg(expr(f"array({effects_sql}) AS effects"))
    )


def with_effects(
    df: DataFrame,
    effects: DataFrame,
    factors: Sequence[str],
    id_col: str,
    *,
    training: bool,
) -> DataFrame:
    """Add ``<factor>_effect`` for each factor, defaulting to 0 for null or unseen levels."""
    lookups = {
        factor: effects.filter(col("factor") == factor).selectExpr(
            f"level AS {factor}", f"effects AS {factor}_effect"
        )
        for factor in factors
    }
    effect_index = _fold_index(id_col) if training else FOLDS
    return join_lookups(df, id_col, **lookups).withColumns(
        {
            f"{name}_effect": expr(f"coalesce({name}_effect[{effect_index}], 0)")
            for name in factors
        }
    )


def _fold_index(id_col: str) -> str:
    return f"pmod(hash({id_col}, 'fold'), {FOLDS})"
