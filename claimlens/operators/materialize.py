"""Cutting the lineage of intermediate results.

An eager ``checkpoint()`` computes its input twice (once to run, once to
write).  For results with a proven small size (one row per group of a
bounded grouping, a few statistics) reading them once into a local table is
cheaper; anything larger is checkpointed to the shared checkpoint folder.
``stored`` writes a table there, which computes its input only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimlens.session import ensure_checkpoint_dir, run_folder

# Largest result kept as a local table.
SMALL_RESULT_ROWS = 10_000


def small_or_checkpoint(df: DataFrame, max_rows: int = SMALL_RESULT_ROWS) -> tuple[DataFrame, int]:
    """(materialized ``df``, its row count), with no lineage to its inputs.

    Reads at most ``max_rows + 1`` rows; when the result fits it becomes a
    local table, else it is checkpointed.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) <= max_rows:
        return df.sparkSession.createDataFrame(rows, df.schema), len(rows)
    ensure_checkpoint_dir(df.sparkSession)
    done = df.checkpoint()
    return done, done.count()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder below the shared checkpoint folder and read again."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
