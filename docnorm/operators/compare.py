"""Compare a loaded table with the rows it should hold, value by value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_differences(source: DataFrame, loaded: DataFrame, key: list[str]) -> DataFrame:
    """One row per ``key`` on which two tables with the same columns differ; row order never matters.

    Returns the key, ``source_rows``, ``loaded_rows``, ``problem`` and ``differing``.  The
    problem is ``missing`` (not loaded), ``extra`` (not in the source), ``changed`` (some
    value differs; ``differing`` lists the columns) or ``repeated`` (only the number of rows
    differs).  Nulls equal nulls, in keys as well.  Rows that share a key must be copies
    within each table; any one of them is compared.

    Both tables go through one aggregation by key, which merges copies before the shuffle.
    """
    if set(source.columns) != set(loaded.columns):
        raise ValueError(f"columns differ: {sorted(set(source.columns) ^ set(loaded.columns))}")
    values = [c for c in source.columns if c not in key]
    row = F.struct(*[F.col(f"`{c}`") for c in values])
    side = lambda df, name: df.select(*key, row.alias("row"), F.lit(name).alias("side"))
    of = lambda name: F.when(F.col("side") == name, F.col("row"))
    both = side(source, "source").unionAll(side(loaded.select(source.columns), "loaded")).groupBy(*key).agg(
        F.count(of("source")).alias("source_rows"), F.count(of("loaded")).alias("loaded_rows"),
        F.first(of("source"), ignorenulls=True).alias("s"), F.first(of("loaded"), ignorenulls=True).alias("l"),
    )
    differs: list[Column] = [F.when(~F.col("s")[c].eqNullSafe(F.col("l")[c]), F.lit(c)) for c in values]
    problem = (
        F.when(F.col("loaded_rows") == 0, "missing").when(F.col("source_rows") == 0, "extra")
        .when(F.col("names") != "", "changed").when(F.col("source_rows") != F.col("loaded_rows"), "repeated")
    )
    found = both.withColumn("names", F.concat_ws(",", *differs)).withColumn("problem", problem).where("problem IS NOT NULL")
    return found.select(*key, "source_rows", "loaded_rows", "problem", F.when(F.col("problem") == "changed", F.col("names")).alias("differing"))
