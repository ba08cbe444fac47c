"""Reading the stored tables with an explicit projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Scan one Parquet table, keeping only ``columns`` and rows matching ``where``.

    The projection and predicate reach the Parquet reader (column pruning and
    filter pushdown), so only the needed column chunks are read.
    """
    df = spark.read.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    if where is not None:
        df = df.where(where)
    return df


def read_csv_column(spark: SparkSession, path: str, column: str) -> DataFrame:
    """One column of a CSV export with a header row, nulls dropped.

    Quoted fields may hold commas and doubled quotes; values are not
    trimmed; only ``column`` is parsed (the CSV reader prunes the others).
    """
    df = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return df.select(column).where(df[column].isNotNull())
