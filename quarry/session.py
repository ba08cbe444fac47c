"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "quarry") -> SparkSession:
    """Session with the settings the jobs expect (UTC, AQE, Arrow)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Outputs that must outlive an executor (tables, checkpoints, models) go
    there, so every executor of a cluster can reach them.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by the cluster"
        )
    return path.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work folder for one job's output."""
    return f"{work_dir(spark)}/quarry/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and drop its lineage.

    Used by iterative jobs so a lost executor recomputes one round, not all.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` as Parquet under a fresh folder of the work folder and read it back.

    Iterative jobs use this to cut lineage each round: the result's plan is
    a plain file scan whose size estimate comes from the written files, so
    planning cost does not grow with the number of rounds, and a lost
    executor only recomputes the current round. Returns the DataFrame and
    the folder, which the caller removes (``remove_own_output``) once the
    next round no longer needs it.
    """
    spark = df.sparkSession
    path = new_output_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path), path


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def remove_own_output(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created with ``new_output_path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
