"""Where jobs write, and how they write.

Jobs that persist tables (ingestion, merges, streaming state) write below
the shared folder the cluster names in ``spark.checkpoint.dir``, never to a
machine-local temporary folder: every executor and a restarted driver must
see the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when it is unset."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError(
            "spark.checkpoint.dir is not set: jobs that write tables need a shared folder")
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` below the shared folder."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def write_tables(tables: dict[str, DataFrame], path: str, fmt: str = "parquet",
                 partition_by: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Write named result tables side by side, one folder per table, overwriting.

    Returns the folder of each table.  Overwrite makes a rerun with the same
    input leave the same tables.  The tables are independent, so their jobs
    are submitted together from driver threads and share the executors; a
    small table's last stage no longer waits for a big table's.
    """
    from concurrent.futures import ThreadPoolExecutor

    def write(name: str, df: DataFrame) -> str:
        target = f"{path.rstrip('/')}/{name}"
        writer = df.write.mode("overwrite").format(fmt)
        if fmt == "csv":
            # keep text exactly as it is: a header, and no trimming of spaces
            writer = (writer.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
                      .option("ignoreTrailingWhiteSpace", "false"))
        cols = (partition_by or {}).get(name)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.save(target)
        return target

    if len(tables) <= 1:
        return {name: write(name, df) for name, df in tables.items()}
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {name: pool.submit(write, name, df) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}
