"""Writing and registering tables in the lake.

A lake is a root folder with one Parquet dataset per table, each optionally
partitioned by extraction date, plus catalog entries ``<database>.<table>``
that point at those folders.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str] | None = None,
                      replace: str = "table") -> None:
    """Write ``df`` as Parquet at ``path``.

    ``replace='table'`` rebuilds the whole dataset; ``replace='partitions'``
    replaces only the partitions present in ``df`` and keeps all others;
    ``replace='append'`` adds files.  The overwrite mode is given per write, so
    the result does not depend on the session's default.
    """
    if partition_cols:
        # Gather each date in few tasks, or every task writes a file for every
        # date; adaptive execution splits a date that is too large for one.
        df = df.hint("rebalance", *partition_cols)
    writer = df.write.format("parquet")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    if replace == "append":
        writer = writer.mode("append")
    elif replace == "partitions":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif replace == "table":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    else:
        raise ValueError("replace must be 'table', 'partitions' or 'append'")
    writer.save(path)


def _swaps(path: str) -> str:
    """Where a dataset's swaps are prepared; readers skip folders that start with an underscore."""
    return f"{path.rstrip('/')}/_swaps"


def swap_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace the partitions in ``df`` so that a failure leaves none of them half written or lost.

    ``df`` may read the dataset itself.  The new partitions are first written in
    full beside the old ones.  A journal then says that they are ready, and only
    now are the old ones replaced.  Before that entry a failure changes nothing;
    after it, ``finish_swaps`` replaces them (again) from the complete copy.
    """
    spark, name = df.sparkSession, uuid.uuid4().hex
    write_partitioned(df, f"{_swaps(path)}/{name}", partition_cols)
    _note_swap(spark, path, name, ",".join(partition_cols), done=False)
    finish_swaps(spark, path)


def _note_swap(spark: SparkSession, path: str, name: str, partition_cols: str, done: bool) -> None:
    entry = spark.range(1).select(F.lit(name).alias("name"), F.lit(partition_cols).alias("cols"), F.lit(done).alias("done"))
    entry.write.mode("append").parquet(f"{_swaps(path)}/journal")


def finish_swaps(spark: SparkSession, path: str) -> None:
    """Carry out the swaps of the dataset at ``path`` that are ready but not done, if any."""
    journal = read_if_stored(spark, f"{_swaps(path)}/journal", "name string, cols string, done boolean")
    if journal is None:
        return
    ready = journal.groupBy("name", "cols").agg(F.max("done").alias("done")).where("NOT done").collect()
    for swap in ready:
        staged = f"{_swaps(path)}/{swap.name}"
        # The partition columns are read as the text they were written from.
        schema = spark.read.parquet(staged).schema
        for field in schema:
            if field.name in swap.cols.split(","):
                field.dataType = StringType()
        write_partitioned(spark.read.schema(schema).parquet(staged), path, swap.cols.split(","), replace="partitions")
        _note_swap(spark, path, swap.name, swap.cols, done=True)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset written by ``write_partitioned`` with its declared schema."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_if_stored(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The dataset at ``path``, or None when nothing is stored there yet; other errors pass through."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the catalog database if needed, located in the lake (not the working folder)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def register_table(spark: SparkSession, database: str, table: str, path: str,
                   schema: StructType, partition_cols: list[str] | None = None) -> str:
    """Point ``database.table`` at the folder and pick up its partitions."""
    quoted = f"`{database}`.`{table}`"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    ensure_database(spark, database, path.rstrip("/").rsplit("/", 1)[0])
    spark.sql(f"DROP TABLE IF EXISTS {quoted}")
    partitioned = f" PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    spark.sql(f"CREATE TABLE {quoted} ({cols}) USING parquet{partitioned} LOCATION '{path}'")
    if partition_cols:
        spark.catalog.recoverPartitions(f"{database}.{table}")
    return f"{database}.{table}"


def materialize(df: DataFrame, name: str, kind: str, path: str | None = None,
                database: str | None = None) -> DataFrame:
    """Keep a model as a temporary view or as a fully rebuilt Parquet table.

    Views stay lazy and are inlined by the optimizer wherever they are read;
    tables are written once and read back, which also cuts the lineage.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind != "table" or path is None:
        raise ValueError("a table needs kind='table' and a path")
    write_partitioned(df, path, replace="table")
    stored = read_table(spark, path, df.schema)
    if database:
        register_table(spark, database, name, path, df.schema)
    stored.createOrReplaceTempView(name)
    return stored
