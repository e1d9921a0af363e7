"""Result sinks.

Tables are Parquet folders (or catalog tables via ``saveAsTable``). Writers
that a stream calls once per micro-batch write absolute values keyed by real
columns, so replaying a batch after a failure leaves the same content:

* ``replace_partitions`` rewrites only the partitions present in its input;
* ``write_batch`` gives each micro-batch a folder of its own in a growing table;
* ``write_changes`` stores the changed values of each micro-batch beside the older
  ones, and ``newest_values`` reads the newest of each key;
* ``add_members`` appends members not yet present, never duplicating one.

``add_members`` cuts what it appends from its lineage with ``checkpoint()`` (in the
session's checkpoint folder), so the write never reads the files it adds to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from shoplens.session import checkpoint_root


def exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def replace_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Drop the old content and write ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def save_table(df: DataFrame, name: str) -> None:
    """Replace a catalog table with ``df``."""
    df.write.mode("overwrite").saveAsTable(name)


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Rewrite only the ``column`` partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store what one micro-batch adds to a table, in a folder of its own: a replay replaces it."""
    df.write.mode("overwrite").parquet(f"{path}/part={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows stored by ``write_batch`` (in micro-batches before ``before``); none if there is no table yet.

    ``schema`` may end in ``part long``, the micro-batch of each row.
    """
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    columns = StructType.fromDDL(schema).names
    rows = spark.read.schema(schema if "part" in columns else f"{schema}, part long").parquet(path)
    return (rows if before is None else rows.where(F.col("part") < before)).select(*columns)


def write_changes(changes: DataFrame, path: str, keys: Sequence[str], column: str, batch_id: int, span: int = 100) -> None:
    """Store the changed values (absolute, one row per key) of one micro-batch.

    Each batch has a folder of its own under ``path``, partitioned by ``column``, so
    replaying it after a failure replaces only what it wrote itself. Before the first batch
    of every ``span``, the changes of the span before are settled: the partitions
    they touched, and no others, are written anew as a whole, beside ``path``. A reader needs the settled
    partitions and one span, and older folders may be archived. ``path`` belongs to one
    streaming checkpoint. Read it with ``newest_values``.
    """
    spark, now = changes.sparkSession, batch_id // span
    if batch_id % span == 0 and now and exists(spark, path):
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in changes.schema)
        rows, last = _last_span(spark, path, fields)
        if last < now:  # else this batch has begun before, and so has finished settling
            days = rows.select(F.col(column).alias("touched")).distinct()
            old = _settled(spark, path, fields, column, last)
            old = old.join(days, F.col(column).eqNullSafe(F.col("touched")), "left_semi")
            whole = _newest(old.unionByName(rows), keys, [*changes.columns, "batch"])
            whole.write.mode("overwrite").partitionBy(column).parquet(f"{path}.settled/span={last}")
    changes.write.mode("overwrite").partitionBy(column).parquet(f"{path}/span={now}/batch={batch_id}")


def newest_values(spark: SparkSession, path: str, schema: str, keys: Sequence[str], column: str,
                  before: int | None = None) -> DataFrame:
    """The newest row of each key stored by ``write_changes``, with the columns of ``schema``.

    ``before`` leaves out that micro-batch and later ones. A batch that is just being written hides nothing.
    """
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    rows, last = _last_span(spark, path, schema, before)
    rows = _settled(spark, path, schema, column, last).unionByName(rows)
    return _newest(rows, keys, StructType.fromDDL(schema).names)


def _last_span(spark: SparkSession, path: str, schema: str, before: int | None = None) -> tuple[DataFrame, int]:
    """The changes of the last span, and its number."""
    rows = spark.read.schema(f"{schema}, span int, batch long").parquet(path)
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    last = rows.agg(F.max("span")).first()[0] or 0
    return rows.where(F.col("span") == last).drop("span"), last


def _settled(spark: SparkSession, path: str, schema: str, column: str, last: int) -> DataFrame:
    """The newest settled form of each partition, among those finished before span ``last`` began."""
    if not exists(spark, f"{path}.settled"):
        return spark.createDataFrame([], f"{schema}, batch long")
    rows = spark.read.schema(f"{schema}, batch long, span int").parquet(f"{path}.settled").where(F.col("span") < last)
    name = lambda span: F.concat_ws(":", F.coalesce(F.col(column).cast("string"), F.lit("")), span)
    newest = rows.groupBy(column).agg(F.max("span").alias("span")).select(name("span")).collect()  # one per partition
    return rows.where(name("span").isin([r[0] for r in newest])).drop("span")


def _newest(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    values = [c for c in columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("newest"))
    return newest.select(*keys, "newest.*").select(*columns)


def add_members(new: DataFrame, path: str, key: str) -> int:
    """Append the ``key`` values of ``new`` not yet in the table; returns how
    many were added. Adding the same members twice changes nothing."""
    spark = new.sparkSession
    checkpoint_root(spark)
    fresh = new.select(key).distinct()
    if exists(spark, path):
        fresh = fresh.join(spark.read.parquet(path).select(key), key, "left_anti")
    fresh = fresh.checkpoint()
    n = fresh.count()
    if n or not exists(spark, path):
        fresh.write.mode("append").parquet(path)
    return n


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row (one message per line)."""
    df.select(column).write.mode("overwrite").text(path)


def refresh_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 1000) -> None:
    """Replace the rows of a JDBC table and keep its definition (truncate, insert).

    Truncate and insert are separate statements, so readers can briefly see an
    empty table; compute ``df`` fully before calling.
    """
    (
        df.write.format("jdbc")
        .options(url=url, dbtable=table, truncate="true", batchsize=str(batch_size), **(properties or {}))
        .mode("overwrite")
        .save()
    )


def overwrite_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Drop and recreate a JDBC table with the rows of ``df``."""
    df.write.format("jdbc").options(url=url, dbtable=table, truncate="false", **(properties or {})).mode(
        "overwrite"
    ).save()


def write_key_values(df: DataFrame, open_client, key_cols: Sequence[str], value_col: str, sep: str = ":",
                     batch_size: int = 1000) -> None:
    """Write ``df`` to a key-value store, one client per partition.

    ``open_client()`` runs on the executors and returns an object with
    ``put_many(items)`` (a list of (key, value) pairs, absolute values) and
    ``close()``; the key joins ``key_cols`` with ``sep``. Writing absolute
    values makes a retried task harmless.
    """
    keyed = df.select(F.concat_ws(sep, *[F.col(c).cast("string") for c in key_cols]).alias("k"), F.col(value_col).alias("v"))

    def write_partition(rows) -> None:
        client = open_client()
        try:
            batch = []
            for row in rows:
                batch.append((row.k, row.v))
                if len(batch) >= batch_size:
                    client.put_many(batch)
                    batch = []
            if batch:
                client.put_many(batch)
        finally:
            client.close()

    keyed.foreachPartition(write_partition)
