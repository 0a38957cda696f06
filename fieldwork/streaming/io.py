"""Stream sources, idempotent per-batch sinks, and reading the current state of an output."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fieldwork.session import delete_folder

BATCH_COLUMN = "batch_id"


def stream_files(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching ``glob``) as a stream."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


# A backlog of files is worked off in batches of this size, so a stop costs one batch.
FILES_PER_BATCH = 1000


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A stored dataset ``base_dir/name.parquet``, one file or a folder of files, read as a stream."""
    from fieldwork.schemas import TABLE_SCHEMAS

    # A stream source must be a folder or a pattern; the brackets make one of the name.
    return stream_files(spark, f"{base_dir}/{name}.parque[t]", TABLE_SCHEMAS[name], None, max_files_per_trigger)


def batch_writer(outputs: dict[str, Callable[[DataFrame], DataFrame]]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each named output of a micro-batch to its own folder.

    ``outputs`` maps a destination folder to a function of the batch. Each
    batch goes to ``<folder>/batch_id=<n>`` in overwrite mode, so a batch
    replayed after a failure replaces its earlier partial output instead of
    adding to it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        reuse = len(outputs) > 1
        if reuse:
            batch.persist()
        try:
            for folder, select in outputs.items():
                select(batch).write.mode("overwrite").parquet(f"{folder}/{BATCH_COLUMN}={batch_id}")
        finally:
            if reuse:
                batch.unpersist()

    return write


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")
    return query


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All rows written by :func:`batch_writer` to ``folder``, with their ``batch_id``."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType(), True)])
    return spark.read.schema(full).parquet(folder)


#: A merged table is divided into so many parts by a hash of its keys. A batch rewrites the parts that it touches.
PARTS = 32
PART_COLUMN = "part"


def _stored_parts(spark: SparkSession, folder: str) -> dict[int, list[tuple[int, str]]]:
    """For each part of a merged table, batch number and path of its complete versions, oldest first."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/versions/*/_SUCCESS")
    files = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = {mark.getPath().getParent().getName() for mark in files.globStatus(marks) or []}
    found: dict[int, list[tuple[int, str]]] = {}
    for status in files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/versions/*/{PART_COLUMN}=*")) or []:
        path = status.getPath()
        version = path.getParent().getName()
        if version in done:
            found.setdefault(int(path.getName().split("=")[1]), []).append((int(version.split("-")[0]), path.toString()))
    return {part: sorted(versions) for part, versions in found.items()}


def newest_rows(keys: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """For :func:`merge_writer`: rows of the batch replace those held with the same ``keys``."""

    def merge(batch: DataFrame, held: DataFrame) -> DataFrame:
        values = [c for c in batch.columns if c not in keys]
        rows = batch.withColumn("_new", F.lit(True)).unionByName(held.withColumn("_new", F.lit(False)))
        merged = rows.groupBy(*keys).agg(F.max(F.struct("_new", *values)).alias("_v"))
        return merged.select(*keys, *[F.col("_v")[c].alias(c) for c in values])

    return merge


def merge_writer(folder: str, keys: list[str], merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
                 schema: T.StructType | None = None, parts: int = PARTS) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function merging each batch into a stored table, by default one with a row per key.

    The table is divided into ``parts`` by a hash of ``keys``. A batch writes new versions of the parts that it has keys of, made by
    ``merge`` from its rows and those held, which have the columns of ``schema`` (by default the batch's). It starts from the versions before it, so a batch replayed after a
    failure gives the same table. Of every part, the version that readers may still be using stays; older
    ones are deleted if this stream run has written them.
    """
    merge = merge or newest_rows(keys)
    written: set[str] = set()

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")
        name = f"{batch_id:010d}-{uuid.uuid4().hex[:12]}"
        # Stored first, since the stream computes a batch anew each time it is read.
        arrived = f"{folder}/arrived/{name}"
        batch.write.parquet(arrived)
        rows = spark.read.schema(batch.schema).parquet(arrived)
        touched = [r[0] for r in rows.select(part).distinct().collect()]
        if touched:
            stored = _stored_parts(spark, folder)
            before = [versions[-1][1] for p in touched if (versions := [v for v in stored.get(p, []) if v[0] < batch_id])]
            columns = schema or batch.schema
            held = spark.read.schema(columns).parquet(*before) if before else spark.createDataFrame([], columns)
            # A large part is written by several tasks, since one would have to sort it whole.
            merge(rows, held).withColumn(PART_COLUMN, part).hint("rebalance", PART_COLUMN).write.partitionBy(PART_COLUMN).parquet(f"{folder}/versions/{name}")
        delete_folder(spark, arrived)
        written.add(name)
        for versions in _stored_parts(spark, folder).values():
            newest = versions[-1][0]
            # A replay of the newest batch needs the one before it.
            for _, path in [v for v in versions if v[0] < newest][:-1]:
                if path.split("/")[-2] in written:
                    delete_folder(spark, path)

    return write


def current_rows(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The table that :func:`merge_writer` keeps in ``folder``, as of the last complete batch."""
    paths = [versions[-1][1] for versions in _stored_parts(spark, folder).values()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
