"""Stream sources, tables in buckets and a runner shared by the streaming jobs.

The tables that a stream keeps are cut into buckets by a hash of their keys. A micro-batch
rewrites the buckets it touches as files of its own, next to the old ones, below ``data``.
Last of all it writes the list of which files hold each bucket now, below ``switch``. Readers
follow the newest complete list, so they never see half a batch. A batch that runs again after
a stop starts from the list of the batches before it, and so does the same once more. Files
that no list names any longer can be deleted at leisure.

``write_batch_partition`` overwrites a micro-batch's own ``batch_id`` partition, for logs.

Progress is checkpointed by Structured Streaming in the given checkpoint folder; a restarted
query resumes after the last committed batch. A table belongs to one checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from changerisk.config import materialize

BUCKET = "bucket"
VERSION = "table_version"


def _is_dir(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files: int | None = None) -> DataFrame:
    """A streaming read of ``<tables_dir>/<name>.parquet`` (a folder of files or one file)."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def key_bucket(keys: Sequence[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the complete versions in a folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path(folder)):
        return []
    names = [f.getPath().getName() for f in fs.listStatus(path(folder))]
    return [int(n.partition("=")[2]) for n in names if n.startswith(f"{VERSION}=") and fs.exists(path(f"{folder}/{n}/_SUCCESS"))]


def _places(spark: SparkSession, table: str, before: int | None = None) -> dict[int, int]:
    """Which batch's files hold each bucket, as of the batches before ``before``."""
    done = [v for v in _versions(spark, f"{table}/switch") if before is None or v < before]
    if not done:
        return {}
    return {r[BUCKET]: r[VERSION] for r in spark.read.parquet(f"{table}/switch/{VERSION}={max(done)}").collect()}  # a row per bucket


def read_buckets(spark: SparkSession, table: str, before: int | None = None,
                 buckets: Sequence[int] | None = None) -> DataFrame | None:
    """The table's rows, with their bucket; None if there are none.

    ``before`` gives the state that earlier batches left, ``buckets`` limits what is read.
    """
    places = _places(spark, table, before)
    chosen = places.keys() if buckets is None else places.keys() & set(buckets)
    paths = [f"{table}/data/{VERSION}={places[b]}/{BUCKET}={b}" for b in sorted(chosen)]
    return spark.read.option("basePath", f"{table}/data").parquet(*paths).drop(VERSION) if paths else None


def write_buckets(spark: SparkSession, rows: DataFrame, table: str, batch_id: int, touched: Sequence[int]) -> None:
    """Replace the ``touched`` buckets by ``rows``; one without rows is empty from then on."""
    data = f"{table}/data/{VERSION}={int(batch_id)}"
    rows.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(data)
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(data).getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path(data))
    filled = {int(f.getPath().getName().partition("=")[2]) for f in files if f.getPath().getName().startswith(f"{BUCKET}=")}
    places = {b: v for b, v in _places(spark, table, batch_id).items() if b not in touched}
    places |= {b: int(batch_id) for b in filled}
    switch = spark.createDataFrame(sorted(places.items()), f"{BUCKET} int, {VERSION} long")
    switch.coalesce(1).write.mode("overwrite").parquet(f"{table}/switch/{VERSION}={int(batch_id)}")


def _touched(rows: DataFrame) -> list[int]:
    return sorted(r[0] for r in rows.select(BUCKET).distinct().collect())  # at most one row per bucket


def upsert_by_key(spark: SparkSession, rows: DataFrame, table: str, keys: Sequence[str],
                  batch_id: int, buckets: int = 64) -> None:
    """Replace ``rows`` by key in a table in buckets; only touched buckets are read and rewritten.

    ``rows`` has one row per key. It is read more than once, so a micro-batch must be stored first.
    """
    keys = list(keys)
    rows = rows.withColumn(BUCKET, key_bucket(keys, buckets))
    touched = _touched(rows)
    if not touched:
        return
    old = read_buckets(spark, table, batch_id, touched)
    if old is not None:
        rows = old.select(*rows.columns).join(rows.select(*keys), keys, "left_anti").unionByName(rows)
    write_buckets(spark, rows, table, batch_id, touched)


def write_batch_partition(df: DataFrame, path: str, batch_id: int,
                          extra_partitions: Sequence[str] = ()) -> None:
    """Write a micro-batch's output into its own ``batch_id`` partition, overwriting it."""
    (df.withColumn("batch_id", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*extra_partitions, "batch_id").parquet(path))


def read_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows that earlier micro-batches wrote with :func:`write_batch_partition`."""
    if not path_exists(spark, path):
        return None
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        # only empty batches so far: nothing to infer a schema from
        return None
    return df.where(F.col("batch_id") < int(batch_id))


@contextmanager
def adaptive_planning(batch: DataFrame):
    """Within this, a micro-batch's session plans adaptively, even if its stream keeps state.

    Spark switches that off for such a stream and then ignores the hint by which
    :func:`write_buckets` gathers the rows of a bucket, so each task writes a file per bucket.
    Only for work on rows that are stored: state keeps its fixed partitions.
    """
    conf, name = batch.sparkSession.conf, "spark.sql.adaptive.enabled"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        yield
    finally:
        conf.set(name, before)


def run_available(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> StreamingQuery:
    """Process everything available now through ``handler`` and wait for the end."""
    q = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def merge_by_key(spark: SparkSession, rows: DataFrame, table: str, keys: Sequence[str],
                 merge: dict[str, str], batch_id: int, buckets: int = 64) -> None:
    """Merge ``rows`` into a table whose rows are combined per key by ``merge``.

    ``merge`` maps a column to ``"max"`` or ``"min"`` (structs compare field by field), so
    batches may come in any order.
    """
    keys = list(keys)
    rows = materialize(rows.withColumn(BUCKET, key_bucket(keys, buckets)))
    touched = _touched(rows)
    if not touched:
        return
    old = read_buckets(spark, table, batch_id, touched)
    both = rows if old is None else old.unionByName(rows)
    fn = {"max": F.max, "min": F.min}
    merged = both.groupBy(*keys, BUCKET).agg(*[fn[how](c).alias(c) for c, how in merge.items()])
    write_buckets(spark, merged, table, batch_id, touched)


def recompute_touched(spark: SparkSession, batch: DataFrame, batch_id: int, log: str, out: str,
                      group_cols: Sequence[str], compute: Callable[[DataFrame], DataFrame],
                      buckets: int = 64) -> None:
    """Log a micro-batch, then rebuild the output of every group bucket it touched.

    The batch's rows go to their own ``batch_id`` partition of ``log`` (bucketed
    by ``group_cols``); the output of each touched bucket is recomputed by
    ``compute`` from all logged rows of that bucket. A group's result therefore always
    reflects all of its rows, whatever order they came in.
    """
    b = materialize(batch.withColumn(BUCKET, key_bucket(group_cols, buckets)))
    write_batch_partition(b, log, batch_id, extra_partitions=[BUCKET])
    touched = _touched(b)
    if not touched:
        return
    history = spark.read.parquet(log).where(F.col(BUCKET).isin(touched) & (F.col("batch_id") <= int(batch_id)))
    result = compute(history.drop("batch_id", BUCKET)).withColumn(BUCKET, key_bucket(group_cols, buckets))
    write_buckets(spark, result, out, batch_id, touched)
