"""Warehouse tables on plain Parquet: replace, truncate-and-reload and keyed upsert.

Parquet has no ``MERGE``, and overwriting a path that the same plan reads
destroys it. So each load writes the table's new contents to a new folder and
then renames it to the next version number, which is the only step that readers
notice. A load that stops earlier leaves the version before it, and so does one
that another load overtook: it fails, and can be run again. The file system
must rename folders atomically. Versions are kept; delete old ones when no
reader needs them any more.

The upsert stages its batch and folds exact repeats: a NULL key or two different
rows for one key fail the load before anything is written to the target. Keys
are first counted by a hash, combined map-side, so that only rows whose key
may occur twice are shuffled for this.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.packing import pack_text
from salesmart.operators.quality import any_null

log = logging.getLogger("salesmart")

#: A file that holds what a caller stores with a version; Parquet readers pass over it.
NOTE = "_note.json"

#: Of written tables: ids of hex digits take half the space that they take with Parquet's default.
COMPRESSION = "zstd"


class KeyViolation(ValueError):
    """A batch holds a NULL key or two different rows for one key."""


class LoadOvertaken(RuntimeError):
    """Another load of the table finished while this one ran."""


@dataclass(frozen=True)
class LoadReport:
    table: str
    staged_rows: int
    target_rows: int
    version: int


def _jpath(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    return _jpath(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created for its own staging in the same run."""
    fs = _fs(spark, path)
    p = _jpath(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


class WarehouseTable:
    """A typed table whose current contents are the newest version folder below ``path``."""

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name or self.path.rsplit("/", 1)[-1]

    def current_version(self) -> int | None:
        fs, folder = _fs(self.spark, self.path), _jpath(self.spark, self.path)
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return max((int(n[1:]) for n in names if n.startswith("v")), default=None)

    def exists(self) -> bool:
        return self.current_version() is not None

    def _folder(self) -> str:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"warehouse table {self.name} does not exist")
        return f"{self.path}/v{version:08d}"

    def read(self) -> DataFrame:
        """The current contents; an empty table keeps its columns."""
        return self.spark.read.parquet(self._folder())

    def schema(self) -> T.StructType:
        return self.read().schema

    def meta(self) -> dict:
        """What the caller stored with the current version (empty when nothing)."""
        fs, note = _fs(self.spark, self.path), _jpath(self.spark, f"{self._folder()}/{NOTE}")
        if not fs.exists(note):
            return {}
        stream = fs.open(note)
        try:
            return json.loads(bytes(stream.readAllBytes()).decode("utf-8"))
        finally:
            stream.close()

    def _publish(self, base: int | None, rows: DataFrame, schema: T.StructType, meta: dict | None = None) -> LoadReport:
        """Write ``rows`` to a folder of their own and make it the version after ``base`` by renaming it."""
        version, draft = (base or 0) + 1, f"{self.path}/_draft_{uuid.uuid4().hex}"
        final = f"{self.path}/v{version:08d}"
        jvm, fs = self.spark._jvm, _fs(self.spark, self.path)
        try:
            (rows.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
             .write.option("compression", COMPRESSION).parquet(draft))
            if meta:
                note = fs.create(_jpath(self.spark, f"{draft}/{NOTE}"), False)
                note.write(bytearray(json.dumps(meta).encode("utf-8")))
                note.close()
            files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), self.spark._jsc.hadoopConfiguration())
            never_overwrite = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
            files.rename(fs.makeQualified(_jpath(self.spark, draft)), fs.makeQualified(_jpath(self.spark, final)), never_overwrite)
        except Exception as e:
            remove_own_path(self.spark, draft)
            if isinstance(e, Py4JJavaError) and self.current_version() != base:
                raise LoadOvertaken(f"{self.name}: another load finished first") from e
            raise
        count = self.spark.read.parquet(final).count()
        log.info("%s: version %d, %d rows", self.name, version, count)
        return LoadReport(self.name, count, count, version)

    def create(self, schema: T.StructType) -> int:
        """Define the table with ``schema`` and no rows, replacing any earlier definition."""
        return self._publish(self.current_version(), self.spark.createDataFrame([], schema), schema).version

    def replace(self, df: DataFrame, schema: T.StructType | None = None) -> LoadReport:
        """Drop and recreate the table from ``df`` (its definition becomes ``schema`` or df's)."""
        return self._publish(self.current_version(), df, schema or df.schema)

    def truncate_reload(self, batch: DataFrame, meta: dict | None = None) -> LoadReport:
        """Replace the contents with ``batch`` in one step, keeping the definition."""
        return self._publish(self.current_version(), batch, self.schema(), meta)

    def put(self, staged: DataFrame, staged_rows: int, keys: Sequence[str], schema: T.StructType) -> LoadReport:
        """Replace the rows whose key is in ``staged`` and add the others; a table that isn't there is made from ``schema``."""
        if not self.exists():
            self.create(schema)
            return self.truncate_reload(staged)
        if 2 * staged_rows < self.read().count():
            return self.replace_keys(staged, staged, keys)
        return self._replace_most(staged, keys)

    def _replace_most(self, staged: DataFrame, keys: Sequence[str]) -> LoadReport:
        """As ``replace_keys``, for a batch about as large as the table or larger.

        Few rows may stay then. Their keys are found first, from keys alone, so
        that the rows to be dropped need not be shuffled.
        """
        base, current, path = self.current_version(), self.read(), f"{self.path}/_staying_{uuid.uuid4().hex}"
        packed = [(pack_text(F.col(k)) if current.schema[k].dataType == T.StringType() else F.col(k)).alias(f"_{k}") for k in keys]
        try:
            (current.select(*packed).join(staged.select(*packed), [f"_{k}" for k in keys], "left_anti")
             .write.option("compression", COMPRESSION).parquet(path))
            staying = self.spark.read.parquet(path)
            same = [key.eqNullSafe(staying[f"_{k}"]) for k, key in zip(keys, packed)]
            kept = current.join(staying, same, "left_semi")
            return self._publish(base, kept.unionByName(staged.select(*current.columns)), current.schema)
        finally:
            remove_own_path(self.spark, path)

    def replace_keys(self, rows: DataFrame, keys_df: DataFrame, keys: Sequence[str],
                     meta: dict | None = None) -> LoadReport:
        """Drop every row whose key is in ``keys_df`` and add ``rows``, in one step."""
        base, current = self.current_version(), self.read()
        kept = current.join(keys_df.select(*keys), list(keys), "left_anti").select(*current.columns)
        return self._publish(base, kept.unionByName(rows.select(*current.columns)), current.schema, meta)


def stage_batch(batch: DataFrame, keys: Sequence[str], staging_path: str) -> tuple[DataFrame, int]:
    """Write ``batch`` to ``staging_path``, then ``fold_batch`` it there."""
    batch.write.mode("overwrite").parquet(f"{staging_path}/rows")
    return fold_batch(batch.sparkSession.read.parquet(f"{staging_path}/rows"), keys, staging_path)


def fold_batch(rows: DataFrame, keys: Sequence[str], staging_path: str) -> tuple[DataFrame, int]:
    """Check the keys of ``rows``, read from written files, and fold exact repeats; returns the rows left and their number.

    Only a hash of each row's key is shuffled to find the keys that several
    rows may share. A row with a hash of its own is neither a repeat nor in
    conflict, so just the others are folded and counted per key. Raises
    ``KeyViolation`` when a key is NULL or holds two different rows; nothing is
    written to a target then.
    """
    spark = rows.sparkSession
    stage = lambda df, name: df.write.mode("overwrite").parquet(f"{staging_path}/{name}")
    staged = lambda name: spark.read.parquet(f"{staging_path}/{name}")
    hashed = rows.withColumn("_key", F.xxhash64(*keys))
    stage(hashed.groupBy("_key").agg(F.count(F.lit(1)).alias("_n"), F.max(any_null(keys)).alias("_null"))
          .filter("_n > 1 or _null").select("_key", "_n"), "doubtful")
    doubtful = staged("doubtful")
    several = doubtful.agg(F.sum("_n")).first()[0]
    if not several:
        return rows, rows.count()
    stage(hashed.join(doubtful, "_key", "left_semi").drop("_key").distinct(), "folded")
    folded = staged("folded")
    per_key = folded.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    bad = per_key.filter((F.col("_n") > 1) | any_null(keys)).count()
    if bad:
        remove_own_path(spark, staging_path)
        raise KeyViolation(f"{bad} key values are NULL or carry different rows")
    single = hashed.join(doubtful, "_key", "left_anti").drop("_key")
    return single.unionByName(folded), rows.count() - several + folded.count()


def upsert(table: WarehouseTable, batch: DataFrame, keys: Sequence[str], staging_path: str,
           schema: T.StructType | None = None) -> LoadReport:
    """Replace target rows whose key is in ``batch``, add new keys, delete nothing.

    The batch is checked and staged first; its keys are taken out of the target
    by an anti-join, and target and batch become the next version. An empty
    table is created from ``schema`` (or the batch's) on first use. The key
    joins let the planner broadcast the staged keys when their measured size is
    small and sort-merge otherwise. The staging folder is removed whether the
    load succeeds or fails.
    """
    staged, staged_rows = stage_batch(batch, keys, staging_path)
    try:
        report = table.put(staged, staged_rows, keys, schema or batch.schema)
        return LoadReport(table.name, staged_rows, report.target_rows, report.version)
    finally:
        remove_own_path(table.spark, staging_path)
