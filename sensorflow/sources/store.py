"""A folder of versioned tables that the collector, the controller and the
retention job share.

Every write goes to a fresh folder and becomes visible only once a row naming
it is appended to the store's commit log, after the data is complete. Readers
therefore never see a half-written snapshot, nothing is ever deleted, and a
write keyed by a batch that is already committed is skipped, so replaying a
batch changes no table.

Layout under the root::

    log/                               commit log, one small file per commit
    registry/<attempt>/                one registry snapshot per version
    measurements/batch=<attempt>/date=<d>/
    rejects/batch=<attempt>/
    commands/cycle=<key>/attempt=<attempt>/
    checkpoints/<query>/               streaming progress
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.clock import utc_date

LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("table", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])

REGISTRY, MEASUREMENTS, REJECTS, COMMANDS = "registry", "measurements", "rejects", "commands"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, named by ``spark.checkpoint.dir``.

    A session in local mode without one gets a fresh folder on the local disk,
    which its executors share; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sensorflow-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_store_root(spark: SparkSession, name: str) -> str:
    """A fresh, unused store folder under the shared folder."""
    return f"{shared_dir(spark)}/sensorflow/{name}-{uuid.uuid4().hex[:12]}"


class StaleRegistry(RuntimeError):
    """Another writer replaced the registry that a transaction built on. Nothing
    was committed; run the transaction again."""


def _attempt() -> str:
    return uuid.uuid4().hex


class Store:
    """Versioned registry, measurements, rejects and commands under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._entries, self._current, self._read_until = [], False, None
        self._pending = None

    # -- commit log ---------------------------------------------------------

    def refresh(self) -> None:
        """Look at the log again before it is next used, for commits made by other
        writers."""
        self._current = False

    def log(self) -> list:
        """Committed entries, oldest first, then those pending in an open
        :meth:`transaction` (cached; see :meth:`refresh`). Only log files written
        since the last look are read."""
        if not self._current:
            known = {e.path for e in self._entries}
            new = [r for r in self._new_log_rows() if r.path not in known]
            self._entries = sorted(self._entries + new, key=lambda r: (r.seq, r.committed_at, r.path))
            self._current = True
        if not self._pending:
            return self._entries
        top = self._entries[-1].seq if self._entries else -1
        return self._entries + [Row(seq=top + 1 + i, table=t, key=k, path=p, committed_at=None)
                                for i, (t, k, p) in enumerate(self._pending)]

    def _new_log_rows(self) -> list:
        reader = self.spark.read.schema(LOG)
        if self._read_until:
            # Files of that second may have come after the last look.
            since = self._read_until - timedelta(seconds=2)
            reader = reader.option("timeZone", "UTC").option("modifiedAfter", since.strftime("%Y-%m-%dT%H:%M:%S"))
        written = F.unix_seconds("_metadata.file_modification_time").alias("written")
        try:
            rows = reader.parquet(f"{self.root}/log").select("*", written).collect()
        except AnalysisException:
            return []
        if rows:
            self._read_until = datetime.fromtimestamp(max(r.written for r in rows), timezone.utc)
        return rows

    def _commit(self, table: str, key: str, path: str) -> None:
        if self._pending is not None:
            self._pending.append((table, key, path))
            return
        self._append([(table, key, path)])

    def _append(self, commits: list) -> None:
        if not commits:
            return
        self.refresh()
        entries = self.log()
        first = (entries[-1].seq + 1) if entries else 0
        now = datetime.now(timezone.utc)
        rows = [(first + i, table, key, path, now) for i, (table, key, path) in enumerate(commits)]
        self.spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        self._entries = entries + [Row(seq=r[0], table=r[1], key=r[2], path=r[3], committed_at=now)
                                   for r in rows]

    @contextlib.contextmanager
    def transaction(self):
        """Group the commits made inside the block into one log append.

        The writes still happen in program order; their results become
        visible together when the block ends, or not at all if it fails.
        Inside the block, reads see the pending commits, and those that other
        writers made before it began: a new registry snapshot builds on the
        newest one, not on the one this store read last. If another writer
        commits a registry meanwhile, the block ends in :class:`StaleRegistry`.
        """
        if self._pending is not None:
            yield self
            return
        self.refresh()
        base = self._latest_registry()
        self._pending = []
        try:
            yield self
            pending, self._pending = self._pending, None
            self.refresh()
            if any(table == REGISTRY for table, _, _ in pending) and self._latest_registry() != base:
                raise StaleRegistry(f"the registry of {self.root} has changed since the transaction began")
            self._append(pending)
        finally:
            self._pending = None

    def committed(self, table: str, key: str) -> bool:
        return any(e.table == table and e.key == key for e in self.log())

    def _latest(self, table: str) -> dict:
        """Newest committed path per key of ``table``."""
        out = {}
        for e in self.log():
            if e.table == table:
                out[e.key] = e.path
        return out

    # -- registry -----------------------------------------------------------

    def _latest_registry(self) -> str | None:
        paths = [e.path for e in self.log() if e.table == REGISTRY]
        return paths[-1] if paths else None

    def write_registry(self, registry: DataFrame, key: str) -> bool:
        """Write a new registry snapshot; False if ``key`` was already committed."""
        if self.committed(REGISTRY, key):
            return False
        path = f"{self.root}/registry/{_attempt()}"
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in registry.columns
                else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.REGISTRY.fields]
        registry.select(*cols).write.parquet(path)
        self._commit(REGISTRY, key, path)
        return True

    def init(self) -> "Store":
        """Create the registry and the measurements table, empty, where the store
        has none; safe to repeat."""
        with self.transaction():
            tables = {e.table for e in self.log()}
            if REGISTRY not in tables:
                self.write_registry(self.spark.createDataFrame([], schemas.REGISTRY), "init")
            if MEASUREMENTS not in tables:
                self.append_measurements(self.spark.createDataFrame([], schemas.MEASUREMENTS), "init")
        return self

    def registry(self) -> DataFrame:
        """The newest complete registry snapshot, with its bookkeeping columns."""
        path = self._latest_registry()
        if path is None:
            raise RuntimeError(f"store {self.root} has no registry yet")
        return self.spark.read.schema(schemas.REGISTRY).parquet(path)

    def sensors(self) -> DataFrame:
        """The newest registry as a plain sensors table."""
        return self.registry().select(*schemas.SENSORS.fieldNames())

    def registry_versions(self) -> int:
        return sum(1 for e in self.log() if e.table == REGISTRY)

    # -- measurements -------------------------------------------------------

    def append_measurements(self, measurements: DataFrame, key: str) -> bool:
        """Append one batch of measurements laid out by UTC date of ``ts``.

        Rows are gathered by date first, so that a date gets few files however
        many tasks made the batch; adaptive execution splits large dates.
        Returns False, and writes nothing, when the batch is already stored.
        """
        if self.committed(MEASUREMENTS, key):
            return False
        attempt = _attempt()
        path = f"{self.root}/measurements/batch={attempt}"
        (measurements.select("id", "sensor_id", "ts", "value")
         .withColumn("date", utc_date(F.col("ts")))
         .hint("rebalance", "date")
         .sortWithinPartitions("date", "sensor_id", "id")
         .write.partitionBy("date").parquet(path))
        self._commit(MEASUREMENTS, key, attempt)
        return True

    def measurements(self, dates: list | None = None) -> DataFrame:
        """All committed measurements: ``id, sensor_id, ts, value``.

        ``dates`` restricts the scan to those UTC dates (partition pruning).
        """
        attempts = list(self._latest(MEASUREMENTS).values())
        schema = T.StructType(schemas.MEASUREMENTS.fields + [
            T.StructField("batch", T.StringType()), T.StructField("date", T.DateType())])
        if not attempts:
            return self.spark.createDataFrame([], schemas.MEASUREMENTS)
        df = self.spark.read.schema(schema).parquet(f"{self.root}/measurements")
        df = df.where(F.col("batch").isin(attempts))
        if dates is not None:
            df = df.where(F.col("date").isin(dates))
        return df.select(*schemas.MEASUREMENTS.fieldNames())

    def measurement_batch(self, key: str) -> DataFrame:
        """The measurements appended under ``key``."""
        attempt = self._latest(MEASUREMENTS).get(key)
        if attempt is None:
            return self.spark.createDataFrame([], schemas.MEASUREMENTS)
        schema = T.StructType(schemas.MEASUREMENTS.fields + [T.StructField("date", T.DateType())])
        return (self.spark.read.schema(schema).parquet(f"{self.root}/measurements/batch={attempt}")
                .select(*schemas.MEASUREMENTS.fieldNames()))

    # -- rejects ------------------------------------------------------------

    def write_rejects(self, rejects: DataFrame, key: str) -> bool:
        if self.committed(REJECTS, key):
            return False
        attempt = _attempt()
        rejects.select(*schemas.REJECTS.fieldNames()).write.parquet(
            f"{self.root}/rejects/batch={attempt}")
        self._commit(REJECTS, key, attempt)
        return True

    def rejects(self) -> DataFrame:
        attempts = list(self._latest(REJECTS).values())
        if not attempts:
            return self.spark.createDataFrame([], schemas.REJECTS)
        schema = T.StructType(schemas.REJECTS.fields + [T.StructField("batch", T.StringType())])
        return (self.spark.read.schema(schema).parquet(f"{self.root}/rejects")
                .where(F.col("batch").isin(attempts)).select(*schemas.REJECTS.fieldNames()))

    # -- commands -----------------------------------------------------------

    def write_commands(self, commands: DataFrame, cycle: str) -> None:
        """Write one control cycle's commands; a re-run replaces only that cycle."""
        path = f"{self.root}/commands/cycle={cycle}/attempt={_attempt()}"
        commands.write.parquet(path)
        self._commit(COMMANDS, cycle, path)

    def commands(self, cycle: str, schema: T.StructType = schemas.COMMANDS) -> DataFrame:
        path = self._latest(COMMANDS).get(cycle)
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def last_cycle(self) -> str | None:
        entries = [e for e in self.log() if e.table == COMMANDS]
        return entries[-1].key if entries else None

    # -- generic derived tables --------------------------------------------

    def write_table(self, table: str, df: DataFrame, key: str, replace: bool = False) -> bool:
        """Write a derived table version under ``key``; skipped when committed
        unless ``replace`` is set."""
        if not replace and self.committed(table, key):
            return False
        path = f"{self.root}/{table}/{_attempt()}"
        df.write.parquet(path)
        self._commit(table, key, path)
        return True

    def read_table(self, table: str, schema: T.StructType, key: str | None = None) -> DataFrame:
        """The version of ``table`` under ``key``, or its newest version."""
        entries = [e for e in self.log() if e.table == table and (key is None or e.key == key)]
        if not entries:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(entries[-1].path)

    def read_versions(self, table: str, schema: T.StructType) -> DataFrame:
        """The newest version of ``table`` under each key, together."""
        paths = list(self._latest(table).values())
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def location(self, table: str, key: str) -> str:
        """The Parquet folder that holds the version of ``table`` under ``key``."""
        return self._latest(table)[key]

    def checkpoint(self, query: str) -> str:
        """Streaming progress folder of ``query``."""
        return f"{self.root}/checkpoints/{query}"
