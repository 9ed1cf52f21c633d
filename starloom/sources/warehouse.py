"""A versioned Parquet table store for the bronze, silver and gold layers.

Each write of a table goes to a new version folder
``<root>/<layer>/<table>/v=<version>`` and becomes visible only when a row is
appended to the table's commit log ``<root>/<layer>/<table>/_log`` (a small JSON
dataset written by Spark). Readers take the newest committed version. A write
that fails or is stopped part-way leaves an uncommitted folder that no reader
sees, so the table keeps its previous content whole: it is never empty, partial
or doubled. Nothing is deleted or overwritten in place; old versions stay until
an operator removes them under the store's retention policy.

The store root is a shared folder on the cluster, taken from the setting
``spark.starloom.warehouse.dir`` or, when unset, ``<spark.sql.warehouse.dir>/starloom``.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WAREHOUSE_SETTING = "spark.starloom.warehouse.dir"

_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("committed_at", T.StringType()),
])

_SHARED_LOG_SCHEMA = T.StructType([*_LOG_SCHEMA.fields, T.StructField("table", T.StringType())])

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])


def warehouse_root(spark: SparkSession) -> str:
    """The store root from the session settings."""
    root = spark.conf.get(WAREHOUSE_SETTING, None)
    if root:
        return root
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/starloom"


def new_run_id() -> str:
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def _new_version() -> str:
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class TableMissing(LookupError):
    """Raised when a table has no committed version."""


class Warehouse:
    """Layers of versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        # Commits made through this instance; a later read of the same table needs no
        # log scan. Commits by other writers are seen through the log.
        self._own: dict[tuple[str, str], dict] = {}

    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _shared_log(self, layer: str) -> str:
        """Commits that cover several tables of a layer at once."""
        return f"{self.root}/{layer}/_shared_log"

    def _log(self, layer: str, table: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).json(f"{self.table_dir(layer, table)}/_log")
        except AnalysisException:
            return None

    def current(self, layer: str, table: str) -> dict | None:
        """The newest commit of a table (version, rows, run_id, committed_at), or None."""
        if (layer, table) in self._own:
            return self._own[(layer, table)]
        logs = [log for log in (self._log(layer, table), self._shared_commits(layer, table)) if log is not None]
        if not logs:
            return None
        rows = reduce(DataFrame.union, logs).orderBy(F.col("version").desc()).limit(1).collect()
        return rows[0].asDict() if rows else None

    def _shared_commits(self, layer: str, table: str) -> DataFrame | None:
        try:
            log = self.spark.read.schema(_SHARED_LOG_SCHEMA).json(self._shared_log(layer))
        except AnalysisException:
            return None
        return log.where(F.col("table") == table).drop("table")

    def exists(self, layer: str, table: str) -> bool:
        return self.current(layer, table) is not None

    def read(self, layer: str, table: str) -> DataFrame:
        """The newest committed version of a table."""
        return self.spark.read.parquet(self.path(layer, table))

    def stage(self, layer: str, table: str, df: DataFrame) -> tuple[str, int]:
        """Write ``df`` as a new, not yet visible version; returns (version, rows).

        The row count is observed during the write, so the data is computed once.
        """
        version = _new_version()
        obs = Observation(f"rows_{layer}_{table}_{version}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        observed.write.mode("errorifexists").parquet(f"{self.table_dir(layer, table)}/v={version}")
        return version, int(obs.get["rows"])

    def commit(self, layer: str, table: str, version: str, rows: int, run_id: str = "") -> None:
        """Make a staged version the table's content by appending it to the commit log."""
        entry = (version, rows, run_id, dt.datetime.now(dt.timezone.utc).isoformat())
        commit = self.spark.createDataFrame([entry], _LOG_SCHEMA)
        commit.coalesce(1).write.mode("append").json(f"{self.table_dir(layer, table)}/_log")
        self._own[(layer, table)] = dict(zip(_LOG_SCHEMA.fieldNames(), entry))

    def commit_together(self, layer: str, staged: dict[str, tuple[str, int]], run_id: str = "") -> None:
        """Make staged versions of several tables their content with one commit.

        ``staged`` maps each table to its version and rows. All entries are in one file of
        the layer's shared log, so readers see either all of the new versions or none.
        """
        now = dt.datetime.now(dt.timezone.utc).isoformat()
        entries = [(version, rows, run_id, now, table) for table, (version, rows) in staged.items()]
        self.spark.createDataFrame(entries, _SHARED_LOG_SCHEMA).coalesce(1) \
            .write.mode("append").json(self._shared_log(layer))
        for *entry, table in entries:
            self._own[(layer, table)] = dict(zip(_LOG_SCHEMA.fieldNames(), entry))

    def replace(self, layer: str, table: str, df: DataFrame, run_id: str = "") -> int:
        """Write ``df`` as the new content of a table and commit it; returns rows written."""
        version, rows = self.stage(layer, table, df)
        self.commit(layer, table, version, rows, run_id)
        return rows

    def path(self, layer: str, table: str) -> str:
        """Folder of the newest committed version of a table."""
        commit = self.current(layer, table)
        if commit is None:
            raise TableMissing(f"{layer}.{table} has no committed version under {self.root}")
        return f"{self.table_dir(layer, table)}/v={commit['version']}"

    def read_parts(self, layer: str, table: str) -> DataFrame:
        """Every version of a table that ``commit_together`` published, told apart by column ``v``.

        For tables that grow by one part with each commit.
        """
        commits = self._shared_commits(layer, table).select("version").collect()
        folder = self.table_dir(layer, table)
        return self.spark.read.option("basePath", folder).parquet(*[f"{folder}/v={r.version}" for r in commits])

    def create_view(self, layer: str, table: str, name: str, increments: str | None = None) -> None:
        """Name a table that ``commit_together`` publishes by a catalog view.

        The view looks up the newest commit whenever it is read. So it never needs renewal, and
        views of tables published together change at the same moment. ``increments`` names a
        table of rows appended since, under keys that start with the version they belong to.
        """
        rows = self.read(layer, table)
        columns = ", ".join(f"`{c}`" for c in rows.columns)
        newest = f"SELECT max(version) FROM json.`{self._shared_log(layer)}` WHERE table = '{table}'"
        query = f"SELECT {columns} FROM parquet.`{self.table_dir(layer, table)}` WHERE v = ({newest})"
        if increments:
            if self._log(layer, increments) is None:  # a view can only name folders that exist
                self.append_new(layer, increments, rows.limit(0), ["none"])
            folder = self.table_dir(layer, increments)
            query += (f" UNION ALL SELECT {columns} FROM parquet.`{folder}` WHERE v IN (SELECT min(version) FROM "
                      f"json.`{folder}/_log` WHERE substring_index(run_id, '/', 1) = ({newest}) GROUP BY run_id)")
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")

    def define(self, layer: str, table: str, schema: T.StructType, run_id: str = "") -> int:
        """Replace a table by an empty one of ``schema``; earlier versions stay on disk."""
        return self.replace(layer, table, self.spark.createDataFrame([], schema), run_id)

    def register(self, tables: dict[str, list[str]], prefix: str = "") -> list[str]:
        """Name stored tables in the session catalog as ``<prefix><layer>.<table>``.

        Each layer becomes a database and each table an external Parquet table over
        its newest committed version, so it can be queried with SQL. Re-registering
        points the name at the newest version; dropping an external table removes
        only the catalog entry, never the files. Returns the names registered.
        """
        names = []
        for layer, layer_tables in tables.items():
            db = f"{prefix}{layer}"
            self.create_database(db)
            for table in layer_tables:
                if not self.exists(layer, table):
                    continue
                name = f"`{db}`.`{table}`"
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")
                self.spark.catalog.createTable(f"{db}.{table}", path=self.path(layer, table),
                                               source="parquet")
                names.append(f"{db}.{table}")
        return names

    def renew_names(self, tables: dict[str, list[str]]) -> None:
        """Point the catalog names that ``register`` gave, if any, at the newest versions."""
        for db in self.spark.catalog.listDatabases():
            if f"{self.root}/_catalog/" not in f"{db.locationUri}/":
                continue
            for layer, layer_tables in tables.items():
                if db.name.endswith(layer.lower()):
                    self.register({layer: layer_tables}, db.name.removesuffix(layer.lower()))

    def create_database(self, db: str) -> None:
        """A catalog database whose folder lives inside the store root."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/_catalog/{db}.db'")

    def committed_keys(self, layer: str, table: str) -> set[str]:
        """Batch keys already appended to an append-only table."""
        log = self._log(layer, table)
        if log is None:
            return set()
        return {r["run_id"] for r in log.select("run_id").distinct().collect()}

    def append(self, layer: str, table: str, df: DataFrame, key: str) -> int | None:
        """Append ``df`` to an append-only table exactly once per ``key``.

        A key already committed is skipped, so a rerun or a restart after a stop neither loses
        nor doubles a batch. Returns rows written, or None when the key was already committed.
        """
        if key in self.committed_keys(layer, table):
            return None
        return self.append_new(layer, table, df, [key])

    def append_new(self, layer: str, table: str, df: DataFrame, keys: list[str]) -> int:
        """Append the rows of several keys, none of them committed yet, with one write.

        The rows go to a new part folder. The keys are committed to the table's log together and
        only after the write succeeds. Returns rows written.
        """
        version, rows = self.stage(layer, table, df)
        now = dt.datetime.now(dt.timezone.utc).isoformat()
        commit = self.spark.createDataFrame([(version, rows, key, now) for key in keys], _LOG_SCHEMA)
        commit.coalesce(1).write.mode("append").json(f"{self.table_dir(layer, table)}/_log")
        return rows

    def read_appended(self, layer: str, table: str, schema: T.StructType, prefix: str = "",
                      keys: list[str] | None = None) -> DataFrame:
        """The committed parts of an append-only table whose key starts with ``prefix``.

        ``keys`` narrows them to the parts that hold one of these keys. Of each key only the
        first commit counts.
        """
        log = self._log(layer, table)
        if log is None:
            return self.spark.createDataFrame([], schema)
        wanted = F.col("run_id").startswith(prefix) if keys is None else F.col("run_id").isin(keys)
        firsts = log.where(wanted).groupBy("run_id").agg(F.min("version").alias("version")).collect()
        paths = [f"{self.table_dir(layer, table)}/v={v}" for v in sorted({r["version"] for r in firsts})]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def append_audit(self, rows: list[tuple]) -> None:
        """Append load-audit rows to the persistent audit table; earlier rows stay."""
        if rows:
            self.spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1) \
                .write.mode("append").parquet(f"{self.root}/audit/load_audit")

    def audit(self) -> DataFrame:
        """All load-audit rows ever appended."""
        try:
            return self.spark.read.schema(AUDIT_SCHEMA).parquet(f"{self.root}/audit/load_audit")
        except AnalysisException:
            return self.spark.createDataFrame([], AUDIT_SCHEMA)


def replace_in_order(wh: Warehouse, layer: str, builds: dict, run_id: str,
                     audit: list[tuple], parallel: int = 8) -> list[tuple[str, int]]:
    """Replace several independent tables of one layer: write concurrently, commit in order.

    ``builds`` maps table name to a function returning its DataFrame. All tables are
    written as staged versions at the same time, so small tables share the cluster;
    the commits then follow the order of ``builds`` and stop at the first failed
    table, which is recorded in ``audit`` and raised. Tables before it hold their new
    content; it and the tables after it keep their previous content, because their
    staged versions are never committed.
    """
    from concurrent.futures import ThreadPoolExecutor

    def staged(name):
        t0 = time.monotonic()
        try:
            return wh.stage(layer, name, builds[name]()), time.monotonic() - t0, None
        except Exception as exc:
            return None, time.monotonic() - t0, exc

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(builds)))) as pool:
        results = dict(zip(builds, pool.map(staged, builds)))
    done = []
    for name in builds:
        outcome, seconds, error = results[name]
        if error is not None:
            audit.append((run_id, layer, name, None, seconds, "failed", _message(error)))
            raise error
        version, rows = outcome
        wh.commit(layer, name, version, rows, run_id)
        audit.append((run_id, layer, name, rows, seconds, "ok", None))
        done.append((name, rows))
    return done


def publish_together(wh: Warehouse, layer: str, builds: dict, run_id: str, audit: list[tuple],
                     before_commit=None) -> list[tuple[str, int]]:
    """Write tables of one layer in order, then make all of them current with one commit.

    ``builds`` maps each table to a function that returns its DataFrame. The function gets
    another one, which reads a table written before it in this run. ``before_commit`` gets the
    version that each table is about to have. A failure leaves all tables as they were.
    Returns the rows of each table.
    """
    staged: dict[str, tuple[str, int]] = {}

    def written(name: str) -> DataFrame:
        return wh.spark.read.parquet(f"{wh.table_dir(layer, name)}/v={staged[name][0]}")

    for name, build in builds.items():
        with TableLoad(run_id, layer, name, audit) as load:
            staged[name] = wh.stage(layer, name, build(written))
            load.rows = staged[name][1]
    if before_commit:
        before_commit({name: version for name, (version, _) in staged.items()})
    wh.commit_together(layer, staged, run_id)
    return [(name, rows) for name, (_, rows) in staged.items()]


def _message(exc: BaseException) -> str:
    return str(exc).strip() or type(exc).__name__


class TableLoad:
    """Times one table load and records its audit row, ok or failed."""

    def __init__(self, run_id: str, layer: str, table: str, audit: list[tuple]):
        self.run_id, self.layer, self.table, self.audit = run_id, layer, table, audit
        self.rows: int | None = None

    def __enter__(self):
        self._t0 = time.monotonic()
        return self

    def __exit__(self, exc_type, exc, tb):
        seconds = time.monotonic() - self._t0
        if exc is None:
            self.audit.append((self.run_id, self.layer, self.table, self.rows, seconds, "ok", None))
        else:
            self.audit.append((self.run_id, self.layer, self.table, None, seconds, "failed",
                               _message(exc)))
        return False
