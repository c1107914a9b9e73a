"""Where jobs write: raw tables, ledgers, model tables and published views.

Raw tables are append-only and partitioned by batch, and a ledger row is appended only
after its rows are landed. Plain Parquet has no MERGE and a table cannot be overwritten
while it is read, so every write to a model table goes to a new folder, and one row of a
small pointer table then makes it part of the table and names the load batches it brings
in. A job that stops before that row is written leaves the table as it was, and the next
run sees which logged batches the table still lacks.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from landfall.session import run_dir


def write_once(df: DataFrame, name: str = "opened") -> DataFrame:
    """Write an intermediate result to a new table in the shared folder and read it back, so that
    steps which use it several times do not open its files again."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Warehouse:
    """A folder of raw tables, ledgers and versioned tables, on a file system every
    executor can reach (the shared folder of ``spark.checkpoint.dir`` by default)."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        """``database`` is where views are published; the session's current one by default."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            # Only a table that was never written counts as missing; any other failure must not
            # look like an empty ledger.
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    # Raw tables -----------------------------------------------------------------
    def raw_path(self, name: str) -> str:
        return f"{self.root}/raw/{name}"

    def append_raw(self, name: str, rows: DataFrame) -> None:
        """Append landed rows (with a ``batch_id`` column) as new batch partitions."""
        rows.write.mode("append").partitionBy("batch_id").parquet(self.raw_path(name))

    def landed(self, name: str, like: DataFrame | None = None) -> DataFrame | None:
        """Rows appended to raw table ``name`` by this warehouse, columns ordered as ``like``."""
        df = self._read(self.raw_path(name))
        if df is not None and like is not None:
            df = df.select(*[F.col(c).cast(t) for c, t in like.dtypes])
        return df

    def raw(self, name: str, base: DataFrame | None = None) -> DataFrame:
        """The whole raw table: rows landed before (``base``) plus rows appended here."""
        new = self.landed(name, base)
        if base is None:
            return new
        return base if new is None else base.unionByName(new)

    # Ledgers ----------------------------------------------------------------------
    def ledger_path(self, name: str) -> str:
        return f"{self.root}/ledger/{name}"

    def append_ledger(self, name: str, rows: DataFrame, writer: str = "main") -> None:
        """Append ledger rows. Each concurrent writer (one feed run, a stream) appends to
        its own partition, since simultaneous appends to one folder would clash."""
        rows.write.mode("append").parquet(f"{self.ledger_path(name)}/writer={writer}")

    def ledger(self, name: str, base: DataFrame | None = None) -> DataFrame:
        new = self._read(self.ledger_path(name))
        if new is not None:
            new = new.drop("writer")
        if new is not None and base is not None:
            new = new.select(*[F.col(c).cast(t) for c, t in base.dtypes])
        if base is None:
            return new
        return base if new is None else base.unionByName(new)

    def logged_batches(self, name: str, writer: str, env: str) -> list[str]:
        """Batches that ``writer`` (and its stream, ``<writer>-stream``) logged for ``env``, in
        load order. One entry for each run, so the list is small."""
        rows = self._read(self.ledger_path(name))
        if rows is None:
            return []
        at = "current_time_utc" if "current_time_utc" in rows.columns else "current_timestamp_utc"
        mine = rows.where(F.col("writer").isin(writer, f"{writer}-stream") & (F.col("env") == env))
        return [r[0] for r in mine.groupBy("batch_id").agg(F.min(at).alias("at")).orderBy("at", "batch_id").collect()]

    def append_rejects(self, rows: DataFrame, writer: str) -> None:
        """Record files that failed to parse, in the writer's own partition."""
        rows.write.mode("append").parquet(f"{self.root}/rejects/writer={writer}")

    def rejects(self) -> DataFrame | None:
        df = self._read(f"{self.root}/rejects")
        return None if df is None else df.drop("writer")

    # Model tables ---------------------------------------------------------------------
    def _versions_path(self) -> str:
        return f"{self.root}/_versions"

    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def _write(self, name: str, df: DataFrame, batches: Iterable[str], *partition: str) -> str:
        """Write ``df`` to a new folder of table ``name`` and record it with its batches."""
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        path = f"{self.table_path(name)}/v={stamp}-{uuid.uuid4().hex[:8]}"
        df.write.partitionBy(*partition).parquet(path)
        pointer = self.spark.createDataFrame([(name, path, stamp, list(batches))], "table string, path string, written string, batches array<string>")
        pointer.coalesce(1).write.mode("append").parquet(self._versions_path())
        return path

    def _written(self, name: str) -> list[Row]:
        """The recorded folders of table ``name``, oldest first: ``path, batches``."""
        versions = self._read(self._versions_path())
        return [] if versions is None else versions.where(F.col("table") == name).orderBy("written").select("path", "batches").collect()

    def applied_batches(self, name: str) -> set[str]:
        """Load batches whose rows table ``name`` holds."""
        return {batch for row in self._written(name) for batch in row["batches"]}

    def write_version(self, name: str, df: DataFrame, batches: Iterable[str] = ()) -> DataFrame:
        """Replace table ``name`` by ``df``, which also brings in ``batches``; returns the table."""
        return self.spark.read.parquet(self._write(name, df, batches))

    def appended(self, name: str, schema: str) -> DataFrame:
        """Rows that a stream has appended to table ``name``; none before its first ones."""
        rows = self._read(self.table_path(name))
        return self.spark.createDataFrame([], schema) if rows is None else rows

    def current_path(self, name: str) -> str | None:
        written = self._written(name)
        return written[-1]["path"] if written else None

    def current(self, name: str) -> DataFrame | None:
        path = self.current_path(name)
        return None if path is None else self.spark.read.parquet(path)

    def append_part(self, name: str, df: DataFrame, batches: Iterable[str]) -> None:
        """Extend table ``name`` by ``df``, the rows of ``batches``; earlier parts stay untouched."""
        self._write(name, df, batches)

    def parts(self, name: str) -> DataFrame | None:
        """A table written with :meth:`append_part`, whole."""
        paths = [row["path"] for row in self._written(name)]
        return self.spark.read.parquet(*paths) if paths else None

    def _create_view(self, view: str, query: str) -> None:
        name = f"`{view.upper()}`" if self.database is None else f"`{self.database}`.`{view.upper()}`"
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")

    def publish_view(self, view: str, name: str) -> None:
        """Point the upper-cased catalog view ``view`` at the current version of ``name``. It
        outlives the session where the session's catalog does."""
        path = self.current_path(name)
        if path is None:
            raise ValueError(f"table {name} has no version to publish")
        self._create_view(view, f"SELECT * FROM parquet.`{path}`")

    def publish_parts_view(self, view: str, name: str) -> None:
        """Like :meth:`publish_view`, for a table written with :meth:`append_part`."""
        cols = ", ".join(f"`{c}`" for c in self.parts(name).columns)
        self._create_view(view, f"SELECT {cols} FROM parquet.`{self.table_path(name)}` WHERE {self.recorded(name)}")

    def recorded(self, name: str) -> str:
        """Condition on the partition column ``v`` that leaves out folders of stopped writes."""
        folders = [row["path"].rsplit("v=", 1)[1] for row in self._written(name)]
        return "v IN ({})".format(", ".join(f"'{f}'" for f in folders))


class HistoryStore:
    """A type-2 history of which a merge rewrites only the open rows.

    Closed rows never change. Each merge writes one folder with the rows it closes and all
    rows that are open after it; the history is the closed rows of every folder and the open
    rows of the newest. One pointer row switches to both at once.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.wh = warehouse
        self.name = name

    def exists(self) -> bool:
        return self.wh.current_path(self.name) is not None

    def apply(self, rows: DataFrame, batches: Iterable[str] = ()) -> None:
        """Store merge output, or a whole first history, that brings in ``batches``."""
        self.wh._write(self.name, rows.withColumn("is_open", F.col("valid_to").isNull().cast("int")), batches, "is_open")

    def open_rows(self) -> DataFrame:
        return self.wh.current(self.name).where("is_open = 1").drop("is_open")

    def _query(self) -> str:
        path = self.wh.current_path(self.name)
        cols = ", ".join(f"`{c}`" for c in self.open_rows().columns)
        newest = path.rsplit("v=", 1)[1]
        return f"SELECT {cols} FROM parquet.`{self.wh.table_path(self.name)}` WHERE {self.wh.recorded(self.name)} AND (is_open = 0 OR v = '{newest}')"

    def table(self) -> DataFrame:
        return self.wh.spark.sql(self._query())

    def publish_view(self, view: str) -> None:
        self.wh._create_view(view, self._query())
