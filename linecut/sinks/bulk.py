"""Batched bulk loads: one transaction per batch, run by the executors.

A batch is a group of rows sharing batch key columns (a bounded number of rows,
such as 20,000 consecutive lines). Two ways to load:

* :func:`load_batches` hands each batch group to a loader as a pandas frame
  (``applyInPandas``); the loader inserts and commits.
* :func:`stage_batches` writes each batch as one CSV file (Spark's CSV writer,
  exact round trip), and :func:`load_staged` has the executors stream each
  staged file into the database - ``COPY ... FROM STDIN`` for PostgreSQL - and
  commit.

Both return a report that is written once and read back, so looking at the
report twice never loads twice. Every batch is recorded in a table beside the
target, in the transaction of its rows. A batch on record is not loaded again, so
retried tasks and a load started again under the same ``run`` name load every
batch once; another name appends the rows anew. The record holds a checksum, so a
batch that has other rows by then fails the load instead of being skipped.

Loaders are small picklable objects with ``load_frame(pandas.DataFrame, batch) -> int``
and ``load_csv(bytes, batch) -> int``, where ``batch`` is the batch's name on record,
and ``claim(name, version) -> version``, which lets one of several loads at once decide
something for all. :class:`SqliteLoader` targets a SQLite file (local runs and tests);
:class:`PostgresCopyLoader` uses psycopg2's COPY when that driver is installed.
"""

from __future__ import annotations

import csv
import io
import json
import os
import sqlite3
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from linecut.session import ship_code
from linecut.sinks.csv import NULL_MARKER, write_csv


def _frame_to_csv(rows: pd.DataFrame, null_marker: str) -> bytes:
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\n")
    for record in rows.itertuples(index=False, name=None):
        writer.writerow([null_marker if v is None or (isinstance(v, float) and pd.isna(v)) else v for v in record])
    return buf.getvalue().encode("utf-8")


def _csv_to_records(data: bytes, null_marker: str) -> list[tuple]:
    reader = csv.reader(io.StringIO(data.decode("utf-8"), newline=""))
    return [tuple(None if v == null_marker else v for v in row) for row in reader]


def rows_checksum(records: list[tuple]) -> int:
    """A number that depends on the rows of a batch, whatever their order."""
    texts = ("\x1f".join("\x00" if v is None else str(v) for v in r) for r in records)
    return sum(zlib.crc32(t.encode("utf-8")) for t in texts)


def _same_rows(batch: str, known: tuple[int, int], checksum: int) -> int:
    """The row count on record, if the record is about these rows."""
    row_count, recorded = known
    if recorded != checksum:
        raise ValueError(f"batch {batch} is on record with other rows; load changed input under another run name")
    return row_count


def _all_there(batch: str, found: int, wanted: int) -> None:
    if found != wanted:
        raise ValueError(f"{batch}: the table holds {found} copies of a record, not {wanted}; it was changed by another job")


class SqliteLoader:
    """Loads batches into a table of a SQLite database file.

    SQLite serialises writers, so parallel tasks wait for each other; this
    loader is meant for local runs and tests, not for cluster-scale loads.
    """

    def __init__(self, path: str, table: str = "customer_data", columns: Sequence[str] = (), null_marker: str = NULL_MARKER):
        self.path = path
        self.table = table
        self.columns = list(columns)
        self.null_marker = null_marker

    def _connect(self) -> sqlite3.Connection:
        return sqlite3.connect(self.path, timeout=300, isolation_level=None)

    def create_table(self) -> None:
        cols = ", ".join(f'"{c}" TEXT' for c in self.columns)
        with self._connect() as con:
            con.execute(f'CREATE TABLE IF NOT EXISTS "{self.table}" ({cols})')
            con.execute(f'CREATE TABLE IF NOT EXISTS "{self.table}_batches" (batch TEXT PRIMARY KEY, row_count INTEGER, checksum INTEGER)')
            con.execute(f'CREATE TABLE IF NOT EXISTS "{self.table}_claims" (name TEXT PRIMARY KEY, version TEXT)')

    def _insert(self, records: list[tuple], batch: str) -> int:
        marks = ", ".join("?" for _ in self.columns)
        names = ", ".join(f'"{c}"' for c in self.columns)
        checksum = rows_checksum(records)
        con = self._connect()
        try:
            con.execute("BEGIN IMMEDIATE")
            known = con.execute(f'SELECT row_count, checksum FROM "{self.table}_batches" WHERE batch = ?', [batch]).fetchone()
            if known:
                return _same_rows(batch, known, checksum)
            con.executemany(f'INSERT INTO "{self.table}" ({names}) VALUES ({marks})', records)
            con.execute(f'INSERT INTO "{self.table}_batches" VALUES (?, ?, ?)', [batch, len(records), checksum])
            con.commit()
        finally:
            con.close()
        return len(records)

    def change_rows(self, records: list[tuple], changes: list[int], batch: str) -> int:
        """Add or take away so many copies of each record in one transaction; 0 if that is on record, else the rows changed."""
        names = [f'"{c}"' for c in self.columns]
        same = " AND ".join(f"{c} IS ?" for c in names)
        con = self._connect()
        try:
            con.execute(f'CREATE INDEX IF NOT EXISTS "{self.table}_first" ON "{self.table}" ({names[0]})')
            con.execute("BEGIN IMMEDIATE")
            if con.execute(f'SELECT 1 FROM "{self.table}_batches" WHERE batch = ?', [batch]).fetchone():
                return 0
            for record, n in zip(records, changes, strict=True):
                if n > 0:
                    con.executemany(f'INSERT INTO "{self.table}" VALUES ({", ".join("?" for _ in names)})', [record] * n)
                else:
                    found = f'SELECT rowid FROM "{self.table}" WHERE {same} LIMIT ?'
                    gone = con.execute(f'DELETE FROM "{self.table}" WHERE rowid IN ({found})', [*record, -n]).rowcount
                    _all_there(batch, gone, -n)
            con.execute(f'INSERT INTO "{self.table}_batches" VALUES (?, ?, ?)', [batch, sum(changes), rows_checksum(records)])
            con.commit()
        finally:
            con.close()
        return sum(map(abs, changes))

    def load_frame(self, rows: pd.DataFrame, batch: str) -> int:
        records = [tuple(None if pd.isna(v) else v for v in r) for r in rows[self.columns].itertuples(index=False, name=None)]
        return self._insert(records, batch)

    def load_csv(self, data: bytes, batch: str) -> int:
        return self._insert(_csv_to_records(data, self.null_marker), batch)

    def claim(self, name: str, version: str) -> str:
        """The version on record for ``name``: the one given, unless another load was first."""
        con = self._connect()
        try:
            con.execute(f'INSERT OR IGNORE INTO "{self.table}_claims" VALUES (?, ?)', [name, version])
            return con.execute(f'SELECT version FROM "{self.table}_claims" WHERE name = ?', [name]).fetchone()[0]
        finally:
            con.close()

    def rows(self) -> list[tuple]:
        names = ", ".join(f'"{c}"' for c in self.columns)
        con = self._connect()
        try:
            return con.execute(f'SELECT {names} FROM "{self.table}"').fetchall()
        finally:
            con.close()


class PostgresCopyLoader:
    """Loads batches with PostgreSQL's ``COPY ... FROM STDIN (FORMAT csv)``.

    Needs the psycopg2 driver on the executors. Each call is one transaction.
    """

    def __init__(
        self, dsn: str, table: str = "customer_data", columns: Sequence[str] = (), null_marker: str = NULL_MARKER, user: str | None = None, password: str | None = None
    ):
        self.dsn = dsn
        self.login = {k: v for k, v in (("user", user), ("password", password)) if v is not None}
        self.table = table
        self.columns = list(columns)
        self.null_marker = null_marker

    def _connect(self):
        import psycopg2

        return psycopg2.connect(self.dsn, **self.login)

    def create_table(self) -> None:
        """The table, its record of batches and its claims, where they are missing."""
        cols = ", ".join(f'"{c}" text' for c in self.columns)
        con = self._connect()
        try:
            with con.cursor() as cur:
                cur.execute(f'CREATE TABLE IF NOT EXISTS "{self.table}" ({cols})')
                cur.execute(f'CREATE TABLE IF NOT EXISTS "{self.table}_batches" (batch text PRIMARY KEY, row_count bigint, checksum bigint)')
                cur.execute(f'CREATE TABLE IF NOT EXISTS "{self.table}_claims" (name text PRIMARY KEY, version text)')
            con.commit()
        finally:
            con.close()

    def claim(self, name: str, version: str) -> str:
        """The version on record for ``name``: the one given, unless another load was first."""
        con = self._connect()
        try:
            with con.cursor() as cur:
                cur.execute(f'INSERT INTO "{self.table}_claims" VALUES (%s, %s) ON CONFLICT DO NOTHING', [name, version])
                con.commit()
                cur.execute(f'SELECT version FROM "{self.table}_claims" WHERE name = %s', [name])
                return cur.fetchone()[0]
        finally:
            con.close()

    def change_rows(self, records: list[tuple], changes: list[int], batch: str) -> int:
        """Add or take away so many copies of each record in one transaction; 0 if that is on record, else the rows changed."""
        names = ", ".join(f'"{c}"' for c in self.columns)
        same = " AND ".join(f'"{c}" IS NOT DISTINCT FROM %s' for c in self.columns)
        con = self._connect()
        try:
            with con.cursor() as cur:
                cur.execute(f'INSERT INTO "{self.table}_batches" VALUES (%s, %s, %s) ON CONFLICT DO NOTHING', [batch, sum(changes), rows_checksum(records)])
                if cur.rowcount == 0:
                    return 0
                for record, n in zip(records, changes, strict=True):
                    if n > 0:
                        cur.executemany(f'INSERT INTO "{self.table}" ({names}) VALUES ({", ".join("%s" for _ in record)})', [record] * n)
                    else:
                        found = f'SELECT ctid FROM "{self.table}" WHERE {same} LIMIT %s FOR UPDATE'
                        cur.execute(f'DELETE FROM "{self.table}" WHERE ctid = ANY (ARRAY({found}))', [*record, -n])
                        _all_there(batch, cur.rowcount, -n)
            con.commit()
        finally:
            con.close()
        return sum(map(abs, changes))

    def load_csv(self, data: bytes, batch: str) -> int:
        cols = ", ".join(f'"{c}"' for c in self.columns)
        marker = self.null_marker.replace("'", "''")
        sql = f'COPY "{self.table}" ({cols}) FROM STDIN WITH (FORMAT csv, NULL \'{marker}\')'
        checksum = rows_checksum(_csv_to_records(data, self.null_marker))
        con = self._connect()
        try:
            with con.cursor() as cur:
                # Another attempt at the same batch waits here until this one has ended.
                cur.execute(f'INSERT INTO "{self.table}_batches" (batch, checksum) VALUES (%s, %s) ON CONFLICT DO NOTHING', [batch, checksum])
                if cur.rowcount == 0:
                    cur.execute(f'SELECT row_count, checksum FROM "{self.table}_batches" WHERE batch = %s', [batch])
                    return _same_rows(batch, cur.fetchone(), checksum)
                cur.copy_expert(sql, io.BytesIO(data))
                loaded = cur.rowcount
                cur.execute(f'UPDATE "{self.table}_batches" SET row_count = %s WHERE batch = %s', [loaded, batch])
            con.commit()
        finally:
            con.close()
        return loaded

    def load_frame(self, rows: pd.DataFrame, batch: str) -> int:
        return self.load_csv(_frame_to_csv(rows[self.columns], self.null_marker), batch)


def loader_from_env(columns: Sequence[str], prefix: str = "CUSTOMER_DB_", table: str = "customer_data"):
    """A loader for the database that ``<prefix>URL`` names, with ``USER``, ``PASSWORD`` and ``TABLE`` where set.

    The URL is ``postgresql://...``, also with ``jdbc:`` in front, or ``sqlite:PATH``.
    """
    url = os.environ.get(f"{prefix}URL", "")
    table = os.environ.get(f"{prefix}TABLE", table)
    if url.startswith("sqlite:"):
        return SqliteLoader(url.removeprefix("sqlite:"), table, columns)
    if url.removeprefix("jdbc:").startswith("postgresql:"):
        login = {"user": os.environ.get(f"{prefix}USER"), "password": os.environ.get(f"{prefix}PASSWORD")}
        return PostgresCopyLoader(url.removeprefix("jdbc:"), table, columns, **login)
    raise RuntimeError(f"{prefix}URL must name a PostgreSQL or SQLite database for a load in batches")


def batch_name(run: str, values: Sequence) -> str:
    """The name under which a batch is on record."""
    return json.dumps([run, *map(str, values)])


def load_batches(
    df: DataFrame,
    batch_cols: Sequence[str],
    data_cols: Sequence[str],
    loader,
    report_path: str,
    run: str | None = None,
    connections: int | None = None,
) -> DataFrame:
    """Load each batch group in one transaction; return the report ``batch_cols + row_count``.

    A batch group is bounded by the batch size, so one group never holds an
    unbounded share of the data. At most ``connections`` are open at a time.
    """
    ship_code()
    spark = df.sparkSession
    key_fields = [df.schema[c] for c in batch_cols]
    schema = StructType([*key_fields, StructField("row_count", LongType(), False)])
    keys = list(batch_cols)
    cols = list(data_cols)
    run = run or uuid.uuid4().hex

    def load_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        loaded = loader.load_frame(rows[cols], batch_name(run, key))
        out = {k: [v] for k, v in zip(keys, key)}
        out["row_count"] = [loaded]
        return pd.DataFrame(out)

    rows = df.select(*keys, *cols)
    if connections:
        rows = rows.repartition(connections, *keys)  # the grouping below needs no other shuffle
    report = rows.groupBy(*keys).applyInPandas(load_group, schema)
    report.write.mode("errorifexists").parquet(report_path)
    return spark.read.parquet(report_path)


def stage_batches(df: DataFrame, batch_cols: Sequence[str], data_cols: Sequence[str], staging_dir: str) -> None:
    """Write each batch as one headerless CSV file under ``staging_dir/<k>=<v>/...``.

    Repartitioning by the batch key puts all rows of a batch in one task, so
    each batch folder receives exactly one file.
    """
    staged = df.select(*data_cols, *batch_cols).repartition(*batch_cols)
    write_csv(staged, staging_dir, mode="errorifexists", partition_by=tuple(batch_cols))


def remove_staging(spark: SparkSession, path: str) -> None:
    """Remove a staging folder; only for folders the caller created in this run."""
    sc = spark.sparkContext
    place = sc._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(sc._jsc.hadoopConfiguration()).delete(place, True)


def _partition_values(path: str, names: Sequence[str]) -> dict[str, str]:
    values = {}
    for part in path.split("/"):
        if "=" in part:
            k, v = part.split("=", 1)
            if k in names:
                values[k] = urllib.parse.unquote(v)
    return values


def load_staged(
    spark: SparkSession, staging_dir: str, batch_fields: StructType, loader, report_path: str, run: str | None = None
) -> DataFrame:
    """Load every staged batch file in its own transaction and return the
    materialised report (the batch key fields plus ``row_count``). Staged files
    are left in place, so a retried task can always reread its file; the caller
    that staged them removes them once the report is written.

    Spark reads the files, so they can lie on any store that it knows. A task gets a
    few of them at a time (``spark.sql.execution.arrow.maxBytesPerBatch``).
    """
    ship_code()
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .load(staging_dir)
        .select("path", "content")
    )
    names = [f.name for f in batch_fields.fields]
    run = run or uuid.uuid4().hex
    schema = StructType([*[StructField(n, StringType(), True) for n in names], StructField("row_count", LongType(), False)])

    def load_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"], strict=True):
                values = _partition_values(path, names)
                loaded = loader.load_csv(bytes(content), batch_name(run, [values.get(n) for n in names]))
                out.append({**{n: values.get(n) for n in names}, "row_count": loaded})
            yield pd.DataFrame(out, columns=[*names, "row_count"])

    report = files.mapInPandas(load_files, schema)
    typed = report.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in batch_fields.fields], "row_count")
    typed.write.mode("errorifexists").parquet(report_path)
    return spark.read.parquet(report_path)
