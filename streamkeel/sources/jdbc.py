"""Relational tables as sources and sinks over JDBC.

Executors write rows in batches (``batchsize``) into a staging table with
Spark's JDBC writer; one statement on the driver then moves the staged rows
into the target inside a transaction - an insert of new keys, a merge
(insert-or-overwrite) or an update of matched rows.  A failed task only
re-writes staging rows, so the target sees each batch once.  Stream loads also
record ``(query, batch)`` in a progress table in the same transaction, so a
replayed micro-batch adds nothing.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


def _props(properties: dict | None, driver: str | None) -> dict:
    props = dict(properties or {})
    if driver:
        props["driver"] = driver
    return props


def execute(spark: SparkSession, url: str, statements: Sequence[str], properties: dict | None = None,
            driver: str | None = None, retries: int = 3, backoff_s: float = 0.5) -> list[int]:
    """Run ``statements`` in one transaction on the driver, retrying the whole transaction."""
    jvm = spark.sparkContext._jvm
    props = _props(properties, driver)
    if props.get("driver"):
        jvm.java.lang.Class.forName(props["driver"])
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        if k != "driver":
            jprops.setProperty(k, str(v))
    attempt = 0
    while True:
        conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            counts = [stmt.executeUpdate(sql) for sql in statements]
            conn.commit()
            return counts
        except Exception:
            conn.rollback()
            attempt += 1
            if attempt > retries:
                raise
            time.sleep(backoff_s * attempt)
        finally:
            conn.close()


def query_scalar(spark: SparkSession, url: str, sql: str, properties: dict | None = None,
                 driver: str | None = None):
    jvm = spark.sparkContext._jvm
    props = _props(properties, driver)
    if props.get("driver"):
        jvm.java.lang.Class.forName(props["driver"])
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        if k != "driver":
            jprops.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        rs = conn.createStatement().executeQuery(sql)
        return rs.getObject(1) if rs.next() else None
    finally:
        conn.close()


def stage(df: DataFrame, url: str, staging: str, column_types: str | None = None,
          batch_size: int = 100, properties: dict | None = None, driver: str | None = None) -> None:
    """Replace the staging table with ``df``, written by executors in batches."""
    w = df.write.mode("overwrite").option("batchsize", str(batch_size))
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.jdbc(url, staging, properties=_props(properties, driver))


def _q(col: str) -> str:
    """A staging-table column: Spark creates it with a quoted, case-kept name."""
    return f'"{col}"'


def _on(keys: Sequence[str], text_keys: Sequence[str] = ()) -> str:
    """Key equality.  Text keys also compare lengths: SQL pads shorter strings
    with spaces when comparing, and keys must match exactly as stored."""
    parts = [f"t.{k} = s.{_q(k)}" for k in keys]
    parts += [f"LENGTH(t.{k}) = LENGTH(s.{_q(k)})" for k in keys if k in text_keys]
    return " AND ".join(parts)


def _text(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [k for k in keys if df.schema[k].dataType.typeName() == "string"]


def insert_new_sql(target: str, staging: str, key: Sequence[str], columns: Sequence[str],
                   text_keys: Sequence[str] = ()) -> str:
    cols = ", ".join(columns)
    return (f"INSERT INTO {target} ({cols}) SELECT {', '.join('s.' + _q(c) for c in columns)} "
            f"FROM {staging} s WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE {_on(key, text_keys)})")


def merge_sql(target: str, staging: str, key: Sequence[str], columns: Sequence[str],
              stamp_col: str | None = None, text_keys: Sequence[str] = ()) -> str:
    """Insert or overwrite by ``key``; ``stamp_col`` gets the time of the write."""
    sets = [f"{c} = s.{_q(c)}" for c in columns if c not in key]
    ins_cols, ins_vals = list(columns), [f"s.{_q(c)}" for c in columns]
    if stamp_col:
        sets.append(f"{stamp_col} = CURRENT_TIMESTAMP")
        ins_cols.append(stamp_col)
        ins_vals.append("CURRENT_TIMESTAMP")
    return (f"MERGE INTO {target} t USING {staging} s ON {_on(key, text_keys)} "
            f"WHEN MATCHED THEN UPDATE SET {', '.join(sets)} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(ins_cols)}) VALUES ({', '.join(ins_vals)})")


def update_matched_sql(target: str, staging: str, key: Sequence[str], columns: Sequence[str],
                       text_keys: Sequence[str] = ()) -> str:
    """Set ``columns`` of target rows matched on ``key``; insert nothing."""
    sets = ", ".join(f"{c} = s.{_q(c)}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON {_on(key, text_keys)} "
            f"WHEN MATCHED THEN UPDATE SET {sets}")


def append_once(df: DataFrame, url: str, target: str, key: Sequence[str], column_types: str,
                batch_size: int = 100, retries: int = 3, properties: dict | None = None,
                driver: str | None = None, staging: str | None = None) -> int:
    """Append rows whose ``key`` is not in ``target`` yet; returns rows inserted."""
    staging = staging or f"{target}_staging"
    stage(df, url, staging, column_types, batch_size, properties, driver)
    return execute(df.sparkSession, url, [insert_new_sql(target, staging, key, df.columns, _text(df, key))],
                   properties, driver, retries)[0]


def upsert(df: DataFrame, url: str, target: str, key: Sequence[str], column_types: str,
           stamp_col: str | None = None, batch_size: int = 50, retries: int = 5,
           properties: dict | None = None, driver: str | None = None, staging: str | None = None) -> int:
    """Insert or overwrite ``df`` rows by ``key`` (one row per key in ``df``)."""
    staging = staging or f"{target}_staging"
    stage(df, url, staging, column_types, batch_size, properties, driver)
    return execute(df.sparkSession, url, [merge_sql(target, staging, key, df.columns, stamp_col, _text(df, key))],
                   properties, driver, retries)[0]


def update(df: DataFrame, url: str, target: str, key: Sequence[str], columns: Sequence[str],
           column_types: str, batch_size: int = 50, retries: int = 5,
           properties: dict | None = None, driver: str | None = None, staging: str | None = None) -> int:
    """Update matched target rows from ``df``; unmatched rows of ``df`` are ignored."""
    staging = staging or f"{target}_staging"
    stage(df, url, staging, column_types, batch_size, properties, driver)
    return execute(df.sparkSession, url, [update_matched_sql(target, staging, key, columns, _text(df, key))],
                   properties, driver, retries)[0]


PROGRESS_DDL = "CREATE TABLE {table} (query_id VARCHAR(64) NOT NULL, batch_id BIGINT NOT NULL, PRIMARY KEY (query_id, batch_id))"


def exactly_once_batches(url: str, target: str, progress: str, query_id: str, column_types: str,
                         batch_size: int = 100, retries: int = 3, properties: dict | None = None,
                         driver: str | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function committing each batch and its progress row together.

    The batch is staged, then one transaction inserts the staged rows and the
    ``(query_id, batch_id)`` progress row - unless that row already exists, in
    which case the batch was committed before and nothing is written.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staging = f"{target}_staging"
        stage(batch, url, staging, column_types, batch_size, properties, driver)
        cols = ", ".join(batch.columns)
        staged = ", ".join(_q(c) for c in batch.columns)
        guard = (f"NOT EXISTS (SELECT 1 FROM {progress} p WHERE p.query_id = '{query_id}' "
                 f"AND p.batch_id = {batch_id})")
        execute(spark, url, [
            f"INSERT INTO {target} ({cols}) SELECT {staged} FROM {staging} WHERE {guard}",
            f"INSERT INTO {progress} (query_id, batch_id) SELECT '{query_id}', {batch_id} "
            f"FROM (VALUES 1) AS one(x) WHERE {guard}",
        ], properties, driver, retries)
    return write


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               driver: str | None = None, partition_column: str | None = None,
               lower: int | None = None, upper: int | None = None,
               partitions: int | None = None) -> DataFrame:
    """Read a table; with a numeric ``partition_column`` the read is split over executors."""
    props = _props(properties, driver)
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
