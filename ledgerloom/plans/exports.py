"""Exports of the finance tables: full snapshots, change sets and restores.

A full export writes every table under ``<target>/<export_id>/<table>`` and
then a manifest row per table under ``<target>/_manifests/<export_id>``.
The export whose manifest is newest is the current one, so a new export
replaces the previous one only when it is complete, and a reader never sees
a partial export. Earlier exports are left in place for their owner to
remove; this library deletes nothing it did not create in the same run.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.versions import apply_changes, diff_versions
from ledgerloom.plans.versions import output_folder, write_version
from ledgerloom.schemas import FINANCE_TABLES
from ledgerloom.sources import read_table


def new_export_id() -> str:
    """A sortable, unique export id (UTC time plus a random suffix)."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def export_tables(
    spark: SparkSession, tables: dict[str, DataFrame], target: str, export_id: str | None = None
) -> DataFrame:
    """Write ``tables`` as one export and return its manifest.

    Each table is written as read (no cleaning, repeated rows kept); row
    counts come from the written copies, and the manifest is written last.
    """
    export_id = export_id or new_export_id()
    base = f"{target.rstrip('/')}/{export_id}"
    counts = []
    for name, df in tables.items():
        written = write_version(df, base, name)
        counts.append(written.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        ))
    manifest = reduce(DataFrame.unionByName, counts).withColumn("export_id", F.lit(export_id))
    return write_version(manifest, f"{target.rstrip('/')}/_manifests", export_id)


def current_export(spark: SparkSession, target: str) -> tuple[str, DataFrame]:
    """The newest complete export under ``target``: its id and manifest."""
    manifests = spark.read.parquet(f"{target.rstrip('/')}/_manifests/*")
    latest = manifests.agg(F.max("export_id")).first()[0]
    return latest, manifests.where(F.col("export_id") == latest)


def export_snapshot(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Export every finance table; returns ``table_name, row_count``."""
    target = output_folder(spark, "export_snapshot", target)
    tables = {name: read_table(spark, source, name) for name in FINANCE_TABLES}
    return export_tables(spark, tables, target).select("table_name", "row_count")


def export_changes(
    spark: SparkSession, before: DataFrame, after: DataFrame, target: str | None = None, key: str = "account_id"
) -> DataFrame:
    """Write the change set between two versions of a table; returns it."""
    target = output_folder(spark, "export_changes", target)
    return write_version(diff_versions(before, after, key), target, "changes")


def restore_from_exports(
    spark: SparkSession,
    snapshot_folder: str,
    changes_folder: str,
    out: str | None = None,
    key: str = "account_id",
) -> DataFrame:
    """Rebuild a later version from a full export plus a change export."""
    folder = output_folder(spark, "restore_from_exports", out)
    snapshot = spark.read.parquet(snapshot_folder)
    changes = spark.read.parquet(changes_folder)
    return write_version(apply_changes(snapshot, changes, key), folder, "restored")


EXPORT_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {name}"
    for name in FINANCE_TABLES
)
