"""Write outputs as new versions and read them back.

A job never overwrites the folder it reads, nor an earlier run's output:
each run writes into its own fresh folder (see ``ledgerloom.session.run_folder``)
with ``errorifexists``, and downstream steps read the written copy. Reading
the copy back also cuts the lineage, so a lost executor replays from the
written table instead of from the raw inputs.

Jobs that change tables publish a ``TableVersion``: a short list, written
last, of the folders that each table consists of. An append adds a folder
and rewrites nothing, and ``read_table`` follows the list, so the output
folder of one job is a source for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schemas import SCHEMAS
from ledgerloom.session import run_folder
from ledgerloom.sources.tables import UNCHANGED, VERSION_LIST, VERSION_SCHEMA, table_folders, version_folders


def output_folder(spark: SparkSession, job: str, out: str | None) -> str:
    """``out`` when given, else a fresh run folder under the shared folder."""
    return out.rstrip("/") if out else run_folder(spark, job)


def write_version(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` to ``folder/name`` (which must not exist) and read it back."""
    path = f"{folder}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


class TableVersion:
    """The next version of the tables of ``source``, made by one run of a job.

    Each run writes into a folder of its own below ``out``. Until ``publish``
    no reader sees any of it, so a stopped run can be repeated with the same
    ``out``; a finished one cannot.
    """

    def __init__(self, spark: SparkSession, source: str, job: str, out: str | None = None):
        self.spark, self.source = spark, source
        self.out = output_folder(spark, job, out)
        if version_folders(spark, self.out):
            raise FileExistsError(f"{self.out} already holds a finished run")
        self.folder = f"{self.out}/run-{uuid.uuid4().hex[:12]}"
        self.tables = version_folders(spark, source) or {UNCHANGED: [source]}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write a report of the run, which is no table of the version."""
        return write_version(df, self.folder, name)

    def replace(self, df: DataFrame, table: str) -> DataFrame:
        """Let ``df`` be the whole of ``table``."""
        self.tables[table] = [f"{self.folder}/{table}"]
        return write_version(df, self.folder, table)

    def read(self, table: str) -> DataFrame | None:
        """``table`` as this version has it so far. None if it is no declared
        table and no run has written it."""
        if table not in self.tables and table not in SCHEMAS:
            return None
        folders = self.tables.get(table) or table_folders(self.spark, self.source, table)
        reader = self.spark.read.schema(SCHEMAS[table]) if table in SCHEMAS else self.spark.read
        return reader.parquet(*folders)

    def append(self, df: DataFrame, table: str, existing: list[str] | None = None) -> DataFrame:
        """Add the rows of ``df`` to ``table``, stored in the folders
        ``existing`` (by default, where ``source`` has it). A table that is
        not declared starts with the first run that writes it."""
        before = existing
        if before is None:
            declared = table in SCHEMAS
            before = table_folders(self.spark, self.source, table) if declared else self.tables.get(table, [])
        self.tables[table] = [*before, f"{self.folder}/{table}"]
        return write_version(df, self.folder, table)

    def publish(self) -> None:
        """Make the version readable under ``out``."""
        rows = [(table, path) for table, paths in self.tables.items() for path in paths]
        listed = self.spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1)
        listed.write.mode("append").parquet(f"{self.out}/{VERSION_LIST}")
