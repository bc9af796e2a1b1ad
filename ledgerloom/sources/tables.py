"""Read tables with their declared schemas.

Every table is one Parquet file or folder named ``<table>.parquet`` under a
source folder, or the folders that a change job listed for it (see
``ledgerloom.plans.versions``). Reads always pass the declared schema, so no inference runs
and a type change in the files fails loudly instead of flowing into money
arithmetic. Column selection and filters applied later are pushed into the
Parquet scan by Catalyst.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from ledgerloom.schemas import SCHEMAS


def column_defaults(name: str) -> dict[str, Column]:
    """Declared defaults of table ``name``, applied only when a column is
    absent from the files (an explicit NULL stays NULL)."""
    defaults = {
        "accounts": {
            "balance": lambda: F.lit("0.00").cast("decimal(15,2)"),
            "created_at": F.current_date,
        },
        "bank_customers": {"join_date": F.current_date},
        "bank_transactions": {"transaction_date": F.current_date},
        "transaction_audit": {"modified_at": F.localtimestamp},
    }
    return {column: make() for column, make in defaults.get(name, {}).items()}


def table_path(source: str, name: str) -> str:
    """Location of table ``name`` under the folder ``source``."""
    return f"{source.rstrip('/')}/{name}.parquet"


# Where a change job lists the folders of its tables, below its output folder.
VERSION_LIST = "table_versions"
VERSION_SCHEMA = "table_name string, path string"
UNCHANGED = "*"  # the entry naming the source folder of all tables not listed


def version_folders(spark: SparkSession, source: str) -> dict[str, list[str]]:
    """Folders per changed table if a finished change job wrote ``source``; else empty."""
    try:
        listed = spark.read.schema(VERSION_SCHEMA).parquet(f"{source.rstrip('/')}/{VERSION_LIST}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    folders: dict[str, list[str]] = {}
    for name, path in listed.collect():
        folders.setdefault(name, []).append(path)
    return folders


def table_folders(spark: SparkSession, source: str, name: str) -> list[str]:
    """The files or folders that make up table ``name`` of ``source``."""
    version = version_folders(spark, source)
    return version.get(name) or [table_path(version.get(UNCHANGED, [source])[0], name)]


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one declared table from ``source`` with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(*table_folders(spark, source, name))


def add_column(df: DataFrame, column: str, dtype: DataType | str) -> DataFrame:
    """``df`` with a nullable ``column`` of ``dtype`` that reads NULL on every
    existing row; a column already present is left as it is."""
    return df if column in df.columns else df.withColumn(column, F.lit(None).cast(dtype))


def apply_defaults(df: DataFrame, name: str) -> DataFrame:
    """``df`` shaped as declared table ``name``: every declared column missing
    from ``df`` is added with its declared default (or NULL when it has none),
    and the columns come in declared order. An explicit NULL in a present
    column stays NULL; defaults fill only omitted columns."""
    declared = SCHEMAS[name]
    defaults = column_defaults(name)
    for field in declared.fields:
        if field.name not in df.columns:
            if field.name in defaults:
                df = df.withColumn(field.name, defaults[field.name].cast(field.dataType))
            else:
                df = add_column(df, field.name, field.dataType)
    return df.select(*declared.fieldNames())


def read_declared(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a declared table whose files may lack some columns.

    The footers of all files say which columns exist; those are read with
    their declared types, and a column that no file has is added with its
    default (or NULL). Where only some files lack a column, their rows hold
    NULL and stored values stay. No type is inferred from the data.
    """
    path = table_path(source, name)
    declared = SCHEMAS[name]
    present = set(spark.read.option("mergeSchema", "true").parquet(path).schema.fieldNames())
    kept = StructType([f for f in declared.fields if f.name in present])
    return apply_defaults(spark.read.schema(kept).parquet(path), name)


def read_tables(spark: SparkSession, source: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several declared tables, keyed by name."""
    return {name: read_table(spark, source, name) for name in names}


# Files per micro-batch when a stream names no bound. A catching-up stream
# then works through a backlog in bounded micro-batches instead of one huge
# batch, which also bounds what one account's state call holds.
DEFAULT_FILES_PER_TRIGGER = 1000


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a folder of Parquet files of table ``name`` as a stream.

    The schema is the declared one; files are picked up in arrival order and
    ``max_files_per_trigger`` (``DEFAULT_FILES_PER_TRIGGER`` when not given)
    bounds the size of each micro-batch.
    """
    files = max_files_per_trigger or DEFAULT_FILES_PER_TRIGGER
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", str(files))
        .parquet(folder)
    )
