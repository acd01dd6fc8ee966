"""Loading the crash extracts as typed, de-duplicated DataFrames.

Every analysis works on *distinct rows*: rows equal in every column count
once, while rows that differ anywhere (a re-report with one changed value)
all count.  De-duplication therefore runs over all columns before any
projection.  Filters written after :func:`distinct_rows` are still pushed
below it by Catalyst (a row-wise predicate commutes with whole-row
de-duplication) and reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import model


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, table: str, columns: Iterable[str], path: str | None = None) -> None:
    """Fail early, naming the table and column, when a column is missing."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        where = f" at {path}" if path else ""
        raise ValueError(f"table {table}{where} lacks required column(s): {', '.join(missing)}")


def conform(df: DataFrame, table: str, path: str | None = None, needed: Iterable[str] | None = None) -> DataFrame:
    """Bind the declared columns of ``table`` by name and cast them.  All must
    be there, or only those in ``needed`` where that is given.

    Declared columns come first, in declared order; any extra columns of the
    input follow unchanged, so that whole-row de-duplication still tells apart
    rows that differ only in a column the analyses do not use.  Values that
    do not parse as the declared type become NULL (``try_cast``) instead of
    failing the job.
    """
    schema = (model.SCHEMAS | model.FURTHER_SCHEMAS)[table]
    require_columns(df, table, schema.fieldNames() if needed is None else needed, path)
    fields = [f for f in schema.fields if f.name in df.columns]
    cols = []
    for field in fields:
        current = df.schema[field.name].dataType
        c = F.col(field.name)
        if current != field.dataType:
            c = c.try_cast(field.dataType).alias(field.name)
        cols.append(c)
    declared = [f.name for f in fields]
    extra = [c for c in df.columns if c not in declared]
    if not extra and all(df.schema[f.name].dataType == f.dataType for f in fields) and df.columns == declared:
        return df
    cols.extend(F.col(f"`{c}`") for c in extra)
    return df.select(*cols)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored extract (Parquet) with its declared columns."""
    path = table_path(tables_dir, name)
    return conform(spark.read.parquet(path), name, path)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NULLs equal) are kept once.

    ``distinct()`` groups by the columns in their order, so two uses of the
    same table plan the same shuffle and Spark can run it once and reuse it.
    """
    return df.distinct()


CURRENT_POINTER = "_CURRENT"


def stored_version(spark: SparkSession, tables_dir: str) -> str | None:
    """The current version folder of a de-duplicated store, if
    ``tables_dir`` is one (see :func:`crashlens.plans.storage.store_tables`)."""
    from crashlens.sources import fs

    name = fs.read_text(spark, f"{tables_dir.rstrip('/')}/{CURRENT_POINTER}")
    return f"{tables_dir.rstrip('/')}/{name.strip()}" if name else None


def load_tables(spark: SparkSession, tables_dir: str, names: Iterable[str], dedup: bool = True) -> dict[str, DataFrame]:
    """Read the named extracts; de-duplicated unless ``dedup`` is False.

    ``tables_dir`` is either a folder of raw ``<table>.parquet`` extracts,
    which are de-duplicated here, or a store written by
    :func:`crashlens.plans.storage.store_tables`, whose tables are already
    distinct and are read as they are, so analyses prune columns right at
    the scan and need no de-duplication shuffle.
    """
    version = stored_version(spark, tables_dir)
    out = {}
    for name in names:
        if version:
            path = f"{version}/{name}"
            out[name] = conform(spark.read.parquet(path), name, path)
        else:
            df = read_table(spark, tables_dir, name)
            out[name] = distinct_rows(df) if dedup else df
    return out
