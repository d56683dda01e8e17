"""The five stored tables: typed reads, and writes to a new folder.

A change never overwrites the table it read: results are written to a new
folder the caller names, which must not lie inside the folder being read.

Tables that change together are written to one folder and count once a marker is there.
A run that stops before leaves a folder without one, and the old tables stay as they are.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from skyroster import schema
from skyroster.storage import create_marker, path_exists

TOGETHER = "_TOGETHER"  # the marker of a folder whose tables are all written


@dataclass(frozen=True)
class Tables:
    """An immutable bundle of the five stored tables."""

    airports: DataFrame
    aircraft: DataFrame
    passengers: DataFrame
    flights: DataFrame
    reservations: DataFrame

    def replace(self, **changes: DataFrame) -> "Tables":
        values = {name: getattr(self, name) for name in schema.TABLES}
        values.update(changes)
        return Tables(**values)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schema.TABLES}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table, read with its declared schema."""
    return spark.read.schema(schema.TABLES[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """All five stored tables of ``folder``."""
    return Tables(**{name: read_table(spark, folder, name) for name in schema.TABLES})


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name`` in order, with their types."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.TABLES[name].fields])


def _normalise(path: str) -> str:
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return os.path.realpath(parsed.path if parsed.scheme else path).rstrip("/") + "/"
    return path.rstrip("/") + "/"


def check_new_folder(out_dir: str, *inputs: str) -> None:
    """Refuse to write into (or above) any folder being read."""
    target = _normalise(out_dir)
    for source in inputs:
        src = _normalise(source)
        if target.startswith(src) or src.startswith(target):
            raise ValueError(f"refusing to write {out_dir!r}: it overlaps the input folder {source!r}")


def write_table(df: DataFrame, out_dir: str, name: str, *inputs: str) -> None:
    """Write one table with its declared schema as a new Parquet folder."""
    check_new_folder(out_dir, *inputs)
    conform(df, name).write.mode("errorifexists").parquet(table_path(out_dir, name))


def write_tables(tables: Tables | dict[str, DataFrame], out_dir: str, *inputs: str) -> None:
    """Write the given tables (all five for a ``Tables``) under ``out_dir``."""
    items = tables.as_dict() if isinstance(tables, Tables) else tables
    check_new_folder(out_dir, *inputs)
    for name, df in items.items():
        write_table(df, out_dir, name)


def finish_together(spark: SparkSession, out_dir: str) -> None:
    """Declare that all tables of a new folder are written; from now on they count."""
    create_marker(spark, f"{out_dir.rstrip('/')}/{TOGETHER}")


def write_together(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, *inputs: str) -> None:
    """Write several tables that only count together."""
    write_tables(tables, out_dir, *inputs)
    finish_together(spark, out_dir)


def check_together(spark: SparkSession, folder: str) -> str:
    """``folder``, if its tables were all written."""
    if not path_exists(spark, f"{folder.rstrip('/')}/{TOGETHER}"):
        raise ValueError(f"the tables in {folder!r} are not complete")
    return folder


def read_together(spark: SparkSession, folder: str) -> Tables:
    """All five tables of a folder in which they were written together."""
    return read_tables(spark, check_together(spark, folder))
