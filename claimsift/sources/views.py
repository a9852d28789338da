"""Spark catalog views over a table's committed folders."""

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

from claimsift.sources.filesystem import escape_glob, qualify_path


def _to_sql_literal(text: str) -> str:
    return "'" + re.sub(r"[\\']", r"\\\g<0>", text) + "'"


def parquet_relation(spark: SparkSession, folders: Sequence[str]) -> str | None:
    """Return a SQL relation over Parquet folders that share a parent, or None if there are none."""
    if not folders:
        return None
    parent = escape_glob(qualify_path(spark, folders[0].rpartition("/")[0])).replace(
        "`", "``"
    )
    names = ",".join(folder.rpartition("/")[2] for folder in folders)
    return f"parquet.`{parent}/{{{names}}}`"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create the named database at ``location`` if it does not already exist."""
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain database name")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_to_sql_literal(qualify_path(spark, location))}"
    )


def create_view(spark: SparkSession, name: str, query: str, table_path: str) -> None:
    """Create or replace a view, recording the source table's path in its comment."""
    comment = _to_sql_literal(qualify_path(spark, table_path))
    spark.sql(f"CREATE OR REPLACE VIEW {name} COMMENT {comment} AS {query}")


def is_view_of_table(spark: SparkSession, name: str, table_path: str) -> bool:
    """Return whether the named view exists and references the table at ``table_path``."""
    if not spark.catalog.tableExists(name):
        return False
    return spark.catalog.getTable(name).description == qualify_path(spark, table_path)
