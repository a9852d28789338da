"""Readers for input tables stored at ``<data_dir>/<name>.parquet``, as a file or a folder."""

from pyspark.sql import DataFrame, SparkSession

from claimsift.schema import CLAIM_FIELDS, TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    # The file stream source rejects a single file path, but accepts a glob that matches one file.
    pattern = f"{data_dir}/{{{name}}}.parquet"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def conform_to_claims_schema(df: DataFrame) -> DataFrame:
    """Select and cast the claims columns in schema order, filling missing columns with null."""
    existing_columns = {name.lower() for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in existing_columns else 'NULL'} AS {field.spark_type}) "
            f"AS {field.name}"
            for field in CLAIM_FIELDS
        )
    )
