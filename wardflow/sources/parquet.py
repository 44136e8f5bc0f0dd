"""Parquet I/O. An input directory has one file or folder named `<table>.parquet` per table."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.schemas import Table


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, which also avoids a schema inference job."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def write_folder(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    """Write `rows` to `folder`, which must not exist, and return a DataFrame that reads from it."""
    rows.write.options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
