"""Jobs that compute fast approximate statistics over full tables."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators.sets import with_constant_columns, union_by_name
from wardflow.plans import estimates
from wardflow.schemas import BASE_TABLES, DOSAGE_REQUESTS, NEW_VISITS, VISITS
from wardflow.sources.parquet import read_table, read_tables


def approx_table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and approximate distinct counts for each column of the base tables."""
    return union_by_name(
        with_constant_columns(estimates.column_statistics(df), table_name=table.name)
        for table, df in zip(BASE_TABLES, read_tables(spark, data_dir, *BASE_TABLES))
    )


def approx_distinct_patients(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Estimate, for each day, the distinct patients booked in a trailing window of `days` days."""
    return estimates.rolling_patient_counts(
        read_table(spark, data_dir, NEW_VISITS), days
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of visit duration per month."""
    return estimates.duration_quantiles(read_table(spark, data_dir, VISITS))


def approx_busy_medications(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find the most frequently requested medications (heavy hitters), with approximate counts."""
    return estimates.frequent_medications(
        read_table(spark, data_dir, DOSAGE_REQUESTS), share
    )
