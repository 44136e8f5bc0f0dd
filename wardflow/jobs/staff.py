"""Jobs that analyze the nurse supervisor hierarchy."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.plans import staff
from wardflow.schemas import DEPARTMENTS, NURSES
from wardflow.sources.parquet import read_table, read_tables


def hierarchy_levels(
    spark: SparkSession, data_dir: str, *, max_depth: int | None = None
) -> DataFrame:
    """Compute each nurse's level. Exceeding `max_depth` raises instead of truncating the result."""
    return staff.levels(read_table(spark, data_dir, NURSES), max_depth)


def chain_of_command(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all ancestors of each nurse, from the direct supervisor up to the root."""
    return staff.chain_of_command(read_table(spark, data_dir, NURSES))


def span_of_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staff, levels and departments under each nurse."""
    return staff.span_of_control(read_table(spark, data_dir, NURSES))


def hierarchy_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List nurses unreachable from a root, with the missing supervisor or cycle responsible."""
    return staff.defects(read_table(spark, data_dir, NURSES))


def department_common_supervisor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest common ancestor of each department's nurses in the hierarchy."""
    return staff.lowest_common_supervisors(
        *read_tables(spark, data_dir, NURSES, DEPARTMENTS)
    )
