"""Jobs that count and list visits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardflow.plans import visits
from wardflow.plans.visits import LONG_VISIT_MINUTES
from wardflow.procedures import database as setup
from wardflow.schemas import NEW_VISITS, PATIENTS, VISITS
from wardflow.sources.parquet import read_table, read_tables


def count_at_least(
    spark: SparkSession, data_dir: str, *, minutes: int | None = LONG_VISIT_MINUTES
) -> DataFrame:
    """Count the visits that last at least a given number of minutes."""
    return visits.count_at_least(read_table(spark, data_dir, VISITS), minutes)


def count_visits_function(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Define the SQL function `count_visits` and call it with null and each distinct duration."""
    db = setup.open_database_with_inputs(spark, data_dir, [VISITS], database)
    function_name = setup.define_count_function(db)
    durations_sql = (
        f"SELECT visit_duration AS duration FROM {db.qualified(VISITS.name)}"
    )
    return spark.sql(
        f"SELECT duration, {function_name}(duration) AS visit_count "
        f"FROM ({durations_sql} UNION SELECT NULL)"
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union recorded and booked visits under a common schema, keeping duplicates."""
    return visits.recorded_and_booked(*read_tables(spark, data_dir, VISITS, NEW_VISITS))


def upcoming_visits(
    spark: SparkSession, data_dir: str, *, today: date | None = None
) -> DataFrame:
    """List bookings with patient names for the 30 days from `today` (default: the current date)."""
    return visits.upcoming(*read_tables(spark, data_dir, NEW_VISITS, PATIENTS), today)
