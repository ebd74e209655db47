"""Flight models: the staging projection, the daily mart and its companions.

``stg_flights`` is a single projection (no shuffle). Every mart below is one
hash aggregate with a partial (map-side) step, so the shuffle carries one
row per group per input partition no matter how skewed a key is; a flight
code holding a tenth of all rows costs nothing extra.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import numeric, temporal
from tarmac.functions.predicates import in_list_flag, in_list_flag_col
from tarmac.operators.ordering import sort_desc_nulls_first, top_k_by_group_max, with_rank
from tarmac.sources.tables import FLIGHT_SOURCE_COLUMNS, read_table

# Statuses that count a flight as active (the staging model's list; note that
# Delayed and Cancelled are not in it).
ACTIVE_STATUSES = ["Arrived", "Departed", "On Time", "Boarding", "Scheduled"]

# The seven statuses the source documents.
DOCUMENTED_STATUSES = ["Scheduled", "On Time", "Delayed", "Boarding", "Departed", "Arrived", "Cancelled"]

# Build instant the batch jobs stamp on mart rows unless told otherwise, so
# that reruns of the same inputs produce identical tables.
REPEATABLE_AS_OF = datetime(2025, 9, 3, 6, 0, 0, tzinfo=timezone.utc)

MART_COLUMNS = [
    "flight_date",
    "status",
    "flight_count",
    "active_count",
    "avg_delay_min",
    "max_delay_min",
    "refreshed_at",
]


def stg_flights_exprs(tz: str = "UTC", active_statuses: list[str] | None = None) -> list[str]:
    """The staging model as SQL select expressions over the source columns.

    Shared by the DataFrame path and the persistent view DDL, so both always
    mean the same thing.
    """
    statuses = ACTIVE_STATUSES if active_statuses is None else active_statuses
    return [
        *FLIGHT_SOURCE_COLUMNS,
        f"{temporal.local_date('scheduled_departure', tz)} AS flight_date",
        f"{temporal.local_hour('scheduled_departure', tz)} AS departure_hour",
        f"{temporal.delay_minutes('actual_departure', 'scheduled_departure')} AS departure_delay_min",
        f"{in_list_flag('status', statuses)} AS is_active",
    ]


def stg_flights(flights: DataFrame, tz: str = "UTC") -> DataFrame:
    """Seven source columns plus flight_date, departure_hour, departure_delay_min, is_active.

    One output row per input row; repeated rows stay repeated. Dates and
    hours are taken in ``tz``; the delay is elapsed time, so zone changes
    never alter it. A delay beyond +-9999999.9 minutes raises.
    """
    return flights.selectExpr(*stg_flights_exprs(tz))


def _as_of_col(as_of: datetime | None) -> Column:
    return F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")


def delay_stats(delay: str = "departure_delay_min") -> list[Column]:
    """Rounded exact mean and maximum of a ``decimal(8,1)`` delay column."""
    return [
        numeric.rounded_avg(delay).alias("avg_delay_min"),
        F.max(delay).alias("max_delay_min"),
    ]


def daily_flight_stats(staged: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Counts and delay statistics per (flight_date, status).

    NULL keys form their own groups; status is compared exactly. Rows come
    newest date first (NULL dates first), then larger flight_count.
    ``as_of`` stamps every row; None takes the build's current instant.
    """
    return (
        staged.groupBy("flight_date", "status")
        .agg(
            F.count(F.lit(1)).alias("flight_count"),
            F.count_if(F.col("is_active")).alias("active_count"),
            *delay_stats(),
        )
        .withColumn("refreshed_at", _as_of_col(as_of))
        .transform(lambda d: sort_desc_nulls_first(d, "flight_date", "flight_count"))
        .select(*MART_COLUMNS)
    )


def daily_active_counts(staged: DataFrame) -> DataFrame:
    """Total, active and cancelled flights per flight_date, across statuses."""
    return staged.groupBy("flight_date").agg(
        F.count(F.lit(1)).alias("flight_count"),
        F.count_if(F.col("is_active")).alias("active_count"),
        F.count_if(F.col("status") == "Cancelled").alias("cancelled_count"),
    )


def hourly_departure_profile(staged: DataFrame) -> DataFrame:
    """Flights, delayed flights and delay statistics per departure hour."""
    return staged.groupBy("departure_hour").agg(
        F.count(F.lit(1)).alias("flight_count"),
        F.count_if(F.col("departure_delay_min") > 0).alias("delayed_count"),
        *delay_stats(),
    )


def route_daily_stats(staged: DataFrame) -> DataFrame:
    """Counts and delay statistics per (route_no, flight_date)."""
    return staged.groupBy("route_no", "flight_date").agg(
        F.count(F.lit(1)).alias("flight_count"),
        F.count_if(F.col("is_active")).alias("active_count"),
        *delay_stats(),
    )


def status_value_counts(flights: DataFrame) -> DataFrame:
    """Rows per exact raw status value, and whether it is a documented status."""
    return (
        flights.groupBy("status")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("documented", in_list_flag_col("status", DOCUMENTED_STATUSES))
    )


def duplicate_flight_ids(flights: DataFrame) -> DataFrame:
    """Every non-NULL flight_id found in two or more rows, with its row count."""
    return (
        flights.select("flight_id")
        .filter(F.col("flight_id").isNotNull())
        .groupBy("flight_id")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def top_delayed_flights(staged: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` flights with the largest departure delay (each flight's maximum).

    Ties go to the smaller flight_id; ranks run 1..k.
    """
    top = top_k_by_group_max(staged, "flight_id", "departure_delay_min", k)
    order = [F.desc("departure_delay_min"), F.asc("flight_id")]
    return with_rank(top, order, "delay_rank").select(
        F.col("delay_rank").cast("int").alias("delay_rank"), "flight_id", "departure_delay_min"
    )


# --- jobs over a data folder ---------------------------------------------


def load_staged(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return stg_flights(read_table(spark, data_dir, "flights"), tz)


def run_stg_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_staged(spark, data_dir)


def run_daily_flight_stats(
    spark: SparkSession, data_dir: str, as_of: datetime | None = REPEATABLE_AS_OF
) -> DataFrame:
    return daily_flight_stats(load_staged(spark, data_dir), as_of)


def run_daily_flight_stats_local_tz(
    spark: SparkSession,
    data_dir: str,
    tz: str = "Europe/Moscow",
    as_of: datetime | None = REPEATABLE_AS_OF,
) -> DataFrame:
    return daily_flight_stats(load_staged(spark, data_dir, tz), as_of)


def run_daily_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_active_counts(load_staged(spark, data_dir))


def run_hourly_departure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_departure_profile(load_staged(spark, data_dir))


def run_route_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_daily_stats(load_staged(spark, data_dir))


def run_status_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_value_counts(read_table(spark, data_dir, "flights"))


def run_duplicate_flight_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_flight_ids(read_table(spark, data_dir, "flights"))


def run_top_delayed_flights(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return top_delayed_flights(load_staged(spark, data_dir), k)
