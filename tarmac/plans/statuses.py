"""Review of raw status spellings before they are repaired."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.flights import DOCUMENTED_STATUSES
from tarmac.sources.tables import read_table

# Russian names of the documented statuses, in their order.
TRANSLATIONS = ["По расписанию", "Вовремя", "Задержан", "Посадка", "Вылетел", "Прибыл", "Отменён"]


def spelling(text: Column) -> Column:
    """A text without outer white space and case, and with single inner spaces (white space of any script)."""
    return F.lower(F.regexp_replace(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " "))


def status_normalization(flights: DataFrame, translations: Sequence[str] = TRANSLATIONS) -> DataFrame:
    """Each raw status with its rows and the documented status it spells, NULL if none.

    ``translations`` name the documented statuses in their order. Rows are
    counted first, so only distinct spellings are compared.
    """
    counted = flights.groupBy("status").agg(F.count("*").alias("n_rows"))
    normalized = F.lit(None).cast("string")
    for status, translation in zip(DOCUMENTED_STATUSES, translations, strict=True):
        same = spelling(F.col("status")).isin(spelling(F.lit(status)), spelling(F.lit(translation)))
        normalized = F.when(same, F.lit(status)).otherwise(normalized)
    return counted.withColumn("normalized", normalized).select(
        "status", "normalized", "n_rows", F.coalesce(F.col("normalized") != F.col("status"), F.lit(False)).alias("changed")
    )


def run_status_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_normalization(read_table(spark, data_dir, "flights"))
