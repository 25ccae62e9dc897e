"""Chart-event jobs over ``chart_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import events as ops
from tessera.operators.recommend import argmax_key
from tessera.plans.tables import load


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "chart_events")


def value_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient's numeric measurements over time with a three-way status."""
    return ops.value_timeline(_events(spark, data_dir))


def item_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per patient and measured item."""
    return ops.item_frequency(_events(spark, data_dir))


def length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of stay of every admission, in hours."""
    return ops.length_of_stay(_events(spark, data_dir))


def los_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram of admission length of stay, Rice-rule bins."""
    stays = ops.length_of_stay(_events(spark, data_dir))
    return ops.equal_width_histogram(stays, "los_hours", "admissions")


def hourly_item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hour of day for every patient and item."""
    return ops.hourly_item_profile(_events(spark, data_dir))


def top_items_with_others(spark: SparkSession, data_dir: str, keep: int = 10) -> DataFrame:
    """Per patient, the most charted items with the rest folded into 'Others'."""
    return ops.top_items_with_others(_events(spark, data_dir), keep)


def caregiver_item_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event, caregiver, item and value rounded to a per-patient step."""
    return ops.caregiver_item_quantity(_events(spark, data_dir))


def subject_events(spark: SparkSession, data_dir: str, subject=None) -> DataFrame:
    """All raw chart events of one patient (by default the one with the most rows).
    The subject becomes a literal, so the filter reaches the Parquet scan."""
    events = _events(spark, data_dir)
    if subject is None:
        subject, _ = argmax_key(events.groupBy("subject_id").count(), "subject_id", "count")
    return events.where(F.col("subject_id") == F.lit(subject))


def admission_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-admission span, length of stay, event and item counts and coverage."""
    return ops.admission_summary(_events(spark, data_dir))


def los_quantiles_approx(spark: SparkSession, data_dir: str,
                         quantiles: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Approximate quantiles of admission length of stay."""
    stays = ops.length_of_stay(_events(spark, data_dir))
    return ops.approx_quantiles(stays, "los_hours", list(quantiles))


def item_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, number of numeric and text values and numeric range of every charted item.

    It documents what the length-of-stay features impute; a NaN counts as no number."""
    events = _events(spark, data_dir).select("row_id", "item_id", "value", "value_num", "value_uom").dropDuplicates(["row_id"])
    number = F.when(~F.isnan("value_num"), F.col("value_num"))
    return events.withColumn("number", number).groupBy("item_id").agg(
        F.array_sort(F.collect_set("value_uom")).alias("units"), F.count("number").alias("numeric_values"),
        F.count_if(F.col("number").isNull() & F.col("value").isNotNull()).alias("text_values"),
        F.min("number").alias("min_value"), F.max("number").alias("max_value"))
