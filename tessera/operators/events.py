"""Chart-event analytics: the tables behind per-patient timelines and histograms,
computed for all subjects at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import hours_between


#: Events among which one task looks for repeats.
EVENTS_PER_TASK = 200_000


def distinct_events(events: DataFrame) -> DataFrame:
    """Each ``row_id`` once.  Repeated deliveries of a row are identical copies, so
    a distinct on ``row_id`` is enough.

    Repeats are few, so a task holds nearly all rows that it looks through.  Rows are
    therefore dealt out first, to more tasks the more there are."""
    tasks = -(-events.count() // EVENTS_PER_TASK)
    return events.repartition(max(1, tasks), "row_id").dropDuplicates(["row_id"])


def status_label(error: str = "error", warning: str = "warning") -> F.Column:
    """'Error' beats 'Warning' beats 'Normal'; a null flag counts as not set."""
    return (F.when(F.col(error) == 1, F.lit("Error"))
            .when(F.col(warning) == 1, F.lit("Warning"))
            .otherwise(F.lit("Normal")))


def value_timeline(events: DataFrame) -> DataFrame:
    """Numeric measurements over time with their status, ordered by subject,
    chart time and row id."""
    ev = distinct_events(events.where(F.col("chart_time").isNotNull() & F.col("value_num").isNotNull()))
    return (ev.select("subject_id", "hadm_id", "row_id", "item_id", "chart_time", "value_num",
                      status_label().alias("status"))
            .orderBy("subject_id", "chart_time", "row_id"))


def item_frequency(events: DataFrame) -> DataFrame:
    """Events per (subject, item)."""
    return (distinct_events(events).groupBy("subject_id", "item_id")
            .agg(F.count(F.lit(1)).alias("events")))


def length_of_stay(events: DataFrame) -> DataFrame:
    """``(hadm_id, subject_id, los_hours)``: last minus first chart time of every
    admission, in fractional hours.  Repeated rows cannot move a minimum or a
    maximum, so no de-duplication is needed."""
    stays = (events.where(F.col("chart_time").isNotNull())
             .groupBy("hadm_id")
             .agg(F.min("subject_id").alias("subject_id"),
                  F.min("chart_time").alias("first_time"), F.max("chart_time").alias("last_time")))
    return stays.select("hadm_id", "subject_id", hours_between("first_time", "last_time").alias("los_hours"))


def rice_bins(n: F.Column) -> F.Column:
    """Smallest integer ``k >= 2 * cbrt(n)``, i.e. with ``k^3 >= 8 n``, found in
    integer arithmetic so exact cubes are not pushed up by rounding."""
    c = F.ceil(F.lit(2.0) * F.cbrt(n.cast("double"))).cast("long")
    target = F.lit(8) * n.cast("long")
    down = c - 1
    return (F.when((down >= 1) & (down * down * down >= target), down)
            .when(c * c * c < target, c + 1)
            .otherwise(c)).cast("int")


def equal_width_histogram(values: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """Equal-width histogram with a Rice-rule bin count: ``(bin, lower, upper, count)``.

    Bins cover ``[lo + i w, lo + (i + 1) w)``; the last also holds the maximum; empty
    bins are kept; a constant column gives one bin ``[lo, hi]``.  The statistics are
    a one-row aggregate read through scalar subqueries, so values are binned in one
    pass without a join."""
    v = values.where(F.col(col).isNotNull()).select(F.col(col).alias("v"))
    stats = v.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    stats = stats.withColumn("k", F.when(F.col("hi") == F.col("lo"), F.lit(1))
                             .otherwise(rice_bins(F.col("n"))))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / F.col("k")).where(F.col("n") > 0)
    lo, w, k = (stats.select(c).scalar() for c in ("lo", "w", "k"))
    bin_of = F.when(w == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("v") - lo) / w), k - 1)).cast("int")
    counts = v.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias(count_name))
    bins = stats.select(F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin"), "lo", "hi", "w", "k")
    bins = bins.select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        F.when(F.col("w") == 0, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"))
    return (bins.join(counts, "bin", "left").fillna(0, [count_name])
            .select("bin", "lower", "upper", count_name))


def hourly_item_profile(events: DataFrame) -> DataFrame:
    """24 hour-of-day counts per (subject, item), zeros kept.  One aggregation
    builds all 24 counters, then a positional explode lays them out."""
    ev = distinct_events(events.where(F.col("chart_time").isNotNull()))
    hour = F.hour("chart_time")
    counters = F.array(*[F.sum(F.when(hour == h, 1).otherwise(0)).cast("bigint") for h in range(24)])
    profile = ev.groupBy("subject_id", "item_id").agg(counters.alias("c"))
    return profile.select("subject_id", "item_id", F.posexplode("c").alias("hour", "events")) \
        .withColumn("hour", F.col("hour").cast("int"))


def top_items_with_others(events: DataFrame, keep: int = 10) -> DataFrame:
    """Per subject, items whose total exceeds the ``keep + 1``-th largest total
    (or 1) keep their own row; the rest fold into 'Others', which is always present."""
    ev = distinct_events(events.where(F.col("chart_time").isNotNull()))
    totals = ev.groupBy("subject_id", "item_id").agg(F.count(F.lit(1)).alias("total"))
    w = (Window.partitionBy("subject_id").orderBy(F.col("total").desc())
         .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    cut = F.greatest(F.coalesce(F.nth_value("total", keep + 1).over(w), F.lit(1)), F.lit(1))
    label = F.when(F.col("total") > F.col("cut"), F.col("item_id").cast("string")).otherwise(F.lit("Others"))
    labeled = totals.withColumn("cut", cut).select(
        "subject_id", F.explode(F.array(
            F.struct(label.alias("item"), F.col("total").alias("events")),
            F.struct(F.lit("Others").alias("item"), F.lit(0).cast("bigint").alias("events")))).alias("x"))
    return (labeled.groupBy("subject_id", F.col("x.item").alias("item"))
            .agg(F.sum("x.events").cast("bigint").alias("events")))


def caregiver_item_quantity(events: DataFrame) -> DataFrame:
    """Per event with a numeric value: ``b = max(1, round((max - min) / 6))`` over the
    subject's values and ``quantity = b * round(value / b)``, halves away from zero."""
    ev = distinct_events(events.where(F.col("value_num").isNotNull()))
    steps = (ev.groupBy("subject_id").agg(F.min("value_num").alias("lo"), F.max("value_num").alias("hi"))
             .select("subject_id", F.greatest(F.round((F.col("hi") - F.col("lo")) / 6.0), F.lit(1.0)).alias("b")))
    quantity = (F.col("b") * F.round(F.col("value_num") / F.col("b"))).cast("bigint")
    return ev.join(steps, "subject_id").select("row_id", "subject_id", "cg_id", "item_id",
                                               quantity.alias("quantity"))


def admission_summary(events: DataFrame) -> DataFrame:
    """Span, length of stay, event and item counts and caregiver coverage per admission."""
    ev = distinct_events(events)
    agg = ev.groupBy("hadm_id").agg(
        F.min("subject_id").alias("subject_id"),
        F.min("chart_time").alias("first_time"), F.max("chart_time").alias("last_time"),
        F.count(F.lit(1)).alias("events"), F.count_distinct("item_id").alias("items"),
        F.min(F.col("cg_id").isNotNull().cast("int")).alias("coverage"))
    return (agg.where(F.col("first_time").isNotNull())
            .select("hadm_id", "subject_id", "first_time", "last_time",
                    hours_between("first_time", "last_time").alias("los_hours"),
                    "events", "items", F.col("coverage").cast("int").alias("coverage")))


def approx_quantiles(values: DataFrame, col: str, quantiles: list[float], accuracy: int = 10000) -> DataFrame:
    """``(quantile, value)`` from one ``percentile_approx`` pass (rank error about
    n / accuracy); sketches merge across tasks, nothing is sorted globally."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = values.agg(F.percentile_approx(col, qs, accuracy).alias("v"))
    return est.select(F.explode(F.arrays_zip(qs.alias("quantile"), F.col("v").alias(col))).alias("z")) \
        .select(F.col("z.quantile").alias("quantile"), F.col(f"z.{col}").alias(col))
