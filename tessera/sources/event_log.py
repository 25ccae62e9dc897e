"""Chart events from a text log: one event a line, its fifteen fields separated by commas.

A field may stand in double quotes and then hold commas, and a doubled quote for one quote.
Lines are judged one by one, so a log splits into as many tasks as it has blocks and a damaged
line, even one with an open quote, never reaches into the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.ingest import REQUIRED, ingest
from tessera.sources.schemas import CHART_EVENTS

#: A comma and the field after it: quoted up to the next comma or the end, or plain.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def typed(text: Column, kind: T.DataType) -> Column:
    """The value of a field, null if it is empty or doesn't fit its type."""
    if isinstance(kind, T.StringType):
        return text
    form = DECIMAL if isinstance(kind, T.DoubleType) else TIME if isinstance(kind, T.TimestampNTZType) else INTEGER
    value = F.when(text.rlike(form), text).try_cast(kind)
    return F.when(F.abs(value) < float("inf"), value) if isinstance(kind, T.DoubleType) else value


def parse_lines(log: DataFrame) -> DataFrame:
    """``log`` with the fifteen typed fields of its ``line`` and the first ``problem`` that keeps it from loading.

    Null lines, lines of blanks and header lines are left out.  Problems are ``fields`` (a quote stays
    open or the number of fields is wrong), ``missing`` (a required field is empty) and ``unreadable``
    (a field doesn't fit its type).  Blanks around numbers and times don't matter; an empty text is null.
    """
    parts = F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(FIELD), 1)
    log = log.where(F.trim("line") != "").withColumn("fields", parts)
    plain = F.transform("fields", lambda f: F.when(f.startswith('"') & f.endswith('"') & (F.length(f) > 1), F.replace(
        F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    log = log.withColumn("open", F.exists("fields", lambda f: f.startswith('"') & ~f.rlike(r'^"[^"]*+(?:""[^"]*+)*+"\z'))).withColumn(
        "fields", plain).where(F.get("fields", F.lit(0)) != CHART_EVENTS.fieldNames()[0])
    texts = {f.name: F.get("fields", F.lit(k)) for k, f in enumerate(CHART_EVENTS.fields)}
    texts = {f.name: texts[f.name] if isinstance(f.dataType, T.StringType) else F.trim(texts[f.name]) for f in CHART_EVENTS.fields}
    values = {f.name: typed(F.nullif(texts[f.name], F.lit("")), f.dataType) for f in CHART_EVENTS.fields}
    missing = [texts[k] == "" for k in REQUIRED]
    unreadable = [(texts[k] != "") & v.isNull() for k, v in values.items()]
    problem = F.when(F.col("open") | (F.size("fields") != len(values)), "fields").when(
        F.array_contains(F.array(*missing), True), "missing").when(F.array_contains(F.array(*unreadable), True), "unreadable")
    return log.withColumns(values | {"problem": problem}).drop("fields", "open")


def load_log(spark: SparkSession, log: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Write the events of ``log`` (line_no, line) to the clean event ``table``, each ``row_id`` once, and the
    lines that can't be loaded, with the reason, to ``quarantine``.  Returns the latter."""
    lines = parse_lines(log)
    lines.where(F.col("problem").isNotNull()).select("line_no", "line", "problem").write.mode("overwrite").parquet(quarantine)
    ingest(spark, lines.where(F.col("problem").isNull()).select(*CHART_EVENTS.fieldNames()), table, None)
    return spark.read.parquet(quarantine)
