"""Declared schemas of the raw tables, so scans never infer types."""

from pyspark.sql import types as T

MOVIE_CATALOG = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampNTZType()),
])

MOVIE_TAGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("tagged_at", T.TimestampNTZType()),
])

FOLLOWS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("follows_id", T.LongType()),
])

#: The fifteen positional chart-event fields, in source order.
CHART_EVENTS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("hadm_id", T.LongType()),
    T.StructField("icustay_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("chart_time", T.TimestampNTZType()),
    T.StructField("store_time", T.TimestampNTZType()),
    T.StructField("cg_id", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("value_num", T.DoubleType()),
    T.StructField("value_uom", T.StringType()),
    T.StructField("warning", T.IntegerType()),
    T.StructField("error", T.IntegerType()),
    T.StructField("result_status", T.StringType()),
    T.StructField("stopped", T.StringType()),
])

#: Chart events after ingestion: flags become booleans.
CLEAN_CHART_EVENTS = T.StructType(
    [f for f in CHART_EVENTS.fields if f.name not in ("warning", "error", "result_status", "stopped")]
    + [T.StructField("is_warning", T.BooleanType()), T.StructField("is_error", T.BooleanType()),
       T.StructField("result_status", T.StringType()), T.StructField("stopped", T.StringType())]
)

ATOMS = T.StructType([
    T.StructField("molecule_id", T.LongType()),
    T.StructField("atom_no", T.IntegerType()),
    T.StructField("element", T.StringType()),
    T.StructField("charge", T.IntegerType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

SCHEMAS = {
    "movie_catalog": MOVIE_CATALOG,
    "ratings": RATINGS,
    "movie_tags": MOVIE_TAGS,
    "follows": FOLLOWS,
    "chart_events": CHART_EVENTS,
    "atoms": ATOMS,
    "documents": DOCUMENTS,
}
