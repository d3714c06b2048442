"""Schemas of the stored tables and of the documents the jobs exchange."""

from __future__ import annotations

from pyspark.sql import types as T

CRM_COLUMNS = ["id", "name", "email", "age", "gender", "country", "address", "phone"]
CRM_TEXT_COLUMNS = ["name", "email", "gender", "country", "address", "phone"]

CRM = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("phone", T.StringType()),
])

SIGNAL_COLUMNS = ["user_id", "prosthesis_type", "muscle_group", "signal_frequency",
                  "signal_duration", "signal_amplitude", "signal_time"]
SIGNAL_METRICS = ["signal_frequency", "signal_duration", "signal_amplitude"]


SIGNALS = T.StructType([
    T.StructField("id", T.LongType(), nullable=False),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("prosthesis_type", T.StringType()),
    T.StructField("muscle_group", T.StringType()),
    T.StructField("signal_frequency", T.IntegerType()),
    T.StructField("signal_duration", T.IntegerType()),
    T.StructField("signal_amplitude", T.DecimalType(10, 4)),
    T.StructField("signal_time", T.TimestampNTZType()),
])

MART_KEYS = ["user_id", "prosthesis_type", "muscle_group"]
MART_COLUMNS = ["user_id", "user_name", "email", "prosthesis_type", "muscle_group",
                "avg_signal_frequency", "avg_signal_duration", "avg_signal_amplitude",
                "last_signal_time"]

MART_HISTORY = T.StructType([
    T.StructField("id", T.LongType(), nullable=False),
    T.StructField("user_id", T.IntegerType(), nullable=False),
    T.StructField("user_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("prosthesis_type", T.StringType()),
    T.StructField("muscle_group", T.StringType()),
    T.StructField("avg_signal_frequency", T.DecimalType(10, 4)),
    T.StructField("avg_signal_duration", T.DecimalType(10, 4)),
    T.StructField("avg_signal_amplitude", T.DecimalType(10, 4)),
    T.StructField("last_signal_time", T.TimestampNTZType()),
    T.StructField("run_date", T.DateType()),
])

# Files that a load refused, by the date of the run.
REJECTED_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("problems", T.LongType()),
    T.StructField("run_date", T.DateType()),
])

# One element of a stored report document.
REPORT_ROW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("prosthesis_type", T.StringType()),
    T.StructField("muscle_group", T.StringType()),
    T.StructField("avg_signal_frequency", T.DoubleType()),
    T.StructField("avg_signal_duration", T.DoubleType()),
    T.StructField("avg_signal_amplitude", T.DoubleType()),
    T.StructField("last_signal_time", T.StringType()),
])
REPORT_DOCUMENT = T.ArrayType(REPORT_ROW)

# A flattened CRM change: the row plus operation, time and delete marker.
CHANGE_PAYLOAD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("__op", T.StringType()),
    T.StructField("__ts_ms", T.LongType()),
    T.StructField("__deleted", T.StringType()),
])

# A change event before flattening. Its rows hold wide integers, so that one
# number beyond 32 bits does not void the whole row.
_ENVELOPE_ROW = T.StructType([f for f in CHANGE_PAYLOAD.fields if f.name in CRM_COLUMNS])
CHANGE_ENVELOPE = T.StructType([
    T.StructField("before", _ENVELOPE_ROW),
    T.StructField("after", _ENVELOPE_ROW),
    T.StructField("source", T.StructType([T.StructField("schema", T.StringType()),
                                          T.StructField("table", T.StringType())])),
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])
