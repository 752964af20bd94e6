"""Declared schemas of the message tables and feeds.

Jobs read with these schemas instead of inferring types: inference costs an
extra pass over the input and can disagree between files.
"""

from pyspark.sql import types as T

# The four priorities, rarest-first as the control room lists them.
PRIORITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")

# Message types in the order the class mix lists them.
MESSAGE_TYPES = ("CONTACT", "MEDICAL", "LOGISTICS", "INTEL", "ROUTINE")

LABELLED = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("unit_id", T.StringType()),
    T.StructField("gps_lat", T.DoubleType()),
    T.StructField("gps_lng", T.DoubleType()),
    T.StructField("message_text", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("message_type", T.StringType()),
])

# A message as it travels on the wire: the send time is text.
WIRE_MESSAGE = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("unit_id", T.StringType()),
    T.StructField("gps_lat", T.DoubleType()),
    T.StructField("gps_lng", T.DoubleType()),
    T.StructField("message_text", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("message_type", T.StringType()),
])

# The five fields the live scorer reads from a landed file.
LIVE_FIELDS = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("unit_id", T.StringType()),
    T.StructField("message_text", T.StringType()),
    T.StructField("gps_lat", T.DoubleType()),
    T.StructField("gps_lng", T.DoubleType()),
])

# The live fields plus the message key that identifies a row.
LIVE_FIELDS_WITH_ID = T.StructType([T.StructField("message_id", T.LongType())] + LIVE_FIELDS.fields)

LANDED = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
] + WIRE_MESSAGE.fields[1:])

RAW_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

UNITS = T.StructType([
    T.StructField("unit_id", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("task_group", T.StringType()),
    T.StructField("second_language", T.StringType()),
    T.StructField("base_lat", T.DoubleType()),
    T.StructField("base_lng", T.DoubleType()),
])

TEMPLATES = T.StructType([
    T.StructField("template_id", T.LongType()),
    T.StructField("priority", T.StringType()),
    T.StructField("message_type", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("template_text", T.StringType()),
])

CLASS_MIX = T.StructType([
    T.StructField("priority", T.StringType()),
    T.StructField("message_type", T.StringType()),
    T.StructField("priority_weight", T.DoubleType()),
    T.StructField("type_weight", T.DoubleType()),
])

ALERT_COLUMNS = ("timestamp", "unit_id", "predicted_priority", "message_text")

TABLE_SCHEMAS = {
    "training_messages": LABELLED,
    "stream_messages": LANDED,
    "inbound_json": RAW_LINES,
    "units": UNITS,
    "templates": TEMPLATES,
    "class_mix": CLASS_MIX,
}
