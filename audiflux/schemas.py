"""Declared schemas of the entities the jobs read and write.

Every field is nullable: file and topic sources cannot promise non-null
values, and binding rows to a non-null schema would fail on the first
dirty row.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

IDS = ArrayType(StringType(), containsNull=True)

# A segment export row: the segment id and the visitors it holds.
SEGMENT = StructType([
    StructField("id", StringType(), True),
    StructField("visitorIds", IDS, True),
])

# A segment snapshot with its event time.
TIMED_SEGMENT = StructType(list(SEGMENT.fields) + [StructField("timestamp", TimestampType(), True)])

# A timed snapshot with the time its file arrived.
TIMED_ARRIVAL = StructType(list(TIMED_SEGMENT.fields) + [StructField("arrived_at", TimestampType(), True)])

# One visitor's membership of one segment; `id` is the visitor.
MEMBERSHIP = StructType([
    StructField("id", StringType(), True),
    StructField("segmentId", StringType(), True),
])

# A visitor and the segments holding it.
VISITOR = StructType([
    StructField("id", StringType(), True),
    StructField("segmentIds", IDS, True),
])

# A visitor who entered or left a segment with the snapshot of that time.
MEMBERSHIP_CHANGE = StructType([
    StructField("id", StringType(), True),
    StructField("visitorId", StringType(), True),
    StructField("timestamp", TimestampType(), True),
    StructField("change", StringType(), True),
])

# The columns a message topic source yields.
RAW_MESSAGE = StructType([
    StructField("key", BinaryType(), True),
    StructField("value", BinaryType(), True),
    StructField("topic", StringType(), True),
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("timestamp", TimestampType(), True),
    StructField("timestampType", IntegerType(), True),
])

# A decoded message as archived and published.
MESSAGE = StructType([
    StructField("key", StringType(), True),
    StructField("value", StringType(), True),
])

RECORD_BODY = StructType([
    StructField("header", StringType(), True),
    StructField("footers", IDS, True),
])

# The JSON record carried in a message value.
RECORD = StructType([
    StructField("id", StringType(), True),
    StructField("body", RECORD_BODY, True),
])

# A named object to store and its content.
OBJECT = StructType([
    StructField("key", StringType(), True),
    StructField("value", StringType(), True),
])
