"""Declared schemas for every known record layout."""

from pyspark.sql import types as T

# Packet capture export: 17 positional columns; msec holds microseconds within the second.
PACKETS = T.StructType([
    T.StructField("time", T.LongType()),
    T.StructField("msec", T.IntegerType()),
    T.StructField("pack_size", T.IntegerType()),
    T.StructField("smac", T.StringType()),
    T.StructField("dmac", T.StringType()),
    T.StructField("sip", T.StringType()),
    T.StructField("dip", T.StringType()),
    T.StructField("sport", T.IntegerType()),
    T.StructField("dport", T.IntegerType()),
    T.StructField("trans_protocol", T.IntegerType()),
    T.StructField("syn", T.IntegerType()),
    T.StructField("ack", T.IntegerType()),
    T.StructField("payload_len", T.IntegerType()),
    T.StructField("app_protocol", T.IntegerType()),
    T.StructField("http_host", T.StringType()),
    T.StructField("http_method", T.StringType()),
    T.StructField("http_uri", T.StringType()),
])

# Message-bus record as delivered by a stream source.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

# Device telemetry upload body.
TELEMETRY_BODY = T.StructType([
    T.StructField("type", T.IntegerType()),
    T.StructField("mac", T.StringType()),
    T.StructField("pid", T.StringType()),
    T.StructField("tt", T.LongType()),
    T.StructField("st", T.LongType()),
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("p", T.IntegerType()),
        T.StructField("h", T.ArrayType(T.LongType())),
        T.StructField("d", T.ArrayType(T.ArrayType(T.LongType()))),
    ]))),
])

VIEWERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("zip", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("ts", T.LongType()),
])

PURCHASES = T.StructType([
    T.StructField("user_name", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

# Parsed flow summary line.
FLOW_FIELDS = ["mac", "src_ip", "dest_ip", "src_port", "dest_port", "package_num",
               "bytes", "types", "direction", "time"]
