"""Declared schemas and column orders shared by the jobs.

Nothing here is inferred at run time: every table the engine reads or writes has a
fixed StructType so that a changed upstream file shows up as a rejected file or an
analysis error instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Waveform messages: one row per exported burst of samples of one monitor channel.
MESSAGE_COLUMNS = [
    "file",
    "wave_label",
    "wave_id",
    "channel_id",
    "csn",
    "point_of_care",
    "room_bed",
    "bed",
    "facility",
    "device_attributes",
    "neuron_time",
    "measurement_time",
    "data_type",
    "data",
]

MESSAGE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in MESSAGE_COLUMNS[:10]]
    + [
        T.StructField("neuron_time", T.TimestampNTZType()),
        T.StructField("measurement_time", T.TimestampNTZType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("data", T.StringType()),
    ]
)

# Column names used inside one exported Parquet file, in the exporter's spelling,
# paired with the engine's names.
EXPORT_COLUMNS = {
    "WaveLabel": "wave_label",
    "WaveID": "wave_id",
    "ChannelID": "channel_id",
    "CSN": "csn",
    "PointOfCare": "point_of_care",
    "RoomBed": "room_bed",
    "Bed": "bed",
    "Facility": "facility",
    "DeviceAttributes": "device_attributes",
    "NeuronTime": "neuron_time",
    "MeasurementTime": "measurement_time",
    "DataType": "data_type",
    "Data": "data",
}

EXPORT_SCHEMA = T.StructType(
    [T.StructField(src, MESSAGE_SCHEMA[dst].dataType) for src, dst in EXPORT_COLUMNS.items()]
)

# The export catalogue: one row per (file, label) with the exporter's row count.
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("file", T.StringType()),
    ]
)

# The per-(file, label) summary, in output order.
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("csns", T.ArrayType(T.StringType())),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("qualified_us", T.LongType()),
        T.StructField("device_attributes", T.ArrayType(T.StringType())),
        T.StructField("wave_label", T.StringType()),
        T.StructField("wave_ids", T.ArrayType(T.StringType())),
        T.StructField("points_of_care", T.ArrayType(T.StringType())),
        T.StructField("facilities", T.ArrayType(T.StringType())),
        T.StructField("rooms", T.ArrayType(T.StringType())),
        T.StructField("beds", T.ArrayType(T.StringType())),
        T.StructField("channel_ids", T.ArrayType(T.IntegerType())),
        T.StructField("channel_means", T.ArrayType(T.DoubleType())),
        T.StructField("channel_medians", T.ArrayType(T.DoubleType())),
        T.StructField("channel_mins", T.ArrayType(T.DoubleType())),
        T.StructField("channel_maxs", T.ArrayType(T.DoubleType())),
        T.StructField("channel_rows", T.ArrayType(T.LongType())),
        T.StructField("verdict", T.StringType()),
        T.StructField("file", T.StringType()),
    ]
)
SUMMARY_COLUMNS = [f.name for f in SUMMARY_SCHEMA.fields]

# Stored scan results use the scanner's original column names; these map them to ours.
STORED_SUMMARY_NAMES = {
    "csn": "csns",
    "icp_time_us": "qualified_us",
    "device_attribute": "device_attributes",
    "wavelabel": "wave_label",
    "device_id": "wave_ids",
    "point_of_care": "points_of_care",
    "facility": "facilities",
    "room": "rooms",
    "bed": "beds",
    "include_exclude": "verdict",
}

# Column names of results stored by the scanner's first version, which kept qualified time as a
# duration: a count of microseconds.
ORIGINAL_SUMMARY_NAMES = {
    "csn": "csns",
    "start time": "start_time",
    "end time": "end_time",
    "icp time": "qualified_us",
    "device attribute": "device_attributes",
    "wavelabel": "wave_label",
    "device id": "wave_ids",
    "point of care": "points_of_care",
    "facility": "facilities",
    "room": "rooms",
    "bed": "beds",
    "channel ids": "channel_ids",
    "channel means": "channel_means",
    "channel medians": "channel_medians",
    "channel mins": "channel_mins",
    "channel maxs": "channel_maxs",
    "channel rows": "channel_rows",
    "include/exclude": "verdict",
}

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("detail", T.StringType()),
    ]
)

# Verdicts of the range check.
PASS = "pass"
FAIL = "mean_crit_unmet"

# Reject reason codes, alphabetical; a file with several reasons reports the first.
BAD_CHANNEL = "bad_channel"
BAD_SAMPLE = "bad_sample"
BAD_SCHEMA = "bad_schema"
BAD_TYPE = "bad_type"
MISSING_FILE = "missing_file"
MISSING_LABEL = "missing_label"
UNREADABLE = "unreadable"

# Defaults of the flagship scan.
DEFAULT_LABEL = "Unspecified Invasive Blood Pressure Waveform (P)"
DEFAULT_CUTOFF = "2025-05-01"
DEFAULT_OLD_PREFIX = "Z:"
DEFAULT_NEW_PREFIX = "/Volumes"
DEFAULT_LO = 0.0
DEFAULT_HI = 25.0
DEFAULT_WAVE_ID = "51920"
DEFAULT_CHANNEL_ID = "2"
