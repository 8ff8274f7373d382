"""Column names, schemas and defaults shared by every job.

A raw sensor log line carries thirteen doubles in a fixed order; labelled
logs add three orientation angles and a label; cleaning derives scaled axes,
magnitudes and step distance.  Keeping the names here lets every operator take
column lists as parameters while defaulting to the recorder's layout.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine motion axes: g-force, linear acceleration and gyroscope, x/y/z each.
AXES = ("gFx", "gFy", "gFz", "ax", "ay", "az", "wx", "wy", "wz")
GFORCE_AXES = ("gFx", "gFy", "gFz")
ACCEL_AXES = ("ax", "ay", "az")
GYRO_AXES = ("wx", "wy", "wz")

# Field order of a raw sensor log line (bound by position).
RAW_FIELDS = ("time",) + AXES + ("Latitude", "Longitude", "Speed")

# Field order of a labelled log file header (bound by name).
LABELLED_FIELDS = ("time",) + AXES + ("Azimuth", "Pitch", "Roll", "Latitude", "Longitude", "Speed")
LABELLED_HEADER = ("time",) + AXES + ("Azimuth", "Pitch", "Roll", "Latitude", "Longitude", "Speed (m/s)", "label")

# Per-sample classifier inputs: every labelled double except time.
SAMPLE_FEATURES = LABELLED_FIELDS[1:]

# Activity vocabulary and the fixed integer codes used by sequence models.
ACTIVITIES = ("run", "skate", "walk")
ACTIVITY_CODES = {"walk": 0, "run": 1, "skate": 2}

# Window feature columns in export order.
WINDOW_MEANS = tuple(f"avg_{a}" for a in AXES) + (
    "avg_Speed",
    "avg_gF_mag",
    "avg_a_mag",
    "avg_w_mag",
    "avg_distance",
)
FEATURE_FILE_COLUMNS = ("filename",) + WINDOW_MEANS + ("activity",)

SMOOTHED = tuple(f"{a}_smoothed" for a in AXES)

# Sequence channels, channel-major: rebased time, sampling interval, the nine
# smoothed axes and speed.
SEQUENCE_CHANNELS = ("time", "sampling_interval") + SMOOTHED + ("Speed",)

# Defaults of the cleaning chain.
WINDOW_SECONDS = 60.0
GAP_SECONDS = 1.0
MAX_INTERVAL = 0.9
# Length of the time buckets that split one recording's ordered scan into
# bounded tasks; independent of the results.
BUCKET_SECONDS = 300.0
SEQUENCE_LENGTH = 512


def raw_schema() -> T.StructType:
    """Thirteen nullable doubles of a raw log line, in file order."""
    return T.StructType([T.StructField(c, T.DoubleType()) for c in RAW_FIELDS])


def labelled_schema() -> T.StructType:
    """Header-named schema of a labelled log file."""
    fields = [T.StructField(c, T.DoubleType()) for c in LABELLED_HEADER[:-1]]
    fields.append(T.StructField("label", T.StringType()))
    return T.StructType(fields)


def feature_file_schema() -> T.StructType:
    """The 16-column layout of an exported window feature file."""
    fields = [T.StructField("filename", T.StringType())]
    fields += [T.StructField(c, T.DoubleType()) for c in WINDOW_MEANS]
    fields.append(T.StructField("activity", T.StringType()))
    return T.StructType(fields)


CLEAN_COLUMNS = (
    ("seq", T.LongType()),
    ("time", T.DoubleType()),
    *((a, T.DoubleType()) for a in AXES),
    ("Latitude", T.DoubleType()),
    ("Longitude", T.DoubleType()),
    ("Speed", T.DoubleType()),
    ("activity", T.StringType()),
    ("sampling_interval", T.DoubleType()),
    ("window", T.LongType()),
    ("gF_magnitude", T.DoubleType()),
    *((s, T.DoubleType()) for s in SMOOTHED),
    ("gF_mag", T.DoubleType()),
    ("a_mag", T.DoubleType()),
    ("w_mag", T.DoubleType()),
    ("distance", T.DoubleType()),
)


def clean_file_schema() -> T.StructType:
    """Declared schema of clean samples stored as JSON lines, keyed by filename."""
    fields = [T.StructField("filename", T.StringType())]
    fields += [T.StructField(n, t) for n, t in CLEAN_COLUMNS]
    return T.StructType(fields)
