"""Column names, allowed values and schemas for the three layouts of the readings table."""

ROW_ID = "row_id"
SIGNAL = "value_a"
CATEGORY = "category_a"

MEASURES = ("value_a", "value_b", "value_c", "value_d", "value_e")
SUMMARY_MEASURES = MEASURES[:3]

# Feature columns used to impute a missing flag.
FLAG_FEATURES = (*SUMMARY_MEASURES, "priority")

# Sentinel for a missing measurement in ``value_d``.
MISSING_READING_SENTINEL = -999.0

# Documented values of each categorical column.
CATEGORY_VALUES = {
    "category_a": ("A", "B", "C", "D", "E"),
    "category_b": ("low", "medium", "high"),
    "category_c": ("region_1", "region_2", "region_3", "region_4", "region_5"),
    "status": ("active", "inactive", "pending"),
}

# Documented (min, max) of each integer column, inclusive.
INTEGER_BOUNDS = {"quantity": (1, 99), "score": (0, 999), "priority": (1, 9)}

WIDE_TYPES = {
    **dict.fromkeys(MEASURES, "double"),
    **dict.fromkeys(CATEGORY_VALUES, "string"),
    **dict.fromkeys(INTEGER_BOUNDS, "bigint"),
    "is_flagged": "string",
    "date_str": "string",
}

_NARROW_TYPES = {
    **dict.fromkeys(MEASURES, "float"),
    **dict.fromkeys(CATEGORY_VALUES, "string"),
    "quantity": "tinyint",
    "score": "smallint",
    "priority": "tinyint",
    "is_flagged": "boolean",
}
COMPACT_TYPES = {**_NARROW_TYPES, "date_ts": "timestamp_ntz"}
PARTITIONED_TYPES = {**_NARROW_TYPES, "quantity": "smallint"}

# Compact types keyed by wide-layout column name. CSV exports use the wide-layout names.
WIDE_TO_COMPACT_TYPES = {**_NARROW_TYPES, "date_str": "timestamp_ntz"}

# The CSV export header, and all columns allowed in an uploaded file.
EXPORT_HEADER = tuple(WIDE_TYPES)
UPLOAD_COLUMNS = (*EXPORT_HEADER, "remark", "meter_total")

# Sort key for the versions of a reading in the feed, oldest first.
FEED_VERSION_COLUMNS = ("sent_at", "delivery_id")
