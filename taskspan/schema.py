"""Column names and schemas of the pick tables."""

from __future__ import annotations

from pyspark.sql import types as T

PICK_ID = "los_pick_id"
ORDER_ID = "los_order_id"
ARTICLE_ID = "art_id"
TOUR_ID = "tour_id"
QUANTITY = "to_pick"
WEIGHT = "weight"
VOLUME = "volume"
SLOT = "box_position_on_cart"
BOX_TYPE = "box_type"
START = "pick_start_date"
END = "pick_end_date"
DIFF = "pick_diff"
DIFF_MICROS = "pick_diff_microseconds"
TARGET = "pick_diff_seconds"
SOURCE_FILE = "source_file"
EXPORTED_AT = "exported_at"
UNNAMED = "unnamed_11"

ORDER_COUNT = "pick_amount_in_order"
ARTICLE_COUNT = "art_amount"
TOUR_COUNT = "tour_amount"
PRODUCT = "volume_weight_product"

# The pick record as exported, in export order (stamps still text).
RAW_FIELDS = [
    (PICK_ID, T.LongType()),
    (ORDER_ID, T.LongType()),
    (ARTICLE_ID, T.LongType()),
    (QUANTITY, T.DoubleType()),
    (WEIGHT, T.DoubleType()),
    (VOLUME, T.DoubleType()),
    (TOUR_ID, T.LongType()),
    (SLOT, T.DoubleType()),
    (BOX_TYPE, T.StringType()),
    (START, T.StringType()),
    (END, T.StringType()),
]
RAW_COLUMNS = [name for name, _ in RAW_FIELDS]
NUMERIC_RAW = [name for name, t in RAW_FIELDS if not isinstance(t, T.StringType)]
ID_COLUMNS = [PICK_ID, ORDER_ID, ARTICLE_ID, TOUR_ID]

PICK_COLUMNS = RAW_COLUMNS[:9]

CLEAN_COLUMNS = PICK_COLUMNS + [START, END, DIFF, DIFF_MICROS, TARGET]

CLEAN_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in RAW_FIELDS[:9]]
    + [
        T.StructField(START, T.TimestampNTZType()),
        T.StructField(END, T.TimestampNTZType()),
        T.StructField(DIFF, T.DayTimeIntervalType(T.DayTimeIntervalType.DAY, T.DayTimeIntervalType.SECOND)),
        T.StructField(DIFF_MICROS, T.LongType()),
        T.StructField(TARGET, T.DoubleType()),
        T.StructField(SOURCE_FILE, T.StringType()),
        T.StructField(EXPORTED_AT, T.TimestampNTZType()),
    ]
)
CLEAN_LOG_COLUMNS = CLEAN_COLUMNS + [SOURCE_FILE, EXPORTED_AT]
ENRICHED_COLUMNS = CLEAN_COLUMNS + [ORDER_COUNT, ARTICLE_COUNT, TOUR_COUNT, PRODUCT, SOURCE_FILE, EXPORTED_AT]

DAY_MICROS = 86_400_000_000
