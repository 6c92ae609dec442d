from pyspark.sql import types as T

RAW_SCHEMA = T.StructType([
    T.StructField("los_pick_id", T.LongType()), T.StructField("los_order_id", T.LongType()),
    T.StructField("art_id", T.LongType()), T.StructField("to_pick", T.DoubleType()),
    T.StructField("weight", T.DoubleType()), T.StructField("volume", T.DoubleType()),
    T.StructField("tour_id", T.LongType()), T.StructField("box_position_on_cart", T.DoubleType()),
    T.StructField("box_type", T.StringType()), T.StructField("pick_start_date", T.StringType()),
    T.StructField("pick_end_date", T.StringType()), T.StructField("unnamed_11", T.StringType()),
    T.StructField("source_file", T.StringType()), T.StructField("exported_at", T.TimestampNTZType()),
])


def raw_row(pick, start, end, order=1, art=10, tour=100, box="ROT", qty=1.0, weight=0.5, volume=100.0, slot=1.0,
            source="export/a/f1.csv", exported=None):
    import datetime as dt
    exported = exported or dt.datetime(2020, 6, 1)
    return (pick, order, art, qty, weight, volume, tour, slot, box, start, end, None, source, exported)
