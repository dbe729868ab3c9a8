"""Weather schemas: a train and a test series of four variables per station, as daily files or a feed of readings."""

from datetime import date

from pyspark.sql.types import DateType, DoubleType, StructField, StructType

from lacuna.operators.timeseries import SeriesLayout

VARIABLES = ["meantemp", "humidity", "wind_speed", "meanpressure"]
SIGNAL = "wind_speed"
SPLITS = ["train", "test"]

# Inclusive date range for the zoomed views.
ZOOM_START = date(2015, 4, 1)
ZOOM_END = date(2015, 6, 30)

DAY_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        *(StructField(name, DoubleType()) for name in VARIABLES),
    ]
)

DAILY_FILES_LAYOUT = SeriesLayout(
    keys=("station_id", "split"), time="date", tie_break=("line_no",)
)
FILE_PAIR_LAYOUT = SeriesLayout(keys=("split",), time="line_no")
FEED_LAYOUT = SeriesLayout(
    keys=("station_id", "split"), time="observed_at", tie_break=("reading_id",)
)

# Deduplication keeps the latest record per station and timestamp, ordered by these columns.
ARRIVAL_ORDER = ["received_at", "reading_id"]
