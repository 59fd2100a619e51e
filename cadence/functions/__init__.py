"""Column expressions: time conversions and calendar parts, lenient casts."""

from cadence.functions.convert import (blank_to_null, scientific_to_long, text_to,
                                       text_to_double, text_to_int)
from cadence.functions.time import (calendar_parts, dated_log_key, epoch_ms_to_second,
                                    epoch_ms_to_timestamp, file_date, floor_div, utc_date,
                                    utc_hour, weekday_monday0, weekday_sunday0)

__all__ = [
    "blank_to_null", "scientific_to_long", "text_to", "text_to_double", "text_to_int",
    "calendar_parts", "dated_log_key", "epoch_ms_to_second", "epoch_ms_to_timestamp",
    "file_date", "floor_div", "utc_date", "utc_hour", "weekday_monday0", "weekday_sunday0",
]
