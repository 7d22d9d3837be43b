"""Column expressions shared by the operators."""

from gamepulse.functions.calendar import (MONTH_NAMES, day_text, epoch_micros, month_name,
                                          month_text,
                                          utc_date, week_text)
from gamepulse.functions.hashing import unit_hash

__all__ = ["MONTH_NAMES", "day_text", "epoch_micros", "month_name", "month_text", "utc_date", "week_text",
           "unit_hash"]
