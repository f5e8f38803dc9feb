"""Column expressions shared by sources, operators and jobs."""
from rivulet.functions.time import (
    arrival_second,
    epoch_seconds,
    from_epoch_millis,
    micros_between,
    utc_date,
    wall_clock_as_utc,
)

__all__ = [
    "arrival_second",
    "epoch_seconds",
    "from_epoch_millis",
    "micros_between",
    "utc_date",
    "wall_clock_as_utc",
]
