"""Column expressions shared by the jobs; all are built-in Spark functions."""

from skyfact.functions.expressions import (
    cancellation_reason,
    clock_hour,
    delay_category,
    is_missing,
    iso_weekday,
    month_index_from_file,
    parse_flight_date,
    round_ratio,
    row_mean,
    season,
    sum_or_zero,
    valid_hhmm,
)
