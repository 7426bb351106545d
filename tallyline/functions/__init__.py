"""Column expressions: money, dates and names."""

from tallyline.functions.dates import cutoff_columns, day_start, iso_day, iso_week_monday
from tallyline.functions.money import (
    MONEY,
    avg_cents,
    cents_to_double,
    half_away_div,
    money_cents,
    parse_money,
)
from tallyline.functions.names import (
    ColumnNameCollision,
    is_blank,
    normalize_name,
    normalize_name_column,
    normalized_names,
)

__all__ = [
    "MONEY",
    "ColumnNameCollision",
    "avg_cents",
    "cents_to_double",
    "cutoff_columns",
    "day_start",
    "half_away_div",
    "is_blank",
    "iso_day",
    "iso_week_monday",
    "money_cents",
    "normalize_name",
    "normalize_name_column",
    "normalized_names",
    "parse_money",
]
