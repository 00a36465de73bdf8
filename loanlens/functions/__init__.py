"""Column expressions shared by the operators."""

from loanlens.functions.exprs import (
    as_timestamp,
    floor_days,
    money,
    money_text,
    money_total,
    month_label,
    pct,
    r2,
    r2_exact,
    reminder_every_days,
    trunc_days,
)

__all__ = [
    "as_timestamp",
    "floor_days",
    "money",
    "money_text",
    "money_total",
    "month_label",
    "pct",
    "r2",
    "r2_exact",
    "reminder_every_days",
    "trunc_days",
]
