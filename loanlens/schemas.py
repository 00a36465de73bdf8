"""Declared schemas, keys, text limits and domain constants of the lending tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BORROWERS = _schema(
    ("user_id", LongType()),
    ("created_at", TimestampNTZType()),
    ("status", StringType()),
    ("batch", IntegerType()),
    ("credit_limit", LongType()),
    ("interest_rate", IntegerType()),
    ("denied_reason", StringType()),
    ("denied_at", TimestampNTZType()),
)

LOANS = _schema(
    ("user_id", LongType()),
    ("loan_id", LongType()),
    ("created_at", TimestampNTZType()),
    ("due_at", TimestampNTZType()),
    ("paid_at", TimestampNTZType()),
    ("status", StringType()),
    ("loan_amount", DoubleType()),
    ("tax", DoubleType()),
    ("due_amount", DoubleType()),
    ("amount_paid", DoubleType()),
)

USER_DETAILS = _schema(
    ("user_id", LongType()),
    ("user_name", StringType()),
    ("user_email", StringType()),
    ("user_address", StringType()),
    ("phone_number", StringType()),
)

ADD_REQUESTS = _schema(
    ("request_seq", LongType()),
    ("user_id", LongType()),
    ("status", StringType()),
    ("batch", IntegerType()),
    ("credit_limit", DoubleType()),
    ("interest_rate", DoubleType()),
    ("denied_reason", StringType()),
)

UPDATE_REQUESTS = _schema(
    ("request_seq", LongType()),
    ("user_id", LongType()),
    ("status", StringType()),
    ("credit_limit", DoubleType()),
    ("interest_rate", DoubleType()),
    ("denied_reason", StringType()),
)

PAYMENTS = _schema(
    ("payment_id", LongType()),
    ("loan_id", LongType()),
    ("paid_at", TimestampNTZType()),
    ("amount", DoubleType()),
)

SCHEMAS: dict[str, StructType] = {
    "borrowers": BORROWERS,
    "loans": LOANS,
    "user_details": USER_DETAILS,
    "add_requests": ADD_REQUESTS,
    "update_requests": UPDATE_REQUESTS,
    "payments": PAYMENTS,
}

# Primary key of each stored table.
KEYS = {"borrowers": "user_id", "loans": "loan_id", "user_details": "user_id"}

# Columns the table definitions declare NOT NULL.
REQUIRED = {
    "borrowers": ["user_id", "created_at"],
    "loans": ["user_id", "loan_id"],
    "user_details": ["user_id"],
}

# Declared varchar lengths, in characters.
TEXT_LIMITS = {
    "borrowers": {"status": 20, "denied_reason": 200},
    "loans": {"status": 20},
    "user_details": {"user_name": 20, "user_email": 20, "user_address": 100, "phone_number": 10},
}

# Status values of clients and of loans.
CLIENT_STATUSES = ("approved", "denied")
LOAN_STATUSES = ("paid", "default", "ongoing")
KNOWN_STATUSES = {"borrowers": CLIENT_STATUSES, "loans": LOAN_STATUSES}

# Every loan runs 90 days; its tax is 3.8% plus 0.0082% a day for 90 days.
LOAN_TERM_DAYS = 90
TAX_RATE = 0.04538
AMOUNT_TOLERANCE = 0.01

# The moment the portfolio data is frozen at; jobs default to it.
DATA_AS_OF = "2024-01-25 00:00:00"
