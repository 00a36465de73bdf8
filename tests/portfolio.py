"""A small hand-built portfolio with known answers.

All names, e-mails and amounts are made up for the tests. Every client signed
up on 2022-01-01; client 4 was denied on 2023-06-01; clients 1-6 have a
contact row and client 7 has none; client 5 has no loans.
"""

from __future__ import annotations

import datetime as dt

from loanlens.schemas import BORROWERS, LOANS, USER_DETAILS

AS_OF = dt.datetime(2024, 1, 25)


def d(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


SIGNUP = d("2022-01-01")

CLIENTS = [
    (1, SIGNUP, "approved", 1, 5000, 20, None, None),
    (2, SIGNUP, "approved", 1, 2000, 30, None, None),
    (3, SIGNUP, "approved", 2, 3000, 70, None, None),
    (4, SIGNUP, "denied", 2, 1000, 90, "risk_review", d("2023-06-01")),
    (5, SIGNUP, "approved", 3, 1000, 20, None, None),
    (6, SIGNUP, "approved", None, 1000, 30, None, None),
    (7, SIGNUP, "approved", 3, 1000, 20, None, None),
]

LOAN_ROWS = [
    (1, 101, d("2022-12-01"), d("2023-03-01"), d("2022-12-02 23:00"), "paid", 1000.0, 45.38, 1100.0, 1100.0),
    (1, 102, d("2023-01-10"), d("2023-04-10"), d("2023-01-12 23:00"), "paid", 2000.0, 90.76, 2200.0, 2200.0),
    (2, 103, d("2023-01-15"), d("2023-04-15"), d("2023-02-14"), "paid", 1000.0, 45.38, 1120.0, 1120.0),
    (3, 104, d("2023-01-20"), d("2023-04-20"), None, "default", 2000.0, 90.76, 2400.0, 400.0),
    (4, 105, d("2023-07-01"), d("2023-09-29"), None, "default", 1500.0, 68.07, 1900.0, 0.0),
    (2, 106, d("2023-11-02"), d("2024-01-31"), None, "ongoing", 500.0, 22.69, 560.0, 100.0),
    (3, 107, d("2023-11-16"), d("2024-02-14"), d("2024-01-20"), "paid", 1000.0, 45.38, 1200.0, 1200.0),
    (1, 108, d("2024-01-20 12:00"), d("2024-04-19 12:00"), None, "ongoing", 3000.0, 136.14, 3300.0, 0.0),
    (6, 109, d("2023-10-27"), d("2024-01-25"), None, "ongoing", 1000.0, 45.38, 1120.0, 0.0),
    (6, 110, d("2023-12-01"), d("2024-02-29"), None, "ongoing", 500.0, 22.69, 560.0, 0.0),
    (7, 111, d("2024-01-05"), d("2024-04-04"), None, "ongoing", 500.0, 22.69, 550.0, 0.0),
]

CONTACTS = [(i, f"Client {i}", f"c{i}@example.com", None, None) for i in range(1, 7)]


def frames(spark, clients=None, loans=None, contacts=None):
    return (
        spark.createDataFrame(CLIENTS if clients is None else clients, BORROWERS),
        spark.createDataFrame(LOAN_ROWS if loans is None else loans, LOANS),
        spark.createDataFrame(CONTACTS if contacts is None else contacts, USER_DETAILS),
    )
