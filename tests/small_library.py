"""A synthetic five-loan dataset whose expected mart output was calculated by hand."""

from datetime import datetime
from pathlib import Path

from tests.tables import add_files

RUN_TIME = datetime(2024, 3, 20, 12)

BOOKS = [
    ("B00001", "Alpha", "Ann", "1", "Fiction", "2020-01-01", 1),
    ("B00002", "Alpha", "Bo", "2", "Science", "2020-01-01", 1),
    ("B00003", "Gamma", "Cy", "3", None, "2020-01-01", 1),
    ("B00004", "Delta", "Di", "4", "Art", "2020-01-01", 1),
]

# On the run date, the first patron has been a member for 180 days and the second for 179.
PATRONS = [
    ("P00001", "Eve", None, None, None, "2023-09-22"),
    ("P00002", "Flo", None, None, None, "2023-09-23"),
    ("P00003", "Gus", None, None, None, "2020-01-01"),
]

LOANS = [
    (
        "L999998",
        "B00002",
        "P00002",
        "2024-02-03 10:00:00",
        "2024-02-10",
        "2024-02-10",
        "Returned",
    ),
    (
        "L999999",
        "B00001",
        "P00001",
        "2024-02-05 00:00:00",
        "2024-02-12",
        "2024-02-15",
        "Returned",
    ),
    (
        "L1000000",
        "B00001",
        "P00002",
        "2024-02-29 09:00:00",
        "2024-03-07",
        None,
        "Overdue",
    ),
    (
        "L1000001",
        "B00003",
        "P00001",
        "2024-03-10 15:00:00",
        "2024-03-17",
        "2024-03-10",
        "Returned",
    ),
    (
        "L1000002",
        "B00002",
        "P00001",
        "2024-03-13 18:00:00",
        "2024-03-20",
        None,
        "On Loan",
    ),
]


def write_small_library(input_dir: Path, **overrides: list[tuple]) -> str:
    """Write the books, patrons and loans tables, with optional row overrides by table name."""
    return add_files(
        input_dir, **{"books": BOOKS, "patrons": PATRONS, "loans": LOANS, **overrides}
    )


def loan(
    loan_id: str, book="B1", patron="P1", lent="2025-01-06 10:00:00", back=None
) -> tuple:
    """Build a raw loan row with defaults for unspecified fields."""
    return (
        loan_id,
        book,
        patron,
        lent,
        "2025-02-01",
        back,
        "Returned" if back else "On Loan",
    )


def patron(
    patron_id: str, name: str, address: str | None = None, phone: str | None = None
) -> tuple:
    """Build a raw patron row with defaults for unspecified fields."""
    return (patron_id, name, address, None, phone, "2020-01-01")


def change(
    change_id: int, operation: str, event_time: str, row: tuple, arrival_time: str = ""
) -> tuple:
    """Build a CDC event for ``row``. ``arrival_time`` defaults to ``event_time``."""
    timestamps = (
        datetime.fromisoformat(timestamp)
        for timestamp in (event_time, arrival_time or event_time)
    )
    return (change_id, operation, *timestamps, *row)
