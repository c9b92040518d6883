"""Generate library tables that conform to their schemas but are full of edge cases.

All names, contact details and corrupted text are synthetic. Each large table is skewed: a single
book, patron or loan accounts for about a third of the rows.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.tables import add_files

BOOKS = 700
PATRONS = 300
LOANS = 9000
CHANGES = 8000

_TEXTS = [
    *[
        "",
        " ",
        "NA",
        "null",
        "007",
        "#1",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash\\",
        '\\"',
        "...",
    ],
    *[
        "\ttabbed\u00a0",
        "two\nlines",
        "dos\r\nline",
        "cr\r",
        "\u3000wide\u2003 gap.",
        "x" * 5000,
    ],
    *[
        "Éa",
        "E\u0301a",
        "éa",
        "📘 tale",
        "📗 tale",
        "\uffee",
        "ΟΔΟΣ",
        "οδος",
        "İz",
        "iz",
        "a",
        "ab",
    ],
]
_GENRES = ["Fiction", "Fiction", "Art", "Science", "Science ", "fiction", "", None]
_BAD_DATES = [
    *[
        "",
        " 2024-01-05",
        "2024-01-05 ",
        "2024-01-05\n",
        "2024-1-5",
        "2023-02-29",
        "0000-01-01",
    ],
    *[
        "2024-01-05T00",
        "2024-01-05 10:00:00",
        "+2024-01-05",
        "12024-01-05",
        "２０２４-01-05",
        "2024",
    ],
]
_BAD_TIMES = [
    *[
        "",
        "2024-01-05",
        "2024-01-05T10:00:00",
        "2024-01-05 24:00:00",
        "2024-01-05 10:00:60",
    ],
    *[
        "2024-01-05 10:00:00.5",
        "2024-01-05 10:00:00Z",
        "2024-01-05 1:00:00",
        "0000-01-01 00:00:00",
    ],
]
_EDGE_DAYS = [
    "2025-10-19",
    "2025-10-20",
    "2025-10-21",
    "2026-10-20",
    "2026-10-21",
    "9999-12-31",
]
_EDGE_TIMES = [
    *[
        "2025-10-20 00:00:00",
        "2025-10-20 12:00:00",
        "2025-10-20 23:59:59",
        "2025-10-21 00:00:00",
    ],
    *[
        "2026-10-20 23:59:59",
        "2026-10-21 00:00:00",
        "2026-12-01 09:00:00",
        "2024-10-20 08:00:00",
    ],
    *[
        "2025-03-09 02:30:00",
        "2025-03-09 01:45:00",
        "2024-11-03 01:30:00",
        "2024-02-29 00:00:00",
    ],
]
_CSV_FIELDS = [
    "#é",
    "",
    '""',
    '"a,b"',
    '"a""b"',
    '""""',
    " p ",
    "NA",
    '"None"',
    "\\",
    '"\\"',
]
_BAD_CSV_FIELDS = ['"open', 'in"side', '"a"b', ' "a"', '"a" ']


class _EdgeCaseGenerator(random.Random):
    def __init__(self, undated_loans: bool):
        super().__init__(2)
        self.undated_loans = undated_loans

    def mostly(self, default, edge_cases, probability=0.06):
        return self.choice(edge_cases) if self.random() < probability else default

    def holes(self, row):
        return [self.mostly(value, [None], 0.04) for value in row]

    def hot_id(self, prefix, count):
        number = 1 if self.random() < 1 / 3 else self.randint(1, count)
        return self.mostly(
            f"{prefix}{number:05d}", [f"{prefix}99999", f" {prefix}00001"], 0.03
        )

    def day(self, start, offset_range):
        return self.mostly(
            str(start.date() + timedelta(self.randrange(*offset_range))),
            _EDGE_DAYS,
            0.03,
        )

    def book(self, number):
        title = "".join(self.choices("ab c", k=self.randint(5, 9)))
        isbns = [
            "9780306406157",
            "978-0-306-40615-8",
            " 979 0306406156",
            "-",
            "97803064061X7",
        ]
        return [
            f"B{number:05d}",
            self.mostly(title, _TEXTS[1:], 0.2),
            self.mostly(
                f"Author {number % 9}", ["Anonymous", " anonymous. ", "."], 0.6
            ),
            self.mostly(f"978{number:010d}", [*isbns, None], 0.2),
            self.choice(_GENRES),
            self.mostly(
                "2020-02-29", [*_BAD_DATES, None, "0001-01-01", "1582-10-10"], 0.3
            ),
            self.randint(0, 4),
        ]

    def patron(self, number):
        join_date = self.mostly(
            self.day(datetime(2024, 1, 1), (0, 700)), ["2025-04-23", "2025-04-24"]
        )
        # Each patron shares an email with one neighbour and a phone with the other, forming a long match chain.
        chain_index = number * 37 % PATRONS
        email = self.choice(["m{}@x.example", " M{}@X.example\t"]).format(
            chain_index // 2
        )
        return [
            f"P{number:05d}",
            self.mostly(f"Name {number % 3}", _TEXTS[1:], 0.2),
            self.mostly("1 Made-up Lane,\nTown", [*_TEXTS, None], 0.2),
            self.mostly(email, ["", None]),
            self.mostly(
                f"+999 {(chain_index + 1) // 2:04d}",
                ["-", "123456", "(999) 555-0100", None],
            ),
            self.mostly(join_date, [*_BAD_DATES[1:], "1969-12-31"]),
        ]

    def loan(self, loan_id):
        base_time = datetime(2024, 6, 1) + timedelta(
            minutes=30 * self.randrange(24_500)
        )
        loan_timestamp = self.mostly(str(base_time), _EDGE_TIMES, 0.03)
        status = self.choice(["Returned", "Returned", "On Loan", "Overdue"])
        if self.undated_loans:
            loan_timestamp = self.mostly(loan_timestamp, _BAD_TIMES)
            status = self.mostly(status, ["Lost", "", "overdue"])
        foreign_keys = self.hot_id("B", BOOKS - 40), self.hot_id("P", PATRONS - 30)
        cluster_keys = f"B{self.randint(2, 8):05d}", f"C{self.randrange(6)}"
        return [
            loan_id,
            *self.mostly(foreign_keys, [cluster_keys, ("B00001", "P00001")], 0.3),
            loan_timestamp,
            self.mostly(self.day(base_time, (-2, 25)), _BAD_DATES[1:]),
            self.mostly(
                self.day(base_time, (-1, 20)), [*_BAD_DATES, *[None] * 20], 0.15
            ),
            status,
        ]

    def landed(self, rows):
        duplicates = [
            [self.choice(rows[:20])[0], *self.choice(rows)[1:]] for _ in rows[::3]
        ]
        shuffled = self.sample(rows + duplicates, len(rows) + len(duplicates))
        return [[3 * index, *self.holes(row)] for index, row in enumerate(shuffled)]

    def changes(self, make_row):
        changes = []
        for change_id in self.sample(range(CHANGES), CHANGES):
            operation = self.choice(
                ["insert"] * 2 + ["update"] * 3 + ["delete", "DELETE"]
            )
            event_time = datetime(2025, 2, 20) + timedelta(
                minutes=30 * self.randrange(2400)
            )
            delay = timedelta(seconds=self.choice([0, 5, 3600, 3600.5, -0.5, 400_000]))
            key, *values = make_row()
            values = (
                [None] * len(values) if operation == "delete" else self.holes(values)
            )
            changes.append(
                [change_id, operation, event_time, event_time + delay, key, *values]
            )
        return changes + self.sample(changes, CHANGES // 20)

    def csv_line(self):
        fields = [
            self.mostly(self.choice(_CSV_FIELDS), _BAD_CSV_FIELDS, 0.03)
            for _ in range(4)
        ]
        book_id = self.choice(
            [f"B{self.randint(BOOKS - 30, BOOKS + 30):05d}"] * 4 + ["123", ""]
        )
        day = self.choice(["2020-02-29", '"2021-01-01"', "2021-02-29", "NaN"])
        copies = self.choice(
            ["2", "-1", "007", "+1", " 1", "two", "1234567890", "", '"3"', "-0"]
        )
        count = self.choice([1, 5, 6, 7, 7, 7, 8])
        line = ",".join([book_id, *fields, day, copies, "extra"][:count])
        return self.mostly(
            line, ["", " ", "book_id,title", "book_id", ",,,,,", ",,,,,,"], 0.1
        )


def write_edge_case_library(folder: Path, undated_loans: bool) -> str:
    """Write each input table as three files. ``undated_loans`` adds invalid timestamps and statuses."""
    generator = _EdgeCaseGenerator(undated_loans)
    loan_ids = [
        f"L{999_000 + number}" for number in generator.sample(range(LOANS), LOANS)
    ]
    books = [generator.book(number) for number in range(1, BOOKS + 1)]
    malformed_ids = [
        "b7",
        " B0012\u00a0",
        "000",
        "B",
        "BB1",
        "B12345678901234567890",
        "B1 2",
        "B１",
    ]
    malformed_books = [
        [book_id, *generator.book(0)[1:6], -1] for book_id in malformed_ids
    ]
    patrons = [generator.patron(number) for number in range(1, PATRONS + 1)]
    changed_loan_ids = (
        [loan_ids[0]] * 800 + loan_ids[:1200] + [f"N{number}" for number in range(400)]
    )
    sent_at = datetime(2025, 11, 1)
    tables = {
        "books": books,
        "patrons": patrons,
        "loans": [generator.loan(loan_id) for loan_id in loan_ids],
        "landed_books": generator.landed(books + malformed_books),
        "landed_patrons": generator.landed(patrons),
        "landed_loans": generator.landed(
            [generator.loan(loan_id) for loan_id in loan_ids]
        ),
        "loan_changes": generator.changes(
            lambda: generator.loan(generator.choice(changed_loan_ids))
        ),
        "patron_changes": generator.changes(
            lambda: [generator.hot_id("P", 400), *generator.patron(1)[1:]]
        ),
        "book_csv_lines": [
            *(
                [line, f"file {line % 40}", generator.csv_line()]
                for line in range(1500)
            ),
            *[
                [2000, "header only", "book_id,x"],
                [2001, "numbers", "12,a"],
                [2002, "blank", ""],
            ],
        ],
        "csv_manifest": [
            *(
                [
                    f"file {generator.randrange(45)}",
                    sent_at,
                    generator.choice([None, 36, 37]),
                ]
                for _ in range(60)
            ),
            ["header only", sent_at, 0],
        ],
    }
    for part in range(3):
        add_files(folder, **{name: rows[part::3] for name, rows in tables.items()})
    return str(folder)
