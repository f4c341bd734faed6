"""Small edge-case source tables with nulls, duplicates, ties, orphaned foreign keys and period boundary dates.

All names, codes and amounts are synthetic, including the deliberately malformed text.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

SITES = (
    ["AAA"] * 14
    + ["BBB"] * 5
    + ["ÖRN", "örn", " Aaa", "aaa  ", "AAA\t", "CCC", "ZZZ", "", "  "]
)
EXAM_TYPES = ["US", "US", " us", "CT", "CT\t", "XR", "SUN", "", None]
CLINIC_NAMES = (
    ["VELMORRAK"] * 8 + ["BETA"] * 4 + [" beta", "ÖRN", "OLD NAME", "NOWHERE", ""]
)
MODALITY_NAMES = ["SONO"] * 6 + ["TOMO"] * 3 + ["sono ", "PLAIN", "OTHER"]
AMOUNTS = (
    ["100.00"] * 6
    + ["-100.00"] * 2
    + ["0.00", "0.01", "-35.55", "80.10", "500.00", "500.01", "25000.00"]
)
BOUNDARY_DAYS = """
    2023-03-01 2023-03-02 2023-06-30 2023-07-01 2024-02-01 2024-02-02 2024-02-28 2024-02-29 2024-03-01
    2024-03-02 2024-03-10 2024-03-11 2024-03-15 2024-03-16 2024-06-30 2024-07-01 2024-10-06 2024-11-15
    2024-11-16 2024-12-25 2024-12-31 2025-01-01 2025-01-14 2025-01-15 2025-02-22 2025-02-28 2025-03-01
    2025-03-08 2025-03-09 2025-03-10 2025-03-12 2025-03-13 2025-03-15 2025-03-16 2025-07-01
""".split()
TIMES = [
    "00:00:00",
    "01:59:59.999999",
    "02:00:00",
    "02:30:00",
    "04:00:00.000001",
    "06:00:00",
    "23:59:59.999999",
]
DELAYS = [timedelta(0)] * 3 + [
    timedelta(seconds=-1),
    timedelta(seconds=600),
    timedelta(seconds=1200),
    timedelta(seconds=1800, microseconds=1),
    timedelta(hours=72),
    timedelta(hours=72, microseconds=1),
    timedelta(days=30),
    timedelta(days=130),
]
RAW_DATES = ["2024-07-01", "01/07/2024", " 2025-03-03 ", "29/02/2024"] * 5 + [
    "2025-02-29",
    "1/7/2024",
    "2024-7-1",
    "2024-07-01\n",
    "0000-01-01",
    "0001-01-01",
    "45000",
    "２０２４-07-01",
    "",
]
RAW_AMOUNTS = ["1", "1.0", " 1.00 ", "2.5", "-0", "0"] * 5 + [
    "999999999999.99",
    "1000000000000",
    "1.234",
    "1.",
    ".5",
    "+1",
    "1e3",
    "NaN",
    "$1,200.00",
    "1\n",
    "\t1",
    "٣",
    "",
]

CLINICS = [
    ("AAA", "VELMORRAK", ' "Main", rooms\r\nlevel 2 \\ rear '),
    ("AAA", "OLD NAME", ""),
    ("BBB", "BETA", None),
    ("BBB", "BETA", None),
    ("BBB-ANNEXE1", "BETA", "x" * 101),
    ("ÖRN", "ÖRN", "🦴" * 100),
    ("ccc", "GAMMA", "Listed in lower case"),
    (None, None, "Not recorded"),
]
MODALITIES = [
    ("US", "SONO", "γ, “quoted”"),
    ("CT", "TOMO", None),
    ("XR", "TOMO", "Shares a name"),
    (None, "PLAIN", ""),
]
HOLIDAYS = [
    ("2024-12-25", "Lantern Day"),
    ("2024-12-25", "Kite Fair"),
    ("2025-01-01 00:00:00", None),
    ("2025-03-10", "y" * 51),
    ("2024-03-02", "Harbour Day"),
    ("2025-02-30", "Thaw Day"),
    ("to be set", "Loom Show"),
    (None, "Unplanned"),
]


def generate_edge_case_tables(
    seed: int = 1, case_count: int = 400
) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def sample_or_null(values):
        return maybe_null(rng.choice(values))

    def sample_foreign_key(parent_rows):
        return maybe_null(rng.randrange(len(parent_rows) + len(parent_rows) // 20 + 1))

    def sample_date():
        if rng.random() < 0.4:
            return date.fromisoformat(rng.choice(BOUNDARY_DAYS))
        return date(2023, 10, 1) + timedelta(days=rng.randrange(540))

    def sample_timestamp():
        return maybe_null(
            datetime.fromisoformat(f"{sample_date()} {rng.choice(TIMES)}")
        )

    def sample_child_timestamp(parent_rows, parent_id, column_index):
        parent_timestamp = (
            parent_rows[parent_id][column_index]
            if parent_id in range(len(parent_rows))
            else None
        )
        return (
            maybe_null(parent_timestamp + rng.choice(DELAYS))
            if parent_timestamp
            else sample_timestamp()
        )

    def add_duplicates_and_shuffle(rows):
        rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(rows_with_duplicates, len(rows_with_duplicates))

    exams = [
        (serial, exam_type, maybe_null(f"Exam {serial}"))
        for serial, exam_type in enumerate(EXAM_TYPES)
    ]
    exam_ids = [0] * 12 + list(range(len(exams) + 1))
    cases = [
        (serial, sample_timestamp(), sample_or_null(SITES), sample_or_null(range(90)))
        for serial in range(case_count)
    ]

    procedures = []
    for serial in range(2 * case_count):
        case_id = sample_foreign_key(cases)
        procedures.append(
            (
                serial,
                case_id,
                sample_or_null(exam_ids),
                sample_or_null([1, 1, 1, 1, 2, 9, 0, -1]),
                sample_child_timestamp(cases, case_id, 1),
            )
        )

    transactions = []
    for serial in range(case_count):
        case_id = sample_foreign_key(cases)
        parent_id = rng.choice(
            [None] * 3 + [serial - 1] * 6 + [serial, serial + 1, 5, -7]
        )
        transactions.append(
            (
                serial,
                case_id,
                sample_or_null(["INVOICE"] * 4 + ["CREDIT", "invoice"]),
                parent_id,
                sample_child_timestamp(cases, case_id, 1),
            )
        )

    journal = []
    for _ in range(2 * case_count):
        transaction_id = sample_foreign_key(transactions)
        line = (
            transaction_id,
            sample_foreign_key(procedures),
            sample_or_null(exam_ids),
            sample_or_null(AMOUNTS),
        )
        journal += [
            (*line, sample_child_timestamp(transactions, transaction_id, 4))
            for _ in range(rng.choice([1, 1, 1, 2, 4]))
        ]
    journal_serials = [
        *range(-20, len(journal) - 220),
        *(step * 9000 for step in range(1, 101)),
    ]
    journal_serials += [step << 36 for step in range(1, 101)]
    rng.shuffle(journal_serials)

    calendar = []
    for calendar_date in [
        date(2024, 2, 1) + timedelta(days=offset) for offset in range(420)
    ] + [None]:
        base_date = calendar_date or date(2000, 1, 1)
        row = (
            base_date.year,
            base_date.month,
            base_date.day,
            f"{base_date:%A}",
            f"{base_date:%B}",
            base_date.isocalendar().week,
        )
        row += (
            f"FY{base_date.year}",
            base_date.isocalendar().week,
            base_date >= date(2025, 2, 27),
            base_date >= date(2024, 2, 27),
        )
        calendar += [
            (calendar_date, *map(maybe_null, row))
            for _ in range(rng.choice([1] * 12 + [0, 2]))
        ]

    budget_dates = [sample_date() for _ in range(300)] + [
        date(2024, 9, 2) + timedelta(weeks=week) for week in range(30)
    ] * 2
    budget = [
        (
            maybe_null(budget_date),
            sample_or_null(CLINIC_NAMES),
            sample_or_null(MODALITY_NAMES),
            sample_or_null([0.5, 2.25, "nan"]),
            sample_or_null(AMOUNTS),
        )
        for budget_date in budget_dates
    ]
    revisions = [
        (
            sequence_number,
            sample_timestamp(),
            sample_or_null(RAW_DATES),
            sample_or_null(CLINIC_NAMES),
            sample_or_null(MODALITY_NAMES),
        )
        + (sample_or_null(RAW_AMOUNTS), sample_or_null(RAW_AMOUNTS))
        for sequence_number in range(300)
    ]
    changes = [
        (
            sequence_number,
            rng.randrange(case_count - 50, case_count + 10),
            sample_or_null("UUUIDDuX"),
            sample_timestamp(),
            sample_timestamp(),
            sample_or_null(SITES),
        )
        for sequence_number in range(150)
    ]
    order_dates = [
        "1996-02-28",
        "1996-02-29",
        "1996-12-31 23:59:59",
        "1997-01-01",
        "1997-02-28",
        "1998-01-01",
    ]
    return {
        "case_event": cases,
        "case_procedure": procedures,
        "exams": exams,
        "account_transact": transactions,
        "account_journal": [
            (serial, *line)
            for serial, line in zip(journal_serials, journal, strict=True)
        ],
        "case_event_changes": add_duplicates_and_shuffle(changes),
        "clinics": CLINICS,
        "modalities": MODALITIES,
        "calendar": calendar,
        "public_holidays": HOLIDAYS,
        "budget": add_duplicates_and_shuffle(budget),
        "budget_revisions": add_duplicates_and_shuffle(revisions),
        "nation": [(0, "NORTH"), (1, "SOUTH")],
        "customer": [(key, sample_or_null(range(3))) for key in range(10)],
        "part": [(0, "TIN"), (1, "tin "), (2, None), (3, "TIN"), (9, "UNSOLD")],
        "orders": [
            (key, sample_or_null(range(11)), sample_or_null(order_dates))
            for key in range(40)
        ],
        "lineitem": [
            (
                line % 42,
                sample_or_null(range(5)),
                sample_or_null([1, 2.5, "nan"]),
                sample_or_null([9.75, "nan"]),
            )
            for line in range(200)
        ],
    }
