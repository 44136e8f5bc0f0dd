"""Generate a small clinic dataset covering the edge cases that its schemas allow.

All data is synthetic, including the names and the deliberately malformed text. Each log is skewed,
with a third of its rows on one hot key. Ids span the full 64-bit range, and numbers and dates
include boundary values.
"""

import random
from datetime import date, datetime, timedelta

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

NAMES = [
    *("Čapek", "capek", " CAPEK ", "C\u030capek"),
    *("Weiß", "weiss", "Иван", "Йван", "Unknown", "Ø"),
]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "NULL",
        "\\N",
        "\\e",
        "\\",
        "\\\\n",
        "\\b",
        '"',
        '""',
        "'; --",
        "#note",
    ),
    *("a\tb", "a\nb", "a\r\nb", "\r", "\0", "\ufeffmark", "\u2028", "🧊 ice", "%_{x}"),
    "long " * 8000,
]
DATE_TEXTS = [
    *(
        "2024-02-29",
        "2023-05-01",
        "2023-05-02",
        "2024-07-01",
        "2024-12-31",
        "1961-03-04",
    ),
    *(
        "0001-01-01",
        "1582-10-10",
        "1900-01-01",
        "9999-12-31",
        "0000-01-01",
        "0000-00-00",
    ),
    *(
        "2023-02-29",
        "2023-13-01",
        "2024-01-01\n",
        " 2024-01-01",
        "2024-1-1",
        "01.02.2024",
    ),
    *(
        "２０２４-01-01",
        "2024-01",
        "2024/03/04",
        "2024-03-04 00:00:00",
        "12024-01-01",
        "n/a",
        "",
        None,
    ),
]


def generate_edge_case_tables(seed):
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_ids(count):
        return [LONG_MIN, -1, 0, *range(1, count), 2**53 + 1, 2**53 + 2, LONG_MAX]

    def random_fk(keys, nullable=False):
        if rng.random() < 0.35:
            return 1
        return choice([*keys, 777, -777, *([None] * 3 if nullable else [])])

    def random_name():
        return choice(NAMES if rng.random() < 0.75 else EDGE_CASE_TEXTS)

    def random_int(typical_values):
        return choice(
            typical_values if rng.random() < 0.85 else [None, 0, -3, INT_MIN, INT_MAX]
        )

    def random_date():
        if rng.random() < 0.1:
            return choice([None, date.min, date.max, date(1582, 10, 10)])
        return date(2024, 5, 1) + timedelta(days=rng.randrange(245))

    def random_timestamp():
        day = random_date() or date(2024, 12, 4)
        return datetime.combine(
            day, choice([datetime.min, datetime.max]).time().replace(microsecond=0)
        )

    def make_patient(patient_id, room_id):
        gender = choice(["F", "f", "F ", "ḟ", "M", "", None])
        return (
            patient_id,
            random_name(),
            random_name(),
            choice(DATE_TEXTS),
            gender,
            room_id,
        )

    def add_duplicates(rows):
        rows = (
            rows
            + rng.choices(rows, k=len(rows) // 8)
            + [choice(rows)] * (len(rows) // 3)
        )
        rng.shuffle(rows)
        return rows

    departments = make_ids(4)
    rooms = make_ids(10)
    patients = make_ids(50)
    medications = make_ids(22)
    visits = make_ids(60)
    diagnoses = make_ids(40)
    nurses = make_ids(70)

    supervisors = {
        n: choice([1, 1, *nurses[: max(1, i)]]) for i, n in enumerate(nurses)
    }
    supervisors |= {n: n - 1 for n in range(2, 20)}
    supervisors |= {
        1: None,
        LONG_MIN: None,
        30: 30,
        31: 32,
        32: 33,
        33: 31,
        34: 33,
        40: 777,
        41: 40,
    }

    targets = {
        "visit": visits,
        "diagnosis": diagnoses,
        "medication": medications[:12],
        "Visit": visits,
    }
    links = [
        (random_fk(patients), kind, random_fk(targets[kind]))
        for kind in rng.choices(list(targets), k=700)
    ]

    intake = []
    for batch_id in make_ids(60):
        for _ in range(choice([1, 1, 2, 3])):
            patient_id = choice([*range(100, 160), *[100] * 20, 1, 2, None])
            intake.append(
                (batch_id, *make_patient(patient_id, choice([*rooms, 777, None])))
            )
    rng.shuffle(intake)

    amounts = [*range(1, 9), *range(1, 9), -9, -20, 0, 60]
    requests = []
    for request_id in make_ids(300):
        medication_id = random_fk(medications, nullable=True)
        amount = choice(amounts) if medication_id == 1 else random_int(amounts)
        requests.append(
            (
                request_id,
                medication_id,
                amount,
                choice(
                    [random_timestamp(), random_timestamp(), random_timestamp(), None]
                ),
            )
        )

    updates = [
        (
            n,
            random_fk(medications),
            choice(NAMES[:2] + [None]),
            random_int([1, 2]),
            random_timestamp(),
        )
        for n in make_ids(150)
    ]
    tables = {
        "departments": [(n, random_name()) for n in departments],
        "rooms": [(n, random_int([101, 102]), random_fk(departments)) for n in rooms],
        "patients": [make_patient(n, random_fk(rooms)) for n in patients],
        "nurses": [
            (n, random_name(), random_name(), random_fk(departments), supervisors[n])
            for n in nurses
        ],
        "diagnoses": [(n, choice(DATE_TEXTS), random_name()) for n in diagnoses],
        "medications": [
            (n, random_name(), 12 if n == 1 else random_int([1, 1, 4, 5, 25, 40]))
            for n in medications
        ],
        "visits": [
            (n, choice(DATE_TEXTS), random_int([30, 59, 60, 90, 255, 256, 65536]))
            for n in visits
        ],
        "new_visits": add_duplicates(
            [
                (random_fk(patients, True), random_date(), random_int([30, 60, 90]))
                for _ in range(200)
            ]
        ),
        "patient_links": add_duplicates(links),
        "patient_intake": [
            (n, *row) for n, row in zip(make_ids(len(intake) - 5), intake, strict=True)
        ],
        "dosage_requests": add_duplicates(requests),
        "medication_updates": add_duplicates(updates),
    }
    # A redelivered request may have a corrupted payload.
    delivered_requests = tables["dosage_requests"] + [
        (request[0], 2, 1, None) for request in requests[::9]
    ]
    rng.shuffle(delivered_requests)
    request_arrivals = [
        (n, *request)
        for n, request in zip(
            make_ids(len(delivered_requests) - 5), delivered_requests, strict=True
        )
    ]
    delivered_updates = tables["medication_updates"] + [
        (update[0], 2, None, 1, random_timestamp()) for update in updates[::9]
    ]
    update_arrival_ids = rng.sample(
        make_ids(len(delivered_requests)), len(delivered_updates)
    )
    update_arrivals = [
        (n, *update)
        for n, update in zip(update_arrival_ids, delivered_updates, strict=True)
    ]
    return {
        **tables,
        "request_arrivals": request_arrivals,
        "update_arrivals": update_arrivals,
    }


def without_max_visit_id(tables):
    """Return the tables without visit id `LONG_MAX`, so new visit ids do not overflow."""
    visits = [row for row in tables["visits"] if row[0] != LONG_MAX]
    links = [row for row in tables["patient_links"] if row[1:] != ("visit", LONG_MAX)]
    return {**tables, "visits": visits, "patient_links": links}
