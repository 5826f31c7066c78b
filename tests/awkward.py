"""Synthetic, deliberately dirty data for edge-case tests.

Values are drawn from very small pools, so that every table contains ties, duplicates, nulls and boundary values.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

TICK = timedelta(microseconds=1)
BUILDINGS = {
    -1: "Below",
    1: "One",
    2: "Two  ",
    3: "",
    4: None,
    5: "n" * 256,
    6: "é" * 255 + " ",
    7: "Void",
}
BUILDING_IDS = [-1, 1, 1, 1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 99, None]
APARTMENT_NUMBERS = [
    "H1-01A",
    "É-1",
    "Pad  ",
    " lead",
    "",
    "u" * 21,
    "😀" * 20,
    'q"1,',
    *(f"U{n}" for n in range(32)),
]
CONTRACTORS = [
    ("Ends today", date(2024, 1, 1)),
    ("Ends tomorrow", date(2024, 1, 2)),
    ("In 90 days", date(2024, 3, 31)),
    ("In 91 days", date(2024, 4, 1)),
    ("Šova, Ltd.", date(2026, 1, 1)),
    ("Steady", date(2030, 1, 1)),
    ("Ended", date(2023, 1, 1)),
    ("Open", None),
    ("c" * 61, date(2026, 1, 1)),
]
SERVICE_IDS = ["SV1", "Ü2", "s" * 21, "", *(f"S{n}" for n in range(44))]
SERVICE_TYPES = [
    "Wash",
    "WASH  ",
    " wash",
    "Mend",
    "Mend",
    "Fête",
    "Paint",
    'a,"b"\r\nc\\',
    "line\n",
    "",
    "k" * 41,
    None,
]
COSTS = [
    *map(
        Decimal,
        ("0", "-5", "10", "10", "20", "30", "49.9999", "50", "0.0001", "12.3456"),
    ),
    None,
]
BILLING_MONTHS = [
    (2021, 12),
    (2022, 10),
    (2022, 11),
    (2022, 12),
    (2023, 1),
    *((2023, month) for month in range(6, 13)),
]
NAMES = [
    "Ann Lee",
    "ANN LEE ",
    "Anne Lee",
    "Änn Le",
    "nAn Lee",
    "Al",
    "B",
    "😀😀",
    "Bo Ek",
    "",
    "  ",
    None,
]
LONG_NAMES = ["x" * 254 + "ab", "y" + "x" * 253 + "b"]
INVALID_PHONES = [
    "012-555-0100",
    "212-555-0100\n",
    "２１２-555-0100",
    "212-555-01000",
    "212-555-0100 ",
    "",
    None,
]
EDGE_CASE_SSNS = [
    "000-00-0000",
    "000-00-0000 ",
    "",
    " ",
    "ab",
    "AB ",
    " 900-00-0001",
    "900-00-00012",
    None,
]
EVENT_DATES = [
    "2021-12-30",
    "2021-12-31",
    "2022-01-01",
    "2023-03-11",
    "2023-03-12",
    "2023-06-30",
    "2023-07-01",
]
EDGE_CASE_DATES = [
    "2023-02-30",
    "2023-03",
    "2023-03-12\n",
    " 2023-03-12",
    "0000-01-01",
    "0001-01-02",
    "1582-10-10",
    None,
]
TIMES = [
    "00:00",
    "00:30",
    "01:30:00",
    "02:00",
    "02:30",
    "02:59:59",
    "03:00",
    "23:30",
    "23:59:59",
]
EDGE_CASE_TIMES = ["24:00", "8:00", "10:61", "10:00:60", "10:00 ", "", None]
# Clocks in New York skip from 02:00 to 03:00 on this day.
DST_TRANSITION = datetime(2023, 3, 12)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all raw tables, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def weighted_choice(
        common_values: list, edge_cases: list, common_probability: float = 0.85
    ):
        return choice(
            common_values if rng.random() < common_probability else edge_cases
        )

    def perturb_key(key: str) -> str | None:
        return weighted_choice(
            [key, key, key, key.swapcase(), key + "  "],
            [None, " " + key, key + "\t", "Nowhere"],
            0.92,
        )

    def random_person_id() -> int | None:
        return weighted_choice(
            [*range(1, 61), *range(1, 9), *range(1, 9), *[1] * 12], [None, 999], 0.94
        )

    persons = [
        (
            n,
            weighted_choice(
                [f"900-00-{number:04}" for number in range(70)], EDGE_CASE_SSNS, 0.75
            ),
            weighted_choice(NAMES, LONG_NAMES, 0.9),
            weighted_choice(
                ["999-000-0000"] * 4
                + [f"212-555-{number:04}" for number in range(100, 170)],
                INVALID_PHONES,
            ),
            perturb_key(choice(APARTMENT_NUMBERS)),
        )
        for n in range(1, 91)
    ]
    event_ids = ["É1", "e" * 21, *(f"{choice('Ee')}v{n}" for n in range(38))]
    locations = [*["Hall", "HALL ", "Roof"] * 6, "", "l" * 61, None]
    events = [
        (
            key,
            choice(SERVICE_TYPES),
            choice(locations),
            weighted_choice(EVENT_DATES, EDGE_CASE_DATES),
            weighted_choice(TIMES, EDGE_CASE_TIMES),
            random_person_id(),
        )
        for key in event_ids
    ]
    contractor_names = [name for name, _ in CONTRACTORS]
    services = [
        (
            key,
            choice(SERVICE_TYPES),
            choice(COSTS),
            perturb_key(choice(contractor_names)),
        )
        for key in SERVICE_IDS
    ]
    assignment_times = [
        datetime(2023, 1, 1) - TICK,
        datetime(2023, 1, 1),
        datetime(2023, 5, 5),
        None,
    ]
    parking_spaces = ["p" * 21, *(f"P{n}" for n in range(30))]
    boolean_strings = ["0", "1", "true", "FALSE", "1", "0", " 1", "van", "", None]
    return {
        "building": list(BUILDINGS.items()),
        "apartment": [
            (apartment_no, choice(BUILDING_IDS), choice([None, -1, 0, 1, 2, 3]))
            for apartment_no in [*APARTMENT_NUMBERS, "Vacant"]
        ],
        "contractor": [*CONTRACTORS, ("Idle", date(2024, 2, 1))],
        "service": [
            *services,
            ("Dear", "Gild", Decimal("922337203685477.5807"), "Steady"),
        ],
        "monthly_bill": _generate_bills(rng, perturb_key),
        "person": persons,
        "community_event": events,
        "event_attendee": [
            (random_person_id(), perturb_key(choice(event_ids[:34])))
            for _ in range(330)
        ],
        "guest_visit": _generate_visits(rng, random_person_id),
        "parking": [
            (
                perturb_key(choice(parking_spaces)),
                choice(boolean_strings),
                perturb_key(choice(APARTMENT_NUMBERS[:14])),
                choice(assignment_times),
            )
            for _ in range(90)
        ],
        "staff": [
            (
                n,
                choice(SERVICE_TYPES),
                weighted_choice(NAMES, LONG_NAMES),
                choice(BUILDING_IDS),
            )
            for n in range(40)
        ],
        "recreation_room": [
            (
                perturb_key(choice(["R1", "R2", "R3", "Ŕ4", "r" * 21])),
                weighted_choice(TIMES, EDGE_CASE_TIMES),
                weighted_choice(TIMES, EDGE_CASE_TIMES),
                choice([None, 0, 5, 5, 8, 2_147_483_647]),
                perturb_key(choice(["YOGA", "Épée", "a" * 21])),
                weighted_choice(["Yoga", "Épée", "yoga"], [None, "z" * 61]),
                choice(BUILDING_IDS),
            )
            for _ in range(150)
        ],
    }


def _generate_bills(rng: random.Random, perturb_key) -> list[tuple]:
    charges = [
        (date(2023, 9, 1), "U1", "Dear"),
        (date(2023, 9, 2), "u1", "dear"),
        (None, None, None),
        (None, "", None),
    ]
    for apartment_no in APARTMENT_NUMBERS:
        for service_id in {
            *rng.sample(SERVICE_IDS[:8], rng.randint(1, 7)),
            rng.choice(SERVICE_IDS[:36]),
        }:
            for year, month in rng.choices(
                BILLING_MONTHS, k=rng.choice([1, 2, 12, 20])
            ):
                bill_date = (
                    None
                    if rng.random() < 0.03
                    else date(year, month, rng.choice([1, 1, 28]))
                )
                charges.append(
                    (bill_date, perturb_key(apartment_no), perturb_key(service_id))
                )
    batches = []
    while charges:
        batch_size = rng.choice([1, 1, 2, 3, 8])
        batch, charges = charges[:batch_size], charges[batch_size:]
        batches.append(batch)
        if rng.random() < 0.1:
            batches += [batch[::-1], batch + batch[:1], batch + batch]
    delays = [
        timedelta(0),
        -TICK,
        TICK,
        timedelta(days=4),
        timedelta(days=31),
        timedelta(days=400, hours=2),
    ]
    rows = [
        (
            *charge,
            batch_id,
            datetime.combine(charge[0] or date(2023, 1, 1), time())
            + rng.choice(delays),
        )
        for batch_id, batch in zip(rng.sample(range(-5, 5000), len(batches)), batches)
        for charge in batch
    ]
    return [
        (receipt_no, *row)
        for receipt_no, row in zip(rng.sample(range(-50, 50_000), len(rows)), rows)
    ]


def _generate_visits(rng: random.Random, random_person_id) -> list[tuple]:
    day = timedelta(days=1)
    delays = [
        timedelta(0),
        timedelta(0),
        timedelta(hours=3),
        day,
        day + TICK,
        20 * day,
        -9 * day,
    ]
    visits = []
    for visit_id in range(700):
        offset = rng.choice([-7, -1, 0, 0, 0, 7]) * day + rng.randint(
            -2, 9
        ) * timedelta(minutes=30)
        visited_at = DST_TRANSITION + offset + rng.choice([0, 0, 0, 1, -1]) * TICK
        visit = (
            visit_id,
            random_person_id(),
            None if rng.random() < 0.05 else visited_at,
            visited_at + rng.choice(delays),
        )
        visits += [visit] * rng.choice([1, 1, 1, 2, 3])
    return visits
