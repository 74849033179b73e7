"""Small synthetic dataset covering edge cases and data quality issues, including corrupt lines."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

from cabstand.schema import CHARGES, METER_RECORD
from tests.builders import ZONE_HEADER, delivery, file_name, trip, write_data_folder

ZONE_IDS = [1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 0, -4, 2**40]

ZONES = [
    (1, "Harbour", "Docks", "Core"),
    (2, "Uplands", "Airfield", "Airports"),
    (2, "Uplands", "Airfield", "Airports"),
    (3, "Harbour", 'Old "Salt" Yard, West', "Core"),
    (3, "harbour", None, "Airports"),
    (4, "Harbour ", " Café Row", "Outer"),
    (5, None, "Café Row", None),
    (6, "", "Back\\slash\nLane", "N/A"),
    (9, "Uplands", "Nobody Goes Here", "Outer"),
    (None, "Nowhere", "No Id", "Airports"),
]

ZONE_LINES = [
    ZONE_HEADER + "\r",
    "1,Harbour,Docks,Core",
    '"002","Uplands","Airfield","Airports"\r',
    "4,Harbour,First Name,Outer",
    '4,Uplands,"Second, ""Final"" Name",',
    '7,"","""",N/A\r\r',
    '3,Harbour,stray"quote,Core',
    '3,Harbour,"closed"early,Core',
    "5,too,few",
    "5,far,too,many,fields",
    "-4,Harbour,Signed Id,Core",
    "1234567890123456789,Harbour,Long Id,Core",
    "٣,Harbour,Other Digits,Core",
    "",
    ZONE_HEADER,
    '8,Uplands,"' + 'long ""name"" ' * 2000 + '",Outer',
    '6,"Cut Of',
]

FILES = [
    file_name("2023-02"),
    file_name("2023-13 a+b%20 2023-03"),
    "no month",
    file_name("2023-6"),
]

DELIVERIES = [
    delivery(9, file_name("late"), "2023-03-20"),
    delivery(1, file_name("2023-07"), "2023-06-01", "interrupted"),
    delivery(3, file_name("2023-07"), "2023-06-25"),
    delivery(2, file_name("2023-07"), "2023-06-25"),
    delivery(4, FILES[0], "2023-07-01"),
    delivery(5, "Yellow_tripdata_test.parquet", "2023-07-02"),
    delivery(6, file_name("late"), "2023-07-03"),
    delivery(7, file_name("empty"), "2023-07-04"),
    delivery(8, file_name("shouted"), "2023-07-05", "COMPLETE"),
]

# Pickups cluster around the Unix epoch, month ends, a DST gap and consecutive Saturdays.
EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 30),
    datetime(2023, 1, 31, 23, 30),
    datetime(2023, 2, 28, 23, 40),
    datetime(2023, 3, 12, 1, 50),
    datetime(2041, 1, 9, 16, 45),
    *(datetime(2023, 6, day, 11, 30) for day in (3, 10, 17, 24, 24, 24)),
]

EDGE_CASE_VALUES = {
    "passenger_count": [0, 6, 7, -1],
    "trip_distance": [0.0, -0.0, -1.0, 0.01, 20.0, 199.99, 200.0, nan, inf],
    "fare_amount": [0.0, 0.01, 999.99, 1000.0, nan, inf, -inf],
    "tip_amount": [-2.0, 0.0, 500.0, nan, inf],
    "tolls_amount": [-1.0, -0.0, 0.0, nan],
    "extra": [nan, 1e9, 0.125],
    "total_amount": [nan, -1e9, 23.99],
    "store_and_fwd_flag": ["", "n", "N "],
}


def trips(rng: random.Random, count: int) -> list[dict]:
    rows = [_random_trip(rng) for _ in range(count)]
    duplicates = rng.choices(rows, k=count // 10)
    rebilled = [
        row | {"fare_amount": 7.0} for row in rng.choices(duplicates, k=count // 40)
    ]
    refunds = [_refund(row) for row in rng.choices(duplicates + rows, k=count // 8)]
    return rows + duplicates + rebilled + refunds


def write(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    rows = trips(rng, 1200) + [trip("2023-03-12 02:30:00.5", passenger_count=3)] * 600
    rows = [row | {"source_file": rng.choice(FILES)} for row in rows]
    rng.shuffle(rows)

    landed = [
        row | {"delivery_id": 4} for row in rows if row["source_file"] == FILES[0]
    ][20:]
    for delivery_id in (1, 2, 3, 4, 5, 8, 9, 404):
        landed += [row | {"delivery_id": delivery_id} for row in trips(rng, 80)]
    for row in rng.sample(landed, 40):
        row["passenger_count"] = rng.choice([1.5, nan, inf, 2.0**63])
    return write_data_folder(folder, rows, ZONES, ZONE_LINES, DELIVERIES, landed)


def _random_trip(rng: random.Random) -> dict:
    if rng.random() < 0.8:
        pickup = rng.choice(EDGE_CASE_TIMESTAMPS) + timedelta(
            seconds=rng.randrange(0, 3600, 100)
        )
    else:
        pickup = datetime(2023, 2, 24) + timedelta(
            minutes=rng.randrange(0, 8 * 24 * 60, 10)
        )
    fare = rng.randrange(500, 3000, 25) / 100
    row = trip(
        pickup + timedelta(seconds=rng.choice([0, 0, 0, 0.25, 1.75])),
        rng.choice(
            [300, 600, 600.5, 720, 900, 1800, 3600] * 4 + [-60, 0, 0.5, 17999, 18000]
        ),
        vendorid=rng.choice([1] * 8 + [2] * 8 + [6]),
        passenger_count=rng.choice([1, 1, 2, 3, 4, 5]),
        trip_distance=rng.randrange(5, 80) / 10,
        ratecodeid=rng.choice([1, 1, 2, None]),
        pulocationid=rng.choice(ZONE_IDS),
        dolocationid=rng.choice([*ZONE_IDS, 8]),
        payment_type=rng.choice([1, 1, 1, 2]),
        fare_amount=fare,
        tip_amount=round(fare * rng.choice([0, 0.1, 0.2, 0.3]), 2),
    )
    if rng.random() < 0.15:
        column = rng.choice(list(EDGE_CASE_VALUES))
        row[column] = rng.choice(EDGE_CASE_VALUES[column])
    if rng.random() < 0.15:
        row[rng.choice(METER_RECORD.names)] = None
    return row


def _refund(row: dict) -> dict:
    return row | {
        column: row[column] and -row[column] for column in (*CHARGES, "total_amount")
    }
