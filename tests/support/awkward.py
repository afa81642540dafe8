"""Generate a small, fully synthetic snapshot with many edge cases that are rare in real data.

Covers ties, boundary values, NaN, duplicate rows, data skew (one sensor has a third of all readings), locations at the
poles and the antimeridian, and documents with a single corrupted field.
"""

import hashlib
import json
import math
from datetime import date, datetime, time, timedelta
from itertools import product
from pathlib import Path
from random import Random

from tests.support import plain_json
from tests.support.documents import (
    DEFAULT_FEEDS,
    KNOWN_FEEDS,
    corrupt_json,
    mutate_document,
    random_document,
)
from tests.support.tables import write_snapshot

NETWORKS = (1, -2)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
_INVALID_VALUES = [math.nan, math.inf, -math.inf, -999.0, 9999.0]
_BOUNDARY_VALUES = {
    "temperature": [-10, 50],
    "rainfall": [200],
    "humidity": [0, 100],
    "wind-speed": [0, 1, 150],
}


def write_edge_case_snapshot(output_dir: Path, seed: int) -> Path:
    rng = Random(seed)
    files = _landing_files(rng)
    measurements = _measurements(rng)
    return write_snapshot(
        output_dir,
        api_pages=_api_pages(rng),
        landing_files=files,
        raw_documents=_raw_documents(rng),
        download_ledger=_download_states(rng),
        load_ledger=_load_ledger(rng, files),
        transform_ledger=_transform_ledger(rng),
        measurements=measurements,
        measurement_updates=_updates(rng, measurements),
        stations=[
            (network, name, f" {name} é", *coords, None, "D")
            for network, name, coords in _sites("S")
        ],
        areas=[
            (network, name, latitude + 0.0003, longitude)
            for network, name, (latitude, longitude) in _sites("A")
        ],
        area_forecasts=_area_forecasts(rng),
        daily_outlooks=_daily_outlooks(rng),
    )


def _march_dates(*days: int) -> list[date]:
    return [date(2024, 3, day) for day in days]


def _generate_document(rng: Random, feed: str, day: date, mutation_rate: float) -> dict:
    document = random_document(rng, feed.lower(), day)
    return mutate_document(rng, document) if rng.random() < mutation_rate else document


def _serialize_with_corruption(rng: Random, value, corruption_rate: float) -> str:
    text = json.dumps(
        value, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    return corrupt_json(rng, text) if rng.random() < corruption_rate else text


def _api_pages(rng: Random) -> list[tuple]:
    rows = []
    days = [*_march_dates(3, 4, 5, 8, 10), date(2023, 6, 1), date(2023, 3, 10)]
    for network, feed, day in product([*NETWORKS, 3], [*KNOWN_FEEDS, "PSI"], days):
        n_pages = rng.choice([0, 1, 1, 2, 3, 4])
        for page_no in range(1, n_pages + 1):
            for _ in range(rng.choice([0, *[1] * 12, 2, 2])):
                data = _generate_document(rng, feed, day, 0.12)
                valid_token = f"t{page_no}" if page_no < n_pages else None
                data["paginationToken"] = rng.choice(
                    [*[valid_token] * 16, "t1", "t1", "", 5]
                )
                data = rng.choice(
                    [
                        *[data] * 40,
                        None,
                        [],
                        {},
                        {**data, "items": None},
                        {"readings": [1], **data},
                    ]
                )
                code = rng.choice([0, 0, 17, 1.0, "0", 2**63, None])
                message = rng.choice([None, "", "slow", 3])
                body = _serialize_with_corruption(
                    rng, {"code": code, "errorMsg": message, "data": data}, 0.04
                )
                status = rng.choice([*[200] * 40, 299, 300, 199, 500, None])
                row = (
                    len(rows),
                    network,
                    feed,
                    day,
                    page_no,
                    status,
                    rng.choice([*[body] * 50, None]),
                    datetime(2024, 3, 11),
                )
                rows += [row] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def _landing_files(rng: Random) -> list[tuple]:
    files = {}
    for network, folder, day in product(
        [*NETWORKS, 4], [*KNOWN_FEEDS, "Psi"], _march_dates(1, 2, 3, 4, 7)
    ):
        stem = f"{day:%Y%m%d}"
        nonstandard_names = [
            f"{stem}.json",
            f"{stem}_b_c.json",
            f"{stem}_é.json",
            f"{stem}_x.json.tmp",
            f"{stem}0.json",
            "20240230_x.json",
        ]
        names = [f"{stem}_{folder}.json"] * (rng.random() < 0.8) + rng.sample(
            nonstandard_names, rng.choice([0, 0, 1, 2])
        )
        for name in names:
            modified_at = datetime.combine(
                day, time(rng.choice([1, 1, 2]))
            ) + rng.choice([DAY, DAY, 4 * DAY])
            files[network, folder, name] = (
                _serialize_with_corruption(
                    rng, _generate_document(rng, folder, day, 0.35), 0.06
                ),
                modified_at,
            )
    return [(*key, *file) for key, file in files.items()]


def _raw_documents(rng: Random) -> list[tuple]:
    rows = []
    for (network, mutation_rate), day in product(
        [(1, 0.0), (-2, 0.1), (5, 0.5), (6, 0.9)], _march_dates(1, 2, 3, 4, 6, 9, 10)
    ):
        for feed in rng.sample(DEFAULT_FEEDS, 9):
            document = plain_json.normalize_document(
                feed, random_document(rng, feed, day)
            )
            document = (
                mutate_document(rng, document)
                if rng.random() < mutation_rate
                else document
            )
            loaded_at = rng.choice(
                [
                    None,
                    *[datetime.combine(day, time(1))] * 12,
                    datetime.combine(day, time(3)),
                ]
            )
            rows.append(
                (
                    network,
                    day,
                    plain_json.data_type(feed),
                    feed,
                    _serialize_with_corruption(rng, document, mutation_rate / 10),
                    loaded_at,
                )
            )
    duplicate_readings = {
        "readings": [
            {
                "timestamp": "2024-03-07T00:00:00",
                "data": [{"stationId": "S1", "value": 1}] * 2,
            }
        ]
    }
    rows_without_units = [
        (4, date(2024, 3, 7), "legacy", feed, json.dumps(duplicate_readings), None)
        for feed in DEFAULT_FEEDS
    ]
    return [
        *rows,
        *rows_without_units,
        (1, date(2024, 3, 7), "reading", "visibility", "[]", None),
    ]


def _download_states(rng: Random) -> list[tuple]:
    date_keys = [f"202403{day:02}" for day in range(1, 12)] + [
        "20230311",
        "20230310",
        "20240230",
        "2024-03-05",
        "202403051",
    ]
    timestamps = [
        "2024-03-10T02:30:00.123456",
        "2024-03-01T16:00:00Z",
        None,
        "yesterday",
        5,
        {"a": 1},
    ]

    def make_state_json() -> str:
        feeds = {
            feed: {key: rng.choice(timestamps) for key in rng.sample(date_keys, 5)}
            for feed in [*KNOWN_FEEDS[1:], "PSI"]
        }
        return json.dumps({**feeds, "rainfall": ["20240304"]})

    return [
        (1, make_state_json()),
        (-2, make_state_json() + "}"),
        (4, make_state_json()),
        (7, "[]"),
    ]


def _load_ledger(rng: Random, files: list[tuple]) -> list[tuple]:
    rows = {}
    for network, folder, name, content, modified_at in files:
        if (
            (day := plain_json.file_date(name))
            and plain_json.data_type(folder)
            and rng.random() < 0.5
        ):
            digest = hashlib.sha256(
                (content + rng.choice(["", "", " "])).encode()
            ).hexdigest()
            rows[network, day, folder] = (
                network,
                day,
                plain_json.data_type(folder),
                folder,
                f"{folder}/{name}",
                digest,
                modified_at,
            )
    return list(rows.values())


def _transform_ledger(rng: Random) -> list[tuple]:
    rows = []
    for network, day in product([*NETWORKS, 5, 8], _march_dates(2, 3, 4, 5, 6, 9)):
        end_times = [
            None,
            datetime(2999, 1, 1),
            *(datetime.combine(day, time(hour)) for hour in (1, 2, 3)),
        ]
        status = rng.choice(
            ["completed", "completed", "completed", "Completed", "started", "failed"]
        )
        rows.append(
            (
                network,
                day,
                "{}",
                datetime.combine(day, time()),
                rng.choice(end_times),
                status,
            )
        )
    return rows


def _sites(prefix: str) -> list[tuple]:
    """Return locations for two networks: a chain spaced 6 km apart with a co-located pair, and one spread worldwide."""
    chain_coords = [
        (1.3, 103.8),
        (1.3, 103.8),
        *((1.3 + 0.055 * step, 103.8) for step in range(1, 4)),
        (math.nan, 103.8),
    ]
    global_coords = [
        (10.0, 179.99),
        (10.0, -179.98),
        (89.99, 0.0),
        (89.98, 170.0),
        (-45.0, 20.0),
        (95.0, 0.0),
    ]
    if prefix == "A":
        global_coords = global_coords[1:3] + global_coords[-1:]
    return [
        (network, f"{prefix}{i}", coords)
        for network, sites in zip(NETWORKS, (chain_coords, global_coords))
        for i, coords in enumerate(sites)
    ]


def _generate_time_series(
    rng: Random, parameter: str, interval: timedelta
) -> list[tuple[datetime, float]]:
    timestamp = datetime(2024, 2, 13) + rng.randint(0, 40) * HOUR
    value = 0.0
    readings = []
    temperature_offset = rng.choice([0, 0.5, 1.5])
    flatline_remaining = 0
    gaps = [
        5 * MINUTE,
        10 * MINUTE,
        HOUR,
        2 * HOUR,
        3 * HOUR,
        7 * HOUR,
        5 * MINUTE + timedelta(microseconds=1),
    ]
    while timestamp < datetime(2024, 2, 25):
        if flatline_remaining:
            flatline_remaining -= 1
        else:
            flatline_remaining = rng.choice([7, 8, 30]) if rng.random() < 0.01 else 0
            value = {
                "temperature": 29
                + temperature_offset
                + rng.randint(-1, 1)
                - round(4 * math.cos(timestamp.hour / 3.82)),
                "rainfall": rng.choice([0.2, 0.2, 1.4])
                * (rng.random() < (0.7 if value else 0.06)),
                "humidity": rng.randint(60, 99),
                "wind-speed": rng.choice([0, 0.5, 4, 4]),
                "wind-direction": rng.choice([0, 360, 180, 11.25, 348.75]),
            }.get(parameter, rng.choice([100, 101, 101, 150, 150, 150]))
        edge_value = rng.choice(
            [*_INVALID_VALUES, *_BOUNDARY_VALUES.get(parameter, [1000])]
        )
        readings.append(
            (timestamp, float(edge_value if rng.random() < 0.02 else value))
        )
        timestamp = (
            timestamp + rng.choice(gaps)
            if rng.random() < 0.03
            else timestamp.replace(microsecond=0) + interval
        )
    return readings


def _measurements(rng: Random) -> list[tuple]:
    sensors = [
        (network, f"S{station}", parameter, 30 * MINUTE)
        for network, station in product(NETWORKS, range(7))
        for parameter in [
            "temperature",
            "rainfall",
            *(DEFAULT_FEEDS[2:5] if station % 3 == 0 else []),
        ]
    ]
    sensors[0] = (1, "S0", "temperature", MINUTE / 20)
    sensors += [
        (1, region, parameter, HOUR)
        for region in ("west", "east")
        for parameter in ("psi_24h", "pm25")
    ]
    rows = [
        (network, timestamp, station, parameter, value, rng.choice(["a", "b"]))
        for network, station, parameter, interval in sensors
        for timestamp, value in _generate_time_series(rng, parameter, interval)
    ]
    burst_start = datetime(2024, 2, 20, 5, 30, 0, 5)
    rows += [
        (1, burst_start + i * MINUTE / 100, "S0", "temperature", 25.0 + i // 9 % 2, "a")
        for i in range(7000)
    ]
    rows += [
        (9, datetime(2024, 3, 10, hour, 30), "S0", name, 34.0, "a")
        for hour in range(5)
        for name in DEFAULT_FEEDS[:6]
    ]
    rows += [
        (9, datetime(2024, 3, 11), "S0", name, 34.0, "a")
        for name in ("temperature", "humidity")
    ]
    rows += [
        (1, datetime(2024, 2, 15) + hour * HOUR, "steady é", "temperature", 27.3, "a")
        for hour in range(80)
    ]
    rng.shuffle(rows)
    return [(row_id, *row) for row_id, row in enumerate(rows, start=-3)]


def _updates(rng: Random, measurements: list[tuple]) -> list[tuple]:
    rows = []
    recent_rows = [
        row
        for row in measurements
        if datetime(2024, 2, 22, 20) <= row[2] and rng.random() < 0.7
    ]
    for _, network, timestamp, station, parameter, value, _ in recent_rows + rng.sample(
        measurements, 60
    ):
        timestamp += rng.choice([0, 0, 0, 2]) * DAY
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            fields = [timestamp, station, value, rng.choice(["a", "c"])]
            observed_at, station_id, reading, units = (
                None if rng.random() < 0.02 else field for field in fields
            )
            received_at = timestamp + rng.choice(
                [
                    -MINUTE,
                    0 * HOUR,
                    0 * HOUR,
                    HOUR,
                    HOUR,
                    61 * MINUTE,
                    3 * DAY,
                    12 * DAY,
                ]
            )
            rows.append(
                (
                    network,
                    observed_at,
                    station_id,
                    parameter,
                    reading,
                    units,
                    received_at,
                )
            )
            value = rng.choice([value + 1, 0.0, *_INVALID_VALUES[:1], 31.0])
    rng.shuffle(rows)
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    return rows_with_ids + rng.sample(rows_with_ids, 200) + rows_with_ids[:1] * 500


def _area_forecasts(rng: Random) -> list[tuple]:
    rows = []
    for network, area, hour in product(
        [*NETWORKS, 10], ["A0", "A1", "a1 ", "A2", "A5"], range(90)
    ):
        issued_at = (
            datetime(2024, 2, 18) + hour * HOUR + rng.choice([0, 0, 20]) * MINUTE
        )
        start = issued_at + rng.choice([0, 0, 0, -1, 1, 9]) * HOUR
        start, end = (
            rng.choice([*[bound] * 30, None, extreme_bound])
            for bound, extreme_bound in (
                (start, datetime(1900, 1, 1)),
                (start + 2 * HOUR, datetime(9999, 12, 31)),
            )
        )
        start, end = (end, start) if rng.random() < 0.03 else (start, end)
        text = rng.choice(["Fair", "Light RAIN", " showers", "Raİn", "ſhower"])
        if rng.random() < 0.8:
            rows.append((len(rows), network, issued_at, start, end, area, text, None))
    existing_issue_keys = [
        (1, datetime(2024, 3, day, hour, 30))
        for day, hour in product(range(1, 5), (2, 23))
    ]
    return rows + [
        (-row_id, *key, key[1], None, "Harbour", "Old", "X")
        for row_id, key in enumerate(existing_issue_keys, start=1)
    ]


def _daily_outlooks(rng: Random) -> list[tuple]:
    rows = []
    for network, day, hour, lead_days in product(
        NETWORKS, range(9, 26), (0, 5, 17), range(-1, 3)
    ):
        issued_at = datetime(2024, 2, day, hour, microsecond=rng.choice([0, 123456]))
        target_time = datetime(2024, 2, day + lead_days, rng.choice([*[0] * 12, 6]))
        typical_high = 33.0 if network == -2 else float(rng.randint(31, 35))
        low, high = (
            rng.choice([*[value] * 12, None, *_INVALID_VALUES[:4]])
            for value in (24.1, typical_high)
        )
        text = rng.choice(
            [
                "Fair",
                " fair  ",
                "FAIR\t",
                "É😀",
                "é😀",
                "",
                "long " * rng.choice([1, 1, 1, 8000]),
            ]
        )
        rows.append(
            (
                network,
                issued_at,
                target_time,
                rng.choice([None, "Monday "]),
                low,
                high,
                1e-300,
                None,
                "N",
                0.1,
                9.0,
                text,
                None,
            )
        )
    for day, hour in product((1, 2, 3, 4, 10), (2, 23)):
        issued_at = datetime(2024, 3, day, hour, 30)
        rows.append(
            (
                1,
                issued_at,
                issued_at + DAY,
                "Old",
                *[1.0] * 4,
                "S",
                1.0,
                1.0,
                "Old",
                "X",
            )
        )
    return [(row_id, *row) for row_id, row in enumerate(rows)]
