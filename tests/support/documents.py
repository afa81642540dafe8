"""Build test documents in the weather API's response format. All names and values are synthetic."""

import json
import os
from datetime import date, datetime, time, timedelta, timezone
from random import Random

from skyledger.sources.warehouse import Warehouse
from tests.support.tables import local_path

REGIONS = ["west", "east", "central", "south", "north"]
STATION_FEEDS = ["temperature", "rainfall", "humidity", "wind-speed", "wind-direction"]
FORECAST_FEEDS = ["two-hour-forecast", "twenty-four-hour-forecast", "four-day-forecast"]
DEFAULT_FEEDS = [*STATION_FEEDS, "pm25", "psi", "uv-index", *FORECAST_FEEDS]
KNOWN_FEEDS = [*DEFAULT_FEEDS, "wbgt", "lightning"]
PSI_METRICS = [
    *(f"{name}_twenty_four_hourly" for name in ("psi", "pm25", "pm10", "so2")),
    *(f"{name}_eight_hour_max" for name in ("o3", "co")),
    "no2_one_hour_max",
    *(f"{name}_sub_index" for name in ("co", "o3", "pm10", "pm25", "so2")),
]


def build_api_response(data) -> str:
    return json.dumps({"code": 0, "errorMsg": None, "data": data})


def make_station_document(
    *readings: tuple[str, str, object], unit: str = "deg C", name: str = "Hill Road"
) -> dict:
    """Build a station feed document from (timestamp, station ID, value) readings."""
    return {
        "stations": [
            {
                "id": "S1",
                "deviceId": "D1",
                "name": name,
                "location": {"latitude": 1.35, "longitude": 103.8},
            }
        ],
        "readings": [
            {
                "timestamp": timestamp,
                "data": [{"stationId": station_id, "value": value}],
            }
            for timestamp, station_id, value in readings
        ],
        "readingType": "dry bulb",
        "readingUnit": unit,
    }


def write_landing_file(
    warehouse: Warehouse,
    folder: str,
    name: str,
    content: dict | str,
    modified_at: datetime | None = None,
):
    """Write a file to the landing zone for network 1."""
    path = local_path(warehouse.landing_root) / "1" / folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(content if isinstance(content, str) else json.dumps(content))
    if modified_at:
        epoch_seconds = modified_at.replace(
            tzinfo=timezone(timedelta(hours=8))
        ).timestamp()
        os.utime(path, (epoch_seconds, epoch_seconds))


def random_document(rng: Random, feed: str, day: date) -> dict:
    """Generate a valid document. Low-cardinality times and names produce duplicate keys within and across documents."""

    def make_list(factory, max_size=3):
        return [factory() for _ in range(rng.choice([0, *[max_size] * 6, 1, 2]))]

    def make_timestamp(days_ahead=0):
        local_time = datetime.combine(day, time(0, 30)) + timedelta(
            days=days_ahead, hours=rng.choice([-22, -1, 2, 23])
        )
        suffix, offset_minutes = rng.choice(
            [
                ("", 480),
                ("+08:00", 480),
                ("Z", 0),
                ("-03:30", -210),
                (".000+08:00", 480),
            ]
        )
        return (
            local_time + timedelta(minutes=offset_minutes - 480)
        ).isoformat() + suffix

    def make_number(low=20, high=26):
        value = rng.randint(low * 2, high * 2) / 2
        return rng.choice([value, value, int(value), str(value), f" {value}e0 "])

    def make_location():
        return {
            "latitude": rng.choice([1.3, 1.35, "1.4"]),
            "longitude": rng.choice([103.8, 103.85]),
        }

    def make_period():
        return {
            "start": make_timestamp(),
            "end": make_timestamp(rng.choice([0, 1, 1, 900_000])),
            "text": "day",
        }

    def make_forecast():
        return {
            "text": rng.choice(["Fair", "Showers ", "Brûme"]),
            **rng.choice([{}, {"code": None}, {"code": "SH"}]),
        }

    def make_outlook():
        ranges = {
            key: {"low": make_number(20, 22), "high": make_number(23), "unit": "u"}
            for key in ("temperature", "relativeHumidity")
        }
        return {
            **ranges,
            "wind": {
                "speed": {"low": make_number(), "high": make_number()},
                "direction": "NE",
            },
            "forecast": make_forecast(),
        }

    def make_issue_metadata():
        return {
            "date": str(day),
            "updatedTimestamp": make_timestamp(),
            "timestamp": make_timestamp(),
        }

    def make_area_name():
        return rng.choice(["Harbour", "harbour", "Uplands "])

    def make_station():
        return {
            "id": f"S{rng.randint(1, 3)}",
            "deviceId": rng.choice("AAB"),
            "name": make_area_name(),
            "location": make_location(),
        }

    def make_station_reading():
        return {
            "stationId": rng.choice(["S1", "S2", "s1", 7, "7"]),
            "value": make_number(),
            "note": {"checked": None},
        }

    def make_two_hour_item():
        item = {
            "timestamp": make_timestamp(),
            "valid_period": make_period(),
            "forecasts": make_list(
                lambda: {"area": make_area_name(), "forecast": make_area_name()}
            ),
        }
        return {
            key: value
            for key, value in item.items()
            if key == "timestamp" or rng.random() < 0.85
        }

    def make_24_hour_record():
        periods = make_list(
            lambda: {
                "timePeriod": make_period(),
                "regions": {region: make_forecast() for region in REGIONS},
            }
        )
        return {
            **make_issue_metadata(),
            "general": {**make_outlook(), "validPeriod": make_period()},
            "periods": periods,
        }

    def make_four_day_record():
        return {
            "timestamp": make_timestamp(),
            "forecasts": make_list(
                lambda: {
                    "timestamp": make_timestamp(1),
                    "day": "Monday",
                    **make_outlook(),
                }
            ),
        }

    if feed in STATION_FEEDS:
        readings = make_list(
            lambda: {
                "timestamp": make_timestamp(),
                "data": make_list(make_station_reading),
            }
        )
        unit = rng.choice(["deg C", "°C"])
        return {
            "stations": make_list(make_station),
            "readings": readings,
            "readingType": "mean",
            "readingUnit": unit,
        }
    if feed in ("pm25", "psi"):
        metrics = PSI_METRICS if feed == "psi" else ["pm25_one_hourly"]
        return {
            "regionMetadata": make_list(
                lambda: {
                    "name": rng.choice([*REGIONS, "national"]),
                    "labelLocation": make_location(),
                }
            ),
            "items": make_list(
                lambda: {
                    **make_issue_metadata(),
                    "readings": {
                        m: {r: make_number(25) for r in REGIONS} for m in metrics
                    },
                }
            ),
        }
    if feed == "two-hour-forecast":
        return {
            "area_metadata": make_list(
                lambda: {"name": make_area_name(), "label_location": make_location()}
            ),
            "items": make_list(make_two_hour_item),
        }
    record_factory = {
        "uv-index": lambda: {
            "index": [
                {"hour": make_timestamp(), "value": make_number()},
                {"hour": None},
            ]
        },
        "twenty-four-hour-forecast": make_24_hour_record,
        "four-day-forecast": make_four_day_record,
    }.get(
        feed,
        lambda: rng.choice(
            [
                {},
                {
                    "b": None,
                    "A": [1, {"c": "2.50"}],
                    "é": 0.125,
                    "😀": '\n"',
                    "ｚ": True,
                },
            ]
        ),
    )
    return {"records": make_list(record_factory)}


# Synthetic malformed and boundary values that exercise the edge cases of every parsing rule.
_MALFORMED_VALUES = [
    *(None, None, None, True, 7, 1.5, 10**25, [], [None], {}, {"x": 1}, "", "n/a"),
    *("NaN", "Infinity", "1d", "+1", ".5", "01", "1\n", "0x10", "[1]"),
    *(
        "2024",
        "2024-03-03",
        "2024-02-30T00:00:00",
        "2024-03-03T24:00:00",
        "2024-03-03 01:00:00",
    ),
    *(
        "2024-03-03T01:00:00\n",
        "2024-03-03T01:00:00.1234567",
        "2024-03-03T01:00:60",
        "2024-03-03T01:00:00+0800",
    ),
    *(
        "2024-03-03T01:00:00.123456+23:59",
        "2024-03-10T02:30:00.5",
        "2024-03-03T01:00:00z",
    ),
]


def mutate_document(rng: Random, document: dict) -> dict:
    """Return a copy with one random mutation at any depth: a deleted value, a malformed value or an unexpected key."""
    mutated = node = json.loads(json.dumps(document))
    while True:
        key = rng.choice(list(node) if isinstance(node, dict) else range(len(node)))
        container_keys = [
            k
            for k in (node if isinstance(node, dict) else [key])
            if isinstance(node[k], dict | list) and node[k]
        ]
        if not container_keys or rng.random() < 0.25:
            break
        node = node[rng.choice(container_keys)]
    mutation_choice = rng.random()
    if mutation_choice < 0.2:
        del node[key]
    elif mutation_choice < 0.5 and isinstance(node, dict):
        node[rng.choice(["extra", "Name", "national"])] = rng.choice(
            [None, {"inner": 1}, "text"]
        )
    else:
        node[key] = rng.choice(_MALFORMED_VALUES)
    return mutated


def corrupt_json(rng: Random, text: str) -> str:
    """Corrupt JSON text so that it no longer parses as a single, strictly valid JSON object."""
    corrupted_variants = [
        text[: len(text) // 2],
        "",
        f"[{text}]",
        f"{text} x",
        f"{text}]",
        text * 2,
        f"{text},0",
        "null",
        "<html>",
    ]
    return rng.choice(
        [
            *corrupted_variants,
            '{"a":1,"a":2,' + text[1:],
            '{"a":NaN,' + text[1:],
            "\ufeff" + text,
        ]
    )
