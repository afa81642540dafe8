"""Test flattening of each document type, using synthetic documents and hand-written expected rows."""

import json
from datetime import date, datetime

import pytest

from skyledger.feeds import PSI_PARAMETERS
from skyledger.operators import facts
from skyledger.operators.entries import raw_as_documents
from tests.support.tables import assert_same_rows, make_dataframe


def make_timestamp(hour: int, day: int = 1) -> datetime:
    return datetime(2024, 12, day, hour)


def make_iso_timestamp(hour: int, day: int = 1) -> str:
    return f"{make_timestamp(hour, day).isoformat()}+08:00"


REGIONAL_READINGS = {
    "west": 7.0,
    "east": 9.0,
    "central": 12.0,
    "south": 8.0,
    "north": 6.0,
}
PSI_NAMES = """psi_24h pm25_24h pm10_24h o3_8h co_8h co_subindex o3_subindex pm10_subindex pm25_subindex so2_subindex
    so2_twenty_four_hourly no2_one_hour_max""".split()
OUTLOOK = {
    "temperature": {"low": 24, "high": 33, "unit": "C"},
    "relative_humidity": {"low": 60, "high": 95, "unit": "%"},
    "wind": {"speed": {"low": 10, "high": 20}, "direction": "NE"},
    "forecast": {"code": "SH", "text": "Showers"},
}
OUTLOOK_ROW = 24.0, 33.0, 60.0, 95.0, "NE", 10.0, 20.0, "Showers", "SH"
REGIONAL_CONDITIONS = [
    ("west", "Showers", "SH"),
    ("east", "Cloudy", "CL"),
    ("central", "Fair", "FA"),
    ("south", "Windy", "WD"),
]
TWENTY_FOUR_HOUR_FORECAST = {
    "timestamp": make_iso_timestamp(5),
    "general": {
        **OUTLOOK,
        "valid_period": {
            "start": make_iso_timestamp(6),
            "end": make_iso_timestamp(6, 2),
        },
    },
    "periods": [
        {
            "time_period": {
                "start": make_iso_timestamp(6),
                "end": make_iso_timestamp(12),
            },
            "regions": {"north": {"text": "Hazy"}}
            | {
                name: {"text": text, "code": code}
                for name, text, code in REGIONAL_CONDITIONS
            },
        }
    ],
}
TWO_HOUR_FORECAST = {
    "timestamp": make_iso_timestamp(6),
    "valid_period": {"start": make_iso_timestamp(6), "end": make_iso_timestamp(8)},
    "forecasts": [
        {"area": "Harbour", "forecast": "Cloudy"},
        {"area": "Uplands", "forecast": "Showers"},
    ],
}
UV_RECORDS = [
    {
        "index": [
            {"hour": make_iso_timestamp(9), "value": 2},
            {"hour": make_iso_timestamp(8), "value": 1},
        ]
    },
    {"index": [{"hour": make_iso_timestamp(9), "value": 2}]},
]
CASES = {
    facts.PM25_MEASUREMENTS: (
        "pm25",
        {
            "items": [
                {
                    "timestamp": make_iso_timestamp(1),
                    "readings": {"pm25_one_hourly": REGIONAL_READINGS},
                }
            ]
        },
        [
            (make_timestamp(1), region, "pm25", value, "mcg/m3")
            for region, value in REGIONAL_READINGS.items()
        ],
    ),
    facts.PSI_MEASUREMENTS: (
        "psi",
        {
            "items": [
                {
                    "timestamp": make_iso_timestamp(1),
                    "readings": dict.fromkeys(PSI_PARAMETERS, REGIONAL_READINGS),
                }
            ]
        },
        [
            (make_timestamp(1), region, name, value, "index")
            for region, value in REGIONAL_READINGS.items()
            for name in PSI_NAMES
        ],
    ),
    facts.UV_INDEX_MEASUREMENTS: (
        "uv-index",
        {"records": UV_RECORDS},
        [(make_timestamp(9), "uv_index", 2.0, "index")],
    ),
    facts.TWO_HOUR_FORECASTS: (
        "two-hour-forecast",
        {"items": [TWO_HOUR_FORECAST]},
        [
            (
                make_timestamp(6),
                "Harbour",
                make_timestamp(6),
                make_timestamp(8),
                "Cloudy",
                None,
            ),
            (
                make_timestamp(6),
                "Uplands",
                make_timestamp(6),
                make_timestamp(8),
                "Showers",
                None,
            ),
        ],
    ),
    facts.REGIONAL_24H_FORECASTS: (
        "twenty-four-hour-forecast",
        {"records": [TWENTY_FOUR_HOUR_FORECAST]},
        [
            (
                make_timestamp(5),
                region,
                make_timestamp(6),
                make_timestamp(12),
                text,
                code,
            )
            for region, text, code in [*REGIONAL_CONDITIONS, ("north", "Hazy", None)]
        ],
    ),
    facts.GENERAL_24H_FORECASTS: (
        "twenty-four-hour-forecast",
        {"records": [TWENTY_FOUR_HOUR_FORECAST]},
        [(make_timestamp(5), make_timestamp(6), make_timestamp(6, 2), *OUTLOOK_ROW)],
    ),
    facts.FOUR_DAY_FORECASTS: (
        "four-day-forecast",
        {
            "records": [
                {
                    "timestamp": make_iso_timestamp(5),
                    "forecasts": [
                        {
                            "timestamp": make_iso_timestamp(0, 2),
                            "day": "Monday",
                            **OUTLOOK,
                        }
                    ],
                }
            ]
        },
        [(make_timestamp(5), make_timestamp(0, 2), "Monday", *OUTLOOK_ROW)],
    ),
}


def make_documents_df(spark, feed: str, payload: dict):
    row = 1, date(2024, 12, 1), "any", feed, json.dumps(payload), None
    return raw_as_documents(make_dataframe(spark, "raw_documents", [row]))


@pytest.mark.parametrize("target", CASES, ids=lambda target: target.name)
def test_document_flattens_to_expected_rows(spark, target):
    feed, payload, expected = CASES[target]
    assert_same_rows(
        facts.extract_valid_facts(make_documents_df(spark, feed, payload), target).drop(
            "network_id"
        ),
        expected,
    )


def test_strict_mode_accepts_identical_uv_records_but_not_conflicting_ones(spark):
    target = facts.UV_INDEX_MEASUREMENTS
    records = [*UV_RECORDS, {"index": [{"hour": make_iso_timestamp(9), "value": 3}]}]
    entries = target.flatten(make_documents_df(spark, "uv-index", {"records": records}))
    entries = facts.flag_duplicates(entries, target.table)
    assert_same_rows(
        entries.select("outer_index", "problem"),
        [(0, None), (1, None), (2, "the key is repeated")],
    )
