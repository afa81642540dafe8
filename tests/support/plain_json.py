"""Plain Python reference implementation of the per-document rules, sharing no code with the library."""

import json
import math
import re
from collections.abc import Iterator
from datetime import date, datetime, timedelta, timezone

from tests.support.documents import (
    DEFAULT_FEEDS,
    FORECAST_FEEDS,
    PSI_METRICS,
    REGIONS,
    STATION_FEEDS,
)

BROKEN, UNREADABLE = object(), object()

_POINT = {"latitude": "num", "longitude": "num"}
_PERIOD = {"start": "str", "end": "str", "text": "str"}
_WEATHER_CONDITION = {"code": "str?", "text": "str"}
_RANGE = {"low": "num", "high": "num", "unit": "str"}
_WIND = {"speed": {"low": "num", "high": "num"}, "direction": "str"}
_OUTLOOK = {
    "temperature": _RANGE,
    "relativeHumidity": _RANGE,
    "wind": _WIND,
    "forecast": _WEATHER_CONDITION,
}
_ISSUE_TIME_FIELDS = {"date": "str", "updatedTimestamp": "str", "timestamp": "str"}
_DAILY_FORECASTS = [{"timestamp": "str", "day": "str", **_OUTLOOK}]


def get_feed_schema(feed: str) -> dict:
    if feed in STATION_FEEDS:
        schema = {
            "stations": [
                {"id": "str", "deviceId": "str", "name": "str", "location": _POINT}
            ],
            "readings": [{"timestamp": "str", "data": ["open"]}],
            "readingType": "str",
            "readingUnit": "str",
        }
    elif feed in ("pm25", "psi"):
        readings = dict.fromkeys(
            PSI_METRICS if feed == "psi" else ["pm25_one_hourly"],
            dict.fromkeys(REGIONS, "num"),
        )
        schema = {
            "regionMetadata": [{"name": "str", "labelLocation": _POINT}],
            "items": [{**_ISSUE_TIME_FIELDS, "readings": readings}],
        }
    elif feed == "two-hour-forecast":
        schema = {
            "area_metadata": [{"name": "str", "label_location": _POINT}],
            "items": ["open"],
        }
    elif feed == "twenty-four-hour-forecast":
        periods = [
            {
                "timePeriod": _PERIOD,
                "regions": dict.fromkeys(REGIONS, _WEATHER_CONDITION),
            }
        ]
        schema = {
            "records": [
                {
                    **_ISSUE_TIME_FIELDS,
                    "general": {**_OUTLOOK, "validPeriod": _PERIOD},
                    "periods": periods,
                }
            ]
        }
    else:
        schema = {"records": ["daily" if feed == "four-day-forecast" else "open"]}
    return {**schema, "paginationToken": "str?"}


def parse_object(text: str | None) -> dict | None:
    def reject(_):
        raise ValueError

    def require_unique_keys(pairs):
        return dict(pairs) if len(dict(pairs)) == len(pairs) else reject(pairs)

    try:
        value = json.loads(
            text or "", parse_constant=reject, object_pairs_hook=require_unique_keys
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _is_num(value) -> bool:
    if isinstance(value, str):
        return bool(
            re.fullmatch(
                r"-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?", value.strip(" "), re.ASCII
            )
        )
    return type(value) in (int, float)


def _resolve_schema(value, schema):
    """Infer a four-day record's schema from its own fields; return any other schema unchanged."""
    if schema == "daily" and isinstance(value, dict):
        return {
            key: "str" if isinstance(member, str) else _DAILY_FORECASTS
            for key, member in value.items()
        }
    return schema


def fits(value, schema) -> bool:
    schema = _resolve_schema(value, schema)
    if isinstance(schema, dict):
        return isinstance(value, dict) and all(
            fits(value.get(key), subschema) for key, subschema in schema.items()
        )
    if isinstance(schema, list):
        return isinstance(value, list) and all(fits(item, schema[0]) for item in value)
    if schema == "num":
        return _is_num(value)
    return isinstance(value, {"str": str, "str?": str | None}.get(schema, dict))


def is_valid(feed: str, document) -> bool:
    return fits(document, get_feed_schema(feed))


def normalize_document(feed: str, document: dict, rename: bool = True) -> dict:
    def normalize_key(key: str) -> str:
        return (
            "location"
            if key.startswith("label")
            else "".join(f"_{c.lower()}" if c.isupper() else c for c in key)
        )

    def normalize_value(value, declared_schema):
        schema = _resolve_schema(value, declared_schema)
        if isinstance(schema, dict):
            convert_key = (
                normalize_key if rename and declared_schema != "daily" else str
            )
            return {
                convert_key(key): normalize_value(value.get(key), subschema)
                for key, subschema in schema.items()
            }
        if isinstance(schema, list):
            return [normalize_value(item, schema[0]) for item in value]
        return float(value) if schema == "num" else value

    return normalize_value(document, get_feed_schema(feed))


def unknown_keys(value, schema, path: str = "") -> Iterator[str]:
    schema = _resolve_schema(value, schema)
    if isinstance(schema, dict):
        for key, member in value.items():
            child_path = f"{path}.{key}" if path else key
            yield from (
                unknown_keys(member, schema[key], child_path)
                if key in schema
                else [child_path]
            )
    elif isinstance(schema, list):
        for item in value:
            yield from unknown_keys(item, schema[0], f"{path}[]")


def data_type(feed: str) -> str | None:
    return (
        "forecast"
        if feed in FORECAST_FEEDS
        else "reading" if feed in DEFAULT_FEEDS else None
    )


def parse_compact_date(text: str) -> date | None:
    try:
        return (
            date(int(text[:4]), int(text[4:6]), int(text[6:]))
            if re.fullmatch("[0-9]{8}", text)
            else None
        )
    except ValueError:
        return None


def file_date(name: str) -> date | None:
    return (
        parse_compact_date(name[:-5].split("_")[0]) if name.endswith(".json") else None
    )


def get_record_list(document: dict) -> list | None:
    return next(
        (
            document[key]
            for key in ("items", "records", "readings")
            if isinstance(document.get(key), list)
        ),
        None,
    )


def get_nested(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def as_time(value):
    if value is None:
        return None
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[-+]\d\d:[0-5]\d)?"
    )
    if not isinstance(value, str) or not re.fullmatch(pattern, value, re.ASCII):
        return UNREADABLE
    try:
        timestamp = datetime.fromisoformat(value)
    except ValueError:
        return UNREADABLE
    return (
        timestamp.astimezone(timezone(timedelta(hours=8))).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def as_number(value):
    return (
        None
        if value is None
        else (
            float(value)
            if _is_num(value) and math.isfinite(float(value))
            else UNREADABLE
        )
    )


def as_text(value):
    return (
        None
        if value is None
        else str(value) if type(value) in (str, int) else UNREADABLE
    )


def entries(document: dict | None, *path: str) -> list:
    """Return a tuple per entry of the array elements along ``path``, outermost first, or BROKEN where malformed."""

    def traverse(node, keys, ancestors):
        if not keys:
            return [ancestors]
        if not isinstance(node, dict) or keys[0] not in node:
            return []
        if not isinstance(node[keys[0]], list):
            return [BROKEN]
        return [
            entry
            for item in node[keys[0]]
            for entry in traverse(item, keys[1:], (*ancestors, item))
        ]

    return [BROKEN] if document is None else traverse(document, path, ())


def _require_value(value):
    return UNREADABLE if value is None else value


def _parse_outlook(node) -> tuple:
    def parse_range(*keys):
        return [
            _require_value(as_number(get_nested(node, *keys, bound)))
            for bound in ("low", "high")
        ]

    wind = _require_value(as_text(get_nested(node, "wind", "direction"))), *parse_range(
        "wind", "speed"
    )
    return (
        *parse_range("temperature"),
        *parse_range("relative_humidity"),
        *wind,
        *_parse_weather_condition(get_nested(node, "forecast")),
    )


def _parse_weather_condition(node) -> tuple:
    return _require_value(as_text(get_nested(node, "text"))), as_text(
        get_nested(node, "code")
    )


def _parse_timestamp(node):
    return _require_value(as_time(get_nested(node, "timestamp")))


def _parse_period_bounds(node) -> list:
    return [as_time(get_nested(node, "start")), as_time(get_nested(node, "end"))]


def _flatten_station_reading(feed, document, reading, entry):
    fields = (
        as_text(get_nested(entry, "stationId")),
        feed,
        as_number(get_nested(entry, "value")),
        as_text(document.get("reading_unit")),
    )
    return [(_parse_timestamp(reading), *map(_require_value, fields))]


def _flatten_air_quality(feed, _, item):
    def to_parameter_name(metric):
        if metric.startswith("so2_twenty"):
            return metric
        return (
            metric.replace("_twenty_four_hourly", "_24h")
            .replace("_eight_hour_max", "_8h")
            .replace("sub_", "sub")
        )

    parameters = (
        {metric: to_parameter_name(metric) for metric in PSI_METRICS}
        if feed == "psi"
        else {"pm25_one_hourly": "pm25"}
    )
    units = "index" if feed == "psi" else "mcg/m3"
    return [
        (
            _parse_timestamp(item),
            region,
            parameter,
            _require_value(as_number(get_nested(item, "readings", metric, region))),
            units,
        )
        for metric, parameter in parameters.items()
        for region in REGIONS
    ]


def _flatten_uv_index(_feed, _document, record):
    index = get_nested(record, "index")
    latest = index[0] if isinstance(index, list) and index else None
    return [
        (
            _require_value(as_time(get_nested(latest, "hour"))),
            "uv_index",
            _require_value(as_number(get_nested(latest, "value"))),
            "index",
        )
    ]


def _flatten_two_hour_forecast(_feed, _document, item, entry):
    area, text = (
        _require_value(as_text(get_nested(entry, key))) for key in ("area", "forecast")
    )
    return [
        (
            _parse_timestamp(item),
            area,
            *_parse_period_bounds(get_nested(item, "valid_period")),
            text,
            None,
        )
    ]


def _flatten_regional_forecast(_feed, _document, record, period):
    bounds = [
        _require_value(bound)
        for bound in _parse_period_bounds(get_nested(period, "time_period"))
    ]
    return [
        (
            _parse_timestamp(record),
            region,
            *bounds,
            *_parse_weather_condition(get_nested(period, "regions", region)),
        )
        for region in REGIONS
    ]


def _flatten_general_forecast(_feed, _document, record):
    general = get_nested(record, "general")
    return [
        (
            _parse_timestamp(record),
            *map(
                _require_value,
                _parse_period_bounds(get_nested(general, "valid_period")),
            ),
            *_parse_outlook(general),
        )
    ]


def _flatten_four_day_forecast(_feed, _document, record, entry):
    return [
        (
            _parse_timestamp(record),
            _parse_timestamp(entry),
            _require_value(as_text(get_nested(entry, "day"))),
            *_parse_outlook(entry),
        )
    ]


# Fact target -> (source feeds, path to its entries, number of leading key columns, function that flattens an entry).
TARGETS = {
    "station_measurements": (
        STATION_FEEDS,
        ("readings", "data"),
        3,
        _flatten_station_reading,
    ),
    "pm25_measurements": (["pm25"], ("items",), 3, _flatten_air_quality),
    "psi_measurements": (["psi"], ("items",), 3, _flatten_air_quality),
    "uv_index_measurements": (["uv-index"], ("records",), 2, _flatten_uv_index),
    "two_hour_forecasts": (
        ["two-hour-forecast"],
        ("items", "forecasts"),
        2,
        _flatten_two_hour_forecast,
    ),
    "regional_24h_forecasts": (
        ["twenty-four-hour-forecast"],
        ("records", "periods"),
        3,
        _flatten_regional_forecast,
    ),
    "general_24h_forecasts": (
        ["twenty-four-hour-forecast"],
        ("records",),
        2,
        _flatten_general_forecast,
    ),
    "four_day_forecasts": (
        ["four-day-forecast"],
        ("records", "forecasts"),
        2,
        _flatten_four_day_forecast,
    ),
}


def flatten(target: str, feed: str, document: dict | None) -> list[list[tuple] | None]:
    """Return the flattened rows of each entry in document order, with None for an invalid entry."""
    feeds, path, _, flatten_entry = TARGETS[target]
    target_entries = entries(document, *path) if feed in feeds else []
    flattened = [
        None if entry is BROKEN else flatten_entry(feed, document, *entry)
        for entry in target_entries
    ]
    return [
        rows if rows and not any(UNREADABLE in row for row in rows) else None
        for rows in flattened
    ]
