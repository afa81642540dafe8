"""In-memory reference implementation of the extract, load and transform stages, used to verify the Spark jobs."""

import hashlib
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import product

from tests.support import plain_json as pj
from tests.support.documents import DEFAULT_FEEDS, STATION_FEEDS
from tests.support.tables import read_rows

WEATHER_TARGETS = ("station_measurements", "pm25_measurements", "psi_measurements")
FACT_TABLES = {
    "weather_measurements": WEATHER_TARGETS,
    "national_measurements": ("uv_index_measurements",),
    **{name: (name,) for name in pj.TARGETS if name.endswith("forecasts")},
}
# Dimension -> (source feeds, JSON array key, text fields of each entry with the natural key first).
LOCATION_DIMENSIONS = {
    "stations": (STATION_FEEDS, "stations", ("id", "name", "device_id")),
    "regions": (["pm25", "psi"], "region_metadata", ("name",)),
    "areas": (["two-hour-forecast"], "area_metadata", ("name",)),
}


def date_range(start: date, end: date) -> list[date]:
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def file_name(feed: str, day: date) -> str:
    return f"{day:%Y%m%d}_{feed}.json"


def parse_page_data(status: int | None, body: str | None) -> dict | None:
    data = pj.get_nested(pj.parse_object(body), "data")
    return (
        data
        if status is not None and 200 <= status <= 299 and isinstance(data, dict)
        else None
    )


def get_pagination_token(data: dict) -> str | None:
    token = data.get("paginationToken")
    return token if isinstance(token, str) and token else None


def assemble_pages(pages: dict[int, dict | None]) -> tuple | None:
    """Merge pages and return (is_complete, list_key, page_count, document), or None if page 1 is missing or invalid."""
    first_page = pages.get(1) or {}
    list_key = next(
        (key for key in ("items", "records", "readings") if key in first_page), None
    )
    if not isinstance(first_page.get(list_key), list):
        return None
    records, tokens = list(first_page[list_key]), [get_pagination_token(first_page)]
    while tokens[-1]:
        page = pages.get(len(tokens) + 1) or {}
        if (
            not isinstance(page.get(list_key), list)
            or get_pagination_token(page) in tokens
        ):
            break
        records += page[list_key]
        tokens.append(get_pagination_token(page))
    document = {
        name: value
        for name, value in {**first_page, list_key: records}.items()
        if name != "paginationToken"
    }
    return tokens[-1] is None, list_key, len(tokens), document


def resolve_latest_rows(target: str, documents: list[tuple]) -> list[tuple]:
    """Return the latest row per key from (network, feed, document) tuples ordered oldest first.

    Measurements retain the units of the first row for each key.
    """
    n_key_columns = pj.TARGETS[target][2]
    rows_by_key = {}
    for network, feed, document in documents:
        for row in (
            row for entry in pj.flatten(target, feed, document) for row in entry
        ):
            key = (network, *row[:n_key_columns])
            preserve_units = key in rows_by_key and target.endswith("measurements")
            rows_by_key[key] = (
                (row[n_key_columns], rows_by_key[key][1])
                if preserve_units
                else row[n_key_columns:]
            )
    return [(*key, *values) for key, values in rows_by_key.items()]


class ReferencePipeline:
    """Reference ELT pipeline whose stages update a snapshot's in-memory state in place."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.pages = defaultdict(dict)
        for _, network, feed, day, page_no, status, body, _ in sorted(
            self.rows("api_pages"), key=lambda row: row[0]
        ):
            self.pages[network, feed, day][page_no] = parse_page_data(status, body)
        self.listed = {
            (network, feed, pj.parse_compact_date(date_key)): timestamp
            for network, text in self.rows("download_ledger")
            for feed, days in (pj.parse_object(text) or {}).items()
            if isinstance(days, dict)
            for date_key, timestamp in days.items()
            if pj.parse_compact_date(date_key)
        }
        self.files = {
            (network, folder, name): (
                pj.parse_object(content),
                hashlib.sha256(content.encode()).hexdigest(),
                modified_at,
            )
            for network, folder, name, content, modified_at in self.rows(
                "landing_files"
            )
        }
        self.hashes = {
            (network, day, feed): digest
            for network, day, _, feed, _, digest, _ in self.rows("load_ledger")
        }
        raw_records = {
            (network, day, feed): (data_type, text, loaded_at)
            for network, day, data_type, feed, text, loaded_at in self.rows(
                "raw_documents"
            )
        }
        self.raw = {
            key: pj.parse_object(text) for key, (_, text, _) in raw_records.items()
        }
        self.kinds = {key: data_type for key, (data_type, _, _) in raw_records.items()}
        end_times = {
            (row[0], row[1]): row[4]
            for row in self.rows("transform_ledger")
            if row[5] == "completed"
        }
        reloaded_days = {
            key[:2]
            for key, (_, _, loaded_at) in raw_records.items()
            if loaded_at and end_times.get(key[:2]) and loaded_at > end_times[key[:2]]
        }
        self.done = end_times.keys() - reloaded_days

    def rows(self, table_name: str) -> list[tuple]:
        return read_rows(self.data_dir, table_name)

    def networks(self, *table_names: str) -> set[int]:
        return {
            row[name == "api_pages"] for name in table_names for row in self.rows(name)
        }

    def download(self, network: int, feed: str, day: date) -> tuple[bool, dict] | None:
        assembled = assemble_pages(self.pages.get((network, feed, day), {}))
        return (
            (assembled[0], assembled[3])
            if assembled and pj.is_valid(feed, assembled[3])
            else None
        )

    def extract(self, networks, days) -> list[tuple]:
        outcomes = []
        for network, feed, day in product(networks, DEFAULT_FEEDS, days):
            outcome = (
                "skipped" if (network, feed, day) in self.listed else "failed",
                None,
                None,
                None,
            )
            if outcome[0] == "failed" and (
                downloaded := self.download(network, feed, day)
            ):
                is_complete, document = downloaded
                self.files[network, feed, file_name(feed, day)] = (
                    document,
                    "new",
                    datetime.max,
                )
                outcome = (
                    "downloaded",
                    f"{feed}/{file_name(feed, day)}",
                    len(pj.get_record_list(document)),
                    is_complete,
                )
            outcomes.append((network, feed, day, *outcome))
        return outcomes

    def load(self, days=None) -> list[tuple]:
        """Load landing files with a date in their name, most recently modified first, and return their outcomes."""
        outcomes, seen_keys = [], set()
        for network, folder, name in sorted(
            self.files, key=lambda key: (self.files[key][2], key[2]), reverse=True
        ):
            document, digest, _ = self.files[network, folder, name]
            day = pj.file_date(name)
            key = (network, day, folder)
            if day is None or (days is not None and day not in days):
                continue
            if folder not in DEFAULT_FEEDS or not pj.is_valid(folder, document):
                outcome = "failed" if folder in DEFAULT_FEEDS else "unsupported"
            elif key in seen_keys or self.hashes.get(key) == digest:
                outcome = "superseded" if key in seen_keys else "unchanged"
                seen_keys.add(key)
            else:
                outcome = "replaced" if key in self.raw else "inserted"
                seen_keys.add(key)
                self.raw[key], self.hashes[key] = (
                    pj.normalize_document(folder, document),
                    digest,
                )
                self.done.discard((network, day))
            outcomes.append(
                (network, folder, name, day, pj.data_type(folder), digest, outcome)
            )
        return outcomes

    def faulty_days(self, *targets: str) -> set[tuple]:
        return {
            key[:2]
            for key, doc in self.raw.items()
            for target in targets
            if None in pj.flatten(target, key[2], doc)
        }

    def facts(self, targets, days=None) -> list[tuple]:
        """Return fact rows for the given (network, day) pairs, by default those with no invalid entry for the target."""
        rows = []
        for target in targets:
            selected_days = (
                {key[:2] for key in self.raw} - self.faulty_days(target)
                if days is None
                else days
            )
            rows += resolve_latest_rows(
                target,
                [
                    (key[0], key[2], self.raw[key])
                    for key in sorted(self.raw)
                    if key[:2] in selected_days
                ],
            )
        return rows

    def statuses(self, network_days) -> dict[tuple, str]:
        invalid_days = self.faulty_days(*pj.TARGETS)
        return {
            day: (
                "skipped"
                if day in self.done
                else "failed" if day in invalid_days else "completed"
            )
            for day in network_days
        }

    def listings(self, dimension: str) -> list[tuple]:
        """Return the network, day, text fields and coordinates of every valid location record, oldest first."""
        feeds, list_key, fields = LOCATION_DIMENSIONS[dimension]
        records = []
        for network, day, feed in sorted(self.raw):
            for entry in (
                pj.entries(self.raw[network, day, feed], list_key)
                if feed in feeds
                else []
            ):
                location = None if entry is pj.BROKEN else entry[0]
                values = [
                    pj.as_text(pj.get_nested(location, field)) for field in fields
                ]
                values += [
                    pj.as_number(pj.get_nested(location, "location", axis))
                    for axis in ("latitude", "longitude")
                ]
                if None not in values and pj.UNREADABLE not in values:
                    records.append((network, day, *values))
        return records

    def places(self, dimension: str) -> dict[tuple, list]:
        return {
            (network, key): attributes
            for network, _, key, *attributes in self.listings(dimension)
        }
