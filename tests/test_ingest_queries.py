"""Test the API response, landing file and ledger queries against a plain Python reference implementation."""

import json
from collections import defaultdict
from datetime import date
from itertools import groupby, product

from skyledger.queries import ingest
from tests.support import plain_json as pj
from tests.support.documents import DEFAULT_FEEDS, KNOWN_FEEDS
from tests.support.plain_elt import (
    ReferencePipeline,
    assemble_pages,
    date_range,
    file_name,
    parse_page_data,
    get_pagination_token,
)
from tests.support.tables import assert_same_rows, read_rows, parse_last_column_as_json


def test_unwrap_envelopes(spark, snapshot):
    expected = []
    for *page_key, status, body, _ in set(read_rows(snapshot, "api_pages")):
        envelope = pj.parse_object(body)
        data = parse_page_data(status, body)
        if status is None or not 200 <= status <= 299:
            result = "no_answer" if status is None else "http_error"
        else:
            result = (
                "malformed" if envelope is None else "no_data" if data is None else "ok"
            )
        code = pj.get_nested(envelope, "code")
        message = pj.get_nested(envelope, "errorMsg")
        code = code if type(code) is int and -(2**63) <= code < 2**63 else None
        expected.append(
            (
                *page_key,
                result,
                code,
                message if isinstance(message, str) else None,
                get_pagination_token(data or {}),
                data,
            )
        )
    assert_same_rows(
        parse_last_column_as_json(ingest.unwrap_envelopes(spark, snapshot)), expected
    )


def test_assemble_pages(spark, snapshot):
    expected = []
    for feed_day, pages in ReferencePipeline(snapshot).pages.items():
        details = ("failed", None, None, None, None)
        if assembled := assemble_pages(pages):
            is_complete, records_key, page_count, document = assembled
            details = (
                "complete" if is_complete else "truncated",
                records_key,
                page_count,
                len(document[records_key]),
                document,
            )
        expected.append((*feed_day, *details))
    assert_same_rows(
        parse_last_column_as_json(ingest.assemble_pages(spark, snapshot)), expected
    )


def test_schema_drift_report(spark, snapshot):
    unknown_fields = defaultdict(list)
    for _, network, feed, day, _, status, body, _ in set(
        read_rows(snapshot, "api_pages")
    ):
        if feed in KNOWN_FEEDS and pj.is_valid(
            feed, data := parse_page_data(status, body)
        ):
            for path in set(pj.unknown_keys(data, pj.get_feed_schema(feed))):
                unknown_fields[feed, path].append((day, network))
    expected = [
        (
            *key,
            len(occurrences),
            len({n for _, n in occurrences}),
            min(occurrences)[0],
            max(occurrences)[0],
        )
        for key, occurrences in unknown_fields.items()
    ]
    assert_same_rows(ingest.schema_drift_report(spark, snapshot), expected)


def test_validate_landing_files(spark, snapshot):
    expected = []
    for network, folder, name, content, _ in read_rows(snapshot, "landing_files"):
        if folder in KNOWN_FEEDS and name.endswith(".json"):
            result = ("malformed", None, True)
            if (document := pj.parse_object(content)) is not None:
                invalid_fields = sorted(
                    key
                    for key, schema in pj.get_feed_schema(folder).items()
                    if not pj.fits(document.get(key), schema)
                )
                result = (
                    "invalid" if invalid_fields else "valid",
                    ",".join(invalid_fields),
                    bool(invalid_fields),
                )
            expected.append((network, folder, name, *result))
    results_df = ingest.validate_landing_files(spark, snapshot)
    assert_same_rows(
        results_df.withColumn("message", results_df.message.isNotNull()), expected
    )


def test_normalize_payloads(spark, snapshot):
    expected = []
    for network, folder, name, content, _ in read_rows(snapshot, "landing_files"):
        if (
            folder in DEFAULT_FEEDS
            and pj.file_date(name)
            and pj.is_valid(folder, pj.parse_object(content))
        ):
            normalized = pj.normalize_document(folder, json.loads(content))
            locations = (
                normalized.get("stations")
                or normalized.get("region_metadata")
                or normalized.get("area_metadata")
                or [None]
            )
            summary = (
                ",".join(sorted(normalized)),
                len(pj.get_record_list(normalized)),
                pj.get_nested(locations[0], "location", "latitude"),
            )
            expected.append((network, folder, name, *summary, normalized))
    assert_same_rows(
        parse_last_column_as_json(ingest.normalize_payloads(spark, snapshot)), expected
    )


def test_import_download_ledger(spark, snapshot):
    download_times = {
        key: pj.as_time(raw_timestamp)
        for key, raw_timestamp in ReferencePipeline(snapshot).listed.items()
    }
    expected = [
        (*key, key[1] in KNOWN_FEEDS, None if timestamp is pj.UNREADABLE else timestamp)
        for key, timestamp in download_times.items()
    ]
    assert_same_rows(ingest.import_download_ledger(spark, snapshot), expected)


def test_pending_downloads(spark, snapshot):
    state, expected = ReferencePipeline(snapshot), []
    requested_days = date_range(date(2023, 3, 11), date(2024, 3, 10))
    for network, feed in product(
        state.networks("download_ledger", "landing_files"), DEFAULT_FEEDS
    ):
        for in_ledger, consecutive_keys in groupby(
            ((network, feed, day) for day in requested_days),
            key=state.listed.__contains__,
        ):
            days = [day for _, _, day in consecutive_keys]
            file_count = sum(
                (network, feed, file_name(feed, day)) in state.files for day in days
            )
            expected += (
                []
                if in_ledger
                else [(network, feed, days[0], days[-1], len(days), file_count)]
            )
    assert_same_rows(ingest.pending_downloads(spark, snapshot), expected)


def test_ledger_reconciliation(spark, snapshot):
    state, expected = ReferencePipeline(snapshot), []
    stages = [
        set(state.listed),
        {
            (network, folder, pj.file_date(name))
            for network, folder, name in state.files
            if pj.file_date(name)
        },
        *(
            {(network, feed, day) for network, day, feed in keys}
            for keys in (state.hashes, state.raw)
        ),
    ]
    for key in set.union(*stages) - set.intersection(*stages):
        flags = _, in_landing, in_load_ledger, in_raw = [
            key in stage for stage in stages
        ]
        if in_load_ledger != in_raw:
            finding = "ledger_without_data" if in_load_ledger else "data_without_ledger"
        else:
            finding = [
                ["only_listed", "not_loaded"],
                ["file_gone", "download_unrecorded"],
            ][in_raw][in_landing]
        expected += [(*key, *flags, finding)] if key[1] in DEFAULT_FEEDS else []
    assert_same_rows(ingest.ledger_reconciliation(spark, snapshot), expected)
