"""Test that every stage preserves numbers exceeding the range or precision of double and decimal types."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from skyledger.queries.catalog import all_queries
from tests.support.tables import write_snapshot

RECORD = r"""{"at": 1709251200.123456789, "far": [1e400, -2.5E-400], "id": 12345678901234567890123456789012345678901,
    "plain": -27.5, "quoted": "1e400 \\\" 1e400, ", "long": 0.10000000000000000000000000000000000000000001 }"""
DOCUMENT = f'{{"records": [{RECORD}]}}'


def parse_json_with_decimals(text: str):
    return json.loads(text, parse_float=Decimal)


@pytest.fixture(scope="module")
def wide(tmp_path_factory) -> str:
    now = datetime(2024, 3, 11)
    body = f'{{"code": 0, "data": {DOCUMENT}}}'
    pages = [(1, 1, "wbgt", date(2024, 3, 5), 1, 200, body, now)]
    files = [(1, "uv-index", "20240305_uv-index.json", DOCUMENT, now)]
    return str(
        write_snapshot(
            tmp_path_factory.mktemp("wide"), api_pages=pages, landing_files=files
        )
    )


@pytest.mark.parametrize(
    "name", ["unwrap_envelopes", "assemble_pages", "normalize_payloads"]
)
def test_preserves_arbitrary_precision_numbers(spark, wide, name):
    [row] = all_queries()[name](spark, wide).collect()
    payload = parse_json_with_decimals(row[-1])
    assert payload.get("records", [payload]) == [parse_json_with_decimals(RECORD)]
