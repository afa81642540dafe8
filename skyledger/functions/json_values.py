"""Strict JSON parsing and value extraction.

Each function takes and returns SQL expression strings, so they compose inside lambdas and a whole document is
validated in a single Spark expression. The expressions never raise: invalid input becomes null.
"""

import re
from datetime import timezone

from skyledger.functions.clock import LOCAL_OFFSET
from skyledger.functions.sql import interval, quote_literals

_NUMBER_PATTERN = r"^ *-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_CLOCK_TIME = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T"
    + _HOUR_MINUTE
    + r":[0-5][0-9](?:\.[0-9]{1,6})?"
)
_TIME_PATTERN = rf"^({_CLOCK_TIME})(?:Z|[+-]{_HOUR_MINUTE})?\z"
_LOCAL_SUFFIX = str(timezone(LOCAL_OFFSET)).removeprefix("UTC")
# Possible first characters of numbers, Infinity, booleans, arrays and objects when cast to strings.
_NON_STRING_STARTS = "-0123456789Itf[{"

# Consumes strings, text between values and short numbers, then captures the next number that parsing might round.
_NEXT_WIDE_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|-?[0-9.]{1,15}+(?![0-9.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,\]}])"
)
_WIDE_NUMBER_HINT_PATTERN = "[0-9](?:[eE]|[0-9.]{15})"
# JSON-escaped control characters that mark a string as an escaped number. Casting to double ignores them.
_ESCAPE_MARKER = r"\u0001\u0002\u0003\u0004\u0005\u0006"

# The path of the parsed value inside the result of ``parse``.
ROOT = "$[0]"


def parse(text: str) -> str:
    """Return a one-row generator of a variant with the JSON value at ``ROOT``; null unless the text is a single value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array that
    ends with its own hash as a sentinel. The sentinel is the second element only if there is no trailing content.
    Using a generator stops the optimizer from repeating the parse in every filter that uses its result.
    """
    wrapped = f"try_parse_json(concat('[', {text}, ',', CAST(xxhash64({text}) AS STRING), ']'))"
    hash_matches = f"try_variant_get(sealed, '$[1]', 'bigint') = xxhash64({text})"
    return f"explode(transform(array({wrapped}), sealed -> IF({hash_matches}, sealed, NULL)))"


def may_contain_wide_number(text: str) -> str:
    return f"({text} RLIKE '{_WIDE_NUMBER_HINT_PATTERN}')"


def escape_wide_numbers(text: str) -> str:
    """Escape JSON numbers with an exponent or many digits as marker-prefixed strings so Spark cannot round them."""
    escaped = f"""regexp_replace({text}, r'{_NEXT_WIDE_NUMBER_PATTERN}', r'$1"{re.escape(_ESCAPE_MARKER)}$2"')"""
    return f"IF({may_contain_wide_number(text)}, {escaped}, {text})"


def is_escaped_number(value: str) -> str:
    """Check whether a string value is a number escaped by ``escape_wide_numbers``."""
    return f"startswith({value}, '{_ESCAPE_MARKER}')"


def unescape_wide_numbers(text: str) -> str:
    """Restore escaped numbers in JSON text to their exact original literals."""
    unescaped = f"""regexp_replace(printed, r'"{re.escape(_ESCAPE_MARKER)}([0-9.eE+-]++)"', '$1')"""
    return f"transform(array({text}), printed -> IF(contains(printed, r'{_ESCAPE_MARKER}'), {unescaped}, printed))[0]"


def extract_json(text: str, path: str) -> str:
    """Extract the object or array at ``path`` as JSON text, preserving numeric precision."""
    return unescape_wide_numbers(
        f"get_json_object({escape_wide_numbers(text)}, '{path}')"
    )


def get(variant: str, path: str, sql_type: str = "variant") -> str:
    """Extract the value at ``path``. Parts that are missing or cannot be cast to ``sql_type`` become null."""
    return f"try_variant_get({variant}, '{path}', '{sql_type}')"


def keys(variant: str, path: str = "$") -> str:
    """Return the keys of the object at ``path`` without copying its values, or null if it is not an object."""
    return f"map_keys({get(variant, path, 'map<string,struct<>>')})"


def length(variant: str, path: str = "$") -> str:
    """Return the length of the array at ``path`` without copying its elements, or null if it is not an array."""
    return f"CAST(array_size({get(variant, path, 'array<struct<>>')}) AS BIGINT)"


def is_object(variant: str, path: str = "$") -> str:
    return f"({get(variant, path, 'struct<>')} IS NOT NULL)"


def is_string(variant: str) -> str:
    return f"(schema_of_variant({variant}) <=> 'STRING')"


def is_missing(variant: str) -> str:
    """Check whether the value is absent or JSON null."""
    return f"({variant} IS NULL OR is_variant_null({variant}))"


def is_number(variant: str) -> str:
    """Check whether the value is a JSON number or a numeric string."""
    matches_pattern = f"try_cast({variant} AS STRING) RLIKE r'{_NUMBER_PATTERN}'"
    has_numeric_type = (
        f"substr(schema_of_variant({variant}), 1, 7) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"
    )
    return f"coalesce({has_numeric_type} OR {matches_pattern}, false)"


def as_string(variant: str) -> str:
    """Return a JSON string unchanged, or null for any other type."""
    return f"IF({is_string(variant)}, try_cast({variant} AS STRING), NULL)"


def as_integer(variant: str) -> str:
    """Return a JSON integer that fits in 64 bits, or null for any other value."""
    return f"IF(schema_of_variant({variant}) = 'BIGINT', try_cast({variant} AS BIGINT), NULL)"


def as_text(spelling: str, variant: str) -> str:
    """Return a JSON string or integer as a string. Integers beyond 64 bits are parsed as high-precision decimals.

    ``spelling`` is the value cast to a string. The more expensive ``variant`` is read only if the type is ambiguous.
    """
    allowed_types = quote_literals(
        [
            "STRING",
            "BIGINT",
            *(f"DECIMAL({precision},0)" for precision in range(19, 39)),
        ]
    )
    validated = (
        f"IF(schema_of_variant({variant}) IN ({allowed_types}), {spelling}, NULL)"
    )
    return f"IF(contains('{_NON_STRING_STARTS}', substr({spelling}, 1, 1)), {validated}, {spelling})"


def as_number(spelling: str) -> str:
    """Parse a string in JSON number format as a finite double."""
    number = f"try_cast({spelling} AS DOUBLE)"
    return f"IF({spelling} RLIKE r'{_NUMBER_PATTERN}' AND abs({number}) < double('Infinity'), {number}, NULL)"


def as_time(spelling: str) -> str:
    """Parse an ISO 8601 string as a local timestamp in years 1 to 9999. Strings without an offset are assumed local."""
    local_offset = interval(LOCAL_OFFSET)
    offset_adjustment = f"""CASE
        WHEN endswith({spelling}, '{_LOCAL_SUFFIX}') THEN INTERVAL 0 SECONDS
        WHEN endswith({spelling}, 'Z') THEN {local_offset}
        WHEN substr({spelling}, -6, 1) IN ('+', '-')
            THEN {local_offset} - try_cast(substr({spelling}, -6) AS INTERVAL HOUR TO MINUTE)
        ELSE INTERVAL 0 SECONDS END"""
    local_time = f"try_cast(regexp_extract({spelling}, r'{_TIME_PATTERN}') AS TIMESTAMP_NTZ) + {offset_adjustment}"
    year_in_range = f"substr({spelling}, 1, 4) NOT IN ('0001', '9999') OR year({local_time}) IN (1, 2, 9998, 9999)"
    return f"IF({year_in_range}, {local_time}, NULL)"


def as_compact_date(spelling: str) -> str:
    """Parse a string of exactly eight digits as a YYYYMMDD date."""
    iso_date = f"concat_ws('-', substr({spelling}, 1, 4), substr({spelling}, 5, 2), substr({spelling}, 7, 2))"
    return rf"IF({spelling} RLIKE r'^(?!0000)[0-9]{{8}}\z', try_cast({iso_date} AS DATE), NULL)"
