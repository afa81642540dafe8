"""Range validation for readings, and derived weather metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive bounds for valid readings. Units, in order: degrees Celsius, millimetres, percent, knots, compass degrees.
VALID_RANGES = {
    "temperature": (-10, 50),
    "rainfall": (0, 200),
    "humidity": (0, 100),
    "wind-speed": (0, 150),
    "wind-direction": (0, 360),
}
AIR_QUALITY_RANGE = (0, 1000)

# Coefficients of the Magnus formula for vapour pressure over water. Units: hPa, dimensionless, degrees Celsius.
_MAGNUS_PRESSURE = 6.112
_MAGNUS_SLOPE = 17.62
_MAGNUS_OFFSET = 243.12


def _range_predicate(parameter: str | None, column: str = "value") -> str:
    low, high = VALID_RANGES.get(parameter, AIR_QUALITY_RANGE)
    return f"({column} >= {low} AND {column} <= {high})"


def in_range() -> Column:
    """Check whether ``value`` is in the valid range for the row's ``parameter``. NaN and infinities are invalid."""
    when_clauses = " ".join(
        f"WHEN '{parameter}' THEN {_range_predicate(parameter)}"
        for parameter in VALID_RANGES
    )
    return F.expr(f"CASE parameter {when_clauses} ELSE {_range_predicate(None)} END")


def is_usable_reading(*parameters: str) -> Column:
    """Check whether a row is an in-range reading of one of the given parameters. Supports predicate pushdown."""
    return F.expr(
        " OR ".join(
            f"(parameter = '{parameter}' AND {_range_predicate(parameter)})"
            for parameter in parameters
        )
    )


def in_parameter_range(column: str, parameter: str) -> Column:
    """Check whether ``column`` is in the valid range for ``parameter``."""
    return F.expr(_range_predicate(parameter, column))


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"IF(abs({column}) < double('Infinity'), {column}, NULL)")


def _log_vapour_ratio(temperature: str, humidity: str) -> str:
    return f"(ln({humidity} / 100) + {_MAGNUS_SLOPE}D * {temperature} / ({_MAGNUS_OFFSET}D + {temperature}))"


def dew_point(temperature: str, humidity: str) -> Column:
    """Compute the dew point in degrees Celsius. Relative humidity must be above zero."""
    log_ratio = _log_vapour_ratio(temperature, humidity)
    return F.expr(f"{_MAGNUS_OFFSET}D * {log_ratio} / ({_MAGNUS_SLOPE}D - {log_ratio})")


def humidex(temperature: str, humidity: str) -> Column:
    """Compute the humidex (apparent temperature): air temperature adjusted for vapour pressure in excess of 10 hPa."""
    vapour_pressure = (
        f"{_MAGNUS_PRESSURE}D * exp({_log_vapour_ratio(temperature, humidity)})"
    )
    return F.expr(f"{temperature} + 5D / 9D * ({vapour_pressure} - 10)")


def zero_if_tiny(expression: str) -> Column:
    """Replace near-zero values with zero to remove floating-point summation error."""
    return F.expr(f"IF(abs({expression}) < 1e-9, 0D, {expression})")
