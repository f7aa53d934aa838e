"""Energy aggregations over power readings, with rounding that is independent of summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantroom.functions.clock import HOUR, MINUTE

# Sensors report every 15 minutes. Each reading counts as one full interval, regardless of the actual gap.
READING_SECONDS = 15 * MINUTE
READING_HOURS = READING_SECONDS / HOUR

# A scale of 20 preserves every digit of a double from 0.1 W up. POWER_REMAINDER is the residual for smaller values.
EXACT_POWER = "CAST(power_consumption AS DECIMAL(24, 20))"
POWER_REMAINDER = (
    f"if(power_consumption < 1e-4, power_consumption - double({EXACT_POWER}), 0)"
)


def energy_kwh(reading_hours: float = READING_HOURS) -> Column:
    """Aggregate power readings into total energy in kWh."""
    return F.expr(f"sum(power_consumption) * {reading_hours}D")


def exact_energy_kwh(reading_hours: float = READING_HOURS) -> Column:
    """Aggregate power readings into total energy in kWh using decimal arithmetic.

    Use this for values that will be rounded. Multiplying a two-decimal power value by 0.25 often
    produces an exact rounding tie, where floating-point error would determine the rounding direction.
    """
    return F.expr(f"sum({EXACT_POWER}) * {reading_hours}BD")


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide two non-negative exact numbers and round half up to two decimal places.

    The last digit is derived from the remainder to avoid double rounding, since decimal division already rounds.
    """
    scaled_dividend = dividend * 100
    remainder = scaled_dividend % divisor
    scaled_quotient = (scaled_dividend - remainder) / divisor + (
        remainder * 2 >= divisor
    ).cast("int")
    return scaled_quotient.cast("double") / 100
