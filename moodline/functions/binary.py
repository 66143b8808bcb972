"""Big-endian encoding and decoding of longs and floats, as used by wide-column stores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The IEEE 754 single-precision layout.
FRACTION_BITS = 23
MIN_EXPONENT = -126
INFINITY_BITS = 0x7F800000
NAN_BITS = 0x7FC00000
SIGN_BIT = 0x80000000


def _to_bytes(number: Column, num_bytes: int) -> Column:
    return F.unhex(F.lpad(F.hex(number), 2 * num_bytes, "0"))


def long_to_bytes(number: Column) -> Column:
    return _to_bytes(number, 8)


def bytes_to_long(data: Column) -> Column:
    return F.conv(F.hex(data), 16, -10).cast("long")


def float_to_bytes(number: Column) -> Column:
    """Encode a 32-bit float as four bytes. Spark has no bit cast, so the fields are computed."""
    magnitude = F.abs(number.cast("double"))
    exponent = F.greatest(F.floor(F.log2(magnitude)), F.lit(MIN_EXPONENT))
    # The significand's leading bit carries into the exponent field. This also corrects for
    # log2 rounding slightly low at an exact power of two.
    significand = (magnitude * F.pow(F.lit(2.0), FRACTION_BITS - exponent)).cast("long")
    finite_bits = F.shiftleft(exponent - MIN_EXPONENT, FRACTION_BITS) + significand
    unsigned_bits = F.when(magnitude == float("inf"), INFINITY_BITS).otherwise(
        finite_bits
    )
    signed_bits = unsigned_bits + F.when(number < 0, SIGN_BIT).otherwise(0)
    return _to_bytes(F.when(F.isnan(number), NAN_BITS).otherwise(signed_bits), 4)


def bytes_to_float(data: Column) -> Column:
    bits = bytes_to_long(data)
    unsigned_bits = bits % SIGN_BIT
    exponent_offset = F.greatest(
        F.shiftright(unsigned_bits, FRACTION_BITS) - 1, F.lit(0)
    )
    significand = unsigned_bits - F.shiftleft(exponent_offset, FRACTION_BITS)
    magnitude = significand * F.pow(
        F.lit(2.0), exponent_offset + (MIN_EXPONENT - FRACTION_BITS)
    )
    return (
        F.when(unsigned_bits > INFINITY_BITS, float("nan"))
        .when(bits >= SIGN_BIT, -magnitude)
        .otherwise(magnitude)
        .cast("float")
    )
