"""String expressions for form parsing, display formatting, base64 encoding and image paths."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PLATE_LENGTH, MAX_PLATE_LENGTH = 3, 15
_PLATE_LENGTHS = range(MIN_PLATE_LENGTH, MAX_PLATE_LENGTH + 1)
_PLATE_PATTERN = rf"\A[A-Z0-9]{{{MIN_PLATE_LENGTH},{MAX_PLATE_LENGTH}}}\z"


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def default_if_empty(text: Column, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return F.coalesce(null_if_empty(text), F.lit(default))


def clean_plate(text: Column) -> Column:
    """Uppercase plate text and keep only A-Z and 0-9. Return null unless 3 to 15 characters remain."""
    # Under a Turkish default locale, ``upper`` alone may map i to a dotted capital, which the regex would strip.
    uppercased = F.upper(F.replace(text, F.lit("i"), F.lit("I")))
    cleaned = F.regexp_replace(uppercased, "[^A-Z0-9]+", "")
    return F.when(is_plate(text), text).when(
        F.length(cleaned).isin(*_PLATE_LENGTHS), cleaned
    )


def is_plate(text: Column) -> Column:
    """Check whether a string is already a normalized plate number."""
    return text.rlike(_PLATE_PATTERN)


def to_base64(content: Column) -> Column:
    """Encode bytes as standard base64 without line breaks."""
    return F.replace(F.base64(content), F.lit("\r\n"), F.lit(""))


def is_base64(text: Column) -> Column:
    """Check whether a string is standard padded base64 with no whitespace."""
    return (F.octet_length(text) % 4 == 0) & text.rlike(r"\A[A-Za-z0-9+/]*+={0,2}\z")


def from_base64(text: Column) -> Column:
    """Decode standard base64, returning null for invalid input."""
    return F.when(is_base64(text), F.unbase64(text))


def file_name(path: Column) -> Column:
    """Return the basename of a path."""
    return F.substring_index(path, "/", -1)


def join_path(directory: str, name: Column) -> Column:
    """Join a directory and a file name into a path."""
    return F.concat(F.lit(f"{directory}/"), name)


def snapshot_name(number: Column) -> Column:
    """Build the file name for a numbered evidence image."""
    return F.concat(F.lit("car_"), number.cast("string"), F.lit(".png"))


def typed_id(text: Column) -> Column:
    """Parse form input as an ID of 1 to 18 digits, allowing surrounding spaces. Return null if invalid."""
    return F.when(text.rlike(r"\A *[0-9]{1,18} *\z"), text.try_cast("bigint"))


def typed_number(text: Column) -> Column:
    """Parse form input in plain decimal notation as a double. Return null if invalid."""
    return F.when(text.rlike(r"\A *-?[0-9]+(\.[0-9]+)? *\z"), text.try_cast("double"))


def format_kilobytes(
    size_bytes: Column, round_fn: Callable[[Column, int], Column]
) -> Column:
    """Format a byte count like ``12.4 KB``. The division is exact, so only ``round_fn`` determines how ties round."""
    kilobytes = size_bytes.cast("decimal(19, 0)") * F.expr("0.0009765625BD")
    return F.concat(round_fn(kilobytes, 1).cast("string"), F.lit(" KB"))


def right_align(text: Column, width: int) -> Column:
    """Left-pad a string with spaces to ``width`` without truncating it."""
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), " ")


def plain_decimal(number: Column) -> Column:
    """Format a double as its shortest round-trip string, with at least one decimal place and no exponent."""
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(16)),
        lambda precision: F.printf(
            F.concat(F.lit("%."), precision.cast("string"), F.lit("e")), F.abs(number)
        ),
    )
    lossless = F.filter(
        candidates, lambda text: text.try_cast("double") == F.abs(number)
    )
    formatted = F.concat(
        F.when(number < 0, "-").otherwise(""),
        F.get(F.transform(lossless, _expand_scientific_notation), 0),
    )
    return F.when(F.abs(number) < float("inf"), formatted).otherwise(
        number.cast("string")
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    exponent = F.substring_index(scientific, "e", -1).try_cast("int")
    significant_digits = F.replace(F.substring_index(scientific, "e", 1), F.lit("."))
    digits = F.concat(F.repeat(F.lit("0"), -exponent), significant_digits)
    int_length = F.greatest(exponent, F.lit(0)) + 1
    return F.overlay(
        F.rpad(digits, F.greatest(F.length(digits), int_length + 1), "0"),
        F.lit("."),
        int_length + 1,
        0,
    )
