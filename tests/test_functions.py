"""Edge-case tests for column expressions."""

import base64
import time
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stopline.functions import text, times


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, input_type, expected):
        df = spark.createDataFrame(
            [(value,) for value in expected], f"value {input_type}"
        )
        assert dict(df.select("value", column_fn(F.col("value"))).collect()) == expected

    return assert_outputs


def test_clean_plate(check):
    expected = {
        "ka 01-ab 1234": "KA01AB1234",
        "KA01AB1234": "KA01AB1234",
        "AB1\n": "AB1",
        "maß": "MASS",
        "mini": "MINI",
        "é１２ab٣c": "ABC",
        "a-1": None,
        "A" * 15: "A" * 15,
        "A" * 16: None,
        "": None,
        None: None,
    }
    check(text.clean_plate, "string", expected)


def test_base64_encodes_without_line_breaks_and_decodes_strictly(check):
    check(
        text.to_base64,
        "binary",
        {bytes(200): base64.b64encode(bytes(200)).decode(), None: None},
    )
    valid = {"QUJD": b"ABC", "QQ==": b"A", "": b""}
    check(
        text.from_base64,
        "string",
        valid
        | dict.fromkeys(["QQ", "QUJD\n", "QU JD   ", "Q===", "=QUJ", "@@@@", None]),
    )


def test_parses_numeric_form_input(check):
    invalid_ids = ["9" * 19, "-1", "1.0", "\t1", ""]
    invalid_numbers = ["1e3", ".5", "1.", "NaN", "４", None]
    check(
        text.typed_id,
        "string",
        {" 007 ": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(invalid_ids),
    )
    check(
        text.typed_number,
        "string",
        {" -7.50": -7.5, "3": 3.0} | dict.fromkeys(invalid_numbers),
    )


def test_format_kilobytes_uses_given_rounding_mode(check):
    check(
        lambda size: text.format_kilobytes(size, F.bround),
        "bigint",
        {256: "0.2 KB", 768: "0.8 KB", None: None},
    )
    check(
        lambda size: text.format_kilobytes(size, F.round),
        "bigint",
        {256: "0.3 KB", 2**40: "1073741824.0 KB"},
    )


def test_plain_decimal_returns_shortest_representation_without_exponent(check):
    numbers = [
        0.0,
        750.5,
        1e7,
        -0.001,
        1.5e-9,
        0.1 + 0.2,
        2e23,
        1.2345678e21,
        123456789.125,
    ]
    formatted = {number: format(Decimal(repr(number)), "f") for number in numbers}
    check(
        text.plain_decimal,
        "double",
        {
            n: digits if "." in digits else f"{digits}.0"
            for n, digits in formatted.items()
        },
    )


def test_right_align_never_truncates(check):
    check(
        lambda value: text.right_align(value, 4),
        "string",
        {"": "    ", "é😀": "  é😀", "abcdef ": "abcdef "},
    )


def test_event_millis_rounds_and_rejects_out_of_range_timestamps(check):
    valid = {
        0.0: 0,
        1741564800.0004: 1741564800000,
        1741564800.0006: 1741564800001,
        4e9: 4 * 10**12,
    }
    check(
        times.event_millis,
        "double",
        valid | dict.fromkeys([-0.001, 4e9 + 1, float("inf"), None]),
    )


def test_timestamps_are_formatted_and_parsed_in_utc(check):
    micros = [0, -1, 1741248309_000000, 1741910399_250000, 1709251199_999999]
    datetimes = {
        us: datetime.fromtimestamp(us // 10**6, UTC).replace(microsecond=us % 10**6)
        for us in micros
    }
    iso = {us: dt.replace(tzinfo=None).isoformat() for us, dt in datetimes.items()}
    ctime = {us: time.asctime(dt.timetuple()) for us, dt in datetimes.items()}
    check(
        lambda us: times.format_iso(F.timestamp_micros(us)),
        "bigint",
        iso | {None: None},
    )
    check(
        lambda us: times.format_ctime(F.timestamp_micros(us)),
        "bigint",
        ctime | {None: None},
    )
    invalid = dict.fromkeys(
        [
            "2025-02-29T00:00:00",
            "2025-03-09",
            "2025-03-09T08:00:00+01:00",
            "2025-3-9T08:00:00",
        ]
    )
    check(
        lambda value: F.unix_micros(times.parse_iso(value)),
        "string",
        {v: us for us, v in iso.items()} | invalid,
    )
