"""DuckDB SQL fragments shared by several queries."""

# DuckDB's upper() only does one-to-one case mapping. These characters expand to an uppercase form containing A-Z.
_CASE_EXPANDING_CHARS = "ßŉǰẖẗẘẙẚﬀﬁﬂﬃﬄﬅﬆ"

FRAME_MILLIS = (
    "CASE WHEN frame_time BETWEEN 0 AND 4e9 THEN round(frame_time * 1000)::BIGINT END"
)

DETECTED_TIME = r"""CASE
    WHEN regexp_full_match(detected_at, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
    THEN try_cast(detected_at AS TIMESTAMP) END"""


def clean_plate_sql(text_expr: str) -> str:
    """Return SQL that normalizes text to a license plate number, or null if it is invalid."""
    for character in _CASE_EXPANDING_CHARS:
        text_expr = f"replace({text_expr}, '{character}', '{character.upper()}')"
    return f"nullif(regexp_extract(regexp_replace(upper({text_expr}), '[^A-Z0-9]', '', 'g'), '^.{{3,15}}$'), '')"


def format_ctime_sql(timestamp_expr: str) -> str:
    """Return SQL that formats a timestamp in UTC in ctime style, e.g. ``Thu Mar  6 08:05:09 2025``."""
    utc = f"make_timestamp(epoch_us({timestamp_expr}))"
    return f"strftime({utc}, '%a %b ') || lpad(day({utc})::VARCHAR, 2, ' ') || strftime({utc}, ' %H:%M:%S %Y')"
