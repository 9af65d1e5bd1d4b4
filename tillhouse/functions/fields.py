"""CSV field parsing and strict conversion to column types.

Spark's CSV reader and casts are permissive: they repair stray quotes and accept `2024` as a
timestamp. Loads must reject such values, so each conversion here validates the format first and
returns null for invalid input.

The functions take and return Spark SQL expression strings. Parsing a record takes several hundred
operations, and building those as `Column` objects adds seconds of Py4J overhead.
"""

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{QUOTED_TEXT}"|(?!")[^,]*+)'

_INTEGER = r"[+-]?\d++"
_DECIMAL = rf"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE]{_INTEGER})?"
_WHOLE_NUMBER = rf"{_INTEGER}(?:\.0*+)?"
_SLASH_TIMESTAMP = r"\d\d?/\d\d?/(?!0000)\d{4} \d\d?:[0-5]\d(?::[0-5]\d)?"
_ISO_TIMESTAMP = r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:[0-5]\d:[0-5]\d"


def split_record(record: str) -> str:
    """Split a record into fields, keeping quotes. Return null if a quoted field is malformed."""
    return rf"""CASE
        WHEN NOT contains({record}, '"') THEN split({record}, ',')
        WHEN {record} RLIKE r'\A{_FIELD}(?:,{_FIELD})*+\z'
            THEN regexp_extract_all({record} || ',', r'({_FIELD}),')
    END"""


def unquote(field: str) -> str:
    """Strip the enclosing quotes from a `split_record` field and unescape doubled quotes."""
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A *+{pattern} *+\z'"


def to_varchar(text: str, limit: int) -> str:
    """Accept at most `limit` characters. As in SQL, excess trailing spaces are truncated."""
    return f"""CASE
        WHEN octet_length({text}) <= {limit} THEN {text}
        WHEN length(rtrim({text})) <= {limit} THEN substring({text}, 1, {limit})
    END"""


def to_int(text: str) -> str:
    return (
        f"CASE WHEN {_matches_pattern(text, _INTEGER)} THEN try_cast({text} AS int) END"
    )


def to_whole_number(text: str) -> str:
    """Parse a bigint, also accepting spreadsheet-style values such as `123.0`."""
    integer_part = f"substring_index({text}, '.', 1)"
    return f"CASE WHEN {_matches_pattern(text, _WHOLE_NUMBER)} THEN try_cast({integer_part} AS bigint) END"


def to_price(text: str) -> str:
    """A decimal(18,6), rounded half up."""
    # The decimal cast rejects `0e99` and would compute every digit of `1e-99999999`.
    has_exponent = f"(contains({text}, 'e') OR contains({text}, 'E'))"
    return f"""CASE
        WHEN NOT {_matches_pattern(text, _DECIMAL)} THEN NULL
        WHEN {has_exponent} AND abs(try_cast({text} AS double)) < 1e-9 THEN 0
        ELSE try_cast({text} AS decimal(18, 6))
    END"""


def null_if_inexact(number: str, target_type: str) -> str:
    """Return the number, or null if casting it to `target_type` would round or overflow."""
    return f"CASE WHEN try_cast({number} AS {target_type}) = {number} THEN {number} END"


def to_timestamp(text: str) -> str:
    """Parse a valid `M/d/yyyy H:mm[:ss]` or ISO timestamp as `timestamp_ntz` (no time zone)."""
    year_first = rf"regexp_replace({text}, r'\A *(\d+)/(\d+)/(\d+)', '$3-$1-$2')"
    return f"""try_cast(CASE
        WHEN {_matches_pattern(text, _SLASH_TIMESTAMP)} THEN {year_first}
        WHEN {_matches_pattern(text, _ISO_TIMESTAMP)} THEN {text}
    END AS timestamp_ntz)"""
