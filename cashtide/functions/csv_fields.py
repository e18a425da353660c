"""SQL expressions for parsing fields from spreadsheet CSV exports.

Spark's CSV reader applies one schema to all files by position and silently repairs malformed lines.
Export layouts vary between files and malformed lines must be reported, so lines are split with
string functions instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from cashtide.functions.expressions import literal

# Strings that spreadsheets and data tools use for missing values.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Matches a comma and everything up to the next unquoted comma. The quantifiers are possessive,
# so matching takes linear time and constant stack space regardless of line length.
_FIELD_PATTERN = r',((?:[^",]++|"[^"]*+"?)*+)'
_QUOTED_START_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_FIELD_PATTERN = (
    rf'\A(?:(?:{_QUOTED_START_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_START_PATTERN}\z'
)
_PLAIN_DECIMAL_PATTERN = r"-?[0-9]{1,15}+(?:\.[0-9]++)?+"


def is_blank(raw_bytes: str) -> str:
    """Check whether a line is empty or contains only a carriage return."""
    return f"({raw_bytes} = X'' OR {raw_bytes} = X'0D')"


def decode_line(raw_bytes: str) -> str:
    """Decode a Latin-1 line, stripping one trailing carriage return."""
    length = f"length({raw_bytes}) - int(endswith({raw_bytes}, X'0D'))"
    return f"decode(substring({raw_bytes}, 1, {length}), 'ISO-8859-1')"


def split_fields(text: str) -> str:
    """Split a line into fields and unquote them, preserving whitespace."""
    is_quoted = (
        """length(field) > 1 AND startswith(field, '"') AND endswith(field, '"')"""
    )
    unquoted = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    fields = f"regexp_extract_all(concat(',', {text}), {literal(_FIELD_PATTERN)}, 1)"
    return f"""IF(contains({text}, '"'),
                  transform({fields}, field -> IF({is_quoted}, {unquoted}, field)),
                  split({text}, ',', -1))"""


def has_unbalanced_quotes(text: str) -> str:
    """Check whether a line has an odd number of double quotes."""
    return (
        f"""((octet_length({text}) - octet_length(replace({text}, '"', ''))) % 2 = 1)"""
    )


def ends_in_quotes(text: str) -> str:
    """Check whether a line ends inside a quoted field. A mid-field quote, as in ``5" pipe``, does not open one."""
    return f"({has_unbalanced_quotes(text)} AND {text} RLIKE {literal(_UNCLOSED_FIELD_PATTERN)})"


def is_null_token(field: str) -> str:
    """Check whether a field represents a missing value."""
    return f"({field} IN ({', '.join(map(literal, NULL_TOKENS))}))"


def are_numbers(fields: Sequence[str]) -> str:
    """Check whether every field is a plain decimal or missing. Rejects formats like '1,250.00' and '(310.40)'."""
    # Validate all fields in one regex match. It counts newlines, so a field containing one cannot match as two numbers.
    terminated_fields = [
        f"concat(coalesce({cast_field(field, 'string')}, '0'), '\\n')"
        for field in fields
    ]
    pattern = rf"\A(?:{_PLAIN_DECIMAL_PATTERN}\n){{{len(fields)}}}\z"
    return f"(concat({', '.join(terminated_fields)}) RLIKE {literal(pattern)})"


def cast_field(field: str, data_type: str) -> str:
    """Cast a field to ``data_type``, returning null for null tokens and invalid values."""
    return f"try_cast(IF({is_null_token(field)}, NULL, {field}) AS {data_type})"
