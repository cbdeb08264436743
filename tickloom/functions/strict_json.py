"""Strict parsing of untrusted JSON with Spark's built-in functions.

``from_json`` alone is too lenient for a feed with truncated and concatenated lines: it ignores
anything after the first value, accepts single quotes, and returns the string ``"[]"`` and the array
``[]`` as the same text. These helpers handle those cases. They take and return SQL strings, so the
same expression works in both DataFrames and catalog views.
"""

from __future__ import annotations

_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'corrupt')"
)
_NUMBER_TAG = "number-7f3c9a51d2e84b60:"
_NUMBER_PATTERNS = {
    "double": r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z",
    "bigint": r"^ *+[+-]?+\d++ *+\z",
}
# Maps each special template character to its regular expression. Java matches an explicit list
# of digits faster than a character range.
_EXAMPLE_PATTERNS = {
    "1": "[0123456789.]+",
    "0": r"(?:0|[1-9]\d*)",
    "*": r'[^"\\{}\x00-\x1f]*',
    " ": " ?",
    **{bracket: "\\" + bracket for bracket in "{}[]"},
}


def is_object(text: str) -> str:
    """Check whether ``text`` is exactly one well-formed JSON object. The result is never null.

    The text is wrapped as the only item of an array and followed by its own hash. The parser
    reaches that hash only if the text has no trailing content after its first value.
    """
    wrapped = f"""concat('{{"items":[', {text}, '],"seal":', string(xxhash64({text})), '}}')"""
    schema = "items array<struct<>>, seal bigint, corrupt string"
    expected = f"named_struct('items', array(struct()), 'seal', xxhash64({text}), 'corrupt', string(NULL))"
    return f"(from_json({wrapped}, '{schema}', {_STRICT_OPTIONS}) <=> {expected})"


def parse_object(text: str, schema: str) -> str:
    """Parse ``text`` with ``schema``; null unless it is exactly one well-formed JSON object."""
    return f"if({is_object(text)}, from_json({text}, '{schema}'), NULL)"


def mark_strings(text: str) -> str:
    """Prefix every JSON string in ``text``, including object keys, with a marker space.

    The space added after a closing quote is insignificant whitespace, so validity is unaffected.
    A value parsed from the result as text starts with a space if and only if it was a JSON string.
    """
    return f"""replace({text}, '"', '" ')"""


def unmark_string(marked_string: str) -> str:
    """Restore the original string or object key parsed from the output of ``mark_strings``."""
    return f"""replace(substring({marked_string}, 2), '" ', '"')"""


def encode_numbers_as_strings(text: str) -> str:
    """Encode numbers in well-formed ``text`` as tagged strings so the parser can't round them."""
    next_number_pattern = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([-\d][-+.\deE]*+)'
    return (
        f"""regexp_replace({text}, r'{next_number_pattern}', '$1"{_NUMBER_TAG}$2"')"""
    )


def restore_numbers(value: str) -> str:
    """Restore the number literals in a value parsed as text after ``encode_numbers_as_strings``."""
    return rf"""regexp_replace({value}, r'"?{_NUMBER_TAG}([-+.\deE]++)"?', '$1')"""


def kind(marked_value: str) -> str:
    """Return the JSON type of a value parsed as text from the output of ``mark_strings``."""
    return (
        f"CASE left(coalesce({marked_value}, 'null'), 1)"
        " WHEN ' ' THEN 'string' WHEN '[' THEN 'array' WHEN '{' THEN 'object'"
        " WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number' END"
    )


def is_scalar(marked_value: str) -> str:
    """Check whether a marked value is a JSON string, number or boolean; null for null input."""
    return f"left({marked_value}, 1) NOT IN ('[', '{{')"


def quote(text: str) -> str:
    """Encode ``text`` as a JSON string."""
    return f"btrim(to_json(array({text})), '[]')"


def as_json(value: str, marked_value: str) -> str:
    """Convert a ``value`` parsed as text back to JSON, quoting it if it was a string."""
    return f"if(startswith({marked_value}, ' '), {quote(value)}, {value})"


def number(text: str, sql_type: str) -> str:
    """Cast ``text`` to ``double`` or ``bigint``; null if it isn't a valid literal of that type."""
    return f"try_cast(if({text} RLIKE r'{_NUMBER_PATTERNS[sql_type]}', {text}, NULL) AS {sql_type})"


def finite_or_null(value: str, sql_type: str) -> str:
    """Return a value parsed by ``number``, or null if it overflowed a double."""
    return (
        f"if(abs({value}) < double('inf'), {value}, NULL)"
        if sql_type == "double"
        else value
    )


def matches_template(text: str, template: str) -> str:
    """Check whether ``text`` matches the JSON ``template``, apart from values and omitted spaces.

    In the template, ``"1"`` matches a string of digits and dots, ``0`` a non-negative integer and
    ``"*"`` a string without escapes or braces. Matching text is well-formed, and the functions
    below can extract its fields at a fraction of the parser's cost.
    """
    return f"{text} RLIKE r'^{template.translate(str.maketrans(_EXAMPLE_PATTERNS))}\\z'"


def nth_string(text: str, position: int) -> str:
    """Extract the string at ``position`` (1-based, counting keys) from JSON without escapes."""
    return f"""substring_index(substring_index({text}, '"', {2 * position}), '"', -1)"""


def last_string(text: str) -> str:
    """Extract the last string from JSON without escapes."""
    return f"""substring_index(substring_index({text}, '"', -2), '"', 1)"""


def innermost_object(text: str) -> str:
    """Extract the first object with no nested object. JSON strings must not contain braces."""
    return rf"regexp_extract({text}, r'\{{[^{{}}]*\}}', 0)"
