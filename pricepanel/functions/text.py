"""Column expressions for cleaning text values and splitting release lines into fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    replace,
    split,
    transform,
    when,
)

# The characters with the Unicode White_Space property.
_LATIN1_WHITE_SPACE = "\t\n\v\f\r \x85\xa0"
WHITE_SPACE = _LATIN1_WHITE_SPACE + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

# A quoted field extends to its closing quote; a doubled quote inside it is an escaped quote.
# Possessive quantifiers avoid backtracking on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf';((?:"{_QUOTED_TEXT_PATTERN}"?)?+[^;]*+)'
_QUOTED_FIELD_PATTERN = rf'(?s)^"({_QUOTED_TEXT_PATTERN})"?(.*)'
_BLANK_FIELD_PATTERN = r'(?:"\s*+(?:"|\z))?+\s*+'
_BLANK_LINE_PATTERN = rf"(?U)\A{_BLANK_FIELD_PATTERN}(?:;{_BLANK_FIELD_PATTERN})*+\z"


def strip(text: Column | str) -> Column:
    """Strip surrounding whitespace, including the tabs and no-break spaces that ``trim`` keeps."""
    return btrim(text, lit(WHITE_SPACE))


def clean_text(text: Column | str) -> Column:
    """Strip whitespace and convert empty strings to null."""
    return nullif(strip(text), lit(""))


def clean_zone_name(name: Column | str) -> Column:
    """Remove the single quotes around a zone name, then strip whitespace."""
    return strip(btrim(name, lit("'")))


def is_blank_line(line: Column | str) -> Column:
    """Check whether every field of a release line is empty or whitespace."""
    return regexp_like(line, lit(_BLANK_LINE_PATTERN))


def split_fields(line: Column | str) -> Column:
    """Split a release line on semicolons, respecting double-quoted fields.

    The number of fields varies across lines and files, which rules out ``from_csv`` because it
    requires a fixed schema.
    """
    return transform(
        regexp_extract_all(concat(lit(";"), line), lit(_FIELD_PATTERN), 1), _unquote
    )


def stripped_fields(line: str) -> Column:
    """Apply :func:`split_fields` to the named column of Latin-1 lines and strip each field.

    Most lines have no quotes or padded fields. These take a fast path that uses a plain split,
    which is several times faster than cleaning each field.
    """
    markers = [
        '"',
        "; ",
        " ;",
        *(space for space in _LATIN1_WHITE_SPACE if space not in " \n\r"),
    ]
    conditions = [f"contains({line}, '{marker}')" for marker in markers]
    needs_cleaning = expr(" OR ".join([*conditions, f"{line} != trim({line})"]))
    cleaned_fields = transform(split_fields(line), lambda field: strip(field))
    return when(needs_cleaning, cleaned_fields).otherwise(split(line, ";"))


def _unquote(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    suffix = regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)
