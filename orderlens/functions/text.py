"""Column expressions that clean raw text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation next to the scan; none needs a Python worker.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of raw text: space, tab, newline,
# carriage return, form feed and vertical tab (Java's \s class).
WHITESPACE = " \t\n\r\f\u000b"

# Raw spellings of "nothing" besides a real NULL.
NOTHING = ("", "null")

# One token of a list that is a plain base-10 integer, allowing white space
# around it; {0} is the separator.
_ID_TOKEN = r"(?:^|{0})\s*([0-9]+)\s*(?={0}|$)"
_LEADING_DECIMAL = r"^([0-9]*\.?[0-9]+)"
_LEADING_INTEGER = r"^([0-9]+)"
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def null_if_nothing(c: Column | str, sentinels: tuple[str, ...] = NOTHING) -> Column:
    """NULL when the value is one of ``sentinels``, otherwise the value."""
    c = _col(c)
    return F.when(~c.isin(*sentinels), c)


def parse_id_list(c: Column | str, sep: str = ",") -> Column:
    """Ids separated by ``sep`` as ``array<bigint>``, never NULL.

    Tokens are trimmed; tokens that are not plain base-10 integers are
    dropped, and so are integers too large for a bigint; the rest keep their
    written order and repeats. NULL, '' and 'null' give an empty list.
    """
    ids = F.array_compact(F.regexp_extract_all(_col(c), F.lit(_ID_TOKEN.format(re.escape(sep))), 1).try_cast("array<bigint>"))
    return F.coalesce(ids, F.array().cast("array<bigint>"))


def leading_decimal(c: Column | str) -> Column:
    """The decimal number at the start of the text as double, else NULL."""
    text = F.regexp_extract(_col(c), _LEADING_DECIMAL, 1)
    return F.when(text != "", text).cast("double")


def leading_integer(c: Column | str) -> Column:
    """The whole number at the start of the text as int; NULL without one or if it doesn't fit."""
    text = F.regexp_extract(_col(c), _LEADING_INTEGER, 1)
    return F.when(text != "", text).try_cast("int")


def parse_timestamp(c: Column | str) -> Column:
    """Text 'YYYY-MM-DD HH:MM:SS' as timestamp_ntz; anything else NULL."""
    c = _col(c)
    return F.when(c.rlike(_TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def dollars(amount: Column | str) -> Column:
    """'$' followed by the amount in plain decimal digits, e.g. '$1234'."""
    return F.concat(F.lit("$"), _col(amount).cast("string"))
