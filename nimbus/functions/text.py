"""String helpers for comma-separated lines and numeric cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as written in the weather files: optional sign, digits with
# an optional decimal point (".5" and "5." included), optional exponent.
# "nan", "Infinity", "n/a" and the like are not numbers here, although a plain
# cast to double would accept some of them.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Split on every separator, keeping empty and trailing fields.

    No quoting and no trimming: ``"a,,b,"`` gives ``["a", "", "b", ""]``.
    """
    col = F.col(line) if isinstance(line, str) else line
    return F.split(col, _regex_literal(sep), -1)


def is_decimal(value: Column | str, allow_spaces: bool = False) -> Column:
    """True when the whole text is a decimal number (NULL for NULL input)."""
    col = F.col(value) if isinstance(value, str) else value
    pad = r"\s*" if allow_spaces else ""
    return col.rlike(f"^{pad}{DECIMAL_PATTERN}{pad}$")


# Characters of a decimal number.  Text made only of these characters is a
# decimal number exactly when Spark's cast to double accepts it, because the
# cast then follows the same grammar (sign, digits, point, exponent).
DECIMAL_CHARS = "0123456789.+-eE"


def parse_decimal(value: Column | str, allow_spaces: bool = False) -> Column:
    """The nearest double to a decimal text, NULL when it is not a number.

    Values such as ``nan``, ``Infinity``, ``1d`` or hexadecimal floats, which
    a plain cast would accept, are rejected.  Without ``allow_spaces`` the
    check is a character filter plus the cast (no regular expression), as
    this runs once per temperature cell.
    """
    col = F.col(value) if isinstance(value, str) else value
    if not allow_spaces:
        return F.when(F.translate(col, DECIMAL_CHARS, "") == "", col.try_cast("double"))
    pad = r"\s*"
    number = F.regexp_extract(col, f"^{pad}({DECIMAL_PATTERN}){pad}$", 1)
    return F.when(is_decimal(col, allow_spaces), number.try_cast("double"))


def _regex_literal(sep: str) -> str:
    special = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
