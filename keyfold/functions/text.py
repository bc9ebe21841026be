"""Text checks.

*Blank* means null or made only of characters at or below U+0020 (space and
the control characters), so a tab is blank and " a " is not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character above U+0020.
_VISIBLE = r"[^\x00-\x20]"
# A string that starts or ends with a character at or below U+0020.
_EDGE = r"^[\x00-\x20]|[\x00-\x20]\z"
# Leading and trailing characters at or below U+0020.
_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def is_blank(c: Column) -> Column:
    """True for null or strings with no character above U+0020."""
    return F.coalesce(~c.rlike(_VISIBLE), F.lit(True))


def is_untrimmed(c: Column) -> Column:
    """True for a non-blank string that starts or ends with a blank character."""
    return F.coalesce(~is_blank(c) & c.rlike(_EDGE), F.lit(False))


def normal_id(c: Column) -> Column:
    """Trim characters at or below U+0020 on both ends, then lower-case each character by itself.

    One character at a time, a letter's lower case does not depend on its
    neighbours (final sigma) and stays one character (dotted capital I).
    """
    trimmed = F.regexp_replace(c, _TRIM, "")
    letters = F.split(F.replace(trimmed, F.lit("\u0130"), F.lit("i")), "")
    return F.when(trimmed.rlike(r"[^\x00-\x7F]"), F.array_join(F.transform(letters, F.lower), "")).otherwise(F.lower(trimmed))


def reason_codes(*checks: tuple[str, Column]) -> Column:
    """The distinct codes whose condition holds, in alphabetical order."""
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks]
    return F.sort_array(F.array_distinct(F.array_compact(F.array(*flagged))))
