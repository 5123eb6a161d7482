"""Text normalisation: title case for display, canonical keys for grouping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, so a tab or a no-break space counts like a space.
_WS = r"(?U)\s+"
_EDGE_WS = r"(?U)^\s+|\s+$"
# Dispatchers append notes to an address after this separator.
ADDRESS_NOTE_SEPARATOR = " -- "


def title_case(c: Column) -> Column:
    """Lower-case the text, then upper-case its first character and every
    character that follows a space.

    Only U+0020 starts a word, and nothing is trimmed or collapsed, so
    ``'O'DELL  CV'`` becomes ``'O'dell  Cv'``. Null stays null.
    """
    return F.initcap(c)


def _squash(c: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(c, _EDGE_WS, ""), _WS, " ")


def canonical_issue(c: Column) -> Column:
    """Grouping key for an issue text: trimmed, inner white space collapsed
    to one space, upper-cased. Empty text and null give null."""
    key = F.upper(_squash(c))
    return F.when(key == "", F.lit(None).cast("string")).otherwise(key)


def canonical_address(c: Column) -> Column:
    """Grouping key for an address: the text before the first ``' -- '``,
    trimmed, white space collapsed and upper-cased with Unicode mapping
    (``ß`` becomes ``SS``). Null, and text that becomes empty, give null."""
    head = F.substring_index(c, ADDRESS_NOTE_SEPARATOR, 1)
    key = F.upper(_squash(head))
    return F.when(key == "", F.lit(None).cast("string")).otherwise(key)
