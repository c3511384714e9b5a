"""Text cleaning and tokenising as chained ``regexp_replace`` expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that survive the first cleaning step of sauce names: ASCII
# letters and the symbols ( ) ? < = ' |.  Everything else becomes a space.
KEPT_NAME_CHARACTERS = "A-Za-z()?<='|"


def strip_suffix(col: Column | str, word: str = "County") -> Column:
    """Remove a final run of white space followed by ``word`` at the very end."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"\s+" + _quote(word) + r"\z", "")


def clean_name(col: Column | str, kept: str = KEPT_NAME_CHARACTERS) -> Column:
    """Blank characters outside ``kept``, then possessive 's and parentheses,
    then squeeze white-space runs to one space and drop one final space."""
    c = F.col(col) if isinstance(col, str) else col
    c = F.regexp_replace(c, f"[^{kept}]", " ")
    c = F.regexp_replace(c, r"'s|[()]", " ")
    c = F.regexp_replace(c, r"\s{2,}", " ")
    return F.regexp_replace(c, r"\s$", "")


def tokens(col: Column | str, kept: str = KEPT_NAME_CHARACTERS) -> Column:
    """Array of tokens: the cleaned text split on single spaces, empty tokens kept."""
    return F.split(clean_name(col, kept), " ", -1)


def _quote(word: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in word)
