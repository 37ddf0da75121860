"""Text predicates for the employee search screen."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = re.compile(r"[0-9]+")


def search_mode(filter_text: str | None) -> tuple[str, str | None]:
    """Dispatch a search filter: ('all', None), ('doc', digits) or ('name', text).

    Leading and trailing spaces are removed first; an empty result lists all.
    """
    text = None if filter_text is None else filter_text.strip(" ")
    if not text:
        return "all", None
    if _DIGITS.fullmatch(text):
        return "doc", text
    return "name", text


def contains_literal(column: Column, text: str) -> Column:
    """Literal substring test: %, _, brackets and backslashes are plain characters."""
    return F.instr(column, F.lit(text)) > 0
