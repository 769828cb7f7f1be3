"""Text normalisation and quoting."""

from __future__ import annotations

import re
from collections.abc import Iterable


def quoted(value: str) -> str:
    """Quote a string as a SQL literal, escaping braces to prevent ``${...}`` substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"


def is_in(expr: str, values: Iterable[str]) -> str:
    """Check whether a string expression exactly matches one of ``values``."""
    return f"{expr} IN ({', '.join(map(quoted, values))})"


def search_term(query: str) -> str:
    """Lowercase a search query, then collapse and trim its whitespace."""
    return rf"trim(regexp_replace(lower({query}), r'[ \t\r\n]+', ' '))"


def normalize_email(email: str) -> str:
    """Trim and lowercase an email address so that equivalent addresses match."""
    return f"lower(trim({email}))"
