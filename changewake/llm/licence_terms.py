"""Licence labels, restrictiveness categories, and licence expression parsing and evaluation."""

from __future__ import annotations

import re
from collections.abc import Sequence

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "unknown",
    "proprietary",
)

# Licence families (label prefixes) by category. The longest matching prefix takes precedence.
FAMILIES = {
    "public-domain": ("0bsd", "cc0", "public-domain", "unlicense"),
    "permissive": ("apache", "bsd", "bsl", "cc-by", "isc", "mit", "psf", "zlib"),
    "weak-copyleft": ("cddl", "epl", "lgpl", "mpl"),
    "copyleft": ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"),
    "restricted": ("busl", "cc-by-nc", "cc-by-nd", "sspl"),
    "proprietary": ("all-rights-reserved",),
}

_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
_FAMILY_RANK = {
    family: CATEGORIES.index(category)
    for category, families in FAMILIES.items()
    for family in families
}


def spdx_to_label(identifier: str) -> str:
    """Convert an SPDX id to a label: ``GPL-3.0-or-later`` to ``gpl-3``, ``CC0-1.0`` to ``cc0``."""
    label = re.sub(r"(\.0)?(-only|-or-later|\+)?$", "", identifier.lower(), count=1)
    return re.sub(r"-[\d.]+$", "", label) if label.startswith("cc") else label


def is_operator(token: str) -> bool:
    """Return whether an expression token is ``AND``, ``OR`` or ``WITH``."""
    return token in _PRECEDENCE


def to_postfix(tokens: Sequence[str]) -> list[str]:
    """Convert infix tokens to postfix (shunting-yard); raise ``ValueError`` if malformed."""
    output, stack, expects_operand = [], [], True
    for token in ("(", *tokens, ")"):
        if expects_operand == (is_operator(token) or token == ")") or (
            output and not stack
        ):
            raise ValueError(f"Unexpected {token!r} in a licence expression")
        if token == "(":
            stack.append(token)
        elif expects_operand:
            output.append(token)
        else:
            while stack[-1] != "(" and _PRECEDENCE[stack[-1]] >= _PRECEDENCE.get(
                token, 0
            ):
                output.append(stack.pop())
            if token == ")":
                stack.pop()
            else:
                stack.append(token)
        expects_operand = is_operator(token) or token == "("
    if stack:
        raise ValueError("A bracket of a licence expression is not closed")
    return output


def evaluate_category(postfix: Sequence[str]) -> str:
    """Return the least restrictive category that a postfix expression allows.

    ``OR`` takes the less restrictive operand and ``AND`` the more restrictive one. ``WITH`` adds an
    exception, which downgrades copyleft to weak copyleft and leaves other categories unchanged.
    """
    ranks: list[int] = []
    for token in postfix:
        if not is_operator(token):
            ranks.append(_category_rank(token))
            continue
        right, left = ranks.pop(), ranks.pop()
        exception_rank = left - (CATEGORIES[left] == "copyleft")
        ranks.append(
            {"OR": min(left, right), "AND": max(left, right), "WITH": exception_rank}[
                token
            ]
        )
    return CATEGORIES[ranks.pop()]


def _category_rank(label: str) -> int:
    families = [
        family for family in _FAMILY_RANK if f"{label}-".startswith(f"{family}-")
    ]
    return (
        _FAMILY_RANK[max(families, key=len)]
        if families
        else CATEGORIES.index("unknown")
    )
