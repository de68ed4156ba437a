"""Parse and evaluate license expressions such as ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)``.

An expression evaluates to a reuse restriction score from 0 to 1. ``OR`` offers a choice, so it takes
the lower score; ``AND`` imposes both, so it takes the higher; ``WITH`` can relax a copyleft license.
"""

import re
from typing import NamedTuple

UNRESTRICTED = 0.0
PERMISSIVE = 0.2
WEAK_COPYLEFT = 0.4
COPYLEFT = 0.6
UNKNOWN = 0.7
LIMITED_USE = 0.8
RESERVED = 1.0

# License families, identified by SPDX identifier prefix and grouped by restriction level.
_FAMILIES_BY_RESTRICTION = {
    UNRESTRICTED: ["0bsd", "cc0", "public-domain", "unlicense", "wtfpl"],
    PERMISSIVE: [
        "apache",
        "artistic",
        "bsd",
        "bsl",
        "cc-by",
        "isc",
        "mit",
        "psf",
        "zlib",
    ],
    WEAK_COPYLEFT: ["cddl", "epl", "lgpl", "mpl"],
    COPYLEFT: ["agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"],
    UNKNOWN: ["unknown"],
    LIMITED_USE: ["busl", "cc-by-nc", "cc-by-nd", "sspl"],
    RESERVED: ["proprietary"],
}
RESTRICTION_BY_FAMILY = {
    family: level
    for level, families in _FAMILIES_BY_RESTRICTION.items()
    for family in families
}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?|\S")


class LicenseTerms(NamedTuple):
    """The license families in an expression and its restriction score."""

    labels: frozenset[str]
    restriction: float


def _resolve_terms(operand: str | LicenseTerms) -> LicenseTerms:
    if not isinstance(operand, str):
        return operand
    name = operand.rstrip("+") + "-"
    family = max(
        (f for f in RESTRICTION_BY_FAMILY if name.startswith(f + "-")),
        key=len,
        default="unknown",
    )
    return LicenseTerms(frozenset([family]), RESTRICTION_BY_FAMILY[family])


def to_postfix(text: str) -> list[str]:
    """Convert the expression at the start of ``text`` to postfix with the shunting-yard algorithm.

    Text after a complete expression, such as a comment terminator, is ignored. Raises
    ``ValueError`` if there is no complete expression.
    """
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    for match in _TOKEN.finditer(text.lower()):
        token = match[0]
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token[0].isalnum() and token not in _PRECEDENCE:
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
    if expects_operand or depth:
        raise ValueError("incomplete licence expression")
    return output + operator_stack[::-1]


def _apply_operator(
    operator: str, left: str | LicenseTerms, right: str | LicenseTerms
) -> LicenseTerms:
    if operator == "with":
        if not (isinstance(left, str) and isinstance(right, str)):
            raise ValueError("WITH joins one licence and one exception")
        terms = _resolve_terms(left)
        relaxes_copyleft = terms.restriction == COPYLEFT and (
            "exception" in right or "note" in right
        )
        return LicenseTerms(terms.labels, WEAK_COPYLEFT) if relaxes_copyleft else terms
    left = _resolve_terms(left)
    right = _resolve_terms(right)
    combine = min if operator == "or" else max
    return LicenseTerms(
        left.labels | right.labels, combine(left.restriction, right.restriction)
    )


def evaluate(text: str) -> LicenseTerms:
    """Evaluate the expression at the start of ``text``, returning ``unknown`` if malformed."""
    stack = []
    try:
        for token in to_postfix(text):
            if token in _PRECEDENCE:
                stack[-2:] = [_apply_operator(token, *stack[-2:])]
            else:
                stack.append(token)
    except ValueError:
        return _resolve_terms("unknown")
    return _resolve_terms(stack[0])
