"""Parse and classify licence expressions such as ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)``.

The syntax follows the SPDX specification. Dijkstra's shunting-yard algorithm converts an expression to
postfix notation, so arbitrarily nested parentheses need no recursion.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

# Licence categories, ordered from least to most restrictive.
LICENCE_CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "unknown",
    "reserved",
)
PUBLIC_DOMAIN, PERMISSIVE, WEAK_COPYLEFT, COPYLEFT, RESTRICTED, UNKNOWN, RESERVED = (
    LICENCE_CATEGORIES
)

# Licence families, each labelled by the common prefix of its SPDX identifiers.
FAMILIES = {
    PUBLIC_DOMAIN: ("0bsd", "cc0", "public-domain", "unlicense"),
    PERMISSIVE: (
        "apache",
        "artistic",
        "bsd",
        "bsl",
        "cc-by",
        "isc",
        "mit",
        "odc-by",
        "python",
        "zlib",
    ),
    WEAK_COPYLEFT: ("cddl", "epl", "lgpl", "mpl", "ofl"),
    COPYLEFT: ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"),
    RESTRICTED: ("busl", "cc-by-nc", "cc-by-nd", "sspl"),
    RESERVED: ("all-rights-reserved",),
}
# Prefixes of the exceptions that allow linking, which downgrade copyleft to weak copyleft.
LINKING_EXCEPTIONS = (
    "bison-exception",
    "classpath-exception",
    "font-exception",
    "gcc-exception",
    "linux-syscall-note",
)

OR, AND, WITH = "or", "and", "with"
_PRECEDENCE = {"(": 0, OR: 1, AND: 2, WITH: 3}
_TOKEN_PATTERN = re.compile(r"[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?|\S")
_CATEGORY_BY_FAMILY = {
    label: category for category, labels in FAMILIES.items() for label in labels
}
_FAMILY_PATTERN = re.compile(
    f"({'|'.join(sorted(_CATEGORY_BY_FAMILY, key=len, reverse=True))})(v?[0-9]|[+-]|$)"
)


class MalformedExpression(ValueError):
    """Raised when text is not a valid licence expression."""


def label_of(identifier: str) -> str:
    """Return the family label of a lowercase licence identifier, or ``UNKNOWN``."""
    match = _FAMILY_PATTERN.match(identifier)
    return match[1] if match else UNKNOWN


def get_licence_category(label: str) -> str:
    """Return the category of a licence family, one of ``LICENCE_CATEGORIES``."""
    return _CATEGORY_BY_FAMILY.get(label, UNKNOWN)


def strictest_category(categories: Iterable[str]) -> str:
    """Return the most restrictive of ``categories``."""
    return max(categories, key=LICENCE_CATEGORIES.index)


def to_postfix(line: str) -> list[str]:
    """Parse the expression at the start of ``line`` into lowercase tokens in postfix order.

    Parsing stops at the first token that cannot continue the expression, such as a comment terminator.

    Raises:
        MalformedExpression: An operand is missing or a parenthesis is unclosed.
    """
    postfix = []
    operator_stack = []
    depth = 0
    expects_operand = True
    for token in (match[0] for match in _TOKEN_PATTERN.finditer(line.lower())):
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token[0].isalnum() and token not in _PRECEDENCE:
            postfix.append(token)
            expects_operand = False
        elif not expects_operand and token in (OR, AND, WITH):
            while (
                operator_stack and _PRECEDENCE[operator_stack[-1]] >= _PRECEDENCE[token]
            ):
                postfix.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                postfix.append(operator)
            depth -= 1
        else:
            break
    if expects_operand or depth:
        raise MalformedExpression(line)
    return postfix + operator_stack[::-1]


def evaluate(postfix: Sequence[str]) -> tuple[str, set[str]]:
    """Return the least restrictive category a ``to_postfix`` expression allows, and its licence labels.

    ``OR`` takes the less restrictive operand, since the user may choose. ``AND`` takes the more restrictive.

    Raises:
        MalformedExpression: ``WITH`` joins something other than one licence and one exception.
    """
    operands: list[tuple[str, str | None]] = []
    licences = []
    for token in postfix:
        if token not in _PRECEDENCE:
            operands.append((get_licence_category(label_of(token)), token))
            licences.append(token)
            continue
        (right, exception), (left, licence) = operands.pop(), operands.pop()
        if token != WITH:
            category = (
                strictest_category([left, right])
                if token == AND
                else min(left, right, key=LICENCE_CATEGORIES.index)
            )
        elif licence and exception:
            licences.pop()
            category = (
                WEAK_COPYLEFT
                if left == COPYLEFT and exception.startswith(LINKING_EXCEPTIONS)
                else left
            )
        else:
            raise MalformedExpression(" ".join(postfix))
        operands.append((category, None))
    return operands[0][0], set(map(label_of, licences))
