"""Licence expressions such as ``(MIT OR GPL-2.0 WITH Classpath-exception-2.0) AND Zlib``."""

import re
from collections.abc import Iterator, Sequence

from memtide.llm.licence_catalog import (
    LINKING_EXCEPTIONS,
    LicenceFamily,
    LicenceTerms,
    get_licence_family,
)

_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*\+?)")


def tokenize_expression(text: bytes, start: int, end: int) -> Iterator[str]:
    """Yield the tokens of the expression at ``start``, with operators uppercased.

    Stops at the end of the line, at an invalid character, or at prose following the expression.
    """
    after_operand, depth = False, 0
    while match := _TOKEN.match(text, start, end):
        token, start = match[1].decode(), match.end()
        if token.upper() in _PRECEDENCE:
            token = token.upper()
        elif after_operand and not (token == ")" and depth):
            return
        depth += (token == "(") - (token == ")")
        after_operand = token not in (*_PRECEDENCE, "(")
        yield token


def to_postfix(tokens: Sequence[str]) -> list[str]:
    """Convert infix tokens to postfix order with the shunting-yard algorithm.

    Raises:
        ValueError: If the tokens do not form a valid expression.
    """
    output = []
    operator_stack = []
    expects_operand = True
    for token in tokens:
        if expects_operand == (token in (*_PRECEDENCE, ")")):
            raise ValueError(f"{token} is out of place")
        expects_operand = token in (*_PRECEDENCE, "(")
        if token in (*_PRECEDENCE, ")"):
            while operator_stack and _PRECEDENCE.get(
                operator_stack[-1], -1
            ) >= _PRECEDENCE.get(token, 0):
                output.append(operator_stack.pop())
        if expects_operand:
            operator_stack.append(token)
        elif token != ")":
            output.append(token)
        elif not operator_stack or operator_stack.pop() != "(":
            raise ValueError("a bracket was never opened")
    if expects_operand or "(" in operator_stack:
        raise ValueError("the expression is unfinished")
    return output + operator_stack[::-1]


def evaluate_postfix(
    postfix: Sequence[str],
) -> tuple[LicenceTerms, list[LicenceFamily]]:
    """Return the least restrictive terms an expression allows, and the licence families it references.

    OR takes the less restrictive operand and AND the more restrictive. A linking exception reduces
    copyleft to weak copyleft.

    Raises:
        ValueError: If the operands of WITH are not a single licence and an exception.
    """
    stack: list[str | LicenceTerms] = []
    families = []

    def resolve_terms(operand: str | LicenceTerms) -> LicenceTerms:
        if isinstance(operand, str):
            families.append(get_licence_family(operand))
            return families[-1].terms
        return operand

    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "WITH":
            stack.append(
                (max if token == "AND" else min)(
                    resolve_terms(left), resolve_terms(right)
                )
            )
        elif isinstance(left, str) and isinstance(right, str):
            terms = resolve_terms(left)
            exception_applies = (
                terms == LicenceTerms.COPYLEFT
                and right.lower().startswith(LINKING_EXCEPTIONS)
            )
            stack.append(LicenceTerms.WEAK_COPYLEFT if exception_applies else terms)
        else:
            raise ValueError("WITH joins one licence and one exception")
    return resolve_terms(stack.pop()), families
