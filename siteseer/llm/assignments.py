"""A lexer that extracts assignments of literal values from source code and configuration files."""

from __future__ import annotations

import re
from collections import ChainMap
from collections.abc import Callable, Generator, Iterator
from typing import NamedTuple

_NAME = r"[A-Za-z_][\w.-]*+"
_STRING_TYPE = r"(?:&?str|[sS]tring|bytes|(?:Final|Optional)(?:\[\w++\])?)"
_TARGET = re.compile(
    rf"""
      ^ [ \t]*+ (?P<several>\w++ (?: ,[ \t]*+ \w++ )++) [ \t]++ :?=(?!=)     # user, password = ...
    | (?<![\w.-]) (?:--?)? (?P<plain>{_NAME})
        (?: ["']? \]? (?: [ \t]*+ : [ \t]*+ {_STRING_TYPE} (?=[ \t]*=) )?   # name, "name", x["name"], name: type
            [ \t]*+ (?: := | => | (?P<append>\+=) | =(?!=) | :(?![:/]) )
          | \( (?: ["'] (?P<keyed>{_NAME}) ["'] [ \t]*+ , | (?=["']) )   # put("name", ...) and setName("...")
        )
    | (?: \#define | ^ENV ) [ \t]++ (?P<declared>{_NAME}) (?=[ \t])
    | < (?P<element>{_NAME}) > (?= [^<>\s]++ </ )
    | :// [^\s:/@"']*+ : (?P<login>[^\s/@"']++) @                        # scheme://user:password@host
    """,
    re.VERBOSE | re.MULTILINE | re.ASCII,
)
_OPERAND = re.compile(
    r"""[ \t]*+ (?: (?P<opened>\()? \s*+ (?=[bfru]{0,2}["']) (?!["'][\w.-]++["'][ \t]*+:) )?
    (?: (?P<prefix>[bfru]{0,2})
        (?: (?P<fence>"{3}|'{3}) \s*+ (?P<long>(?:\s*+(?:\\[\s\S]|(?!(?P=fence))[^\\]))*+) \s*+ (?P=fence)
          | (?P<quote>["'`]) (?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*+) (?P=quote)
        )
      | [|>][+-]? [ \t]*+ \r?\n (?P<indent>[ \t]++) (?P<block>[^\r\n]++ (?:\r?\n (?P=indent) [^\r\n]++)*+)
      | (?P<bare>(?:\$\{\w+\}|[^\s"'`,;&(){}\[\]<>])++) (?P<called>[(\[])?
    )""",
    re.VERBOSE,
)
_BLOCK_START = re.compile(r"[ \t]*+[|>][+-]?[ \t]*+\r?\n(?P<indent>[ \t]++)")
_MAYBE_NAME = re.compile(_NAME + "[:=]?")
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+(?:\+|\.\.?(?=[ \t$"'])|\|\|)|[ \t]++(?=["'])"""
)
_VARIABLE = re.compile(r"\$\{([\w.]+)\}|\$([A-Za-z_]\w*)")
_FORMAT_FIELD = re.compile(r"\{([\w.]+)\}")
_CONCAT_OPERATOR_IN_PARENS = re.compile(r"""\s*+\+|\s++(?=["'])""")
_COMMA = re.compile(r"[ \t]*+,")
_LOOKUP_WITH_DEFAULT = ("getenv", ".get", ".fetch", "getProperty", "getOrDefault")


class Literal(NamedTuple):
    """The span ``[start, end)`` of a literal, in code points and excluding its quotes."""

    start: int
    end: int
    quoted: bool


class Assignment(NamedTuple):
    """An assigned name, the literals in its value, and the indices of the earlier assignments it references."""

    name: str
    literals: list[Literal]
    sources: list[int]


def parse_assignments(
    text: str, sensitivity: Callable[[str], float]
) -> list[Assignment]:
    """Return all assignments in a text, ordered by end position. References resolve to the latest prior assignment.

    Supports ``=``, ``:``, ``:=``, ``=>`` and ``+=``, quoted and subscripted keys, type annotations, tuples, command
    line options, setter calls, lookup defaults, ``name``/``value`` pairs, ``#define``, ``ENV``, XML elements and URL
    passwords. Values may use concatenation, interpolation, triple quotes and YAML blocks.

    Assignments can be nested in a value to any depth, as in connection strings and embedded scripts. A nested scope
    can reference outer names, but not vice versa. In an unquoted chain such as ``a=b=c`` each value is a suffix of the
    previous one, so a name is reported only if its ``sensitivity`` exceeds that of the earlier names within the chain.
    """
    lexer = _Lexer(text, sensitivity)
    stack = [lexer.read(_Region(0, len(text), ChainMap(), _VARIABLE))]
    while stack:
        if (nested_region := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(lexer.read(nested_region))
    return lexer.found


class _Region(NamedTuple):
    """A span of text to scan. ``latest`` maps each name in scope to the index of its latest assignment."""

    start: int
    end: int
    latest: ChainMap[str, int]
    references: re.Pattern
    is_bare: bool = False
    indent: int = 0


class _Lexer:
    def __init__(self, text: str, sensitivity: Callable[[str], float]) -> None:
        self._text, self._sensitivity = text, sensitivity
        self.found: list[Assignment] = []

    def read(self, region: _Region) -> Iterator[_Region]:
        """Collect a region's assignments. Yields each value as a nested region, which must be read before resuming."""
        position, end, scope, ref_pattern, is_bare, _ = region
        previous = Assignment("", [], [])
        max_sensitivity = 0.0
        while target := _TARGET.search(self._text, position, end):
            is_adjacent = target.start() <= position + 1
            position = target.end()
            if target["login"]:
                self.found.append(url_password := Assignment("password", [], []))
                self._interpolate(
                    Literal(*target.span("login"), True),
                    scope,
                    ref_pattern,
                    url_password,
                )
                continue
            names = (
                target["several"]
                or target["keyed"]
                or target["plain"]
                or target["declared"]
                or target["element"]
            )
            if is_bare:
                if self._sensitivity(names) <= max_sensitivity:
                    continue
                max_sensitivity = self._sensitivity(names)
            for index, name in enumerate(map(str.strip, names.split(","))):
                if index and not (comma := _COMMA.match(self._text, position, end)):
                    break
                sources = [scope[name]] if target["append"] and name in scope else []
                assignment = Assignment(self._meant(name, previous), [], sources)
                for operand in self._operands(
                    comma.end() if index else position, region
                ):
                    position = yield from self._read_operand(
                        operand, region, assignment
                    )
                self._add(assignment, scope)
            if (
                target["keyed"]
                and is_adjacent
                and target["plain"].endswith(_LOOKUP_WITH_DEFAULT)
            ):
                self._add(Assignment(previous.name, [], [len(self.found) - 1]), scope)
            previous = assignment

    def _add(self, assignment: Assignment, scope: ChainMap[str, int]) -> None:
        scope[assignment.name] = len(self.found)
        self.found.append(assignment)

    def _meant(self, name: str, previous: Assignment) -> str:
        """Resolve the target name: a ``value`` entry is named by the ``name`` or ``key`` entry directly before it."""
        if (
            name.lower() == "value"
            and previous.name.lower() in ("name", "key")
            and previous.literals
        ):
            return self._text[previous.literals[0].start : previous.literals[0].end]
        return name

    def _operands(self, position: int, region: _Region) -> Iterator[re.Match]:
        """Yield the operands of a concatenation, stopping after the first call or subscript."""
        concat_pattern = _CONCAT_OPERATOR
        while True:
            block = _BLOCK_START.match(self._text, position, region.end)
            is_empty_block = block and len(block["indent"]) <= region.indent
            if is_empty_block or not (
                operand := _OPERAND.match(self._text, position, region.end)
            ):
                return
            yield operand
            concat_pattern = (
                _CONCAT_OPERATOR_IN_PARENS if operand["opened"] else concat_pattern
            )
            if operand["called"] or not (
                operator := concat_pattern.match(self._text, operand.end(), region.end)
            ):
                return
            position = operator.end()

    def _read_operand(
        self, operand: re.Match, parent: _Region, assignment: Assignment
    ) -> Generator[_Region, None, int]:
        """Add an operand to an assignment and return the position at which scanning resumes."""
        kind = next(
            group
            for group in ("bare", "quoted", "long", "block")
            if operand[group] is not None
        )
        scope = parent.latest
        ref_pattern = (
            _FORMAT_FIELD if "f" in (operand["prefix"] or "") else parent.references
        )
        if not operand["called"]:
            if operand["bare"] in scope:
                assignment.sources.append(scope[operand["bare"]])
            else:
                self._interpolate(
                    Literal(*operand.span(kind), kind != "bare"),
                    scope,
                    ref_pattern,
                    assignment,
                )
        # An unquoted word may also be the next assignment target, as in "Note: key = ...".
        if parent.is_bare or _MAYBE_NAME.fullmatch(operand["bare"] or ""):
            return operand.start()
        indent = len(operand["indent"] or "")
        yield _Region(
            *operand.span(kind), scope.new_child(), ref_pattern, kind == "bare", indent
        )
        return operand.end()

    def _interpolate(
        self,
        value: Literal,
        scope: ChainMap[str, int],
        ref_pattern: re.Pattern,
        assignment: Assignment,
    ) -> None:
        start, end, quoted = value
        for reference in ref_pattern.finditer(self._text, start, end):
            name = reference[reference.lastindex]
            if name in scope:
                assignment.sources.append(scope[name])
            elif reference.lastindex == 2 and reference.span() != (start, end):
                # Treat an undefined $name embedded in other text as part of the literal.
                continue
            if reference.start() > start:
                assignment.literals.append(Literal(start, reference.start(), quoted))
            start = reference.end()
        if end > start:
            assignment.literals.append(Literal(start, end, quoted))
