"""Find passwords, tokens and keys in texts.

Three patterns find secrets by their form. The rest are found by what they are assigned to:
the text is split into the tokens of source code and configuration (strings of all kinds,
names, signs, brackets, comments), names are paired with their literals, a name that is
assigned another name takes over its literals, and a literal is reported if the names it
reaches sound secret and it looks like more than a placeholder.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds of spans, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")  # a run of these characters matches from its start, so these are the whole runs

#: Tokens of source code and configuration; what none of them matches is skipped. A quote after a letter or digit is an apostrophe or a unit.
STRINGS = ("long_double", "long_single", "double", "single", "raw")
OPENS = r"""(?:(?<!\w)|(?<=\b[bBrRuUfF])|(?<=\b[bBrRfF][bBrRfF]))"""
PLAIN = rf"""
    \\(?s:.) | [+&]\s*+
  | (?P<name>(?<!\w)[A-Za-z_$][\w$]*+(?:[.-][\w$]++)*+(?!["']))
  | {OPENS}(?:\"{{3}}(?P<long_double>(?s:.*?))\"{{3}} | \'{{3}}(?P<long_single>(?s:.*?))\'{{3}})
  | {OPENS}(?:"(?P<double>(?:[^"\\\n]|\\.)*+)" | '(?P<single>(?:[^'\\\n]|\\.)*+)')
  | `{{3}} | `(?P<raw>[^`]*+)`
  | [=!<>]=+ | :: | (?P<sign>:= | => | [=:])
  | (?P<open>[(\[{{]) | (?P<close>[)\]}}]) | (?P<comma>[,;]) | (?P<line>\n\s*+)
"""
INNER_TOKEN = re.compile(PLAIN, re.VERBOSE)
TOKEN = re.compile(rf"(?<!\S)(?:\#++|//++|--(?=\s))(?P<comment>[^\n]*+) | /\*(?P<block>(?:[^*]|\*(?!/))*+) | {PLAIN}", re.VERBOSE)
#: A value without quotes, as configuration files have them. In code within a string, its quotes are escaped.
BARE = re.compile(r"""[ \t]*+(?:\\["'])?(?P<bare>[\w.+/=$@!%*~^-]{6,}+)(?![(\["'])""")
REFERENCE = re.compile(r"[A-Za-z_$][\w$]*+(?:\.[A-Za-z_$][\w$]*+)*+")
#: Functions whose first argument says where a value is found, and isn't the value.
LOOKUP = re.compile(r"(?i)(?:get|env|load|read|open|find|fetch|look|input|prompt|require|select|query|vault|param)[^.]*$")

#: How much each part of a name suggests a secret. Parts that mark a description of a secret count against it.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "secrets": 1.0, "token": 0.9, "apikey": 1.0, "credential": 0.9,
    "credentials": 0.9, "passwords": 1.0, "tokens": 0.9, "keys": 0.5, "private": 0.5, "access": 0.4, "api": 0.4, "auth": 0.5, "key": 0.5, "signing": 0.4,
    "encryption": 0.4, "pass": 0.7, "pin": 0.5,
    "count": -1.0, "expiry": -1.0, "expires": -1.0, "file": -0.6, "hint": -1.0, "label": -1.0, "length": -1.0, "name": -0.6, "path": -0.6, "type": -1.0, "url": -0.6,
}
PLACEHOLDER = re.compile(r"(?i)\$?\{|<|%\(|x{4,}|\*{3,}|\.{3}|change.?me|example|placeholder|your[-_ ]|none$|null$|true$|false$|undefined$|todo")
#: The header of a private key in PEM form: its spaces don't make the literal prose.
PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY")
#: Least product of name weight and literal weight.
LEAST_SCORE = 0.6

SPAN = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("score", T.DoubleType())]
)


def name_weight(name: str) -> float:
    """From 0 to 1: how much a name, read as camelCase or with separators, sounds like one of a secret."""
    parts = re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name.rpartition(".")[2])
    return max(0.0, min(1.0, sum(NAME_WEIGHTS.get(p.lower(), 0.0) for p in parts)))


def literal_weight(literal: str) -> float:
    """From 0 to 1: how much a literal looks like a secret: few repeated characters, no prose, no placeholder."""
    if PLACEHOLDER.search(literal) or literal.count(" ") > 1 and not PRIVATE_KEY.search(literal):
        return 0.0
    counts = Counter(literal)
    bits = -sum(n / len(literal) * math.log2(n / len(literal)) for n in counts.values())
    mixed = sum(bool(re.search(c, literal)) for c in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, bits / 3.0) * (0.6 + 0.2 * min(mixed - 1, 2))


@dataclass(slots=True)
class _Level:
    """What is known within a bracket, or outside of all, about the value being read."""

    bracket: str = ""
    outer: tuple[str, ...] = ()  # whose values those without a name of their own are
    names: tuple[str, ...] = ()  # what the current value is assigned to
    sign: str = ""
    filled: bool = False  # whether the current value has begun
    function: str = ""  # the name right before the bracket
    called: bool = False  # whether there is one: then names in the bracket aren't values
    argument: str = ""  # the string argument before this one, which may name it

    def end_value(self) -> None:
        self.names, self.sign, self.filled = (), "", False


class _Assignments:
    """The literals and the other names that each name of a text is assigned."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.literals: dict[str, dict[tuple[int, int], str]] = defaultdict(dict)
        self.sources: dict[str, set[str]] = defaultdict(set)
        self.read(0, len(text), TOKEN)

    def _keep(self, level: _Level, parts: list[tuple[int, int]]) -> None:
        """Assign a literal, which may consist of several joined strings, to the names it belongs to."""
        if parts:
            literal = "".join(self.text[slice(*p)] for p in parts)
            if len(literal) >= 6:
                for name in (*(level.names or level.outer), level.function, level.argument):
                    self.literals[name][parts[0][0], parts[-1][1]] = literal
            level.argument = literal if level.bracket == "(" and not level.names else ""
            level.filled = True
            parts.clear()

    def read(self, start: int, end: int, tokens: re.Pattern) -> None:
        text, levels, parts, resume = self.text, [_Level()], [], start
        name, name_end = "", -1  # the name just read
        for token in tokens.finditer(text, start, end):
            kind, level = token.lastgroup, levels[-1]
            if kind is None or token.start() < resume:
                continue
            if kind in ("comment", "block"):  # may hold assignments of its own, but is no part of those around it
                self.read(*token.span(kind), INNER_TOKEN)
            elif kind in STRINGS:
                span = token.span(kind)
                if span[1] - span[0] > 7 and (text.find("=", *span) >= 0 or text.find(":", *span) >= 0):
                    self.read(*span, INNER_TOKEN)
                parts.append(span)
                name = ""
            elif kind == "sign":
                key = name or (text[slice(*parts[0])] if len(parts) == 1 else "")
                parts.clear()
                if token[0] == "=" and level.sign == ":":  # what followed the colon was a type
                    for typed in level.names:
                        self.sources[typed].discard(key)
                    level.names += (key,) if name_weight(key) else ()
                else:
                    level.names = (key,) if key else ()
                level.sign, level.filled, name = token[0], False, ""
                bare = BARE.match(text, token.end(), end)
                if bare and level.names and not REFERENCE.fullmatch(bare["bare"]):
                    self._keep(level, [bare.span("bare")])
                    resume = bare.end()
            elif kind == "name":
                self._keep(level, parts)
                name, name_end = token[0], token.end()
                if level.bracket in ("", "{") and level.sign == "next line":
                    level.end_value()
                elif not level.filled and not level.called and text[name_end : name_end + 1] not in ("(", "["):
                    for target in level.names or level.outer:
                        self.sources[target].add(name)
                        if re.search("[0-9]", name) and not name_weight(name):  # may be a value without quotes
                            self._keep(level, [token.span()])
                level.filled = True
            elif kind == "open":
                self._keep(level, parts)
                function = name if name_end == token.start() else ""
                if function and LOOKUP.search(function):
                    levels.append(_Level(token[0], called=True))
                else:
                    levels.append(_Level(token[0], level.names or level.outer, function=function, called=bool(function)))
                level.filled, name = True, ""
            elif kind == "line":
                if token[0].count("\n") > 1:  # a bracket that is still open here was none
                    self._keep(level, parts)
                    levels, name = [_Level()], ""
                elif level.bracket in ("", "{") and text[token.end() : token.end() + 1] not in ("+", ".", "&"):
                    self._keep(level, parts)
                    if level.filled:
                        level.end_value()
                    elif level.names:
                        level.sign = "next line"
                    name = ""
            else:  # a comma or the end of a bracket
                self._keep(level, parts)
                level.end_value()
                name = ""
                if kind == "close" and len(levels) > 1:
                    levels.pop()
        self._keep(levels[-1], parts)


def _add_names_of_names(literals: dict[str, dict], sources: dict[str, set[str]]) -> None:
    """Give names that lead to a literal only over other names an entry without literals of their own."""
    users = defaultdict(set)
    for name in sources.keys() - literals.keys():
        for source in sources[name]:
            users[source].add(name)
    open_names = list(users.keys() & literals.keys())
    while open_names:
        for name in users.pop(open_names.pop(), ()):
            if name not in literals:
                literals[name] = {}
                open_names.append(name)


def assigned_secrets(text: str) -> list[tuple[int, int, float]]:
    """Literals that reach a name of a secret, directly or over other names: (start, end, score)."""
    lowered = text.lower()
    if not any(part in lowered for part, weight in NAME_WEIGHTS.items() if weight > 0):
        return []
    found = _Assignments(text)
    literals, sources = found.literals, found.sources
    _add_names_of_names(literals, sources)
    best: dict[tuple[int, int], float] = {}
    for name in list(literals):
        weight, reached, open_names = name_weight(name), set(), [name]
        while weight and open_names:
            source = open_names.pop()
            if source in reached:
                continue
            reached.add(source)
            open_names += sources.get(source, set()) & literals.keys()
            for span, literal in literals[source].items():
                if literal not in literals:  # the name of a constant isn't its value
                    best[span] = max(best.get(span, 0.0), weight * literal_weight(literal))
    return [(*span, score) for span, score in best.items() if score >= LEAST_SCORE]


def find(text: str) -> list[dict]:
    """All spans of a text by start, then kind."""
    found = [("assign", *m.span(), 1.0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span(), 1.0) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span(), 1.0) for m in HEX.finditer(text)]
    found += [("literal", *span) for span in assigned_secrets(text)]
    found.sort(key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return [dict(zip(SPAN.names, s, strict=True)) for s in found]


@F.arrow_udf(T.ArrayType(SPAN))
def _secrets(text: pa.Array) -> pa.Array:
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
    return pa.array([find(t.as_py() or "") for t in text], pa.list_(span))


def secrets(text: Column) -> Column:
    """The secrets in a text: an array of (kind, start, end, score), by start and then kind.

    Positions count code points, the end is exclusive. ``assign`` is a secret's name with its
    value (6 characters or more), ``access`` a cloud access key id (20 or more), ``hex`` a run
    of lower-case hexadecimal digits (24 or more), and ``literal`` the bare literal that
    reaches a name of a secret. Spans of different kinds may overlap. A null text has none.
    """
    return _secrets(text)
