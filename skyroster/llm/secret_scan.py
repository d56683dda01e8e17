"""Secrets in source and configuration text.

Three plain patterns find assigned credentials, access keys and long hexadecimal
strings.  Besides, the text is read for assignments in the syntaxes of common
languages and configuration formats: names are paired with their literals, names
assigned to names pass their literals on, and a literal counts as a secret when a
name it reaches is clearly sensitive, or less clearly and the literal looks like a
credential.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")
PLAIN_KINDS = KINDS[:3]

# ASCII letters match in either case.
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_CHARS = 6  # of the value
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# str, Optional[str], &'static str, string | null, Map<String, String>; with up to 60 characters in brackets and five
# alternatives, so that long lines are read in linear time.  Behind a longer type, the literal is not found.
TYPE = r"""[&*]?(?:'\w++[ \t]++)?[A-Za-z_][\w.]*+(?:\[[^=\n]{0,60}\]|<[^=\n]{0,60}>)?\??"""
# name = "text", name: 'text', "name": "text", name := text, name => text, export NAME=text, name: type = "text", name string = "text",
# table["name"] = "text", name = """text"""
PAIR = re.compile(
    r"""(?<![\w.-])([A-Za-z_][\w.-]*+)["']?\]?"""
    rf"""(?:(?:[?!]?[ \t]*+:[ \t]*+({TYPE}(?:[ \t]*+\|[ \t]*+{TYPE}){{0,4}})|[ \t]++string)[ \t]*+(?==(?![=>]|[ \t]*+\#)))?"""
    r"""[ \t]*+(?::=|=>|=|:)[ \t]*+(?:"{3}([^"\n]*+)"{3}|'{3}([^'\n]*+)'{3}|"([^"\n]*+)"|'([^'\n]*+)'|([^\s"'`,;(){}\[\]<>]++))"""
)
BARE = PAIR.groups  # the group of a literal without quotes, which may be a name
# The next part of a string that is put together: "te" + "xt", "te" . "xt", "te" "xt"
JOINED = re.compile(r"""["'](?:\s*+[+.]\s*+|[ \t]++(?:\\\n[ \t]*+)?)["']([^"'\n]*+)(?=["'])""")
# Entries that tell name and value apart: <add key="name" value="text"/>, {"name": "name", "value": "text"}
LABELS = {"name", "key"}
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")

# How strongly a word in a name tells that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "pass": 0.7, "secret": 1.0, "token": 0.8,
    "credential": 0.9, "credentials": 0.9, "apikey": 1.0, "auth": 0.6, "bearer": 0.8, "signature": 0.6, "key": 0.6,
}
# With "key", these make a name as sensitive as "secret".
KEY_OWNERS = {"api", "access", "private", "secret", "encryption", "signing", "account", "master", "client"}
PLACEHOLDERS = {
    "changeme", "example", "password", "secret", "token", "none", "null", "true", "false", "undefined", "required", "optional",
    "string", "secretstr", "varchar", "number", "integer", "boolean", "object", "unknown",  # types of declared names
}
# Times, dates and paths of plain words, which names like "pass" and "pwd" hold too.
SETTING = re.compile(
    r"(?:\d{4}-\d\d-\d\d)?[T ]?(?:\d\d?:\d\d(?::\d\d(?:\.\d+)?)?Z?)?"
    r"|(?:~|\.\.?|[A-Za-z]:)?(?:[/\\][.A-Za-z][a-z._-]*+\d{0,4})++[/\\]?"
)
THRESHOLD = 0.6
CLEAR = 0.7  # names from this score on need no proof from the literal


def name_score(name: str) -> float:
    """From 0 to 1, how sensitive a name is."""
    parts = {part.lower() for part in NAME_PART.findall(name)}
    if "key" in parts and parts & KEY_OWNERS:
        return 1.0
    return max((SENSITIVE.get(part, 0.0) for part in parts), default=0.0)


def may_be_secret(literal: str) -> bool:
    """Whether a literal is neither very short nor a phrase, a placeholder, a mask, a reference, a time or a path."""
    if len(literal) < ASSIGN_CHARS or " " in literal or literal.lower() in PLACEHOLDERS or literal[0] in "$%<{":
        return False
    return len(set(literal)) > 1 and not SETTING.fullmatch(literal)


def literal_score(literal: str) -> float:
    """From 0 to 1, how much a literal looks like a credential rather than a word, a setting or a reference."""
    if len(literal) < 8 or not may_be_secret(literal):
        return 0.0
    classes = sum(any(test(c) for c in literal) for test in (str.islower, str.isupper, str.isdigit, lambda c: not c.isalnum()))
    variety = min(1.0, len(set(literal)) / 8)
    return variety * (0.4, 0.8, 1.0, 1.0)[max(classes, 1) - 1]


@dataclass
class Literal:
    """A literal's place in the text, and what it says once its parts are joined."""

    start: int
    end: int
    value: str
    bare: bool  # without quotes, so it may be a name


def read_literal(text: str, pair: re.Match) -> Literal:
    """The literal of a pair, with all further parts that are joined to it."""
    start, end = pair.span(pair.lastindex)
    parts, bare = [text[start:end]], pair.lastindex == BARE
    while not bare and (more := JOINED.match(text, end)):
        parts.append(more[1])
        end = more.end()
    return Literal(start, end, "".join(parts), bare)


def read_pairs(text: str) -> list[tuple[str, str, Literal]]:
    """Assigned names with their declared types and the literals they get, directly or by way of other names."""
    pairs: list[tuple[str, str, Literal]] = []
    constants: dict[str, Literal] = {}  # each name's literal so far
    label, read_to = "", 0
    for pair in PAIR.finditer(text):
        if pair.start() < read_to:  # inside a string put together
            continue
        name, literal = pair[1], read_literal(text, pair)
        read_to = literal.end
        if name.lower() == "value" and label:
            name = label
            pairs.pop()  # the label is no secret
        label = literal.value if name.lower() in LABELS else ""
        if literal.bare:
            literal = constants.get(literal.value, literal)
        constants[name] = literal
        pairs.append((name, pair[2] or "", literal))

    # Names not defined before their use take the next definition after it.
    later: dict[str, Literal] = {}
    for place in range(len(pairs) - 1, -1, -1):
        name, declared, literal = pairs[place]
        if literal.bare:
            literal = later.get(literal.value, literal)
            pairs[place] = name, declared, literal
        later[name] = literal
    return pairs


def assigned_secrets(text: str) -> list[tuple[int, int, float]]:
    """Start, end and score of literals that sensitive names are given."""
    found: dict[tuple[int, int], float] = {}
    for name, declared, literal in read_pairs(text):
        if sensitive := max(name_score(name), name_score(declared)):
            called = text[literal.end : literal.end + 1] in ("(", "[")  # code that fetches a value
            score = sensitive * literal_score(literal.value)
            if sensitive >= CLEAR and not called and may_be_secret(literal.value):
                score = max(score, THRESHOLD)
            if score >= THRESHOLD:
                span = literal.start, literal.end
                found[span] = max(score, found.get(span, 0.0))
    return [(*span, score) for span, score in found.items()]


def secret_spans(text: str) -> list[dict]:
    """All spans of a text by start, then kind; positions are in code points and ends are exclusive.

    Spans of one plain kind never overlap.  Literals inside an ``assign`` span are not told again.
    """
    spans = [(m.start(), 0, m.end(), 1.0) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_CHARS]
    spans += [(m.start(), 1, m.end(), 1.0) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end(), 1.0) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        told = [(start, end) for start, kind, end, _ in spans if kind == 0]
        for start, end, score in assigned_secrets(text):
            if not any(a <= start and end <= b for a, b in told):
                spans.append((start, 3, end, score))
    return [{"kind": KINDS[kind], "start": start, "end": end, "score": score} for start, kind, end, score in sorted(spans)]


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def find_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the array column ``secrets``: kind, start, end and score of every span.

    Null and empty texts have none; repeated rows each get their own.  A column of that
    name is replaced.
    """
    scan = F.arrow_udf(
        lambda texts: pa.array([secret_spans(t.as_py() or "") for t in texts], SPANS),
        "array<struct<kind: string, start: long, end: long, score: double>>",
    )
    return documents.withColumn("secrets", scan(text))
