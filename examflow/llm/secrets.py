"""Secrets in texts, source code and configuration, found by reading assignments.

Three formats are always reported: a value after a word like "password" or "token" (assign), access key ids
(access) and long hexadecimal strings (hex). Beyond those, the text is read as code or configuration: names are
tied to the literals assigned to them, also where a literal first gets another name or is put together from
parts. A literal that reaches a sensitive name and looks like a secret is reported as kind `literal`.

All patterns run in time proportional to the text. Beyond that, each assignment to a sensitive name costs the length
of the value it is put together from.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.personal_data import count_kind, joined
from examflow.llm.tables import read_corpus
from examflow.llm.words import by_bytes

# Kinds in the order in which spans with the same start are listed.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal")

_ASSIGN = re.compile(r"(?ai)(?:password|passwd|secret|token|api_?key)[\"']?\x20*+[:=]\x20*+[\"']?([A-Za-z0-9+/_.=-]++)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]++")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}+")

# One side of an assignment, its operator, and the start of what is assigned.
_NAMED = re.compile(r"(?<![\w.-])[\"']?([A-Za-z_][\w.-]*+)[\"']?[ \t]*+(?::=|=>|[:=])[ \t]*+(?=[\w\"'`$/+])")
_PART = re.compile(r"\"((?:[^\"\\\n]++|\\.)*+)\"|'((?:[^'\\\n]++|\\.)*+)'|`([^`\n]*+)`|([A-Za-z_][\w.]*+)(?![\w+/=-])|([\w+/=.~-]++)")
_BARE = re.compile(r"[\w+/=.~-]++")
_PLUS = re.compile(r"[ \t]*+\+[ \t]*+")
# Digits inside a word, as random strings have them and names seldom do.
_INNER_DIGITS = re.compile(r"(?<![0-9])[0-9]++(?=[A-Za-z])")
# A part repeated within a value counts so many times, so values that double again and again stay bounded.
_REPEATS = 8

# How strongly a word in a name suggests that its value is secret.
_SENSITIVE = {"password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "token": 2, "apikey": 3, "credential": 3, "credentials": 3,
              "auth": 2, "bearer": 2, "private": 2, "signing": 1, "encryption": 1, "access": 1, "client": 1, "api": 1, "key": 1, "pass": 2}
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(r"(?i)example|changeme|change_me|placeholder|dummy|your[_-]|xxxx|\*\*\*\*|<[^<>\n]*+>|\$\{|\{\{|%\(|test$|^(true|false|null|none)$")


def certain_spans(text: str) -> list[tuple[str, int, int]]:
    """`(kind, start, end)` of the three formats: leftmost matches that do not overlap within their kind."""
    found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= 12] if "=" in text or ":" in text else []
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    return found + [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]


def name_weight(name: str) -> int:
    """Sum of the weights of the words in a name, whether written with capitals, dashes, dots or underscores."""
    return sum(_SENSITIVE.get(w.lower(), 0) for w in set(_NAME_WORD.findall(name)))


def looks_random(value: str) -> bool:
    """True for values with the length, the mix of characters and the entropy of a secret."""
    if len(value) < 8 or " " in value or _PLACEHOLDER.search(value):
        return False
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    kinds = sum(map(bool, (re.search("[a-z]", value), re.search("[A-Z]", value), re.search("[0-9]", value), re.search(r"[^\w]", value))))
    return entropy >= 2.5 and kinds >= 2


def is_literal(word: str, text: str, end: int) -> bool:
    """Whether an unknown word without quotes, which ends at `end`, is a value and not the name of something."""
    inner = len(_INNER_DIGITS.findall(word))
    mixed = inner > 1 or inner == 1 and word.lower() != word != word.upper()
    return mixed and not text.startswith(("(", "["), end)


def assignments(text: str) -> Iterator[tuple[str, list]]:
    """Each assigned name with the parts of its value: places of literals, and lists of parts that other names stand for.

    A name on the right stands for what it was last given. An unknown word without quotes is a literal if letters and digits
    alternate in it, as in .env and YAML files, and else a name that ends the value.
    """
    known: dict[str, list] = {}
    done = 0
    while m := _NAMED.search(text, done):
        parts, at = [], m.end()
        while part := _PART.match(text, at):
            done = part.end()
            if part[4] is None:
                parts.append(part.span(part.lastindex))
            elif part[4] in known:
                parts.append(known[part[4]])
            elif is_literal(part[4], text, part.end()):
                parts.append(_BARE.match(text, at).span())
                done = parts[-1][1]
            else:
                done = at
                break
            plus = _PLUS.match(text, done)
            if plus is None:
                break
            at = plus.end()
        done = max(done, m.end())
        if parts:
            known[m[1]] = parts
            yield m[1], parts


def literals(parts: list) -> list[tuple[int, int]]:
    """The places of all literals in a value, in order."""
    found, waiting, seen = [], [parts], Counter()
    while waiting:
        part = waiting.pop()
        seen[id(part)] += 1
        if seen[id(part)] > _REPEATS:
            continue
        if isinstance(part, list):
            waiting.extend(reversed(part))
        else:
            found.append(part)
    return found


def find_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The certain spans, and the literals added by their names where no certain span lies."""
    base = certain_spans(text)
    if "=" not in text and ":" not in text:
        return base, []
    places = set()
    for name, parts in assignments(text):
        if name_weight(name) >= 2:
            found = literals(parts)
            if looks_random("".join(text[s:e] for s, e in found)):
                places.update(p for p in found if p[1] > p[0])
    return base, [("literal", s, e) for s, e in sorted(places) if not any(a < e and s < b for _, a, b in base)]


_SPANS = "array<struct<kind: string, start: int, end: int>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _listed(spans: list[tuple[str, int, int]]) -> list[dict]:
    return [{"kind": k, "start": s, "end": e} for k, s, e in sorted(spans, key=lambda x: (x[1], KINDS.index(x[0])))]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, "text"):
        found = [find_spans(text or "") for text in batch.column("text").to_pylist()]
        rest = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array([_listed(b) for b, _ in found], _SPAN_TYPE),
                                          pa.array([_listed(b + a) for b, a in found], _SPAN_TYPE)], names=[*rest, "base_spans", "all_spans"])


def secrets(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns `keep` of every row and its spans, arrays of (kind, start, end) in code points, end exclusive.

    Null texts have no spans. `keep` must not hold `text`; other columns are ignored.
    """
    rows = docs.select(*keep, F.col("text").cast("string").alias("text"))
    kept = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep]
    return rows.mapInArrow(_scan, ", ".join([*kept, f"base_spans {_SPANS}", f"all_spans {_SPANS}"]))


def run_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and digest of the certain spans, and all spans."""
    found = secrets(read_corpus(spark, folder, "documents"), ["doc_id"])
    return found.select("doc_id", *(count_kind("base_spans", k).alias(f"n_{k}") for k in BASE_KINDS),
                        F.sha2(joined("base_spans"), 256).alias("base_sha256"), joined("all_spans").alias("spans"))
