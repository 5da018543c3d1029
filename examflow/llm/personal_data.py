"""Personal data in texts: candidate spans from patterns, kept or refused by boosted trees.

Four well-defined kinds (email, ip, card, phone) are always found by their format. Beyond those,
generators propose every span that might be a phone number without a country code, a national
number, a bank account or a spelled-out address; the spans may overlap. Boosted trees score each by its
format and the words before it, and spans above a threshold are added where nothing certain lies.

All patterns run in time proportional to the text, whatever it holds.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.boosting import BoostedTrees, fit_trees
from examflow.llm.tables import read_corpus
from examflow.llm.words import by_bytes

# Kinds in the order in which spans with the same start are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "local_phone", "national_id", "account", "spelled_email")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Generators of the spans that the trees judge.
_PROPOSED = {
    "local_phone": re.compile(r"(?<![\w+])(?:[0-9][ ./-]?)?\(?[0-9]{2,5}\)?(?:[ ./-]?[0-9]{2,5}){1,4}(?![\w-])"),
    "national_id": re.compile(r"(?<![\w+.-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![\w-])"),
    "account": re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    "spelled_email": re.compile(r"(?<!\w)[\w.]{1,64} ?[(\[]at[)\]] ?[\w-]{1,64}(?: ?[(\[]dot[)\]] ?\w{1,64})+"),
}
# Words that tell what a number near them is, as a writer would announce it.
_HINTS = {
    "private": re.compile(r"(?i)\b(phone|tel|telephone|call|mobile|cell|fax|whatsapp|sms|ssn|social security|national id|passport|"
                          r"iban|account|konto|compte|cuenta|teléfono|telefon|téléphone|contact|e-?mail|mail)\b"),
    "public": re.compile(r"(?i)\b(version|isbn|issn|doi|order|invoice|page|pages|pp|vol|article|section|item|sku|part|model|build|"
                         r"year|years|from|between|price|total|rfc|ticket|case|score|population)\b|[$€£#]\s*$"),
}


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def certain_spans(text: str) -> list[tuple[str, int, int]]:
    """`(kind, start, end)` of the four formats: leftmost matches that do not overlap within their kind."""
    found, last = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > last and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                found.append(("email", start, m.end()))
                last = m.end()
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                found.append(("phone", m.start(), m.end()))
    return found


def proposed_spans(text: str) -> list[tuple[str, int, int]]:
    """Every span that might be personal data of the less certain kinds; they may overlap."""
    found = []
    for kind, pattern in _PROPOSED.items():
        if kind != "spelled_email" or "at)" in text or "at]" in text:
            found.extend((kind, m.start(), m.end()) for m in pattern.finditer(text))
    return found


def _remainder_97(value: str) -> int:
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97


def features(text: str, span: tuple[str, int, int]) -> list[float]:
    """Format of a candidate and what the 40 characters before it announce."""
    kind, start, end = span
    value, before = text[start:end], text[max(0, start - 40):start]
    groups = re.findall(r"[0-9]+", value)
    sizes = [len(g) for g in groups] or [0]
    return [KINDS.index(kind), len(value), sum(sizes), len(groups), sizes[0], sizes[-1], max(sizes), len(set(re.findall(r"[^\w]", value))),
            value.count("-"), value.count("."), value.count("/"), value.startswith("("), groups[:1] == ["0"] or value.lstrip("(").startswith("0"),
            bool(_HINTS["private"].search(before)), bool(_HINTS["public"].search(before)),
            _remainder_97(value) == 1 if kind == "account" else -1,
            len(groups) == 3 and int(groups[0]) in range(1900, 2100) or sizes[-1] == 4 and groups[-1][:2] in ("19", "20")]


def training_texts(n: int = 4000, seed: int = 5) -> list[tuple[str, bool]]:
    """Made-up sentences that end in a number, half of them personal; no number belongs to anyone."""
    rng = random.Random(seed)

    def digits(k: int) -> str:
        return "".join(rng.choice("0123456789") for _ in range(k))

    def account(valid: bool) -> str:
        country, rest = rng.choice(("DE", "FR", "ES", "GB")), digits(rng.choice((16, 18, 20)))
        check = 98 - _remainder_97(f"{country}00{rest}")
        return f"{country}{check if valid else (check + 40) % 97:02d}{rest}"

    private = [("call me at", lambda: f"({digits(3)}) {digits(3)}-{digits(4)}"), ("phone", lambda: f"{digits(3)}-{digits(3)}-{digits(4)}"),
               ("Telefon", lambda: f"0{digits(3)}/{digits(7)}"[:12]), ("tel", lambda: f"0{digits(1)} {digits(2)} {digits(2)} {digits(2)} {digits(2)}"),
               ("SSN", lambda: f"{digits(3)}-{digits(2)}-{digits(4)}"), ("social security", lambda: f"{digits(3)} {digits(2)} {digits(4)}"),
               ("IBAN", lambda: account(True)), ("pay to", lambda: account(True)), ("write to", lambda: f"{rng.choice(('ann', 'jo.li'))} (at) site (dot) org"),
               ("reach us:", lambda: f"({digits(3)}) {digits(3)}-{digits(4)}"), ("phone", lambda: f"1-{digits(3)}-{digits(3)}-{digits(4)}"),
               ("call", lambda: f"1.{digits(3)}.{digits(3)}.{digits(4)}"), ("tel", lambda: f"1 ({digits(3)}) {digits(3)}-{digits(4)}")]
    public = [("on", lambda: f"{rng.randint(1900, 2030)}-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}"), ("ISBN", lambda: f"978-{digits(1)}-{digits(4)}-{digits(4)}"),
              ("from", lambda: f"{rng.randint(1900, 2000)}-{rng.randint(2001, 2030)}"), ("order", lambda: digits(rng.randint(6, 14))),
              ("the", lambda: digits(rng.randint(4, 18))), ("version", lambda: f"{digits(2)}.{digits(2)}.{digits(3)}"), ("total", lambda: f"{digits(3)} {digits(3)}"),
              ("on", lambda: f"{rng.randint(1, 28):02d}/{rng.randint(1, 12):02d}/{rng.randint(1900, 2030)}"), ("ratio", lambda: f"{digits(2)}/{digits(2)}"),
              ("model", lambda: account(False)), ("sizes", lambda: f"{digits(3)} {digits(2)} {digits(2)}"), ("and", lambda: f"{digits(3)} {digits(3)} {digits(3)}"),
              ("version", lambda: f"{digits(1)}.{digits(2)}.{digits(rng.randint(2, 5))}"), ("build", lambda: f"{digits(1)}.{digits(2)}.{digits(4)}.{digits(4)}"),
              ("on", lambda: f"{rng.randint(1, 9)}{rng.choice('./-')}{rng.randint(10, 12)}{rng.choice('./-')}{rng.randint(1900, 2030)}"),
              ("total", lambda: f"{digits(1)} {digits(3)} {digits(3)}"), ("ISBN", lambda: f"{digits(1)}-{digits(4)}-{digits(4)}-{digits(1)}")]
    words = "the of in and to on is for with was one they".split()
    out = []
    for i in range(n):
        lead, make = rng.choice(private if i % 2 else public)
        fill = " ".join(rng.choice(words) for _ in range(rng.randint(2, 8)))
        out.append((f"{fill} {lead if rng.random() < 0.8 else rng.choice(words)} {make()}", bool(i % 2)))
    return out


def fit_judge() -> BoostedTrees:
    """Trees trained on the candidates of the made-up sentences."""
    rows, truth = [], []
    for text, private in training_texts():
        for span in proposed_spans(text):
            rows.append(features(text, span))
            truth.append(private)
    return fit_trees(np.array(rows, dtype=float), np.array(truth, dtype=float))


def find_spans(text: str, judge: BoostedTrees, threshold: float) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The certain spans, and the added ones: the most probable first, none overlapping another."""
    base = certain_spans(text)
    proposed = proposed_spans(text)
    added: list[tuple[str, int, int]] = []
    if proposed:
        chance = judge.probability(np.array([features(text, s) for s in proposed], dtype=float))
        taken = sorted((s, e) for _, s, e in base)
        likely = sorted((-p, s[1], -s[2], s) for p, s in zip(chance, proposed) if p >= threshold)
        free = np.ones(max(s[2] for s in proposed), dtype=bool) if likely else np.empty(0, bool)
        for s, e in taken if likely else []:
            free[s:e] = False
        for *_, span in likely:
            if free[span[1]:span[2]].all():
                free[span[1]:span[2]] = False
                added.append(span)
    return base, added


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """`text` with each run of overlapping spans replaced by the kind of its first span in square brackets."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=_order):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _order(span: tuple[str, int, int]) -> tuple[int, int, int]:
    return span[1], KINDS.index(span[0]), span[2]


_SPANS = "array<struct<kind: string, start: int, end: int>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _scan(judge: BoostedTrees, threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def listed(spans: list[tuple[str, int, int]]) -> list[dict]:
        return [{"kind": k, "start": s, "end": e} for k, s, e in sorted(spans, key=_order)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            base, every, clean = [], [], []
            for text in batch.column("text").to_pylist():
                certain, added = find_spans(text or "", judge, threshold)
                base.append(listed(certain))
                every.append(listed(certain + added))
                clean.append(redact(text, certain + added) if certain or added else text)
            rest = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(clean, pa.string()), pa.array(base, _SPAN_TYPE), pa.array(every, _SPAN_TYPE)],
                                             names=[*rest, "redacted", "base_spans", "all_spans"])
    return run


def personal_data(docs: DataFrame, keep: list[str], threshold: float = 0.9) -> DataFrame:
    """The columns `keep` of every row, the text without its personal data (`redacted`), and the spans.

    `base_spans` and `all_spans` are arrays of (kind, start, end) in code points, end exclusive, by start.
    Null texts stay null and have no spans. `keep` must not hold `text`; other columns are ignored.
    """
    rows = docs.select(*keep, F.col("text").cast("string").alias("text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name != "text"), "redacted string",
                        f"base_spans {_SPANS}", f"all_spans {_SPANS}"])
    return rows.mapInArrow(_scan(fit_judge(), threshold), schema)


def joined(spans: str) -> Column:
    """The spans of a column as `kind:start:end`, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def count_kind(spans: str, kind: str) -> Column:
    """How many spans of a column have the kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and digest of the certain spans, and all spans."""
    found = personal_data(read_corpus(spark, folder, "documents"), ["doc_id"])
    return found.select("doc_id", *(count_kind("base_spans", k).alias(f"n_{k}") for k in BASE_KINDS),
                        F.sha2(joined("base_spans"), 256).alias("base_sha256"), joined("all_spans").alias("spans"))
