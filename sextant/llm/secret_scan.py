"""Secrets in texts, found through a trigram inverted index.

Each rule's regular expression is turned into a Boolean query over trigrams: texts
that can match must hold all trigrams of a mandatory string, or those of one of its
alternatives. Every batch of documents becomes a small index segment with postings
for the trigrams that the rules ask for. Intersecting and uniting the postings gives
the candidates of a rule, and only those are searched with the expression itself.
A rule without a mandatory trigram is run over every text.

A segment lives only while its batch is scanned, so the index needs neither storage
nor a shuffle and covers whole texts.
"""

from __future__ import annotations

import hashlib
import re
import re._parser as expressions
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.llm.common import add_columns, map_batches

MAX_STRINGS = 64  # alternatives followed at once; beyond that, the expression is cut there


class Rule(NamedTuple):
    """A kind of secret. Matches whose ``group`` is shorter than ``least`` characters are dropped."""

    kind: str
    pattern: str
    least: int
    group: int = 0


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]+", 16),
)

# A trigram query is None (every text may match), a trigram, ("and", parts) or ("or", parts).


def _both(a, b):
    return b if a is None else a if b is None or a == b else ("and", (a, b))


def _either(parts: list):
    return None if None in parts else parts[0] if len(parts) == 1 else ("or", tuple(parts))


def _holds(strings: set[str]):
    """Query for texts that hold one of the strings, in any case."""
    parts = []
    for s in sorted(strings):
        data, query = s.encode().lower(), None
        for i in range(len(data) - 2):
            query = _both(query, data[i:i + 3])
        parts.append(query)
    return _either(parts)


def _analyse(items) -> tuple[set[str] | None, object]:
    """All strings that a parsed expression can match, if they are few, and its trigram query."""
    now, query, exact = {""}, None, True
    for op, value in items:
        strings, part = _analyse_item(str(op), value)
        if strings is not None and len(now) * len(strings) <= MAX_STRINGS:
            now = {a + b for a in now for b in strings}
        else:
            query, exact = _both(_both(query, _holds(now)), part), False
            now = {""} if strings is None or len(strings) > MAX_STRINGS else strings
    return (now, _holds(now)) if exact else (None, _both(query, _holds(now)))


def _analyse_item(op: str, value) -> tuple[set[str] | None, object]:
    if op == "LITERAL":
        return {chr(value)}, None
    if op == "SUBPATTERN":
        return _analyse(value[-1])
    if op == "BRANCH":
        found = [_analyse(branch) for branch in value[1]]
        if all(strings is not None for strings, _ in found):
            return set().union(*(strings for strings, _ in found)), _either([q for _, q in found])
        return None, _either([q for _, q in found])
    if op == "IN" and len(value) <= 4 and all(str(o) == "LITERAL" for o, _ in value):
        return {chr(v) for _, v in value}, None
    if op in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
        least, most, inner = value
        strings, query = _analyse(inner)
        if (least, most) == (0, 1) and strings is not None:
            return strings | {""}, None
        return None, query if least else None
    return None, None


def trigram_query(pattern: str):
    """Boolean trigram query that every match of the expression satisfies; None if it has no mandatory trigram."""
    return _analyse(expressions.parse(pattern))[1]


def trigrams_in(query) -> set[bytes]:
    if query is None:
        return set()
    return {query} if isinstance(query, bytes) else set().union(*(trigrams_in(part) for part in query[1]))


def _code(trigram: bytes) -> int:
    return trigram[0] << 16 | trigram[1] << 8 | trigram[2]


class Segment:
    """Postings of one batch: for each wanted trigram, which texts hold it."""

    def __init__(self, texts: list[str], wanted: np.ndarray):
        """``wanted`` is true at the codes of the trigrams to index."""
        data = [t.encode().lower() for t in texts]
        starts = np.cumsum([0] + [len(d) + 2 for d in data])
        flat = np.frombuffer(b"\0\0".join(data) + b"\0\0", np.uint8).astype(np.uint32)
        codes = flat[:-2] << 16 | flat[1:-1] << 8 | flat[2:]
        at = np.flatnonzero(wanted[codes])
        texts_at = np.searchsorted(starts, at, side="right") - 1
        pairs = np.unique(codes[at].astype(np.int64) * len(texts) + texts_at)
        self.n, self.codes, self.texts = len(texts), pairs // len(texts), pairs % len(texts)

    def candidates(self, query) -> np.ndarray:
        """True for each text that satisfies the query."""
        if query is None:
            return np.ones(self.n, bool)
        if isinstance(query, bytes):
            lo, hi = np.searchsorted(self.codes, [_code(query), _code(query) + 1])
            found = np.zeros(self.n, bool)
            found[self.texts[lo:hi]] = True
            return found
        parts = [self.candidates(part) for part in query[1]]
        return (np.logical_and if query[0] == "and" else np.logical_or).reduce(parts)


class Scanner:
    """Runs rules over batches of texts."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = [(rule, re.compile(rule.pattern, re.ASCII), trigram_query(rule.pattern)) for rule in rules]
        self.wanted = np.zeros(1 << 24, bool)
        for _, _, query in self.rules:
            for trigram in trigrams_in(query):
                self.wanted[_code(trigram)] = True

    def scan(self, texts: list[str]) -> list[list[tuple[int, int, str]]]:
        """For each text, its secrets as (start, end, kind) in code points, by start, then by the rules' order."""
        found: list[list] = [[] for _ in texts]
        # Texts are indexed some megabytes at a time, so that long ones don't add up in memory.
        begin, size = 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= 4_000_000 or i == len(texts) - 1:
                self._scan_segment(texts[begin:i + 1], found[begin:i + 1])
                begin, size = i + 1, 0
        return [[(start, end, kind) for start, _, end, kind in sorted(spans)] for spans in found]

    def _scan_segment(self, texts: list[str], found: list[list]) -> None:
        segment = Segment(texts, self.wanted)
        for order, (rule, expression, query) in enumerate(self.rules):
            for i in np.flatnonzero(segment.candidates(query)):
                for m in expression.finditer(texts[i]):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found[i].append((m.start(), order, m.end(), rule.kind))


def spans_text(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The secrets of every document.

    Returns the id, a count ``n_<kind>`` for each rule, ``spans`` (``kind:start:end``,
    comma-joined, in code points with the end exclusive) and ``spans_sha256``. Matches
    of one rule don't overlap; those of different rules may. A null text counts as
    empty; every row of ``docs`` gives one row, repeated or not.
    """
    kinds = [rule.kind for rule in rules]

    def make():
        scanner = Scanner(rules)

        def work(batch):
            found = scanner.scan([t or "" for t in batch["text"].to_pylist()])
            joined = [spans_text(spans) for spans in found]
            return {id_col: batch[id_col], "spans": joined,
                    "spans_sha256": [hashlib.sha256(s.encode()).hexdigest() for s in joined],
                    **{f"n_{kind}": [sum(s[2] == kind for s in spans) for spans in found] for kind in kinds}}
        return work

    given = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text"))
    counts = ", ".join(f"n_{kind} long" for kind in kinds)
    return map_batches(given, f"`{id_col}` long, {counts}, spans_sha256 string, spans string", make)


def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with each secret replaced by its kind in brackets; overlapping ones become one."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by its kind in brackets; null texts stay null."""
    def make():
        scanner = Scanner(rules)

        def work(batch):
            texts = batch[text_col].to_pylist()
            found = scanner.scan([t or "" for t in texts])
            return {text_col: [t and redact(t, spans) for t, spans in zip(texts, found)]}
        return work

    return add_columns(docs, f"`{text_col}` string", make).select(*docs.columns)
