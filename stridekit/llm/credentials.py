"""Secrets in texts: known forms, and tokens that learned automata find credential-like.

From labelled credentials a prefix tree is built over classes of characters. States
whose outgoing frequencies agree within Hoeffding bounds are merged, which turns the
tree into a small probabilistic automaton with loops. A second automaton learns ordinary
long tokens. A candidate is a secret when the first explains it much better per character.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.tables import documents, in_batches, whole_text

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
LONG_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{16,}")
ACCESS = re.compile("AKIA[A-Z0-9]{12,}")
HEX = re.compile("[0-9a-f]{32,}")

# Made-up credentials in published formats, as (prefix, characters, length), and made-up
# ordinary tokens; both only train the automata.
ALNUM = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
CREDENTIALS = (("ghp_", ALNUM, 36), ("sk_live_", ALNUM, 24), ("AIza", ALNUM + "_-", 35), ("glpat-", ALNUM + "_-", 20),
               ("", ALNUM + "+/", 40), ("", ALNUM, 32), ("npm_", ALNUM, 36), ("xoxb-", "0123456789", 12))
SYLLABLES = ("the", "ing", "er", "con", "mail", "data", "tion", "ment", "ab", "ou", "is", "file", "user", "test", "page", "lich")
SEPARATORS = ("", "", "-", "_", ".", "/")
CLASSES = {**dict.fromkeys("0123456789", "0"), **dict.fromkeys("aeiouy", "a"), **dict.fromkeys("bcdfghjklmnpqrstvwxz", "b"),
           **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A")}
EXAMPLES = 400
CONFIDENCE = 0.05
MARGIN = 0.5  # nats per character by which a credential must be likelier


def classes(token: str) -> str:
    return "".join(CLASSES.get(c, "-") for c in token)


class Automaton:
    """A probabilistic automaton learned from strings by merging states of their prefix tree."""

    def __init__(self, strings: Iterable[str], confidence: float = CONFIDENCE) -> None:
        self.visits, self.ends, self.next = [0], [0], [{}]
        for string in strings:
            state = 0
            self.visits[0] += 1
            for symbol in string:
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.visits.append(0)
                    self.ends.append(0)
                    self.next.append({})
                state = self.next[state][symbol]
                self.visits[state] += 1
            self.ends[state] += 1
        self._passed = [{s: self.visits[t] for s, t in to.items()} for to in self.next]
        self._width = math.sqrt(math.log(2 / confidence) / 2)
        self._merge()

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states and all that follow have compatible frequencies."""
        pending = [(a, b)]
        while pending:
            a, b = pending.pop()
            n, m = self.visits[a], self.visits[b]
            if not n or not m:
                continue
            bound = self._width * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            for symbol in self._passed[a].keys() | self._passed[b].keys():
                if abs(self._passed[a].get(symbol, 0) / n - self._passed[b].get(symbol, 0) / m) > bound:
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    pending.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to state ``a``."""
        pending = [(a, b)]
        while pending:
            a, b = pending.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for symbol, target in self.next[b].items():
                self._passed[a][symbol] = self._passed[a].get(symbol, 0) + self._passed[b][symbol]
                if symbol in self.next[a]:
                    pending.append((self.next[a][symbol], target))
                else:
                    self.next[a][symbol] = target

    def _merge(self) -> None:
        settled = [0]
        border = [(0, s) for s in sorted(self.next[0])]
        while border:
            source, symbol = border.pop(0)
            state = self.next[source][symbol]
            if state in settled:
                continue
            same = next((s for s in settled if self._alike(s, state)), None)
            if same is None:
                settled.append(state)
            else:
                self.next[source][symbol] = same
                self._fold(same, state)
            border = [(s, c) for s in settled for c in sorted(self.next[s]) if self.next[s][c] not in settled]
        self.states = len(settled)

    def likelihood(self, string: str) -> float:
        """Mean natural logarithm of a symbol's probability; unseen ones count half a visit."""
        state, total = 0, 0.0
        for symbol in string:
            total += math.log((self._passed[state].get(symbol, 0) + 0.5) / (self.visits[state] + 3))
            state = self.next[state].get(symbol, 0)
        return total / max(len(string), 1)


def made_up(seed: int = 11, each: int = EXAMPLES) -> tuple[list[str], list[str]]:
    """Labelled training tokens: credentials in known formats, and ordinary long tokens."""
    draw = random.Random(seed)
    secret = [prefix + "".join(draw.choices(alphabet, k=length))
              for prefix, alphabet, length in (draw.choice(CREDENTIALS) for _ in range(each))]
    plain = []
    for _ in range(each):
        parts = [draw.choice(SYLLABLES) + draw.choice(SEPARATORS) for _ in range(draw.randint(4, 12))]
        plain.append("".join(parts) + draw.choice(("", "", str(draw.randint(0, 9999)), ".com", ".html")))
        if draw.random() < 0.3:
            plain[-1] = draw.choice(("2024-01-", "v1.", "1", "978-")) + "-".join(str(draw.randint(0, 9999)) for _ in range(4))
    return secret, plain


Model = tuple[Automaton, Automaton]


def learn(secret: Sequence[str], plain: Sequence[str]) -> Model:
    """Automata of labelled credentials and of ordinary tokens."""
    return Automaton(map(classes, secret)), Automaton(map(classes, plain))


@lru_cache(maxsize=1)
def default_model() -> Model:
    return learn(*made_up())


def is_secret(model: Model, token: str, margin: float = MARGIN) -> bool:
    if not any(c.isdigit() for c in token) or not any(c.isalpha() for c in token):
        return False
    form = classes(token)
    return model[0].likelihood(form) - model[1].likelihood(form) >= margin


def spans(text: str, model: Model) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets in a text, in order. ``learned`` ones don't overlap others."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8] if ":" in text or "=" in text else []
    tokens = [(m.start(), m[0]) for m in LONG_TOKEN.finditer(text)]
    found += [(at + m.start(), kind, at + m.end()) for at, token in tokens
              for kind, form in ((1, ACCESS), (2, HEX)) for m in form.finditer(token)]
    found.sort()
    taken, i = sorted((s, e) for s, _, e in found), 0
    extra = []
    for at, token in tokens:
        while i < len(taken) and taken[i][1] <= at:
            i += 1
        if not (i < len(taken) and taken[i][0] < at + len(token)) and is_secret(model, token):
            extra.append((at, 3, at + len(token)))
    return sorted(found + extra)


def credentials(docs: DataFrame, model: Model | None = None) -> DataFrame:
    """``doc_id, spans``: the secrets of each text as an array of (start, kind, end); kind is
    an index into KINDS, positions count code points, the end is excluded.

    Null and empty texts have none. Repeated rows are treated alike, other columns are
    left out, an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or default_model())
    rows = docs.select("doc_id", whole_text().alias("text"))
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("start", "kind", "end"), s, strict=True)) for s in spans(text.as_py(), shared.value)]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "spans"])

    return in_batches(rows).mapInArrow(run, f"doc_id {rows.dtypes[0][1]}, spans array<struct<start:int,kind:int,end:int>>")


def credentials_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: known forms by kind and their digest, and all spans."""
    def listed(values: Column) -> Column:
        return F.array_join(F.transform(values, lambda s: F.concat_ws(
            ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:3])]
    return credentials(documents(spark, root)).select(
        "doc_id", *counts, F.sha2(listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
