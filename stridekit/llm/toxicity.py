"""Toxicity by a weighted lexicon, matched with Aho-Corasick in folded text.

Folding undoes disguises: lower case, look-alike letters of other scripts, digits and
signs written for letters. The lexicon holds word beginnings that are far likelier in
documents labelled toxic, weighted by their log odds; innocent phrases that contain a
term are exceptions. A document's summed weight, alone and per length, gives its score
through a logistic curve fitted on labelled documents the lexicon wasn't built from.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.tables import documents, id_remainder, in_batches, stored, whole_text

# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("авеіјкмнорсѕтухԁαεικνορτυχ", "abeijkmhopcstyxdaeiknoptyx", strict=True))
# Digits and signs written for letters; l, i and 1 all become i.
LEET = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "l": "i"}
# Full-width forms stand at a fixed distance from the plain ones.
FOLDS = str.maketrans({**{chr(0xFEE0 + c): chr(c).translate(str.maketrans(LEET)) for c in range(33, 127)},
                       **LOOK_ALIKES, **LEET, "­": None, "​": None, "‍": None})
WORD = regex.compile(r"\p{L}+")
# Everyday phrases in which an abusive word is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "pond scum", "sore loser")
TERM_CHARS = (4, 12)
SAMPLE_ROWS = 20_000
LEXICON_TERMS = 2_000
LEAST_ODDS = 2.5  # logarithm
THRESHOLD = 0.3


def fold(text: str) -> str:
    return text.lower().translate(FOLDS)


def terms(text: str) -> set[str]:
    """Beginnings of a text's folded words, whole words among them."""
    low, high = TERM_CHARS
    return {word[:n] for word in set(WORD.findall(fold(text)))
            for n in {*range(low, min(len(word), high) + 1), len(word)}}


@dataclass(frozen=True)
class Lexicon:
    """Weights of folded terms, exception phrases, and the curve from features to a score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, ...] = (-3.0, 1.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(phrase), None))
        for term, weight in self.weights.items():
            if term not in found:
                found.add_word(term, (len(term), weight))
        return found


def features(automaton: ahocorasick.Automaton, text: str) -> tuple[float, float]:
    """Logarithms of the summed weight and of the weight per thousand characters."""
    hits, spared = {}, []
    if len(automaton) and text:
        folded = fold(text)
        for end, (length, weight) in automaton.iter(folded):
            start = end - length + 1
            if start and folded[start - 1].isalpha():
                continue
            if weight is None:
                spared.append((start, end))
            else:
                hits[start] = weight
        for start, end in spared:
            for at in [h for h in hits if start <= h <= end] if len(hits) < 64 else range(start, end + 1):
                hits.pop(at, None)
    total = sum(hits.values())
    return math.log1p(total), math.log1p(1000 * total / max(len(text), 200))


def score(curve: tuple[float, ...], values: tuple[float, float]) -> float:
    return 1 / (1 + math.exp(-max(-30, min(30, curve[0] + curve[1] * values[0] + curve[2] * values[1]))))


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression with nonnegative slopes, by projected Newton steps."""
    rows, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        curvature = (rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(3)
        beta += np.linalg.solve(curvature, rows.T @ (y - p) - 0.1 * beta)
        beta[1:] = np.maximum(beta[1:], 0)
    return tuple(beta.tolist())


def _choose(counts: Iterable[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """The terms that tell most; none of them begins another."""
    odds = [(math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1)), t, term)
            for term, t, c in counts]
    chosen: dict[str, float] = {}
    within: set[str] = set()
    for weight, t, term in sorted(odds, key=lambda o: (-o[0] * o[1], len(o[2]), o[2])):
        beginnings = {term[:n] for n in range(1, len(term) + 1)}
        if weight > LEAST_ODDS and term not in within and not beginnings & chosen.keys():
            chosen[term] = weight
            within |= beginnings
    return chosen


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
          exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn from ``labels`` (doc_id, toxic): up to ``sample_rows`` labelled documents,
    those with the smallest hash of their id. Half of them name the terms, the others fit
    the curve. Without documents of both kinds the lexicon is empty and every score low."""
    picked = (labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
              .withColumn("place", F.xxhash64("doc_id")).orderBy("place", "toxic").limit(sample_rows))
    rows = (docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(picked), "doc_id")
            .select("text", F.col("toxic").cast("int").alias("toxic"), (F.pmod("place", F.lit(2)) == 0).alias("names")))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True):
                seen[toxic].update(terms(text))
                seen[toxic][""] += 1  # the documents themselves
        every = list(seen[0].keys() | seen[1].keys())
        for i in range(0, len(every), 50_000):
            part = every[i:i + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), *(pa.array([seen[k][t] for t in part], pa.int64())
                                                               for k in (1, 0))], ["term", "toxic", "clean"])

    counted = stored(in_batches(rows.filter("names")).mapInArrow(count, "term string, toxic bigint, clean bigint")
                     .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "term-counts")
    every = counted.filter("term = ''").first()
    if not every or not every.toxic or not every.clean:
        return Lexicon({}, exceptions)
    odds = F.log((F.col("toxic") + 0.5) / (every.toxic + 1)) - F.log((F.col("clean") + 0.5) / (every.clean + 1))
    told = (counted.filter((F.col("term") != "") & (F.col("toxic") >= 4) & (odds > LEAST_ODDS))
            .orderBy(F.desc("toxic"), "term").limit(20 * LEXICON_TERMS).collect())
    chosen = _choose([tuple(r) for r in told], every.toxic, every.clean)
    lexicon = Lexicon(dict(list(chosen.items())[:LEXICON_TERMS]), exceptions)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _built(lexicon)
        for batch in batches:
            values = [features(automaton, text) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([v[k] for v in values], pa.float64()) for k in (0, 1)]
                                             + [batch.column(1)], ["total", "density", "toxic"])

    fitted = np.array(rows.filter("not names").mapInArrow(measure, "total double, density double, toxic int")
                      .collect(), float).reshape(-1, 3)
    if not 0 < fitted[:, 2].sum() < len(fitted):
        return lexicon
    return Lexicon(lexicon.weights, exceptions, fit_curve(fitted[:, :2], fitted[:, 2]))


def _built(lexicon: Lexicon) -> ahocorasick.Automaton:
    automaton = lexicon.automaton()
    if len(automaton):
        automaton.make_automaton()
    return automaton


def toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """All columns of ``docs`` and ``toxicity`` (0 to 1), which replaces a column of that
    name. Null and empty texts have no terms and the curve's lowest score; repeated rows
    are scored alike; an empty table gives an empty result."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    rows = docs.drop("toxicity")
    schema = "".join(f"`{n}` {t}, " for n, t in rows.dtypes)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, curve = _built(shared.value), shared.value.curve
        for batch in batches:
            scores = [score(curve, features(automaton, t.as_py() or "")) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "toxicity"])

    return in_batches(rows).mapInArrow(run, f"{schema}toxicity double")


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a quarter of the ids is held out from learning."""
    docs, held_out = documents(spark, root), id_remainder("doc_id", 4) == 2
    labels = spark.read.parquet(f"{root}/labels.parquet")
    lexicon = learn(docs, labels.filter(~held_out))
    return toxicity(docs.select("doc_id", "text"), lexicon).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
