"""Mixing to target weights with soft membership of domains.

A classifier learned from a labelled table gives each document its probability of
belonging to each domain. Projected-gradient least squares then fits a rate for each
document so that the expected tokens of every domain match its target. The rates are
never gathered: a gradient depends on one number per domain, so each pass sums what the
domains would get from the rates that these numbers give.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.tables import documents, in_batches, slices, stored, whole_text
from stridekit.llm.words import as_bytes, word_hashes

BUCKETS = 1 << 15
SAMPLE_ROWS = 4_000
# Wanted share of the tokens by domain: here the language a text is written in.
TARGETS = {"en": 0.4, "fr": 0.2, "de": 0.2, "es": 0.2}
TOLERANCE = 0.001
STILL = 1e-6  # a step that moves every multiplier by less has nothing left to gain
SLACK = 0.05  # without any, the fullest domain leaves no room for documents that also belong to others
PATIENCE = 3  # passes in a row that bring the totals no closer to their targets

log = logging.getLogger(__name__)


def learn_domains(labelled: DataFrame, domains: Sequence[str], sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Naive Bayes weights (bucket of a word's hash x domain) from ``labelled``
    (doc_id, text, domain).

    Reads ``sample_rows`` rows (more where ids repeat), those with the smallest hash of their id, so that a
    large group of copies gets no more than its share of the sample; rows
    whose domain isn't among ``domains`` don't count. Without any, all weights are 0.
    """
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    rows = (labelled.select("text", number.cast("int").alias("k"), F.xxhash64("doc_id").alias("draw"))
            .filter("k >= 0 and text is not null"))
    # The bound is found without the texts, so that none of them moves.
    last = rows.select("draw").orderBy("draw").limit(sample_rows).agg(F.max("draw")).first()[0]
    rows = rows.filter(F.col("draw") <= F.lit(last).cast("bigint")).select("text", "k")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS * len(domains), np.int64)
        for batch in batches:
            for part in slices(batch):
                hashes, words = word_hashes(as_bytes(part.column(0)))
                kinds = np.repeat(part.column(1).to_numpy(), words)
                seen += np.bincount((hashes % np.uint64(BUCKETS)).astype(np.int64) * len(domains) + kinds,
                                    minlength=len(seen))
        cells = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(seen[cells])], ["cell", "n"])

    cells = in_batches(rows).mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(BUCKETS * len(domains), 0.5)
    counts[cells["cell"].to_numpy()] += cells["n"].to_numpy()
    counts = counts.reshape(BUCKETS, -1)
    return np.log(counts / counts.sum(axis=0)) - np.log(counts / counts.sum(axis=0)).mean(axis=1, keepdims=True)


def memberships(docs: DataFrame, weights: np.ndarray, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id, *carry, tokens, membership``: words of the text, and an array with the
    probability of each domain. The words' evidence is divided by the root of their
    number, since neighbouring words aren't independent. Without words all are equal."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    rows = docs.select("doc_id", *carry, whole_text().alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for part in slices(batch):
                hashes, words = word_hashes(as_bytes(part.column("text")))
                sums = np.zeros((part.num_rows, table.shape[1]))
                full = np.flatnonzero(words)
                if len(full):
                    starts = (np.cumsum(words) - words)[full]
                    sums[full] = np.add.reduceat(table[(hashes % np.uint64(BUCKETS)).astype(np.int64)], starts, axis=0,
                                                 dtype=np.float64)
                sums /= np.sqrt(np.maximum(words, 1))[:, None]
                odds = np.exp(sums - sums.max(axis=1, keepdims=True))
                odds /= odds.sum(axis=1, keepdims=True)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(odds) + 1, dtype=np.int32) * odds.shape[1]),
                                                 pa.array(odds.ravel()))
                kept = [c for n, c in zip(part.schema.names, part.columns, strict=True) if n != "text"]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(words), lists],
                                                 [*(n for n in part.schema.names if n != "text"), "tokens", "membership"])

    kept = "".join(f"`{n}` {t}, " for n, t in rows.dtypes if n != "text")
    return in_batches(rows).mapInArrow(run, f"{kept}tokens bigint, membership array<double>")


def _rate(multipliers: np.ndarray, least: float) -> Column:
    """A document's rate: 1 plus its memberships times the domains' multipliers, at least ``least``."""
    return F.greatest(F.lit(float(least)), sum((F.col("membership")[k] * float(x) for k, x in enumerate(multipliers)), F.lit(1.0)))


def _measured(members: DataFrame, multipliers: np.ndarray, least: float) -> tuple[float, np.ndarray, np.ndarray]:
    """At the rates that ``multipliers`` give: the function whose slope is the domains' expected
    tokens, these tokens, and how they change with the multipliers."""
    size = len(multipliers)
    rate, tokens = F.col("rate"), F.col("tokens").cast("double")
    # The area under the rate as a function of the memberships times multipliers.
    moved = F.col("moved")
    area = F.when(moved + 1 >= least, moved + moved * moved / 2).otherwise(least * moved - (1 - least) ** 2 / 2)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    m = F.col("membership")
    row = (members.withColumn("moved", sum((m[k] * float(x) for k, x in enumerate(multipliers)), F.lit(0.0)))
           .withColumn("rate", F.greatest(F.lit(float(least)), moved + 1))
           .agg(F.sum(tokens * area), *(F.sum(tokens * rate * m[k]) for k in range(size)),
                *(F.sum(F.when(moved + 1 >= least, tokens * m[i] * m[j])) for i, j in pairs)).first())
    values = [x or 0.0 for x in row]
    slopes = np.zeros((size, size))
    for (i, j), x in zip(pairs, values[size + 1:], strict=True):
        slopes[i, j] = slopes[j, i] = x
    return values[0], np.array(values[1:size + 1]), slopes


def fitted_rate(members: DataFrame, shares: Sequence[float], least: float = 0.0, budget: float | None = None) -> Column:
    """The rate (times a document should be seen) as an expression over ``members``.

    Of all rates of at least ``least`` whose expected domain tokens match ``shares`` of the
    budget, these are the closest to 1 in squares. They are the projection of a gradient step
    that one multiplier per domain describes. Each pass over the documents measures what the
    multipliers give and corrects them by how the domains respond to each other; a step that
    overshoots is halved. Stops when every domain is within TOLERANCE of its own tokens, or when
    passes no longer help, as with shares that the memberships can't give; the shares reached
    are logged.

    ``budget``: tokens in all; by default as few as let every domain reach its share when
    each keeps what it has at rate ``least``, and SLACK more, or as many as there are where
    ``least`` is 0. A domain without tokens can't be raised and is left out of the budget.
    """
    size = len(shares)
    multipliers = np.zeros(size)
    wanted = np.array(shares, float) / sum(shares)
    value, have, slopes = _measured(members, multipliers, least)
    if not have.sum():
        return F.lit(1.0)
    reached, wanted = have, np.where(have > 0, wanted, 0)
    if budget is None:
        budget = (1 + SLACK) * least * max(h / w for h, w in zip(have, wanted, strict=True) if w) if least else have.sum()
    target = wanted * budget
    scale = np.where(have > 0, have, 1)
    passes = stuck = 0
    error = best = np.abs((target - reached) / scale).max()
    while error >= TOLERANCE:
        # A little is added to the diagonal for domains that no document above the bound belongs to.
        step = np.linalg.solve(slopes + np.diag(1e-6 * scale), target - reached)
        while True:
            passes += 1
            found, tokens, changes = _measured(members, multipliers + step, least)
            found -= target @ (multipliers + step)
            if found <= value + 1e-9 * abs(value) or np.abs(step).max() < STILL:
                break
            step /= 2
        multipliers, reached, slopes, value = multipliers + step, tokens, changes, found
        error = np.abs((target - reached) / scale).max()
        stuck, best = (stuck + 1, best) if error > 0.999 * best else (0, error)
        if stuck == PATIENCE:
            log.warning("the target shares can't be reached with these rates")
            break
    log.info("shares reached after %d passes: %s, wanted: %s", passes,
             (reached / reached.sum()).round(4).tolist(), (wanted / wanted.sum()).round(4).tolist())
    return _rate(multipliers, least)


def _rounded(rate: Column) -> Column:
    """The rate rounded up or down by a hash of the id, so that the mean stays."""
    chance = F.pmod(F.xxhash64(F.lit("copies"), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    return F.floor(rate + chance).cast("int")


def mixed_rates(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float],
                least: float = 0.0, budget: float | None = None) -> DataFrame:
    """``doc_id, tokens, domain, membership, rate, copies`` of every document.

    ``domain`` is the likeliest one. ``copies`` is the rate rounded up or down by a hash
    of the id, so that its mean is the rate. Null and empty texts have no tokens and
    belong to all domains alike. Repeated rows are treated alike, other columns are left
    out, an empty table gives an empty result.
    """
    names = list(targets)
    members = stored(memberships(docs, learn_domains(labelled, names)), "domain-memberships")
    rate = fitted_rate(members, list(targets.values()), least, budget)
    likeliest = F.array_position("membership", F.array_max("membership")).cast("int")
    return members.withColumn("rate", rate).select(
        "doc_id", "tokens", F.element_at(F.array(*map(F.lit, names)), likeliest).alias("domain"), "membership",
        "rate", _rounded(F.col("rate")).alias("copies"))


def repeated_to_mix(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float],
                    least: float = 1.0, budget: float | None = None) -> DataFrame:
    """``docs`` with each row as often as its rate says. The texts aren't shuffled: the
    rate depends on a row's own membership, which is found again while reading it."""
    names = list(targets)
    weights = learn_domains(labelled, names)
    rate = fitted_rate(stored(memberships(docs, weights), "domain-memberships"), list(targets.values()), least, budget)
    rows = docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    return (memberships(rows, weights, carry=("row",)).withColumn("copies", _rounded(rate))
            .withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*"))


def mixing_report(spark: SparkSession, root: str) -> DataFrame:
    """Rates that bring the languages to their target shares without losing a document."""
    docs = documents(spark, root)
    return mixed_rates(docs, docs.select("doc_id", "text", F.col("lang").alias("domain")), TARGETS, least=1.0)
