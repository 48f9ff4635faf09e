"""Katz backoff over runs of words, counted and evaluated in partitioned tables.

The texts become blocks: one row holds the tokens of some thousand documents as indices
into the block's sorted distinct words. A block asks for what it needs: the counts of its
words, then of its word pairs and longer runs, and what the successors of each context
leave over. A question goes to the partition that owns the run's hash, which adds up what
all blocks bring and answers every block in the order it asked. A block adds up its own
part first, so that even the most common word or context is one number a block, and its
successors are spread over all partitions.

Counts up to CUTOFF are discounted by Good-Turing. What a context's seen successors
leave over goes to all others in proportion to their probability after the context
without its first word, and so on down to single words, so that the probabilities of
each context sum to one. Words never seen share one probability.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Generator, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.tables import documents, id_remainder, in_batches, slices, whole_text
from stridekit.llm.words import as_bytes, mixed, word_hashes
from stridekit.session import run_folder

ORDER = 3  # tokens of the longest runs
CUTOFF = 5
BLOCK_BYTES = 4 << 20
PART_TOKENS = 2 << 20
END = np.uint64(1)  # the token after a text's last word
# Kinds of questions, how many numbers come with each key, and how many answer it.
COUNTS, LEFTOVERS = 0, 1
AMOUNTS, ROWS = (2, 3), (4, 2)


def packed(values: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second ones, and so on, compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.dtype.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes, kind: type | str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def discounts(types: np.ndarray) -> np.ndarray:
    """Katz's factors for counts 0 to CUTOFF, from ``types[r]``: how many n-grams were seen r
    times, r up to CUTOFF + 1. Where these frequencies don't fall as Good-Turing needs
    (small or repetitive corpora), the factor is held between 0.1 and 0.95."""
    out = np.ones(CUTOFF + 1)
    n = np.maximum(types.astype(float), 1e-9)
    tail = (CUTOFF + 1) * n[CUTOFF + 1] / n[1]
    for r in range(1, CUTOFF + 1):
        raw = (r + 1) * n[r + 1] / (r * n[r])
        out[r] = min(max((raw - tail) / (1 - tail) if tail < 1 else raw, 0.1), 0.95)
    return out


def _discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= CUTOFF, factors[np.minimum(counts, CUTOFF).astype(np.int64)], 1.0)


def _types(totals: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(totals, CUTOFF + 2).astype(np.int64), minlength=CUTOFF + 3)[:CUTOFF + 2].tolist()


def _blocks(docs: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents as blocks of token codes, in a table that later joins read in place."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number = [], 0, 0

        def block() -> pa.RecordBatch:
            ids = pa.concat_arrays([part[0] for part in held])
            out, counts = np.concatenate([part[1] for part in held]), np.concatenate([part[2] for part in held])
            hashes = np.concatenate([part[3] for part in held])
            words, codes = np.unique(hashes, return_inverse=True)
            seen = np.bincount(codes[~np.repeat(out, counts)], minlength=len(words))
            lists = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
            return pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId() << 24 | number]), lists,
                 *(pa.array([packed(x)], pa.binary()) for x in (out, counts, codes.astype(np.int32), words, seen.astype(np.int32)))],
                ["block", "ids", "out", "lengths", "codes", "words", "seen"])

        for batch in batches:
            for part in slices(batch):
                hashes, counts = word_hashes(as_bytes(part.column(1)))
                ends = np.cumsum(counts)
                held.append((part.column(0), part.column(2).to_numpy(zero_copy_only=False), counts + 1, np.insert(hashes, ends, END)))
                size += part.nbytes
                if size >= block_bytes:
                    yield block()
                    held, size, number = [], 0, number + 1
        if held:
            yield block()

    rows = docs.select("doc_id", whole_text().alias("text"), held_out.alias("out"))
    binaries = ", ".join(f"{c} binary" for c in ("out", "lengths", "codes", "words", "seen"))
    return _by_block(in_batches(rows).mapInArrow(run, f"block bigint, ids array<{rows.dtypes[0][1]}>, {binaries}"), "token-blocks")


def _by_block(df: DataFrame, name: str) -> DataFrame:
    """``df`` written in buckets of ``block``, so that joins by block don't move it again. The
    catalogue needs a table only to write and find the buckets; the files stay without it."""
    spark, table = df.sparkSession, f"by_block_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, "block").option("path", run_folder(spark, name)).saveAsTable(table)
    found = spark.table(table)
    found.schema  # finds the files before the table's name goes
    spark.sql(f"DROP TABLE {table}")
    return found


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where one of each value is, and for every value its place in that list."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(new) - 1
    return order[new], place


def _sums(keys: np.ndarray, values: np.ndarray, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """What all blocks together have for each of ``keys``, and every key's total once.

    For COUNTS also whether a row is the first with a count, whether no other has its key, and
    whether a document held out from learning has it.
    For LEFTOVERS, rows that don't need the sums only learn whether anything is left."""
    _, place = _distinct(keys)
    totals = np.stack([np.bincount(place, row) for row in values])
    if kind == LEFTOVERS:
        spared, lower, needed = totals[0][place], totals[1][place], values[2] > 0
        return np.stack([np.where(needed, spared, spared > 0), np.where(needed, lower, 0)]), totals
    first, some = np.zeros(len(keys)), np.flatnonzero(values[0])
    first[some[np.unique(place[some], return_index=True)[1]]] = 1
    return np.stack([totals[0][place], first, np.bincount(place)[place] == 1, totals[1][place] > 0]), totals


class Question(NamedTuple):
    """Amounts to add up over all blocks; ``settled`` are counts that need no question."""
    kind: int
    keys: np.ndarray
    values: list[np.ndarray]
    settled: np.ndarray


class Runs(NamedTuple):
    """The distinct runs of one length in a block. ``context`` and ``shorter`` are the places, among
    the runs one token shorter, of a run without its last and without its first token."""
    hashes: np.ndarray
    at: np.ndarray  # the tokens at which such runs end
    place: np.ndarray  # for every token, which run ends there
    context: np.ndarray
    shorter: np.ndarray
    count: np.ndarray
    first: np.ndarray  # whether this block counts the run among a context's successors
    alone: np.ndarray  # whether no other block has it
    held: np.ndarray  # whether a document held out from learning has it


Answers = list[np.ndarray]
Talk = Generator[list[Question], Answers, tuple[np.ndarray, np.ndarray]]


def _ask(questions: list[Question]) -> Generator[list[Question], Answers, Answers]:
    """Ask in the order of the keys; the answers are in that of the caller."""
    orders = [np.argsort(q.keys) for q in questions]
    answers = yield [q._replace(keys=q.keys[o], values=[v[o] for v in q.values]) for q, o in zip(questions, orders, strict=True)]
    out = [np.empty_like(answer) for answer in answers]
    for answer, order, target in zip(answers, orders, out, strict=True):
        target[:, order] = answer
    return out


def _chances(row: dict, order: int, tokens: int, factors: list[np.ndarray], unseen: float) -> Talk:
    """The probability of each token of a block, and the training count of its word. Yields the
    questions of each step and is sent their answers: first the counts of words, then those of
    longer and longer runs, each together with what the contexts of the runs before leave over."""
    codes, lengths = unpacked(row["codes"], np.int32).astype(np.int64), unpacked(row["lengths"], np.int64)
    learned = ~np.repeat(unpacked(row["out"], bool), lengths)
    depth = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    words, none = unpacked(row["words"], np.uint64), np.empty(0, np.int64)
    held = np.bincount(codes[~learned], minlength=len(words)) > 0
    (known, first, alone, held), = yield from _ask([Question(COUNTS, words, [unpacked(row["seen"], np.int32), held], none)])
    runs, contexts = Runs(words, np.arange(len(codes)), codes, none, none, known, first, alone > 0, held > 0), None
    chance = np.where(known > 0, _discounted(known, factors[0]) / max(tokens, 1), unseen)
    result = chance[codes]
    for length in range(2, order + 2) if order > 1 else ():
        questions, longer = [], None
        if length <= order:
            at = np.flatnonzero(depth >= length - 1)
            one, place = _distinct(runs.place[at - 1] * len(words) + codes[at])
            context, shorter = runs.place[at - 1][one], runs.place[at][one]
            count = np.bincount(place[learned[at]], minlength=len(one)).astype(float)
            held = np.bincount(place[~learned[at]], minlength=len(one)) > 0
            # Where a part of the run is in no other block, neither is the run.
            asked = ~(runs.alone[context] | runs.alone[shorter])
            every = np.zeros(len(codes), np.int64)
            every[at] = place
            longer = Runs(mixed(mixed(runs.hashes[context]) ^ words[codes[at][one]]), at, every, context, shorter, count, count > 0, ~asked, held)
            questions.append(Question(COUNTS, longer.hashes[asked], [count[asked], held[asked]], count[~asked]))
        if contexts:
            visits, size = contexts.count[runs.context], len(contexts.hashes)
            kept = _discounted(runs.count, factors[length - 2])
            spared = np.bincount(runs.context, runs.first * (runs.count - kept), size)
            lower = np.bincount(runs.context, runs.first * chance[runs.shorter], size)
            needed = np.bincount(runs.context, (runs.count == 0) & (visits > 0), size) > 0
            # Only texts held out have unseen runs. Others need to know whether anything is left,
            # which it always is after contexts so rare that all their runs are discounted.
            wanted = (contexts.count > CUTOFF) | (contexts.held & (contexts.count > 0))
            wide = np.flatnonzero(wanted & ~contexts.alone & (np.bincount(runs.context, minlength=size) > 0))
            questions.append(Question(LEFTOVERS, contexts.hashes[wide], [spared[wide], lower[wide], needed[wide]], none))
        answers = yield from _ask(questions)
        if contexts:
            spared[~contexts.alone] = 1
            spared[wide], lower[wide] = answers[-1]
            after = run_probabilities(runs.count, kept, visits, spared[runs.context], lower[runs.context], chance[runs.shorter])
            chance = np.where(visits > 0, after, chance[runs.shorter])
            result[runs.at] = chance[runs.place[runs.at]]
        if longer:
            longer.count[asked], longer.first[asked], longer.alone[asked], longer.held[asked] = answers[0]
            runs, contexts = longer, runs
    return result, known[codes]


def _replayed(talk: Talk, answers: list[list[dict]]) -> list[Question] | tuple[np.ndarray, np.ndarray]:
    """The next questions, or the result after the last ones, given the answers to all earlier ones."""
    try:
        said = next(talk)
        for parts in answers:
            said = talk.send([np.concatenate([unpacked(p["sums"], np.float64).reshape(ROWS[q.kind], -1) for p in parts if p["kind"] == q.kind], axis=1)
                              for q in said])
    except StopIteration as end:
        return end.value
    return said


def run_probabilities(count: np.ndarray, kept: np.ndarray, context: np.ndarray, spared: np.ndarray,
                      lower: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probability of a word after a context: ``count`` and ``kept`` are the run's count before
    and after discounting, ``context`` the context's count, ``spared`` what discounting took from
    its successors, ``lower`` what these have after the shorter context, ``shorter`` what the word has there."""
    # A context without rare successors counts one visit more, which is left for others.
    full = spared <= 0
    visits = np.maximum(context, 1) + full
    left = np.where(full, 1, spared) / visits
    return np.where(count > 0, kept / visits, left / np.maximum(1 - lower, 1e-12) * shorter)


def scores(docs: DataFrame, held_out: Column, order: int = ORDER) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every document.

    Tokens are the lowered words and one end per text; the model learns from documents for
    which ``held_out`` is false, runs of up to ``order`` tokens. ``score`` is the model's log10
    probability of the text, ``base_score`` that of single words with 0.1 added to each count.
    Null and empty texts have only their end. Repeated rows are counted and scored as often as
    they come, other columns are left out, an empty table gives an empty result.
    """
    if order < 1:
        raise ValueError("the model needs an order of at least 1")
    blocks = _blocks(docs, held_out)
    size = docs.sparkSession.conf.get("spark.sql.shuffle.partitions")

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [(len(unpacked(c, np.int32)), int(unpacked(s, np.int32).sum()))
                    for c, s in zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in sums], pa.int64()) for k in (0, 1)], ["every", "learned"])

    every, tokens = blocks.select("codes", "seen").mapInArrow(measure, "every bigint, learned bigint").agg(F.sum("every"), F.sum("learned")).first()
    parts, tokens = max(int(size), math.ceil((every or 0) / PART_TOKENS)), tokens or 0
    factors, unseen, distinct, answers = [], 0.0, 0, []
    with _shuffles_freed(docs.sparkSession):
        for step in range(order + (order > 1)):
            told = _answered(_with_answers(blocks.drop("ids"), answers), parts, (order, tokens, factors, unseen))
            answers.append(told)
            if step < order:
                types, n = _statistics(told)
                factors = [*factors, discounts(types)]
            if step == 0:
                distinct = n
                unseen = float((1 - factors[0][1:]) @ (np.arange(1, CUTOFF + 1) * types[1:CUTOFF + 1])) / max(tokens, 1) or 1 / (tokens + 1)

    def evaluate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids = batch.column("ids")[i].values
                row = batch.slice(i, 1).drop_columns(["ids"]).to_pylist()[0]
                chance, known = _replayed(_chances(row, order, tokens, factors, unseen), row["answers"])
                lengths = unpacked(row["lengths"], np.int64)
                starts = np.cumsum(lengths) - lengths
                base = np.log10((known + 0.1) / (tokens + 0.1 * (distinct + 1)))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(unpacked(row["out"], bool)), pa.array(lengths), pa.array(np.add.reduceat((known > 0).astype(np.int64), starts)),
                     pa.array(np.full(len(ids), tokens, np.int64)), pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(np.log10(chance), starts))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return _with_answers(blocks, answers).mapInArrow(
        evaluate, f"doc_id {docs.select('doc_id').dtypes[0][1]}, held_out boolean, n_tokens bigint, n_known bigint, "
                  "train_tokens bigint, base_score double, score double")


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Have executors drop a step's shuffle files once its table is written."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _with_answers(blocks: DataFrame, answers: list[DataFrame]) -> DataFrame:
    """Each block with the answers to it, a list of parts for each step."""
    for step, told in enumerate(answers):
        blocks = blocks.join(told.select("block", F.col("sums").alias(f"sums_{step}")), "block")
    names = [f"sums_{step}" for step in range(len(answers))]
    every = F.array(*names) if names else F.lit(None).cast("array<array<struct<kind:int,part:bigint,sums:binary>>>")
    return blocks.withColumn("answers", F.coalesce(every, F.array())).drop(*names)


def _answered(blocks: DataFrame, parts: int, model: tuple) -> DataFrame:
    """``block, sums, types, distinct``: the answers to each block's next questions, by kind and partition.
    ``types`` and ``distinct`` tell how many runs have each count, and how many any."""
    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                for kind, keys, values, settled in _replayed(_chances(row, *model), row["answers"]):
                    values = np.stack(values).astype(float)
                    owners = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                    bounds = np.searchsorted(owners, np.arange(parts + 1)).tolist()
                    for p, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                        counted = settled if p == 0 else settled[:0]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([kind], pa.int32()), pa.array([p]), pa.array([row["block"]]), pa.array([packed(keys[a:b])], pa.binary()),
                             pa.array([packed(values[:, a:b].ravel())], pa.binary()), pa.array([_types(counted)], pa.list_(pa.int64())),
                             pa.array([int((counted > 0).sum())])], ["kind", "part", "block", "keys", "amounts", "types", "distinct"])

    def answer(table: pa.Table) -> pa.Table:
        kind = table["kind"][0].as_py()
        keys = [unpacked(k.as_py(), np.uint64) for k in table["keys"]]
        amounts = np.concatenate([unpacked(v.as_py(), np.float64).reshape(AMOUNTS[kind], -1) for v in table["amounts"]], axis=1)
        sums, totals = _sums(np.concatenate(keys), amounts, kind)
        types, n = np.array(table["types"].to_pylist()), table["distinct"].to_numpy().copy()
        if kind == COUNTS:
            types[0] += _types(totals[0])
            n[0] += int((totals[0] > 0).sum())
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        return pa.table({"block": table["block"], "kind": table["kind"], "part": table["part"],
                         "sums": pa.array([packed(x.ravel()) for x in np.split(sums, cuts, axis=1)], pa.binary()),
                         "types": pa.array(types.tolist(), pa.list_(pa.int64())), "distinct": n})

    asked = blocks.mapInArrow(ask, "kind int, part bigint, block bigint, keys binary, amounts binary, types array<bigint>, distinct bigint")
    answered = asked.groupBy("kind", "part").applyInArrow(
        answer, "block bigint, kind int, part bigint, sums binary, types array<bigint>, distinct bigint")
    return _by_block(answered.groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("kind", "part", "sums"))).alias("sums"),
        F.array(*(F.sum(F.col("types")[r]) for r in range(CUTOFF + 2))).alias("types"), F.sum("distinct").alias("distinct")), "run-totals")


def _statistics(answers: DataFrame) -> tuple[np.ndarray, int]:
    """How many runs were seen 0, 1, ... CUTOFF + 1 times, and how many at all."""
    row = answers.agg(*(F.sum(F.col("types")[r]) for r in range(CUTOFF + 2)), F.sum("distinct")).first()
    return np.array([x or 0 for x in row[:-1]]), row[-1] or 0


def scores_report(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a tenth of the ids is held out from learning."""
    return scores(documents(spark, root), id_remainder("doc_id", 10) == 0)
