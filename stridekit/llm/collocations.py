"""Phrases whose words stand together more often than apart, counted in quotient filters.

Every word that is frequent enough gets a number, and an n-gram becomes the packed numbers
of its words. A counting quotient filter holds such keys without loss: an invertible
permutation spreads them evenly; the first bits of the result, the quotient, are told by a
key's position, and only the remaining bits and the count are kept. Each block of texts
fills one filter for each part of the quotients; the filters of a part are merged in the
order of their quotients, and what is frequent in all texts is turned back into words.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridekit.llm.language_model import packed, unpacked
from stridekit.llm.tables import documents, in_batches, stored, whole_text
from stridekit.llm.words import mixed

MOST_WORDS = 4
LEAST_COUNT = 30
MOST_PHRASES = 2000
SCALE = 2_000_000
COVERED = 80  # per cent of a phrase's occurrences inside a longer one that make it redundant
BLOCK_BYTES = 8 << 20
PART_KEYS = 2 << 20
ROUNDS = 4

BREAK = b"\xff"  # in no text: UTF-8 has no such byte
FOLDED = bytes(255 if chr(b) in ".,;:!?" or 10 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def tokens(text: bytes) -> list[bytes]:
    """Lowered words, and BREAK where a phrase can't go on."""
    return text.translate(FOLDED).replace(BREAK, b" \xff ").replace(b"\t", b" ").split(b" ")


class Keys(NamedTuple):
    """Keys of ``2 * half`` bits as their upper and lower halves, with counts."""
    upper: np.ndarray
    lower: np.ndarray
    counts: np.ndarray


def _mask(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


def permuted(upper: np.ndarray, lower: np.ndarray, half: int, back: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Mix both halves so that every bit depends on all others; ``back`` undoes it."""
    for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
        if back:
            upper, lower = lower ^ (mixed(upper + np.uint64(i + 1)) & _mask(half)), upper
        else:
            upper, lower = lower, upper ^ (mixed(lower + np.uint64(i + 1)) & _mask(half))
    return upper, lower


def added_up(keys: Keys) -> Keys:
    """Sorted distinct keys with the sums of their counts."""
    if not len(keys.upper):
        return keys
    order = np.lexsort((keys.lower, keys.upper))
    upper, lower = keys.upper[order], keys.lower[order]
    first = np.flatnonzero(np.concatenate([[True], (upper[1:] != upper[:-1]) | (lower[1:] != lower[:-1])]))
    return Keys(upper[first], lower[first], np.add.reduceat(keys.counts[order], first))


def filled(keys: Keys, bits: int) -> bytes:
    """A quotient filter of sorted distinct keys whose upper halves have ``bits`` bits."""
    quotient = min(bits, max(len(keys.upper).bit_length() - 1, 0))
    runs = np.bincount((keys.upper >> np.uint64(bits - quotient)).astype(np.int64), minlength=1 << quotient)
    parts = [packed(x) for x in (runs.astype(np.uint32), keys.upper & _mask(bits - quotient), keys.lower, keys.counts)]
    return b"".join([bytes([quotient]), *(len(p).to_bytes(4, "little") for p in parts), *parts])


def emptied(data: bytes, bits: int) -> Keys:
    """The keys and counts of a quotient filter, in order."""
    ends = np.cumsum([17, *(int.from_bytes(data[i:i + 4], "little") for i in range(1, 17, 4))]).tolist()
    runs, upper, lower, counts = (unpacked(data[a:b], kind) for a, b, kind in
                                  zip(ends[:-1], ends[1:], (np.uint32, np.uint64, np.uint64, np.int64), strict=True))
    quotient = np.repeat(np.arange(len(runs), dtype=np.uint64), runs)
    return Keys(quotient << np.uint64(bits - data[0]) | upper, lower, counts)


def merged(filters: Iterable[bytes], bits: int) -> Keys:
    """The keys of several filters with their counts added up."""
    parts = [emptied(data, bits) for data in filters]
    return added_up(Keys(*(np.concatenate(column) for column in zip(*parts, strict=True))))


def _half(words: int, width: int) -> int:
    return (words * width + 1) // 2


def grams(ids: np.ndarray, words: int, width: int) -> Keys:
    """Distinct runs of ``words`` numbers above 0, packed ``width`` bits each and permuted."""
    size = len(ids) - words + 1
    if size <= 0:
        return Keys(np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64))
    whole = np.flatnonzero(np.logical_and.reduce([ids[i:i + size] > 0 for i in range(words)]))
    half = _half(words, width)
    upper = lower = np.zeros(len(whole), np.uint64)
    for i in range(words):  # shift the key to the left and append a number
        upper = (upper << np.uint64(width) | lower >> np.uint64(half - width)) & _mask(half)
        lower = (lower << np.uint64(width) | ids[whole + i].astype(np.uint64)) & _mask(half)
    return added_up(Keys(*permuted(upper, lower, half), np.ones(len(whole), np.int64)))


def numbers(keys: Keys, words: int, width: int) -> list[np.ndarray]:
    """The word numbers that the keys were packed from."""
    half = _half(words, width)
    upper, lower = permuted(keys.upper, keys.lower, half, back=True)
    out = []
    for _ in range(words):
        out.append((lower & _mask(width)).astype(np.int64))
        lower = (lower >> np.uint64(width) | upper << np.uint64(half - width)) & _mask(half)
        upper = upper >> np.uint64(width)
    return out[::-1]


def _blocks(docs: DataFrame) -> DataFrame:
    """Texts of one language as blocks: distinct words with counts, and all tokens as places
    in that list (from 1; 0 for a break)."""
    def block(number: int, lang: str, texts: list[bytes]) -> pa.RecordBatch:
        found = pa.array(tokens(BREAK.join(texts)), pa.binary()).dictionary_encode()
        words, codes = found.dictionary.to_pylist(), found.indices.to_numpy()
        real = np.array([w not in (b"", BREAK) for w in words], bool)
        place = np.where(real, np.cumsum(real), 0)
        if b"" in words:  # between two blanks: no token
            codes = codes[codes != words.index(b"")]
        codes = place[codes]
        counts = np.bincount(codes, minlength=int(real.sum()) + 1)[1:]
        words = [w for w, r in zip(words, real, strict=True) if r]
        return pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId() << 24 | number]), pa.array([lang]),
             pa.array([words], pa.list_(pa.binary())).cast(pa.list_(pa.string())), pa.array([counts], pa.list_(pa.int64())),
             pa.array([packed(codes.astype(np.int32))], pa.binary())], ["block", "lang", "words", "counts", "codes"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sizes, number = {}, {}, 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                held.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text) + 1
                full = [lang] if sizes[lang] >= BLOCK_BYTES else list(held) if sum(sizes.values()) >= 4 * BLOCK_BYTES else []
                for each in full:
                    yield block(number, each, held.pop(each))
                    del sizes[each]
                    number += 1
        for lang, texts in held.items():
            yield block(number, lang, texts)
            number += 1

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), whole_text().alias("text"))
    return in_batches(rows).mapInArrow(run, "block bigint, lang string, words array<string>, counts array<bigint>, codes binary")


def _numbered(rows: DataFrame) -> tuple[DataFrame, int]:
    """``rows`` with ``id`` from 1 without gaps, and how many there are. Only the number of
    rows of each partition passes through the driver."""
    rows = stored(rows.withColumn("at", F.monotonically_increasing_id()), "frequent-words")
    part = F.shiftright("at", 33)
    sizes = sorted(rows.groupBy(part.alias("part")).count().collect())
    before = np.cumsum([0, *(r["count"] for r in sizes)]).tolist()
    if not sizes:
        return rows.withColumn("id", F.col("at")).drop("at"), 0
    first = rows.sparkSession.createDataFrame([(r.part, n) for r, n in zip(sizes, before, strict=False)], "part bigint, first bigint")
    return (rows.join(F.broadcast(first), part == first.part)
            .withColumn("id", F.col("first") + F.col("at").bitwiseAND((1 << 33) - 1) + 1).drop("at", "part", "first"), before[-1])


def frequent_phrases(blocks: DataFrame, words: DataFrame, known: int, most_words: int, least_count: int) -> DataFrame:
    """``lang, words, a``: phrases of 2 to ``most_words`` of the ``known`` numbered ``words``
    (lang, word, id), with their number of occurrences, at least ``least_count``."""
    width = max(known.bit_length(), 1)
    held = blocks.agg(F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()[0] or 0
    parts = max(math.ceil(held / PART_KEYS), int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    top = min((parts - 1).bit_length(), _half(2, width))  # the part is told by the first bits of the quotient

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, answers in zip(batch.column(0), batch.column(1), strict=True):
                codes, places = unpacked(codes.as_py(), np.int32), answers.values.field("place").to_numpy()
                ids = np.zeros(max(int(codes.max(initial=0)), int(places.max()) + 1) + 1, np.int64)
                ids[places + 1] = answers.values.field("id").to_numpy()
                for n in range(2, most_words + 1):
                    keys, bits = grams(ids[codes], n, width), _half(n, width) - top
                    part = (keys.upper >> np.uint64(bits)).astype(np.int64)
                    found, start = np.unique(part, return_index=True)
                    ends = np.append(start[1:], len(part))
                    rest = keys._replace(upper=keys.upper & _mask(bits))
                    filters = [filled(Keys(*(x[a:b] for x in rest)), bits) for a, b in zip(start, ends, strict=False)]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), n)), pa.array(found), pa.array(filters, pa.binary())],
                                                     ["n", "part", "filter"])

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        n, part = (k.as_py() for k in key)
        bits = _half(n, width) - top
        keys = merged((f.as_py() for f in table["filter"]), bits)
        often = keys.counts >= least_count
        keys = Keys(keys.upper[often] | np.uint64(part << bits), keys.lower[often], keys.counts[often])
        return pa.table({"ids": pa.array(list(np.stack(numbers(keys, n, width), axis=1)), pa.list_(pa.int64())), "a": keys.counts})

    told = (blocks.select("block", "lang", F.posexplode("words").alias("place", "word")).join(words, ["lang", "word"])
            .groupBy("block").agg(F.collect_list(F.struct("place", "id")).alias("answers")))
    found = stored(blocks.select("block", "codes").join(told, "block").select("codes", "answers")
                   .mapInArrow(count, "n bigint, part bigint, filter binary")
                   .groupBy("n", "part").applyInArrow(merge, "ids array<bigint>, a bigint"), "frequent-phrases")
    spelled = found.select("ids", "a", F.posexplode("ids").alias("place", "id")).join(words, "id")
    return spelled.groupBy("ids", "a", "lang").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words")).select(
        "lang", F.col("words.word").alias("words"), "a")


def _parts(phrases: DataFrame, first: str, last: str) -> DataFrame:
    """The runs of words with a start from 1 and a length between ``first`` and ``last``."""
    return phrases.withColumn("size", F.size("words")).select("*", F.explode(F.expr(f"sequence({first}, {last})")).alias("k"))


def collocations(docs: DataFrame, most_words: int = MOST_WORDS, least_count: int = LEAST_COUNT,
                 most_phrases: int = MOST_PHRASES, covered: int = COVERED) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the strongest phrases of each language.

    Words are lowered runs of characters between blanks; punctuation and line ends break
    phrases. ``a`` counts a phrase, ``l`` and ``r`` its two parts at the weakest cut, ``n``
    all words; the score is ``a / (l + r)`` times SCALE, rounded down. Phrases found mostly
    (``covered`` per cent) inside a longer frequent one are left out. All texts count whole.

    A null text has no words, a null language is ``und``. Repeated rows count as often as
    they come, other columns are left out, an empty table gives an empty result.
    """
    if most_words < 2:
        raise ValueError("a phrase has at least two words")
    blocks = stored(_blocks(docs), "phrase-blocks")
    totals = (blocks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("x"))
              .groupBy("lang", F.col("x.words").alias("word")).agg(F.sum("x.counts").alias("a")).filter(F.col("a") >= least_count))
    words, known = _numbered(totals)
    phrases = stored(frequent_phrases(blocks, words.select("lang", "word", "id"), known, most_words, least_count)
                     .withColumn("phrase", F.concat_ws(" ", "words")), "spelled-phrases")

    counts = words.select("lang", F.col("word").alias("part"), F.col("a").alias("times")).unionByName(
        phrases.select("lang", F.col("phrase").alias("part"), F.col("a").alias("times")))
    cuts = _parts(phrases, "1", "size - 1").select(
        "lang", "phrase", "a", "k", F.concat_ws(" ", F.slice("words", F.lit(1), F.col("k"))).alias("left"),
        F.concat_ws(" ", F.slice("words", F.col("k") + 1, F.col("size"))).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("part").alias(side), F.col("times").alias(name)), ["lang", side])
    scored = (cuts.withColumn("score", F.expr(f"(cast({SCALE} as decimal(10,0)) * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("least")))

    longer = phrases.filter(F.size("words") > 2).select("lang", "words", F.col("a").alias("longer"))
    inside = (_parts(longer, "2", "size - 1")
              .select("lang", "longer", "words", "k", F.explode(F.expr("sequence(1, size - k + 1)")).alias("start"))
              .select("lang", F.concat_ws(" ", F.slice("words", F.col("start"), F.col("k"))).alias("phrase"), "longer")
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    sizes = blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n"))
    return (scored.join(inside, ["lang", "phrase"], "left")
            .filter(F.expr(f"longer is null or cast(longer as decimal(20,0)) * 100 < cast(a as decimal(20,0)) * {int(covered)}"))
            .select("lang", "phrase", "a", "least.l", "least.r", "least.score")
            .withColumn("rank", F.row_number().over(order).cast("bigint")).filter(F.col("rank") <= most_phrases)
            .join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def phrases_report(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of every language of the corpus."""
    return collocations(documents(spark, root))
