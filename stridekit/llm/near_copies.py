"""SimHash near-duplicates, found through nearby codewords of the binary Golay code.

A 64-bit fingerprint is cut into three segments of 22, 21 and 21 bits. Four differing
bits leave one of two cases:

* two segments differ in at most one bit each. Every segment decodes to one of 4,096
  codewords. A row is filed under its own pair of codewords and looks under the pairs
  that its segments reach by flipping up to one bit (six codewords a segment at most);
* or one segment is equal and the other two differ in two bits each, so that one third
  of the next segment is equal as well. The equal bits are the key.

Rows that share a key are compared bit by bit. Each key yields only the links that
connect its rows, never all pairs, and a star-contraction joins them into components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.tables import documents, in_batches, stored, whole_text

SHINGLE_WORDS = 4
MOST_BITS = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, of the [23, 12, 7] code


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """Bits set in over half of the hashes of a text's word shingles; 0 without words."""
    tokens = text.lower().split()  # bytes: only A-Z and ASCII white space
    if not tokens:
        return 0
    joined, lengths = b" ".join(tokens), np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    span = min(words, len(tokens)) - 1
    pairs = zip((ends - lengths)[:len(tokens) - span].tolist(), ends[span:].tolist(), strict=True)
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], 42) for a, b in pairs]), np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(hashes[i:i + 8192], axis=1).sum(axis=0, dtype=np.int64)
               for i in range(0, len(hashes), 8192))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _signed(values: Iterable[int]) -> pa.Array:
    return pa.array(np.fromiter(values, np.uint64).view(np.int64))


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words on division by the generator."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


def _error_patterns() -> np.ndarray:
    """By syndrome, the one pattern of up to three flipped bits that causes it."""
    ones = 1 << np.arange(23)
    patterns = np.unique(np.concatenate([[0], (ones[:, None, None] | ones[:, None] | ones).ravel()]))
    table = np.empty(2048, np.int64)
    table[_syndromes(patterns)] = patterns
    return table


ERRORS = _error_patterns()


def codewords(words: np.ndarray) -> np.ndarray:
    """Index of the codeword nearest to each 23-bit word, which is at most 3 bits away."""
    return (words ^ ERRORS[_syndromes(words)]) >> 11


def keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, key, own): the keys under which each fingerprint is filed (own) or looks."""
    parts = [(prints >> np.uint64(at) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in SEGMENTS]
    rows, found, own = [], [], []
    everyone = np.arange(len(prints))
    near = [codewords(part[:, None] ^ np.concatenate([[0], 1 << np.arange(size)]))
            for part, (_, size) in zip(parts, SEGMENTS, strict=True)]
    for kind, (a, b) in enumerate(((0, 1), (1, 2), (2, 0))):
        first = [np.unique(near[x] + (everyone << 12)[:, None]) for x in (a, b)]  # row and codeword
        counts = np.bincount(first[1] >> 12, minlength=len(prints))
        starts = np.cumsum(counts) - counts
        left = np.repeat(first[0], counts[first[0] >> 12])
        step = np.arange(len(left)) - np.repeat(np.cumsum(counts[first[0] >> 12]) - counts[first[0] >> 12],
                                                counts[first[0] >> 12])
        row = left >> 12
        right = first[1][starts[row] + step] & 4095
        rows.append(row)
        found.append(kind << 40 | (left & 4095) << 12 | right)
        own.append(((left & 4095) == near[a][row, 0]) & (right == near[b][row, 0]))
    for s in range(3):
        for third in range(3):
            rows.append(everyone)
            found.append(3 + 3 * s + third << 40 | parts[s] << 8 | parts[(s + 1) % 3] >> 7 * third & (255 if third == 2 else 127))
            own.append(np.ones(len(prints), bool))
    return np.concatenate(rows), np.concatenate(found), np.concatenate(own)


def connecting_links(filed: np.ndarray, rows: np.ndarray, most_bits: int = MOST_BITS) -> list[tuple[int, int]]:
    """Links of at most ``most_bits`` bits from filed to any rows that connect all such
    links connect: fewer than there are rows."""
    label, links = np.arange(len(rows)), []
    for value in filed:
        near = np.flatnonzero(np.bitwise_count(rows ^ value) <= most_bits)
        groups, first = np.unique(label[near], return_index=True)
        if len(groups) > 1:
            mine = label[np.searchsorted(rows, value)]
            links += [(int(value), int(rows[near[i]])) for g, i in zip(groups, first, strict=True) if g != mine]
            label[np.isin(label, groups)] = mine
    return links


def _linked(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links (a > b) between the distinct values of column ``print``."""
    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for i in range(0, len(values), 4096):
                row, key, own = keys(values[i:i + 4096])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(values[i:i + 4096][row].view(np.int64)), pa.array(own)],
                    ["key", "print", "own"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool)]
        for batch in _and_last(batches):
            if batch is not None:
                new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
                held = [np.concatenate(x) for x in zip(held, (new[0], new[1].view(np.uint64), new[2]), strict=True)]
            key, value, own = held
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.empty(0, np.int64)
            done = len(key) if batch is None else starts[-1] if len(starts) else 0  # the last key may go on
            held = [x[done:] for x in held]
            starts = starts[starts < done]
            if not len(starts):
                continue
            ends = np.r_[starts[1:], done]
            mixed = ((np.minimum.reduceat(value[:done], starts) != np.maximum.reduceat(value[:done], starts))
                     & np.logical_or.reduceat(own[:done], starts))
            links = [link for a, b in zip(starts[mixed].tolist(), ends[mixed].tolist(), strict=True)
                     for link in connecting_links(np.unique(value[a:b][own[a:b]]), np.unique(value[a:b]), most_bits)]
            yield pa.RecordBatch.from_arrays([_signed(x for x, _ in links), _signed(y for _, y in links)], ["a", "b"])

    # Each value brings up to 120 keys, so small partitions are spread out before they grow:
    # in turn, since Spark leaves out a second shuffle by the same column.
    spread = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    filed = (prints.select("print").distinct().repartition(spread)
             .mapInArrow(file, "key bigint, print bigint, own boolean"))
    return (filed.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a bigint, b bigint")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _and_last(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def components(links: DataFrame) -> DataFrame:
    """``node, root``: for each node of ``links`` (a > b) but the roots, the smallest node
    that it reaches. Each pass hangs a node's neighbours on the smallest of them, first the
    larger and then the smaller ones, until the links are stars; a pass is written before
    the next, so the plan stays short."""
    before = None
    while True:
        links = stored(links, "component-links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        links = (large.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())


def near_copies(docs: DataFrame, carry: tuple[str, ...] = (), shingle_words: int = SHINGLE_WORDS,
                most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id, *carry, print, root, component_id``: each text's fingerprint, and the smallest
    fingerprint and id that it reaches over links of at most ``most_bits`` (up to 4) differing bits.
    Where ids repeat, only ``root`` tells components apart.

    Null and blank texts have fingerprint 0, which links like any other. Equal
    fingerprints are linked first, so large groups of copies are compared once.
    Repeated rows are returned as often as they come, other columns are left out,
    and an empty table gives an empty result.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"the keys find links of up to {MOST_BITS} bits")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], _signed(fingerprint(t.as_py(), shingle_words) for t in texts)],
                [*batch.schema.names[:-1], "print"])

    rows = docs.select("doc_id", *carry, whole_text().alias("text"))
    kept = "".join(f"`{n}` {t}, " for n, t in rows.dtypes[:-1])
    prints = stored(in_batches(rows).mapInArrow(run, f"{kept}print bigint"), "similarity-fingerprints")
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = components(_linked(prints, most_bits))
    placed = first.join(roots, first.print == roots.node, "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    named = placed.join(placed.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return (prints.join(named.select("print", "root", "component_id"), "print")
            .select("doc_id", *carry, "print", "root", "component_id"))


def near_copies_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its component."""
    return near_copies(documents(spark, root)).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
