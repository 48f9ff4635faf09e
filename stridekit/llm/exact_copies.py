"""Exact duplicates: composable polynomial fingerprints, then comparison by chunks.

A fingerprint is the text's bytes read as a polynomial modulo two primes. Those of
neighbouring chunks combine by shifting the left one by the right one's length, so
a huge text is hashed chunk by chunk in constant memory. Equal fingerprints only
nominate copies: each text is then compared chunk by chunk with the one its group
keeps, and texts that differ go through another round with other bases.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.tables import documents, in_batches, stored, whole_text

CHUNK_BYTES = 1 << 16
# The two largest primes below 2**31: sums over a chunk stay within 64 bits.
PRIMES = (2147483647, 2147483629)


@lru_cache(maxsize=8)
def _powers(prime: int, base: int) -> np.ndarray:
    """base**(CHUNK_BYTES - 1), ..., base, 1 modulo prime."""
    out = np.empty(CHUNK_BYTES, np.uint64)
    power = 1
    for i in range(CHUNK_BYTES - 1, -1, -1):
        out[i] = power
        power = power * base % prime
    return out


def _base(prime: int, seed: int) -> int:
    return 1_000_003 + 7_919 * seed % (prime - 2_000_000)


def combine(left: tuple[int, int], right: tuple[int, int], prime: int, base: int) -> tuple[int, int]:
    """(hash, length) of two neighbouring pieces -> those of their concatenation."""
    return (left[0] * pow(base, right[1], prime) + right[0]) % prime, left[1] + right[1]


def polynomial(data: np.ndarray, prime: int, seed: int = 0) -> int:
    """Hash of an array of bytes, from the hashes of its chunks."""
    base = _base(prime, seed)
    powers = _powers(prime, base)
    pieces = ((int(np.dot(chunk, powers[CHUNK_BYTES - len(chunk):])) % prime, len(chunk))
              for i in range(0, len(data), CHUNK_BYTES)
              for chunk in [data[i:i + CHUNK_BYTES].astype(np.uint64)])
    return reduce(lambda a, b: combine(a, b, prime, base), pieces, (0, 0))[0]


def _printed(rows: DataFrame, seed: int, primes: tuple[int, int]) -> DataFrame:
    """Add ``print`` (both hashes in one long) and ``length`` in bytes."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            arrays = [np.frombuffer(t.as_buffer() or b"", np.uint8) for t in texts]
            prints = [(polynomial(a, primes[0], seed) << 31) | polynomial(a, primes[1], seed)
                      for a in arrays]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(prints, pa.int64()), pa.array(map(len, arrays), pa.int64())],
                [*batch.schema.names, "print", "length"])

    schema = ", ".join(f"`{n}` {t}" for n, t in rows.dtypes)
    return in_batches(rows).mapInArrow(run, f"{schema}, print bigint, length bigint")


def _chunks(rows: DataFrame) -> DataFrame:
    """One row per chunk of a text; an empty text has one empty chunk."""
    last = F.floor(F.greatest(F.col("length") - 1, F.lit(0)) / CHUNK_BYTES)
    return (rows.withColumn("chunk_no", F.explode(F.sequence(F.lit(0).cast("long"), last)))
            .withColumn("chunk", F.expr(f"substring(cast(text as binary), int(chunk_no * {CHUNK_BYTES} + 1), {CHUNK_BYTES})"))
            .drop("text"))


def _unlike_kept(suspects: DataFrame) -> DataFrame:
    """Rows, by id, tag and prints, whose text differs in some chunk from the one that was chosen
    of their fingerprint. All others are compared, also those that share its id."""
    kept = _chunks(suspects.filter("doc_id <=> keep_id").dropDuplicates(["print", "length"]))
    others = _chunks(suspects)
    return (others.alias("o").join(kept.alias("k"), ["print", "length", "chunk_no"])
            .filter("o.chunk <> k.chunk").select("o.doc_id", "o._tag", "print", "length").distinct())


def _groups(prints: DataFrame) -> DataFrame:
    """Per fingerprint the largest id, a row that has it, and the number of rows."""
    return prints.groupBy("print", "length").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"),
        F.coalesce(F.max_by("_row", "doc_id"), F.max("_row")).alias("keep_row"))


def exact_copies(docs: DataFrame, carry: tuple[str, ...] = (),
                 primes: tuple[int, int] = PRIMES) -> DataFrame:
    """Say of each document which copy stays: ``doc_id, *carry, keep_id, group_size, kept``.

    Texts are equal when they are identical; a null text counts as empty. The largest
    ``doc_id`` of equal texts stays; a null id counts as the smallest. Of rows that repeat
    both id and text, which count in ``group_size``, one stays. ``carry`` names
    columns of ``docs`` to pass through; all others are left out, so their names don't matter.
    An empty table gives an empty result.
    """
    # The tag tells apart texts that share an id.
    rows = docs.select("doc_id", *carry, F.xxhash64(whole_text()).alias("_tag"), whole_text().alias("text"))
    found = []
    for level in count():
        printed = _printed(rows, level, primes)
        prints = stored(printed.drop("text").withColumn("_row", F.monotonically_increasing_id()), "text-fingerprints")
        groups = _groups(prints)
        shared = groups.filter("group_size > 1").select("print", "length", "keep_id")
        unlike = stored(_unlike_kept(printed.join(shared, ["print", "length"])), "unequal-texts")
        if unlike.isEmpty():
            found.append(prints.join(groups, ["print", "length"]))
            break
        # Different texts with one fingerprint: settle the equal ones, try the rest again.
        same = [prints.doc_id.eqNullSafe(unlike.doc_id), prints._tag == unlike._tag, prints.print == unlike.print,
                prints.length == unlike.length]
        equal = prints.join(unlike, same, "left_anti")
        found.append(equal.join(_groups(equal), ["print", "length"]))
        again = [printed.doc_id.eqNullSafe(unlike.doc_id), printed._tag == unlike._tag, printed.print == unlike.print,
                 printed.length == unlike.length]
        rows = stored(printed.join(unlike, again, "left_semi").select(rows.columns), "texts-to-settle")
    out = reduce(DataFrame.unionByName, found)
    return out.select("doc_id", *carry, "keep_id", "group_size",
                      (F.col("_row") == F.col("keep_row")).alias("kept"))


def exact_copies_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays for it and the digest of its text."""
    docs = documents(spark, root)
    digest = F.sha2(whole_text().cast("binary"), 256)
    return (exact_copies(docs.withColumn("text_sha256", digest), carry=("text_sha256",))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))
