"""Passages that occur before, found by refining buckets of byte strings.

Strings of LENGTH bytes are put into buckets that are refined by what stands at later
offsets: the bucket of 16 bytes is the pair of the buckets of its two halves, and so on,
each step using the buckets of the last one. Where all strings of a bucket are alike,
every one but the first is a repeat.

Doing this for each byte of a corpus would move eight times its size, so the first
buckets are sampled. Of the GRAM-byte strings inside a window of LENGTH bytes, the one
with the smallest hash stands for the window: equal windows pick the same one at the same
place. Neighbouring windows mostly share it and form a stretch, some forty bytes a row.

1. Stretches are sorted by bucket. Equal ones repeat as a whole, which settles the inside
   of long passages. Stretches that share a bucket but differ are the edges of passages.
2. Only the text of the edges moves, and its buckets are refined byte by byte. A bucket
   with very many edges is first split by the whole windows in it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.tables import documents, in_batches, stored, whole_text
from stridekit.llm.words import mixed

LENGTH = 100
GRAM = 28
WINDOWS = LENGTH - GRAM + 1  # places of a gram in a window, so the most windows of a stretch
PART_BYTES = 1 << 20
REFINED_BYTES = 4 << 20
CROWDED = 4096  # differing stretches of one bucket from which on its windows are dealt out
NO_ID = -(1 << 63)

# Where a stretch or window begins is one sortable number: start, 24 bits that tell apart
# texts which share an id, whether it is known to repeat, and the number of further windows.
TAG_BITS, KNOWN = 24, 1 << 7


def _start(at: np.ndarray) -> np.ndarray:
    return at >> 32


def _joined(ids: np.ndarray, step: int) -> np.ndarray:
    """Bucket ids of longer strings, from those of their beginning and of ``step`` bytes later."""
    return mixed(ids[:-step] * np.uint64(0x9E3779B97F4A7C15) + ids[step:])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if span < width else values


def _runs(places: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of the runs of neighbours among ascending ``places``; runs end with their row."""
    new = np.ones(len(places), bool)
    new[1:] = (np.diff(places) > 1) | (np.diff(row[places]) > 0)
    return places[new], places[np.roll(new, -1)]


def _returning(first: np.ndarray, last: np.ndarray, places: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of the runs of windows that also start earlier in their stretch, among
    the stretches that hold ``places``."""
    order = np.argsort(first)
    held = np.unique(order[np.searchsorted(first[order], places, "right") - 1])
    sizes = last[held] - first[held] + 1
    row = np.repeat(np.arange(len(held)), sizes)
    at = np.arange(len(row)) + np.repeat(first[held] - (np.cumsum(sizes) - sizes), sizes)
    order = np.lexsort((at, whole[at], row))
    later = np.flatnonzero((np.diff(row[order]) == 0) & (np.diff(whole[at[order]]) == 0)) + 1
    return tuple(at[ends] for ends in _runs(np.sort(order[later]), row))


def stretches(text: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, further windows, bucket, id of the whole stretch) for texts that lie one after
    another in ``text`` up to ``ends``. Windows that repeat within their own stretch follow
    as stretches marked KNOWN."""
    if len(text) < LENGTH:
        return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64))
    of16 = _joined(mixed(_eights(np.frombuffer(text, np.uint8))), 8)
    grams = _joined(of16, GRAM - 16)
    least = _smallest(grams, WINDOWS)
    whole = _joined(_joined(_joined(of16, 16), 32), LENGTH - 64)
    inside = np.ones(len(least), bool)  # windows that lie in one text
    for end in ends[:-1].tolist():
        inside[max(end - LENGTH + 1, 0):end] = False
    changes = np.concatenate([[True], (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])])
    first = np.flatnonzero(changes)
    last = np.append(first[1:], len(least)) - 1
    first, last = first[inside[first]], last[inside[first]]
    # A gram that returns at once can hold a longer run; such runs are cut.
    while (long := last - first >= WINDOWS).any():
        first = np.concatenate([first, first[long] + WINDOWS])
        last = np.concatenate([np.where(long, first[:len(long)] + WINDOWS - 1, last), last[long]])
    # Where a stretch goes on after its gram, the gram returns, and maybe a window with it.
    returns = np.flatnonzero((grams[:len(least) - 1] == least[:-1]) & ~changes[1:] & inside[:-1])
    again = _returning(first, last, returns, whole)
    first, last = (np.concatenate(ends) for ends in zip((first, last), again, strict=True))
    more = last - first
    ids = mixed(whole[first] + mixed(whole[last] + more.astype(np.uint64)))
    more[len(more) - len(again[0]):] |= KNOWN
    return first, more, least[first], ids


def _scanned(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """(bucket, whole, doc, at) of the stretches of a batch (doc, tag, text), part by part."""
    docs, tags = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    held, size = [], 0  # row, offset in its text, piece

    def settle() -> tuple[np.ndarray, ...]:
        lengths = np.array([len(piece) for _, _, piece in held])
        ends = np.cumsum(lengths)
        first, more, bucket, whole = stretches(b"".join(piece for _, _, piece in held), ends)
        of = np.searchsorted(ends, first, "right")
        rows, offsets = (np.array([h[i] for h in held], np.int64) for i in (0, 1))
        start = first - (ends - lengths)[of] + offsets[of]
        return bucket, whole, docs[rows[of]], start << 32 | tags[rows[of]] << 8 | more

    for row, text in enumerate(batch.column(2).cast(pa.binary())):
        text = text.as_py()
        # Parts of a long text overlap, so that every window lies in exactly one.
        for offset in range(0, len(text) - LENGTH + 1, PART_BYTES):
            held.append((row, offset, text[offset:offset + PART_BYTES + LENGTH - 1]))
            size += len(held[-1][2])
            if size >= PART_BYTES:
                yield settle()
                held, size = [], 0
    if held:
        yield settle()


def _later(keys: Iterable[np.ndarray], doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order rows by ``keys`` and place; and say which come after another row of their keys."""
    keys = list(keys)
    order = np.lexsort((at, doc, *reversed(keys)))
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return order, (doc[order] != doc[first]) | (at[order] >> 8 != at[first] >> 8)


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All stretches. Repeats within a batch are marked, so a bucket gets one of each."""
    for batch in batches:
        parts = list(_scanned(batch))
        if not parts:
            continue
        bucket, whole, doc, at = (np.concatenate(column) for column in zip(*parts, strict=True))
        order, repeats = _later((bucket, whole), doc, at)
        at[order[repeats]] |= KNOWN
        known = at & KNOWN > 0
        bucket[known] = mixed(at[known].view(np.uint64) ^ doc[known].view(np.uint64))  # only spreads them
        yield pa.RecordBatch.from_arrays(
            [pa.array(bucket.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(doc), pa.array(at)],
            ["bucket", "whole", "doc", "at"])


def _and_last(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _sort_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From stretches sorted by bucket and whole: the repeats (kind 0), those that differ
    within a bucket (kind 1), and the latter in crowded buckets (kind 2)."""
    def told(kind: int, rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(rows.shape[1], kind, np.int32)), *map(pa.array, rows[[0, 2, 3]])], ["kind", "bucket", "doc", "at"])

    held = np.empty((4, 0), np.int64)  # different stretches of the bucket that may go on
    last, crowded = None, None  # the first stretch of the last kind; the bucket being dealt out
    for batch in _and_last(batches):
        if batch is not None and batch.num_rows:
            rows = np.stack([column.to_numpy() for column in batch.columns])
            known = rows[3] & KNOWN > 0
            yield told(0, rows[:, known])
            rows = rows[:, ~known]
            joined = rows if last is None else np.concatenate([last, rows], axis=1)
            if not joined.shape[1]:
                continue
            new = np.ones(joined.shape[1], bool)
            new[1:] = (joined[:2, 1:] != joined[:2, :-1]).any(axis=0)
            first = joined[:, np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
            yield told(0, joined[:, (joined[2] != first[2]) | (joined[3] >> 8 != first[3] >> 8)])
            if last is not None:
                new[0] = False
            last = first[:, -1:]
            rows = joined[:, new]
            if crowded is not None:
                yield told(2, rows[:, rows[0] == crowded])
                rows = rows[:, rows[0] != crowded]
            held = np.concatenate([held, rows], axis=1)
        if not held.shape[1]:
            continue
        starts = np.flatnonzero(np.concatenate([[True], held[0, 1:] != held[0, :-1]]))
        sizes = np.diff(np.append(starts, held.shape[1]))
        size = np.repeat(sizes, sizes)
        done = held.shape[1] if batch is None else starts[-1]
        yield told(1, held[:, :done][:, (size[:done] > 1) & (size[:done] <= CROWDED)])
        yield told(2, held[:, :done][:, size[:done] > CROWDED])
        held = held[:, done:]
        if held.shape[1] > CROWDED:
            crowded = held[0, 0]
            yield told(2, held)
            held = held[:, :0]


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of every edge: (bucket, doc, at, piece). Windows of crowded buckets go to
    a bucket of their own, one of each a batch."""
    for batch in batches:
        out, firsts = [], {}
        for doc, text, edges in zip(*(batch.column(n) for n in ("doc", "text", "edges")), strict=True):
            if not edges.is_valid:
                continue
            doc, text = doc.as_py(), text.cast(pa.binary()).as_py()
            for edge in edges.as_py():
                at = edge["at"]
                start, more = at >> 32, at & KNOWN - 1
                if edge["kind"] == 1:
                    out.append((edge["bucket"], doc, at, text[start:start + more + LENGTH]))
                    continue
                for i in range(more + 1):
                    piece = text[start + i:start + i + LENGTH]
                    here = doc, at - more + (i << 32)
                    other = firsts.setdefault(piece, here)
                    if other != here:
                        firsts[piece] = min(here, other)
                        later = max(here, other)
                        out.append((later[1], later[0], later[1] | KNOWN, b""))
        out += [(xxhash.xxh64_intdigest(piece) - (1 << 63), *here, piece) for piece, here in firsts.items()]
        columns = list(zip(*out, strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())], ["bucket", "doc", "at", "piece"])


def _eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place of ``text`` (bytes) as one number."""
    ids = text.astype(np.uint64)
    for size in (1, 2, 4):
        ids = ids[:-size] | ids[size:] << np.uint64(8 * size)
    return ids


def refined(text: np.ndarray, length: int) -> np.ndarray:
    """For each place of ``text`` (bytes), the number of the bucket of the ``length`` bytes from
    there (at least 8): equal strings have equal numbers."""
    known = 8
    ids = np.unique(_eights(text), return_inverse=True)[1].astype(np.uint64)
    while known < length:
        step = min(known, length - known)
        ids = np.unique(ids[:-step] << np.uint64(32) | ids[step:], return_inverse=True)[1].astype(np.uint64)
        known += step
    return ids


def _repeats(doc: np.ndarray, at: np.ndarray, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(doc, at) of the runs of windows in the pieces that also start earlier among them.

    Buckets are numbered by hashes, which takes one sort in all. The bytes of each repeat
    are then compared with the first; should they differ, buckets are numbered exactly.
    """
    order = np.lexsort((at, doc))
    doc, at, pieces = doc[order], at[order], [pieces[i] for i in order.tolist()]
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    windows = lengths - LENGTH + 1
    row = np.repeat(np.arange(len(pieces)), windows)
    shift = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    place = np.repeat(np.cumsum(lengths) - lengths, windows) + shift
    doc, at = doc[row], (at & ~(KNOWN - 1))[row] + (shift << 32)
    text = np.frombuffer(b"".join(pieces), np.uint8)
    eights = _eights(text)
    of32 = _joined(_joined(mixed(eights), 8), 16)
    for ids in (lambda: _joined(_joined(of32, 32), LENGTH - 64), lambda: refined(text, LENGTH)):
        bucket = ids()[place]
        order = np.argsort(bucket)
        bucket = bucket[order]
        starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        first = np.repeat(np.minimum.reduceat(order, starts), np.diff(np.append(starts, len(order))))
        later = (doc[order] != doc[first]) | (at[order] >> 8 != at[first] >> 8)
        order, first = order[later], place[first[later]]
        if all((eights[place[order] + i] == eights[first + i]).all() for i in (*range(0, LENGTH - 8, 8), LENGTH - 8)):
            break
    begins, ends = _runs(np.sort(order), row)
    return doc[begins], at[begins] + (ends - begins)


def _refine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows from pieces sorted by bucket; whole buckets are refined together."""
    held, size = [], 0  # bucket, doc, at, piece
    for batch in _and_last(batches):
        if batch is not None:
            known = pa.array(batch.column("at").to_numpy() & KNOWN > 0)
            yield batch.filter(known).select(["doc", "at"])
            rows = list(zip(*(column.to_pylist() for column in batch.columns), strict=True))
            held += [row for row in rows if row[3]]
            size += sum(len(row[3]) for row in rows)
            if size < REFINED_BYTES:
                continue
        done = len(held)
        while batch is not None and done and held[done - 1][0] == held[-1][0]:
            done -= 1  # the last bucket may go on
        if not done:
            continue
        doc, at = (np.array([row[i] for row in held[:done]], np.int64) for i in (1, 2))
        yield pa.RecordBatch.from_arrays([*map(pa.array, _repeats(doc, at, [row[3] for row in held[:done]]))], ["doc", "at"])
        held = held[done:]
        size = sum(len(row[3]) for row in held)


def _without(text: bytes, marks: np.ndarray) -> tuple[list[tuple[int, int]], bytes]:
    """The joined spans of marked windows, and the bytes outside them."""
    marks = np.sort(marks)  # by start
    starts = _start(marks)
    ends = np.maximum.accumulate(starts + (marks & KNOWN - 1) + LENGTH)
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]]))
    spans = list(zip(starts[new].tolist(), ends[np.append(new[1:], len(ends)) - 1].tolist(), strict=True))
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    return spans, b"".join([*kept, text[at:]])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, spans, kept``: the spans of bytes of each text that are covered by
    LENGTH bytes found earlier too, and the remaining bytes.

    Earlier means in a document with a smaller id, or before in the same one. Strings are
    judged on the whole input and don't cross documents. A null text counts as empty, a null
    id as the smallest. Repeated rows count as one document and each get its result; of
    different texts that share an id, either may count as the earlier one. Other columns are
    left out, an empty table gives an empty result. Ids are integers.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc"),
                       F.pmod(F.xxhash64(whole_text()), F.lit(1 << TAG_BITS)).alias("tag"), whole_text().alias("text"))
    found = in_batches(rows.select("doc", "tag", "text")).mapInArrow(_scan, "bucket bigint, whole bigint, doc bigint, at bigint")
    found = stored(found.repartition("bucket").sortWithinPartitions("bucket", "whole", "doc", "at")
                   .mapInArrow(_sort_out, "kind int, bucket bigint, doc bigint, at bigint"), "repeated-stretches")

    tag = F.shiftright("at", 8).bitwiseAND((1 << TAG_BITS) - 1).alias("tag")
    edges = found.filter("kind > 0").groupBy("doc", tag).agg(F.collect_list(F.struct("kind", "bucket", "at")).alias("edges"))
    windows = (rows.join(edges, ["doc", "tag"], "left").select("doc", "text", "edges")
               .mapInArrow(_cut, "bucket bigint, doc bigint, at bigint, piece binary")
               .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_refine, "doc bigint, at bigint"))
    marks = (found.filter("kind = 0").select("doc", "at").unionByName(windows)
             .groupBy("doc", tag).agg(F.collect_list("at").alias("marks")))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for text, found in zip(batch.column(1).cast(pa.binary()), batch.column(2), strict=True):
                text = text.as_py()
                spans, kept = _without(text, found.values.to_numpy()) if found.is_valid else ([], text)
                made.append((len(text), [{"start": a, "end": b} for a, b in spans], kept))
            lengths, spans, kept = zip(*made, strict=True) if made else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"])

    return rows.join(marks, ["doc", "tag"], "left").select("doc_id", "text", "marks").mapInArrow(
        remove, f"doc_id {rows.dtypes[0][1]}, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary")


def repeats_report(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes each document loses to passages found earlier, in how many spans, and
    the digest of what stays."""
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, span: n + span.end - span.start)
    return without_repeats(documents(spark, root)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
