"""Aligning the tokens of two vocabularies over the same texts.

Each text is tokenised whole by both: A is a byte-level BPE, B a sentence-piece model.
Where tokens of both end at one byte and the next ones both begin with a space, the text
is cut. The windows in between, mostly single words, recur: their alignment is worked out
once and found again by their token ids.

Two tokens are linked where their bytes overlap. How many documents link a pair of ids is
counted over the whole corpus. A block of documents asks once for each pair that it holds,
so a pair that every document links is one row a block. Documents stay rows of their own,
so that reading a file back holds some of them in memory, never many blocks at once.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm import byte_pairs
from stridekit.llm.tables import documents, in_batches, slices, stored, whole_text

BLOCK_BYTES = 8 << 20
MEMO_WINDOWS = 1 << 18
BETWEEN = (1 << 32) - 1  # no token's id
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class Aligner:
    """Both tokenizers, and the windows aligned so far."""

    def __init__(self, ranks: bytes, pieces: bytes) -> None:
        self.a = byte_pairs.encoding(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        bytes_a = [self.a.decode_single_token_bytes(i) for i in range(self.a.max_token_value + 1)]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.length_a, self.length_b = (np.array(list(map(len, t)), np.int64) for t in (bytes_a, self.bytes_b))
        self.sizes = self.length_a.tolist(), self.length_b.tolist()
        self.space_a, self.space_b = (np.array([t[:1] == b" " for t in tokens]) for tokens in (bytes_a, self.bytes_b))
        self.memo: dict[bytes, int] = {}
        self.forget()

    def forget(self) -> None:
        """Start a new list of windows: their groups as text, and their links."""
        self.memo.clear()
        self.texts: list[str] = []
        self.links: list[bytes] = []  # A's id in the upper half, B's in the lower

    def window(self, key: bytes) -> int:
        """Number of a window, given as the bytes of its ids; a new one is aligned."""
        if key in self.memo:
            return self.memo[key]
        ids = memoryview(key).cast("I").tolist()
        middle = ids.index(BETWEEN)
        a, b = ids[:middle], ids[middle + 1:]
        if len(a) == 1 or len(b) == 1:  # one group, all of it linked
            return self._keep(key, f"{','.join(map(str, a))}|{','.join(map(str, b))}", [i << 32 | j for i in a for j in b])
        sizes_a, sizes_b = self.sizes
        i = j = 0
        end_a, end_b = sizes_a[a[0]], sizes_b[b[0]]
        left, right, groups, links = [], [], [], []
        while True:
            links.append(a[i] << 32 | b[j])
            if end_a <= end_b:
                left.append(str(a[i]))
            if end_b <= end_a:
                right.append(str(b[j]))
            if end_a == end_b:
                groups.append(f"{','.join(left)}|{','.join(right)}")
                i, j, left, right = i + 1, j + 1, [], []
                if i == len(a):
                    break
                end_a, end_b = end_a + sizes_a[a[i]], end_b + sizes_b[b[j]]
            elif end_a < end_b:
                i += 1
                end_a += sizes_a[a[i]]
            else:
                j += 1
                end_b += sizes_b[b[j]]
        return self._keep(key, ";".join(groups), links)

    def _keep(self, key: bytes, groups: str, links: list[int]) -> int:
        number = self.memo[key] = len(self.texts)
        self.texts.append(groups)
        self.links.append(array("q", links).tobytes())
        return number

    def windows(self, text: str, b: list[int]) -> tuple[int, int, list[int]]:
        """Numbers of A's tokens and of groups, and the windows of a text that B cut into ``b``;
        none where the tokens don't spell the text."""
        data = f" {text}".encode()
        if not text or b"".join(map(self.bytes_b.__getitem__, b)) != data:
            return 0, 0, []
        a, b = byte_pairs.encode_text(self.a, f" {text}"), np.array(b, np.uint32)
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        is_end = np.zeros((2, len(data) + 1), bool)
        is_end[0, ends_a] = is_end[1, ends_b] = True
        next_a, next_b = np.flatnonzero(is_end[1, ends_a]) + 1, np.flatnonzero(is_end[0, ends_b]) + 1
        marked = np.append(self.space_a[a[next_a[:-1]]] & self.space_b[b[next_b[:-1]]], True)
        to_a, to_b = next_a[marked], next_b[marked]
        # Lay the windows out one after another: A's ids, BETWEEN, B's ids.
        order = np.arange(len(to_a))
        laid = np.full(len(a) + len(b) + len(order), BETWEEN, np.uint32)
        laid[np.arange(len(a)) + np.repeat(np.concatenate([[0], to_b[:-1]]) + order, np.diff(to_a, prepend=0))] = a
        laid[np.arange(len(b)) + np.repeat(to_a + order + 1, np.diff(to_b, prepend=0))] = b
        ids, ends = laid.tobytes(), ((to_a + to_b + order + 1) * 4).tolist()
        keys = [ids[i:j] for i, j in zip([0, *ends[:-1]], ends, strict=True)]
        found = list(map(self.memo.get, keys))
        if None in found:
            found = [self.window(key) if number is None else number for key, number in zip(keys, found, strict=True)]
        return len(a), len(next_a), found


@lru_cache(maxsize=1)
def aligner(ranks: bytes, pieces: bytes) -> Aligner:
    """Each worker builds the tokenizers once."""
    return Aligner(ranks, pieces)


def _linked(tool: Aligner, windows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct linked pairs of some documents; which of them the first document has (by
    number), then the second and so on, how often, and where each document's part begins and ends."""
    every = np.concatenate(windows)
    used = np.flatnonzero(np.bincount(every, minlength=len(tool.texts)))
    links = [tool.links[w] for w in used.tolist()]
    sizes = np.zeros(len(tool.texts), np.int64)
    sizes[used] = [len(x) // 8 for x in links]
    pairs, codes = np.unique(np.frombuffer(b"".join(links), np.int64), return_inverse=True)
    # All links of all documents: those of each window in turn.
    many, starts = sizes[every], np.cumsum(sizes) - sizes
    places = np.arange(int(many.sum())) + np.repeat(starts[every] - (np.cumsum(many) - many), many)
    ends = np.cumsum([0, *map(len, windows)])
    per_doc = np.diff(np.concatenate([[0], np.cumsum(many)])[ends])
    held = np.sort(np.repeat(np.arange(len(windows)) << 32, per_doc) | codes[places])
    first = np.flatnonzero(np.diff(held, prepend=-1))
    times = np.diff(first, append=len(held)).astype(np.int32)
    held = held[first]
    return pairs, (held & (1 << 32) - 1).astype(np.int32), times, np.searchsorted(held >> 32, np.arange(len(windows) + 1))


def _binaries(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Numbers of four bytes, cut at ``ends``, as one binary value for each part."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(values)])


def _blocks(docs: DataFrame, ranks: bytes, pieces: bytes, digest: bool) -> DataFrame:
    """One row for each document, with its alignment, and one for each block of documents: ``pairs``
    lists what these link and ``holders`` how many of them do. ``places`` and ``times`` say which
    of its block's pairs a document links, and how often, as numbers of four bytes."""
    shared = docs.sparkSession.sparkContext.broadcast((ranks, pieces))
    rows = docs.select("doc_id", whole_text().alias("text"))
    kind = rows.dtypes[0][1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(*shared.value)
        ids, held, size, number = [], [], 0, 0

        def block() -> Iterator[pa.RecordBatch]:
            *columns, groups, windows = zip(*held, strict=True)
            pairs, places, times, ends = _linked(tool, list(windows))
            name = TaskContext.get().partitionId() << 24 | number
            made = {"block": pa.array([name] * len(held)), "doc_id": pa.concat_arrays(ids),
                    **{n: pa.array(c, pa.int64()) for n, c in zip(COUNTS, columns, strict=True)}, "groups": pa.array(groups, pa.string()),
                    "places": _binaries(places, ends), "times": _binaries(times, ends)}
            lists = {"pairs": pairs, "holders": np.bincount(places, minlength=len(pairs))}
            yield pa.RecordBatch.from_pydict(made | {n: pa.nulls(len(held), pa.list_(pa.int64())) for n in lists})
            yield pa.RecordBatch.from_pydict({n: pa.nulls(1, c.type) for n, c in made.items()} | {"block": pa.array([name])}
                                             | {n: pa.array([x], pa.list_(pa.int64())) for n, x in lists.items()})

        for batch in batches:
            for part in slices(batch):
                texts = part.column(1).to_pylist()
                ids.append(part.column(0))
                for text, b in zip(texts, tool.b.encode(texts, num_threads=1), strict=True):
                    n_a, n_groups, windows = tool.windows(text, b)
                    n_b = len(b) if windows else 0
                    groups = ";".join([tool.texts[w] for w in windows])
                    if digest and groups:
                        groups = hashlib.sha256(groups.encode()).hexdigest()
                    # Each byte where a token ends, of A or B or both, ends one link.
                    held.append((n_a, n_b, n_groups, n_a + n_b - n_groups, groups, np.array(windows, np.int32)))
                size += part.nbytes
                if size >= BLOCK_BYTES or len(tool.memo) > MEMO_WINDOWS:
                    yield from block()
                    ids, held, size, number = [], [], 0, number + 1
                    if len(tool.memo) > MEMO_WINDOWS:
                        tool.forget()
        if held:
            yield from block()

    counts = ", ".join(f"{n} bigint" for n in COUNTS)
    return in_batches(rows).mapInArrow(
        run, f"block bigint, doc_id {kind}, {counts}, groups string, places binary, times binary, pairs array<bigint>, holders array<bigint>")


def aligned(docs: DataFrame, ranks: bytes, pieces: bytes, digest: bool = False) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups, n_best, count_sum`` of every document.

    A space and the text are tokenised by ``ranks`` (A) and ``pieces`` (B). ``groups`` are
    the shortest runs of tokens that cover the same bytes, as ``a1,a2|b1;a3|b2,b3``; with
    ``digest`` their SHA-256, which needs far less room. A pair's count is the number of
    documents that link it: ``count_sum`` adds it up over a document's links, ``n_best``
    says for how many of them no other partner of the A token has a higher one.

    Null and empty texts, and those that B can't spell, have no tokens: zeros and ''.
    Repeated rows count as documents of their own, other columns are left out, an empty
    table gives an empty result.
    """
    rows = stored(_blocks(docs, ranks, pieces, digest), "token-links")
    blocks = rows.where(F.col("pairs").isNotNull())
    counts = (blocks.select(F.explode(F.arrays_zip("pairs", "holders")).alias("x"))
              .groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.holders").alias("n")))
    counts = stored(counts.withColumn("a", F.shiftright("pair", 32)), "pair-counts")
    best = counts.join(counts.groupBy("a").agg(F.max("n").alias("most")), "a").select(
        "pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    answers = blocks.select(F.col("block").alias("asker"), F.posexplode("pairs").alias("place", "pair")).join(best, "pair").drop("pair")

    def add_up(held: pa.Table, told: pa.Table) -> pa.Table:
        """The sums over each document's links, from what is told about the pairs of its block."""
        place = told["place"].to_numpy()
        places, times = (np.frombuffer(b"".join(held[c].to_pylist()), np.int32) for c in ("places", "times"))
        ends = np.cumsum([0, *pc.binary_length(held["places"]).to_pylist()]) // 4
        out = held.drop_columns(["block", "places", "times"])
        for name, column in (("n_best", "best"), ("count_sum", "n")):
            values = np.zeros(len(place), np.int64)
            values[place] = told[column].to_numpy()
            sums = np.concatenate([[0], np.cumsum(times * values[places])])[ends]
            out = out.append_column(name, pa.array(np.diff(sums), pa.int64()))
        return out

    texts = rows.where(F.col("pairs").isNull()).select("block", "doc_id", *COUNTS, "groups", "places", "times")
    counts = ", ".join(f"{n} bigint" for n in COUNTS)
    return texts.groupBy("block").cogroup(answers.groupBy("asker")).applyInArrow(
        add_up, f"doc_id {docs.select('doc_id').dtypes[0][1]}, {counts}, groups string, n_best bigint, count_sum bigint")


def read_pieces(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A sentence-piece model (under 1 MB) of the folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def alignment_report(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and the digest of the groups."""
    found = aligned(documents(spark, root), byte_pairs.read_ranks(name="byte_bpe_50k.tiktoken"), read_pieces(), digest=True)
    return found.select("doc_id", *COUNTS, "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
