"""Byte-level BPE by tree reduction: encode halves, then mend the seam between them.

A character that isn't white space followed by one that is always ends a match of
the split pattern, whatever stands around it. The ids on either side of such a place
are therefore those of the two texts encoded alone. To join two encoded halves, only
the window from the last such place before the seam to the first one after it is
encoded anew; the search for these places widens until they are found. Joining is
associative, so the tree may have any shape.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.tables import documents, in_batches, whole_text

# How texts are split before merging; published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 1 << 15
# Characters with the Unicode property White_Space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD_END = regex.compile(rf"(?<=[^{SPACE}])(?=[{SPACE}])")
LONG_SPACE = regex.compile(rf"[{SPACE}]{{4096,}}")


@lru_cache(maxsize=4)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file's content; each worker builds it once."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def _plain(enc: tiktoken.Encoding, text: str) -> np.ndarray:
    """Encode in one go. The split pattern recurses along a run of white space, so the
    part of a very long run that forms one match is merged without it."""
    out, at = [], 0
    for run in LONG_SPACE.finditer(text) if len(text) > LEAF_CHARS else ():
        end = run.end() if run.end() == len(text) else run.end() - 1
        out += enc.encode_ordinary(text[at:run.start()]) + enc._encode_single_piece(text[run.start():end])
        at = end
    return np.array(out + enc.encode_ordinary(text[at:]), "<u4")


def _word_end_before(text: str, low: int, seam: int) -> int:
    reach = 64
    while True:
        start = max(low, seam - reach)
        found = [m.start() for m in WORD_END.finditer(text, start, min(seam + 1, len(text)))
                 if low < m.start() <= seam]
        if found or start == low:
            return found[-1] if found else low
        reach *= 8


def _word_end_after(text: str, seam: int, high: int) -> int:
    found = WORD_END.search(text, max(seam - 1, 0), high)
    while found and found.start() < seam:
        found = WORD_END.search(text, found.start() + 1, high)
    return found.start() if found else high


def encode_text(enc: tiktoken.Encoding, text: str, leaf: int = LEAF_CHARS) -> np.ndarray:
    """Ids of a text of any length, equal to those of encoding it whole."""
    def reduce(low: int, high: int) -> np.ndarray:
        if high - low <= leaf:
            return _plain(enc, text[low:high])
        seam = (low + high) // 2
        left, right = reduce(low, seam), reduce(seam, high)
        start, end = _word_end_before(text, low, seam), _word_end_after(text, seam, high)
        stale_left, stale_right = len(_plain(enc, text[start:seam])), len(_plain(enc, text[seam:end]))
        return np.concatenate([left[:len(left) - stale_left], _plain(enc, text[start:end]), right[stale_right:]])

    return reduce(0, len(text))


def decode_ids(enc: tiktoken.Encoding, ids: np.ndarray, leaf: int = LEAF_CHARS) -> bytes:
    """Bytes of a list of ids, joined up the same kind of tree."""
    if len(ids) <= leaf:
        return enc.decode_bytes(ids.tolist())
    middle = len(ids) // 2
    return decode_ids(enc, ids[:middle], leaf) + decode_ids(enc, ids[middle:], leaf)


def _mapped(df: DataFrame, ranks: bytes, source: str, targets: tuple[str, ...],
            each: Callable[[tiktoken.Encoding, object], tuple[bytes, ...]]) -> DataFrame:
    """Replace column ``source`` by binary ``targets``, made value by value with the encoder."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    rows = df.select("doc_id", source)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoding(shared.value)
        for batch in batches:
            made = [each(enc, value.as_py()) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([m[i] for m in made], pa.binary()) for i in range(len(targets)))],
                ["doc_id", *targets])

    columns = "".join(f", {name} binary" for name in targets)
    return in_batches(rows).mapInArrow(run, f"doc_id {rows.dtypes[0][1]}{columns}")


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, ids``: the ids of each whole text as little-endian unsigned 32-bit
    integers in one binary value. A null text counts as empty and has no ids; repeated
    rows are encoded alike, an empty table gives an empty result, other columns are left out."""
    return _mapped(docs.select("doc_id", whole_text().alias("text")), ranks, "text", ("ids",),
                   lambda enc, text: (encode_text(enc, text).tobytes(),))


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, decoded``: the bytes that ``ids`` stand for; null ids give none."""
    return _mapped(encoded, ranks, "ids", ("decoded",),
                   lambda enc, ids: (decode_ids(enc, np.frombuffer(ids or b"", "<u4")),))


def round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, ids, decoded``: ``encode`` and ``decode`` in one pass over the texts."""
    def both(enc: tiktoken.Encoding, text: str) -> tuple[bytes, bytes]:
        ids = encode_text(enc, text)
        return ids.tobytes(), decode_ids(enc, ids)

    return _mapped(docs.select("doc_id", whole_text().alias("text")), ranks, "text", ("ids", "decoded"), both)


def read_ranks(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """A rank file (under 1 MB) of the folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them."""
    return round_trip(docs, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_report(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode the ids again, and give the digests of both."""
    return token_digests(documents(spark, root), read_ranks())
