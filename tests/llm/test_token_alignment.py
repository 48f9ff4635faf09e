"""Alignment of two tokenizers against a plain comparison of all token pairs.

The texts are made up for the tests.
"""

import random
from collections import Counter

import pytest

from stridekit.llm import byte_pairs, token_alignment

SCHEMA = "doc_id long, text string, groups string, block int"
TEXTS = [None, "", " ", "  two  spaces ", "Hello world, it's 12:30.\n\n\tEnd", "naïve café — 日本語 😀", "▁ spells a space",
         "a\x00b\x85c", "don't stop", "don't stop", "supercalifragilistic", "<s> <|endoftext|> <0x41>", "x" * 300, "word " * 2000]


@pytest.fixture(scope="module")
def vocabularies():
    return byte_pairs.read_ranks(name="byte_bpe_50k.tiktoken"), token_alignment.read_pieces()


def plain(texts, vocabularies):
    tool = token_alignment.Aligner(*vocabularies)
    docs = []
    for text in texts:
        data = f" {text}".encode()
        a, b = tool.a.encode_ordinary(f" {text}"), tool.b.encode(text or "")
        spell = [[tool.a.decode_single_token_bytes(i) for i in a], [tool.bytes_b[i] for i in b]]
        if not text or any(b"".join(tokens) != data for tokens in spell):
            docs.append(None)
            continue
        ends = [[sum(map(len, tokens[:i + 1])) for i in range(len(tokens))] for tokens in spell]
        groups, links, low = [], [], 0
        shared = sorted(set(ends[0]) & set(ends[1]))
        for end in shared:
            left, right = ([(i, e, len(t)) for i, e, t in zip(ids, es, ts, strict=True) if low < e <= end]
                           for ids, es, ts in zip((a, b), ends, spell, strict=True))
            groups.append(f"{','.join(str(i) for i, *_ in left)}|{','.join(str(i) for i, *_ in right)}")
            links += [(i, j) for i, e, n in left for j, f, m in right if e - n < f and f - m < e]
            low = end
        docs.append((len(a), len(b), len(shared), groups, links))
    count = Counter(pair for doc in docs if doc for pair in set(doc[4]))
    most = Counter()
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    return [(0, 0, 0, 0, "", 0, 0) if doc is None else
            (doc[0], doc[1], doc[2], len(doc[4]), ";".join(doc[3]), sum(count[p] == most[p[0]] for p in doc[4]), sum(count[p] for p in doc[4]))
            for doc in docs]


def run(spark, texts, vocabularies, **options):
    rows = spark.createDataFrame([(i, t, "g", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = token_alignment.aligned(rows, *vocabularies, **options).orderBy("doc_id").collect()
    return [(r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in got]


def test_equals_a_plain_alignment(spark, vocabularies):
    draw = random.Random(1)
    pieces = ["a", "the", "ing", " ", "  ", "\n", "é", "ß", "12", ".", "'s", " un", "ation", "日", "😀", "\t"]
    texts = [*TEXTS[:-1], *("".join(draw.choices(pieces, k=draw.randint(1, 40))) for _ in range(150))]
    assert run(spark, texts, vocabularies) == plain(texts, vocabularies)


def test_long_texts_empty_tables_and_digests(spark, vocabularies):
    (n_a, n_b, groups, links, digest, best, total), = run(spark, TEXTS[-1:], vocabularies, digest=True)
    # 2000 words alike and the space at the end; all pairs are in one document.
    assert groups >= 2000 and links == best == total and len(digest) == 64 and min(n_a, n_b) >= 2000
    assert run(spark, [None, ""], vocabularies) == [(0, 0, 0, 0, "", 0, 0)] * 2
    assert token_alignment.aligned(spark.createDataFrame([], SCHEMA), *vocabularies).count() == 0


def test_no_stored_row_holds_many_documents(spark, vocabularies):
    texts = spark.createDataFrame([(i, "one and the same words again", "g", 1) for i in range(500)], SCHEMA).coalesce(1)
    rows = token_alignment._blocks(texts, *vocabularies, digest=True).toPandas()
    blocks = rows[rows.pairs.notna()]
    assert len(rows) - len(blocks) == 500 and len(blocks) == 1
    pairs, holders = blocks.pairs.iloc[0], blocks.holders.iloc[0]
    assert set(holders) == {500} and all(len(p) == 4 * len(pairs) for p in rows.places[rows.pairs.isna()])
