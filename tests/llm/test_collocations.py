"""Phrase mining against plain counting, and the quotient filters' round trip.

The texts are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from stridekit.llm import collocations as c

SCHEMA = "doc_id long, lang string, text string, word string, id int"


def plain(rows, least, top, most=4, covered=80):
    counts, sizes = defaultdict(Counter), Counter()
    for _, lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text or ""):
            words = re.findall(r"[^ \t]+", re.sub("[A-Z]", lambda m: m[0].lower(), piece))
            sizes[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in often.items():
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if not any(100 * b >= covered * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                       for q, b in often.items() if len(q) > len(p)):
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def made_up():
    draw = random.Random(1)
    words = ["New", "york", "city", "the", "of", "Élan", "été", "x\x00y", "日本", "end", *(f"w{i}" for i in range(80))]
    phrases = ["New York city hall", "state of the art", "the end"]
    texts = ["".join(draw.choice([draw.choice(words), draw.choice(phrases), "the"]) + draw.choice([" "] * 12 + [", ", "\n", "\t", "  ", "? ", "\x85"])
                     for _ in range(draw.randint(0, 60))) for _ in range(400)]
    rows = [(i, draw.choice(["en", "en", "fr", None]), text) for i, text in enumerate(texts)]
    return [*rows, *rows[:20], (None, "en", None), (1, "fr", ""), (2, "de", "..."), (3, None, "the end " * 3000)]


def test_equals_plain_counting(spark):
    rows = made_up()
    df = spark.createDataFrame([(*r, "w", 1) for r in rows], SCHEMA).repartition(6)
    for least, top in ((30, 2000), (5, 25)):
        got = c.collocations(df, least_count=least, most_phrases=top).collect()
        assert sorted(map(tuple, got)) == plain(rows, least, top)
        assert len(got) > 20


def test_empty_tables_and_rare_words(spark):
    assert c.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert c.collocations(spark.createDataFrame([(1, "en", "only a few words", "w", 1)], SCHEMA)).count() == 0


@pytest.mark.parametrize(("words", "width"), [(2, 1), (2, 20), (3, 21), (4, 5), (4, 18), (4, 32)])
def test_filters_keep_keys_and_counts(words, width):
    draw = np.random.default_rng(2)
    parts = [draw.integers(0, min(1 << width, 12), 3000) for _ in range(3)]
    parts[0][:200] = (1 << width) - 1
    half = (words * width + 1) // 2
    total = c.merged((c.filled(c.grams(ids, words, width), half) for ids in parts), half)
    got = dict(zip(zip(*(x.tolist() for x in c.numbers(total, words, width)), strict=True), total.counts.tolist(), strict=True))
    runs = (tuple(ids[i:i + words].tolist()) for ids in parts for i in range(len(ids) - words + 1))
    assert got == Counter(run for run in runs if 0 not in run)
