"""Removal of repeated passages against a plain search through all byte strings.

The texts are made up for the tests.
"""

import random

import pytest

from stridekit.llm import repeated_passages as repeated

SCHEMA = "doc_id long, text string, bucket string, at int"


def plain(rows):
    """{doc: (spans, kept)} by looking up every string of LENGTH bytes in order."""
    seen, out = set(), {}
    for doc, text in sorted((r for r in rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - repeated.LENGTH + 1):
            string = data[i:i + repeated.LENGTH]
            if string in seen:
                gone[i:i + repeated.LENGTH] = b"\1" * repeated.LENGTH
            seen.add(string)
        spans = [i for i in range(len(data) + 1) if (gone[i - 1] if i else 0) != (gone[i] if i < len(data) else 0)]
        out[doc] = (list(zip(spans[::2], spans[1::2], strict=True)), bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


def made_up(seed, documents=60):
    draw = random.Random(seed)

    def prose(n):
        return "".join(draw.choice("abcdefgh é") for _ in range(n))

    passages = [prose(draw.randint(90, 400)) for _ in range(6)]
    texts = ["".join(draw.choice([prose(draw.randint(0, 150)), draw.choice(passages), passages[0]]) for _ in range(draw.randint(1, 6)))
             for _ in range(documents)]
    return [None, "", "x" * 99, "x" * 450, "ab" * 300, texts[3], texts[3] + "!", "x" * 101, *texts]


def found(spark, rows, columns=2):
    rows = [(*r, "b", 1) for r in rows]
    got = repeated.without_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    return {r.doc_id: ([(s.start, s.end) for s in r.spans], bytes(r.kept)) for r in got}, got


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_plain_search(spark, seed):
    rows = list(enumerate(made_up(seed), start=-3))
    got, every = found(spark, rows)
    assert got == plain(rows) and len(every) == len(rows)
    assert {r.doc_id: r.n_bytes for r in every} == {i: len((t or "").encode()) for i, t in rows}


def test_crowded_buckets_and_long_texts_in_parts(spark, monkeypatch):
    # Functions that reach the workers carry their module's values only when it travels with them.
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(repeated)
    monkeypatch.setattr(repeated, "CROWDED", 3)
    monkeypatch.setattr(repeated, "PART_BYTES", 700)
    monkeypatch.setattr(repeated, "REFINED_BYTES", 2000)
    try:
        rows = list(enumerate(made_up(3)))
        assert found(spark, rows)[0] == plain(rows)
    finally:
        cloudpickle.unregister_pickle_by_value(repeated)


def test_phrases_repeated_at_once(spark):
    draw = random.Random(6)
    phrases = ["".join(draw.choices("abcdefgh é", k=k)) for k in range(3, 73)]
    rows = [(i, phrase * (110 // len(phrase) + 2) + "!") for i, phrase in enumerate(phrases)]
    assert found(spark, rows)[0] == plain(rows)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = made_up(4)[-1] * 2
    rows = [(None, text), (None, text), (7, text), (7, text), (8, None)]
    got, every = found(spark, rows)
    assert len(every) == 5 and got[7] == ([(0, len(text.encode()))], b"") and got[8] == ([], b"")
    assert got[None] == plain(rows[:1])[None]
    assert repeated.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_refined_buckets_are_those_of_equal_strings():
    import numpy as np
    data = np.frombuffer(random.Random(5).randbytes(40) * 5, np.uint8)
    ids = repeated.refined(data, 29)
    strings = [bytes(data[i:i + 29]) for i in range(len(data) - 28)]
    assert all((ids[i] == ids[j]) == (strings[i] == strings[j]) for i in range(60) for j in range(len(strings)))
