"""From raw documents to token ids: the steps that prepare a training corpus.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's ``docs``. ``root`` holds the tables that the
stages learn from. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm import byte_pairs, exact_copies, mixing, near_copies, toxicity
from stridekit.llm.tables import documents, id_remainder, stored, whole_text


def _text_key() -> Column:
    return F.xxhash64(whole_text())


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc_id, text, text_key, row``: the key tells apart documents that share an id; ``row``
    holds all columns, so their names can't clash with an operator's."""
    return docs.select("doc_id", "text", _text_key().alias("text_key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))


def _named(keyed: DataFrame, others: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of documents to ``others`` (doc_id, text_key)."""
    others = others.select(F.col("doc_id").alias("other_id"), F.col("text_key").alias("other_key")).distinct()
    return keyed.join(others, F.col("doc_id").eqNullSafe(F.col("other_id")) & (F.col("text_key") == F.col("other_key")), how)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that aren't predicted toxic, by a lexicon learned from three quarters of the labels.

    Null and empty texts are scored like any other and stay, as do repeated rows of clean
    texts. All columns stay as they are, whatever their names; an empty table stays empty.
    """
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(id_remainder("doc_id", 4) != 2)
    scored = toxicity.toxicity(_keyed(docs), toxicity.learn(docs, labels))
    return scored.filter(F.col("toxicity") < toxicity.THRESHOLD).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of equal texts, the document with the largest id, once; a null id is the smallest.

    Null and empty texts are equal. All columns stay as they are, whatever their names; an
    empty table stays empty.
    """
    keyed = _keyed(docs)
    found = exact_copies.exact_copies(keyed, carry=("text_key",))
    rows = found.groupBy("doc_id", "text_key").agg(F.max("kept").alias("kept"), F.count("*").alias("times"))
    # Few rows repeat both id and text: only their texts are moved to find one of each.
    repeated = stored(rows.filter("kept and times > 1").select("doc_id", "text_key"), "repeated-rows")
    once = _named(keyed, repeated, "left_semi").dropDuplicates(["doc_id", "text_key"])
    return _named(keyed, rows.filter("not kept or times > 1"), "left_anti").unionByName(once).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of linked fingerprints, the document with the smallest id; of several
    texts with that id, one. Expects that no row repeats both id and text.

    A null id counts as the largest; null and blank texts have one fingerprint. All columns
    stay as they are, whatever their names; an empty table stays empty.
    """
    keyed = _keyed(docs)
    found = near_copies.near_copies(keyed, carry=("text_key",))
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key"))
    kept = found.groupBy("root").agg(least.alias("least")).select("least.doc_id", "least.text_key")
    return _named(keyed, _named(found.select("doc_id", "text_key"), kept, "left_anti"), "left_anti").select("row.*")


def mix_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document at least once, those of rare languages as often as the target shares ask.

    Null and empty texts belong to all languages alike; rows without a known language are
    mixed by their text. All columns stay as they are; an empty table stays empty.
    """
    return mixing.repeated_to_mix(docs, docs.select("doc_id", "text", F.col("lang").alias("domain")), mixing.TARGETS)


def to_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and the digest of the bytes that they decode to.

    Null and empty texts have no tokens. Repeated rows are encoded alike, columns other than
    the id are left out, an empty table gives an empty result.
    """
    return byte_pairs.round_trip(docs, byte_pairs.read_ranks()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_languages),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's written result."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
