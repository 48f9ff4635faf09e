"""Personal data: candidate spans, boosted trees over them, and calibrated thresholds.

Strict formats (e-mail, IP address, payment card, international phone number) are
always personal data. Wider generators also propose what people write otherwise: "name
(at) host (dot) com", national phone numbers, shorter card numbers. Gradient-boosted
trees weigh the format and the words before a candidate. They learn from made-up
examples of each format; a threshold per kind is set on examples kept apart. The fitted
trees become a SQL expression, so all scanning and scoring stays inside Spark.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.tables import documents, whole_text

KINDS = ("email", "ip", "card", "phone")
# Strict formats. Possessive repeats and the checks before a match keep the time in
# proportion to the text; they don't change what matches.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Wider formats, which need a judgement.
WIDE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}"
             r"(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{1,63})*+",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"(?<![0-9.(-])(?<![0-9] )\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14}+(?![ .-]?[0-9])",
}
WIDE_NEEDS = {"email": r"@|[(\[]at[)\]]", "card": "[0-9]{2}", "phone": "[0-9]{2}"}
CUES = {"email": "mail|contact|write", "card": "card|visa|credit|karte|carte|tarjeta",
        "phone": "tel|phone|call|mobile|fax|whatsapp|contact"}
CUE_CHARS = 24
RUN = 256

# Made-up training examples: # stands for a random digit. Text before the bar is context.
PERSONAL = {
    "email": ("mail |anna.##@host.org", "|joe## (at) host (dot) com", "write to |m.ray [at] post [dot] net",
              "contact |info##@mail#.example.com", "|lee.## @ host.org", "mail |kim (at) host.org"),
    "card": ("card |#### ###### #####", "visa |####-####-####-####", "credit card |################",
             "karte |#### #### #### ####", "card no |###############"),
    "phone": ("tel |(###) ###-####", "call |###-###-####", "phone |### ### ####", "|(###) ###-####",
              "fax |0## ### ## ##", "mobile |0###-#######", "contact |(0##) #### ####"),
}
HARMLESS = {
    "email": ("meet |us @ noon", "|@ #", "price |# @ ##", "seen |at## @ ##", "|x@y", "|a @ b"),
    "card": ("order |################", "isbn |978-#-##-######-#", "id |##############", "sum |### ### ### ### ###",
             "|#############", "serial |#### #### #### ####", "|#### #### #### ####", "|################"),
    "phone": ("on |####-##-##", "|##.##.####", "from |####-####", "people |### ### ###", "order |##########",
              "version |#.##.####", "|#######", "isbn |#-###-#####-#", "sum |## ### ###", "|####-##-## ##", "|### ### ###"),
}
EXAMPLES = 6_000
PRECISION = 0.98


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, x: total + x)


def _with_spans(rows: DataFrame, name: str, pattern: str, needs: str) -> DataFrame:
    """Add column ``name``: the leftmost matches in ``text`` that don't overlap, as an array
    of (start, end, value). Texts between matches alternate with the matches, so that the
    lengths of both give the positions. Sums over runs of RUN matches keep the adding short
    where a text has very many."""
    def step(gap: Column, i: Column) -> Column:
        return F.length(gap) + F.when(i > 0, F.length(F.get("_values", i - 1))).otherwise(0)

    def placed(value: Column, i: Column) -> Column:
        run = F.floor(i / RUN).cast("int")
        start = _sum(F.slice("_runs", F.lit(1), run)) + _sum(F.slice("_steps", run * RUN + 1, i % RUN + 1))
        return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"))

    runs = F.sequence(F.lit(0), F.floor(F.size("_steps") / RUN).cast("int"))
    return (rows.withColumn("_values", F.when(F.col("text").rlike(needs),
                                              F.regexp_extract_all("text", F.lit(pattern), F.lit(0))))
            .withColumn("_steps", F.when(F.size("_values") > 0, F.transform(F.split("text", pattern, -1), step)))
            .withColumn("_runs", F.when(F.size("_steps") > 1, F.transform(
                runs, lambda r: _sum(F.slice("_steps", r * RUN + 1, F.lit(RUN))))))
            .withColumn(name, F.when(F.size("_steps") > 1, F.transform("_values", placed))
                        .otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>")))
            .drop("_values", "_steps", "_runs"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    """What a strict match must fulfil beyond its pattern."""
    return {"email": F.lit(True), "ip": value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
            "card": F.call_function("luhn_check", _digits(value)),
            "phone": F.length(_digits(value)).between(8, 15)}[kind]


def features(kind: str, value: Column, before: Column) -> list[Column]:
    """Numbers that describe a candidate's format and the words before it."""
    digits, flag = _digits(value), lambda test: test.cast("double")
    return [F.lit(float(KINDS.index(kind))), F.length(digits).cast("double"), F.length(value).cast("double"),
            F.length(F.regexp_replace(value, "[^ ().-]", "")).cast("double"), flag(value.contains("(")),
            flag(value.rlike(r"^\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}$")), flag(value.startswith("0")),
            flag(value.rlike(r"[A-Za-z]{2,}\W{0,2}$")), flag(value.rlike(r"\.|dot")), flag(value.contains("@")),
            flag(F.lower(before).rlike(CUES[kind])), flag(F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))]


def _examples(spark: SparkSession, rows: int) -> DataFrame:
    """Made-up candidates with their features, label and kind."""
    templates = [(kind, text, label) for label, by_kind in ((1.0, PERSONAL), (0.0, HARMLESS))
                 for kind in by_kind for text in by_kind[kind]]
    listed = F.array(*(F.struct(F.lit(k).alias("kind"), F.lit(t).alias("text"), F.lit(y).alias("label"))
                       for k, t, y in templates))
    drawn = spark.range(0, rows, 1, 2).select("id", F.element_at(listed, (F.col("id") % len(templates) + 1).cast("int")).alias("t"))
    filled = F.array_join(F.transform(F.split("t.text", ""), lambda c, i: F.when(
        c == "#", F.pmod(F.xxhash64("id", i), F.lit(10)).cast("string")).otherwise(c)), "")
    parts = F.split(filled, r"\|")
    drawn = drawn.select("id", "t.kind", "t.label", parts[0].alias("before"), parts[1].alias("value"))
    by_kind = [drawn.filter(F.col("kind") == k).select("id", "kind", "label", *(
        f.alias(f"f{i}") for i, f in enumerate(features(k, F.col("value"), F.col("before"))))) for k in PERSONAL]
    return reduce(DataFrame.unionByName, by_kind)


def trees_as_sql(model: GBTClassificationModel, inputs: list[str]) -> str:
    """The margin of boosted trees as a SQL expression over the named inputs."""
    lines = iter(line.strip() for line in model.toDebugString.splitlines()
                 if re.match(r"\s*(If|Else|Predict)", line))

    def tree() -> str:
        line = next(lines)
        if line.startswith("Predict"):
            return f"{float(line.split(':')[1])}D"
        feature, bound = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = tree()
        next(lines)  # the matching Else
        return f"if({inputs[int(feature)]} <= {float(bound)}D, {low}, {tree()})"

    return " + ".join(f"{weight}D * {tree()}" for weight in model.treeWeights)


def learn(spark: SparkSession, examples: int = EXAMPLES) -> tuple[str, dict[str, float]]:
    """The trees' SQL over ``f.f0, f.f1, ...`` and, by kind, the lowest margin whose
    precision on examples kept apart is at least PRECISION."""
    rows = _examples(spark, examples)
    names = [c for c in rows.columns if c.startswith("f")]
    prepared = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    model = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.4, seed=7, checkpointInterval=-1).fit(
        prepared.filter("pmod(xxhash64(id), 3) > 0"))
    apart = rows.filter("pmod(xxhash64(id), 3) = 0").withColumn("margin", F.round(F.expr(trees_as_sql(model, names)), 3))
    steps = apart.groupBy("kind", "margin").agg(F.sum("label").alias("right"), F.count("*").alias("all")).collect()
    limits = {}
    for kind in PERSONAL:
        right = every = 0
        limits[kind] = float("inf")
        for step in sorted((s for s in steps if s.kind == kind), key=lambda s: -s.margin):
            right, every = right + step.right, every + step["all"]
            if right >= PRECISION * every:
                limits[kind] = step.margin - 0.0005
    return trees_as_sql(model, [f"f.{n}" for n in names]), limits


def _overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def private_data(docs: DataFrame, model: tuple[str, dict[str, float]] | None = None) -> DataFrame:
    """``doc_id, base, spans``: arrays of (kind, start, end), where kind is the index in
    KINDS and positions count code points, the end excluded.

    ``base`` holds the strict formats; ``spans`` holds them and the accepted candidates,
    of which those that overlap a strict span or a better candidate are left out. Null
    and empty texts have none. Repeated rows are treated alike, other columns are left
    out, an empty table gives an empty result.
    """
    margin, limits = model or learn(docs.sparkSession)
    rows = docs.select("doc_id", whole_text().alias("text"))
    for kind in KINDS:
        rows = _with_spans(rows, f"strict_{kind}", STRICT[kind], NEEDS[kind])
    for kind in WIDE:
        rows = _with_spans(rows, f"wide_{kind}", WIDE[kind], WIDE_NEEDS[kind])

    def strict(kind: str) -> Column:
        return F.transform(F.filter(f"strict_{kind}", lambda s: _valid(kind, s["value"])), lambda s: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    def judged(kind: str) -> Column:
        def one(span: Column) -> Column:
            start = F.greatest(span["start"] - CUE_CHARS, F.lit(0))
            before = F.substring(F.col("text"), start + 1, span["start"] - start)
            values = F.struct(*(f.alias(f"f{i}") for i, f in enumerate(features(kind, span["value"], before))))
            return F.struct(F.lit(KINDS.index(kind)).alias("kind"), span["start"].alias("start"),
                            span["end"].alias("end"), values.alias("f"))
        return F.transform(f"wide_{kind}", one)

    scored = F.expr(f"transform(candidates, c -> transform(array(c.f), f -> named_struct('kind', c.kind, "
                    f"'start', c.start, 'end', c.end, 'margin', {margin}))[0])")
    allowed = lambda c: reduce(lambda rest, k: F.when(c["kind"] == KINDS.index(k), c["margin"] >= limits[k]).otherwise(rest),
                               WIDE, F.lit(False))
    rows = (rows.select("doc_id", F.concat(*map(strict, KINDS)).alias("base"), F.concat(*map(judged, WIDE)).alias("candidates"))
            .withColumn("candidates", F.filter("candidates", lambda c: ~F.exists("base", lambda b: _overlaps(b, c))))
            .withColumn("candidates", F.when(F.size("candidates") > 0, F.filter(scored, allowed))))
    better = lambda a, b: F.struct(a["margin"], -a["start"], -a["kind"]) > F.struct(b["margin"], -b["start"], -b["kind"])
    added = F.transform(F.filter("candidates", lambda c: ~F.exists("candidates", lambda d: _overlaps(c, d) & better(d, c))),
                        lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return rows.select("doc_id", "base", F.when(F.size("candidates") > 0, F.array_sort(F.concat("base", added)))
                       .otherwise(F.col("base")).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; spans in ``private_data``'s form."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    name = lambda kind: F.element_at(F.array(*map(F.lit, KINDS)), kind + 1)
    step = lambda a, s: F.struct(s["end"].alias("at"), F.concat(
        a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit("["), name(s["kind"]), F.lit("]")).alias("out"))
    return F.aggregate(ordered, begin, step, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))


def private_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: strict spans by kind and their digest, and all spans."""
    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")

    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return private_data(documents(spark, root)).select(
        "doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
