"""Personal data in texts: base patterns, and terms that give them away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Beyond
those, a word is disclosive if the corpus shows that it points to one of the
values found: its pointwise mutual information with the value reaches a share
of all there is to know about the value. Such words are removed wherever the
value occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import scratch_path

# Matches are the leftmost, longest ones of these forms. Possessive quantifiers
# and the conditions on what precedes only keep the search linear in the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WORD = r"[\p{L}\p{N}]++"
KINDS = (*PATTERNS, "term")
SPAN = "array<struct<kind:int,start:int,end:int,value:string>>"


def luhn(digits: Column) -> Column:
    """Whether the last digit is right: from the end, every second digit counts
    twice, less 9 if that exceeds 9, and the sum is a multiple of 10."""
    def worth(i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when(i % 2 == 0, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda x, i: x + worth(i)) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        digits = F.regexp_replace(value, "[ -]", "")
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(F.regexp_replace(value, "[^0-9]", "")).between(9, 15)
    return F.lit(True)


def _spans(kind: int, matches: Column, gaps: Column, keep) -> Column:
    """Positions of matches, in code points, from the texts between them."""
    def step(x: Column, i: Column) -> Column:
        value = F.get(matches, i)
        start = x["at"] + F.length(F.get(gaps, i))
        end = start + F.length(value)
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), value.alias("value"))
        return F.struct(end.alias("at"), F.when(keep(value), F.array_append(x["spans"], span))
                        .otherwise(x["spans"]).alias("spans"))

    none = F.array().cast(SPAN)
    found = F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1),
                        F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda x: x["spans"])
    return F.when(F.size(matches) > 0, found).otherwise(none)


def find_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``: kind (index into KINDS), start, end and value of each
    match of the base patterns, by kind and start. Kinds are searched
    independently, so spans of different kinds may overlap. A null or empty
    text has none."""
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.select("*", *(F.regexp_extract_all(whole, F.lit(p), F.lit(0)).alias(f"_m_{k}")
                               for k, p in PATTERNS.items()))
    found = found.select("*", *(F.when(F.size(f"_m_{k}") > 0, F.split(whole, p, -1)).alias(f"_g_{k}")
                                for k, p in PATTERNS.items()))
    spans = F.concat(*(_spans(i, F.col(f"_m_{k}"), F.col(f"_g_{k}"), lambda v, k=k: valid(k, v))
                       for i, k in enumerate(PATTERNS)))
    return found.select(*(docs[c] for c in docs.columns if c != "spans"), spans.alias("spans"))


def text_key(text: str = "text") -> Column:
    """Rows of the same text share their result, so they share a key."""
    return F.xxhash64(text)


def distinct_words(text: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0)))


def disclosive_terms(found: DataFrame, threshold: float = 0.9, text: str = "text") -> DataFrame:
    """``key`` (of a text) and ``terms``: the words to remove from it besides its spans.

    With p = n(v) / N, a word t discloses the value v if log(q / p) >=
    threshold * log(1 / p), where q = (n(t, v) + p) / (n(t) + 1) estimates how
    often v is there if t is, and n counts the different texts of the corpus
    that hold t, v or both, wherever they stand. The added observation keeps a
    word seen once from being taken as proof in a small corpus, and lets
    values of one document count. Copies of one text prove nothing.
    """
    spark, path = found.sparkSession, scratch_path(found.sparkSession, "terms")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    keyed = found.select(text_key(text).alias("key"), text, "spans")
    copies = stored(keyed.groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1"), "copies")
    n = F.lit(float(found.count() - (copies.agg(F.sum(F.col("copies") - 1)).first()[0] or 0)))
    holders = stored(keyed.where(F.size("spans") > 0).select("key", F.array_distinct(F.transform(
        "spans", lambda s: F.struct(s["kind"].alias("kind"), s["value"].alias("value")))).alias("values"),
        distinct_words(text).alias("words")), "holders")

    # Values of the same texts are disclosed by the same words, so they count as one.
    values = holders.select("key", F.explode("values").alias("v")).select("key", "v.*").distinct()
    known = values.groupBy("kind", "value").agg(F.count("*").alias("with_value"), F.bit_xor("key").alias("entity"))
    share = F.col("with_value") / n

    def tells(together: Column) -> Column:
        return (F.col("with_value") < n) & (
            F.log((together + share) / ((F.col("with_term") + 1) * share)) >= threshold * F.log(1 / share))

    entities = values.join(known, ["kind", "value"]).select("key", "entity", "with_value").distinct()

    # Each of the copies of a text counts as its share of one.
    words = keyed.join(copies, "key", "left").select(
        (1 / F.coalesce("copies", F.lit(1))).alias("part"), F.explode(distinct_words(text)).alias("term"))
    counts = words.groupBy("term").agg(F.round(F.sum("part")).cast("long").alias("with_term"))
    # Only words rare enough to tell of a value, if they always stood with it, are paired with values.
    pairs = stored(holders.select("key", F.explode("words").alias("term")).distinct().join(counts, "term").join(
        entities, "key").where(tells(F.least("with_term", "with_value"))), "pairs")
    proven = pairs.groupBy("entity", "with_value", "term", "with_term").agg(F.count("*").alias("together")).where(
        tells(F.col("together"))).select("entity", "with_value", "term")
    return pairs.join(proven, ["entity", "with_value", "term"]).groupBy("key").agg(F.collect_set("term").alias("terms"))


def personal_data(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """Add ``spans`` to ``docs``: those of the base patterns and, as kind
    ``term``, every occurrence of a disclosive word outside of them. See
    :func:`disclosive_terms` for the options. The base patterns are searched
    once; the documents and their spans are stored in the shared folder."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "disclosive")
    find_spans(docs, text).write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")
    disclosive_terms(found, text=text, **options).write.parquet(f"{path}/terms")
    # Only texts that hold values have disclosive words. All others stay where they are.
    joined = found.where(F.size("spans") > 0).withColumn("_key", text_key(text)).join(
        spark.read.parquet(f"{path}/terms").toDF("_key", "_terms"), "_key", "left")
    joined = joined.withColumn("_w", F.when(F.col("_terms").isNotNull(), F.regexp_extract_all(
        text, F.lit(WORD), F.lit(0))).otherwise(F.array().cast("array<string>")))
    joined = joined.withColumn("_g", F.when(F.size("_w") > 0, F.split(text, WORD, -1)))
    more = _spans(len(PATTERNS), F.col("_w"), F.col("_g"), lambda v: F.array_contains("_terms", F.lower(v)))
    outside = F.filter(more, lambda s: ~F.exists("spans", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    joined = joined.select(*(c for c in docs.columns if c != "spans"), F.concat("spans", outside).alias("spans"))
    return found.where(F.size("spans") == 0).union(joined)


def redact(found: DataFrame, text: str = "text") -> DataFrame:
    """Replace each span by its kind in brackets, such as ``[EMAIL]``, and drop
    ``spans``. Overlapping spans become one, named after the first."""
    def join(x: Column, s: Column) -> Column:
        last = F.element_at(x, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"),
                          last["kind"].alias("kind"))
        return F.when((F.size(x) > 0) & (F.try_element_at(x, F.lit(-1))["end"] > s["start"]), F.array_append(
            F.slice(x, F.lit(1), F.greatest(F.size(x) - 1, F.lit(0))), longer)).otherwise(F.array_append(x, s))

    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    merged = F.aggregate(ordered, F.array().cast("array<struct<start:int,end:int,kind:int>>"), join)
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    parts = F.aggregate("_merged", state, lambda x, s: F.struct(s["end"].alias("at"), F.concat(
        x["parts"], F.array(F.substr(text, x["at"] + 1, s["start"] - x["at"]), F.get(names, s["kind"]))).alias("parts")),
        lambda x: F.concat(F.array_join(x["parts"], ""), F.substr(text, x["at"] + 1)))
    return found.withColumn("_merged", merged).withColumn(
        text, F.when(F.size("_merged") > 0, parts).otherwise(F.col(text))).drop("spans", "_merged")


def describe(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def summarize(found: DataFrame) -> DataFrame:
    """Per document: spans of each base kind, their fingerprint, and all spans."""
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}")
              for i, k in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(describe(base), 256).alias("base_sha256"),
                        describe(F.col("spans")).alias("spans"))
