"""Find and remove personal data, and the terms that would still give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Corpus
co-occurrence then tells how much of an entity's information content a term in the same texts
carries: the pointwise mutual information of both, as a share of the entity's own
information. A term over the lower threshold is generalised, one over the upper removed.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.common import stored

KINDS = ("email", "ip", "card", "phone")
#: A match starts where its run of characters starts or the last match ended, so no run is tried
#: from each of its positions; possessive repeats keep the stack flat on very long runs.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for the pattern to match at all.
HINTS = {"email": r"@[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
SPAN = "array<struct<start:int,place:int,end:int,kind:string,value:string>>"
#: An entity and a term must meet in this many different texts.
SUPPORT = 3
GENERALISE, REMOVE = 0.8, 0.95


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    """The checks that a pattern can't make."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(r"^(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str | Column, kind: str, place: int) -> Column:
    """Spans of all matches: the texts between them give the positions."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    pairs = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
                       lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(kind).alias("kind"), pair["value"].alias("value"))
        return F.when(pair["value"].isNull(), done).otherwise(
            F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")).cast(f"struct<at:int,spans:{SPAN}>")
    return F.aggregate(pairs, start, step)["spans"]


def base_spans(text: Column) -> Column:
    """Personal data in a text: spans in code points (end exclusive), by start and then kind."""
    found = [F.when(text.rlike(HINTS[kind]), F.filter(_matches(text, PATTERNS[kind], kind, place), lambda s: _valid(kind, s["value"])))
             .otherwise(F.array().cast(SPAN)) for place, kind in enumerate(KINDS)]
    return F.array_sort(F.concat(*found))


def span_text(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def revealing_terms(found: DataFrame) -> DataFrame:
    """Terms that give an entity away, per document: doc_id, removed and generalised (arrays of words).

    ``found`` has doc_id, text and base. An entity and a term meet when both are anywhere in a
    text, the term outside all spans of ``base``. All counts are of distinct texts, so copies
    change none of them.
    """
    found = found.filter(F.col("text").isNotNull()).withColumn("digest", F.unhex(F.md5("text")))
    words = F.array_distinct(F.regexp_extract_all(F.lower(redact(F.col("text"), F.col("base"), lambda s: F.lit(" "))), F.lit(r"\p{L}{3,}"), F.lit(0)))
    nothing = found.sparkSession.createDataFrame([], "doc_id long, removed array<string>, generalised array<string>")
    total = F.lit(float(found.select("digest").distinct().count()))

    def share(both: Column, documents: Column) -> Column:
        # An entity in every text carries no information, so it has no share (null).
        return F.try_divide(F.log2(both * total / (F.col("seen") * documents)), F.log2(total / F.col("seen")))

    texts = stored(found.filter(F.size("base") > 0).select(
        "digest", F.array_distinct(F.transform("base", lambda s: F.lower(s["value"]))).alias("entities"), words.alias("terms"))
        .dropDuplicates(["digest"]), "texts-with-entities")
    entities = texts.select("digest", F.explode("entities").alias("entity"))
    often = stored(entities.groupBy("entity").agg(F.count("*").alias("seen")).filter(F.col("seen") >= SUPPORT), "entities")
    most = often.agg(F.max("seen")).first()[0]
    if most is None:
        return nothing
    # A term is in at least the texts that have it together with any entity, and meets an entity in
    # no more texts than either is in. Both bound its share from above, so common words needn't be
    # paired with entities or counted in all texts.
    possible = share(F.least("seen", "least"), F.col("least")) >= GENERALISE
    terms = texts.select("digest", F.explode("terms").alias("term"))
    rare = (terms.groupBy("term").agg(F.count("*").alias("least")).filter(F.col("least") >= SUPPORT)
            .withColumn("seen", F.lit(most)).filter(possible | (F.col("seen") == total)).drop("seen"))
    together = stored(entities.join(often, "entity").join(terms.join(rare, "term"), "digest").filter(possible)
                      .groupBy("entity", "term", "seen", "least").agg(F.count("*").alias("both"))
                      .filter((F.col("both") >= SUPPORT) & (share(F.col("both"), F.col("least")) >= GENERALISE)), "terms-with-entities")
    if together.isEmpty():
        return nothing
    held = stored(found.select("doc_id", "digest", F.explode(words).alias("term"))
                  .join(together.select("term").distinct(), "term", "left_semi"), "terms-in-documents")
    documents = held.select("digest", "term").distinct().groupBy("term").agg(F.count("*").alias("documents"))
    shares = stored(together.join(documents, "term").groupBy("term").agg(F.max(share(F.col("both"), F.col("documents"))).alias("share"))
                    .filter(F.col("share") >= GENERALISE), "revealing-terms")
    return held.join(shares, "term").groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("share") >= REMOVE, F.col("term")))).alias("removed"),
        F.array_sort(F.collect_set(F.when(F.col("share") < REMOVE, F.col("term")))).alias("generalised"))


def _label(s: Column) -> Column:
    return F.when(s["kind"] == "removed", F.lit("")).otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))


def redact(text: Column, spans: Column, mark: Callable[[Column], Column] = _label) -> Column:
    """The text with each span replaced by its mark: its kind in brackets, or nothing for removed terms."""
    def step(done: Column, s: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        parts = F.when(s["start"] < done["at"], done["parts"]).otherwise(F.concat(done["parts"], F.array(kept, mark(s))))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), parts.alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    walked = F.aggregate(spans, start, step, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(walked)


def sanitise(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return the frame's rows as a struct, row, with base, spans and clean_text.

    ``base`` holds the spans found by pattern, ``spans`` also those of revealing terms that
    overlap none of them, and ``clean_text`` the text with all of them replaced. Offsets count
    code points. A null text has no spans and stays null. Rows with a null id are searched for
    patterns only. Repeated rows are all returned; an empty table gives an empty result.
    """
    found = df.select(F.struct(*[df[c] for c in df.columns]).alias("row"), df[id_col].alias("doc_id"), df[text_col].alias("text"))
    found = found.withColumn("base", F.coalesce(base_spans(F.col("text")), F.array().cast(SPAN)))
    terms = revealing_terms(found.select("doc_id", "text", "base"))
    joined = found.join(terms.withColumnRenamed("doc_id", "term doc_id"), F.col("doc_id") == F.col("term doc_id"), "left")

    def more(words: str, kind: str, place: int) -> Column:
        pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(words, "|"), F.lit(r")(?!\p{L})"))
        spans = F.filter(_matches(F.col("text"), pattern, kind, place),
                         lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
        return F.when(F.size(words) > 0, spans).otherwise(F.array().cast(SPAN))

    spans = F.array_sort(reduce(F.concat, [F.col("base"), more("removed", "removed", len(KINDS)), more("generalised", "term", len(KINDS) + 1)]))
    return (joined.withColumn("spans", spans).withColumn("clean_text", redact(F.col("text"), F.col("spans")))
            .select("row", "doc_id", "base", "spans", "clean_text"))
