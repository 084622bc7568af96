"""Find personal data: fixed forms first, then identifiers that stand in the same contexts.

Everything is a column expression or a grouped join. Mail and network addresses,
card and phone numbers with a fixed form are the seeds. The words around them
become patterns; patterns that mostly surround known identifiers find new ones,
and these in turn support further patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.llm.columns import free_name
from ringside.session import shared_dir

KINDS = ("email", "ip", "card", "phone")
MAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NETWORK = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
JOINED = "\ue000"  # a private-use character for a separator between two digits
CARD = f"[0-9][0-9{JOINED}]+"
TOKEN = r"""(?<![^\s"'<>(),;|=])[^\s"'<>(),;|=0-9]*+[0-9][^\s"'<>(),;|=]*+"""

ROUNDS, MIN_SEEDS, CONFIDENCE = 3, 3, 0.8


def _spans(text: Column, pattern: str) -> Column:
    """Start, end (exclusive) and value of every match, in code points."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    span = "array<struct<start:int,end:int,value:string>>"
    state = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))

    def place(s: Column, pair: Column) -> Column:
        start = s["at"] + F.length(pair["between"])
        end = (start + F.length(pair["value"])).cast("int")
        return F.struct(end.alias("at"), F.array_append(s["spans"], F.struct(
            start.cast("int").alias("start"), end.alias("end"), pair["value"].alias("value"))).cast(span).alias("spans"))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("between"), found.alias("value"))
    return F.aggregate(pairs, state, place, lambda s: s["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """The check sum of card numbers: every second digit from the right counts double."""
    def worth(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) + 1 - i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + worth(i)) % 10 == 0


def _is_address(value: Column) -> Column:
    """Every part is at most 255, whatever zeros precede it."""
    return F.forall(F.split(value, r"\."), lambda p: p.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def fixed_forms(text: Column) -> Column:
    """All spans of a fixed form: an array of kind (place in ``KINDS``), start, end and value.

    Of each kind the leftmost matches that do not overlap are taken; a match
    that then fails its check is dropped. Patterns begin only where a run of
    their characters begins, so a long run is read once.
    """
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    joined = F.regexp_replace(F.translate(text, JOINED, "\ue001"), r"(?<=[0-9])[\x20-](?=[0-9])", JOINED)
    found = {
        "email": F.when(text.contains("@"), _spans(text, MAIL)).otherwise(none),
        "ip": F.when(text.rlike(r"[0-9]\.[0-9]"), F.filter(_spans(text, NETWORK), lambda s: _is_address(s["value"]))
                     ).otherwise(none),
        "card": F.when(text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}"), F.filter(
            _spans(joined, CARD), lambda s: F.length(_digits(s["value"])).between(12, 19)
            & _passes_luhn(_digits(s["value"])))).otherwise(none),
        "phone": F.when(text.contains("+"), F.filter(
            _spans(text, PHONE), lambda s: F.length(_digits(s["value"])).between(9, 15))).otherwise(none),
    }

    def named(kind: int) -> Column:
        return F.transform(found[KINDS[kind]], lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return F.concat(*map(named, range(len(KINDS))))


def _mentions(text: Column, base: Column) -> Column:
    """Spans of a fixed form and other tokens with a digit, with the words around them that may become patterns."""
    whole = F.transform(base, lambda b: F.struct(
        b["start"].alias("start"), b["end"].alias("end"),
        F.substring(text, b["start"] + 1, b["end"] - b["start"]).alias("value"), b["kind"].alias("kind")))
    tokens = F.transform(
        F.filter(_spans(text, TOKEN), lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"]))),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
                           F.lit(None).cast("int").alias("kind")))

    def around(s: Column) -> Column:
        before = F.regexp_extract(F.lower(F.substring(text, F.greatest(s["start"] - 59, F.lit(1)), F.least(s["start"], F.lit(60)))),
                                  r"(\S+)\s+(\S+)\s*\S?$", 0)
        after = F.regexp_extract(F.lower(F.substring(text, s["end"] + 1, F.lit(40))), r"^\S?\s*(\S+)", 0)
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), s["kind"].alias("kind"), F.array(
            F.concat(F.lit("before "), F.trim(before)), F.concat(F.lit("after "), F.trim(after)),
            F.concat(F.lit("near "), F.regexp_extract(before, r"(\S+)\s*\S?$", 0), F.lit(" "), F.trim(after))).alias("patterns"))

    return F.when((F.size(base) > 0) | text.rlike("[0-9]"), F.transform(F.concat(whole, tokens), around))


def find_identifiers(docs: DataFrame, rounds: int = ROUNDS, min_seeds: int = MIN_SEEDS,
                     confidence: float = CONFIDENCE) -> DataFrame:
    """One row per input row: doc_id, digest (hash of the text), base and found spans.

    ``base`` holds the spans of a fixed form and ``found`` those that contexts
    add, both as arrays of kind, start and end. In each round a pattern's trust
    for a kind is the share of the distinct values in it that are known to be of
    that kind; it needs ``min_seeds`` of them and ``confidence``. A context
    counts with its best pattern, since all come from the same words. A value's
    score is the mean over all its contexts, those without trust included; it
    becomes known at ``confidence``. Only its mentions in trusted contexts are
    found. Null and empty texts have no spans.

    Only fixed forms, tokens with digits and their contexts are shuffled, and values are
    counted before patterns meet them, so frequent words cost a count each.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    read = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.xxhash64(text).alias("digest"), text.alias("text"), fixed_forms(text).alias("base")).select(
        "row", "doc_id", "digest", "base", _mentions(F.col("text"), F.col("base")).alias("mentions")).checkpoint()
    mention = read.select("row", F.explode("mentions").alias("m")).select(
        "row", "m.*", F.xxhash64("m.value", "m.patterns").alias("context"))
    graph = mention.select("context", "value", F.explode("patterns").alias("pattern")).distinct().checkpoint()
    pairs = graph.select("value", "pattern").distinct()
    sizes = pairs.groupBy("pattern").agg(F.count("*").alias("values"))
    contexts = graph.select("value", "context").distinct().groupBy("value").agg(F.count("*").alias("contexts"))
    known = mention.where("kind is not null").select("value", "kind").distinct().withColumn("score", F.lit(1.0))
    trusted = graph.select("context", "value", F.lit(0).alias("kind"), F.lit(0.0).alias("trust")).limit(0)
    for _ in range(rounds):
        patterns = pairs.join(known, "value").groupBy("pattern", "kind").agg(
            F.sum("score").alias("sure"), F.count("*").alias("seeds")).where(F.col("seeds") >= min_seeds).join(
            sizes, "pattern").select("pattern", "kind", (F.col("sure") / F.col("values")).alias("trust")).where(
            F.col("trust") >= confidence)
        trusted = graph.join(patterns, "pattern").groupBy("context", "value", "kind").agg(
            F.max("trust").alias("trust")).checkpoint()
        scored = trusted.groupBy("value", "kind").agg(F.sum("trust").alias("sum")).join(contexts, "value").select(
            "value", "kind", (F.col("sum") / F.col("contexts")).alias("score")).where(F.col("score") >= confidence)
        known = known.union(scored).groupBy("value", "kind").agg(F.max("score").alias("score")).checkpoint()
    best = trusted.join(known, ["value", "kind"]).groupBy("context").agg(
        F.max(F.struct("score", (-F.col("kind")).alias("k"))).alias("b")).select(
        "context", (-F.col("b.k")).alias("found_kind"))
    found = mention.where("kind is null").join(best, "context").groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct(F.col("found_kind").alias("kind"), "start", "end"))).alias("found"))
    return read.select("row", "doc_id", "digest", "base").join(found, "row", "left").select(
        "doc_id", "digest", "base", F.coalesce("found", F.array().cast("array<struct<kind:int,start:int,end:int>>")).alias("found"))


def _by_place(spans: Column) -> Column:
    return F.sort_array(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))


def spans_as_text(spans: Column) -> Column:
    """``kind:start:end`` by start, then kind, with commas between."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(_by_place(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def identifier_report(docs: DataFrame) -> DataFrame:
    """Counts and a digest of the fixed forms of each document, and all its spans as text."""
    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    counts = map(count, range(len(KINDS)))
    return find_identifiers(docs).select(
        "doc_id", *counts, F.sha2(spans_as_text(F.col("base")), 256).alias("base_sha256"),
        spans_as_text(F.concat("base", "found")).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """The same rows and columns with every identifier in ``text`` replaced by its kind in brackets.

    Of overlapping identifiers the first one names the replacement of both. Rows without any stay as they are.
    Further columns may have any names.
    """
    found_id, digest, found = (free_name(docs, c) for c in ("found_id", "found_digest", "found_spans"))
    spans = find_identifiers(docs).where(F.size("base") + F.size("found") > 0).groupBy("doc_id", "digest").agg(
        F.first(_by_place(F.concat("base", "found"))).alias(found)).select(
        F.col("doc_id").alias(found_id), F.col("digest").alias(digest), found)
    text, names = F.col("text"), F.array(*[F.lit(f"[{k}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("said"))

    def replace(s: Column, x: Column) -> Column:
        kept = F.substring(text, s["at"] + 1, x["start"] - s["at"])
        return F.when(x["start"] >= s["at"], F.struct(x["end"].alias("at"), F.concat(
            s["said"], kept, F.get(names, x["kind"])).alias("said"))).otherwise(
            F.struct(F.greatest(s["at"], x["end"]).alias("at"), s["said"].alias("said")))

    clean = F.aggregate(found, start, replace, lambda s: F.concat(
        s["said"], F.substring(text, s["at"] + 1, F.length(text))))
    joined = docs.join(spans, F.col("doc_id").cast("long").eqNullSafe(F.col(found_id))
                       & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col(digest)), "left")
    return joined.select(*[
        F.when(F.col(found).isNotNull(), clean).otherwise(text).alias("text") if c == "text" else F.col(f"`{c}`")
        for c in docs.columns])
