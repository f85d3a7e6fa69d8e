"""Find personal data: fixed patterns first, then identifiers in the contexts that those occur in.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubledger.session import written

# Possessive repeats and the checks before the first character change no match; they keep long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9])[0-9A-Fa-f]{32,}+(?![A-Za-z0-9])",
}
BASE = ("email", "ip", "card", "phone")
#: What a text must hold for its pattern to be tried at all.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]", "secret": r"[0-9A-Fa-f]{32}"}
#: Anything that could be an identifier: at least six characters without white space or quotes, with three digits.
CANDIDATE = r"(?<![^\s\"'(=:])(?=[^\s\"']{6})(?=(?:[^\s\"'0-9]*+[0-9]){3})[^\s\"']++"
#: Characters before an identifier that are searched for its two words of context; the second, only if the first are too few.
CONTEXT = (48, 4_000)
SPANS = "array<struct<kind:string,start:int,stop:int,context:string>>"


def located(text: Column, pattern: str) -> Column:
    """All matches in order, as (start, value); positions count code points.

    What lies between the matches and the matches themselves add up to the text,
    so running sums of their lengths give the positions.
    """
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,value:string>>").alias("found"))

    def add(done: Column, part: Column) -> Column:
        at = done["at"] + part["gap"]
        return F.struct(
            (at + F.coalesce(F.length(part["value"]), F.lit(0))).alias("at"),
            F.concat(done["found"], F.array(F.struct(at.alias("start"), part["value"].alias("value")))).alias("found"))

    return F.filter(F.aggregate(parts, start, add)["found"], lambda m: m["value"].isNotNull())


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def value(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        double = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(i % 2 == 1, double).otherwise(digit)

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        def small(part: Column) -> Column:
            part = F.regexp_replace(part, "^0+(?=[0-9])", "")
            return F.when(F.length(part) <= 3, part.cast("int") <= 255).otherwise(False)

        return F.forall(F.split(value, r"\."), small)
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans(text: Column, kind: str, pattern: str, needs: str, check: bool = True) -> Column:
    """Valid matches of one kind with the two whole words before each, in lower case."""
    def words_within(m: Column, size: int) -> Column:
        before = F.substring(text, F.greatest(m["start"] - size + 1, F.lit(1)), F.least(m["start"], F.lit(size)))
        # The white space shows that the first word is whole; a text's own start counts as such.
        before = F.when(m["start"] <= size, F.concat(F.lit(" "), before)).otherwise(before)
        return F.regexp_extract(before, r"\s(\S++\s++\S+)[\s\"'(]*$", 1)

    def span(m: Column) -> Column:
        near, far = (words_within(m, size) for size in CONTEXT)
        return F.struct(
            F.lit(kind).alias("kind"), m["start"].cast("int").alias("start"),
            (m["start"] + F.length(m["value"])).cast("int").alias("stop"),
            F.lower(F.when((near == "") & (m["start"] > CONTEXT[0]), far).otherwise(near)).alias("context"))

    found = located(text, pattern)
    if check:
        found = F.filter(found, lambda m: valid(kind, m["value"]))
    return F.when(F.regexp_like(text, F.lit(needs)), F.transform(found, span)).otherwise(F.array()).cast(SPANS)


def reliable_contexts(seen: DataFrame, support: int = 5, confidence: float = 0.8) -> DataFrame:
    """(context, kind): contexts that nearly always stand before identifiers of one kind.

    ``seen`` holds (context, value, kind), kind NULL for what is not yet known. A
    context trusts a kind as far as the values after it do on average; known values,
    the seeds, have full trust. Contexts with ``support`` distinct values of enough
    ``confidence``, and as much trust themselves, are reliable. They pass their trust
    on to the unknown values after them, which can make further contexts reliable,
    until no context is added. Other contexts pass nothing on, so none is trusted for values
    that only it vouches for. A value after reliable contexts of two kinds stays unknown.
    """
    edges = written(seen.where("context <> ''").groupBy("context", "value").agg(F.max("kind").alias("seed")), "contexts")
    seeds = edges.where("seed IS NOT NULL").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("trust")).distinct()
    totals = edges.groupBy("context").agg(F.count(F.lit(1)).alias("n"))
    values = seeds
    reliable = edges.sparkSession.createDataFrame([], "context string, kind string, trust double")
    while True:
        added = written(
            edges.join(values, "value").groupBy("context", "kind").agg(
                F.sum("trust").alias("trust"), F.count_if(F.col("trust") >= confidence).alias("sure"))
            .where(F.col("sure") >= support).join(totals, "context")
            .select("context", "kind", F.round(F.col("trust") / F.col("n"), 9).alias("trust")).where(F.col("trust") >= confidence)
            .join(reliable, "context", "left_anti"), "contexts")
        if added.isEmpty():
            break
        reliable = written(reliable.union(added), "contexts")
        found = edges.where("seed IS NULL").join(reliable, "context").groupBy("value").agg(
            F.min("kind").alias("kind"), F.max("kind").alias("other"), F.avg("trust").alias("trust"))
        found = found.where("kind = other").select("value", "kind", "trust")
        values = seeds.union(found.join(seeds, "value", "left_anti"))
    return reliable.select("context", "kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans) of every row of ``docs``; both are arrays of (kind, start, stop) in order.

    ``base`` holds e-mail and IP addresses, card and phone numbers by fixed patterns.
    ``spans`` adds long hexadecimal secrets, and identifiers found by their context:
    the two words before known entities are scored over the whole corpus, and after
    the reliable ones any identifier-like word is taken for the same kind, unless
    it overlaps a known entity. Words of thousands of characters give no context. Positions count code points, ends are exclusive.

    A NULL or empty text has no spans. Rows are independent but for the scores:
    repeated rows give repeated results, whatever their ids.
    """
    text = F.col("text")
    known = F.concat(*[_spans(text, kind, PATTERNS[kind], NEEDS[kind]) for kind in PATTERNS])
    others = _spans(text, "", CANDIDATE, "[0-9]", check=False)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", known.alias("known"), others.alias("others"))

    def free(span: Column) -> Column:
        return ~F.exists("known", lambda k: (k["start"] < span["stop"]) & (span["start"] < k["stop"]))

    def with_value(spans: str) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"), s["context"].alias("context"),
            F.xxhash64(F.substring(text, s["start"] + 1, s["stop"] - s["start"])).alias("value")))

    rows = written(rows.withColumn("others", F.filter("others", free)).select(
        "doc_id", F.xxhash64("text").alias("text_key"), with_value("known").alias("known"),
        with_value("others").alias("others")), "personal-data")
    seen = rows.where("size(known) + size(others) > 0").select(F.explode(F.concat("known", "others")).alias("s")).select(
        "s.context", "s.value", F.nullif("s.kind", F.lit("")).alias("kind"))
    contexts = written(reliable_contexts(seen), "personal-data")
    added = (
        rows.where("size(others) > 0").select("doc_id", "text_key", F.explode("others").alias("s"))
        .select("doc_id", "text_key", "s.context", "s.start", "s.stop").join(contexts, "context")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("kind", "start", "stop")).alias("added"))
        .withColumnsRenamed({"doc_id": "id", "text_key": "key"})
    )
    ranks = F.create_map(*[F.lit(x) for pair in ((k, i) for i, k in enumerate(PATTERNS)) for x in pair])

    def ordered(spans: Column) -> Column:
        by_rank = F.array_sort(F.transform(spans, lambda s: F.struct(
            ranks[s["kind"]].alias("rank"), s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
        return F.transform(by_rank, lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))

    plain = F.transform("known", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))
    none = F.array().cast("array<struct<kind:string,start:int,stop:int>>")
    return rows.join(added, rows["doc_id"].eqNullSafe(added["id"]) & (rows["text_key"] == added["key"]), "left").select(
        "doc_id", ordered(F.filter(plain, lambda s: s["kind"] != "secret")).alias("base"),
        ordered(F.concat(plain, F.coalesce("added", none))).alias("spans"))
