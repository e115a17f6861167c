"""Find and mask personal data in documents.

Well-formed emails, IP addresses, card numbers and phone numbers are found by
pattern. They then serve as seeds of a bootstrapped extraction: the words
before a seed become lexical patterns, patterns and identifier-like tokens
form a graph that is scored in rounds until nothing new is found, and what
trusted patterns point to is added as findings of the pattern's kind. Dates,
times, amounts and ranges of years are seeds of the opposite: they are never
found, and speak against the patterns before them.

Everything is built-in column functions; offsets count code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.tables import saved, table

KINDS = ("email", "ip", "card", "phone")
_LOCAL = r"[A-Za-z0-9._%+-]"
#: Each finds what its plain form would. Possessive repeats, and starts only where a run of characters starts, keep long texts linear.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Kinds of candidates, by what they may be: anything, an email only, all but an email, or nothing personal.
ANY, EMAIL_LIKE, NUMBER_LIKE, IMPERSONAL = -1, -2, -3, -4
_DAY, _MONTH, _YEAR, _SLASH = "(?:0?[1-9]|[12][0-9]|3[01])", "(?:0?[1-9]|1[0-2])", "(?:1[5-9]|20|21)[0-9]{2}", "[-/.]"
_CLOCK = r"[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:[.,][0-9]+)?)?(?:Z|[+-][0-9]{2}:?[0-9]{2})?"
_DATES = [rf"{_YEAR}{_SLASH}{_MONTH}{_SLASH}{_DAY}(?:[T\x20_]?{_CLOCK})?", rf"(?:{_MONTH}{_SLASH}{_DAY}|{_DAY}{_SLASH}{_MONTH}){_SLASH}(?:{_YEAR}|[0-9]{{2}})",
          rf"{_YEAR}(?:\x20?[-/–]\x20?(?:{_YEAR}|[0-9]{{2}}))?", _CLOCK]
_AMOUNTS = [r"[$\u20ac\u00a3\u00a5]?[0-9]{1,3}(?:[,.'\x20\xa0][0-9]{3})+(?:[.,][0-9]{1,2})?[%\u20ac\u00a3$]?", r"[$\u20ac\u00a3\u00a5][0-9]+(?:[.,][0-9]+)?", r"[0-9]+(?:[.,][0-9]+)?[%\u20ac\u00a3$]",
            r"[0-9]+[.,][0-9]{1,2}"]
_NAME = r"[\p{L}\p{N}._%+-]"
_HOST = r"[\p{L}\p{N}-]++"
_DOT = r"(?:\.|\x20?[(\[{]\x20?dot\x20?[)\]}]\x20?|\x20dot\x20)"
#: With "@" or "(at)" any host will do. A bare "at" needs a host with a dot: "me at home" is no address.
_EMAIL_LIKE = rf"(?i:(?<!{_NAME}){_NAME}++(?:(?:@|\x20?[(\[{{]\x20?at\x20?[)\]}}]\x20?){_HOST}(?:{_DOT}{_HOST})*+|\x20at\x20{_HOST}(?:{_DOT}{_HOST})++))"
_START = r"(?<![^\x00-\x20(\[{<\"':;,=|])"
_GROUP = r"(?:[(\[]\+?[0-9][0-9\x20-]*+[)\]]|[0-9]++)"
#: Groups of digits joined by a blank, dot, slash, bracket or hyphen, with any letters attached to their end.
_DIGIT_GROUPS = (rf"{_START}(?=(?:[^0-9\x00-\x1f]{{0,4}}+[0-9]){{4}})\+?+{_GROUP}(?:(?:\.|[\x20\xa0]?[/\u2010-\u2015-]?[\x20\xa0]?){_GROUP})*+"
                 r"(?:[_:*#=,-]*+[\p{L}\p{N}]++)*+")
#: Other tokens of at least six characters with four digits or more; a label such as "tel:" is not part of them.
_TOKEN = (rf"{_START}(?![(\[{{<\"']|[A-Fa-f]*+[G-Zg-z]\p{{L}}*+[:=][+(0-9])"
          r"(?=[^\x00-\x20]{6})(?=(?:[^0-9\x00-\x20]*+[0-9]){4})[^\x00-\x20]++")
CANDIDATE = f"{_EMAIL_LIKE}|{_DIGIT_GROUPS}|{_TOKEN}"
#: What a text must hold to have any match; quick to test.
_NEEDS = {0: "@"}
#: Stands for each character of what was found already.
_BLANK = "\x01"
_SPAN = "struct<kind:int,start:int,end:int,value:string,before:string>"
_CONTEXT = 64


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(number: Column) -> Column:
    """Whether the digits' checksum is right: every second digit from the right is doubled, 9 taken off above 9."""
    reverse = F.reverse(number)
    plain = F.regexp_replace(reverse, "([0-9])[0-9]?", "$1")
    doubled = F.translate(F.regexp_replace(reverse, "[0-9]([0-9]?)", "$1"), "0123456789", "0246813579")
    total = F.aggregate(F.split(F.concat(plain, doubled), ""), F.lit(0), lambda a, d: a + F.coalesce(F.try_to_number(d, F.lit("9")).cast("int"), F.lit(0)))
    return total % 10 == 0


def _valid(kind: int, value: Column) -> Column:
    n = F.length(_digits(value))
    if kind == KINDS.index("ip"):
        part = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == KINDS.index("card"):
        return F.when(n.between(13, 19), _luhn(_digits(value))).otherwise(False)
    if kind == ANY:
        return (_shape(value) == EMAIL_LIKE) | (n >= 4) & (F.length(value) >= 6)
    return n.between(9, 15) if kind == KINDS.index("phone") else F.lit(True)


def _shape(value: Column) -> Column:
    ordinary = "|".join(_DATES + _AMOUNTS)
    return F.when(value.rlike(f"^(?:{ordinary})[.,;:!?)]*$"), IMPERSONAL).when(value.rlike(f"^(?:{_EMAIL_LIKE})$"), EMAIL_LIKE).when(value.rlike(r"\p{L}"), ANY).otherwise(NUMBER_LIKE)


def _fits(shape: Column, kind: Column) -> Column:
    """Whether a candidate may be of a kind."""
    return (shape != IMPERSONAL) & ((shape == ANY) | ((shape == EMAIL_LIKE) == (kind == KINDS.index("email"))))


def _matches(text: Column, pattern: str, kind: int) -> Column:
    """All valid matches as spans, with the text just before each (back to the last match)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pairs = F.arrays_zip(found.alias("value"), F.slice(gaps, 1, F.size(found)).alias("gap"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def add(acc: Column, m: Column) -> Column:
        begin = acc["at"] + F.length(m["gap"])
        end = begin + F.length(m["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), m["value"].alias("value"),
                        F.substring(m["gap"], -_CONTEXT, _CONTEXT).alias("before"))
        spans = F.when(_valid(kind, m["value"]), F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    spans = F.aggregate(pairs, start, add, lambda acc: acc["spans"])
    possible = text.rlike(_NEEDS[kind]) if kind in _NEEDS else F.lit(True)
    return F.when(possible & (F.size(found) > 0), spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def base_spans(text: Column) -> Column:
    """Well-formed personal data, ordered by kind and start; an empty array for null."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(*[_matches(text, PATTERNS[k], i) for i, k in enumerate(KINDS)])


def candidate_spans(text: Column, known: Column) -> Column:
    """What may be identifiers beside the `known` spans of a text; the contexts decide later."""
    rest = _replaced(F.coalesce(text, F.lit("")), known, lambda kind, n: F.repeat(F.lit(_BLANK), n))
    return F.transform(_matches(rest, CANDIDATE, ANY), lambda m: m.withField("kind", _shape(m["value"])))


def _patterns(before: Column) -> tuple[Column, Column]:
    """Lexical patterns: the last two words before an identifier (or the only one), and the last word, in lower case."""
    words = F.regexp_extract_all(F.lower(before), F.lit(rf"[^\s{_BLANK}]+"), F.lit(0))
    return tuple(F.when(F.size(words) > 0, F.array_join(F.slice(words, -F.least(F.size(words), F.lit(n)), F.lit(n)), " ")) for n in (2, 1))


def _telling(rows: DataFrame, judged: DataFrame) -> DataFrame:
    """`rows` (long, short) with `best` of their context: that of the longer pattern if it is in `judged`, else of the shorter; else null."""
    verdict = lambda name: judged.select(F.col("pattern").alias(name), F.col("best").alias(f"_{name}"))
    return (rows.join(verdict("long"), "long", "left").join(verdict("short"), "short", "left")
            .withColumn("best", F.coalesce("_long", "_short")).drop("_long", "_short"))


def discover_identifiers(mentions: DataFrame, trust: float = 0.9, support: int = 5) -> tuple[DataFrame, DataFrame]:
    """Unseen identifiers (value: its hash, kind, score), and the patterns that were judged (pattern, best).

    `mentions` has kind (that of a candidate: what it may be), value and before.
    Seeds are believed fully, found values by their score. A pattern is judged
    once it precedes `support` distinct values. Its score for a kind is the
    share of that kind in what is believed of them; impersonal values count
    against it, unknown ones as far as they outnumber the believed ones. It is
    trusted from `trust` on, given `support` believed values. A mention is
    judged by its longer pattern where that has a score, so "sales on" can
    speak against what "on" would allow. Found values back new patterns, until
    no round finds any more.
    """
    long, short = _patterns(F.col("before"))
    edges = saved(mentions.select("kind", F.sha2("value", 256).alias("value"), long.alias("long"), short.alias("short")).filter("long IS NOT NULL")
                  .groupBy("long", "short", "value").agg(F.max("kind").alias("seed")), "identifier-graph")
    patterns = edges.select(F.explode(F.array_distinct(F.array("long", "short"))).alias("pattern"), "value", "seed").groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    found, n_found = edges.filter(F.lit(False)).select("value", F.lit(0).alias("kind"), F.lit(0.0).alias("score")), -1
    kind, weight = F.when(F.col("seed") >= 0, F.col("seed")).otherwise(F.col("kind")), F.when(F.col("seed") >= 0, 1.0).otherwise(F.col("score"))
    believed = F.sum(F.coalesce(weight, F.when(F.col("seed") == IMPERSONAL, 1.0), F.lit(0.0)))

    def judge(k: int) -> Column:
        own = F.sum(F.when(kind == k, weight).otherwise(0.0))
        unknown = F.sum(F.when(kind.isNull() & _fits(F.col("seed"), F.lit(k)), 1.0).otherwise(0.0))
        score = F.coalesce(F.try_divide(own, believed + F.greatest(F.lit(0.0), unknown - own)), F.lit(0.0))
        return F.struct(F.when(own >= support, score).otherwise(0.0).alias("score"), F.lit(k).alias("kind"))

    while True:
        judged = (patterns.join(found, "value", "left").groupBy("pattern").agg(F.greatest(*map(judge, range(len(KINDS)))).alias("best"), F.count(F.lit(1)).alias("values"))
                  .filter(F.col("values") >= support).select("pattern", "best"))
        judged = saved(judged, "judged-patterns")
        n = found.count()
        if n == n_found:
            return found, judged
        n_found = n
        new = (_telling(edges.filter("seed < 0"), judged).filter((F.col("best.score") >= trust) & _fits(F.col("seed"), F.col("best.kind")))
               .groupBy("value").agg(F.max("best").alias("best")).select("value", "best.kind", "best.score"))
        found = saved(found.unionByName(new.join(found, "value", "left_anti")), "identifiers")


def personal_spans(docs: DataFrame, trust: float = 0.9) -> DataFrame:
    """doc_id, base and added: arrays of spans for every row of `docs` (doc_id, text).

    `base` holds the well-formed finds, `added` what contexts revealed beside
    them: an identifier is added wherever it occurs, except after words that
    are known to precede other things. Null and empty texts have none. Rows
    that share a doc_id are judged each by its own text.
    """
    spans = docs.select("doc_id", "text", base_spans(F.col("text")).alias("base"))
    spans = saved(spans.select("doc_id", "base", candidate_spans(F.col("text"), F.col("base")).alias("more")), "personal-spans")
    mentions = spans.select(F.explode(F.concat("base", "more")).alias("m")).select("m.kind", "m.value", "m.before")
    found, judged = discover_identifiers(mentions, trust)
    row = F.xxhash64("doc_id", "base", "more")  # rows that agree in all of it get the same finds
    long, short = _patterns(F.col("m.before"))
    added = (spans.filter(F.size("more") > 0).select("doc_id", row.alias("row"), F.explode("more").alias("m")).distinct()
             .withColumn("value", F.sha2("m.value", 256)).join(found.select("value", "kind"), "value").withColumns({"long": long, "short": short}))
    added = (_telling(added, judged).filter(F.coalesce(F.col("best.score") >= trust, F.lit(True)))
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("kind", "m.start", "m.end", "m.value", "m.before"))).alias("added")))
    return (spans.withColumn("row", row).join(added, "row", "left")
            .select("doc_id", "base", F.coalesce("added", F.array().cast(f"array<{_SPAN}>")).alias("added")))


def span_text(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _replaced(text: Column, spans: Column, fill: Callable[[Column, Column], Column]) -> Column:
    """`text` with each span replaced by `fill` of its kind and length; of overlapping spans, all but the first shrink or go."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, F.greatest(F.lit(0), s["start"] - acc["at"]))
        new = F.when(s["end"] > acc["at"], fill(s["kind"], s["end"] - F.greatest(acc["at"], s["start"]))).otherwise("")
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.concat(acc["text"], gap, new).alias("text"))

    done = F.aggregate(ordered, start, add, lambda acc: F.concat(acc["text"], F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def masked(text: Column, spans: Column) -> Column:
    """`text` with each span replaced by its kind in angle brackets."""
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    return _replaced(text, spans, lambda kind, n: F.get(names, kind))


def mask_documents(docs: DataFrame) -> DataFrame:
    """`docs` with personal data masked in text, and n_chars (if present) counted anew."""
    key = F.sha2("text", 256)  # equal texts have equal finds, and a doc_id may be missing or shared
    added = personal_spans(docs.select(key.alias("doc_id"), "text")).filter(F.size("added") > 0).select(F.col("doc_id").alias("_key"), F.explode("added").alias("a")).distinct()
    added = saved(added.groupBy("_key").agg(F.collect_list("a").alias("_added")), "added-spans")
    out = docs.withColumn("_key", key).join(added, "_key", "left")
    spans = F.concat(base_spans(F.col("text")), F.coalesce("_added", F.array().cast(f"array<{_SPAN}>")))
    out = out.withColumn("text", masked(F.col("text"), spans))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast("long"))
    return out.select(*[F.col(f"`{c}`") for c in docs.columns])


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, a digest of the well-formed finds, and all finds."""
    spans = personal_spans(table(spark, sf_dir, "documents"))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    everything = F.array_sort(F.concat("base", "added"))
    return spans.select("doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
                        F.sha2(span_text(F.col("base")), 256).alias("base_sha256"), span_text(everything).alias("spans"),
                        F.size("added").cast("long").alias("n_added"))
