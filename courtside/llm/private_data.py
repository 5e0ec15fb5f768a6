"""Find personal data in documents: by its form, and by the company it keeps.

E-mail addresses, network addresses, card and phone numbers are recognized by patterns and checks. They are
seeds: the word before a seed is evidence for what follows that word elsewhere. Words and the identifiers after
them form a graph; confidence flows from the seeds to the words and on to identifiers that no pattern knows,
a few times over, and confident ones are reported with the kind of their seeds.

Everything is built from column expressions and joins. Positions are code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.session import materialize

_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
#: Kinds in the order of reporting, with their patterns. Possessive parts and the conditions on what stands
#: before a match keep the time of long texts without spaces linear; they change no match.
KINDS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Short groups of digits, six digits or more, joined by single spaces, hyphens or brackets around a group.
_GROUPS = (r"(?=(?:[\x20()-]{0,2}[0-9]){6})(?:\([0-9]{1,5}\)[\x20-]?|[0-9]{1,5}[\x20-])"
           r"(?:\([0-9]{2,5}\)[\x20-]?|[0-9]{2,5}[\x20-]){0,5}[0-9]{2,5}(?![:.,/+-]?[A-Za-z0-9_@])")
#: Anything that may identify somebody: such groups, or at least six characters without a space, among them a digit or an @.
IDENTIFIER = rf"(?<![A-Za-z0-9_@.+-])(?:{_GROUPS}|(?=[A-Za-z_.+-]*+[0-9@])[A-Za-z0-9_@.+-]{{6,}}+)"

#: Rounds of scoring, seeds that a context needs, and the confidence from which an identifier is reported.
ROUNDS, LEAST_SEEDS, CONFIDENCE = 3, 3, 0.7


def _located(text: Column, pattern: str, kind: str) -> Column:
    """Matches of ``pattern`` as structs of kind, start, end, value and the word before."""
    found, gaps = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)), F.split(text, pattern, -1)
    pairs = F.arrays_zip(found.alias("value"), F.slice(gaps, 1, F.size(found)).alias("gap"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,kind:string,end:int,value:string,word:string>>").alias("all"))

    def add(total: Column, pair: Column) -> Column:
        begin = total["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        word = F.lower(F.regexp_extract(F.right(pair["gap"], F.lit(40)), r"([^\s]+)\s*$", 1))
        return F.struct(end.alias("at"), F.concat(total["all"], F.array(F.struct(
            begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["value"].alias("value"),
            word.alias("word")))).alias("all"))

    return F.aggregate(pairs, start, add, lambda total: total["all"])


def _valid(span: Column) -> Column:
    """The checks that a pattern cannot make."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    backwards = F.reverse(digits)

    def luhn(total: Column, i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    summed = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), luhn)
    return (F.when(span["kind"] == "ip", span["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
            .when(span["kind"] == "card", F.when(F.length(digits).between(12, 19), summed % 10 == 0).otherwise(False))
            .when(span["kind"] == "phone", F.length(digits).between(9, 15)).otherwise(True))


def find_by_form(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``seeds``, the personal data known by form, and ``others``, further identifiers, in text order."""
    own = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    none = F.array().cast("array<struct<start:int,kind:string,end:int,value:string,word:string>>")
    clues = {"email": own.contains("@"), "phone": own.contains("+"), "ip": F.col("_digits"), "card": F.col("_digits")}
    return (docs.withColumn("_digits", own.rlike("[0-9]"))
            .withColumns({f"_{kind}": F.when(clues[kind], _located(own, pattern, kind)).otherwise(none)
                          for kind, pattern in KINDS.items()}
                         | {"_any": F.when(clues["email"] | clues["ip"], _located(own, IDENTIFIER, "")).otherwise(none)})
            .withColumn("seeds", F.filter(F.concat(*(f"_{kind}" for kind in KINDS)), _valid))
            .withColumn("others", F.filter("_any", lambda x: (F.length(x["value"]) >= 6) & ~F.exists(
                "seeds", lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"]))))
            .drop("_digits", "_any", *(f"_{kind}" for kind in KINDS)))


def find_by_context(found: DataFrame) -> DataFrame:
    """Identifiers among ``others`` that stand where personal data stand: ``doc``, ``content`` and their ``spans``.

    ``found`` has ``doc`` and ``content``, which tell rows apart, and the columns of ``find_by_form``.
    """
    rows = found.select("doc", "content", F.explode(F.concat("seeds", "others")).alias("x")).select(
        "doc", "content", "x.*").where("word != ''")
    links = materialize(rows.groupBy("word", "value", "kind").agg(F.count("*").alias("n")))
    seeds = links.where("kind != ''").groupBy("value", "kind").agg(F.lit(1.0).alias("confidence"))
    open_links, total = links.where("kind = ''").drop("kind"), links.groupBy("word").agg(F.sum("n").alias("total"))
    known, words = seeds, None
    for _ in range(ROUNDS):
        # A word is as good as the share of confident identifiers among all that follow it.
        words = (links.drop("kind").join(known, "value").groupBy("word", "kind")
                 .agg(F.sum(F.col("n") * F.col("confidence")).alias("good"), F.count("*").alias("values"))
                 .where(F.col("values") >= LEAST_SEEDS).join(total, "word")
                 .select("word", "kind", (F.col("good") / F.col("total")).alias("score")))
        # An identifier is as good as the words before it, weighted by how often they precede it.
        reached = (open_links.join(words, "word", "left").groupBy("value", "kind")
                   .agg(F.sum(F.col("n") * F.col("score")).alias("good"))
                   .join(open_links.groupBy("value").agg(F.sum("n").alias("all")), "value")
                   .where("kind is not null").select("value", "kind", (F.col("good") / F.col("all")).alias("confidence")))
        known = materialize(seeds.unionByName(reached))
    best = (known.join(seeds.select("value").distinct(), "value", "left_anti").where(F.col("confidence") >= CONFIDENCE)
            .groupBy("value").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("as_kind")))
    return (rows.where("kind = ''").join(best, "value").groupBy("doc", "content")
            .agg(F.collect_set(F.struct("start", F.col("as_kind").alias("kind"), "end")).alias("spans")))


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", mask: bool = False) -> DataFrame:
    """Add ``base_spans``, personal data known by form, and ``spans``, those found by context as well.

    Both are arrays of start, kind and end, by start and then by the order of ``KINDS``. With ``mask`` the text is
    kept and every span in it replaced by its kind in brackets; otherwise the text is left out. Null texts are
    treated as empty ones (and stay null when masked). Repeated rows stay.
    """
    own = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    keyed = docs.withColumn("_content", F.xxhash64(own))
    found = find_by_form(keyed, text)
    if not mask:
        found = materialize(found.drop(text))
        noted = found
    else:
        noted = materialize(found.select(doc_id, "_content", "seeds", "others"))
    more = find_by_context(noted.select(F.col(doc_id).alias("doc"), F.col("_content").alias("content"), "seeds", "others"))
    order = F.create_map(*(F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)))
    bare = lambda spans: F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))
    ordered = lambda spans: F.transform(
        F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("rank"),
                                                           s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    out = (found.join(more, F.col(doc_id).eqNullSafe(F.col("doc")) & (F.col("_content") == F.col("content")), "left")
           .withColumn("base_spans", ordered(F.col("seeds")))
           .withColumn("spans", ordered(F.concat(bare(F.col("seeds")), F.coalesce("spans", F.array().cast(
               "array<struct<start:int,kind:string,end:int>>")))))
           .drop("doc", "content", "_content", "seeds", "others"))
    return out.withColumn(text, _masked(F.col(f"`{text}`"), F.col("spans"))) if mask else out


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind; of overlapping spans the first names the place."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def add(total: Column, span: Column) -> Column:
        clear = span["start"] >= total["at"]
        between = F.substring(text, total["at"] + 1, F.greatest(span["start"] - total["at"], F.lit(0)))
        return F.struct(F.when(clear, F.concat(total["out"], between, F.lit("["), span["kind"], F.lit("]")))
                        .otherwise(total["out"]).alias("out"), F.greatest(total["at"], span["end"]).alias("at"))

    return F.when(F.size(spans) > 0, F.aggregate(
        spans, start, add, lambda t: F.concat(t["out"], F.substring(text, t["at"] + 1, F.length(text))))).otherwise(text)
