"""Rule-based quality checks of documents, by counts and by how far their make-up is from that of prose.

Two histograms of a document are compared with references by the Jensen-Shannon distance: of character
classes, and of the commonest words of its language. Short documents are spared a comparison, since their
histograms say little. Everything is built from column expressions, one pass over the texts and no shuffle.
"""

from __future__ import annotations

from math import log2, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 8

#: Shares of character classes in prose: other letters, capitals A-Z, digits, white space, marks, symbols.
CHARACTERS = [0.785, 0.025, 0.005, 0.160, 0.0245, 0.0005]

#: Shares of the commonest words of running text.
COMMON_WORDS = {
    "en": {"the": 0.062, "of": 0.030, "and": 0.028, "to": 0.026, "in": 0.021, "a": 0.021, "is": 0.011, "that": 0.011,
           "for": 0.010, "was": 0.009, "on": 0.007, "with": 0.007},
    "de": {"der": 0.035, "die": 0.034, "und": 0.030, "in": 0.018, "den": 0.013, "zu": 0.011, "das": 0.011, "mit": 0.010,
           "des": 0.009, "ist": 0.009, "auf": 0.008, "nicht": 0.007},
    "fr": {"de": 0.055, "la": 0.030, "le": 0.025, "et": 0.022, "les": 0.020, "des": 0.018, "en": 0.015, "un": 0.013,
           "du": 0.012, "une": 0.011, "que": 0.010, "est": 0.010},
    "es": {"de": 0.065, "la": 0.040, "que": 0.030, "el": 0.030, "en": 0.027, "y": 0.026, "los": 0.017, "se": 0.012,
           "del": 0.012, "las": 0.011, "un": 0.010, "por": 0.009},
}

#: Largest distance from the references, and the fewest characters or words compared.
MOST_CHARACTER_DISTANCE, LEAST_CHARACTERS = 0.2, 300
LEAST_WORDS = 100


def _distance_without(shares: dict[str, float]) -> float:
    """The distance from ``shares`` of a text that has none of these words."""
    common = sum(shares.values())
    middle = 1 - common / 2
    return sqrt((common - log2(middle) + (1 - common) * log2((1 - common) / middle)) / 2)


#: Per language, as a share of the distance of a text without any common word, which depends on how common they are.
MOST_WORD_DISTANCE = {language: 0.8 * _distance_without(shares) for language, shares in COMMON_WORDS.items()}


def distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) between an array of counts and one of shares; null without counts."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)

    def part(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        side = lambda x: F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)
        return (side(p) + side(q)) / 2

    parts = F.zip_with(counts, reference, lambda n, q: part(n / total, q))
    return F.when(total > 0, F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x), F.lit(0.0))))


def _pairs(hashes: str, step: int, count: int) -> Column:
    """Hash each of the first ``size(_words) - count`` values together with the one ``step`` places on."""
    size = F.greatest(F.size("_words") - count, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, size), F.slice(hashes, 1 + step, size), lambda a, b: F.xxhash64(a, b))


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of each text.

    Words are runs without white space. ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` counts words in windows of eight that stand twice or more in the text.
    """
    own = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lines = F.filter(F.split(own, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # Hashes of 2, 4 and 8 words from those of half as many. Each window's place then takes the low bits of its
    # hash, so that one sort brings equal windows together.
    marked = F.expr("""case when size(array_distinct(_eight)) < size(_eight) then
        sort_array(transform(_eight, (x, i) -> shiftleft(shiftrightunsigned(x, _bits), _bits) | cast(i as bigint))) end""")
    repeated = F.expr("""transform(filter(_marked, (x, k) ->
        (k > 0 and shiftrightunsigned(x ^ _marked[greatest(k - 1, 0)], _bits) = 0) or
        (k < size(_marked) - 1 and shiftrightunsigned(x ^ _marked[least(k + 1, size(_marked) - 1)], _bits) = 0)),
        x -> x & (shiftleft(1L, _bits) - 1))""")
    covered = F.expr(f"""case when size(_repeated) > 0 then aggregate(sequence(1, size(_repeated) - 1),
        {WINDOW}L, (total, k) -> total + least({WINDOW}L, _repeated[k] - _repeated[k - 1])) else 0L end""")
    return (docs.withColumn("_words", F.array_remove(F.split(own, f"{SPACE}+"), ""))
            .withColumns({"_one": F.transform("_words", lambda word: F.xxhash64(word)), "_lines": lines,
                          "_bits": F.length(F.bin(F.size("_words")))})
            .withColumn("_two", _pairs("_one", 1, 1))
            .withColumn("_four", _pairs("_two", 2, 3))
            .withColumn("_eight", _pairs("_four", 4, WINDOW - 1))
            .withColumn("_marked", marked)
            .withColumn("_repeated", F.array_sort(repeated))
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.concat_ws("", "_words")).cast("long"),
                "n_symbols": F.regexp_count(own, F.lit("[#*$%&|<>]")).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": covered})
            .drop("_one", "_two", "_four", "_eight", "_marked", "_bits", "_lines", "_repeated"))


def _among(words: str, forms: list[str]) -> Column:
    return F.filter(words, lambda word: word.isin(forms))


def distances(measured: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """Add ``character_distance`` and ``word_distance`` from the references; null where a text is too short.

    The words are compared only in languages that have a reference. Expects the columns of ``measures``.
    """
    own = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    capitals, digits, marks = (F.regexp_count(own, F.lit(p)) for p in ("[A-Z]", "[0-9]", r"""[-.,;:!?'"()]"""))
    size = F.length(own)
    common, counts, reference = F, F, F  # the first ``when`` begins each expression
    for name, shares in COMMON_WORDS.items():
        spoken = F.col(f"`{language}`") == name
        forms = [form for word in shares for form in (word, word.capitalize(), word.upper())]
        common = common.when(spoken, _among("_words", forms))
        counts = counts.when(spoken, F.array(*(
            F.size(_among("_common", [word, word.capitalize(), word.upper()])).cast("double") for word in shares),
            (F.size("_words") - F.size("_common")).cast("double")))
        reference = reference.when(spoken, F.array(*map(F.lit, shares.values()), F.lit(1 - sum(shares.values()))))
    return (measured.withColumns({"_common": common, "_capitals": capitals, "_digits": digits, "_marks": marks})
            .withColumn("_classes", F.transform(F.array(
                size - (size - F.col("word_chars")) - F.col("_capitals") - F.col("_digits") - F.col("_marks")
                - F.col("n_symbols"), "_capitals", "_digits", size - F.col("word_chars"), "_marks", "n_symbols"),
                lambda n: n.cast("double")))
            .withColumn("_counts", counts)
            .withColumns({
                "character_distance": F.when(size >= LEAST_CHARACTERS,
                                             distance(F.col("_classes"), F.array(*map(F.lit, CHARACTERS)))),
                "word_distance": F.when(F.col("n_words") >= LEAST_WORDS, distance(F.col("_counts"), reference))})
            .drop("_common", "_capitals", "_digits", "_marks", "_classes", "_counts"))


def check_quality(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """Add the measures and distances of each text, ``base_failed`` and the verdict ``kept``.

    A text fails outright with fewer than 20 words, or with over 30 % of its words in repeated windows; null and
    empty texts do. Others are kept unless a distance exceeds its bound. Columns already named like the new ones
    are replaced; repeated rows stay.
    """
    checked = distances(measures(docs, text), text, language)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    most = F
    for name, bound in MOST_WORD_DISTANCE.items():
        most = most.when(F.col(f"`{language}`") == name, bound)
    far = ((F.coalesce("character_distance", F.lit(0.0)) > MOST_CHARACTER_DISTANCE)
           | F.coalesce(F.col("word_distance") > most, F.lit(False)))
    return checked.withColumns({"base_failed": failed, "kept": ~failed & ~far}).drop("_words")
