"""Find secrets in texts: key assignments, access keys, hex keys, random strings.

Three patterns give the plain findings.  Other long strings are tested for
randomness in the alphabet of the encoding they seem to use: chi-squared
uniformity of their characters and of their kinds (upper-case and lower-case
letters, digits, signs), the number of runs above and below the middle of the
alphabet and of runs of one kind, serial correlation, and whether letters are
as frequent, and vowels as often beside consonants, as in ordinary words.  Each
test gives a p-value under the hypothesis that the string is random; Fisher's
method joins them.
Ordinary strings are those where randomness is rejected while the expected
share of real secrets among the rejected stays below ``miss_rate``, separately
for every encoding and length class, since short strings say less.  What isn't
rejected is reported.  All steps are Spark SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscore.llm.common import let, table

#: kind: (pattern, group that must be long enough, its least length)
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Strings of one alphabet that could carry a key: 20 characters or more.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?![A-Za-z0-9+/_-])"
UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Encodings, tried in this order: (name, pattern, alphabet in order of value)
ENCODINGS = (
    ("letters", "^([a-z]+|[A-Z]+)$", LOWER),
    ("both cases", "^[A-Za-z]+$", UPPER + LOWER),
    ("hex", "^([0-9a-f]+|[0-9A-F]+)$", DIGITS + "abcdef"),
    ("base32", "^[A-Z2-7]+$", UPPER + "234567"),
    ("base36", "^([0-9a-z]+|[0-9A-Z]+)$", DIGITS + LOWER),
    ("base64", "^[A-Za-z0-9+/_-]+$", UPPER + LOWER + DIGITS + "+/"),
)
#: Percentage of each letter in English text.
LETTER_SHARES = {
    "a": 8.2, "b": 1.5, "c": 2.8, "d": 4.3, "e": 12.7, "f": 2.2, "g": 2.0, "h": 6.1, "i": 7.0, "j": 0.15, "k": 0.77, "l": 4.0, "m": 2.4,
    "n": 6.7, "o": 7.5, "p": 1.9, "q": 0.095, "r": 6.0, "s": 6.3, "t": 9.1, "u": 2.8, "v": 0.98, "w": 2.4, "x": 0.15, "y": 2.0, "z": 0.074,
}
#: Log of how much more frequent a letter is in English text than among equally frequent letters.
LETTER_WEIGHTS = {letter: math.log(share * 26 / 100) for letter, share in LETTER_SHARES.items()}
VOWELS = "aeiou"
#: Upper-case and lower-case letters, digits, signs.
KIND_LETTERS = "ULDS"
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
BLOCK = 256


def matches(text: Column, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches as ``(start, end, value)`` structs.

    Positions count code points.  A match whose ``group`` is shorter than
    ``least`` is dropped after it has taken its place.
    """
    def extracted(number: int) -> Column:
        return F.regexp_extract_all(text, F.lit(pattern), F.lit(number))

    def located(found: Column) -> Column:
        def total(items: Column) -> Column:
            return F.aggregate(items, F.lit(0).cast("bigint"), lambda a, x: a + x)

        def before(steps: Column) -> Column:
            """Where each block of matches begins, so that long lists take linear time."""
            blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / BLOCK).cast("int")),
                                 lambda b: total(F.slice(steps, b * BLOCK + 1, BLOCK)))
            return F.aggregate(blocks, F.array(F.lit(0).cast("bigint")),
                               lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x)))

        def placed(steps: Column) -> Column:
            return let(before(steps), lambda starts: F.transform(found["hits"], lambda hit, i: let(
                F.get(starts, F.floor(i / BLOCK).cast("int")) + F.length(F.get(found["gaps"], i))
                + total(F.slice(steps, (F.floor(i / BLOCK) * BLOCK + 1).cast("int"), i % BLOCK)),
                lambda start: F.struct(start.alias("start"), (start + F.length(hit)).alias("end"),
                                       F.get(found["parts"], i).alias("value")))))

        return let(F.zip_with(F.slice(found["gaps"], 1, F.size(found["hits"])), found["hits"],
                              lambda g, h: F.length(g).cast("bigint") + F.length(h)), placed)

    nothing = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")
    found = let(F.struct(F.split(text, pattern, -1).alias("gaps"), extracted(0).alias("hits"),
                         extracted(group).alias("parts")),
                lambda x: F.when(F.size(x["hits"]) > 0, located(x)).otherwise(nothing))
    return F.filter(found, lambda m: F.length(m["value"]) >= least)


def upper_tail(score: Column) -> Column:
    """P-value of a normal score on the side of ordinary text.

    Text repeats characters, stays in one half of the alphabet and moves in
    step, which all give scores above 0.  The opposite is no sign of text, so
    scores below 0 give 1.
    """
    def series(x: Column, t: Column) -> Column:
        terms = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
        return F.greatest(terms * F.exp(-x * x), F.lit(1e-300))

    return let(F.greatest(score, F.lit(0.0)) / math.sqrt(2), lambda x: let(1 / (1 + 0.3275911 * x), lambda t: series(x, t)))


def uniform_p(chars: Column, size: Column) -> Column:
    """Chi-squared test that all characters are equally likely, by a normal score."""
    n = F.size(chars)
    squares = F.aggregate(F.array_distinct(chars), F.lit(0.0),
                          lambda a, c: a + F.pow((n - F.size(F.array_remove(chars, c))).cast("double"), F.lit(2)))
    score = let(F.struct(((size / n * squares - n) / (size - 1)).alias("chi"), (2 / (9 * (size - 1))).alias("v")),
                lambda x: (F.cbrt(x["chi"]) - (1 - x["v"])) / F.sqrt(x["v"]))
    return upper_tail(score)


def runs_p(ranks: Column) -> Column:
    """Test of the number of runs above and below the middle of the alphabet."""
    steps = F.size(ranks) - 1
    changes = F.size(F.filter(F.zip_with(F.slice(ranks, 1, steps), F.slice(ranks, 2, steps), lambda x, y: x * y < 0), lambda c: c))
    return upper_tail((steps / 2 - changes) / F.sqrt(steps / 4))


def serial_p(ranks: Column, size: Column) -> Column:
    """Test of the correlation of each character's value with the next one's."""
    steps = F.size(ranks) - 1
    product = F.aggregate(F.zip_with(F.slice(ranks, 1, steps), F.slice(ranks, 2, steps), lambda x, y: x * y),
                          F.lit(0.0), lambda a, x: a + x)
    return upper_tail(product / ((size * size - 1) / 12) / F.sqrt(steps))


def kinds_p(kinds: Column, shares: Column) -> Column:
    """Log p-values of two tests: how often each kind of character stands in a string, and the runs of one kind.

    ``kinds`` has one letter of ``KIND_LETTERS`` for each character and
    ``shares`` their shares in the alphabet.  A capital followed by a small
    letter starts a word and counts as one run with it.
    """
    n = F.length(kinds)

    def mixture(free: Column) -> Column:
        chi = sum(F.when(shares[i] > 0, F.pow(n - F.length(F.translate(kinds, k, "")) - n * shares[i], F.lit(2)) / (n * shares[i]))
                  .otherwise(0.0) for i, k in enumerate(KIND_LETTERS))
        return let(2 / (9 * free), lambda v: upper_tail((F.cbrt(chi / free) - (1 - v)) / F.sqrt(v)))

    def steady(change: Column) -> Column:
        runs = F.length(F.regexp_replace(kinds, "UL+|U+(?!L)|L+|D+|S+", "x")) - 1
        return upper_tail(((n - 1) * change - runs) / F.sqrt((n - 1) * change * (1 - change)))

    change = 1 - sum(shares[i] * shares[i] for i in range(len(KIND_LETTERS))) - shares[0] * shares[1]
    return F.log(let(F.size(F.filter(shares, lambda x: x > 0)) - 1, mixture)) + F.log(let(change, steady))


def words_p(letters: Column, mean: Column, spread: Column, vowels: Column) -> Column:
    """Log p-values of two tests for ordinary words: frequent letters, and vowels beside consonants.

    ``mean`` and ``spread`` are those of the letters' weights and ``vowels`` is
    the share of vowels, where all letters of the alphabet are equally frequent.
    """
    weights = F.array(*[F.lit(w) for w in LETTER_WEIGHTS.values()])
    total = F.aggregate(F.split(letters, "(?!^)"), F.lit(0.0),
                        lambda a, c: a + F.coalesce(F.get(weights, F.ascii(c) - ord("a")), F.lit(0.0)))
    frequent = upper_tail((total - mean * F.length(letters)) / (spread * F.sqrt(F.greatest(F.length(letters), F.lit(1)))))
    changes = F.length(F.regexp_replace(letters, f"[{VOWELS}]+|[^{VOWELS}]+", "x")) - 1
    beside = let(F.struct(F.greatest(F.length(letters) - 1, F.lit(1)).alias("pairs"), (2 * vowels * (1 - vowels)).alias("change")),
                 lambda x: upper_tail((changes - x["pairs"] * x["change"]) / F.sqrt(x["pairs"] * x["change"] * (1 - x["change"]))))
    return F.log(frequent) + F.log(beside)


def encoding_facts(name: str, alphabet: str) -> Column:
    """What the tests expect of random text in an alphabet."""
    shares = [sum(c in members for c in alphabet) / len(alphabet) for members in (UPPER, LOWER, DIGITS, "+/")]
    weights = [LETTER_WEIGHTS[c.lower()] for c in alphabet if c.isalpha()]
    mean = sum(weights) / len(weights)
    return F.struct(
        F.lit(name).alias("encoding"), F.lit(alphabet).alias("alphabet"), F.array(*map(F.lit, shares)).alias("shares"), F.lit(mean).alias("mean"),
        F.lit(math.sqrt(sum((w - mean) ** 2 for w in weights) / len(weights))).alias("spread"),
        F.lit(sum(c.lower() in VOWELS for c in alphabet) / len(weights)).alias("vowels"))


def randomness(value: Column) -> Column:
    """``(encoding, size_class, p)`` of a string.

    ``p`` is the chance that random text in the same encoding looks less
    random than the string, by all tests together.
    """
    chain = F
    for name, pattern, alphabet in ENCODINGS:
        own = (F.translate(value, "-_", "+/") if UPPER + LOWER in alphabet else F.upper(value) if UPPER in alphabet else F.lower(value))
        chain = chain.when(value.rlike(pattern), F.struct(own.alias("text"), encoding_facts(name, alphabet).alias("facts")))

    def tested(x: Column) -> Column:
        facts, chars = x["facts"], F.split(x["text"], "(?!^)")
        size = F.length(facts["alphabet"])
        ranks = F.transform(chars, lambda c: F.instr(facts["alphabet"], c) - (size + 1) / 2)
        order = let(ranks, lambda r: F.log(runs_p(r)) + F.log(serial_p(r, size)))
        words = let(F.regexp_replace(F.lower(x["text"]), "[^a-z]", ""),
                    lambda letters: words_p(letters, facts["mean"], facts["spread"], facts["vowels"]))
        mixed = ~F.array_contains(facts["shares"], 1.0)
        kinds = F.when(mixed, let(F.translate(x["text"], UPPER + LOWER + DIGITS + "+/", "U" * 26 + "L" * 26 + "D" * 10 + "SS"),
                                  lambda k: kinds_p(k, facts["shares"]))).otherwise(0.0)
        logs = let(chars, lambda c: F.log(uniform_p(c, size))) + order + words + kinds
        return F.struct(facts["encoding"].alias("encoding"), F.floor(F.log2(F.length(x["text"]))).cast("int").alias("size_class"),
                        let(-logs, lambda h: F.least(F.lit(1.0), joint_p(h, F.when(mixed, 7).otherwise(5)))).alias("p"))

    return let(chain, tested)


def joint_p(total: Column, tests: Column) -> Column:
    """Fisher's method: the chance that ``tests`` p-values have a product below ``exp(-total)``."""
    terms = F.aggregate(F.sequence(F.lit(1), tests - 1), F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
                        lambda a, i: let(a["term"] * total / i, lambda t: F.struct(t.alias("term"), (a["sum"] + t).alias("sum"))))
    return F.exp(-total) * terms["sum"]


def _named(kind: str, found: Column) -> Column:
    return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def _scanned(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with their plain spans and their tested candidate strings."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = F.concat(*[_named(kind, matches(text, *rule)) for kind, rule in KINDS.items()])
    lettered = F.filter(matches(text, CANDIDATE, 0, 20), lambda m: m["value"].rlike("[A-Za-z]"))
    tested = F.transform(lettered, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"),
                                                   randomness(m["value"]).alias("test")))
    # Cheap tests that hold for every text with a finding; most texts fail them all.
    some = (text.rlike("[pPsStTaA](?i:assword|asswd|ecret|oken|pi_?key)") | text.contains("AKIA")
            | text.rlike("[0-9a-f]{24}") | text.rlike(CANDIDATE))
    test = "array<struct<start:bigint,end:bigint,test:struct<encoding:string,size_class:int,p:double>>>"
    return docs.withColumns({
        "_plain": F.when(some, plain).otherwise(F.array().cast(SPANS)).cast(SPANS),
        "_tested": F.when(some, tested).otherwise(F.array().cast(test)).cast(test)})


def rejection_limits(tests: DataFrame, miss_rate: float) -> DataFrame:
    """For each encoding and length class, the p-value below which strings are ordinary.

    The step-up rule over all strings of the class: the largest p with
    ``p * count <= miss_rate * (strings at or below p)``.  P-values are counted
    in fixed bins of a hundredth of a decade, at most 30,000 for a class.
    """
    upper = F.ceil(F.log10("p") * 100)
    binned = tests.withColumn("bin", upper).groupBy("encoding", "size_class", "bin").count()
    all_rows = binned.groupBy("encoding", "size_class").agg(
        F.array_sort(F.collect_list(F.struct("bin", "count"))).alias("bins"), F.sum("count").alias("total"))
    step = F.aggregate("bins", F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(0.0).alias("limit")),
                       lambda a, b: let(a["seen"] + b["count"], lambda seen: F.struct(
                           seen.alias("seen"), F.when(F.pow(F.lit(10.0), b["bin"] / 100) * F.col("total") <= miss_rate * seen,
                                                      F.pow(F.lit(10.0), b["bin"] / 100)).otherwise(a["limit"]).alias("limit"))))
    return all_rows.select("encoding", "size_class", step["limit"].alias("limit"))


def secret_spans(docs: DataFrame, text_col: str = "text", miss_rate: float = 0.01) -> DataFrame:
    """``docs`` with a column ``secrets``: ``(kind, start, end)`` of every finding.

    Spans are sorted by start, then kind in the order assign, access, hex,
    random; ends are exclusive; positions count code points.  A random string
    that lies within another finding has no span of its own; one that reaches
    beyond it does, so that no part of a secret is left over.  NULL and empty
    texts have none.  An existing column ``secrets`` is replaced.
    """
    tests = _scanned(docs.select(text_col), text_col).select(F.explode("_tested.test").alias("t")).select("t.*")
    limits = rejection_limits(tests, miss_rate).agg(F.map_from_entries(F.collect_list(F.struct(
        F.concat_ws(" ", "encoding", "size_class"), "limit")))).scalar()
    scanned = _scanned(docs, text_col).withColumn("_limits", limits)
    order = F.array(*map(F.lit, [*KINDS, "random"]))

    def random_spans(limit: Column) -> Column:
        kept = F.filter("_tested", lambda m: m["test"]["p"] > F.coalesce(
            F.try_element_at(limit, F.concat_ws(" ", m["test"]["encoding"], m["test"]["size_class"])), F.lit(0.0)))
        new = F.filter(kept, lambda m: ~F.exists("_plain", lambda b: (b["start"] <= m["start"]) & (m["end"] <= b["end"])))
        return _named("random", new)

    joined = F.when(F.size("_tested") > 0, F.concat("_plain", random_spans(F.col("_limits")))).otherwise(F.col("_plain"))
    keyed = F.array_sort(F.transform(joined, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("place"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return scanned.withColumn("secrets", F.transform(keyed, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))).drop("_plain", "_tested", "_limits")


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[SECRET]", miss_rate: float = 0.01) -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``.

    Overlapping findings give one mask.  Texts without secrets, NULL ones
    included, stay as they are.
    """
    text = F.col(text_col)
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("at"))
    folded = F.aggregate("_found", start, lambda a, s: F.when(s["start"] >= a["at"], F.struct(
        F.concat(a["done"], F.substring(text, (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int")), F.lit(mask)).alias("done"),
        s["end"].alias("at"))).otherwise(F.struct(a["done"].alias("done"), F.greatest(a["at"], s["end"]).alias("at"))))
    masked = let(folded, lambda a: F.concat(a["done"], F.substring(text, (a["at"] + 1).cast("int"), F.length(text))))
    found = secret_spans(docs.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(docs.columns)], text.alias("_text")),
                         "_text", miss_rate).withColumnRenamed("secrets", "_found")
    names = {c: f"_{i}" for i, c in enumerate(docs.columns)}
    masked = F.when(F.size("_found") > 0, masked)
    return (found.select(*[F.col(n).alias(c) for c, n in names.items()], "_found")
            .withColumn(text_col, F.coalesce(masked, text)).select(docs.columns))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the plain spans, all spans."""
    found = secret_spans(table(spark, folder, "documents").select("doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "random")), 256)
                        .alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
