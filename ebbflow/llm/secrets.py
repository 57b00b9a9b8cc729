"""Secrets in texts: passwords, access keys and other strings that look random.

Three kinds have a fixed form. For the rest, every long run of letters and digits
is tested for randomness. A string is reported if no test speaks against it and
ordinary text of that length would hardly use its characters so evenly; how
hardly follows from all such strings of the corpus, so that few reports are false.
Everything runs as built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbflow.llm.common import read_table, stored

#: Kinds of spans in the order in which spans with one start are listed.
ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")
PATTERNS = {
    ASSIGN: r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    ACCESS: "(AKIA[A-Z0-9]{12,})",
    HEX: "([0-9a-f]{32,})",
    RANDOM: "([A-Za-z0-9+/_-]{20,})",
}
#: The group of a pattern that holds the secret, and its least length.
SECRET_GROUP = {ASSIGN: 2}
LEAST_SECRET = 8

DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
#: Encodings from narrow to wide: the form of their strings, their alphabet in
#: order, and how often two characters of an ordinary string over it are equal
#: (decimal digits in place of hex, else letters as they occur in prose).
ENCODINGS = {
    "hex": ("^[0-9a-f]+$", DIGITS + "abcdef", 0.1),
    "HEX": ("^[0-9A-F]+$", DIGITS + "ABCDEF", 0.1),
    "base32": ("^[A-Z2-7]+$", LOWER.upper() + "234567", 0.065),
    "base36": ("^[0-9a-z]+$", DIGITS + LOWER, 0.065),
    "base64": ("^[A-Za-z0-9+/]+$", LOWER.upper() + LOWER + DIGITS + "+/", 0.065),
    "base64url": ("^[A-Za-z0-9_-]+$", LOWER.upper() + LOWER + DIGITS + "-_", 0.065),
}
#: Deviations from a random string's mean, in standard deviations, that no test may exceed.
MOST_DEVIATION = 3.3
#: Share of the reported random strings that may be ordinary ones.
FALSE_SHARE = 0.05
#: Steps of the evidence scale per power of e, and its end.
STEPS, LAST_STEP = 10, 1000


def matches(text: Column, kind: str) -> Column:
    """Per match of the kind's pattern: characters since the match before, its own
    length, and the secret in it. Null without a match."""
    pattern = F.lit(PATTERNS[kind])
    gaps = F.transform(F.split(text, PATTERNS[kind]), lambda gap: F.length(gap))
    whole = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda match: F.length(match))
    secrets = F.regexp_extract_all(text, pattern, F.lit(SECRET_GROUP.get(kind, 1)))
    # The text after the last match has no match beside it.
    return F.when(text.rlike(PATTERNS[kind]), F.slice(
        F.arrays_zip(gaps.alias("gap"), whole.alias("length"), secrets.alias("secret")), F.lit(1), F.size(whole)))


def evenness(text: Column, alphabet: str, equal_pairs: float) -> Column:
    """Evidence, in powers of e, that a string over ``alphabet`` is no ordinary one.

    0 if its characters are too uneven for a random string (chi-squared), if it
    changes between the alphabet's halves too often or too seldom (runs), or if
    neighbours go together (serial correlation). Else from the number of equal
    pairs: ordinary strings have ``equal_pairs`` of all, and the chance that they
    have as few as this one falls with the square of the length.
    """
    size = len(alphabet)
    n = F.length(text).cast("double")
    squares = F.aggregate(
        F.transform(F.array(*map(F.lit, alphabet)), lambda c: n - F.length(F.replace(text, c, F.lit("")))),
        F.lit(0.0), lambda total, count: total + count * count)
    uniform = (size / n * squares - n - (size - 1)) / F.sqrt(2.0 * (size - 1) * (1 - 1 / n))
    halves = F.translate(text, alphabet, "-" * (size // 2) + "+" * (size - size // 2))
    runs = F.regexp_count(halves, F.lit("-+|[+]+"))
    changing = (runs - 1 - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    values = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(alphabet), c) - (size + 1) / 2)
    serial = F.aggregate(F.zip_with(values, F.slice(values, F.lit(2), F.size(values) - 1), lambda a, b: a * b),
                         F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0)))
    following = serial / (F.sqrt(n - 1) * (size * size - 1) / 12)
    pairs, usual = (squares - n) / 2, n * (n - 1) / 2 * equal_pairs
    # Chernoff's bound on the chance of so few events where ``usual`` are expected.
    evidence = usual - pairs - F.when(pairs > 0, pairs * F.log(usual / pairs)).otherwise(0.0)
    random = (uniform < MOST_DEVIATION) & (F.abs(changing) < MOST_DEVIATION) & (F.abs(following) < MOST_DEVIATION)
    return F.when(random & (pairs < usual), evidence).otherwise(0.0)


def random_evidence(text: Column) -> Column:
    """``evenness`` in the narrowest encoding that fits, as a step from 0 to
    ``LAST_STEP``; 0 for plain numbers and strings of no encoding."""
    found = F.when(text.rlike("^[0-9]+$"), 0.0)
    for form, alphabet, equal_pairs in ENCODINGS.values():
        found = found.when(text.rlike(form), evenness(text, alphabet, equal_pairs))
    return F.least(F.floor(STEPS * F.coalesce(found, F.lit(0.0))), F.lit(LAST_STEP)).cast("int")


def least_evidence(strings: DataFrame, false_share: float) -> int:
    """The step from which on at most ``false_share`` of the strings are ordinary,
    by the rule of Benjamini and Hochberg. Equal strings count once."""
    steps = strings.select("step", F.xxhash64("secret").alias("secret")).distinct().groupBy("step").count()
    above = F.sum("count").over(Window.orderBy(F.desc("step")))  # at most LAST_STEP + 1 rows
    all_strings = F.sum("count").over(Window.partitionBy())
    return steps.withColumns({"above": above, "strings": all_strings}).where(
        (F.col("step") > 0) & (F.exp(-F.col("step") / STEPS) * F.col("strings") <= false_share * F.col("above"))
    ).agg(F.coalesce(F.min("step"), F.lit(LAST_STEP + 1))).first()[0]


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of ``start`` (in
    characters, from 0), ``order`` (of the kind in ``KINDS``) and ``end`` (exclusive).

    Spans of one kind never overlap; random strings that overlap another kind are
    left out. A null or empty text has no spans; a repeated row is a document of
    its own; an empty table gives an empty table; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = stored(docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                                 *[matches(text, kind).alias(kind) for kind in KINDS]), "matches")
    single = None
    for order, kind in enumerate(KINDS):
        one = scanned.where(F.col(kind).isNotNull()).select(
            "row", F.lit(order).alias("order"), F.posexplode(kind).alias("n", "match")).select(
            "row", "order", "n", "match.*")
        single = one if single is None else single.unionByName(one)
    so_far = Window.partitionBy("row", "order").orderBy("n")
    placed = single.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far)).withColumn(
        "start", F.col("end") - F.col("length"))
    is_random = F.col("order") == KINDS.index(RANDOM)
    kept = stored(placed.where((F.col("order") != KINDS.index(ASSIGN)) | (F.length("secret") >= LEAST_SECRET)).withColumn(
        "step", F.when(is_random, random_evidence(F.col("secret")))), "spans")
    enough = least_evidence(kept.where(is_random), false_share)
    before = Window.partitionBy("row").orderBy("start", "order").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy("start", "order").rowsBetween(1, Window.unboundedFollowing)
    clear = (F.coalesce(F.max(F.when(~is_random, F.col("end"))).over(before), F.lit(0)) <= F.col("start")) & (
        F.coalesce(F.min(F.when(~is_random, F.col("start"))).over(after), F.col("end")) >= F.col("end"))
    spans = kept.withColumn("clear", clear).where(~is_random | (F.col("clear") & (F.col("step") >= enough))).groupBy(
        "row").agg(F.array_sort(F.collect_list(F.struct("start", "order", "end"))).alias("spans"))
    return scanned.select("doc_id", "row").join(spans, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["order"]), s["start"], s["end"])), ",")


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stored document, how many secrets of each fixed form it holds,
    a digest of where they stand, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["order"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["order"] != KINDS.index(RANDOM))
    return found.select("doc_id", count(ASSIGN), count(ACCESS), count(HEX),
                        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
