"""Quality rules whose limits come from the corpus itself.

Each document gets a few shares (symbols, capitals, repeated lines and words)
and its mean word length. Mergeable quantile sketches of these per language and
source give the range that is usual there; documents far outside are dropped.
Everything runs as built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.common import BLANKS, read_table, stored

#: The same blanks as ``BLANKS``, written out for functions that take characters.
BLANK_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ!"
#: Per measure, the smallest distance from the middle half that counts as unusual.
LEAST_SPREAD = {"symbol_share": 0.05, "capital_share": 0.15, "dup_line_share": 0.3,
                "repeat_share": 0.3, "word_length": 2.0}
#: Distance from the middle half, in widths of it, beyond which a value is unusual.
REACH = 6.0
#: Documents at which a group's own limits weigh as much as those around it.
EVEN_DOCUMENTS = 200
#: How far a source's limits may lie outside its language's, in least spreads.
MARGIN = 0.5


def count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and counts over each whole text.

    ``n_words`` words between blanks, ``word_chars`` characters in them,
    ``n_symbols`` and ``n_capitals`` characters of those kinds, ``n_lines``
    lines with a word, ``n_dup_lines`` those equal to an earlier one, and
    ``n_repeat_words`` words in three-word windows that the text holds twice or
    more. All are 0 for a null or blank text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANK_CHARS)) != "")
    parts = docs.select(
        "doc_id", "lang", "source",
        F.length(F.translate(text, BLANK_CHARS, "")).cast("long").alias("word_chars"),
        count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
        count_of(text, CAPITALS).cast("long").alias("n_capitals"),
        lines.alias("_lines"),
        F.array_remove(F.split(text, f"[{BLANKS}]+"), "").alias("_words"))
    words = F.col("_words")
    # Words are read by place, so each window costs three look-ups and a hash.
    windows = F.when(F.size(words) > 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))
    hashed = parts.select(
        "doc_id", "lang", "source", "word_chars", "n_symbols", "n_capitals",
        F.size(words).cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("_windows"))
    places = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = hashed.withColumn("_places", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"), places))
    at = F.col("_places")
    repeated = F.filter(at, lambda x, n: F.coalesce(F.get(at, n + 1)["h"] == x["h"], F.lit(False))
                        | (F.when(n > 0, F.get(at, n - 1)["h"] == x["h"]).otherwise(False)))
    found = ordered.withColumn("_starts", F.array_sort(F.transform(repeated, lambda x: x["i"])))
    steps = F.zip_with("_starts", F.slice("_starts", 2, F.size("_starts")),
                       lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3)))
    covered = F.aggregate(steps, F.lit(0), lambda total, step: total + step)
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "_windows", "_places", "_starts")


def shares(measures: DataFrame) -> DataFrame:
    """Adds the measures that limits apply to; 0 where a text has no word."""
    def per(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).cast("double")

    return measures.withColumns({
        "symbol_share": per("n_symbols", "word_chars"), "capital_share": per("n_capitals", "word_chars"),
        "dup_line_share": per("n_dup_lines", "n_lines"), "repeat_share": per("n_repeat_words", "n_words"),
        "word_length": per("word_chars", "n_words")})


def usual_ranges(measured: DataFrame, reach: float = REACH,
                 even_documents: int = EVEN_DOCUMENTS, margin: float = MARGIN) -> DataFrame:
    """Per ``lang`` and ``source``, the ``<measure>_low`` and ``_high`` limits.

    Sketches are built per language and source and merged per language and over
    all. A language's limits are its own blended with the corpus's, and a
    source's are its own blended with its language's; the more documents a group
    has, the more its own count. A source full of poor text would find such text
    usual, so its limits end ``margin`` least spreads outside its language's.
    """
    names = list(LEAST_SPREAD)
    groups = stored(measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(name).alias(name) for name in names]), "sketches")
    merged = [F.kll_merge_agg_double(name).alias(f"{name}_") for name in names]
    languages = groups.groupBy(F.col("lang").alias("_lang")).agg(F.sum("n").alias("n_"), *merged)
    whole = groups.agg(*[F.kll_merge_agg_double(name).alias(f"{name}__") for name in names])
    joined = groups.join(languages, F.col("lang").eqNullSafe(F.col("_lang"))).join(whole)

    def own(sketch: str, spread: float) -> tuple[Column, Column]:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        room = F.greatest(reach * (high - low), F.lit(spread))
        return low - room, high + room

    def blended(inner: tuple[Column, Column], outer: tuple[Column, Column], n: str) -> list[Column]:
        share = F.col(n) / (F.col(n) + even_documents)
        return [share * a + (1 - share) * b for a, b in zip(inner, outer)]

    limits = []
    for name, spread in LEAST_SPREAD.items():
        language = blended(own(f"{name}_", spread), own(f"{name}__", spread), "n_")
        low, high = blended(own(name, spread), language, "n")
        limits += [F.greatest(low, language[0] - margin * spread).alias(f"{name}_low"),
                   F.least(high, language[1] + margin * spread).alias(f"{name}_high")]
    return joined.select("lang", "source", *limits)


def judge_quality(docs: DataFrame, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``least_words`` words, or over ``most_repeated``
    percent of the words in repeated windows. ``kept``: not failed, and every
    measure within the usual range of the document's language and source. Null
    languages and sources form groups of their own; repeated rows are judged
    alike; an empty table gives an empty table.
    """
    measured = stored(shares(text_measures(docs)), "measures")
    ranges = usual_ranges(measured).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    failed = ((F.col("n_words") < least_words)
              | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    usual = F.lit(True)
    for name in LEAST_SPREAD:
        usual = usual & F.col(name).between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    joined = measured.join(ranges, F.col("lang").eqNullSafe(F.col("_lang"))
                           & F.col("source").eqNullSafe(F.col("_source")))
    return joined.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & usual).select(*measured.columns, "base_failed", "kept")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every stored document."""
    return judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
