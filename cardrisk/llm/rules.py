"""Quality rules: a table of thresholds compiled into one projection.

Each rule names a measure of the text and the range that a good text stays in.
``apply_rules`` turns the table into a single list of conditions, so a new or
changed rule is a new row and no new code, and every verdict comes with the
names of the rules that failed.  All measures are built-in expressions: nothing
leaves the JVM, nothing is shuffled, and a text only ever needs its own row.

Repetition is measured on five-word windows.  Window hashes are compared within
one text; only texts in which a hash occurs twice have their windows sorted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.frames import named

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 5

#: Frequent function words of the languages that the corpus is meant to hold.
STOP_WORDS = {
    "en": "the and of to a in is that it for was on be with by as at are from this an or not he his but have",
    "fr": "de la le et les des en un du une que est pour qui dans au par sur pas il se ce plus ne sont avec",
    "es": "de la que el en y los se del un las para por con no una su es lo al como más o pero sus le",
    "de": "der die und in den zu von das sich mit für des auf im ist eine dem nicht ein als auch es an werden",
}


@dataclass(frozen=True)
class Rule:
    """A measure, the least and the highest value that pass, and the number of words from which the rule holds."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


#: Every text must pass these; a failure here does not depend on the other rules.
BASE = (
    Rule("too_short", "n_words", least=10),
    Rule("repetitive", "repeated_percent", most=20),
)

RULES = (
    Rule("word_length", "mean_word_length", least=2, most=15),
    Rule("symbols", "symbols_per_word", most=0.1),
    Rule("exclamations", "exclamations_per_word", most=0.2),
    Rule("stop_words", "stop_word_share", least=0.02, from_words=100),
    Rule("repeated_lines", "repeated_line_share", most=0.5),
)


def _count(column: Column, pattern: str) -> Column:
    return F.regexp_count(column, F.lit(pattern)).cast("long")


def _windows(h: str) -> Column:
    """Hash and place of every window of word hashes; null for fewer words than a window has."""
    at = F.sequence(F.lit(0), F.size(h) - WINDOW)
    return F.when(F.size(h) >= WINDOW, F.transform(at, lambda i: F.xxhash64(*(F.get(F.col(h), i + k) for k in range(WINDOW)))))


def _measured(docs: DataFrame, id_col: str, text_col: str, stop_words: dict[str, str]) -> DataFrame:
    """Counts and ratios of every text.  Each step is used several times by the next, so Spark computes it once."""
    common = sorted({w for words in stop_words.values() for w in words.split()})
    text = docs.select(named(id_col).alias("doc_id"), F.coalesce(named(text_col), F.lit("")).alias("text"))
    parts = text.select(
        "doc_id", "text",
        F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    counted = parts.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count(F.col("text"), SYMBOL).alias("n_symbols"),
        _count(F.col("text"), "!").alias("n_exclamations"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(common))).cast("long").alias("n_stop_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    windowed = counted.withColumn("windows", _windows("hashes")).drop("hashes")
    # Windows in the order of their hashes; equal ones are neighbours.
    ordered = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    ordered = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ordered)
    windowed = windowed.withColumn("ordered", ordered).drop("windows")
    same = lambda x, j: x["hash"].eqNullSafe(F.get(F.col("ordered"), j)["hash"])
    found = F.filter("ordered", lambda x, j: same(x, j - 1) | same(x, j + 1))
    windowed = windowed.withColumn("starts", F.sort_array(F.transform(found, lambda x: x["at"]))).drop("ordered")
    # A window covers its words up to the start of the next one.
    covered = F.transform("starts", lambda s, j: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("starts"), j + 1) - s, F.lit(WINDOW))))
    repeated = F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0).cast("long"))
    return windowed.withColumn("n_repeat_words", repeated).drop("starts")


def _ratios() -> dict[str, Column]:
    per_word = lambda c: F.col(c) / F.greatest("n_words", F.lit(1))
    return {
        "n_words": F.col("n_words"),
        "repeated_percent": 100 * per_word("n_repeat_words"),
        "mean_word_length": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "exclamations_per_word": per_word("n_exclamations"),
        "stop_word_share": per_word("n_stop_words"),
        "repeated_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }


def failures(rules: tuple[Rule, ...]) -> Column:
    """The names of the rules that a measured text fails, in the order of the table."""
    ratios, broken = _ratios(), []
    for rule in rules:
        value = ratios[rule.measure]
        bad = F.lit(False)
        if rule.least is not None:
            bad = bad | (value < rule.least)
        if rule.most is not None:
            bad = bad | (value > rule.most)
        broken.append(F.when(bad & (F.col("n_words") >= rule.from_words), rule.name))
    return F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, base: tuple[Rule, ...] = BASE,
                id_col: str = "doc_id", text_col: str = "text", stop_words: dict[str, str] = STOP_WORDS) -> DataFrame:
    """One row per document: its id, counts, ``failed`` rule names, ``base_failed`` and ``kept``.

    Words are runs of anything but ASCII white space.  Null, empty and blank
    texts have no words, so all counts are 0 and ``too_short`` fails.  Repeated
    ids and rows each get their own row, and other columns are ignored.
    """
    measured = _measured(docs, id_col, text_col, stop_words)
    judged = measured.withColumns({"_base": failures(base), "_more": failures(rules)})
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.size("_base") > 0).alias("base_failed"),
        ((F.size("_base") == 0) & (F.size("_more") == 0)).alias("kept"),
        F.concat("_base", "_more").alias("failed"),
    )
