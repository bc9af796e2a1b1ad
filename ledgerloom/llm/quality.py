"""Document quality rules, compiled from a threshold table into one projection.

Everything here is built-in column functions: the texts never leave the
JVM, nothing is shuffled, and a document is judged by itself.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
the of and to a in is it that for was on with be by as are from at this or an not have
der die das und ist von den mit zu auf ein eine nicht sich des im dem als für auch es
le la les et de des un une est que dans pour qui sur par au avec pas se ce du en il
el los las y del por con una su para al lo como más o no si
""".split()


class Rule(NamedTuple):
    """``measure`` must lie in ``low..high`` once a text has ``min_words``."""

    measure: str
    low: float
    high: float
    min_words: int = 0


RULES = (
    Rule("n_words", 10, float("inf")),
    Rule("mean_word_length", 2, 15, 50),
    Rule("symbols_per_word", 0, 0.2),
    Rule("exclamations_per_word", 0, 0.5),
    Rule("stop_word_ratio", 0.02, 1, 100),
    Rule("dup_line_ratio", 0, 0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _with_computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with ``columns`` added, each computed once per row.

    A generator of one row keeps the optimiser from copying the expressions
    into every later use, which would split a text again for each word.
    """
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.drop(*columns).select("*", F.inline(F.array(row)))


def _occurrences(text: Column, characters: str) -> Column:
    """How often any of the given characters occurs."""
    return F.regexp_count(text, F.lit(f"[{characters}]"))


def _repeated_words(words: Column) -> Column:
    """Number of words inside a window of five words that occurs twice or
    more in the text, the first occurrence included."""

    def covered(hashes: Column) -> Column:
        places = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _let(
            places,
            lambda p: F.filter(
                p,
                lambda x, k: F.coalesce(x["h"] == F.get(p, k - 1)["h"], F.lit(False))
                | F.coalesce(x["h"] == F.get(p, k + 1)["h"], F.lit(False)),
            ),
        )
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        # each window adds its words up to the next repeated window's start
        added = _let(
            starts,
            lambda s: F.transform(
                s, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - x, F.lit(WINDOW)))
            ),
        )
        return F.aggregate(added, F.lit(0), lambda total, x: total + x)

    def pairs(left: Column, right: Column, apart: int) -> Column:
        return F.zip_with(left, F.slice(right, apart + 1, F.size(right)), lambda x, y: F.xxhash64(x, y))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]),
    )
    # A repeated window of five holds a repeated run of four, and most texts
    # have none; runs of four take two cheap passes.
    runs = _let(pairs(words, words, 1), lambda two: pairs(two, two, 2))
    counted = _let(
        runs,
        lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(windows)).otherwise(F.lit(0)),
    )
    return F.when(F.size(words) > WINDOW, counted).otherwise(F.lit(0))


def measure_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts and ratios that the rules look at.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word, equal
    to an earlier line), ``n_repeat_words`` (words in five-word windows that
    occur twice or more), and the ratios named in ``RULES``. A null text
    counts as empty: all counts and ratios are 0.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+")
    )
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    split = _with_computed(docs, {"_words": words, "_lines": lines})
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": _occurrences(text, SYMBOLS),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_words(F.col("_words")),
        "_n_lines": F.size("_lines"),
        "_n_exclamations": _occurrences(text, "!"),
        "_n_stop_words": F.size(F.filter("_words", lambda w: w.isin(STOP_WORDS))),
    }
    counted = _with_computed(split, {name: c.cast("bigint") for name, c in counts.items()})
    per = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    ratios = {
        "mean_word_length": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "exclamations_per_word": per("_n_exclamations", "n_words"),
        "stop_word_ratio": per("_n_stop_words", "n_words"),
        "dup_line_ratio": per("n_dup_lines", "_n_lines"),
    }
    return counted.withColumns(ratios).drop("_words", "_lines", "_n_lines", "_n_exclamations", "_n_stop_words")


def apply_quality_rules(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Judge every document by the threshold table ``rules``.

    Adds the measures, ``base_failed`` (under 10 words, or over a fifth of
    the words in repeated windows), ``failed_rules`` (names of the measures
    outside their thresholds) and ``kept``. Null and empty texts fail. Each
    row is judged alone, so repeated rows get equal verdicts, and an empty
    table gives an empty result. Columns of ``docs`` that share a name with
    a measure are replaced.
    """
    broken = [
        F.when(
            (F.col("n_words") >= r.min_words) & ~F.col(r.measure).between(F.lit(r.low), F.lit(r.high)),
            F.lit(r.measure),
        )
        for r in rules
    ]
    judged = measure_quality(docs, text_col).withColumns(
        {
            "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
            "failed_rules": F.array_compact(F.array(*broken)),
        }
    )
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
