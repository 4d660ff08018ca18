"""Quality rules for web text, compiled into Spark expressions.

``RULES`` is a table of measures with the range that good text keeps to. It is
compiled into columns of one projection over the text: no user function runs and
nothing is shuffled, so the filter costs one scan of any corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_lake.llm.expressions import bind, computed

#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"

#: Frequent function words; running text in these languages always has some.
#: They cover the common languages written in the letters of Western Europe.
STOP_WORDS = {
    "en": "the of and to a in is it that for was with be this on are by as",
    "de": "der die und das den von zu mit ist des im ein eine nicht auf für",
    "fr": "le la les de des et un une du en est que qui dans pour sur",
    "es": "el la los las de que y en un una del se con para por es",
    "it": "il la di che e un una per non con del della sono",
    "pt": "o a os as de que e do da em um uma para com não",
    "nl": "de het een en van in is dat op te zijn met voor niet",
    "sv": "och att det som en på är av för med den till inte",
    "da": "og at det som en på er af for med den til ikke",
    "fi": "ja on ei että oli se hän mutta ovat myös kun",
    "id": "yang dan di ini itu dengan untuk tidak dari dalam",
}
#: Letters for which there is no list: all but those of Western Europe. The gap leaves out punctuation and symbols.
OTHER_LETTERS = r"[\u0100-\u0151\u0154-\u1FFF\u2C00-\uD7FF]+"


@dataclass(frozen=True)
class Rule:
    """``measure`` (SQL over the counts below) must lie in ``low`` to ``high``."""

    name: str
    measure: str
    low: float
    high: float


#: Counts that measures can use: n_words, word_chars, n_symbols, n_lines,
#: n_dup_lines, n_repeat_words, n_stop_words, n_cut_lines (lines ending in dots),
#: n_other_letters. Text with over 2% of other letters has no list of stop words.
RULES = (
    Rule("length", "n_words", 50, 1e18),
    Rule("word_length", "try_divide(word_chars, n_words)", 2, 15),
    Rule("symbols", "try_divide(n_symbols, n_words)", 0, 0.2),
    Rule("stop_words", "if(50 * n_other_letters > word_chars, 1, try_divide(n_stop_words, n_words))", 0.03, 1),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0, 0.7),
    Rule("cut_lines", "try_divide(n_cut_lines, n_lines)", 0, 0.5),
)


def _windows(words: Column) -> Column:
    """Hash of each three-word window, in text order."""

    def window(word: Column, place: Column) -> Column:
        return F.xxhash64(word, F.get(words, place + 1), F.get(words, place + 2))

    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), window)


def _repeated(windows: Column) -> Column:
    """Hashes that occur twice or more."""
    in_order = F.sort_array(windows)
    return bind(
        in_order, lambda x: F.array_distinct(F.filter(x, lambda hash_, i: F.equal_null(hash_, F.get(x, i + 1))))
    )


def _repeat_places(windows: Column, repeated: Column) -> Column:
    """Places, in order, of the windows whose hash is among ``repeated``.

    Most texts repeat few windows, and looking each window up in that list is
    fastest. The time of that grows with the list, so texts that repeat many
    sort their windows with their places instead, which puts equal ones side by
    side. Both ways give the same places.
    """

    def beside_equal(entry: Column, i: Column, entries: Column) -> Column:
        before, after = (F.equal_null(entry["hash"], F.get(entries, i + step)["hash"]) for step in (-1, 1))
        return before | after

    listed = F.array_compact(F.transform(windows, lambda x, i: F.when(F.array_contains(repeated, x), i)))
    entries = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))
    sorted_ = bind(
        entries,
        lambda all_: F.array_sort(
            F.transform(F.filter(all_, lambda x, i: beside_equal(x, i, all_)), lambda x: x["place"])
        ),
    )
    return F.when(F.size(repeated) <= 32, listed).otherwise(sorted_)


def _n_repeat_words(words: Column) -> Column:
    """Words covered by three-word windows that the text holds twice or more."""
    return bind(
        _windows(words),
        lambda windows: bind(
            _repeated(windows),
            lambda repeated: F.when(F.size(repeated) == 0, 0).otherwise(
                bind(_repeat_places(windows, repeated), _covered)
            ),
        ),
    )


def _covered(places: Column) -> Column:
    """Number of words that the windows at ``places`` cover together."""
    after = F.transform(places, lambda x, i: F.least(F.coalesce(F.get(places, i + 1) - x, F.lit(3)), F.lit(3)))
    return F.aggregate(after, F.lit(0), lambda total, x: total + x)


def _counts(text: Column) -> Column:
    """Struct of all counts of a text."""
    stop_words = sorted({word for words in STOP_WORDS.values() for word in words.split()})

    def of(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.char_length(F.array_join(words, "")),
            "n_symbols": F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOLS, "")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _n_repeat_words(words),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(stop_words))),
            "n_other_letters": F.char_length(text) - F.char_length(F.regexp_replace(text, OTHER_LETTERS, "")),
            "n_cut_lines": F.size(F.filter(lines, lambda line: line.rlike(r"(\.\.\.|…)\s*$"))),
        }
        return F.struct(*[count.cast("long").alias(name) for name, count in counts.items()])

    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(words, lambda w: bind(lines, lambda x: of(w, x)))


def apply_quality_rules(
    docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Every row of ``docs`` with its counts, ``base_failed``, ``failed_rules`` and ``kept``.

    A text fails the base check with under 50 words, or with more than half of
    its words in repeated three-word windows. ``kept`` is true if it passes that
    and every rule; ``failed_rules`` names the rules it breaks. A null or blank
    text has no words and fails. A column of ``docs`` that is named like a
    result column, in any case, is replaced.
    """
    results = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results += ["base_failed", "failed_rules", "kept"]
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    counted = computed(docs.select(row.alias("_row"), text.alias("_text")), ["_row"], _counts(F.col("_text")))
    # A ratio over no words or lines is null and breaks its rule.
    breaks = [
        F.when(F.expr(f"coalesce({rule.measure} between {rule.low} and {rule.high}, false)"), None).otherwise(rule.name)
        for rule in rules
    ]
    judged = counted.withColumn(
        "base_failed",
        (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    ).withColumn("failed_rules", F.array_compact(F.array(*breaks)))
    judged = judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    own = [F.col(f"_row.`{name}`") for name in docs.columns if name.lower() not in results]
    return judged.select(*own, *results)
