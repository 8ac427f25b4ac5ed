"""Rule-based quality filter: a threshold table compiled into one Spark projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Very frequent words of English, German, French and Spanish prose.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on that the this to was with "
    "als auf das dem den der die ein eine für im in ist mit nicht sich sie und von zu "
    "au aux dans de des du elle en est et il la le les par pour que qui sur un une "
    "al con de del el en es la las lo los no para por que se su un una y"
).split()

#: Rule, measured ratio, smallest and largest value that passes (None: no bound).
THRESHOLDS: tuple[tuple[str, str, float | None, float | None], ...] = (
    ("word length", "word_chars / n_words", 2.0, 20.0),
    ("symbols per word", "n_symbols / n_words", None, 0.25),
    ("stop words", "n_stop_words / n_words", 0.02, None),
    ("repeated lines", "n_dup_lines / n_lines", None, 0.5),
)

#: Repeated word windows count from this length on.
WINDOW = 8


def _repeated_words() -> list[dict[str, Column]]:
    """Steps that count the words lying in word windows found more than once in their text.

    Window hashes are built by doubling. Only texts with a repeated window sort them.
    """
    def doubled(of: str, by: int) -> Column:
        return F.expr(f"zip_with({of}, slice({of}, {by + 1}, greatest(size({of}), 1)), (a, b) -> xxhash64(a, b))")

    near = "(e.hash <=> get(windows, i - 1).hash) OR (e.hash <=> get(windows, i + 1).hash)"
    return [
        {"h1": F.expr("transform(words, w -> xxhash64(w))")},
        {"h2": doubled("h1", 1)},
        {"h4": doubled("h2", 2)},
        {"h8": F.slice(doubled("h4", 4), 1, F.greatest(F.size("h4") - WINDOW + 1, F.lit(0)))},
        {
            "windows": F.expr(
                "CASE WHEN size(array_distinct(h8)) < size(h8) THEN sort_array(transform(h8, (h, i) -> struct(h AS hash, i AS place))) END"
            )
        },
        {"places": F.expr(f"sort_array(transform(filter(windows, (e, i) -> {near}), e -> e.place))")},
        {
            "n_repeat_words": F.expr(
                f"coalesce(aggregate(zip_with(places, slice(places, 2, size(places)), (a, b) -> coalesce(least(b - a, {WINDOW}), {WINDOW})),"
                " 0L, (s, x) -> s + x), 0L)"
            )
        },
    ]


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row of docs, in a struct column ``row``, with the counts that the rules use."""
    space = "[ \\t\\n\\x0B\\f\\r]+"
    text = F.coalesce(text_col, F.lit(""))
    df = docs.select(F.struct("*").alias("row"), text.alias("body"))
    steps = [
        {
            "words": F.filter(F.split("body", space), lambda w: w != ""),
            "lines": F.filter(F.split("body", "\n"), lambda x: x.rlike("[^ \\t\\n\\x0B\\f\\r]")),
            "n_symbols": F.char_length(F.regexp_replace("body", "[^#*$%&|<>]+", "")).cast("long"),
        },
        *_repeated_words(),
    ]
    keep = ["row", "words", "lines", "n_symbols"]
    df = df.withColumns(steps[0]).select(*keep)
    for step in steps[1:]:
        df = df.withColumns(step)
    # The id is never negative. It keeps later filters above this step; pushed below it, they
    # would repeat all the steps inside one another.
    counted = F.when(F.monotonically_increasing_id() >= 0, F.col("n_repeat_words")).alias("n_repeat_words")
    return df.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        counted,
    )


def passes_thresholds() -> Column:
    """The threshold table as one condition over the measures."""
    passed = F.lit(True)
    for _, ratio, least, most in THRESHOLDS:
        value = F.expr(ratio)
        if least is not None:
            passed &= value >= least
        if most is not None:
            passed &= value <= most
    return passed


def judged(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row of docs, in a struct column ``row``, with its measures and the verdict ``kept``.

    base_failed: fewer than 20 words, or over 30 % of the words lie in 8-word windows that the text
    repeats. Such rows are never kept; the others are kept if they pass every threshold. A NULL
    or empty text has no words and fails. Repeated rows are judged alike.
    """
    measured = text_measures(docs, text_col)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    verdict = F.when(F.col("base_failed"), False).otherwise(F.coalesce(passes_thresholds(), F.lit(False)))
    return measured.withColumn("base_failed", failed).withColumn("kept", verdict)


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of docs that the rules keep, unchanged."""
    return judged(docs).where("kept").select("row.*")
