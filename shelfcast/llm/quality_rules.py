"""Line-first cleaning: drop lines that break a rule, then documents that lose too much text.

Every line is tested on its own for three faults: marks in place of prose (symbols or
exclamation marks all over it), navigation (a row of separated menu entries) and
boilerplate (licence, copyright or cookie notices). The last two are judged against the
words of the line, as a whole article may be one line. What is left of the document decides
whether it stays. Documents with very few words, or made largely of repeated five-word
windows, are rejected whatever their lines look like.

Everything is evaluated inside the row with built-in functions: no shuffle, and no
Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.documents import WORD, as_one_column, computed_once, with_text

SYMBOLS = r"[#*$%&|<>]"
#: Anything but letters, combining marks, digits and white space.
MARKS = r"[^\p{L}\p{M}\p{N}\s]"
#: Marks that prose has few of: symbols, sentence marks beside each other, and rows of dots.
ODD_MARKS = (
    r"[[^\p{L}\p{M}\p{N}\s\p{Po}\p{Pi}\p{Pf}]#%&*@/\\·•]|[!?,;:](?=[!?,;:])|(?<=[!?,;:])[!?,;:]|\.(?=\.{3})|(?<=\.{3})\."
)
#: Entries of a menu or breadcrumb line.
SEPARATORS = r"(?:^|\s)[|»›•·>]+(?=\s|$)"
BOILERPLATE = (
    r"(?i)all rights reserved|licensed under|copyright (?:\(c\)|©|\d{4})|terms of (?:use|service)"
    r"|privacy policy|accept (?:all )?cookies|enable javascript|sign up for our newsletter"
)
#: Words of a line for each separator, and for each boilerplate phrase, above which it is prose.
ENTRY_WORDS, NOTICE_WORDS = 8, 30
WINDOW = 5


def line_fault(line: Column, max_marks: float = 0.2, min_separators: int = 3) -> Column:
    """The first rule that a line breaks: 'marks', 'navigation' or 'boilerplate'; null for a good line."""
    words, separators = F.regexp_count(line, F.lit(WORD)), F.regexp_count(line, F.lit(SEPARATORS))
    # Short sentences are rich in marks too, but in those of prose.
    odd = (F.regexp_count(line, F.lit(ODD_MARKS)) >= 3) | ~line.rlike(r"[\p{L}\p{N}]")
    return (
        F.when((F.regexp_count(line, F.lit(MARKS)) > max_marks * F.length(line)) & odd, "marks")
        .when((separators >= min_separators) & (ENTRY_WORDS * separators >= words), "navigation")
        .when(line.rlike(BOILERPLATE) & (NOTICE_WORDS * F.regexp_count(line, F.lit(BOILERPLATE)) >= words), "boilerplate")
    )


def _repeat_words(order: Column) -> Column:
    """Words covered by the windows that share their hash with another one.

    ``order`` has (hash, position) of every window, sorted. Each repeated window, taken
    by position, adds the words that the one before it has not covered.
    """
    repeated = F.filter(
        order,
        lambda x, i: (x["hash"] == F.get(order, i - 1)["hash"]) | (x["hash"] == F.get(order, i + 1)["hash"]),
    )
    positions = F.sort_array(F.transform(repeated, lambda x: x["at"]))
    return F.aggregate(
        positions,
        F.struct(F.lit(0).alias("covered"), F.lit(-WINDOW).alias("last")),
        lambda acc, at: F.struct(
            (acc["covered"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("covered"), at.alias("last")
        ),
        lambda acc: acc["covered"],
    )


def judge(
    docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20, max_lost: float = 0.5
) -> DataFrame:
    """Each document with its counts, cleaned text and verdict.

    Returns (doc, clean_text, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept), ``doc`` being the input row. A null text counts
    as empty, an empty text has too few words and fails. A document is kept unless it
    has fewer than ``min_words`` words, more than ``max_repeat_percent`` percent of its
    words lie in repeated windows, or its faulty lines hold more than ``max_lost`` of
    its word characters.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    words = as_one_column(docs).select(
        "doc",
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD)).alias("lines"),
    )
    windows = words.select(
        "*",
        F.size("words").alias("n_words"),
        F.when(
            F.size("words") > WINDOW,
            F.transform(
                F.sequence(F.lit(0), F.size("words") - WINDOW),
                lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]),
            ),
        ).alias("hashes"),
        F.filter("lines", lambda x: line_fault(x).isNull()).alias("good"),
    )
    ordered = windows.select(
        "doc", "words", "lines", "good", "n_words",
        F.when(
            F.size(F.array_distinct("hashes")) < F.size("hashes"),
            F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
        ).alias("order"),
    )
    left = F.regexp_replace(F.concat_ws("", "good"), r"[\x20\x09-\x0D]+", "")
    counted = ordered.select(
        "doc",
        F.array_join("good", "\n").alias("clean_text"),
        F.col("n_words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.regexp_count(F.coalesce(F.col("doc.text"), F.lit("")), F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_repeat_words(F.col("order")), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.when(F.size("good") < F.size("lines"), F.length(left)).alias("left_chars"),
    )
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    loses = F.coalesce(F.col("left_chars") < (1 - max_lost) * F.col("word_chars"), F.lit(False))
    return counted.select(
        "doc", "clean_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), computed_once(~failed & ~loses).alias("kept"),
    )


def clean(docs: DataFrame, **limits) -> DataFrame:
    """The kept documents, without their faulty lines; columns as in ``docs``."""
    return judge(docs, **limits).where("kept").select(*with_text(docs.columns, F.col("clean_text")))
