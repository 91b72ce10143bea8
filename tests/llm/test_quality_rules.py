"""Quality rules against a plain per-text version."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shelfcast.llm.quality_rules import clean, judge, line_fault

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), failed)


def odd_texts():
    rng = random.Random(3)
    made = [" ".join(rng.choice("ab cde\nf g\n".split(" ")) for _ in range(rng.randrange(60))) for _ in range(80)]
    return made + [None, "", " \n\t ", "é" * 50, "a b c d e a b c d e", "x " * 3000, "a b c\x1cd", "😀 # | <b>\n\n😀 # | <b>"]


def test_counts_match_the_plain_version(make_docs):
    texts = odd_texts()
    rows = judge(make_docs(list(enumerate(texts)))).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row)[1:] == counts(texts[row.doc_id]), repr(texts[row.doc_id])


def test_faulty_lines_go_and_emptied_documents_with_them(make_docs):
    prose = "The river rose slowly over the old stone bridge that day. Nobody in town had seen such water."
    menu = "Home | News | Sport | Weather | Contact | About us | More news"
    docs = make_docs([
        (1, prose), (2, f"{menu}\n{prose}"), (3, f"{prose}\nAll rights reserved. Nothing may be copied."),
        (4, f"{menu}\n{menu} again\nShort end."), (5, "What%%% is$$$ this&&& supposed### to*** be%%% then$$$ my&&& good### old*** friend%%%"),
    ]).withColumn("kept", F.lit("own")).withColumn("words", F.lit(7))
    rows = {r.doc_id: r for r in clean(docs).collect()}
    assert set(rows) == {1, 2, 3}
    assert {r.text for r in rows.values()} == {prose}
    assert all(r.kept == "own" and r.words == 7 and r.n_chars == len(prose) for r in rows.values())


def test_articles_on_one_line_may_mention_notices_and_hold_separators(make_docs):
    words = [f"word{i}" for i in range(300)]
    texts = [" ".join([*words[:90], x, *words[90:150], x, *words[150:]]) for x in ("privacy policy", "> quoted > twice", "• point")]
    texts.append(" ".join([*words[:9], "•", *words[9:40], "•", *words[40:80], "•", *words[80:]]))
    assert {r.doc_id: r.text for r in clean(make_docs(list(enumerate(texts)))).collect()} == dict(enumerate(texts))


def test_short_sentences_are_no_rows_of_marks(spark):
    good = ["Yes.", "Les.", '"Oui."', "Well...", "What?!", "«No.»", "U.S.A.", "好，好，好。", "(Ja.)"]
    bad = ["WOW!! BUY!! NOW!!", "a%%% b&&& c***", "* * *", "1 ........ 2", "#", "--"]
    lines = spark.createDataFrame([(x,) for x in good + bad], "line string")
    faults = {r.line: r.fault for r in lines.select("line", line_fault(F.col("line")).alias("fault")).collect()}
    assert faults == dict.fromkeys(good) | dict.fromkeys(bad, "marks")


def test_empty_table(make_docs):
    assert judge(make_docs([])).count() == 0
