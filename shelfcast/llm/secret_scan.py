"""Finds credentials in text: known forms, and strings that look randomly generated.

Known forms are assignments to password-like names, access key ids and long hexadecimal
strings. Beyond these, every long run of key characters is put to a
battery of tests. Its encoding (hexadecimal, base 32 or base 64) is inferred from the
characters used, then

* a chi-squared statistic over the alphabet tells whether characters are spread more
  evenly than those of ordinary identifiers, which repeat themselves more than chance,
* a runs test about the middle of the alphabet and the correlation of neighbours rule
  out ordered strings such as an alphabet or a counter.

Short strings can't reach small p-values. The Benjamini-Hochberg step over a document's
candidates weighs each by its length, so that many short candidates don't use up the
share of false discoveries that long ones are allowed.

Built-in functions only: no shuffle, and no Python on the executors. Arrays are gone
through in blocks, so that a text with many secrets takes time in proportion to them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.documents import as_one_column, computed_once, with_text

ASSIGNMENT = (
    r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
#: Kind, pattern; in the order that breaks ties between spans with the same start.
KINDS = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}",
    "random": r"(?<![A-Za-z0-9+/_\x00-])[A-Za-z0-9+/_\x00-]{20,}={0,2}",
}
MIN_VALUE = 6
#: Takes the place of each character of a known form, before random strings are looked for.
HIDDEN = "\0"
SPAN = "struct<start:int,rank:int,kind:string,end:int,value:string,byte:int>"
#: Elements of an array that are gone through together.
BLOCK = 512

#: Encoding: its characters in order, and how many times more often than by chance two
#: characters of an ordinary string agree.
ENCODINGS = {
    "hex": ("0123456789abcdef", 2.0),
    "base32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 2.0),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 3.0),
}


def _scan(
    items: Column, state: Column, kind: str, step: Callable[[Column, Column, Column], tuple[Column, Column]],
    shared: Callable[[Column, Column], Column] = lambda state, block: F.lit(0),
) -> Column:
    """What ``step`` gives for each element, as an array of type ``kind``.

    ``step`` gets the state after the elements before, an element, and what ``shared``
    made of the state and the elements of a whole block. It returns the new state and the
    element's result. Appending copies an array, and naming a column copies its value, so
    that both would take quadratic time without blocks. ``items`` must be a column.
    """
    empty = F.array().cast(f"array<{kind}>")

    def add(acc: Column, item: Column) -> Column:
        after, result = step(acc["state"], item, acc["shared"])
        return F.struct(after.alias("state"), F.concat(acc["results"], F.array(result)).alias("results"), acc["shared"].alias("shared"))

    def block(done: Column, number: Column) -> Column:
        part, before = F.slice(items, number * BLOCK + 1, BLOCK), F.element_at(done, -1)["state"]
        begin = F.struct(before.alias("state"), empty.alias("results"), shared(before, part).alias("shared"))
        end = F.aggregate(part, begin, add, lambda acc: F.struct(acc["state"].alias("state"), acc["results"].alias("results")))
        return F.concat(done, F.array(end))

    numbers = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int"))
    blocks = F.aggregate(numbers, F.array(F.struct(state.alias("state"), empty.alias("results"))), block)
    return F.when(F.size(items) > 0, F.flatten(F.transform(blocks, lambda x: x["results"]))).otherwise(empty)


def _with_spans(rows: DataFrame, text: str, kinds: list[str]) -> DataFrame:
    """``rows`` with a column for each kind: the spans of its hits in the column ``text``.

    Splitting at the pattern gives the text between the hits, so that running lengths
    are the positions.
    """
    before = [F.col(c) for c in rows.columns]
    hits = rows.select(*before, *[F.regexp_extract_all(text, F.lit(KINDS[k]), F.lit(0)).alias(k) for k in kinds])
    pairs = hits.select(
        *before,
        *[
            F.when(
                F.size(k) > 0,
                F.zip_with(F.slice(F.split(text, KINDS[k], -1), 1, F.size(k)), k, lambda g, h: F.struct(g.alias("gap"), h.alias("hit"))),
            ).alias(k)
            for k in kinds
        ],
    )

    def spans(kind: str) -> Column:
        def step(state: Column, pair: Column, _: Column) -> tuple[Column, Column]:
            start, byte, length = state["end"] + F.length(pair["gap"]), state["byte"] + F.octet_length(pair["gap"]), F.length(pair["hit"])
            span = F.struct(
                start.alias("start"), F.lit(list(KINDS).index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                (start + length).alias("end"), pair["hit"].alias("value"), byte.alias("byte"),
            )
            return F.struct((start + length).alias("end"), (byte + length).alias("byte")), span

        return _scan(F.col(kind), F.struct(F.lit(0).alias("end"), F.lit(0).alias("byte")), SPAN, step)

    return pairs.select(*before, *[spans(k).alias(k) for k in kinds])


def _replaced(text: Column, spans: Column, mask: str, each: bool) -> Column:
    """``text`` with ``mask`` for each character of the spans, or once for each stretch of overlapping spans.

    All characters of a span have one byte. Places are counted in bytes, as finding a
    character in a text means going through it.
    """

    def stop(span: Column) -> Column:
        return span["byte"] + span["end"] - span["start"]

    def shared(end: Column, block: Column) -> Column:
        content = F.substring(text.cast("binary"), end + 1, F.greatest(F.array_max(F.transform(block, stop)) - end, F.lit(0)))
        return F.struct(end.alias("begin"), content.alias("content"))

    def step(end: Column, span: Column, near: Column) -> tuple[Column, Column]:
        gap = F.substring(near["content"], end - near["begin"] + 1, F.greatest(span["byte"] - end, F.lit(0))).cast("string")
        times = F.greatest(stop(span) - F.greatest(end, span["byte"]), F.lit(0)) if each else (span["byte"] >= end).cast("int")
        after = F.greatest(end, stop(span))
        return after, F.struct(F.concat(gap, F.repeat(F.lit(mask), times)).alias("text"), after.alias("end"))

    return _scan(spans, F.lit(0), "struct<text:string,end:int>", step, shared)


def _joined(text: Column, parts: Column) -> Column:
    """The text that the parts of ``_replaced`` make up."""
    rest = F.substring(text.cast("binary"), F.element_at(parts, -1)["end"] + 1, F.octet_length(text)).cast("string")
    return F.concat(F.array_join(F.transform(parts, lambda x: x["text"]), ""), rest)


def _below(z: Column) -> Column:
    """Normal distribution function, by a logistic approximation that is right to 0.0002."""
    return 1 / (1 + F.exp(-(1.5976 * z + 0.07056 * z * z * z)))


def _battery(value: Column) -> Column:
    """p-value of ``value`` as an ordinary string; 1 if its order isn't that of random characters."""
    plain = F.translate(F.rtrim(value, F.lit("=")), "-_", "+/")
    encoding = (
        F.when(plain.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), "hex")
        .when(plain.rlike("^[A-Z2-7]+$"), "base32")
        .otherwise("base64")
    )
    tests = F.lit(None).cast("double")
    for name, (alphabet, agreement) in ENCODINGS.items():
        text = F.lower(plain) if name == "hex" else plain
        tests = F.when(encoding == name, _tests(text, alphabet, agreement)).otherwise(tests)
    return tests


def _tests(text: Column, alphabet: str, agreement: float) -> Column:
    size, middle = len(alphabet), len(alphabet) // 2
    codes = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
    start = F.struct(
        F.lit(0.0).alias("n"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("squares"), F.lit(0.0).alias("products"),
        F.lit(0.0).alias("high"), F.lit(1.0).alias("runs"), F.lit(-1.0).alias("last"), F.lit(0.0).alias("first"),
    )

    def add(a: Column, code: Column) -> Column:
        x = code.cast("double")
        begun = a["last"] >= 0
        turned = begun & ((x >= middle) != (a["last"] >= middle))
        return F.struct(
            (a["n"] + 1).alias("n"), (a["sum"] + x).alias("sum"), (a["squares"] + x * x).alias("squares"),
            (a["products"] + F.when(begun, x * a["last"]).otherwise(0.0)).alias("products"),
            (a["high"] + (x >= middle).cast("double")).alias("high"),
            (a["runs"] + turned.cast("double")).alias("runs"), x.alias("last"),
            F.when(begun, a["first"]).otherwise(x).alias("first"),
        )

    def finish(a: Column) -> Column:
        n, mean = a["n"], a["sum"] / a["n"]
        agreeing = F.aggregate(
            F.array_distinct(F.split(text, "")), F.lit(0.0),
            lambda acc, c: acc + F.pow(F.length(text) - F.length(F.replace(text, c, F.lit(""))), F.lit(2)),
        )
        chi = size * agreeing / n - n
        beyond = (agreement - 1) * (n - 1)
        uneven = (chi - (size - 1 + beyond)) / F.sqrt(2 * (size - 1) + 4 * beyond)
        expected = 1 + 2 * a["high"] * (n - a["high"]) / n
        runs = (a["runs"] - expected) / F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))
        spread = a["squares"] - n * mean * mean
        along = a["products"] - mean * (2 * a["sum"] - a["first"] - a["last"]) + (n - 1) * mean * mean
        serial = along / F.greatest(spread, F.lit(1e-9)) * F.sqrt(n)
        random_order = (F.abs(runs) < 3) & (F.abs(serial) < 3)
        return F.when(random_order, _below(uneven)).otherwise(1.0)

    return F.aggregate(codes, start, add, finish)


def find_secrets(docs: DataFrame, false_share: float = 0.05) -> DataFrame:
    """Each document with the spans of its secrets: (doc, spans).

    ``doc`` is the input row; ``spans`` has (start, rank, kind, end, value) in order of
    start, positions in code points, end exclusive. Spans of the kinds 'assign',
    'access' and 'hex' are all matches of their patterns, each kind by itself; 'random'
    has the strings that pass the randomness tests with at most ``false_share`` expected
    false discoveries and overlap none of the former. A null text has no spans.
    """
    texts = as_one_column(docs).select("doc", F.coalesce(F.col("doc.text"), F.lit("")).alias("text"))
    based = _with_spans(texts, "text", ["assign", "access", "hex"]).select(
        "doc", "text",
        F.sort_array(
            F.concat(
                F.filter("assign", lambda x: F.length(F.regexp_extract(x["value"], ASSIGNMENT, 2)) >= MIN_VALUE),
                F.col("access"), F.col("hex"),
            )
        ).alias("known"),
    )
    parts = based.select("doc", "text", "known", F.when(F.size("known") > 0, _replaced(F.col("text"), F.col("known"), HIDDEN, each=True)).alias("parts"))
    rest = parts.select("doc", "known", F.when(F.size("parts") > 0, _joined(F.col("text"), F.col("parts"))).otherwise(F.col("text")).alias("rest"))
    fresh = _with_spans(rest, "rest", ["random"]).select(
        "doc", "known",
        F.transform(
            F.filter("random", lambda x: ~x["value"].contains(HIDDEN) & ~x["value"].rlike("^[0-9]+$")),
            lambda x: F.struct(x.alias("span"), _battery(x["value"]).alias("p")),
        ).alias("tested"),
    )
    weighed = fresh.select("doc", "known", F.when(F.size("tested") > 0, F.col("tested")).alias("tested")).select(
        "doc", "known", "tested",
        computed_once(
            F.aggregate("tested", F.lit(0.0), lambda a, x: a + F.length(x["span"]["value"])) / F.size("tested")
        ).alias("mean"),
    )
    scored = weighed.select(
        "doc", "known",
        F.transform(
            "tested",
            lambda x: F.struct((x["p"] * F.col("mean") / F.length(x["span"]["value"])).alias("p"), x["span"].alias("span")),
        ).alias("tested"),
    ).select("doc", "known", "tested", F.sort_array(F.transform("tested", lambda x: x["p"])).alias("order"))
    limited = scored.select(
        "doc", "known", "tested",
        F.array_max(
            F.filter("order", lambda p, i: p <= false_share * (i + 1) / F.size("order"))
        ).alias("limit"),
    )
    found = F.transform(F.filter("tested", lambda x: x["p"] <= F.col("limit")), lambda x: x["span"])
    return limited.select(
        "doc",
        computed_once(
            F.sort_array(F.when(F.col("limit").isNull(), F.col("known")).otherwise(F.concat("known", found)))
        ).alias("spans"),
    )


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def mask_secrets(docs: DataFrame, mask: str = "[secret]", **limits) -> DataFrame:
    """The documents with every found span replaced by ``mask``; overlapping spans become one.

    All documents stay, and texts without a secret don't change.
    """
    text = F.col("doc.text")
    parts = find_secrets(docs, **limits).select("doc", computed_once(_replaced(text, F.col("spans"), mask, each=False)).alias("parts"))
    return parts.select(*with_text(docs.columns, F.when(F.size("parts") > 0, _joined(text, F.col("parts"))).otherwise(text)))
