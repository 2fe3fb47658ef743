"""Personal data in texts: fixed formats, and identifiers found through the labels before them.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their format. The
texts also hold identifiers of no known format, in contexts such as `Contact: ...` or `my number is
...`. These are learned by bootstrapping: known entities are seeds, the words before and after them
are patterns, and a few rounds of scoring over the pattern-instance graph raise patterns whose
values are mostly known and values that stand in trusted patterns. Values in patterns of high
confidence are reported too.

Only built-in Spark expressions are used. The possessive patterns below match what their plain
forms match, in time linear in the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import saved

# Spans sort by their start, then their kind.
SPAN = "array<struct<start:int,kind:int,end:int,value:string,before:string,after:string>>"


@dataclass(frozen=True)
class Format:
    name: str
    needs: str  # a character that every match holds, or empty
    pattern: str
    passes: Callable[[Column], Column]


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _luhn(digits: Column) -> Column:
    """The Luhn checksum over up to 19 digits: every second digit from the right is doubled."""
    reverse = F.rpad(F.reverse(digits), 19, "0")
    total = F.lit(0)
    for i in range(19):
        digit = F.ascii(F.substring(reverse, i + 1, 1)) - 48
        total = total + (digit if i % 2 == 0 else 2 * digit - F.when(digit > 4, 9).otherwise(0))
    return total % 10 == 0


OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
FORMATS = (
    Format("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True)),
    Format("ip", ".", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda m: m.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")),
    Format("card", "", r"[0-9](?:[ -]?[0-9])++", lambda m: F.when(F.length(_digits(m)).between(12, 19), _luhn(_digits(m))).otherwise(False)),
    Format("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15)),
)
KINDS = tuple(f.name for f in FORMATS) + ("labelled",)
#: A value that holds a digit, with the groups of digits that follow it. It begins after a label's
#: sign or at the start of a word that is no label itself.
VALUE = (
    r"""(?<![\p{L}0-9])(?:(?<=[:=#] {0,3}["']?)|(?<![^\s"'(<\[])(?!\p{L}{2,30}+[:=#]))"""
    r"""[^\s"'0-9]{0,80}+[0-9](?:[^\s"']{2,}+|[^\s"']?+(?= \(?[0-9]))(?: \(?[0-9][^\s"']*+)*+"""
)
#: The context before a value is a label with its sign, or two words; after it, two words.
BEFORE = r"""(?<!\p{L})(\p{L}{2,30}+ {0,3}+[:=#]|\p{L}{1,30}+ {1,3}+\p{L}{1,30}+) {0,3}+["'(<\[]{0,3}+$"""
AFTER = r"""^["')>\]]{0,3}+ {1,3}+(\p{L}{1,30}+ {1,3}+\p{L}{1,30}+)"""
CONTEXT_CHARS = 80


def _located(text: Column, pattern: str) -> Column:
    """array of (start, value, left, right): all matches with their positions in code points and
    the text around them, up to the next match."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(
        F.split(text, pattern, -1),
        lambda g: F.struct(F.length(g).alias("gap"), F.substring(g, -CONTEXT_CHARS, CONTEXT_CHARS).alias("left"), F.substring(g, 1, CONTEXT_CHARS).alias("right")),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,value:string,left:string,right:string>>").alias("out"))

    def step(acc: Column, x: Column) -> Column:
        begins = acc["at"] + x["gap"]
        return F.struct(
            (begins + F.length(x["value"])).alias("at"),
            F.concat(acc["out"], F.array(F.struct(begins.alias("start"), x["value"], x["left"], x["right"]))).alias("out"),
        )

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda g, v: F.struct(g["gap"].alias("gap"), g["left"].alias("left"), v.alias("value")))
    pairs = F.zip_with(
        pairs, F.slice(gaps, F.lit(2), F.size(found)),
        lambda p, g: F.struct(p["gap"].alias("gap"), p["left"].alias("left"), p["value"].alias("value"), g["right"].alias("right")),
    )
    return F.aggregate(pairs, start, step, lambda acc: acc["out"])


def _context(around: Column, pattern: str) -> Column:
    """The words of a context in lower case, a label's sign as a colon; empty without words."""
    words = F.lower(F.regexp_extract(around, pattern, 1))
    return F.regexp_replace(F.regexp_replace(words, " *[:=#]$", ":"), " +", " ")


def _spans_of(text: Column, kind: int) -> Column:
    f = FORMATS[kind]

    def span(m: Column) -> Column:
        return F.struct(
            m["start"].alias("start"), F.lit(kind).alias("kind"), (m["start"] + F.length(m["value"])).alias("end"),
            m["value"].alias("value"), _context(m["left"], BEFORE).alias("before"), _context(m["right"], AFTER).alias("after"),
        )

    hits = F.filter(_located(text, f.pattern), lambda m: f.passes(m["value"]))
    worth_a_look = F.contains(text, F.lit(f.needs)) if f.needs else text.rlike("[0-9][ -]?[0-9]")
    return F.when(worth_a_look, F.transform(hits, span).cast(SPAN)).otherwise(F.array().cast(SPAN))


def format_spans(text: Column) -> Column:
    """All matches of the fixed formats: (start, kind, end, value, before, after), by start, then kind."""
    return F.array_sort(F.concat(*[_spans_of(text, kind) for kind in range(len(FORMATS))]))


def possible_values(text: Column) -> Column:
    """All values that hold a digit, with their contexts, as spans of kind `labelled`."""

    def span(m: Column) -> Column:
        value = F.regexp_replace(m["value"], r"[.,;:!?)\]]+$", "")
        cut = F.substring(m["value"], F.length(value) + 1, CONTEXT_CHARS)
        after = F.when(cut == "", _context(m["right"], AFTER)).otherwise("")  # contexts end with the sentence
        return F.struct(
            m["start"].alias("start"), F.lit(len(FORMATS)).alias("kind"), (m["start"] + F.length(value)).alias("end"),
            value.alias("value"), _context(m["left"], BEFORE).alias("before"), after.alias("after"),
        )

    found = F.filter(F.transform(_located(text, VALUE), span), lambda x: (x["before"] != "") | (x["after"] != ""))
    return F.when(text.rlike("[0-9]"), found.cast(SPAN)).otherwise(F.array().cast(SPAN))


def _patterns(span: Column) -> Column:
    """The contexts of a span; those after it are marked by a leading blank."""
    return F.filter(F.array(span["before"], F.concat(F.lit(" "), span["after"])), lambda p: F.trim(p) != "")


def _edges(spans: DataFrame, seed: int) -> DataFrame:
    """(pattern, value, seed) for each context of the spans in the column x."""
    return spans.select(F.explode(_patterns(F.col("x"))).alias("pattern"), F.xxhash64("x.value").alias("value"), F.lit(seed).alias("seed"))


def trusted_patterns(known: DataFrame, possible: DataFrame, rounds: int = 3, least_seeds: int = 3, confidence: float = 0.6) -> DataFrame:
    """Patterns (column pattern) whose values are personal data with at least `confidence`.

    `known` and `possible` have a span x in each row: the known entities, which are the seeds, and
    other values. A pattern starts from the share of known entities among its distinct values; in
    each round a value takes the evidence of all patterns it stands in, and a pattern the mean of
    its values, with two neutral values against it. Patterns with fewer than `least_seeds` known
    values are never trusted, so their edges are left out from the start."""
    seeds = saved(_edges(known, 1).distinct(), "pattern-seeds")
    enough = saved(seeds.groupBy("pattern").count().where(F.col("count") >= least_seeds).select("pattern"), "seeded-patterns")
    every = seeds.unionByName(_edges(possible, 0)).join(enough, "pattern", "left_semi")
    edges = saved(every.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "pattern-values")
    values = edges.withColumn("belief", F.col("seed").cast("double"))
    for _ in range(rounds):
        patterns = values.groupBy("pattern").agg((F.sum("belief") / (F.count(F.lit(1)) + 2)).alias("trust"))
        doubt = F.exp(F.sum(F.log1p(-F.least(F.col("trust"), F.lit(0.999)))))
        beliefs = edges.join(patterns, "pattern").groupBy("value").agg((1 - doubt).alias("belief"))
        values = edges.join(beliefs, "value", "left").select(
            "pattern", "value", "seed", F.greatest(F.col("seed").cast("double"), F.coalesce("belief", F.lit(0.0))).alias("belief")
        )
    return patterns.where(F.col("trust") >= confidence).select("pattern")


def personal_data(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Every row of `docs` (column text): its columns `keep` as the struct row, base (spans of the
    fixed formats) and spans (those and the learned ones, by start, then kind).

    NULL and empty texts have no spans. Repeated rows are kept and treated alike. Other columns may have
    any name, and an empty table gives an empty result."""
    text = F.coalesce("text", F.lit(""))
    row = [F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.monotonically_increasing_id().alias("_row")]
    found = saved(docs.select(*row, format_spans(text).alias("base"), possible_values(text).alias("possible")), "personal-data")
    possible = (
        found.where(F.size("possible") > 0)
        .select("_row", "base", F.explode("possible").alias("x"))
        .where(~F.exists("base", lambda b: (b["start"] < F.col("x.end")) & (b["end"] > F.col("x.start"))))
        .select("_row", "x")
    )
    trusted = saved(trusted_patterns(found.select(F.explode("base").alias("x")), possible), "trusted-patterns")
    learned = (
        possible.select("_row", "x", F.explode(_patterns(F.col("x"))).alias("pattern"))
        .join(trusted, "pattern", "left_semi")
        .groupBy("_row")
        .agg(F.collect_set("x").alias("learned"))
    )
    spans = F.array_sort(F.concat("base", F.coalesce("learned", F.array().cast(SPAN))))
    return found.join(learned, "_row", "left").select("row", "base", spans.alias("spans"))


def span_list(spans: Column) -> Column:
    """kind:start:end, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span, or run of overlapping spans, replaced by its kind in brackets."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(acc: Column, s: Column) -> Column:
        before = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        return F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] >= acc["at"], F.concat(acc["parts"], F.array(before, names[s["kind"]]))).otherwise(acc["parts"]).alias("parts"),
        )

    return F.aggregate(
        spans, begin, step,
        lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text))),
    )


def without_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with the same columns and rows, personal data in the column text replaced by its
    kind in brackets. NULL texts stay NULL."""
    marked = personal_data(docs, docs.columns)
    text = F.when(F.size("spans") > 0, redacted(F.col("row.text"), F.col("spans"))).otherwise(F.col("row.text"))
    kept = [F.col("row")[c].alias(c) if c != "text" else text.alias("text") for c in docs.columns]
    return marked.select(*kept)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, the number of spans of each fixed format, base_sha256 (digest of
    their list) and spans (the list of all spans)."""
    out = personal_data(docs, ["doc_id"])
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [
        (F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{f.name}") for kind, f in enumerate(FORMATS)
    ]
    return out.select("row.doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
