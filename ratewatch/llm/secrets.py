"""Finding passwords, keys and tokens in texts.

Three patterns find what is written like a secret.  Character Markov models, one of random
strings and one of ordinary identifiers, find further random strings by their likelihood ratio.
Everything is a DataFrame expression.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewatch.llm.graph import kept

#: Kind, pattern, and the group and least length that make a match count, in the order of listing.
PATTERNS = (
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"(AKIA[A-Z0-9]{16,})", 1, 20),
    ("hex", r"([0-9a-f]{24,})", 1, 24),
)
RANDOM = "random"
#: Strings that the models judge.
CANDIDATE = r"([A-Za-z0-9+/_=-]{20,})"
SPANS = "array<struct<start:int,end:int,value:string>>"
#: Characters of the models; any other is character 0.
ALPHABET = string.ascii_letters + string.digits + "+/_=-."


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used: as the only element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, merge: Callable[[Column, Column], Column], start: Column, block: int = 256) -> Column:
    """Each element merged with all before it, beginning with ``start``.

    An array can only grow by being copied, so blocks are done first and then joined; this keeps long arrays cheap.
    """

    def grown(some: Column) -> Column:
        """``start`` and then every running value."""
        return F.aggregate(some, F.array(start), lambda done, x: F.concat(done, F.array(merge(F.element_at(done, -1), x))))

    def joined(parts: Column) -> Column:
        before = grown(F.transform(parts, lambda p: F.element_at(p, -1)))
        return F.flatten(
            F.zip_with(parts, F.slice(before, 1, F.size(parts)), lambda p, b: F.transform(F.slice(p, 2, block), lambda x: merge(b, x)))
        )

    def whole(values: Column) -> Column:
        places = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / block).cast("int"))
        return named(F.transform(places, lambda i: grown(F.slice(values, i * block + 1, block))), joined)

    return named(values, lambda v: F.when(F.size(v) > 0, whole(v)).otherwise(v))


def matches(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Start, end and value (the group) of all matches, left to right and apart, in code points.

    Matches whose value is shorter than ``least`` are dropped.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # A match starts after all matches and all pieces between matches before it.
    sizes = F.zip_with(F.split(text, pattern, -1), whole, lambda gap, match: F.length(gap) + F.coalesce(F.length(match), F.lit(0)))
    ends = running(sizes, lambda total, x: total + x, F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    found = F.transform(
        F.arrays_zip(F.slice(ends, 1, F.size(whole)).alias("end"), whole.alias("match"), values.alias("value")),
        lambda x: F.struct((x["end"] - F.length(x["match"])).alias("start"), x["end"].alias("end"), x["value"].alias("value")),
    )
    found = F.filter(found, lambda x: F.length(x["value"]) >= least)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def apart(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of the ``others``."""
    both = F.array_sort(F.concat(
        F.transform(spans, lambda s: F.struct(s["start"], F.lit(False).alias("other"), s["end"], s["value"])),
        F.transform(others, lambda s: F.struct(s["start"], F.lit(True).alias("other"), s["end"], F.lit("").alias("value"))),
    ))

    def free(both: Column) -> Column:
        """In order of their starts, the last end before and the next start after tell whether a span is free."""
        far = F.lit(2**31 - 1)
        ends = running(F.transform(both, lambda s: F.when(s["other"], s["end"]).otherwise(0)), F.greatest, F.lit(0))
        starts = F.reverse(F.transform(both, lambda s: F.when(s["other"], s["start"]).otherwise(far)))
        beside = F.arrays_zip(both.alias("span"), ends.alias("last"), F.reverse(running(starts, F.least, far)).alias("next"))
        alone = F.filter(
            beside, lambda x: ~x["span"]["other"] & (x["last"] <= x["span"]["start"]) & (x["next"] >= x["span"]["end"])
        )
        return F.transform(alone, lambda x: F.struct(x["span"]["start"], x["span"]["end"], x["span"]["value"]))

    return F.when(F.size(spans) > 0, named(both, free)).otherwise(spans)


def written_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and the matches of each pattern in a column of its kind; null texts count as empty."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = [matches(F.col("text"), pattern, group, least).alias(kind) for kind, pattern, group, least in PATTERNS]
    return texts.select("*", *found)


def _pairs(value: Column) -> Column:
    """Each character of ``value`` with the one after it, as one number."""
    code = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    return F.zip_with(
        F.slice(code, 1, F.size(code) - 1), F.slice(code, 2, F.size(code) - 1), lambda a, b: a * (len(ALPHABET) + 1) + b
    )


def fit_markov(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of characters, from ``value`` and ``secret`` (true or false).

    Counts start at a half, so unseen pairs are possible; without samples every ratio is 0.
    """
    counted = samples.where("length(value) > 1").select("secret", F.explode(_pairs(F.col("value"))).alias("pair"))
    size = len(ALPHABET) + 1
    counts = {True: [0.5] * size**2, False: [0.5] * size**2}
    for row in counted.groupBy("secret", "pair").count().collect():  # at most 2 * 69**2 rows
        counts[row.secret][row.pair] += row["count"]
    totals = {k: [sum(c[i * size : (i + 1) * size]) for i in range(size)] for k, c in counts.items()}
    return [
        math.log(counts[True][i] / totals[True][i // size]) - math.log(counts[False][i] / totals[False][i // size])
        for i in range(size**2)
    ]


def labelled_samples(docs: DataFrame, most: int = 20_000) -> DataFrame:
    """``value`` and ``secret``: at most ``most`` secrets and ``most`` ordinary identifiers, chosen by hash.

    Secrets are the values that the patterns find.  Identifiers are the long words of the same
    documents outside those values.
    """
    likely = docs.where(F.col("text").rlike("|".join(pattern for _, pattern, *_ in PATTERNS)))
    values = F.array_distinct(F.flatten(F.array(*(F.col(kind)["value"] for kind, *_ in PATTERNS))))
    words = F.regexp_extract_all("text", F.lit("([A-Za-z_-]{8,})"), F.lit(1))
    plain = F.filter(words, lambda w: ~F.exists("secrets", lambda s: F.contains(s, w)))
    rows = written_secrets(likely).select("text", values.alias("secrets")).select("secrets", plain.alias("plain"))
    labelled = F.map_from_arrays(F.array(F.lit(True), F.lit(False)), F.array("secrets", "plain"))
    strings = rows.select(F.explode(labelled).alias("secret", "values")).select("secret", F.explode("values").alias("value"))
    strings = kept(strings.distinct())
    order = [F.xxhash64("value"), F.col("value")]
    return strings.where("secret").orderBy(*order).limit(most).union(strings.where("not secret").orderBy(*order).limit(most))


def find_secrets(docs: DataFrame, ratios: list[float], least_ratio: float = 0.5) -> DataFrame:
    """``doc_id, assign, access, hex, random``: spans of each kind for every row of ``docs``.

    ``random`` has strings of 20 characters or more that overlap no other span and whose mean
    log-likelihood ratio is at least ``least_ratio``.  Null and empty texts have no spans.
    """
    found = written_secrets(docs).select("*", matches(F.col("text"), CANDIDATE, 1).alias("candidates"))
    known = F.concat(*(kind for kind, *_ in PATTERNS))
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")

    def total(value: Column) -> Column:
        return F.aggregate(_pairs(value), F.lit(0.0), lambda sum_, pair: sum_ + F.get(table, pair))

    odd = F.filter(
        apart(F.col("candidates"), known),
        lambda c: total(c["value"]) >= least_ratio * (F.length(c["value"]) - 1),
    )
    return found.select("doc_id", *(kind for kind, *_ in PATTERNS), odd.alias(RANDOM))


def listed(*kinds: str) -> Column:
    """Spans of the given columns as ``kind:start:end``, by start and then in the order given."""

    def ranked(place: int, kind: str) -> Column:
        return F.transform(kind, lambda x: F.struct(x["start"], F.lit(place).alias("place"), x["end"], F.lit(kind).alias("kind")))

    spans = F.array_sort(F.concat(*(ranked(place, kind) for place, kind in enumerate(kinds))))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
