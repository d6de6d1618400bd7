"""Finding benchmark questions in documents, also with other numbers, names or units.

Words become templates: a number, a capitalised name and a unit of measure each turn into a
placeholder of their type.  Windows of five template words are hash-joined.  What stands in the
placeholders must then be exchanged consistently: where the question says 12 twice, the document
must say one number twice.  Names are known by their capitals, so each question is also
sought in lower case and without names, which finds copies in any case.  Everything is a
DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.llm.rows import keyed

WINDOW = 5
NUMBER, NAME, UNIT = "#", "@", "%"
#: Units of measure that are replaced.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ounce ounces pound pounds ton tons "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years cent cents dollar dollars euro euros percent degree degrees mph kmh"
).split()


def words_of(text: Column) -> Column:
    """Runs of letters and digits; ß counts as ss, as in capitals."""
    return F.array_remove(F.split(F.replace(text, F.lit("ß"), F.lit("ss")), r"[^\p{L}\p{N}]+"), "")


def template_word(word: Column, units: Sequence[str] = UNITS) -> Column:
    lower = F.lower(word)
    return (
        F.when(word < ":", NUMBER)  # digits are the only ones here that sort before it
        .when(word.isin(*units), UNIT)
        .when(word == lower, word)
        .when(word.rlike(r"^\p{Lu}\p{Ll}"), NAME)
        .when(lower.isin(*units), UNIT)
        .otherwise(lower)
    )


def template_windows(texts: DataFrame, *keys: str, both: bool = False) -> DataFrame:
    """``keys``, ``at`` and ``template`` (a hash) of every window of five words.

    With ``both``, a window that holds names has a second row, whose template has them in lower case.
    """
    words = texts.select(*keys, words_of(F.coalesce("text", F.lit(""))).alias("raw"))
    words = words.select(*keys, "raw", F.transform("raw", lambda w: template_word(w)).alias("form"))
    starts = F.sequence(F.lit(1), F.size("form") - (WINDOW - 1))

    def inside(form: str, start: Column) -> list[Column]:
        return [F.get(form, start + (k - 1)) for k in range(WINDOW)]

    def windows(form: str, starts: Column) -> Column:
        return F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(*inside(form, i)).alias("template")))

    every = windows("form", starts)
    if both:
        lower = F.zip_with("form", "raw", lambda f, w: F.when(f == NAME, template_word(F.lower(w))).otherwise(f))
        words = words.select("*", lower.alias("lower"))
        named = F.filter(starts, lambda i: reduce(or_, (word == NAME for word in inside("form", i))))
        every = F.concat(every, windows("lower", named))
    return words.select(*keys, F.inline(F.when(F.size("form") >= WINDOW, every)))


def with_words(windows: DataFrame, texts: DataFrame, *keys: str) -> DataFrame:
    """``windows`` with their ``words``, cut from the texts that they came from."""
    places = windows.groupBy(*keys).agg(F.collect_set(F.struct("at", "template")).alias("places"))  # at most a text's windows
    places = places.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    words = texts.join(places, same).select(*keys, "places", words_of(F.coalesce("text", F.lit(""))).alias("raw"))
    cut = F.transform("places", lambda p: F.struct(p["at"], p["template"], F.slice("raw", p["at"], WINDOW).alias("words")))
    return words.select(*keys, F.inline(cut))


def _telling(windows: DataFrame) -> DataFrame:
    """Without the windows that have fewer than two words outside placeholders, which say too little."""
    placeholders = F.filter("words", lambda w: template_word(w).isin(NUMBER, NAME, UNIT))
    return windows.where(F.size(placeholders) <= WINDOW - 2)


def _broadcast_small(table: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def _word_for_word(texts: DataFrame, items: DataFrame, broadcast_rows: int) -> DataFrame | None:
    """``doc_id, copy, item_id, share`` (1) of documents that hold all words of an item in a row, in any case.

    An item is cut into windows of five words, or is one window if it is shorter.  None if there are no items.
    """

    def windows(width: Column | int) -> Column:
        each = F.transform(
            F.sequence(F.lit(1), F.size("words") - width + 1),
            lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice("words", i, width)).alias("hash")),
        )
        return F.when(F.size("words") >= width, each)

    words = words_of(F.lower("text")).alias("words")
    width = F.least(F.size("words"), F.lit(WINDOW))
    items = items.select("item_id", words).where("item_id is not null and size(words) > 0").withColumn("width", width)
    widths = [r.width for r in items.select("width").distinct().collect()]  # five at most
    if not widths:
        return None
    items = items.select("item_id", (F.size("words") - F.col("width") + 1).alias("size"), F.inline(windows(F.col("width"))))
    items = items.withColumnRenamed("at", "item_at")
    known = _broadcast_small(items.select("hash").distinct(), broadcast_rows)
    every = F.flatten(F.array_compact(F.array(*(windows(w) for w in widths))))
    found = texts.select("doc_id", "copy", words).select("doc_id", "copy", F.inline(every))
    hits = found.join(known, "hash", "left_semi").join(items, "hash")
    whole = hits.groupBy("doc_id", "copy", "item_id", "size", F.expr("at - item_at")).agg(F.countDistinct("item_at").alias("held"))
    return whole.where("held = size").select("doc_id", "copy", "item_id", F.lit(1.0).alias("share")).distinct()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, least_share: float = 0.8, least_run: int = 13, broadcast_rows: int = 1_000_000
) -> DataFrame:
    """``doc_id, copy, item_id, share``: documents that hold a benchmark item or a long passage of one.

    ``share`` is the part of the item's windows that the document holds with consistent
    placeholders, in the better of both readings.  It is at least ``least_share``, or the document
    holds ``least_run`` words of the item in a row, again with consistent placeholders.  ``copy`` is a hash of the text, so documents that
    share an id are told apart; equal rows give one.  Items that are too short for a window, or
    hold little but numbers and units, must be there word for word; an item of one word is in every
    document with that word.  Null and empty texts match nothing.  The item's windows are broadcast
    if they are at most ``broadcast_rows``; a larger benchmark is joined by shuffling.
    """
    readings = F.posexplode(F.array("text", F.lower("text"))).alias("folded", "text")
    questions = benchmark.select(F.col("item_id").cast("long").alias("item_id"), readings)
    items = _telling(with_words(template_windows(questions, "item_id", "folded"), questions, "item_id", "folded"))
    items = items.withColumnsRenamed({"at": "item_at", "words": "item_words"})
    sizes = items.groupBy("item_id", "folded").agg(F.countDistinct("template").alias("size"))
    known = _broadcast_small(items.select("template").distinct(), broadcast_rows)  # 8 bytes a row

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("copy"), "text")
    windows = template_windows(texts, "doc_id", "copy", both=True)
    # Only windows that are known get their words back, which most texts have none of.
    hits = with_words(windows.join(known, "template", "left_semi"), texts, "doc_id", "copy")
    hits = hits.join(items, "template").withColumn("shift", F.expr("at - item_at"))

    # Placeholders of one occurrence (same shift): each value of the item must have one value here.
    pairs = F.filter(
        F.arrays_zip(F.col("item_words").alias("asked"), F.col("words").alias("found")),
        lambda p: template_word(p["asked"]).isin(NUMBER, NAME, UNIT),
    )
    pairs = F.transform(pairs, lambda p: F.struct(F.lower(p["asked"]).alias("asked"), F.lower(p["found"]).alias("found")))
    # Windows of one occurrence that touch or overlap are a run: the document has all its words.
    place = ["doc_id", "copy", "item_id", "folded", "shift"]
    order = Window.partitionBy(*place).orderBy("item_at")
    apart = F.coalesce(F.col("item_at") - F.lag("item_at").over(order) > WINDOW, F.lit(False)).cast("int")
    hits = hits.select(*place, "item_at", "template", pairs.alias("pairs"), apart.alias("apart"))
    hits = hits.withColumn("run", F.sum("apart").over(order))

    def consistent(pairs: str) -> Column:
        return F.size(F.array_distinct(f"{pairs}.asked")) == F.size(pairs)

    # A group holds at most one row for each of the item's windows.
    runs = hits.groupBy(*place, "run").agg(
        F.collect_set("template").alias("templates"),
        F.array_distinct(F.flatten(F.collect_list("pairs"))).alias("pairs"),
        (F.max("item_at") - F.min("item_at") + WINDOW).alias("words"),
    )
    runs = runs.withColumn("long", consistent("pairs") & (F.col("words") >= least_run))
    occurrences = runs.groupBy(*place).agg(
        F.flatten(F.collect_list("templates")).alias("templates"),
        F.flatten(F.collect_list(F.when(F.col("long"), F.col("templates")))).alias("long_templates"),
        F.array_distinct(F.flatten(F.collect_list("pairs"))).alias("pairs"),
        F.max("long").alias("long"),
    )
    whole = consistent("pairs")
    known = F.when(whole, F.col("templates")).otherwise(F.col("long_templates"))
    windows = occurrences.where(whole | F.col("long")).select(*place[:4], "long", F.explode(known).alias("template"))
    found = windows.join(sizes, ["item_id", "folded"]).groupBy(*place[:4]).agg(
        (F.countDistinct("template") / F.first("size")).alias("share"), F.max("long").alias("long")
    )
    found = found.where((F.col("share") >= least_share) | F.col("long"))
    found = found.groupBy("doc_id", "copy", "item_id").agg(F.max("share").alias("share"))
    rest = questions.where("folded = 1").join(sizes.where("folded = 1"), "item_id", "left_anti")
    others = _word_for_word(texts, rest, broadcast_rows)
    return found.unionByName(others) if others else found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.8) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; all columns and other rows stay, null and empty texts too."""
    leaks = find_leaks(docs, benchmark, least_share).select(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy"))
    return keyed(docs).join(leaks.distinct().hint("merge"), same, "left_anti").select("row.*")
