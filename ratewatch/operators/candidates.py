"""Which known code was meant by a code that reaches no unit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.functions.columns import code_key
from ratewatch.operators.splits import current_links
from ratewatch.spec import ChartSpec, DEFAULT_SPEC


def _shortened(code: Column) -> Column:
    """The code, and the code without each of its characters: what is left, the place and the character."""
    whole = F.struct(code.alias("rest"), F.lit(0).alias("place"), F.lit("").alias("gone"))
    cut = F.transform(
        F.sequence(F.lit(1), F.length(code)),
        lambda i: F.struct(
            F.concat(F.substring(code, F.lit(1), i - 1), F.substring(code, i + 1, F.length(code))).alias("rest"),
            i.alias("place"), F.substring(code, i, F.lit(1)).alias("gone"),
        ),
    )
    return F.concat(F.array(whole), F.when(F.length(code) > 0, cut).otherwise(F.array().cast("array<struct<rest:string,place:int,gone:string>>")))


def code_candidates(
    unmapped: DataFrame, leaf_rows: DataFrame, crosswalk: DataFrame, units: DataFrame, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Known codes that equal an unmapped one or differ in one character or one swap of neighbours, best first.

    Codes that are one edit apart are equal after one character is taken out of either or both, so
    all pairs come from one join on what is left.  A code that reports for the same periods as the
    unmapped one is seldom the same unit, so it ranks lower.
    """
    cs = spec.case_sensitive
    own = units.select(code_key("unit_code", cs).alias("candidate")).distinct()
    known = own.select("candidate", F.col("candidate").alias("unit")).unionByName(
        current_links(crosswalk, units, spec).toDF("candidate", "unit")
    )
    targets = known.groupBy("candidate").agg(F.array_sort(F.collect_set("unit")).alias("unit_codes"))

    asked = unmapped.select("org_code", F.inline(_shortened(F.col("org_code"))))
    offered = targets.select("candidate", F.inline(_shortened(F.col("candidate"))))
    offered = offered.withColumnsRenamed({"place": "their_place", "gone": "their_gone"})
    place, theirs = F.col("place"), F.col("their_place")
    swapped = (F.abs(place - theirs) == 1) & (F.col("gone") == F.col("their_gone"))
    edits = F.when((place == 0) & (theirs == 0), 0).when((place == 0) | (theirs == 0) | (place == theirs) | swapped, 1)
    pairs = asked.join(offered, "rest").groupBy("org_code", "candidate").agg(F.min(edits).alias("edits")).where("edits is not null")

    periods = leaf_rows.select(code_key("org_code", cs).alias("code"), "period").where("period is not null").distinct()
    near = pairs.where("edits > 0")
    both = (
        near.join(periods.withColumnRenamed("code", "org_code"), "org_code")
        .join(periods.withColumnRenamed("code", "candidate"), ["candidate", "period"])
        .groupBy("org_code", "candidate").agg(F.count("*").alias("shared_periods"))
    )
    best = Window.partitionBy("org_code").orderBy("edits", "shared_periods")
    return (
        pairs.join(both, ["org_code", "candidate"], "left").join(targets, "candidate")
        .withColumn("shared_periods", F.coalesce("shared_periods", F.lit(0).cast("long")))
        .select("org_code", "candidate", "unit_codes", "edits", "shared_periods", F.rank().over(best).cast("long").alias("position"))
    )
