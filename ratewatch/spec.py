"""Input schemas and the parameters of a chart job.

All domain constants are parameters gathered in one frozen ``ChartSpec`` so
that the same code serves any measure pair, hierarchy labels or cutoff.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import types as T

# Long-format measure feed: one value per organisation type, code, measure,
# period and load.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("org_type", T.StringType()),
        T.StructField("org_code", T.StringType()),
        T.StructField("measure", T.StringType()),
        T.StructField("measure_value", T.DecimalType(18, 4)),
        T.StructField("period", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("load_id", T.LongType()),
    ]
)

# Old organisation code -> current code (one hop, may split or be NULL).
CROSSWALK_SCHEMA = T.StructType(
    [
        T.StructField("old_code", T.StringType()),
        T.StructField("new_code", T.StringType()),
    ]
)

# Effective-dated organisation versions, flattened unit -> area -> region.
HIERARCHY_SCHEMA = T.StructType(
    [
        T.StructField("unit_code", T.StringType()),
        T.StructField("unit_name", T.StringType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("region_code", T.StringType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("effective_to", T.DateType()),
        T.StructField("unit_type", T.StringType()),
    ]
)

# Census count of each neighbourhood whose organisation was replaced.
NEIGHBOURHOOD_SCHEMA = T.StructType(
    [
        T.StructField("neighbourhood_id", T.LongType()),
        T.StructField("old_code", T.StringType()),
        T.StructField("new_code", T.StringType()),
        T.StructField("people_65_plus", T.LongType()),
    ]
)

# What areas report about organisations that have since been split.
BOUNDARY_SCHEMA = T.StructType(
    [
        T.StructField("return_id", T.LongType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("period", T.DateType()),
        T.StructField("people_65_plus", T.LongType()),
    ]
)

# Column order of the identity of a charted organisation.
IDENTITY = ("org_level", "entity_code", "entity_name", "area_name", "region_name")

# Columns of the rate table, in order.
RATE_COLUMNS = IDENTITY + ("period", "denominator", "numerator", "rate")

# Columns of the published chart table, in order.
CHART_COLUMNS = (
    "org_level",
    "entity_name",
    "entity_code",
    "area_name",
    "region_name",
    "pbar",
    "ucl",
    "lcl",
    "period",
    "denominator",
    "numerator",
    "rate",
    "pbar_all",
    "ucl_all",
    "lcl_all",
)

# The six measure names a feed may carry, as published.
FEED_MEASURES = (
    "ESTIMATE_65_PLUS",
    "REGISTER_65_PLUS",
    "RATE_65_PLUS",
    "REGISTER_UNDER_65",
    "REGISTER_ALL_AGES",
    "PATIENTS_65_PLUS",
)

# Organisation types a feed may carry: two leaf types, two area types, region, national.
FEED_ORG_TYPES = ("CCG", "SUB_ICB_LOC", "STP", "ICB", "REGION", "COUNTRY_RESPONSIBILITY")


@dataclass(frozen=True)
class ChartSpec:
    """Parameters of a chart job.

    numerator / denominator: measure names pooled into the rate.
    leaf_types: feed org_types restated onto current units.
    area_types / region_types: feed org_types of areas' and regions' own reports.
    total_type: feed org_type of the reported national rows.
    unit_type: hierarchy unit_type of current units (hubs and others excluded).
    levels: labels of the unit, area, region and total levels.
    total_code / total_name: code and name given to the total level.
    cutoff: date splitting the history into a before and an after phase.
    sigmas: width of the control limits in standard errors.
    case_sensitive: when False, codes match ignoring case and trailing spaces.
    """

    numerator: str = "REGISTER_65_PLUS"
    denominator: str = "ESTIMATE_65_PLUS"
    leaf_types: tuple[str, ...] = ("CCG", "SUB_ICB_LOC")
    area_types: tuple[str, ...] = ("STP", "ICB")
    region_types: tuple[str, ...] = ("REGION",)
    total_type: str = "COUNTRY_RESPONSIBILITY"
    unit_type: str = "CLINICAL COMMISSIONING GROUP"
    levels: tuple[str, str, str, str] = ("Sub ICB", "ICB", "Region", "National")
    total_code: str = "England"
    total_name: str = "England"
    cutoff: date = date(2020, 3, 1)
    sigmas: float = 3.0
    case_sensitive: bool = False
    measures: tuple[str, ...] = field(default=FEED_MEASURES)

    @property
    def unit_level(self) -> str:
        return self.levels[0]

    @property
    def area_level(self) -> str:
        return self.levels[1]

    @property
    def region_level(self) -> str:
        return self.levels[2]

    @property
    def total_level(self) -> str:
        return self.levels[3]

    def with_(self, **changes) -> "ChartSpec":
        return replace(self, **changes)


DEFAULT_SPEC = ChartSpec()
