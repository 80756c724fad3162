"""Declared schemas of the raw inputs and of the stored warehouse tables.

Inputs are read with these schemas instead of inferring them, so a changed
export fails at the scan rather than silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()

# The survey export, in its column order.
SURVEY_TEXT_COLUMNS = (
    "MainBranch", "Age", "Employment", "RemoteWork", "EdLevel", "YearsCodePro",
    "DevType", "OrgSize", "Industry", "Country", "Currency",
)
SURVEY_LIST_COLUMNS = (
    "LanguageHaveWorkedWith", "LanguageWantToWorkWith", "ToolsTechHaveWorkedWith",
)

SURVEY_SCHEMA = T.StructType(
    [
        T.StructField("ResponseId", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        *[T.StructField(c, _S) for c in SURVEY_TEXT_COLUMNS],
        T.StructField("CompTotal", _D),
        T.StructField("ConvertedCompYearly", _D),
        *[T.StructField(c, _S) for c in SURVEY_LIST_COLUMNS],
    ]
)
SURVEY_COLUMNS = tuple(f.name for f in SURVEY_SCHEMA.fields)

MASTER_SCHEMA = T.StructType(
    [
        T.StructField("name", _S),
        T.StructField("alpha_2", _S),
        T.StructField("alpha_3", _S),
        T.StructField("country_code", _S),
        T.StructField("region", _S),
        T.StructField("sub_region", _S),
        T.StructField("intermediate_region", _S),
    ]
)

COST_SCHEMA = T.StructType(
    [
        T.StructField("Rank", T.LongType()),
        T.StructField("Country", _S),
        T.StructField("CostOfLivingIndex", _D),
        T.StructField("RentIndex", _D),
        T.StructField("CostOfLivingPlusRentIndex", _D),
        T.StructField("GroceriesIndex", _D),
        T.StructField("RestaurantPriceIndex", _D),
        T.StructField("LocalPurchasingPowerIndex", _D),
    ]
)

RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("source", _S),
        T.StructField("kind", _S),
        T.StructField("match_value", _S),
        T.StructField("replacement", _S),
    ]
)

SOURCE_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("folder", _S),
        T.StructField("file_name", _S),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

# The log of answers reaching the landing zone.
DELIVERIES_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("ResponseId", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# Cost index columns of the export and their warehouse names, in order.
COST_INDEX_COLUMNS = (
    ("CostOfLivingIndex", "col_index"),
    ("RentIndex", "rent_index"),
    ("CostOfLivingPlusRentIndex", "col_rent_index"),
    ("GroceriesIndex", "groceries_index"),
    ("RestaurantPriceIndex", "restaurant_index"),
    ("LocalPurchasingPowerIndex", "lpp_index"),
)
