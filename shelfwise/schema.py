"""Stored snapshot schema and the value vocabularies shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

MEASURE_TYPE = T.DecimalType(28, 10)
SUM_TYPE = T.DecimalType(38, 10)

# The twelve text attributes of a report row, in stored order.
TEXT_COLUMNS = [
    "item", "item_code", "article", "segment", "pg", "guz", "gau", "manager", "supplier",
    "n_descn", "level_turns", "rank_turns",
]

# The fifteen measures of a report row, in stored order.
MEASURE_COLUMNS = [
    "av_stock_qty", "sales_qty", "revenue", "curr_stock_qty", "curr_stock_cost", "sales_cost",
    "av_stock_cost", "turns_rub", "free_stock_q_ty", "free_stock_cost", "rezerv_qty",
    "rezerv_cost", "margin", "prof_pc", "prof_stock",
]

FLAG_COLUMN = "nonliq"
PERIOD_COLUMN = "period"
KEY_COLUMNS = ["period", "item_code"]

# The stored snapshot table: 33 columns in stored order.
STORED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("period", T.TimestampType()),
        T.StructField("loaded_ts", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS[:9]]
    + [T.StructField("nonliq", T.BooleanType())]
    + [T.StructField(c, T.StringType()) for c in ("n_descn", "level_turns", "rank_turns")]
    + [T.StructField(c, MEASURE_TYPE) for c in MEASURE_COLUMNS]
    + [T.StructField("payload", T.StringType())]
)
STORED_COLUMNS = [f.name for f in STORED_SCHEMA.fields]

# Typed report columns produced by the typed projection (the 29 contract columns).
TYPED_COLUMNS = ["period"] + TEXT_COLUMNS[:9] + ["nonliq", "n_descn", "level_turns", "rank_turns"] + MEASURE_COLUMNS

# Flag spellings read as true / false by the dead-stock flag parser (case-sensitive).
TRUE_WORDS = ["1", "1.0", "да", "Да", "ДА", "true", "True", "TRUE", "yes", "Yes", "Y", "y"]
FALSE_WORDS = ["0", "0.0", "нет", "Нет", "НЕТ", "false", "False", "FALSE", "no", "No", "N", "n"]

# Cell texts that spreadsheet readers treat as a missing value.
MISSING_MARKERS = [
    "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Header spellings of the period column: the contract header and its Russian alias.
PERIOD_HEADER = "Period"
PERIOD_ALIAS = "Период"

# What a sheet's total row says in place of an item, in lower case.
TOTAL_LABEL = "итого"

# Text layouts tried in order for a period cell that is not year-first text,
# after '-' and '/' have become '.'.  Each may carry a time of day.
DAY_FIRST_LADDER = ["d.M.yyyy", "d.M.yy", "M.d.yyyy", "M.d.yy", "yyyy.M.d"]

# Excel serial day number of 1970-01-01.
EXCEL_EPOCH_SERIAL = 25569

# Default thresholds of the weekly metrics view.
SLOW_TURNS_BELOW = 2
MATERIAL_STOCK_COST = 100000
