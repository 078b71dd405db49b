"""Data rows of the uploaded sheets: typed projection, key filter, payload,
lineage and last-row-wins.

A data row meets its upload's layout in one equi-join on upload_id (the layout
has one row per upload, so adaptive execution broadcasts it when it is small
and splits skewed uploads otherwise).  After that every cell is found with
`try_element_at(cells, pos_<column>)`: a narrow projection of built-in
expressions, with no explode and no pivot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.cells import (
    clean_flag,
    clean_number,
    clean_text,
    clean_timestamp,
    decimal_of,
    number_text,
    payload_json,
)
from shelfwise.functions.ratio import exact_difference
from shelfwise.functions.text import strip_ws
from shelfwise.schema import MEASURE_COLUMNS, STORED_COLUMNS, SUM_TYPE, TEXT_COLUMNS, TOTAL_LABEL, TYPED_COLUMNS

ARRIVAL_ORDER = ["received_ts", "landing_path", "row_num"]


def cell(position: Column) -> Column:
    """The cell at a 1-based position; NULL (a blank) when absent."""
    return F.try_element_at(F.col("cells"), position)


def cell_of(column_name: str) -> Column:
    return cell(F.col(f"pos_{column_name}"))


def with_layout(report_rows: DataFrame, layout: DataFrame) -> DataFrame:
    """Data rows (row_num > 1) beside their upload's layout.

    The layout has one row per upload.  Whether it is broadcast or both sides are
    shuffled is left to adaptive execution, which knows the measured bytes."""
    return report_rows.filter(F.col("row_num") > 1).join(layout, "upload_id")


def period_of(df_cell: Column) -> Column:
    return clean_timestamp(df_cell["kind"], df_cell["value"])


def item_code_of(df_cell: Column) -> Column:
    return clean_text(df_cell["kind"], df_cell["value"])


def key_valid(period: Column, item_code: Column) -> Column:
    """A usable snapshot key: a parsed period and a non-empty item code."""
    return period.isNotNull() & item_code.isNotNull() & (item_code != "")


def cells_at(positions: Column) -> Column:
    """The cells at several positions, as an array."""
    return F.transform(positions, cell)


def row_payload() -> Column:
    """The whole sheet row as one JSON object keyed by snake-case column names;
    values unparsed (see payload_value).  Later columns win on a key clash."""
    cells = cells_at(F.col("payload_positions"))
    fields = F.zip_with(F.col("payload_names"), cells, lambda name, c: F.concat(name, payload_json(c["kind"], c["value"])))
    return F.concat(F.lit("{"), F.array_join(fields, ","), F.lit("}"))


def measures() -> Column:
    """All measures of a row as an array: one expression cleans them, which plans and compiles
    much faster than one for every column."""
    positions = F.array(*[F.col(f"pos_{c}") for c in MEASURE_COLUMNS])
    texts = F.transform(cells_at(positions), lambda c: number_text(c["kind"], c["value"]))
    return F.transform(texts, decimal_of)


def typed_columns() -> list[Column]:
    """The contract columns but the measures, cleaned, in stored order."""
    out = [period_of(cell_of("period")).alias("period")]
    for c in TEXT_COLUMNS[:9]:
        out.append(clean_text(cell_of(c)["kind"], cell_of(c)["value"]).alias(c))
    out.append(clean_flag(cell_of("nonliq")["kind"], cell_of("nonliq")["value"]).alias("nonliq"))
    for c in TEXT_COLUMNS[9:]:
        out.append(clean_text(cell_of(c)["kind"], cell_of(c)["value"]).alias(c))
    return out


def parsed_rows(rows_with_layout: DataFrame) -> DataFrame:
    """Data rows as typed contract columns with their payload, arrival order, file name, the key
    cells as given, and `valid`: whether the row has a usable key.  Bad non-key cells are NULL.

    Everything that a load does with its rows starts from these columns; those that a job
    doesn't use are never computed."""
    typed = rows_with_layout.select(
        "upload_id", "row_num", "received_ts", "landing_path", "file_name",
        *typed_columns(),
        measures().alias("_measures"),
        row_payload().alias("payload"),
        cell_of("period")["value"].alias("raw_period"),
        cell_of("item_code")["value"].alias("raw_item_code"),
    )
    return typed.select(
        "upload_id", "row_num", "received_ts", "landing_path", "file_name", *TYPED_COLUMNS[: -len(MEASURE_COLUMNS)],
        *[F.col("_measures")[i].alias(c) for i, c in enumerate(MEASURE_COLUMNS)],
        "payload", "raw_period", "raw_item_code", key_valid(F.col("period"), F.col("item_code")).alias("valid"),
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Parsed rows without a valid key, with the reason and the cells as given."""
    reason = F.when(F.col("period").isNull(), "bad_period").otherwise("no_item_code")
    return parsed.filter(~F.col("valid")).select("upload_id", "row_num", reason.alias("reason"), "raw_period", "raw_item_code")


def last_row_wins(rows: DataFrame) -> DataFrame:
    """Per (period, item_code) the row written last: latest upload in arrival order
    (received_ts, landing_path), then highest row_num.  The filter on row_number
    is planned with a partial per-partition limit before the shuffle, so a hot key
    is reduced map-side."""
    order = [F.col(c).desc() for c in ARRIVAL_ORDER]
    w = Window.partitionBy("period", "item_code").orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def stamp_lineage(rows: DataFrame, load_ts) -> DataFrame:
    """source_file = the upload's file name as sent; loaded_ts = one load time."""
    return rows.withColumn("source_file", F.col("file_name")).withColumn(
        "loaded_ts", F.lit(load_ts).cast("timestamp")
    )


def as_snapshot_rows(winners: DataFrame, load_ts) -> DataFrame:
    """Winning typed rows as stored columns (without id), plus upload_id and row_num
    for id generation and the upload's arrival."""
    stamped = stamp_lineage(winners, load_ts).withColumn("arrival", F.struct("received_ts", "landing_path"))
    return stamped.select("upload_id", "row_num", "arrival", *[c for c in STORED_COLUMNS if c != "id"])


def is_total_row() -> Column:
    """Whether a parsed row sums up its sheet: it says so in place of an item and has no item code."""
    return F.coalesce(F.lower(strip_ws(F.col("item"))) == TOTAL_LABEL, F.lit(False)) & F.col("item_code").isNull()


def control_totals(rows_with_layout: DataFrame) -> DataFrame:
    """The measures of every total row beside the sums over the data rows of the same upload.

    A total row says so in place of an item and has no item code.  Totals cover the whole sheet,
    so rows without a valid key and repeated rows count.  One row per total row and measure whose
    cell parses: `stated`, `summed` (0 when no cell parses) and `difference`."""
    item, code = cell_of("item"), cell_of("item_code")
    is_total = F.coalesce(F.lower(strip_ws(item["value"])) == TOTAL_LABEL, F.lit(False)) & item_code_of(code).isNull()

    def measure(c: str) -> Column:
        return clean_number(cell_of(c)["kind"], cell_of(c)["value"])

    stated = F.array(*[F.struct(F.lit(c).alias("column_name"), measure(c).alias("stated")) for c in MEASURE_COLUMNS])
    totals = rows_with_layout.filter(is_total).select("upload_id", "row_num", stated.alias("_stated"))
    totals = totals.dropDuplicates(["upload_id", "row_num"])
    sums = rows_with_layout.filter(~is_total).groupBy("upload_id").agg(*[F.sum(measure(c)).alias(c) for c in MEASURE_COLUMNS])
    by_name = F.create_map(*[x for c in MEASURE_COLUMNS for x in (F.lit(c), F.col(c))])
    out = totals.join(sums.select("upload_id", by_name.alias("_sums")), "upload_id", "left")
    out = out.select("upload_id", "row_num", "_sums", F.inline("_stated")).filter("stated is not null")
    summed = F.coalesce(F.try_element_at("_sums", F.col("column_name")), F.lit(0)).cast(SUM_TYPE)
    return out.select(
        "upload_id", "row_num", "column_name", "stated", summed.alias("summed"), exact_difference(F.col("stated"), summed).alias("difference")
    )
