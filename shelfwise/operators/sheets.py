"""Sheet headers: normalisation, renaming by the column contract, per-upload
layout and file admission.

Everything here works on row 1 of each upload and on per-upload counts, so its
tables hold one row per upload or per header cell; the data rows only ever meet
the per-upload layout in one equi-join on upload_id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import normalize_header, snake_key
from shelfwise.schema import MEASURE_COLUMNS, PERIOD_ALIAS, PERIOD_HEADER, TYPED_COLUMNS


@dataclass(frozen=True)
class Contract:
    """The required report columns: (position, header, column_name, kind)."""

    entries: tuple[tuple[int, str, str, str], ...]

    @classmethod
    def from_table(cls, contract: DataFrame) -> "Contract":
        """The contract stored in a table; every header and column name must be unique."""
        rows = contract.select("position", "header", "column_name", "kind").collect()
        for i, what in ((1, "header"), (2, "column name")):
            if len({r[i] for r in rows}) < len(rows):
                raise ValueError(f"the column contract repeats a {what}")
        rows = sorted(rows, key=lambda r: r[0])
        return cls(tuple((int(r[0]), r[1], r[2], r[3]) for r in rows))

    @property
    def headers(self) -> list[str]:
        return [e[1] for e in self.entries]

    @property
    def column_names(self) -> list[str]:
        return [e[2] for e in self.entries]

    def header_map(self) -> Column:
        """Literal map from contract header to stored column name."""
        return F.create_map(*[F.lit(x) for e in self.entries for x in (e[1], e[2])])

    def required(self) -> Column:
        return F.array(*[F.lit(c) for c in sorted(self.column_names)])


def sheet_headers(report_rows: DataFrame) -> DataFrame:
    """One row per cell of row 1 of every upload: upload_id, position (1-based),
    header (NULL when blank) and normalized."""
    first = report_rows.filter(F.col("row_num") == 1).dropDuplicates(["upload_id", "row_num"])
    cells = first.select("upload_id", F.posexplode("cells").alias("_pos", "_cell"))
    header = F.when(F.col("_cell.kind") != "blank", F.col("_cell.value"))
    return cells.select(
        "upload_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        header.alias("header"),
        normalize_header(header).alias("normalized"),
    )


def rename_headers(headers: DataFrame, contract: Contract) -> DataFrame:
    """Adds column_name: the contract name of a normalized header; `period` for the
    alias Период when the upload has no Period header; 'Unnamed: i' (0-based) for a
    blank header; else the normalized header itself."""
    per_upload = Window.partitionBy("upload_id")
    has_period = F.max((F.col("normalized") == PERIOD_HEADER).cast("int")).over(per_upload) == 1
    name = F.coalesce(
        F.element_at(contract.header_map(), F.col("normalized")),
        F.when((F.col("normalized") == PERIOD_ALIAS) & ~has_period, F.lit("period")),
        F.when(
            F.col("header").isNull() | (F.col("header") == ""),
            F.concat(F.lit("Unnamed: "), (F.col("position") - 1).cast("string")),
        ),
        F.col("normalized"),
    )
    return headers.withColumn("column_name", name)


def _ordered(values: Column, order: str = "position") -> Column:
    """collect_list of `values` in sheet order."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), values.alias("v"))))
    return F.transform(pairs, lambda x: x["v"])


def _field_name(key: Column) -> Column:
    """`"key":`, escaped as JSON wants it."""
    listed = F.to_json(F.array(key))
    return F.concat(F.substring(listed, F.lit(2), F.length(listed) - 2), F.lit(":"))


def sheet_layout(renamed: DataFrame, contract: Contract) -> DataFrame:
    """One row per upload with a row 1:

    - n_cols, columns (renamed, in sheet order), missing (sorted), passed
    - has_period_col, duplicate (for admission)
    - pos_<column> for each typed column: first position of that renamed column
    - payload_names / payload_positions: snake-case keys as JSON field names, the later column winning
    - measure_cells: (position, column_name) of every measure column, repeats kept
    """
    key = snake_key(F.col("column_name"))
    contract_like = F.col("normalized").isin(contract.headers + [PERIOD_ALIAS])
    same_header = Window.partitionBy("upload_id", "normalized")
    same_key = Window.partitionBy("upload_id", "_key")
    h = (
        renamed.withColumn("_key", key)
        .withColumn("_dup", contract_like & (F.count(F.lit(1)).over(same_header) > 1))
        .withColumn("_keep", F.max("position").over(same_key) == F.col("position"))
    )
    pos_cols = [
        F.min(F.when(F.col("column_name") == c, F.col("position"))).alias(f"pos_{c}") for c in TYPED_COLUMNS
    ]
    payload_pairs = F.array_sort(
        F.collect_list(F.when(F.col("_keep"), F.struct(F.col("position").alias("o"), F.col("_key").alias("k"))))
    )
    measure_cells = F.array_sort(
        F.collect_list(
            F.when(
                F.col("column_name").isin(MEASURE_COLUMNS),
                F.struct(F.col("position").alias("position"), F.col("column_name").alias("column_name")),
            )
        )
    )
    layout = h.groupBy("upload_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_cols"),
        _ordered(F.col("column_name")).alias("columns"),
        F.max(F.col("normalized").isin(PERIOD_HEADER, PERIOD_ALIAS)).alias("has_period_col"),
        F.max("_dup").alias("duplicate"),
        *pos_cols,
        F.transform(payload_pairs, lambda x: _field_name(x["k"])).alias("payload_names"),
        F.transform(payload_pairs, lambda x: x["o"]).alias("payload_positions"),
        measure_cells.alias("measure_cells"),
    )
    missing = F.array_sort(F.array_except(contract.required(), F.col("columns")))
    return layout.withColumn("missing", missing).withColumn("passed", F.size("missing") == 0)


def row_counts(report_rows: DataFrame) -> DataFrame:
    """Per upload: rows read (n_rows) and data rows below the header (data_rows)."""
    return report_rows.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("row_num") > 1).alias("data_rows"),
    )


def file_admission(uploads: DataFrame, layout: DataFrame, counts: DataFrame) -> DataFrame:
    """Per upload the first failing check, or `loaded`:
    wrong_extension, unreadable, empty, no_period_column, duplicate_columns,
    missing_columns.  `missing` is set for missing_columns only."""
    u = uploads.join(layout, "upload_id", "left").join(counts, "upload_id", "left")
    status = (
        F.when(~F.lower(F.col("file_name")).endswith(".xlsx"), "wrong_extension")
        .when(F.col("read_error").isNotNull() | (F.coalesce(F.col("n_rows"), F.lit(0)) == 0), "unreadable")
        .when((F.coalesce(F.col("data_rows"), F.lit(0)) == 0), "empty")
        .when(~F.coalesce(F.col("has_period_col"), F.lit(False)), "no_period_column")
        .when(F.coalesce(F.col("duplicate"), F.lit(False)), "duplicate_columns")
        .when(F.size("missing") > 0, "missing_columns")
        .otherwise("loaded")
    )
    return u.withColumn("status", status).withColumn(
        "missing", F.when(F.col("status") == "missing_columns", F.col("missing"))
    )
