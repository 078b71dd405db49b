"""One batch of uploaded reports and everything derived from it, built lazily.

`ReportBatch` wires the upload table, the decoded sheet rows and the column
contract into the DataFrames the jobs share: headers, layout, admission, keyed
rows and typed rows.  Nothing is computed until a job asks for a result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import rows as R
from shelfwise.operators import sheets as S
from shelfwise.session import remove_work_dir, staged

UPLOAD_COLUMNS = ["upload_id", "file_name", "landing_path", "received_ts", "sender_id"]


class ReportBatch:
    """Uploads (report_uploads), their sheet rows (report_rows) and the contract.

    `work_folders` hold what the inputs were staged to; `discard` removes them."""

    def __init__(self, uploads: DataFrame, report_rows: DataFrame, contract: S.Contract, work_folders: Sequence[str] = ()):
        self.uploads = uploads
        self.report_rows = report_rows
        self.contract = contract
        self._folders = list(work_folders)

    def id_bounds(self) -> tuple[Column, Column]:
        """Scalars spacing generated ids: smallest upload id, largest row number.
        Both come from column-pruned scans, not from the typed rows."""
        first_upload = self.uploads.agg(F.min("upload_id")).scalar()
        span = self.report_rows.agg(F.max("row_num")).scalar()
        return first_upload, span

    @cached_property
    def headers(self) -> DataFrame:
        return S.sheet_headers(self.report_rows)

    @cached_property
    def renamed(self) -> DataFrame:
        return S.rename_headers(self.headers, self.contract)

    @cached_property
    def layout(self) -> DataFrame:
        return S.sheet_layout(self.renamed, self.contract)

    @cached_property
    def counts(self) -> DataFrame:
        return S.row_counts(self.report_rows)

    @cached_property
    def admission(self) -> DataFrame:
        return S.file_admission(self.uploads, self.layout, self.counts)

    @cached_property
    def loaded_layout(self) -> DataFrame:
        """Layout of admitted uploads with their arrival columns."""
        adm = self.admission.filter(F.col("status") == "loaded")
        return adm.select(*UPLOAD_COLUMNS, *[c for c in self.layout.columns if c != "upload_id"])

    @cached_property
    def any_layout(self) -> DataFrame:
        """Layout of every upload with a row 1, admitted or not."""
        u = self.uploads.select(*UPLOAD_COLUMNS)
        return self.layout.join(u, "upload_id", "left")

    @cached_property
    def loaded_rows(self) -> DataFrame:
        """Data rows of admitted uploads beside their layout."""
        return R.with_layout(self.report_rows, self.loaded_layout)

    @cached_property
    def all_rows(self) -> DataFrame:
        """Data rows of every upload with a row 1 beside its layout."""
        return R.with_layout(self.report_rows, self.any_layout)

    @cached_property
    def parsed(self) -> DataFrame:
        """Data rows of admitted uploads, typed, with `valid`."""
        return R.parsed_rows(self.loaded_rows)

    @cached_property
    def valid_keys(self) -> DataFrame:
        keys = self.parsed.filter("valid")
        return keys.select("upload_id", "row_num", "received_ts", "landing_path", "file_name", "period", "item_code")

    @cached_property
    def typed(self) -> DataFrame:
        """Typed rows (with payload) of admitted uploads that have a valid key."""
        return self.parsed.filter("valid").drop("valid", "raw_period", "raw_item_code")

    def admit_once(self) -> None:
        """Write the admission to a work folder, so that the headers are checked only once."""
        if "admitted_folder" not in self.__dict__:
            self.admission, self.admitted_folder = staged(self.admission, "admission")
            self._folders.append(self.admitted_folder)

    def parse_once(self) -> None:
        """Write the admission and the parsed rows to a work folder.

        Winners, replies and rejected rows of a load then come from one pass over the sheets."""
        if "parsed_folder" not in self.__dict__:
            self.admit_once()
            self.parsed, self.parsed_folder = staged(self.parsed, "parsed-rows")
            self._folders.append(self.parsed_folder)

    def discard(self) -> None:
        """Remove the batch's work folders; it can't be used after that."""
        while self._folders:
            remove_work_dir(self.report_rows.sparkSession, self._folders.pop())

    @cached_property
    def winners(self) -> DataFrame:
        """One typed row per (period, item_code): the last one written."""
        return R.last_row_wins(self.typed)

    def summary(self) -> DataFrame:
        """The loader's reply per upload: status, missing columns and, for loaded
        files, rows read, rows with a valid key and header cells."""
        attempts = self.valid_keys.groupBy("upload_id").agg(F.count(F.lit(1)).alias("_attempts"))
        a = self.admission.join(attempts, "upload_id", "left")
        loaded = F.col("status") == "loaded"
        return a.select(
            "upload_id",
            "file_name",
            "status",
            "missing",
            F.when(loaded, F.col("data_rows")).alias("total_rows"),
            F.when(loaded, F.coalesce(F.col("_attempts"), F.lit(0))).alias("attempt_rows"),
            F.when(loaded, F.col("n_cols")).cast("int").alias("column_count"),
        )
