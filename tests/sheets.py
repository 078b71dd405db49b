"""Builders of small made-up uploads and sheets for tests (invented values)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import types as T

UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landing_path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("received_ts", T.TimestampType()),
        T.StructField("sender_id", T.LongType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("read_error", T.StringType()),
    ]
)
CELL = T.StructType([T.StructField("kind", T.StringType()), T.StructField("value", T.StringType())])
ROW_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("row_num", T.LongType()),
        T.StructField("cells", T.ArrayType(CELL)),
    ]
)

# The contract headers in contract order (the report's required columns).
HEADERS = [
    "Номенклатура", "Номенклатура.Код", "Номенклатура.Артикул", "Номенклатура.Сегмент номенклатуры",
    "Номенклатура.Сегмент номенклатуры.Родитель", "Номенклатура.Группа управления запасами",
    "Номенклатура.Группа аналитического учета", "Номенклатура.Основной менеджер",
    "Номенклатура.Основной поставщик", "Неликвид", "Н-решение", "Средний остаток, шт", "Расход, шт",
    "Выручка", "Конечный остаток (товары)", "Себестоимость (из отч. себ)",
    "Себестоимость продаж за период", "Себестоимость среднего остатка", "Оборачиваемость, руб",
    "Свободный остаток текущий", "Себестоимость свободного остатка", "Ранг", "Period", "Рзв", "Себ.Рзв",
    "Уровень", "Вал.Пр", "Рент. %", "Рент.Тов.Зап",
]


def cell(v):
    """A cell from a Python value: None is blank, bool, number, datetime or text."""
    if v is None:
        return ("blank", None)
    if isinstance(v, bool):
        return ("bool", str(v))
    if isinstance(v, (int, float)):
        return ("number", str(v))
    if isinstance(v, datetime):
        return ("date", v.strftime("%Y-%m-%dT%H:%M:%S"))
    return ("text", v)


class Uploads:
    """Collects made-up uploads and their sheet rows."""

    def __init__(self):
        self.uploads = []
        self.rows = []

    def add(self, upload_id, file_name, received, headers, data=(), read_error=None, sender=1):
        path = f"landing/{received:%Y/%m/%d}/{upload_id}/{file_name}"
        self.uploads.append((upload_id, file_name, path, 100, received, sender, "Sheet1", read_error))
        if read_error is None and headers is not None:
            self.rows.append((upload_id, 1, [cell(h) for h in headers]))
            for i, r in enumerate(data):
                self.rows.append((upload_id, i + 2, [cell(v) for v in r]))
        return self

    def frames(self, spark):
        return (
            spark.createDataFrame(self.uploads, UPLOAD_SCHEMA),
            spark.createDataFrame(self.rows, ROW_SCHEMA),
        )


def record(**values):
    """A data row in contract order; unspecified cells are blank."""
    names = {
        "item": 0, "item_code": 1, "segment": 3, "pg": 4, "nonliq": 9, "curr_stock_cost": 15,
        "sales_cost": 16, "av_stock_cost": 17, "turns_rub": 18, "period": 22, "revenue": 13,
    }
    row = [None] * len(HEADERS)
    for k, v in values.items():
        row[names[k]] = v
    return row
