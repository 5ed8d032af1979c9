"""Excel workbooks (.xlsx) decoded on the executors.

A workbook is a zip archive of XML parts and cannot be split, so the unit of
parallelism is the file: ``binaryFile`` lists and loads the workbooks, and
``mapInPandas`` decodes each one with ``zipfile`` and ``xml.etree`` (no
spreadsheet library needed). Cells are taken by position from the active
sheet; shared and inline strings, sparse rows and cells, booleans and serial
dates are handled. Typing is done afterwards with Spark casts.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)(\d+)")
# Day 0 of Excel's 1900 date system.
EXCEL_EPOCH = "1899-12-30 00:00:00"


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def _active_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    view = wb.find("m:bookViews/m:workbookView", NS)
    active = int(view.get("activeTab", "0")) if view is not None else 0
    sheets = wb.findall("m:sheets/m:sheet", NS)
    rid = sheets[active].get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def workbook_rows(content: bytes, width: int) -> list[list[str | None]]:
    """Cell texts of the active sheet, ``width`` columns per row, in order."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.findall("m:si", NS)]
    sheet = ET.fromstring(z.read(_active_sheet_path(z)))
    rows = []
    for row in sheet.findall("m:sheetData/m:row", NS):
        cells: list[str | None] = [None] * width
        for pos, c in enumerate(row.findall("m:c", NS)):
            ref = c.get("r")
            idx = _col_index(_REF.match(ref).group(1)) if ref else pos
            if idx >= width:
                continue
            kind = c.get("t", "n")
            v = c.find("m:v", NS)
            if kind == "s" and v is not None:
                cells[idx] = shared[int(v.text)]
            elif kind == "inlineStr":
                is_ = c.find("m:is", NS)
                cells[idx] = _text(is_) if is_ is not None else None
            elif kind == "b" and v is not None:
                cells[idx] = "true" if v.text == "1" else "false"
            elif v is not None:
                cells[idx] = v.text
        rows.append(cells)
    return rows


def read_excel(spark: SparkSession, path: str, schema: T.StructType,
               skip_rows: int = 1) -> DataFrame:
    """Workbooks matching ``path`` (a file, folder or glob) -> rows typed by
    ``schema`` (cells by position), dropping the first ``skip_rows`` rows of
    each sheet. Numeric cells read into date or timestamp columns are Excel
    serial dates. Adds ``source_file``."""
    width = len(schema.fields)
    raw_schema = T.StructType([T.StructField("source_file", T.StringType()),
                               T.StructField("row_no", T.IntegerType())] +
                              [T.StructField(f"c{i}", T.StringType()) for i in range(width)])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path_, content in zip(pdf["path"], pdf["content"]):
                rows = workbook_rows(bytes(content), width)[skip_rows:]
                yield pd.DataFrame(
                    [[path_, i] + r for i, r in enumerate(rows)],
                    columns=["source_file", "row_no"] + [f"c{i}" for i in range(width)])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    cells = files.mapInPandas(decode, raw_schema)
    typed = []
    for i, f in enumerate(schema.fields):
        c = F.col(f"c{i}")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            serial = c.try_cast("decimal(20,10)")
            # zone-free: serial days after the epoch, in whole microseconds
            micros = F.round(serial * F.lit(86_400_000_000), 0).cast("long")
            as_ts = F.when(serial.isNotNull(), F.timestamp_add(
                "MICROSECOND", micros, F.lit(EXCEL_EPOCH).cast("timestamp_ntz"))
            ).otherwise(c.try_cast("timestamp_ntz"))
            typed.append(as_ts.cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            typed.append(c.alias(f.name))
        else:
            typed.append(c.try_cast(f.dataType).alias(f.name))
    return cells.select(*typed, "source_file", "row_no")
