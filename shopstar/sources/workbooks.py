"""Excel workbook ingestion: the first sheet of many ``.xlsx`` files, header from the first row.

Files are read as binary rows, dealt evenly over tasks and decoded there with ``zipfile`` and
``xml.etree``, a few rows of one workbook at a time. A task holds the packed workbooks that it
was dealt, but never all cells of one. Legacy binary ``.xls`` files are not supported.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator, Sequence
from functools import lru_cache
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopstar.session import ship_package
from shopstar.sources.files import read_binary, record_batches

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

RECORD_SCHEMA = "path string, row_number bigint, cells map<string, string>"


@lru_cache(maxsize=1 << 14)
def _column_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    index = 0
    for ch in letters.upper():
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _first_sheet(z: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = next(workbook.iter(f"{_MAIN}sheet"))
    rel_id = sheet.get(f"{_REL}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    raise ValueError("workbook has no first sheet")


def sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """Cell text of the first sheet, row by row (empty cells are None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si"):
                shared.append("".join(t.text or "" for t in si.iter(f"{_MAIN}t")))
        with z.open(_first_sheet(z)) as sheet:
            for _, row in ElementTree.iterparse(sheet):
                if row.tag == f"{_MAIN}row":
                    yield _cell_texts(row, shared)
                    row.clear()


def _cell_texts(row: ElementTree.Element, shared: list[str]) -> list[str | None]:
    values: dict[int, str | None] = {}
    for position, cell in enumerate(row.findall(f"{_MAIN}c")):
        ref = cell.get("r")
        col = _column_index(ref.rstrip("0123456789")) if ref else position
        kind = cell.get("t")
        v = cell.find(f"{_MAIN}v")
        if kind == "s" and v is not None:
            value = shared[int(v.text)]
        elif kind == "inlineStr":
            value = "".join(t.text or "" for t in cell.iter(f"{_MAIN}t"))
        else:
            value = v.text if v is not None else None
        values[col] = value
    width = max(values) + 1 if values else 0
    return [values.get(i) for i in range(width)]


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            rows = sheet_rows(content.as_py())
            # A blank header becomes ``Unnamed: <i>``.
            header = [h if h not in (None, "") else f"Unnamed: {i}" for i, h in enumerate(next(rows, []))]
            yield from record_batches(path.as_py(), header, rows)


def read_xlsx(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(path, row_number, cells) for every data row of the first sheet of each workbook."""
    ship_package(spark)
    return read_binary(spark, paths).mapInArrow(_decode, RECORD_SCHEMA)
