"""Spreadsheet workbooks (.xlsx) as plain cell text, read and written inside tasks.

A workbook is a zip of XML parts. These helpers handle only what a data exchange needs: sheets of
text cells with a header row. Files are written row by row on executors through ``pyarrow.fs``, so
any shared file system works. Reading finds the headers of all files first, then maps each file's
columns by name.
"""

from __future__ import annotations

import io
import re
import sys
import uuid
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice
from xml.sax.saxutils import escape, quoteattr

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark import cloudpickle
from pyspark.sql import functions as F

from vigia.functions.cols import as_col
from vigia.session import move_over

# Task functions of this module travel by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_XML = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml."
# Characters that a cell holds as _xHHHH_, and text that would be read as such.
_CODED = re.compile("[\\x00-\\x08\\x0b-\\x1f\\ufffe\\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_CODE = re.compile("_x([0-9A-Fa-f]{4})_")
MAX_SHEET_ROWS = 1_048_575  # data rows a sheet can hold below its header


def _col_name(i: int) -> str:
    name = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        name = chr(65 + r) + name
    return name


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    text = _CODED.sub(lambda m: f"_x{ord(m[0]):04X}_", str(value))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'


class WorkbookFile:
    """An .xlsx file under construction: sheets one after the other, rows as they come.

    Nothing but the current row is held in memory. The file is complete when the block ends.
    """

    def __init__(self, out):
        self._zip = zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED)
        self._names: list[str] = []

    def add_sheet(self, name: str, headers: Sequence[str | None], rows: Iterable[Sequence]) -> int:
        """Writes a header row and the rows as text cells (None: empty); returns the number of rows."""
        if not 0 < len(name) <= 31 or re.search(r"[\[\]:*?/\\]", name):
            raise ValueError(f"{name!r} cannot name a sheet: use 1 to 31 characters without []:*?/\\")
        self._names.append(name)
        count = -1
        with self._zip.open(f"xl/worksheets/sheet{len(self._names)}.xml", "w", force_zip64=True) as part:
            part.write(f'{_XML}<worksheet xmlns="{_MAIN}"><sheetData>'.encode())
            for count, values in enumerate(chain([headers], rows)):
                cells = "".join(_cell(f"{_col_name(c)}{count + 1}", v) for c, v in enumerate(values))
                part.write(f'<row r="{count + 1}">{cells}</row>'.encode())
            part.write(b"</sheetData></worksheet>")
        return count

    def __enter__(self) -> WorkbookFile:
        return self

    def __exit__(self, failure, *_) -> None:
        if failure is None:
            self._close()

    def _close(self) -> None:
        link = lambda i, kind, target: f'<Relationship Id="rId{i}" Type="{_LINKS}/{kind}" Target="{target}"/>'
        links = lambda parts: f'{_XML}<Relationships xmlns="{_PACKAGE}/relationships">{"".join(parts)}</Relationships>'
        part = lambda name, kind: f'<Override PartName="/xl/{name}.xml" ContentType="{_TYPE}{kind}+xml"/>'
        sheets = range(1, len(self._names) + 1)
        self._zip.writestr("xl/workbook.xml", f'{_XML}<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}"><sheets>' + "".join(
            f'<sheet name={quoteattr(n)} sheetId="{i}" r:id="rId{i}"/>' for i, n in zip(sheets, self._names)) + "</sheets></workbook>")
        self._zip.writestr("xl/_rels/workbook.xml.rels", links(link(i, "worksheet", f"worksheets/sheet{i}.xml") for i in sheets))
        self._zip.writestr("_rels/.rels", links([link(1, "officeDocument", "xl/workbook.xml")]))
        self._zip.writestr("[Content_Types].xml", f'{_XML}<Types xmlns="{_PACKAGE}/content-types">'
                           f'<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                           + part("workbook", "sheet.main") + "".join(part(f"worksheets/sheet{i}", "worksheet") for i in sheets) + "</Types>")
        self._zip.close()


def workbook_bytes(sheet: str, headers: Sequence[str], rows: Iterable[Sequence]) -> bytes:
    """A workbook of one sheet as bytes."""
    out = io.BytesIO()
    with WorkbookFile(out) as book:
        book.add_sheet(sheet, headers, rows)
    return out.getvalue()


_NS = f"{{{_MAIN}}}"
_RNS = f"{{{_LINKS}}}"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def stream_rows(data: bytes, sheet: str | None = None) -> Iterator[list[str | None]]:
    """Cell text of one sheet (default: the first), row by row; blank cells are None."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_NS}si"):
                shared.append("".join(t.text or "" for t in si.iter(f"{_NS}t")))
        sheets = list(ET.fromstring(z.read("xl/workbook.xml")).iter(f"{_NS}sheet"))
        chosen = sheets[0] if sheet is None else next((s for s in sheets if s.get("name") == sheet), None)
        if chosen is None:
            raise ValueError(f"sheet {sheet!r} not found")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels if r.get("Id") == chosen.get(f"{_RNS}id"))
        with z.open(target.lstrip("/") if target.startswith("/") else "xl/" + target) as part:
            for _, row in ET.iterparse(part):
                if row.tag != f"{_NS}row":
                    continue
                values: list[str | None] = []
                for c in row.iter(f"{_NS}c"):
                    if c.get("t") == "inlineStr":
                        text = "".join(t.text or "" for t in c.iter(f"{_NS}t"))
                    else:
                        v = c.find(f"{_NS}v")
                        text = None if v is None else v.text
                        if c.get("t") == "s" and text is not None:
                            text = shared[int(text)]
                    if c.get("r"):  # a sheet may leave out empty cells
                        values += [None] * (_col_index(c.get("r")) - len(values))
                    values.append(_CODE.sub(lambda m: chr(int(m[1], 16)), text) if text else None)
                yield values
                row.clear()


def sheet_rows(data: bytes, sheet: str | None = None) -> list[list[str | None]]:
    """All rows of one sheet at once."""
    return list(stream_rows(data, sheet))


def open_output(path: str):
    """Opens a new file for writing on the file system that its path names."""
    import pyarrow.fs as pafs

    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    fs, inner = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
    parent = inner.rsplit("/", 1)[0]
    fs.create_dir(parent, recursive=True)
    return fs.open_output_stream(inner)


def write_workbooks(df: DataFrame, path_col: str, group_cols: Sequence[str], sheet: str,
                    headers: dict[str, str] | None = None, max_rows: int = 500_000,
                    order_by: Sequence[str] = ()) -> DataFrame:
    """Writes one workbook per group to the path in ``path_col`` (on executors).

    Every group is first counted (one aggregate); a group above ``max_rows``
    fails the job before any file is written, which also bounds the rows one
    task holds. Returns a manifest: path, the group columns and row_count.
    """
    if max_rows > MAX_SHEET_ROWS:
        raise ValueError(f"a sheet holds at most {MAX_SHEET_ROWS} data rows")
    headers = headers or {}
    cols = [c for c in df.columns if c not in (path_col,)]
    too_big = df.groupBy(path_col).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_rows).limit(1).collect()
    if too_big:
        raise ValueError(f"{too_big[0][path_col]} would hold {too_big[0]['n']} rows (limit {max_rows})")
    order = [f"_o_{i}" for i in range(len(order_by))]
    text = df.select(F.col(path_col), *[F.col(c).cast("string").alias(c) for c in cols],
                     *[F.col(c).alias(o) for c, o in zip(order_by, order)],
                     *[F.col(g).alias(f"_g_{g}") for g in group_cols])
    display = [headers.get(c, c) for c in cols]
    schema = f"path string, {', '.join(f'{g} {df.schema[g].dataType.simpleString()}' for g in group_cols)}, row_count bigint"

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        if order:
            pdf = pdf.sort_values(order, kind="stable")
        target = pdf[path_col].iloc[0]
        values = pdf[cols].astype(object).where(pdf[cols].notna(), None)
        with open_output(target) as out, WorkbookFile(out) as book:
            row = {"path": target, "row_count": book.add_sheet(sheet, display, values.itertuples(index=False, name=None))}
        for g in group_cols:
            row[g] = pdf[f"_g_{g}"].iloc[0]
        return pd.DataFrame([row])

    return text.groupBy(path_col).applyInPandas(write, schema)


def write_workbook(df: DataFrame, path: str, sheet: str, headers: dict[str, str] | None = None,
                   max_rows: int = 500_000) -> int:
    """Writes all rows to the one sheet of the workbook ``path``; returns their number.

    One task streams the rows into a new file beside ``path``, which then takes its place in one
    step. Readers see the old or the new workbook, never a part, and a failed run leaves the old
    one. More than ``max_rows`` rows are an error, raised before any file is written; ``df`` is
    counted for that, so store it first if it is costly. Timestamps have microseconds and offset.
    """
    if max_rows > MAX_SHEET_ROWS:
        raise ValueError(f"a sheet holds at most {MAX_SHEET_ROWS} data rows")
    text = df.select(*[
        (F.date_format(as_col(f.name), "yyyy-MM-dd HH:mm:ss.SSSSSSXXX") if f.dataType.typeName() == "timestamp"
         else as_col(f.name).cast("string")).alias(f.name) for f in df.schema.fields])
    rows = text.limit(max_rows + 1).count()
    if rows > max_rows:
        raise ValueError(f"{path} would hold more than {max_rows} rows")
    display = [(headers or {}).get(c, c) for c in df.columns]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = f"{path}.{uuid.uuid4().hex}.part"  # of its own for each attempt of the task
        values = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        with open_output(part) as out, WorkbookFile(out) as book:
            count = book.add_sheet(sheet, display, values)
        yield pa.RecordBatch.from_pydict({"part": [part], "n": [count]})

    written = text.coalesce(1).mapInArrow(write, "part string, n long").first()
    move_over(df.sparkSession, written["part"], path)
    return written["n"]


def _headers(row: Sequence[str | None]) -> list[tuple[int, str]]:
    """(position, name) of the columns with a header: trimmed, a repeated one numbered."""
    seen, out = {}, []
    for i, cell in enumerate(row):
        if name := (cell or "").strip():
            times = seen[name.lower()] = seen.get(name.lower(), 0) + 1
            out.append((i, name if times == 1 else f"{name} ({times})"))
    return out


def read_workbooks(spark: SparkSession, path: str, sheet: str | None = None) -> DataFrame:
    """One sheet from many workbooks, parsed on executors.

    ``path`` is a file, a folder or a pattern. A first pass gathers the headers of all files; then
    each file's columns are matched by trimmed header, ignoring case, whatever their order. A
    column that a file lacks is NULL in its rows, and columns without a header are dropped. Cells
    are text as stored, blank ones NULL. Each sheet row below the header gives one row, an empty
    one included. ``_source_file`` holds its file.
    """
    files = spark.read.format("binaryFile").load(path).where(F.col("path").endswith(".xlsx")).select("path", "content")

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [pair for content in pdf["content"] for pair in _headers(next(stream_rows(bytes(content), sheet), []))]
            yield pd.DataFrame(found, columns=["place", "name"])

    # The smallest spelling names the column; the headers of a format are few, however many the files.
    headers = (files.mapInPandas(find, "place int, name string").groupBy(F.lower("name").alias("key"))
               .agg(F.min("place").alias("place"), F.min("name").alias("name")).orderBy("place", "key").collect())
    if not headers:
        raise ValueError(f"no workbook with a header row at {path}")
    keys, names = [h["key"] for h in headers], [h["name"] for h in headers]
    quoted = ["`" + n.replace("`", "``") + "` string" for n in names]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for file, content in zip(pdf["path"], pdf["content"]):
                rows = stream_rows(bytes(content), sheet)
                place = {name.lower(): i for i, name in _headers(next(rows, []))}
                at = [place.get(k, -1) for k in keys]
                while part := list(islice(rows, 10_000)):
                    yield pd.DataFrame([[r[i] if 0 <= i < len(r) else None for i in at] + [file] for r in part],
                                       columns=[*names, "_source_file"], dtype=object)

    return files.mapInPandas(parse, ", ".join([*quoted, "_source_file string"]))
