"""File sources and sinks around the landed tables.

- CSV exports read with a header and every column as text.
- Folder listings as DataFrames (names, sizes, times; file contents are not read).
- Exchange-rate responses landed as JSON lines, read with the payload schema.
- Sheet exports (one delimited text file per report) turned into landed sheet rows:
  one row per sheet row with its cells, or one error row for a file that cannot be
  read, the same shape the report jobs consume. Files are parsed inside tasks with
  ``mapInPandas`` over ``binaryFile``; each task reads whole files, never the driver.
- Dated snapshot copies of a result.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotlight.sources.tables import SCHEMAS

LANDED_ROW_SCHEMA = SCHEMAS["report_rows"]


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export with a header row; every column is read as a string."""
    return spark.read.option("header", True).option("inferSchema", False).option("multiLine", True).csv(path)


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Files below ``folder`` matching ``glob``: path, file name, size and modification time.

    Only file metadata columns are selected, so file contents are never read.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(folder)
    return files.select(
        "path",
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        "length",
        F.col("modificationTime").alias("file_modified"),
    )


def read_json_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Exchange-rate responses stored as JSON lines, read with the payload schema.

    Lines that are not valid JSON keep their text in ``_corrupt_record`` so that they can
    be quarantined instead of silently dropped.
    """
    schema = SCHEMAS["fx_payloads"] + ", _corrupt_record string"
    return spark.read.schema(schema).option("mode", "PERMISSIVE").option(
        "columnNameOfCorruptRecord", "_corrupt_record"
    ).json(path)


def _sheet_rows(sheet: str, delimiter: str):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = {"file_name": [], "file_modified": [], "sheet": [], "row_no": [], "cells": [], "read_error": []}
            for path, modified, content in zip(pdf["path"], pdf["modificationTime"], pdf["content"]):
                name = path.rsplit("/", 1)[-1]
                try:
                    text = bytes(content).decode("utf-8-sig")
                    rows = list(csv.reader(io.StringIO(text), delimiter=delimiter))
                except (UnicodeDecodeError, csv.Error) as exc:
                    out["file_name"].append(name)
                    out["file_modified"].append(modified)
                    out["sheet"].append(None)
                    out["row_no"].append(None)
                    out["cells"].append(None)
                    out["read_error"].append(f"{type(exc).__name__}: {exc}\nfile: {name}")
                    continue
                for i, cells in enumerate(rows):
                    out["file_name"].append(name)
                    out["file_modified"].append(modified)
                    out["sheet"].append(sheet)
                    out["row_no"].append(i)
                    out["cells"].append(cells)
                    out["read_error"].append(None)
            if out["file_name"]:
                yield pd.DataFrame(out)

    return parse


def read_sheet_exports(spark: SparkSession, folder: str, sheet: str = "By Week", glob: str = "*.csv",
                       delimiter: str = ",") -> DataFrame:
    """Landed sheet rows from one delimited export per report file.

    Row numbers start at 0, so the report jobs skip the preamble and label rows by
    ``row_no`` exactly as for workbook rows. A file that cannot be decoded or parsed
    yields one row with its error and null sheet, row and cells.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return files.select("path", "modificationTime", "content").mapInPandas(
        _sheet_rows(sheet, delimiter), LANDED_ROW_SCHEMA
    ).select("file_name", "file_modified", "sheet", "row_no", "cells", "read_error")


def write_snapshot(df: DataFrame, root: str, run_date: dt.date | None = None, fmt: str = "parquet") -> str:
    """Write a dated copy of ``df`` below ``root`` (Parquet or CSV with a header)."""
    path = os.path.join(root, f"snapshot_date={(run_date or dt.date.today()).isoformat()}")
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
    return path
