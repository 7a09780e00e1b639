"""Yearly ZIP archives holding one CSV member each (the fatal-crash census delivery).

ZIP is not splittable, so the unit of parallelism is the archive: ``binaryFile`` lists
and reads the archives, and ``mapInPandas`` opens each one inside a task, finds the
member by basename ignoring case, decodes it as UTF-8 (with or without a byte-order
mark) or else Latin-1, and parses it with every field as text. Archives that cannot be
read become reject rows (``error`` set) instead of failing the job. The source year is
taken from the archive name. ``binaryFile`` caps a single file at 2 GB.

A member is unpacked and parsed some rows at a time, so a task holds the packed archive and
little else. It is read through once before its first row is given: an archive that turns
out bad near its end has a reject row and no others.
"""

from __future__ import annotations

import codecs
import io
import re
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfit.functions.text import upper_name


#: Rows of a member that are parsed at once.
PARSED_ROWS = 20_000


def _encoding(archive: zipfile.ZipFile, name: str) -> str:
    """UTF-8 if all of the member is, else Latin-1."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    with archive.open(name) as member:
        try:
            while part := member.read(1 << 20):
                decoder.decode(part)
            decoder.decode(b"", final=True)
        except UnicodeDecodeError:
            return "latin-1"
    return "utf-8-sig"


def _tables(archive: zipfile.ZipFile, name: str, encoding: str) -> Iterator[pd.DataFrame]:
    with io.TextIOWrapper(archive.open(name), encoding, newline="") as text:
        yield from pd.read_csv(text, dtype=str, keep_default_na=False, chunksize=PARSED_ROWS)


def _archive_rows(path: str, content: bytes, member: str, columns: list[str], year_pattern: str) -> Iterator[pd.DataFrame]:
    m = re.search(year_pattern, path.rsplit("/", 1)[-1])
    base = {"src_year": m.group(1) if m else None, "archive": path, "error": None}
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        names = [n for n in archive.namelist() if n.rsplit("/", 1)[-1].lower() == member.lower()]
        if not names:
            raise KeyError(f"no member {member}")
        encoding = _encoding(archive, names[0])
        for _ in _tables(archive, names[0], encoding):
            pass
    except (zipfile.BadZipFile, KeyError, ValueError, pd.errors.ParserError) as exc:
        yield pd.DataFrame([dict.fromkeys(columns) | base | {"error": f"{type(exc).__name__}: {exc}"}])
        return
    for table in _tables(archive, names[0], encoding):
        table.columns = [upper_name(c) for c in table.columns]
        out = pd.DataFrame({c: (table[c] if c in table.columns else None) for c in columns}, index=table.index)
        out = out.where(out != "", None)
        for k, v in base.items():
            out[k] = v
        yield out


def read_zipped_csv(spark: SparkSession, paths: str, member: str, columns: list[str],
                    year_pattern: str = r"(\d{4})") -> DataFrame:
    """Rows of ``member`` from every archive matching ``paths``: the upper-cased ``columns``
    as text (empty as null), ``src_year``, ``archive`` and ``error`` (set on reject rows)."""
    cols = [upper_name(c) for c in columns]
    schema = ", ".join(f"`{c}` string" for c in cols) + ", src_year string, archive string, error string"
    files = spark.read.format("binaryFile").load(paths).select("path", "content")

    def decode(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"], strict=True):
                yield from _archive_rows(path, bytes(content), member, cols, year_pattern)

    return files.mapInPandas(decode, schema)


def accepted(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("error").isNull())


def rejects(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("error").isNotNull()).select("archive", "src_year", "error")
