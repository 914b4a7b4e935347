"""Zipped CSV archives, unpacked on the executors.

Public payroll files are published as one zip archive per year, each holding many CSV members
(one per area, or one per industry).  A job usually needs a few members of every archive, so the
archives are listed and handed to the executors as binary rows, each task opens its archives,
unpacks only the members whose name matches, splits them into records with the C ``csv`` reader
and hands the fields back to the JVM in Arrow batches.  Casting to the requested types and every
later step are ordinary Spark expressions.

A zip archive cannot be split, so one archive is unpacked by one task and the read runs with as
many tasks as there are archives (the yearly series has dozens).  Members are streamed in batches
of ``batch_rows`` records, so a task holds one archive's compressed bytes and one batch of text at
a time, never a whole member.  ``spark.sql.sources.binaryFile.maxLength`` bounds the archive size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobcells.sources.files import NULL_TEXT

ARCHIVE_COL = "source_archive"
MEMBER_COL = "source_member"


def _field_name(position: int) -> str:
    return f"_c{position}"


def _text_schema(width: int) -> T.StructType:
    """Archive path, member name and the record's fields by position, all as text."""
    return T.StructType(
        [T.StructField(ARCHIVE_COL, T.StringType()), T.StructField(MEMBER_COL, T.StringType())]
        + [T.StructField(_field_name(i), T.StringType()) for i in range(width)]
    )


def _unpacker(name_pattern: str, width: int, header: bool, encoding: str, delimiter: str, batch_rows: int):
    """The per-partition function: binary archive rows in, batches of text fields out."""

    def unpack(batches: Iterator) -> Iterator:
        import csv
        import io
        import itertools
        import re
        import zipfile

        import pandas as pd

        wanted = re.compile(name_pattern)

        def frame(path: str, member: str, records: list[list[str]]):
            # Short records are padded with nulls; a longer one means that the layout is not the schema's.
            if any(len(r) > width for r in records):
                raise ValueError(f"{path}, {member}: a record has more than {width} fields")
            columns = list(zip(*(r + [None] * (width - len(r)) for r in records)))
            data = {ARCHIVE_COL: [path] * len(records), MEMBER_COL: [member] * len(records)}
            data.update({_field_name(i): columns[i] for i in range(width)})
            return pd.DataFrame(data)

        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for info in archive.infolist():
                        if info.is_dir() or not wanted.search(info.filename):
                            continue
                        with archive.open(info) as raw:
                            text = io.TextIOWrapper(raw, encoding=encoding, errors="replace", newline="")
                            reader = csv.reader(text, delimiter=delimiter)
                            if header:
                                next(reader, None)
                            while chunk := list(itertools.islice(reader, batch_rows)):
                                records = [r for r in chunk if r]
                                if records:
                                    yield frame(path, info.filename, records)

    return unpack


def _typed(name: str, position: int, dtype: T.DataType, null_value: str):
    text = F.col(_field_name(position))
    value = F.when((text == F.lit(null_value)) | (text == F.lit("")), F.lit(None)).otherwise(text)
    if isinstance(dtype, T.StringType):
        return value.alias(name)
    return value.try_cast(dtype).alias(name)


def scan_zip_members(
    spark: SparkSession,
    paths: str | Sequence[str],
    name_pattern: str,
    schema: T.StructType,
    *,
    header: bool = True,
    null_value: str = NULL_TEXT,
    encoding: str = "utf-8",
    delimiter: str = ",",
    archive_glob: str = "*.zip",
    batch_rows: int = 50_000,
    with_source: bool = False,
) -> DataFrame:
    """The CSV members of zip archives whose name matches ``name_pattern`` (a regex), as one table.

    Columns are taken by position from ``schema``; the header line of each member is skipped.
    ``null_value`` and empty fields become null, and a field that does not parse as its type is
    null rather than an error.  Quoted fields may hold delimiters and line breaks.  With
    ``with_source`` the archive path and member name of every row are kept as two leading columns.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", archive_glob).load(paths)
    width = len(schema.fields)
    unpacked = archives.select("path", "content").mapInPandas(
        _unpacker(name_pattern, width, header, encoding, delimiter, batch_rows), _text_schema(width)
    )
    typed = [_typed(f.name, i, f.dataType, null_value) for i, f in enumerate(schema.fields)]
    source = [F.col(ARCHIVE_COL), F.col(MEMBER_COL)] if with_source else []
    return unpacked.select(*source, *typed)
