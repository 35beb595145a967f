"""Read sources from and publish tables to CSV files with a header row."""

import csv
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meristem.functions import csv_text
from meristem.functions.columns import first_matching_label
from meristem.functions.parsing import to_iso_string, is_parseable_date
from meristem.sources import date_layouts, folders
from meristem.sources.datasets import DELIVERY_COLUMNS, Dataset

log = logging.getLogger(__name__)

# Session config key for the sources' ``date_format``, and the value that enables format inference.
DATE_FORMAT_SETTING = "spark.meristem.dateFormat"
INFER = "infer"

# Metadata columns added by the source reader: a record's file position and its parse error, if any.
FILE_POSITION = "_file_position"
PARSE_ERROR = "_fault"
OVERLONG = "overlong_record"

_CORRUPT_RECORD = "_ragged_record"
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY"
)
_BLANK_PATTERN = r"\A[\x00-\x20\ufeff]*\z"

# Quotes are escaped by doubling. Records end with LF or CRLF.
_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}
# Disable column pruning: the parser only detects extra fields if it parses every field.
_SOURCE_OPTIONS = {
    **_DIALECT,
    "columnPruning": False,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD,
}
_PUBLISHED_OPTIONS = {
    **_DIALECT,
    "enforceSchema": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class HeaderMismatch(ValueError):
    """Raised when a file's header does not match the header expected for its source."""


@dataclass(frozen=True)
class CsvOptions:
    """Parsing options for source CSV files.

    A file is splittable only if it has no multiline fields. ``quoted_line_breaks`` declares
    whether it may have any. If None, each file is inspected. The rows are the same either way.

    ``date_format`` is a Spark pattern such as ``MM/dd/yyyy``, or ``infer`` to detect it from the
    source's first date. It defaults to the session's ``spark.meristem.dateFormat``, then to ISO.
    """

    quoted_line_breaks: bool | None = None
    null_words: tuple[str, ...] = csv_text.NULL_MARKERS
    date_format: str | None = None


def read_csv_source(
    spark: SparkSession,
    path: str | list[str],
    dataset: Dataset,
    options: CsvOptions = CsvOptions(),
    header: Sequence[str] | None = None,
) -> DataFrame:
    """Read CSV files that share a header, optionally declared, as string columns matched by name.

    Raises if a required column is missing; extra columns are kept. Line endings may be mixed, and
    blank lines and repeated headers are skipped. Short records are padded with nulls. A record with
    extra fields, a date in another format, or an unparseable ``row_no`` or ``received_at`` is
    flagged so that staging quarantines it.
    """
    header, splittable, unsplittable = _inspect_files(spark, path, header)
    dataset.require_columns(header)
    schema = ", ".join(
        f"{name} STRING" for name in [*_field_names(header), _CORRUPT_RECORD]
    )
    position = F.struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("record"),
    )

    def read_files(paths: str | list[str], multiline: bool) -> DataFrame:
        reader = spark.read.schema(schema).options(
            **_SOURCE_OPTIONS, multiLine=multiline
        )
        return reader.csv(paths).withColumn(FILE_POSITION, position)

    if options.quoted_line_breaks is not None:
        df = read_files(path, options.quoted_line_breaks)
    elif splittable and unsplittable:
        df = read_files(splittable, False).union(read_files(unsplittable, True))
    else:
        df = read_files(path, bool(unsplittable))
    df = _to_source_rows(df, header, options.null_words)
    date_format = options.date_format or spark.conf.get(DATE_FORMAT_SETTING, None)
    return _with_iso_dates(df, dataset.date, date_format)


@dataclass(frozen=True)
class CsvInbox:
    """A landing folder for streaming ingestion of a source's CSV files.

    A stream needs its schema before any file arrives, so ``header`` is declared up front and
    defaults to the columns of the dataset's raw schema. A mismatched header fails the stream.
    """

    folder: str
    dataset: Dataset
    header: Sequence[str] | None = None
    options: CsvOptions = CsvOptions()

    def arrivals(
        self, spark: SparkSession, max_batch_bytes: int = folders.MAX_BATCH_BYTES
    ) -> DataFrame:
        """Return a stream of each new file's ``path``. Use :meth:`read` to load the contents."""
        self.dataset.require_columns(self._declared)
        reader = folders.file_stream_reader(spark, max_batch_bytes).format("binaryFile")
        files_df = reader.schema(_BINARY_FILE_SCHEMA).load(self.folder)
        return files_df.select(F.col("_metadata.file_path").alias("path"))

    def read(self, batch_df: DataFrame) -> DataFrame:
        """Read the files in one micro-batch of :meth:`arrivals` with :func:`read_csv_source`."""
        paths = sorted({folders.reader_path(file.path) for file in batch_df.collect()})
        spark = batch_df.sparkSession
        return read_csv_source(spark, paths, self.dataset, self.options, self._declared)

    @property
    def _declared(self) -> Sequence[str]:
        return self.header or StructType.fromDDL(self.dataset.raw_schema).names


def publish(
    table: DataFrame, folder: str, file_format: str = "csv", **storage
) -> DataFrame:
    """Write a table, overwriting its previous version, then read it back and return it.

    Every CSV file has a header, and values round-trip unchanged except that empty strings are read
    as null. Raises instead of overwriting a folder that contains anything but earlier Spark output.
    ``storage`` takes Spark writer options, such as ``compression``.
    """
    spark = table.sparkSession
    require_replaceable(spark, folder)
    options = _PUBLISHED_OPTIONS if file_format == "csv" else {}
    table.write.format(file_format).options(**options, **storage).mode(
        "overwrite"
    ).save(folder)
    reader = spark.read.format(file_format).options(**options, multiLine=True)
    return reader.schema(table.schema).load(folder)


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise unless the folder is missing, empty or contains only Spark output files."""
    for name in folders.list_folder(spark, folder):
        if not name.lstrip(".").startswith(("part-", "_SUCCESS", "_temporary")):
            raise FileExistsError(
                f"{folder} holds {name}, which is not part of a published table"
            )


def _inspect_files(
    spark: SparkSession, path: str | list[str], header: Sequence[str] | None
) -> tuple[list[str], list[str], list[str]]:
    """Return the validated header, the splittable files and the files with multiline fields."""
    line = F.col("value")
    position = F.struct("file_block_start", "line_no")
    files = (
        spark.read.text(path, lineSep="\n")
        .select(line, "_metadata.file_path", "_metadata.file_block_start")
        .withColumn("line_no", F.monotonically_increasing_id())
        .groupBy("file_path")
        .agg(
            F.min_by(line, F.when(~line.rlike(_BLANK_PATTERN), position)).alias(
                "value"
            ),
            F.bool_or(csv_text.has_unclosed_quote(line)).alias("is_unsplittable"),
        )
        .dropna()
        .withColumn("has_bare_return", line.rlike(r"\r[^\r]"))
        .withColumn("value", F.substring_index(line, "\r", 1))
        .collect()
    )
    splittable, unsplittable = [], []
    for file in sorted(files):
        if file.has_bare_return:
            raise HeaderMismatch(
                f"the header of {file.file_path} does not end with a line feed"
            )
        [file_header] = csv.reader([file.value.lstrip("\ufeff")])
        header = header or file_header
        if file_header != list(header):
            raise HeaderMismatch(
                f"the header of {file.file_path} is not {','.join(header)}"
            )
        file_group = unsplittable if file.is_unsplittable else splittable
        file_group.append(folders.reader_path(file.file_path))
    if unsplittable:
        log.info(
            "%d files have line breaks inside fields, so each is one task",
            len(unsplittable),
        )
    return list(header or []), splittable, unsplittable


def _field_names(header: Sequence[str]) -> list[str]:
    return [f"_c{index}" for index in range(len(header))]


def _to_source_rows(
    df: DataFrame, header: list[str], null_markers: tuple[str, ...]
) -> DataFrame:
    """Name the parsed fields, strip each record's trailing CR and flag parse errors."""
    corrupt_record = F.col(_CORRUPT_RECORD)
    errors = {OVERLONG: F.col("_width") > len(header)}
    field_count = F.array_size(csv_text.fields(F.btrim(corrupt_record, F.lit("\r\n"))))
    columns, header_matches = {}, []
    for index, (name, field) in enumerate(
        zip(header, map(F.col, _field_names(header)))
    ):
        has_trailing_cr = field.endswith("\r") & (F.col("_width") == index + 1)
        text = F.when(has_trailing_cr, F.left(field, F.length(field) - 1)).otherwise(
            field
        )
        value = csv_text.replace_null_markers(text, null_markers)
        if not name or name.lower() in map(str.lower, columns):
            name = f"{name or '_c'}{index}"
        elif name in DELIVERY_COLUMNS:
            raw_value = value
            value = value.try_cast(DELIVERY_COLUMNS[name])
            errors[f"unreadable_{name}"] = raw_value.isNotNull() & value.isNull()
        columns[name] = value.alias(name)
        header_matches.append(text.eqNullSafe(header[index]))
    return (
        df.withColumn("_width", F.coalesce(field_count, F.lit(len(header))))
        .where(
            ~F.coalesce(
                corrupt_record.rlike(_BLANK_PATTERN), reduce(and_, header_matches)
            )
        )
        .select(
            *columns.values(),
            first_matching_label(errors).alias(PARSE_ERROR),
            FILE_POSITION,
        )
    )


def _with_iso_dates(df: DataFrame, column: str, date_format: str | None) -> DataFrame:
    """Convert dates in ``date_format`` to ISO. Other values are kept and flagged as errors."""
    text = F.col(column)
    if date_format == INFER:
        format_index = F.when(is_parseable_date(text), 0).otherwise(
            date_layouts.first_matching_format_index(text)
        )
        parseable_df = df.where(text.isNotNull() & format_index.isNotNull())
        [inferred_index] = parseable_df.agg(
            F.min_by(format_index, FILE_POSITION)
        ).first()
        date_format = (
            date_layouts.DATE_FORMATS[inferred_index] if inferred_index else None
        )
    if not date_format:
        return df
    iso_date = to_iso_string(text, date_format)
    date_error = F.when(text.isNotNull() & iso_date.isNull(), f"unreadable_{column}")
    return df.withColumns(
        {
            column: F.coalesce(iso_date, text),
            PARSE_ERROR: F.coalesce(PARSE_ERROR, date_error),
        }
    )
