"""Read and write flow CSV files with headers: labelled day files and flow meter output."""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from flowwarden.functions.numbers import number_text
from flowwarden.functions.text import day_from_path, quoted, input_file_path
from flowwarden.functions.times import TIME_FORMAT
from flowwarden.schema import DAY_FILE_SCHEMA, LIVE_HEADERS, column_name, get_header
from flowwarden.sources.storage import StoragePath, make_unique_path
from flowwarden.sources.whole_files import copy_files, write_files

# Use RFC 4180 quoting and UTC timestamps, and preserve whitespace around values.
CSV_DIALECT = {
    "escape": '"',
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_OUTPUT = {
    **CSV_DIALECT,
    "header": True,
    "timestampFormat": TIME_FORMAT,
    "emptyValue": "",
}
_CORRUPT_RECORD_COLUMN = "_unparsed_line"
# Hadoop's checksummed local file system fails on file names that contain a colon.
_NO_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
# Hidden files, which Spark skips, are staged under their original path with a "+" name prefix.
_UNHIDDEN_PATH_PATTERN = r"\A.*/unhidden-\p{XDigit}{32}/([^/]+)(.*/)\+([^/]+)\z"


def read_flows_csv(
    spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read all ``*.csv`` files under a folder or glob into a DataFrame with canonical column names.

    CSV columns are bound by position, so a file whose headers differ from ``schema`` in name or
    order fails the job instead of silently swapping values. Headers may have surrounding
    whitespace, and integers may be written as ``443.0``. Any other value that a job reads and that
    cannot be parsed as its column's type also fails the job, with the file name in the error; only
    empty values become null. Without a schema, types are inferred, which costs a second scan.

    Hidden files are read, but subfolders starting with ``_`` or ``.`` are skipped. Set
    ``multi_line`` if quoted values may contain line breaks; this makes files non-splittable.
    """
    paths = [path, *_stage_hidden_files(spark, path)]
    reader = spark.read.options(**CSV_DIALECT, **_NO_LOCAL_CHECKSUMS).options(
        multiLine=multi_line, pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    if schema is None:
        return normalize_headers(
            reader.csv(paths, header=True, inferSchema=True, enforceSchema=False)
        )
    target_schema = StructType.fromDDL(schema)
    # Let Spark parse the first non-string column, so that header lines become corrupt records.
    first_typed_field, *typed_fields = (
        field for field in target_schema if not isinstance(field.dataType, StringType)
    )
    numeric_fields = [
        field for field in typed_fields if isinstance(field.dataType, NumericType)
    ]
    scan_fields = [
        StructField(f.name, StringType()) if f in numeric_fields else f
        for f in target_schema
    ]
    raw_df = reader.csv(
        paths,
        StructType(scan_fields).add(_CORRUPT_RECORD_COLUMN, "string"),
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    flows_df = raw_df.filter(_is_data_line(target_schema, first_typed_field.name)).drop(
        _CORRUPT_RECORD_COLUMN
    )
    return flows_df.withColumns(
        {field.name: _parse_numeric_cell(field) for field in numeric_fields}
    )


def _stage_hidden_files(spark: SparkSession, path: str) -> list[str]:
    """Copy hidden CSV files to visible names. Return the staging folder in a list, or ``[]``."""

    def find_hidden_files(
        entries: list[tuple[StoragePath, bool]],
    ) -> Iterator[StoragePath]:
        for entry, is_folder in entries:
            if is_folder:
                children = entry.children()
                yield from find_hidden_files(
                    [c for c in children if c[1] != c[0].is_hidden]
                )
            elif entry.is_hidden and entry.location.endswith(".csv"):
                yield entry

    if not (
        hidden_files := list(find_hidden_files(StoragePath(spark, path).matches()))
    ):
        return []
    staging_path = StoragePath(spark, make_unique_path(spark, "unhidden"))
    source_to_target = {}
    for file in hidden_files:
        folder, _, name = file.location.replace(":", "", 1).rpartition("/")
        source_to_target[file.uri()] = (staging_path / f"{folder}/+{name}").uri()
    copy_files(spark, source_to_target)
    return [str(staging_path)]


def _is_data_line(schema: StructType, typed_column: str) -> Column:
    """Build a predicate that keeps valid rows, drops the expected header and raises otherwise.

    Spark's header validation cannot ignore whitespace without also trimming the values, so header
    lines are read as rows and detected by a parse failure in a non-string column. Referencing the
    input file name also stops later filters from being pushed below this one and hiding a header.
    """
    expected_header = ",".join(get_header(name) for name in schema.names)
    corrupt_record = F.col(_CORRUPT_RECORD_COLUMN)
    file_name = F.input_file_name()
    normalized_line = F.regexp_replace(
        F.btrim(corrupt_record, F.lit(' \t\r"\ufeff')), r'[ \t"]*,[ \t"]*', ","
    )
    mismatch_template = "Header mismatch in %s: expected [%s] but found [%s]"
    error_message = F.when(
        F.isnull(quoted(typed_column)),
        F.format_string(
            mismatch_template, file_name, F.lit(expected_header), corrupt_record
        ),
    ).otherwise(
        F.format_string("Malformed line in %s: [%s]", file_name, corrupt_record)
    )
    is_data = F.when(corrupt_record.isNull(), True).when(
        normalized_line == expected_header, False
    )
    return is_data.otherwise(F.raise_error(error_message))


def _parse_numeric_cell(field: StructField) -> Column:
    """Cast a string column to the field's numeric type. Blanks become null; invalid values raise."""
    raw_value = F.col(quoted(field.name))
    if isinstance(field.dataType, IntegralType):
        decimal_value = raw_value.try_cast("decimal(38, 18)")
        integer_value = F.when(
            decimal_value % 1 == 0, decimal_value.try_cast(field.dataType)
        )
        parsed_value = F.coalesce(raw_value.try_cast(field.dataType), integer_value)
    else:
        parsed_value = number_text(raw_value).cast(field.dataType)
    header = F.lit(get_header(field.name))
    error_message = F.format_string(
        "Malformed %s in %s: [%s]", header, "_metadata.file_path", raw_value
    )
    return F.coalesce(
        parsed_value, F.when(F.trim(raw_value) != "", F.raise_error(error_message))
    )


def read_day_files(
    spark: SparkSession,
    path: str,
    schema: str | None = DAY_FILE_SCHEMA,
    multi_line: bool = False,
) -> DataFrame:
    """Read labelled day files, adding ``file_name`` and ``day`` columns."""
    flows_df = with_source_file(
        read_flows_csv(spark, path, schema, multi_line), column="file_name"
    )
    return flows_df.withColumn("day", day_from_path(F.col("file_name")))


def with_source_file(
    df: DataFrame, basename: bool = True, column: str = "source_file"
) -> DataFrame:
    """Add a column with the source file's name or full path. Apply directly after a file scan."""
    path = input_file_path()
    original_path = F.when(
        path.contains("/+"), F.regexp_replace(path, _UNHIDDEN_PATH_PATTERN, "$1:$2$3")
    )
    path = F.coalesce(original_path, path)
    return df.withColumn(column, F.substring_index(path, "/", -1) if basename else path)


def normalize_headers(flows_df: DataFrame) -> DataFrame:
    """Rename CSV headers to canonical column names, ignoring surrounding whitespace."""
    return apply_aliases(flows_df.toDF(*map(column_name, flows_df.columns)))


def apply_aliases(
    flows_df: DataFrame, aliases: Mapping[str, str] = LIVE_HEADERS
) -> DataFrame:
    """Rename live meter aliases to canonical names. If both exist, prefer non-null alias values."""
    for name, alias in aliases.items():
        if name in flows_df.columns and alias in flows_df.columns:
            flows_df = flows_df.withColumn(
                name, F.coalesce(quoted(alias), quoted(name))
            ).drop(alias)
    return flows_df.withColumnsRenamed({alias: name for name, alias in aliases.items()})


def write_flow_csv(flows_df: DataFrame, folder: str, name_column: str) -> None:
    """Write flows to a folder as CSV files with headers, one file per value of ``name_column``.

    Tasks write each file under a temporary name and rename it once complete. Existing files are
    skipped, so the write is idempotent.
    """
    columns = flows_df.drop(name_column).columns
    options = {key: str(value) for key, value in CSV_OUTPUT.items() if key != "header"}

    def to_csv_line(*cols: Column) -> Column:
        return F.concat(F.to_csv(F.struct(*cols), options), F.lit("\n"))

    header = to_csv_line(*(F.lit(get_header(name)) for name in columns))
    lines_df = flows_df.select(
        F.col(name_column).alias("file_path"),
        to_csv_line(*map(quoted, columns)).alias("content"),
    )
    is_first = (
        F.row_number().over(Window.partitionBy("file_path").orderBy("content")) == 1
    )
    content = F.concat_ws("", F.when(is_first, header), "content")
    write_files(lines_df.withColumn("content", content), folder)
