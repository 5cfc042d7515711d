"""Read an extract delivered as CSV files."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketyard.errors import InputError
from marketyard.functions.values import null_if_missing
from marketyard.model.tables import Table

# Quotes are escaped by doubling, backslashes are literal, and leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
PARSE_ERROR_COLUMNS = ["malformed_record", "unfit_values"]


def read_csv_table(
    spark: SparkSession, path: str, table: Table, multiline: bool | None = None
) -> DataFrame:
    """Read a UTF-8 CSV file, or a folder of files with the same line ending, matching columns by header name.

    Missing-value tokens become null. So do values that fail to cast, which are recorded by column in `unfit_values`.
    A record with too few or too many fields is partially parsed, and its raw text is kept in `malformed_record`.

    A `multiline` file, whose values contain line breaks, is read by a single task; other files are splittable. If
    `multiline` is None, it is detected with a parallel scan for lines that end inside an open quote.
    """
    try:
        lines_df = spark.read.text(path, lineSep="\n")
    except AnalysisException as error:
        raise InputError(
            f"No CSV file for table {table.name} can be read at {path}"
        ) from error
    header = lines_df.first()
    if header is None:
        raise InputError(f"{path} has no header for table {table.name}")
    if multiline is None:
        multiline = not lines_df.filter(
            """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
        ).isEmpty()

    line_sep = "\r\n" if header.value.endswith("\r") else "\n"
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=multiline, lineSep=line_sep, enforceSchema=False
    )
    schema = reader.csv(path).schema
    if missing_columns := [
        name for name in table.flat_columns if name not in schema.names
    ]:
        raise InputError(
            f"{path} lacks these columns of table {table.name}: {', '.join(missing_columns)}"
        )
    reader = reader.options(
        columnNameOfCorruptRecord="malformed_record", columnPruning=False
    )

    raw_values = {name: null_if_missing(F.col(name)) for name in table.flat_columns}
    typed_values = {
        name: raw_value.try_cast(table.columns[name])
        for name, raw_value in raw_values.items()
    }
    failed_casts = [
        F.when(typed_values[name].isNull(), raw_value)
        for name, raw_value in raw_values.items()
    ]
    failed_casts_by_column = F.map_from_arrays(
        F.lit(list(raw_values)), F.array(*failed_casts)
    )
    return reader.csv(path, schema.add("malformed_record", "string")).select(
        *(value.alias(name) for name, value in typed_values.items()),
        "malformed_record",
        F.map_filter(
            failed_casts_by_column, lambda _, raw_value: raw_value.isNotNull()
        ).alias("unfit_values"),
    )
