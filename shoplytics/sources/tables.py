"""Readers for the input tables.

Every reader applies the declared schema instead of inferring one. A table is a
Parquet file or folder, or else a CSV export of that name. Imports check every
file of a folder (:func:`checked_table`): one that lacks a declared column, or
holds a value of another type, fails the job instead of silently producing NULLs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.sources import schemas

# What a file's column reads as if the file doesn't have it: values that no shop stores.
_ABSENT = {
    T.StringType: "'\\u0000absent'",
    T.IntegerType: "int('-2147483648')",
    T.LongType: "bigint('-9223372036854775808')",
    T.DoubleType: "double('-1.7976931348623157E308')",
    T.DecimalType: "cast('-99999999999999.9999' as decimal(18,4))",
    T.TimestampNTZType: "timestamp_ntz'0001-01-01 00:00:00.000001'",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table that has the declared columns and types; others are ignored."""
    found = {f.name: f.dataType.simpleString() for f in spark.read.parquet(path).schema}
    wrong = [f"{f.name} is {found.get(f.name, 'missing')}, not {f.dataType.simpleString()}"
             for f in schema if found.get(f.name) != f.dataType.simpleString()]
    if wrong:
        raise ValueError(f"{path}: {'; '.join(wrong)}")
    return spark.read.schema(schema).parquet(path)


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables (order_item, products, users, ...) of a folder."""
    schema = schemas.TABLE_SCHEMAS[name]
    try:
        return read_table(spark, table_path(data_dir, name), schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_csv_typed(spark, f"{data_dir.rstrip('/')}/{name}.csv", schema)


def _fail(column: str, problem: Column | str) -> Column:
    """An expression that stops the job and names the file and the column."""
    problem = F.lit(problem) if isinstance(problem, str) else problem
    return F.raise_error(F.concat(F.lit("file "), F.col("_file"), F.lit(f": column {column} "), problem))


def checked_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_named`, but checks every file of the table while it is read.

    For imports: the checks keep filters from reaching the scan. Parquet files get
    a default for columns that they lack, as after ``ALTER TABLE ADD COLUMN``, and
    this default stops the job. CSV files are read as text and cast.
    """
    schema = schemas.TABLE_SCHEMAS[name]
    read_named(spark, data_dir, name)  # names all wrong columns of a single file at once
    try:
        spark.read.parquet(table_path(data_dir, name))
    except AnalysisException:
        return checked_csv(spark, f"{data_dir.rstrip('/')}/{name}.csv", schema)
    absent = {f.name: _ABSENT[type(f.dataType)] for f in schema}
    marked = T.StructType([T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": absent[f.name]}) for f in schema])
    rows = spark.read.schema(marked).parquet(table_path(data_dir, name)).select("*", F.col("_metadata.file_path").alias("_file"))
    return rows.select(*[F.when(F.col(c) == F.expr(absent[c]), _fail(c, "is missing")).otherwise(F.col(c)).alias(c)
                         for c in schema.names])


def checked_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV export, typed; a value that doesn't fit stops the job with its file and column.

    Quoted text may hold line breaks, so each file is read by one task. Decimals
    may not have more places than the declared type.
    """
    text = read_csv_text(spark, path, schema.names, multi_line=True)
    rows = text.select("*", F.col("_metadata.file_path").alias("_file"))

    def typed(field: T.StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            return value
        cast = value.try_cast(field.dataType)
        fits = cast.isNotNull()
        if isinstance(field.dataType, T.DecimalType):
            fits = fits & F.coalesce(cast == value.try_cast("decimal(38,14)"), F.lit(False))
        wrong = _fail(field.name, F.concat(F.lit("has the value '"), value, F.lit(f"', not of type {field.dataType.simpleString()}")))
        return F.when(value.isNull() | fits, cast).otherwise(wrong).alias(field.name)

    return rows.select(*map(typed, schema))


def order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "order_item")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "products")


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "users")


def sales_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "sales_raw")


def segment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "segment_score")


def read_csv_typed(spark: SparkSession, path: str, schema, header: bool = True,
                   multi_line: bool = False) -> DataFrame:
    """Import a CSV export under a declared schema.

    Doubled quotes inside quoted fields are unescaped and a quoted empty
    string stays an empty string: only unquoted empty fields become NULL (the
    parser reports those as the NUL marker below, which is mapped to NULL).
    FAILFAST makes a value that does not fit its declared type fail the job, and
    so does a header that names other columns.
    """
    return (spark.read.schema(schema)
            .option("header", header)
            .option("enforceSchema", False)
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .option("nullValue", "\u0000")
            .option("emptyValue", "")
            .option("multiLine", multi_line)
            .csv(path))


def read_csv_text(spark: SparkSession, path: str, columns, header: bool = True,
                  multi_line: bool = False) -> DataFrame:
    """Import a CSV export with every column as text, for later retyping."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return read_csv_typed(spark, path, schema, header, multi_line)


def read_segment_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Import the RFM segment lookup (segment, scores) from CSV."""
    return read_csv_typed(spark, path, schemas.SEGMENT_SCORE, header=header)
