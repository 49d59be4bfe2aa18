"""Tables and file streams: Parquet tables, CSV files, CSV files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {"string": StringType, "int": IntegerType, "bigint": LongType, "double": DoubleType,
          "timestamp": TimestampType, "binary": BinaryType, "boolean": BooleanType}


def flat_schema(spec: str) -> StructType:
    """A flat schema from ``"name type, ..."`` text, without needing a session.

    Types are the simple SQL names: string, int, bigint, double, timestamp, binary,
    boolean. Every column is nullable.
    """
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name](), True))
    return StructType(fields)


# Declared schemas of the listing files and the rating files, bound by position.
MOVIE_SCHEMA = flat_schema(
    "id string, name string, rating double, metascore double, vote_count int, "
    "genre string, gross string, year int")

VEHICLE_SCHEMA = flat_schema(
    "make string, model string, vehicle_class string, engine_size double, cylinders int, "
    "transmission string, fuel_type string, fuel_con_city double, fuel_con_hwy double, "
    "fuel_con_comb double, fuel_con_comb_mpg int, co2_emission int")
ENTRY_SCHEMA = StructType([*flat_schema("entry_id bigint"), *VEHICLE_SCHEMA])

MORTALITY_COLUMNS = ["country", "year", "sex", "age", "suicides_no", "population"]


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` lives in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one Parquet table; filters and column choices reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def csv_scan(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV with a header row, every column read as text.

    Leading and trailing spaces are kept; an empty unquoted cell is NULL.
    """
    return spark.read.csv(path, header=True, sep=sep, inferSchema=False)


def csv_scan_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV with a header row and inferred types. Inference costs an extra pass."""
    return spark.read.csv(path, header=True, sep=sep, inferSchema=True)


def csv_scan_typed(spark: SparkSession, path: str, schema: StructType,
                   sep: str = ",") -> DataFrame:
    """CSV under a declared schema, cells bound by position, the header skipped.

    A cell that does not parse as its declared type becomes NULL; text keeps its
    trailing spaces.
    """
    return (spark.read.schema(schema)
            .option("enforceSchema", True)
            .option("mode", "PERMISSIVE")
            .csv(path, header=True, sep=sep))


def csv_stream(spark: SparkSession, folder: str, schema: StructType, sep: str = ",",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams CSV files as they arrive in ``folder`` under a declared schema.

    Same cell rules as :func:`csv_scan_typed`. Each source needs its own folder;
    a file is read once, tracked by the query's checkpoint. A line break inside a cell
    ends the row, so that large files can be read in parts.
    """
    reader = (spark.readStream.schema(schema)
              .option("header", True)
              .option("sep", sep)
              .option("enforceSchema", True)
              .option("mode", "PERMISSIVE"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder)


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Writes CSV files with a header, keeping leading and trailing spaces in text."""
    (df.write.mode("errorifexists")
     .option("header", True).option("sep", sep)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables, a file or a folder of files, as a stream.

    A stream takes a folder or a pattern, so the name is given as a pattern that fits it
    alone. A missing table is an error.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parque[t]"
    spark.read.schema(schema).parquet(path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
