"""CSV exchange of sales tables: the raw export, the indexed treated file, selections.

The dialect is headed UTF-8 with double quotes, inner quotes doubled, and an
empty unquoted field for a missing value.  White space is never trimmed on
either side, so padded store names survive a round trip.  An empty text is
written as a quoted empty field, which tells it from a missing value.

Values may hold line breaks, so files are read in multi-line mode by default;
parallelism then comes from the number of part files.  Files known to hold no line break inside a value can be read with
``multi_line=False``, which lets Spark split one large file among many tasks.

Writers produce a folder of part files of at most ``ROWS_PER_FILE`` records, never a single
file funnelled through one task, so that no reader has to take a large file whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.dates import parse_sale_date_strict
from vitrine.functions.money import nan_to_null
from vitrine.operators.cleaning import strip_dimensions
from vitrine.schema import RAW_SALES_SCHEMA, TREATED_SALES_SCHEMA

# Texts read as a missing value, as common CSV tools do.
MISSING_MARKERS = ["", "NA", "N/A", "NULL", "null", "NaN", "nan", "None"]

# Timestamps keep their microseconds in the files.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# The most records of a part file: a file is read by one task, because values may hold line breaks.
ROWS_PER_FILE = 250_000

# Stands for a quoted empty field while a file is read.
EMPTY_TEXT = "\u0001empty\u0001"

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_TEXT,
}


def csv_writer(df: DataFrame):
    """Writer of the dialect; NULL is an empty field, an empty string a quoted empty field."""
    return df.write.format("csv").options(**_DIALECT).option("emptyValue", '""').option("maxRecordsPerFile", ROWS_PER_FILE)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Files of the dialect with a fixed schema; an empty field is NULL, a quoted one an empty string."""
    rows = (spark.read.format("csv").schema(schema).options(**_DIALECT).option("emptyValue", EMPTY_TEXT)
            .option("multiLine", str(multi_line).lower()).option("mode", "FAILFAST").load(path))
    return rows.withColumns({f.name: F.when(F.col(f.name) == EMPTY_TEXT, "").otherwise(F.col(f.name))
                             for f in schema.fields if isinstance(f.dataType, T.StringType)})


def markers_to_null(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Missing-value markers in text columns and NaN in double columns become NULL."""
    fixes = {}
    for field in schema.fields:
        if isinstance(field.dataType, T.StringType):
            fixes[field.name] = F.when(~F.col(field.name).isin(MISSING_MARKERS), F.col(field.name))
        elif isinstance(field.dataType, T.DoubleType):
            fixes[field.name] = nan_to_null(field.name)
    return df.withColumns(fixes)


def read_raw_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Raw sales CSV files read with the raw schema, no type inference; empty text counts as missing."""
    return markers_to_null(read_csv(spark, path, RAW_SALES_SCHEMA, multi_line), RAW_SALES_SCHEMA)


def read_text_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """CSV files of unknown columns, all read as text under their header names, missing-value markers as NULL."""
    header = (spark.read.format("csv").options(**_DIALECT).option("multiLine", str(multi_line).lower()).load(path)).schema
    # Names may hold any character, so columns go by position until the end.
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))])
    return markers_to_null(read_csv(spark, path, schema, multi_line), schema).toDF(*header.names)


# The layouts of typed texts.  A whole number is also a decimal one.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))\z"
DATE_AND_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?\z"

# The types a column can have besides text, from narrow to wide; type i is bit i of a value's mask.
INFERRED_TYPES = ["bigint", "double", "timestamp_ntz"]


def _fitting_types(text: Column) -> Column:
    """A bit mask of the types that fit a text; NULL fits all."""
    typed = F.instr(F.lit("+-.0123456789iI"), F.substring(text, 1, 1)) > 0  # spares most words the patterns
    return (F.when(text.isNull(), 7).when(~typed, 0)
            .when(text.rlike(WHOLE_NUMBER), F.when(text.try_cast("bigint").isNotNull(), 3).otherwise(2))
            .when(text.rlike(DECIMAL_NUMBER), 2)
            .when(text.rlike(DATE_AND_TIME) & text.try_cast("timestamp_ntz").isNotNull(), 4).otherwise(0))


def infer_types(texts: DataFrame) -> DataFrame:
    """``posicao, coluna, tipo, nao_nulos``: the narrowest type that fits every value of each text column.

    Each task keeps the types that fitted so far; what the tasks have in common gives the type, so neither the order of rows
    nor their split into files matters.  White space is part of a value.  What fits no other type, or has no value at
    all, is ``string``.
    """
    rows = texts.toDF(*[f"c{i}" for i in range(len(texts.columns))])

    facts = rows.agg(*[F.count(c).alias(f"{c}n") for c in rows.columns],
                     *[F.bit_and(_fitting_types(F.col(c))).alias(c) for c in rows.columns])

    def kind_of(c: str) -> Column:
        choices = [F.when(F.col(c).bitwiseAND(1 << i) > 0, kind) for i, kind in enumerate(INFERRED_TYPES)]
        return F.when(F.col(f"{c}n") > 0, F.coalesce(*choices, F.lit("string"))).otherwise("string")

    columns = [F.struct(F.lit(i + 1).alias("posicao"), F.lit(name).alias("coluna"), kind_of(c).alias("tipo"),
                        F.col(f"{c}n").alias("nao_nulos"))
               for i, (name, c) in enumerate(zip(texts.columns, rows.columns, strict=True))]
    return facts.select(F.explode(F.array(*columns)).alias("_c")).select("_c.*")


def ingest_inferred_csv(spark: SparkSession, path: str, table: str, multi_line: bool = True) -> DataFrame:
    """Find the column types of CSV files, write their rows to the new Parquet table ``table``, and return the types."""
    texts = read_text_csv(spark, path, multi_line)
    types = infer_types(texts).orderBy("posicao").collect()  # one row per column
    typed = texts.toDF(*[f"c{i}" for i in range(len(types))])
    typed.select([F.col(f"c{i}").cast(t["tipo"]).alias(t["coluna"]) for i, t in enumerate(types)]).write.parquet(table)
    return spark.createDataFrame(types, "posicao int, coluna string, tipo string, nao_nulos long")


def write_treated_csv(treated: DataFrame, path: str) -> None:
    """The treated table as gzipped CSV led by its 0-based index ``row_id``; sale dates as text.

    The text is about five times as large as the table, and packing it lightly saves most of that on disk.
    """
    out = treated.withColumn("data_venda", F.col("data_venda").cast("string"))
    (csv_writer(out.select(*TREATED_SALES_SCHEMA.fieldNames())).options(**{"compression": "gzip", "zlib.compress.level": "BEST_SPEED"})
     .mode("errorifexists").save(path))


def _as_text(schema: T.StructType, column: str) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) if f.name == column else f
                         for f in schema.fields])


def read_treated_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the treated CSV for the dashboard: strict dates, trimmed dimensions.

    Any non-null sale date that is not a valid date fails the job.
    """
    schema = _as_text(TREATED_SALES_SCHEMA, "data_venda")
    rows = read_csv(spark, path, schema)
    return strip_dimensions(rows.withColumn("data_venda", parse_sale_date_strict("data_venda")))


def write_selection_csv(selected: DataFrame, path: str) -> None:
    """Export selected rows: every column but the index, numbers unformatted."""
    out = selected.drop("row_id").withColumn("data_venda",
                                             F.col("data_venda").cast("string"))
    csv_writer(out).mode("errorifexists").save(path)


def read_selection_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported selection back with the treated schema (no index)."""
    fields = [f for f in TREATED_SALES_SCHEMA.fields if f.name != "row_id"]
    schema = _as_text(T.StructType(fields), "data_venda")
    rows = read_csv(spark, path, schema)
    return rows.withColumn("data_venda", parse_sale_date_strict("data_venda"))
