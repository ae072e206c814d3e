"""Line-based parsing of census CSV files, so every rejected record can be traced to its file and line number.

A lines DataFrame has ``line_id``, ``file_name``, ``line_no`` and ``line``, which holds one record. ``line_id`` is
unique only within one DataFrame; across reads, a line is identified by its file name and line number. Use
`read_records` for files whose quoted fields may contain line breaks.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrille.functions.formula import add_codegen_barrier
from quadrille.functions.text import parse_integer, parse_number, quoted_name, split_csv
from quadrille.workspace import materialize

LINE_COLUMNS = ["line_id", "file_name", "line_no", "line"]

# The declared schema of a cell file.
CELL_FIELDS = {
    "id": "string",
    "idinspire": "string",
    "idk": "string",
    "ind_c": "double",
    "nbcar": "double",
}
MAX_FIELD_LENGTH = 200
NULL_MARKERS = ["", r"\N"]

_PARSERS = {
    "string": lambda text: text,
    "bigint": parse_integer,
    "double": parse_number,
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a lines DataFrame. Large files are read in splits, with line numbers spanning splits."""
    return number_lines(with_source_metadata(spark.read.text(path)))


def with_source_metadata(df: DataFrame) -> DataFrame:
    """Add the source file and split offset to rows from Spark's batch or streaming text reader."""
    return df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "value AS line",
    )


def number_lines(df: DataFrame) -> DataFrame:
    """Convert the result of `with_source_metadata` to a lines DataFrame by adding IDs and per-file line numbers."""
    lines = materialize(df.withColumn("line_id", F.monotonically_increasing_id()))
    splits = lines.groupBy("file_name", "split").agg(
        F.count("*").alias("lines"), F.max("line_id").alias("last_id")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
    numbered = lines.join(
        splits.withColumn("last_no", last_line_no), ["file_name", "split"]
    )
    return numbered.withColumn(
        "line_no", F.expr("last_no - (last_id - line_id)")
    ).select(*LINE_COLUMNS)


def parse_cell_lines(
    lines: DataFrame, schema: Mapping[str, str] = CELL_FIELDS
) -> DataFrame:
    """Parse headerless, unquoted lines, adding ``status`` and typed fields that are null unless the status is 'ok'.

    ``schema`` maps each field to 'string', 'bigint' or 'double'. A rejected line is marked 'field_count', 'too_long'
    or 'bad_number', whichever applies first.
    """
    raw_fields = {name: F.get("_fields", index) for index, name in enumerate(schema)}
    cleaned_fields = {
        name: F.when(~text.isin(NULL_MARKERS), text)
        for name, text in raw_fields.items()
    }
    parsed = lines.withColumn("_fields", F.split("line", ",")).withColumns(
        {name: _PARSERS[dtype](cleaned_fields[name]) for name, dtype in schema.items()}
    )
    status = (
        F.when(F.size("_fields") != len(schema), "field_count")
        .when(
            reduce(
                or_, (F.length(text) > MAX_FIELD_LENGTH for text in raw_fields.values())
            ),
            "too_long",
        )
        .when(
            reduce(
                or_,
                (cleaned_fields[name].isNotNull() & F.isnull(name) for name in schema),
            ),
            "bad_number",
        )
        .otherwise("ok")
    )
    field_exprs = [
        f"if(status = 'ok', {name}, NULL) AS {name}"
        for name in map(quoted_name, schema)
    ]
    return add_codegen_barrier(
        parsed.withColumn("status", status).selectExpr(
            *lines.columns, "status", *field_exprs
        )
    )


def materialize_parsed_lines(parsed: DataFrame, *fields: str | Column) -> DataFrame:
    """Materialize parsed lines for reuse, with ``status``, the given fields, and raw text for rejected lines only."""
    line = F.when(F.col("status") != "ok", F.col("line")).alias("line")
    return materialize(
        parsed.select("line_id", "file_name", "line_no", line, "status", *fields)
    )


def refused_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines whose ``status`` is not 'ok', with that status as the rejection ``reason``."""
    return parsed.filter(F.col("status") != "ok").select(
        *LINE_COLUMNS, F.col("status").alias("reason")
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines whose ``status`` is 'ok'."""
    return parsed.filter(F.col("status") == "ok")


def _get_field(index: int) -> Column:
    return F.expr(f"if(get(fields, {index}) = '', NULL, get(fields, {index}))")


@dataclass(frozen=True)
class CsvFilesWithHeader:
    """CSV files that share a header. ``records`` holds their data lines, with ``status`` and ``fields``."""

    names: list[str]
    records: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame, by_name: bool = False) -> CsvFilesWithHeader:
        """Use the most common header, ignoring case, and accept the lines with a matching field count.

        Lines from files with different column names or order get the status 'other_header'. With ``by_name``, they
        are instead validated against their own header and aligned to the common one, leaving missing columns empty.
        """
        normalized_header = split_csv(
            F.lower(F.ltrim("line", F.lit("\N{BYTE ORDER MARK}")))
        )
        headers = lines.filter(F.col("line_no") == 1).select(
            "file_name", normalized_header.alias("names")
        )
        header_counts = headers.groupBy("names").agg(
            F.count("*").alias("files"), F.min("file_name").alias("first")
        )
        top_headers = header_counts.orderBy(F.desc("files"), "first").take(2)
        names = top_headers[0].names if top_headers else []
        records = lines.filter(F.col("line_no") != 1).withColumn(
            "fields", split_csv(F.col("line"))
        )
        fields = F.col("fields")
        status = F.when(F.size("fields") == len(names), "ok").otherwise("field_count")
        if len(top_headers) > 1:
            mismatched = (
                headers.filter(F.col("names") != F.lit(names))
                .groupBy("file_name")
                .agg(F.min("names").alias("own"))
            )
            records = records.join(materialize(mismatched), "file_name", "left")
            file_header = F.col("own")
            field_count_status = F.when(
                F.size("fields") == F.size(file_header), "ok"
            ).otherwise("field_count")
            status = F.when(file_header.isNull(), status).otherwise(
                field_count_status if by_name else "other_header"
            )
            reordered = [
                F.get("fields", (F.array_position(file_header, name) - 1).cast("int"))
                for name in names
            ]
            aligned_fields = F.array(
                *(F.coalesce(field, F.lit("")) for field in reordered)
            )
            fields = F.when(
                file_header.isNotNull() & by_name, aligned_fields
            ).otherwise(fields)
        return cls(
            names,
            add_codegen_barrier(
                records.withColumns({"status": status, "fields": fields}).drop("own")
            ),
        )

    def text(self, name: str) -> Column:
        """Return the named field of ``records`` as a string column, with empty values as null."""
        if self.names and name not in self.names:
            raise ValueError(f"the header {self.names} has no column {name!r}")
        return _get_field(self.names.index(name) if self.names else 0)

    def profile(self) -> DataFrame:
        """Infer the narrowest type that fits each column's values, and compute summary statistics."""
        spark = self.records.sparkSession
        value = F.col("value")
        values = filter_valid_lines(self.records).select(
            F.posexplode_outer("fields").alias("place", "field")
        )
        header = spark.range(len(self.names), numPartitions=1).select(
            F.col("id").cast("int").alias("place")
        )
        column_stats = (
            values.unionByName(header, allowMissingColumns=True)
            .withColumn("value", F.nullif("field", F.lit("")))
            .withColumn("number", parse_number(value))
            .groupBy("place")
            .agg(
                F.count("field").alias("lines"),
                F.count(value).alias("filled_count"),
                F.count(parse_integer(value)).alias("integers"),
                F.count("number").alias("numbers"),
                F.sum("number").alias("total"),
                F.max(F.length(value)).alias("max_length"),
            )
        )
        is_numeric = F.expr("filled_count > 0 AND numbers = filled_count")
        dtype = (
            F.when(~is_numeric, "string")
            .when(F.expr("integers = filled_count"), "bigint")
            .otherwise("double")
        )
        return column_stats.select(
            (F.col("place") + 1).alias("column_no"),
            F.get(F.lit(self.names).cast("array<string>"), "place").alias(
                "column_name"
            ),
            dtype.alias("column_type"),
            "filled_count",
            F.expr("lines - filled_count AS null_count"),
            F.when(is_numeric, F.col("total")).alias("total"),
            F.when(~is_numeric, F.col("max_length")).alias("max_length"),
        )

    def typed(self, profile: DataFrame) -> DataFrame:
        """Cast valid records to the profile's types. Empty and duplicate names get their column number as a suffix."""
        dtypes = dict(profile.select("column_no", "column_type").collect())
        columns = []
        for column_no, name in enumerate(self.names, 1):
            output_name = (
                name if name and self.names.count(name) == 1 else f"{name}_{column_no}"
            )
            columns.append(
                _get_field(column_no - 1).cast(dtypes[column_no]).alias(output_name)
            )
        return filter_valid_lines(self.records).select(columns or ["line_id"])
