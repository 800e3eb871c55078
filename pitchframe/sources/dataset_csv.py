"""Export labelled situations as CSV for other tools, and import uploaded CSV files."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.functions.numeric import all_of
from pitchframe.schemas import DATASET, FEATURES, LABELS
from pitchframe.session import cached
from pitchframe.sources import files
from pitchframe.sources.tables import HistoryTable

COLUMNS = (*FEATURES, *LABELS)
LINE_KEY = ("file_id", "line_no")

# Valid ranges for the integer columns of an upload. The other two columns are probabilities.
INTEGER_RANGES = {
    "stamina": (0, 100),
    "distance_goal": (1, 55),
    "nearby_defenders": (0, 5),
    "passing_accuracy": (0, 100),
    "match_minute": (1, 90),
    "pass_success": (0, 1),
}

_CURRENT, _MARKER = "current", "_DATASET_EXPORT"

_PADDING = " \t\r"
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(\.[0-9]++)?\z"
# Validate the raw string, because casting to double rounds values just above 1 down to 1.
_PROBABILITY_PATTERN = r"\A(0++(\.[0-9]++)?|0*+1(\.0++)?|-0++(\.0++)?)\z"


def write_dataset(situations: DataFrame, export_dir: str) -> str:
    """Export features and labels as CSV with a header and no id, replacing any previous export.

    Files are written to a staging directory, then moved to ``<export_dir>/current``, which is
    returned. The previous export is archived in ``<export_dir>/_retired``, which readers skip
    because of the leading underscore. Nothing else in ``export_dir`` is modified.
    """
    spark = situations.sparkSession
    current_dir = f"{export_dir}/{_CURRENT}"
    export_id = uuid.uuid4().hex
    is_overwrite = files.exists(spark, current_dir)
    if is_overwrite and not files.exists(spark, f"{current_dir}/{_MARKER}"):
        raise FileExistsError(
            f"{current_dir} is in the way, and is not an earlier export"
        )
    staging_dir = f"{export_dir}/_staged/{export_id}"
    archive_dir = f"{export_dir}/_retired/{export_id}"
    situations.select(*COLUMNS).write.csv(staging_dir, header=True)
    files.write_bytes(spark, f"{staging_dir}/{_MARKER}", b"")
    if is_overwrite:
        files.make_dirs(spark, f"{export_dir}/_retired")
        files.move(spark, current_dir, archive_dir)
    try:
        files.move(spark, staging_dir, current_dir)
    finally:
        if is_overwrite and not files.exists(spark, current_dir):
            files.move(spark, archive_dir, current_dir)
    return current_dir


def read_dataset(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the current export, failing on malformed lines instead of returning null rows."""
    return spark.read.csv(
        f"{export_dir}/{_CURRENT}", schema=DATASET, header=True, mode="FAILFAST"
    )


def _field(name: str) -> Column:
    return F.get("fields", COLUMNS.index(name))


def _is_number(name: str) -> Column:
    return _field(name).rlike(
        _INTEGER_PATTERN if name in INTEGER_RANGES else _DECIMAL_PATTERN
    )


def _cast_field(name: str) -> Column:
    return _field(name).try_cast("int" if name in INTEGER_RANGES else "double")


def _in_range(name: str) -> Column:
    if name in INTEGER_RANGES:
        return _cast_field(name).between(*INTEGER_RANGES[name])
    return _field(name).rlike(_PROBABILITY_PATTERN)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each uploaded line into a ``status`` and, if that is ``ok``, eight typed values.

    The error statuses are ``field_count``, ``not_number`` and ``out_of_range``, checked in that
    order. Duplicates, blank lines and headers are dropped wherever they appear in a file.
    """
    padding_pattern = f"[{_PADDING}]*+"
    header_pattern = f"{padding_pattern},{padding_pattern}".join(COLUMNS)
    fields = F.transform(
        F.split("line_text", ","), lambda text: F.btrim(text, F.lit(_PADDING))
    )
    status = (
        F.when(F.size("fields") != len(COLUMNS), "field_count")
        .when(~all_of(map(_is_number, COLUMNS)), "not_number")
        .when(all_of(map(_in_range, COLUMNS)), "ok")
        .otherwise("out_of_range")
    )
    return (
        lines.filter(
            ~F.col("line_text").rlike(
                rf"\A{padding_pattern}({header_pattern}{padding_pattern})?\z"
            )
        )
        .select(*LINE_KEY, "line_text")
        .distinct()
        .withColumn("fields", fields)
        .withColumn("status", status)
        .withColumns(
            {
                name: F.when(F.col("status") == "ok", _cast_field(name))
                for name in COLUMNS
            }
        )
        .drop("fields")
    )


@dataclass(frozen=True)
class UploadStore:
    """Storage for situations accepted from uploads, with a quarantine table for invalid lines."""

    spark: SparkSession
    folder: str

    def _table(self, name: str, columns_ddl: str) -> HistoryTable:
        table_dir = f"{self.folder}/{name}"
        schema = f"file_id bigint, line_no bigint, {columns_ddl}"
        return HistoryTable(self.spark, table_dir, schema, LINE_KEY)

    @property
    def accepted(self) -> HistoryTable:
        return self._table("accepted", DATASET)

    @property
    def quarantine(self) -> HistoryTable:
        return self._table("quarantine", "status string, line_text string")

    def import_lines(self, lines: DataFrame) -> None:
        """Route lines to the accepted or quarantine table, skipping those already imported."""
        is_valid = F.col("status") == "ok"
        with cached(parse_lines(lines)) as parsed_df:
            self.accepted.merge(parsed_df.filter(is_valid).select(*LINE_KEY, *COLUMNS))
            self.quarantine.merge(
                parsed_df.filter(~is_valid).select(*LINE_KEY, "status", "line_text")
            )

    def report(self) -> DataFrame:
        """Return every imported line with its status and, if accepted, its parsed values."""
        accepted_df = self.accepted.read().select(
            *LINE_KEY, F.lit("ok").alias("status"), *COLUMNS
        )
        quarantined_df = self.quarantine.read().drop("line_text")
        return accepted_df.unionByName(quarantined_df, allowMissingColumns=True)
