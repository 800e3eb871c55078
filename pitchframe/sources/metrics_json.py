"""Read and write training run metrics as JSON, tolerating missing or malformed files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.functions.numeric import finite_or_null
from pitchframe.schemas import METRICS
from pitchframe.sources import files, versions
from pitchframe.sources.inputs import create_local_df

# Maps column names to JSON keys where the two differ.
_JSON_KEY_OVERRIDES = {"total_rows": "rows"}


def _parse_json_object(text: Column) -> Column:
    """Return the top-level entries of ``text``, or null unless it is exactly one JSON object."""
    # The parser ignores anything after the first value. Parsing inside both an array and an
    # object rejects trailing text, since none is valid in both contexts.
    array_wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    object_wrapped = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    entries = F.try_variant_get(object_wrapped, "$.value", "map<string, variant>")
    return F.when(array_wrapped.isNotNull(), entries)


def _parse_json_number(value: Column) -> Column:
    """Cast a JSON number to double. Strings and booleans become null, even if castable."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, finite_or_null(value.try_cast("double")))


def parse_metrics(runs: DataFrame) -> DataFrame:
    """Replace ``metrics_json`` with a ``status``, a ``key_count`` and each metric as a double.

    The status is ``missing``, ``broken`` or ``ok``. A missing or non-numeric metric becomes null
    without affecting the others.
    """
    text = F.col("metrics_json")
    metric_values = F.transform_values(
        _parse_json_object(text), lambda _, value: _parse_json_number(value)
    )
    status = (
        F.when(text.isNull(), "missing")
        .when(F.col("numbers").isNull(), "broken")
        .otherwise("ok")
    )
    # Exploding a single-element array stops each downstream filter from re-parsing the JSON.
    return runs.withColumn("numbers", F.explode(F.array(metric_values))).select(
        *(name for name in runs.columns if name != "metrics_json"),
        status.alias("status"),
        F.array_size(F.map_keys("numbers")).alias("key_count"),
        *(
            F.col("numbers")[_JSON_KEY_OVERRIDES.get(name, name)].alias(name)
            for name in METRICS
        ),
    )


def cast_count_metrics(metrics: DataFrame) -> DataFrame:
    """Cast parsed count metrics to bigint. Non-integer values become null."""
    count_columns = {
        name: F.col(name)
        for name, data_type in METRICS.items()
        if data_type == "bigint"
    }
    return metrics.withColumns(
        {
            name: F.when(count == F.rint(count), count.try_cast("bigint"))
            for name, count in count_columns.items()
        }
    )


def write_metrics(metrics: DataFrame, path: str) -> None:
    """Write a training run's single metrics row as JSON to a new directory at ``path``."""
    metrics.select(*METRICS).withColumnsRenamed(_JSON_KEY_OVERRIDES).write.json(path)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read a run's metrics file or directory into a single row parsed by ``parse_metrics``.

    Multiline JSON is supported. A missing file yields the status ``missing``.
    """
    if not files.exists(spark, path):
        return parse_metrics(create_local_df(spark, [(None,)], "metrics_json string"))
    text = F.coalesce(F.max("value"), F.lit("")).alias("metrics_json")
    return parse_metrics(spark.read.text(path, wholetext=True).agg(text))


def overwrite_json_records(df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``df`` as JSON Lines, replacing the previous version, and return the data read back."""
    spark = df.sparkSession
    with versions.new_version(spark, output_dir) as path:
        df.write.json(path)
    return spark.read.json(path, schema=df.schema, mode="FAILFAST")
