"""Read and write growth curve CSVs: twelve standard deviation (SD) files and six percentile files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    arrays_zip,
    broadcast,
    col,
    concat_ws,
    count,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    map_from_arrays,
    posexplode,
    regexp_replace,
    row_number,
    split,
    substr,
    transform,
    trim,
    when,
)

from sproutline.functions.bands import FENTON, STANDARDS
from sproutline.functions.values import parse_decimal, first_true_key
from sproutline.outputs import REJECTED_CURVE_LINES
from sproutline.schemas import SD_COLUMNS, MEASURES, SEX_NAMES
from sproutline.sources.files import scan_visible_files
from sproutline.storage import (
    StoragePath,
    ScratchDir,
    materialise,
    run_concurrently,
    write_table,
)
from sproutline.summaries import create_small_dataframe

log = logging.getLogger(__name__)

CURVE_KEY = ("standard", "sex", "measure", "days")


class CurveFileSpec(NamedTuple):
    """A curve file's path, identifying fields, required thresholds and their CSV header names."""

    path: str
    standard: str
    sex: str
    measure: str
    thresholds: Sequence[str]
    headings: Sequence[str]


def get_sd_file_specs(standard: str, thresholds: Sequence[str]) -> list[CurveFileSpec]:
    """Return the specs for the six SD files of a growth standard."""
    path_template = (
        "curvas_desviaciones_{standard}/z_scores_{measure}_{sex}_{standard}.csv"
    )
    return _files(path_template, standard, thresholds, thresholds)


def _files(
    path_template: str,
    standard: str,
    thresholds: Sequence[str],
    headings: Sequence[str],
) -> list[CurveFileSpec]:
    curve_keys = [
        dict(standard=standard, sex=sex, measure=m.name)
        for sex in SEX_NAMES.values()
        for m in MEASURES
    ]
    return [
        CurveFileSpec(
            path_template.format(**key), **key, thresholds=thresholds, headings=headings
        )
        for key in curve_keys
    ]


SD_FILE_SPECS = [
    spec
    for standard in STANDARDS
    for spec in get_sd_file_specs(standard.name, standard.thresholds)
]
PERCENTILE_FILE_SPECS = _files(
    "curvas_percentiles_{standard}/percentiles_{measure}_{sex}_{standard}.csv",
    FENTON.name,
    ["p10"],
    ["10"],
)
ALL_FILE_SPECS = SD_FILE_SPECS + PERCENTILE_FILE_SPECS


def build_expected_files(
    spark: SparkSession, specs: Sequence[CurveFileSpec] = ALL_FILE_SPECS
) -> DataFrame:
    """Build a DataFrame of curve file specs, defaulting to all eighteen required files."""
    return create_small_dataframe(
        spark, **dict(zip(CurveFileSpec._fields, map(list, zip(*specs))))
    )


def read_curve_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the relative ``path`` and text ``content`` of each CSV file under ``folder``."""
    text = make_valid_utf8(col("content").cast("string"))
    relative_path = substr("path", lit(len(StoragePath(spark, folder).qualified()) + 2))
    return scan_visible_files(spark, folder, "*.csv").select(
        relative_path.alias("path"), text.alias("content")
    )


def parse_curve_lines(files: DataFrame) -> DataFrame:
    """Parse the expected files into one row per data line, with ``days`` and threshold ``values``.

    Columns are resolved by each file's header; the first is a row index and is ignored. Unparseable
    cells become null. ``reason`` holds the rejection reason, or null for a valid line.
    """

    def split_cells(line: Column) -> Column:
        return split(get(split(line, ",", 2), 1), ",")

    def get_cell(heading: Column | str) -> Column:
        return trim(get("cells", (array_position("header", heading) - 1).cast("int")))

    lines = array_remove(split("content", r"\r?\n|\r\z"), "")
    parsed = (
        files.join(broadcast(build_expected_files(files.sparkSession)), "path")
        .withColumn("header", split_cells(get(lines, 0)))
        .select(
            *CurveFileSpec._fields, "header", posexplode(lines).alias("line_no", "line")
        )
        .filter(col("line_no") > 0)
        .withColumn("cells", split_cells(col("line")))
        .withColumn(
            "days",
            when(
                get_cell("days").rlike(r"\A[0-9]+\z"), get_cell("days").try_cast("long")
            ),
        )
        .withColumn(
            "values",
            transform("headings", lambda heading: parse_decimal(get_cell(heading))),
        )
    )
    is_duplicate_day = count("*").over(Window.partitionBy("path", "days")) > 1
    reason = first_true_key(
        {"unreadable_day": isnull("days"), "repeated_day": is_duplicate_day}
    )
    return parsed.select(
        "path", "line", *CURVE_KEY, "thresholds", "values", reason.alias("reason")
    )


def build_curve_catalogue(lines: DataFrame) -> DataFrame:
    """Explode valid lines into one row per threshold. Duplicate days are ambiguous, so all their lines are excluded."""
    threshold_values = inline(arrays_zip("thresholds", "values")).alias(
        "threshold", "value"
    )
    return lines.filter(isnull("reason")).select(*CURVE_KEY, threshold_values)


def filter_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines excluded from the catalogue, with their ``path`` and rejection ``reason``."""
    return lines.filter(isnotnull("reason")).select("path", "reason", "line")


def extract_sd_curves(catalogue: DataFrame) -> DataFrame:
    """Pivot the catalogue's SD curves to one column per threshold."""
    sd_rows = catalogue.filter(col("threshold").isin(*SD_COLUMNS))
    return sd_rows.groupBy(*CURVE_KEY).agg(
        *(
            F.max(when(col("threshold") == name, col("value"))).alias(name)
            for name in SD_COLUMNS
        )
    )


def extract_tenth_percentiles(catalogue: DataFrame) -> DataFrame:
    """Return the catalogue's tenth-percentile curves."""
    p10_rows = catalogue.filter(col("threshold") == "p10")
    return p10_rows.select("sex", "measure", "days", col("value").alias("p10"))


def load_curves(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Write the tables ``curve_catalogue`` and ``rejected_curve_lines``, and return the catalogue."""
    lines = parse_curve_lines(read_curve_files(spark, folder))
    catalogue, _ = run_concurrently(
        spark,
        lambda: write_table(
            build_curve_catalogue(lines), f"{output_dir}/curve_catalogue"
        ),
        lambda: write_table(
            filter_rejected_lines(lines), f"{output_dir}/{REJECTED_CURVE_LINES}"
        ),
    )
    return catalogue


def require_curve_files(spark: SparkSession, folder: str) -> None:
    """Raise if a curve file is missing, since every value it covers would be classified as an outlier."""
    if missing := [
        spec.path
        for spec in ALL_FILE_SPECS
        if not StoragePath(spark, f"{folder}/{spec.path}").exists()
    ]:
        raise FileNotFoundError(
            f"{folder} lacks {len(missing)} of the curve files, such as {missing[0]}"
        )


def read_curves(
    spark: SparkSession,
    folder: str,
    *,
    deviation_unit: str = "kg",
    percentile_unit: str = "g",
    rejected_path: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read the SD curves (weight in kg) and tenth percentiles (weight in grams). All curve files must exist.

    ``deviation_unit`` and ``percentile_unit`` give the source files' weight units, ``g`` or ``kg``.
    Rejected lines leave gaps in the curves, so they trigger a warning and are written to the table at
    ``rejected_path``, if set.
    """
    require_curve_files(spark, folder)
    lines = materialise(parse_curve_lines(read_curve_files(spark, folder)))
    rejected = (
        write_table(filter_rejected_lines(lines), rejected_path)
        if rejected_path
        else filter_rejected_lines(lines)
    )
    if example := rejected.first():
        log.warning(
            "%d curve lines are rejected, such as one in %s (%s): %s",
            rejected.count(),
            *example,
        )
    catalogue = build_curve_catalogue(lines)
    value = col("value")

    def convert_weights(weight_expr: Column) -> DataFrame:
        return catalogue.withColumn(
            "value", when(col("measure") == "peso", weight_expr).otherwise(value)
        )

    return (
        extract_sd_curves(
            convert_weights({"kg": value, "g": value / 1000}[deviation_unit])
        ),
        extract_tenth_percentiles(
            convert_weights({"g": value, "kg": value * 1000}[percentile_unit])
        ),
    )


def write_curve_files(
    curves: DataFrame, specs: Sequence[CurveFileSpec], folder: str
) -> None:
    """Write one CSV per spec by staging Spark part files and copying each to its target path."""
    spark = curves.sparkSession
    threshold_names = sorted({name for spec in specs for name in spec.thresholds})

    def format_decimal(name: str) -> Column:
        # 340 decimal places are enough for any double.
        return when(
            isnotnull(name),
            regexp_replace(format_string("%.340f", name), r"\.?0+$", ""),
        )

    formatted_values = map_from_arrays(
        lit(threshold_names), array(*map(format_decimal, threshold_names))
    )
    row_index = row_number().over(Window.partitionBy("path").orderBy("days")) - 1
    cells = array_join(
        transform("thresholds", lambda name: formatted_values[name]), ",", ""
    )
    expected_files = build_expected_files(spark, specs)
    line = concat_ws(",", row_index, "days", cells)
    data_lines = curves.join(broadcast(expected_files), list(CURVE_KEY[:-1])).select(
        "path", row_index, line
    )
    headers = expected_files.select(
        "path", lit(-1), concat_ws(",", lit(",days"), "headings")
    )
    file_number_expr = array_position(lit([spec.path for spec in specs]), col("path"))
    lines = (
        data_lines.union(headers)
        .toDF("path", "index", "line")
        .withColumn("file", file_number_expr)
    )
    with ScratchDir(spark) as scratch:
        sorted_lines = (
            lines.repartition("file")
            .sortWithinPartitions("file", "index")
            .select("file", "line")
        )
        sorted_lines.write.option("maxRecordsPerFile", 0).partitionBy("file").text(
            scratch.qualified()
        )
        for file_number, spec in enumerate(specs, 1):
            (part_file,) = StoragePath(
                spark, f"{scratch.qualified()}/file={file_number}/part-*"
            ).matches()
            StoragePath(spark, part_file).copy_to(
                StoragePath(spark, f"{folder}/{spec.path}")
            )
