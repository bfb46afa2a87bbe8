"""Extract bundle contents into tables."""

from pyspark.sql import DataFrame, SparkSession

from groupmix.operators.keyed import aggregate
from groupmix.operators.shapes import with_parsed_shapes
from groupmix.plans.bundles.inputs import (
    MAPPING_FILES,
    SHAPES_FILE,
    WORKBOOK_FILE,
    decode_bundles,
    explode_input_features,
    explode_input_rows,
    read_bundles,
    find_unusable_inputs,
)
from groupmix.sources.archives import expand_archives, is_candidate_sql
from groupmix.sources.staging import stage
from groupmix.sources.store import Store


def archive_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack every bundle and its nested archives into a table of files.

    Writes ``entries``, with each file's content in one or more parts, and ``unopened``, listing the
    archives that could not be opened.
    """
    expanded = stage(
        expand_archives(read_bundles(spark, data_dir).select("bundle_id", "content"))
    )
    tables = Store(spark, output_dir).publish(
        entries=expanded.filter("member IS NOT NULL"),
        unopened=expanded.filter("member IS NULL").select("bundle_id", "container"),
    )
    return tables["entries"].filter("part = 0").drop("entry_no", "part", "content")


def locate_bundle_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each bundle's three input files by name, reporting missing and ambiguous matches."""
    return locate_inputs(read_bundles(spark, data_dir))


def locate_inputs(bundles: DataFrame) -> DataFrame:
    """Return one row per bundle and input role, whether or not the matched file can be parsed."""
    patterns = {
        "workbook": WORKBOOK_FILE,
        "mapping": MAPPING_FILES,
        "shapes": SHAPES_FILE,
    }
    match_exprs = ", ".join(
        f"'{role}', {is_candidate_sql(pattern)}" for role, pattern in patterns.items()
    )
    entries = expand_archives(
        bundles.select("bundle_id", "content"), with_content=False
    )
    # Add a placeholder row per bundle so that empty archives still produce three rows.
    padded_entries = entries.unionByName(
        bundles.select("bundle_id"), allowMissingColumns=True
    )
    best_match_expr = "min(struct(member, -entry_no, n_bytes)) FILTER (WHERE matches)"
    located = aggregate(
        padded_entries.selectExpr("*", f"stack(3, {match_exprs}) AS (role, matches)"),
        ["bundle_id", "role"],
        "count(member) = count(container) AS opens",
        "IF(opens, int(count(DISTINCT IF(matches, member, NULL))), 0) AS n_matches",
        f"IF(opens, {best_match_expr}, NULL) AS best",
    )
    return located.selectExpr(
        "* EXCEPT (opens, best)", "best.member AS file_name", "best.n_bytes"
    )


def read_mapping_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read every bundle's practice-to-supplier CSV into one table, preserving file order.

    Writes ``rows``, and ``unusable`` with the reason for each bundle that has no usable CSV.
    """
    return _extract_rows(read_bundles(spark, data_dir), "csv", output_dir)


def read_membership_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read every bundle's membership sheet into one table, preserving row order.

    Writes ``rows``, and ``unusable`` with the reason for each bundle that has no usable sheet.
    """
    return _extract_rows(read_bundles(spark, data_dir), "sheet", output_dir)


def read_feature_collections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read every bundle's GeoJSON file into one table of features, and summarise each geometry.

    Writes ``features``, with all properties and the typed ``shape`` in EPSG:4326, and ``unusable``.
    A malformed geometry is kept as raw text alongside its ``fault``.
    """
    decoded = _decode_and_stage(read_bundles(spark, data_dir), "shapes")
    features = with_parsed_shapes(explode_input_features(decoded)).selectExpr(
        "* EXCEPT (geometry)", "IF(fault IS NULL, NULL, geometry) AS faulty_geometry"
    )
    tables = Store(spark, output_dir).publish(
        features=features, unusable=find_unusable_inputs(decoded, ["shapes"])
    )
    return tables["features"].selectExpr(
        "bundle_id",
        "feature_no",
        "code",
        "name",
        "shape.type AS geometry_type",
        "IF(shape.type = 'Point', 0, array_size(shape.parts)) AS n_polygons",
        "IF(shape.type = 'Point', 0, array_size(flatten(shape.parts))) AS n_rings",
        "array_size(flatten(flatten(shape.parts))) AS n_positions",
        "shape.parts[0][0][0].x AS first_lon",
        "shape.parts[0][0][0].y AS first_lat",
    )


def _decode_and_stage(bundles: DataFrame, role: str) -> DataFrame:
    return stage(
        decode_bundles(bundles.select("bundle_id", "content"), [role], all_columns=True)
    )


def _extract_rows(bundles: DataFrame, role: str, output_dir: str | None) -> DataFrame:
    decoded = _decode_and_stage(bundles, role)
    rows = explode_input_rows(decoded, role).withColumnRenamed(
        "supplier_name", "supplier"
    )
    unusable = find_unusable_inputs(decoded, [role])
    return Store(bundles.sparkSession, output_dir).publish(
        rows=rows, unusable=unusable
    )["rows"]
