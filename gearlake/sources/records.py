"""The common record format of the CSV, workbook and JSON readers.

Each reader takes one row per file and passes its other columns through. It returns one *file row*
with a null ``position``, plus one row per record. ``header`` holds the slugified column names, or
null if the file is unreadable; ``cells`` holds the record's values in the same order. Because each
record includes its header, files with different schemas can be read in one job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_position,
    arrays_zip,
    concat,
    concat_ws,
    expr,
    get,
    isnull,
    lit,
    map_from_arrays,
    size,
    transform,
    translate,
    when,
)


def extract_fields(
    records: DataFrame, fields: Sequence[str], required: bool
) -> DataFrame:
    """Add the file's ``status`` and a column per field, using the first header matching its slug.

    The status is ``unreadable``, ``missing_columns`` if ``required`` fields are absent, or ``ok``.
    """
    slugs = {field: field.replace("_", "-") for field in fields}
    required_slugs = lit(list(slugs.values()) if required else []).cast("array<string>")
    status = (
        when(isnull("header"), "unreadable")
        .when(size(array_except(required_slugs, "header")) > 0, "missing_columns")
        .otherwise("ok")
    )
    field_columns = {
        field: expr(f"get(cells, int(array_position(header, '{slug}')) - 1)")
        for field, slug in slugs.items()
    }
    return records.withColumns({"status": status, **field_columns}).drop(
        "header", "cells"
    )


def record_to_map(reserved_names: Sequence[str]) -> Column:
    """Convert a record to a map from column name to value, preserving every cell.

    Unnamed cells get the key ``coluna__<n>``, and reserved or duplicate names get ``<name>__<n>``,
    where ``n`` is the 1-based column position. Slugs never contain a double separator, so these
    keys cannot collide with other names.
    """

    def build_key(_, index: Column) -> Column:
        slug = get("header", index)
        position = (index + 1).cast("string")
        name = translate(slug, "-", "_")
        has_collision = name.isin(list(reserved_names)) | (
            array_position("header", slug) <= index
        )
        return (
            when(slug.isNull() | (slug == ""), concat(lit("coluna__"), position))
            .when(has_collision, concat_ws("__", name, position))
            .otherwise(name)
        )

    padded_cells = arrays_zip("header", "cells")["cells"]
    return map_from_arrays(transform(padded_cells, build_key), padded_cells)
