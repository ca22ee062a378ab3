"""Parsing of workbook sheets into headers, cells, validation errors and typed rows.

All transformations operate on the chunks returned by :func:`read_sheets`. Converting a file to
typed rows requires no shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plantlake.functions import cells
from plantlake.functions.literals import string_map
from plantlake.schemas import SHEETS, TEXT, Sheet
from plantlake.sources.xlsx import read_workbooks


def read_sheets(
    files: DataFrame,
    sheets: Sequence[Sheet] = SHEETS,
    aliases: Mapping[str, str] = cells.HEADER_ALIASES,
    allow_missing_sheets: bool = False,
) -> DataFrame:
    """Decode files into row chunks, converting null tokens to null and dropping blank rows.

    Alongside ``headers``, each chunk has the resolved column ``names`` and their Bronze ``types``.
    The type is null if a header is not in the table schema or is duplicated in the sheet.
    """
    table_map = string_map({sheet.name: sheet.table for sheet in sheets})
    type_map = string_map(
        {
            f"{sheet.table}.{col}": dtype
            for sheet in sheets
            for col, dtype in sheet.columns.items()
        }
    )
    identifiers = f"transform(headers, header -> {cells.normalize_header('header')})"
    names = f"transform({identifiers}, name -> {cells.resolve_alias('name', aliases)})"
    types = f"""transform(names, name -> if(size(array_remove(names, name)) = size(names) - 1,
                                            {type_map}[source_table || '.' || name], NULL))"""
    values = f"transform(line.cells, cell -> {cells.nullify_null_tokens('cell')})"
    rows = f"""filter(transform(rows, line -> struct(line.row_no AS row_no, {values} AS cells)),
                      line -> exists(line.cells, cell -> cell IS NOT NULL))"""
    return (
        read_workbooks(files, [sheet.name for sheet in sheets], allow_missing_sheets)
        .selectExpr(
            "*", f"{table_map}[sheet_name] AS source_table", f"{names} AS names"
        )
        .withColumns({"types": expr(types), "rows": expr(rows)})
    )


def with_validation_results(chunks: DataFrame) -> DataFrame:
    """Add ``n_rows`` and ``defect``, the first error that blocks loading (if any), to each chunk.

    Storing these with the chunk avoids rescanning the cells when deciding what to load.
    """
    rejected = "filter(headers, (header, i) -> header IS NOT NULL AND types[i] IS NULL)"
    reason = f"""CASE WHEN cell IS NULL THEN NULL
                       WHEN get(headers, i) IS NULL THEN ' has no header'
                       WHEN {cells.is_overflow("cell", "types[i]")} THEN ' is too large' END"""
    row_error = f"array_min(transform(line.cells, (cell, i) -> ', column ' || (i + 1) || {reason}))"
    errors = (
        f"array_compact(transform(rows, line -> 'row ' || line.row_no || {row_error}))"
    )
    defect = f"coalesce('unknown or repeated header ' || get({rejected}, 0), get({errors}, 0))"
    return chunks.selectExpr("*", "size(rows) AS n_rows", f"{defect} AS defect")


def sheet_headers(chunks: DataFrame) -> DataFrame:
    """Return one row per header, with its resolved column name and whether Bronze accepts it."""
    return (
        chunks.filter("chunk_no = 0")
        .selectExpr("*", "posexplode(headers) AS (position, header)")
        .filter("header IS NOT NULL")
        .selectExpr(
            "filename",
            "sheet_name",
            "position + 1 AS column_no",
            "header",
            "names[position] AS column_name",
            "types[position] IS NOT NULL AS accepted",
        )
    )


def sheet_cells(chunks: DataFrame) -> DataFrame:
    """Return one row per non-null cell, with its position, header and Bronze column."""
    # Use inline_outer: with inline, Spark infers a filter that cleans every row a second time.
    return (
        chunks.selectExpr("* EXCEPT (rows)", "inline_outer(rows)")
        .selectExpr("*", "posexplode(cells) AS (position, cell_text)")
        .filter("cell_text IS NOT NULL")
        .selectExpr(
            "filename",
            "sheet_name",
            "row_no",
            "position + 1 AS column_no",
            "get(headers, position) AS header",
            "cell_text",
            "get(names, position) AS column_name",
            "get(types, position) AS column_type",
        )
    )


def count_cast_failures(chunks: DataFrame) -> DataFrame:
    """Count unparseable and overflowing cells per file and date or numeric column."""
    return (
        sheet_cells(chunks)
        .filter(f"column_type <> '{TEXT}'")
        .withColumn("lost", expr(cells.is_unparseable("cell_text", "column_type")))
        .groupBy("filename", "sheet_name", "column_name")
        .agg(
            expr("count(*) AS n_cells"),
            expr("count_if(lost) AS n_lost"),
            expr(
                f"count_if({cells.is_overflow('cell_text', 'column_type')}) AS n_overflow"
            ),
            expr("min(cell_text) FILTER (WHERE lost) AS example_lost"),
        )
    )


def to_typed_rows(chunks: DataFrame, sheet: Sheet, *passthrough_cols: str) -> DataFrame:
    """Return one sheet's rows, with business columns matched by name and cast to their types.

    Columns missing from the file are null. ``row_index`` is the zero-based index within a chunk.
    The chunk's ``passthrough_cols`` are copied to each row.
    """
    positions = [
        f"int(array_position(names, '{name}')) - 1 AS {name}" for name in sheet.columns
    ]
    typed_cols = [
        f"{cells.parse_as(f'get(cells, place.{name})', dtype)} AS {name}"
        for name, dtype in sheet.columns.items()
    ]
    # Resolve column positions once per chunk instead of once per row.
    return (
        chunks.filter(f"source_table = '{sheet.table}'")
        .selectExpr(
            *passthrough_cols, "rows", f"struct({', '.join(positions)}) AS place"
        )
        .selectExpr(
            *passthrough_cols, "place", "posexplode(rows.cells) AS (row_index, cells)"
        )
        .selectExpr(*passthrough_cols, "row_index", *typed_cols)
    )
