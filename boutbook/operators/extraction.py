"""Extract roster entries, match rows and table cells from stored HTML.

Python only splits pages into cells; Spark expressions interpret and validate them. Malformed rows
are kept in the output with their ``error`` set.
"""

from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.functions import markup
from boutbook.functions.names import absolute_url, full_name, name_or_placeholder
from boutbook.operators.guards import require_no_errors
from boutbook.operators.numbering import number_rows

# Serialize the module with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

# The cells of a record row, from left to right.
RECORD_CELLS = "match_id opponent result method competition weight stage year".split()


@dataclass(frozen=True)
class SiteConfig:
    """The base URL for relative links and the CSS class of the match record table."""

    base_url: str = "https://example.org"
    record_class: str = "table table-striped sort_table"


def _page_columns(pages: DataFrame) -> list[str]:
    return [column for column in pages.columns if column != "html"]


def extract_table_rows(
    pages: DataFrame, find_sections: markup.SectionFinder
) -> DataFrame:
    """Return one row per ``tr`` in each page's selected sections, passing other columns through.

    Every page yields at least one row. A page without sections yields a null ``table_idx``, an
    empty section a null ``row_idx``, and a missing section a row 0 with null ``cells``.
    """
    sections_ddl = f"sections array<array<array<{markup.CELL_TYPE}>>>"
    schema = f"{pages.drop('html').schema.toDDL()}, {sections_ddl}"
    passthrough_cols = _page_columns(pages)
    rows_sql = "IF(table_idx IS NOT NULL AND section IS NULL, array(NULL), section)"
    return (
        pages.mapInArrow(partial(markup.read_batches, find_sections), schema)
        .selectExpr(
            *passthrough_cols, "posexplode_outer(sections) AS (table_idx, section)"
        )
        .selectExpr(
            *passthrough_cols,
            "table_idx",
            f"posexplode_outer({rows_sql}) AS (row_idx, cells)",
        )
    )


def number_roster_rows(roster_pages: DataFrame) -> DataFrame:
    """Return every roster ``tr``, including header rows, with its 0-based position as ``id``."""
    sorted_pages = roster_pages.select("page_no", "html").orderBy("page_no")
    rows = extract_table_rows(sorted_pages, markup.whole_page).filter(
        "row_idx IS NOT NULL"
    )
    return number_rows(rows, "id", start=0)


def extract_roster_entries(
    roster_pages: DataFrame, site: SiteConfig = SiteConfig(), strict: bool = False
) -> DataFrame:
    """Extract roster athletes as ``id``, ``name``, ``nickname``, ``url``, ``team`` and ``error``."""
    error = F.expr("""CASE WHEN size(cells) < 3 THEN 'short_row'
                WHEN NOT cells[0].has_link THEN 'no_link'
                WHEN cells[0].href IS NULL THEN 'no_href' END""")
    rows = (
        number_roster_rows(roster_pages)
        .filter("size(cells) > 0")
        .withColumn("error", error)
    )
    entries = rows.withColumn("cells", F.expr("IF(error IS NULL, cells, NULL)")).select(
        "id",
        full_name(F.expr("cells[0].text"), F.expr("cells[1].text")).alias("name"),
        F.expr("cells[2].text AS nickname"),
        absolute_url(site.base_url, F.expr("cells[0].href")).alias("url"),
        F.expr("nullif(get(cells, 3).text, '') AS team"),
        "error",
    )
    return require_no_errors(entries) if strict else entries


def page_records(pages: DataFrame, site: SiteConfig = SiteConfig()) -> DataFrame:
    """Like ``match_rows``, but add ``has_table`` and keep empty pages with a null ``row_idx``."""
    opponent_cell = f"cells[{RECORD_CELLS.index('opponent')}]"
    error = F.expr(
        f"""CASE WHEN row_idx IS NULL THEN NULL
                 WHEN cells IS NULL THEN 'no_tbody'
                 WHEN size(cells) < {len(RECORD_CELLS)} THEN 'short_row'
                 WHEN {opponent_cell}.span_text IS NULL THEN 'no_span'
                 WHEN {opponent_cell}.has_link AND {opponent_cell}.href IS NULL THEN 'no_href' END"""
    )
    match_id, _, *detail_cols = (
        F.expr(f"cells[{position}].text AS {name}")
        for position, name in enumerate(RECORD_CELLS)
    )
    rows = extract_table_rows(
        pages, partial(markup.first_table_body, site.record_class)
    )
    return (
        rows.withColumn("error", error)
        .withColumn("cells", F.expr("IF(error IS NULL, cells, NULL)"))
        .select(
            *_page_columns(pages),
            F.expr("table_idx IS NOT NULL AS has_table"),
            "row_idx",
            match_id,
            name_or_placeholder(F.expr(f"{opponent_cell}.span_text")).alias(
                "opponent_name"
            ),
            absolute_url(site.base_url, F.expr(f"{opponent_cell}.href")).alias(
                "opponent_url"
            ),
            *detail_cols,
            "error",
        )
    )


def match_rows(
    pages: DataFrame, site: SiteConfig = SiteConfig(), strict: bool = False
) -> DataFrame:
    """Extract the rows of each page's record table, with all values as untrimmed strings."""
    rows = page_records(pages, site).filter("row_idx IS NOT NULL").drop("has_table")
    return require_no_errors(rows) if strict else rows


def filter_valid_rows(records: DataFrame) -> DataFrame:
    """Filter the output of ``page_records`` or ``match_rows`` to valid match rows."""
    return records.filter("row_idx IS NOT NULL AND error IS NULL")


def get_first_row_per_page(records: DataFrame) -> DataFrame:
    """Return the first ``page_records`` row for each page."""
    return records.filter("row_idx IS NULL OR row_idx = 0")


def parse_table_cells(pages: DataFrame) -> DataFrame:
    """Return every ``td`` of every table, with its position, text, first span and first link."""
    position_cols = [*_page_columns(pages), "table_idx", "row_idx"]
    cells = extract_table_rows(pages, markup.every_table).select(
        *position_cols, F.posexplode("cells").alias("cell_idx", "cell")
    )
    return cells.select(*position_cols, "cell_idx", "cell.*").withColumnRenamed(
        "text", "cell_text"
    )
