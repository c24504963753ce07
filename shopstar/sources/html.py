"""Decoding of pandas-style HTML table pages.

Each page is one row holding a whole document; regular expressions cut out the first
``<table>``, its header cells and its body rows on executors, page by page, so work
scales with the number of pages. A single page must fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TABLE = r"(?is)<table\b.*?</table>"
_THEAD = r"(?is)<thead\b[^>]*>(.*?)</thead>"
_TBODY = r"(?is)<tbody\b[^>]*>(.*?)</tbody>"
_TH = r"(?is)<th\b[^>]*>(.*?)</th>"
_TD = r"(?is)<td\b[^>]*>(.*?)</td>"
_TR = r"(?is)<tr\b[^>]*>(.*?)</tr>"


def decode_entities(c: Column) -> Column:
    """Decode ``&lt; &gt; &quot; &#39;`` and finally ``&amp;`` (so ``&amp;lt;`` stays ``&lt;``)."""
    out = c
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def _cell_value(c: Column) -> Column:
    v = decode_entities(c)
    return F.when((v == "") | (v == "NaN"), F.lit(None).cast("string")).otherwise(v)


def _parsed_rows(pages: DataFrame, keep: list[str]) -> DataFrame:
    # Pages take little room in a file but long to parse, so they are dealt out before.
    pages = pages.select(*keep, "html").repartition(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    table = F.regexp_extract(F.col("html"), _TABLE, 0)
    head = F.regexp_extract(table, _THEAD, 1)
    names = F.transform(F.regexp_extract_all(head, F.lit(_TH), F.lit(1)), decode_entities)
    # The first, blank header cell labels the leftover index column.
    names = F.when(F.trim(F.try_element_at(names, F.lit(1))) == "", F.slice(names, 2, 1 << 30)).otherwise(names)
    body = F.regexp_extract(table, _TBODY, 1)
    rows = F.regexp_extract_all(body, F.lit(_TR), F.lit(1))
    framed = pages.select(*keep, names.alias("_names"), rows.alias("_rows"))
    # From a plain explode Spark infers a filter on the array, for which it would cut up every page twice.
    exploded = framed.select(*keep, "_names", F.explode_outer("_rows").alias("_tr")).where(F.col("_tr").isNotNull())
    row_number = F.trim(F.regexp_extract(F.col("_tr"), _TH, 1)).try_cast("bigint")
    cells = F.transform(F.regexp_extract_all(F.col("_tr"), F.lit(_TD), F.lit(1)), _cell_value)
    return exploded.select(*keep, row_number.alias("row_number"), "_names", cells.alias("_cells"))


def html_table_cells(pages: DataFrame) -> DataFrame:
    """Long form: one row per (page_id, row_number, column_name) of each page's first table.

    Values are decoded cell text, exact otherwise; an empty cell or ``NaN`` is null.
    Pages without a table give no rows; repeated rows stay.
    """
    rows = _parsed_rows(pages, ["page_id", "dataset", "page_no"])
    pairs = F.zip_with("_names", "_cells", lambda n, v: F.struct(n.alias("column_name"), v.alias("value")))
    return (rows.select("page_id", "dataset", "page_no", "row_number", F.inline(pairs))
            .where(F.col("column_name").isNotNull())
            .select(F.col("page_id").cast("bigint"), "dataset", F.col("page_no").cast("int"),
                    "row_number", "column_name", "value"))


def html_table_records(pages: DataFrame) -> DataFrame:
    """Wide form: one row per body row with its cells as ``map<column_name, value>``.

    Turning rows into records inside each page avoids a shuffle to pivot the long form.
    """
    rows = _parsed_rows(pages, ["page_id", "dataset", "page_no"])
    entries = F.filter(F.zip_with("_names", "_cells", lambda n, v: F.struct(n.alias("key"), v.alias("value"))),
                       lambda e: e["key"].isNotNull())
    return rows.select("page_id", "dataset", "page_no", "row_number", F.map_from_entries(entries).alias("cells"))


def dataset_rows(pages: DataFrame, dataset: str, columns: list[str]) -> DataFrame:
    """Rows of one dataset's pages with the named columns, plus ``page_id``, ``page_no`` and ``row_number``."""
    records = html_table_records(pages.where(F.col("dataset") == dataset))
    return records.select("page_id", "page_no", "row_number",
                          *[F.col("cells").getItem(c).alias(c.replace(" ", "_")) for c in columns])


def pages_without_table(pages: DataFrame) -> DataFrame:
    """Pages whose document holds no ``<table>``."""
    return (pages.where(F.regexp_extract(F.col("html"), _TABLE, 0) == "")
            .select("page_id", "dataset", "page_no"))
