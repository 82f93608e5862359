"""SQL template corpus: file load, block chunking, metadata enrichment and search text.

A template file is split into named blocks at every ``WITH name AS (`` or
``, name AS (`` start. Each block is enriched with its metadata entry and
given the text it is searched by. All steps are column expressions over the
file table, so files are processed in parallel and no text leaves the
executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: a block start: 'with' or a comma, white space, a word name, white space, 'as', '('
BLOCK_START = r"(?iU)(?:with|,)\s+(\w+)\s+as\s*\("

#: path layout of a template file: resource/<schema>/<script>.sql
PATH_PATTERN = r"^resource/([^/]+)/([^/]+)\.sql$"

#: dialect assumed when a block has no metadata dialect
DEFAULT_DIALECT = "PostgreSQL"


def load_sql_files(sql_files: DataFrame) -> DataFrame:
    """Template files with schema folder, script name, LF-normalised text and its length."""
    ok = sql_files.where(F.col("path").rlike(PATH_PATTERN))
    text = F.regexp_replace("text", "\r\n?", "\n")
    return ok.select(
        "path",
        F.regexp_extract("path", PATH_PATTERN, 1).alias("schema"),
        F.regexp_extract("path", PATH_PATTERN, 2).alias("script_name"),
        text.alias("text"),
    ).withColumn("n_chars", F.length("text").cast("bigint"))


def _strip(c: Column) -> Column:
    """Remove outer white space, then every trailing comma."""
    return F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), ",+$", "")


def chunk_blocks(files: DataFrame) -> DataFrame:
    """One row per block start: 1-based index, name as written and the block's SQL.

    Names come from ``regexp_extract_all``; bodies from ``split`` on the same
    pattern (the piece before the first start is dropped).
    """
    names = F.regexp_extract_all("text", F.lit(BLOCK_START), 1)
    pieces = F.split("text", BLOCK_START, -1)
    bodies = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))
    zipped = F.arrays_zip(names.alias("block"), bodies.alias("sql"))
    return (
        files.select("path", "schema", "script_name", F.posexplode(zipped).alias("pos", "b"))
        .select(
            "path", "schema", "script_name",
            (F.col("pos") + 1).cast("int").alias("block_index"),
            F.col("b.block").alias("block"),
            _strip(F.col("b.sql")).alias("sql"),
        )
    )


def latest_meta(block_meta: DataFrame) -> DataFrame:
    """One metadata entry per block name: the one with the largest line number."""
    cols = [c for c in block_meta.columns if c not in ("block", "line_no")]
    latest = block_meta.groupBy("block").agg(F.max(F.struct("line_no", *cols)).alias("m"))
    return latest.select("block", "m.*")


def _json_string(s: Column) -> Column:
    """A string as a JSON literal with ASCII-only escapes (non-ASCII as \\uXXXX)."""
    def esc(ch):
        code = F.hex(F.encode(ch, "UTF-16BE"))
        u = F.when(
            F.length(code) == 8,
            F.concat(F.lit("\\u"), F.lower(F.substring(code, 1, 4)), F.lit("\\u"), F.lower(F.substring(code, 5, 4))),
        ).otherwise(F.concat(F.lit("\\u"), F.lower(F.lpad(code, 4, "0"))))
        return (
            F.when(ch == '"', F.lit('\\"'))
            .when(ch == "\\", F.lit("\\\\"))
            .when(ch == "\n", F.lit("\\n"))
            .when(ch == "\r", F.lit("\\r"))
            .when(ch == "\t", F.lit("\\t"))
            .when(ch == "\b", F.lit("\\b"))
            .when(ch == "\f", F.lit("\\f"))
            .when(ch.rlike(r"^[\x20-\x7e]$"), ch)
            .otherwise(u)
        )

    chars = F.regexp_extract_all(s, F.lit("(?s)."), 0)
    body = F.array_join(F.transform(chars, esc), "")
    return F.concat(F.lit('"'), body, F.lit('"'))


def json_list_text(arr: Column) -> Column:
    """A list of strings as JSON text with ', ' between elements; '' for NULL."""
    items = F.array_join(F.transform(arr, _json_string), ", ")
    return F.when(arr.isNull(), F.lit("")).otherwise(F.concat(F.lit("["), items, F.lit("]")))


def enrich_blocks(blocks: DataFrame, block_meta: DataFrame) -> DataFrame:
    """Blocks with their metadata entry as text fields (defaults where missing).

    The metadata table is joined on the exact block name. It is fixed-size
    reference data, so the join is left to the planner, which broadcasts it.
    """
    meta = latest_meta(block_meta).select(
        "block", "inputs", "outputs", "dependencies", "block_order", "dialect", "description", F.lit(True).alias("_has")
    )
    j = blocks.join(meta, "block", "left")
    blank = F.lit("")
    return j.select(
        "path", "schema", "script_name", "block_index", "block", "sql",
        json_list_text(F.col("inputs")).alias("inputs"),
        F.coalesce("outputs", blank).alias("outputs"),
        F.coalesce("dependencies", blank).alias("dependencies"),
        F.coalesce(F.col("block_order").cast("string"), blank).alias("block_order"),
        F.coalesce("dialect", F.lit(DEFAULT_DIALECT)).alias("dialect"),
        F.coalesce("description", blank).alias("description"),
        F.coalesce("_has", F.lit(False)).alias("has_meta"),
    )


def search_text() -> Column:
    """The text a block is searched by, one labelled field per line, then its SQL."""
    return F.concat_ws(
        "\n",
        F.concat(F.lit("Block: "), F.col("block")),
        F.concat(F.lit("Script: "), F.col("script_name")),
        F.concat(F.lit("Schema: "), F.col("schema")),
        F.concat(F.lit("Description: "), F.col("description")),
        F.concat(F.lit("Inputs: "), F.col("inputs")),
        F.concat(F.lit("Outputs: "), F.col("outputs")),
        F.concat(F.lit("Dependencies: "), F.col("dependencies")),
        F.concat(F.lit("Dialect: "), F.col("dialect")),
        F.lit(""),
        F.lit("SQL:"),
        F.col("sql"),
    )


#: a whole text that is one JSON array of strings
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
STRING_ARRAY = rf"^[ \t\n\r]*\[[ \t\n\r]*(?:{_JSON_STRING}[ \t\n\r]*(?:,[ \t\n\r]*{_JSON_STRING}[ \t\n\r]*)*+)?\][ \t\n\r]*\z"


def parse_dependencies(text: Column) -> Column:
    """Dependency text as a list of names.

    A JSON array of strings gives its elements in order; anything else (a
    bare word, '', broken JSON, text after the array, JSON that is not an array of strings) gives a
    one-element list with the text unchanged. NULL reads as ''.
    """
    d = F.coalesce(text, F.lit(""))
    return F.when(d.rlike(STRING_ARRAY), F.from_json(d, "array<string>")).otherwise(F.array(d))
