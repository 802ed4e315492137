"""Edge-list files as raw text lines, whatever their column order and damage.

The first line of each file names its columns, in any order and letter case.
It gives the file's own column map, which says which list the file belongs to
and where the two codes stand.  Lines are then read by that map.  Nothing fails
on a damaged line: it gets a status that says why it can't be used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typedgraph.functions.vocabulary import INTERACTS_LIST, TREATS_LIST
from typedgraph.sources.edge_lists import TSV_HEADERS
from typedgraph.storage import materialize


def _fields(line: str) -> Column:
    """The fields of a line; every tab separates, and one carriage return at the end is no part of it."""
    return F.split(F.regexp_replace(F.col(line), "\r\\z", ""), "\t", -1)


def _named_once(name: str) -> Column:
    return F.size(F.filter("names", lambda n: n == F.lit(name))) == 1


def column_maps(lines: DataFrame) -> DataFrame:
    """``source_file, list, at1, at2``: where each file whose first line fits a list has the two codes, from 1."""
    names = F.transform(_fields("line"), F.lower)
    heads = lines.where("line_no = 1").select("source_file", names.alias("names")).dropDuplicates(["source_file"])
    kind, places = F.lit(None).cast("string"), [F.lit(None).cast("int")] * 2
    for name in (INTERACTS_LIST, TREATS_LIST):
        wanted = [h.lower() for h in TSV_HEADERS[name]]
        fits = _named_once(wanted[0]) & _named_once(wanted[1])
        # The list tried last wins.
        kind = F.when(fits, F.lit(name)).otherwise(kind)
        places = [F.when(fits, F.array_position("names", w).cast("int")).otherwise(p) for w, p in zip(wanted, places, strict=True)]
    return heads.select("source_file", kind.alias("list"), places[0].alias("at1"), places[1].alias("at2")).where("list is not null")


def judge_lines(lines: DataFrame) -> DataFrame:
    """Every line after the first of ``source_file, line_no, line``, by its file's column map.

    Columns: source_file, line_no, list, code1, code2, status, line.  Status is
    'unknown_header' if the file has no first line or it fits no list,
    'missing_code' if a field is empty or missing, else 'ok'.  Lines of spaces
    and tabs alone are left out, and copies of a line count once.
    """
    maps = materialize(column_maps(lines), "column-maps")
    later = lines.where("line_no > 1").where(~F.col("line").rlike("\\A[ \t]*\r?\\z"))
    fields = later.dropDuplicates(["source_file", "line_no"]).withColumn("fields", _fields("line"))
    known = fields.join(maps, "source_file", "left")
    codes = [F.nullif(F.get("fields", F.col(at) - 1), F.lit("")) for at in ("at1", "at2")]
    status = (
        F.when(F.col("list").isNull(), F.lit("unknown_header"))
        .when(F.col("code1").isNull() | F.col("code2").isNull(), F.lit("missing_code"))
        .otherwise(F.lit("ok"))
    )
    found = known.select("source_file", "line_no", "list", codes[0].alias("code1"), codes[1].alias("code2"), "line")
    return found.select("source_file", "line_no", "list", "code1", "code2", status.alias("status"), "line")
