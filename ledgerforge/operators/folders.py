"""Upload folders whose files were extracted as generic records.

Files of one table differ in their fields from ledger to ledger, so a staged
record keeps its values in two maps, one of text and one of numbers: all
ledgers fit one table, and a field never has to be known in advance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.numeric import RAW
from ledgerforge.functions.text import is_blank_ws, trim_ws
from ledgerforge.operators import journal as jnl_ops
from ledgerforge.schemas import columns_of, type_of
from ledgerforge.sources.files import MANIFEST_SUFFIX, kept_table

#: Field types that are staged as numbers; all others are text.
NUMBER_TYPES = ["BCD", "Number", "Currency", "Logical", "Short"]


def has_manifest(files: DataFrame) -> DataFrame:
    """Each ledger (``xid``) of ``files`` and whether its folder has a manifest."""
    return files.groupBy("xid").agg(F.max(F.coalesce(F.lower("path").endswith(MANIFEST_SUFFIX), F.lit(False))).alias("accepted"))


def rejected_folders(files: DataFrame) -> DataFrame:
    return has_manifest(files).filter(~F.col("accepted")).select("xid", F.lit("no manifest").alias("reason"))


def table_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """The file of each table of each accepted ledger: the highest ``file_id`` that has fields and records."""
    name = F.regexp_extract("path", "[^/]*$", 0)
    kept = files.withColumn("table_name", kept_table(name)).filter(F.col("table_name").isNotNull() & (F.size("fields") > 0))
    kept = kept.join(has_manifest(files).filter("accepted"), "xid", "left_semi")
    kept = kept.join(records.select("file_id").distinct(), "file_id", "left_semi")
    newest = kept.groupBy("xid", "table_name").agg(F.max_by(F.struct("file_id", "fields", "types"), "file_id").alias("file"))
    return newest.select("xid", "table_name", "file.*")


def stage_records(files: DataFrame, records: DataFrame) -> DataFrame:
    """xid, table_name, row_no, ``numbers`` and ``texts`` of every record of the tables that are kept.

    The maps go from lower-cased field names to values; of fields with equal
    names the first counts. A field without a cell, and a number that cannot be
    read, are there with null.
    """
    names = F.transform("fields", lambda f: F.lower(f))
    # Position, from 1, of each distinct name's first field.
    fields = F.transform(F.array_distinct(F.filter(names, lambda n: n.isNotNull())), lambda n: F.struct(
        n.alias("name"), F.array_position(names, n).cast("int").alias("at")))
    typed = F.transform(fields, lambda f: F.struct(f["name"].alias("name"), f["at"].alias("at"), F.coalesce(
        F.get("types", f["at"] - 1).isin(NUMBER_TYPES), F.lit(False)).alias("is_number")))
    layout = table_files(files, records).select("file_id", "xid", "table_name", typed.alias("layout"))

    def values(is_number: bool, cast) -> Column:
        chosen = F.filter("layout", lambda f: f["is_number"] == is_number)
        return F.map_from_entries(F.transform(chosen, lambda f: F.struct(f["name"], cast(F.get("cells", f["at"] - 1)))))

    return records.join(layout, "file_id").select(
        "xid", "table_name", "row_no", values(True, lambda c: c.try_cast(RAW)).alias("numbers"),
        values(False, lambda c: c).alias("texts"))


def staged_columns(staged: DataFrame) -> DataFrame:
    """One row per table and column of each ledger: its type, the table's records, filled values and total."""
    number = F.transform(F.map_entries("numbers"), lambda e: F.struct(
        e["key"].alias("column_name"), F.lit(RAW).alias("staged_type"), e["value"].isNotNull().alias("is_filled"), e["value"].alias("number")))
    text = F.transform(F.map_entries("texts"), lambda e: F.struct(
        e["key"].alias("column_name"), F.lit("text").alias("staged_type"), e["value"].isNotNull().alias("is_filled"),
        F.lit(None).cast(RAW).alias("number")))
    cells = staged.select("xid", "table_name", F.inline(F.concat(number, text)))
    total = F.when(F.col("staged_type") == RAW, F.coalesce(F.sum("number"), F.lit(0))).cast("decimal(38,3)")
    return cells.groupBy("xid", "table_name", "column_name", "staged_type").agg(
        F.count("*").alias("row_count"), F.count_if("is_filled").alias("filled"), total.alias("total"))


def text_of(field: str) -> Column:
    """A staged value as text, whichever way it is stored."""
    return F.coalesce(F.col("texts")[field], F.col("numbers")[field].cast("string"))


def number_of(field: str) -> Column:
    return F.coalesce(F.col("numbers")[field], F.col("texts")[field].try_cast(RAW))


def folder_links(staged: DataFrame) -> DataFrame:
    """Dimension links of staged ledgers, for as many dimension classes as each ledger lists.

    Every filled field ``f<n>`` of a combination gives a row for each balance
    of the combination and each record of class n. Repeated records multiply.
    """
    def table(name: str) -> DataFrame:
        return staged.filter(F.col("table_name") == name)

    values = F.map_concat("texts", F.transform_values("numbers", lambda k, v: v.cast("string")))
    combos = table("t_itemdetail").select("xid", number_of("fdetailid").alias("fdetailid"), F.explode(values).alias("field", "item"))
    combos = combos.filter(~is_blank_ws("item"))
    class_id = number_of("fitemclassid").cast("int")
    classes = table("t_itemclass").select("xid", class_id.alias("class_id"), trim_ws(text_of("fitemid")).alias("type_code"),
                                          F.concat(F.lit("f"), class_id.cast("string")).alias("field"))
    zero = F.lit(0).cast(RAW)
    balances = table("t_fzye").select(
        "xid", number_of("fdetailid").alias("fdetailid"), trim_ws(text_of("kmdm")).alias("account_code"),
        *[F.coalesce(number_of(raw), zero).alias(name) for raw, name in (("ncye", "opening"), ("jfje1", "debit"), ("dfje1", "credit"))])
    return combos.join(classes, ["xid", "field"]).join(balances, ["xid", "fdetailid"]).select(
        "xid", F.col("fdetailid").cast("bigint").alias("fdetailid"), "class_id", "type_code", "account_code",
        trim_ws("item").alias("item_code"), "opening", "debit", "credit")


def whole_number_of(field: str) -> Column:
    number = number_of(field)
    return F.coalesce(F.col("texts")[field].try_cast("bigint"), F.when(number == F.floor(number), number.cast("bigint")))


def raw_columns(name: str) -> list[Column]:
    """The declared columns of raw table ``name`` out of staged records; null where a ledger's file lacks the field."""
    found = [F.col("xid")]
    for column in columns_of(name):
        if column not in ("xid", "volume"):
            kind = type_of(name, column)
            value = {"string": text_of, "int": whole_number_of, "bigint": whole_number_of}.get(kind, number_of)(column)
            found.append(value.try_cast(kind).alias(column))
    return found


def raw_table(staged: DataFrame, name: str) -> DataFrame:
    """Raw table ``name`` of all staged ledgers, with the columns that books read from tables have."""
    return staged.filter(F.col("table_name") == name).select(raw_columns(name))


def folder_volumes(staged: DataFrame) -> DataFrame:
    """xid, table_name, full_dates and has_detail of each journal table of the ledgers that have a main one.

    The other journal tables are those that the ledger's volume list names with
    the prefix ``Jzpz``, the rest in any case. The main table's fields decide
    the layout.
    """
    def has(field: str) -> Column:
        return F.max(F.map_contains_key("texts", field) | F.map_contains_key("numbers", field))

    main = staged.filter(F.col("table_name") == jnl_ops.MAIN_VOLUME)
    layouts = main.groupBy("xid").agg(has("kjqj").alias("full_dates"), has("fdetailid").alias("has_detail"))
    listed = staged.filter(F.col("table_name") == "pzk").select("xid", text_of("pzk_tablename").alias("volume"))
    listed = listed.filter(F.col("volume").startswith(jnl_ops.EXTRA_VOLUME_PREFIX)).select("xid", F.lower("volume").alias("table_name"))
    names = listed.unionByName(layouts.select("xid", F.lit(jnl_ops.MAIN_VOLUME).alias("table_name"))).distinct()
    return names.join(layouts, "xid")


def folder_lines(staged: DataFrame) -> DataFrame:
    """The ``dated_lines`` of staged ledgers, whichever layout and fields their files have.

    A line's id is made of ledger, table and row number.
    """
    rows = staged.filter(F.col("table_name").contains(jnl_ops.MAIN_VOLUME)).join(folder_volumes(staged), ["xid", "table_name"])
    line_id = F.concat_ws("-", "xid", "table_name", "row_no").alias("line_id")
    rows = rows.select(*raw_columns("jzpz"), line_id, "full_dates", "has_detail")
    year = F.trim(F.substring("pzrq", 1, 2)).try_cast("int") + 2000
    return jnl_ops.with_date(rows, F.when(F.col("full_dates"), jnl_ops.full_date()).otherwise(jnl_ops.compact_date(year)))
