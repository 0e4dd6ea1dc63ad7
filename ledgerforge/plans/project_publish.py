"""Publishing one converted upload into its audit project's target tables.

``publish_upload`` applies an upload by its period role: a current-period
upload replaces the project's partition of the eight canonical tables; a
prior or subsequent upload appends the journal lines and dimension links
whose fingerprints the project does not hold. ``append_upload`` adds a
current-period re-upload's new lines and links and reports what differs.
Target fingerprints are written to staging before anything is appended,
so each report and count describes the target as it was before the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.operators import catalog as cat_ops
from ledgerforge.operators import dimensions as dim_ops
from ledgerforge.operators import journal as jnl_ops
from ledgerforge.operators import publish as pub_ops
from ledgerforge.plans.convert import Conversion
from ledgerforge.sinks.json_export import to_json_records, write_json_lines
from ledgerforge.sinks.ledger_store import LedgerStore
from ledgerforge.sinks.project_store import REPLACED_TABLES, ProjectStore
from ledgerforge.sources.books import Books

ROLE_TABLE = {pub_ops.ROLE_SUBSEQUENT: "journal_subsequent", pub_ops.ROLE_PRIOR: "journal_prior"}
CATALOG_STATUS = "catalog_status"


def upload_descriptor(books: Books, xid: int):
    """The de-duplicated catalog row of one upload (a single row), or None."""
    rows = cat_ops.dedupe_uploads(books.uploads).filter(F.col("xid") == xid).collect()
    return rows[0] if rows else None


def _one(df: DataFrame, xid: int) -> DataFrame:
    return df.filter(F.col("xid") == xid)


def _new_rows(store: LedgerStore, name: str, rows: DataFrame, known: DataFrame) -> DataFrame:
    """Rows whose fingerprint is not in ``known``, written to staging first."""
    return store.stage(name, rows.join(known, "fingerprint", "left_anti"))


def publish_upload(books: Books, target: ProjectStore, staging: LedgerStore, xid: int) -> DataFrame:
    """Publish upload ``xid`` to its project; returns (table_name, rows_written).

    The upload must convert (``Conversion.outcomes`` loaded) and have a
    project; otherwise nothing is written and no rows are returned. On
    success the catalog status 999 is appended last; a failed write
    records 2.
    """
    spark = books.spark
    schema = "table_name string, rows_written bigint"
    books = books.only([xid])
    desc = upload_descriptor(books, xid)
    conv = Conversion(books)
    loaded = _one(conv.outcomes(), xid).filter(F.col("status") == "loaded").limit(1).count() > 0
    if desc is None or desc.projectid is None or not loaded:
        return spark.createDataFrame([], schema)
    project, role = desc.projectid, desc.periodtype
    written: list[tuple[str, int]] = []
    try:
        if role == pub_ops.ROLE_CURRENT:
            tables = conv.ledger_tables()
            tables["journal"] = pub_ops.slice_period(tables["journal"], conv.catalog).withColumn(
                "clientid", F.lit(desc.clientid))
            tables["links"] = tables["links"].withColumn("data_type", F.lit(role))
            for name in REPLACED_TABLES:
                target.replace_project(name, _one(tables[name], xid), project)
                written.append((name, target.project_rows(name, project).count()))
        else:
            lines = _one(jnl_ops.with_fingerprint(conv.journal), xid)
            if role == pub_ops.ROLE_SUBSEQUENT:
                lines = lines.filter(F.col("date").isNotNull() & (F.col("date") > F.lit(desc.periodenddate)))
            table = ROLE_TABLE[role]
            new = _new_rows(staging, f"new_{table}", lines.withColumn("clientid", F.lit(desc.clientid)),
                            target.fingerprints(table, project))
            links = _one(dim_ops.with_link_fingerprint(conv.links), xid).withColumn("data_type", F.lit(role))
            new_links = _new_rows(staging, "new_links", links, target.fingerprints("links", project))
            target.append_rows(table, new, project)
            target.append_rows("links", new_links, project)
            written += [(table, new.count()), ("links", new_links.count())]
        status = cat_ops.STATUS_PUBLISHED
    except Exception:
        status = cat_ops.STATUS_FAILED
        raise
    finally:
        status_row = spark.createDataFrame([(xid, status)], "xid bigint, status int")
        target.append_rows(CATALOG_STATUS, status_row, project)
    return spark.createDataFrame(written, schema)


def append_upload(books: Books, target: ProjectStore, staging: LedgerStore, xid: int,
                  report_path: str) -> DataFrame:
    """Append a current-period re-upload to its project and report the differences.

    Returns the report (rn, pznewmore, pzoldmore, fznewmore, fzoldmore)
    computed against the target as it was before the append, also written
    as JSON lines to ``report_path``. Other roles move nothing and report
    nothing.
    """
    spark = books.spark
    desc = upload_descriptor(books, xid)
    empty = spark.createDataFrame([], "rn bigint, pznewmore string, pzoldmore string, fznewmore string, "
                                      "fzoldmore string")
    if desc is None or desc.projectid is None or desc.periodtype != pub_ops.ROLE_CURRENT:
        return empty
    project = desc.projectid
    conv = Conversion(books.only([xid]))
    lines = _one(jnl_ops.with_fingerprint(conv.journal), xid)
    sliced = pub_ops.slice_period(lines, conv.catalog)
    links = _one(dim_ops.with_link_fingerprint(conv.links), xid)
    # Pin the target's fingerprints before anything is appended.
    t_lines = staging.stage("target_lines", target.fingerprints("journal", project))
    t_links_rows = target.project_rows("links", project)
    if t_links_rows is None:
        t_links_rows = spark.createDataFrame([], "fingerprint string, account_code string, item_code string, "
                                                 "data_type int")
    t_links = staging.stage("target_links", t_links_rows.select("fingerprint", "account_code", "item_code",
                                                                "data_type").distinct())
    item = F.concat("account_code", "item_code")
    diff = (sliced.select("fingerprint").distinct().join(t_lines, "fingerprint", "left_anti")
            .select(F.lit("pz_new").alias("kind"), F.col("fingerprint").alias("item"))
            .unionByName(t_lines.join(lines.select("fingerprint"), "fingerprint", "left_anti")
                         .select(F.lit("pz_old").alias("kind"), F.col("fingerprint").alias("item")))
            .unionByName(links.join(t_links.select("fingerprint"), "fingerprint", "left_anti")
                         .select(F.lit("fz_new").alias("kind"), item.alias("item")))
            .unionByName(t_links.join(links.select("fingerprint"), "fingerprint", "left_anti")
                         .select(F.lit("fz_old").alias("kind"), item.alias("item")))
            .distinct().withColumn("xid", F.lit(xid).cast("bigint")))
    report = staging.stage("report", pub_ops.diff_report(diff).drop("xid"))
    write_json_lines(to_json_records(report), report_path)
    new_lines = (sliced.join(t_lines, "fingerprint", "left_anti")
                 .withColumn("line_id", F.concat(F.lit("a"), F.col("line_id")))
                 .withColumn("clientid", F.lit(desc.clientid)))
    new_links = (links.join(t_links.filter(F.col("data_type") == pub_ops.ROLE_CURRENT).select("fingerprint"),
                            "fingerprint", "left_anti").withColumn("data_type", F.lit(pub_ops.ROLE_CURRENT)))
    new_lines = staging.stage("append_lines", new_lines)
    new_links = staging.stage("append_links", new_links)
    target.append_rows("journal", new_lines, project)
    target.append_rows("links", new_links, project)
    return report


def publish_project(spark: SparkSession, root: str, target_path: str, staging_path: str, xid: int) -> DataFrame:
    """Job form of ``publish_upload`` over the books under ``root``."""
    return publish_upload(Books(spark, root), ProjectStore(spark, target_path), LedgerStore(spark, staging_path),
                          xid)
