"""Jobs on the finished range of products: web pages, retired products, blanks filled from the family, lost codes."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrecord.functions import sql
from goldrecord.functions.rules import is_real
from goldrecord.operators.normalise import align_master
from goldrecord.plans.common import DATE_COLUMN, Tables, master_output
from goldrecord.plans.history import rebuild_master
from goldrecord.plans.quality import canonical_code
from goldrecord.session import work_folder
from goldrecord.sources.documents import write_documents
from goldrecord.sources.snapshots import SnapshotStore

log = logging.getLogger(__name__)


def real(column: str) -> Column:
    """The value, or NULL if it is NULL, '' or 'NA'."""
    return F.when(is_real(F.col(column)), F.col(column))


def numbered(numbers: int, **fields: str) -> Column:
    """A list from columns numbered 001 on, as structs of the given fields; numbers without any value are left out."""
    items = []
    for i in range(1, numbers + 1):
        values = {name: real(f"{column}{i:03d}") for name, column in fields.items()}
        items.append(F.when(F.coalesce(*values.values()).isNotNull(), F.struct(*(v.alias(n) for n, v in values.items()))))
    return F.array_compact(F.array(*items))


def web_pages(master: DataFrame, web_columns: list[str], key: str = "codsap") -> DataFrame:
    """One nested page per document that has web content; blanks become NULL.

    `variants` are the codes of all other pages with the same default variant; a page without
    one is its own default.
    """
    pages = master.where(F.coalesce(*map(real, web_columns)).isNotNull()).select(
        "_id", key, real("desnombreproducto").alias("name"), real("desnombrecategoriawebredes").alias("category"),
        real("deswebredes").alias("body"), F.transform(numbered(4, image="desimagen"), lambda x: x["image"]).alias("images"),
        numbered(3, title="destitulodescubremas", text="desdescubremas").alias("discover"),
        numbered(4, title="destitulotip", text="destip").alias("tips"),
        numbered(4, title="destitulopaso", text="despaso").alias("steps"),
        numbered(5, video="deslinkvideoId", text="destextovideo", file="desnombrearchivovideo").alias("videos"),
        F.coalesce(real("desdefaultvariant"), F.col(key)).alias("__default"))
    groups = pages.groupBy("__default").agg(F.array_sort(F.collect_set(F.when(F.col(key) != "", F.col(key)))).alias("__codes"))
    return pages.join(groups, "__default", "left").select(
        *[c for c in pages.columns if c != "__default"],
        F.coalesce(F.array_remove("__codes", F.col(key)), F.array().cast("array<string>")).alias("variants"))


def product_page_export(spark: SparkSession, folder: str) -> DataFrame:
    """The master's web content as one page document per product, written as JSON lines."""
    t = Tables(spark, folder)
    key = t.contract.master.key
    pages = web_pages(t.master(), [c for c in t.contract.feed("web").read if c != key], key)
    path = work_folder(spark, "pages")
    write_documents(pages, path)
    log.info("pages written to %s", path)
    return pages


def retire_products(master: DataFrame, key: str = "codsap") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Documents that stay, documents of products whose deletion was requested, and changed default variants.

    Documents that pointed to a retired product get the smallest code among them as their
    default, so that they still share one.
    """
    codes = master.where(is_real(F.col("peticionborrado")) & (F.col(key) != "")).select(F.col(key).alias("__retired")).distinct()
    gone = master.join(codes, master[key] == codes["__retired"], "left_semi")
    left = master.join(codes, master[key] == codes["__retired"], "left_anti")
    defaults = left.join(codes, left["desdefaultvariant"] == codes["__retired"]).groupBy("__retired").agg(
        F.coalesce(F.min(F.when(F.col(key) != "", F.col(key))), F.lit("")).alias("new_default"))
    joined = left.join(defaults, left["desdefaultvariant"] == defaults["__retired"], "left")
    stay = joined.withColumn("desdefaultvariant", F.coalesce("new_default", "desdefaultvariant")).select(*master.columns)
    return stay, gone, joined.where("__retired is not null").select("_id", key, F.col("__retired").alias("old_default"), "new_default")


def product_retirement_run(spark: SparkSession, folder: str) -> DataFrame:
    """The current master without retired products; these go to an archive, and changed variants are listed."""
    t = Tables(spark, folder)
    current = SnapshotStore(spark, work_folder(spark, "current"))
    current.publish(rebuild_master(t.master(), {f: t.feed(f) for f in t.contract.order}, t.contract))
    stay, gone, changed = retire_products(current.read(), t.contract.master.key)
    root = work_folder(spark, "retirement")
    store = SnapshotStore(spark, root)
    version = store.publish_tables({"master": stay, "archive": gone, "changed_variants": changed}, kind="retirement")
    log.info("archive and changed variants are in %s", store.version_path(version))
    return master_output(store.read(version, "master"), t.contract)


def family_fills(master: DataFrame, columns: list[str], key: str = "codsap") -> DataFrame:
    """Blanks that the other products of a family (`codcuc`) agree on: `_id`, key, `column_name`, `value`, `siblings`.

    At least two other products must hold the value, and none of them another one. So one value
    is held by several products, and any other value only by the blank's own product.
    """
    member = is_real(F.col("codcuc")) & (F.col(key) != "")
    cells = master.where(member).select("_id", key, F.col("codcuc").alias("__family"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), real(c).alias("value")) for c in columns])).alias("x")) \
        .select("_id", key, "__family", "x.*")
    held = cells.where("value is not null").select("__family", "column_name", "value", key).distinct()
    values = held.groupBy("__family", "column_name", "value").agg(F.count("*").alias("n"), F.min(key).alias("holder"))
    single = F.when(F.col("n") == 1, F.col("holder"))
    shared = values.groupBy("__family", "column_name").agg(
        F.count_if(F.col("n") > 1).alias("shared"), F.max(F.when(F.col("n") > 1, F.struct("value", "n"))).alias("top"),
        F.min(single).alias("only"), F.max(single).alias("last")) \
        .where("shared = 1 and (only is null or only = last)").select("__family", "column_name", "top.*", "only")
    own = held.withColumn("own", F.lit(1))
    return cells.where("value is null").drop("value").join(shared, ["__family", "column_name"]) \
        .where(F.col("only").isNull() | (F.col("only") == F.col(key))) \
        .join(own, ["__family", "column_name", "value", key], "left") \
        .select("_id", key, "column_name", "value", (F.col("n") - F.coalesce("own", F.lit(0))).alias("siblings")).where("siblings >= 2")


def family_attribute_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Blank attributes filled from the products of the same commercial code; the filled master is published."""
    t = Tables(spark, folder)
    master = align_master(t.master(), t.contract.master)
    root = work_folder(spark, "family")
    filled = SnapshotStore(spark, f"{root}/filled_cells")
    filled.publish(family_fills(master, list(t.contract.master.columns), t.contract.master.key))
    by_document = filled.read().groupBy(F.col("_id").alias("__id")).agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "value"))).alias("__fills"))
    SnapshotStore(spark, f"{root}/master").publish(
        master.join(by_document, F.col("_id") == F.col("__id"), "left").selectExpr("_id", *[
            sql.alias(f"coalesce(__fills[{sql.lit(c)}], {sql.ident(c)})", c) for c in master.columns if c != "_id"]), kind="family_fill")
    return filled.read()


def keyless_row_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """ERP rows without a code, by date and barcode, with the one product that has this barcode, if there is just one.

    The rows of recovered products are written, with their code, to a table that has the feed's columns.
    """
    t = Tables(spark, folder)
    key = t.contract.master.key
    erp = t.feed("erp")
    code = F.coalesce(canonical_code(key), F.lit(""))
    keyless = erp.where((code == "") & is_real(F.col("codean13")))
    holders = erp.select("codean13", code.alias("code")).unionByName(t.master().select("codean13", code.alias("code")))
    owners = holders.where("code <> ''").distinct().join(keyless.select("codean13").distinct(), "codean13", "left_semi") \
        .groupBy("codean13").agg(F.count("*").alias("owners"), F.min("code").alias("__code")) \
        .withColumn("__code", F.when(F.col("owners") == 1, F.col("__code")))
    found = keyless.join(owners.where("__code is not null"), "codean13").withColumn(key, F.col("__code")).select(*erp.columns)
    SnapshotStore(spark, work_folder(spark, "recovered")).publish(found, kind="recovered_rows")
    return keyless.groupBy(DATE_COLUMN, "codean13").agg(F.count("*").alias("rows")).join(owners, "codean13", "left").select(
        DATE_COLUMN, "codean13", "rows", F.coalesce("owners", F.lit(0)).alias("owners"), F.col("__code").alias(key))
