"""Jobs that format and normalise feed rows, and the scalar derivations on real data.

Each job takes the Spark session and the folder of stored tables and returns
a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrecord.functions.fields import pack_fields
from goldrecord.functions.rules import fill_if_blank as fill_rule
from goldrecord.functions.rules import override_unless_blank as override_rule
from goldrecord.functions.text import composite_label as label_expr
from goldrecord.functions.text import size_text, video_id
from goldrecord.operators.normalise import (
    add_width_hints,
    format_feed,
    null_to_empty,
    project_contract,
    widen,
)
from goldrecord.plans.common import DATE_COLUMN, Tables, batch_of

VIDEO_SLOTS = [f"deslinkvideo{i:03d}" for i in range(1, 6)]


def erp_format(spark: SparkSession, folder: str) -> DataFrame:
    """ERP rows cut to the contract, with the composite label `id` and the product name."""
    t = Tables(spark, folder)
    spec = t.contract.feed("erp")
    out = format_feed(t.feed("erp"), spec)
    return pack_fields(out, keep=["codsap", "id", "desnombreproducto"],
                       fields=[c for c in spec.read if c != "codsap"])


def catalog_format(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows cut to the contract, with the size text `tallaprevia`."""
    t = Tables(spark, folder)
    return format_feed(t.feed("catalog"), t.contract.feed("catalog"))


def web_format(spark: SparkSession, folder: str) -> DataFrame:
    """Web rows cut to the contract, with the product name and the five video ids."""
    t = Tables(spark, folder)
    return format_feed(t.feed("web"), t.contract.feed("web"))


def feed_normalise(spark: SparkSession, folder: str, feed: str = "web") -> DataFrame:
    """Every row of one feed as a master-shaped row: 214 columns, no NULL."""
    t = Tables(spark, folder)
    rows = batch_of(t.contract, feed, t.feed(feed), dedupe=False)
    return pack_fields(rows, keep=[t.contract.master.key])


def batch_key_dedupe(spark: SparkSession, folder: str, feed: str = "erp") -> DataFrame:
    """Each dated file of one feed reduced to one normalised row per product code."""
    t = Tables(spark, folder)
    rows = batch_of(t.contract, feed, t.feed(feed), by=[DATE_COLUMN])
    return pack_fields(rows, keep=[DATE_COLUMN, t.contract.master.key])


def contract_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows with exactly the contract's columns, in contract order."""
    t = Tables(spark, folder)
    return project_contract(t.feed("catalog"), t.contract.feed("catalog"))


def null_to_empty_web(spark: SparkSession, folder: str) -> DataFrame:
    """Web rows with every NULL text value turned into ''."""
    return null_to_empty(Tables(spark, folder).feed("web"))


def schema_widening(spark: SparkSession, folder: str) -> DataFrame:
    """Master documents with every master column present and no NULL."""
    t = Tables(spark, folder)
    wide = widen(t.master(), t.contract.master)
    return pack_fields(wide, keep=["_id", t.contract.master.key])


def column_width_hints(spark: SparkSession, folder: str) -> DataFrame:
    """Web rows unchanged, long text columns tagged with their width hint."""
    t = Tables(spark, folder)
    return add_width_hints(t.feed("web"), t.contract.feed("web").width_hints)


def composite_label(spark: SparkSession, folder: str) -> DataFrame:
    """The label 'group - code - description' for each distinct ERP triple."""
    e = Tables(spark, folder).feed("erp")
    triples = e.select("codsap", "desgrupoarticulo", "desproductosap").distinct()
    return triples.withColumn("label", label_expr("desgrupoarticulo", "codsap", "desproductosap"))


def size_text_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The size text of each distinct catalogue size description."""
    c = Tables(spark, folder).feed("catalog")
    return (c.select("destallamedidacatalogo").distinct()
            .withColumn("tallaprevia", size_text("destallamedidacatalogo")))


def video_links(web: DataFrame) -> DataFrame:
    """(codsap, slot, link) for every filled video slot of every web row."""
    stacked = web.select("codsap", F.explode(F.array(*[
        F.struct(F.lit(s).alias("slot"), F.col(s).alias("link")) for s in VIDEO_SLOTS
    ])).alias("v"))
    return stacked.select("codsap", "v.slot", "v.link").where(F.col("link").isNotNull())


def video_id_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The video id of each distinct web video link, or the link when it is not a video URL."""
    links = video_links(Tables(spark, folder).feed("web")).select("link").distinct()
    return links.withColumn("video_id", video_id("link"))


def _name_pairs(spark: SparkSession, folder: str, feed: str, new_col: str) -> DataFrame:
    t = Tables(spark, folder)
    m = t.master().select(F.col("codsap").alias("mkey"),
                          F.coalesce("desnombreproducto", F.lit("")).alias("old_value"))
    f = t.feed(feed).select(F.col("codsap").alias("fkey"),
                            F.coalesce(new_col, F.lit("")).alias("new_value"))
    # Distinct value pairs per key on each side first, so a key repeated on
    # many feed lines joins once per distinct value, not once per line.
    m = m.distinct()
    f = f.distinct()
    return (m.join(f, m["mkey"] == f["fkey"]).select("old_value", "new_value").distinct())


def fill_if_blank(spark: SparkSession, folder: str) -> DataFrame:
    """The ERP name rule over every stored and incoming product name pair."""
    pairs = _name_pairs(spark, folder, "erp", "desproductosap")
    return pairs.withColumn("result", fill_rule("old_value", "new_value"))


def override_unless_blank(spark: SparkSession, folder: str) -> DataFrame:
    """The web name rule over every stored and incoming product name pair."""
    pairs = _name_pairs(spark, folder, "web", "desnombreproductowebredes")
    return pairs.withColumn("result", override_rule("old_value", "new_value"))


# Reference SQL (DuckDB dialect) stating what some of these jobs return, over
# the stored tables registered as views under their names.

COMPOSITE_LABEL_SQL = """
SELECT DISTINCT codsap, desgrupoarticulo, desproductosap,
       coalesce(desgrupoarticulo, '') || ' - ' || coalesce(codsap, '') || ' - '
       || coalesce(desproductosap, '') AS label
FROM erp_feed
"""

SIZE_TEXT_SQL = """
SELECT DISTINCT destallamedidacatalogo,
       CASE WHEN destallamedidacatalogo IS NULL THEN ''
            WHEN strpos(destallamedidacatalogo, 'Medidas') > 0
            THEN substr(destallamedidacatalogo, strpos(destallamedidacatalogo, 'Medidas'))
            ELSE destallamedidacatalogo END AS tallaprevia
FROM catalog_feed
"""

VIDEO_ID_SQL = r"""
WITH links AS (
  SELECT deslinkvideo001 AS link FROM web_feed UNION SELECT deslinkvideo002 FROM web_feed
  UNION SELECT deslinkvideo003 FROM web_feed UNION SELECT deslinkvideo004 FROM web_feed
  UNION SELECT deslinkvideo005 FROM web_feed
)
SELECT link,
       CASE WHEN regexp_matches(link, '\Ahttps?://(?:[A-Za-z0-9-]+\.)?(?:youtu\.be/|youtube\.com\S*[^\w\s-])([\w -]{11})(?:[?=&+%./][?=&+%\w./-]*)?\z')
            THEN regexp_extract(link, '\Ahttps?://(?:[A-Za-z0-9-]+\.)?(?:youtu\.be/|youtube\.com\S*[^\w\s-])([\w -]{11})(?:[?=&+%./][?=&+%\w./-]*)?\z', 1)
            ELSE link END AS video_id
FROM links WHERE link IS NOT NULL
"""

FILL_IF_BLANK_SQL = """
SELECT DISTINCT coalesce(m.desnombreproducto, '') AS old_value,
       coalesce(e.desproductosap, '') AS new_value,
       CASE WHEN coalesce(m.desnombreproducto, '') IN ('', 'NA') THEN coalesce(e.desproductosap, '')
            ELSE coalesce(m.desnombreproducto, '') END AS result
FROM master_products m JOIN erp_feed e ON m.codsap = e.codsap
"""

OVERRIDE_UNLESS_BLANK_SQL = """
SELECT DISTINCT coalesce(m.desnombreproducto, '') AS old_value,
       coalesce(w.desnombreproductowebredes, '') AS new_value,
       CASE WHEN coalesce(w.desnombreproductowebredes, '') IN ('', 'NA')
            THEN coalesce(m.desnombreproducto, '')
            ELSE coalesce(w.desnombreproductowebredes, '') END AS result
FROM master_products m JOIN web_feed w ON m.codsap = w.codsap
"""
