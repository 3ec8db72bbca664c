"""Data-quality reports over the feeds, the master and the warehouse table.

Each report is a few aggregations; wide per-column reports run as one
aggregation over all columns and are then unpivoted, so every table is read
once whatever its width.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from goldrecord.functions import sql
from goldrecord.functions.text import (
    WHITE_SPACE_CHARS,
    JAVA_WHITE_SPACE,
    SIZE_MARKER,
    matches_video_url,
    names_video_host,
    strip_white_space,
)
from goldrecord.plans.common import (
    DATE_COLUMN,
    LOADED_COLUMN,
    Tables,
    batch_of,
    raw_columns,
    union_all,
)
from goldrecord.plans.formats import video_links
from goldrecord.products import FEED_TABLES, MASTER_TABLE, WAREHOUSE_TABLES
from goldrecord.session import work_folder

log = logging.getLogger(__name__)


def _feeds(t: Tables):
    return [(f, t.feed(f)) for f in t.contract.order]


def feed_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per dated file: rows, distinct codes, blank codes, repeated codes and repeated lines."""
    t = Tables(spark, folder)
    parts = []
    for f, df in _feeds(t):
        # Equal lines are counted once; codes and dates are rolled up from these counts.
        lines = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        per_key = lines.groupBy(DATE_COLUMN, "codsap").agg(F.sum("__n").alias("n"), F.count(F.lit(1)).alias("lines"))
        parts.append(per_key.groupBy(DATE_COLUMN).agg(
            F.sum("n").alias("rows"),
            F.count("codsap").alias("distinct_keys"),
            F.sum(F.when(F.coalesce("codsap", F.lit("")) == "", F.col("n")).otherwise(0)).cast("long").alias("blank_keys"),
            F.count(F.when(F.col("codsap").isNotNull() & (F.col("n") >= 2), 1)).alias("repeated_keys"),
            (F.sum("n") - F.sum("lines")).alias("duplicate_lines")).select(F.lit(f).alias("feed"), "*"))
    return union_all(parts)


def feed_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed table's columns against its contract: missing and extra columns."""
    t = Tables(spark, folder)
    present = spark.createDataFrame(
        [(f, c) for f, df in _feeds(t) for c in raw_columns(df)], "feed string, column_name string")
    contract = (t.table("feed_columns").where(F.col("is_read"))
                .where(F.col("feed").isin(*t.contract.order))
                .select("feed", "column_name").distinct())
    j = (present.withColumn("in_table", F.lit(True))
         .join(contract.withColumn("in_contract", F.lit(True)), ["feed", "column_name"], "full"))
    feeds = spark.createDataFrame([(f,) for f in t.contract.order], "feed string")
    agg = j.groupBy("feed").agg(
        F.array_sort(F.collect_list(F.when(F.col("in_table").isNull(), F.col("column_name"))))
        .alias("missing"),
        F.array_sort(F.collect_list(F.when(F.col("in_contract").isNull(), F.col("column_name"))))
        .alias("extra"))
    empty = F.array().cast("array<string>")
    return feeds.join(agg, "feed", "left").select(
        "feed", F.coalesce("missing", empty).alias("missing"),
        F.coalesce("extra", empty).alias("extra"),
        (F.size(F.coalesce("missing", empty)) == 0).alias("ok"))


def present_width_hints(t: Tables, feed: str, df: DataFrame) -> dict[str, int]:
    return {c: n for c, n in t.contract.feed(feed).width_hints.items() if c in df.columns}


def quarantine_reasons(df: DataFrame, hints: dict[str, int]) -> DataFrame:
    """Raw rows with `__reasons`: 'blank_key' and/or 'over_width' (empty when accepted)."""
    blank = F.coalesce(strip_white_space("codsap"), F.lit("")) == ""
    wide = F.lit(False)
    for c, n in hints.items():
        wide = wide | (F.coalesce(F.length(F.col(f"`{c}`")), F.lit(0)) > n)
    reasons = F.filter(F.array(F.when(blank, F.lit("blank_key")),
                               F.when(wide, F.lit("over_width"))), lambda x: x.isNotNull())
    return df.withColumn("__reasons", reasons)


def feed_validation_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows set aside per feed, date, code and reason (blank key, over-wide value).

    Quarantined raw rows are written with their reasons to a side table, and
    the accepted and quarantined counts of every file are logged.
    """
    t = Tables(spark, folder)
    side = work_folder(spark, "quarantine")
    reports = []
    for f, df in _feeds(t):
        checked = quarantine_reasons(df, present_width_hints(t, f, df))
        bad = checked.where(F.size("__reasons") > 0)
        bad.write.mode("errorifexists").parquet(f"{side}/{f}")
        counts = (checked.groupBy(DATE_COLUMN)
                  .agg(F.count(F.when(F.size("__reasons") == 0, 1)).alias("accepted"),
                       F.count(F.when(F.size("__reasons") > 0, 1)).alias("quarantined")))
        for r in counts.orderBy(DATE_COLUMN).collect():
            log.info("%s %s: %d accepted, %d quarantined", f, r[0], r[1], r[2])
        stored = spark.read.parquet(f"{side}/{f}")
        reports.append(stored.select(F.lit(f).alias("feed"), DATE_COLUMN, "codsap",
                                     F.explode("__reasons").alias("reason"))
                       .groupBy("feed", DATE_COLUMN, "codsap", "reason")
                       .agg(F.count(F.lit(1)).alias("rows")))
    return union_all(reports)


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _unpivot_counts(df: DataFrame, table: str, measures: dict[str, str]) -> DataFrame:
    """Per text column, the given counts: cells unpivoted, then one narrow aggregation.

    Each measure is SQL over `{c}`, the cell value. Grouping by column name
    combines on the map side to one row per column and task, and the narrow
    aggregate keeps whole-stage code generation, which one aggregate with a
    buffer per column and measure would lose on wide tables.
    """
    cols = _text_columns(df)
    cells = df.select(*[F.col(sql.ident(c)) for c in cols]).unpivot(
        [], cols, "column_name", "__cell")
    return cells.groupBy("column_name").agg(
        *[F.expr(tmpl.replace("{c}", "__cell")).alias(m) for m, tmpl in measures.items()]
    ).select(F.lit(table).alias("table_name"), "column_name", *measures)


def missing_value_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and text column: NULLs, '' values, literal 'NA' and white-space-only values."""
    t = Tables(spark, folder)
    measures = {
        "nulls": "count_if({c} IS NULL)",
        "empties": "count_if({c} = '')",
        "na_literals": "count_if({c} = 'NA')",
        # The first-character test keeps the regular expression off most cells.
        "blank_spaces": "count_if(length({c}) > 0 AND instr(" + sql.lit(WHITE_SPACE_CHARS) +
                        ", substr({c}, 1, 1)) > 0 AND {c} RLIKE '^" +
                        JAVA_WHITE_SPACE.replace("\\", "\\\\") + "+$')",
    }
    tables = [(FEED_TABLES[f], t.feed(f)) for f in t.contract.order]
    tables.append((MASTER_TABLE, t.master()))
    return union_all([_unpivot_counts(df, name, measures) for name, df in tables])


def attribute_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per master column: documents, documents holding a real value, and their share."""
    t = Tables(spark, folder)
    m = t.master().drop("_id")
    counts = _unpivot_counts(m, MASTER_TABLE, {
        "documents": "count(1)",
        "filled": "count_if({c} IS NOT NULL AND {c} NOT IN ('', 'NA'))",
    })
    return counts.select("column_name", "documents", "filled",
                         (F.col("filled") / F.col("documents")).alias("share"))


def width_hint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Values longer than the width their column is declared with, per file, code and column."""
    t = Tables(spark, folder)
    parts = []
    for f in ("catalog", "web"):
        df = t.feed(f)
        hints = present_width_hints(t, f, df)
        if not hints:
            continue
        cells = df.select(DATE_COLUMN, "codsap", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.length(F.col(f"`{c}`")).alias("len"),
                     F.lit(n).alias("maxlength")) for c, n in hints.items()])).alias("x"))
        parts.append(cells.where(F.col("x.len") > F.col("x.maxlength"))
                     .groupBy(F.lit(f).alias("feed"), DATE_COLUMN, "codsap",
                              F.col("x.column_name").alias("column_name"))
                     .agg(F.max("x.len").cast("int").alias("max_length"),
                          F.count(F.lit(1)).alias("rows")))
    return union_all(parts)


def canonical_code(c: str = "codsap"):
    """White space removed at both ends, then leading zeros; an all-zero code is '0'."""
    trimmed = strip_white_space(c)
    unpadded = F.regexp_replace(trimmed, "^0+", "")
    return F.when((unpadded == "") & (trimmed != ""), F.lit("0")).otherwise(unpadded)


def key_format_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Codes with surrounding white space or leading zeros, and whether their canonical form is known."""
    t = Tables(spark, folder)
    master_keys = t.master().select(F.col("codsap").alias("canonical")).distinct() \
        .withColumn("in_master", F.lit(True))
    parts = []
    for f, df in _feeds(t):
        codes = (df.where(F.col("codsap").isNotNull() & (F.col("codsap") != ""))
                 .groupBy("codsap").agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("canonical", canonical_code("codsap"))
                 .where(F.col("canonical") != F.col("codsap")))
        parts.append(codes.join(master_keys, "canonical", "left").select(
            F.lit(f).alias("feed"), "codsap", "canonical", "rows",
            F.coalesce("in_master", F.lit(False)).alias("in_master")))
    return union_all(parts)


def master_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Codes held by more than one master document, with their document ids."""
    m = Tables(spark, folder).master()
    return (m.groupBy("codsap").agg(F.count(F.lit(1)).alias("documents"),
                                    F.array_sort(F.collect_list("_id")).alias("ids"))
            .where(F.col("documents") >= 2))


def warehouse_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Codes with several rows in the ERP warehouse table: rows and distinct rows."""
    w = Tables(spark, folder).table(WAREHOUSE_TABLES["erp"]).where(F.col("codsap").isNotNull())
    per_row = w.groupBy(*[F.col(f"`{c}`") for c in w.columns]).agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy("codsap").agg(F.sum("n").alias("rows"),
                                          F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") >= 2))


def _dates(df: DataFrame) -> DataFrame:
    return df.select(DATE_COLUMN).distinct()


def missing_feed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, the calendar days of the feed period with no file."""
    t = Tables(spark, folder)
    feeds = _feeds(t)
    seen = union_all([_dates(df).withColumn("feed", F.lit(f)) for f, df in feeds])
    bounds = seen.agg(F.min(DATE_COLUMN).alias("lo"), F.max(DATE_COLUMN).alias("hi"))
    days = bounds.select(F.explode(F.sequence(F.to_date("lo", "yyyyMMdd"),
                                              F.to_date("hi", "yyyyMMdd"))).alias("d")) \
        .select(F.date_format("d", "yyyyMMdd").alias(DATE_COLUMN))
    grid = days.select(F.explode(F.array(*[F.lit(f) for f, _ in feeds])).alias("feed"),
                       DATE_COLUMN)
    return grid.join(seen, ["feed", DATE_COLUMN], "left_anti").select("feed", DATE_COLUMN)


def late_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files that landed after files of later dates, with how many overtook them."""
    t = Tables(spark, folder)
    files = union_all([df.groupBy(DATE_COLUMN).agg(F.min(LOADED_COLUMN).alias("landed_at"))
                    .withColumn("feed", F.lit(f)) for f, df in _feeds(t)])
    # Files per feed are one per calendar day, so each window is small.
    later = Window.partitionBy("feed").orderBy(F.col(DATE_COLUMN).desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    with_later = files.withColumn("__later", F.collect_list("landed_at").over(later))
    overtaken = F.size(F.filter("__later", lambda x: x < F.col("landed_at")))
    return (with_later.select("feed", DATE_COLUMN, "landed_at",
                              overtaken.cast("long").alias("overtaken_by"))
            .where(F.col("overtaken_by") > 0))


def size_marker_case_report(spark: SparkSession, folder: str) -> DataFrame:
    """Size texts whose marker appears only in another letter case."""
    c = Tables(spark, folder).feed("catalog")
    v = F.col("destallamedidacatalogo")
    return (c.where(F.lower(v).contains(SIZE_MARKER.lower()) & ~v.contains(SIZE_MARKER))
            .groupBy("destallamedidacatalogo").agg(F.count(F.lit(1)).alias("rows")))


def unmatched_video_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links naming a video host from which no video id can be extracted."""
    links = video_links(Tables(spark, folder).feed("web"))
    bad = links.where(names_video_host("link") & ~matches_video_url("link"))
    return bad.groupBy("link").agg(F.count(F.lit(1)).alias("rows"),
                                   F.countDistinct("codsap").alias("n_codes"))


def _all_codes(t: Tables) -> DataFrame:
    parts = [t.master().select("codsap")] + [df.select("codsap") for _, df in _feeds(t)]
    return union_all(parts).where(F.col("codsap").isNotNull()).distinct()


def variant_reference_check(spark: SparkSession, folder: str) -> DataFrame:
    """Web rows whose default variant names a product code that exists nowhere."""
    t = Tables(spark, folder)
    v = F.col("desdefaultvariant")
    refs = (t.feed("web").where(v.isNotNull() & ~v.isin("", "NA"))
            .groupBy("codsap", "desdefaultvariant").agg(F.count(F.lit(1)).alias("rows")))
    codes = _all_codes(t).withColumnRenamed("codsap", "desdefaultvariant")
    return refs.join(codes, "desdefaultvariant", "left_anti") \
        .select("codsap", "desdefaultvariant", "rows")


def stale_products(spark: SparkSession, folder: str) -> DataFrame:
    """Master documents whose code no feed row carries (a NULL feed code counts as '')."""
    t = Tables(spark, folder)
    fed = union_all([df.select(F.coalesce("codsap", F.lit("")).alias("codsap"))
                  for _, df in _feeds(t)]).distinct()
    return t.master().join(fed, "codsap", "left_anti").select("_id", "codsap")


def channel_only_products(spark: SparkSession, folder: str) -> DataFrame:
    """Codes that only the catalogue or web feeds know, with no ERP row or master document."""
    t = Tables(spark, folder)

    def seen(f):
        return (t.feed(f).where(F.col("codsap").isNotNull() & (F.col("codsap") != ""))
                .groupBy("codsap").agg(F.min(DATE_COLUMN).alias(f"first_{f}")))
    cat, web = seen("catalog"), seen("web")
    known = union_all([t.feed("erp").select("codsap"), t.master().select("codsap")]) \
        .where(F.col("codsap").isNotNull()).distinct()
    both = cat.join(web, "codsap", "full").join(known, "codsap", "left_anti")
    return both.select("codsap", F.col("first_catalog").isNotNull().alias("in_catalog"),
                       F.col("first_web").isNotNull().alias("in_web"),
                       F.least("first_catalog", "first_web").alias("first_date"))


def feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per code: whether the master holds it, how often and when each feed sent it."""
    t = Tables(spark, folder)
    key = F.coalesce("codsap", F.lit("")).alias("codsap")
    rows = union_all([df.select(key, F.lit(f).alias("feed"), DATE_COLUMN) for f, df in _feeds(t)])
    per = rows.groupBy("codsap").agg(
        *[F.count(F.when(F.col("feed") == f, 1)).alias(f"{f}_rows") for f in t.contract.order],
        F.min(DATE_COLUMN).alias("first_date"), F.max(DATE_COLUMN).alias("last_date"))
    master = t.master().select(key).distinct().withColumn("in_master", F.lit(True))
    j = per.join(master, "codsap", "full")
    return j.select("codsap", F.coalesce("in_master", F.lit(False)).alias("in_master"),
                    *[F.coalesce(f"{f}_rows", F.lit(0)).alias(f"{f}_rows")
                      for f in t.contract.order],
                    "first_date", "last_date")


def ean_shared_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Barcodes the ERP feed assigns to more than one product code."""
    e = Tables(spark, folder).feed("erp")
    filled = (F.col("codean13").isNotNull() & (F.col("codean13") != "")
              & F.col("codsap").isNotNull() & (F.col("codsap") != ""))
    pairs = e.where(filled).select("codean13", "codsap").distinct()
    return (pairs.groupBy("codean13").agg(F.array_sort(F.collect_list("codsap")).alias("codes"),
                                          F.count(F.lit(1)).alias("n_codes"))
            .where(F.col("n_codes") >= 2))


def latest_rows(t: Tables, feed: str) -> DataFrame:
    """Per code (NULL as ''), its normalised row of the latest date, ties as in dedupe."""
    spec = t.contract.feed(feed)
    rows = batch_of(t.contract, feed, t.feed(feed), keep=[DATE_COLUMN], dedupe=False)
    tup = F.struct(F.col(DATE_COLUMN), *[F.col(f"`{c}`") for c in spec.read])
    return rows.groupBy(spec.key).agg(F.max(tup).alias("__latest"))


def name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Codes whose latest real ERP name and latest real web name disagree."""
    t = Tables(spark, folder)
    e = latest_rows(t, "erp").select(
        "codsap", F.col("__latest.desproductosap").alias("erp_name"),
        F.col(f"__latest.{DATE_COLUMN}").alias("erp_date"))
    w = latest_rows(t, "web").select(
        "codsap", F.col("__latest.desnombreproductowebredes").alias("web_name"),
        F.col(f"__latest.{DATE_COLUMN}").alias("web_date"))
    def real(c):
        return ~F.col(c).isin("", "NA")

    return (e.where(real("erp_name")).join(w.where(real("web_name")), "codsap")
            .where(F.col("erp_name") != F.col("web_name"))
            .select("codsap", "erp_name", "erp_date", "web_name", "web_date"))


# Reference SQL (DuckDB dialect) stating what some of these reports return,
# over the stored tables registered as views under their names.

FEED_KEY_PROFILE_SQL = """
WITH k AS (
  SELECT 'erp' AS feed, feed_date, codsap, count(*) AS n FROM erp_feed GROUP BY 2, 3
  UNION ALL SELECT 'catalog', feed_date, codsap, count(*) FROM catalog_feed GROUP BY 2, 3
  UNION ALL SELECT 'web', feed_date, codsap, count(*) FROM web_feed GROUP BY 2, 3
), d AS (
  SELECT 'erp' AS feed, feed_date, count(*) AS dr FROM (SELECT DISTINCT * FROM erp_feed) GROUP BY 2
  UNION ALL SELECT 'catalog', feed_date, count(*) FROM (SELECT DISTINCT * FROM catalog_feed) GROUP BY 2
  UNION ALL SELECT 'web', feed_date, count(*) FROM (SELECT DISTINCT * FROM web_feed) GROUP BY 2
)
SELECT k.feed, k.feed_date, sum(n) AS rows, count(codsap) AS distinct_keys,
       sum(CASE WHEN coalesce(codsap, '') = '' THEN n ELSE 0 END) AS blank_keys,
       count(*) FILTER (WHERE codsap IS NOT NULL AND n >= 2) AS repeated_keys,
       sum(n) - max(d.dr) AS duplicate_lines
FROM k JOIN d ON k.feed = d.feed AND k.feed_date = d.feed_date
GROUP BY k.feed, k.feed_date
"""

MASTER_DUPLICATE_KEYS_SQL = """
SELECT codsap, count(*) AS documents, list_sort(list(_id)) AS ids
FROM master_products GROUP BY codsap HAVING count(*) >= 2
"""

WAREHOUSE_DUPLICATE_KEYS_SQL = """
WITH r AS (SELECT codsap, count(*) AS rows FROM erp_warehouse
           WHERE codsap IS NOT NULL GROUP BY codsap HAVING count(*) >= 2),
     d AS (SELECT codsap, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM erp_warehouse)
           WHERE codsap IS NOT NULL GROUP BY codsap)
SELECT r.codsap, r.rows, d.distinct_rows FROM r JOIN d ON r.codsap = d.codsap
"""

MISSING_FEED_DATES_SQL = """
WITH seen AS (
  SELECT DISTINCT 'erp' AS feed, feed_date FROM erp_feed
  UNION SELECT DISTINCT 'catalog', feed_date FROM catalog_feed
  UNION SELECT DISTINCT 'web', feed_date FROM web_feed
), days AS (
  SELECT strftime(d, '%Y%m%d') AS feed_date
  FROM (SELECT unnest(generate_series(strptime(min(feed_date), '%Y%m%d'),
                                      strptime(max(feed_date), '%Y%m%d'),
                                      INTERVAL 1 DAY)) AS d FROM seen)
), feeds AS (SELECT unnest(['erp', 'catalog', 'web']) AS feed)
SELECT feeds.feed, days.feed_date FROM feeds, days
WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.feed = feeds.feed AND seen.feed_date = days.feed_date)
"""

SIZE_MARKER_CASE_SQL = """
SELECT destallamedidacatalogo, count(*) AS rows FROM catalog_feed
WHERE contains(lower(destallamedidacatalogo), 'medidas') AND NOT contains(destallamedidacatalogo, 'Medidas')
GROUP BY destallamedidacatalogo
"""

UNMATCHED_VIDEO_LINKS_SQL = r"""
WITH l AS (
  SELECT codsap, deslinkvideo001 AS link FROM web_feed UNION ALL SELECT codsap, deslinkvideo002 FROM web_feed
  UNION ALL SELECT codsap, deslinkvideo003 FROM web_feed UNION ALL SELECT codsap, deslinkvideo004 FROM web_feed
  UNION ALL SELECT codsap, deslinkvideo005 FROM web_feed
)
SELECT link, count(*) AS rows, count(DISTINCT codsap) AS n_codes FROM l
WHERE link IS NOT NULL
  AND (contains(lower(link), 'youtube.com') OR contains(lower(link), 'youtu.be'))
  AND NOT regexp_matches(link, '\Ahttps?://(?:[A-Za-z0-9-]+\.)?(?:youtu\.be/|youtube\.com\S*[^\w\s-])([\w -]{11})(?:[?=&+%./][?=&+%\w./-]*)?\z')
GROUP BY link
"""

VARIANT_REFERENCE_SQL = """
WITH codes AS (
  SELECT codsap FROM master_products UNION SELECT codsap FROM erp_feed
  UNION SELECT codsap FROM catalog_feed UNION SELECT codsap FROM web_feed
)
SELECT codsap, desdefaultvariant, count(*) AS rows FROM web_feed w
WHERE desdefaultvariant IS NOT NULL AND desdefaultvariant NOT IN ('', 'NA')
  AND NOT EXISTS (SELECT 1 FROM codes c WHERE c.codsap = w.desdefaultvariant)
GROUP BY codsap, desdefaultvariant
"""

STALE_PRODUCTS_SQL = """
WITH fed AS (
  SELECT coalesce(codsap, '') AS codsap FROM erp_feed
  UNION SELECT coalesce(codsap, '') FROM catalog_feed
  UNION SELECT coalesce(codsap, '') FROM web_feed
)
SELECT _id, codsap FROM master_products m
WHERE NOT EXISTS (SELECT 1 FROM fed WHERE fed.codsap = m.codsap)
"""

CHANNEL_ONLY_SQL = """
WITH c AS (SELECT codsap, min(feed_date) AS d FROM catalog_feed
           WHERE codsap IS NOT NULL AND codsap <> '' GROUP BY codsap),
     w AS (SELECT codsap, min(feed_date) AS d FROM web_feed
           WHERE codsap IS NOT NULL AND codsap <> '' GROUP BY codsap),
     known AS (SELECT codsap FROM erp_feed WHERE codsap IS NOT NULL
               UNION SELECT codsap FROM master_products)
SELECT coalesce(c.codsap, w.codsap) AS codsap, c.codsap IS NOT NULL AS in_catalog,
       w.codsap IS NOT NULL AS in_web, least(c.d, w.d) AS first_date
FROM c FULL JOIN w ON c.codsap = w.codsap
WHERE coalesce(c.codsap, w.codsap) NOT IN (SELECT codsap FROM known)
"""

FEED_COVERAGE_SQL = """
WITH r AS (
  SELECT coalesce(codsap, '') AS codsap, 'erp' AS feed, feed_date FROM erp_feed
  UNION ALL SELECT coalesce(codsap, ''), 'catalog', feed_date FROM catalog_feed
  UNION ALL SELECT coalesce(codsap, ''), 'web', feed_date FROM web_feed
), p AS (
  SELECT codsap, count(*) FILTER (WHERE feed = 'erp') AS erp_rows,
         count(*) FILTER (WHERE feed = 'catalog') AS catalog_rows,
         count(*) FILTER (WHERE feed = 'web') AS web_rows,
         min(feed_date) AS first_date, max(feed_date) AS last_date
  FROM r GROUP BY codsap
), m AS (SELECT DISTINCT codsap FROM master_products)
SELECT coalesce(p.codsap, m.codsap) AS codsap, m.codsap IS NOT NULL AS in_master,
       coalesce(erp_rows, 0) AS erp_rows, coalesce(catalog_rows, 0) AS catalog_rows,
       coalesce(web_rows, 0) AS web_rows, first_date, last_date
FROM p FULL JOIN m ON p.codsap = m.codsap
"""

EAN_SHARED_CODES_SQL = """
SELECT codean13, list_sort(list(DISTINCT codsap)) AS codes, count(DISTINCT codsap) AS n_codes
FROM erp_feed
WHERE codean13 IS NOT NULL AND codean13 <> '' AND codsap IS NOT NULL AND codsap <> ''
GROUP BY codean13 HAVING count(DISTINCT codsap) >= 2
"""

LATE_FILE_SQL = """
WITH f AS (
  SELECT 'erp' AS feed, feed_date, min(loaded_at) AS landed_at FROM erp_feed GROUP BY 2
  UNION ALL SELECT 'catalog', feed_date, min(loaded_at) FROM catalog_feed GROUP BY 2
  UNION ALL SELECT 'web', feed_date, min(loaded_at) FROM web_feed GROUP BY 2
)
SELECT a.feed, a.feed_date, a.landed_at, count(*) AS overtaken_by
FROM f a JOIN f b ON a.feed = b.feed AND b.feed_date > a.feed_date AND b.landed_at < a.landed_at
GROUP BY a.feed, a.feed_date, a.landed_at
"""

# Unicode White_Space as an RE2 class: the ASCII controls, NEL and every separator.
_RE2_WHITE_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def _cells_sql(table: str, exclude: str | None = None) -> str:
    cols = f"COLUMNS(* EXCLUDE ({exclude}))" if exclude else "COLUMNS(*)"
    return (f"{table}_s AS (SELECT struct_pack(v := {cols}) FROM {table}), "
            f"{table}_c AS (UNPIVOT {table}_s ON COLUMNS(*) INTO NAME column_name VALUE cell)")


def _kinds_sql(table: str) -> str:
    return (f"SELECT '{table}' AS table_name, column_name, count(*) FILTER (WHERE cell.v IS NULL) "
            "AS nulls, count(*) FILTER (WHERE cell.v = '') AS empties, "
            "count(*) FILTER (WHERE cell.v = 'NA') AS na_literals, "
            f"count(*) FILTER (WHERE regexp_full_match(cell.v, '{_RE2_WHITE_SPACE}+')) "
            f"AS blank_spaces FROM {table}_c GROUP BY column_name")


MISSING_VALUE_KINDS_SQL = (
    "WITH " + ", ".join([_cells_sql("erp_feed", "loaded_at"), _cells_sql("catalog_feed", "loaded_at"),
                         _cells_sql("web_feed", "loaded_at"), _cells_sql("master_products")])
    + " " + " UNION ALL ".join(_kinds_sql(t) for t in
                               ("erp_feed", "catalog_feed", "web_feed", "master_products"))
)

ATTRIBUTE_COMPLETENESS_SQL = (
    "WITH " + _cells_sql("master_products", "_id")
    + " SELECT column_name, count(*) AS documents, "
    "count(*) FILTER (WHERE cell.v IS NOT NULL AND cell.v NOT IN ('', 'NA')) AS filled, "
    "count(*) FILTER (WHERE cell.v IS NOT NULL AND cell.v NOT IN ('', 'NA')) / count(*) AS share "
    "FROM master_products_c GROUP BY column_name"
)

FEED_SCHEMA_CHECK_SQL = """
WITH feeds AS (SELECT * FROM (VALUES ('erp', 'erp_feed'), ('catalog', 'catalog_feed'),
                                     ('web', 'web_feed')) t(feed, tbl)),
present AS (SELECT f.feed, c.column_name FROM information_schema.columns c
            JOIN feeds f ON c.table_name = f.tbl
            WHERE c.column_name NOT IN ('feed_date', 'loaded_at')),
contract AS (SELECT DISTINCT feed, column_name FROM feed_columns
             WHERE is_read AND feed IN ('erp', 'catalog', 'web')),
missing AS (SELECT feed, list_sort(list(column_name)) AS names FROM contract k
            WHERE NOT EXISTS (SELECT 1 FROM present p
                              WHERE p.feed = k.feed AND p.column_name = k.column_name)
            GROUP BY feed),
extra AS (SELECT feed, list_sort(list(column_name)) AS names FROM present p
          WHERE NOT EXISTS (SELECT 1 FROM contract k
                            WHERE p.feed = k.feed AND p.column_name = k.column_name)
          GROUP BY feed)
SELECT f.feed, coalesce(m.names, []::VARCHAR[]) AS missing,
       coalesce(e.names, []::VARCHAR[]) AS extra, len(coalesce(m.names, []::VARCHAR[])) = 0 AS ok
FROM feeds f LEFT JOIN missing m ON m.feed = f.feed LEFT JOIN extra e ON e.feed = f.feed
"""

KEY_FORMAT_ANOMALIES_SQL = (
    "WITH k AS ("
    + " UNION ALL ".join(
        f"SELECT '{f}' AS feed, codsap, count(*) AS rows FROM {f}_feed "
        "WHERE codsap IS NOT NULL AND codsap <> '' GROUP BY codsap"
        for f in ("erp", "catalog", "web"))
    + "), c AS (SELECT feed, codsap, rows, regexp_replace(codsap, "
    f"'^{_RE2_WHITE_SPACE}+|{_RE2_WHITE_SPACE}+$', '', 'g') AS trimmed FROM k), "
    "d AS (SELECT feed, codsap, rows, CASE WHEN regexp_replace(trimmed, '^0+', '') = '' "
    "AND trimmed <> '' THEN '0' ELSE regexp_replace(trimmed, '^0+', '') END AS canonical FROM c) "
    "SELECT feed, codsap, canonical, rows, EXISTS (SELECT 1 FROM master_products m "
    "WHERE m.codsap = d.canonical) AS in_master FROM d WHERE canonical <> codsap"
)


def _long_cells_sql(feed: str) -> str:
    t = f"{feed}_feed"
    return (f"{feed}_s AS (SELECT feed_date, codsap AS __k, "
            f"struct_pack(v := COLUMNS(* EXCLUDE (loaded_at, feed_date))) FROM {t}), "
            f"{feed}_c AS (UNPIVOT {feed}_s ON COLUMNS(* EXCLUDE (feed_date, __k)) "
            "INTO NAME column_name VALUE cell)")


WIDTH_HINT_VIOLATIONS_SQL = (
    "WITH h AS (SELECT DISTINCT feed, column_name, maxlength FROM feed_columns "
    "WHERE maxlength IS NOT NULL), " + _long_cells_sql("catalog") + ", " + _long_cells_sql("web")
    + " " + " UNION ALL ".join(
        f"SELECT '{f}' AS feed, feed_date, __k AS codsap, c.column_name, "
        "max(length(cell.v)) AS max_length, count(*) AS rows "
        f"FROM {f}_c c JOIN h ON h.feed = '{f}' AND h.column_name = c.column_name "
        "WHERE length(cell.v) > h.maxlength GROUP BY feed_date, __k, c.column_name"
        for f in ("catalog", "web"))
)

# Latest row per code: greatest (feed_date, read columns in contract order with
# NULL as ''), compared as binary strings; the feed tables hold their read
# columns first, in contract order, then their raw extra columns.
NAME_CONFLICTS_SQL = """
WITH en AS (SELECT feed_date, coalesce(COLUMNS(* EXCLUDE (codcentro, fecultmodificacion,
                                                         feed_date, loaded_at)), '')
            FROM erp_feed),
e AS (SELECT codsap, arg_max(struct_pack(n := desproductosap, d := feed_date),
                             struct_pack(d := feed_date,
                                         r := struct_pack(*COLUMNS(* EXCLUDE (feed_date))))) AS b
      FROM en GROUP BY codsap),
wn AS (SELECT feed_date, coalesce(COLUMNS(* EXCLUDE (destitulopaso001, destitulopaso002,
                                                    destitulopaso003, destitulopaso004,
                                                    despaso001, despaso002, despaso003,
                                                    despaso004, feed_date, loaded_at)), '')
       FROM web_feed),
w AS (SELECT codsap, arg_max(struct_pack(n := desnombreproductowebredes, d := feed_date),
                             struct_pack(d := feed_date,
                                         r := struct_pack(*COLUMNS(* EXCLUDE (feed_date))))) AS b
      FROM wn GROUP BY codsap)
SELECT e.codsap, e.b.n AS erp_name, e.b.d AS erp_date, w.b.n AS web_name, w.b.d AS web_date
FROM e JOIN w ON e.codsap = w.codsap
WHERE e.b.n NOT IN ('', 'NA') AND w.b.n NOT IN ('', 'NA') AND e.b.n <> w.b.n
"""


def _quarantine_sql(feed: str) -> str:
    t = f"{feed}_feed"
    return (
        f"{feed}_r AS (SELECT row_number() OVER () AS __rid, * FROM {t}), "
        f"{feed}_s AS (SELECT __rid, struct_pack(v := COLUMNS(* EXCLUDE (__rid, loaded_at))) "
        f"FROM {feed}_r), "
        f"{feed}_c AS (UNPIVOT {feed}_s ON COLUMNS(* EXCLUDE (__rid)) "
        "INTO NAME column_name VALUE cell), "
        f"{feed}_w AS (SELECT DISTINCT __rid FROM {feed}_c c JOIN h ON h.feed = '{feed}' "
        "AND h.column_name = c.column_name WHERE length(cell.v) > h.maxlength), "
        f"{feed}_q AS (SELECT feed_date, codsap, 'blank_key' AS reason FROM {feed}_r "
        f"WHERE regexp_full_match(coalesce(codsap, ''), '{_RE2_WHITE_SPACE}*') "
        f"UNION ALL SELECT feed_date, codsap, 'over_width' FROM {feed}_r "
        f"WHERE __rid IN (SELECT __rid FROM {feed}_w))"
    )


FEED_VALIDATION_QUARANTINE_SQL = (
    "WITH h AS (SELECT DISTINCT feed, column_name, maxlength FROM feed_columns "
    "WHERE maxlength IS NOT NULL), "
    + ", ".join(_quarantine_sql(f) for f in ("erp", "catalog", "web")) + " "
    + " UNION ALL ".join(
        f"SELECT '{f}' AS feed, feed_date, codsap, reason, count(*) AS rows FROM {f}_q "
        "GROUP BY feed_date, codsap, reason" for f in ("erp", "catalog", "web"))
)

