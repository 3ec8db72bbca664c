"""The three product feeds: how each derives its computed columns.

The column contract says which columns a feed derives; this module says how.
`erp` derives the composite label and the product name, `catalog` the size
text and `web` the product name and the five video ids.
"""

from __future__ import annotations

from collections.abc import Callable

from goldrecord.functions.text import composite_label_sql, size_text_sql, video_id_sql

# Tables holding each feed's rows, one row per line of a dated file.
FEED_TABLES = {"erp": "erp_feed", "catalog": "catalog_feed", "web": "web_feed"}
MASTER_TABLE = "master_products"
CONTRACT_TABLE = "feed_columns"
WAREHOUSE_TABLES = {"erp": "erp_warehouse"}

# Columns every feed table carries besides its file's columns.
DATE_COLUMN = "feed_date"
LOADED_COLUMN = "loaded_at"

# Each derivation writes SQL text from a function giving the SQL reference of
# a (NULL-filled) read column, so it works on plain columns and struct fields.
Ref = Callable[[str], str]

DERIVATIONS: dict[str, dict[str, Callable[[Ref], str]]] = {
    "erp": {
        "id": lambda r: composite_label_sql(r("desgrupoarticulo"), r("codsap"), r("desproductosap")),
        "desnombreproducto": lambda r: r("desproductosap"),
    },
    "catalog": {
        "tallaprevia": lambda r: size_text_sql(r("destallamedidacatalogo")),
    },
    "web": {
        "desnombreproducto": lambda r: r("desnombreproductowebredes"),
        **{f"deslinkvideoId{i:03d}": (lambda r, i=i: video_id_sql(r(f"deslinkvideo{i:03d}")))
           for i in range(1, 6)},
    },
}


def plain(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def derivation(feed: str, column: str, ref: Ref = plain) -> str:
    """SQL text computing a derived column of a feed."""
    try:
        build = DERIVATIONS[feed][column]
    except KeyError:
        raise ValueError(f"feed {feed!r} declares derived column {column!r} "
                         "but no derivation is defined for it") from None
    return build(ref)
