"""Made-up texts for the tests, and the plain definitions that results are held against."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}

#: Columns whose names operators also use inside or add.
CLASHING = "size int, score string, row int, seed int, id int, shard int, slot int, class_key string, kept int, start int"


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(ASCII_LOWER))


def prose(n: int, seed: int) -> list[str]:
    """Made-up words of letters."""
    rng = random.Random(seed)
    return ["".join(chr(ord("a") + int(d)) for d in str(rng.randrange(4000))) for _ in range(n)]


def odd_texts() -> list[tuple[int, str | None]]:
    """Null, empty, blank, sign-only, one-word, very long, repeated and nearly repeated texts."""
    base = prose(200, 1)
    near = [*base[:100], "changed", *base[101:]]
    return [(1, None), (2, ""), (3, " \n\t "), (4, "!!! ***"), (5, "word"), (6, "Word!"), (7, " ".join(prose(60_000, 2))),
            (8, " ".join(base)), (9, " ".join(base)), (10, " ".join(near)), (11, "é ñ ß Ω 漢字 '' don't"),
            (12, " ".join(prose(300, 3))), (13, " ".join(prose(80, 4) + base[:90]))]


def frame(spark, rows, schema: str = "doc_id long, text string"):
    """The rows with clashing columns beside them."""
    names = [c.split() for c in CLASHING.split(", ")]
    df = spark.createDataFrame(rows, schema)
    return df.selectExpr("*", *(f"cast(null as {t}) as `{n}`" for n, t in names))
