"""Scalar derivations and the two name rules on hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from goldrecord.functions import sql
from goldrecord.functions.rules import fill_if_blank, override_unless_blank
from goldrecord.functions.text import (
    composite_label,
    composite_label_sql,
    normalise_name,
    size_text,
    size_text_sql,
    strip_white_space,
    video_id,
    video_id_sql,
)

A = "abcDEF123_-"
B = "ZZZZZZZZZZZ"

VIDEO_CASES = [
    (f"https://www.youtube.com/watch?v={A}", A),
    (f"http://youtu.be/{A}?t=5", A),
    (f"https://youtube.com/embed/{A}", A),
    (f"https://m.youtube.com/watch?v={A}&feature=share", A),
    (f"https://www.youtube.com/watch?v={A}&list={B}", B),
    ("https://youtu.be/abc def ghi", "abc def ghi"),
    (f"https://youtube.com.example/{A}", A),
    (f"https://youtu.be/{A}#t=5", f"https://youtu.be/{A}#t=5"),
    (f"https://youtu.be/{A} ", f"https://youtu.be/{A} "),
    (f"https://youtu.be/{A}\n", f"https://youtu.be/{A}\n"),
    (f"ver https://youtu.be/{A}", f"ver https://youtu.be/{A}"),
    (f"youtu.be/{A}", f"youtu.be/{A}"),
    (f"HTTPS://youtu.be/{A}", f"HTTPS://youtu.be/{A}"),
    (f"https://youtu.be/{A}x", f"https://youtu.be/{A}x"),
    ("https://youtu.be/short", "https://youtu.be/short"),
    (f"https://video.example/{A}", f"https://video.example/{A}"),
    ("NA", "NA"),
    ("", ""),
    (None, ""),
]

SIZE_CASES = [
    ("Bolso. Medidas: 3 cm", "Medidas: 3 cm"),
    ("a Medidas 1 Medidas 2", "Medidas 1 Medidas 2"),
    ("medidas y Medidas 4", "Medidas 4"),
    ("Talla M", "Talla M"),
    ("", ""),
    ("Caja MEDIDAS 3", "Caja MEDIDAS 3"),
    (None, ""),
]


def _one(spark, values, fn, sql_fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(fn("v").alias("a"), F.expr(sql_fn("v")).alias("b")).collect()
    return [(r.a, r.b) for r in rows]


def test_video_id(spark):
    got = _one(spark, [v for v, _ in VIDEO_CASES], video_id, video_id_sql)
    assert got == [(want, want) for _, want in VIDEO_CASES]


def test_size_text(spark):
    got = _one(spark, [v for v, _ in SIZE_CASES], size_text, size_text_sql)
    assert got == [(want, want) for _, want in SIZE_CASES]


def test_composite_label(spark):
    df = spark.createDataFrame([("001", "Labial", "G1"), ("003", None, None)],
                               "code string, d string, g string")
    got = df.select(composite_label("g", "code", "d").alias("a"),
                    F.expr(composite_label_sql("g", "code", "d")).alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [("G1 - 001 - Labial",) * 2, (" - 003 - ",) * 2]


@pytest.mark.parametrize("old,new,fill,override", [
    ("Rojo", "Azul", "Rojo", "Azul"),
    ("Rojo", "", "Rojo", "Rojo"),
    ("Rojo", "NA", "Rojo", "Rojo"),
    ("", "Azul", "Azul", "Azul"),
    ("NA", "", "", "NA"),
    (" ", "Azul", " ", "Azul"),
    ("na", "Azul", "na", "Azul"),
    (None, "Azul", "Azul", "Azul"),
    ("Rojo", None, "Rojo", "Rojo"),
])
def test_name_rules(spark, old, new, fill, override):
    df = spark.createDataFrame([(old, new)], "old string, new string")
    r = df.select(fill_if_blank("old", "new").alias("f"),
                  override_unless_blank("old", "new").alias("o")).first()
    assert (r.f, r.o) == (fill, override)


def test_normalise_name_ignores_case_spacing_and_unicode_form(spark):
    # Made-up names: composed and decomposed accents, a no-break space, upper case.
    names = ["Crème  Solar", "CRÈME SOLAR", " crème solar ", "Creme Solar"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.x for r in df.select(normalise_name("n").alias("x")).collect()]
    assert got[:3] == ["crème solar"] * 3
    assert got[3] == "creme solar"


def test_strip_white_space_uses_unicode_white_space(spark):
    df = spark.createDataFrame([("  200　",), ("\t",)], "v string")
    assert [r.x for r in df.select(strip_white_space("v").alias("x")).collect()] == ["200", ""]


def test_sql_literals_escape_quotes_and_backslashes(spark):
    text = "it's a \\ test"
    assert spark.range(1).select(F.expr(sql.lit(text)).alias("x")).first().x == text
