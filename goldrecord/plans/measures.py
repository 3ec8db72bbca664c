"""Product measures as numbers in common units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrecord.functions.text import strip_white_space
from goldrecord.plans.common import Tables

# Digits with at most one decimal point or comma, which never part thousands.
NUMBER = r"^[0-9]+([.,][0-9]+)?\z"
# Units as (multiplied by, divided by) to reach centimetres, grams and cubic centimetres.
LENGTHS = {"CM": (1, 1), "MM": (1, 10)}
WEIGHTS = {"G": (1, 1), "KG": (1000, 1)}
VOLUMES = {"CCM": (1, 1), "CM3": (1, 1), "L": (1000, 1)}
# Result column: (value column, unit column, known units).
MEASURES = {
    "length_cm": ("largo", "unidadlongitud", LENGTHS),
    "width_cm": ("ancho", "unidadlongitud", LENGTHS),
    "height_cm": ("alto", "unidadlongitud", LENGTHS),
    "weight_g": ("pesobruto", "unidadpeso", WEIGHTS),
    "volume_cm3": ("volumen", "unidadvolumen", VOLUMES),
}


def measure(value: str, unit: str, units: dict[str, tuple[int, int]]) -> Column:
    """A text measure as a number; NULL if it is no plain number or its unit is missing or unknown."""
    text = strip_white_space(value)
    number = F.when(text.rlike(NUMBER), F.translate(text, ",", ".").cast("double"))
    name = F.upper(strip_white_space(unit))
    out = F.lit(None).cast("double")
    for known, (times, by) in units.items():
        out = F.when(name == known, number * times / by).otherwise(out)
    return out


def product_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Every master document with its dimensions, weight and volume in cm, g and cm3."""
    master = Tables(spark, folder).master()
    return master.select("_id", "codsap", *(measure(*m).alias(name) for name, m in MEASURES.items()))

