"""Mass unit conversion and formatting. Balances are in kilotonnes, footprints in kilograms."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, format_number, lit, when

from forkprint.functions.numbers import as_column

KG_PER_TONNE = 10**3
KG_PER_KILOTONNE = 10**6
KG_PER_MEGATONNE = 10**9
KG_PER_GIGATONNE = 10**12


def kilotonnes_to_kg(mass: Column | str) -> Column:
    """Convert kilotonnes to kilograms."""
    return as_column(mass) * float(KG_PER_KILOTONNE)


def kg_to_megatonnes(mass: Column | str) -> Column:
    """Convert kilograms to megatonnes."""
    return as_column(mass) / float(KG_PER_MEGATONNE)


def format_mass(kilograms: Column | str) -> Column:
    """Format a mass in the largest unit that fits, such as ``50.00 Mt`` or ``1 t``, or as ``N/A`` if missing."""
    rounded_kg = as_column(kilograms).try_cast("decimal(25, 0)")
    abs_kg = F.abs(rounded_kg)

    def convert_to_unit(unit_kg: int, decimals: int) -> Column:
        return F.round(abs_kg * lit(1 / Decimal(unit_kg)), decimals)

    label = concat(format_number(convert_to_unit(KG_PER_TONNE, 0), 0), lit(" t"))
    for unit_kg, symbol in (
        (KG_PER_KILOTONNE, " kt"),
        (KG_PER_MEGATONNE, " Mt"),
        (KG_PER_GIGATONNE, " Gt"),
    ):
        label = when(
            abs_kg >= unit_kg,
            concat(convert_to_unit(unit_kg, 2).cast("string"), lit(symbol)),
        ).otherwise(label)
    sign = when(rounded_kg < 0, "-").otherwise("")
    return coalesce(concat(sign, label), lit("N/A"))
