"""CO2 footprints of users' saved menus."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    map_from_arrays,
    max_by,
    posexplode_outer,
    reverse,
    struct,
    try_element_at,
    when,
)

from forkprint.analytics.countries import WORLD, compute_daily_baselines
from forkprint.functions.numbers import (
    clamp,
    round_for_comparison,
    percent,
    percent_change,
    positive,
)
from forkprint.operators.ordering import place
from forkprint.operators.small_results import collect_if_small, rows_literal
from forkprint.runtime import materialize
from forkprint.vocabulary import ANIMAL_CATEGORIES, DAYS_PER_YEAR
from forkprint.warehouse.star import Star, is_animal

# Menu form options, mapped to servings per day and to multiples of a standard portion.
SERVINGS_PER_DAY = {
    "Jamais": 0.0,
    "1×/mois": 1 / 30,
    "1×/semaine": 1 / 7,
    "2-3×/semaine": 2.5 / 7,
    "1×/jour": 1.0,
    "2×/jour": 2.0,
}
PORTION_SIZES = {"Petite": 0.7, "Normale": 1.0, "Grande": 1.4}

DAYS_PER_WEEK = 7
MAX_INLINE_FOODS = 200


def _lookup_or_default(
    key: Column | str, mapping: Mapping[str, float], default: float
) -> Column:
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return coalesce(try_element_at(lookup_map, key), lit(default))


def _daily_co2(food: Column, servings: Column) -> Column:
    return (
        food["co2_per_kg"]
        * food["portion_g"]
        / 1000
        * _lookup_or_default("portion_size", PORTION_SIZES, 1.0)
        * servings
    )


def explode_menu_entries(
    menus: DataFrame, foods: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per menu and known food, with ``servings`` and ``co2_daily`` from the food's last entry.

    ``keys`` identify a menu and are kept in the output. The same aggregation deduplicates
    menus, and a menu with no known food keeps one row with nulls.
    """
    servings = _lookup_or_default("entry.frequency", SERVINGS_PER_DAY, 0.0)
    co2 = _daily_co2(struct("co2_per_kg", "portion_g"), servings)
    return (
        menus.select(
            *keys, "portion_size", posexplode_outer("foods").alias("position", "entry")
        )
        .join(foods, col("entry.food") == col("food"), "left")
        .groupBy(*keys, "food", "category")
        .agg(
            max_by(servings, "position").alias("servings"),
            max_by(co2, "position").alias("co2_daily"),
        )
    )


def compute_menu_footprints(
    menus: DataFrame,
    foods: DataFrame,
    extra_cols: Sequence[str] = (),
    max_inline_foods: int = MAX_INLINE_FOODS,
) -> DataFrame:
    """Compute each menu's daily, weekly and yearly CO2 and animal share, passing ``extra_cols`` through.

    A small foods table is inlined in the query plan as a map literal, so each menu is summed within
    its row and only the totals are shuffled. A larger table is joined.
    """
    keys = ["menu_id", *extra_cols]
    daily_co2 = coalesce("co2_daily", lit(0.0))
    if food_rows := collect_if_small(foods, max_inline_foods):
        food_map = map_from_arrays(
            lit([row.food for row in food_rows]), rows_literal(food_rows, foods.schema)
        )
        totals = menus.select(
            *keys, inline(array(_aggregate_menu_co2(food_map)))
        ).distinct()
    else:
        animal_co2 = F.sum(when(is_animal(), col("co2_daily"))).alias("co2_animal")
        totals = (
            explode_menu_entries(menus, foods, keys)
            .groupBy(*keys)
            .agg(F.sum("co2_daily").alias("co2_daily"), animal_co2)
        )
    return totals.select(
        *keys,
        daily_co2.alias("co2_daily"),
        (daily_co2 * DAYS_PER_WEEK).alias("co2_weekly"),
        (daily_co2 * DAYS_PER_YEAR).alias("co2_yearly"),
        clamp(percent("co2_animal", positive(daily_co2)), 0, 100).alias("pct_animal"),
    )


def _aggregate_menu_co2(foods_by_name: Column) -> Column:
    """Sum a menu's ``co2_daily`` and ``co2_animal`` into a struct, using only the last entry for each food."""

    def build_totals(daily_co2: Column, animal_co2: Column) -> Column:
        return struct(daily_co2.alias("co2_daily"), animal_co2.alias("co2_animal"))

    def add_entry(acc: Column, entry: Column) -> Column:
        food = try_element_at(foods_by_name, entry["food"])
        co2 = coalesce(
            _daily_co2(
                food, _lookup_or_default(entry["frequency"], SERVINGS_PER_DAY, 0.0)
            ),
            lit(0.0),
        )
        animal_co2 = when(food["category"].isin(*ANIMAL_CATEGORIES), co2).otherwise(0.0)
        return build_totals(acc["co2_daily"] + co2, acc["co2_animal"] + animal_co2)

    reversed_foods = reverse("foods.food")
    size = F.size("foods")
    last_entries = F.filter(
        "foods",
        lambda entry, i: array_position(reversed_foods, entry["food"]) == size - i,
    )
    return aggregate(
        coalesce(last_entries, array()), build_totals(lit(0.0), lit(0.0)), add_entry
    )


def compare_to_baselines(menus: DataFrame, foods: DataFrame, star: Star) -> DataFrame:
    """Express each menu's daily CO2 as a percentage of the selected country, region or world per capita baseline."""
    scope = col("scope")
    compare_name = col("compare_name")
    baselines = compute_daily_baselines(star).join(
        star.countries.select("area", "iso3"),
        (scope == "country") & (col("scope_name") == col("iso3")),
        "left",
    )
    named_baselines = materialize(
        baselines.withColumn("compare_name", coalesce("area", "scope_name"))
    )
    is_country_or_region = col("compare_scope").isin("country", "region")
    scoped_menus = menus.withColumns(
        {
            "scope": when(is_country_or_region, col("compare_scope")).otherwise(
                "world"
            ),
            "compare_name": when(is_country_or_region, compare_name).otherwise(WORLD),
        }
    )
    return (
        compute_menu_footprints(scoped_menus, foods, ["scope", "compare_name"])
        .join(named_baselines, ["scope", "compare_name"], "left")
        .select(
            "menu_id", "co2_daily", "scope", "scope_name", "ref_year", "co2_person_day"
        )
        .withColumn("pct_of_baseline", percent("co2_daily", positive("co2_person_day")))
    )


def compare_menus_by_food(menus: DataFrame, foods: DataFrame) -> DataFrame:
    """Compare weekly CO2 per food between each user's latest current menu and latest reference menu."""

    def get_latest_menu(kind: str) -> Column:
        sort_key = when(col("menu_kind") == kind, struct("saved_at", "menu_id"))
        return max_by(struct("menu_kind", "portion_size", "foods"), sort_key).alias(
            kind
        )

    def sum_weekly_co2(kind: str) -> Column:
        return coalesce(
            F.sum(when(col("menu_kind") == kind, col("co2_daily"))) * DAYS_PER_WEEK,
            lit(0.0),
        )

    latest_menus = (
        menus.groupBy("user_id")
        .agg(get_latest_menu("reference"), get_latest_menu("current"))
        .dropna()
        .select("user_id", inline(array("reference", "current")))
    )
    window = Window.partitionBy("user_id")
    delta_pct = percent_change(
        F.sum("after_weekly").over(window),
        positive(F.sum("before_weekly").over(window)),
    )
    return (
        explode_menu_entries(latest_menus, foods, ["user_id", "menu_kind"])
        .groupBy("user_id", "food")
        .agg(
            sum_weekly_co2("reference").alias("before_weekly"),
            sum_weekly_co2("current").alias("after_weekly"),
        )
        .withColumn(
            "user_delta_pct", coalesce(round_for_comparison(delta_pct), lit(0.0))
        )
        .filter(greatest("before_weekly", "after_weekly") > 0)
    )


def rank_foods(menus: DataFrame, foods: DataFrame) -> DataFrame:
    """Rank foods by CO2 per kilogram, with each food's menu count and total weekly CO2."""
    food_totals = (
        explode_menu_entries(menus, foods, ["menu_id"])
        .groupBy("food")
        .agg(
            count_if(col("servings") > 0).alias("n_menus"),
            F.sum(col("co2_daily") * DAYS_PER_WEEK).alias("co2_weekly"),
        )
    )
    ranked = foods.select(
        "food",
        "category",
        "co2_per_kg",
        place(desc("co2_per_kg"), "food").alias("factor_rank"),
    )
    return ranked.join(food_totals, "food", "left").fillna(0, ["n_menus", "co2_weekly"])
