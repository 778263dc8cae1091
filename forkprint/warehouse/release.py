"""Incrementally merge a yearly bulk release into the production fact table, avoiding a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from forkprint.operators.dealing import lookup_by_key
from forkprint.operators.reshape import year_columns, unpivot_years
from forkprint.runtime import materialize
from forkprint.warehouse import store
from forkprint.warehouse.facts import LINE_KEY, production_fact
from forkprint.warehouse.store import Warehouse


def merge_release(release: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert a wide-format ``release`` and return the changed keys with ``previous_1000t`` and ``action``.

    Only partitions with changes are rewritten. The merge is idempotent: repeating it writes nothing.
    """
    fact_table = warehouse.yearly(store.PRODUCTION)
    fact_table.recover()
    unpivoted_df = unpivot_years(release, ["line_id", "area", "item", "element"])
    existing_df = warehouse.read(store.PRODUCTION).filter(
        col("year").isin(*year_columns(release).values())
    )
    changes = materialize(
        production_fact(unpivoted_df, warehouse.read(store.COUNTRIES))
        .join(
            existing_df.select(
                *LINE_KEY, col("quantite_1000t").alias("previous_1000t")
            ),
            list(LINE_KEY),
            "left",
        )
        .filter(~col("quantite_1000t").eqNullSafe(col("previous_1000t")))
    )
    fact_table.merge(changes, LINE_KEY)
    action = when(isnull("previous_1000t"), "inserted").otherwise("updated")
    return changes.select(*LINE_KEY, "previous_1000t", action.alias("action"))


def annotate_merge_changes(production: DataFrame, changes: DataFrame) -> DataFrame:
    """Annotate each row of the merged fact table with its previous quantity and merge action."""
    is_unchanged = isnull("action")
    return lookup_by_key(production, changes, LINE_KEY, ("area", "year")).select(
        *LINE_KEY,
        "quantite_1000t",
        when(is_unchanged, col("quantite_1000t"))
        .otherwise(col("previous_1000t"))
        .alias("previous_1000t"),
        coalesce("action", lit("unchanged")).alias("action"),
    )
