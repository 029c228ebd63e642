"""Change history for the company dimension, whose upsert overwrites previous values (SCD Type 1)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from barlake.operators.skew import HOT_KEY_ROWS
from barlake.operators.slices import RunningAggregate, with_running_aggregates
from barlake.schemas import COMPANY_ATTRIBUTES


def build_change_log(
    companies: DataFrame, updates: DataFrame, slice_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return one row per update and changed attribute, with the old and new values.

    Duplicate updates are counted once. A ticker with more than `slice_rows` updates is split across tasks.
    """
    # Structs sort by update_id first, so the max over preceding rows is the latest prior state.
    # Existing dimension rows have a null ID and sort first.
    state = struct("update_id", *COMPANY_ATTRIBUTES).alias("state")
    states = updates.unionByName(companies, allowMissingColumns=True).select(
        "ticker", "update_id", state
    )
    transitions = with_running_aggregates(
        states,
        {"previous": RunningAggregate(F.max, "state")},
        key=["ticker"],
        order=["update_id"],
        include_current=False,
        slice_rows=slice_rows,
    ).filter("update_id IS NOT NULL")

    stack_args = ", ".join(
        f"'{name}', previous.{name}, state.{name}" for name in COMPANY_ATTRIBUTES
    )
    unpivot_expr = f"stack({len(COMPANY_ATTRIBUTES)}, {stack_args}) AS (attribute, old_value, new_value)"
    return transitions.selectExpr("update_id", "ticker", unpivot_expr).filter(
        "old_value IS DISTINCT FROM new_value"
    )
