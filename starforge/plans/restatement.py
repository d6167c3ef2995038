"""What late events would change in days that are published already."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.timestamps import fact_event_id
from starforge.operators.numbering import number_rows
from starforge.plans.publish import touched_days


def renumbered_facts(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """(event_date, event_timestamp, fact_event_id, new_fact_event_id) of published facts whose id would change.

    Staged events of a published day join its facts, and the day is numbered anew
    by instant. At equal instants published facts come first, in the order of their
    ids. Days without such events keep their ids. Nothing is written to the fact.
    """
    day = F.to_date("event_timestamp").alias("event_date")
    published = fact.select(day, "event_timestamp", F.lit(False).alias("late"), F.length("fact_event_id").alias("digits"), "fact_event_id")
    late = staged.select(day, "event_timestamp", F.lit(True).alias("late"), "log_file", "line_no").where(
        F.col("event_date").isin(touched_days(fact))
    )
    rows = published.unionByName(late, allowMissingColumns=True)
    order = ["event_timestamp", "late", "digits", "fact_event_id", "log_file", "line_no"]
    numbered = number_rows(rows, order_by=order, out_col="position", group_by=["event_date"])
    # One row per day.
    open_days = F.broadcast(numbered.where("late").select("event_date").distinct())
    new_id = fact_event_id(F.col("event_timestamp"), F.col("position"))
    changed = numbered.where("not late").join(open_days, "event_date", "left_semi").withColumn("new_fact_event_id", new_id)
    return changed.where("new_fact_event_id <> fact_event_id").select(
        "event_date", "event_timestamp", "fact_event_id", "new_fact_event_id"
    )
