"""What changed about a company from one extract lot to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.operators.cleaning import load_companies

STATE_FIELDS = {"name_changed": "legal_name", "nature_changed": "legal_nature_code", "capital_changed": "share_capital"}


def lot_changes(extracts: DataFrame) -> DataFrame:
    """Companies whose cleaned records differ between consecutive lots that hold them.

    ``extracts`` has raw company rows with their ``lot``. A company's state in
    a lot is its set of distinct names, natures and capitals; rows are reduced
    to one state per lot before lots are compared, so a much repeated id costs
    the window no more than any other.
    """
    rows = load_companies(extracts, keep_lot=True).filter(F.col("lot").isNotNull())
    state = F.sort_array(F.collect_set(F.struct(*STATE_FIELDS.values())))
    states = rows.groupBy("company_id", "lot").agg(state.alias("after"))
    earlier = Window.partitionBy("company_id").orderBy("lot")
    steps = states.withColumns({"previous_lot": F.lag("lot").over(earlier), "before": F.lag("after").over(earlier)})

    def differs(field: str) -> F.Column:
        values = lambda side: F.sort_array(F.array_distinct(F.col(side)[field]))
        return ~values("before").eqNullSafe(values("after"))

    changed = steps.filter(F.col("previous_lot").isNotNull() & (F.col("before") != F.col("after")))
    flags = [differs(field).alias(name) for name, field in STATE_FIELDS.items()]
    return changed.select("company_id", "previous_lot", "lot", *flags, "before", "after")
