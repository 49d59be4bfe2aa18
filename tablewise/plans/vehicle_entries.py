"""Checked ratings from newly typed rating sheets.

Sheets may be typed more than once, and with slips in their consumption figures. The
entries arrive as a stream, so a later run reads only what was typed since the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.plans.vehicles import COLUMNS, MISTYPED
from tablewise.session import new_run_dir
from tablewise.sources import ENTRY_SCHEMA, table_stream
from tablewise.streaming.runner import RunDirs, run_append, run_update

#: What all entries of one sheet share; the three consumption figures may differ by a slip.
SHEET = [c for c in COLUMNS if c not in ("fuel_con_city", "fuel_con_hwy", "fuel_con_comb")]


def mistyped() -> Column:
    """True for an entry whose consumption figures contradict each other."""
    return F.coalesce(F.expr(MISTYPED), F.lit(False))


def sheets(entries: DataFrame) -> DataFrame:
    """Each sheet once: how many ``entries`` it has, and its ``first`` entry without a slip (NULL if none)."""
    good = F.when(~mistyped(), F.struct("entry_id", *COLUMNS))
    return entries.groupBy(*SHEET).agg(F.count(F.lit(1)).alias("entries"), F.min(good).alias("first"))


def load_entries(spark: SparkSession, tables_dir: str, root: str,
                 files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Brings the tables under ``root`` up to date: the checked ratings, and the entries held back.

    ``root/ratings`` gets the sheets that changed, ``root/quarantine`` every mistyped
    entry. An entry is held back until its sheet has one without a slip; from then on it
    counts among the entries of the checked sheet. Each run goes on where the last one with
    this ``root`` ended, so no entry counts twice.
    """
    def entries() -> DataFrame:
        return table_stream(spark, tables_dir, "vehicle_entries", ENTRY_SCHEMA, files_per_batch)
    doubtful = run_append(entries().where(mistyped()), RunDirs.under(f"{root}/quarantine"))
    known = run_update(sheets(entries()), RunDirs.under(f"{root}/ratings"), SHEET)
    checked = known.where(F.col("first").isNotNull())
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"c.{c}")) for c in SHEET]
    held_back = doubtful.alias("d").join(checked.select(*SHEET).alias("c"), same, "left_anti")
    return checked.select("first.*", "entries"), held_back


def vehicles_entry_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every typed rating sheet once, from its first entry without a slip; the others are held back."""
    return load_entries(spark, tables_dir, root or new_run_dir(spark, "vehicles_entry_load"))[0]


ENTRY_LOAD_SQL = f"""
WITH e AS (SELECT *, coalesce({MISTYPED}, false) AS doubtful FROM vehicle_entries),
n AS (SELECT *, count(*) OVER (PARTITION BY {', '.join(SHEET)}) AS entries FROM e)
SELECT entry_id, {', '.join(COLUMNS)}, entries FROM n WHERE NOT doubtful
QUALIFY row_number() OVER (PARTITION BY {', '.join(SHEET)} ORDER BY entry_id) = 1
"""
