"""A feed of agreement changes: a row for each country pair whose agreement begins or ends.

The feed is for users who act on changes and don't want to compare yearly panels.  Treaty
rows arrive as a stream, in any order, and several rows of a pair and year may disagree.  A
year is therefore judged when it is closed, which is when rows of a later year have
arrived and the time for late rows is over.  Until then its flags wait in the state of the
pair, beside the last closed year.

The state of a pair is a few numbers, whatever the number of its rows, and there are only
as many states as country pairs.  :func:`tradepanel.plans.agreements.agreement_changes` gives
the same rows from a finished panel.
"""

from __future__ import annotations

import sys
from calendar import timegm

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from tradepanel.functions.codes import COUNTRY_ALIASES
from tradepanel.plans.agreements import agreement_panel
from tradepanel.sources.partitioned import read_partitioned
from tradepanel.sources.storage import fresh_dir
from tradepanel.sources.tables import read_table
from tradepanel.streaming.panels import DYAD_SCHEMA, table_stream
from tradepanel.streaming.sinks import append_batch

CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("country1", T.StringType()),
        T.StructField("country2", T.StringType()),
        T.StructField("rta", T.IntegerType()),
        T.StructField("previous_year", T.IntegerType()),
    ]
)
CHANGES_KEYS = ("year",)
# The last closed year of a pair and its flag, and the flags of the open years.
STATE_SCHEMA = "year int, rta int, open_years array<int>, open_flags array<int>"

# The function below runs in Python workers and travels with the tasks by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def end_of(year: int) -> int:
    """The event time of a year's rows: the start of its last day, in milliseconds."""
    return timegm((year, 12, 31, 0, 0, 0)) * 1000


def close_years(pair, batches, state):
    """Add the rows of a pair to its open years, close those that the watermark has passed, and yield the changes."""
    import pandas as pd

    year, rta, years, flags = state.get if state.exists else (None, None, [], [])
    waiting = dict(zip(years, flags))
    for batch in batches:
        for at, flag in zip(batch["year"].tolist(), batch["rta"].tolist()):
            waiting[at] = max(flag, waiting.get(at, flag))
    watermark, changes = state.getCurrentWatermarkMs(), []
    for at in sorted(waiting):
        if end_of(at) > watermark:
            break
        flag = waiting.pop(at)
        if rta is not None and flag != rta:
            changes.append((at, *pair, flag, year))
        year, rta = at, flag
    state.update((year, rta, list(waiting), list(waiting.values())))
    if waiting:
        state.setTimeoutTimestamp(end_of(min(waiting)))
    if changes:
        yield pd.DataFrame(changes, columns=["year", "country1", "country2", "rta", "previous_year"])


def agreement_changes_stream(
    spark: SparkSession, dyads_stream: DataFrame, countries: DataFrame, root: str, checkpoint: str,
    late_years: int = 0, aliases=COUNTRY_ALIASES, available_now: bool = True,
):
    """Start the feed of agreement changes; returns the running ``StreamingQuery``.

    Changes are appended under ``root``, one folder per year of the change.  A year is
    closed when rows more than ``late_years`` younger have arrived; rows of closed years
    are ignored, and the youngest years stay open until the stream goes on.
    """
    panel = agreement_panel(dyads_stream, countries, aliases)
    rows = panel.select(
        F.least("country1", "country2").alias("country1"), F.greatest("country1", "country2").alias("country2"), "year", "rta",
        F.make_timestamp("year", F.lit(12), F.lit(31), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")).alias("at"),
    )
    # A day more than the years, so that rows of the youngest year are never late.
    changes = (
        rows.withWatermark("at", f"{366 * late_years + 1} days")
        .groupBy("country1", "country2")
        .applyInPandasWithState(close_years, CHANGES_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, root, CHANGES_KEYS, batch_id)

    writer = changes.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_agreement_changes(spark: SparkSession, root: str) -> DataFrame:
    """The changes that the feed has published so far."""
    return read_partitioned(spark, root, CHANGES_SCHEMA, CHANGES_KEYS)


def agreement_changes_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the feed over the dyads table until caught up; read what it published."""
    root = fresh_dir(spark, "agreement_changes")
    dyads = table_stream(spark, tables_dir, "treaty_dyads", DYAD_SCHEMA)
    agreement_changes_stream(spark, dyads, read_table(spark, tables_dir, "country_names"), root, f"{root}-checkpoint").awaitTermination()
    return read_agreement_changes(spark, root)
