"""Start streaming queries that merge each micro-batch into stored tables.

With ``until_drained``, a query stops after processing all available data, which suits scheduled runs. Otherwise it
runs indefinitely.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

AQE_SETTING = "spark.sql.adaptive.enabled"


def merge_each_batch(
    stream_df: DataFrame,
    merge: Callable[[DataFrame], object],
    checkpoint: str,
    until_drained: bool,
    cache: bool = True,
) -> StreamingQuery:
    """Call ``merge`` on each micro-batch's new or updated rows. Disable ``cache`` if it reads them only once.

    Spark disables AQE for stateful streams and then ignores the ``rebalance_for_write`` hint, so every task writes a
    file to every partition. Each micro-batch is already planned when ``merge`` runs, so the caller's AQE setting is
    restored for the duration of the merge.
    """
    caller_aqe = stream_df.sparkSession.conf.get(AQE_SETTING)

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        conf = batch_df.sparkSession.conf
        stream_aqe = conf.get(AQE_SETTING)
        conf.set(AQE_SETTING, caller_aqe)
        try:
            merge(batch_df.persist() if cache else batch_df)
        finally:
            conf.set(AQE_SETTING, stream_aqe)
            batch_df.unpersist()

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if until_drained else writer).start()
