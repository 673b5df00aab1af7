"""From landed export payloads to feed records, feed by feed.

An export run lands one or more payloads for each feed. A payload that can't be
decoded fails its feed for that run: none of the feed's records in the run are
used, because a merge of half an export could let older rows win over the lost
ones. The run's other feeds go on, and the next run of the feed starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import SCHEMAS
from ..sources.workbooks import NO_RECORDS, decode_payloads
from ..tables import cut_lineage


def read_landings(spark: SparkSession, folder: str, exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The usable records of the payloads in ``folder``, and how each feed's exports fared in each run.

    ``exports`` says what landed, one row for each payload: its file name in the folder
    (``payload``), the name under which its records are kept (``file``), and their
    ``feed``, ``package_id``, ``query_date``, ``run_seq`` and ``landed_at``. A listed
    payload that is not in the folder can't be decoded either. Payloads that are not
    listed are left alone.

    Returns ``feed_records`` rows, and ``(run_seq, feed, landed_at, error)`` with one row
    for each run and feed; ``error`` is NULL unless the feed failed.
    """
    payloads = decode_payloads(spark, folder).withColumnRenamed("file", "payload")
    decoded = cut_lineage(exports.join(payloads, "payload", "left"))
    problem = F.when(F.col("decoder").isNull(), "payload is missing").when(F.col("error") != NO_RECORDS, F.col("error"))
    outcomes = cut_lineage(
        decoded.groupBy("run_seq", "feed").agg(
            F.max("landed_at").alias("landed_at"),
            F.min(F.when(problem.isNotNull(), F.concat(F.lit("Error: "), "payload", F.lit(": "), problem))).alias("error"),
        )
    )
    usable = decoded.where(F.col("record").isNotNull()).withColumn("row_no", F.col("position"))
    failed = outcomes.where(F.col("error").isNotNull())
    return usable.join(failed, ["run_seq", "feed"], "left_anti").select(*SCHEMAS["feed_records"].names), outcomes
