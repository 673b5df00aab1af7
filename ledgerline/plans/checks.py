"""Stored member values that a database with the declared schema would refuse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import FIELD_WIDTH, SATELLITES


def schema_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each value that is too long and for each satellite row without a member.

    ``tables`` holds the six member tables by name. Lengths count Unicode characters
    without trailing spaces, which a database cuts off silently. Every table is read once;
    its columns are compared with their widths row by row, and only violations leave the row.
    """
    members = tables["users"].select("user_id", F.lit(True).alias("is_member"))

    def check(name: str) -> DataFrame:
        rows = tables[name]
        found = []
        for column in rows.columns:
            if column in FIELD_WIDTH:
                length = F.length(F.rtrim(column)).cast("bigint")
                too_long = F.struct(F.lit(column).alias("column_name"), F.lit("too_long").alias("reason"), length.alias("length"))
                found.append(F.when(length > FIELD_WIDTH[column], too_long))
        if name in SATELLITES:
            rows = rows.join(members, "user_id", "left")
            lost = F.struct(F.lit("user_id").alias("column_name"), F.lit("no_member").alias("reason"), F.lit(None).cast("bigint").alias("length"))
            found.append(F.when(F.col("is_member").isNull(), lost))
        violations = rows.select("user_id", F.explode(F.array_compact(F.array(*found))).alias("v"))
        return violations.select(F.lit(name).alias("source_table"), "user_id", "v.*")

    return reduce(DataFrame.unionByName, map(check, ["users", *SATELLITES]))
