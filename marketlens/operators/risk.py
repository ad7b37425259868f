"""Accounts whose sign-in looks like a guessed password.

The report asks, for each success, how many other accounts failed at the same
address within the last day. Attempts are never joined with each other. Time
is cut into periods as long as that window, so that the window of a success
lies in its own period and the one before. An account then counts from its first failure
of a period on, and until its last failure of the period before is too old: a few
points on the time line, whose running sum is the exact number of accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIRST, LAST = -(1 << 63), (1 << 63) - 1


def accounts_at_risk(outcomes: DataFrame, users: DataFrame, window_s: int = 86_400) -> DataFrame:
    """Successes of ``outcomes`` (see ``login_outcomes``) after failures of other accounts at the address.

    ``other_accounts`` counts the other emails that failed there before the
    success and at most ``window_s`` seconds earlier, ``failures`` their failures. A busy
    address is spread over its periods, as all sums are within one period.
    """
    at = outcomes.select(
        "event_id", "ts", "ip_address", "email", "outcome", F.unix_seconds("ts").alias("at_s"), F.col("event_id").alias("at_id")
    ).withColumn("period", F.floor(F.col("at_s") / window_s))
    failed = at.filter("outcome = 'failed'")
    start_s = F.col("period") * window_s

    def point(at_s, at_id, accounts: int, failures: int) -> F.Column:
        return F.struct(
            at_s.cast("bigint").alias("at_s"), F.lit(at_id).alias("at_id") if isinstance(at_id, int) else at_id.alias("at_id"),
            F.lit(accounts).alias("accounts"), F.lit(failures).alias("failures"),
        )

    # one row for the failure's own period and one for the next
    both = failed.select(
        "ip_address", "email",
        F.explode(F.array(
            F.struct("period", F.struct("at_s", "at_id").alias("own"), F.lit(None).cast("bigint").alias("before_s")),
            F.struct((F.col("period") + 1).alias("period"), F.lit(None).cast("struct<at_s:bigint,at_id:bigint>").alias("own"), F.col("at_s").alias("before_s")),
        )).alias("row"),
    ).select("ip_address", "email", "row.*")
    own, until_s = F.col("first"), F.col("last_before_s") + window_s
    accounts = both.groupBy("ip_address", "email", "period").agg(
        F.min("own").alias("first"), F.max("before_s").alias("last_before_s")
    ).select(
        "ip_address", "email", "period",
        F.explode(F.array_compact(F.array(
            F.when(until_s.isNotNull(), point(start_s, FIRST, 1, 0)),
            F.when(until_s.isNotNull() & (own.isNull() | (own["at_s"] > until_s)), point(until_s, LAST, -1, 0)),
            F.when(own.isNotNull() & (until_s.isNull() | (own["at_s"] > until_s)), point(own["at_s"], own["at_id"], 1, 0)),
        ))).alias("point"),
    )
    failures = both.select(
        "ip_address", "email", "period",
        F.explode(F.when(F.col("own").isNotNull(), F.array(point(F.col("own.at_s"), F.col("own.at_id"), 0, 1))).otherwise(
            F.array(point(start_s, FIRST, 0, 1), point(F.col("before_s") + window_s, LAST, 0, -1))
        )).alias("point"),
    )
    points = accounts.unionByName(failures).select("ip_address", "email", "period", "point.*")
    successes = at.filter("outcome = 'success'").drop("outcome")
    line = successes.unionByName(points, allowMissingColumns=True)

    def so_far(column: str, *key: str) -> F.Column:
        before = Window.partitionBy(*key).orderBy("at_s", "at_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.coalesce(F.sum(column).over(before), F.lit(0))

    counted = line.repartition("ip_address", "period").withColumns({
        "all_accounts": so_far("accounts", "ip_address", "period"), "all_failures": so_far("failures", "ip_address", "period"),
        "own_accounts": so_far("accounts", "ip_address", "email", "period"), "own_failures": so_far("failures", "ip_address", "email", "period"),
    }).filter(F.col("event_id").isNotNull()).select(
        "event_id", "ts", "ip_address", "email",
        (F.col("all_accounts") - F.col("own_accounts")).alias("other_accounts"),
        (F.col("all_failures") - F.col("own_failures")).alias("failures"),
    ).filter("other_accounts > 0")
    owners = users.groupBy(F.lower("email").alias("email")).agg(F.min("id").alias("user_id"))
    return counted.join(owners, "email", "left").select(
        "event_id", "ts", "ip_address", "email", "user_id", "other_accounts", "failures"
    )
