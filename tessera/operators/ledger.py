"""Guarded account ledger: replay each account's transactions in order.

A deposit adds; a withdrawal applies only when the balance covers it and
is otherwise rejected; any other type (and a missing amount) is recorded
with no effect. Each decision depends on the balance left by the earlier
decisions, so this is a sequential fold, not a running sum.

The fold runs on executors: rows are hash-partitioned by account, sorted
within partitions by (account, order), and streamed through ``mapInPandas``
in Arrow batches with the balance carried across batch boundaries. Memory
stays bounded by the batch size however long one account's history is;
money is handled as integer cents, so balances are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import _unscale

_FOLD_SCHEMA = ("account long, pos long, event_id long, ts timestamp_ntz, txn_type string, "
                "amount_cents long, accepted boolean, balance_cents long")


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    account, balance, pos = None, 0, 0
    for pdf in batches:
        n = len(pdf)
        accounts = pdf["account"].to_numpy()
        kinds = pdf["txn_type"].to_numpy(dtype=object)
        cents = pdf["amount_cents"]
        has_amount = cents.notna().to_numpy()
        values = cents.fillna(0).to_numpy(dtype=np.int64)
        accepted = np.ones(n, dtype=bool)
        balances = np.empty(n, dtype=np.int64)
        positions = np.empty(n, dtype=np.int64)
        for i in range(n):
            if accounts[i] != account:
                account, balance, pos = accounts[i], 0, 0
            pos += 1
            if has_amount[i]:
                kind = kinds[i]
                if kind == "deposit":
                    balance += int(values[i])
                elif kind == "withdraw":
                    if balance >= values[i]:
                        balance -= int(values[i])
                    else:
                        accepted[i] = False
            balances[i] = balance
            positions[i] = pos
        out = pdf[["account", "event_id", "ts", "txn_type", "amount_cents"]].copy()
        out["pos"] = positions
        out["accepted"] = accepted
        out["balance_cents"] = balances
        yield out[["account", "pos", "event_id", "ts", "txn_type", "amount_cents", "accepted",
                   "balance_cents"]]


def guarded_ledger(txns: DataFrame, order: list[Column], num_partitions: int | None = None
                   ) -> DataFrame:
    """Replay ``txns`` (``account``, ``event_id``, ``ts``, ``txn_type``,
    ``amount`` decimal(12,2), plus any columns ``order`` sorts on) per
    account in ``order``, a list of sort Columns. Returns one row per
    input row with ``pos`` (1-based position in its account), ``accepted``
    and ``balance`` after the row; rows without an account are skipped."""
    spark = txns.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    prepared = txns.where(F.col("account").isNotNull()).withColumn(
        "amount_cents", (F.col("amount") * 100).cast("long"))
    ordered = (prepared.repartition(n, "account")
               .sortWithinPartitions(F.col("account"), *order)
               .select("account", "event_id", "ts", "txn_type", "amount_cents"))
    folded = ordered.mapInPandas(_fold, _FOLD_SCHEMA)
    return folded.select(
        "account", "pos", "event_id", "ts", "txn_type",
        _unscale(F.col("amount_cents"), 2, "decimal(12,2)").alias("amount"),
        "accepted",
        _unscale(F.col("balance_cents"), 2, "decimal(20,2)").alias("balance"))


def final_balances(ledger: DataFrame) -> DataFrame:
    """Balance after each account's last row."""
    return ledger.groupBy("account").agg(F.max_by("balance", "pos").alias("balance"))


def client_total_balance(ledger: DataFrame, client_of: Column) -> DataFrame:
    """Per client: number of accounts and the sum of their final balances."""
    return (final_balances(ledger).withColumn("client_id", client_of)
            .groupBy("client_id").agg(F.count(F.lit(1)).alias("accounts"),
                                      F.sum("balance").cast("decimal(22,2)")
                                      .alias("total_balance")))


def first_client_with_accepted(txns: DataFrame, client_of: Column) -> DataFrame:
    """One row: the smallest client id owning an accepted row. No replay is
    needed: an account has one exactly when it has any row other than a
    withdrawal of a positive amount, since balances start at 0."""
    covered = F.coalesce((F.col("txn_type") == "withdraw") & (F.col("amount") > 0), F.lit(False))
    return (txns.where(F.col("account").isNotNull() & ~covered).select(client_of.alias("client_id"))
            .agg(F.min("client_id").alias("client_id")))


def client_statement(txns: DataFrame, order: list[Column], client_of: Column, client: DataFrame) -> DataFrame:
    """Accepted rows of the client in the one-row ``client`` frame, ordered
    by account then ledger position. Only the client's accounts are replayed."""
    own = (txns.withColumn("client_id", client_of)
           .join(client.select("client_id").limit(1), "client_id", "left_semi"))
    return (guarded_ledger(own, order).where("accepted")
            .orderBy("account", "pos")
            .select("account", "txn_type", "amount", "ts"))


def suspicious_withdrawals(ledger: DataFrame, percent: float = 50) -> DataFrame:
    """Withdrawals of more than ``percent`` of the balance just before them,
    accepted or not. That balance follows from the one after: a rejected
    withdrawal leaves it as it was."""
    before = F.col("balance") + F.when(F.col("accepted"), F.col("amount")).otherwise(0)
    rows = ledger.where((F.col("txn_type") == "withdraw") & F.col("amount").isNotNull()).withColumn(
        "balance_before", before.cast("decimal(20,2)"))
    share = F.lit(str(percent)).cast("decimal(10,4)")
    return rows.where(F.col("amount") * 100 > F.col("balance_before") * share).select(
        "account", "event_id", "ts", "amount", "balance_before", "accepted")


def daily_statements(ledger: DataFrame) -> DataFrame:
    """Per account and day, from its first to its last, with days on which
    nothing happened: opening balance, income, expense, number of rejected
    withdrawals and closing balance. Rows without a time come last, as a
    statement without a day."""
    def total(kind: str, name: str) -> Column:
        counted = (F.col("txn_type") == kind) & F.col("accepted")
        return F.coalesce(F.sum(F.when(counted, F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias(name)

    busy = ledger.groupBy("account", F.to_date("ts").alias("day")).agg(
        total("deposit", "income"), total("withdraw", "expense"), F.count_if(~F.col("accepted")).alias("rejected"),
        F.max_by("balance", "pos").alias("closing_balance"))
    days = busy.where("day IS NOT NULL").groupBy("account").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    rows = days.unionByName(busy.where("day IS NULL").select("account", "day")).alias("d").join(
        busy.alias("b"), (F.col("d.account") == F.col("b.account")) & F.col("d.day").eqNullSafe(F.col("b.day")), "left")
    in_order = Window.partitionBy("account").orderBy(F.asc_nulls_last("day"))
    none = F.lit(0).cast("decimal(20,2)")
    rows = rows.select("d.account", "d.day", *(F.coalesce(c, none).alias(c) for c in ("income", "expense")),
                       F.coalesce("rejected", F.lit(0)).alias("rejected"),
                       F.last("closing_balance", ignorenulls=True).over(
                           Window.partitionBy("d.account").orderBy(F.asc_nulls_last("d.day"))).alias("closing_balance"))
    return rows.select("account", "day", F.coalesce(F.lag("closing_balance").over(in_order), none).alias("opening_balance"),
                       "income", "expense", "rejected", "closing_balance")
