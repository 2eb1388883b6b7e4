"""Standings that follow from each other: fair maker scores, and the importance of accounts.

Both are the solution of a large sparse set of equations. A step is a few joins and sums over tables;
results are stored, and the driver sees only totals.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from critiq.operators.transactions import distinct_transactions
from critiq.session import shared_dir, stored


def fair_manufacturer_scores(valid: DataFrame, penalty: float = 5.0, tolerance: float = 1e-9) -> DataFrame:
    """Makers' ratings with the generosity of their reviewers taken out.

    Every maker and every username has an offset from the mean rating. They minimise the squared error of all
    ratings plus ``penalty`` times the sum of squared offsets. Usernames' offsets follow from those of the makers
    they reviewed, which leaves one equation per maker. These are solved by conjugate gradients, until the error
    is ``tolerance`` times the one at the start.
    """
    shared_dir(valid.sparkSession)  # checkpoints need the shared folder
    pairs = valid.groupBy("manufacturer", "username").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("decimal(38,0)")).alias("total"))
    pairs = pairs.checkpoint()
    whole = pairs.agg(F.sum("total").cast("double") / F.sum("n")).first()[0]
    users = pairs.groupBy("username").agg(
        F.sum("n").alias("of_user"), F.sum(F.col("total").cast("double") - F.col("n") * F.lit(whole)).alias("above"))
    pairs = pairs.join(users, "username").checkpoint()

    own = F.sum(F.col("total").cast("double") - F.col("n") * F.lit(whole))
    explained = F.sum(F.col("n") * F.col("above") / (F.col("of_user") + penalty))
    makers = pairs.groupBy("manufacturer").agg(
        F.sum("n").alias("reviews"), (F.sum("total").cast("double") / F.sum("n")).alias("mean"),
        (own - explained).alias("error"))
    scale = F.col("reviews") + penalty
    state = makers.withColumns({"offset": F.lit(0.0), "way": F.col("error") / scale}).checkpoint()
    size = lambda: F.sum(F.col("error") * F.col("error") / scale)
    first = left = state.agg(size()).first()[0] or 0.0
    while left > first * tolerance**2:
        shift = pairs.join(state.select("manufacturer", "way"), "manufacturer")
        by_user = shift.groupBy("username").agg(F.sum(F.col("n") * F.col("way") / (F.col("of_user") + penalty)).alias("shift"))
        back = pairs.join(by_user, "username").groupBy("manufacturer").agg(F.sum(F.col("n") * F.col("shift")).alias("back"))
        pushed = state.join(back, "manufacturer").withColumn("push", scale * F.col("way") - F.col("back")).checkpoint()
        step = left / pushed.agg(F.sum(F.col("way") * F.col("push"))).first()[0]
        moved = pushed.select(
            "manufacturer", "reviews", "mean", "way", (F.col("offset") + step * F.col("way")).alias("offset"),
            (F.col("error") - step * F.col("push")).alias("error"))
        before, left = left, moved.agg(size()).first()[0]
        state = moved.withColumn("way", F.col("error") / scale + left / before * F.col("way")).checkpoint()
    return state.select("manufacturer", "reviews", "mean", (F.col("offset") + F.lit(whole)).alias("score"))


def account_importance(tx: DataFrame, follow: float = 0.85, tolerance: float = 1e-8) -> DataFrame:
    """Weighted PageRank of accounts: who is paid, by whom, and how much of what they pay.

    Payments between two different accounts with a finite positive amount count, copies of a transaction once.
    Accounts that pay nobody pass their importance on to all alike, as does the share ``1 - follow`` of every
    other. An account's importance is therefore what it receives plus one ``base`` that is the same for all and
    brings the sum to one. Steps end when no importance changes by more than ``tolerance`` of itself.

    Accounts go by numbers. Who pays whom is kept dealt out by payer, so that a step moves only importances.
    """
    spark = tx.sparkSession
    accounts = tx.select(F.explode(F.array("sender", "receiver")).alias("account")).where("account IS NOT NULL").distinct()
    accounts = stored(accounts.withColumn("id", F.monotonically_increasing_id()), "accounts")
    paid = distinct_transactions(tx).where(
        (F.col("receiver") != F.col("sender")) & (F.col("amount") > 0) & (F.col("amount") < float("inf")))
    for name, number in (("sender", "payer"), ("receiver", "payee")):
        paid = paid.join(accounts.select(F.col("account").alias(name), F.col("id").alias(number)), name).drop(name)
    paid = stored(paid.select("payer", "payee", "amount"), "payments")
    # Amounts are compared with the payer's largest, so that their sum cannot overflow.
    most = paid.groupBy("payer").agg(F.max("amount").alias("most"))
    parts = paid.join(most, "payer").groupBy("payer", "payee").agg(F.sum(F.col("amount") / F.col("most")).alias("part"))
    totals = parts.groupBy("payer").agg(F.sum("part").alias("all_parts"))
    shares = parts.join(totals, "payer").select("payer", "payee", (follow * F.col("part") / F.col("all_parts")).alias("share"))
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = shares.repartition(slots, "payer").sortWithinPartitions("payer").persist(StorageLevel.MEMORY_AND_DISK)

    standing = accounts.select("id", F.lit(0.0).alias("received"))
    many = standing.count()
    base, change = 1 / max(many, 1), 1.0
    try:
        while change > tolerance:
            weights = standing.select("id", (F.col("received") + base).alias("weight"))
            passed = shares.join(weights.withColumnRenamed("id", "payer"), "payer").groupBy(F.col("payee").alias("id")).agg(
                F.sum(F.col("share") * F.col("weight")).alias("received"))
            moved = stored(weights.join(passed, "id", "left").select(
                "id", "weight", F.coalesce("received", F.lit(0.0)).alias("received")), "standing")
            changed = F.max(F.abs((F.col("received") + base) / F.col("weight") - 1))
            total, change = moved.agg(F.coalesce(F.sum("received"), F.lit(0.0)), F.coalesce(changed, F.lit(0.0))).first()
            before, base = base, (1 - total) / max(many, 1)
            change = max(change, abs(base / before - 1)) if many else 0.0
            standing = moved.select("id", "received")
    finally:
        shares.unpersist()
    return accounts.join(standing, "id").select("account", (F.col("received") + base).alias("importance"))
