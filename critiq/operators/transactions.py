"""Card-transaction analyses: counting per key, amounts, accounts, components.

Rows sent twice share an id and are identical, so most analyses first keep
one row per id. Counting per card type is the worked example of aggregating by
key: summing ones with map-side partial sums moves one row per key and
partition across the network, while gathering every value of a key first moves
all of them; both give the same counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from critiq.operators.components import connected_components
from critiq.operators.primitives import pair_with_one

def distinct_transactions(tx: DataFrame) -> DataFrame:
    """One row per transaction id (copies of a row share its id)."""
    return tx.dropDuplicates(["id"])


def sum_per_key(pairs: DataFrame, key: str, value: str = "one", alias: str = "count") -> DataFrame:
    """Partial-then-final sum of ``value`` per ``key``."""
    return pairs.groupBy(key).agg(F.sum(value).cast("bigint").alias(alias))


def group_then_reduce(
    pairs: DataFrame, key: str, value: str = "one", alias: str = "count", list_bits: int = 13
) -> DataFrame:
    """Gathers the values of each key into lists, then reduces each list.

    A key can hold a third of all rows, so its values go to many lists, each
    made of at most ``2 ** list_bits`` neighbouring rows of one input
    partition. The lists are reduced with ``aggregate`` and their results
    summed.
    """
    slot = F.shiftright(F.monotonically_increasing_id(), list_bits)
    gathered = pairs.groupBy(key, slot.alias("_slot")).agg(F.collect_list(value).alias("_values"))
    reduced = gathered.select(
        key, F.aggregate("_values", F.lit(0).cast("bigint"), lambda acc, v: acc + v).alias("_part")
    )
    return reduced.groupBy(key).agg(F.sum("_part").cast("bigint").alias(alias))


def card_type_counts(tx: DataFrame) -> DataFrame:
    """Rows per card type as stored (NULL is its own group); copies count."""
    return sum_per_key(pair_with_one(tx, "card_type"), "card_type")


def card_type_amounts(tx: DataFrame) -> DataFrame:
    once = distinct_transactions(tx)
    total = F.sum("amount")
    return once.groupBy("card_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        total.alias("total_amount"),
        (total / F.count("amount").cast("double")).alias("mean_amount"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
    )


def top_senders(tx: DataFrame, n: int = 10) -> DataFrame:
    from critiq.operators.reviews import ranked_top

    per_sender = distinct_transactions(tx).groupBy("sender").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
        F.count(F.lit(1)).alias("transactions"),
    )
    order = [F.col("total_amount").desc(), F.col("sender").asc()]
    return ranked_top(per_sender, order, n).select(
        F.col("rank").cast("int"), "sender", "total_amount", "transactions"
    )


def account_net_flow(tx: DataFrame) -> DataFrame:
    """Amounts sent and received per account, in one aggregation.

    Each transaction becomes two legs, one for its sender and one for its
    receiver, and the legs are summed per account: no join between a sent and
    a received table is needed.
    """
    once = distinct_transactions(tx)
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    legs = once.select(
        F.explode(
            F.array(
                F.struct(F.col("sender").alias("account"), amount.alias("sent"), F.lit(0.0).alias("received")),
                F.struct(F.col("receiver").alias("account"), F.lit(0.0).alias("sent"), amount.alias("received")),
            )
        ).alias("leg")
    ).select("leg.*").where(F.col("account").isNotNull())
    flows = legs.groupBy("account").agg(F.sum("sent").alias("sent"), F.sum("received").alias("received"))
    return flows.withColumn("net", F.col("received") - F.col("sent"))


def duplicate_transactions(tx: DataFrame) -> DataFrame:
    counts = tx.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1)


def transfer_components(tx: DataFrame) -> DataFrame:
    """Every account with the smallest account it is connected to by payments.

    Accounts that only pay themselves or nobody are components of their own.
    """
    accounts = (
        tx.select(F.explode(F.array("sender", "receiver")).alias("account"))
        .where(F.col("account").isNotNull())
        .distinct()
    )
    found = connected_components(tx, "sender", "receiver").withColumnRenamed("node", "account")
    return accounts.join(found, "account", "left").select(
        "account", F.coalesce("component", "account").alias("component")
    )
