"""Queries over ``card_transactions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from critiq.operators import transactions as T
from critiq.sources.tables import read_table


def load_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "card_transactions")


CARD_TYPE_COUNTS_SQL = "SELECT card_type, count(*) AS count FROM card_transactions GROUP BY card_type"


def card_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per card type, counted with partial sums per key."""
    return T.card_type_counts(load_transactions(spark, tables_dir))


ONCE_SQL = "(SELECT DISTINCT ON (id) * FROM card_transactions)"

CARD_TYPE_AMOUNTS_SQL = f"""SELECT card_type, count(*) AS transactions, sum(amount) AS total_amount,
       sum(amount) / CAST(count(amount) AS DOUBLE) AS mean_amount,
       count(*) FILTER (WHERE amount IS NULL) AS null_amounts
FROM {ONCE_SQL} GROUP BY card_type"""


def card_type_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card type: distinct transactions, total and mean amount, missing amounts."""
    return T.card_type_amounts(load_transactions(spark, tables_dir))


TOP_SENDERS_SQL = f"""SELECT rank, sender, total_amount, transactions FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY total_amount DESC, sender) AS INTEGER) AS rank
  FROM (SELECT sender, coalesce(sum(amount), 0.0) AS total_amount, count(*) AS transactions
        FROM {ONCE_SQL} GROUP BY sender)) WHERE rank <= 10"""


def top_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten senders paying the largest total."""
    return T.top_senders(load_transactions(spark, tables_dir))


ACCOUNT_NET_FLOW_SQL = f"""WITH t AS {ONCE_SQL},
legs AS (SELECT sender AS account, coalesce(amount, 0.0) AS sent, 0.0 AS received FROM t
         UNION ALL
         SELECT receiver, 0.0, coalesce(amount, 0.0) FROM t WHERE receiver IS NOT NULL)
SELECT account, sum(sent) AS sent, sum(received) AS received, sum(received) - sum(sent) AS net
FROM legs GROUP BY account"""


def account_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: amounts sent, received and the net of the two."""
    return T.account_net_flow(load_transactions(spark, tables_dir))


DUPLICATE_TRANSACTIONS_SQL = """SELECT id, count(*) AS copies FROM card_transactions
GROUP BY id HAVING count(*) > 1"""


def duplicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids sent more than once, with their copy counts."""
    return T.duplicate_transactions(load_transactions(spark, tables_dir))


TRANSFER_COMPONENTS_SQL = """WITH RECURSIVE
e AS (SELECT sender AS a, receiver AS b FROM card_transactions WHERE receiver IS NOT NULL
      UNION SELECT receiver, sender FROM card_transactions WHERE receiver IS NOT NULL),
v AS (SELECT sender AS x FROM card_transactions UNION SELECT receiver FROM card_transactions WHERE receiver IS NOT NULL),
r(x, y) AS (SELECT x, x FROM v UNION SELECT r.x, e.b FROM r JOIN e ON r.y = e.a)
SELECT x AS account, min(y) AS component FROM r GROUP BY x"""


def transfer_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account with the smallest account of its connected component."""
    return T.transfer_components(load_transactions(spark, tables_dir))
