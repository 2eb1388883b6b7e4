"""Cleaning documents line by line, with column functions only.

Each line is judged alone. Lines that fail are taken out, and a document that
loses too much of its text this way is rejected as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Phrases of site furniture; a short line that consists of them for the most part is not prose.
BOILERPLATE = [
    "all rights reserved", "privacy policy", "terms of use", "terms of service", "cookie policy",
    "accept cookies", "enable javascript", "sign up", "log in", "subscribe to our newsletter",
    "click here", "read more", "share this", "skip to content", "back to top", "lorem ipsum",
]
PHRASE = r"(?<![\p{L}\p{N}])(?:" + "|".join(BOILERPLATE) + r")(?![\p{L}\p{N}])"
#: One to three words that are neither a heading nor a list item and do not end like a sentence.
MENU_ENTRY = r"^[\x20\t]*(?![#*>•–-])(?:[^\x20\x09-\x0D]+[\x20\t\r]*){1,3}$(?<![.!?:;,…»”\"')\]][\x20\t\r]{0,9})"
LETTERS = r"[\p{L}\p{M}'’]+"


def count_repeated_words(docs: DataFrame, words: str, count: str, width: int = 3) -> DataFrame:
    """Adds how many words lie inside ``width``-word windows that occur twice or more in ``words``.

    Windows are compared by 64-bit hash. Sorting the hashes brings equal windows
    together; the words they cover are then counted from the sorted positions.
    Each step is a column of its own, so that Spark computes it once per row.
    """
    follower = lambda items: F.slice(items, F.lit(2), F.size(items))
    windows = F.col(words)
    for ahead in range(2, width + 1):
        windows = F.zip_with(windows, F.slice(words, F.lit(ahead), F.size(words)), lambda a, b: F.xxhash64(a, b))
    complete = F.slice(windows, F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(0)))
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = F.zip_with(
        "_placed", follower("_placed"), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array())
    )
    steps = F.zip_with(
        "_starts", follower("_starts"), lambda a, b: F.least(F.coalesce(b - a, F.lit(width)), F.lit(width))
    )
    return (
        docs.withColumn("_windows", complete)
        .withColumn("_placed", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
        .withColumn("_starts", F.sort_array(F.array_distinct(F.flatten(same))))
        .withColumn(count, F.coalesce(F.aggregate(steps, F.lit(0), lambda total, step: total + step), F.lit(0)).cast("bigint"))
        .drop("_windows", "_placed", "_starts")
    )


def line_passes(line: Column) -> Column:
    """Whether a line reads as prose by the punctuation, navigation and boilerplate rules.

    * punctuation: it has one symbol or none, or under 5 % of its characters are
      symbols, where a heading or list mark at its start does not count; and it has no
      more than two doubled exclamation or question marks, or fewer than one in ten words;
    * navigation: it has fewer than two ``|`` or ``»`` separators, or fewer than
      one in ten words; a ``»`` that pairs with a ``«`` is a quotation mark;
    * boilerplate: it is longer than 200 characters, or phrases of site furniture
      make up less than half of its words.
    """
    count = lambda pattern: F.regexp_count(line, F.lit(pattern))
    many = lambda marks, least: (marks >= least) & (marks * 10 >= count(r"[^\x20\x09-\x0D]+"))
    symbols = F.regexp_count(F.regexp_replace(line, r"^[\x20\t]*[#*>]{1,6}(?=\x20)", ""), F.lit(SYMBOLS))
    shouts = F.regexp_count(line, F.lit(r"[!?]{2,}"))
    separators = count("[|]") + F.greatest(count("»") - count("«"), F.lit(0))
    navigation = (count("[|»]") >= 2) & many(separators, 2)
    others = F.regexp_count(F.regexp_replace(F.lower(line), PHRASE, " "), F.lit(LETTERS))
    furniture = (F.length(line) <= 200) & F.lower(line).rlike("|".join(BOILERPLATE)) & (others * 2 <= count(LETTERS))
    return ((symbols < 2) | (symbols * 20 <= F.length(line))) & ~many(shouts, 3) & ~navigation & ~furniture


def in_menu(entries: str, at: Column) -> Column:
    """Whether line ``at`` is one of three or more menu entries in a row, by the flags in the column ``entries``."""
    flag = lambda ahead: (at + ahead >= 0) & F.coalesce(F.get(entries, F.greatest(at + ahead, F.lit(0))), F.lit(False))
    return flag(0) & ((flag(1) & (flag(2) | flag(-1))) | (flag(-1) & flag(-2)))


def clean_lines(docs: DataFrame, text: str = "text", least_left: float = 0.5) -> DataFrame:
    """Documents with their statistics, the verdict on them and their cleaned text.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``clean_text`` (the lines that pass, in
    order) and ``kept``. Three or more lines in a row of one to three words each, without an end mark, are a menu
    and go as well. A document is kept unless it has under 50 words, over
    half of its words lie in repeated windows, or less than ``least_left`` of
    its characters are left after cleaning. A NULL text counts as empty and is
    not kept. Columns of these names in ``docs`` are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumns({
        "_words": F.array_remove(F.split(body, SPACES), ""),
        "_lines": F.split(body, "\n"),
    })
    worded = F.filter("_lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.withColumns({
        "_worded": worded,
        "_entries": F.transform("_lines", lambda line: line.rlike(MENU_ENTRY)),
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("bigint"),
    })
    passed = F.filter("_lines", lambda line, at: line_passes(line) & ~in_menu("_entries", at))
    counted = counted.withColumn("_passed", passed)
    judged = count_repeated_words(counted, "_words", "n_repeat_words").withColumns({
        "n_dup_lines": (F.size("_worded") - F.size(F.array_distinct("_worded"))).cast("bigint"),
        "base_failed": (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50),
        "clean_text": F.array_join("_passed", "\n"),
    })
    left = F.length("clean_text") >= F.length(body) * F.lit(least_left)
    return judged.withColumn("kept", ~F.col("base_failed") & left).drop(
        "_words", "_lines", "_worded", "_entries", "_passed")
