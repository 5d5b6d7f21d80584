"""Ranks of all rows of a table by a distributed radix sort.

The composite key is sorted digit by digit, the least significant first.  In
each pass a row moves behind all rows with a smaller digit and behind those with
the same digit that stood before it: blocks of neighbouring rows count their
digits, running totals of the counts over digits and blocks give each block its
first place for each digit, and a row adds how many of its block come before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricfold.llm.tables import staged

DIGIT_BITS = 16
BLOCK_ROWS = 1 << 18
_LOWEST = -1 << 63


def _digits(rows: DataFrame, keys: list[tuple[str, bool]]) -> list[Column]:
    """The digits in which rows differ, the least significant first.

    Keys are long columns.  With the sign bit turned they sort as unsigned
    numbers, and all bits before the first one in which the least and largest
    value differ are the same in every row.
    """
    value = {name: F.coalesce(F.col(name), F.lit(_LOWEST)) for name, _ in keys}
    ends = rows.agg(*[f(value[name]) for name, _ in keys for f in (F.min, F.max)]).first()
    digits = []
    for k, (name, ascending) in reversed(list(enumerate(keys))):
        if ends[2 * k] is None:
            continue
        unsigned = value[name].bitwiseXOR(F.lit(_LOWEST))
        varying = ((ends[2 * k] - _LOWEST) ^ (ends[2 * k + 1] - _LOWEST)).bit_length()
        for shift in range(0, varying, DIGIT_BITS):
            digit = F.shiftrightunsigned(unsigned, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
            digits.append((digit if ascending else F.lit((1 << DIGIT_BITS) - 1) - digit).cast("int"))
    return digits


def _counting_pass(rows: DataFrame, digit: Column, block_rows: int) -> DataFrame:
    """``rows`` with ``place`` moved to where the stable sort by ``digit`` puts each."""
    rows = rows.withColumns({"_digit": digit, "_block": F.floor(F.col("place") / F.lit(block_rows))})
    counts = rows.groupBy("_digit", "_block").agg(F.count("*").alias("_n"))
    totals = counts.groupBy("_digit").agg(F.sum("_n").alias("_all"))
    # One row for each value of a digit.
    smaller = totals.select("_digit", (F.sum("_all").over(Window.orderBy("_digit")) - F.col("_all")).alias("_smaller"))
    earlier = F.sum("_n").over(Window.partitionBy("_digit").orderBy("_block")) - F.col("_n")
    first = (counts.withColumn("_earlier", earlier).join(smaller, "_digit")
             .select("_digit", "_block", (F.col("_smaller") + F.col("_earlier")).alias("_first")))
    before = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("place")) - 1
    moved = rows.withColumn("_before", before).join(first, ["_digit", "_block"])
    return moved.withColumn("place", F.col("_first") + F.col("_before")).drop("_digit", "_block", "_first", "_before")


def radix_ranks(rows: DataFrame, keys: list[tuple[str, bool]], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with ``rank``, 1 for the first in the order of ``keys`` (column, ascending).

    Key columns hold whole numbers; a null is the least of them.  Equal rows get
    successive ranks.  Each pass is written to the shared folder, and no task
    holds more than ``block_rows`` rows of one digit.
    """
    rows = staged(rows.withColumn("place", F.monotonically_increasing_id()), "unsorted")
    for digit in _digits(rows, keys):
        rows = staged(_counting_pass(rows, digit, block_rows), "radix-pass")
    return rows.withColumn("rank", F.col("place") + 1).drop("place")
