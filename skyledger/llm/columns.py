"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    return F.regexp_extract_all(or_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``. Spark would otherwise re-evaluate it in array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, such as a running sum.

    The stride doubles with each pass. A fold that appends to its result would be quadratic in the array's length.
    """

    def apply_pass(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(F.get(acc, i - stride), x)
            ),
        )

    def run_passes(initial: Column) -> Column:
        passes = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(initial), F.lit(1))).cast("int")
        )
        return F.aggregate(
            F.transform(passes, lambda k: F.pow(F.lit(2), k).cast("int")),
            initial,
            apply_pass,
        )

    return let(values, run_passes)


def pack_row() -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with an operator's temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the columns packed by ``pack_row``, followed by ``result_cols``, which replace any of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("row").getField(name).alias(name) for name in passthrough_cols),
        *result_cols
    )
