"""Products listed under different codes with nearly the same description."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.workspace import checkpointed

PIECE = 3


def text_pieces(text: Column) -> Column:
    """The distinct runs of three successive characters of ``text``; a shorter text is its own only piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - (PIECE - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(PIECE))))


def similar_product_codes(dim_product: DataFrame, least: float = 0.6) -> DataFrame:
    """Pairs of products whose descriptions share at least ``least`` of all their pieces.

    No pair is missed.  So similar texts differ in few pieces: with all
    pieces in one order, rarest first, they share one of the first few.
    Only texts that do are compared, and equal texts are compared as one.
    """
    products = dim_product.where(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
    texts = checkpointed(products.select("description").distinct().withColumn("pieces", text_pieces(F.col("description"))))
    pieces = texts.select("description", F.size("pieces").alias("n"), F.explode("pieces").alias("piece"))
    counts = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("texts"))
    rare = F.row_number().over(Window.partitionBy("description").orderBy("texts", "piece"))  # pieces of one text
    first = pieces.join(counts, "piece").withColumn("place", rare)
    # Two texts share at least this share of either one's pieces, so this many may be missing.
    first = checkpointed(first.where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1))
    a, b = first.alias("a"), first.alias("b")
    size = F.least("a.n", "b.n") >= F.greatest("a.n", "b.n") * least - 1e-9
    close = a.join(b, (F.col("a.piece") == F.col("b.piece")) & (F.col("a.description") < F.col("b.description")) & size)
    pairs = close.select(F.col("a.description").alias("x"), F.col("b.description").alias("y")).distinct()
    for side in ("x", "y"):
        pairs = pairs.join(texts.select(F.col("description").alias(side), F.col("pieces").alias(f"{side}_pieces")), side)
    both = F.size(F.array_intersect("x_pieces", "y_pieces"))
    share = both / (F.size("x_pieces") + F.size("y_pieces") - both)
    near = pairs.select("x", "y", share.alias("similarity")).where(F.col("similarity") >= least)
    same = texts.select(F.col("description").alias("x"), F.col("description").alias("y"), F.lit(1.0).alias("similarity"))

    listed = products.select(F.struct("stock_code", "description").alias("p"))
    found = (
        near.unionAll(same)
        .join(listed.select(F.col("p").alias("p"), F.col("p.description").alias("x")), "x")
        .join(listed.select(F.col("p").alias("q"), F.col("p.description").alias("y")), "y")
        .where((F.col("x") != F.col("y")) | (F.col("p.stock_code") < F.col("q.stock_code")))
    )
    # Structs compare by their first field, the code.
    return found.select(F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b"), "similarity").select(
        F.col("a.stock_code").alias("stock_code_a"),
        F.col("b.stock_code").alias("stock_code_b"),
        F.col("a.description").alias("description_a"),
        F.col("b.description").alias("description_b"),
        "similarity",
    )
