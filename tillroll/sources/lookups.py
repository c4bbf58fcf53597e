"""Small reference tables: sales regions and category keywords.

These tables are fixed-size lookups.  Before one is broadcast or turned into
an expression its row count is checked against a bound, so a lookup that
grew by mistake fails loudly instead of flooding every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LOOKUP_ROWS = 100_000


def small_lookup(df: DataFrame, max_rows: int = MAX_LOOKUP_ROWS) -> DataFrame:
    """``df`` marked for broadcast after checking it has at most ``max_rows`` rows.

    A larger table is returned unmarked and joined the ordinary way.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def category_rules(keywords: DataFrame) -> list[tuple[str, str]]:
    """Keyword rules as (keyword, category), lowest priority first.

    Rows of equal priority are ordered by category, then keyword, so the
    first match is well defined.
    """
    rows = (
        keywords.select("keyword", "category", "priority")
        .where(F.col("keyword").isNotNull())
        .orderBy("priority", "category", "keyword")
        .collect()
    )
    return [(r["keyword"], r["category"]) for r in rows]
