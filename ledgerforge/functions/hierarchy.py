"""Tree helpers: prefix candidates and transitive closure of parent links.

Codes in a chart of accounts have segments of no fixed width, and a parent
code is a proper prefix of its child's code. Joining on ``startswith`` would
plan as a nested-loop join, so a child is exploded into its proper prefixes
and equi-joined on them: the cost is rows times code length, not rows
squared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerforge.session import ensure_checkpoint_dir


def proper_prefixes(code: Column) -> Column:
    """Array of the proper prefixes of ``code``, the empty prefix included."""
    n = F.length(code)
    return F.when(n >= 1, F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.substring(code, 1, i))) \
        .otherwise(F.array().cast("array<string>"))


def all_prefixes(code: Column) -> Column:
    """Array of the non-empty prefixes of ``code``, the code itself included."""
    n = F.length(code)
    return F.when(n >= 1, F.transform(F.sequence(F.lit(1), n), lambda i: F.substring(code, 1, i))) \
        .otherwise(F.array().cast("array<string>"))


def closure(edges: DataFrame, keys: Sequence[str], child: str, parent: str) -> DataFrame:
    """All (descendant, ancestor, distance) pairs reachable by one or more edges.

    ``edges`` holds ``keys + [child, parent]``; the graph must be acyclic
    (parent links go strictly up a level). The frontier of paths is extended
    by one edge per round until it is empty, so the depth need not be known
    in advance. Each round's frontier is checkpointed to the shared folder,
    which keeps lineage short and survives lost executors.
    Returns ``keys + ['descendant', 'ancestor', 'distance']`` with one row per
    path; callers pick the shortest when two paths join the same pair.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    # The edges are read once per round: materialise them instead of
    # recomputing their lineage (often a prefix join) every round.
    kk = [f"_k{i}" for i in range(len(keys))]
    step = (edges.select(*[F.col(k).alias(a) for k, a in zip(keys, kk)],
                         F.col(child).alias("_c"), F.col(parent).alias("_p"))
            .distinct().checkpoint(eager=True))
    frontier = step.select(*[F.col(a).alias(k) for k, a in zip(keys, kk)], F.col("_c").alias("descendant"),
                           F.col("_p").alias("ancestor"), F.lit(1).alias("distance")).checkpoint(eager=True)
    parts = [frontier]
    while True:
        cond = [F.col(k) == F.col(a) for k, a in zip(keys, kk)] + [F.col("ancestor") == F.col("_c")]
        nxt = (frontier.join(step, cond)
               .select(*keys, "descendant", F.col("_p").alias("ancestor"),
                       (F.col("distance") + 1).alias("distance"))
               .checkpoint(eager=True))
        if nxt.isEmpty():
            break
        parts.append(nxt)
        frontier = nxt
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
