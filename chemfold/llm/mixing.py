"""Mixing sources to target weights by entropy balancing.

Every document starts at a prior rate and gets the rate closest to it, in relative entropy
weighted by words, under which its source yields the source's target number of words and no rate
exceeds the cap.  The optimum tilts all prior rates of a source by one exponential factor:
``rate = min(cap, prior * exp(tilt))``.  The tilts solve a convex dual problem; each Newton step
is one aggregation over the documents' sizes and rates.  Rates are then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chemfold.llm.text import SPACE_RUN, SPACES, split_words, stored
from chemfold.session import new_run_dir

CELL_ROWS = 4096


def cyclic_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, cap: float) -> DataFrame:
    """``source, source_size, target`` for sources whose weights repeat in order of their names.

    ``sizes`` has ``source, source_size``, one row per source.  The targets add up to ``share`` of
    all sizes.  None exceeds ``cap`` times its source's size; what is cut off goes to the others by
    weight.  The level at which that stops is found by sorting: with sources in order of
    size per weight, those before the level are full and the rest get ``weight * level``.
    """
    names = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    filled = Window.orderBy("ratio", F.col("source").isNull(), F.encode("source", "UTF-8"))
    before, after = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    every = filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    most = cap * F.col("source_size")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(names) - 1) % len(weights) + 1).cast("int"))
    level = (share * F.sum("source_size").over(every) - F.coalesce(F.sum(most).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (sizes.withColumn("weight", weight.cast("double")).withColumn("ratio", most / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(every))
            .select("source", "source_size",
                    F.least(most, F.coalesce(F.col("weight") * F.col("level"), most)).alias("target")))


def solve_tilts(cells: DataFrame, targets: DataFrame, cap: float, root: str,
                tolerance: float = 1e-9, max_steps: int = 50) -> DataFrame:
    """``source, tilt`` so that each source's expected words equal its target.

    ``cells`` has ``source, size, prior, n``: numbers of documents alike in all three.  A step moves
    each tilt by Newton's rule for the logarithm of the yield, which is concave in the tilt, so steps
    from below never overshoot.  A target at (or above) the cap gives an infinite tilt.
    """
    state = targets.select("source", "target", F.lit(0.0).alias("tilt"))
    for step in range(max_steps):
        raw = F.col("prior") * F.exp("tilt")
        words = F.col("size") * F.col("n")
        moments = (cells.join(state, F.equal_null(cells["source"], state["source"]))
                   .groupBy(state["source"], "target", "tilt")
                   .agg(F.sum(words * F.least(raw, F.lit(cap))).alias("yield"),
                        F.sum(F.when(raw < cap, words * raw).otherwise(0.0)).alias("slope"),
                        F.sum(F.when(F.col("prior") > 0, words * cap).otherwise(0.0)).alias("most")))
        new = (F.when(F.col("target") >= F.col("most") * (1 - tolerance), F.lit(float("inf")))
               .when(F.abs(F.col("yield") - F.col("target")) <= tolerance * F.col("target"), F.col("tilt"))
               .when(F.col("slope") > 0, F.col("tilt") + F.log(F.col("target") / F.col("yield")) * F.col("yield") / F.col("slope"))
               .otherwise(F.col("tilt") + F.log(F.col("target") / F.col("yield"))))
        state = stored(moments.select("source", "target", new.alias("new"), "tilt"), f"{root}/tilts-{step}")
        moving = state.where(F.col("new") != F.col("tilt")).where(~(F.col("tilt") == float("inf"))).limit(1).count()
        state = state.select("source", "target", F.col("new").alias("tilt"))
        if not moving:
            break
    return state.select("source", "tilt")


def balance(docs: DataFrame, targets: DataFrame, cap: float = 2.0, prior: Column | None = None) -> DataFrame:
    """``doc_id, source, size, rate, copies`` for every document.

    ``docs`` has ``doc_id, source, size`` (words) and what ``prior`` needs; ``targets`` has
    ``source, target``.  Copies are the rate rounded up or down.  Within a source, documents are
    lined up by size and the copies follow the running sum of the rates, so rounding errors of
    neighbours cancel.  Documents alike in size and rate are told apart by a hash of ``doc_id``:
    the same input gives the same copies.  Null is a source like any other.  Documents without
    words get the rate of their source.
    """
    root = new_run_dir(docs.sparkSession, "mix")
    docs = docs.select("doc_id", "source", "size", (F.lit(1.0) if prior is None else prior.cast("double")).alias("prior"))
    docs = stored(docs, f"{root}/sizes")
    kinds = ["source", "size", "prior"]
    cells = docs.groupBy(*kinds).agg(F.count(F.lit(1)).alias("n"))
    tilts = solve_tilts(cells, targets, cap, root)
    # Large cells are cut into parts of some thousand rows, so that ranking never gathers a hot one.
    parts = F.ceil(F.col("n") / CELL_ROWS)
    spread = lambda: F.pmod(F.xxhash64("doc_id", F.lit("part")), parts)
    same = lambda a, b, names: [F.equal_null(a[k], b[k]) for k in names]
    large = cells.where(F.col("n") > CELL_ROWS).withColumnsRenamed({k: f"of_{k}" for k in kinds})
    of_cell = [F.equal_null(docs[k], large[f"of_{k}"]) for k in kinds]
    rows = (docs.join(large, of_cell, "left")
            .select("doc_id", *kinds, F.when(F.col("n").isNull(), 0).otherwise(spread()).alias("part")))
    cells = rows.groupBy(*kinds, "part").agg(F.count(F.lit(1)).alias("n"))
    rate = F.when(F.col("tilt") == float("inf"), F.when(F.col("prior") > 0, cap).otherwise(0.0)).otherwise(
        F.least(F.lit(cap), F.col("prior") * F.exp("tilt")))
    lined_up = Window.partitionBy("source").orderBy(F.desc("size"), "prior", "part").rowsBetween(Window.unboundedPreceding, 0)
    total = F.round(F.sum(F.col("n") * F.col("rate")).over(lined_up), 6)
    shares = (cells.join(tilts, F.equal_null(cells["source"], tilts["source"]), "left")
              .select(cells["source"], "size", "prior", "part", "n", F.coalesce(rate, F.lit(0.0)).alias("rate"))
              .withColumn("upto", F.floor(total + 0.5))
              .withColumn("share", F.col("upto") - F.coalesce(F.lag("upto").over(
                  Window.partitionBy("source").orderBy(F.desc("size"), "prior", "part")), F.lit(0)))
              .withColumnsRenamed({k: f"of_{k}" for k in [*kinds, "part"]}))
    rank = F.row_number().over(Window.partitionBy(*kinds, "part").orderBy(F.xxhash64("doc_id"), "doc_id"))
    ranked = rows.withColumn("rank", rank)
    most = F.ceil(F.col("rate"))
    base = F.floor(F.col("share") / F.col("n"))
    return (ranked.join(shares, [F.equal_null(ranked[k], shares[f"of_{k}"]) for k in [*kinds, "part"]])
            .select("doc_id", "source", "size", "rate",
                    F.least(most, base + (F.col("rank") <= F.col("share") - base * F.col("n")).cast("long"))
                    .cast("long").alias("copies")))


def count_words(text: Column) -> Column:
    return F.size(split_words(text, SPACE_RUN, SPACES)).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, cap: float = 2.0) -> DataFrame:
    """``doc_id, source, size, source_size, target, rate, copies`` of a mix of whole documents.

    Sources weigh ``weights`` in turn, in order of their names (null last), and share ``share`` of
    all words; no source gives more than ``cap`` times its words.  A null text has no words.
    """
    root = new_run_dir(docs.sparkSession, "mix-sizes")
    docs = stored(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), f"{root}/docs")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(cyclic_targets(sizes, weights, share, cap), f"{root}/targets")
    mixed = balance(docs, targets, cap)
    goals = targets.withColumnRenamed("source", "of_source")
    return (mixed.join(goals, F.equal_null(mixed["source"], goals["of_source"]))
            .select("doc_id", "source", "size", "source_size", "target", "rate", "copies"))
