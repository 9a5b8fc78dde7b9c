"""Mixing sources to target weights by hierarchical budgeting.

Documents are leaves' content in a tree, such as domain, language, source. The
token budget of a node is split among its children by their weights. A child
that can't use its share, because its documents would have to be repeated more
than max_epochs times, takes what it can, and its siblings share the rest; so a
shortage reaches other branches only if a whole branch is short. A leaf then
takes all its documents as often as its budget allows, and from one more epoch,
put in an order of its own by a seed, the documents that fit in what is left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.storing import stored

#: Parts of the seeded order in which a leaf's tokens are summed before the cut is sought in one of them.
PARTS = 1024
#: Leaves whose budgets are sent to all executors; more than these are joined by a shuffle.
MOST_BROADCAST = 100_000


def _weight(level: int, weights: dict[str, float]) -> Column:
    """Weight of a path's node at a level; 1 where none is given."""
    name = F.get(F.col("path"), F.lit(level))
    return reduce(lambda other, x: F.when(name == x[0], float(x[1])).otherwise(other), weights.items(), F.lit(1.0))


def split_budget(leaves: DataFrame, weights: list[dict[str, float]], budget: float, max_epochs: int) -> DataFrame:
    """(path, tokens, budget) for leaves(path, tokens); weights has a dictionary for each level of the path."""
    wanted = reduce(lambda a, b: a & b, [_weight(i, w) > 0 for i, w in enumerate(weights)])
    nodes = leaves.withColumn("most", F.when(wanted, F.col("tokens") * float(max_epochs)).otherwise(0.0))
    budgets = nodes.agg(F.least(F.sum("most"), F.lit(float(budget))).alias("budget")).select(
        F.array().cast("array<string>").alias("parent"), "budget")
    for level, given in enumerate(weights):
        children = (nodes.withColumn("path", F.slice("path", 1, level + 1)).groupBy("path").agg(F.sum("most").alias("most"))
                    .where("most > 0").withColumn("weight", _weight(level, given))
                    .withColumn("parent", F.slice("path", 1, level)).join(budgets, "parent"))
        # children in the order in which they run short as the others' shares grow
        order = Window.partitionBy("parent").orderBy(F.col("most") / F.col("weight"), "path")
        before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        onward = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        short = before + F.col("most") / F.col("weight") * onward <= F.col("budget")
        whole = Window.partitionBy("parent")
        taken = F.sum(F.when(F.col("short"), F.col("most")).otherwise(0.0)).over(whole)
        others = F.sum(F.when(~F.col("short"), F.col("weight")).otherwise(0.0)).over(whole)
        share = F.least("most", F.try_divide((F.col("budget") - taken) * F.col("weight"), others))
        budgets = children.withColumn("short", short).select(
            F.col("path").alias("parent"), F.when(F.col("short"), F.col("most")).otherwise(share).alias("budget"))
    return leaves.join(budgets.withColumnRenamed("parent", "path"), "path", "left").select(
        "path", "tokens", F.coalesce("budget", F.lit(0.0)).alias("budget"))


def _rank(seed: int, epoch: Column) -> Column:
    """Place of a document in the order of an epoch."""
    return F.xxhash64("__id", epoch, F.lit(seed))


def mix_sources(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], budget: int | None = None,
                max_epochs: int = 4, seed: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows of docs, once for each epoch that selects them, with epoch and n_tokens.

    levels names the tree's levels from the root on. weights gives each level's
    weights by value; a value without one weighs 1, and one of 0 is left out.
    budget is in words, all words of docs if None. A null level counts as "".
    Texts that are null or empty cost nothing; they come with the documents
    around them in the order, but a leaf without any word is left out. Rows that
    repeat an id stand together in the order. Columns called epoch and n_tokens
    give way to the new ones.
    """
    names = [c for c in docs.columns if c not in ("epoch", "n_tokens")]
    path = F.array(*[F.coalesce(level.cast("string"), F.lit("")) for level in levels.values()])
    tokens = F.coalesce(F.regexp_count(F.col(text_column), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = stored(docs.select(path.alias("path"), F.col(id_column).alias("__id"), tokens.alias("tokens")))
    leaves = rows.groupBy("path").agg(F.sum("tokens").alias("tokens"))
    if budget is None:
        budget = rows.agg(F.sum("tokens")).first()[0] or 0
    whole = F.coalesce(F.floor(F.try_divide("budget", "tokens") + 1e-9), F.lit(0)).cast("int")
    planned = stored(split_budget(leaves, [weights.get(name, {}) for name in levels], budget, max_epochs)
                     .withColumn("epochs", whole).withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))
                     .drop("tokens"))
    leaf_count = planned.count()
    sized = lambda df: F.broadcast(df) if leaf_count <= MOST_BROADCAST else df

    # tokens up to each part of the last epoch's order, then row by row in the part that holds the cut
    ranked = (rows.join(sized(planned.where("rest > 0")), "path").withColumn("rank", _rank(seed, F.col("epochs")))
              .withColumn("part", F.shiftright("rank", 54).cast("int")))
    parts = ranked.groupBy("path", "part").agg(F.sum("tokens").alias("part_tokens"), F.first("rest").alias("rest"))
    upto = F.sum("part_tokens").over(Window.partitionBy("path").orderBy("part"))
    over = (parts.withColumn("before", upto - F.col("part_tokens")).where(F.col("before") + F.col("part_tokens") > F.col("rest"))
            .groupBy("path").agg(F.min(F.struct("part", "before")).alias("cut")).select("path", "cut.part", "cut.before"))
    running = F.col("before") + F.sum("tokens").over(Window.partitionBy("path").orderBy("rank"))
    first_out = (ranked.join(sized(over), ["path", "part"]).withColumn("sum", running).where("sum > rest")
                 .groupBy("path").agg(F.min("rank").alias("end")))
    cuts = stored(planned.join(first_out, "path", "left").select("path", "epochs", "end", (F.col("rest") > 0).alias("more")))

    chosen = docs.select(*[F.col(f"`{c}`") for c in names], path.alias("__path"), F.col(id_column).alias("__id"), tokens.alias("n_tokens"))
    picked = chosen.join(sized(cuts.select(F.struct("*").alias("__leaf"))), F.col("__path") == F.col("__leaf.path"))
    copies = F.col("__leaf.epochs") + F.coalesce(F.col("__leaf.more") & (
        F.col("__leaf.end").isNull() | (_rank(seed, F.col("__leaf.epochs")) < F.col("__leaf.end"))), F.lit(False)).cast("int")
    return picked.where(copies > 0).select(
        *[F.col(f"`{c}`") for c in names], "n_tokens", F.explode(F.sequence(F.lit(0), copies - 1)).alias("epoch"))
