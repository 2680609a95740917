"""Connected components of an edge table, as iterated DataFrame joins.

First every vertex and its smaller neighbours are tied to the smallest of them
instead of to each other. That keeps the components, and a dense group is left
with about one edge per vertex.

Each round every vertex takes the smallest label among itself and its
neighbours (a join of edges with labels and a partial-aggregated min), then
jumps to its label's label (a self-join), which roughly halves chain lengths.
Every round's labels are written once as a Parquet table in the shared
checkpoint folder and read back, which cuts the lineage (a lost executor
recomputes one round, not all of them) without the extra job an eager reliable
checkpoint runs to write its files. A round's table is deleted once the next
round no longer reads it, so the folder holds at most two rounds. Changed
labels are counted by an observation while a round is written, so testing for
convergence costs no extra pass. The loop stops when no label
changes; reaching the round limit raises instead of returning a partial
grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from claimflow.session import remove_folder, work_dir

MAX_ROUNDS = 64


class ConvergenceError(RuntimeError):
    """The component labels were still changing when the round limit was reached."""


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Label every vertex that appears in ``edges`` with the smallest vertex of its component.

    Returns columns ``id`` and ``component``. Vertices without edges are not
    returned; they are their own component.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "components")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    pairs = save(
        edges.where(F.col(src) != F.col(dst)).select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")).distinct(),
        "pairs",
    )
    lowest = pairs.groupBy("high").agg(F.min("low").alias("root"))
    stars = lowest.select(F.col("high").alias("x"), F.col("root").alias("y")).unionByName(
        pairs.join(lowest, "high").where(F.col("low") != F.col("root")).select(F.col("low").alias("x"), F.col("root").alias("y"))
    ).distinct()
    both = save(
        stars.select(F.inline(F.array(F.struct(F.col("x").alias("a"), F.col("y").alias("b")),
                                      F.struct(F.col("y").alias("a"), F.col("x").alias("b"))))),
        "edges",
    )
    remove_folder(spark, f"{folder}/pairs")
    labels = save(
        both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")).withColumnRenamed("a", "id"),
        "round-0",
    )
    for n in range(1, max_rounds + 1):
        offered = both.join(labels, both["a"] == labels["id"]).select(
            F.col("b").alias("id"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("_old")
        )
        # Each vertex keeps its previous label alongside, so changes are counted while the round is
        # written instead of by another join of the new labels with the old ones.
        merged = (
            labels.select("id", "label", F.col("label").alias("_old"))
            .unionByName(offered)
            .groupBy("id")
            .agg(F.min("label").alias("label"), F.max("_old").alias("_old"))
        )
        parent = merged.select(F.col("id").alias("_pid"), F.col("label").alias("_plabel"))
        moved = Observation()
        step = (
            merged.join(parent, merged["label"] == parent["_pid"], "left")
            .select("id", F.coalesce("_plabel", "label").alias("label"), "_old")
            .observe(moved, F.count_if(~F.col("label").eqNullSafe(F.col("_old"))).alias("changed"))
            .drop("_old")
        )
        jumped = save(step, f"round-{n}")
        changed = moved.get["changed"]
        remove_folder(spark, f"{folder}/round-{n - 1}")
        labels = jumped
        if changed == 0:
            remove_folder(spark, f"{folder}/edges")
            return labels.withColumnRenamed("label", "component")
    raise ConvergenceError(f"connected components did not converge in {max_rounds} rounds")
