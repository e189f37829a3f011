"""A Merkle tree over a table's rows, with a proof for every row.

Each row's digest is a leaf. The leaves of a group, in id order, form a tree of
their own, and the groups' subroots form the top of the whole tree. Every level is
stored as node rows that name their parent and carry the digests beside them. To
check a row, a recursive query climbs from its leaf along the parents: each step
adds the siblings met to the row's proof and folds them with the digest so far.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.llm.tables import Workspace, corpus_table

#: Consecutive nodes that share a parent.
FAN = 3
#: Node rows that one task writes: the many small levels take few files and tasks.
TASK_ROWS = 100_000
#: A node's number leaves room for its level.
LEVELS = 128

CLIMB = """
WITH RECURSIVE climb(leaf_no, id, tree, step, node, siblings, folded) AS (
  SELECT leaf_no, id, tree, 0, node, leaf, shown FROM {leaves}
  UNION ALL
  SELECT c.leaf_no, c.id, c.tree, c.step + 1, n.parent, concat(n.before, n.after),
         unhex(sha2(concat(lower(hex(n.before)), lower(hex(c.folded)), lower(hex(n.after))), 256))
  FROM climb c JOIN {nodes} n ON c.node = n.node)
SELECT * FROM climb
"""


def _hex(digest: Column | str) -> Column:
    return F.lower(F.hex(digest))


def digest_of(*parts: Column) -> Column:
    """SHA-256 of joined texts, as 32 bytes."""
    return F.unhex(F.sha2(F.concat(*parts), 256))


def row_digest(columns: list[str], replaced: dict[str, Column] | None = None) -> Column:
    """The digest of a row's values, each led by its size in bytes; NULL differs from every text."""
    texts = [(replaced or {}).get(c, F.col(c)).cast("string") for c in columns]
    return digest_of(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _tasks(rows: int) -> int:
    return max(1, -(-rows // TASK_ROWS))


def _numbered(leaves: DataFrame, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """Number the leaves by group and id without gathering a group, and describe each group's tree."""
    order = ["grp", "id", "leaf"]
    placed = work.keep(
        leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("seq", F.monotonically_increasing_id())
    )
    part = F.shiftright("seq", 33).alias("part")
    # One row for each group and partition: few, whatever the number of leaves.
    runs = placed.groupBy("grp", part).agg(F.min("seq").alias("start"), F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.withColumn("first_no", before).withColumn("tree", F.dense_rank().over(Window.orderBy("grp")) - 1)
    runs = work.keep_small(runs.coalesce(1), "runs")
    trees = runs.groupBy("tree").agg(F.min("first_no").alias("tree_no"), F.sum("n").alias("nodes"))
    spans = runs.join(trees, "tree").select(F.col("grp").alias("run_grp"), "part", "start", "first_no", "tree", "tree_no", "nodes")
    at = placed.withColumn("at", F.shiftright("seq", 33)).join(spans, F.col("grp").eqNullSafe(F.col("run_grp")) & (F.col("at") == F.col("part")))
    return at.withColumn("leaf_no", F.col("seq") - F.col("start") + F.col("first_no")), trees


def _number(level: int, top: int) -> Column:
    """A node's number: of its first leaf and its level, or of its tree where it is the only one left."""
    first = F.col("tree_no") + F.col("place") * F.lit(FAN**level)
    return F.when(F.col("nodes") == 1, F.col("tree") * LEVELS + top).otherwise(first * LEVELS + level)


def _grow(nodes: DataFrame, rows: int, largest: int, n_trees: int, level: int, top: int, name: str, work: Workspace) -> tuple[list[str], DataFrame]:
    """Store level after level of trees (tree, tree_no, nodes, place, digest); return the levels' tables and the trees' roots."""
    levels, roots = [], nodes.where("nodes = 1").select("tree", "digest")
    height = 0
    while largest > 1:
        run = F.array_sort(F.collect_list(F.struct("place", "digest")))
        runs = nodes.where("nodes > 1").groupBy("tree", "tree_no", "nodes", F.expr(f"place div {FAN}").alias("above")).agg(run.alias("run"))
        joined = lambda part: F.aggregate(part, F.lit(b""), lambda done, x: F.concat(done, x["digest"]))
        members = runs.select("*", F.posexplode("run").alias("i", "own")).select(
            "tree", "tree_no", "nodes", "above", "i",
            F.col("own.place").alias("place"), F.col("own.digest").alias("digest"),
            joined(F.slice("run", F.lit(1), F.col("i"))).alias("before"),
            joined(F.slice("run", F.col("i") + 2, F.lit(FAN))).alias("after"),
        )
        members = members.withColumn("node", _number(height, top) if level == 0 else F.col("place") * F.lit(FAN**height) * LEVELS + level + height)
        up = members.withColumn("place", F.col("above")).withColumn("nodes", F.expr(f"(nodes + {FAN - 1}) div {FAN}"))
        above = _number(height + 1, top) if level == 0 else F.col("place") * F.lit(FAN ** (height + 1)) * LEVELS + level + height + 1
        stored = work.keep_small(up.withColumn("parent", above).drop("above").coalesce(_tasks(rows)), f"{name}-{height}")
        levels.append(f"{work.folder}/{name}-{height}")
        nodes = stored.where("i = 0").select("tree", "tree_no", "nodes", "place", digest_of(_hex("digest"), _hex("after")).alias("digest"))
        roots = roots.unionByName(nodes.where("nodes = 1").select("tree", "digest"))
        rows, largest, height = rows // FAN + n_trees, -(-largest // FAN), height + 1
    return levels, roots


@contextmanager
def _unlimited_recursion(spark: SparkSession):
    """Recursive queries stop at a million rows unless told otherwise."""
    setting = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def check_rows(rows: DataFrame, work: Workspace, columns: list[str], id_col: str, group_col: str, shown: dict[str, Column] | None = None) -> DataFrame:
    """Build the tree over ``rows`` and check every row as it is shown, with ``shown`` replacing some columns.

    Returns (id, leaf, subroot, root, proof_sha256, folded_root, verified) for each
    row: the digests of the stored tree, one of the row's proof, and the root that
    the shown row leads to. ``columns`` are covered by the digests; NULL is a value
    of its own in each of them. Rows without a group form the first group. Repeated
    ids are ordered by digest; rows that are equal throughout may swap places. An
    empty table has no rows. Other columns are ignored.
    """
    leaves = rows.select(
        F.col(id_col).alias("id"), F.col(group_col).alias("grp"), row_digest(columns).alias("leaf"), row_digest(columns, shown).alias("shown")
    )
    placed, trees = _numbered(work.keep(leaves), work)
    n_leaves, largest, n_trees = trees.agg(F.coalesce(F.sum("nodes"), F.lit(0)), F.coalesce(F.max("nodes"), F.lit(0)), F.count("*")).first()
    top = 64
    placed = placed.withColumn("place", F.col("leaf_no") - F.col("tree_no")).withColumn("node", _number(0, top))
    placed = work.keep(placed.select("id", "leaf_no", "leaf", "shown", "tree", "tree_no", "nodes", "place", "node").coalesce(_tasks(n_leaves)))

    levels, subroots = _grow(placed.select("tree", "tree_no", "nodes", "place", F.col("leaf").alias("digest")), n_leaves, largest, n_trees, 0, top, "rows", work)
    subroots = work.keep_small(subroots.coalesce(_tasks(n_trees)), "subroots")
    crown = subroots.select(F.lit(0).alias("tree"), F.lit(0).alias("tree_no"), F.lit(n_trees).alias("nodes"), F.col("tree").alias("place"), "digest")
    crown_levels, root = _grow(crown, n_trees, n_trees, 1, top, top, "groups", work)

    spark, links = rows.sparkSession, "node long, parent long, before binary, after binary"
    stored = levels + crown_levels
    nodes = spark.read.schema(links).parquet(*stored) if stored else spark.createDataFrame([], links)
    with _unlimited_recursion(spark):
        steps = spark.sql(CLIMB, leaves=placed, nodes=nodes)
        path = F.array_sort(F.collect_list(F.struct("step", "siblings")))
        ends = steps.groupBy("leaf_no", "id", "tree").agg(path.alias("path"), F.max_by("folded", "step").alias("folded"))
        met = F.transform(F.slice("path", F.lit(2), F.size("path")), lambda x: _hex(x["siblings"]))
        proven = work.keep(
            ends.select("id", "tree", _hex(F.col("path")[0]["siblings"]).alias("leaf"), F.sha2(F.array_join(met, ""), 256).alias("proof_sha256"), _hex("folded").alias("folded_root"))
        )
    top_digest = root.select(_hex("digest")).first()
    whole = proven.join(subroots.select("tree", _hex("digest").alias("subroot")), "tree").withColumn("root", F.lit(top_digest and top_digest[0]))
    return whole.select("id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Proofs of all documents, half of which are shown with their line breaks deleted."""
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    shown = F.when(altered, F.replace(F.col("text"), F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    checked = check_rows(
        corpus_table(spark, root, "documents"), Workspace(spark, "merkle-manifest"), ["doc_id", "source", "lang", "n_chars", "text"], "doc_id", "source", {"text": shown}
    )
    return checked.withColumnRenamed("id", "doc_id")
