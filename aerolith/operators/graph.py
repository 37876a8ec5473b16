"""Route-network algorithms as iterative DataFrame jobs.

The graph is built by aggregation: one edge per distinct (origin,
destination) pair with its flight count, so its size follows the number of
routes, not flights.  Each algorithm iterates joins and aggregations over
that edge table; the iterated state is checkpointed into the shared
checkpoint folder (``cut_lineage``), so long iterations neither grow the plan
nor depend on lost executors' shuffle files.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolith.session import cut_lineage

log = logging.getLogger(__name__)

# Checkpoint the iterated state every this many rounds.
CHECKPOINT_EVERY = 5


def route_pairs(raw: DataFrame) -> DataFrame:
    """Rows per (ORIGIN, DEST) as they appear, NULLs and same-airport rows included.

    One partially aggregated pass over the flights; nodes and edges are both
    derived from this small table, so the flights are read once.
    """
    return raw.groupBy("ORIGIN", "DEST").agg(F.count(F.lit(1)).alias("n"))


def route_edges(pairs: DataFrame) -> DataFrame:
    """Directed weighted edges (src, dst, w): both codes non-NULL and different."""
    ok = F.col("ORIGIN").isNotNull() & F.col("DEST").isNotNull() & (F.col("ORIGIN") != F.col("DEST"))
    return pairs.where(ok).select(F.col("ORIGIN").alias("src"), F.col("DEST").alias("dst"), F.col("n").alias("w"))


def airports(pairs: DataFrame) -> DataFrame:
    """Nodes: distinct non-NULL codes appearing as ORIGIN or DEST."""
    ends = pairs.select(F.explode(F.array("ORIGIN", "DEST")).alias("id"))
    return ends.where(F.col("id").isNotNull()).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """(id, component): for each node with an edge (src, dst), the smallest id of its undirected component.

    Every round links all neighbours of a node to the smallest one, first the
    larger neighbours, then the smaller, until each component is a star
    around its smallest node.  Chains shrink by a constant factor a round, so
    the number of rounds follows the logarithm of the longest one.
    """
    def to_least(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("src").agg(F.min("dst").alias("_least"))
        return pairs.join(least, "src").withColumn("_least", F.least("src", "_least"))

    def stars(pairs: DataFrame) -> DataFrame:
        """(src, dst) with src > dst."""
        both = pairs.unionAll(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        larger = to_least(both).where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("_least").alias("dst"))
        smaller = to_least(larger.distinct())
        moved = smaller.select(F.explode(F.array("src", "dst")).alias("src"), F.col("_least").alias("dst"))
        return moved.where(F.col("src") != F.col("dst")).distinct()

    now = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    before = None
    while True:
        now = cut_lineage(stars(now))
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = now.select(F.col("dst").alias("id")).distinct()
    return now.select(F.col("src").alias("id"), F.col("dst").alias("component")).unionAll(
        roots.select("id", F.col("id").alias("component")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): each node labelled with the smallest id of its undirected component."""
    return nodes.select("id").join(component_labels(edges), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))


def weighted_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
                  rounds: int = 200, rel_tol: float = 1e-4) -> DataFrame:
    """(id, rank): flight-weighted PageRank with uniform teleport and dangling mass.

    r(b) = (1 - d) / N + d x (sum over a of r(a) w(a, b) / W(a) + dangling / N),
    where dangling is the rank held by nodes without outgoing flights.  The
    ranks sum to 1, so the teleport and dangling terms together equal
    (1 - d x inflow total) / N: one normalising sum over the rank table (one
    row per airport) replaces a separate dangling-mass aggregate.  Iteration
    stops once no rank moves by more than ``rel_tol`` relative between
    checkpoints.
    """
    n = float(nodes.count())
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_total"))
    trans = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_total")).alias("p"))
    trans = cut_lineage(trans)
    ids = cut_lineage(nodes.select("id"))
    # Warm start from each airport's share of arriving flights, which is
    # close to the stationary rank on traffic networks and sums to 1.
    arriving = edges.groupBy(F.col("dst").alias("id")).agg(F.sum("w").alias("a"))
    share = arriving.select("id", (F.col("a") / F.sum("a").over(Window.partitionBy())).alias("s"))
    ranks = cut_lineage(ids.join(share, "id", "left").select(
        "id", (F.lit((1.0 - damping) / n) + F.lit(damping) * F.coalesce("s", F.lit(0.0))).alias("r")))
    everything = Window.partitionBy()
    zero = ids.select("id", F.lit(0.0).alias("x"))
    done = 0
    for i in range(1, rounds + 1):
        # Every node receives at least a zero contribution, so one aggregation
        # yields the inflow of all nodes without a join back onto the node list.
        flow = trans.join(ranks.select(F.col("id").alias("src"), "r"), "src").select(
            F.col("dst").alias("id"), (F.col("r") * F.col("p")).alias("x"))
        u = flow.unionAll(zero).groupBy("id").agg((F.lit(damping) * F.sum("x")).alias("u"))
        new = u.select("id", (F.col("u") + (F.lit(1.0) - F.sum("u").over(everything)) / F.lit(n)).alias("r"))
        if i % CHECKPOINT_EVERY == 0 or i == rounds:
            new = cut_lineage(new)
            moved = new.join(ranks.select("id", F.col("r").alias("old")), "id").select(
                F.max(F.abs(F.col("r") - F.col("old")) / F.col("r"))).first()[0]
            ranks = new
            done = i
            if moved is not None and moved < rel_tol:
                break
        else:
            ranks = new
    else:
        raise RuntimeError(f"the rank still moved by more than {rel_tol} after {rounds} rounds")
    log.info("weighted rank stopped after %d rounds", done)
    return ranks.select("id", F.col("r").alias("rank"))


def hops_from(source: str, edges: DataFrame) -> DataFrame:
    """(id, hops): fewest directed edges from ``source`` to every reachable node.

    One round per hop, until a round reaches no new node; each stores the
    nodes reached so far once.
    """
    pairs = cut_lineage(edges.select("src", "dst").distinct())
    reached = edges.sparkSession.createDataFrame([(source, 0)], "id string, hops int")
    hops = 0
    while not (frontier := reached.where(F.col("hops") == hops)).isEmpty():
        hops += 1
        new = (frontier.select(F.col("id").alias("src")).join(pairs, "src").select(F.col("dst").alias("id")).distinct()
               .join(reached, "id", "left_anti").withColumn("hops", F.lit(hops)))
        reached = cut_lineage(reached.unionAll(new))
    return reached


def tree_paths(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """(id, path): a shortest path to every node from the one of ``roots`` (id) in its component, both ends included.

    ``edges`` holds both directions.  One round per hop, until a round reaches no new node.
    """
    frontier = reached = cut_lineage(roots.select("id", F.array("id").alias("path")))
    while not frontier.isEmpty():
        steps = frontier.join(edges, F.col("id") == F.col("src")).select(F.col("dst").alias("id"), F.concat("path", F.array("dst")).alias("path"))
        frontier = cut_lineage(steps.join(reached, "id", "left_anti").groupBy("id").agg(F.min("path").alias("path")))
        reached = reached.unionAll(frontier)
    return reached


def cut_nodes(edges: DataFrame) -> DataFrame:
    """(id, parts, cut_off): nodes whose removal splits their component, into how many parts, and the nodes outside the largest.

    Without a node v, the spanning tree falls into the subtrees of v's children and
    the rest above v.  An edge joins two of these pieces exactly if v lies
    inside the tree path between its ends, so each edge is handed to the nodes of
    that path only, and the pieces' components are v's parts.  Rows grow with
    edges times the network's depth, which is a few hops for airports.
    """
    # Stored first, since both directions are read from it and the edges may stand for all flights.
    pairs = cut_lineage(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    both = cut_lineage(pairs.unionAll(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    components = component_labels(both)
    paths = cut_lineage(tree_paths(both, components.select(F.col("component").alias("id")).distinct()))

    # Pieces: (node, child) for the subtree of each child, (node, node) for the rest above.
    below = paths.select(F.explode("path").alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("size"))
    placed = paths.join(below, "id").select("id", "size", F.element_at("path", 1).alias("root"), F.try_element_at("path", F.lit(-2)).alias("parent"))
    whole = placed.where("parent IS NULL").select("root", F.col("size").alias("all"))
    subtrees = placed.where("parent IS NOT NULL")
    pieces = subtrees.select(F.struct(F.col("parent").alias("node"), F.col("id").alias("piece")).alias("id"), "size").unionAll(
        subtrees.join(whole, "root").select(F.struct(F.col("id").alias("node"), F.col("id").alias("piece")), F.col("all") - F.col("size")))

    def piece(node: Column, of: Column) -> Column:
        return F.struct(node.alias("node"), of.alias("piece"))

    def climbed(path: Column) -> Column:
        """Links from the piece below to the piece above, for the nodes between the fork and the path's end."""
        inner = F.slice(path, F.col("fork") + 1, F.greatest(F.size(path) - F.col("fork") - 1, F.lit(0)))
        return F.transform(inner, lambda v, i: F.struct(
            piece(v, F.get(path, F.col("fork") + i + 1)).alias("src"), piece(v, v).alias("dst")))

    a, b = F.col("a"), F.col("b")
    ends = (both.where(F.col("src") < F.col("dst")).join(paths.select(F.col("id").alias("src"), F.col("path").alias("a")), "src")
            .join(paths.select(F.col("id").alias("dst"), F.col("path").alias("b")), "dst")
            .withColumn("fork", F.size(F.filter(F.arrays_zip("a", "b"), lambda p: p["a"] == p["b"]))))
    at_fork = F.when((F.size(a) > F.col("fork")) & (F.size(b) > F.col("fork")), F.array(F.struct(
        piece(F.get(a, F.col("fork") - 1), F.get(a, F.col("fork"))).alias("src"),
        piece(F.get(a, F.col("fork") - 1), F.get(b, F.col("fork"))).alias("dst"))))
    links = ends.select(F.explode(F.concat(climbed(a), climbed(b), F.coalesce(at_fork, F.slice(climbed(a), 1, 0)))).alias("l")).select("l.src", "l.dst")
    parts = connected_components(pieces, cut_lineage(links.distinct())).join(pieces, "id").groupBy(
        F.col("id.node").alias("id"), "component").agg(F.sum("size").alias("size"))
    return parts.groupBy("id").agg(F.count(F.lit(1)).alias("parts"), (F.sum("size") - F.max("size")).alias("cut_off")).where("parts > 1")
