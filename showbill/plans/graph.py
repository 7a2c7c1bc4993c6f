"""The related-artist graph: reach from a seed, connected components, link rank.

Vertices are artist ids; edges come from each artist's current related-artist
answer (``artist_id -> rel_id``).  All three algorithms are iterations of
joins and aggregates over the edge table, with the per-vertex state
materialised every round so lineage stays one round deep.  Hub artists (many
edges on one key) meet a per-vertex state table of one row per key, so the
edge side of each join is the only side that can be skewed, which adaptive
execution splits at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from showbill.operators.components import components
from showbill.operators.reuse import materialize
from showbill.plans.analytics import seed_artist
from showbill.plans.listings import ListingBuild
from showbill.sources import responses as rs
from showbill.sources.tables import Inputs

REACH_HOPS = 3
RANK_ITERATIONS = 20
RANK_DAMPING = 0.85


def related_graph_edges(related_responses: DataFrame) -> DataFrame:
    """Directed edges src -> dst from current related answers, NULL targets dropped."""
    edges = rs.related_edges(related_responses).where(F.col("rel_id").isNotNull())
    return edges.select(F.col("artist_id").alias("src"), F.col("rel_id").alias("dst"))


def reach_within(seed: DataFrame, edges: DataFrame, hops: int = REACH_HOPS) -> DataFrame:
    """Vertices reachable from the seed ids in 1..hops edges, with the fewest hops."""
    edges = materialize(edges.distinct())
    visited = materialize(seed.select("id").distinct().withColumn("hops", F.lit(0)))
    frontier = visited.select("id")
    for hop in range(1, hops + 1):
        reached = frontier.join(edges, frontier["id"] == edges["src"]).select(F.col("dst").alias("id")).distinct()
        new = materialize(reached.join(visited, "id", "left_anti"))
        visited = materialize(visited.unionByName(new.withColumn("hops", F.lit(hop))))
        frontier = new
    return visited.where(F.col("hops") > 0).select(F.col("id").alias("artist_id"), F.col("hops").cast("int").alias("hops"))


def related_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists within three related-artist hops of the most-listed artist."""
    inputs = Inputs(spark, data_dir)
    seed = materialize(seed_artist(ListingBuild(inputs)).select(F.col("artist_id").alias("id")))
    return reach_within(seed, related_graph_edges(inputs.related_responses))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest id of its (undirected) component.

    Vertices without links to others are their own component.
    """
    ends = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    found = components(edges.select("src", "dst"), materialize).withColumnRenamed("node", "id")
    return ends.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("label"))


def related_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the related-artist graph, named by their smallest id."""
    edges = related_graph_edges(Inputs(spark, data_dir).related_responses)
    return connected_components(edges).select(F.col("id").alias("artist_id"), F.col("label").alias("component"))


def link_rank(edges: DataFrame, iterations: int = RANK_ITERATIONS, damping: float = RANK_DAMPING) -> DataFrame:
    """Power iteration of link analysis with dangling mass spread evenly.

    Duplicate edges and self-links are removed; every vertex starts at 1/N;
    each step gives (1 - d)/N + d * (inbound share + dangling mass / N).
    The dangling mass is summed while a round's scores are stored, so a round
    is one job.  All tables grow with the graph, so joins are merge joins: a
    broadcast would bring one of them to the driver in every round.
    """
    links = materialize(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    out_degree = links.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = materialize(links.join(out_degree.hint("merge"), "src").select("src", "dst", (1.0 / F.col("deg")).alias("w")))
    ends = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    vertices = materialize(
        ends.join(out_degree.select(F.col("src").alias("id"), F.lit(False).alias("dangling")).hint("merge"), "id", "left").select(
            "id", F.coalesce("dangling", F.lit(True)).alias("dangling")
        )
    )
    n, ends_here = vertices.agg(F.count("*"), F.count_if("dangling")).first()
    scores = vertices.withColumn("score", F.lit(1.0 / max(n, 1)))
    dangling = ends_here / max(n, 1)
    for _ in range(iterations if n else 0):
        inbound = (
            weighted.join(scores.select("id", "score").hint("merge"), weighted["src"] == scores["id"])
            .groupBy("dst")
            .agg(F.sum(F.col("score") * F.col("w")).alias("share"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        following = vertices.join(inbound.hint("merge"), vertices["id"] == inbound["dst"], "left").select(
            "id", "dangling", (F.lit(base) + damping * F.coalesce("share", F.lit(0.0))).alias("score")
        )
        mass = Observation()
        scores = materialize(following.observe(mass, F.sum(F.when(F.col("dangling"), F.col("score"))).alias("dangling")))
        dangling = mass.get["dangling"] or 0.0
    return scores.select("id", "score")


def related_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists scored by link analysis over the related-artist graph."""
    edges = related_graph_edges(Inputs(spark, data_dir).related_responses)
    return link_rank(edges).select(F.col("id").alias("artist_id"), "score")


def spread_genres(known: DataFrame, links: DataFrame) -> DataFrame:
    """Artists without genres get the commonest one of their neighbours: artist_id, round, genre, votes.

    ``known`` holds (artist_id, genre) and ``links`` pairs of artist ids.  An
    artist gets its genre in the first round in which a neighbour has any, so
    only artists that got theirs in the round before pass it on.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.where(a != b)
    pairs = materialize(links.select(a.alias("artist_id"), b.alias("of")).union(links.select(b, a)).distinct())
    fresh, settled, found, turn = known, known.select("artist_id").distinct(), None, 0
    while True:
        turn += 1
        asked = pairs.join(settled, "artist_id", "left_anti")
        votes = asked.join(fresh.withColumnRenamed("artist_id", "of"), "of").groupBy("artist_id", "genre").agg(F.count("*").alias("votes"))
        best = votes.groupBy("artist_id").agg(F.min(F.struct((-F.col("votes")).alias("fewer"), "genre")).alias("best"))
        fresh = materialize(best.select("artist_id", F.lit(turn).alias("round"), "best.genre", (-F.col("best.fewer")).alias("votes")))
        found = fresh if found is None else found.union(fresh)
        if fresh.isEmpty():
            return found
        settled, fresh = settled.union(fresh.select("artist_id")), fresh.select("artist_id", "genre")


def inferred_genres(inputs: Inputs, known: DataFrame) -> DataFrame:
    return spread_genres(known, related_graph_edges(inputs.related_responses))


def inferred_artist_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres of artists that have none, taken from related artists, so that genre filters find their shows."""
    inputs = Inputs(spark, data_dir)
    return inferred_genres(inputs, materialize(rs.listed_genres(inputs.search_responses, inputs.related_responses)))
