"""Graph jobs over adjacency lines: degrees, named extremes, merged lists and
breadth-first distances."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from rillet.operators.bfs import arrivals, bfs_distances
from rillet.operators.influence import influence
from rillet.operators.lookup import attach_labels
from rillet.operators.triangles import neighbour_triangles, undirected
from rillet.operators.udfs import expand_rows
from rillet.sources.ingest import parse_adjacency
from rillet.sources.tables import read_table


def edge_rows(spark: SparkSession, root: str) -> DataFrame:
    """Edge rows of the adjacency lines (quarantined lines excluded)."""
    return parse_adjacency(read_table(spark, root, "graph_lines"))[0]


def links(edges: DataFrame) -> DataFrame:
    """Distinct directed links, as the search follows them."""
    return edges.where(F.col("dst").isNotNull()).select("src", "dst").distinct()


def vertex_degree(edges: DataFrame) -> DataFrame:
    """Neighbour tokens per first-token vertex; repeats count, a bare line gives 0."""
    return edges.groupBy(F.col("src").alias("vertex_id")).agg(F.count("dst").alias("degree"))


def most_connected(degrees: DataFrame, names: DataFrame, k: int = 20) -> DataFrame:
    top = degrees.orderBy(F.desc("degree"), F.asc("vertex_id")).limit(k)
    return (attach_labels(top, names, "vertex_id", ["name"], bounded=True)
            .select("vertex_id", "name", "degree").orderBy(F.desc("degree"), F.asc("vertex_id")))


def vertices_with_degree(degrees: DataFrame, names: DataFrame, degree: int = 1) -> DataFrame:
    return degrees.where(F.col("degree") == degree).join(names, "vertex_id").select("vertex_id", "name")


def least_connected(degrees: DataFrame, names: DataFrame) -> DataFrame:
    """Named vertices at the least degree of all vertices, named or not."""
    least = degrees.agg(F.min("degree").alias("degree"))
    return (degrees.join(F.broadcast(least), "degree")
            .join(names, "vertex_id").select("vertex_id", "name", "degree"))


def degree_histogram(degrees: DataFrame) -> DataFrame:
    return degrees.groupBy("degree").agg(F.count(F.lit(1)).alias("vertices")).orderBy("degree")


def hero_influence(edges: DataFrame, names: DataFrame) -> DataFrame:
    """(vertex_id, name, score): how much influential vertices link to each vertex.

    Each mention of a neighbour is a link, also of a vertex to itself.
    """
    weights = edges.where(F.col("dst").isNotNull()).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
    scores = influence(weights, vertices(edges))
    return (scores.withColumnRenamed("id", "vertex_id").join(names, "vertex_id", "left")
            .select("vertex_id", "name", "score"))


def hero_clustering(edges: DataFrame, names: DataFrame) -> DataFrame:
    """(vertex_id, name, neighbours, triangles, clustering): how many of a vertex's neighbours are linked.

    Direction, repeated mentions and links to itself don't matter; with fewer than two neighbours
    clustering is null.
    """
    counted = vertices(edges).join(neighbour_triangles(undirected(edges)), "id", "left").select(
        F.col("id").alias("vertex_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("neighbours", "triangles")])
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return counted.join(names, "vertex_id", "left").select(
        "vertex_id", "name", "neighbours", "triangles", F.when(pairs > 0, F.col("triangles") / pairs).alias("clustering"))


def vertices(edges: DataFrame) -> DataFrame:
    """Every ``id`` that lists a neighbour, is listed as one, or has a line."""
    return edges.select(F.col("src").alias("id")).union(edges.select("dst")).where(F.col("id").isNotNull()).distinct()


def merged_adjacency(edges: DataFrame) -> DataFrame:
    """One sorted neighbour list per vertex, repeats kept, empty when it lists none."""
    return (edges.groupBy(F.col("src").alias("vertex_id"))
            .agg(F.sort_array(F.collect_list("dst")).alias("neighbours")))


def graph_vertices(edges: DataFrame) -> DataFrame:
    ends = edges.select(F.col("src").alias("v")).union(
        edges.where(F.col("dst").isNotNull()).select(F.col("dst").alias("v")))
    return ends.distinct()


def search(edges: DataFrame, sources: list[int], max_hops: int = 10,
           targets: DataFrame | None = None) -> DataFrame:
    """(source, vertex_id, distance) from each given source that occurs in the graph.

    The sources are a short list, so which of them occur is found by filtering
    the edge ends on the list before the de-duplication; only matching ends are
    shuffled.
    """
    ids = [int(s) for s in dict.fromkeys(sources)]
    present = (graph_vertices(edges.where(F.col("src").isin(ids) | F.col("dst").isin(ids)))
               .where(F.col("v").isin(ids)).select(F.col("v").alias("source")))
    return bfs_distances(links(edges), present, max_hops, targets)


SEPARATION_SCHEMA = "source bigint, target bigint, distance int, arrivals bigint"


def degrees_of_separation(edges: DataFrame, source: int, target: int, max_hops: int = 10) -> DataFrame:
    """Hops from source to target and the number of edge rows arriving at that level."""
    return separation_for_pairs(edges, [(int(source), int(target))], max_hops)


def separation_for_pairs(edges: DataFrame, pairs: list[tuple[int, int]], max_hops: int = 10) -> DataFrame:
    spark = edges.sparkSession
    pair_df = spark.createDataFrame(pairs, "source bigint, target bigint")
    dist = search(edges, [s for s, _ in pairs], max_hops, targets=pair_df)
    same = pair_df.where(F.col("source") == F.col("target")).select(
        "source", F.col("target").alias("vertex_id"), F.lit(0).alias("distance"))
    dist = dist.unionByName(same).dropDuplicates(["source", "vertex_id"])
    return arrivals(edges, dist, pair_df)


def pairwise_pairs(ids: list[int]) -> list[tuple[int, int]]:
    """For positions i < j, the later id is the source and the earlier the target."""
    return [(int(ids[j]), int(ids[i])) for i in range(len(ids)) for j in range(i + 1, len(ids))]


@udtf(returnType="src: bigint, dst: bigint, line_id: bigint", useArrow=True)
class AdjacencyExpand:
    """A user table function: one adjacency line to its edge rows.

    Tokens are runs of anything but Java's white space (space, tab, line feed,
    vertical tab, form feed, carriage return), as the built-in tokenizer splits.
    """

    SEPARATOR = re.compile(r"[ \t\n\x0b\f\r]+")
    INTEGER = re.compile(r"([+-]?)0*([0-9]+)")
    LONG_DIGITS = 19
    LONG_RANGE = range(-(1 << 63), 1 << 63)

    def eval(self, line_id: int, line: str):
        tokens = [t for t in self.SEPARATOR.split(line or "") if t]
        matches = [self.INTEGER.fullmatch(t) for t in tokens]
        if not tokens or not all(m and len(m[2]) <= self.LONG_DIGITS for m in matches):
            return
        values = [int(m[1] + m[2]) for m in matches]
        if any(v not in self.LONG_RANGE for v in values):
            return
        if len(values) == 1:
            yield values[0], None, line_id
        for dst in values[1:]:
            yield values[0], dst, line_id


# ---- jobs -------------------------------------------------------------------------

def _names(spark, root):
    return read_table(spark, root, "graph_names")


def run_vertex_degree(spark: SparkSession, root: str) -> DataFrame:
    return vertex_degree(edge_rows(spark, root))


def run_most_connected_heroes(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return most_connected(vertex_degree(edge_rows(spark, root)), _names(spark, root), k)


def run_heroes_with_degree_one(spark: SparkSession, root: str, degree: int = 1) -> DataFrame:
    return vertices_with_degree(vertex_degree(edge_rows(spark, root)), _names(spark, root), degree)


def run_least_connected_heroes(spark: SparkSession, root: str) -> DataFrame:
    return least_connected(vertex_degree(edge_rows(spark, root)), _names(spark, root))


def run_hero_degree_histogram(spark: SparkSession, root: str) -> DataFrame:
    return degree_histogram(vertex_degree(edge_rows(spark, root)))


def run_hero_influence(spark: SparkSession, root: str) -> DataFrame:
    return hero_influence(edge_rows(spark, root), _names(spark, root))


def run_hero_clustering(spark: SparkSession, root: str) -> DataFrame:
    return hero_clustering(edge_rows(spark, root), _names(spark, root))


def run_merged_adjacency(spark: SparkSession, root: str) -> DataFrame:
    return merged_adjacency(edge_rows(spark, root))


def run_bfs_distances(spark: SparkSession, root: str, sources: list[int] | None = None,
                      max_hops: int = 10) -> DataFrame:
    return search(edge_rows(spark, root), [1] if sources is None else sources, max_hops)


def _ranked_ids(spark: SparkSession, root: str, k: int = 20) -> list[int]:
    """Vertex ids of the top-k degree ranking (k small rows on the driver)."""
    top = run_most_connected_heroes(spark, root, k)
    return [r.vertex_id for r in top.select("vertex_id").collect()]


def run_degrees_of_separation(spark: SparkSession, root: str, source: int | None = None,
                              target: int | None = None, max_hops: int = 10) -> DataFrame:
    """Job taking source and target; defaults are the vertices ranked 1 and 20 by degree
    (the last ranked when there are fewer).  A graph with no vertex gives one row with
    no distance."""
    if source is None or target is None:
        ranked = _ranked_ids(spark, root)
        if not ranked:
            return spark.createDataFrame([(source, target, None, 0)], SEPARATION_SCHEMA)
        source = ranked[0] if source is None else source
        target = ranked[-1] if target is None else target
    return degrees_of_separation(edge_rows(spark, root), source, target, max_hops)


def run_pairwise_separation(spark: SparkSession, root: str, ids: list[int] | None = None,
                            max_hops: int = 10) -> DataFrame:
    ids = _ranked_ids(spark, root) if ids is None else ids
    return separation_for_pairs(edge_rows(spark, root), pairwise_pairs(ids), max_hops)


def run_adjacency_expand_user_function(spark: SparkSession, root: str) -> DataFrame:
    return expand_rows(spark, read_table(spark, root, "graph_lines"), AdjacencyExpand,
                       ["line_id", "line"], "graph_lines_view")


# Edge rows in DuckDB: tokens of the trimmed line, kept when all are integers.
_EDGES_SQL = r"""
WITH t AS (
  SELECT line_id, list_filter(regexp_split_to_array(line, '\s+'), lambda x: x <> '') AS tok FROM graph_lines
), ok AS (
  SELECT line_id, tok FROM t
  WHERE len(tok) > 0 AND len(list_filter(tok, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+'))) = 0
), e AS (
  SELECT CAST(tok[1] AS BIGINT) AS src, line_id,
         CASE WHEN len(tok) = 1 THEN [NULL] ELSE tok[2:] END AS nb FROM ok
)
SELECT src, CAST(unnest(nb) AS BIGINT) AS dst, line_id FROM e
"""

PARSE_ADJACENCY_EDGES_SQL = _EDGES_SQL
ADJACENCY_EXPAND_USER_FUNCTION_SQL = _EDGES_SQL

VERTEX_DEGREE_SQL = f"SELECT src AS vertex_id, count(dst) AS degree FROM ({_EDGES_SQL}) GROUP BY src"

MOST_CONNECTED_HEROES_SQL = f"""
SELECT d.vertex_id, n.name, d.degree FROM ({VERTEX_DEGREE_SQL}) d
LEFT JOIN graph_names n ON n.vertex_id = d.vertex_id
ORDER BY d.degree DESC, d.vertex_id LIMIT 20
"""

HEROES_WITH_DEGREE_ONE_SQL = f"""
SELECT d.vertex_id, n.name FROM ({VERTEX_DEGREE_SQL}) d JOIN graph_names n ON n.vertex_id = d.vertex_id
WHERE d.degree = 1
"""

LEAST_CONNECTED_HEROES_SQL = f"""
WITH d AS ({VERTEX_DEGREE_SQL})
SELECT d.vertex_id, n.name, d.degree FROM d JOIN graph_names n ON n.vertex_id = d.vertex_id
WHERE d.degree = (SELECT min(degree) FROM d)
"""

HERO_DEGREE_HISTOGRAM_SQL = f"""
SELECT degree, count(*) AS vertices FROM ({VERTEX_DEGREE_SQL}) GROUP BY degree ORDER BY degree
"""

HERO_CLUSTERING_SQL = f"""
WITH e AS (SELECT src, dst FROM ({_EDGES_SQL})),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e WHERE dst IS NOT NULL),
n AS (SELECT src AS a, dst AS b FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst),
t AS (SELECT x.a AS id, count(*) AS triangles FROM n x JOIN n y ON x.b = y.a JOIN n z ON y.b = z.a AND z.b = x.a
      WHERE x.b < y.b GROUP BY x.a),
d AS (SELECT a AS id, count(*) AS neighbours FROM n GROUP BY a)
SELECT v.id AS vertex_id, name, coalesce(neighbours, 0) AS neighbours, coalesce(triangles, 0) AS triangles,
       CASE WHEN neighbours > 1 THEN coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2) END AS clustering
FROM v LEFT JOIN d ON d.id = v.id LEFT JOIN t ON t.id = v.id LEFT JOIN graph_names g ON g.vertex_id = v.id
"""

MERGED_ADJACENCY_SQL = f"""
SELECT src AS vertex_id, list_sort(coalesce(list(dst) FILTER (WHERE dst IS NOT NULL), []::BIGINT[])) AS neighbours
FROM ({_EDGES_SQL}) GROUP BY src
"""

BFS_DISTANCES_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({_EDGES_SQL}) WHERE dst IS NOT NULL),
v AS (SELECT src AS id FROM ({_EDGES_SQL}) UNION SELECT dst FROM e),
walk(source, vertex_id, distance) AS (
  SELECT id, id, 0 FROM v WHERE id = 1
  UNION
  SELECT w.source, e.dst, w.distance + 1 FROM walk w JOIN e ON e.src = w.vertex_id WHERE w.distance < 10
)
SELECT source, vertex_id, CAST(min(distance) AS INTEGER) AS distance FROM walk GROUP BY source, vertex_id
"""


def _separation_sql(pairs: str) -> str:
    """Distances and arrivals for the (source, target) rows of ``pairs`` (over CTE ``ids``)."""
    return f"""
WITH RECURSIVE e_rows AS ({_EDGES_SQL}),
e AS (SELECT DISTINCT src, dst FROM e_rows WHERE dst IS NOT NULL),
deg AS (SELECT src AS vertex_id, count(dst) AS degree FROM e_rows GROUP BY src),
ids AS (SELECT vertex_id, row_number() OVER (ORDER BY degree DESC, vertex_id) AS pos FROM deg QUALIFY pos <= 20),
pairs AS ({pairs}),
v AS (SELECT src AS id FROM e_rows UNION SELECT dst FROM e),
walk(source, vertex_id, distance) AS (
  SELECT DISTINCT source, source, 0 FROM pairs WHERE source IN (SELECT id FROM v)
  UNION
  SELECT w.source, e.dst, w.distance + 1 FROM walk w JOIN e ON e.src = w.vertex_id WHERE w.distance < 10
),
d AS (SELECT source, vertex_id, min(distance) AS distance FROM walk GROUP BY ALL),
pd AS (SELECT p.source, p.target, CASE WHEN p.source = p.target THEN 0 ELSE d.distance END AS distance
       FROM pairs p LEFT JOIN d ON d.source = p.source AND d.vertex_id = p.target),
arr AS (SELECT pd.source, pd.target, count(*) AS arrivals
        FROM pd JOIN e_rows r ON r.dst = pd.target
        JOIN d ON d.source = pd.source AND d.vertex_id = r.src AND d.distance = pd.distance - 1
        WHERE pd.distance > 0 GROUP BY ALL)
SELECT pd.source, pd.target, CAST(pd.distance AS INTEGER) AS distance,
       CAST(coalesce(arr.arrivals, 0) AS BIGINT) AS arrivals
FROM pd LEFT JOIN arr ON arr.source = pd.source AND arr.target = pd.target
"""


DEGREES_OF_SEPARATION_SQL = _separation_sql(
    "SELECT a.vertex_id AS source, b.vertex_id AS target FROM ids a, ids b WHERE a.pos = 1 AND b.pos = 20")

PAIRWISE_SEPARATION_SQL = _separation_sql(
    "SELECT j.vertex_id AS source, i.vertex_id AS target FROM ids i JOIN ids j ON i.pos < j.pos")
