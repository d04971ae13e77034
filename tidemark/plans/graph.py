"""Graph queries over ``adjacency`` (text lines) and ``node_names``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import graph as G
from tidemark.operators.communities import graph_communities
from tidemark.sources.tables import read_table, read_tables


def _degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.node_degrees(read_table(spark, tables_dir, "adjacency"))


# Usable adjacency lines and their tokens (DuckDB), mirroring the parser's rules.
_LINES_CTE = r"""
l AS (SELECT string_split(value, ' ') AS tokens FROM adjacency),
u AS (SELECT CAST(tokens[1] AS BIGINT) AS id, tokens FROM l WHERE regexp_full_match(tokens[1], '[0-9]+')),
nb AS (SELECT id, CAST(t AS BIGINT) AS neighbour
       FROM (SELECT id, unnest(tokens[2:]) AS t FROM u) WHERE regexp_full_match(t, '[0-9]+')),
deg AS (SELECT id, CAST(sum(len(tokens) - 1) AS BIGINT) AS connections FROM u GROUP BY id)
"""


def node_degrees_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _degrees(spark, tables_dir)


NODE_DEGREES_SQL = f"WITH {_LINES_CTE} SELECT id, connections FROM deg"


def adjacency_edges_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.adjacency_edges(read_table(spark, tables_dir, "adjacency"))


ADJACENCY_EDGES_SQL = f"""
WITH {_LINES_CTE}
SELECT id, neighbour, CAST(count(*) AS BIGINT) AS occurrences FROM nb GROUP BY id, neighbour
"""


def distinct_neighbour_degrees_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.distinct_neighbour_degrees(read_table(spark, tables_dir, "adjacency"))


DISTINCT_NEIGHBOUR_DEGREES_SQL = f"""
WITH {_LINES_CTE}
SELECT d.id, CAST(count(DISTINCT nb.neighbour) AS BIGINT) AS neighbours
FROM (SELECT DISTINCT id FROM u) d LEFT JOIN nb ON nb.id = d.id AND nb.neighbour <> d.id
GROUP BY d.id
"""


def degree_histogram_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.degree_histogram(_degrees(spark, tables_dir))


DEGREE_HISTOGRAM_SQL = f"""
WITH {_LINES_CTE}
SELECT connections, CAST(count(*) AS BIGINT) AS nodes FROM deg GROUP BY connections
"""


def least_connected_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.least_connected(_degrees(spark, tables_dir), read_table(spark, tables_dir, "node_names"))


LEAST_CONNECTED_SQL = f"""
WITH {_LINES_CTE},
k AS (SELECT * FROM deg ORDER BY connections, id LIMIT 10)
SELECT k.id, n.name, k.connections FROM k JOIN node_names n ON n.id = k.id
ORDER BY k.connections, k.id, n.name
"""


def most_connected_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.most_connected(_degrees(spark, tables_dir), read_table(spark, tables_dir, "node_names"))


MOST_CONNECTED_SQL = f"""
WITH {_LINES_CTE},
k AS (SELECT * FROM deg ORDER BY connections DESC, id LIMIT 10)
SELECT k.id, n.name, k.connections FROM k LEFT JOIN node_names n ON n.id = k.id
ORDER BY k.connections DESC, k.id, n.name
"""


def min_degree_nodes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.min_degree_nodes(_degrees(spark, tables_dir), read_table(spark, tables_dir, "node_names"))


MIN_DEGREE_NODES_SQL = f"""
WITH {_LINES_CTE}
SELECT d.id, n.name, d.connections FROM deg d JOIN node_names n ON n.id = d.id
WHERE d.connections = (SELECT min(connections) FROM deg)
"""


def unnamed_nodes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    adjacency, names = read_tables(spark, tables_dir, "adjacency", "node_names")
    return G.unnamed_nodes(adjacency, names)


UNNAMED_NODES_SQL = f"""
WITH {_LINES_CTE},
o AS (SELECT id, count(*) AS lines FROM u GROUP BY id),
m AS (SELECT neighbour AS id, count(*) AS mentions FROM nb GROUP BY neighbour),
ids AS (SELECT id FROM o UNION SELECT id FROM m)
SELECT ids.id, CAST(coalesce(o.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(m.mentions, 0) AS BIGINT) AS mentions
FROM ids LEFT JOIN o ON o.id = ids.id LEFT JOIN m ON m.id = ids.id
WHERE NOT EXISTS (SELECT 1 FROM node_names n WHERE n.id = ids.id)
"""


def asymmetric_edges_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.asymmetric_edges(G.adjacency_edges(read_table(spark, tables_dir, "adjacency")))


ASYMMETRIC_EDGES_SQL = f"""
WITH {_LINES_CTE},
e AS (SELECT DISTINCT id, neighbour FROM nb)
SELECT e.id, e.neighbour FROM e
WHERE e.id <> e.neighbour
  AND NOT EXISTS (SELECT 1 FROM e r WHERE r.id = e.neighbour AND r.neighbour = e.id)
"""


def approx_degree_quantiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.approx_degree_quantiles(_degrees(spark, tables_dir))


def node_components_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    adjacency = read_table(spark, tables_dir, "adjacency")
    edges = G.adjacency_edges(adjacency).select("id", "neighbour")
    nodes = (
        G.usable_lines(adjacency).select("id")
        .unionByName(edges.select(F.col("neighbour").alias("id")))
    )
    return G.connected_components(edges, nodes)


NODE_COMPONENTS_SQL = f"""
WITH RECURSIVE {_LINES_CTE},
e AS (SELECT DISTINCT id AS a, neighbour AS b FROM nb UNION SELECT DISTINCT neighbour, id FROM nb),
nodes AS (SELECT id FROM u UNION SELECT neighbour FROM nb),
reach(id, other) USING KEY (id, other) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT r.id, e.b FROM reach r JOIN e ON e.a = r.other)
SELECT id, min(other) AS component FROM reach GROUP BY id
"""


def node_clustering_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.node_clustering(read_table(spark, tables_dir, "adjacency"))


NODE_CLUSTERING_SQL = f"""
WITH {_LINES_CTE},
e AS (SELECT id AS a, neighbour AS b FROM nb WHERE id <> neighbour UNION SELECT neighbour, id FROM nb WHERE id <> neighbour),
nodes AS (SELECT id FROM u UNION SELECT neighbour FROM nb),
n AS (SELECT a AS id, count(*) AS neighbours FROM e GROUP BY a),
t AS (SELECT x.a AS id, count(*) AS triangles FROM e x JOIN e y ON x.a = y.a AND x.b < y.b
      JOIN e z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT id, coalesce(neighbours, 0) AS neighbours, coalesce(triangles, 0) AS triangles,
       CASE WHEN neighbours > 1 THEN coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2) END AS clustering
FROM nodes LEFT JOIN n USING (id) LEFT JOIN t USING (id)
"""


def node_cores_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.node_cores(read_table(spark, tables_dir, "adjacency"))


def graph_communities_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_communities(read_table(spark, tables_dir, "adjacency"))
