"""Reports on an edge list stored in text files. Each writer returns the rows it wrote.

With ``strict``, a line without a followee fails the job instead of being skipped.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.graph.degrees import TOP_FOLLOWED, top_followed
from footfall.operators.graph.edges import parse_edges
from footfall.operators.graph.pagerank import DAMPING, ITERATIONS, pagerank
from footfall.operators.graph.summary import line_summary
from footfall.sources.files import require_path_absent
from footfall.sources.tables import write_parquet
from footfall.sources.text import read_edge_lines, read_tsv, write_tsv


def read_edges(spark: SparkSession, path: str, *, strict: bool = False) -> DataFrame:
    """Read an edge list as ``follower, followee`` rows."""
    return parse_edges(read_edge_lines(spark, path), strict=strict)


def summarise_graph(spark: SparkSession, input_path: str) -> DataFrame:
    """Count the distinct fields (``num_vertices``) and distinct lines (``num_edges``)."""
    return line_summary(read_edge_lines(spark, input_path))


def write_top_followed_text(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    k: int = TOP_FOLLOWED,
    strict: bool = False,
) -> DataFrame:
    """Write ``id<TAB>count`` for the ``k`` most-followed users, highest count first."""
    require_path_absent(spark, output_path)
    top_users = top_followed(read_edges(spark, input_path, strict=strict), k)
    write_tsv(top_users, output_path)
    return read_tsv(spark, output_path, top_users.schema)


def write_top_followed_parquet(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    k: int = TOP_FOLLOWED,
    strict: bool = False,
) -> DataFrame:
    """Write ``followee, count`` for the ``k`` most-followed users as Parquet."""
    return write_parquet(
        top_followed(read_edges(spark, input_path, strict=strict), k), output_path
    )


def write_pagerank(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    keep_all_vertices: bool = False,
    num_vertices: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write ``id<TAB>rank`` lines at full precision."""
    require_path_absent(spark, output_path)
    ranks = pagerank(
        read_edges(spark, input_path, strict=strict),
        iterations,
        damping,
        keep_all_vertices=keep_all_vertices,
        num_vertices=num_vertices,
    )
    write_tsv(ranks, output_path)
    return read_tsv(spark, output_path, ranks.schema)
