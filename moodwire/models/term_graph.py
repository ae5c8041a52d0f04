"""A bipartite graph of posts and terms, for iterative algorithms.

These algorithms store their vectors as columns of one table with a row per term. Vector arithmetic
is then a projection, and the table is materialized once per pass over the posts.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.functions.text import words
from moodwire.operators.joins import fits_broadcast, find_hot_keys, join_skewed
from moodwire.workspace import cached, truncate_lineage


class TermGraph:
    """A bipartite graph linking posts to the distinct terms in their text.

    Posts with the same terms collapse into one ``post`` with a ``copies`` count, so duplicates add
    no edges. ``vocabulary`` holds each ``term`` with its number of ``posts`` and their totals for
    each of the ``sum_columns``.
    """

    def __init__(self, posts: DataFrame, *sum_columns: str):
        sums = [F.sum(name).alias(name) for name in sum_columns]
        terms = F.sort_array(F.array_distinct(words("text"))).alias("terms")
        deduped = posts.groupBy(terms).agg(F.count("*").alias("copies"), *sums)
        # A generated key is only stable once it is materialized.
        self._posts = truncate_lineage(
            deduped.withColumn("post", F.monotonically_increasing_id())
        )
        by_term = _build_edges(self._posts).groupBy("term")
        self.vocabulary = by_term.agg(F.sum("copies").alias("posts"), *sums)

    @contextmanager
    def among(self, terms: DataFrame) -> Iterator["Subgraph"]:
        """Yield the subgraph for a subset of the vocabulary, ignoring edges to other terms."""
        num_partitions = int(
            terms.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        posts = self._posts.select("post", "terms", "copies").repartition(
            num_partitions, "post"
        )
        with cached(posts.sortWithinPartitions("post")) as cached_posts:
            yield Subgraph(cached_posts, truncate_lineage(terms))


class Subgraph:
    """Cached, pre-partitioned posts and the ``terms`` whose values are joined to them."""

    def __init__(self, posts: DataFrame, terms: DataFrame):
        self.terms, self._posts = terms, posts
        self._hot_terms = (
            None if fits_broadcast(terms) else find_hot_keys(terms, ["term"], "posts")
        )

    def spread(self, terms: DataFrame, value_col: str, mean: bool = False) -> DataFrame:
        """Propagate a column from terms to posts and back, and materialize the updated terms.

        A post takes the sum, or mean, of its terms; ``received`` is the sum over a term's posts.
        """
        edges = _build_edges(self._posts)
        values = terms.select("term", value_col)
        if self._hot_terms is None:
            joined = edges.join(F.broadcast(values), "term")
        else:
            joined = join_skewed(edges, values, self._hot_terms)
        post_values = joined.groupBy("post").agg(
            (F.avg if mean else F.sum)(value_col).alias("sent")
        )
        contribs = _build_edges(self._posts.join(post_values.hint("merge"), "post"))
        sums = contribs.groupBy("term").agg(
            F.sum(F.col("sent") * F.col("copies")).alias("received")
        )
        # Use a union because a join would multiply Spark's size estimates on every pass.
        unioned = terms.drop("received").unionByName(sums, allowMissingColumns=True)
        merged = unioned.groupBy("term").agg(
            *(F.max(c).alias(c) for c in unioned.drop("term").columns)
        )
        return truncate_lineage(merged.filter(F.col("posts").isNotNull()))


def _build_edges(posts: DataFrame) -> DataFrame:
    return posts.withColumn("term", F.explode("terms")).drop("terms")
