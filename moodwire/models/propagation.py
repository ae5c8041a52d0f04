"""Label propagation to estimate valences for slang and other terms missing from the lexicon."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.models.term_graph import TermGraph


def propagate_term_polarity(
    posts: DataFrame, lexicon: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Propagate lexicon valences to unknown terms through co-occurrence in posts.

    Each iteration scores a post as the mean of its valence terms and unknown terms, then scores
    each unknown term as the mean of its posts. Lexicon valences stay fixed, and unknown terms
    start at 0. Returns each unknown ``term`` with its ``posts`` count and its ``polarity``.
    """
    graph = TermGraph(posts)
    is_unknown = F.isnull("weight")
    terms = graph.vocabulary.join(lexicon, "term", "left")
    terms = terms.filter(is_unknown | (F.col("kind") == "valence")).select(
        "term", "posts", "weight"
    )
    with graph.among(terms) as subgraph:
        terms = subgraph.terms.withColumn("polarity", F.zeroifnull("weight"))
        for _ in range(num_iterations):
            polarity = F.coalesce("weight", F.col("received") / F.col("posts"))
            terms = subgraph.spread(terms, "polarity", mean=True).withColumn(
                "polarity", polarity
            )
    return terms.filter(is_unknown).select("term", "posts", "polarity")
