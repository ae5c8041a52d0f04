"""Ridge regression for learning an interpretable domain lexicon from labelled posts.

The normal equations are solved by conjugate gradients, one pass over the posts per iteration.
Unlike MLlib's regression, this has no vocabulary size limit and bounds the error of every weight.
"""

import math

import numpy as np
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.functions.expressions import build_map_lookup
from moodwire.functions.text import words
from moodwire.models.evaluation import usable
from moodwire.models.term_graph import Subgraph, TermGraph

# How many of the most frequent terms are solved for jointly in each iteration.
JOINT_TERMS = 1200

_MOST_STEPS = 2000


def learn_term_weights(
    labeled: DataFrame,
    min_posts: int = 5,
    penalty: float = 10.0,
    tolerance: float = 0.005,
) -> DataFrame:
    """Fit a ``weight`` for each ``term`` that occurs in at least ``min_posts`` labelled ``posts``.

    A post's prediction is the sum of the weights of its distinct terms, and its target is 1, 0
    or -1. The weights minimise the squared errors plus ``penalty`` times the squared weights,
    and each lies within ``tolerance`` of its value at that minimum.
    """
    label = F.col("label")
    target = (
        F.when(label == "positive", 1.0).when(label == "negative", -1.0).otherwise(0.0)
    )
    examples = usable(labeled).select("text", target.alias("target"))
    graph = TermGraph(examples, "target")
    with graph.among(graph.vocabulary.filter(F.col("posts") >= min_posts)) as subgraph:
        top_terms = subgraph.terms.orderBy(F.desc("posts"), "term").limit(JOINT_TERMS)
        doc_freqs = dict(top_terms.select("term", "posts").collect())
        inverse = np.linalg.inv(
            _compute_cooccurrence_matrix(examples, doc_freqs)
            + penalty * np.eye(len(doc_freqs))
        )
        return _solve_conjugate_gradient(
            subgraph, list(doc_freqs), inverse, penalty, tolerance
        )


def _solve_conjugate_gradient(
    graph: Subgraph,
    joint_terms: list[str],
    inverse: np.ndarray,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Solve for the weights using preconditioned conjugate gradients.

    The preconditioner estimates each weight's remaining error. Frequent terms that co-occur in
    fixed phrases slow convergence, so ``joint_terms`` use the exact ``inverse`` of their block.
    Rarer terms use a diagonal (Jacobi) approximation.
    """
    weight, residual, direction = map(F.col, ("weight", "residual", "direction"))
    joint_index = build_map_lookup(
        {term: i for i, term in enumerate(joint_terms)}, "INT"
    )(F.col("term"))
    initial_state = {
        "weight": F.lit(0.0),
        "direction": F.lit(0.0),
        "place": joint_index,
    }
    terms = graph.terms.withColumnRenamed("target", "residual").withColumns(
        initial_state
    )
    diagonal_correction = residual / (F.col("posts") + penalty)
    is_joint = F.isnotnull("place")
    joint_entry = F.when(is_joint, F.struct("place", "residual"))
    previous_rho = math.inf
    for _ in range(_MOST_STEPS):
        residual_norm_sq, rho, joint_residuals = terms.agg(
            F.zeroifnull(F.sum(residual * residual)),
            F.zeroifnull(F.sum(F.when(~is_joint, residual * diagonal_correction))),
            F.sort_array(F.collect_list(joint_entry))["residual"],
        ).head()
        # No eigenvalue of the system is below the penalty, so this bounds every weight's error.
        if math.sqrt(residual_norm_sq) / penalty <= tolerance:
            return terms.select("term", "posts", "weight")
        joint_corrections = inverse @ joint_residuals
        rho += float(joint_corrections @ joint_residuals)
        correction = build_map_lookup(
            dict(zip(joint_terms, joint_corrections, strict=True)), "DOUBLE"
        )(F.col("term"))
        next_direction = F.coalesce(correction, diagonal_correction) + direction * (
            rho / previous_rho
        )
        terms = graph.spread(terms.withColumn("direction", next_direction), "direction")
        matvec = F.col("received") + direction * penalty
        step = rho / terms.agg(F.sum(direction * matvec)).head()[0]
        updates = {
            "weight": weight + direction * step,
            "residual": residual - matvec * step,
        }
        terms = terms.withColumns(updates)
        previous_rho = rho
    raise ArithmeticError(f"the weights did not settle within {_MOST_STEPS} steps")


def _compute_cooccurrence_matrix(
    examples: DataFrame, posts: dict[str, int]
) -> np.ndarray:
    """Derive the number of posts containing each pair of terms from the terms' correlations."""
    total = examples.count()
    counts = np.array(list(posts.values()), dtype=float)
    expected_counts = np.outer(counts, counts) / total
    if total == 1 or not posts:
        return expected_counts
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(posts), "words", "held", binary=True
    )
    vectors = vectorizer.transform(examples.select(words("text").alias("words")))
    correlations = np.nan_to_num(Correlation.corr(vectors, "held").head()[0].toArray())
    deviations = np.sqrt(counts * (1 - counts / total))
    return expected_counts + correlations * np.outer(deviations, deviations)
