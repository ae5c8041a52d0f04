"""A small English starter lexicon. Use a larger or trained lexicon in production."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Common sentiment terms, keyed by (kind, weight).
TERMS = {
    ("valence", 3.0): """
        adore amazing awesome best brilliant delighted excellent fantastic flawless love loved
        loves outstanding perfect superb thrilled wonderful
    """,
    ("valence", 2.0): """
        admire appreciate beautiful better charming delicious enjoy enjoyed friendly fun generous
        glad good grateful great happy helpful impressed impressive lovely nice pleasant pleased
        recommend reliable satisfied thanks win
    """,
    ("valence", 1.0): """
        affordable clean clear comfortable decent easy fair fast fine fixed fresh handy okay polite
        quick safe smooth solid stable useful worth
    """,
    ("valence", -1.0): """
        bland clumsy confusing delay delayed dull expensive flaky late mediocre messy missing noisy
        odd slow stale stuck tedious unclear
    """,
    ("valence", -2.0): """
        angry annoyed annoying bad blame boring broken buggy crash crashed crashes dirty
        disappointed disappointing dislike fail failed fails frustrating overpriced painful poor
        problem regret rude sad ugly unfair unhappy unreliable useless waste worse wrong
    """,
    ("valence", -3.0): """
        appalling awful disaster disgusting dreadful fraud furious hate hated hates horrible loathe
        nightmare scam terrible unacceptable worst
    """,
    (
        "booster",
        0.293,
    ): "absolutely completely extremely hugely really so totally truly very",
    ("booster", -0.293): "barely fairly mildly partly slightly somewhat",
    (
        "negator",
        0.0,
    ): "cannot cant doesnt dont hardly isnt neither never no nor not without wont",
}


def load_english_terms(spark: SparkSession) -> DataFrame:
    """Return the lexicon as a DataFrame with ``term``, ``kind`` and ``weight`` columns."""
    terms = [
        {"term": term, "kind": kind, "weight": weight}
        for (kind, weight), words in TERMS.items()
        for term in words.split()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(terms))
