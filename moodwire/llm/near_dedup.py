"""Near-duplicate detection using MinHash LSH, odd sketches and a final exact comparison.

1. Compute a signature for each text and collapse identical shingle sets into one node.
2. Compare nodes that share a band by their odd sketches, which avoids shuffling the full texts.
   Potentially similar nodes form candidate clusters.
3. Join the texts back to each cluster and verify the pairs that pass the sketch filter against the
   full shingle sets. Only verified links are used to build the connected components.

A single set, band or component may cover much of the corpus, so joins shuffle on those keys only
after separating out the skewed values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.components import connected_components
from moodwire.llm.frames import (
    ROW_KEY,
    filter_duplicate_keys,
    row_key_columns,
    save,
    make_text_udf,
)
from moodwire.llm.linking import spanning_links
from moodwire.llm.minhash import SIGNATURE_SCHEMA, SimilarityConfig
from moodwire.operators.joins import join_lookup

CHUNK_DOCS = 512
CHUNK_BYTES = 2 << 20


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    chunk_docs: int = CHUNK_DOCS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Text is split on ASCII whitespace, with ASCII lowercasing. ``component_id`` is the smallest id
    in the row's connected component of near duplicates, and ``kept`` is true if that is the row's
    own id. A text without words is never linked. Rows that share an id are each evaluated on their
    own text, and a component with only null ids has a null id and is kept. Other columns are
    ignored. Each task compares about twice ``chunk_docs`` texts at a time, which bounds its memory
    use and does not affect the result.
    """
    rows = _with_representatives(docs, similarity or SimilarityConfig(), chunk_docs)
    is_kept = F.col("doc_rank") == F.col("leader.doc_rank")
    component_id = F.when(is_kept, F.col("doc_id")).otherwise(F.col("leader.doc_rank"))
    return rows.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig | None = None,
    chunk_docs: int = CHUNK_DOCS,
) -> DataFrame:
    """Keep one row with the smallest id from each component, preserving the columns of ``docs``.

    Rows with the same id and text are deduplicated to one.
    """
    rows = _with_representatives(docs, similarity or SimilarityConfig(), chunk_docs)
    duplicate_keys = rows.filter(F.struct(*ROW_KEY) != F.col("leader")).select(*ROW_KEY)
    unique_docs = docs.select(
        *row_key_columns(), F.struct("*").alias("row")
    ).dropDuplicates(ROW_KEY)
    return unique_docs.join(duplicate_keys.distinct(), ROW_KEY, "anti").select("row.*")


def _with_representatives(
    docs: DataFrame, similarity: SimilarityConfig, chunk_docs: int
) -> DataFrame:
    """Return each row's key, shingle count and ``leader`` (the smallest key in its component)."""
    signature_udf = make_text_udf(docs.sparkSession, similarity.sign, SIGNATURE_SCHEMA)
    signatures = docs.select(
        "doc_id", *row_key_columns(), signature_udf("text").alias("signature")
    )
    signatures = save(
        signatures.select("doc_id", *ROW_KEY, "signature.*"), "signatures"
    )

    row_key = F.struct(*ROW_KEY)
    sets = signatures.filter("n_shingles > 0").groupBy("set_digest")
    sets = sets.agg(F.min(row_key), F.count("*"), F.first("bands"), F.first("sketch"))
    sets = sets.toDF("set_digest", "first_row", "n_rows", "bands", "sketch")
    sets = save(
        sets.withColumn("node", F.monotonically_increasing_id()), "shingle-sets"
    )

    candidates = save(_candidates(sets), "candidates")
    buckets = candidates.withColumn("group", F.explode("bands")).drop(
        "bands", "first_row"
    )
    links = spanning_links(
        buckets.withColumn("load", F.lit(1 / chunk_docs)), similarity
    )
    clusters = candidates.join(
        connected_components(links).toDF("node", "group"), "node"
    )
    bands = F.col("bands").alias("subgroups")
    clusters = clusters.select(
        "group", "node", "centrality", "sketch", bands, "first_row.*"
    )
    texts = docs.select(*row_key_columns(), "text").dropDuplicates(ROW_KEY)
    clusters = clusters.join(texts, ROW_KEY)
    load = F.greatest(F.lit(1 / chunk_docs), F.octet_length("text") / CHUNK_BYTES)
    clusters = save(
        clusters.withColumn("load", F.least(load, F.lit(1.0))), "neighbours"
    )
    components = connected_components(spanning_links(clusters, similarity))

    linked = components.join(sets.select("node", "first_row"), "node")
    representatives = linked.groupBy("component").agg(
        F.min("first_row").alias("leader")
    )
    sets = sets.join(
        join_lookup(components, representatives, ["component"]), "node", "left"
    )
    duplicates = sets.filter("n_rows > 1 OR leader != first_row")
    duplicates = duplicates.select(
        "set_digest", F.coalesce("leader", "first_row").alias("leader")
    )
    rows = signatures.select("doc_id", *ROW_KEY, "n_shingles", "set_digest")
    rows = join_lookup(rows, duplicates, ["set_digest"], "left")
    return rows.withColumn("leader", F.coalesce("leader", row_key))


def _candidates(sets: DataFrame) -> DataFrame:
    """Return the shingle sets that share an LSH band with another set.

    ``bands`` holds only the shared bands, and ``centrality`` is the sum of their bucket sizes.
    """
    bands = sets.select("node", F.explode("bands").alias("band"))
    shared_bands = filter_duplicate_keys(bands, "band", F.count("*").alias("members"))
    shared_bands = shared_bands.groupBy("node").agg(
        F.collect_list("band").alias("bands"), F.sum("members").alias("centrality")
    )
    return shared_bands.join(sets.select("node", "first_row", "sketch"), "node")
