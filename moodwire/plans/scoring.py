"""Queries for sentiment scoring and lexicon maintenance."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from moodwire.operators import lexicon_reports, maintenance, scoring
from moodwire.operators.lexicon import Lexicon, update_lexicon
from moodwire.operators.parsing import parse_posts
from moodwire.plans import sql
from moodwire.plans.run import RunContext
from moodwire.schemas import PARTITION_OFFSET_COLUMNS
from moodwire.sources.datasets import Dataset


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored text from -1 to 1 with the lexicon and its rules."""
    ctx = RunContext(spark, data_dir)
    texts = ctx.data.spread_table("stored_posts").select("id", "text")
    return scoring.score_sentiment(texts, ctx.lexicon)


SCORE_SENTIMENT_SQL = f"""
    WITH {sql.POST_SCORES_SQL}
    SELECT id, text, score AS sentiment_score FROM stored_posts {sql.JOIN_SCORES_SQL}
"""


def score_with_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every topic message with the full rule set: idioms, emoticons and special cases."""
    ctx = RunContext(spark, data_dir)
    posts = parse_posts(ctx.data.spread_table("raw_messages")).select(
        *PARTITION_OFFSET_COLUMNS, "id", "text"
    )
    return scoring.full_rules_scorer(ctx.lexicon)(posts)


def score_with_custom_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every topic message with a plain Python function that raises on some texts.

    The function compares positive and negative word counts, and divides by zero if both are zero.
    """
    dataset = Dataset(spark, data_dir)

    def tokenize(text: str) -> list[str]:
        return text.lower().split(" ")

    def build_polarity_scorer(valences: Mapping[str, float]) -> scoring.TextScorer:
        def score(text: str) -> float:
            weights = [valences.get(token, 0) for token in tokenize(text)]
            num_positive = sum(w > 0 for w in weights)
            num_negative = sum(w < 0 for w in weights)
            return (num_positive - num_negative) / (num_positive + num_negative)

        return score

    scorer = scoring.build_custom_lexicon_scorer(
        build_polarity_scorer, tokenize, dataset.table("sentiment_lexicon")
    )
    posts = parse_posts(dataset.spread_table("raw_messages")).select(
        *PARTITION_OFFSET_COLUMNS, "text"
    )
    return scorer(posts).drop("text")


SCORE_WITH_CUSTOM_SCORER_SQL = f"""
    WITH {sql.PARSED_TOPIC_SQL},
    pieces AS (
        SELECT topic_partition, topic_offset,
               unnest(string_split(lower(coalesce(text, '')), ' ')) AS piece
        FROM parsed)
    SELECT topic_partition, topic_offset, coalesce(avg(sign(weight)), 0) AS sentiment_score
    FROM pieces LEFT JOIN sentiment_lexicon ON term = piece AND kind = 'valence' AND weight <> 0
    GROUP BY ALL
"""


def score_by_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored post's min, max and mean sentence score, and flag mixed sentiment."""
    ctx = RunContext(spark, data_dir)
    posts = ctx.data.spread_table("stored_posts").select("id", "text")
    return scoring.score_by_sentence(posts, ctx.lexicon).drop("text")


SCORE_BY_SENTENCE_SQL = rf"""
    WITH pieces AS (
        SELECT whole,
               unnest(string_split(
                   regexp_replace(whole, '([.!?])[[:space:]]', '\1' || chr(10), 'g'), chr(10)))
                   AS text
        FROM (SELECT DISTINCT text AS whole FROM stored_posts)),
    texts AS (SELECT * FROM pieces WHERE len({sql.TOKENS_SQL}) > 0),
    {sql.GIVEN_LEXICON_SQL}, {sql.SCORES_SQL},
    summaries AS (
        SELECT whole, count(*) AS found, min(score) AS min_score, max(score) AS max_score,
               avg(score) AS mean_score
        FROM texts {sql.JOIN_SCORES_SQL} GROUP BY ALL)
    SELECT id, coalesce(found, 0)::INTEGER AS sentences, min_score, max_score, mean_score,
           coalesce(min_score < -0.05 AND max_score > 0.05, false) AS mixed
    FROM stored_posts LEFT JOIN summaries ON whole = text
"""


def merge_lexicon_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a user's file into the lexicon, writing the new lexicon and the rejected lines."""
    ctx = RunContext(spark, data_dir)
    terms = ctx.data.table("sentiment_lexicon")
    lines = ctx.data.table("lexicon_lines")
    return update_lexicon(terms, lines, ctx.path("lexicon"))


MERGE_LEXICON_FILE_SQL = r"""
    WITH lines AS (
        SELECT line_no, list_transform(
                   string_split(line, chr(9)),
                   lambda field: regexp_replace(field, '^[[:space:]]+|[[:space:]]+$', '', 'g'))
                   AS parts
        FROM lexicon_lines),
    edits AS (
        SELECT lower(parts[1]) AS term, arg_max(parts[2], line_no)::DOUBLE AS edited FROM lines
        WHERE parts[1] <> '' AND regexp_full_match(parts[2], '[+-]?[0-9]+(\.[0-9]+)?') GROUP BY ALL)
    SELECT term, if(edited IS NULL, old.kind, 'valence') AS kind,
           coalesce(edited, old.weight) AS weight,
           CASE WHEN old.kind IS NULL THEN 'added'
                WHEN edited IS NULL OR (old.kind = 'valence' AND old.weight = edited) THEN 'kept'
                ELSE 'changed' END AS change
    FROM sentiment_lexicon old FULL JOIN edits USING (term)
"""


def rescore_after_lexicon_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the stored posts into a new table using the merged lexicon, saved alongside it."""
    ctx = RunContext(spark, data_dir)
    terms = ctx.data.table("sentiment_lexicon")
    lines = ctx.data.table("lexicon_lines")
    scorer = scoring.lexicon_scorer(
        Lexicon(update_lexicon(terms, lines, ctx.path("lexicon")))
    )
    table = ctx.warehouse(maintenance.RESCORED_POST_SCHEMA)
    table.replace(maintenance.rescore(ctx.data.spread_table("stored_posts"), scorer))
    return table.read().drop("event_date")


RESCORE_AFTER_LEXICON_UPDATE_SQL = f"""
    WITH {sql.STORED_POSTS_SQL}, texts AS (SELECT text FROM posts),
    lexicon AS ({MERGE_LEXICON_FILE_SQL}), {sql.SCORES_SQL}
    SELECT {sql.POST_SQL}, processed_at, posts.sentiment_score AS previous_score,
           score AS sentiment_score, label <> {sql.LABEL_OF_SQL.format("score")} AS label_changed
    FROM posts {sql.JOIN_SCORES_SQL}
"""


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of stored labels against the lexicon scorer's labels."""
    ctx = RunContext(spark, data_dir)
    return lexicon_reports.compute_scorer_agreement(
        ctx.data.spread_table("stored_posts"), ctx.scorer
    )


SCORER_AGREEMENT_SQL = f"""
    WITH {sql.STORED_POSTS_SQL}, {sql.POST_SCORES_SQL},
    moves AS (
        SELECT label AS stored_label, {sql.LABEL_OF_SQL.format("score")} AS new_label,
               abs(score - sentiment_score) AS moved
        FROM posts {sql.JOIN_SCORES_SQL}),
    pairs AS (
        SELECT *, unnest(['negative', 'neutral', 'positive']) AS new_label
        FROM (SELECT unnest(['negative', 'neutral', 'positive']) AS stored_label))
    SELECT stored_label, new_label, count(moved) AS posts,
           count(moved) / nullif(sum(count(moved)) OVER (PARTITION BY stored_label), 0) AS share,
           avg(moved) AS mean_abs_change
    FROM pairs LEFT JOIN moves USING (stored_label, new_label) GROUP BY stored_label, new_label
"""


def sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lexicon term's contribution to sentiment per platform."""
    ctx = RunContext(spark, data_dir)
    return lexicon_reports.sentiment_drivers(
        ctx.data.spread_table("stored_posts"), ctx.lexicon
    )


SENTIMENT_DRIVERS_SQL = f"""
    WITH {sql.POST_SCORES_SQL},
    numbered AS (SELECT row_number() OVER () AS row_no, platform, text FROM stored_posts)
    SELECT platform, term, count(*) AS occurrences, count(DISTINCT row_no) AS posts,
           count(*) FILTER (final_value * weight < 0) AS reversed, sum(final_value) AS total_value
    FROM numbered JOIN distinct_texts USING (text) JOIN term_values USING (text_no) GROUP BY ALL
"""


def lexicon_coverage_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lexicon coverage per language for the subscription's messages."""
    ctx = RunContext(spark, data_dir)
    deliveries = ctx.data.spread_table("queue_deliveries")
    return lexicon_reports.compute_coverage_by_language(deliveries, ctx.lexicon)


LEXICON_COVERAGE_BY_LANGUAGE_SQL = f"""
    WITH {sql.PARSED_QUEUE_SQL}, {sql.MESSAGE_SCORES_SQL},
    matches AS (SELECT text_no, count(*) AS matched FROM term_values GROUP BY ALL)
    SELECT lower(lang) AS lang, count(*) AS messages, sum(len({sql.TOKENS_SQL}))::BIGINT AS tokens,
           coalesce(sum(matched), 0)::BIGINT AS valence_tokens,
           count(*) FILTER (matched IS NULL) AS unmatched, avg(score) AS mean_score
    FROM parsed JOIN distinct_texts USING (text) LEFT JOIN matches USING (text_no)
    {sql.JOIN_SCORES_SQL} GROUP BY 1
"""


def unknown_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary terms in the stored posts, for lexicon maintenance."""
    dataset = Dataset(spark, data_dir)
    posts = dataset.spread_table("stored_posts")
    terms = dataset.table("sentiment_lexicon")
    return lexicon_reports.find_unknown_terms(posts, terms)


UNKNOWN_TERMS_SQL = f"""
    WITH {sql.STORED_POSTS_SQL},
    uses AS (
        SELECT row_no, "user", sentiment_score, "timestamp", unnest({sql.WORDS_SQL}) AS term
        FROM (SELECT row_number() OVER () AS row_no, * FROM posts)),
    per_post AS (SELECT *, count(*) AS times FROM uses GROUP BY ALL)
    SELECT term, sum(times)::BIGINT AS occurrences, count(*) AS posts,
           count(DISTINCT "user") AS users, avg(sentiment_score) AS mean_score,
           min("timestamp") AS first_seen
    FROM per_post ANTI JOIN sentiment_lexicon USING (term) GROUP BY ALL
"""
