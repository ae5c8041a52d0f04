"""Fragments of the DuckDB reference SQL that defines expected results independently of Spark.

Each constant is an expression or a list of common table expressions. They favor readability
over performance, and deliberately use a different approach from the Spark code.
"""

# Tokenize the `text` column. TOKENS_SQL preserves case, and WORDS_SQL lowercases the tokens.
TOKENS_SQL = r"""
    list_filter(
        list_transform(
            regexp_split_to_array(coalesce(text, ''), '[ \t\n\v\f\r]+'),
            lambda piece: trim(piece, '!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~')),
        lambda token: length(token) >= 2)
"""
WORDS_SQL = f"list_transform({TOKENS_SQL}, lambda token: lower(token))"

LABEL_OF_SQL = "CASE WHEN {0} > 0.05 THEN 'positive' WHEN {0} < -0.05 THEN 'negative' ELSE 'neutral' END"
LABEL_SQL = LABEL_OF_SQL.format("sentiment_score")

DATE_OF_SQL = "CAST(make_timestamp(epoch_us({0})) AS DATE)"
EVENT_DATE_SQL = DATE_OF_SQL.format('"timestamp"')

LAG_SQL = '((epoch_us(processed_at) - epoch_us("timestamp")) // 1000000)'

PREVIEW_SQL = (
    "CASE WHEN length(text) > 50 THEN substr(text, 1, 50) || '...' ELSE text END"
)

POST_SQL = 'id, "user", text, platform, "timestamp"'

# `posts`: the stored posts with timezone-naive UTC timestamps, plus derived columns for reports.
STORED_POSTS_SQL = f"""
    posts AS (
        SELECT id, "user", text, platform, make_timestamp(epoch_us("timestamp")) AS "timestamp",
               sentiment_score, make_timestamp(epoch_us(processed_at)) AS processed_at,
               {EVENT_DATE_SQL} AS event_date, {LABEL_SQL} AS label, {LAG_SQL} AS lag
        FROM stored_posts)
"""

# Decode the `value` column as UTF-8. The first pattern matches a well-formed character in hex;
# any other byte, along with any valid continuation bytes after it, is replaced with U+FFFD.
_UTF8_CHARACTER_PATTERN = (
    "[0-7].|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|E[1-9ABCEF][89AB].|ED[89].)[89AB]."
    "|(?:F0[9AB].|F[1-3][89AB].|F48.)[89AB].[89AB]."
)
_UTF8_FRAGMENT_PATTERN = (
    "E0[AB].|E[1-9ABCEF][89AB].|ED[89].|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].)?|.."
)
PAYLOAD_SQL = f"""
    coalesce(try(decode(value)), decode(unhex(array_to_string(list_transform(
        regexp_extract_all(hex(value), '{_UTF8_CHARACTER_PATTERN}|{_UTF8_FRAGMENT_PATTERN}'),
        lambda bytes: if(regexp_full_match(bytes, '{_UTF8_CHARACTER_PATTERN}'), bytes, 'EFBFBD')), ''))))
"""

# Reads `messages`. `parsed` has the fields of all message formats, and `valid` keeps the posts
# that have every required field.
PARSED_MESSAGES_SQL = rf"""
    objects AS MATERIALIZED (
        SELECT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS object
        FROM (SELECT *, {PAYLOAD_SQL} AS payload FROM messages)),
    fields AS MATERIALIZED (
        SELECT * REPLACE (make_timestamp(epoch_us(published_at)) AS published_at),
               object IS NOT NULL AS readable, object ->> 'id' AS id, object ->> 'user' AS "user",
               object ->> 'text' AS text, object ->> 'platform' AS platform,
               object ->> 'lang' AS lang, object ->> 'created_at' AS created_at,
               CASE WHEN json_type(object, 'timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN CAST(object ->> 'timestamp' AS DOUBLE) END AS time_number,
               CASE WHEN regexp_full_match(object ->> 'timestamp', '[0-9]+')
                    THEN TRY_CAST(object ->> 'timestamp' AS DOUBLE) ELSE time_number END AS millis
        FROM objects),
    parsed AS MATERIALIZED (
        SELECT *,
               CASE WHEN millis >= 0 AND millis < 253402300800000
                    THEN epoch_ms(CAST(floor(millis) AS BIGINT)) END AS epoch_time,
               CASE WHEN regexp_full_match(
                        created_at, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?')
                         AND created_at >= '0001'
                    THEN TRY_CAST(created_at AS TIMESTAMP) END AS created_time,
               coalesce(epoch_time, created_time) AS "timestamp",
               concat_ws(',', if(id IS NULL, 'id', NULL), if("user" IS NULL, 'user', NULL),
                         if(text IS NULL, 'text', NULL),
                         if("timestamp" IS NULL, 'timestamp', NULL)) AS missing_fields
        FROM fields),
    valid AS (SELECT * FROM parsed WHERE missing_fields = '')
"""

PARSED_TOPIC_SQL = f"messages AS (SELECT * FROM raw_messages), {PARSED_MESSAGES_SQL}"

PARSED_QUEUE_SQL = (
    f"messages AS (SELECT DISTINCT * FROM queue_deliveries), {PARSED_MESSAGES_SQL}"
)

PARSED_TRANSPORTS_SQL = f"""
    messages AS (
        SELECT 'topic' AS source, * FROM raw_messages
        UNION ALL BY NAME SELECT 'queue' AS source, * FROM queue_deliveries),
    {PARSED_MESSAGES_SQL}
"""

# `decoded`: the scored topic as typed posts. `viewed`: its parseable posts, with defaults for nulls.
DECODED_SCORED_TOPIC_SQL = f"""
    messages AS (SELECT * FROM scored_messages), {PARSED_MESSAGES_SQL},
    decoded AS (
        SELECT topic_partition, topic_offset, readable, id, "user", text, platform,
               if(time_number IS NULL, NULL, epoch_time) AS "timestamp",
               CASE WHEN json_type(object, 'sentiment_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN CAST(object ->> 'sentiment_score' AS DOUBLE) END AS sentiment_score,
               try_strptime(object ->> 'processed_at', '%Y-%m-%dT%H:%M:%S.%gZ') AS processed_at
        FROM parsed),
    viewed AS (
        SELECT topic_partition, topic_offset, coalesce("user", 'unknown') AS "user",
               coalesce(text, '') AS text, coalesce(sentiment_score, 0) AS sentiment_score
        FROM decoded WHERE readable)
"""

_LOOKBACK_SQL_TEMPLATE = """
    CASE WHEN back{1}.kind = 'booster'
         THEN v{0} + sign(v{0}) * (back{1}.weight + back{1}.emphasis) * {2}
         WHEN back{1}.kind = 'negator' OR ends_with(back{1}.term, 'n''t') THEN v{0} * -0.74
         ELSE v{0} END AS v{1}
"""

# Reads `texts` and `lexicon`. `term_values` has each valence token's context-adjusted value, and
# `scores` has one score per distinct text.
SCORES_SQL = f"""
    distinct_texts AS MATERIALIZED (
        SELECT row_number() OVER () AS text_no, text FROM (SELECT DISTINCT text FROM texts)),
    text_tokens AS (
        SELECT text_no, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM (SELECT text_no, {TOKENS_SQL} AS tokens FROM distinct_texts)),
    looked_up AS (
        SELECT text_no, place, lower(token) AS term, kind, weight,
               regexp_matches(token, '\\p{{Lu}}')
                   AND NOT regexp_matches(token, '[\\p{{Ll}}\\p{{Lt}}]') AS capitals
        FROM text_tokens LEFT JOIN lexicon ON lexicon.term = lower(token)),
    stressed AS (
        SELECT *, if(capitals AND NOT bool_and(capitals) OVER whole, 0.733, 0)::DOUBLE AS emphasis,
               min(place) FILTER (term = 'but') OVER whole AS but_place
        FROM looked_up WINDOW whole AS (PARTITION BY text_no)),
    in_context AS (
        SELECT *, lag(stressed, 1) OVER reading AS back1, lag(stressed, 2) OVER reading AS back2,
               lag(stressed, 3) OVER reading AS back3
        FROM stressed WINDOW reading AS (PARTITION BY text_no ORDER BY place)),
    term_values AS (
        SELECT text_no, place, term, weight, weight + sign(weight) * emphasis AS v0,
               {_LOOKBACK_SQL_TEMPLATE.format(0, 1, 1)}, {_LOOKBACK_SQL_TEMPLATE.format(1, 2, 0.95)},
               {_LOOKBACK_SQL_TEMPLATE.format(2, 3, 0.9)},
               v3 * CASE WHEN place < but_place THEN 0.5 WHEN place > but_place THEN 1.5 ELSE 1 END
                   AS final_value
        FROM in_context WHERE kind = 'valence'),
    sums AS (
        SELECT text, if(abs(total) >= 1e-9, total, 0) AS s,
               length(text) - length(replace(text, '!', '')) AS exclamations,
               length(text) - length(replace(text, '?', '')) AS questions,
               s + sign(s) * (0.292 * least(exclamations, 4) + CASE WHEN questions > 3 THEN 0.96
                   WHEN questions > 1 THEN 0.18 * questions ELSE 0 END) AS amplified
        FROM distinct_texts LEFT JOIN (
            SELECT text_no, sum(final_value) AS total FROM term_values GROUP BY ALL
        ) USING (text_no)),
    scores AS (
        SELECT text AS scored_text,
               round(amplified / sqrt(amplified * amplified + 15), 4) + 0.0 AS score
        FROM sums)
"""

GIVEN_LEXICON_SQL = "lexicon AS (SELECT * FROM sentiment_lexicon)"

# Null-safe join that adds `score`. Use it in a FROM clause, after a table with a `text` column.
JOIN_SCORES_SQL = "JOIN scores ON scored_text IS NOT DISTINCT FROM text"

MESSAGE_SCORES_SQL = (
    f"texts AS (SELECT text FROM parsed), {GIVEN_LEXICON_SQL}, {SCORES_SQL}"
)

POST_SCORES_SQL = (
    f"texts AS (SELECT text FROM stored_posts), {GIVEN_LEXICON_SQL}, {SCORES_SQL}"
)

SIGN_COUNTS_SQL = """
    count(*) AS total_records, count(*) FILTER (sentiment_score > 0) AS positive,
    count(*) FILTER (sentiment_score < 0) AS negative
"""
