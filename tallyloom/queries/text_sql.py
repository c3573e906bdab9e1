"""DuckDB SQL versions of the text queries."""

_CORPUS_QUERY = (
    "SELECT line_id, file_name, NULL::VARCHAR AS lang, line_text FROM corpus_lines"
)
_DOCUMENTS_QUERY = r"SELECT lang, unnest(regexp_split_to_array(text, '[\n\r]')) AS line_text FROM documents"

# DuckDB lowercases a dotted capital I (U+0130) to a plain i, whereas Unicode keeps the dot as a combining mark.
_TOKENS_EXPR = "regexp_extract_all(lower(replace(line_text, 'İ', 'i.')), '[a-z]+')"


def _bigram_model_ctes(lines_query: str) -> str:
    return f"""
    tokenised AS (SELECT * EXCLUDE (line_text), {_TOKENS_EXPR} AS tokens FROM ({lines_query})),
    placed AS (
        SELECT * EXCLUDE (tokens), unnest(tokens) AS w1, unnest(tokens[2:]) AS w2, generate_subscripts(tokens, 1) AS i
        FROM tokenised),
    pairs AS (SELECT * FROM placed WHERE w2 IS NOT NULL AND i % 100 <> 0),
    unigrams AS (SELECT lang, w1, count(*) AS n_w1 FROM placed GROUP BY ALL),
    bigrams AS (SELECT lang, w1, w2, count(*) AS n FROM pairs GROUP BY ALL),
    model AS (
        SELECT b.*, n_w1, n / n_w1 AS p, row_number() OVER (PARTITION BY b.lang, b.w1 ORDER BY n DESC, w2) AS rank_no
        FROM bigrams b JOIN unigrams u ON b.w1 = u.w1 AND b.lang IS NOT DISTINCT FROM u.lang)
    """


_WORDS_QUERY = (
    "SELECT line_id, unnest(string_split(line_text, ' ')) AS word FROM corpus_lines"
)

WORD_COUNTS = f"SELECT word, count(*) AS n FROM ({_WORDS_QUERY}) GROUP BY word"

WORD_COUNTS_WITH_FIRST_LINE = f"SELECT word, count(*) AS n, min(line_id) AS first_line_id FROM ({_WORDS_QUERY}) GROUP BY word"

UNIGRAM_COUNTS = f"WITH {_bigram_model_ctes(_CORPUS_QUERY)} SELECT w1 AS word, n_w1 AS n FROM unigrams"

BIGRAM_COUNTS = (
    f"WITH {_bigram_model_ctes(_CORPUS_QUERY)} SELECT w1, w2, n FROM bigrams"
)

BIGRAM_DISTRIBUTION = (
    f"WITH {_bigram_model_ctes(_CORPUS_QUERY)} SELECT w1, w2, n, p FROM model"
)

BIGRAM_DISTRIBUTION_WITH_TOTALS = (
    f"WITH {_bigram_model_ctes(_CORPUS_QUERY)} SELECT w1, w2, n, n_w1, p FROM model"
)

BIGRAM_MODEL_BY_LANGUAGE = (
    f"WITH {_bigram_model_ctes(_DOCUMENTS_QUERY)} SELECT lang, w1, w2, n, p FROM model"
)

NEXT_WORD_TOP_FIVE = f"""
    WITH {_bigram_model_ctes(_CORPUS_QUERY)} SELECT w1, rank_no::INT AS rank_no, w2, n, p FROM model WHERE rank_no <= 5
"""

LINE_TOKEN_CHUNKS = f"""
    WITH tokenised AS (SELECT line_id, {_TOKENS_EXPR} AS tokens FROM corpus_lines),
    placed AS (SELECT line_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) - 1 AS i FROM tokenised)
    SELECT line_id, (i // 100)::INT AS chunk_no, list(token ORDER BY i) AS tokens, (count(*) - 1)::INT AS n_bigrams
    FROM placed GROUP BY 1, 2
"""

PHRASE_COMPLETION = f"""
    WITH RECURSIVE {_bigram_model_ctes(_CORPUS_QUERY)},
    successors AS MATERIALIZED (SELECT w1, w2, p FROM model WHERE rank_no = 1),
    walks AS (
        SELECT w1 AS word, [w1] AS words, 1::DOUBLE AS p FROM unigrams
        UNION ALL
        SELECT word, list_append(words, w2), walks.p * s.p
        FROM walks JOIN successors s ON s.w1 = words[-1]
        WHERE len(words) < 10 AND NOT list_contains(words, w2))
    SELECT word, array_to_string(words, ' ') AS phrase, len(words)::INT AS n_words, p
    FROM walks QUALIFY len(words) = max(len(words)) OVER (PARTITION BY word)
"""

NEXT_WORD_ACCURACY = f"""
    WITH {_bigram_model_ctes(_CORPUS_QUERY)},
    folded AS (SELECT ((line_id % 5 + 5) % 5)::INT AS fold, w1, w2 FROM pairs),
    predictions AS (
        SELECT held AS fold, w1, w2 AS predicted
        FROM (SELECT *, unnest(range(5)) AS held FROM folded) WHERE held <> fold GROUP BY held, w1, w2
        QUALIFY row_number() OVER (PARTITION BY held, w1 ORDER BY count(*) DESC, w2) = 1)
    SELECT fold, count(*) AS n_bigrams, count(predicted) AS n_predicted,
        count(*) FILTER (predicted = w2) AS n_correct, n_correct / n_bigrams AS accuracy
    FROM folded LEFT JOIN predictions USING (fold, w1) GROUP BY fold
"""

EXACT_VOCABULARY_SIZES = f"""
    WITH {_bigram_model_ctes(_CORPUS_QUERY)}
    SELECT file_name, count(w1) AS n_tokens, count(DISTINCT w1) AS distinct_words,
        count(DISTINCT w1 || ' ' || w2) FILTER (i % 100 <> 0) AS distinct_bigrams
    FROM (SELECT DISTINCT file_name FROM corpus_lines) LEFT JOIN placed USING (file_name) GROUP BY ROLLUP (file_name)
"""
