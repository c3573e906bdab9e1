"""DuckDB SQL for the rating queries that need no factorisation and for the final output of the rating streams."""

from tallyloom.queries.statistics_sql import finite_or_null


def _cells_query(table: str, user: str) -> str:
    """Build a query for non-zero cells (u, i, r), with ratings L2-normalised per business and per user profile."""
    return f"""
        SELECT {user} AS u, business_id AS i, rating AS r, coalesce(is_candidate, false) AS candidate,
            r / sqrt(sum(r * r) OVER (PARTITION BY business_id)) AS by_column,
            CASE WHEN NOT candidate THEN r / sqrt(sum(r * r) OVER (PARTITION BY {user}, candidate)) END AS by_profile
        FROM {table} LEFT JOIN businesses USING (business_id) WHERE {finite_or_null("rating")} <> 0
    """


_MATRICES = f"""
    train AS MATERIALIZED ({_cells_query("ratings", "user_id")}),
    test AS ({_cells_query("new_user_ratings", "new_user_id")}),
    columns AS (
        SELECT a.i AS a, b.i AS b, a.candidate AS a_candidate, b.candidate AS b_candidate, count(*) AS n_shared,
            sum(a.r * b.r) AS dot, sum(a.by_column * b.by_column) AS cosine
        FROM train a JOIN train b USING (u) GROUP BY ALL)
"""


def _snap_to_zero(value: str) -> str:
    return f"if(abs({value}) > 1e-9, {value}, 0)"


def _dense_scores_query(sparse_query: str, table: str, user: str) -> str:
    """Build a query that expands sparse (u, i, score) rows to every user-candidate pair, defaulting to 0."""
    return f"""
    WITH {_MATRICES}, sparse AS ({sparse_query}),
    wanted AS (
        SELECT u, unnest((SELECT list(business_id) FROM businesses WHERE is_candidate)) AS i
        FROM (SELECT DISTINCT {user} AS u FROM {table}))
    SELECT u AS {user}, i AS business_id, {_snap_to_zero("score")} AS score FROM wanted LEFT JOIN sparse USING (u, i)
    """


def _top_five_query(scores_query: str, user: str) -> str:
    return f"""
    SELECT {user},
        row_number() OVER (PARTITION BY {user} ORDER BY round(score, 6) DESC, business_id DESC)::INT AS rank_no,
        business_id, business_name, score
    FROM ({scores_query}) JOIN businesses USING (business_id) QUALIFY rank_no <= 5
    """


def _user_user_query(target_table: str, condition: str) -> str:
    return f"""
        SELECT s.u, i, sum(cosine * r) AS score
        FROM (
            SELECT a.u, b.u AS v, sum(a.by_profile * b.by_profile) AS cosine
            FROM {target_table} a JOIN train b USING (i) WHERE NOT a.candidate AND {condition} GROUP BY ALL) s
        JOIN train ON train.u = v WHERE candidate GROUP BY ALL
    """


CATALOGUE_LOAD = """
    SELECT row_number() OVER (ORDER BY business_id) - 1 AS column_no, nullif(business_name, '') AS business_name
    FROM businesses
"""

MATRIX_LOAD = r"""
    WITH lines AS (
        SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_no, string_split(line_text, ',') AS cells
        FROM matrix_lines WHERE line_text <> ''),
    cells AS (
        SELECT row_no, (generate_subscripts(cells, 1) - 1)::INT AS column_no, trim(unnest(cells), ' ') AS cell
        FROM lines WHERE len(cells) = (SELECT count(*) FROM businesses))
    SELECT row_no, column_no, try_cast(cell AS DOUBLE) AS rating FROM cells
    QUALIFY bool_and(regexp_full_match(cell, '([+-]?([0-9]+\.?[0-9]*|\.[0-9]+))?')) OVER (PARTITION BY row_no)
        AND rating <> 0
"""

MATRIX_EXPORT = f"""
    SELECT row_no, column_no, rating
    FROM (SELECT *, dense_rank() OVER (ORDER BY new_user_id) - 1 AS row_no FROM new_user_ratings)
    JOIN (SELECT business_id, (row_number() OVER (ORDER BY business_id) - 1)::INT AS column_no FROM businesses)
    USING (business_id) WHERE {finite_or_null("rating")} <> 0
"""

RATINGS_MERGE = f"""
    SELECT user_id, business_id, rating, change_id
    FROM (SELECT * FROM rating_changes WHERE business_id IS NOT NULL UNION ALL BY NAME SELECT * FROM ratings)
    QUALIFY row_number() OVER (
            PARTITION BY user_id, business_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
        AND {finite_or_null("rating")} <> 0
"""

BUSINESS_TOTALS = f"""
    SELECT business_id, count(*) AS n_raters, sum(rating) AS rating_sum, count(change_id) AS n_changed
    FROM ({RATINGS_MERGE}) GROUP BY business_id
"""

USER_SIMILARITY = f"""
    WITH {_MATRICES}, target AS (SELECT DISTINCT user_id FROM ratings ORDER BY user_id LIMIT 1 OFFSET 3),
    shared AS (
        SELECT b.u AS user_id, sum(a.by_profile * b.by_profile) AS cosine, count(*) AS n
        FROM train a JOIN train b USING (i) WHERE a.u = (FROM target) AND NOT a.candidate GROUP BY b.u)
    SELECT user_id, {_snap_to_zero("cosine")} AS cosine, coalesce(n, 0) AS n_shared
    FROM (SELECT DISTINCT user_id FROM ratings) LEFT JOIN shared USING (user_id) WHERE user_id <> (FROM target)
"""

ITEM_SIMILARITY = f"""
    WITH {_MATRICES}
    SELECT a AS business_a, b AS business_b, n_shared, dot AS dot_product, cosine FROM columns WHERE a <= b
"""

SIMILAR_BUSINESSES = f"""
    WITH {_MATRICES}
    SELECT a AS business_id, row_number() OVER (PARTITION BY a ORDER BY round(cosine, 6) DESC, b DESC)::INT AS rank_no,
        b AS similar_id, business_name AS similar_name, cosine
    FROM columns JOIN businesses ON businesses.business_id = b
    WHERE a <> b AND cosine > 1e-9 AND a IN (SELECT business_id FROM businesses) QUALIFY rank_no <= 5
"""

SIMILARITY_BEFORE_AND_AFTER_EDITS = f"""
    WITH {_MATRICES}, edited AS ({_cells_query(f"({RATINGS_MERGE})", "user_id")}),
    later AS (
        SELECT a.i AS a, b.i AS b, sum(a.by_column * b.by_column) AS cosine
        FROM edited a JOIN edited b USING (u) WHERE a.candidate AND NOT b.candidate GROUP BY ALL),
    earlier AS (SELECT * FROM columns WHERE a_candidate AND NOT b_candidate)
    SELECT a AS candidate_id, b AS profile_id, {_snap_to_zero("earlier.cosine")} AS old_cosine,
        {_snap_to_zero("later.cosine")} AS new_cosine
    FROM earlier FULL JOIN later USING (a, b) WHERE old_cosine <> 0 OR new_cosine <> 0
"""

SCORE_USER_USER = _dense_scores_query(
    _user_user_query("test", "true"), "new_user_ratings", "new_user_id"
)

SCORE_ITEM_ITEM = _dense_scores_query(
    """SELECT u, b AS i, sum(r * cosine) AS score FROM test JOIN columns ON a = test.i
    WHERE NOT candidate AND b_candidate GROUP BY u, b""",
    "new_user_ratings",
    "new_user_id",
)

NEW_USER_LISTS = _top_five_query(SCORE_ITEM_ITEM, "new_user_id")

RECOMMEND_USER_USER = _top_five_query(
    _dense_scores_query(_user_user_query("train", "a.u <> b.u"), "ratings", "user_id"),
    "user_id",
)

_ITEM_ITEM_WITHOUT_SELF = """
    SELECT liked.u, c.b AS i, sum(
        liked.r * (c.dot - liked.r * coalesce(own.r, 0))
        / nullif(sqrt(greatest((aa.dot - liked.r * liked.r) * (bb.dot - coalesce(own.r * own.r, 0)), 0)), 0)) AS score
    FROM train liked JOIN columns c ON c.a = liked.i AND c.b_candidate
    JOIN columns aa ON aa.a = c.a AND aa.b = c.a JOIN columns bb ON bb.a = c.b AND bb.b = c.b
    LEFT JOIN train own ON own.u = liked.u AND own.i = c.b
    WHERE liked.r > 0 GROUP BY liked.u, c.b
"""

RECOMMEND_ITEM_ITEM = _top_five_query(
    _dense_scores_query(_ITEM_ITEM_WITHOUT_SELF, "ratings", "user_id"), "user_id"
)
