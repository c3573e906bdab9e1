"""The book queries in DuckDB SQL. DBSCAN uses brute-force pairwise distances, so it only suits small datasets."""

from collections.abc import Iterable, Sequence
from itertools import combinations

from tallyloom.queries.statistics_sql import (
    fences,
    finite_or_null,
    is_outside_fences,
    skewness,
)

_NUMERIC_FIELDS = ["rating", "reviews", "number_of_pages", "price"]
_FEATURES = ["price", "number_of_pages", "rating", "reviews", "type_code"]
_PAIRS = list(combinations(_FEATURES, 2))
_TRIPLES = list(combinations(_FEATURES, 3))
_NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def _parse_number(field: str) -> str:
    without_commas = f"replace({field}, ',', '')"
    return f"CASE WHEN regexp_full_match({without_commas}, {_NUMBER_PATTERN}) THEN {finite_or_null(f'try_cast({without_commas} AS DOUBLE)')} END"


BOOK_TYPE_CODES = """
    SELECT (row_number() OVER (ORDER BY min(book_id)) - 1)::INT AS type_code, book_type, min(book_id) AS first_book_id,
        count(*) AS n_books
    FROM books GROUP BY book_type
"""

_PARSED_CTE = f"""
    parsed AS MATERIALIZED (
        SELECT books.* REPLACE ({", ".join(f"{_parse_number(name)} AS {name}" for name in _NUMERIC_FIELDS)}), type_code
        FROM books JOIN ({BOOK_TYPE_CODES}) codes ON books.book_type IS NOT DISTINCT FROM codes.book_type),
    stacked AS (SELECT book_id, unnest({_NUMERIC_FIELDS}) AS feature, unnest([{", ".join(_NUMERIC_FIELDS)}]) AS x FROM parsed),
    fenced AS (
        SELECT *, {is_outside_fences("x")} AS outlier
        FROM stacked JOIN ({fences("stacked", "x", "feature")}) USING (feature))
"""


def _z_score(feature: str) -> str:
    return f"coalesce(({feature} - avg({feature}) OVER ()) / nullif(stddev_pop({feature}) OVER (), 0), 0)"


def _distance_ctes(subsets: Iterable[Sequence[str]]) -> str:
    """Build the CTEs ``points`` (z-scores) and ``distances`` (pairwise Euclidean) for each feature subset."""
    points = " UNION ALL ".join(
        f"""SELECT '{",".join(subset)}' AS features, book_id, [{", ".join(subset)}]::DOUBLE[] AS original,
            {", ".join(f"{_z_score(subset[i]) if i < len(subset) else 0} AS z{i}" for i in range(5))}
        FROM parsed WHERE {" + ".join(subset)} IS NOT NULL"""
        for subset in subsets
    )
    squared_distance = " + ".join(
        f"(a.z{i} - b.z{i}) * (a.z{i} - b.z{i})" for i in range(5)
    )
    return f"""
    {_PARSED_CTE},
    points AS MATERIALIZED ({points}),
    distances AS (
        SELECT features, a.book_id, b.book_id AS other, sqrt({squared_distance}) AS distance
        FROM points a JOIN points b USING (features))
    """


def _point_kind_ctes(subsets: Iterable[Sequence[str]], radius: float = 0.5) -> str:
    """Extend the distance CTEs with ``near`` (pairs within the radius) and ``kinds`` (n_neighbours and DBSCAN kind)."""
    return f"""
    {_distance_ctes(subsets)},
    near AS MATERIALIZED (SELECT features, book_id, other FROM distances WHERE distance <= {radius}),
    crowds AS MATERIALIZED (SELECT features, book_id, count(*) AS n_neighbours FROM near GROUP BY ALL),
    kinds AS MATERIALIZED (
        SELECT near.features, near.book_id, count(*) AS n_neighbours,
            CASE WHEN count(*) >= 5 THEN 'core'
                WHEN max(crowds.n_neighbours) >= 5 THEN 'border' ELSE 'noise' END AS kind
        FROM near JOIN crowds ON crowds.features = near.features AND crowds.book_id = near.other GROUP BY 1, 2)
    """


def _noise_query(subsets: Iterable[Sequence[str]]) -> str:
    return f"""
    WITH {_point_kind_ctes(subsets)}
    SELECT features, book_id, original[1] AS value1, original[2] AS value2, original[3] AS value3
    FROM kinds JOIN points USING (features, book_id) WHERE kind = 'noise'
    """


def _cluster_labels_query(subsets: Iterable[Sequence[str]]) -> str:
    """Build a query that labels DBSCAN clusters as connected components of the core points.

    Labels propagate from core points with no core neighbour of lower id. Clusters are numbered in order of their
    lowest seed id.
    """
    return f"""
    WITH RECURSIVE {_point_kind_ctes(subsets)},
    cores AS (SELECT features, book_id FROM kinds WHERE kind = 'core'),
    links AS MATERIALIZED (
        SELECT near.* FROM near JOIN cores USING (features, book_id)
        JOIN cores c ON c.features = near.features AND c.book_id = near.other),
    reached AS (
        SELECT features, book_id, book_id AS start FROM links GROUP BY features, book_id HAVING min(other) = book_id
        UNION SELECT features, other, start FROM reached JOIN links USING (features, book_id)),
    numbers AS (
        SELECT features, book_id AS other, dense_rank() OVER (PARTITION BY features ORDER BY min(start)) - 1 AS number
        FROM reached GROUP BY features, book_id)
    SELECT features, book_id, coalesce(min(number), -1)::INT AS cluster_no, count(*) >= 5 AS is_core
    FROM near LEFT JOIN numbers USING (features, other) GROUP BY features, book_id
    """


BOOK_CSV_LOAD = f"""
    WITH {_PARSED_CTE}
    SELECT row_number() OVER (ORDER BY book_id) - 1 AS row_no, nullif(book_title, '') AS book_title,
        nullif(blurb, '') AS blurb, nullif(book_type, '') AS book_type, {", ".join(_NUMERIC_FIELDS)}
    FROM parsed
"""

BOOK_SUMMARY = f"""
    WITH {_PARSED_CTE}
    SELECT feature, count(x) AS n, count(*) - count(x) AS n_null, avg(x) AS mean, min(x) AS minimum, max(x) AS maximum,
        stddev_samp(x) AS std, {skewness("x")} AS skewness, median(x) AS median
    FROM stacked GROUP BY feature
"""

BOOK_BOX_STATS = f"""
    WITH {_PARSED_CTE}
    SELECT feature, count(x) AS n, count(book_id) - count(x) AS n_null, q1, median, q3, low_fence, high_fence,
        min(x) FILTER (NOT outlier) AS low_whisker, max(x) FILTER (NOT outlier) AS high_whisker,
        count(*) FILTER (outlier) AS n_outliers
    FROM (SELECT unnest({_NUMERIC_FIELDS}) AS feature) LEFT JOIN fenced USING (feature) GROUP BY ALL
"""

BOOK_IQR_OUTLIERS = f"""
    WITH {_PARSED_CTE}
    SELECT feature, book_id, x AS feature_value, if(x < low_fence, 'low', 'high') AS side FROM fenced WHERE outlier
"""

BOOK_ALERTS = f"""
    SELECT book_id, string_agg(feature, ',' ORDER BY list_position({_NUMERIC_FIELDS}, feature)) AS features,
        count(*)::INT AS n_features
    FROM ({BOOK_IQR_OUTLIERS}) GROUP BY book_id
"""

BOOK_STANDARDISE = f"""
    WITH {_distance_ctes([_FEATURES])}
    SELECT book_id, z0 AS z_price, z1 AS z_pages, z2 AS z_rating, z3 AS z_reviews, z4 AS z_type FROM points
"""

BOOK_SUBSET_OUTLIERS = _noise_query(_PAIRS + _TRIPLES)

BOOK_PAIR_OUTLIERS = f"SELECT * EXCLUDE (value3) FROM ({_noise_query(_PAIRS)})"

BOOK_TRIPLE_OUTLIERS = _noise_query(_TRIPLES)

BOOK_NOISE_ALL_FEATURES = f"""
    WITH {_point_kind_ctes([_FEATURES])}
    SELECT book_id, {", ".join(_FEATURES)}, n_neighbours::INT AS n_neighbours
    FROM kinds JOIN parsed USING (book_id) WHERE kind = 'noise'
"""

BOOK_OUTLIER_COMPANIONS = f"""
    WITH {_point_kind_ctes([_FEATURES])}, noise AS (SELECT book_id FROM kinds WHERE kind = 'noise')
    SELECT book_id, other AS companion_id, distance FROM distances
    WHERE distance <= 0.5 AND book_id < other AND book_id IN (FROM noise) AND other IN (FROM noise)
"""

BOOK_OUTLIER_VOTES = f"""
    WITH flags AS (
        SELECT book_id, 1 AS size FROM ({BOOK_IQR_OUTLIERS})
        UNION ALL SELECT book_id, if(value3 IS NULL, 2, 3) FROM ({BOOK_SUBSET_OUTLIERS}))
    SELECT book_id, book_title, count(*) FILTER (size = 1)::INT AS n_single, count(*) FILTER (size = 2)::INT AS n_pair,
        count(*) FILTER (size = 3)::INT AS n_triple, count(*)::INT AS n_flags,
        rank() OVER (ORDER BY count(*) DESC) AS rank_no
    FROM flags JOIN books USING (book_id) GROUP BY book_id, book_title
"""

BOOK_PAIR_CLUSTERS = _cluster_labels_query(_PAIRS)

BOOK_TRIPLE_CLUSTERS = f"""
    SELECT features, cluster_no, count(*) AS n_books, count(*) FILTER (is_core) AS n_core, min(book_id) AS first_book_id
    FROM ({_cluster_labels_query(_TRIPLES)}) GROUP BY features, cluster_no
"""

BOOK_RADIUS_SWEEP = " UNION ALL ".join(f"""(
    WITH {_point_kind_ctes(_PAIRS, radius)}
    SELECT features, {radius}::DOUBLE AS radius, count(*) FILTER (kind = 'core') AS n_core,
        count(*) FILTER (kind = 'border') AS n_border, count(*) FILTER (kind = 'noise') AS n_noise
    FROM (SELECT unnest({[",".join(pair) for pair in _PAIRS]}) AS features) LEFT JOIN kinds USING (features)
    GROUP BY features)""" for radius in (0.125, 0.25, 0.5, 1.0))

BOOK_NEIGHBOUR_COUNTS = f"""
    WITH {_point_kind_ctes([["number_of_pages", "rating"]])} SELECT book_id, n_neighbours, kind AS point_kind FROM kinds
"""

BOOK_CORE_DISTANCE = f"""
    WITH {_distance_ctes([["price", "number_of_pages", "rating"]])}
    SELECT book_id, min(distance, 5)[5] AS core_distance FROM distances GROUP BY book_id
"""
