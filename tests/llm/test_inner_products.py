import math

import numpy as np
import pytest

from tallyloom.llm import inner_products
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_rows_equal, make_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
EDGE_CASE_VECTORS = [
    (5000, None),
    (5010, [1.0, None]),
    (5020, [math.nan]),
    (5030, [math.inf, 1.0]),
    (None, [1.0]),
    (5040, []),
    (5050, [0.0] * 6),
    (5060, [-3.0, 2.0]),
    (5070, [1e9, -1e9, 0.3]),
    (5080, [3e38] * 9),
    *[(5090, [0.5] * 6)] * 2,
]


def brute_force_search(rows, k: int) -> list[tuple]:
    valid_rows = [
        (i, v)
        for i, v in rows
        if i is not None
        and v is not None
        and all(x is not None and math.isfinite(x) for x in v)
    ]
    quantized = [(i, [math.floor(64 * x) for x in v]) for i, v in valid_rows]
    result = []
    for query_id, query in (row for row in quantized if row[0] % 10 == 0):
        scores = [
            (max(min(sum(x * y for x, y in zip(query, v)), 2**63 - 1), -(2**63)), i)
            for i, v in quantized
            if i != query_id
        ]
        top_k = sorted(scores, key=lambda candidate: (-candidate[0], candidate[1]))[:k]
        result += [
            (query_id, rank, i, score) for rank, (score, i) in enumerate(top_k, 1)
        ]
    return result


def make_vectors(distribution: str) -> list[tuple]:
    rng = np.random.default_rng(0)
    matrix = {
        "spread lengths": rng.normal(size=(1500, 6)) * rng.lognormal(size=(1500, 1)),
        "tight clusters": np.eye(6)[rng.integers(6, size=1500)]
        + rng.normal(size=(1500, 6)) / 30,
        "many ties": rng.integers(-1, 2, (1500, 3)) / 64,
        "few and odd": rng.normal(size=(3, 6)),
    }[distribution]
    return [
        *enumerate(matrix.tolist()),
        *(EDGE_CASE_VECTORS if distribution != "tight clusters" else []),
    ]


@pytest.mark.parametrize(
    "shape", ["spread lengths", "tight clusters", "many ties", "few and odd"]
)
def test_top_inner_products_match_brute_force(spark, monkeypatch, shape):
    monkeypatch.setattr(inner_products, "BAND_VECTORS", 300)
    monkeypatch.setattr(inner_products, "BLOCK_QUERIES", 40)
    rows = make_vectors(shape)
    vectors_df = with_clashing_columns(make_df(spark, rows, VECTORS_SCHEMA))
    result = inner_products.top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, k=12
    )
    assert_rows_equal(result, brute_force_search(rows, 12))
