import random

import numpy as np
import pytest

from tallyloom.llm import decontamination
from tallyloom.llm.tables import document_key
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df

ITEMS_SCHEMA = "item_id bigint, text string"


def matches(spark, rows, items, **options) -> dict:
    docs = documents(spark, rows)
    result = decontamination.find_contamination(
        docs, make_df(spark, items, ITEMS_SCHEMA), **options
    )
    result = result.join(
        docs.withColumn("document", document_key()), "document"
    ).collect()
    return {
        (row.doc_id, row.item_id): (row.text[row.start : row.end], row.similarity)
        for row in result
    }


def test_window_fingerprints_match_sign_of_weighted_bit_sums():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 9000, np.uint64)
    weights = rng.integers(1, 3, 9000, np.int8)
    hashes[100:500], weights[100:500] = hashes[100], 2
    weighted_bits = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) * 2 - 1
    ) * weights[:, None]
    prefix_sums = np.vstack([np.zeros(64), weighted_bits.cumsum(0)])
    for size, fingerprints in decontamination.window_fingerprints(
        hashes, weights, [1, 7, 56, 64, 320, 9000, 9001]
    ).items():
        assert (
            fingerprints.tolist()
            == np.packbits(prefix_sums[size:] > prefix_sums[:-size])
            .view(np.uint64)
            .tolist()
        )


@pytest.mark.parametrize("radius", [0, 3, 8])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(30)] * 2
    probes = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), n))
        for value in indexed
        for n in range(12)
    ]
    result = decontamination.HammingIndex(
        np.array(indexed, np.uint64), radius
    ).within_radius(np.array(probes, np.uint64))
    assert result == {
        (i, j)
        for i, a in enumerate(probes)
        for j, b in enumerate(indexed)
        if (a ^ b).bit_count() <= radius
    }


@pytest.mark.parametrize("slice_bytes", [64 << 20, 600_000])
def test_finds_exact_matches_across_item_lengths(spark, slice_bytes):
    rng = random.Random(1)
    items = [(n, generate_text(rng, n)) for n in [*range(5, 70), 300]]
    rows = [
        (n, f"{generate_text(rng, n % 7)} {text} {generate_text(rng, n % 5)}")
        for n, text in items
    ]
    rows += [
        (1000, f"{generate_text(rng, 200_000)} {items[20][1]}"),
        *((-i, generate_text(rng, 100)) for i in range(30)),
    ]
    expected = {(n, n): (text, 1.0) for n, text in items} | {
        (1000, 25): (items[20][1], 1.0)
    }
    assert matches(spark, rows, items, slice_bytes=slice_bytes) == expected


def test_scores_edited_items_by_weighted_shingle_overlap(spark):
    rng = random.Random(2)
    item_words = generate_text(rng, 104).split()
    instruction = generate_text(rng, 100)
    questions = [(10 + i, f"{instruction} {generate_text(rng, 6)}") for i in range(20)]
    rows = [
        (1, " ".join([*item_words[:50], "changed", *item_words[51:]])),
        (2, " ".join([*item_words[:50], "added", *item_words[50:]])),
        (3, "glued" + " ".join(item_words) + "glued"),
        (4, " ".join(reversed(item_words))),
        (5, " ".join(item_words[:52])),
        (6, " ".join(item_words[52:])),
        (7, f"{instruction} {generate_text(rng, 6)}"),
        (8, "Maße: DIE GROSSE STRASSE,\nIST -- SEHR LANG!!"),
    ]
    result = matches(
        spark,
        rows,
        [(1, " ".join(item_words)), (2, "Die große Straße ist sehr lang."), *questions],
    )
    assert {
        key: similarity for key, (_, similarity) in result.items()
    } == pytest.approx({(1, 1): 0.95, (2, 1): 0.96, (3, 1): 0.98, (8, 2): 1})
    assert result[8, 2][0] == "DIE GROSSE STRASSE,\nIST -- SEHR LANG"


def test_finds_truncated_items_standalone_and_embedded(spark):
    rng, rows, expected = random.Random(3), [], {}
    items = [(n, generate_text(rng, 34)) for n in range(40)]
    for n, text in items:
        prefix = " ".join(text.split()[:28])
        suffix = " ".join(text.split()[-28:])
        rows += [
            (n, prefix),
            (100 + n, f"{generate_text(rng, 20)} x {suffix}"),
            (200 + n, prefix.rpartition(" ")[0]),
        ]
        expected |= {(n, n): (prefix, 0.8), (100 + n, n): (suffix, 0.8)}
    assert matches(spark, rows, items) == expected


def test_drop_contaminated_handles_edge_case_rows_and_items(spark):
    items = [
        (1, None),
        (2, "..."),
        (3, "a row"),
        (None, "very same row stands here"),
        (None, "very same row stands here"),
    ]
    docs = with_clashing_columns(documents(spark, [*EDGE_CASE_ROWS, (1, "A row.")]))
    clean_rows = decontamination.drop_contaminated(
        docs, with_clashing_columns(make_df(spark, items, ITEMS_SCHEMA))
    ).collect()
    assert_rows_equal(
        [row[:2] for row in clean_rows],
        [row for row in EDGE_CASE_ROWS if "same row" not in (row[1] or "")],
    )
    assert_extra_columns_preserved(clean_rows)
    assert (
        decontamination.drop_contaminated(
            docs, make_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == docs.count()
    )
