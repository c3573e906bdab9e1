import itertools
import random

import pytest

from tallyloom.llm import jaccard, tables
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    find_connected_components,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def brute_force_jaccard_join(
    rows, shingle_size: int, threshold_percent: int
) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[pos : pos + shingle_size])
            for pos in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    components = find_connected_components(len(rows), edges)
    min_doc_ids = {
        component: min(
            (
                row[0]
                for row, label in zip(rows, components)
                if label == component and row[0] is not None
            ),
            default=None,
        )
        for component in set(components)
    }
    return [
        (
            rows[i][0],
            len(shingle_sets[i]),
            min_doc_ids[components[i]],
            sum(i in edge for edge in edges),
        )
        for i in range(len(rows))
    ]


@pytest.mark.parametrize(
    "width, percent, tile_sets",
    [(3, 90, 384), (5, 80, 4), (1, 50, 16), (2, 7, 384), (1, 100, 384)],
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, width, percent, tile_sets
):
    monkeypatch.setattr(jaccard, "TILE_SETS", tile_sets)
    monkeypatch.setattr(tables, "MIN_HOT_ROWS", 1)
    rng = random.Random(percent)
    texts = ["É b", "é B", "é\xa0b", "é\vb", "x x x x", "x x x", "x"]
    for length in (11, 22, 60, 150):
        variants = [generate_text(rng, length)]
        for _ in range(30):
            base_text = rng.choice(variants)
            variants.append(
                rng.choice(
                    [
                        apply_random_edits(rng, base_text, 1),
                        base_text.rpartition(" ")[0],
                        f"{generate_text(rng, 2)} {base_text}",
                        base_text.upper(),
                    ]
                )
            )
        texts += variants
    texts += [
        " ".join(rng.choices("abcdefgh", k=rng.randint(1, 12))) for _ in range(60)
    ]
    rows = [*zip(rng.sample(range(1000), len(texts)), texts), *EDGE_CASE_ROWS]
    result = jaccard.group_similar_documents(documents(spark, rows), width, percent)
    assert_rows_equal(
        result.select("doc_id", "n_shingles", "component_id", "n_links"),
        brute_force_jaccard_join(rows, width, percent),
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, no_broadcast):
    rng = random.Random(1)
    long_text = generate_text(rng, 100_000)
    suffix = generate_text(rng, 50_000)
    rows = [
        (5, long_text),
        (4, apply_random_edits(rng, long_text, 50)),
        (None, long_text),
        (6, f"{long_text} {suffix}"),
        *EDGE_CASE_ROWS,
    ]
    deduped_rows = jaccard.drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert_rows_equal(
        [row[:2] for row in deduped_rows], {rows[1], rows[3], *EDGE_CASE_ROWS}
    )
    assert_extra_columns_preserved(deduped_rows)


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        jaccard.group_similar_documents(documents(spark, []), percent=0)
