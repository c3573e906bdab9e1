import random
import re
from collections import Counter

import pytest

from tallyloom.llm import repeats, tables
from tallyloom.workspace import default_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_query_plan


def brute_force_remove_repeats(
    texts: list[str | None], n: int
) -> dict[str | None, tuple[list, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        data[pos : pos + n] for data in encoded for pos in range(len(data) - n + 1)
    )
    result = {}
    for text, data in zip(texts, encoded):
        repeat_mask = bytearray(len(data))
        for pos in range(len(data) - n + 1):
            if ngram_counts[data[pos : pos + n]] > 1:
                repeat_mask[pos : pos + n] = b"x" * n
        spans = [m.span() for m in re.finditer(b"x+", repeat_mask)]
        result[text] = spans, bytes(
            b for b, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
    return result


@pytest.mark.parametrize(
    "threshold, part_suffixes", [(200, 2048), (200, 3), (13, 5), (1, 2048)]
)
def test_removed_bytes_match_brute_force(spark, monkeypatch, threshold, part_suffixes):
    monkeypatch.setattr(repeats, "PART_SUFFIXES", part_suffixes)
    monkeypatch.setattr(tables, "MIN_HOT_ROWS", 1)
    rng = random.Random(threshold + part_suffixes)
    source = generate_text(rng, 300, letters="abcdé東")
    text_to_split = generate_text(rng, 100)[: 2 * threshold - 2]
    excerpts = [
        source[pos : pos + rng.randint(0, 2 * threshold)]
        for pos in rng.choices(range(1500), k=50)
    ]
    texts = [
        generate_text(rng, rng.randint(0, 40))
        + excerpt
        + generate_text(rng, rng.randint(0, 9))
        for excerpt in excerpts
    ]
    for length in (threshold - 1, threshold, threshold + 1) * 5:
        passage = generate_text(rng, 100)[:length]
        texts += [passage, f"<{passage}>", f"{generate_text(rng, 50)}({passage})"]
    repeated_text = generate_text(rng, 50)
    texts += [
        f"{repeated_text}1{repeated_text}2",
        "z" * threshold,
        "y" * (threshold + 1),
        "xw" * 400,
        texts[0],
        text_to_split,
        text_to_split[: threshold - 1],
        text_to_split[threshold - 1 :],
    ]
    texts.append(generate_text(rng, 200 * threshold) + source[:400])
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    result = repeats.remove_repeated_substrings(
        with_clashing_columns(documents(spark, rows)), threshold
    ).collect()
    expected = brute_force_remove_repeats([text for _, text in rows], threshold)
    assert Counter(row[:2] for row in result) == Counter(rows)
    for row in result:
        assert (list(map(tuple, row.removed)), row.kept) == expected[row.text]
    assert_extra_columns_preserved(result, "removed", "kept")


def test_removes_spans_without_reshuffling_documents(spark):
    rng = random.Random(1)
    shared_text, duplicate_text, unique_text = (
        generate_text(rng, 20) for _ in range(3)
    )
    rows = [
        (None, f"1{shared_text}"),
        (None, f"{shared_text}2"),
        (1, duplicate_text),
        (1, duplicate_text),
        (2, duplicate_text),
        (2, unique_text),
        *EDGE_CASE_ROWS,
    ]
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = repeats.remove_repeated_substrings(documents(spark, rows), 40)
        assert "Exchange" not in get_query_plan(result)
    expected = brute_force_remove_repeats([text for _, text in rows], 40)
    row_counts = Counter(map(tuple, result.select("doc_id", "text", "kept").collect()))
    assert row_counts == Counter(
        (doc_id, text, expected[text][1]) for doc_id, text in rows
    )
    assert not spark.catalog.listTables(pattern="tallyloom_*")


def test_joins_suffixes_to_ranks_without_shuffle(spark, monkeypatch):
    plans = []
    shared_text = generate_text(random.Random(2), 60)
    rows = [
        (1, f"a{shared_text}"),
        (1, f"{shared_text}b"),
        (None, f"c{shared_text[:100]}c{shared_text[:100]}"),
    ]

    def spy_repeated_strings(ranked_df, lengths, original=repeats._repeated_strings):
        plans.append(get_query_plan(ranked_df))
        return original(ranked_df, lengths)

    monkeypatch.setattr(repeats, "_repeated_strings", spy_repeated_strings)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = repeats.remove_repeated_substrings(
            documents(spark, rows), 40
        ).collect()
    assert "SortMergeJoin" in plans[0] and "Exchange" not in plans[0]
    expected = brute_force_remove_repeats([text for _, text in rows], 40)
    assert {
        row.text: (list(map(tuple, row.removed)), row.kept) for row in result
    } == expected


def test_empty_input_returns_empty_dataframe(spark):
    result = repeats.remove_repeated_substrings(documents(spark, []))
    assert (result.columns, result.collect()) == (
        ["doc_id", "text", "removed", "kept"],
        [],
    )
