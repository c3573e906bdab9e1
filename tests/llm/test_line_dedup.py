import itertools
import random
import re
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
from pyspark.sql import functions as F

from tallyloom.llm import line_dedup, tables
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    find_connected_components,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df, get_query_plan


def fingerprints(spark, lines) -> dict[str, tuple[int, int]]:
    rows = line_dedup.with_fingerprint(
        make_df(spark, [(line,) for line in lines], "line string")
    ).collect()
    return {row.line: (row.high % 2**64, row.low % 2**64) for row in rows}


def edit_distance(a: str, b: str) -> int:
    prev_row = positions = np.arange(len(b) + 1)
    code_points = np.array([ord(y) for y in b])
    for i, x in enumerate(a, 1):
        row = np.concatenate(
            [[i], np.minimum(prev_row[:-1] + (code_points != ord(x)), prev_row[1:] + 1)]
        )
        prev_row = np.minimum.accumulate(row - positions) + positions
    return int(prev_row[-1])


def brute_force_dedup(rows) -> list[tuple]:
    def normalize(line: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", line.lower()))

    def is_near_duplicate(a: str, b: str) -> bool:
        max_edits = max(len(a), len(b)) // 5
        return abs(len(a) - len(b)) <= max_edits and edit_distance(a, b) <= max_edits

    lines = sorted(
        {normalize(line) for _, text in rows for line in text.split("\n")} - {""}
    )
    pairs = itertools.combinations(enumerate(lines), 2)
    component_by_line = dict(
        zip(
            lines,
            find_connected_components(
                len(lines),
                [(i, j) for (i, a), (j, b) in pairs if is_near_duplicate(a, b)],
            ),
        )
    )
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            if not normalize(line) or component_by_line[normalize(line)] not in seen:
                retained_lines.append(line)
                seen.add(component_by_line.get(normalize(line)))
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                text.count("\n") + 1 - len(retained_lines),
            )
        )
    return result


def assert_near_duplicates_removed(spark, pairs) -> None:
    result = line_dedup.dedup_lines(documents(spark, enumerate(map("\n".join, pairs))))
    expected = [
        a if 5 * edit_distance(a, b) <= max(len(a), len(b)) else f"{a}\n{b}"
        for a, b in pairs
    ]
    assert_rows_equal(result.select("doc_id", "text"), list(enumerate(expected)))


def record_listed_pairs(monkeypatch) -> list:
    candidate_pairs = []
    original_similar_pairs = line_dedup.similar_pairs

    def spy_similar_pairs(pairs_df, lines_df, similarity):
        candidate_pairs.extend(pairs_df.collect())
        return original_similar_pairs(pairs_df, lines_df, similarity)

    monkeypatch.setattr(line_dedup, "similar_pairs", spy_similar_pairs)
    return candidate_pairs


def test_fingerprint_blocks_are_bitwise_majority_of_word_hashes(spark):
    rng = random.Random(0)
    lines = [
        generate_text(rng, n) for n in (1, 2, 5, 12, 40, 60, 70, 500, 1020, 1100, 3000)
    ]
    hashed_df = make_df(spark, [(line,) for line in lines], "line string").select(
        "line", F.transform(F.split("line", " "), lambda w: F.xxhash64(w))
    )
    result = fingerprints(spark, lines)
    for line, hashes in hashed_df.collect():
        blocks = []
        for block in range(4):
            block_hashes = {value for value in hashes if (value >> 62) + 2 == block}
            selected_hashes = sorted(
                block_hashes
                if len(block_hashes) >= line_dedup.MIN_VOTERS
                else set(hashes)
            )[: line_dedup.MAX_VOTERS]
            blocks.append(
                sum(
                    1 << bit
                    for bit in range(64)
                    if bit % 4 < 2
                    and 2 * sum(v >> bit & 1 for v in selected_hashes)
                    > len(selected_hashes)
                )
            )
        assert result[line] == (blocks[0] | blocks[1] << 2, blocks[2] | blocks[3] << 2)


def test_similar_pairs_fast_path_matches_exact_edit_distance(spark):
    rng, lines = random.Random(3), []
    for _ in range(150):
        edited = line = generate_text(rng, rng.randint(1, 30), letters="abé")
        for _ in range(rng.randint(0, 6)):
            pos = rng.randint(0, len(edited))
            edited = (
                edited[:pos]
                + "x" * rng.choice([0, 1, 20])
                + edited[pos + rng.choice([0, 1, 20]) :]
            )
        lines += [line, edited or "x"]
    pairs = [(i, i ^ 1) for i in range(len(lines))]
    lines_df = make_df(spark, enumerate(lines), "key bigint, line string")
    expected = [
        (a, b)
        for a, b in pairs
        if 5 * edit_distance(lines[a], lines[b]) <= max(len(lines[a]), len(lines[b]))
    ]
    assert_rows_equal(
        line_dedup.similar_pairs(
            make_df(spark, pairs, "a bigint, b bigint"), lines_df, 0.8
        ),
        expected,
    )


def test_edit_distance_lower_bound_rejects_only_unrelated_lines(spark):
    # The lines and their typos are synthetic.
    rng, rows = random.Random(9), []
    for letters in ["abcdefghilmnoprstu", "абвгдежзикл東京é😀"] * 30:
        line, unrelated_line = (
            generate_text(rng, 150, letters=letters)[:length]
            for length in [rng.randint(60, 300)] * 2
        )
        max_edits = len(line) // 5
        mistyped = "".join(
            "x" if pos % 5 == 4 else letter for pos, letter in enumerate(line)
        )
        similar_lines = [
            mistyped,
            line[max_edits:],
            line[:-max_edits],
            "x" * (max_edits // 2) + line[: -(max_edits // 2)],
        ]
        for candidate in [*similar_lines, unrelated_line]:
            for a, b in itertools.permutations([line, candidate]):
                rows.append(
                    (
                        a,
                        b,
                        len(a),
                        len(b),
                        max_edits,
                        (len(b) - len(a) - max_edits) // 2,
                        candidate is unrelated_line,
                    )
                )
    schema = "first string, second string, n_first int, n_second int, allowed int, least_shift int, unrelated boolean"
    result = make_df(spark, rows, schema).selectExpr(
        "unrelated", line_dedup._exceeds_edit_lower_bound_sql()
    )
    assert {tuple(row) for row in result.collect()} == {(True, True), (False, False)}


def test_similar_pairs_is_exact_for_long_lines_with_inserted_prefix(spark):
    rng, lines = random.Random(5), []
    for length, n_inserted in [(5000, 300), (10_000, 300), (5000, 1250)]:
        line = generate_text(rng, length)[:length]
        lines += [line, "x" * n_inserted + line]
    # Each x costs one edit, so the first pair is exactly at the edit distance limit and the second is one over.
    for n_replaced in (760, 761):
        lines += [line, "x" * 300 + line[:-n_replaced] + "x" * n_replaced]
    pairs = [(i, i ^ 1) for i in range(len(lines))]
    lines_df = make_df(spark, enumerate(lines), "key bigint, line string")
    assert_rows_equal(
        line_dedup.similar_pairs(
            make_df(spark, pairs, "a bigint, b bigint"), lines_df, 0.8
        ),
        pairs[:-2],
    )


def test_trimming_common_prefix_and_suffix_preserves_edit_distance(spark):
    rng, rows = random.Random(12), []
    for _ in range(300):
        prefix, middle_a, middle_b, suffix = (
            "".join(rng.choices("aé😀", k=rng.choice([0, 1, 4, 9]))) for _ in range(4)
        )
        a, b = prefix + middle_a + suffix or "a", prefix + middle_b + suffix or "a"
        rows.append((a, b, len(a), len(b), 4))
    pairs_df = make_df(
        spark,
        rows,
        "first string, second string, n_first int, n_second int, allowed int",
    )
    expected = [
        (a, b, edit_distance(a, b) if edit_distance(a, b) <= 4 else -1)
        for a, b, *_ in rows
    ]
    assert_rows_equal(
        pairs_df.selectExpr("first", "second", line_dedup._trimmed_edit_distance_sql()),
        expected,
    )


def test_dedup_lines_matches_brute_force(spark, monkeypatch, no_broadcast):
    monkeypatch.setattr(tables, "MIN_HOT_ROWS", 1)
    rng, lines = random.Random(1), []
    for length in (6, 10, 15, 20, 25):
        variants = [generate_text(rng, length)]
        for _ in range(25):
            variants.append(
                apply_random_edits(rng, rng.choice(variants[-4:]), rng.randint(1, 2))
            )
        lines += [
            *variants,
            " ".join(reversed(variants[0].split())),
            variants[1].upper() + "!",
            *[variants[2]] * 30,
            "",
            "--",
        ]
    rng.shuffle(lines)
    rows = [(100 - i, "\n".join(lines[i : i + 5])) for i in range(0, len(lines), 5)]
    result = line_dedup.dedup_lines(documents(spark, rows))
    assert_rows_equal(result, brute_force_dedup(rows))
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result))


def test_drops_lines_differing_by_one_word_and_keeps_distinct_lines(spark):
    rng = random.Random(2)
    originals = [generate_text(rng, 25) for _ in range(200)] + [
        generate_text(rng, 30_000)
    ]
    near_duplicates = [apply_random_edits(rng, line, 1) for line in originals] + [
        f"{originals[0]} {number}" for number in range(2000)
    ]
    retained_ids = {
        row.doc_id
        for row in line_dedup.drop_duplicate_lines(
            documents(spark, enumerate(originals + near_duplicates))
        ).collect()
    }
    assert (
        retained_ids >= set(range(201))
        and len(retained_ids) <= 205
        and max(retained_ids) < 401
    )


def test_dedup_of_heavily_edited_lines_depends_only_on_edit_similarity(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "LINES_PER_PASS", 100)
    rng = random.Random(4)
    originals = [(n, generate_text(rng, n)) for n in range(14, 134)]
    assert_near_duplicates_removed(
        spark, [(line, apply_random_edits(rng, line, n // 6)) for n, line in originals]
    )


def test_deduplicates_short_lines_with_one_edit(spark):
    # The lines and their typos are synthetic.
    rng, pairs = random.Random(6), []
    for n in list(range(3, 13)) * 20:
        mistyped, extended, reworded = (generate_text(rng, n) for _ in range(3))
        pos = rng.randrange(len(mistyped))
        pairs.append((mistyped, f"{mistyped[:pos]}x{mistyped[pos + 1 :]}"))
        pairs += [
            (extended, f"{extended} {generate_text(rng, 1)}"),
            (reworded, apply_random_edits(rng, reworded, 1)),
        ]
    assert_near_duplicates_removed(spark, pairs)


def test_dedup_of_very_short_lines_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(i, "".join(rng.choices("aé東", k=rng.randint(1, 14)))) for i in range(400)]
    assert_rows_equal(
        line_dedup.dedup_lines(documents(spark, rows)), brute_force_dedup(rows)
    )


def test_compares_each_pair_once_in_small_batches_after_deleting_sketch_files(
    spark, monkeypatch
):
    sketch_files, pair_batches = [], []
    original_bucket_members = line_dedup._bucket_members
    original_similar_pairs = line_dedup.similar_pairs

    def spy_bucket_members(lines_df, n_lines):
        sketch_files.extend(Path(urlparse(file).path) for file in lines_df.inputFiles())
        return original_bucket_members(lines_df, n_lines)

    def spy_similar_pairs(pairs_df, lines_df, similarity):
        assert sketch_files and not any(file.exists() for file in sketch_files)
        pair_batches.append([frozenset(pair) for pair in pairs_df.collect()])
        return original_similar_pairs(pairs_df, lines_df, similarity)

    monkeypatch.setattr(line_dedup, "_bucket_members", spy_bucket_members)
    monkeypatch.setattr(line_dedup, "similar_pairs", spy_similar_pairs)
    monkeypatch.setattr(line_dedup, "PAIRS_PER_PASS", 100)
    rng = random.Random(8)
    words = generate_text(rng, 30).split()
    rows = [(i, " ".join(rng.sample(words, len(words)))) for i in range(20)]
    assert_rows_equal(
        line_dedup.dedup_lines(documents(spark, rows)), [(*row, 0) for row in rows]
    )
    compared_pairs = list(itertools.chain(*pair_batches))
    assert (
        len(compared_pairs) == len(set(compared_pairs)) == 190
        and max(map(len, pair_batches)) < 150
    )


def test_shared_words_at_different_positions_yield_few_candidate_pairs(
    spark, monkeypatch
):
    candidate_pairs = record_listed_pairs(monkeypatch)
    rng = random.Random(10)
    rows = []
    shared_words = ["".join(rng.choices("vwxyz", k=5)) for _ in range(3)]
    for i in range(100):
        words = shared_words + [
            "".join(rng.choices("abcdefghilmnoprstu", k=4)) for _ in range(60)
        ]
        rows.append((i, " ".join(rng.sample(words, len(words)))))
    line = rows[0][1]
    max_edits = len(line) // 5
    shifted_lines = [
        line[max_edits:].strip(),
        "q" * (max_edits // 2) + line[: -(max_edits // 2)],
        f"{line[-20:]} {line[:-20]}",
    ]
    result = line_dedup.dedup_lines(
        documents(spark, [*rows, (100, "\n".join(shifted_lines))])
    )
    assert_rows_equal(result, [*((*row, 0) for row in rows), (100, "", 3)])
    assert len(candidate_pairs) < 2 * len(rows)


def test_deduplicates_lines_with_shared_passage_without_materializing_all_pairs(
    spark, monkeypatch
):
    candidate_pairs = record_listed_pairs(monkeypatch)
    rng = random.Random(11)
    passage = " ".join("".join(rng.choices("vwxyz", k=6)) for _ in range(3))
    suffixes = [
        " ".join("".join(rng.choices("abcdefghilmnoprstu", k=2)) for _ in range(60))
        for _ in range(400)
    ]
    lines = [f"{passage} {suffix}" for suffix in suffixes]
    # These synthetic typos change every n-gram outside the shared passage.
    near_duplicates = [
        f"{passage} " + re.sub(r"\w( \w\w)", r"q\1", suffix) for suffix in suffixes[:20]
    ]
    assert_rows_equal(
        line_dedup.drop_duplicate_lines(
            documents(spark, enumerate(lines + near_duplicates))
        ),
        list(enumerate(lines)),
    )
    assert len(candidate_pairs) < 20 * len(lines)


def test_dedup_lines_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (9999, "A row that has no ID at all.\r\n\n***\n***"),
        (1, "again\n" * 50_000 + "end"),
    ]
    result = line_dedup.dedup_lines(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    expected_changes = {
        "a row that has no id at all": ("", 1),
        rows[-1][1]: ("again\nend", 49_999),
    }
    assert_rows_equal(
        [(row.doc_id, row.text, row.n_lines_removed) for row in result],
        [(i, *expected_changes.get(text, (text, 0))) for i, text in rows],
    )
    assert_extra_columns_preserved(result, "n_lines_removed")
