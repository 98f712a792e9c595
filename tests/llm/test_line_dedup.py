import random
import re
from functools import partial
from itertools import combinations, permutations

import duckdb
from pyspark.sql import functions as F

from stopline.llm import line_dedup, linking, tables
from stopline.llm.line_dedup import block_keys, fingerprints_match, dedup_lines, simhash
from tests.llm.corpus import documents, make_text, replace_words, words
from tests.llm.plain import connected_components


def results(docs, **options):
    return {row.doc_id: row for row in dedup_lines(docs, **options).collect()}


def test_simhash_bits_are_majority_votes(spark):
    lines = [
        (words(size, size),) for size in (1, 2, 5, 8, 9, 16, 37, 256, 257, 2300, 9000)
    ] + [(["same"] * 250,)]
    hashes = F.transform("words", lambda word: F.xxhash64(word))
    for keys, fingerprint in (
        spark.createDataFrame(lines, "words array<string>")
        .select(hashes, simhash(F.col("words")))
        .collect()
    ):
        for bit in range(64):
            start, end = (
                len(keys) * boundary // 8 for boundary in (bit % 8, bit % 8 + 1)
            )
            segment = keys[start : max(end, start + 1)]
            segment = list(dict.fromkeys(segment)) if len(keys) > 256 else segment
            votes = [key >> bit & 1 for key in segment]
            assert fingerprint >> bit & 1 == (
                2 * sum(votes) + votes[0] > len(votes) + len(votes) % 2 * votes[0]
            )


def test_lines_with_two_replaced_words_share_a_block_key(spark):
    lines = [make_text(size, size) for size in range(8, 300, 3)]
    rows = [
        (
            line,
            replace_words(
                line, random.Random(line).sample(range(line.count(" ") + 1), 2)
            ),
        )
        for line in lines
    ]
    left, right = (simhash(F.split(name, " ")) for name in "ab")
    fingerprints = spark.createDataFrame(rows, "a string, b string").select(
        left.alias("a"), right.alias("b")
    )
    a, b = F.col("a"), F.col("b")
    matches = fingerprints.select(
        F.arrays_overlap(block_keys(a), block_keys(b)) & fingerprints_match(a, b)
    )
    assert {row[0] for row in matches.collect()} == {True}


def test_within_edit_distance_matches_levenshtein(spark):
    rng = random.Random(1)
    lines = [
        " ".join(rng.choices(["a", "ab", "bbb"], k=rng.randint(1, 7)))
        for _ in range(40)
    ]
    pairs = spark.createDataFrame(
        list(combinations(lines, 2)), "a string, b string"
    ).where("a != b")
    for delta, expected in (0, True), (-1, False):
        within = line_dedup._within_edit_distance(
            F.split("a", " "), F.split("b", " "), F.levenshtein("a", "b") + delta
        )
        assert {row[0] for row in pairs.select(within).collect()} == {expected}


def test_dedup_lines_matches_brute_force(spark):
    rng = random.Random(3)
    bases = [
        make_text(seed, rng.randint(8, 40)).encode("ascii", "ignore").decode()
        for seed in range(40)
    ]
    bases = [" ".join(base.split()) for base in bases]
    lines = [
        replace_words(base, [rng.randrange(7)][: rng.randint(0, 1)])
        for base in rng.choices(bases, k=160)
    ]
    lines = [
        rng.choice([line, line.upper(), f"  {line}!", line.replace(" ", ", ", 1)])
        for line in lines
    ]
    normalized = [" ".join(re.findall(r"\w+", line.lower())) for line in lines]
    pairs = list(combinations(range(len(lines)), 2))
    columns = [[normalized[pair[side]] for pair in pairs] for side in (0, 1)]
    distances = duckdb.execute(
        "select levenshtein(unnest(?), unnest(?))", columns
    ).fetchall()
    edges = [
        pair
        for pair, (edits,), *texts in zip(pairs, distances, *columns)
        if 5 * edits <= max(map(len, texts))
    ]
    removed = {
        node for node, root in connected_components(edges).items() if node != root
    }

    actual = results(
        documents(
            spark, ["\n".join(lines[start : start + 4]) for start in range(0, 160, 4)]
        )
    )
    assert {
        4 * doc_id + line
        for doc_id, row in actual.items()
        for line in row.removed_lines
    } == removed
    for doc_id, row in actual.items():
        assert row.text == "\n".join(
            lines[i] for i in range(4 * doc_id, 4 * doc_id + 4) if i not in removed
        )


def test_dedup_lines_matches_brute_force_with_inserted_and_deleted_words(spark):
    rng, lines = random.Random(4), []
    for seed in range(60):
        base = [
            word.encode("ascii", "ignore").decode() or "e"
            for word in words(seed, rng.randint(7, 50))
        ]
        edited = list(base)
        for step in range(1 + seed % 4):
            pos = rng.randrange(len(edited))
            edited[pos : pos + 1] = rng.choice(
                [[], [f"new{step}", edited[pos]], [f"averylongword{step}", edited[pos]]]
            )
        lines += [" ".join(base), " ".join(edited)]
    pairs = list(combinations(range(len(lines)), 2))
    columns = [[lines[pair[side]] for pair in pairs] for side in (0, 1)]
    distances = duckdb.execute(
        "select levenshtein(unnest(?), unnest(?))", columns
    ).fetchall()
    edges = [
        pair
        for pair, (edits,), *texts in zip(pairs, distances, *columns)
        if 5 * edits <= max(map(len, texts))
    ]
    removed = {
        node for node, root in connected_components(edges).items() if node != root
    }

    assert 40 < len(removed) < 60
    assert {
        doc_id
        for doc_id, row in results(documents(spark, lines)).items()
        if row.removed_lines
    } == removed


def test_short_and_unspaced_lines_match_without_a_shared_word(spark):
    # The misspellings and the ideograph sequence are synthetic test data.
    unspaced = "".join(chr(0x4E00 + 7 * step) for step in range(60))
    pairs = [
        ("abcd", "abxcd"),
        ("read more", "readmore"),
        ("kontakt oss idag", "contakt os idaag"),
        ("datenschutzerklärung lesen", "datenschutzerklarung lesn"),
        (unspaced, f"{unspaced[:9]}x{unspaced[9:]}"),
    ]
    actual = results(documents(spark, [*map("\n".join, pairs), "wxyz\nwxyq"]))
    assert [actual[doc_id].removed_lines for doc_id in range(6)] == [[1]] * 5 + [[]]


def test_handles_transitive_matches_blank_lines_long_lines_and_false_positives(spark):
    chain = [replace_words(make_text("chain", 16), range(step)) for step in range(17)]
    long = make_text("long", 5000)
    near_miss = "a b c d e f g " + "h" * 30, "a b c d e f g " + "z" * 30
    texts = [
        "\n".join(chain),
        "\n---\n\n---\n",
        long,
        replace_words(long, [17, 4000]) + "\nnew",
        *near_miss,
        None,
        "",
    ]
    actual = results(documents(spark, texts))
    assert [actual[doc_id].text for doc_id in range(8)] == [
        chain[0],
        texts[1],
        long,
        "new",
        *texts[4:],
    ]
    assert [actual[doc_id].n_lines for doc_id in range(8)] == [17, 5, 1, 2, 1, 1, 0, 0]


def test_null_ids_sort_last_and_duplicate_ids_are_distinguished(spark):
    rows = [
        (None, "shared line\nmine"),
        (9, "own\nshared line"),
        (9, "shared line?\nyours"),
        (5, "twice"),
        (5, "twice"),
    ]
    actual = dedup_lines(
        spark.createDataFrame(rows, "doc_id long, text string")
    ).collect()
    assert [row.text for row in actual if row.doc_id is None] == ["mine"]
    assert sum("shared" in row.text for row in actual) == 1
    assert [row.text for row in actual if row.doc_id == 5] == ["twice", "twice"]


def test_plans_have_no_python_udfs_rdds_or_cross_joins(spark, monkeypatch):
    plans = []

    def spy_stage(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return tables.stage(df)

    for module in (line_dedup, linking):
        monkeypatch.setattr(module, "stage", spy_stage)
    spy_stage(
        dedup_lines(
            tables.stage(
                documents(
                    spark, [make_text(1, 20), replace_words(make_text(1, 20), [3])]
                )
            )
        )
    )
    assert len(plans) > 5 and not any(
        re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", plan)
        for plan in plans
    )


def test_transitive_matches_span_length_bands(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_BAND_LINES", 15)
    bands, linked_band = [], line_dedup._linked_band
    monkeypatch.setattr(
        line_dedup,
        "_linked_band",
        lambda *args: bands.append(args[2]) or linked_band(*args),
    )
    chain = [make_text("growing", size) for size in range(20, 60, 2)]
    unrelated = [make_text(size, size) for size in range(20, 60, 4)]
    actual = results(
        documents(spark, ["\n".join(reversed(chain)), "\n".join(unrelated)])
    )
    assert len(bands) == 2
    assert [actual[0].text, actual[1].text] == [chain[-1], "\n".join(unrelated)]


def test_verifies_in_batches_when_pairs_outnumber_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_BATCH_PAIRS", 1)
    lines = [replace_words(make_text(node % 3, 20), [node]) for node in range(9)]
    rows = [(node, len(line), line) for node, line in enumerate(lines)]
    lines_df = spark.createDataFrame(rows, "node long, length int, wording string")
    pairs = list(combinations(range(9), 2))
    edges = line_dedup._similar_pairs(
        lines_df, 0.8, spark.createDataFrame(pairs, "node long, peer long")
    )
    assert sorted(edges.collect()) == [
        (node, peer) for node, peer in pairs if node % 3 == peer % 3
    ]
    assert len({file.rpartition("/")[0] for file in edges.inputFiles()}) > len(
        pairs
    ) / len(lines)


def test_prefilter_rejects_only_unrelated_lines(spark):
    def run_prefilter(lines, max_edits):
        pairs = spark.createDataFrame(
            list(permutations(lines, 2)), "a string, b string"
        )
        rejected = line_dedup._beyond_edits(
            F.col("a"), F.col("b"), F.length("b") - F.length("a"), F.col("allowed")
        )
        return {
            row[0]
            for row in pairs.withColumn("allowed", max_edits).select(rejected).collect()
        }

    # The typos are synthetic test data.
    rng = random.Random(5)
    variants = [make_text("typos", 20)]
    for _ in range(60):
        line = rng.choice(variants)
        pos = rng.choice([0, len(line), rng.randrange(len(line))])
        variants.append(
            line[:pos]
            + rng.choice(["", "x", "😀", "q" * 11])
            + line[pos + rng.choice([0, 1, 9]) :]
        )
    assert run_prefilter([*variants, "a", "ab"], F.levenshtein("a", "b")) == {False}
    assert run_prefilter(
        [make_text(seed, 40)[:150] for seed in range(12)], F.lit(30)
    ) == {True}


def test_shared_passage_does_not_materialize_all_pairs(spark, monkeypatch):
    row_counts = []

    def spy_stage(df):
        staged = tables.stage(df)
        row_counts.append(staged.count())
        return staged

    for module in (line_dedup, linking):
        monkeypatch.setattr(module, "stage", spy_stage)
    lines = [
        f"internationalisation responsibilities {make_text(seed, 20)[:70]}"
        for seed in range(300)
    ]
    lines += [replace_words(line, [3, 6]) for line in lines[:20]]
    pairs = list(combinations(range(len(lines)), 2))
    df = spark.createDataFrame(
        [(*pair, *(lines[i].strip() for i in pair)) for pair in pairs],
        ["i", "j", "a", "b"],
    )
    edges = (
        df.where("5 * levenshtein(a, b) <= greatest(length(a), length(b))")
        .select("i", "j")
        .collect()
    )
    removed = {
        node for node, root in connected_components(edges).items() if node != root
    }

    assert len(removed) > 10
    assert {
        doc_id
        for doc_id, row in results(documents(spark, lines)).items()
        if row.removed_lines
    } == removed
    assert max(row_counts) < 20 * len(lines)


def test_lines_with_common_prefix_or_suffix_skip_prefilter(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup,
        "_beyond_edits",
        lambda left, *_: F.raise_error(left).cast("boolean"),
    )
    shared = make_text("shared", 30)
    lines = [
        f"{make_text(seed, size)} {shared}" for seed, size in enumerate([2, 2, 30, 30])
    ]
    lines += [
        f"{shared} {make_text(seed, size)}" for seed, size in enumerate([2, 2, 30, 30])
    ]
    rows = [(node, len(line), line) for node, line in enumerate(lines)]
    lines_df = spark.createDataFrame(rows, "node long, length int, wording string")
    pairs = spark.createDataFrame(
        [(0, 1), (2, 3), (4, 5), (6, 7)], "node long, peer long"
    )
    assert sorted(line_dedup._similar_pairs(lines_df, 0.8, pairs).collect()) == [
        (0, 1),
        (4, 5),
    ]


def evaluate_pairs(spark, pairs, predicate):
    left, right = (
        F.struct(F.length(name).alias("length"), F.col(name).alias("wording"))
        for name in "ab"
    )
    return {
        row[0]
        for row in spark.createDataFrame(pairs, "a string, b string")
        .select(predicate(left, right))
        .collect()
    }


def test_long_near_duplicates_match_without_levenshtein(spark, monkeypatch):
    call = F.call_function

    def fail_on_levenshtein(name, *args):
        return (
            F.raise_error(F.left(args[0], F.lit(9))).cast("int")
            if name == "levenshtein"
            else call(name, *args)
        )

    monkeypatch.setattr(F, "call_function", fail_on_levenshtein)
    rng, base = random.Random(6), words("long", 3000)
    edited = base[:1500] + words("inserted", 40) + base[1500:]
    for step in range(100):
        pos = rng.randrange(len(edited))
        edited[pos : pos + 1] = rng.choice(
            [[], [f"new{step}"], [f"new{step}", edited[pos]]]
        )
    pairs = list(permutations([" ".join(base), " ".join(edited)]))
    assert evaluate_pairs(spark, pairs, partial(line_dedup._is_similar, 0.8)) == {True}


def test_prefix_check_rejects_lines_sharing_only_a_passage(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup,
        "_beyond_edits",
        lambda left, *_: F.raise_error(left).cast("boolean"),
    )
    lines = [
        f"{make_text(seed, 30)} {make_text('passage', 6)} {make_text(-seed, 30)}"
        for seed in range(1, 13)
    ]
    assert evaluate_pairs(
        spark, list(combinations(lines, 2)), partial(line_dedup._is_similar, 0.8)
    ) == {False}


def test_prefix_and_alignment_bounds_are_consistent_with_levenshtein(spark):
    rng = random.Random(7)
    variants = [words("variants", 30), ["a"], ["a", "ab", "a"]]
    for _ in range(80):
        line = rng.choice(variants)
        pos = rng.choice([0, len(line), rng.randrange(len(line))])
        added = rng.choices(["a", "ab", "😀", *line], k=rng.choice([0, 1, 2, 12]))
        variants.append(
            line[:pos] + added + line[pos + rng.choice([0, 1, 3]) :] or line
        )

    def violates_bounds(left, right):
        edits = F.levenshtein("a", "b")
        underestimates = line_dedup._alignment_within_edits(
            F.split("a", " "), F.split("b", " "), edits - 1
        )
        return underestimates | line_dedup._prefixes_exceed_edits(left, right, edits)

    assert evaluate_pairs(
        spark, list(permutations(map(" ".join, variants), 2)), violates_bounds
    ) == {False}


def test_suffix_check_rejects_lines_sharing_an_early_passage(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup,
        "_beyond_edits",
        lambda left, *_: F.raise_error(left).cast("boolean"),
    )
    lines = [
        f"{make_text(seed, 2)} {make_text('passage', 25)} {make_text(-seed, 45)}"
        for seed in range(1, 13)
    ]
    assert evaluate_pairs(
        spark, list(combinations(lines, 2)), partial(line_dedup._is_similar, 0.8)
    ) == {False}


def test_rejects_unrelated_long_or_templated_lines_without_full_levenshtein(
    spark, monkeypatch
):
    monkeypatch.setattr(
        F,
        "call_function",
        lambda _, text, *args: F.raise_error(F.left(text, F.lit(9))).cast("int"),
    )
    long = [make_text(seed, 500) for seed in range(4)]
    templated = [
        f"{make_text('header', 5)} {make_text(seed, 60)} {make_text('footer', 5)}"
        for seed in range(4)
    ]
    pairs = [*combinations(long, 2), *combinations(templated, 2)]
    assert evaluate_pairs(spark, pairs, partial(line_dedup._is_similar, 0.8)) == {False}


def test_combined_fast_paths_match_levenshtein(spark):
    rng = random.Random(8)
    variants = [words("together", 40), words("apart", 12), ["a"]]
    for _ in range(70):
        line = rng.choice(variants)
        pos = rng.choice([0, len(line), rng.randrange(len(line))])
        added = rng.choices(["a", "😀", *words(pos, 9)], k=rng.choice([0, 1, 3, 9]))
        variants.append(
            line[:pos] + added + line[pos + rng.choice([0, 1, 3, 9]) :] or line
        )
    pairs = list(permutations(map(" ".join, variants), 2))

    def matches_levenshtein(tenths, left, right):
        expected = 10 * F.levenshtein("a", "b") <= (10 - tenths) * F.greatest(
            left["length"], right["length"]
        )
        return line_dedup._is_similar(tenths / 10, left, right) == expected

    for tenths in (5, 8, 10):
        assert evaluate_pairs(spark, pairs, partial(matches_levenshtein, tenths)) == {
            True
        }


def test_anchor_buckets_emits_one_bucket_per_triple_or_selective_pair(spark):
    short = list("abcdefghi")
    long = [letter * 8 for letter in "abcdefghi"]
    rows = list(enumerate([short[:2], short[:4], short, long[:1], long[:2], long]))
    lines = spark.createDataFrame(rows, "node long, words array<string>")
    actual = line_dedup.anchor_buckets(
        lines, line_dedup.anchors(F.col("words"), 7), 7
    ).collect()
    assert len(set(actual)) == len(actual)
    assert [sum(row.node == node for row in actual) for node in range(6)] == [
        0,
        4,
        35,
        0,
        1,
        15,
    ]
