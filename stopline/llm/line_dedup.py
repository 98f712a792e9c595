"""Exact and near-duplicate line removal across a corpus, using only built-in Spark functions.

Lines are normalised and given a 64-bit SimHash (Charikar 2002). Lines that match on two of its four blocks become
candidate pairs, edit similarity verifies each pair, and each connected component keeps its first occurrence.

In a plain SimHash of a dozen words, one changed word flips about eight arbitrary bits, so no block still matches.
Here each eighth of a line determines its own eight bits, so a replaced word can only affect one block.

Inserting or deleting a word shifts the boundaries of all eighths. Lines are therefore also bucketed by
position-independent keys: their longest words, character shingles for lines with few words, and deletion variants
for very short lines.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial, reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopline.llm.linking import NodeContents, filter_shared_buckets, cluster_nodes
from stopline.llm.tables import annotate, document_key, let, stage
from stopline.scaling.joins import join_lookup, union_all
from stopline.session import get_task_count
from stopline.sources.storage import StageScope

PARTS = 8
BLOCKS = 4
MAX_CHANGED_PARTS = 2
MAX_CHANGED_BITS = 8
WORD_ANCHORS = 7
PIECE_ANCHORS = 10

_SIGN_BIT = -(1 << 63)
_BYTE_COUNTER_LIMIT = 254
_LONG_LINE = 256
_FEW_WORDS = 6
_PIECE_CHARS = 4
_SHORT_CHARS = 19
_SHORT_EDITS = 3
_TELLING_CHARS = 16
_HASH_BITS = 32

# These sizes limit peak disk usage and do not affect the result.
_BAND_LINES = 1 << 20
_MAX_BANDS = 8
_BATCH_PAIRS = 1 << 20

# In longer lines most short q-grams recur nearby by chance, so those lines skip the prefilter.
_SCREENED_CHARS = 2400
_END_CHARS = 24
_SEGMENT_CHARS = 60
_STRETCH_CHARS = (3, 4, 5, 6)

# These only affect which exact check decides a pair. Unrelated prose needs at least two edits per three characters.
_OPENING_CHARS_PER_EDIT = 1.45
_ENDING_CHARS_PER_EDIT = 1.8
_END_MARGIN = 8
_MIDDLE_CHARS_PER_EDIT = 2
_LOOKAHEAD_WORDS = 8


def dedup_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Remove duplicate lines from ``text``, adding ``n_lines`` (original count) and ``removed_lines`` (zero-based).

    Lines are split on line feeds and normalised to lower-case letters and digits. Two lines are duplicates if their
    normalised forms are equal, or if they are a candidate pair and one minus their edit distance over the longer
    length is at least ``similarity``. Such lines are guaranteed to be candidates if

    - they share three distinct words, and neither has more than four that the other lacks, regardless of position;
    - they have eight or more words and differ by two replaced words, or four or more and differ by one; or
    - they have up to 19 characters and are up to three edits apart.

    With more changes they remain candidates unless nearly all their longest words differ, as with typos in most words.

    Each cluster keeps the occurrence with the lowest ``doc_id`` (nulls last), then line number. Null texts and lines
    without letters or digits are always kept. A text that loses all lines becomes empty. Rows with the same id and
    text count as one document and get the same result; rows that only share an id are different documents.
    Other columns pass through unless an output column has the same name. Empty input gives empty output.
    """
    with StageScope() as scope:
        removals = scope.keep(stage(_find_duplicate_lines(docs, similarity)))

    def build_output_columns(removal: Column) -> dict[str, Column]:
        lines = _split_lines()
        removed = F.coalesce(removal["line_nos"], F.array().cast("array<int>"))
        retained = let(
            lines,
            lambda arr: F.transform(
                F.array_except(_array_indices(arr), removed), lambda i: arr[i]
            ),
        )
        return {
            "text": F.when(removal.isNull(), F.col("text")).otherwise(
                F.array_join(retained, "\n")
            ),
            "n_lines": F.when(F.col("text") != "", F.size(lines))
            .otherwise(0)
            .cast("long"),
            "removed_lines": removed,
        }

    return annotate(docs, document_key(), removals, build_output_columns)


def tokenize_line(line: Column) -> Column:
    """Split a line into lower-case tokens of letters and digits."""
    return F.array_remove(F.split(F.lower(line), r"[^\p{LD}\p{M}]+"), "")


def simhash(words: Column) -> Column:
    """Compute the SimHash of a non-empty word array. Bit ``i`` is the majority vote of the words in part ``i % 8``."""
    size = F.size(words)
    short_part_bits = []
    long_part_words = []
    for part in range(PARTS):
        start, end = (
            F.floor(size * (boundary / PARTS)).cast("int")
            for boundary in (part, part + 1)
        )
        count = F.greatest(end - start, F.lit(1))
        voters = F.slice(words, start + 1, count)
        short_part_bits.append(
            _majority_bits(voters, count, words[start], F.lit(part), PARTS)
        )
        # Deduplicate, or the most frequent words would give all long lines the same bits.
        long_part_words.append(F.array_distinct(voters))
    long_line_hash = F.aggregate(
        F.transform(F.array(long_part_words), _simhash_part_bits),
        _signed_long_literal(0),
        lambda acc, bits: acc + bits,
    )
    return F.when(size <= _LONG_LINE, sum(short_part_bits)).otherwise(long_line_hash)


def block_keys(fingerprint: Column) -> Column:
    """Return a bucket key per pair of blocks. By the pigeonhole principle, two changed parts leave one key intact."""
    masks = [
        _strided_bitmask(BLOCKS) << first | _strided_bitmask(BLOCKS) << second
        for first, second in combinations(range(BLOCKS), 2)
    ]
    return F.array(
        [
            F.xxhash64(
                _signed_long_literal(mask),
                fingerprint.bitwiseAND(_signed_long_literal(mask)),
            )
            for mask in masks
        ]
    )


def fingerprints_match(one: Column, other: Column) -> Column:
    """Check whether two fingerprints differ in at most ``MAX_CHANGED_BITS`` bits or ``MAX_CHANGED_PARTS`` parts."""
    changed_bits = one.bitwiseXOR(other)
    folded = reduce(
        lambda bits, shift: bits.bitwiseOR(F.shiftrightunsigned(bits, shift)),
        (32, 16, 8),
        changed_bits,
    )
    return (F.bit_count(changed_bits) <= MAX_CHANGED_BITS) | (
        F.bit_count(folded.bitwiseAND(255)) <= MAX_CHANGED_PARTS
    )


def anchors(terms: Column, count: int) -> Column:
    """Encode the ``count`` longest distinct terms (long ones are rare) as length in the high bits, hash in the low."""

    def encode_anchor(term: Column) -> Column:
        length_bits = F.shiftleft(F.length(term).cast("long"), _HASH_BITS)
        return length_bits + F.shiftrightunsigned(F.xxhash64(term), 64 - _HASH_BITS)

    # Spark sorts numbers much faster in ascending order.
    return F.slice(
        F.reverse(F.sort_array(F.array_distinct(F.transform(terms, encode_anchor)))),
        1,
        count,
    )


def anchor_buckets(lines: DataFrame, ranked_anchors: Column, count: int) -> DataFrame:
    """Return ``(node, bucket)`` for each triple of ``count`` anchors, or pair if it is long enough to be selective.

    All lines rank terms the same way, so the first three terms two lines share yield a common key, even when
    ``count - 3`` other terms rank higher.
    """
    index_triples = F.array(
        [F.expr(f"array{indices}") for indices in combinations(range(count), 3)]
    )
    exploded = lines.select("node", ranked_anchors.alias("ranked")).withColumn(
        "places", F.explode(index_triples)
    )
    indices = [F.col("places")[i] for i in range(3)]
    first, second, third = (F.get("ranked", index) for index in indices)
    is_selective = (
        F.shiftright(first, _HASH_BITS) + F.shiftright(second, _HASH_BITS)
        >= _TELLING_CHARS
    )
    pair_key = F.when(indices[2] == indices[1] + 1, F.xxhash64(first, second))
    key = F.when(is_selective, pair_key).when(
        third.isNotNull(), F.xxhash64(first, second, third)
    )
    return exploded.select("node", key.alias("bucket")).filter("bucket is not null")


def deletion_keys(normalised_text: Column, edits: Column) -> Column:
    """Hash each variant with up to ``edits`` characters deleted. Two texts within that edit distance share a key."""

    def get_deletion_variants(text: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(text) + 1),
            lambda pos: F.overlay(text, F.lit(""), pos, 1),
        )

    def expand_variants(texts: Column, _: Column) -> Column:
        return F.array_distinct(F.flatten(F.transform(texts, get_deletion_variants)))

    variants = F.aggregate(
        F.array_repeat(F.lit(0), edits), F.array(normalised_text), expand_variants
    )
    return F.transform(variants, lambda text: F.xxhash64(text))


def _find_duplicate_lines(docs: DataFrame, similarity: float) -> DataFrame:
    """Return ``(doc, line_nos)`` for documents with lines to remove. Each distinct normalised line is a ``node``."""
    occurrences = stage(_fingerprint_lines(docs)).filter("fingerprint is not null")
    by_line = occurrences.groupBy("node", "fingerprint", "length", "anchors", "brief")
    lines = stage(by_line.agg(F.count("*").alias("copies")))
    groups = None
    for band in _length_bands(lines):
        with StageScope() as scope:
            groups = scope.keep(
                stage(_linked_band(occurrences, lines, band, similarity, groups))
            )

    exact = lines.filter("copies > 1").select("node", F.col("node").alias("root"))
    fuzzy = groups.select(F.explode(F.array("node", "root")).alias("node"), "root")
    roots = exact.unionByName(fuzzy).groupBy("node").agg(F.min("root").alias("root"))
    clustered = stage(
        join_lookup(occurrences, roots, "node", "inner").select(
            "root", F.struct("doc", "line_no").alias("at")
        )
    )
    first_occurrences = clustered.groupBy("root").agg(F.min("at").alias("first"))
    duplicates = (
        join_lookup(clustered, first_occurrences, "root", "inner")
        .filter("at != first")
        .select("at.*")
    )
    return duplicates.groupBy("doc").agg(
        F.sort_array(F.collect_set("line_no")).alias("line_nos")
    )


def _length_bands(lines: DataFrame) -> list[tuple[float, float]]:
    """Return ascending ``(lower, upper]`` length ranges with roughly equal line counts."""
    num_bands = min(math.ceil(lines.count() / _BAND_LINES), _MAX_BANDS)
    boundaries = (
        lines.approxQuantile(
            "length", [band / num_bands for band in range(1, num_bands)], 0.01
        )
        if num_bands > 1
        else []
    )
    return list(pairwise(sorted({0, *boundaries, math.inf})))


def _linked_band(
    occurrences: DataFrame,
    lines: DataFrame,
    band: tuple[float, float],
    similarity: float,
    groups: DataFrame | None,
) -> DataFrame:
    """Merge matches whose longer line is in ``band`` into ``groups``, comparing only lines of compatible length."""
    lower, upper = band
    in_length_range = F.col("length").between(math.floor(lower * similarity), upper)
    members = stage(_bucket_members(lines.filter(in_length_range), similarity))
    texts = (
        occurrences.filter(in_length_range)
        .select("node", "length", "wording")
        .dropDuplicates(["node"])
    )
    wordings = stage(texts.join(members.select("node").distinct(), "node"))

    def is_candidate(one: Column, other: Column) -> Column:
        return (
            F.greatest(one["length"], other["length"]) > lower
        ) & _is_candidate_pair(similarity, one, other)

    contents = NodeContents(
        wordings.select("node", _content().alias("content")),
        partial(_is_similar, similarity),
    )
    return cluster_nodes(
        members,
        is_candidate,
        partial(_similar_pairs, wordings, similarity),
        groups,
        contents,
    )


def _fingerprint_lines(docs: DataFrame) -> DataFrame:
    """Return each line's position, ``node`` and bucket key inputs. ``fingerprint`` is null for lines without words."""
    texts = docs.select(document_key().alias("doc"), "text")
    lines = texts.select("doc", F.posexplode(_split_lines()).alias("line_no", "line"))
    tokenized = lines.select(
        "doc", "line_no", tokenize_line(F.col("line")).alias("words")
    )
    words = F.col("words")
    normalised_text = F.col("wording")
    normalised = tokenized.withColumn("wording", F.array_join(words, " "))
    return normalised.withColumn("length", F.length(normalised_text)).select(
        "doc",
        "line_no",
        F.xxhash64(words).alias("node"),
        F.when(F.size(words) > 0, simhash(words)).alias("fingerprint"),
        "length",
        anchors(words, WORD_ANCHORS).alias("anchors"),
        F.when(
            (F.size(words) <= _FEW_WORDS) | (F.col("length") <= _SHORT_CHARS),
            normalised_text,
        ).alias("brief"),
        "wording",
    )


def _bucket_members(lines: DataFrame, similarity: float) -> DataFrame:
    """Return a row per line and shared bucket. The sketch includes a fingerprint only for SimHash block buckets."""
    length = F.col("length")
    short_text = F.col("brief")
    shingle_anchors = anchors(
        F.regexp_extract_all(short_text, F.lit(f"(?=(.{{{_PIECE_CHARS}}})).")),
        PIECE_ANCHORS,
    )
    edits = F.least(_allowed_edits(length, similarity), F.lit(_SHORT_EDITS))

    def explode_keys(df: DataFrame, keys: Column) -> DataFrame:
        return df.select("node", F.explode(keys).alias("bucket"))

    bucket_dfs = [
        explode_keys(lines, block_keys(F.col("fingerprint"))).withColumn(
            "by_blocks", F.lit(True)
        ),
        anchor_buckets(lines, F.col("anchors"), WORD_ANCHORS),
        anchor_buckets(
            lines.filter(short_text.isNotNull()), shingle_anchors, PIECE_ANCHORS
        ),
        explode_keys(
            lines.filter(length <= _SHORT_CHARS), deletion_keys(short_text, edits)
        ),
    ]
    members = filter_shared_buckets(union_all(bucket_dfs)).join(lines, "node")
    sketch = F.struct(
        length, F.when(F.col("by_blocks"), F.col("fingerprint")).alias("fingerprint")
    )
    return members.select(
        "bucket", "node", F.col("copies").alias("centrality"), sketch.alias("sketch")
    )


def _is_candidate_pair(similarity: float, one: Column, other: Column) -> Column:
    """Check whether two bucket members need comparing. Their length difference is a lower bound on edit distance."""
    max_edits = _allowed_edits(F.greatest(one["length"], other["length"]), similarity)
    passes_simhash = one["fingerprint"].isNull() | fingerprints_match(
        one["fingerprint"], other["fingerprint"]
    )
    return (F.abs(one["length"] - other["length"]) <= max_edits) & passes_simhash


def _allowed_edits(length: Column, similarity: float) -> Column:
    return F.floor(length * (1 - similarity) + 1e-9).cast("int")


def _similar_pairs(
    wordings: DataFrame, similarity: float, pairs: DataFrame
) -> DataFrame:
    """Filter candidate pairs by edit similarity.

    Pairs can far outnumber lines, so they are joined to their texts in batches sized to the text table.
    """
    pairs = stage(pairs)
    num_batches = 1 + pairs.count() // max(wordings.count(), _BATCH_PAIRS)
    peer_texts = wordings.select(F.col("node").alias("peer"), _content().alias("other"))
    is_similar = _is_similar(similarity, _content(), F.col("other"))

    def verify_batch(batch_id: int) -> DataFrame:
        in_batch = F.pmod("node", F.lit(num_batches)) == batch_id
        # Spark sizes tasks by bytes, but computing edit distances for a megabyte of pairs takes a minute.
        repartitioned = pairs.filter(in_batch).repartition(
            get_task_count(pairs.sparkSession)
        )
        with_texts = repartitioned.join(wordings.filter(in_batch), "node").join(
            peer_texts, "peer"
        )
        return stage(with_texts.filter(is_similar).select(pairs.columns))

    return union_all(map(verify_batch, range(num_batches)))


def _content() -> Column:
    return F.struct("length", "wording")


def _is_similar(similarity: float, one: Column, other: Column) -> Column:
    """Check whether two lines, given as ``(length, wording)`` structs, meet the edit similarity threshold."""
    max_edits = _allowed_edits(F.greatest(one["length"], other["length"]), similarity)
    words = F.array(F.split(one["wording"], " "), F.split(other["wording"], " "))
    fails_qgram_filter = _beyond_edits(
        one["wording"], other["wording"], other["length"] - one["length"], max_edits
    )
    exceeds_edits = (
        _prefixes_exceed_edits(one, other, max_edits)
        | _suffixes_exceed_edits(one, other, max_edits)
        | fails_qgram_filter
    )
    prefilter = F.when(_should_prefilter(one, other) & exceeds_edits, False)
    return prefilter.otherwise(
        let(words, lambda pair: _within_edit_distance(pair[0], pair[1], max_edits))
    )


def _should_prefilter(one: Column, other: Column) -> Column:
    """Check whether a pair is short enough to prefilter and differs at both ends.

    Lines with a common prefix or suffix are rarely rejected, and their edit distance is cheap as it skips those ends.
    """
    prefixes, suffixes = (
        [end(line["wording"], F.lit(_END_CHARS)) for line in (one, other)]
        for end in (F.left, F.right)
    )
    return (
        (one["length"] <= _SCREENED_CHARS)
        & (prefixes[0] != prefixes[1])
        & (suffixes[0] != suffixes[1])
    )


def _prefixes_exceed_edits(one: Column, other: Column, max_edits: Column) -> Column:
    """Return true only if the edit distance exceeds ``max_edits``, using prefixes just long enough to prove it."""
    return _affixes_exceed_edits(F.left, _OPENING_CHARS_PER_EDIT, one, other, max_edits)


def _suffixes_exceed_edits(one: Column, other: Column, max_edits: Column) -> Column:
    """Apply the prefix check to slightly longer suffixes, for lines that share a passage near their start."""
    return _affixes_exceed_edits(F.right, _ENDING_CHARS_PER_EDIT, one, other, max_edits)


def _affixes_exceed_edits(
    end: Callable[[Column, Column], Column],
    chars_per_edit: float,
    one: Column,
    other: Column,
    max_edits: Column,
) -> Column:
    """Check whether the prefixes or suffixes selected by ``end`` are more than ``max_edits`` edits apart.

    Trimming the same number of characters from the same side of two texts never increases their edit distance.
    The more of the edit budget the length difference uses, the less of the shorter text is needed to exceed it.
    """
    budget = F.greatest(max_edits - F.abs(one["length"] - other["length"]), F.lit(0))
    affix_length = (F.sqrt(max_edits.cast("double") * budget) * chars_per_edit).cast(
        "int"
    ) + _END_MARGIN
    trim_length = F.least(one["length"], other["length"]) - affix_length
    return (
        F.levenshtein(
            *(
                end(line["wording"], line["length"] - trim_length)
                for line in (one, other)
            )
        )
        > max_edits
    )


def _beyond_edits(
    one: Column, other: Column, length_diff: Column, max_edits: Column
) -> Column:
    """Return true only if the edit distance exceeds ``max_edits``, using a q-gram lower bound.

    ``length_diff`` is the length of ``other`` minus the length of ``one``.

    Within ``max_edits`` edits, any unedited q-gram of ``one`` appears in ``other`` at nearly the same position, so
    each disjoint q-gram missing there costs an edit. Greedily taking the shortest missing q-gram finds the most.
    The scan stops once the count exceeds the limit, or the remaining text is too short for it to do so.
    """
    lookbehind = F.shiftright(max_edits - length_diff, 1)

    def count_missing_qgrams(pair: Column) -> Column:
        def consume_qgram(state: Column, _: Column) -> Column:
            def advance(size: int, edits: int) -> Column:
                return F.struct(
                    (state["at"] + size).alias("at"),
                    (state["edits"] + edits).alias("edits"),
                )

            next_state = F.when(state["at"] > _SEGMENT_CHARS, state)
            for size in _STRETCH_CHARS:
                next_state = next_state.when(
                    ~pair[1].contains(pair[0].substr(state["at"], F.lit(size))),
                    advance(size, 1),
                )
            return next_state.otherwise(advance(_STRETCH_CHARS[0], 0))

        iterations = F.array_repeat(F.lit(0), _SEGMENT_CHARS // _STRETCH_CHARS[0])
        return F.aggregate(
            iterations,
            F.struct(F.lit(1).alias("at"), F.lit(0).alias("edits")),
            consume_qgram,
        )["edits"]

    def add_segment_edits(edits: Column, start: Column) -> Column:
        search_window = other.substr(
            F.greatest(start - lookbehind, F.lit(1)), max_edits + _SEGMENT_CHARS
        )
        pair = F.array(one.substr(start, F.lit(_SEGMENT_CHARS)), search_window)
        can_exceed = edits + (F.length(one) - start + 1) / _STRETCH_CHARS[0] > max_edits
        return F.when((edits > max_edits) | ~can_exceed, edits).otherwise(
            edits + let(pair, count_missing_qgrams)
        )

    return (
        F.aggregate(
            F.sequence(F.lit(1), F.length(one), F.lit(_SEGMENT_CHARS)),
            F.lit(0),
            add_segment_edits,
        )
        > max_edits
    )


def _within_edit_distance(one: Column, other: Column, max_edits: Column) -> Column:
    """Check whether two word arrays are at most ``max_edits`` character edits apart.

    Word-by-word substitution and greedy word alignment give upper bounds that resolve most pairs in linear time.
    The rest fall back to the quadratic edit distance, after trimming common leading and trailing words.
    """

    def get_substitution_cost(word: Column, other_word: Column) -> Column:
        return F.when(word == other_word, 0).otherwise(
            F.greatest(F.length(word), F.length(other_word)) + 1
        )

    def get_common_prefix_length(words: Column, other_words: Column) -> Column:
        matches = F.array_append(
            F.zip_with(
                words, other_words, lambda word, other_word: word.eqNullSafe(other_word)
            ),
            False,
        )
        return F.array_position(matches, False).cast("int") - 1

    def compare_trimmed(affix_lengths: Column) -> Column:
        max_trim = F.least(F.size(one), F.size(other)) - 1
        prefix_trim = F.least(affix_lengths[0], max_trim)
        total_trim = prefix_trim + F.least(affix_lengths[1], max_trim - prefix_trim)
        trimmed = (
            F.array_join(
                F.slice(words, prefix_trim + 1, F.size(words) - total_trim), " "
            )
            for words in (one, other)
        )
        contents = F.transform(
            F.array(*trimmed),
            lambda text: F.struct(
                F.length(text).alias("length"), text.alias("wording")
            ),
        )
        return let(
            contents, lambda pair: _middles_within_edits(pair[0], pair[1], max_edits)
        )

    substitution_cost = F.aggregate(
        F.zip_with(one, other, get_substitution_cost),
        F.lit(0),
        lambda acc, cost: acc + cost,
    )
    affix_lengths = F.array(
        get_common_prefix_length(one, other),
        get_common_prefix_length(F.reverse(one), F.reverse(other)),
    )
    passes_upper_bound = (substitution_cost <= max_edits) | _alignment_within_edits(
        one, other, max_edits
    )
    return F.when(passes_upper_bound, True).otherwise(
        let(affix_lengths, compare_trimmed)
    )


def _middles_within_edits(one: Column, other: Column, max_edits: Column) -> Column:
    """Check whether two texts are within ``max_edits`` edits, trying prefixes first when those are much shorter."""
    is_long = (
        F.least(one["length"], other["length"])
        > max_edits * _MIDDLE_CHARS_PER_EDIT + _END_MARGIN
    )
    within_limit = (
        F.call_function("levenshtein", one["wording"], other["wording"], max_edits) >= 0
    )
    return F.when(
        is_long & _prefixes_exceed_edits(one, other, max_edits), False
    ).otherwise(within_limit)


def _alignment_within_edits(one: Column, other: Column, max_edits: Column) -> Column:
    """Return true only if two word arrays are within ``max_edits`` edits, by aligning equal words and replacing gaps.

    The scan over ``one`` tracks its position in ``other`` (``at``), the characters ``skipped`` since the last match,
    and the remaining edit budget (``spare``). After a mismatch it realigns where two consecutive words match.
    """

    def make_state(pos: Column, skipped: Column, budget: Column) -> Column:
        return F.struct(
            pos.alias("at"), skipped.alias("skipped"), budget.alias("spare")
        )

    def get_budget_after_gap(state: Column, count: Column) -> Column:
        gap_chars = (
            F.length(F.array_join(F.slice(other, state["at"] + 1, count), "")) + count
        )
        return state["spare"] - F.greatest(state["skipped"], gap_chars)

    def align_word(state: Column, index: Column) -> Column:
        word = one[index]
        pos = state["at"]
        skipped = state["skipped"]
        budget = state["spare"]

        def realign(offset: Column) -> Column:
            is_match = (offset > 0) & F.get(one, index + 1).eqNullSafe(
                F.get(other, pos + offset)
            )
            realigned = make_state(
                pos + offset, F.lit(0), get_budget_after_gap(state, offset - 1)
            )
            return F.when(is_match, realigned).otherwise(
                make_state(pos, skipped + F.length(word) + 1, budget)
            )

        lookahead = F.slice(other, pos + 1, skipped + _LOOKAHEAD_WORDS)
        return (
            F.when(skipped > budget, state)
            .when(
                word == F.get(other, pos),
                make_state(pos + 1, F.lit(0), budget - skipped),
            )
            .otherwise(let(F.array_position(lookahead, word).cast("int"), realign))
        )

    initial_state = make_state(F.lit(0), F.lit(0), max_edits)
    return F.aggregate(
        _array_indices(one),
        initial_state,
        align_word,
        lambda state: get_budget_after_gap(state, F.size(other) - state["at"]) >= 0,
    )


def _simhash_part_bits(voters: Column, part: Column) -> Column:
    """Compute one part's eight SimHash bits. Its counters are packed into one long unless it has too many words."""
    vote = partial(_majority_bits, voters, F.size(voters), voters[0])
    wide_counter_bits = sum(vote(part + offset, 32) for offset in range(0, 32, PARTS))
    return F.when(F.size(voters) <= _BYTE_COUNTER_LIMIT, vote(part, PARTS)).otherwise(
        wide_counter_bits
    )


def _majority_bits(
    voters: Column, count: Column, first: Column, lowest: Column, width: int
) -> Column:
    """Take the majority of ``count`` word hashes at every ``width``-th bit from ``lowest``; ``first`` breaks ties.

    The counters are ``width`` bits wide and biased so that a majority sets their top bit. The sign bit is
    flipped during accumulation so that the sum never overflows.
    """
    mask = _signed_long_literal(_strided_bitmask(width))

    def extract_bits(word: Column) -> Column:
        return F.call_function(
            "shiftrightunsigned", F.xxhash64(word), lowest
        ).bitwiseAND(mask)

    counters = F.aggregate(
        voters,
        _signed_long_literal(_SIGN_BIT),
        lambda acc, word: acc + extract_bits(word),
    )
    tie_breaker = F.when(count % 2 == 0, extract_bits(first)).otherwise(
        _signed_long_literal(0)
    )
    biased = (
        counters
        + tie_breaker
        + mask * (_signed_long_literal((1 << width - 1) - 1) - F.shiftright(count, 1))
    )
    majority = F.shiftrightunsigned(
        biased.bitwiseXOR(_signed_long_literal(_SIGN_BIT)), width - 1
    ).bitwiseAND(mask)
    return F.call_function("shiftleft", majority, lowest)


def _split_lines() -> Column:
    return F.split("text", "\n")


def _array_indices(array: Column) -> Column:
    return F.sequence(F.lit(0), F.size(array) - 1)


def _strided_bitmask(every: int) -> int:
    return sum(1 << bit for bit in range(0, 64, every))


def _signed_long_literal(bits: int) -> Column:
    return F.lit(bits - (1 << 64) if bits >= 1 << 63 else bits).cast("long")
