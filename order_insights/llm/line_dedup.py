"""Exact and fuzzy line deduplication by edit distance, using only built-in DataFrame functions.

Two lines within ``k`` edits can be made equal by deleting at most ``k`` characters from each. These
deletion variants are hashed and used as join keys, and the resulting candidate pairs are verified
by edit distance. Three optimizations reduce the cost without losing any matches:

- Exact duplicates are detected by fingerprint, and only the first occurrence generates variants.
- ``k`` edits leave one of ``k + 1`` segments intact. A line that shares no segment with another
  has no near duplicate and needs no variants.
- Lines that produce a variant from the same deletion positions are equally close to all other lines
  with that variant, so each line is compared only with the earliest of them, not the whole group.

Lines are shuffled as hashes. Full documents are shuffled once, to remove their duplicate lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_insights.llm.frames import (
    filter_by_keys,
    bitmap_prefilter,
    get_shuffle_partitions,
    row_as_struct,
)
from order_insights.operators.joins import join_lookup
from order_insights.sources.storage import materialize, releases_scratch

# Variants are hashed in fixed-size blocks, so the cost per variant does not grow with line length.
_BLOCK_CHARS = 128


@releases_scratch
def drop_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove each line that is within ``max_edits`` of an earlier line anywhere in the corpus.

    An edit inserts, deletes or replaces one character. Lines are split on line feeds and ordered by
    ``doc_id``, then by line number; the earlier line may itself be removed. A line of n characters
    has about n ** ``max_edits`` variants, so values above 1 are best suited to short lines.

    Returns all rows and columns, with the deduplicated ``text`` and an ``n_removed`` count that
    replaces any existing column of that name. Blank lines are always kept, null text stays null,
    and text with all its lines removed becomes empty. Null ids sort first. Rows with duplicate ids
    are ordered by text hash; if that also matches, they are one document and get the same result.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    docs = docs.drop("n_removed")
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("version")).alias("document")
    texts = docs.select(doc_key, "text")
    lines = materialize(_fingerprint_lines(texts, max_edits))
    duplicates = _find_exact_duplicates(lines)
    if max_edits:
        duplicates = duplicates.union(
            _find_near_duplicates(_find_candidate_lines(lines, texts), max_edits)
        )
    duplicates_by_doc = materialize(
        duplicates.groupBy("place.document").agg(
            F.collect_set("place.line_no").alias("removed")
        )
    )
    joined = docs.select(doc_key, row_as_struct(docs)).join(
        duplicates_by_doc, "document", "left"
    )
    updated_row = F.col("row").withField(
        "text", _remove_lines(F.col("row.text"), F.col("removed"))
    )
    n_removed = (
        F.coalesce(F.array_size("removed"), F.lit(0)).cast("long").alias("n_removed")
    )
    return joined.select(updated_row.alias("row"), n_removed).select(
        "row.*", "n_removed"
    )


def is_blank(text: Column | str) -> Column:
    """Return whether ``text`` is empty or contains only ASCII whitespace."""
    return F.ltrim(text, F.lit(" \t\n\v\f\r")) == ""


def _fingerprint_lines(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return each non-blank line's position (``place``), 128-bit fingerprint and segment keys."""
    lines = texts.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    non_blank = lines.filter(~is_blank("line")).withColumn("length", F.length("line"))
    return non_blank.select(
        F.struct("document", "line_no").alias("place"),
        F.xxhash64("line").alias("fingerprint"),
        F.xxhash64(F.lit("second half"), "line").alias("fingerprint_end"),
        F.array(*_segment_keys(F.col("line"), F.col("length"), max_edits)).alias(
            "segments"
        ),
    )


def _segment_keys(line: Column, length: Column, max_edits: int) -> list[Column]:
    """Build blocking keys such that any two lines within ``max_edits`` share at least one.

    The shorter line is split into equal segments. One of them appears intact in the longer line,
    with no more edits than segments on either side of it, which bounds its shift (Li et al.,
    "Pass-Join", 2011).
    """
    keys, n_segments = [], max_edits + 1
    for length_diff in range(max_edits + 1):
        shorter_length = length - length_diff
        bounds = [
            F.floor(shorter_length * i / n_segments).cast("int")
            for i in range(n_segments + 1)
        ]
        for segment_idx, (start, end) in enumerate(zip(bounds, bounds[1:])):
            keys += [
                F.xxhash64(
                    shorter_length,
                    F.lit(segment_idx),
                    F.substr(line, start + shift + 1, end - start),
                )
                for shift in range(-segment_idx, segment_idx + 1)
                if abs(length_diff - shift) <= max_edits - segment_idx
            ]
    return keys


def _find_first_occurrences(lines: DataFrame) -> DataFrame:
    return lines.groupBy("fingerprint", "fingerprint_end").agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    duplicate_groups = _find_first_occurrences(lines).filter(F.col("copies") > 1)
    occurrences = join_lookup(
        lines, duplicate_groups, ["fingerprint", "fingerprint_end"], "inner"
    )
    return occurrences.filter(F.col("place") > F.col("first")).select("place")


@releases_scratch
def _find_candidate_lines(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the first position and text of each distinct line sharing a segment with another."""
    segments = lines.withColumn("segment", F.explode("segments")).drop("segments")
    segment_flags = segments.groupBy("segment").agg(
        (F.min("fingerprint") != F.max("fingerprint")).alias("is_shared")
    )
    candidates = _find_first_occurrences(
        filter_by_keys(
            segments, materialize(segment_flags.filter("is_shared")), "segment"
        )
    )
    candidates_by_doc = materialize(
        candidates.groupBy("first.document").agg(
            F.collect_list("first.line_no").alias("wanted")
        )
    )
    candidate_docs = bitmap_prefilter(texts, candidates_by_doc, "document").join(
        candidates_by_doc, "document"
    )
    numbered_lines = F.arrays_zip(
        "wanted", _select_lines(F.col("text"), lambda _: F.col("wanted"))
    )
    exploded = candidate_docs.select(
        "document", F.inline(numbered_lines).alias("line_no", "line")
    )
    return materialize(
        exploded.select(F.struct("document", "line_no").alias("place"), "line")
    )


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of the distinct ``lines`` within ``max_edits`` of an earlier line."""
    variants = _generate_deletion_variants(
        lines.repartition(get_shuffle_partitions(lines), "place"), max_edits
    )
    shared_variants = materialize(
        variants.groupBy("variant").count().filter(F.col("count") > 1)
    )
    matches = materialize(
        filter_by_keys(variants, shared_variants, "variant")
        .groupBy("variant", "place")
        .agg(F.bit_xor("deletions").alias("ways"))
    )
    earliest = matches.groupBy("variant", "ways").agg(F.min("place").alias("earlier"))
    pairs = (
        join_lookup(matches.drop("ways"), earliest.drop("ways"), "variant", "inner")
        .filter(F.col("earlier") < F.col("place"))
        .select("place", "earlier")
        .distinct()
    )
    text_pairs = join_lookup(
        pairs.join(lines, "place"), lines.toDF("earlier", "other"), "earlier", "inner"
    )
    return text_pairs.filter(
        _is_within_edit_distance(F.col("line"), F.col("other"), max_edits)
    ).select("place")


def _generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Generate a ``variant`` hash for each way to delete up to ``max_edits`` characters of a line.

    The hash of a text is the XOR of its indexed block hashes. A deletion leaves earlier blocks
    unchanged and shifts later ones by one character, so only the affected block is rehashed.
    """
    base_variants = lines.withColumn("deleted", F.array().cast("array<int>"))
    last_deleted_pos = F.coalesce(F.array_max("deleted"), F.lit(0))
    frontier = base_variants
    for _ in range(max_edits - 1):
        delete_pos = F.explode(
            F.sequence(last_deleted_pos, F.length("line") - 1)
        ).alias("at")
        frontier = frontier.filter(last_deleted_pos < F.length("line")).select(
            "*", delete_pos
        )
        frontier = frontier.select(
            "place",
            F.overlay("line", F.lit(""), F.col("at") + 1, 1).alias("line"),
            F.array_append("deleted", F.col("at")).alias("deleted"),
        )
        base_variants = base_variants.union(frontier)

    hashed = base_variants.select(
        "place",
        "deleted",
        _split_into_blocks(F.col("line")).alias("block"),
        _split_into_blocks(F.substr("line", F.lit(2))).alias("shifted"),
    ).withColumns(
        {
            "hashes": _hash_blocks(F.col("block")),
            "shifted_hashes": _hash_blocks(F.col("shifted")),
        }
    )
    block_no = F.col("number")
    offset = F.col("offset")
    prefix_hash = _xor_hashes(F.slice("hashes", 1, block_no))
    suffix_hash = _xor_hashes(F.slice("shifted_hashes", block_no + 2, F.size("hashes")))
    blocks = hashed.select(
        "*", F.posexplode(F.arrays_zip("block", "shifted")).alias("number", "texts")
    ).select(
        "place",
        "deleted",
        "number",
        "texts.*",
        prefix_hash.bitwiseXOR(suffix_hash).alias("others"),
    )

    position = block_no * _BLOCK_CHARS + offset
    edited_block = F.concat_ws(
        "", F.left("block", offset), F.substr("shifted", offset + 1)
    )
    variants = (
        blocks.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.length("block") - 1))
        )
        .filter(position >= last_deleted_pos)
        .select(
            "place",
            F.col("others")
            .bitwiseXOR(_hash_block(edited_block, block_no))
            .alias("variant"),
            F.xxhash64("deleted", position).alias("deletions"),
        )
    )
    return variants.union(
        lines.select(
            "place",
            _xor_hashes(_hash_blocks(_split_into_blocks(F.col("line")))),
            F.lit(0),
        )
    )


def _split_into_blocks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)


def _hash_block(block: Column, number: Column) -> Column:
    """Hash a block with its index. An empty block hashes to zero, so it does not affect the XOR."""
    return F.xxhash64(number, block).bitwiseXOR(F.xxhash64(number, F.lit("")))


def _hash_blocks(blocks: Column) -> Column:
    return F.transform(blocks, _hash_block)


def _xor_hashes(hashes: Column) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x))


def _is_within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether the edit distance between two strings is at most ``max_edits``.

    ``levenshtein`` takes quadratic time even with a threshold, so the common prefix and suffix are
    stripped first, using binary search.
    """

    def make_pair(first: Column, second: Column) -> Column:
        return F.struct(first.alias("one"), second.alias("other"))

    def strip_prefix(pair: Column, bit: Column) -> Column:
        step = F.call_function("shiftleft", F.lit(1), bit)
        stripped = make_pair(
            F.substr(pair["one"], step + 1), F.substr(pair["other"], step + 1)
        )
        prefix_matches = F.left(pair["one"], step) == F.left(pair["other"], step)
        return F.when(prefix_matches, stripped).otherwise(pair)

    def reverse_strings(pair: Column) -> Column:
        return make_pair(F.reverse(pair["one"]), F.reverse(pair["other"]))

    def is_match(pair: Column) -> Column:
        return F.levenshtein(pair["one"], pair["other"], max_edits) >= 0

    bits = F.sequence(F.floor(F.log2(F.length(left))).cast("int"), F.lit(0), F.lit(-1))
    return F.aggregate(
        bits,
        F.aggregate(bits, make_pair(left, right), strip_prefix, reverse_strings),
        strip_prefix,
        is_match,
    )


def _select_lines(text: Column, get_indices: Callable[[Column], Column]) -> Column:
    """Select the lines of ``text`` at ``get_indices(line_count)``, splitting the text only once."""

    def select_by_index(lines: Column) -> Column:
        return F.transform(get_indices(F.size(lines)), lambda number: lines[number])

    return F.transform(F.array(F.split(text, "\n")), select_by_index)[0]


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    remaining_lines = _select_lines(
        text,
        lambda n_lines: F.array_except(F.sequence(F.lit(0), n_lines - 1), line_numbers),
    )
    return F.when(line_numbers.isNull(), text).otherwise(
        F.array_join(remaining_lines, "\n")
    )
