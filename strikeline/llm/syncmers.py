"""Document fingerprints from closed syncmers (Edgar, 2021), as Spark SQL expressions.

A k-mer (``k`` bytes) is a closed syncmer if its first or last s-mer (``s``-byte substring) has the minimum hash.
Selection is context-free, so a passage yields the same anchors in every document that contains it. About
``2 / (k - s + 1)`` of all positions are anchors, and consecutive anchors are at most ``k - s`` bytes apart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikeline.llm.expressions import bind

K, S = 40, 8

_MAX_BLOCK = 8
# Processing in chunks bounds the size of the hash arrays regardless of text length.
_BLOCKS_PER_CHUNK = 512
_LOW_32_BITS = 0xFFFFFFFF
# Seven Base64 digits encode an anchor's hash and its offset within a 1,024-byte page.
_DIGITS, _SPELT_BITS = 7, 42


def with_fingerprint(docs: DataFrame, k: int = K, s: int = S) -> DataFrame:
    """Add each text's ``anchors`` and their string encoding, ``fingerprint``.

    Each row is processed independently and in full, so ids and duplicate rows have no effect and equal texts get equal
    fingerprints. Null text is treated as empty. Existing columns with the same names are overwritten.
    """
    anchors_df = docs.withColumn("anchors", closed_syncmers(F.col("text"), k, s))
    return anchors_df.withColumn("fingerprint", encode_fingerprint(F.col("anchors")))


def closed_syncmers(text: Column, k: int = K, s: int = S) -> Column:
    """Return a text's anchors in order, as longs with the byte offset in the high 32 bits and the hash in the low 32.

    A k-mer also qualifies if its first or last s-mer ties for the minimum. A text too short to contain a syncmer,
    including an empty or null one, gets a single fallback anchor that hashes the whole text.
    """
    return update_syncmers(text, F.array().cast("array<long>"), F.lit(0), k, s)


def update_syncmers(
    text: Column, old_anchors: Column, unchanged_bytes: Column, k: int = K, s: int = S
) -> Column:
    """Compute ``closed_syncmers`` incrementally from the anchors of an earlier version with the same prefix.

    Syncmers are context-free, so anchors in the unchanged prefix are reused and only the remainder is scanned.
    """
    if not 0 < s < k - 1:
        raise ValueError("s must be positive and at most k - 2")

    def rescan_from(data: Column, scan_start: Column) -> Column:
        chunk_starts = F.sequence(
            scan_start, F.length(data) - k, F.lit(_BLOCKS_PER_CHUNK * _block_size(k, s))
        )
        anchors_by_chunk = F.transform(
            chunk_starts, lambda start: _chunk_anchors(data, start, k, s)
        )
        new_anchors = F.when(
            scan_start + k <= F.length(data), F.flatten(anchors_by_chunk)
        ).otherwise(F.array())
        anchors = F.concat(
            F.filter(old_anchors, lambda anchor: F.shiftright(anchor, 32) < scan_start),
            new_anchors,
        )
        return bind(
            anchors,
            lambda anchors: F.when(F.size(anchors) > 0, anchors).otherwise(
                F.array(_pack_anchor(F.lit(0), data))
            ),
        )

    # Rescan everything if the prefix is under 2 * k bytes: the old text may have had only a fallback anchor.
    scan_start = (
        F.when(unchanged_bytes >= 2 * k, unchanged_bytes - (k - 1))
        .otherwise(0)
        .cast("int")
    )
    data = F.coalesce(text.cast("string"), F.lit("")).cast("binary")
    return bind(
        data,
        lambda data: bind(scan_start, lambda scan_start: rescan_from(data, scan_start)),
    )


def encode_fingerprint(anchors: Column) -> Column:
    """Encode anchors as a string, seven Base64 digits each. Consecutive duplicate syncmers are encoded once.

    On every page after page 0, the first anchor is prefixed with a space, the page number and a colon.
    """

    def drop_consecutive_duplicates(anchors: Column) -> Column:
        def is_run_start(anchor: Column, index: Column) -> Column:
            return (
                ~anchor.bitwiseXOR(F.get(anchors, index - 1))
                .bitwiseAND(_LOW_32_BITS)
                .eqNullSafe(0)
            )

        return F.filter(anchors, is_run_start)

    def encode_anchors(anchors: Column) -> Column:
        def encode_anchor(anchor: Column, index: Column) -> Column:
            page, prev_page = (
                F.shiftright(x, _SPELT_BITS)
                for x in (anchor, F.get(anchors, index - 1))
            )
            page_prefix = F.concat(F.lit(" "), page.cast("string"), F.lit(":"))
            # The low six bytes encode to eight digits. Drop the first, which is part of the page number.
            low_bytes = F.unhex(
                F.lpad(F.hex(anchor.bitwiseAND((1 << 48) - 1)), 12, "0")
            )
            digits = F.substring(F.base64(low_bytes), 2, _DIGITS)
            return F.when(
                page > F.coalesce(prev_page, F.lit(0)), F.concat(page_prefix, digits)
            ).otherwise(digits)

        return F.array_join(F.transform(anchors, encode_anchor), "")

    return bind(bind(anchors, drop_consecutive_duplicates), encode_anchors)


def decode_fingerprint(fingerprint: Column) -> Column:
    """Decode the output of ``encode_fingerprint`` into an array of anchors."""

    def decode_page(page: Column) -> Column:
        def decode_anchor(digits: Column) -> Column:
            low_bits = F.conv(
                F.hex(F.unbase64(F.concat(F.lit("A"), digits))), 16, 10
            ).cast("long")
            return F.shiftleft(page[0].cast("long"), _SPELT_BITS) + low_bits

        return F.transform(
            F.regexp_extract_all(page[1], F.lit("." * _DIGITS), 0), decode_anchor
        )

    pages = F.transform(
        F.split(F.concat(F.lit("0:"), fingerprint), " "),
        lambda page: F.split(page, ":"),
    )
    return F.flatten(F.transform(pages, decode_page))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' syncmers, ignoring position: 1 if equal, 0 if unrelated."""

    def jaccard(left_set: Column, right_set: Column) -> Column:
        n_shared = F.size(F.array_intersect(left_set, right_set))
        return bind(
            n_shared,
            lambda n_shared: n_shared
            / (F.size(left_set) + F.size(right_set) - n_shared),
        )

    return bind(
        _distinct_hashes(left),
        lambda left_set: bind(
            _distinct_hashes(right), lambda right_set: jaccard(left_set, right_set)
        ),
    )


def positional_matches(left: Column, right: Column) -> Column:
    """Return the ``left_offset`` and ``right_offset`` of every syncmer that occurs exactly once in each text.

    Matches are sorted by ``left_offset``. Within a shared passage, the two offsets differ by a constant.
    """

    def unpack_anchors(anchors: Column, side: int) -> Column:
        def unpack_anchor(anchor: Column) -> Column:
            syncmer = anchor.bitwiseAND(_LOW_32_BITS)
            offset = F.shiftright(anchor, 32)
            return F.struct(
                syncmer.alias("syncmer"),
                F.lit(side).alias("side"),
                offset.alias("offset"),
            )

        return F.transform(anchors, unpack_anchor)

    def find_unique_matches(merged: Column) -> Column:
        def match_entry(entry: Column, i: Column) -> Column:
            def same_hash(step: int) -> Column:
                return F.get(merged, i + step)["syncmer"].eqNullSafe(entry["syncmer"])

            next_entry = F.get(merged, i + 1)
            is_unique_pair = (
                same_hash(1)
                & ~same_hash(-1)
                & ~same_hash(2)
                & (entry["side"] < next_entry["side"])
            )
            offsets = F.struct(
                entry["offset"].alias("left_offset"),
                next_entry["offset"].alias("right_offset"),
            )
            return F.when(is_unique_pair, offsets)

        return F.sort_array(F.array_compact(F.transform(merged, match_entry)))

    return bind(
        F.sort_array(F.concat(unpack_anchors(left, 0), unpack_anchors(right, 1))),
        find_unique_matches,
    )


def _block_size(k: int, s: int) -> int:
    return max(
        size
        for size in range(1, _MAX_BLOCK + 1)
        if (k - s) % size == 0 and size < k - s
    )


def _chunk_anchors(data: Column, start: Column, k: int, s: int) -> Column:
    """Find the anchors in one chunk of positions, hashing its s-mers in blocks.

    All k-mers that start in one block have their last s-mer in the same later block. The minimum hash of the blocks in
    between prunes most candidate blocks.
    """
    block_size = _block_size(k, s)
    block_span = (k - s) // block_size

    def hash_block(segment: Column) -> Column:
        return F.array(
            *(F.hash(F.substring(segment, pos + 1, s)) for pos in range(block_size))
        )

    def find_closed_positions(
        first_block: Column, inner_min: Column, last_block: Column, block_start: Column
    ) -> Column:
        def is_closed(pos: Column) -> Column:
            edge_min = F.least(
                F.array_min(F.slice(first_block, pos + 1, block_size)),
                F.array_min(F.slice(last_block, 1, pos + 1)),
            )
            is_candidate = (first_block[pos] <= inner_min) | (
                last_block[pos] <= inner_min
            )
            return is_candidate & (
                (F.least(first_block[pos], last_block[pos]) == edge_min)
                & (block_start + pos + k <= F.length(data))
            )

        return F.filter(F.lit(list(range(block_size))), is_closed)

    def scan_block(hashes: Column, minima: Column, j: Column) -> Column:
        inner_min = reduce(F.least, (minima[j + step] for step in range(1, block_span)))
        block_start = start + j * block_size
        positions = bind(
            inner_min,
            lambda inner_min: find_closed_positions(
                hashes[j], inner_min, hashes[j + block_span], block_start
            ),
        )
        anchors = F.transform(
            positions,
            lambda pos: _pack_anchor(
                block_start + pos, F.substring(data, block_start + pos + 1, k)
            ),
        )
        return F.when(
            F.least(minima[j], minima[j + block_span]) <= inner_min, anchors
        ).otherwise(F.array())

    def scan_blocks(hashes: Column) -> Column:
        block_indices = F.sequence(F.lit(0), F.size(hashes) - (block_span + 1))
        minima = F.transform(hashes, lambda block_hashes: F.array_min(block_hashes))
        return bind(
            minima,
            lambda minima: F.flatten(
                F.transform(block_indices, lambda j: scan_block(hashes, minima, j))
            ),
        )

    last_smer_start = F.least(
        start + (_BLOCKS_PER_CHUNK * block_size + k - s), F.length(data) - (s - 1)
    )
    segment_starts = F.sequence(start + 1, last_smer_start, F.lit(block_size))
    segments = F.transform(
        segment_starts,
        lambda segment_start: F.substring(data, segment_start, block_size + s - 1),
    )
    return bind(F.transform(segments, hash_block), scan_blocks)


def _pack_anchor(offset: Column, content: Column) -> Column:
    return F.shiftleft(offset.cast("long"), 32).bitwiseOR(
        F.xxhash64(content).bitwiseAND(_LOW_32_BITS)
    )


def _distinct_hashes(anchors: Column) -> Column:
    return F.array_distinct(
        F.transform(anchors, lambda anchor: anchor.bitwiseAND(_LOW_32_BITS))
    )
