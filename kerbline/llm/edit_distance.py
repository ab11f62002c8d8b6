"""Probe generation and verification for a partition-based edit distance join (Pass-Join; Li et al., 2011)."""

from functools import lru_cache
from os.path import commonprefix
from typing import NamedTuple


class Probe(NamedTuple):
    """A substring to look up in ``index``, the inverted index for one string length and segment number."""

    start: int
    stop: int
    index: int
    is_own_segment: bool


@lru_cache(maxsize=8192)
def probes(length: int, max_edits: int) -> tuple[Probe, ...]:
    """Return the substrings to probe to find all strings of at most ``length`` characters within ``max_edits``.

    When a matching string is split into ``max_edits + 1`` segments, at least one is unedited, and one can be chosen
    with no more edits on either side than there are segments on that side. This bounds how far it can have shifted.
    """
    num_segments, result = max_edits + 1, []
    for other_length in range(max(length - max_edits, num_segments), length + 1):
        length_diff = length - other_length
        for segment in range(num_segments):
            start = other_length * segment // num_segments
            stop = other_length * (segment + 1) // num_segments
            edits_after = max_edits - segment
            for shift in range(
                max(-segment, length_diff - edits_after),
                min(segment, length_diff + edits_after) + 1,
            ):
                result.append(
                    Probe(
                        start + shift,
                        stop + shift,
                        other_length * num_segments + segment,
                        shift == length_diff == 0,
                    )
                )
    return tuple(result)


def bounded_edit_distance(left: str, right: str, max_edits: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``max_edits``.

    Uses Hyyrö's banded variant of the bit-parallel algorithm. Each bit represents one diagonal of the band, and the
    delta vectors mark where a column of the distance matrix increases or decreases from one row to the next.
    """
    if abs(len(left) - len(right)) > max_edits:
        return None
    for _ in ("prefix", "suffix"):
        common_length = len(commonprefix([left, right]))
        left = left[common_length:][::-1]
        right = right[common_length:][::-1]

    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    last_diagonal = 1 << (max_edits + len(left) - len(right))
    vert_neg = (1 << max_edits) - 1
    vert_pos = band_mask ^ vert_neg
    rows = [None] * max_edits + list(left)
    distance = abs(len(left) - len(right))
    for column, character in enumerate(right):
        matches = sum(
            1 << bit
            for bit, row in enumerate(rows[column : column + width])
            if row == character
        )
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        distance += not diag_zero & last_diagonal
        if distance > max_edits:
            return None
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return distance
