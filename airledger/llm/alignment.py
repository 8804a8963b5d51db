"""Banded bit-parallel edit distance, based on Myers, "A Fast Bit-Vector Algorithm"."""

from collections.abc import Sequence

_NARROW_BAND = 32


def is_within_edit_distance(
    left: Sequence[int], right: Sequence[int], max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_distance``.

    Near-duplicates align close to the diagonal, so narrow bands are tried first.
    """
    length_diff = abs(len(left) - len(right))
    if length_diff > max_distance:
        return False
    max_band = (max_distance + length_diff) // 2
    band = min(length_diff + _NARROW_BAND, max_band)
    while banded_edit_distance(left, right, band) > max_distance:
        if band == max_band:
            return False
        band = min(8 * band, max_band)
    return True


def banded_edit_distance(rows: Sequence[int], columns: Sequence[int], band: int) -> int:
    """Return an alignment cost no higher than that of any path within ``band`` of the diagonal.

    ``band`` must be at least the difference in length. The DP matrix is processed in blocks of
    columns, each restricted to the rows inside the band. Bit ``i`` of ``v_pos`` or ``v_neg`` marks
    a vertical delta of +1 or -1 at the block's row ``i``, and ``top_score`` is the distance just
    above the block's first row.
    """
    block_width = max(band, 64)
    top = bottom = top_score = v_pos = v_neg = 0
    for start in range(0, len(columns), block_width):
        shift = max(start - band, 0) - top
        dropped_mask = (1 << shift) - 1
        top_score += (v_pos & dropped_mask).bit_count() - (
            v_neg & dropped_mask
        ).bit_count()
        top += shift
        overlap = bottom - top
        bottom = min(start + block_width + band, len(rows))
        band_mask = (1 << (bottom - top)) - 1
        v_pos = v_pos >> shift | band_mask >> overlap << overlap
        v_neg = v_neg >> shift

        # Store each mask relative to its symbol's first row, to keep masks small for wide bands.
        masks = {}
        for row, symbol in enumerate(rows[top:bottom]):
            first_row, mask = masks.get(symbol, (row, 0))
            masks[symbol] = first_row, mask | 1 << (row - first_row)
        for symbol in columns[start : start + block_width]:
            first_row, mask = masks.get(symbol, (0, 0))
            matches = mask << first_row | v_neg
            diag_zero = ((matches & v_pos) + v_pos ^ v_pos) | matches
            h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
            v_pos = ((v_pos & diag_zero) << 1 | ~(diag_zero | h_pos)) & band_mask
            v_neg = h_pos & diag_zero & band_mask
            top_score += 1
    return top_score + v_pos.bit_count() - v_neg.bit_count() + len(rows) - bottom
