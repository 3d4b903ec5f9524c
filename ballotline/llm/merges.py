"""The border test that both exact merge-type encoders rest on."""

from __future__ import annotations

from collections.abc import Callable, Mapping


def stay_apart(
    left: str, right: str, across: Callable[[str, str], float | None], ranks: Mapping[str, float], halves: Mapping[str, tuple[str, str]]
) -> bool:
    """Whether two adjacent tokens are what their symbols merge to when merged together.

    `across` gives the rank of merging two tokens (lower ranks merge first) or None, `ranks`
    the rank at which a token was merged, `halves` what it was merged from (None for a
    single symbol).  Undoes both tokens' merges from the last one back.  The two parts at
    the border exist until the merge undone last, so they must not merge before it; of
    equal merges the left one comes first.
    """
    limit, from_right = float("inf"), False
    left_halves, right_halves = halves[left], halves[right]
    while True:
        rank = across(left, right)
        if rank is not None and (rank < limit or rank == limit and from_right):
            return False
        if left_halves is None and right_halves is None:
            return True
        from_right = left_halves is None or right_halves is not None and ranks[right] >= ranks[left]
        if from_right:
            limit, right = ranks[right], right_halves[0]
            right_halves = halves[right]
        else:
            limit, left = ranks[left], left_halves[1]
            left_halves = halves[left]
