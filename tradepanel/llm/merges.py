"""Byte-pair merge rules and the question every tokenizer here asks of them.

A byte-pair encoder joins the adjacent pair with the lowest rank, leftmost
first, until no pair can be joined.  Its result has a local description: a
sequence of tokens is the encoding of its text exactly when every two
neighbours would also stay apart as a text of their own.  So the encoding of
any prefix ends in the one token that stays apart from the last token of the
shorter prefix before it, which lets encoders read a text from left to right
instead of merging it.
"""

from __future__ import annotations

NEVER = 1 << 62


class MergeRules:
    """Ranks of pairs, and the two parts and the birth rank of each token.

    ``pairs`` maps ``(left id, right id)`` to the rank of joining them.
    ``made`` maps each token that comes from a merge to ``(rank, left id,
    right id)``; tokens without an entry are there from the start.
    """

    def __init__(self, pairs: dict[tuple[int, int], int], made: dict[int, tuple[int, int, int]]):
        self.pairs = pairs
        self.made = made
        self._known: dict[tuple[int, int], bool] = {}

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the text of the two tokens is encoded as just these two."""
        key = (left, right)
        answer = self._known.get(key)
        if answer is None:
            if len(self._known) > 100_000:
                self._known.clear()
            answer = self._known[key] = self._walk_back(left, right)
        return answer

    def _walk_back(self, left: int, right: int) -> bool:
        """Go back in time over the pieces that met at the seam.

        Two pieces that met were joined if their rank came before the merges
        that used them up; at equal rank the leftmost merge goes first.
        """
        left_until = right_until = NEVER
        while True:
            rank = self.pairs.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until:
                return False
            a, b = self.made.get(left), self.made.get(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and a[0] > b[0]):
                left_until, left = a[0], a[2]
            else:
                right_until, right = b[0], b[1]

    def __getstate__(self):
        return {"pairs": self.pairs, "made": self.made, "_known": {}}
