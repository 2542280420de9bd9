"""Dynamic programming for the minimum-cost edits that make conversation roles alternate.

An **audit** is an edit script of Delete, Insert, Keep and Rerole operations, stored as a persistent
list. A sequence of turns is encoded as a **shape** string with one character per turn: ``s``,
``u``, ``a`` or ``x`` for the role (uppercase if the turn is truncated), ``BLANK`` or ``DUPLICATE``.
"""

import hashlib

import pyarrow as pa

from carekin.llm.kernels.hashing import GOLDEN_RATIO_64

BLANK, DUPLICATE = "_", "="
DELETE, INSERT, KEEP, REROLE = b"DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATION_COST = 1
MODULUS = (1 << 61) - 1

# States, determined by the last repaired turn. ``CLOSED`` is the terminal state of a conversation.
EMPTY, PROMPTED, ASKED, ANSWERED, CLOSED = range(5)
_END = "$"


class Audit:
    """An immutable edit script that shares its prefix with every script extending it.

    ``ancestors[n]`` is the prefix ``2 ** n`` edits shorter (binary lifting), and ``digest`` is a
    rolling hash of the edits.
    """

    __slots__ = "edit", "length", "digest", "ancestors"

    def __init__(self, prefix=None, edit=None):
        self.edit = edit
        self.length = 0
        self.digest = 0
        self.ancestors = []
        if prefix:
            self.length = prefix.length + 1
            self.digest = (prefix.digest * GOLDEN_RATIO_64 + edit) % MODULUS
            self.ancestors.append(prefix)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def extended(self, edits):
        audit = self
        for edit in edits:
            audit = Audit(audit, edit)
        return audit

    def prefix(self, length):
        audit = self
        while audit.length > length:
            audit = audit.ancestors[(audit.length - length).bit_length() - 1]
        return audit

    def precedes(self, other):
        """Return whether this sorts before ``other`` lexicographically. Both must share a root.

        The search jumps towards the common prefix while the hashes differ. Equal hashes may be a
        collision, so it then continues one edit at a time until it reaches a shared node.
        """
        left = self.prefix(other.length)
        right = other.prefix(self.length)
        is_less = self.length < other.length
        while left is not right:
            for level in reversed(range(len(left.ancestors))):
                if level < len(left.ancestors):
                    if left.ancestors[level].digest != right.ancestors[level].digest:
                        left = left.ancestors[level]
                        right = right.ancestors[level]
            if left.edit != right.edit:
                is_less = left.edit < right.edit
            left = left.ancestors[0]
            right = right.ancestors[0]
        return is_less

    def __bytes__(self):
        audit, edits = self, bytearray()
        while audit.length:
            edits.append(audit.edit)
            audit = audit.ancestors[0]
        return bytes(edits[::-1])


def find_min_cost_paths(steps, entry):
    """Map each state reachable from ``entry`` to its minimum-cost ``(cost, audit)``.

    Each step lists transitions ``(state, next state, cost, edits)``, one of which must be taken.
    Ties go to the lexicographically smallest audit.
    """
    best = {entry: (0, Audit())}
    for transitions in steps:
        previous, best = best, {}
        for state, next_state, cost, edits in transitions:
            if state not in previous:
                continue
            total_cost = previous[state][0] + cost
            current_best = best.get(next_state)
            if not current_best or total_cost <= current_best[0]:
                audit = previous[state][1].extended(edits)
                if (
                    not current_best
                    or total_cost < current_best[0]
                    or audit.precedes(current_best[1])
                ):
                    best[next_state] = total_cost, audit
    return best


def repair(shape, entry, end):
    """Return the ``cost``, ``audit`` and ``sources`` of the best repair from ``entry`` to ``end``.

    There is one source per repaired turn. Its ``row`` is the index into ``shape``, or null for an
    inserted turn. Its ``role`` is the new role, or null if the role is unchanged.
    """
    steps = map(_MOVES.get, shape + _END * (end == CLOSED))
    cost, audit = find_min_cost_paths(steps, entry)[end]
    edits = bytes(audit)
    state = entry
    row = 0
    sources = []
    for edit in edits:
        if edit == KEEP:
            sources.append({"row": row, "role": None})
            state = _advance_on_role(state, shape[row].lower())
        elif edit != DELETE:
            sources.append(
                {"row": row if edit == REROLE else None, "role": _expected_role(state)}
            )
            state = _advance_on_expected_role(state)
        row += edit != INSERT
    return {"cost": cost, "audit": edits.decode(), "sources": sources}


def routes(shape, is_last):
    """Return a conversation chunk's best path for each reachable pair of entry and end states.

    Paths with the same entry state are ranked lexicographically by audit.
    """
    paths = []
    for entry in range(CLOSED):
        best = find_min_cost_paths(map(_MOVES.get, shape + _END * is_last), entry)
        sorted_paths = sorted(
            (bytes(audit), end, cost) for end, (cost, audit) in best.items()
        )
        for rank, (edits, end, cost) in enumerate(sorted_paths):
            num_turns = len(edits) - edits.count(DELETE)
            paths.append(
                {
                    "entry": entry,
                    "end": end,
                    "cost": cost,
                    "rank": rank,
                    "turns": num_turns,
                }
            )
    return paths


def itinerary(pieces):
    """Select one path from each chunk's ``routes`` and compute its first repaired turn's index.

    All audits of a chunk end at its last turn, so none is a prefix of another. Each audit can
    therefore be replaced by its rank, treated as a single edit.
    """
    steps = (
        [(r["entry"], r["end"], r["cost"], [r["rank"]]) for r in chunk]
        for chunk in pieces
    )
    _, ranks = find_min_cost_paths(steps, EMPTY)[CLOSED]
    state, turn_offset, selected = EMPTY, 0, []
    for chunk, rank in zip(pieces, bytes(ranks)):
        (path,) = (r for r in chunk if (r["entry"], r["rank"]) == (state, rank))
        selected.append({"entry": state, "end": path["end"], "first_turn": turn_offset})
        state, turn_offset = path["end"], turn_offset + path["turns"]
    return selected


def join_pieces(batches, counts):
    """Merge ordered chunks into one row per conversation, with ``transcript`` as a SHA-256 hash."""
    merged, audits, digest = None, [], None
    for batch in batches:
        completed_rows = []
        for chunk in batch.to_pylist():
            if merged is None:
                merged, audits, digest = chunk, [], hashlib.sha256()
            else:
                merged |= {name: merged[name] + chunk[name] for name in counts}
            audits.append(chunk["audit"])
            if chunk["transcript"]:
                digest.update(b"\n" * (chunk["first_turn"] > 0) + chunk["transcript"])
            if chunk["is_last"]:
                completed_rows.append(
                    merged | {"audit": "".join(audits), "transcript": digest.digest()}
                )
                merged = None
        yield pa.RecordBatch.from_pylist(completed_rows, batch.schema)


def _expected_role(state):
    return "assistant" if state == ASKED else "user"


def _advance_on_expected_role(state):
    return ANSWERED if state == ASKED else ASKED


def _advance_on_role(state, initial):
    """Return the next state for a role's initial, or None if the role is invalid in this state."""
    if initial == _expected_role(state)[0]:
        return _advance_on_expected_role(state)
    return PROMPTED if (state, initial) == (EMPTY, "s") else None


def _get_turn_transitions(symbol):
    """Yield the ``(state, next state, cost, edits)`` transitions for one turn.

    Two cases are omitted: two inserts before a turn are never optimal, and an insert before a
    deletion loses the tie-break to an insert after it.
    """
    for state in range(CLOSED):
        yield state, state, COSTS[DELETE], [DELETE]
        if symbol in (BLANK, DUPLICATE):
            continue
        for inserts, current_state in ([], state), (
            [INSERT],
            _advance_on_expected_role(state),
        ):
            for edit, next_state in (
                KEEP,
                _advance_on_role(current_state, symbol.lower()),
            ), (REROLE, _advance_on_expected_role(current_state)):
                if next_state is not None:
                    cost = sum(map(COSTS.get, [*inserts, edit]))
                    yield state, next_state, cost + TRUNCATION_COST * symbol.isupper(), [
                        *inserts,
                        edit,
                    ]


_MOVES = {
    symbol: list(_get_turn_transitions(symbol))
    for symbol in f"suaxSUAX{BLANK}{DUPLICATE}"
}
_MOVES[_END] = [
    (state, CLOSED, missing_turns * COSTS[INSERT], [INSERT] * missing_turns)
    for state, missing_turns in {EMPTY: 0, PROMPTED: 2, ASKED: 1, ANSWERED: 0}.items()
]
