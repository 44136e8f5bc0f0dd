"""Minimum-cost repair of chat turn order, solved as a shortest path with integer weights.

Roles must match the pattern `(s?(ua)+)?`, modeled as a four-state machine. Each graph node
consists of a turn position, a state, and the number of consecutive turns just inserted.

A path's weight is packed into one big integer. The high bits hold the cost. The low bits hold the
audit string (the edit sequence) as a fixed number of octal digits, one per edit, right-padded with
zeros. Taking the minimum of two weights therefore selects the cheaper path and breaks ties by the
lexicographically smallest audit string.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
FINAL_STATES = (START, AFTER_ASSISTANT)

# Edit codes indexed by octal digit, in ASCII order: delete, insert, keep and rerole (change role).
_EDIT_CODES = " DIKR"
_DIGIT_BITS = 3
# A third consecutive insert would complete a cycle in the state machine.
_MAX_INSERTS = 2
_UNREACHABLE_COST = 1 << 60

# The first letter of a turn's role, and the turn's defect, if any.
Turn = tuple[str, str | None]


@dataclass(frozen=True)
class Costs:
    """Cost of each edit, plus the penalty for retaining a `truncated` turn."""

    keep: int = 0
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if not all(0 <= cost <= 10**6 for cost in astuple(self)) or not self.insert:
            raise ValueError(
                "Costs must lie from 0 to a million, and inserting cannot be free."
            )


class PathWeights:
    """Computes the weights of edit paths through a sequence of `turns`."""

    def __init__(self, turns: Sequence[Turn], costs: Costs) -> None:
        self._turns, self._costs = turns, costs
        self._places = (_MAX_INSERTS + 1) * len(turns) + _MAX_INSERTS
        self._bits = _DIGIT_BITS * self._places
        self._audit_mask = (1 << self._bits) - 1

    def lightest(self, end_state: int | None) -> list[int]:
        """Return the minimum weight from each state to `end_state` (None: end of conversation).

        Inserts are allowed before any turn, but after the last only at the end of the conversation.
        """
        end_states = FINAL_STATES if end_state is None else (end_state,)
        best = [
            0 if state in end_states else _UNREACHABLE_COST << self._bits
            for state in STATES
        ]
        best = self._with_inserts(best) if end_state is None else best
        for turn in reversed(self._turns):
            best = [min(self._edits(state, turn, best)) for state in STATES]
            best = self._with_inserts(best)
        return best

    def cost(self, weight: int) -> int:
        return weight >> self._bits

    def audit(self, weight: int) -> str:
        digits = f"{weight & self._audit_mask:0{self._places}o}".rstrip("0")
        return "".join(_EDIT_CODES[int(digit)] for digit in digits)

    def summary(self) -> list[list[int]]:
        """Return the state-to-state matrix of minimum weights, each audit reduced to one digit.

        That digit is the audit's rank among those with the same start state. Every audit ends with
        the last turn's edit, so none is a prefix of another and later edits cannot change the order.
        """
        rows = zip(*(self.lightest(end_state) for end_state in STATES))
        return [
            [len(STATES) * self.cost(w) + self._rank(w, row) for w in row]
            for row in rows
        ]

    def _rank(self, weight: int, weights: Sequence[int]) -> int:
        return sum(
            other & self._audit_mask < weight & self._audit_mask for other in weights
        )

    def _edits(
        self, state: int, turn: Turn, suffix_weights: list[int]
    ) -> Iterator[int]:
        (role_initial, defect), costs = turn, self._costs
        yield self._prepend("D", costs.delete, suffix_weights[state])
        if defect in (BLANK, DUPLICATE):
            return
        penalty = costs.truncated if defect == TRUNCATED else 0
        yield self._prepend(
            "R",
            costs.rerole + penalty,
            suffix_weights[_state_after_expected_role(state)],
        )
        if (next_state := _state_after_keep(state, role_initial)) is not None:
            yield self._prepend("K", costs.keep + penalty, suffix_weights[next_state])

    def _with_inserts(self, suffix_weights: list[int]) -> list[int]:
        best = suffix_weights
        for _ in range(_MAX_INSERTS):
            via_insert = (
                self._prepend(
                    "I", self._costs.insert, best[_state_after_expected_role(s)]
                )
                for s in STATES
            )
            best = list(map(min, suffix_weights, via_insert))
        return best

    def _prepend(self, edit_code: str, cost: int, weight: int) -> int:
        audit = (
            _EDIT_CODES.index(edit_code) << self._bits | weight & self._audit_mask
        ) >> _DIGIT_BITS
        return (self.cost(weight) + cost) << self._bits | audit


def find_boundary_states(
    summaries: Sequence[Sequence[Sequence[int]]], costs: Costs
) -> list[int]:
    """Return the optimal path's entry state for each conversation chunk, given their summaries."""
    empty_chunk = PathWeights((), costs)
    n_states = len(STATES)
    remaining_costs, transitions = [
        empty_chunk.cost(weight) for weight in empty_chunk.lightest(None)
    ], []
    for summary in reversed(summaries):
        totals = [
            [w + n_states * cost for w, cost in zip(row, remaining_costs)]
            for row in summary
        ]
        transitions.append(bytes(row.index(min(row)) for row in totals))
        remaining_costs = [min(row) // n_states for row in totals]
    states = [START]
    for transition in reversed(transitions):
        states.append(transition[states[-1]])
    return states[:-1]


def replay_edits(
    audit: str, role_initials: Sequence[str], state: int
) -> Iterator[tuple[int | None, str | None]]:
    """Yield each repaired turn's source position (None if inserted) and new role (None if kept)."""
    position = 0
    for edit_code in audit:
        if edit_code == "K":
            yield position, None
            state = _state_after_keep(state, role_initials[position])
        elif edit_code != "D":
            yield position if edit_code == "R" else None, _expected_role(state)
            state = _state_after_expected_role(state)
        position += edit_code != "I"


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def _state_after_expected_role(state: int) -> int:
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


def _state_after_keep(state: int, role_initial: str) -> int | None:
    if role_initial == _expected_role(state)[0]:
        return _state_after_expected_role(state)
    return AFTER_SYSTEM if (state, role_initial) == (START, "s") else None
