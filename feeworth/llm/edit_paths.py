"""Find the minimum-cost edits that make conversation roles alternate, as a shortest path with integer weights.

Each row is a layer of a directed acyclic graph whose nodes are the states of the pattern `(s?(ua)+)?`.
A path's weight is a single base-256 integer. The high digits hold the cost. A fixed number of low digits
hold the audit string: the ASCII letters of the edits, left-aligned and zero-padded. Comparing weights
therefore orders paths by cost, then lexicographically by audit string, with a prefix before its extensions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)

# State transitions by role initial, and the role given to a turn that is inserted or reassigned in each state.
_TRANSITIONS = {
    START: {"s": AFTER_SYSTEM, "u": AFTER_USER},
    AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_ASSISTANT},
    AFTER_ASSISTANT: {"u": AFTER_USER},
}
_EXPECTED_ROLE = {START: "u", AFTER_SYSTEM: "u", AFTER_USER: "a", AFTER_ASSISTANT: "u"}
_TURNS_TO_END = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}

# Each row is encoded as one character: its role initial (s, u, a, or o for any other), uppercase if it is truncated.
OTHER_ROLE, UNUSABLE, CLOSING = "o", "x", "$"

_DIGIT_BITS = 8


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free, but any truncated row that is not deleted adds `truncated`."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if not all(type(cost) is int and cost > 0 for cost in astuple(self)):
            raise ValueError("Edit costs must be positive whole numbers.")


class Move(NamedTuple):
    """An edge or a whole path between two states. `letters` is its audit string, with one letter per edit."""

    letters: str
    source: int
    target: int
    cost: int


def build_row_layers(row_codes: str, costs: EditCosts) -> list[list[Move]]:
    """Return one layer of edges per row code."""
    moves_by_code = {
        code: list(_generate_moves(code, costs)) for code in set(row_codes)
    }
    return [moves_by_code[code] for code in row_codes]


def find_shortest_paths(layers: Sequence[Sequence[Move]], source: int) -> list[Move]:
    """Return the minimum-weight path through all layers from `source` to each reachable state."""
    audit_width = sum(max(len(move.letters) for move in layer) for layer in layers)
    audit_bits = _DIGIT_BITS * audit_width
    weights = {source: 0}
    for layer in layers:
        next_weights: dict[int, int] = {}
        for move in layer:
            if move.source in weights:
                weight = weights[move.source]
                digit_offset = _count_padding_digits(weight, audit_width) - len(
                    move.letters
                )
                weight += (move.cost << audit_bits) + (
                    int.from_bytes(move.letters.encode()) << _DIGIT_BITS * digit_offset
                )
                next_weights[move.target] = min(
                    weight, next_weights.get(move.target, weight)
                )
        weights = next_weights

    def decode_path(target: int) -> Move:
        cost, audit = divmod(weights[target], 1 << audit_bits)
        return Move(
            audit.to_bytes(audit_width).rstrip(b"\0").decode(), source, target, cost
        )

    return [decode_path(target) for target in weights]


def find_all_shortest_paths(layers: Sequence[Sequence[Move]]) -> list[Move]:
    """Run `find_shortest_paths` from every state and return the paths (at most 16) sorted by audit string."""
    return sorted(
        path for source in _TRANSITIONS for path in find_shortest_paths(layers, source)
    )


def iter_repaired_turns(
    row_codes: str, path: Move
) -> Iterator[tuple[int | None, str, str]]:
    """Yield `(row index, edit, role initial)` for each turn after applying `path`. The index is None for inserted turns."""
    state, row_index = path.source, 0
    for edit in path.letters:
        if edit != "D":
            role = (
                row_codes[row_index].lower() if edit == "K" else _EXPECTED_ROLE[state]
            )
            state = _TRANSITIONS[state][role]
            yield None if edit == "I" else row_index, edit, role
        row_index += edit != "I"


def _generate_moves(row_code: str, costs: EditCosts) -> Iterator[Move]:
    """Yield a row's possible edits, each preceded by at most one insert, since two would restore the same expected role."""
    for source in _TRANSITIONS:
        if row_code == CLOSING:
            yield Move(
                "I" * _TURNS_TO_END[source],
                source,
                END,
                costs.insert * _TURNS_TO_END[source],
            )
            continue
        for prefix, state, base_cost in (
            ("", source, 0),
            ("I", _TRANSITIONS[source][_EXPECTED_ROLE[source]], costs.insert),
        ):
            yield Move(f"{prefix}D", source, state, base_cost + costs.delete)
            if row_code != UNUSABLE:
                base_cost += costs.truncated * row_code.isupper()
                yield Move(
                    f"{prefix}R",
                    source,
                    _TRANSITIONS[state][_EXPECTED_ROLE[state]],
                    base_cost + costs.rerole,
                )
                if row_code.lower() in _TRANSITIONS[state]:
                    yield Move(
                        f"{prefix}K",
                        source,
                        _TRANSITIONS[state][row_code.lower()],
                        base_cost,
                    )


def _count_padding_digits(weight: int, audit_width: int) -> int:
    """Count the trailing zero digits of `weight` in base 256."""
    return (
        ((weight & -weight).bit_length() - 1) // _DIGIT_BITS if weight else audit_width
    )
