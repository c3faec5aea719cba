"""Find minimum-cost edits that make turns match the role grammar, using generalised LR parsing.

    conversation -> $ | exchanges $ | s exchanges $
    exchanges    -> exchange | exchanges exchange
    exchange     -> u a

Every turn may be kept, assigned another role or deleted, and turns may be inserted, so the parse
forks at each step. Branches share their underlying stack nodes. In this grammar, the valid next
symbols depend only on the top of the stack, so heads in the same state are merged by keeping the
lowest cost, with ties broken by the audit string (the sequence of edit codes).

Each turn is encoded as one symbol: its role's initial (``o`` for any other role), in upper case if
its text is truncated, or ``x`` if it must be deleted. ``^`` and ``$`` mark the start and end of the
conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

BEGIN, END, DOOMED, OTHER = "^", "$", "x", "o"
KEEP, REROLE, DELETE, INSERT = "KRDI"
NEW_ROLES = {"u": "user", "a": "assistant"}

_START, _SYSTEM, _ASKED, _ANSWERED, _FIRST, _FURTHER, _BODY, _DONE = range(8)
# LR(0) parse tables for the grammar.
_GOTO = {
    _START: {
        "s": _SYSTEM,
        "u": _ASKED,
        "exchange": _FIRST,
        "exchanges": _BODY,
        END: _DONE,
    },
    _SYSTEM: {"u": _ASKED, "exchange": _FIRST, "exchanges": _BODY},
    _ASKED: {"a": _ANSWERED},
    _BODY: {"u": _ASKED, "exchange": _FURTHER, END: _DONE},
}
_REDUCE = {
    _ANSWERED: ("exchange", 2),
    _FIRST: ("exchanges", 1),
    _FURTHER: ("exchanges", 2),
}
# A third consecutive insertion would only cycle back to an earlier parser state.
_MAX_INSERTIONS = 2


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation and the penalty for keeping a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError("edits must cost something, and no cost may be negative")


class Transition(NamedTuple):
    """The minimum-cost path between two parser states, with one choice per turn or part."""

    entry: int
    exit: int
    cost: int
    choices: list


class _StackNode(NamedTuple):
    state: int
    below: _StackNode | None = None


class _StackHead(NamedTuple):
    """A parse stack head. ``script`` lists each edit and role, with a space before each turn."""

    cost: int
    audit: str
    script: str
    top: _StackNode | None


def crossings(symbols: str, costs: EditCosts) -> list[Transition]:
    """Return the minimum-cost transitions for a sequence of turns, sorted by audit string.

    A complete conversation has exactly one. Each turn's choice contains its edit and any adjacent
    insertions: ``IuKa`` inserts a user turn and keeps the assistant turn.
    """
    root = _StackNode(_START)
    entry_nodes = [root]
    if not symbols.startswith(BEGIN):
        entry_nodes += [
            _shift_reduce(root, symbol) for symbol in ("s", "u", "exchanges")
        ]
    transitions = [
        (
            head.audit,
            Transition(
                entry_node.state, head.top.state, head.cost, head.script.split()
            ),
        )
        for entry_node in entry_nodes
        for head in _parse(symbols.removeprefix(BEGIN), entry_node, costs)
    ]
    return [transition for _, transition in sorted(transitions)]


def chained(parts: Sequence[Sequence[tuple[int, int, int]]]) -> list[Transition]:
    """Compose the transitions of consecutive parts into minimum-cost end-to-end transitions.

    Each part lists ``entry, exit, cost`` tuples sorted by audit string. A choice is an index into
    that list, so comparing choices is equivalent to comparing their audit strings.
    """
    best_paths = {(entry, entry): (0, []) for entry, _, _ in parts[0]}
    for part in parts:
        candidates = [
            ((entry, part_exit), (cost + part_cost, [*choices, choice]))
            for (entry, current_state), (cost, choices) in best_paths.items()
            for choice, (part_entry, part_exit, part_cost) in enumerate(part)
            if part_entry == current_state
        ]
        best_paths = dict(sorted(candidates, reverse=True))
    return sorted(
        (Transition(*states, *path) for states, path in best_paths.items()),
        key=lambda t: t.choices,
    )


def _parse(symbols: str, entry_node: _StackNode, costs: EditCosts) -> list[_StackHead]:
    heads = [_StackHead(0, "", "", entry_node)]
    for symbol in symbols:
        if symbol != END:
            heads = [head._replace(script=f"{head.script} ") for head in heads]
        for _ in range(_MAX_INSERTIONS):
            insertions = [
                _apply_edit(h, INSERT, role, costs.insert)
                for h in heads
                for role in NEW_ROLES
            ]
            heads = _merge_heads(heads + insertions)
        heads = _merge_heads(
            branch for head in heads for branch in _expand_head(head, symbol, costs)
        )
    return heads


def _expand_head(
    head: _StackHead, symbol: str, costs: EditCosts
) -> Iterator[_StackHead]:
    if symbol == END:
        yield head._replace(top=_shift_reduce(head.top, END))
        return
    yield _apply_edit(head, DELETE, DOOMED, costs.delete)
    if symbol != DOOMED:
        penalty = costs.truncated * symbol.isupper()
        yield _apply_edit(head, KEEP, symbol.lower(), penalty)
        yield from (
            _apply_edit(head, REROLE, role, costs.rerole + penalty)
            for role in NEW_ROLES
        )


def _apply_edit(head: _StackHead, edit: str, role: str, cost: int) -> _StackHead:
    top = head.top if edit == DELETE else _shift_reduce(head.top, role)
    return _StackHead(
        head.cost + cost, head.audit + edit, head.script + edit + role, top
    )


def _shift_reduce(top: _StackNode, symbol: str) -> _StackNode | None:
    """Shift ``symbol``, apply any reductions and return the stack, or None on a syntax error."""
    if symbol not in _GOTO[top.state]:
        return None
    top = _StackNode(_GOTO[top.state][symbol], top)
    if top.state not in _REDUCE:
        return top
    nonterminal, rhs_length = _REDUCE[top.state]
    for _ in range(rhs_length):
        top = top.below
    return _shift_reduce(top, nonterminal)


def _merge_heads(heads: Iterable[_StackHead]) -> list[_StackHead]:
    worst_first = sorted(
        (head for head in heads if head.top), key=lambda h: h[:2], reverse=True
    )
    return list({head.top.state: head for head in worst_first}.values())
