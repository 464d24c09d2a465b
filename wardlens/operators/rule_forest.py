"""Resolves spellings through a block of ordered rules, using space linear in the number of rules.

Rules without a street number can only merge rows, so their paths form a forest: a leaf per input
spelling, a firing node per rule, state nodes for a row's name between firings, and a root per final
name. A row moves up from its leaf until it reaches a state node where a rule for its street number
matches, then continues from that rule's firing node, called an *exit*. In depth-first order, the
nodes that reach a given exit first form a few intervals, however many spellings lead to it.
"""

import itertools
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.sources.shipping import ship_library

BLOCK_KEY = ["municipio", "block"]

_ROWS_PER_BATCH = 10_000


class Rule(NamedTuple):
    """A null ``number`` matches any street number, and a null ``target`` deletes the row."""

    seq: int
    spelling: str
    number: str | None
    target: str | None


class RuleForest:
    """A forest built from one municipality's consecutive rules, given in ascending ``seq``."""

    def __init__(self, rules: Iterable[Rule]):
        self._parent: list[int | None] = []
        self._leaves: dict[str | None, int] = {}
        # Keyed by firing node, in rule order: the rule, and the state node whose rows it matches.
        self._rules: dict[int, Rule] = {}
        self._source: dict[int, int] = {}

        state_nodes: dict[str | None, int] = {}
        for rule in rules:
            source = self._wait(state_nodes, rule.spelling)
            firing = self._new_node()
            self._rules[firing], self._source[firing] = rule, source
            if rule.number is None:
                self._parent[state_nodes.pop(rule.spelling)] = firing
            previous = self._wait(state_nodes, rule.target)
            merged = self._new_node()
            state_nodes[rule.target] = self._parent[previous] = self._parent[firing] = (
                merged
            )

        self.first_seq = next(iter(self._rules.values())).seq
        self._spans = _spans(self._parent)
        self._final_names = {node: name for name, node in state_nodes.items()}
        self._root, self._firings = list(range(len(self._parent))), [0] * len(
            self._parent
        )
        for node, parent in reversed(list(enumerate(self._parent))):
            if parent is not None:
                self._root[node] = self._root[parent]
                self._firings[node] = self._firings[parent] + (node in self._rules)
        self._link_exits()

    def entries(self) -> Iterator[tuple]:
        """Yield the rulebook rows as ``(spelling, number, family, first, end, name)``.

        Positions count leaves only. A block that deletes rows has a leaf for the null spelling.
        """
        leaf_positions = sorted(
            self._spans[leaf].start for leaf in self._leaves.values()
        )
        for spelling, leaf in self._leaves.items():
            first = bisect_left(leaf_positions, self._spans[leaf].start)
            yield spelling, None, self._final_names[
                self._root[leaf]
            ], first, first + 1, None
        for number, (starts, exits) in self._stretches.items():
            starts = [bisect_left(leaf_positions, start) for start in starts]
            for first, end, exit_node in zip(starts, starts[1:], exits):
                if exit_node is not None and first < end:
                    family = self._final_names[self._root[self._source[exit_node]]]
                    yield None, number, family, first, end, self._detours[exit_node][0]

    def fate(
        self, spelling: str, number: str | None, seq: int
    ) -> tuple[str | None, int, bool]:
        """Return a row's final name, the number of rules fired, and whether rule ``seq`` fired.

        That rule must have the row's street number or belong to another block.
        """
        leaf = self._leaves[spelling]
        firing = self._firing_of.get(seq)
        exit_node = self._first_exit(leaf, number)
        spans, start = (
            (self._spans, leaf) if number is None else (self._later_exits, exit_node)
        )
        fires = None not in (start, firing) and spans[start].start in spans[firing]
        return *self._outcome(leaf, exit_node), fires

    def chain(self, spelling: str, number: str | None) -> Iterator[int]:
        """Yield the ``seq`` of each rule that fires on a row, in order."""
        node = self._leaves[spelling]
        exit_node = self._first_exit(node, number)
        while node is not None:
            if node in self._rules:
                yield self._rules[node].seq
            if exit_node is not None and node == self._source[exit_node]:
                node = exit_node
                exit_node = self._next_exit[exit_node]
            else:
                node = self._parent[node]

    def carry(self, counts: Mapping[tuple[str, str | None], int]) -> dict[int, int]:
        """Propagate counts keyed by ``(spelling, number)`` and return the total per rule ``seq``."""
        node_totals = [0] * len(self._parent)
        exit_totals = [0] * len(self._parent)

        def add_count(node: int, exit_node: int | None, count: int) -> None:
            node_totals[node] += count
            if exit_node is not None:
                node_totals[self._source[exit_node]] -= count
                exit_totals[exit_node] += count

        for (spelling, number), count in counts.items():
            leaf = self._leaves[spelling]
            add_count(leaf, self._first_exit(leaf, number), count)
        for node, parent in enumerate(self._parent):
            add_count(node, self._next_exit[node], exit_totals[node])
            if parent is not None:
                node_totals[parent] += node_totals[node]
        return {rule.seq: node_totals[firing] for firing, rule in self._rules.items()}

    @cached_property
    def _firing_of(self) -> dict[int, int]:
        return {rule.seq: firing for firing, rule in self._rules.items()}

    @cached_property
    def _later_exits(self) -> list[range]:
        return _spans(self._next_exit)

    def _new_node(self) -> int:
        self._parent.append(None)
        return len(self._parent) - 1

    def _wait(self, state_nodes: dict[str | None, int], name: str | None) -> int:
        if name not in state_nodes:
            state_nodes[name] = self._new_node()
            self._leaves.setdefault(name, state_nodes[name])
        return state_nodes[name]

    def _link_exits(self) -> None:
        """Build the interval index for each street number and resolve each exit's final outcome."""
        exits = [
            firing for firing, rule in self._rules.items() if rule.number is not None
        ]
        spans_by_number = defaultdict(list)
        for exit_node in reversed(exits):
            spans_by_number[self._rules[exit_node].number].append(
                (self._spans[self._source[exit_node]], exit_node)
            )
        self._stretches = {
            number: _flatten_nested_intervals(spans)
            for number, spans in spans_by_number.items()
        }

        self._next_exit: list[int | None] = [None] * len(self._parent)
        # Per exit: the final name, and how many more rules fire than on the direct path to the root.
        self._detours: dict[int, tuple[str | None, int]] = {}
        for exit_node in reversed(exits):
            self._next_exit[exit_node] = self._first_exit(
                exit_node, self._rules[exit_node].number
            )
            name, firings = self._outcome(exit_node, self._next_exit[exit_node])
            self._detours[exit_node] = (
                name,
                firings - self._firings[self._source[exit_node]],
            )

    def _first_exit(self, node: int, number: str | None) -> int | None:
        starts, exits = self._stretches.get(number, ([0], [None]))
        return exits[bisect_right(starts, self._spans[node].start) - 1]

    def _outcome(self, node: int, exit_node: int | None) -> tuple[str | None, int]:
        name, extra_firings = self._detours.get(
            exit_node, (self._final_names[self._root[node]], 0)
        )
        return name, self._firings[node] + extra_firings


ForestQuery = Callable[[RuleForest, Iterator[tuple]], Iterable[tuple]]


def query_forests(
    sorted_df: DataFrame, query: ForestQuery, result_schema: str
) -> DataFrame:
    """Run ``query`` on each block's forest, returning the block key and ``result_schema`` columns.

    A block's rows must be contiguous: first its rules in order, then any rows with a null ``seq``,
    whose remaining columns are passed to ``query``. This runs in Python because rules apply
    sequentially.
    """
    ship_library(sorted_df.sparkSession)
    schema = StructType.fromDDL(f"municipio string, block long, {result_schema}")
    rule_columns = [*BLOCK_KEY, *Rule._fields]

    def is_rule(row: tuple) -> bool:
        return row[len(BLOCK_KEY)] is not None

    def query_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block_key, block_rows in itertools.groupby(
            rows, lambda row: row[: len(BLOCK_KEY)]
        ):
            groups = (group for _, group in itertools.groupby(block_rows, is_rule))
            forest = RuleForest(
                Rule(*row[len(BLOCK_KEY) : len(rule_columns)]) for row in next(groups)
            )
            for result in query(
                forest, (row[len(rule_columns) :] for row in next(groups, ()))
            ):
                yield block_key + result

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = query_blocks(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        while chunk := list(itertools.islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=to_arrow_schema(schema))

    query_columns = [
        column for column in sorted_df.columns if column not in rule_columns
    ]
    return sorted_df.select(*rule_columns, *query_columns).mapInArrow(
        process_partition, schema
    )


def _spans(parents: list[int | None]) -> list[range]:
    """Return the range of preorder positions covered by each node's subtree.

    Each parent must have a higher index than its children.
    """
    rooted_parents = [len(parents) if parent is None else parent for parent in parents]
    sizes = [1] * (len(parents) + 1)
    next_position = [0] * (len(parents) + 1)
    for node, parent in enumerate(rooted_parents):
        sizes[parent] += sizes[node]
    spans = []
    for node, parent in reversed(list(enumerate(rooted_parents))):
        spans.append(range(next_position[parent], next_position[parent] + sizes[node]))
        next_position[node], next_position[parent] = spans[-1].start + 1, spans[-1].stop
    return spans[::-1]


def _flatten_nested_intervals(
    labelled_spans: list[tuple[range, int]],
) -> tuple[list[int], list[int | None]]:
    """Flatten nested spans into disjoint intervals, returning their starts and innermost labels.

    Among identical spans, the one listed last is treated as the innermost.
    """
    boundaries = [(0, None)]
    stack = [(float("inf"), None)]

    def close_spans(until: float) -> None:
        while len(stack) > 1 and stack[-1][0] <= until:
            boundaries.append((stack.pop()[0], stack[-1][1]))

    for span, label in sorted(labelled_spans, key=lambda pair: pair[0].start):
        close_spans(span.start)
        stack.append((span.stop, label))
        boundaries.append((span.start, label))
    close_spans(float("inf"))
    return [start for start, _ in boundaries], [label for _, label in boundaries]
