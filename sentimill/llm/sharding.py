"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored as ``-ln(u) / weight``, where ``u`` is a hash of the row's key
and the child's name, and the lowest score is selected. Children are therefore chosen in proportion
to their weights. Because a child's score is independent of its siblings, rows move only into, out
of or within subtrees whose weight changes (Weil et al., "CRUSH", 2006).
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    from_json,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from sentimill.errors import ConfigurationError
from sentimill.operators.ordering import with_row_numbers

_CHILDREN_TYPE = "array<array<struct<node: int, name: string, weight: double>>>"
_UNIFORM_BITS = 53


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. Shards with the same ``generation`` were added together."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0

    @property
    def path(self) -> tuple[str, str, str]:
        """The region, rack and shard node names, used as hash inputs at each level."""
        region = f"{self.region}@{self.generation}"
        return region, f"{region}/{self.rack}", f"{region}/{self.rack}/{self.number}"


@dataclass(frozen=True)
class ShardTree:
    """A shard topology. The weight of a rack or region is the sum of its shards' weights."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ConfigurationError("Shard numbers must be distinct")
        if not sum(weights) > 0 or min(weights) < 0:
            raise ConfigurationError(
                "No weight may be negative, and one must be positive"
            )

    @classmethod
    def uniform(cls, regions: int, racks: int, shards: int) -> ShardTree:
        """Build a tree with ``racks`` racks per region and ``shards`` shards per rack.

        Shards have equal weights and are numbered from 0.
        """
        return cls(
            tuple(
                Shard(
                    number,
                    f"region-{number // shards // racks}",
                    f"rack-{number // shards}",
                )
                for number in range(regions * racks * shards)
            )
        )

    def reweighted(self, number: int, weight: float) -> ShardTree:
        """Return a copy with one shard's weight updated. A weight of 0 drains the shard."""
        return ShardTree(
            tuple(
                replace(s, weight=weight) if s.number == number else s
                for s in self.shards
            )
        )

    def grown(self, region: str, rack: str, weight: float = 1.0) -> ShardTree:
        """Return a copy with one more shard, moving only its share of rows from the other shards.

        The shard starts a new generation, which is scored independently. Simply adding its weight
        to its rack and region would also move rows to their existing shards.
        """
        number = max(shard.number for shard in self.shards) + 1
        generation = max(shard.generation for shard in self.shards) + 1
        return ShardTree(
            (*self.shards, Shard(number, region, rack, weight, generation))
        )

    def locate(self, key: Column | str) -> Column:
        """Return the shard number for a key. Null keys are hashed like any other value."""

        def score_child(child: Column) -> Column:
            bits = shiftrightunsigned(xxhash64(key, child["name"]), 64 - _UNIFORM_BITS)
            uniform = (bits + 1) / float(1 << _UNIFORM_BITS)
            exponential = -ln(uniform) / child["weight"]
            return struct(exponential.alias("draw"), child["node"].alias("node"))

        node = lit(0)
        for level in self._levels():
            children = from_json(lit(json.dumps(level)), _CHILDREN_TYPE)[node]
            node = array_min(transform(children, score_child))["node"]
        return node

    def _levels(self) -> list[list[list[dict]]]:
        """Return children by level and parent. ``node`` is a next-level index or a shard number."""
        levels = []
        parents = [[shard for shard in self.shards if shard.weight > 0]]
        for depth, is_leaf in enumerate([False, False, True]):
            level, nodes = [], []
            for parent in parents:
                children = defaultdict(list)
                for shard in parent:
                    children[shard.path[depth]].append(shard)
                level.append([])
                for name, subtree_shards in children.items():
                    node = subtree_shards[0].number if is_leaf else len(nodes)
                    weight = float(sum(shard.weight for shard in subtree_shards))
                    level[-1].append({"node": node, "name": name, "weight": weight})
                    nodes.append(subtree_shards)
            levels.append(level)
            parents = nodes
        return levels


def assign_shards(
    df: DataFrame,
    tree: ShardTree,
    key: str = "doc_id",
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive zero-based row index within the shard.

    Slots are ordered by ``key`` (nulls first), then by ``tie_breakers``. Rows with the same key get
    the same shard but distinct slots. Empty input yields empty output. Numbering a shard is spread
    over as many tasks as its size requires. Other columns, including text, are preserved, but
    existing ``shard`` and ``slot`` columns are overwritten.
    """
    assigned = df.select(tree.locate(key).alias("shard"), struct("*").alias("row"))
    sort_keys = ["shard", *[col("row")[name] for name in (key, *tie_breakers)]]
    numbered = with_row_numbers(assigned, sort_keys, "number")
    shard_offsets = numbered.groupBy("shard").agg(F.min("number").alias("first"))

    row = col("row").withField("shard", col("shard"))
    row = row.withField("slot", col("number") - col("first"))
    return (
        numbered.join(broadcast(shard_offsets), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(
    df: DataFrame, tree: ShardTree, folder: str, key: str = "doc_id"
) -> None:
    """Write the rows with their ``slot`` to a new Parquet directory, partitioned by ``shard``."""
    assigned = assign_shards(df, tree, key).sortWithinPartitions("shard", "slot")
    assigned.write.partitionBy("shard").parquet(str(folder))
