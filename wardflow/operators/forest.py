"""Operators for parent-pointer hierarchies of any depth, which may have cycles or dangling parents.

All operators are based on pointer doubling. Each iteration replaces a node's pointer with its
target's pointer, so depth d takes log2(d) joins where a recursive query takes d. The pointers from
each iteration are kept as jump tables for 1, 2, 4, ... levels up, which the other operators combine
to traverse the hierarchy (binary lifting).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.errors import DepthLimitError
from wardflow.operators.segments import Segments
from wardflow.operators.sets import union_by_name
from wardflow.session import get_max_task_rows
from wardflow.workspace import materialize, materialize_measured, release

# Traversal state of a node's path: reached a root, hit a missing parent, or still in progress.
_ROOT, _DANGLING, _CLIMBING = 0, 1, 2


@dataclass(frozen=True)
class Forest:
    """A hierarchy with every node's parent chain resolved as far as possible.

    `paths` holds each `node` with its `state`, the id at the `top` of its path, the number of
    `steps` to it, and the `last_known` node on the path. `parents` and `jumps[k]` map each `node`
    to the `top` exactly 1 and `2**k` levels above it, if there is one. `is_large` is true if the
    jump tables together are too large for a single task.
    """

    paths: DataFrame
    parents: DataFrame
    jumps: tuple[DataFrame, ...]
    is_large: bool = False

    @classmethod
    def climb(
        cls, df: DataFrame, node: str, parent: str, max_depth: int | None = None
    ) -> "Forest":
        """Build a forest from `df`, whose `node` must be unique. A null `parent` marks a root.

        Raises `DepthLimitError` if a tree has more than `max_depth` levels, including the root.
        """
        is_root = F.col(parent).isNull()
        paths = df.select(
            F.col(node).alias("node"),
            F.coalesce(parent, node).alias("top"),
            F.col(node).alias("last_known"),
            F.when(is_root, 0).otherwise(1).alias("steps"),
            F.when(is_root, _ROOT).otherwise(_CLIMBING).alias("state"),
        )
        state, jumps = F.col("state"), []
        while True:
            jumps.append(paths.filter(state == _CLIMBING).select("node", "top"))
            paths, metrics = materialize_measured(
                _double_paths(paths),
                nodes=F.count("*"),
                rooted=F.max(F.when(state == _ROOT, F.col("steps"))),
                finished=F.max(F.when(state != _CLIMBING, F.col("steps"))),
            )
            if (
                None not in (max_depth, metrics["rooted"])
                and metrics["rooted"] >= max_depth
            ):
                raise DepthLimitError(
                    f"The hierarchy has more than {max_depth} levels."
                )
            # Any longer path would contain one of the maximum length this iteration can resolve.
            # If there is no such path, every unresolved path leads into a cycle.
            if (metrics["finished"] or 0) < 2 ** len(jumps) - 1:
                required_jumps = tuple(jumps[: (metrics["rooted"] or 0).bit_length()])
                is_large = metrics["nodes"] * len(jumps) > get_max_task_rows(
                    df.sparkSession
                )
                return cls(paths, jumps[0], required_jumps, is_large)

    def rooted(self) -> DataFrame:
        """Return `node`, `root` and `depth` for nodes reachable from a root. Roots have depth 0."""
        rooted_paths = self.paths.filter(F.col("state") == _ROOT)
        return rooted_paths.select(
            "node", F.col("top").alias("root"), F.col("steps").alias("depth")
        )

    def ancestors(self) -> DataFrame:
        """Return `node`, `ancestor`, `distance` and `is_root` for every ancestor of a rooted node."""
        pairs = self.rooted().select(
            F.col("node").alias("start"), "depth", "node", F.lit(0).alias("distance")
        )
        for power in reversed(range(len(self.jumps))):
            pairs = self._stay_and_jump(pairs, power)
        return pairs.filter(F.col("distance") > 0).select(
            F.col("start").alias("node"),
            F.col("node").alias("ancestor"),
            "distance",
            (F.col("distance") == F.col("depth")).alias("is_root"),
        )

    def subtrees(self, groups: DataFrame) -> DataFrame:
        """Compute subtree aggregates for the rooted nodes, given the `group` of each `node`.

        Returns each `node` with its `children`, `descendants` and `height`, and the number of
        distinct `groups` among itself and its descendants. When a group's members are sorted in
        depth-first order, those in one subtree are contiguous. So each member adds 1, and 1 is
        subtracted at its lowest common ancestor with its predecessor. The row count stays linear
        in the nodes, regardless of tree depth or the number of groups.
        """
        members = materialize(self._join(self.rooted(), groups, "node"))
        subtree_sizes = materialize(
            self._sum_below(members.select("node", F.lit(1).alias("total")))
        )
        indexed_members = self._join(
            members, self._depth_first_places(subtree_sizes), "node"
        )
        lca_df = self._meet(_pair_with_predecessor(indexed_members))
        increments = members.select(
            "node", F.col("group").isNotNull().cast("int").alias("total")
        )
        distinct_counts = self._sum_below(
            increments.union(lca_df.select("node", F.lit(-1)))
        )
        metric_dfs = [
            subtree_sizes,
            distinct_counts.select("node", F.col("total").alias("groups")),
            self.parents.toDF("child", "node"),
        ]
        totals = (
            union_by_name(metric_dfs)
            .groupBy("node")
            .agg(
                F.count("child").alias("children"),
                (F.sum("total") - 1).alias("descendants"),
                F.max("distance").alias("height"),
                F.sum("groups").alias("groups"),
            )
        )
        return totals.filter(F.col("descendants").isNotNull())

    def common_ancestors(self, groups: DataFrame) -> DataFrame:
        """Return each `group`'s count of rooted `members`, lowest common `ancestor` and its `depth`.

        A node counts as its own ancestor. `ancestor` and `depth` are null if the members have
        different roots. Each member's lowest common ancestor (LCA) with one anchor member is
        computed; the shallowest of these is the group's LCA.
        """
        members = self._join(self.rooted(), groups, "node")
        depth_key = F.struct("depth", "node")
        anchors = materialize(
            members.groupBy("group").agg(
                F.count("*").alias("members"),
                F.min(depth_key).alias("anchor"),
                (F.min("root") == F.max("root")).alias("has_one_root"),
            )
        )
        pairs = self._join(members, anchors.filter("has_one_root"), "group").select(
            "group",
            F.col("node").alias("one"),
            F.col("anchor.node").alias("other"),
            F.col("anchor.depth").alias("depth"),
            (F.col("depth") - F.col("anchor.depth")).alias("lead"),
        )
        lca_df = (
            self._meet(pairs).groupBy("group").agg(F.min(depth_key).alias("meeting"))
        )
        return anchors.join(lca_df, "group", "left").select(
            "group", "members", F.col("meeting.node").alias("ancestor"), "meeting.depth"
        )

    def defects(self) -> DataFrame:
        """Return `node`, `defect`, `origin` and `distance` for nodes unreachable from any root.

        A `dangling` path ends at `origin`, whose parent does not exist. For a `cycle`, `origin` is
        its smallest node and `distance` is the number of steps to the first node on the cycle.
        """
        dangling = self.paths.filter(F.col("state") == _DANGLING)
        dangling = dangling.select(
            "node", F.lit("dangling"), "last_known", F.col("steps") - 1
        )

        unresolved = self.paths.filter(F.col("state") == _CLIMBING)
        targets = unresolved.select(F.col("top").alias("node")).distinct()
        cycle_members = _find_cycle_members(self.parents.join(targets, "node"))
        # Break the cycles by making each member a root, so the nodes below form ordinary trees.
        acyclic_parents = self.parents.join(unresolved, "node", "left_semi").join(
            cycle_members, "node", "left"
        )
        acyclic_parents = acyclic_parents.withColumn(
            "top", F.when(F.col("smallest").isNull(), F.col("top"))
        )
        cyclic = Forest.climb(materialize(acyclic_parents), "node", "top").rooted()
        cyclic = cyclic.join(cycle_members.withColumnRenamed("node", "root"), "root")
        cyclic = cyclic.select("node", F.lit("cycle"), "smallest", "depth")
        return dangling.union(cyclic).toDF("node", "defect", "origin", "distance")

    def _join(
        self, df: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
    ) -> DataFrame:
        """Join to a `lookup_df` that grows with the forest, using sort-merge if the forest is large.

        Each table may look small enough to broadcast, but a chain of broadcast joins runs as one
        stage, whose tasks then hold all of the tables in memory at once.
        """
        return df.join(lookup_df.hint("merge") if self.is_large else lookup_df, on, how)

    def _jump(
        self, df: DataFrame, node_column: str, power: int, output_column: str
    ) -> DataFrame:
        return self._join(
            df, self.jumps[power].toDF(node_column, output_column), node_column, "left"
        )

    def _stay_and_jump(self, df: DataFrame, power: int) -> DataFrame:
        """Return each row, plus a copy with `node` set to its ancestor `2**power` levels up, if any."""
        other_columns = [name for name in df.columns if name != "node"]
        exploded_nodes = F.posexplode(F.array("node", "above")).alias("jumped", "node")
        return (
            self._jump(df, "node", power, "above")
            .select(*other_columns, exploded_nodes)
            .filter(F.col("node").isNotNull())
            .withColumn("distance", F.col("distance") + F.col("jumped") * 2**power)
            .drop("jumped")
        )

    def _sum_below(self, values: DataFrame) -> DataFrame:
        """Return each `node`'s subtree `total` and the maximum `distance` to a contributing node."""
        sums = values.withColumn("distance", F.lit(0))
        for power in range(len(self.jumps)):
            sums = (
                self._stay_and_jump(sums, power)
                .groupBy("node")
                .agg(F.sum("total").alias("total"), F.max("distance").alias("distance"))
            )
        return sums

    def _depth_first_places(self, subtree_sizes: DataFrame) -> DataFrame:
        """Return each `node`'s preorder index (`place`), after its parent and earlier siblings' subtrees."""
        sizes_with_parent = materialize(
            self._join(subtree_sizes, self.parents, "node", "left")
        )
        sibling_segments = Segments.plan(sizes_with_parent, "top", "node")
        positions = sibling_segments.with_total_before(
            sizes_with_parent, "place", F.col("total")
        )
        positions = positions.select("node", (F.col("place") + 1).alias("place"))
        for power in range(len(self.jumps)):
            positions = materialize(positions)
            with_ancestor = self._jump(positions, "node", power, "above")
            with_ancestor = self._join(
                with_ancestor, positions.toDF("above", "further"), "above", "left"
            )
            positions = with_ancestor.select(
                "node", (F.col("place") + F.zeroifnull("further")).alias("place")
            )
        return positions

    def _meet(self, pairs: DataFrame) -> DataFrame:
        """Return the LCA's `node` and `depth` for `one` and `other`, which is `lead` levels higher."""
        powers = list(reversed(range(len(self.jumps))))

        def lift_if(side: str, condition: Column) -> Column:
            return (
                F.when(condition, F.col(f"above_{side}"))
                .otherwise(F.col(side))
                .alias(side)
            )

        for power in powers:
            should_jump = F.col("lead").bitwiseAND(2**power) != 0
            pairs = self._jump(pairs, "one", power, "above_one")
            pairs = pairs.select(
                "group", lift_if("one", should_jump), "other", "depth", "lead"
            )

        # Both are now at the same depth. Take every jump that keeps them distinct, ending just below the LCA.
        for power in powers:
            ancestors_differ = F.col("above_one") != F.col("above_other")
            pairs = self._jump(pairs, "one", power, "above_one")
            pairs = self._jump(pairs, "other", power, "above_other").select(
                "group",
                lift_if("one", ancestors_differ),
                lift_if("other", ancestors_differ),
                (
                    F.col("depth") - F.when(ancestors_differ, 2**power).otherwise(0)
                ).alias("depth"),
            )
        nodes_differ = F.col("one") != F.col("other")
        return self._join(
            pairs, self.parents.toDF("one", "above_one"), "one", "left"
        ).select(
            "group",
            lift_if("one", nodes_differ).alias("node"),
            (F.col("depth") - nodes_differ.cast("int")).alias("depth"),
        )


def _pair_with_predecessor(members: DataFrame) -> DataFrame:
    """Pair each member with its predecessor in the same `group` and tree, as input to `Forest._meet`."""
    members = materialize(members)
    group_segments = Segments.plan(members, "group", "place")
    paired_df = group_segments.with_previous(members, "before", "depth", "node", "root")
    node_structs = F.struct("depth", "node", "root"), F.col("before")
    deeper = F.greatest(*node_structs)
    shallower = F.least(*node_structs)
    return paired_df.filter("group IS NOT NULL AND root = before.root").select(
        "group",
        deeper["node"].alias("one"),
        shallower["node"].alias("other"),
        shallower["depth"].alias("depth"),
        (deeper["depth"] - shallower["depth"]).alias("lead"),
    )


def _double_paths(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path of its current `top` node."""
    is_unresolved = F.col("state") == _CLIMBING
    next_paths = paths.toDF("top", "next_top", "next_known", "next_steps", "next_state")
    extended_paths = (
        paths.filter(is_unresolved)
        .join(next_paths, "top", "left")
        .select(
            "node",
            F.coalesce("next_top", "top"),
            F.coalesce("next_known", "last_known"),
            F.col("steps") + F.coalesce("next_steps", F.lit(0)),
            F.coalesce("next_state", F.lit(_DANGLING)),
        )
    )
    return paths.filter(~is_unresolved).union(extended_paths)


def _find_cycle_members(parents: DataFrame) -> DataFrame:
    """Return each `node` on a cycle with the cycle's `smallest` node. All paths must lead to a cycle.

    Each iteration doubles the pointers, tracks the smallest node visited, and drops nodes with no
    incoming pointer. Once no minimum changes and no node is dropped, only complete cycles remain
    and each has been fully traversed.
    """
    pointers = previous_df = parents.withColumn("smallest", F.col("node"))
    while True:
        targets = pointers.select(
            F.col("top").alias("node"), F.lit(True).alias("is_target")
        )
        doubled = (
            pointers.join(pointers.toDF("top", "next_top", "next_smallest"), "top")
            .join(targets.distinct(), "node", "left")
            .select(
                "node",
                F.col("next_top").alias("top"),
                F.least("smallest", "next_smallest").alias("smallest"),
                (F.col("next_smallest") < F.col("smallest")).alias("is_lowered"),
                "is_target",
            )
        )
        n_changed = F.count_if(F.col("is_lowered") | F.col("is_target").isNull())
        doubled, metrics = materialize_measured(doubled, changed=n_changed)
        release(previous_df)
        previous_df = doubled
        pointers = doubled.filter("is_target").select("node", "top", "smallest")
        if not metrics["changed"]:
            return pointers.drop("top")
