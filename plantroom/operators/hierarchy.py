"""Direct and transitive supply relationships in the equipment hierarchy.

An asset has an edge to its parent if the parent is registered. Each asset has at most one parent, but
the hierarchy may be arbitrarily deep and may contain cycles.

Traversals use pointer doubling. Jump table ``k`` maps each asset to its ancestor ``2**k`` hops up,
and is built by self-joining the previous table. Any distance is a sum of distinct powers of two, so a
traversal takes one join per table: about ten for a chain of a thousand assets.
"""

from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from plantroom.operators.ordering import with_load_order_number
from plantroom.operators.relational import lookup
from plantroom.scratch import materialize

# One asset id, a DataFrame with an ``asset_id`` column, or None for every asset.
AssetSelection = str | DataFrame | None

NODE_COLUMNS = (
    "asset_id",
    "asset_name",
    "asset_type",
    "manufacturer",
    "site_id",
    "building_id",
    "parent_asset_id",
)

_LABEL_COLUMNS = ("asset_id", "asset_name", "asset_type")
_IS_ORPHAN = "(site_id IS NULL OR building_id IS NULL)"


def select_assets(df: DataFrame, selection: AssetSelection) -> DataFrame:
    """Filter to the rows whose ``asset_id`` is in the selection."""
    if selection is None:
        return df
    if isinstance(selection, str):
        return df.filter(F.col("asset_id") == selection)
    return lookup(
        df, selection.select("asset_id").distinct(), ["asset_id"], "left_semi"
    )


def list_assets_by_site(registry: DataFrame) -> DataFrame:
    """List each site's assets, with their ``position`` within the site in registry order."""
    numbered = with_load_order_number(
        registry.filter("site_id IS NOT NULL"), "position", ["site_id"]
    )
    return numbered.select("site_id", "position", *_LABEL_COLUMNS)


class Hierarchy:
    """Equipment graph queries over an asset dimension with one row per asset."""

    def __init__(self, assets: DataFrame):
        self._assets = assets

    def nodes(self, selection: AssetSelection = None) -> DataFrame:
        """Return the selected assets' attributes. Parent ids are kept even if the parent is unregistered."""
        return select_assets(self._assets, selection).selectExpr(*NODE_COLUMNS)

    def edges(self) -> DataFrame:
        """Return the edges from ``parent_id`` to ``child_id``, including self-loops."""
        candidate_edges = self._assets.filter("parent_asset_id IS NOT NULL").selectExpr(
            "parent_asset_id AS parent_id", "asset_id AS child_id"
        )
        return lookup(
            candidate_edges,
            self._assets.selectExpr("asset_id AS parent_id"),
            ["parent_id"],
            "left_semi",
        )

    def under_site(self, site_id: str) -> DataFrame:
        """Return the assets registered under a site. Assets do not inherit their parent's site."""
        return self._assets.filter(F.col("site_id") == site_id).select(*_LABEL_COLUMNS)

    def parent_and_children(self, selection: AssetSelection = None) -> DataFrame:
        """Return the selected assets' direct neighbours, with ``relation`` set to ``parent`` or ``child``."""
        neighbours = self.edges().selectExpr(
            "stack(2, child_id, 'parent', parent_id, parent_id, 'child', child_id) AS (asset_id, relation, related_id)"
        )
        labels = self._assets.select(*_LABEL_COLUMNS).toDF(
            "related_id", "related_name", "related_type"
        )
        return lookup(select_assets(neighbours, selection), labels, ["related_id"])

    def orphans(self) -> DataFrame:
        """Return the assets missing a site or a building, regardless of their edges."""
        return self._assets.filter(_IS_ORPHAN).select(*_LABEL_COLUMNS)

    def disconnected(self) -> DataFrame:
        """Return the assets that have a site and a building but no incoming or outgoing edges."""
        degrees = (
            self.edges()
            .selectExpr("explode(array(parent_id, child_id)) AS asset_id")
            .groupBy("asset_id")
            .count()
        )
        non_orphans = self._assets.filter(f"NOT {_IS_ORPHAN}")
        return (
            non_orphans.join(degrees, "asset_id", "left")
            .filter("count IS NULL")
            .select(*_LABEL_COLUMNS)
        )

    def downstream(self, sources: AssetSelection = None) -> DataFrame:
        """Return the assets that lose service if a selected ``source_id`` fails, with their minimum ``depth``.

        A source is never downstream of itself, even on a cycle.
        """
        descendants = self._walk(self.nodes(sources), upward=False).filter("depth > 0")
        pairs = descendants.selectExpr(
            "start_id AS source_id", "end_id AS asset_id", "depth"
        )
        return lookup(pairs, self._assets.select(*_LABEL_COLUMNS), ["asset_id"]).select(
            "source_id", *_LABEL_COLUMNS, "depth"
        )

    def upstream(self, selection: AssetSelection = None) -> DataFrame:
        """Return every ``source_id`` that a selected ``asset_id`` depends on, with its minimum ``depth``."""
        ancestors = self._walk(self.nodes(selection), upward=True).filter("depth > 0")
        return ancestors.selectExpr(
            "start_id AS asset_id", "end_id AS source_id", "depth"
        )

    def paths(self) -> DataFrame:
        """Return each asset's root, depth and ``>``-separated supply path; all are null on or below a cycle."""
        asset_ids = self._assets.select("asset_id")
        chains = (
            self._walk(
                asset_ids.join(self._rootless, "asset_id", "left_anti"), upward=True
            )
            .groupBy(F.col("start_id").alias("asset_id"))
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(depth, end_id)), false).end_id AS chain"
                )
            )
        )
        asset_paths = chains.selectExpr(
            "asset_id",
            "chain[0] AS root_id",
            "size(chain) - 1 AS depth",
            "array_join(chain, '>') AS path",
        )
        return asset_ids.join(asset_paths, "asset_id", "left")

    def cycles(self) -> DataFrame:
        """Return the assets that are their own ancestor, with the cycle's smallest id and its length."""
        members = self._cycle_members()
        return lookup(
            members,
            members.groupBy("cycle_id").agg(F.count("*").alias("cycle_length")),
            ["cycle_id"],
        )

    def systems(self) -> DataFrame:
        """Return the smallest id, size and site count of each asset's system (connected component)."""
        top_ancestors = self._assets.selectExpr(
            "asset_id", "site_id", "asset_id AS top_id"
        )
        for table in reversed(self._jump_tables[:-1]):
            top_ancestors = lookup(
                top_ancestors,
                table.selectExpr("asset_id AS top_id", "ancestor_id"),
                ["top_id"],
                "left",
            )
            top_ancestors = top_ancestors.selectExpr(
                "asset_id", "site_id", "coalesce(ancestor_id, top_id) AS top_id"
            )
        members = materialize(
            top_ancestors.join(self._rootless, "asset_id", "left").selectExpr(
                "asset_id", "site_id", "coalesce(cycle_id, top_id) AS top_id"
            )
        )
        systems = members.groupBy("top_id").agg(
            F.min("asset_id").alias("system_id"),
            F.count("*").alias("system_size"),
            F.count_distinct("site_id").alias("site_count"),
        )
        return lookup(members, systems, ["top_id"]).drop("site_id", "top_id")

    def downstream_totals(self, metrics: DataFrame) -> DataFrame:
        """Add a ``downstream_<name>`` column per metric with its sum over all downstream assets.

        ``metrics`` has ``asset_id`` and numeric columns, with one row for every asset. Sums propagate
        through the jump tables, which avoids computing the transitive closure.
        """
        metric_columns = [name for name in metrics.columns if name != "asset_id"]
        sum_exprs = [F.sum(name).alias(name) for name in metric_columns]
        struct_sql = f"struct({', '.join(metric_columns)})"

        subtree_totals = metrics
        for step in self._steps():
            subtree_totals = (
                subtree_totals.join(step, "asset_id")
                .groupBy(F.col("ancestor_id").alias("asset_id"))
                .agg(*sum_exprs)
            )
        # Subtree totals overcount on a cycle. Each cycle member feeds its whole system, so use that total.
        system_totals = (
            metrics.join(self._rootless, "asset_id").groupBy("cycle_id").agg(*sum_exprs)
        )
        cycle_totals = lookup(self._cycle_members(), system_totals, ["cycle_id"])
        downstream_exprs = (
            f"coalesce(system, subtree).{name} - {name} AS downstream_{name}"
            for name in metric_columns
        )
        return (
            metrics.join(
                subtree_totals.selectExpr("asset_id", f"{struct_sql} AS subtree"),
                "asset_id",
            )
            .join(
                cycle_totals.selectExpr("asset_id", f"{struct_sql} AS system"),
                "asset_id",
                "left",
            )
            .selectExpr("asset_id", *metric_columns, *downstream_exprs)
        )

    def diagnostics(self) -> DataFrame:
        """Return each asset's attributes, edge statistics, downstream count and data quality flags."""
        edge_stats = (
            self._jump_tables[0]
            .selectExpr(
                "stack(2, asset_id, true, ancestor_id, false) AS (asset_id, is_child)"
            )
            .groupBy("asset_id")
            .agg(
                F.expr("bool_or(is_child) AS has_parent"),
                F.expr("count_if(NOT is_child) AS child_count"),
            )
        )
        downstream_counts = self.downstream_totals(
            self._assets.selectExpr("asset_id", "1L AS count")
        )
        return (
            self.nodes()
            .join(downstream_counts, "asset_id")
            .join(edge_stats, "asset_id", "left")
            .selectExpr(
                *NODE_COLUMNS,
                "coalesce(has_parent, false) AS has_parent",
                "coalesce(child_count, 0) AS child_count",
                "downstream_count",
                f"{_IS_ORPHAN} AS is_orphan",
                f"NOT {_IS_ORPHAN} AND child_count IS NULL AS is_disconnected",
            )
        )

    @cached_property
    def _jump_tables(self) -> list[DataFrame]:
        """Jump tables built by pointer doubling, until every walk has passed a root or detected a cycle.

        ``least_id`` is the smallest id on a row's walk, excluding its endpoint. If both halves of a walk
        have the same smallest id, the walk contains a cycle and that id becomes its ``cycle_id``.
        """
        table = self.edges().selectExpr(
            "child_id AS asset_id",
            "parent_id AS ancestor_id",
            "child_id AS least_id",
            "string(NULL) AS cycle_id",
        )
        tables = []
        while True:
            observation = Observation()
            tables.append(
                materialize(
                    table.observe(
                        observation, F.expr("count_if(cycle_id IS NULL) AS open_walks")
                    )
                )
            )
            if not observation.get["open_walks"]:
                return tables
            next_jumps = tables[-1].toDF(
                "ancestor_id", "next_ancestor_id", "next_least_id", "next_cycle_id"
            )
            table = lookup(tables[-1], next_jumps, ["ancestor_id"]).selectExpr(
                "asset_id",
                "next_ancestor_id AS ancestor_id",
                "least(least_id, next_least_id) AS least_id",
                "coalesce(cycle_id, next_cycle_id, if(least_id = next_least_id, least_id, NULL)) AS cycle_id",
            )

    @property
    def _rootless(self) -> DataFrame:
        """The assets on or below a cycle, each with the ``cycle_id`` and an ancestor on that cycle."""
        return self._jump_tables[-1]

    def _cycle_members(self) -> DataFrame:
        return self._rootless.selectExpr(
            "ancestor_id AS asset_id", "cycle_id"
        ).distinct()

    def _steps(self) -> list[DataFrame]:
        """Return the jumps for each power of two, unioned with zero-length self-loops so each is optional.

        The longest jumps come first: few assets have them, which keeps intermediate results small.
        """
        self_loops = self._assets.selectExpr(
            "asset_id", "asset_id AS ancestor_id", "0 AS links"
        )
        return [
            self_loops.union(
                table.selectExpr("asset_id", "ancestor_id", f"{2**exponent} AS links")
            )
            for exponent, table in reversed(list(enumerate(self._jump_tables[:-1])))
        ]

    def _walk(self, start_nodes: DataFrame, upward: bool) -> DataFrame:
        """Return every ``end_id`` reachable from each ``start_id``, including itself, with the minimum ``depth``."""
        source_column, target_column = (
            ("asset_id", "ancestor_id") if upward else ("ancestor_id", "asset_id")
        )
        reachable = start_nodes.selectExpr(
            "asset_id AS start_id", "asset_id AS end_id", "0 AS depth"
        )
        for step in self._steps():
            jumps = step.selectExpr(
                f"{source_column} AS end_id", f"{target_column} AS next_id", "links"
            )
            reachable = (
                lookup(reachable, jumps, ["end_id"])
                .groupBy("start_id", F.col("next_id").alias("end_id"))
                .agg(F.expr("min(depth + links) AS depth"))
            )
        return reachable
