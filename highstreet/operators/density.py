"""Exact grid-based DBSCAN that avoids enumerating the neighbours of every point in a dense cell.

Cells are small enough that all points in a cell are neighbours. Every point in a dense cell is
therefore a core point without a distance check, and clusters are built from cells rather than
points. Neighbour searches run only for a few *sampled points* per cell. The sample covers every
point of a sparse cell and is almost always enough to link two dense cells. Nearby dense cells that
remain in different clusters are then compared exhaustively.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highstreet.functions import geo
from highstreet.operators.components import connected_components
from highstreet.operators.edges import add_reverse_edges
from highstreet.operators.joins import chunked_join, group_sizes, skew_join
from highstreet.operators.ranking import top_k_per_group
from highstreet.sources.scratch import MaterializedTable, materialize

# Cell ids use 21 bits per axis, which is enough for this radius and above.
MIN_RADIUS_METRES = 11


@dataclass(frozen=True)
class DensityClustering:
    """DBSCAN where a core point has at least ``min_neighbours`` others within ``radius_metres``."""

    radius_metres: float
    min_neighbours: int

    def __post_init__(self) -> None:
        if self.radius_metres < MIN_RADIUS_METRES or self.min_neighbours < 1:
            raise ValueError(
                f"needs a radius of {MIN_RADIUS_METRES} metres and one neighbour"
            )

    def run(self, points: DataFrame) -> DataFrame:
        """Cluster points that have a unique ``id``, a ``latitude`` and a ``longitude``.

        Return ``id``, ``is_core`` and ``cluster_id``, the smallest core point id in the cluster.
        Border points take the smallest cluster id among neighbouring core points; noise gets null.
        """
        grid_points = materialize(
            points.select("id", geo.position().alias("at")).withColumn(
                "cell",
                F.expr(
                    _encode_cell_id([self._index(f"at.{axis}") for axis in geo.AXES])
                ),
            )
        )
        dense_cells = (
            grid_points.groupBy("cell")
            .agg(F.count("*").alias("points"), geo.bounding_box("at").alias("box"))
            .filter(F.col("points") > self.min_neighbours)
        )
        flagged_points = skew_join(grid_points, dense_cells, "cell", "left").select(
            *grid_points.columns, F.isnotnull("points").alias("is_dense")
        )
        core_neighbours = materialize(
            self._contacts_with_cores(materialize(self._sightings(flagged_points)))
        )
        cell_edges = core_neighbours.filter("is_core").selectExpr(
            "cell AS src", "other_cell AS dst"
        )
        clusters = connected_components(
            add_reverse_edges(cell_edges)
        ).withColumnRenamed("node", "cell")
        clusters = self._add_missed_links(grid_points, dense_cells, clusters)
        return _label_points(flagged_points, core_neighbours, clusters)

    @property
    def _reach(self) -> float:
        return geo.chord_metres(self.radius_metres)

    @property
    def _side(self) -> float:
        return self._reach / math.sqrt(3) * (1 - 1e-9)

    def _index(self, coordinate_expr: str) -> str:
        return f"floor(({coordinate_expr}) / {self._side}D)"

    def _cells_in_reach(
        self, df: DataFrame, min_corner: str, max_corner: str
    ) -> DataFrame:
        """Return one row per ``other_cell`` on the Earth's surface within the radius of a box."""
        for axis in geo.AXES:
            first_index = self._index(f"{min_corner}.{axis} - {self._reach}D")
            last_index = self._index(f"{max_corner}.{axis} + {self._reach}D")
            df = df.withColumn(
                axis, F.expr(f"explode(sequence({first_index}, {last_index}))")
            )

        def corner_expr(offset: int) -> str:
            fields = (
                f"({axis} + {offset}) * {self._side}D AS {axis}" for axis in geo.AXES
            )
            return f"struct({', '.join(fields)})"

        squared_norm = " + ".join(
            f"({axis} + 0.5D) * ({axis} + 0.5D)" for axis in geo.AXES
        )
        altitude = F.sqrt(F.expr(squared_norm)) * self._side - geo.EARTH_RADIUS_METRES
        return (
            df.filter(F.abs(altitude) <= self._reach / 2)
            .filter(
                geo.is_within(
                    self._reach,
                    (min_corner, max_corner),
                    (corner_expr(0), corner_expr(1)),
                )
            )
            .withColumn("other_cell", F.expr(_encode_cell_id(list(geo.AXES))))
            .drop(*geo.AXES)
        )

    def _sightings(self, points: DataFrame) -> DataFrame:
        """Count the neighbours of each sampled point, including the point itself.

        Neighbours are grouped by ``other_id`` in sparse cells and by cell in dense cells.
        """
        sampled_points = top_k_per_group(
            points, ["cell"], [F.xxhash64("id"), "id"], self.min_neighbours
        )
        candidate_cells = self._cells_in_reach(
            sampled_points.select("id", "cell", "at"), "at", "at"
        )
        other_points = points.selectExpr(
            "cell AS other_cell", "at AS other_at", "if(is_dense, NULL, id) AS other_id"
        )
        return (
            skew_join(other_points, candidate_cells, "other_cell")
            .filter(geo.is_within(self._reach, "at", "other_at"))
            .groupBy("id", "cell", "other_cell", "other_id")
            .agg(F.count("*").alias("seen"))
        )

    def _contacts_with_cores(self, neighbour_counts: DataFrame) -> DataFrame:
        """Return sampled points with ``is_core`` and each ``other_cell`` with a core neighbour."""
        is_core = F.sum("seen") > self.min_neighbours
        core_flags = neighbour_counts.groupBy("id").agg(is_core.alias("is_core"))
        return (
            skew_join(
                neighbour_counts,
                core_flags.toDF("other_id", "sees_core"),
                "other_id",
                "left",
            )
            .filter("other_id IS NULL OR sees_core")
            .join(core_flags, "id")
            .select("id", "cell", "is_core", "other_cell")
        )

    def _add_missed_links(
        self, points: DataFrame, dense_cells: DataFrame, clusters: DataFrame
    ) -> DataFrame:
        """Merge clusters that are connected only through unsampled points."""
        cells = dense_cells.join(clusters, "cell").select("cell", "box", "component")
        candidate_pairs = MaterializedTable(
            self._cells_in_reach(cells, *geo.corners("box"))
            .join(
                cells.toDF("other_cell", "other_box", "other_component"), "other_cell"
            )
            .filter("component < other_component")
            .filter(
                geo.is_within(self._reach, geo.corners("box"), geo.corners("other_box"))
            ),
            pairs=F.count("*"),
        )
        if not candidate_pairs.figures["pairs"]:
            return clusters
        missed_links = MaterializedTable(
            self._touching(points, candidate_pairs.rows), links=F.count("*")
        )
        if not missed_links.figures["links"]:
            return clusters
        merged_labels = connected_components(add_reverse_edges(missed_links.rows)).toDF(
            "component", "merged"
        )
        merged = skew_join(clusters, merged_labels, "component", "left")
        return merged.select(
            "cell", F.coalesce("merged", "component").alias("component")
        )

    def _touching(self, points: DataFrame, candidate_pairs: DataFrame) -> DataFrame:
        """Return edges between clusters whose candidate cell pairs have points within the radius.

        Only points within the radius of the other cell's bounding box are compared.
        """
        join_keys = ["cell", "other_cell", "component", "other_component"]

        def get_boundary_points(
            cell_column: str, box_column: str, position_column: str
        ) -> DataFrame:
            cell_points = skew_join(
                points.select("cell", "at").toDF(cell_column, position_column),
                candidate_pairs,
                cell_column,
            )
            boundary_points = cell_points.filter(
                geo.is_within(self._reach, position_column, geo.corners(box_column))
            )
            return boundary_points.select(*join_keys, position_column).distinct()

        left = get_boundary_points("cell", "other_box", "at")
        right = get_boundary_points("other_cell", "box", "other_at")
        sizes = group_sizes(right, *join_keys)
        left = skew_join(left, sizes, join_keys)
        right = skew_join(right, sizes, join_keys)
        return (
            chunked_join(left, right, join_keys, salt_by=["other_at"])
            .filter(geo.is_within(self._reach, "at", "other_at"))
            .selectExpr("component AS src", "other_component AS dst")
            .distinct()
        )


def _encode_cell_id(indexes: list[str]) -> str:
    return " + ".join(
        f"({index}) * {2 ** (21 * axis)}L" for axis, index in enumerate(indexes)
    )


def _label_points(
    points: DataFrame, core_neighbours: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Assign cluster ids and label each point with the smallest one among its core neighbours."""
    own_cell = points.selectExpr(
        "id", "is_dense AS is_core", "if(is_dense, cell, NULL) AS cell"
    )
    memberships = own_cell.unionByName(
        core_neighbours.selectExpr("id", "is_core", "other_cell AS cell")
    )
    memberships = materialize(skew_join(memberships, clusters, "cell", "left"))
    cluster_ids = (
        memberships.filter("is_core")
        .groupBy("component")
        .agg(F.min("id").alias("cluster_id"))
    )
    return (
        skew_join(memberships, cluster_ids, "component", "left")
        .groupBy("id")
        .agg(
            F.bool_or("is_core").alias("is_core"),
            F.min("cluster_id").alias("cluster_id"),
        )
    )
