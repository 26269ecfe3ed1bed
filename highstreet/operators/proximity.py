"""For each point, count the neighbours within a radius that share a label, and find the nearest.

Dense areas have too many nearby pairs to enumerate, so pairs are never materialized. Points with
the same coordinates and labels are deduplicated into one weighted site. Sites are sorted along a
space-filling curve and split into tiles of bounded size, which cover less area where sites are
dense. Runs of 4, 16, 64 tiles and so on form a tree, which each tile traverses using joins on node
IDs and bounding boxes only:

* A node outside the radius is pruned.
* A node entirely within the radius of all the tile's sites is *covered*, and is counted from its
  totals per label set. Its sites are fetched later only if they may include the nearest match.
* Any other node is expanded. Individual sites are fetched only for tiles on the boundary.

Neighbouring tiles need mostly the same nodes, so they are grouped into bundles that share fetches.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from highstreet.functions import geo
from highstreet.functions.geo import EARTH_RADIUS_METRES
from highstreet.operators.joins import skew_join, spread
from highstreet.sources.scratch import MaterializedTable, materialize

SITES_PER_TILE = 512

_CHILDREN_PER_NODE = 4
_BUNDLE_LEVEL = 2
# A row holds a partial weight or nearest-neighbour candidate for a site, or a request to search a
# node within a given distance of a tile.
_RESULT_SCHEMA = (
    "site string, weight long, metres double, other string, tile string, node string"
)
_ARROW_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["site", "weight", "metres", "other", "tile", "node"], pa.string())
    | {"weight": pa.int64(), "metres": pa.float64()}
)
# The Z-order curve quantizes coordinates to steps of this size, using 21 bits per axis. Nearby
# tiles are looked up by region, a cube of 512 steps per side.
_STEP_METRES = 8
_STEPS_PER_REGION = 512
_REGION_COLUMNS = [f"region_{axis}" for axis in geo.AXES]
# Floating-point error can misorder squared distances that are within this tolerance.
_SQUARED_TOLERANCE = 1e-4


def find_nearby_matches(
    points_df: DataFrame, radius_metres: float, sites_per_tile: int = SITES_PER_TILE
) -> DataFrame:
    """Count each point's neighbours within the radius that share a label, and find the nearest.

    Expects a unique string ``id``, ``latitude``, ``longitude`` and sorted ``labels``. Returns
    ``id``, ``match_count``, ``nearest_id`` and ``nearest_metres``. Distance ties are broken by the
    smallest ID.
    """
    points_df = materialize(points_df)
    site_keys = ["latitude", "longitude", "labels"]
    sites_df = materialize(
        points_df.filter(F.size("labels") > 0)
        .groupBy(*site_keys)
        .agg(F.min("id").alias("site"), F.count("*").alias("weight"))
    )
    results_df = _TileTree(sites_df, sites_per_tile).search(
        geo.chord_metres(radius_metres)
    )

    point_sites_df = skew_join(points_df, sites_df, site_keys, "left").select(
        "id", "site"
    )
    duplicates_df = point_sites_df.filter("id != site").selectExpr(
        "site", "0L", "0D", "id"
    )
    nearest = F.min(F.when(F.isnotnull("other"), F.struct("metres", "other")))
    site_stats_df = (
        results_df.union(duplicates_df)
        .groupBy("site")
        .agg(F.sum("weight").alias("weight"), nearest.alias("nearest"))
    )
    # A site's ID is its smallest point ID, so that point is a candidate for its other points.
    same_site_candidate = F.expr(
        "if(id != site, struct(0D AS metres, site AS other), NULL)"
    )
    return (
        skew_join(point_sites_df, site_stats_df, "site", "left")
        .withColumn("nearest", F.least("nearest", same_site_candidate))
        .select(
            "id",
            F.zeroifnull(F.col("weight") - 1).alias("match_count"),
            F.col("nearest.other").alias("nearest_id"),
            F.col("nearest.metres").alias("nearest_metres"),
        )
    )


def _step_index(metres: str) -> str:
    return f"floor(({metres}) / {_STEP_METRES}) + {2**20}"


def _region_index(metres: str) -> str:
    return f"({_step_index(metres)}) div {_STEPS_PER_REGION}"


def _tiles(sites_df: DataFrame, sites_per_tile: int) -> DataFrame:
    """Group Z-ordered sites into one row per tile, with its bounding box and index in its region."""
    # Parsing binary digits as octal spaces them three bits apart, ready for interleaving.
    z_order = " + ".join(
        f"shiftleft(bigint(conv(bin({_step_index(f'at.{axis}')}), 8, 10)), {shift})"
        for shift, axis in enumerate(geo.AXES)
    )
    tiles_df = materialize(
        sites_df.withColumn("at", geo.position())
        .withColumn("z_order", F.expr(z_order))
        .orderBy("z_order", "site")
        .withColumn(
            "run", F.expr(f"monotonically_increasing_id() div {sites_per_tile}")
        )
        .withColumns(
            {f"region_{axis}": F.expr(_region_index(f"at.{axis}")) for axis in geo.AXES}
        )
        .groupBy(*_REGION_COLUMNS, "run")
        .agg(
            geo.bounding_box("at").alias("box"),
            F.collect_list(F.struct(*sites_df.columns)).alias("sites"),
        )
    )
    tile_index = (
        F.row_number().over(Window.partitionBy(*_REGION_COLUMNS).orderBy("run")) - 1
    )
    return tiles_df.join(
        tiles_df.select(*_REGION_COLUMNS, "run", tile_index.alias("number")),
        [*_REGION_COLUMNS, "run"],
    )


def _node(level: Column, tile_index: Column) -> Column:
    """Return the ID of the node ``level`` levels above a region's tile at ``tile_index``."""
    return F.concat_ws(
        "/",
        *_REGION_COLUMNS,
        level,
        F.floor(tile_index / F.pow(_CHILDREN_PER_NODE, level)),
    )


class _TileTree:
    """A spatial index with one bounding box tree per region and tiles of sites as its leaves."""

    def __init__(self, sites_df: DataFrame, sites_per_tile: int):
        tile_index = F.col("number")
        level = F.col("level")
        tiles_df = _tiles(sites_df, sites_per_tile).withColumn(
            "tile", _node(F.lit(0), tile_index)
        )
        tiles_table = MaterializedTable(tiles_df, last=F.max("number"))
        self._tiles = tiles_table.rows
        self._sites_per_tile = sites_per_tile
        self._levels = 1
        while _CHILDREN_PER_NODE ** (self._levels - 1) <= (
            tiles_table.figures["last"] or 0
        ):
            self._levels += 1

        tile_levels_df = self._tiles.withColumn(
            "level", F.explode(F.lit(list(range(self._levels))))
        )
        self._in_nodes = tile_levels_df.withColumn("node", _node(level, tile_index))
        self._nodes = materialize(
            self._in_nodes.withColumn("corner", F.explode(F.array(*geo.corners("box"))))
            .withColumns(
                {"parent": _node(level + 1, tile_index), "is_tile": level == 0}
            )
            .groupBy("node", "parent", "is_tile")
            .agg(geo.bounding_box("corner").alias("node_box"))
        )

    def search(self, reach: float) -> DataFrame:
        """Return partial results per ``site``: match ``weight`` and ``metres`` to ``other``."""
        start_df = self._tiles.select("tile", "box", F.lit(reach).alias("metres"))
        for axis in geo.AXES:
            low = _region_index(f"box.low.{axis} - {reach}")
            high = _region_index(f"box.high.{axis} + {reach}")
            start_df = start_df.withColumn(
                f"region_{axis}", F.expr(f"explode(sequence({low}, {high}))")
            )
        root_parents_df = start_df.withColumn(
            "node", _node(F.lit(self._levels), F.lit(0))
        )
        # Swapping the corners turns the gap between two boxes into their maximum distance.
        swapped_corners = geo.corners("box")[::-1], geo.corners("node_box")[::-1]
        is_covered = geo.is_within(reach - _SQUARED_TOLERANCE, *swapped_corners)

        pairs_df = materialize(self._descend(root_parents_df, False, is_covered))
        results_df = materialize(
            self._compare(
                pairs_df.filter(~is_covered), pairs_df.filter(is_covered), reach
            )
        )
        requests_df = results_df.join(self._tiles.select("tile", "box"), "tile")
        candidates_df = materialize(
            self._descend(requests_df, True, F.lit(False)).filter("node != tile")
        )
        nearest_df = self._compare(candidates_df, candidates_df.limit(0), reach).filter(
            "other IS NOT NULL"
        )
        return (
            results_df.union(nearest_df).filter("site IS NOT NULL").drop("tile", "node")
        )

    def _descend(
        self, pairs_df: DataFrame, is_in_tree: bool, is_covered: Column
    ) -> DataFrame:
        """Expand each ``node`` within ``metres`` of a tile's ``box``, stopping at covered nodes."""
        transition = F.stack(
            F.lit(2), "node", F.lit(True), "parent", F.lit(False)
        ).alias("at", "stays")
        transitions_df = self._nodes.select(transition, "node", "node_box", "is_tile")
        is_in_range = geo.is_within(
            F.col("metres"), geo.corners("box"), geo.corners("node_box")
        )
        skip_expansion = F.lit(is_in_tree)
        for _ in range(self._levels):
            join_keys = F.col("node").alias("at"), skip_expansion.alias("stays")
            frontier_df = pairs_df.select("tile", "box", "metres", *join_keys)
            pairs_df = skew_join(frontier_df, transitions_df, ["at", "stays"]).filter(
                is_in_range
            )
            skip_expansion = F.col("is_tile") | is_covered
        return pairs_df.select("tile", "box", "node", "node_box")

    def _compare(
        self, expanded_df: DataFrame, covered_df: DataFrame, reach: float
    ) -> DataFrame:
        """Process each bundle's own tiles, then its expanded tiles, then covered node totals."""
        bundles_df = self._tiles.select(
            "tile", _node(F.lit(_BUNDLE_LEVEL), F.col("number"))
        )
        self_pairs_df = expanded_df.union(covered_df).selectExpr(
            "tile", "tile AS node", "0 AS turn"
        )
        requests_df = (
            self_pairs_df.union(expanded_df.selectExpr("tile", "node", "1"))
            .union(covered_df.selectExpr("tile", "node", "2"))
            .join(bundles_df.toDF("tile", "bundle"), "tile")
            .groupBy("bundle", "turn", "node")
            .agg(F.collect_set("tile").alias("askers"))
        )
        site_lists_df = self._tiles.selectExpr("tile AS node", "sites")
        tile_sites_df = skew_join(requests_df.filter("turn < 2"), site_lists_df, "node")
        node_totals_df = skew_join(
            requests_df.filter("turn = 2"), self._totals(covered_df), "node"
        )
        combined_df = tile_sites_df.unionByName(
            node_totals_df, allowMissingColumns=True
        )
        by_bundle_df = spread(combined_df, "bundle").sortWithinPartitions(
            "bundle", "turn"
        )
        return by_bundle_df.mapInArrow(
            partial(_compare_tiles, reach=reach), _RESULT_SCHEMA
        )

    def _totals(self, requests_df: DataFrame) -> DataFrame:
        """Sum weights per label set in the requested nodes, in lists of at most the tile size."""
        return (
            self._in_nodes.select("node", F.inline("sites"))
            .groupBy("node", "labels")
            .agg(F.sum("weight").alias("weight"))
            .join(requests_df.select("node", "node_box").distinct(), "node")
            .sortWithinPartitions("node")
            .withColumn(
                "run",
                F.expr(f"monotonically_increasing_id() div {self._sites_per_tile}"),
            )
            .groupBy("node", "node_box", "run")
            .agg(F.collect_list(F.struct("labels", "weight")).alias("totals"))
            .drop("run")
        )


class _WeightedLabelSets:
    """Executor-side representation of weighted label sets."""

    def __init__(self, entries: pa.ListScalar):
        get_field = entries.values.field
        self.weights = get_field("weight").to_numpy()
        self.labels = get_field("labels").flatten()
        self.label_counts = get_field("labels").value_lengths().to_numpy()


class _Tile(_WeightedLabelSets):
    """Executor-side representation of the sites in one tile."""

    def __init__(self, name: pa.StringScalar, sites: pa.ListScalar):
        super().__init__(sites)
        get_field = sites.values.field
        self.name = name.as_py()
        self.ids = get_field("site")
        self.degrees = np.column_stack([get_field("latitude"), get_field("longitude")])
        lat, lon = np.radians(self.degrees).T
        unit_vectors = np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)
        self.positions = EARTH_RADIUS_METRES * np.column_stack(unit_vectors)

    def squared_distances(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the minimum and maximum squared distance from each site to a bounding box."""
        below = low - self.positions
        above = self.positions - high
        min_sq = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=1)
        return min_sq, (np.minimum(below, above) ** 2).sum(axis=1)

    def shares_label(self, other: _WeightedLabelSets) -> np.ndarray:
        """Return a mask of the ``other`` entries sharing a label with each site, via bitset OR."""
        vocabulary = pc.unique(other.labels)
        size = len(other.weights)
        label_matrix = np.zeros((len(vocabulary) + 1, size), bool)
        entry_idx = np.repeat(np.arange(size), other.label_counts)
        label_matrix[pc.index_in(other.labels, vocabulary).to_numpy(), entry_idx] = True
        label_idx = (
            pc.index_in(self.labels, vocabulary).fill_null(len(vocabulary)).to_numpy()
        )
        label_offsets = self.label_counts.cumsum() - self.label_counts
        bits = np.bitwise_or.reduceat(
            np.packbits(label_matrix, axis=1)[label_idx], label_offsets
        )
        return np.unpackbits(bits, axis=1, count=size).view(bool)

    def search(
        self, other: "_Tile", radius_sq: float, nearest_sq: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Sum each site's match weights in ``other`` and find nearest-neighbour candidates.

        ``radius_sq`` is the squared search radius. ``nearest_sq`` holds each site's minimum squared
        distance so far and is updated in place. Returns the weights and the two index arrays of
        the candidate pairs.
        """
        low = other.positions.min(axis=0)
        high = other.positions.max(axis=0)
        min_sq, max_sq = self.squared_distances(low, high)
        unresolved_idx = np.flatnonzero(
            (min_sq <= radius_sq)
            & ((max_sq > radius_sq) | (min_sq <= nearest_sq + _SQUARED_TOLERANCE))
        )
        sources = self.positions[unresolved_idx] - low
        targets = other.positions - low
        dist_sq = sources @ (-2 * targets.T)
        dist_sq += (targets**2).sum(axis=1)
        dist_sq += (sources**2).sum(axis=1)[:, None]

        matches = self.shares_label(other)
        matches[min_sq > radius_sq] = False
        matches[unresolved_idx] &= dist_sq <= radius_sq
        multi_point_idx = np.flatnonzero(other.weights > 1)
        weights = np.count_nonzero(matches, axis=1) + matches[:, multi_point_idx] @ (
            other.weights[multi_point_idx] - 1
        )

        is_candidate = (
            min_sq[unresolved_idx] <= nearest_sq[unresolved_idx] + _SQUARED_TOLERANCE
        )
        candidate_idx = unresolved_idx[is_candidate]
        dist_sq = np.where(matches[candidate_idx], dist_sq[is_candidate], np.inf)
        if self.name == other.name:
            dist_sq[np.arange(len(candidate_idx)), candidate_idx] = np.inf
        nearest_sq[candidate_idx] = np.minimum(
            nearest_sq[candidate_idx], dist_sq.min(axis=1)
        )
        rows, columns = np.nonzero(
            dist_sq <= nearest_sq[candidate_idx, None] + _SQUARED_TOLERANCE
        )
        return weights, candidate_idx[rows], columns


class _TileSearchState:
    """One tile's accumulated match weights, nearest-neighbour candidates and nodes to expand."""

    def __init__(self, tile: _Tile, reach: float):
        self._tile, self._limit = tile, reach**2
        self._total = np.zeros_like(tile.weights)
        self._best = np.where(tile.weights > 1, 0, self._limit)
        self._found = [{"site": tile.ids, "weight": self._total}]
        # Search the tile itself first: its sites are usually the nearest and prune most others.
        self._look_at(tile)

    def add_sites(self, other: _Tile) -> None:
        """Add the matches among a tile's sites to the running totals."""
        self._total += self._look_at(other)

    def add_totals(
        self, node: str, corners: list[np.ndarray], totals: _WeightedLabelSets
    ) -> None:
        """Add a covered node's matches, and request its sites if it may contain a nearer match."""
        weights = self._tile.shares_label(totals) @ totals.weights
        self._total += weights
        min_sq, _ = self._tile.squared_distances(*corners)
        if (
            is_candidate := (weights > 0) & (min_sq <= self._best + _SQUARED_TOLERANCE)
        ).any():
            metres = np.sqrt(self._best[is_candidate].max() + 2 * _SQUARED_TOLERANCE)
            self._found.append(
                {"tile": [self._tile.name], "node": [node], "metres": [metres]}
            )

    def findings(self) -> list[pa.RecordBatch]:
        """Return the accumulated results, with nulls in columns that do not apply."""
        tables = [_ARROW_RESULT_SCHEMA.empty_table(), *map(pa.table, self._found)]
        return (
            pa.concat_tables(tables, promote_options="default")
            .combine_chunks()
            .to_batches()
        )

    def _look_at(self, other: _Tile) -> np.ndarray:
        weights, rows, columns = self._tile.search(other, self._limit, self._best)
        if len(rows):
            metres = _haversine_metres(self._tile.degrees[rows], other.degrees[columns])
            ids = {"site": self._tile.ids.take(rows), "other": other.ids.take(columns)}
            self._found.append({**ids, "weight": np.zeros_like(rows), "metres": metres})
        return weights


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], reach: float
) -> Iterator[pa.RecordBatch]:
    rows = (
        dict(zip(batch.schema.names, row))
        for batch in batches
        for row in zip(*batch.columns)
    )
    for _, bundle_rows in groupby(rows, key=lambda row: row["bundle"].as_py()):
        states = {}
        for row in bundle_rows:
            node = row["node"].as_py()
            query_tiles = row["askers"].as_py()
            if row["turn"].as_py() == 0:
                states[node] = _TileSearchState(_Tile(row["node"], row["sites"]), reach)
            elif row["sites"].is_valid:
                other = _Tile(row["node"], row["sites"])
                for query_tile in query_tiles:
                    states[query_tile].add_sites(other)
            else:
                corners = [
                    np.array(list(corner.values()))
                    for corner in row["node_box"].as_py().values()
                ]
                totals = _WeightedLabelSets(row["totals"])
                for query_tile in query_tiles:
                    states[query_tile].add_totals(node, corners, totals)
        for state in states.values():
            yield from state.findings()


def _haversine_metres(sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the haversine distance in metres.

    Subtracting before converting to radians keeps symmetric points exactly equidistant.
    """
    hav_lat, hav_lon = np.sin(np.radians(targets - sources) / 2).T ** 2
    cos_lat_product = np.cos(np.radians(sources[:, 0])) * np.cos(
        np.radians(targets[:, 0])
    )
    return (
        2
        * EARTH_RADIUS_METRES
        * np.arcsin(np.sqrt(hav_lat + cos_lat_product * hav_lon))
    )
