"""Near-duplicate embeddings: lattice cells of random projections propose partners, cosines decide.

A vector is turned and cut to eight dimensions, scaled and decoded to the nearest point of the E8
lattice, the densest regular packing there; two such points name its cell in one table.  Similar
vectors fall into one cell or into neighbouring ones, so each vector is also entered under the
neighbouring cell that it is closest to.  Several tables with their own projections make misses rare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.words import mix
from rivulet.llm.working import join_groups, write_table
from rivulet.session import working_tables

TABLES = 16
BLOCKS = 2  # lattice points that name a cell
SCALE = 1.8  # lattice units for a vector of length one
TILE_ROWS = 2_000  # members of a cell compared at once


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """Twice the nearest E8 point of each row: whole or half coordinates with an even sum."""
    def even(y: np.ndarray) -> np.ndarray:
        point = np.rint(y)
        off = y - point
        worst = np.abs(off).argmax(axis=1)
        odd = np.flatnonzero(point.sum(axis=1) % 2)
        point[odd, worst[odd]] += np.where(off[odd, worst[odd]] >= 0, 1, -1)
        return point
    whole, half = even(x), even(x - 0.5) + 0.5
    nearer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return (2 * np.where(nearer[:, None], half, whole)).astype(np.int64)


def cell_keys(unit: np.ndarray) -> np.ndarray:
    """Cells of unit vectors: for each table the own cell, then the neighbour that is closest."""
    rng, keys = np.random.default_rng(8), []
    odd = rng.integers(1, 1 << 62, 8 * BLOCKS, dtype=np.int64) | 1
    for table in range(TABLES):
        turn = rng.standard_normal((unit.shape[1], 8 * BLOCKS)) * SCALE / np.sqrt(8)
        x = unit @ turn
        own = np.hstack([nearest_e8(x[:, 8 * b:8 * b + 8]) for b in range(BLOCKS)])
        # The next cell lies beyond the wall that the vector is closest to: step away from the own point.
        away = x - own / 2
        block = (away.reshape(len(x), BLOCKS, 8) ** 2).sum(axis=2).argmax(axis=1)
        near = own.copy()
        for b in range(BLOCKS):
            rows = np.flatnonzero(block == b)
            cut = slice(8 * b, 8 * b + 8)
            for push in (1.5, 2.5, 4.0):
                same = rows[(near[rows, cut] == own[rows, cut]).all(axis=1)]
                near[same, cut] = nearest_e8(own[same, cut] / 2 + push * away[same, cut])
        keys += [mix((own * odd).sum(axis=1).astype(np.uint64) + np.uint64(table)),
                 mix((near * odd).sum(axis=1).astype(np.uint64) + np.uint64(table))]
    return np.stack(keys, axis=1).view(np.int64)


def _units(vectors: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places and unit vectors of the rows that have a direction: no null, no endless value, not all zero."""
    places, units = [], []
    for i, v in enumerate(vectors.to_pylist()):
        x = np.array(v, float) if v and None not in v else np.zeros(1)
        if np.isfinite(x).all() and x.any():
            x = x / np.abs(x).max()
            places.append(i)
            units.append(x / np.sqrt(x @ x))
    return np.array(places, np.int64), units


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places, units = _units(batch.column("vector"))
        groups = np.asarray(batch.column("group"))
        for size in {len(u) for u in units}:
            same = np.array([i for i, u in enumerate(units) if len(u) == size])
            unit, rows = np.stack([units[i] for i in same]), places[same]
            keys = mix((cell_keys(unit) ^ groups[rows, None]).view(np.uint64) + np.uint64(size)).view(np.int64)
            take = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(take), batch.column("weight").take(take),
                 pa.array(list(unit), pa.list_(pa.float64())), pa.array(list(keys), pa.list_(pa.int64()))],
                ["vec_id", "weight", "vector", "cells"])


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one tile after another, from batches sorted by tile."""
    held: list[pa.RecordBatch] = []
    before = None
    for batch in batches:
        names = np.stack([np.asarray(batch.column(c)) for c in ("cell", "low", "high")], axis=1)
        cuts = (np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1).tolist()
        for a, b in zip([0, *cuts], [*cuts, len(names)]):
            if b > a:
                if held and tuple(names[a]) != before:
                    yield pa.Table.from_batches(held)
                    held = []
                before = tuple(names[a])
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _first_shared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Lowest cell that both rows are entered in; cells come in pairs, own and neighbour."""
    none = np.iinfo(np.int64).max
    crossed = y.reshape(len(y), -1, 2)[:, :, ::-1].reshape(len(y), -1)
    return np.minimum(np.where(x == y, x, none).min(axis=1), np.where(x == crossed, x, none).min(axis=1))


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Lowest place connected to each of ``n`` places by the links ``i, j``."""
    root = np.arange(n)
    while (root[i] != root[j]).any():
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, root[i], low)
        np.minimum.at(root, root[j], low)
        while (root != root[root]).any():
            root = root[root]
    return root


def _compare(cosine: float):
    """Links of each vector within its tiles, and one link to the vector it is connected to there.

    A pair that shares several cells is counted in the first of them only.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _tiles(batches):
            ids, side, weight = (np.asarray(tile[c]) for c in ("vec_id", "side", "weight"))
            cell, low, high = (tile[c][0].as_py() for c in ("cell", "low", "high"))
            unit = np.asarray(tile["vector"].combine_chunks().flatten()).reshape(len(ids), -1)
            cells = np.asarray(tile["cells"].combine_chunks().flatten()).reshape(len(ids), -1)
            a, b = np.flatnonzero(side == low), np.flatnonzero(side == high)
            near = unit[a] @ unit[b].T >= cosine
            i, j = np.nonzero(np.triu(near, 1) if low == high else near)
            i, j = a[i], b[j]
            first = np.concatenate([_first_shared(cells[i[k:k + 50_000]], cells[j[k:k + 50_000]]) == cell
                                    for k in range(0, len(i), 50_000)] or [np.empty(0, bool)])
            i, j = i[first], j[first]
            if len(i):
                links = np.bincount(i, weight[j], len(ids)) + np.bincount(j, weight[i], len(ids))
                some = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some].astype(np.int64)),
                                                  pa.array(ids[_roots(len(ids), i, j)[some]])], ["vec_id", "links", "linked"])
    return run


def near_vectors(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``; columns ``vec_id, embedding, label``.

    Returns ``vec_id, n_links, component_id, kept`` for every row: how many other vectors it is
    linked with, the smallest id reachable by links, and whether that is its own.  A null label, and a vector that is null, empty,
    zero or holds a null or non-finite value, links with nothing.  Equal vectors are compared once and counted each.
    Cells with many members are compared tile by tile; a tile returns sums, never its pairs.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"),
                             F.xxhash64("label").alias("group"), F.col("label").isNotNull().alias("usable"))
    rows = rows.withColumn("vector_key", F.when(F.col("usable"), F.sha2(F.concat_ws(
        ",", F.transform("vector", lambda v: F.coalesce(v.cast("string"), F.lit("-")))), 256)))
    copies = rows.where("usable AND vector IS NOT NULL").groupBy("group", "vector_key").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("weight"))
    with working_tables(embeddings.sparkSession) as made:
        known = join_groups(rows.where("vector_key IS NOT NULL"), copies, ["group", "vector_key"])
        others = rows.where("vector_key IS NULL").withColumns({"first_id": F.lit(None).cast("long"), "weight": F.lit(None).cast("long")})
        named = write_table(known.select("vec_id", "group", "vector", "first_id", "weight")
                            .union(others.select("vec_id", "group", "vector", "first_id", "weight")), "named")
        heads = named.where("vec_id = first_id").dropDuplicates(["vec_id"]).select("vec_id", "weight", "group", "vector")
        celled = write_table(heads.mapInArrow(_cells, "vec_id long, weight long, vector array<double>, cells array<long>"),
                             "cells")
        entries = celled.select("vec_id", F.explode(F.array_distinct("cells")).alias("cell"))
        shared = (entries.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
                  .select("cell", F.ceil(F.col("n") / TILE_ROWS).cast("long").alias("sides")))
        side = F.pmod(F.xxhash64("vec_id"), F.col("sides"))
        spread = F.transform(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1), lambda other: F.struct(
            F.least("side", other).alias("low"), F.greatest("side", other).alias("high")))
        tiles = (join_groups(entries, shared, "cell").withColumn("side", side)
                 .select("vec_id", "cell", "side", F.explode(spread).alias("tile"))
                 .select("vec_id", "cell", "side", "tile.low", "tile.high").join(celled, "vec_id")
                 .repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high"))
        found = write_table(tiles.mapInArrow(_compare(cosine), "vec_id long, links long, linked long"), "found")
        groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("linked").alias("b")))
        counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
        directed = write_table(celled.select("vec_id", "weight").join(counts, "vec_id", "left")
                               .join(groups, F.col("vec_id") == F.col("node"), "left")
                               .select(F.col("vec_id").alias("first_id"), (F.col("weight") - 1 + F.coalesce("links", F.lit(0)))
                                       .alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")),
                               "directed", outlives=made)
        names = write_table(named.select("vec_id", "first_id"), "names", outlives=made)
    return (names.join(directed, "first_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
