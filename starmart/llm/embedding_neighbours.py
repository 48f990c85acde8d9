"""Near-duplicate embeddings by NN-descent: a neighbour graph refined through neighbours of neighbours.

Every vector keeps two short lists of the nearest vectors found so far: of all, and
of those outside its own group of linked vectors, so that a tight clump that fills
the first list does not hide its neighbours. The lists start from random projections
and improve in rounds: vectors that are neighbours of one vector, in either
direction, are compared with each other, and new projections are drawn. Rounds go on
until one joins no groups and a brute-force search for some vectors, which goes on
until it has met enough links, finds them inside the groups. Each group is finally
compared in whole, block by block, to count its links.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.linking import pairs_between_groups, row_groups
from starmart.operators import broadcast_if_small, connected_components
from starmart.session import staged

COSINE = 0.95
NEIGHBOURS = 8
PROJECTIONS = 6
# Vectors compared with each other at once.
BLOCK = 256
# Vectors that an audit searches for at once, and how many with links it must meet (or all vectors).
AUDITED = 2000
LINKED = 200
# The share of those whose links must all lie in their own group.
RECALL = 0.99
# Searches use single precision; links within this distance of the limit are settled in double precision.
_SLACK = 1e-3
_EDGES = "u bigint, v bigint, cosine float"


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, the unit vector's bytes in double precision (null if it can't be compared) and their digest."""

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, digests = [], []
            for vector in batch.column(1).to_pylist():
                x = np.array([np.nan if v is None else v for v in vector or []], np.float64)
                top = np.abs(x).max() if len(x) else 0.0
                if not (np.isfinite(top) and top > 0):
                    units.append(None)
                    digests.append(None)
                    continue
                x = x / top
                units.append((x / np.sqrt(x @ x) + 0.0).tobytes())
                digests.append(hashlib.blake2b(units[-1], digest_size=16).digest())
            columns = [batch.column(0), pa.array(units, pa.binary()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "unit", "digest"])

    plain = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    return plain.mapInArrow(normalise, "vec_id bigint, unit binary, digest binary")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(x, np.float64) for x in column.to_pylist()])


def _best_neighbours(groups: DataFrame, keep: int) -> DataFrame:
    """Compare the members of each group, from rows (group, id, unit, component).

    Returns the `keep` nearest others of each, and the `keep` nearest of other components.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        u, v, near = [], [], []
        for group in row_groups(batches):
            ids, at = np.unique(group.column(1).to_numpy(), return_index=True)
            if len(ids) > 1:
                x = _matrix(group.column(2).take(pa.array(at))).astype(np.float32)
                cosine = x @ x.T
                np.fill_diagonal(cosine, -2)
                k = min(keep, len(ids) - 1)
                component = group.column(3).to_numpy()[at]
                for same in (None, component[:, None] == component):
                    if same is not None:
                        cosine[same] = -2
                    top = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
                    best = np.take_along_axis(cosine, top, axis=1).reshape(-1)
                    u.append(np.repeat(ids, k)[best > -2])
                    v.append(ids[top].reshape(-1)[best > -2])
                    near.append(best[best > -2])
            if sum(map(len, u)) > 100_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (u, v, near)], names=["u", "v", "cosine"])
                u, v, near = [], [], []
        if u:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (u, v, near)], names=["u", "v", "cosine"])

    return groups.repartition("group").sortWithinPartitions("group").mapInArrow(compare, _EDGES)


def _in_blocks(members: DataFrame) -> DataFrame:
    """Rows (group, id) with groups above the size of a block dealt into several, given as new `group` numbers."""
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > BLOCK)
    large = broadcast_if_small(staged(sizes, "large-groups"))
    parts = F.coalesce(F.ceil(F.col("_n") / (BLOCK // 2)), F.lit(1))
    split = members.join(large, "group", "left")
    return split.select(F.xxhash64("group", F.pmod(F.xxhash64("id", "group"), parts)).alias("group"), "id")


def _nearest(edges: DataFrame, units: DataFrame, keep: int) -> DataFrame:
    """The `keep` nearest neighbours of each vector, and the `keep` nearest outside its own component."""
    edges = edges.distinct()
    for end in ("u", "v"):
        edges = edges.join(units.select(F.col("id").alias(end), F.col("component").alias(f"_{end}")), end)
    edges = edges.select("u", "v", "cosine", (F.col("_u") != F.col("_v")).alias("_outside"))
    order = [F.col("cosine").desc(), F.col("v")]
    edges = edges.withColumn("_n", F.row_number().over(Window.partitionBy("u").orderBy(*order)))
    edges = edges.withColumn("_m", F.row_number().over(Window.partitionBy("u", "_outside").orderBy(*order)))
    return edges.where((F.col("_n") <= keep) | F.col("_outside") & (F.col("_m") <= keep)).select("u", "v", "cosine")


def _projected(units: DataFrame, count: int, keep: int, seed: int) -> DataFrame:
    """Neighbours from random projections: vectors on the same sides of some hyperplanes are compared."""
    bits = max(0, round(math.log2(max(1, count / 64))))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in sorted({len(x) for x in (u.as_py() for u in batch.column(1))}):
                own = [i for i, x in enumerate(batch.column(1)) if len(x.as_py()) == size]
                x = _matrix(batch.column(1).take(pa.array(own)))
                planes = np.random.default_rng(seed).standard_normal((size // 8, PROJECTIONS * bits))
                sides = (x @ planes > 0).reshape(len(own), PROJECTIONS, bits) @ (1 << np.arange(bits, dtype=np.int64))
                group = sides * PROJECTIONS + np.arange(PROJECTIONS)
                ids = np.repeat(batch.column(0).to_numpy()[own], PROJECTIONS)
                sizes = np.full(len(ids), size, np.int32)
                columns = [pa.array(group.reshape(-1).astype(np.int64)), pa.array(ids), pa.array(sizes)]
                yield pa.RecordBatch.from_arrays(columns, names=["side", "id", "size"])

    sides = units.select("id", "unit").mapInArrow(project, "side bigint, id bigint, size int")
    groups = _in_blocks(sides.select(F.xxhash64("side", "size").alias("group"), "id"))
    return _best_neighbours(groups.join(units, "id").select("group", "id", "unit", "component"), keep)


def _refined(lists: DataFrame, units: DataFrame, keep: int) -> DataFrame:
    """Neighbours from comparing the neighbours of each vector, in both directions, with each other."""
    both = lists.select(F.col("u").alias("group"), F.col("v").alias("id"))
    both = both.unionByName(lists.select(F.col("v").alias("group"), F.col("u").alias("id")))
    own = units.select(F.col("id").alias("group"), "id")
    groups = _in_blocks(both.unionByName(own).distinct()).join(units, "id").select("group", "id", "unit", "component")
    return _best_neighbours(groups, keep)


def _searched(units: DataFrame, sample: pa.Table, least: float) -> DataFrame:
    """Compare the vectors in `sample` with all: rows (u, v, held) for each that has links in a part of the table.

    `held` tells whether its own component holds all of them; if not, v is one outside.
    """
    ids, components = (sample.column(c).to_numpy() for c in ("id", "component"))
    rows = sample.column("unit").to_pylist()
    places = {n: np.array([i for i, r in enumerate(rows) if len(r) == n]) for n in {*map(len, rows)}}
    matrices = {n: np.stack([np.frombuffer(rows[i], np.float64) for i in at]) for n, at in places.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x.as_py()) for x in batch.column(1)])
            for size in {*sizes.tolist()} & places.keys():
                for at in np.array_split(np.flatnonzero(sizes == size), 1 + len(sizes) // BLOCK):
                    if len(at):
                        x = _matrix(batch.column(1).take(pa.array(at)))
                        v, group = (batch.column(c).to_numpy()[at] for c in (0, 2))
                        u, own = ids[places[size]], components[places[size]]
                        links = (matrices[size] @ x.T >= least) & (u[:, None] != v)
                        lost = links & (own[:, None] != group)
                        some = links.any(axis=1)
                        columns = [pa.array(c[some]) for c in (u, v[lost.argmax(axis=1)], ~lost.any(axis=1))]
                        yield pa.RecordBatch.from_arrays(columns, names=["u", "v", "held"])

    return units.select("id", "unit", "component").mapInArrow(search, "u bigint, v bigint, held boolean")


def _audit(units: DataFrame, count: int, least: float, seed: int) -> tuple[float, DataFrame | None]:
    """The share of linked vectors whose links all lie in their own component, and the links (a, b) that do not.

    Vectors are drawn until LINKED of them have links, or all are drawn.
    """
    draws = max(1, math.ceil(count / AUDITED))
    linked = whole = 0
    missed = None
    for draw in range(draws):
        drawn = units.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(draws)) == draw)
        sample = drawn.select("id", "component", "unit").toArrow()
        if not sample.num_rows:
            continue
        per_vector = _searched(units, sample, least).groupBy("u").agg(F.min("held").alias("held"), F.min(F.when(~F.col("held"), F.col("v"))).alias("v"))
        per_vector = staged(per_vector, "audited-vectors")
        seen = per_vector.agg(F.count(F.lit(1)), F.count_if("held")).first()
        linked, whole = linked + seen[0], whole + seen[1]
        if seen[1] < seen[0]:
            lost = per_vector.where("not held").select(F.col("u").alias("a"), F.col("v").alias("b"))
            missed = lost if missed is None else missed.unionByName(lost)
        if linked >= LINKED:
            break
    return (whole / linked if linked else 1.0), missed


def _exact_links(pairs: DataFrame, units: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose cosine in double precision is at least `least`."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cosine = np.einsum("ij,ij->i", _matrix(batch.column(2)), _matrix(batch.column(3)))
                yield batch.select([0, 1]).filter(pa.array(cosine >= least))

    one = units.select(F.col("id").alias("a"), F.col("unit").alias("_x"))
    two = units.select(F.col("id").alias("b"), F.col("unit").alias("_y"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "_x", "_y").mapInArrow(settle, "a bigint, b bigint")


def _count_links(groups: DataFrame, units: DataFrame, least: float) -> DataFrame:
    """Vectors linked to each member of each group (itself included, copies counted), from rows (component, id).

    A group's members are dealt into blocks, and each pair of blocks is
    compared by itself; only counts leave a comparison.
    """
    sizes = broadcast_if_small(staged(groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("_blocks")), "group-sizes"))
    block = F.pmod(F.xxhash64("id"), F.col("_blocks"))
    dealt = groups.join(sizes, "component").withColumn("_own", block).join(units, "id")
    others = F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)
    met = dealt.select("component", "id", "unit", "copies", "_own", F.explode(others).alias("_other"))
    pair = F.xxhash64("component", F.least("_own", "_other"), F.greatest("_own", "_other"))
    rows = met.select(pair.alias("group"), "id", "unit", "copies", "_own")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in row_groups(batches):
            ids, copies, side = (group.column(i).to_numpy() for i in (1, 3, 4))
            x = _matrix(group.column(2))
            across = np.ones((len(ids), len(ids)), bool) if (side == side[0]).all() else side[:, None] != side[None, :]
            links = ((x @ x.T >= least) & across) @ copies
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links.astype(np.int64))], names=["id", "links"])

    sorted_rows = rows.repartition("group").sortWithinPartitions("group")
    return sorted_rows.mapInArrow(count, "id bigint, links bigint").groupBy("id").agg(F.sum("links").alias("links"))


def link_embeddings(
    vectors: DataFrame, least: float = COSINE, neighbours: int = NEIGHBOURS, recall: float = RECALL, seed: int = 0
) -> DataFrame:
    """Links between vectors with a cosine of at least `least`: vec_id, n_links, component_id, kept.

    `n_links` counts the other vectors linked to a vector, `component_id` is
    the smallest vec_id reachable over links, and the vector with that id is
    `kept`. Equal vectors, and those that differ only in length, are searched
    once and counted each. A vector that is null, empty or zero, or has a null
    or non-finite component, has no links; vectors of different dimensions are
    not compared. vec_id must be unique; a row without one has no links.
    """
    known = staged(_unit_vectors(vectors), "unit-vectors")
    usable = known.where("unit is not null and vec_id is not null")
    classes = usable.groupBy("digest").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    classes = staged(classes, "equal-vectors")
    units = staged(
        usable.join(classes, (usable["vec_id"] == classes["id"]) & (usable["digest"] == classes["digest"])).select("id", "unit", "copies"),
        "distinct-vectors",
    )
    count = units.count()
    found = vectors.sparkSession.createDataFrame([], "id bigint, component bigint")
    lists, turn, reached = None, 0, 0.0
    while True:
        own = units.join(broadcast_if_small(found), "id", "left").withColumn("component", F.coalesce("component", "id"))
        near = _projected(own, count, neighbours, seed + turn)
        if lists is not None:
            near = near.unionByName(lists).unionByName(_refined(lists, own, neighbours))
        lists = staged(_nearest(near, own, neighbours), "neighbour-lists")
        close = lists.where(F.col("cosine") >= least - _SLACK)
        pairs = close.select(F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b")).distinct()
        new = staged(_exact_links(pairs_between_groups(pairs, found), units, least), "new-links")
        turn += 1
        joins = not new.isEmpty()
        if not joins:
            reached, new = _audit(own, count, least, seed + turn)
        if new is not None:
            grouped = found.select(F.col("component").alias("a"), F.col("id").alias("b"))
            found = staged(connected_components(grouped.unionByName(new)), "groups")
        if not joins and reached >= recall:
            break
    members = found.unionByName(found.select(F.col("component").alias("id"), "component").distinct())
    members = staged(members, "linked-vectors")
    counted = members.join(_count_links(members, units, least), "id")

    own = usable.join(broadcast_if_small(classes.where("copies > 1")), "digest", "left")
    own = own.select("vec_id", F.coalesce("id", "vec_id").alias("id"), F.coalesce("copies", F.lit(1)).alias("copies"))
    joined = own.join(counted, "id", "left")
    linked = joined.select("vec_id", (F.coalesce("links", "copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    rest = known.where("unit is null or vec_id is null").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(rest).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
