"""Near-duplicate embeddings by a dual traversal of cover trees.

Unit vectors with a cosine of at least c lie within a distance of sqrt(2 - 2c).
A cover tree has levels: the centres of a level lie further apart than its radius,
every vector is within the radius of its centre, and radii halve from level to
level. A pair of nodes is dropped when its centres are further apart than the sum
of their covering radii and the wanted distance, which no pair of vectors below them
can then make up for.

1. Equal vectors are compared once, as one vector with a number of copies.
2. The upper levels come from a sample of bounded size. Every vector belongs to the
   nearest centre of one level, its node, and visits those earlier nodes whose
   vectors it may be close to: by the node's covering radius, and by its distance to
   the plane halfway between the two centres.
3. The vectors of a node are packed into blocks, one row each. A Cartesian product
   of these few rows gives each pair of blocks that can hold links to a task, which
   reads both blocks where they are stored. So every vector is written a fixed
   number of times, however many others it has to be compared with.
4. A task builds the levels below for its vectors and descends two trees together.
   Pairs that remain are compared exactly, in double precision.

A task returns how many partners each vector has and a spanning forest of the
links, never the pairs themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatewarden.llm.components import connected_components
from gatewarden.llm.tables import stored
from gatewarden.session import checkpoint_root

BLOCK_ROWS = 4096
SAMPLE_ROWS = 4096
MOST_NODES = 32  # of the upper levels; a vector's visits are the bits of one number
BLOCK_BYTES = 1 << 24
MOST_PARTITIONS = 128  # their square is the number of tasks
TRIAL_ROWS = 64
SLACK = 1e-2  # trees use single precision; exact comparisons decide


class Level:
    """One level of a cover tree: centres, and each vector's centre."""

    def __init__(self, centres: np.ndarray, owner: np.ndarray, reach: np.ndarray):
        self.centres, self.owner, self.reach = centres, owner, reach


def cover(vectors: np.ndarray, within: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Greedy centres so that all vectors are within `radius` of theirs.

    `within` numbers the parent node of each vector; nodes have centres of their
    own. Returns indices of centres and each vector's centre among these.
    """
    least = 1 - radius * radius / 2  # the cosine at that distance
    order = np.argsort(within, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(within[order])) + 1)
    centres = [int(rows[0]) for rows in groups if len(rows) == 1]
    owner = np.full(len(vectors), -1)
    owner[centres] = np.arange(len(centres))
    for rows in groups:
        while len(rows) > 1 or (len(rows) and owner[rows[0]] < 0):
            trial = rows[:TRIAL_ROWS]  # candidates tried at once, as one matrix product
            near = vectors[rows] @ vectors[trial].T >= least
            apart = np.zeros(len(trial), dtype=bool)
            for k in range(len(trial)):
                apart[k] = not (near[k, :k] & apart[:k]).any()
            near = near[:, apart]
            near[np.flatnonzero(apart), np.arange(near.shape[1])] = True  # whatever rounding says
            taken = near.any(axis=1)
            owner[rows[taken]] = len(centres) + near[taken].argmax(axis=1)
            centres.extend(trial[apart].tolist())
            rows = rows[~taken]
    return np.array(centres, dtype=np.int64), owner


def cover_tree(vectors: np.ndarray, smallest: float) -> list[Level]:
    """Levels with radii 2, 1, 1/2 and so on, down to `smallest`."""
    levels = [Level(np.zeros(1, dtype=np.int64), np.zeros(len(vectors), dtype=np.int64), np.full(1, 2.0))]
    radius = 1.0
    while radius >= smallest:
        centres, owner = cover(vectors, levels[-1].owner, radius)
        cosine = np.einsum("ij,ij->i", vectors, vectors[centres[owner]])
        reach = np.zeros(len(centres))
        np.maximum.at(reach, owner, np.sqrt(np.maximum(2 - 2 * cosine, 0)))
        levels.append(Level(centres, owner, reach))
        radius /= 2
    return levels


def close_nodes(left: np.ndarray, right: np.ndarray, a: list[Level], b: list[Level], distance: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of nodes on the lowest level that may hold a pair within `distance`.

    Descends both trees at once and only compares children of nodes that are
    still together. Levels with hardly fewer nodes than the next are passed over.
    """
    allowed, above_a, above_b = np.ones((1, 1), dtype=bool), a[0], b[0]
    for depth in range(1, len(a)):
        level_a, level_b = a[depth], b[depth]
        if depth + 1 < len(a) and 4 * len(level_a.centres) > len(a[-1].centres):
            continue
        parents_a, parents_b = above_a.owner[level_a.centres], above_b.owner[level_b.centres]
        near = np.zeros((len(level_a.centres), len(level_b.centres)), dtype=bool)
        order = np.argsort(parents_a, kind="stable")
        for children in np.split(order, np.flatnonzero(np.diff(parents_a[order])) + 1):
            others = np.flatnonzero(allowed[parents_a[children[0]]][parents_b])
            for first in range(0, len(children) if len(others) else 0, 512):
                rows = children[first : first + 512]
                cosine = left[level_a.centres[rows]] @ right[level_b.centres[others]].T
                # the farthest reach of all others gives a bound for each row, which few pairs pass
                widest = level_a.reach[rows] + level_b.reach[others].max() + (distance + SLACK)
                i, j = np.nonzero(cosine >= (1 - widest * widest / 2).astype(np.float32)[:, None])
                bound = level_a.reach[rows[i]] + level_b.reach[others[j]] + (distance + SLACK)
                kept = 2 - 2 * cosine[i, j] <= bound * bound
                near[rows[i[kept]], others[j[kept]]] = True
        allowed, above_a, above_b = near, level_a, level_b
    return np.nonzero(allowed)


def links_between(left: np.ndarray, right: np.ndarray, a: list[Level], b: list[Level], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Exact pairs (rows of left, rows of right) with a cosine of at least `least`,
    by the cover trees of both."""
    distance = float(np.sqrt(2 - 2 * least))
    nodes_a, nodes_b = close_nodes(left.astype(np.float32), right.astype(np.float32), a, b, distance)
    members_a, members_b = ((np.argsort(t[-1].owner, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(t[-1].owner))])) for t in (a, b))
    if left is right:  # a vector alone in its node meets only itself there
        alone = (nodes_a == nodes_b) & (np.diff(members_a[1])[nodes_a] == 1)
        nodes_a, nodes_b = nodes_a[~alone], nodes_b[~alone]
    found_a, found_b = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for group in np.split(np.arange(len(nodes_a)), np.flatnonzero(np.diff(nodes_a)) + 1) if len(nodes_a) else []:
        node = nodes_a[group[0]]
        rows = members_a[0][members_a[1][node] : members_a[1][node + 1]]
        others = np.concatenate([members_b[0][members_b[1][n] : members_b[1][n + 1]] for n in nodes_b[group]])
        i, j = np.nonzero(left[rows] @ right[others].T >= least)
        found_a.append(rows[i])
        found_b.append(others[j])
    return np.concatenate(found_a), np.concatenate(found_b)


def usable_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors that have a direction, and a digest that only equal ones share.

    They are scaled by a power of two, so that squares neither overflow nor vanish
    and components keep all their digits."""
    for batch in batches:
        vectors = batch.column("vector")
        sizes = vectors.value_lengths().to_numpy()
        begins = np.cumsum(sizes) - sizes
        values = vectors.flatten().to_numpy(zero_copy_only=False)  # null components become undefined ones
        largest = np.maximum.reduceat(np.abs(values), begins) if len(sizes) else np.zeros(0)
        kept = np.isfinite(largest) & (largest > 0)
        values, sizes = values[np.repeat(kept, sizes)], sizes[kept]
        scaled = np.ldexp(values, -np.repeat(np.frexp(largest[kept])[1], sizes)) + values.dtype.type(0)  # no negative zeros
        bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        twins = [hashlib.blake2b(scaled[i:j].tobytes(), digest_size=16).digest() for i, j in zip(bounds[:-1], bounds[1:])]
        lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(scaled))
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id").filter(pa.array(kept)), lists, pa.array(sizes, pa.int32()), pa.array(twins, pa.binary())], names=["vec_id", "vector", "size", "twin"]
        )


def upper_nodes(sample: np.ndarray, wanted: int, distance: float) -> np.ndarray:
    """About `wanted` centres for all vectors, from the first level of the sample's
    cover tree that has as many."""
    levels = cover_tree(sample, distance / 2)
    centres = next((level.centres for level in levels if len(level.centres) >= wanted), levels[-1].centres)
    # children of one parent lie together, so even steps leave out no region
    return sample[centres[np.unique(np.linspace(0, len(centres) - 1, min(wanted, len(centres))).astype(int))]].astype(np.float64)


def by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, rows, unit vectors) for up to 1,024 vectors of one length at a time."""
    sizes = batch.column("size").to_numpy()
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        for first in range(0, len(rows), 1024):
            some = rows[first : first + 1024]
            vectors = batch.column("vector").take(pa.array(some)).flatten().to_numpy().reshape(-1, size).astype(np.float64)
            yield size, some, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def measure_nodes(centres):
    """Per batch, length and node: the distance from its centre to its farthest vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reach = {}
            for size, _, vectors in by_size(batch):
                if size in centres.value:
                    cosine = vectors @ centres.value[size].T
                    # of centres equally near, rounding may choose another one later
                    own = cosine >= cosine.max(axis=1, keepdims=True) - 1e-9
                    found = np.where(own, np.sqrt(np.maximum(2 - 2 * cosine, 0)), -1.0).max(axis=0)
                    reach[size] = np.maximum(reach.get(size, -1.0), found)
            for size, found in reach.items():
                nodes = np.flatnonzero(found >= 0)
                yield pa.RecordBatch.from_pydict({"size": pa.array([size] * len(nodes), pa.int32()), "node": pa.array(nodes, pa.int32()), "reach": found[nodes]})

    return run


def place_vectors(centres, reach, distance: float):
    """Add each vector's node, and the earlier nodes that may hold vectors within `distance`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home, visits = np.zeros(batch.num_rows, dtype=np.int32), [[]] * batch.num_rows
            for size, rows, vectors in by_size(batch):
                if size not in centres.value:
                    continue  # all vectors of this length are one node
                nodes = centres.value[size]
                cosine = vectors @ nodes.T
                own = cosine.argmax(axis=1)
                apart = np.sqrt(np.maximum(2 - 2 * (nodes @ nodes.T), 0))[own]
                best = cosine[np.arange(len(rows)), own][:, None]
                near = np.sqrt(np.maximum(2 - 2 * cosine, 0)) <= reach.value[size] + distance + SLACK
                near &= best - cosine <= (distance + SLACK) * apart + 1e-6
                near &= np.arange(len(nodes)) < own[:, None]
                home[rows] = own
                for row, some in zip(rows.tolist(), near):
                    visits[row] = np.flatnonzero(some).tolist()
            columns = [*batch.columns, pa.array(home), pa.array(visits, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "home", "visits"])

    return run


def in_nodes(usable: DataFrame, classes: DataFrame, least: float, block_rows: int) -> DataFrame:
    """Place different vectors in the nodes of the upper levels; see the module's text."""
    distance, context = float(np.sqrt(2 - 2 * least)), usable.sparkSession.sparkContext
    total = usable.count()
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("size", F.col("vector").cast("array<float>")).toArrow() if total > block_rows else None
    centres = {}
    for batch in sample.combine_chunks().to_batches() if sample else []:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes).tolist():
            rows = batch.filter(pa.array(sizes == size)).column("vector").flatten().to_numpy().reshape(-1, size)
            wanted = min(-(-len(rows) * total // (len(sizes) * block_rows)), MOST_NODES)
            centres[size] = upper_nodes(rows / np.linalg.norm(rows, axis=1, keepdims=True), wanted, distance)
    nodes = context.broadcast(centres)
    reach = {size: np.full(len(found), -np.inf) for size, found in centres.items()}
    if centres:
        measured = usable.select("size", "vector").mapInArrow(measure_nodes(nodes), "size int, node int, reach double")
        for size, node, far in measured.groupBy("size", "node").agg(F.max("reach")).collect():
            reach[size][node] = far
    schema = T.StructType([*classes.schema.fields, T.StructField("home", T.IntegerType()), T.StructField("visits", T.ArrayType(T.IntegerType()))])
    return classes.mapInArrow(place_vectors(nodes, context.broadcast(reach), distance), schema)


def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block, with its columns as bytes. `seen` has the bits of all
    nodes that some vector of the block visits."""
    arrived = list(batches)
    if not arrived:
        return
    table = pa.Table.from_batches(arrived).combine_chunks()
    blocks = table.column("block").to_numpy()
    for block in np.unique(blocks).tolist():
        rows = table.filter(pa.array(blocks == block)).combine_chunks()
        lists = rows.column("visits").combine_chunks()
        visits = np.zeros(len(rows), dtype=np.int64)
        np.bitwise_or.at(visits, np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy()), np.int64(1) << lists.flatten().to_numpy().astype(np.int64))
        packed = {
            "size": pa.array([rows.column("size")[0].as_py()], pa.int32()),
            "node": pa.array([rows.column("home")[0].as_py()], pa.int32()),
            "block": pa.array([block], pa.int32()),
            "seen": pa.array([int(np.bitwise_or.reduce(visits))], pa.int64()),
            "keys": pa.array([rows.column("vec_id").to_numpy().tobytes()], pa.binary()),
            "copies": pa.array([rows.column("copies").to_numpy().tobytes()], pa.binary()),
            "visits": pa.array([visits.tobytes()], pa.binary()),
            "vectors": pa.array([rows.column("vector").combine_chunks().flatten().to_numpy().tobytes()], pa.binary()),
        }
        yield pa.RecordBatch.from_pydict(packed)


def in_blocks(placed: DataFrame, block_rows: int) -> DataFrame:
    """Pack placed vectors into blocks of one node each, in a partition of their own
    unless there are very many."""
    spark = placed.sparkSession
    checkpoint_root(spark)
    nodes = placed.groupBy("size", "home").agg(F.count("*").alias("n")).collect()
    total, layout, blocks = sum(n for _, _, n in nodes), [], 0
    for size, home, n in nodes:
        parts = -(-n // max(block_rows, min(total // MOST_NODES, BLOCK_BYTES // (4 * size))))
        layout.append((size, home, blocks, parts))
        blocks += parts
    layout = spark.createDataFrame(layout, "size int, home int, first int, parts int")
    block = (F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts")).cast("int").alias("block")
    rows = placed.join(F.broadcast(layout), ["size", "home"]).select("vec_id", "vector", "size", "copies", "home", "visits", block)
    partitions = max(min(blocks, MOST_PARTITIONS), 1)
    rows = rows.repartitionById(partitions, F.pmod("block", F.lit(partitions)))
    schema = "size int, node int, block int, seen long, keys binary, copies binary, visits binary, vectors binary"
    return rows.mapInArrow(pack_blocks, schema).checkpoint()


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after adding links (a, b). Each label is the first member of its component."""
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low < high
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label = label[label]
    return label


def compare_blocks(least: float, kind: str, block_rows: int):
    """Links between two blocks: rows (a, b, n) with b null for a's number of
    partners, copies counting, and with n 0 for an edge of the spanning forest."""

    def unpack(pair: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, copies, visits = (np.frombuffer(pair[f"{name}_{side}"], dtype=np.int64) for name in ("keys", "copies", "visits"))
        vectors = np.frombuffer(pair[f"vectors_{side}"], dtype=kind).reshape(len(keys), -1)
        if side == "a" and pair["node_a"] != pair["node_b"]:
            near = (visits >> pair["node_b"]) & 1 == 1
            keys, copies, vectors = keys[near], copies[near], vectors[near]
        return keys, copies, vectors

    def trees(vectors: np.ndarray) -> list[tuple[int, np.ndarray, list[Level]]]:
        """(first row, unit vectors, cover tree) for `block_rows` vectors at a time."""
        smallest, found = float(np.sqrt(2 - 2 * least)) / 2, []
        for first in range(0, len(vectors), block_rows):
            unit = vectors[first : first + block_rows].astype(np.float64)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            found.append((first, unit, cover_tree(unit.astype(np.float32), smallest)))
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pair = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                alone = pair["block_a"] == pair["block_b"]
                keys, copies, vectors = unpack(pair, "a")
                left = right = trees(vectors)
                if not alone:
                    more = unpack(pair, "b")
                    right = [(first + len(keys), unit, tree) for first, unit, tree in trees(more[2])]
                    keys, copies = np.concatenate([keys, more[0]]), np.concatenate([copies, more[1]])
                partners, label = np.zeros(len(keys)), np.arange(len(keys))
                for first_a, unit_a, tree_a in left:
                    for first_b, unit_b, tree_b in right:
                        if first_a > first_b:
                            continue
                        a, b = links_between(unit_a, unit_b, tree_a, tree_b, least)
                        a, b = a + first_a, b + first_b
                        a, b = a[a != b], b[a != b]
                        if not len(a):
                            continue
                        partners += np.bincount(a, copies[b], len(keys))
                        if first_a != first_b:  # else every pair is found from both sides
                            partners += np.bincount(b, copies[a], len(keys))
                        label = join_labels(label, a, b)
                linked, joined = np.flatnonzero(partners), np.flatnonzero(label != np.arange(len(keys)))
                yield pa.RecordBatch.from_pydict(
                    {
                        "a": np.concatenate([keys[linked], keys[joined]]),
                        "b": pa.array([None] * len(linked) + keys[label[joined]].tolist(), pa.int64()),
                        "n": np.concatenate([partners[linked].astype(np.int64), np.zeros(len(joined), dtype=np.int64)]),
                    }
                )

    return run


def block_pairs(blocks: DataFrame) -> DataFrame:
    """Each two blocks that may hold links, once. The hint keeps Spark from sending
    blocks to other partitions."""
    left, right = (blocks.select(*(F.col(name).alias(f"{name}_{side}") for name in blocks.columns)) for side in "ab")
    within = (F.col("node_a") == F.col("node_b")) & (F.col("block_a") <= F.col("block_b"))
    visiting = (F.col("node_a") > F.col("node_b")) & (F.getbit("seen_a", "node_b") == 1)
    return left.hint("shuffle_replicate_nl").join(right, (F.col("size_a") == F.col("size_b")) & (within | visiting))


def near_duplicates(embeddings: DataFrame, least: float = 0.95, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Link all vectors whose cosine is at least `least`.

    Takes vec_id and embedding; other columns are ignored. Returns one row for
    each input row: vec_id, n_links (other vectors linked directly),
    component_id (the smallest vec_id reachable by links, itself included) and
    kept, true for one vector of each component. Null, empty and zero vectors
    and those with null, infinite or undefined components link to nothing, as
    do vectors of different lengths and rows without vec_id. Of rows that share
    a vec_id, one is compared. `block_rows` is how many vectors are compared at once
    with as many others; it changes no result.
    """
    given = embeddings.schema["embedding"].dataType
    kind = "float" if isinstance(given, T.ArrayType) and isinstance(given.elementType, T.FloatType) else "double"
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(f"array<{kind}>").alias("vector"))
    usable = stored(rows.where("vec_id is not null and size(vector) > 0").mapInArrow(usable_vectors, f"vec_id long, vector array<{kind}>, size int, twin binary"))
    if not usable.groupBy("vec_id").count().where("count > 1").isEmpty():
        usable = stored(usable.dropDuplicates(["vec_id"]))
    repeated = usable.groupBy("twin", "size").agg(F.min("vec_id").alias("class"), F.count("*").alias("copies")).where("copies > 1")
    copies = stored(usable.select("vec_id", "twin", "size").join(repeated, ["twin", "size"]).select("vec_id", "class", "copies"))
    classes = usable.join(copies, "vec_id", "left").where("class is null or class = vec_id").select("vec_id", "vector", "size", F.coalesce("copies", F.lit(1)).cast("long").alias("copies"))
    blocks = in_blocks(in_nodes(usable, classes, least, block_rows), block_rows)
    found = stored(block_pairs(blocks).mapInArrow(compare_blocks(least, {"float": "f4", "double": "f8"}[kind], block_rows), "a long, b long, n long"))

    partners = found.where("b is null").groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("partners"))
    components = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "class")
    joined = rows.select("vec_id").join(copies, "vec_id", "left").withColumn("class", F.coalesce("class", "vec_id"))
    joined = joined.join(partners, "class", "left").join(components, "class", "left")
    links = F.coalesce("partners", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    labelled = joined.select("vec_id", links.cast("long").alias("n_links"), F.coalesce("component", "class").alias("component_id"))
    return labelled.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
