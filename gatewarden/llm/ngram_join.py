"""Documents whose sets of word shingles are nearly equal.

Exact Jaccard join by prefix filtering with adaptive multi-match prefixes. Let a
document have n shingles and let at most m of them be missing from a document
that it links to. In one global order, rarest shingles first, two linked
documents share at least k of their first m + k shingles, for every k. Each
document picks the k that makes its estimated cost least: longer prefixes read
more postings, but pairs need k matches before they are compared.

Steps, each a Spark job over all documents:

1. Documents with the same set form one class and are handled once.
2. Shingles found in one class only can't be shared. A class with more than m
   of them links to nothing. Counting those in a fixed part of the hash space
   settles most classes cheaply, and never wrongly. Twice, since shingles shared
   with settled classes only count as unshared from then on.
3. The rest are matched by their adaptive prefixes. The global order begins with
   that part of the hash space, so that large documents need no other shingles.
   Shingles in more than `longest_posting` classes are not expanded into pairs;
   the classes whose base prefix reaches such shingles meet through them.
4. Matched classes form groups. One of more than `BLOCK_ROWS` classes is first
   matched again by whole sets instead of samples, which leaves true near copies.
   A group that is still as large meets a few representatives, block by block, which
   joins most near copies at a cost in proportion to their number. Jaccard distance is a metric, so the
   distances to the representatives also tell which classes can still link: they
   share a cell. Cells that are joined throughout are done.
5. In the other cells, and in small groups, all that lies outside a cell's largest
   cluster is compared exactly with the whole cell, one task for each pair of
   blocks. A task returns a spanning forest of its links instead of all pairs.
6. Connected components of the links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewarden.llm.components import connected_components
from gatewarden.llm.keys import possible_matches
from gatewarden.llm.tables import stored
from gatewarden.llm.words import hash_words, list_column, shingle_sets, text_blocks

BLOCK_ROWS = 256
BLOCK_SHINGLES = 1 << 21
REPRESENTATIVES = 64
CELL_RADIUS = 0.5
COLUMNS_AT_ONCE = 1 << 14
PARTS = 1024  # the hash space is cut into so many parts by a shingle's lowest bits
SLOT_BITS = 10  # and, to find shared shingles, by so many of its highest bits


def class_key(shingles: np.ndarray) -> int:
    """A signed 64-bit fingerprint of a set of shingles."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def fingerprint(width: int, percent: int, most: int, parts: int):
    """Per document: its number of shingles, its class and a sample of its shingles.

    The sample is all shingles in the first `parts` parts of the hash space. If
    these are too few for the longest prefix, it is the whole set.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = shingle_sets(hash_words(block.column("text")), width)
            samples = []
            for found in sets:
                sample = found[(found & np.uint64(PARTS - 1)) < parts]
                samples.append(sample if len(sample) >= len(found) * (100 - percent) // 100 + most else found)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([class_key(s) for s in sets], pa.int64()), list_column(samples, pa.int64())],
                names=["doc_id", "size", "class", "sample"],
            )

    return run


def choose_matches(frequencies: np.ndarray, missing: int, most: int, longest: int, weight: float) -> int:
    """How many matches to ask for: the k with the least estimated cost.

    `frequencies` are those of a document's shingles in the global order. A
    prefix of missing + k shingles reads the postings of those that are shared.
    At most a k-th of the rows read can be documents with k matches; each of
    them costs `weight` rows to compare.
    """
    long = np.flatnonzero(frequencies > longest)
    top = min(most, (int(long[0]) if len(long) else len(frequencies)) - missing)
    if top <= 1:
        return 1
    matches = np.arange(1, top + 1)
    read = np.cumsum(np.where(frequencies > 1, frequencies, 0))[matches + missing - 1]
    return int(np.argmin(read + weight * read / matches)) + 1


def prefixes(percent: int, most: int, longest: int, weight: float, parts: int):
    """Per class: a row for each shared shingle of its adaptive prefix, with the
    least k whose prefix holds it as its level."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"class": [], "size": [], "matches": [], "shingle": [], "level": [], "common": []}
            columns = (batch.column(name).to_pylist() for name in ("class", "size", "first", "rest"))
            for key, size, first, rest, shared in zip(*columns, batch.column("shared")):
                late, frequency, shingle = (shared.values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                missing, early = size * (100 - percent) // 100, int((late == 0).sum())
                if first - early > missing:
                    continue
                # shingles of one class only come first in their part of the order
                lone = [np.ones(first - early, np.int64), np.ones(rest - (len(late) - early), np.int64)]
                frequencies = np.concatenate([lone[0], frequency[:early], lone[1], frequency[early:]])
                shingles = np.concatenate([lone[0], shingle[:early], lone[1], shingle[early:]])
                k = choose_matches(frequencies, missing, most, longest, weight)
                taken = np.flatnonzero(frequencies[: missing + k] > 1)
                out["class"].append(np.full(len(taken), key))
                out["size"].append(np.full(len(taken), size))
                out["matches"].append(np.full(len(taken), k))
                out["shingle"].append(shingles[taken])
                out["level"].append(np.maximum(taken + 1 - missing, 1))
                out["common"].append(frequencies[taken] > longest)
            if out["class"]:
                yield pa.RecordBatch.from_pydict({name: np.concatenate(parts) for name, parts in out.items()})

    return run


class Overlaps(NamedTuple):
    """Classes of one task, their numbers of shingles, and how many each two of them share."""

    keys: np.ndarray
    sizes: np.ndarray
    common: np.ndarray

    def forest(self, percent: int) -> np.ndarray:
        """For each class the place of the first class it can reach by links."""
        linked = 100 * self.common >= percent * (self.sizes[:, None] + self.sizes[None, :] - self.common)
        np.fill_diagonal(linked, True)
        label, before = np.arange(len(self.keys)), None
        while before is None or (label != before).any():
            before = label
            label = np.where(linked, label[None, :], len(self.keys)).min(axis=1)
            label = label[label]
        return label

    def distances(self) -> np.ndarray:
        """Jaccard distances of all classes."""
        far = 1 - self.common / (self.sizes[:, None] + self.sizes[None, :] - self.common)
        np.fill_diagonal(far, 0)
        return far


def overlaps(table: pa.Table, width: int) -> Overlaps:
    """Count the shingles that the texts of a table (class, text) share."""
    sets = {}
    for block in text_blocks(table.to_batches()):
        for key, found in zip(block.column("class").to_pylist(), shingle_sets(hash_words(block.column("text")), width)):
            if class_key(found) == key:  # else another row has the same doc_id
                sets[key] = found
    keys, sizes = np.array(list(sets), dtype=np.int64), np.array([len(s) for s in sets.values()], dtype=np.int64)
    common = np.zeros((len(keys), len(keys)), dtype=np.float64)
    if len(keys) < 2:
        return Overlaps(keys, sizes, common)
    owner = np.repeat(np.arange(len(keys)), sizes)
    _, column, count = np.unique(np.concatenate(list(sets.values())), return_inverse=True, return_counts=True)
    wanted = count[column] > 1
    owner, column = owner[wanted], (np.cumsum(count > 1) - 1)[column[wanted]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [first, first + COLUMNS_AT_ONCE])
        holds = np.zeros((len(keys), COLUMNS_AT_ONCE if len(keys) > 16 else column[b - 1] - first + 1), dtype=np.float32)
        holds[owner[a:b], column[a:b] - first] = 1
        common += holds @ holds.T
    return Overlaps(keys, sizes, common)


def compare_block(width: int, percent: int):
    """Exact links among the classes of one pair of blocks, as a spanning forest."""

    def run(table: pa.Table) -> pa.Table:
        found = overlaps(table, width)
        label = found.forest(percent)
        joined = label != np.arange(len(label))
        return pa.table({"a": found.keys[joined], "b": found.keys[label[joined]]})

    return run


def meet_representatives(width: int, percent: int):
    """Links of one block and its group's representatives, and the cells of each class.

    Representatives have a `turn` from 1 on. Those more than CELL_RADIUS from all
    earlier ones are centres. A class belongs to its nearest centre's cell, or to
    cell 0 if that centre is farther than the radius; by the triangle inequality it
    visits each cell that can hold a class it links to.
    """
    reach = 1 - percent / 100 + 1e-9

    def run(table: pa.Table) -> pa.Table:
        found = overlaps(table, width)
        far, turns = found.distances(), dict(zip(table["class"].to_pylist(), table["turn"].to_pylist()))
        turn = np.array([turns[key] for key in found.keys.tolist()], dtype=np.int64)
        centres: list[int] = []
        for place in np.argsort(turn, kind="stable")[(turn == 0).sum() :].tolist():
            if (far[place, centres] > CELL_RADIUS).all():
                centres.append(place)
        near = far[:, centres].min(axis=1, initial=1)
        visits = far[:, centres] <= np.minimum(near + 2 * reach, CELL_RADIUS + reach)[:, None]
        outside = near >= CELL_RADIUS - reach
        cells = [np.concatenate([turn[centres][row], np.zeros(int(out), np.int64)]) for row, out in zip(visits, outside)]
        return pa.table({"a": found.keys, "b": found.keys[found.forest(percent)], "parts": list_column(cells, pa.int64())})

    return run


def scatter_shingles(parts: int):
    """Per part of the hash space: the shingles sampled there, and the class of each.

    Of classes that share a shingle within a batch, two are enough to show others
    that it is shared; the rest are only listed as having `met` a shared one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.array(np.unique(batch.column("class").to_numpy(), return_index=True)[1]))
            samples = batch.column("sample")
            shingles = samples.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            owners = np.repeat(batch.column("class").to_numpy(), samples.value_lengths().to_numpy())
            wanted = (shingles & np.uint64(PARTS - 1)) < parts
            shingles, owners = shingles[wanted], owners[wanted]
            order = np.argsort(shingles)
            shingles, owners = shingles[order], owners[order]
            differs = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
            ends = differs[:-1] | differs[1:] if len(shingles) else np.zeros(0, dtype=bool)
            met, shingles, owners = np.sort(owners[~ends]), shingles[ends], owners[ends]
            slots, first = np.unique((shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int32), return_index=True)
            # 32 more bits tell shingles apart; if they are equal by chance, both only count as shared
            short = (shingles >> np.uint64(32 - SLOT_BITS)).astype(np.uint32).view(np.int32)
            told = [met[:0]] * len(slots)
            if len(met):
                told[int(met[0]) % len(slots)] = met  # any slot will do
            lists = [np.split(column, first[1:]) if len(slots) else [] for column in (short, owners)]
            columns = [pa.array(slots), list_column(lists[0], pa.int32()), list_column(lists[1], pa.int64()), list_column(told, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["slot", "shingles", "classes", "met"])

    return run


def count_shared(table: pa.Table) -> pa.Table:
    """For each class the number of its shingles in one part of the hash space that others have too."""
    shingles, owners, met = (pc.list_flatten(table[name]).to_numpy() for name in ("shingles", "classes", "met"))
    order = np.lexsort((owners, shingles))
    shingles, owners = shingles[order], owners[order]
    once = np.ones(len(order), dtype=bool)  # copies of a class count once
    once[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    shingles, owners = shingles[once], owners[once]
    same = shingles[1:] == shingles[:-1]
    shared = np.zeros(len(shingles), dtype=bool)
    shared[1:] |= same
    shared[:-1] |= same
    classes, count = np.unique(np.concatenate([owners[shared], met]), return_counts=True)
    return pa.table({"class": pa.array(classes, pa.int64()), "shared": pa.array(count, pa.int64())})


def drop_lone(samples: DataFrame, percent: int, parts: int) -> DataFrame:
    """Leave out classes with too many shingles that no other class has.

    Counts only shingles that every class samples. Lone shingles are the many, so
    classes hear of their shared ones only; the others are lone. A class whose copies
    are far apart may be told of a shared shingle more than once, which can only keep it.
    """
    slots = samples.select("class", "sample").mapInArrow(scatter_shingles(parts), "slot int, shingles array<int>, classes array<long>, met array<long>")
    shared = slots.groupBy("slot").applyInArrow(count_shared, "class long, shared long").groupBy("class").agg(F.sum("shared").alias("shared"))
    sampled = F.size(F.filter("sample", lambda s: s.bitwiseAND(F.lit(PARTS - 1)) < parts)).alias("sampled")
    sizes = samples.select("class", "size", sampled).distinct()
    # few classes are left, so most samples need not go to another partition
    left = stored(sizes.join(shared, "class", "left").where(f"sampled - coalesce(shared, 0) <= size * {100 - percent} div 100").select("class"))
    return possible_matches(samples, left, "class").join(left, "class", "left_semi")


def candidate_links(samples: DataFrame, percent: int, most: int, longest: int, weight: float, parts: int) -> DataFrame:
    """Pairs (a, b) of classes that connect every class with all that it may link to."""
    tokens = samples.select("class", F.explode("sample").alias("shingle"))
    often = tokens.groupBy("shingle").agg(F.count("*").alias("frequency")).where("frequency > 1")
    late = F.when(F.expr(f"shingle & {PARTS - 1} < {parts}"), 0).otherwise(1).alias("late")
    shared = tokens.join(often, "shingle").groupBy("class").agg(F.sort_array(F.collect_list(F.struct(late, "frequency", "shingle"))).alias("shared"))
    first = F.size(F.filter("sample", lambda s: s.bitwiseAND(F.lit(PARTS - 1)) < parts)).alias("first")
    counted = samples.select("class", "size", first, (F.size("sample") - first).alias("rest"))
    schema = "class long, size long, matches long, shingle long, level long, common boolean"
    postings = stored(counted.join(shared, "class").mapInArrow(prefixes(percent, most, longest, weight, parts), schema))

    left, right = (postings.where("not common").select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("class", "size", "matches", "level"))) for side in "ab")
    needed = F.least("matches_a", "matches_b")
    close = (F.col("class_a") < F.col("class_b")) & (100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")) & (F.greatest("level_a", "level_b") <= needed)
    pairs = left.join(right, "shingle").where(close).groupBy(F.col("class_a").alias("a"), F.col("class_b").alias("b"))
    matched = pairs.agg(F.count("*").alias("n"), F.min(needed).alias("needed")).where("n >= needed").select("a", "b")

    common = postings.where("common")
    hubs = common.groupBy("shingle").agg(F.min("class").alias("b"))
    return matched.union(common.join(hubs, "shingle").select(F.col("class").alias("a"), "b"))


def block_count(chosen: Column) -> Column:
    """How many blocks the chosen rows of a group need."""
    rows, shingles = F.count_if(chosen) / BLOCK_ROWS, F.sum(F.when(chosen, F.col("size")).otherwise(0)) / BLOCK_SHINGLES
    return F.ceil(F.greatest(rows, shingles)).cast("int")


def large_groups(groups: DataFrame) -> DataFrame:
    """The components of groups that need several blocks."""
    return stored(groups.groupBy("component").agg(block_count(F.lit(True)).alias("blocks")).where("blocks > 1").select("component"))


def with_texts(documents: DataFrame, placed: DataFrame) -> DataFrame:
    """Add the texts of the classes' documents to rows that name them by doc_id."""
    return documents.join(placed.select("doc_id"), "doc_id", "left_semi").join(placed, "doc_id")


def match_again(documents: DataFrame, groups: DataFrame, width: int, percent: int, most: int, longest: int, weight: float) -> DataFrame:
    """Split large groups by matching their classes again, now by all their shingles.

    Most classes came there by a sample of their shingles. Within the group, many
    have too many shingles that no other class has, or share too few rare ones.
    """
    large = large_groups(groups)
    if large.isEmpty():
        return groups
    members = stored(groups.join(large, "component", "left_semi").select("class", "doc_id", "size"))
    texts = documents.join(members.select("doc_id"), "doc_id", "left_semi")
    schema = "doc_id long, size long, class long, sample array<long>"
    # a row with the same doc_id may hold another text
    whole = texts.mapInArrow(fingerprint(width, percent, most, PARTS), schema).join(members.select("class"), "class", "left_semi")
    whole = stored(whole.select("class", "size", "sample").dropDuplicates(["class"]))
    for _ in range(2):
        whole = stored(drop_lone(whole, percent, PARTS))
    links = candidate_links(whole, percent, most, longest, weight, PARTS)
    again = connected_components(links).withColumnRenamed("node", "class").join(members, "class")
    return stored(groups.join(large, "component", "left_anti").unionByName(again))


def settle_copies(documents: DataFrame, groups: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Compare large groups with their representatives.

    Returns the links (a, b) found, and the cells that may hold others: rows like
    those of `groups` with the cell as `part`, and whether the class is in the cell's
    largest cluster as `settled`.
    """
    turn = F.row_number().over(Window.partitionBy("component").orderBy(F.xxhash64("class"), "class"))
    chosen = stored(groups.withColumn("turn", turn).where(F.col("turn") <= REPRESENTATIVES).select("class", "turn"))
    blocks = groups.groupBy("component").agg(block_count(F.lit(True)).alias("blocks"))
    placed = groups.join(blocks, "component").join(chosen, "class", "left")
    own = F.array(F.pmod(F.xxhash64("class", F.lit(1)), "blocks").cast("int"))
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = stored(placed.select("class", "doc_id", "component", F.coalesce("turn", F.lit(0)).alias("turn"), F.when(F.col("turn").isNull(), own).otherwise(everywhere).alias("blocks")))
    tasks = with_texts(documents, placed).select("class", "text", "turn", "component", F.explode("blocks").alias("block"))
    met = stored(tasks.groupBy("component", "block").applyInArrow(meet_representatives(width, percent), "a long, b long, parts array<long>"))

    links = met.select("a", "b").where("a <> b")
    clusters = connected_components(links).select(F.col("node").alias("class"), F.col("component").alias("cluster"))
    # a representative has the same cells in every block
    cells = met.select(F.col("a").alias("class"), F.explode("parts").alias("part")).distinct()
    members = stored(groups.join(cells, "class").join(clusters, "class", "left").withColumn("cluster", F.coalesce("cluster", "class")))
    sizes = members.groupBy("component", "part", "cluster").agg(F.count("*").alias("n"))
    open_cells = sizes.groupBy("component", "part").agg(F.max_by("cluster", F.struct("n", "cluster")).alias("largest"), F.count("*").alias("clusters")).where("clusters > 1")
    settled = F.col("cluster") == F.col("largest")
    return links, members.join(open_cells, ["component", "part"]).select(*groups.columns, "part", settled.alias("settled"))


def exact_links(documents: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that connect all linked classes of each group (class, doc_id, size, component)."""
    large = large_groups(groups)
    cells = groups.join(large, "component", "left_anti").select(*groups.columns, F.lit(0).cast("long").alias("part"), F.lit(False).alias("settled"))
    found = None
    if not large.isEmpty():
        found, unsettled = settle_copies(documents, stored(groups.join(large, "component", "left_semi").select(*groups.columns)), width, percent)
        cells = cells.union(unsettled)
    cells = stored(cells)

    settled = F.col("settled")
    blocks = cells.groupBy("component", "part").agg(block_count(~settled).alias("rest"), block_count(settled).alias("main"))
    own = F.when(settled, F.col("rest") + F.pmod(F.xxhash64("class"), "main")).otherwise(F.pmod(F.xxhash64("class"), "rest")).cast("int")
    last = F.when(settled, F.col("rest")).otherwise(F.col("rest") + F.col("main")) - 1
    placed = cells.join(blocks, ["component", "part"]).select("class", "doc_id", "component", "part", own.alias("own"), last.alias("last"))
    spread = with_texts(documents, stored(placed)).withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
    tasks = spread.select("class", "text", "component", "part", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    links = tasks.groupBy("component", "part", "i", "j").applyInArrow(compare_block(width, percent), "a long, b long")
    return links.union(found) if found else links


def near_duplicates(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    most_matches: int = 16,
    longest_posting: int = 64,
    comparison_weight: float = 4.0,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least `percent` / 100.

    Takes doc_id and text; other columns are ignored. Returns one row for each
    input row: doc_id, n_shingles (distinct runs of `width` lower-cased words)
    and component_id, the smallest doc_id reachable by links, itself included.
    A text with fewer words has one shingle, its whole sequence. Null, empty and
    blank texts have none and link to nothing. A row without doc_id gets a null
    component_id and links to nothing. Repeated rows are returned as often as given.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = min(PARTS, PARTS * 18 * (100 - percent) // 1000 + 1)
    schema = "doc_id long, size long, class long, sample array<long>"
    marked = stored(documents.mapInArrow(fingerprint(width, percent, most_matches, parts), schema))

    known = marked.where("size > 0 and doc_id is not null")
    classes = stored(known.groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.max("size").alias("size")))
    # the first pass sees all copies of a class, which share their fingerprint
    unsettled = drop_lone(known.select("class", "size", "sample"), percent, parts)
    samples = stored(unsettled.dropDuplicates(["class"]))
    samples = stored(drop_lone(samples, percent, parts))
    candidates = candidate_links(samples, percent, most_matches, longest_posting, comparison_weight, parts)
    groups = stored(connected_components(candidates).withColumnRenamed("node", "class").join(classes, "class"))
    texts = stored(possible_matches(documents, groups, "doc_id"))  # all later steps read these few texts only
    groups = match_again(texts, groups, width, percent, most_matches, longest_posting, comparison_weight)
    joined = connected_components(exact_links(texts, groups, width, percent)).withColumnRenamed("node", "class")

    members = classes.join(joined, "class", "left").select("class", "doc_id", F.coalesce("component", "class").alias("component"))
    firsts = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = members.join(firsts, "component").select("class", "component_id")
    own = F.when(F.col("doc_id").isNotNull() & (F.col("size") > 0), F.col("component_id")).otherwise(F.col("doc_id"))
    return marked.select("doc_id", "size", "class").join(labels, "class", "left").select("doc_id", F.col("size").alias("n_shingles"), own.alias("component_id"))
