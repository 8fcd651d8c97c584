"""Link vectors of one label whose cosine similarity reaches a threshold.

1. Equal vectors form a class, and one of them stands for it.
2. Unit vectors are rotated at random, which spreads their differences evenly
   over the dimensions, and split into blocks. If two vectors are within the squared
   distance that the threshold allows, they are within the block's share of it in
   at least one block.
3. Each block is a range join: space is cut into cells, a vector is at home in one
   and visits all others that its range touches. Cells are cut in as many
   dimensions as the label's size calls for.
4. Visitors near a home vector in the block are verified with whole vectors. A
   pair counts in the first block that brings it together. Full cells are compared
   in parts, which return counts and a spanning forest of the links, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdwise.llm.near_duplicates import connected

SIMILARITY = 0.98
BLOCKS = 4
CELL_ROWS = 2000
# Distance between cuts. Half of the values of a 64-dimensional unit vector lie within 0.08 of 0.
CELL_WIDTH = 0.25
# Rows whose distances to all others are held at once.
STRIP_ROWS = 256
# Keeps pairs at the edge of a range whose distance is rounded up.
SLACK = 1e-9


@lru_cache(maxsize=4)
def rotation(dimensions: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng(5).normal(size=(dimensions, dimensions)))[0]


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    rows = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    # Dividing by the largest value first keeps squares of very large and very small values finite.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def rotated_blocks(units: np.ndarray, similarity: float, blocks: int) -> list[tuple[np.ndarray, float]]:
    """Columns of each block, and the block's share of the squared distance, in proportion to its width."""
    allowed = 2 * (1 - similarity)
    columns = np.array_split(units @ rotation(units.shape[1]), blocks, axis=1)
    return [(part, allowed * part.shape[1] / units.shape[1] + SLACK) for part in columns if part.shape[1]]


def touched_cells(part: np.ndarray, share: float, cuts: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells within range of each row, cut in the row's first `cuts` columns: row, cell, and whether it is at home there."""
    # A cell's code has one digit per cut, so no two cells share it.
    digits = 2 * ceil(1 / width) + 3
    rows, cells = np.arange(len(part)), np.zeros(len(part), np.int64)
    taken, home = np.zeros(len(part)), np.ones(len(part), bool)
    for column in range(min(int(cuts.max(initial=0)), part.shape[1], int(62 / log2(digits)))):
        values, going = part[rows, column], cuts[rows] > column
        own = np.floor(values / width)
        found = []
        for step in (-1, 0, 1):
            gap = (values - own * width, 0.0, (own + 1) * width - values)[step + 1]
            near = going & (taken + gap * gap <= share)
            code = cells * digits + own.astype(np.int64) + step + digits // 2
            found.append((rows[near], code[near], (taken + gap * gap)[near], (home & (step == 0))[near]))
        found.append((rows[~going], cells[~going], taken[~going], home[~going]))
        rows, cells, taken, home = (np.concatenate(x) for x in zip(*found))
    return rows, cells, home


def linked_pairs(own: np.ndarray, other: np.ndarray, block: int, similarity: float, blocks: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that reach the similarity and that no earlier block brings together."""
    left, right = rotated_blocks(own, similarity, blocks), rotated_blocks(other, similarity, blocks)
    share = left[block][1]
    squares = (right[block][0] ** 2).sum(axis=1)
    for first in range(0, len(own), STRIP_ROWS):
        part = left[block][0][first : first + STRIP_ROWS]
        a, b = np.nonzero((part**2).sum(axis=1)[:, None] + squares - 2 * part @ right[block][0].T <= share + SLACK)
        # Distances from differences are exact enough to give the same answer in every task.
        for earlier in range(block + 1):
            within = np.concatenate([((left[earlier][0][a[i : i + 100_000] + first] - right[earlier][0][b[i : i + 100_000]]) ** 2).sum(axis=1)
                                     for i in range(0, len(a), 100_000)] or [np.zeros(0)]) <= left[earlier][1]
            within = within if earlier == block else ~within
            a, b = a[within], b[within]
        cosine = np.concatenate([(own[a[i : i + 100_000] + first] * other[b[i : i + 100_000]]).sum(axis=1)
                                 for i in range(0, len(a), 100_000)] or [np.zeros(0)])
        reached = cosine >= similarity
        yield a[reached] + first, b[reached]


def link_vectors(vectors: DataFrame, similarity: float = SIMILARITY, blocks: int = BLOCKS, cell_rows: int = CELL_ROWS,
                 cell_width: float = CELL_WIDTH) -> DataFrame:
    """Link the vectors of each label whose cosine is at least `similarity`.

    `vectors` needs vec_id, label and embedding; other columns are ignored.
    `cell_rows` and `cell_width` shape the tasks and leave the result as it is.

    Returns per row vec_id, n_links (other rows linked to it directly),
    component_id (smallest vec_id that links lead to, its own included) and kept
    (the two are equal). A vector that is null, empty or zero, or holds a null or
    non-finite value, has no links and is its own component, as is one without a
    label. Repeated rows are linked copies. Rows without a vec_id count as links, but
    name no component; they are kept if nothing they are linked to has one.
    Only vectors of equal length are compared. An empty table gives no rows.
    """
    # No range may reach beyond the next cell.
    cell_width = max(cell_width, (2 * (1 - similarity)) ** 0.5 + SLACK)
    values = F.col("embedding")
    real = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    usable = F.coalesce(F.col("label").isNotNull() & real, F.lit(False))
    # Two hashes of 64 bits name a class of equal vectors.
    rows = vectors.select("vec_id", "label", "embedding", usable.alias("usable"),
                          F.xxhash64("label", "embedding").alias("code"), F.xxhash64("embedding", "label", F.lit(1)).alias("code2"))
    classes = rows.where("usable").groupBy("code", "code2").agg(
        F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding"),
    ).withColumns({"id": F.monotonically_increasing_id(), "width": F.size("embedding")}).checkpoint()

    # Every cut halves a cell at best.
    sizes = classes.groupBy("label", "width").agg(F.greatest(F.lit(0), F.ceil(F.log2(F.count("*") / cell_rows))).cast("int").alias("cuts"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch["width"].to_numpy()
            for width in np.unique(widths):
                some = batch.filter(pa.array(widths == width))
                for block, (part, share) in enumerate(rotated_blocks(unit_vectors(some["embedding"]), similarity, blocks)):
                    row, cell, home = touched_cells(part, share + SLACK, some["cuts"].to_numpy(), cell_width)
                    yield pa.record_batch([some["id"].take(pa.array(row)), some["space"].take(pa.array(row)), pa.array(np.full(len(row), block, np.int32)),
                                           pa.array(cell), pa.array(home)], names=["id", "space", "block", "cell", "home"])

    space = F.xxhash64("label", "width").alias("space")
    placed = classes.join(sizes, ["label", "width"]).select("id", space, "width", "cuts", "embedding").mapInArrow(
        place, "id long, space long, block int, cell long, home boolean").checkpoint()

    # A full cell is dealt into parts; each part of its home vectors meets each part of all that are there.
    cell = ["space", "block", "cell"]
    parts = placed.groupBy(cell).agg(F.count("*").alias("rows"), F.count_if(F.col("home")).alias("homes")).where("homes > 0 AND rows > 1").select(
        *cell, F.ceil(F.col("rows") / (2 * cell_rows)).cast("int").alias("parts"))

    def dealt(own: Column, other: Column, is_home: bool) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        rows = placed.where("home") if is_home else placed
        return rows.join(parts, cell).withColumns({"part": F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")}).select(
            "id", *cell, "part", every.alias("every")).select("id", *cell, own.alias("left"), other.alias("right"), F.lit(is_home).alias("home"))

    meeting = dealt(F.col("part"), F.col("every"), True).unionByName(dealt(F.col("every"), F.col("part"), False))
    schema = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("linked", pa.int64())])

    def compare(table: pa.Table) -> pa.Table:
        """Number of links of every home vector, and links that connect it to the others."""
        home = table["home"].to_numpy()
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        own, other = np.flatnonzero(home), np.flatnonzero(~home)
        links, edges = np.zeros(len(own), np.int64), []
        if len(own) and len(other):
            units = unit_vectors(table["embedding"].combine_chunks())
            known, root = np.unique(ids, return_inverse=True)
            group = np.arange(len(known))
            for a, b in linked_pairs(units[own], units[other], table["block"][0].as_py(), similarity, blocks):
                apart = ids[own[a]] != ids[other[b]]
                a, b = a[apart], b[apart]
                np.add.at(links, a, copies[other[b]])
                left, right = root[own[a]], root[other[b]]
                for found in np.split(np.arange(len(a)), np.flatnonzero(np.diff(a)) + 1) if len(a) else []:
                    one = left[found[0]]
                    groups, at = np.unique(group[right[found]], return_index=True)
                    if (new := groups != group[one]).any():
                        edges += [(known[one], known[two]) for two in right[found[at[new]]]]
                        group[np.isin(group, groups[new])] = group[one]
        some = np.flatnonzero(links)
        joined = np.array(edges, np.int64).reshape(-1, 2)
        return pa.table([np.concatenate([ids[own[some]], joined[:, 0]]), np.concatenate([links[some], np.zeros(len(joined), np.int64)]),
                         pa.array([None] * len(some) + joined[:, 1].tolist(), pa.int64())], schema=schema)

    compared = meeting.join(classes.select("id", "copies", "embedding"), "id").groupBy(*cell, "left", "right").applyInArrow(
        compare, "id long, links long, linked long").checkpoint()
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected(compared.where("linked IS NOT NULL").select(F.col("id").alias("a"), F.col("linked").alias("b")))
    named = classes.select("code", "code2", "id", "least", "copies").join(links, "id", "left").join(groups, "id", "left").withColumn(
        "group", F.coalesce("group", "id"))
    components = named.groupBy("group").agg(F.min("least").alias("component_id"))
    found = named.join(components, "group").select("code", "code2", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.lit(True).alias("usable"))
    return rows.select("vec_id", "usable", "code", "code2").join(found, ["code", "code2", "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
