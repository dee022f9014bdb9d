"""Breadth-first searches from many sources at once, inside tasks.

The sources are dealt over the tasks and the neighbour lists are broadcast to
them, as in a join with a small table. A task then follows its sources level by
level without a shuffle; only its sums per vertex leave it. A level is a matrix
with one row per vertex and the task's current sources in its columns, so an
edge is followed once for all of them. Vertices are the ints from 0 to n - 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of one matrix of path counts; a search keeps one for each level.
PATH_BYTES = 1 << 25
# Bytes of one matrix of reached bits; a search keeps two.
REACH_BYTES = 3 << 26
# Most columns of these matrices; more make following an edge no cheaper.
PATH_COLUMNS, REACH_WORDS = 16, 64
# Fewest sources for which a task is worth its copy of the neighbour lists.
FEWEST_SOURCES = 16
# Rows combined at a time, so that they stay in the processor's cache.
CHUNK = 1024
# Vertices with more links are combined one by one, the others side by side.
HUB = 256


class Links:
    """Neighbour lists laid end to end in ``to``; that of ``vertex[i]`` has
    ``size[i]`` entries."""

    def __init__(self, vertex: np.ndarray, size: np.ndarray, to: np.ndarray):
        self.vertex, self.to = vertex, to
        self.stop = np.cumsum(size)
        self.start = self.stop - size

    def combined(self, op: np.ufunc, state: np.ndarray, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Chunks of ``wanted`` vertices (a mask) with the rows of ``state`` of
        their neighbours combined by ``op``. Rows of zeros are left out, and so
        are vertices that have only such neighbours."""
        active = state.any(axis=1)[self.to]
        before = np.concatenate([[0], np.cumsum(active, dtype=np.int32)])
        to, start = self.to[active], before[self.start]
        size = before[self.stop] - start
        order = np.flatnonzero((size > 0) & wanted[self.vertex])
        order = order[np.argsort(-size[order], kind="stable")]  # so that those with a j-th neighbour come first
        vertex, start, size = self.vertex[order], start[order], size[order]
        hubs = int(np.searchsorted(-size, -HUB))
        for i in range(hubs):
            pieces = [op.reduce(state[to[at : min(at + CHUNK, start[i] + size[i])]], axis=0) for at in range(start[i], start[i] + size[i], CHUNK)]
            yield vertex[i : i + 1], op.reduce(pieces, axis=0)[None]
        row = np.empty((CHUNK, state.shape[1]), state.dtype)
        for at in range(hubs, len(vertex), CHUNK):
            first, count = start[at : at + CHUNK], size[at : at + CHUNK]
            out = state[to[first]]
            for j in range(1, count[0]):
                n = int(np.searchsorted(-count, -j))
                np.take(state, to[first[:n] + j], axis=0, out=row[:n], mode="clip")
                op(out[:n], row[:n], out=out[:n])
            yield vertex[at : at + CHUNK], out


def after(links: Links, front: np.ndarray) -> np.ndarray:
    """The neighbours of the vertices at the places ``front``, end to end."""
    start, size = links.start[front], links.stop[front] - links.start[front]
    stop = np.cumsum(size)
    return links.to[np.repeat(start - stop + size, size) + np.arange(size.sum())]


def nearest_first(links: Links, n: int) -> tuple[np.ndarray, np.ndarray, Links]:
    """The vertices renumbered by part of the graph, distance from the busiest
    vertex of the part, and number of links. Returns the old numbers in the new
    order, the part of each, and the links of all in new numbers, each list in
    ascending order: a vertex's first neighbour is on its way to the busiest."""
    size = np.zeros(n, np.int64)
    size[links.vertex] = links.stop - links.start

    def renumbered(links: Links, order: np.ndarray) -> Links:
        number = np.empty(n, np.int64)
        number[order] = np.arange(n)
        count = np.zeros(n, np.int64)
        count[number[links.vertex]] = links.stop - links.start
        key = np.repeat(number[links.vertex] * n, links.stop - links.start)
        key += number[links.to]
        key.sort()
        key %= n
        return Links(np.arange(n), count, key)

    busiest = np.argsort(-size, kind="stable")
    links = renumbered(links, busiest)
    linked = int(np.count_nonzero(size))
    part = np.arange(n)  # the busiest vertex known to be in the same part
    while True:
        least = part.copy()
        if linked:
            np.minimum(part[:linked], np.minimum.reduceat(part[links.to], links.start[:linked]), out=least[:linked])
        least = least[least]
        if (least == part).all():
            break
        part = least
    depth, front, distance = np.full(n, -1), np.flatnonzero(part == np.arange(n)), 0
    while len(front):
        depth[front] = distance
        further = after(links, front)
        distance += 1
        depth[further[depth[further] < 0]] = distance
        front = np.flatnonzero(depth == distance)
    order = np.lexsort((np.arange(n), depth, part))
    return busiest[order], part[order], renumbered(links, order)


def rows_of(state: np.ndarray, vertices: np.ndarray, out: np.ndarray) -> np.ndarray:
    return np.take(state, vertices, axis=0, out=out[: len(vertices)], mode="clip")  # with a mode, take writes to out directly


def widened(links: Links, seen: np.ndarray, rows: np.ndarray, full: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Chunks of ``rows`` (vertices, those with most links first) with their
    bits in ``seen`` joined with those of their neighbours. A vertex is left as
    soon as it has all bits that can reach it, those given by ``full``."""
    size = links.stop[rows] - links.start[rows]
    hubs = int(np.searchsorted(-size, -HUB))
    row = np.empty((CHUNK, seen.shape[1]), seen.dtype)
    for v in rows[:hubs]:
        bits = seen[v].copy()
        for at in range(links.start[v], links.stop[v], CHUNK):
            if (bits == full(v)).all():
                break
            bits |= np.bitwise_or.reduce(rows_of(seen, links.to[at : min(at + CHUNK, links.stop[v])], row), axis=0)
        yield np.array([v]), bits[None]
    for at in range(hubs, len(rows), CHUNK):
        own, start, count = rows[at : at + CHUNK], links.start[rows[at : at + CHUNK]], size[at : at + CHUNK]
        bits, j, look = seen[own], 0, 1
        while len(own) and j < count[0]:
            if j == look:
                look *= 2
                missing = (bits != full(own)).any(axis=1)
                if np.count_nonzero(missing) < 0.8 * len(own):
                    yield own[~missing], bits[~missing]
                    own, start, count, bits = own[missing], start[missing], count[missing], bits[missing]
                    continue
            k = int(np.searchsorted(-count, -j))
            np.bitwise_or(bits[:k], rows_of(seen, links.to[start[:k] + j], row), out=bits[:k])
            j += 1
        yield own, bits


def reached(links: Links, n: int, sources: np.ndarray) -> dict[str, np.ndarray]:
    """For every vertex the number ``r`` of ``sources`` at distance 1 or more
    from which it is reached, and the sum ``s`` of these distances.

    Up to distance 2 few sources have reached a vertex, so they are followed one
    by one. From then on each vertex collects the bits of its neighbours. Those
    next to the busiest vertex have nearly all of them, so they are asked first
    and most vertices need few others; sources at the same distance from it
    share a row, as they arrive at about the same time."""
    order, part, links = nearest_first(links, n)
    size = links.stop - links.start
    by_size = np.argsort(-size, kind="stable")
    chosen = np.zeros(n, bool)
    chosen[sources] = True
    sources = np.flatnonzero(chosen[order])
    r, s = np.zeros(n, np.int64), np.zeros(n, np.int64)
    most = 64 * max(1, min(REACH_WORDS, REACH_BYTES // (8 * n)))
    for own in np.array_split(sources, max(1, -(-len(sources) // most))):
        column = np.arange(len(own))
        word, bit = column // 64, np.uint64(1) << (column % 64).astype(np.uint64)
        words = -(-len(own) // 64)
        parts, which = np.unique(part[own], return_inverse=True)
        every = np.zeros((len(parts), words), np.uint64)  # the bits of each part
        np.bitwise_or.at(every, (which, word), bit)
        place = np.full(n, -1)
        place[parts] = np.arange(len(parts))
        place = place[part]
        full = lambda vertices: every[place[vertices]] if len(parts) > 1 else every

        seen = np.zeros((n, words), np.uint64)
        seen[own, word] = bit
        for v, w, b in zip(own, word, bit):
            seen[links.to[links.start[v] : links.stop[v]], w] |= b
        near = np.bitwise_count(seen).sum(axis=1, dtype=np.int64)
        shared = near > 1 + words // 16  # cheaper to pass on whole rows
        passed = np.flatnonzero(shared)
        for v, bits in zip(passed, seen[passed]):
            seen[links.to[links.start[v] : links.stop[v]]] |= bits
        for v, w, b in zip(own, word, bit):  # a repeated neighbour gets the same bit again
            first = links.to[links.start[v] : links.stop[v]]
            seen[after(links, first[~shared[first]]), w] |= b
        count = np.bitwise_count(seen).sum(axis=1, dtype=np.int64)
        s += 2 * count - near

        distance, most_bits = 2, np.bincount(which)[place]
        unfinished = (place >= 0) & (count < most_bits)
        changed = np.flatnonzero(count)
        while len(changed):
            distance += 1
            wanted = unfinished
            if 4 * size[changed].sum() < len(links.to):
                wanted = np.zeros(n, bool)
                wanted[after(links, changed)] = True
                wanted &= unfinished
            found = []
            for rows, bits in widened(links, seen, by_size[wanted[by_size]], full):
                total = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
                more = total > count[rows]
                s[rows] += distance * (total - count[rows])
                count[rows] = total
                unfinished[rows] = total < most_bits[rows]
                found.append((rows[more], bits[more]))
            for rows, bits in found:
                seen[rows] = bits
            changed = np.concatenate([rows for rows, _ in found]) if found else np.zeros(0, np.int64)
        r += count
        r[own] -= 1  # the source itself, at distance 0
        s[own] -= 1
    back = np.argsort(order)
    return {"r": r[back], "s": s[back]}


def dependencies(links: Links, n: int, sources: np.ndarray) -> dict[str, np.ndarray]:
    """For every vertex ``d``, the sum over ``sources`` other than itself of
    their dependency on it (Brandes, 2001)."""
    total = np.zeros(n)
    width = max(1, min(PATH_COLUMNS, PATH_BYTES // (8 * n)))
    for at in range(0, len(sources), width):
        own = sources[at : at + width]
        level = np.zeros((n, len(own)))
        level[own, np.arange(len(own))] = 1
        paths, levels = level.copy(), []
        while level.any():
            levels.append(level)
            level = np.zeros(paths.shape)
            for vertex, counts in links.combined(np.add, levels[-1], (paths == 0).any(axis=1)):
                counts[paths[vertex] > 0] = 0
                level[vertex] = counts
                paths[vertex] += counts
        depends = np.zeros(paths.shape)  # on the vertices of one level, zero elsewhere
        while len(levels) > 1:
            level = levels.pop()
            total += depends.sum(axis=1)
            if len(levels) > 1:
                on = level > 0
                depends += on
                np.divide(depends, level, out=depends, where=on)
                parts = links.combined(np.add, depends, levels[-1].any(axis=1))
                depends = np.zeros(paths.shape)
                for vertex, part in parts:
                    depends[vertex] = levels[-1][vertex] * part
    return {"d": total}


def search(lists: DataFrame, n: int, count: int, follow: Callable[[Links, int, np.ndarray], dict[str, np.ndarray]], columns: str) -> DataFrame:
    """What ``follow`` sums up for each vertex, added up over all sources: rows
    (id, ``columns``) for the vertices with links. ``lists`` has the neighbours
    ``to`` of each vertex ``src``, and ``source``: the number of a vertex among
    the ``count`` sources, or null."""
    spark = lists.sparkSession
    tasks = max(1, min(4 * spark.sparkContext.defaultParallelism, count // FEWEST_SOURCES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vertex, size, to, sources = [], [], [], []
        for batch in batches:
            src, lists = batch.column("src").to_numpy(), batch.column("to")
            vertex.append(src)
            size.append(lists.value_lengths().to_numpy())
            to.append(lists.flatten().to_numpy())
            sources.append(src[batch.column("own").to_numpy(zero_copy_only=False)])
        if vertex:
            vertex = np.concatenate(vertex)
            found = follow(Links(vertex, np.concatenate(size), np.concatenate(to)), n, np.concatenate(sources))
            yield pa.RecordBatch.from_pydict({"id": vertex} | {name: values[vertex] for name, values in found.items()})

    dealt = spark.range(0, tasks, 1, tasks).select(F.col("id").alias("task")).crossJoin(F.broadcast(lists))
    own = F.coalesce(F.pmod("source", F.lit(tasks)) == F.col("task"), F.lit(False))
    sums = dealt.select("src", "to", own.alias("own")).mapInArrow(run, f"id int, {columns}")
    return sums.groupBy("id").agg(*[F.sum(c).alias(c) for c in sums.columns[1:]])
