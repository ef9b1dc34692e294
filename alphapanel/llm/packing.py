"""Near-optimal packing of documents into training sequences by a grouping genetic algorithm.

The pieces are dealt into blocks of bounded size. Several islands evolve
packings of each block: crossover injects whole well-filled sequences of one
parent into another, drops the sequences that now hold duplicates and best-fits
the displaced pieces. Between epochs every island sends its best packing to the
next one. Only piece lengths travel; ids stay behind as checksums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphapanel.llm import tokens
from alphapanel.llm.runtime import checkpointed, read_table

BLOCK_PIECES = 4096
STATES_PER_TASK = 16
MAX_TASKS = 20_000
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 12
POPULATION = 6
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = tokens.SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document's pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(d, p, s, len(ids), tokens.checksum(ids)) for d, p, s, ids in tokens.pieces([batch], vocabulary, capacity)]
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, PIECE_SCHEMA)


def best_fit(sequences: list[list[int]], items: list[int], lengths: list[int], capacity: int) -> list[list[int]]:
    """Put items, longest first, into the fullest sequence with room; open new ones for the rest."""
    room: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    free_sizes = 0  # one bit per free capacity that some sequence has
    for sequence in sequences:
        free = capacity - sum([lengths[i] for i in sequence])
        room[free].append(sequence)
        free_sizes |= 1 << free
    for item in sorted(items, key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        fitting = free_sizes >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = room[free].pop()
            if not room[free]:
                free_sizes ^= 1 << free
            sequence.append(item)
        else:
            free, sequence = capacity, [item]
            sequences.append(sequence)
        room[free - length].append(sequence)
        free_sizes |= 1 << free - length
    return sequences


def fill_pairs(items: list[int], lengths: list[int], capacity: int, rng: np.random.Generator) -> list[list[int]]:
    """A packing that starts each sequence with a long item and looks for one or two that fill it exactly."""
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    for item in rng.permutation(items).tolist():
        waiting[lengths[item]].append(item)
    sizes = 0
    for size, held in enumerate(waiting):
        sizes |= bool(held) << size
    sequences = []
    while sizes:
        sequence, free = [], capacity
        while True:
            fitting = sizes & (1 << free + 1) - 1
            if not fitting:
                break
            size = fitting.bit_length() - 1
            if sequence and size < free:
                # Two items that fill the rest exactly beat the longest that fits.
                for other in rng.integers(1, free, 24).tolist():
                    if sizes >> other & 1 and sizes >> free - other & 1 and (2 * other != free or len(waiting[other]) > 1):
                        size = max(other, free - other)
                        break
            sequence.append(waiting[size].pop())
            if not waiting[size]:
                sizes ^= 1 << size
            free -= size
        sequences.append(sequence)
    return sequences


def fitness(sequences: list[list[int]], lengths: list[int], capacity: int) -> tuple[int, float]:
    """Fewer sequences first, then fill gathered in few sequences rather than spread."""
    return -len(sequences), sum((sum([lengths[i] for i in s]) / capacity) ** 2 for s in sequences)


def crossover(base: list[list[int]], donor: list[list[int]], lengths: list[int], capacity: int,
              rng: np.random.Generator) -> list[list[int]]:
    """Inject well-filled sequences of ``donor`` into ``base``; displaced items are best-fitted again."""
    fills = np.array([sum([lengths[i] for i in s]) for s in donor])
    good = np.flatnonzero(fills >= np.quantile(fills, 0.3))
    chosen = [donor[k] for k in rng.choice(good, max(1, len(good) // 3), replace=False)]
    injected = {i for s in chosen for i in s}
    kept, displaced = [s[:] for s in chosen], []
    spare = capacity - capacity // 128
    for sequence in base:
        if injected.isdisjoint(sequence):
            if sum([lengths[i] for i in sequence]) >= spare or rng.random() < 0.5:
                kept.append(sequence[:])
            else:
                displaced += sequence  # mutation: half of the poorly filled sequences are dealt anew
        else:
            displaced += [i for i in sequence if i not in injected]
    return best_fit(kept, displaced, lengths, capacity)


def evolve(lengths: list[int], population: list[list[list[int]]], capacity: int, seed: int) -> list[list[int]]:
    """The best packing after some generations; stops once no packing could use fewer sequences."""
    rng = np.random.default_rng(seed)
    items = list(range(len(lengths)))
    least = -(-sum(lengths) // capacity)
    if not population:
        population = [best_fit([], items, lengths, capacity)]
    while len(population) < POPULATION and min(map(len, population)) > least:
        population.append(fill_pairs(items, lengths, capacity, rng))
    ranked = sorted(((fitness(p, lengths, capacity), k, p) for k, p in enumerate(population)), reverse=True)
    for generation in range(GENERATIONS):
        if -ranked[0][0][0] <= least:
            break
        a, b = sorted(rng.choice(len(ranked), 2, replace=False).tolist())
        for base, donor in ((a, b), (b, a)):
            child = crossover(ranked[base][2], ranked[donor][2], lengths, capacity, rng)
            ranked.append((fitness(child, lengths, capacity), POPULATION + 2 * generation + (base < donor), child))
        ranked = sorted(ranked, reverse=True)[:POPULATION]
    return ranked[0][2]


def _groups(numbers: list[int]) -> list[list[int]]:
    """Items per sequence from the sequence number of each item."""
    out: list[list[int]] = [[] for _ in range(max(numbers) + 1)]
    for item, sequence in enumerate(numbers):
        out[sequence].append(item)
    return out


def _epoch(states: DataFrame, capacity: int, epoch: int) -> DataFrame:
    """Evolve every island of every block; the packing comes back as the sequence number of each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                packing = evolve(row["lengths"], [_groups(p) for p in row["arrivals"] or []], capacity,
                                 (row["block"] * ISLANDS + row["island"]) * EPOCHS + epoch)
                numbers = np.empty(len(row["lengths"]), np.int32)
                for number, sequence in enumerate(packing):
                    numbers[sequence] = number
                quality = fitness(packing, row["lengths"], capacity)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]]), pa.array([row["island"]], pa.int32()), pa.array([len(packing)], pa.int32()),
                     pa.array([quality[1]]), pa.array([numbers.tolist()], pa.list_(pa.int32()))],
                    ["block", "island", "used", "fill", "packing"])

    return states.mapInArrow(run, "block long, island int, used int, fill double, packing array<int>")


def pack_pieces(pieces: DataFrame, capacity: int = tokens.SEQUENCE_TOKENS, block_pieces: int = BLOCK_PIECES,
                islands: int = ISLANDS, epochs: int = EPOCHS) -> DataFrame:
    """Add sequence_id and offset to written rows with a unique ``number`` and a ``length`` of 1 to ``capacity``.

    Sequences never exceed the capacity, and offsets leave no gap. Pieces that
    fill a sequence alone skip the search. An empty table stays empty.
    """
    alone = pieces.where(F.col("length") == capacity).withColumn("sequence_id", -1 - F.col("number")).withColumn(
        "offset", F.lit(0).cast("long"))
    shared = pieces.where(F.col("length") < capacity)
    blocks = max(1, math.ceil(shared.count() / block_pieces))
    problems = checkpointed(shared.groupBy(F.pmod(F.xxhash64("number"), F.lit(blocks)).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("length", "number")), asc=False).alias("items")))
    lengths = F.transform("items", lambda i: i["length"])
    states = problems.select("block", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                             lengths.alias("lengths"), F.lit(None).cast("array<array<int>>").alias("arrivals"))
    tasks = min(MAX_TASKS, math.ceil(blocks * islands / STATES_PER_TASK))  # a few bytes each, but seconds of work
    for epoch in range(epochs):
        packings = checkpointed(_epoch(states.repartition(tasks, "block", "island"), capacity, epoch))
        arrivals = packings.select("block", "packing", F.explode(F.array_distinct(F.array(
            F.col("island"), (F.col("island") + 1) % islands))).alias("island")).groupBy("block", "island").agg(
            F.collect_list("packing").alias("arrivals"))
        states = arrivals.join(problems.select("block", lengths.alias("lengths")), "block")
    best = packings.groupBy("block").agg(F.max_by("packing", F.struct(-F.col("used"), "fill", "island")).alias("packing"))
    placed = problems.join(best, "block").select("block", F.explode(F.arrays_zip("items", "packing")).alias("at")).select(
        "block", F.col("at.packing").alias("sequence"), F.col("at.items.number").alias("_number"),
        F.col("at.items.length").alias("_length"))
    whole = placed.groupBy("block", "sequence").agg(F.sort_array(F.collect_list(F.struct("_length", "_number")), False)
                                                    .alias("row"))
    offset = F.aggregate(F.slice("row", 1, F.col("pos")), F.lit(0).cast("long"), lambda total, x: total + x["_length"])
    places = whole.select("block", "sequence", "row", F.posexplode("row").alias("pos", "one")).select(
        F.col("one._number").alias("_number"), (F.col("block") * 2**20 + F.col("sequence")).alias("sequence_id"),
        offset.alias("offset"))
    return shared.join(places, shared["number"] == places["_number"]).drop("_number").unionByName(alone)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = tokens.SEQUENCE_TOKENS) -> DataFrame:
    """Place every piece of every (doc_id, text) row in a sequence of at most ``capacity`` tokens.

    Only longer documents are cut. A null text is a single end id; repeated rows
    are placed as often as they occur.
    """
    numbered = cut_documents(docs, vocabulary, capacity).withColumn("number", F.monotonically_increasing_id())
    return pack_pieces(checkpointed(numbered), capacity).drop("number")


def pack_all_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, input_dir, "documents", "doc_id", "text"), tokens.default_ranks())
