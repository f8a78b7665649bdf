"""Near-duplicate documents by a similarity join on word n-grams.

Two documents are linked when the Jaccard similarity of their shingle sets reaches a
threshold. If sets of n and m shingles are that similar, then under any order of all
shingles they share one among the first few of each (their prefixes). So candidates are
documents that share a prefix shingle under an order with rare shingles first; they must also
share one under two unrelated orders before their whole sets are compared.

Nothing here needs all pairs of a group. Documents with equal sets are joined as one class.
In each group with a common prefix shingle, every document is first compared with one hub;
only documents that are still in different components are then compared with each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavescan.llm.graph import components
from wavescan.llm.storage import stored
from wavescan.llm.words import NOT_SPACE, Block, blocks, lists, map_blocks, mixed, shingles

WIDTH = 4
PERCENT = 85
#: Shingles are counted in 2**COUNT_BITS cells, in SEGMENTS parts. A cell's count only ranks its
#: shingles, so shingles that share a cell cost time and never a link.
COUNT_BITS, SEGMENTS = 21, 32
#: What tells the further orders from the first.
ORDERS = (np.uint64(0x2545F4914F6CDD1D), np.uint64(0x9E6C63D0876A9A47))


def block_sets(block: Block, width: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text of a block."""
    starts, ends = block.runs(NOT_SPACE)
    found, bounds = shingles(block.hashes(starts, ends), block.per_text(starts), width)
    return [np.unique(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def prefix_length(n: int, percent: int) -> int:
    """How many leading shingles of a set of `n` hold one of any set that is similar enough."""
    return n - -(-n * percent // 100) + 1 if n else 0


def first_by(order: np.ndarray, found: np.ndarray, percent: int) -> np.ndarray:
    """The prefix of the set `found` under the order of the values `order`, in that order."""
    n = prefix_length(len(found), percent)
    at = np.argpartition(order, n - 1)[:n] if 0 < n < len(found) else np.arange(n)
    return found[at[np.argsort(order[at])]]


def frequency_ranks(docs: DataFrame, text: str, width: int) -> np.ndarray:
    """For each cell of shingle hashes, a rank from 0 to 255 by how often its shingles occur in
    all documents. Tasks count in arrays of fixed size, which are added up by segment."""
    cells = 1 << COUNT_BITS
    part = cells // SEGMENTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.uint32)  # a task has fewer shingles than that counts
        for batch in batches:
            for block in blocks(batch.column(0)):
                starts, ends = block.runs(NOT_SPACE)
                found, _ = shingles(block.hashes(starts, ends), block.per_text(starts), width)
                np.add.at(total, (found >> np.uint64(64 - COUNT_BITS)).astype(np.int64), np.uint32(1))
        yield from packed(dict(enumerate(total.reshape(SEGMENTS, part))), np.uint32)

    def packed(sums: dict[int, np.ndarray], kind: type) -> Iterator[pa.RecordBatch]:
        for k, v in sums.items():
            yield pa.RecordBatch.from_pydict({"segment": pa.array([k], pa.int32()), "counts": pa.array([zlib.compress(v.astype(kind).tobytes(), 1)], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, v in zip(*batch.to_pydict().values(), strict=True):
                sums[k] = sums.get(k, 0) + np.frombuffer(zlib.decompress(v), np.uint32).astype(np.int64)
        yield from packed(sums, np.int64)

    schema = "segment int, counts binary"
    rows = docs.select(text).mapInArrow(count, schema).repartition(SEGMENTS, "segment").mapInArrow(add, schema).collect()
    total = np.zeros((SEGMENTS, part), np.int64)
    for k, v in rows:
        total[k] = np.frombuffer(zlib.decompress(v), np.int64)
    return np.minimum(255, 6 * np.log2(1 + total.ravel())).astype(np.uint8)


def signatures(docs: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """Per document: `n` (its number of distinct shingles), `same` (equal for equal sets only),
    `prefix` (its prefix, rarest shingles first) and, for each further order, its prefix in 32 bits a
    shingle, `further`. Shingles that agree in those bits cost time and never a link."""
    ranks = docs.sparkSession.sparkContext.broadcast(frequency_ranks(docs, text, width))

    def sign(block: Block, _: pa.RecordBatch) -> list:
        sets = block_sets(block, width)
        same = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
        rank = ranks.value
        found = [first_by((rank[(s >> np.uint64(64 - COUNT_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (mixed(s) >> np.uint64(8)), s, percent) for s in sets]
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in found])])
        further = [first_by(mixed(s ^ seed), s, percent).astype(np.uint32).view(np.int32) for s in sets for seed in ORDERS]
        each = lists(np.concatenate(further), np.concatenate([[0], np.cumsum([len(x) for x in further])]))
        further = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * len(ORDERS)), each)
        return [pa.array([len(s) for s in sets], pa.int64()), pa.array(same, pa.binary()), lists(np.concatenate(found).view(np.int64), bounds), further]

    return map_blocks(docs, text, [key], "n long, same binary, prefix array<long>, further array<array<int>>", sign)


def sharing_all_prefixes(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Those of the candidate pairs (a, b) that pass the filters of all orders, by signature alone."""
    for side in "ab":
        pairs = pairs.join(known.select(F.col("key").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("n", "prefix", "further")]), side)
    further = [F.arrays_overlap(F.col("further_a")[i], F.col("further_b")[i]) for i in range(len(ORDERS))]
    pairs = pairs.withColumn("count", F.size(F.array_intersect("prefix_a", "prefix_b"))).where(enough_shared(percent))
    return pairs.where(further[0] & further[1]).select("a", "b").distinct()


def enough_shared(percent: int) -> str:
    """A condition on the number `count` of prefix shingles that two sets of n_a and n_b share.

    Of the two prefixes, one ends first in the common order. What its set shares with the other
    is `count` and, at most, all that follows the prefix. Nor can sets of too different size be
    similar enough.
    """
    return f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b) AND (count + ceil(greatest(n_a, n_b) * {percent} / 100) - 1) * {100 + percent} >= {percent} * (n_a + n_b)"


def similar(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the candidate pairs (a, b) whose documents are similar enough. `texts`: key, text."""
    one = pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
    both = one.join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = (s for block in blocks(batch.column("text_a")) for s in block_sets(block, width))
            right = (s for block in blocks(batch.column("text_b")) for s in block_sets(block, width))
            keep = pa.array([linked(x, y, percent) for x, y in zip(left, right, strict=True)], pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)

    return both.select("a", "b", "text_a", "text_b").mapInArrow(verify, pairs.select("a", "b").schema)


def linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets are similar enough; empty ones never are."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)) or not len(x):
        return False
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= percent * (len(x) + len(y) - common)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """One row per row of `docs`: its `key`, `n_shingles` and `component_id`, the smallest key that
    links lead to from it, itself included.

    A text with fewer than `width` words but some has one shingle, its whole sequence. Null and
    empty texts have none and are linked with nothing. Rows that share a key are one document,
    linked by whatever links one of them. A row with a null key is linked with nothing and has
    a null component. An empty table gives an empty result.
    """
    signed = stored(signatures(docs, key, text, width, percent).withColumnRenamed(key, "key"), "signatures")
    known = signed.where("n > 0 AND key IS NOT NULL")
    classes = stored(known.groupBy("same").agg(F.min("key").alias("first")), "classes")
    equal = known.select("key", "same").join(classes, "same").where("key <> first").select("same", F.col("key").alias("a"), F.col("first").alias("b"))
    equal = stored(equal, "equal")

    # Only the first document of each class of equal sets looks for partners.
    tokens = known.join(equal.select("same", F.col("a").alias("key")), ["key", "same"], "left_anti").select("key", "n", F.posexplode("prefix").alias("at", "token"))
    groups = tokens.groupBy("token").agg(F.count("*").alias("size"), F.min("key").alias("hub")).where("size > 1").drop("size")
    shared = stored(tokens.join(groups, "token"), "shared")
    texts = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    texts = stored(texts.join(shared.select("key").distinct(), "key", "left_semi"), "candidates")

    stars = shared.where("key <> hub").groupBy(F.col("key").alias("a"), F.col("n").alias("n_a"), F.col("hub").alias("b")).count()
    stars = stars.join(known.select(F.col("key").alias("b"), F.col("n").alias("n_b")), "b").where(enough_shared(percent)).select("a", "b").distinct()
    links = stored(similar(sharing_all_prefixes(stars, known, percent), texts, width, percent), "links")

    # What the hubs have not joined is compared pair by pair, once.
    joined = components(links)
    placed = shared.join(joined.withColumnRenamed("node", "key"), "key", "left").select("token", "key", "n", "at", F.coalesce("component", "key").alias("component"))
    mixed_groups = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("token")
    placed = stored(placed.join(mixed_groups, "token"), "placed")
    a, b = (placed.select("token", *[F.col(c).alias(f"{c}_{side}") for c in ("key", "n", "at", "component")]) for side in "ab")
    # All that two sets share stands from their first common shingle on, so that comes early enough.
    early = f"least(n_a - at_a, n_b - at_b) * {100 + percent} >= {percent} * (n_a + n_b)"
    pairs = a.join(b, "token").where(f"key_a < key_b AND component_a <> component_b AND {early}")
    pairs = pairs.select(F.col("key_a").alias("a"), F.col("key_b").alias("b")).distinct()
    pairs = sharing_all_prefixes(pairs, known, percent)
    links = links.union(similar(pairs, texts, width, percent)).union(equal.select("a", "b"))

    joined = components(links)
    out = signed.select("key", F.col("n").alias("n_shingles")).join(joined.withColumnRenamed("node", "key"), "key", "left")
    return out.select(F.col("key").alias(key), "n_shingles", F.coalesce("component", "key").alias("component_id"))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `docs` but for near duplicates of a document with a smaller key; with all columns."""
    more = near_duplicates(docs, key, text).where(F.col(key) > F.col("component_id")).select(key).distinct()
    return docs.join(more, key, "left_anti").select(docs.columns)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents of the folder."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
