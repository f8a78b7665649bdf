"""Fill-in-the-middle examples: a text cut into prefix, middle and suffix, stored out of order.

A model that learns from such texts can fill a gap between two given parts. Texts are cut
between units, a unit being a word with the white space before it. The places of the cuts come
from an indexable skip list over the units of a text: each node of an express lane carries how
many units and how many code points it passes, so going down the lanes to the unit of a given
rank also gives the code points before it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavescan.llm.words import NOT_SPACE, Block, map_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A node of a lane passes over so many nodes of the lane below it.
STRIDE = 16
SEED, RATE, SUFFIX_FIRST = 42, 50, 80


class SkipLists:
    """One indexable skip list for each of several texts, from the code points of their units.

    `bounds[i]:bounds[i + 1]` are the units of text i. All lists lie side by side in the lanes:
    lane k holds for each node the units and code points it passes, and where each list begins.
    """

    def __init__(self, points: np.ndarray, bounds: np.ndarray):
        self.lanes = [(np.ones(len(points), np.int64), points.astype(np.int64), bounds.astype(np.int64))]
        while np.diff(self.lanes[-1][2]).max(initial=0) > STRIDE:
            units, points, begin = self.lanes[-1]
            nodes = -(-np.diff(begin) // STRIDE)
            above = np.concatenate([[0], np.cumsum(nodes)])
            first = np.repeat(begin[:-1], nodes) + STRIDE * (np.arange(above[-1]) - np.repeat(above[:-1], nodes))
            self.lanes.append((np.add.reduceat(units, first), np.add.reduceat(points, first), above))

    def points_before(self, ranks: np.ndarray) -> np.ndarray:
        """For each list, the code points before its unit of the given rank, or of all its units."""
        left, passed = ranks.astype(np.int64), np.zeros(len(ranks), np.int64)
        place = np.zeros(len(ranks), np.int64)
        for units, points, begin in reversed(self.lanes):
            place *= STRIDE
            for _ in range(STRIDE):
                node = begin[:-1] + place
                open_ = np.flatnonzero((node < begin[1:]) & (left > 0))
                on = open_[units[node[open_]] <= left[open_]]
                if not len(on):
                    break
                left[on] -= units[node[on]]
                passed[on] += points[node[on]]
                place[on] += 1
        return passed


def unit_points(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The code points of each unit of the block, and the bounds of each text's units. White space
    at the end of a text is a unit of its own."""
    _, ends = block.runs(NOT_SPACE)
    last = block.offsets[1:][np.diff(block.offsets) > 0]
    ends = np.union1d(ends, last)
    before = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    return np.diff(before[np.concatenate([[0], ends])]), np.searchsorted(ends, block.offsets, "right")


def draws(key: Column, seed: int) -> list[Column]:
    """Four whole numbers below 2**32 from the SHA-256 of the seed and a row's key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, text: str = "text", key: str = "doc_id", seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """(key, n, form, prefix_chars, middle_chars, output) for each row of `docs`.

    `rate` percent of the texts are rearranged, and `suffix_first` percent of those begin with the
    suffix (form `spm`), the others with the prefix (`psm`). Cuts and form depend on seed and key
    alone. Empty texts and those that hold a marker stay as they are (`plain`, without lengths); a
    null text counts as empty. `n` is the number of units. Repeated rows give repeated results,
    and rows with a null key share their draws.
    """
    rows = docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).alias("text"), *[d.alias(f"draw{i}") for i, d in enumerate(draws(docs[key], seed))])

    def cut(block: Block, rows: pa.RecordBatch) -> list:
        points, bounds = unit_points(block)
        n = np.diff(bounds)
        first, second = (rows.column(f"draw{i}").to_numpy() % (n + 1) for i in range(2))
        lists = SkipLists(points, bounds)
        prefix = lists.points_before(np.minimum(first, second))
        return [pa.array(x.astype(np.int64)) for x in (n, prefix, lists.points_before(np.maximum(first, second)) - prefix)]

    found = map_blocks(rows, "text", rows.columns, "n long, prefix_chars long, middle_chars long", cut)
    marked = F.greatest(*[F.contains("text", F.lit(m)) for m in (PREFIX, SUFFIX, MIDDLE)])
    plain = (F.col("text") == "") | marked | (F.col("draw2") % 100 >= rate)
    found = found.withColumn("form", F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first, "spm").otherwise("psm"))
    whole, after = F.col("text"), F.col("prefix_chars") + F.col("middle_chars")
    prefix = F.concat(F.lit(PREFIX), F.substring(whole, F.lit(1), F.col("prefix_chars").cast("int")))
    middle = F.concat(F.lit(MIDDLE), F.substring(whole, (F.col("prefix_chars") + 1).cast("int"), F.col("middle_chars").cast("int")))
    suffix = F.concat(F.lit(SUFFIX), F.substring(whole, (after + 1).cast("int"), F.length(whole)))
    output = F.when(F.col("form") == "plain", whole).when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).otherwise(F.concat(suffix, prefix, middle))
    lengths = [F.when(F.col("form") != "plain", F.col(c)).alias(c) for c in ("prefix_chars", "middle_chars")]
    return found.select(F.col("key").alias(key), "n", "form", *lengths, output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text from which an output of the given form was made."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))


def documents_with_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder as a fill-in-the-middle example, with checksums of the example
    and of the text restored from it."""
    found = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    back = restored(F.col("output"), F.col("form"))
    digests = [F.sha2(c.cast("binary"), 256).alias(n) for c, n in ((F.col("output"), "output_sha256"), (back, "restored_sha256"))]
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
