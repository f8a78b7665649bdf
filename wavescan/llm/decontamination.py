"""Finding benchmark passages in documents, with DataFrame functions only.

A window is WINDOW consecutive words of a benchmark item, or the whole of a shorter item. An
occurrence of a window holds all of the window's word shingles in their places, so:

1. one scan of the documents keeps the shingles that any item has, with their positions;
2. shingles are ordered by how often they occur, and each window is looked up by its rarest one
   alone (the prefix that containment needs), where the window fits into the document;
3. in the places found, unbroken runs of an item's shingles at least a window long are the exact
   occurrences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavescan.llm.storage import stored

WINDOW = 13
SHINGLE = 3
#: A document is contaminated if at least one in so many of its words lies in a window.
ONE_IN = 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Maximal runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    runs = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", -1), "")
    return F.transform(runs, lambda w: F.when(F.length(w) == F.octet_length(w), F.lower(w)).otherwise(F.translate(w, UPPER, LOWER)))


def word_shingles(found: Column, width: int) -> Column:
    """A hash for each position: of the `width` words from there on."""
    return F.transform(found, lambda w, i: F.xxhash64(F.lit(width), w, *[F.get(found, i + j) for j in range(1, width)]))


def item_shingles(benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """The shingles of every item that has words: `item`, its row `copy`, `width`, `place` and
    `shingle`, with `spans`, the number of shingles that a window of the item has."""
    rows = benchmark.select(benchmark[item].alias("item"), F.monotonically_increasing_id().alias("copy"), words(benchmark[text]).alias("words"))
    rows = rows.withColumn("n", F.size("words")).where("n > 0").withColumn("width", F.least("n", F.lit(SHINGLE)))
    hashes = F.coalesce(*[F.when(F.col("width") == k, word_shingles(F.col("words"), k)) for k in range(1, SHINGLE + 1)])
    rows = rows.select("item", "copy", "width", (F.least("n", F.lit(window)) - F.col("width") + 1).alias("spans"), F.slice(hashes, F.lit(1), F.col("n") - F.col("width") + 1).alias("hashes"))
    return rows.select("item", "copy", "width", "spans", F.posexplode("hashes").alias("place", "shingle"))


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per row of `docs`: its `key`, `n_words`, `n_hit` (words inside an occurrence of any
    window), `items` (sorted ids, as text, of the items whose windows occur) and `contaminated`.

    Null and empty texts have no words and are never contaminated; an item without words has no
    window. Repeated rows are judged each for itself. Items that share an id count once, and one
    with a null id marks words but is not listed. Without documents the result is empty.
    """
    items = stored(item_shingles(benchmark, item, item_text, window), "items")
    widths = [r.width for r in items.select("width").distinct().collect()] or [SHINGLE]  # at most SHINGLE values
    wanted = stored(items.select("shingle").distinct(), "item-shingles").withColumn("known", F.lit(True))

    # One scan: every known shingle with its place, and each document's first place in any case.
    rows = docs.select(docs[key].alias("key"), F.monotonically_increasing_id().alias("row"), words(docs[text]).alias("words"))
    rows = rows.select("key", "row", F.size("words").alias("n_words"), F.concat(*[word_shingles(F.col("words"), k) for k in widths]).alias("shingles"))
    places = rows.select("key", "row", "n_words", F.posexplode_outer("shingles").alias("at", "shingle"))
    places = stored(places.join(wanted, "shingle", "left").where("known OR coalesce(at, 0) = 0"), "places")
    hits = places.where("known").select("row", "n_words", (F.col("at") % F.col("n_words")).alias("at"), "shingle")

    # The rarest shingle of each window, and where it lets the window lie.
    counted = items.join(hits.groupBy("shingle").count(), "shingle", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    ahead = Window.partitionBy("copy").orderBy("place").rowsBetween(0, window - SHINGLE)
    rarest = counted.select("copy", "width", "spans", "place", F.min(F.struct("count", "shingle", F.col("place").alias("at"))).over(ahead).alias("key"), F.max("place").over(Window.partitionBy("copy")).alias("last"))
    rarest = rarest.where("place + spans - 1 <= last").select("copy", "key.shingle", F.col("key.at").alias("place"), (F.col("key.at") - F.col("place")).alias("before"), (F.col("spans") + F.col("width") - 1).alias("length"))
    fits = F.col("at").between(F.col("before"), F.col("n_words") - F.col("length") + F.col("before"))
    starts = hits.join(rarest, "shingle").where(fits).select("row", "copy", (F.col("at") - F.col("place")).alias("shift")).distinct()

    # Exact occurrences: unbroken runs of an item's shingles in those places. Each place asks for the
    # shingles of its one item, so a shingle that many items share is not joined with all of them.
    asked = starts.join(items, "copy").select("row", "copy", "item", "width", "spans", "shift", (F.col("place") + F.col("shift")).alias("at"), "shingle")
    aligned = asked.join(hits.select("row", "at", "shingle"), ["row", "at", "shingle"])
    order = Window.partitionBy("row", "copy", "shift").orderBy("at")  # no longer than the item
    runs = aligned.withColumn("run", F.col("at") - F.row_number().over(order)).groupBy("row", "copy", "shift", "run").agg(
        F.first("item").alias("item"), F.min("at").alias("start"), (F.max("at") + F.first("width") - 1).alias("end"), (F.count("*") >= F.first("spans")).alias("whole")
    )
    runs = stored(runs.where("whole").select("row", "item", "start", "end"), "occurrences")
    hit = runs.select("row", F.explode(F.sequence("start", "end")).alias("at")).distinct().groupBy("row").agg(F.count("*").alias("n_hit"))
    listed = runs.groupBy("row").agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))

    out = places.where("coalesce(at, 0) = 0").select("key", "row", F.col("n_words").cast("long").alias("n_words"))
    out = out.join(hit, "row", "left").join(listed, "row", "left").withColumn("n_hit", F.coalesce("n_hit", F.lit(0)))
    return out.select(
        F.col("key").alias(key), "n_words", "n_hit", F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.expr(f"n_hit > 0 AND {ONE_IN} * n_hit >= n_words").alias("contaminated")
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of `docs` whose document is not contaminated, with all their columns. Rows that
    share a key go together; a null key is never contaminated."""
    bad = contamination(docs, benchmark, key).where("contaminated").select(key).distinct()
    return docs.join(bad, key, "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents of the folder, with a digest of the items found."""
    found = contamination(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
