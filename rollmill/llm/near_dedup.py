"""Near-duplicate documents by weighted MinHash.

A text is the multiset of its five-word shingles; two texts are near-duplicates when
the weighted Jaccard similarity of their multisets (shared occurrences over all) is at
least ``SIMILARITY``. Case and what stands between words don't count.

* Texts with the same words are one class at once, whatever their number.
* BagMinHash: each shingle's weight, its count, is cut into levels. Levels form a
  hierarchy of ranges that double in size, and each range has a Poisson process of its
  own whose points carry a time, a level and a register of the signature. The points at
  levels below the count are the text's; a register keeps the earliest. Two signatures
  then agree in a register with a probability equal to the similarity, without bias.
* Bands of registers put similar texts into common buckets. In small buckets all texts
  are compared. In a large one, every text is compared with the bucket's hub, the text
  that shares most buckets with others, such as the original of many edited copies; finer
  buckets, made of two bands each, give the texts that are far from the hub hubs of
  their own. So the comparisons grow with the number of texts, not of pairs.
* Texts of a large bucket that the hubs leave in different groups, such as letters on one
  template, are then all compared with each other, in blocks of bounded size. Only texts
  known to be in one group are spared, so every pair that shares a bucket is decided.
* Each comparison counts the exact overlap of the two multisets. Links that hold are
  joined to groups, so a group may hold texts linked only through others.

A null or empty text, or one without words, is a near-duplicate only of texts equal to
it. A text under five words is a single shingle. Of each group the row with the smallest
``doc_id`` stays (null ids last). An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollmill.llm.components import connected_components
from rollmill.llm.shingles import U, mix, shingle_hashes, word_hashes
from rollmill.llm.tables import read_table, small_batches, text_or_empty, write_working_table

SIMILARITY = 0.8
#: At the least similarity, a pair shares no bucket once in 14,000 times.
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
#: Texts in a bucket up to which all are compared.
SMALL_BUCKET = 6
#: Texts compared with one copy of a hub in a task.
HUB_PART = 200
#: Texts in a block of a large bucket, and the words for which a text counts as one more.
BLOCK, BLOCK_WORDS = 500, 2000
#: Shingles counted at a time when all texts of two blocks are compared.
COUNTED = 4096
STEP = U(0x9E3779B97F4A7C15)


def bag_minhash(bags: list[np.ndarray], registers: int = REGISTERS) -> np.ndarray:
    """The signatures of several multisets (none empty), given with repeats."""
    signatures = np.full((len(bags), registers), np.inf)
    expected = 7.0  # points for each register; few signatures need more
    todo = np.arange(len(bags))
    processes = [_processes(bag) for bag in bags]
    while len(todo):
        limit = np.array([registers * expected / len(bags[i]) for i in todo])
        owner = np.repeat(np.arange(len(todo)), [len(processes[i][0]) for i in todo])
        seed, low, count = (np.concatenate([processes[i][k] for i in todo]) for k in range(3))
        width = np.maximum(low, 1.0)
        time = np.zeros(len(seed))
        found = np.full(len(todo) * registers, np.inf)
        while len(seed):
            seed = seed + STEP
            time = time - np.log(((mix(seed) >> U(11)) + U(1)) * 2.0**-53) / width
            on = np.flatnonzero(time < limit[owner])
            owner, seed, low, count, width, time = (x[on] for x in (owner, seed, low, count, width, time))
            place = mix(seed ^ U(0x5851F42D4C957F2D))
            own = np.flatnonzero(low + width * ((place >> U(11)) * 2.0**-53) < count)
            np.minimum.at(found, owner[own] * registers + (place[own] % U(registers)).astype(np.int64), time[own])
        found = found.reshape(-1, registers)
        signatures[todo] = found
        todo = todo[np.isinf(found).any(axis=1)]
        expected *= 3
    return signatures


def _processes(bag: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seed, lowest level and count for each shingle and range of levels up to its count."""
    shingles, counts = np.unique(bag, return_counts=True)
    seeds, lows, tops = [shingles], [np.zeros(len(shingles))], [counts]
    low = 1
    while low < counts.max():
        above = counts > low
        seeds.append(mix(shingles[above] + U(low)))
        lows.append(np.full(len(seeds[-1]), float(low)))
        tops.append(counts[above])
        low *= 2
    return np.concatenate(seeds), np.concatenate(lows), np.concatenate(tops)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    parts = signatures.view(U).reshape(len(signatures), BANDS, ROWS)
    keys = np.tile(np.arange(BANDS, dtype=U), (len(signatures), 1))
    for row in range(ROWS):
        keys = mix(keys * STEP + parts[:, :, row])
    return keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.as_py() for text in batch["text"]]
        words = [word_hashes(text) for text in texts]
        classes = [hashlib.blake2b(w.tobytes() or t.encode(), digest_size=16, person=b"words" if len(w) else b"text").digest() for t, w in zip(texts, words)]
        full = [i for i, w in enumerate(words) if len(w)]
        keys: list = [None] * len(texts)
        if full:
            for i, k in zip(full, band_keys(bag_minhash([shingle_hashes(words[i]) for i in full]))):
                keys[i] = k
        yield pa.RecordBatch.from_pydict(
            {
                "row": batch["row"],
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "node": pa.array(classes, pa.binary()),
                "words": pa.array([len(w) for w in words], pa.int64()),
                "bands": pa.array(keys, pa.list_(pa.int64())),
            }
        )


def sketch_documents(documents: DataFrame) -> DataFrame:
    """For each row a class of equal words (``node``) and the keys of its bands."""
    small_batches(documents.sparkSession)
    text = text_or_empty()
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), text.alias("text")
    )
    schema = "row long, doc_id long, text_hash long, node binary, words long, bands array<long>"
    return write_working_table(rows.mapInArrow(_sketch, schema), "near-dedup-sketches")


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """``bucket``, ``node``, ``words`` and the ``size`` of every bucket with several of the ``nodes``."""
    buckets = nodes.select("node", "words", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    return write_working_table(buckets.join(sizes, "bucket"), "near-dedup-buckets")


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Pairs ``hub``, ``node`` of similar signatures, from the ``shared`` buckets."""
    degrees = shared.groupBy("node").agg(
        F.sum("size").alias("degree"),
        F.sort_array(F.collect_set(F.when(F.col("size") > SMALL_BUCKET, F.col("bucket")))).alias("large"),
    )
    small = shared.filter(F.col("size") <= SMALL_BUCKET).groupBy("bucket").agg(F.sort_array(F.collect_set("node")).alias("nodes"))
    every = small.select(F.posexplode("nodes").alias("at", "hub"), "nodes").select(
        "hub", F.explode(F.slice("nodes", F.col("at") + 2, F.size("nodes"))).alias("node")
    )
    # Large buckets, and finer ones of each large bucket with the next one of the same text.
    following = F.concat(F.slice("large", 2, BANDS), F.slice("large", 1, 1))
    finer = F.zip_with("large", following, lambda a, b: F.xxhash64(F.least(a, b), F.greatest(a, b)))
    crowded = degrees.filter(F.size("large") > 0).select(
        "node", "degree", F.explode(F.array_distinct(F.concat("large", finer))).alias("bucket")
    )
    hubs = crowded.groupBy("bucket").agg(F.max(F.struct("degree", "node"))["node"].alias("hub"))
    return every.unionByName(crowded.join(hubs, "bucket").select("hub", "node")).filter("hub != node").distinct()


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the texts that follow each hub with it; see ``verify``."""
    hub, bag = None, (np.zeros(0, U), np.zeros(0, np.int64))
    for batch in batches:
        linked: dict[str, list] = {"a": [], "b": []}
        for name, node, text in zip(*(batch[c].to_pylist() for c in ("hub", "node", "text"))):
            shingles, counts = np.unique(shingle_hashes(word_hashes(text)), return_counts=True)
            if node is None:
                hub, bag = name, (shingles, counts)
                continue
            assert name == hub
            _, ours, theirs = np.intersect1d(bag[0], shingles, assume_unique=True, return_indices=True)
            common = np.minimum(bag[1][ours], counts[theirs]).sum()
            if common >= SIMILARITY * (bag[1].sum() + counts.sum() - common):
                linked["a"].append(hub)
                linked["b"].append(node)
        yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.binary()) for k, v in linked.items()})


def verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` whose texts (``node``, ``text``) are similar, as ``a`` and ``b``.

    Texts are sent to their hub's: each task reads a hub's text, then those to compare
    with it, one at a time. A hub with many texts is compared in several parts.
    """
    parts = pairs.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / HUB_PART).alias("parts"))
    dealt = pairs.join(parts, "hub").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    hubs = parts.select("hub", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    rows = dealt.join(texts, "node").select("hub", "part", "node", "text").unionByName(
        hubs.join(texts.withColumnRenamed("node", "hub"), "hub").select("hub", "part", F.lit(None).cast("binary").alias("node"), "text")
    )
    sorted_rows = rows.repartition("hub", "part").sortWithinPartitions("hub", "part", F.col("node").asc_nulls_first())
    return sorted_rows.mapInArrow(_overlaps, "a binary, b binary")


def _occurrences(text: str) -> np.ndarray:
    """One hash for each shingle and each time it occurs, so that multisets compare as sets."""
    shingles = np.sort(shingle_hashes(word_hashes(text)))
    earlier = np.arange(len(shingles)) - np.searchsorted(shingles, shingles)
    return mix(shingles + earlier.astype(U) * STEP)


def _common(bags: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many elements each of the ``left`` bags shares with each of the ``right`` ones."""
    owner = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags])
    _, code, times = np.unique(np.concatenate(bags), return_inverse=True, return_counts=True)
    several = times[code] > 1
    code, owner = (np.cumsum(times > 1) - 1)[code[several]], owner[several]
    order = np.argsort(code)
    code, owner = code[order], owner[order]
    common = np.zeros((len(left), len(right)))
    for low in range(0, int((times > 1).sum()), COUNTED):
        a, b = np.searchsorted(code, [low, low + COUNTED])
        present = np.zeros((len(bags), min(COUNTED, code[-1] + 1 - low)), np.float32)
        present[owner[a:b], code[a:b] - low] = 1
        common += present[left] @ present[right].T
    return common


def _block_links(block: pa.Table) -> pa.Table:
    """Links that join the groups of similar texts in one block or across two; see ``crowd_links``."""
    nodes, second = block["node"].to_pylist(), np.array(block["second"].to_pylist())
    bags = [_occurrences(text.as_py()) for text in block["text"]]
    group = np.unique(np.array([c.hex() for c in block["component"].to_pylist()]), return_inverse=True)[1]
    left, right = np.flatnonzero(~second), np.flatnonzero(second)
    right = right if len(right) else left
    sizes = np.array([len(bag) for bag in bags])
    common = _common(bags, left, right)
    similar = common >= SIMILARITY * (sizes[left][:, None] + sizes[right] - common)
    links = []
    for i in np.flatnonzero(similar.any(axis=1)):
        a = left[i]
        while len(apart := right[similar[i] & (group[right] != group[a])]):
            links.append((nodes[a], nodes[apart[0]]))
            group[group == group[apart[0]]] = group[a]
    return pa.table({end: pa.array([link[k] for link in links], pa.binary()) for k, end in enumerate("ab")})


def crowd_links(shared: DataFrame, components: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between similar texts of large buckets that are in different ``components``.

    A component that fills a block has blocks of its own, which aren't compared with each
    other. All other blocks of a bucket are, two at a time.
    """
    members = shared.filter(F.col("size") > SMALL_BUCKET).join(components, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component"), (1 + F.col("words") / BLOCK_WORDS).alias("weight")
    )
    mixed = members.groupBy("bucket").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("content")
    ).filter("least != most")
    # Buckets with the same texts are compared once.
    mixed = mixed.groupBy("n", "content").agg(F.min("bucket").alias("bucket")).select("bucket")
    weights = members.join(mixed, "bucket").groupBy("bucket", "component").agg(F.sum("weight").alias("weight"))
    fills = F.col("weight") > BLOCK
    others = weights.groupBy("bucket").agg(F.coalesce(F.sum(F.when(~fills, F.col("weight"))), F.lit(0.0)).alias("others"))
    parts = weights.join(others, "bucket").select(
        "bucket",
        "component",
        F.when(fills, F.col("component")).otherwise(F.lit(b"")).alias("of"),
        F.ceil(F.when(fills, F.col("weight")).otherwise(F.col("others")) / BLOCK).alias("parts"),
    )
    dealt_by = F.when(F.col("of") == F.lit(b""), F.xxhash64("component")).otherwise(F.xxhash64("node"))
    dealt = write_working_table(
        members.drop("weight").join(parts, ["bucket", "component"]).select(
            "bucket", "node", "component", F.struct("of", F.pmod(dealt_by, "parts").alias("part")).alias("block")
        ),
        "near-dedup-blocks",
    )
    blocks = dealt.select("bucket", "block").distinct()
    meeting = (
        blocks.withColumnRenamed("block", "one")
        .join(blocks.withColumnRenamed("block", "other"), "bucket")
        .filter("one <= other AND (one.of != other.of OR one.of = X'')")
    )
    firsts = dealt.withColumnRenamed("block", "one").join(meeting, ["bucket", "one"]).withColumn("second", F.lit(False))
    seconds = dealt.withColumnRenamed("block", "other").join(meeting.filter("one != other"), ["bucket", "other"]).withColumn("second", F.lit(True))
    rows = firsts.unionByName(seconds).join(texts, "node")
    return rows.groupBy("bucket", "one", "other").applyInArrow(_block_links, "a binary, b binary")


def _text_key(text_hash: Column) -> Column:
    return F.xxhash64("doc_id", text_hash)


def group_documents(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``group_id``, ``group_size``, ``kept``.

    ``group_id`` is the ``doc_id`` of the row that stays.
    """
    sketches = sketch_documents(documents)
    nodes = sketches.filter("bands IS NOT NULL").groupBy("node").agg(
        F.min(F.struct(_text_key(F.col("text_hash")).alias("key"), "text_hash", "words", "bands")).alias("one")
    ).select("node", "one.*")
    shared = shared_buckets(nodes)
    pairs = write_working_table(candidate_pairs(shared), "near-dedup-pairs")
    compared = pairs.select("node").union(pairs.select("hub")).distinct()
    text = text_or_empty()
    texts = write_working_table(
        documents.select(_text_key(F.xxhash64(text)).alias("key"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
        .join(nodes.drop("words", "bands").join(compared, "node"), ["key", "text_hash"])
        .select("node", "text")
        # Repeated rows bring a text again.
        .dropDuplicates(["node"]),
        "near-dedup-texts",
    )
    components = connected_components(verify(pairs, texts))
    further = write_working_table(crowd_links(shared, components, texts), "near-dedup-links")
    if not further.isEmpty():
        known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
        components = connected_components(known.unionByName(further))
    grouped = sketches.drop("words", "bands").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = grouped.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"), F.count(F.lit(1)).alias("group_size")
    )
    return grouped.join(groups, "component").select(
        "doc_id", "text_hash", F.col("first.doc_id").alias("group_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept")
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates, columns unchanged."""
    kept = group_documents(documents).filter("kept").select(_text_key(F.col("text_hash")).alias("key"), "text_hash")
    text = text_or_empty()
    keyed = documents.select(F.struct("*").alias("document"), _text_key(F.xxhash64(text)).alias("key"), F.xxhash64(text).alias("text_hash"))
    # Rows that repeat both id and text share a key; one of them stays.
    return keyed.join(kept, ["key", "text_hash"], "left_semi").dropDuplicates(["key", "text_hash"]).select("document.*")


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and which one stays."""
    return group_documents(read_table(spark, input_dir, "documents")).drop("text_hash")
