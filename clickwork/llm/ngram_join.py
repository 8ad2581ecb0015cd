"""Near-duplicate documents: a grouped prefix join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  In any common order of all shingles, two such sets share one among
their first few (the prefix), so only documents with a common prefix shingle
are compared.  The order puts shingles that many documents share last, which
keeps passages that run through the corpus out of the prefixes.

1. Documents with equal sets collapse into one class.
2. Classes with identical prefixes and set size collapse into one group, which
   enters the index once.
3. Within each prefix shingle's list, every group is first compared with one
   leader, the group with the fewest rarer shingles.  Most near copies are
   connected then, and only members of different components are still paired.
4. Size, place in the prefix and small sketches of the sets rule out most pairs;
   groups are expanded, and the rest is verified on the whole sets.

No link between different texts is lost, and a group of many near copies never
becomes all its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwork.llm.arrow_text import list_column, map_text, shingles, slices
from clickwork.llm.groups import connected, join_groups
from clickwork.plans.joins import lookup_join
from clickwork.plans.materialize import materialize

#: Most shingles that the order may put last (8 MB), and the number of
#: occurrences from which one may be.
COMMON, COMMON_FROM = 1 << 20, 8
#: Bits of a set's sketch, each the parity of the shingles that fall on it.
SKETCH_BITS = 2048


def common_shingles(docs: DataFrame, width: int, percent: int) -> np.ndarray:
    """The most frequent shingles, rarest first, as signed 64-bit integers.

    Tasks report what would be in the prefixes if shingles were in order of
    their hash, and what occurs in several documents of a slice.  The result
    only decides in which order shingles are compared, so a shingle missed or
    miscounted costs time, never a link.
    """

    def work(batches):
        for batch in slices(batches):
            sets = [np.zeros(0, np.uint64), *shingles(batch["text"], width)]
            found, count = np.unique(np.concatenate(sets), return_counts=True)
            many = count > 1
            many[np.searchsorted(found, np.concatenate([s[:prefix_size(len(s), percent)] for s in sets]))] = True
            yield pa.RecordBatch.from_pydict({"shingle": pa.array(found[many].view(np.int64)), "n": pa.array(count[many])})

    counts = map_text(docs.select("text"), work, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    counts = materialize(counts.where(F.col("n") >= COMMON_FROM), "common-shingles")
    levels = counts.groupBy(F.floor(F.log2("n")).alias("level")).count().orderBy(F.desc("level")).collect()
    least, total = 62, 0
    for row in levels:
        total += row["count"]
        if total > COMMON:
            break
        least = row["level"]
    rows = counts.where(F.col("n") >= 2**least).toArrow()
    order = np.lexsort((rows["shingle"].to_numpy(), rows["n"].to_numpy()))
    return rows["shingle"].to_numpy()[order]


def prefix_size(n: int, percent: int) -> int:
    """How many of ``n`` shingles are in the prefix: one more than may be
    missing from a similar set."""
    return n - -(-percent * n // 100) + 1 if n else 0


def index_documents(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``n`` (shingles), ``set_a`` and ``set_b`` (a 128-bit digest of
    the set), ``prefix`` and ``sketch`` (32 numbers of 64 parity bits)."""
    common = common_shingles(docs, width, percent).view(np.uint64)
    by_value = np.argsort(common)
    shared = docs.sparkSession.sparkContext.broadcast((common[by_value], by_value))

    def work(batches):
        known, rank = shared.value
        for batch in slices(batches):
            sets = shingles(batch["text"], width)
            flat = np.concatenate([np.zeros(0, np.uint64), *sets])
            place = np.minimum(np.searchsorted(known, flat), max(0, len(known) - 1))
            last = known[place] == flat if len(known) else np.zeros(len(flat), bool)
            out, bits, at = [], np.zeros((len(sets), SKETCH_BITS), np.uint8), 0
            sums = np.zeros((2, len(sets)), np.int64)
            for d, found in enumerate(sets):
                here = slice(at, at := at + len(found))
                size = prefix_size(len(found), percent)
                prefix = found[~last[here]][:size]
                if len(prefix) < size:
                    often = np.sort(rank[place[here][last[here]]])[:size - len(prefix)]
                    prefix = np.append(prefix, common[often])
                out.append(prefix.view(np.int64))
                bits[d] = np.bincount((found % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
                sums[0, d] = found.sum(dtype=np.uint64).view(np.int64)
                sums[1, d] = (found * found ^ found >> np.uint64(32)).sum(dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n": pa.array(np.array([len(s) for s in sets], np.int64)), "set_a": pa.array(sums[0]), "set_b": pa.array(sums[1]),
                "prefix": list_column(out, pa.int64()), "sketch": list_column(list(np.packbits(bits, 1).view(np.int64)), pa.int64())})

    return map_text(docs.select("doc_id", "text"), work, "doc_id long, n long, set_a long, set_b long, prefix array<long>, sketch array<long>")


def _may_link(percent: int) -> Column:
    """Whether what follows a common shingle in both sets can make them similar
    (``n``, ``at``: size and place on one side, ``n2``, ``at2`` on the other)."""
    most = F.least(F.col("n") - F.col("at"), F.col("n2") - F.col("at2"))
    return most * (100 + percent) >= (F.col("n") + F.col("n2")) * percent


def _sketches_allow(percent: int) -> Column:
    """Whether two sets can be similar by their sketches (``n``, ``sketch`` and
    ``n2``, ``sketch2``), which differ in no more bits than the sets in shingles."""
    apart = F.aggregate(F.zip_with("sketch", "sketch2", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    return apart * (100 + percent) <= (F.col("n") + F.col("n2")) * (100 - percent)


def sketches_allow(pairs: DataFrame, index: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that their sketches don't rule out."""
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    known = materialize(lookup_join(index.select("doc_id", "n", "sketch"), ids, "doc_id", "left_semi"), "sketches")
    for side, number in (("a", ""), ("b", "2")):
        pairs = pairs.join(known.select(F.col("doc_id").alias(side), F.col("n").alias(f"n{number}"), F.col("sketch").alias(f"sketch{number}")), side)
    return pairs.where(_sketches_allow(percent)).select("a", "b")


def verify(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole shingle sets are similar enough."""

    def work(batches):
        for batch in slices(batches):
            sets = [s.view(np.int64) for s in shingles(batch["text"], width)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "found": list_column(sets, pa.int64())})

    pairs = materialize(pairs, "pairs")
    needed = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = lookup_join(docs.select("doc_id", "text"), needed, "doc_id", "left_semi")
    sets = materialize(map_text(texts, work, "doc_id long, found array<long>"), "sets")
    # The side with the leaders first: their sets then spread with the others.
    both = pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("found").alias("set_b")), "b").join(
        sets.select(F.col("doc_id").alias("a"), F.col("found").alias("set_a")), "a")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(shared * (100 + percent) >= (F.size("set_a") + F.size("set_b")) * percent).select("a", "b")


def _with_component(rows: DataFrame, found: DataFrame, node: str) -> DataFrame:
    named = found.select(F.col("node").alias(node), F.col("component").alias("of"))
    return rows.join(named, node, "left").withColumn("of", F.coalesce("of", node))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when ``100 * shared >= percent * all`` over their distinct
    ``width``-word shingles (words are parted by ASCII white space, A-Z count
    as a-z); the component is the smallest ``doc_id`` reachable by links.  A
    document of fewer words is one shingle; a null, empty or blank one has none
    and links with nothing.
    """
    index = materialize(index_documents(docs, width, percent), "shingle-index")
    keys = ["n", "set_a", "set_b"]
    classes = materialize(index.where("n > 0").groupBy(*keys).agg(F.min("doc_id").alias("doc"), F.first("prefix").alias("prefix")), "classes")

    # Groups: identical prefix and size.
    same = classes.select("doc", "n", F.xxhash64("prefix").alias("start"))
    groups = same.groupBy("n", "start").agg(F.min("doc").alias("head"), F.count("doc").alias("members")).where("members > 1")
    members = materialize(join_groups(same, groups, ["n", "start"], "doc").select("doc", "head", "members"), "members")
    heads = classes.join(members, "doc", "left").where("head IS NULL OR head = doc")
    listed = heads.select("doc", "n", F.coalesce("members", F.lit(1)).alias("members"), F.posexplode("prefix").alias("at", "shingle")).repartition("shingle")
    leaders = listed.groupBy("shingle").agg(F.min(F.struct("at", "doc", "n")).alias("leader"), F.sum("members").alias("size")).where("size > 1").drop("size")
    lists = materialize(listed.drop("members").join(leaders, "shingle"), "prefix-lists")

    # Every group against the leader that it meets most often.
    led = lists.select("doc", "n", "at", F.col("leader.doc").alias("b"), F.col("leader.n").alias("n2"), F.col("leader.at").alias("at2"))
    led = led.where(F.col("doc") != F.col("b")).where(_may_link(percent)).groupBy("doc", "b").count()
    led = led.groupBy(F.col("doc").alias("a")).agg(F.max(F.struct("count", "b"))["b"].alias("b"))
    led = materialize(led.union(members.where("doc != head").select("doc", "head")), "pairs")
    links = verify(sketches_allow(led, index, percent), docs, width, percent)
    found = connected(links)

    # All that may link across components.  Groups are expanded: a member can be
    # similar to a document that its group's head isn't similar to.
    apart = members.where("doc != head").select("doc", "head")
    lists = lists.drop("leader")
    expanded = lists.withColumnRenamed("doc", "head").join(apart, "head").select(*lists.columns)
    lists = materialize(_with_component(lists.union(expanded), found, "doc"), "prefix-lists")
    sizes = lists.groupBy("shingle", "of").count().groupBy("shingle").agg(F.max(F.struct("count", "of"))["of"].alias("main"), F.count("of").alias("parts"))
    open_lists = lists.join(sizes.where("parts > 1"), "shingle").drop("parts")
    # Sketches travel with these lists, so that pairs of one origin that have grown apart are never made.
    ids = materialize(open_lists.select(F.col("doc").alias("doc_id")).distinct(), "open-documents")
    sketches = materialize(lookup_join(index.select("doc_id", "sketch"), ids, "doc_id", "left_semi"), "sketches")
    open_lists = materialize(open_lists.join(sketches.withColumnRenamed("doc_id", "doc"), "doc"), "open-lists")
    other = open_lists.select("shingle", *[F.col(c).alias(f"{c}2") for c in ("doc", "n", "at", "of", "sketch")])
    pairs = open_lists.where("of != main").join(other, "shingle").where("of != of2").where(_may_link(percent)).where(_sketches_allow(percent))
    pairs = pairs.select(F.greatest("doc", "doc2").alias("a"), F.least("doc", "doc2").alias("b")).distinct()
    more = verify(pairs, docs, width, percent)
    found = connected(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    named = _with_component(classes.select(*keys, "doc"), found, "doc").select(*keys, F.col("of").alias("component_id"))
    linked = join_groups(index.where("n > 0").select("doc_id", *keys), named, keys)
    alone = index.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return linked.select("doc_id", "n", "component_id").union(alone).withColumnRenamed("n", "n_shingles")
