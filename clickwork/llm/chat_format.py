"""Chat conversations rendered for training, without logged snapshots.

Chat services often log a conversation again after every turn, so that each
log is a prefix of a longer one.  Every turn gets a hash of the conversation up
to it.  A conversation whose last hash also occurs inside another one is such
a prefix and goes; of equal conversations the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwork.llm.groups import join_groups
from clickwork.plans.materialize import materialize
from clickwork.plans.running import Measure, running

#: Turns in one row of rendered text; a longer conversation has several.
PART_TURNS = 4096
#: Together 124 bits, so that no two of 10^12 prefixes are likely to agree.
PREFIX_SUMS = ["sum_a", "sum_b", "sum_c", "sum_d"]
TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"


def _content() -> list:
    words = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    return [F.xxhash64(*words).alias("hash_a"), F.xxhash64(F.lit(1), *reversed(words)).alias("hash_b")]


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``hash_a``, ``hash_b`` (of the turn), ``position``
    (from 1) and PREFIX_SUMS: the rolling hash of the turns so far.

    Turns are in order of ``turn`` (null first), those of one number in order
    of their hash; repeated rows are one turn.  A conversation of any length is
    dealt to many tasks.
    """
    rows = turns.select("conv_id", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"), *_content()).distinct()
    rows = materialize(rows, "turns")
    order = ["turn", "hash_a", "hash_b"]
    placed = materialize(running(rows, order, [Measure("position", "sum", F.lit(1).cast("long"))], ["conv_id"]), "turns")
    # 31 bits each, so that no sum can overflow.
    lane = lambda seed: F.shiftrightunsigned(F.xxhash64(F.lit(seed), "position", "hash_a", "hash_b"), 33)
    sums = [Measure(name, "sum", lane(seed)) for seed, name in enumerate(PREFIX_SUMS, 2)]
    return materialize(running(placed, order, sums, ["conv_id"]), "turns")


def maximal(hashes: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``copies`` of the conversations that no
    longer one continues, from :func:`prefix_hashes`."""
    key = ["position", *PREFIX_SUMS]
    last = hashes.groupBy("conv_id").agg(F.max(F.struct(*key)).alias("last")).select("conv_id", "last.*")
    last = materialize(last, "conversations")
    # A prefix that occurs more often than conversations end with it goes on.
    passed = hashes.select(*key, F.lit(1).alias("n")).union(last.select(*key, F.lit(-1))).groupBy(*key).agg(F.sum("n").alias("n")).where("n > 0")
    ends = last.groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("conv_id").alias("copies"))
    return ends.join(passed, key, "left_anti").select("conv_id", F.col("position").alias("n_turns"), "copies")


def render(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``part`` (from 0), ``n_turns`` and ``copies`` (of the whole
    conversation) and ``text`` of every maximal conversation.

    Null roles and texts are empty.  One row holds up to PART_TURNS turns; the
    parts of a longer conversation follow each other.
    """
    hashes = prefix_hashes(turns)
    kept = join_groups(hashes.select("conv_id", "turn", "hash_a", "hash_b", "position"), maximal(hashes), ["conv_id"], "position")
    before, between, after = TURN.replace("{text}", "{role}").split("{role}")
    said = F.concat(F.lit(before), F.coalesce("role", F.lit("")), F.lit(between), F.coalesce("text", F.lit("")), F.lit(after))
    texts = turns.select("conv_id", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"), *_content(), said.alias("said"))
    # Repeated rows have one position and are taken once.
    lines = texts.join(kept, ["conv_id", "turn", "hash_a", "hash_b"]).groupBy("conv_id", "position", "n_turns", "copies").agg(F.first("said").alias("said"))
    part = F.floor((F.col("position") - 1) / PART_TURNS).alias("part")
    parts = lines.groupBy("conv_id", part, "n_turns", "copies").agg(F.sort_array(F.collect_list(F.struct("position", "said"))).alias("lines"))
    return parts.select("conv_id", "part", "n_turns", "copies", F.array_join("lines.said", "").alias("text"))
