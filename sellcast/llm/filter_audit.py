"""How quality filters overlap: what each one removes, in every order of use.

Every document gets a mask of the filters that it fails.  Documents are then
counted by mask, and all orders of the filters are worked out from these few
counts instead of from the documents.

Repeated texts are found with a counting Bloom filter.  Each text adds one to
two counters; tasks count their own texts and the shuffle adds the counts up.  A
text with a counter that stands at one is certainly unique.  Only the others are
shuffled and compared in full.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellcast.session import materialize

#: The filters and what fails them: few words, few distinct words, many
#: capitals, odd characters, a text that a smaller id has too.
FILTERS = "ABCDE"

SPACE = r"[\x20\x09-\x0D]+"

#: Counters in one row of the Bloom filter, as many as fit Spark's bitmaps.
ROW_CELLS = 32768


def failed_filters(text) -> "F.Column":
    """Bits of the filters A to D that ``text`` fails."""
    words = F.array_remove(F.split(text, SPACE), "")
    n, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = (n < 200, 100 * distinct < 50 * n, 100 * capitals > 2 * F.length(text), text.rlike("[#$%&*|]"))
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def _cells(print_, rows: int) -> tuple["F.Column", list["F.Column"]]:
    """The filter row of a fingerprint and the two counters in it."""
    mixed = F.xxhash64(print_)
    return F.pmod(print_, F.lit(rows)), [F.pmod(F.shiftright(mixed, s), F.lit(ROW_CELLS)).cast("int") for s in (0, 20)]


def shared_counters(prints: DataFrame, rows: int) -> DataFrame:
    """(row, shared): a bitmap of the counters above one in each filter row.

    ``prints`` has one row ``print`` per text."""
    row, cells = _cells(F.col("print"), rows)
    counted = prints.select(row.alias("row"), F.explode(F.array_distinct(F.array(*cells))).alias("cell")) \
        .groupBy("row", "cell").count()
    return counted.where("count > 1").groupBy("row").agg(F.bitmap_construct_agg("cell").alias("shared"))


def _is_set(bitmap, cell) -> "F.Column":
    byte = F.conv(F.hex(F.substring(bitmap, (cell / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return F.getbit(byte, cell % 8) == 1


def sketch_rows(texts: int, counters: int = 16, most_bytes: int = 64 << 20) -> int:
    """Rows of the filter for so many texts: ``counters`` for each, but no more
    than ``most_bytes`` in all, since every executor holds the bitmaps."""
    return max(1, min(-(-texts * counters // ROW_CELLS), most_bytes * 8 // ROW_CELLS))


def possible_repeats(rows: DataFrame, shared: DataFrame, n: int) -> DataFrame:
    """The ``rows`` whose fingerprint ``print`` shares both its counters."""
    row, cells = _cells(F.col("print"), n)
    return rows.join(F.broadcast(shared), row == F.col("row")) \
        .where(_is_set(F.col("shared"), cells[0]) & _is_set(F.col("shared"), cells[1])).drop("row", "shared")


def failure_masks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """(id, part, mask) for every document, ``mask`` with one bit for each of
    ``FILTERS`` that it fails.

    A null text is empty and a null part the part ''.  A document without an id
    has no smaller id, so it never fails as a copy; two rows with the same text
    and the smallest id both pass.  The Bloom filter stops growing at
    ``sketch_rows``; beyond that more unique texts are compared, with the same result."""
    text, doc_id = F.coalesce(F.col(text_col), F.lit("")), F.col(id_col).alias("id")
    flags = materialize(docs.select(doc_id, F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                                    failed_filters(text).alias("mask"), F.xxhash64(text).alias("print")))
    n = sketch_rows(flags.count())
    shared = materialize(shared_counters(flags.select("print"), n))
    texts = possible_repeats(docs.select(doc_id, text.alias("text"), F.xxhash64(text).alias("print")), shared, n)
    firsts = texts.groupBy("text").agg(F.min("id").alias("id"), F.first("print").alias("print")).select("id", "print")
    later = possible_repeats(flags.where("id is not null").select("id", "print").distinct(), shared, n) \
        .join(firsts, ["id", "print"], "left_anti").withColumn("copy", F.lit(1 << FILTERS.index("E")))
    return flags.join(later, ["id", "print"], "left") \
        .select("id", "part", (F.col("mask") + F.coalesce("copy", F.lit(0))).alias("mask"))


def mask_counts(masks: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(part, mask, n, good, toxic): how many documents of a part fail exactly
    these filters, and how many of them ``labels`` (id_col, quality, toxic) calls
    good or toxic.  Of repeated label rows the larger values count."""
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")) \
        .agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return masks.join(known, "id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.count(F.when(F.col("quality") == 1, 1)).alias("good"),
        F.count(F.when(F.col("toxic") == 1, 1)).alias("toxic"))


def filter_orders(counts: DataFrame) -> DataFrame:
    """What every filter removes in every order of use, from ``mask_counts``.

    One row per part, ``filter_order`` and ``step``.  ``kept`` documents pass up to
    this step and ``removed`` ones fail first here; ``redundant`` ones fail here but
    went before, ``unique_fails`` fail nothing else.  ``good_lost`` and ``toxic_lost``
    are labelled documents removed here.  ``shapley`` adds up what the filter
    removes over all orders: a document failing k filters falls to each of them in
    one k-th of the orders."""
    orders = ["".join(o) for o in permutations(FILTERS)]
    steps = counts.withColumn("filter_order", F.explode(F.array(*map(F.lit, orders)))) \
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    at = [F.instr("filter_order", name) for name in FILTERS]
    before = sum((F.when(a < F.col("step"), 1 << i).otherwise(0) for i, a in enumerate(at)), F.lit(0))
    own = sum((F.when(a == F.col("step"), 1 << i).otherwise(0) for i, a in enumerate(at)), F.lit(0))
    steps = steps.withColumn("gone", F.col("mask").bitwiseAND(before) > 0).withColumn("own", own) \
        .withColumn("fails", F.col("mask").bitwiseAND(F.col("own")) > 0)

    def total(name, condition, value=F.col("n")):
        return F.sum(F.when(condition, value).otherwise(0)).cast("long").alias(name)

    removed = F.col("fails") & ~F.col("gone")
    share = (F.col("n") * len(orders) / F.greatest(F.bit_count("mask"), F.lit(1))).cast("long")
    return steps.groupBy("part", "filter_order", "step").agg(
        total("kept", ~F.col("gone") & ~F.col("fails")), total("removed", removed),
        total("redundant", F.col("fails") & F.col("gone")), total("unique_fails", F.col("mask") == F.col("own")),
        total("good_lost", removed, F.col("good")), total("toxic_lost", removed, F.col("toxic")),
        total("shapley", F.col("fails"), share))
