"""Near-duplicate documents by SimHash, found with a Golay code.

The fingerprint of a text has 64 bits.  A bit is set if it is set in more than
half of the hashes of the text's word shingles.  Fingerprints that differ in at
most three bits are linked.

Finding them: of the four 16-bit quarters, at least one has no differing bit,
and of the two 24-bit halves of the rest, at least one has no more than one.
The extended binary Golay code maps a 24-bit half to the indices of its nearest
codewords: one index up to distance 3, six at distance 4.  Any two halves that
differ in one bit share an index.  Keys made of the quarter and an index
therefore bring every linked pair together; the exact distance is then checked.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellcast.llm.common import struct, text_slices
from sellcast.llm.components import connected_components
from sellcast.session import materialize

#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the 23-bit Golay code.
GOLAY_POLYNOMIAL = 0b110001110101

SEED = 42

#: Runs up to this length are compared by shifting whole columns.
SHORT_RUN = 32


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text as an unsigned integer.

    A-Z are lower-cased, words are split at ASCII white space, and repeated
    shingles count each time.  A text with fewer words is one shingle; a text
    without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = [b" ".join(words)], 1
    else:
        shingles, n = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))), len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.dtype("<u8"), n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 65536):
        bits = np.unpackbits(hashes[i:i + 65536].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """(id, fp) per document; ``fp`` holds the 64 bits as a signed long.  A null text counts as empty."""

    def run(batches):
        for b in (part for batch in batches for part in text_slices(batch, 1)):
            fps = [fingerprint(t or b"", shingle_words) for t in b.column(1).cast(pa.binary()).to_pylist()]
            yield pa.record_batch([b.column(0), pa.array(np.array(fps, np.uint64).view(np.int64))], ["id", "fp"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(run, struct(id="long", fp="long"))


def _syndrome(word: int) -> int:
    """Remainder of the upper 23 bits by the generator, and the overall parity: 12 bits."""
    rest = word >> 1
    for shift in range(11, -1, -1):
        if rest >> (shift + 11) & 1:
            rest ^= GOLAY_POLYNOMIAL << shift
    return rest << 1 | word.bit_count() & 1


def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """``(syndromes, errors)``: the syndrome of each value of each of three
    bytes, and per syndrome the lightest error patterns, -1 where fewer than six."""
    single = [_syndrome(1 << i) for i in range(24)]
    syndromes = np.zeros((3, 256), np.int64)
    for byte in range(3):
        for value in range(256):
            for bit in range(8):
                if value >> bit & 1:
                    syndromes[byte, value] ^= single[8 * byte + bit]
    errors, found = np.full((4096, 6), -1, np.int64), np.zeros(4096, int)
    lightest = np.full(4096, 99)
    for weight in range(5):
        for places in combinations(range(24), weight):
            s = 0
            for p in places:
                s ^= single[p]
            if lightest[s] >= weight:
                lightest[s] = weight
                errors[s, found[s]] = sum(1 << p for p in places)
                found[s] += 1
    return syndromes, errors


def keys(fps: np.ndarray, tables) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)``: about 25 keys for each unsigned fingerprint."""
    syndromes, errors = tables
    rows, out = [], []
    for quarter in range(4):
        low = np.uint64(16 * quarter)
        exact = (fps >> low) & np.uint64(0xFFFF)
        below = fps & np.uint64((1 << 16 * quarter) - 1)
        above = fps >> low >> np.uint64(16)
        rest = below | above << low  # the other 48 bits
        for half in range(2):
            word = (rest >> np.uint64(24 * half) & np.uint64(0xFFFFFF)).astype(np.int64)
            s = syndromes[0, word & 255] ^ syndromes[1, word >> 8 & 255] ^ syndromes[2, word >> 16]
            row, slot = np.nonzero(errors[s] >= 0)
            index = (word[row] ^ errors[s[row], slot]) >> 12
            rows.append(row)
            out.append((quarter * 2 + half) << 28 | exact[row].astype(np.int64) << 12 | index)
    return np.concatenate(rows), np.concatenate(out)


def _forest(fps: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what the pairs within ``bits`` join, one less than nodes
    at most.  Each found node is compared only with those not reached yet."""
    left = np.arange(len(fps))
    src, dst = [], []
    while len(left) > 1:
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            now, front = front[:64], front[64:]
            near = np.bitwise_count(fps[now][:, None] ^ fps[left][None, :]) <= bits
            hit = near.any(0)
            src.append(now[near[:, hit].argmax(0)])
            dst.append(left[hit])
            front, left = np.concatenate([front, left[hit]]), left[~hit]
    none = np.zeros(0, int)
    return np.concatenate([none, *src]), np.concatenate([none, *dst])


def _links_of_runs(key: np.ndarray, fps: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs linked within runs of equal keys."""
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    lengths = np.diff(np.r_[starts, len(key)])
    long_row = np.repeat(lengths > SHORT_RUN, lengths)
    src, dst = [], []
    for d in range(1, min(SHORT_RUN, int(lengths.max(initial=1)))):
        i = np.flatnonzero((key[d:] == key[:-d]) & ~long_row[d:])
        if not len(i):
            break
        i = i[np.bitwise_count(fps[i] ^ fps[i + d]) <= bits]
        src.append(i)
        dst.append(i + d)
    for at in np.flatnonzero(lengths > SHORT_RUN):
        a, b = _forest(fps[starts[at]:starts[at] + lengths[at]], bits)
        src.append(a + starts[at])
        dst.append(b + starts[at])
    none = np.zeros(0, int)
    return np.concatenate([none, *src]), np.concatenate([none, *dst])


def fingerprint_links(distinct: DataFrame, max_bits: int = 3, block: int = 16384) -> DataFrame:
    """Links (src, dst) that connect all ids whose fingerprints differ in up
    to ``max_bits`` (0 to 3) bits, directly or by way of others.

    ``distinct`` has one id per fingerprint (id, fp).  Keys with over ``block``
    rows are cut into blocks, and each pair of blocks is compared in a task of
    its own, so that memory stays bounded and no pair is lost."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys find pairs up to three differing bits")

    def keyed(batches):
        tables = golay_tables()
        for b in batches:
            ids, fps = b.column(0).to_numpy(zero_copy_only=False), b.column(1).to_numpy(zero_copy_only=False)
            row, key = keys(fps.view(np.uint64), tables)
            yield pa.record_batch([pa.array(key), pa.array(ids[row]), pa.array(fps[row])], ["key", "id", "fp"])

    def linked(batches):
        rest = None
        for b in batches:
            cols = [b.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            if rest is not None:
                cols = [np.concatenate(x) for x in zip(rest, cols)]
            cut = int(np.searchsorted(cols[0], cols[0][-1])) if len(cols[0]) else 0  # the last run may go on
            rest = [c[cut:] for c in cols]
            yield found(*(c[:cut] for c in cols))
        if rest is not None:
            yield found(*rest)

    def found(key, ids, fps):
        a, b = _links_of_runs(key, fps.view(np.uint64), max_bits) if len(key) else (np.zeros(0, int),) * 2
        pairs = np.unique(np.stack([ids[a], ids[b]]), axis=1) if len(a) else np.zeros((2, 0), np.int64)
        return pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], ["src", "dst"])

    rows = materialize(distinct.select("id", "fp").mapInArrow(keyed, struct(key="long", id="long", fp="long")))
    hot = rows.groupBy("key").count().where(F.col("count") > block) \
        .select("key", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    usual, blocks = rows, materialize(hot)
    if not blocks.isEmpty():
        cut = rows.join(blocks, "key")
        own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
        # The key of a block pair is negative and a hash: a rare clash only adds comparisons.
        pair = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(
            F.least(own, j).alias("a"), F.greatest(own, j).alias("b"))))
        cut = cut.select("key", "id", "fp", pair.alias("pair")) \
            .select((-F.abs(F.xxhash64("key", "pair.a", "pair.b"))).alias("key"), "id", "fp")
        usual = rows.join(blocks, "key", "left_anti").unionByName(cut)
    return usual.repartition("key").sortWithinPartitions("key").mapInArrow(linked, struct(src="long", dst="long"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                   max_bits: int = 3) -> DataFrame:
    """(id_col, fp, component_id) for every document: the smallest id reachable
    by links between fingerprints, its own included.

    Null and empty texts share fingerprint 0 and are linked like any other.
    Equal fingerprints are one node, so a large group of copies costs no pairs.
    Rows with a null id take the component of their fingerprint, null if all
    its ids are null; repeated rows come back as often as they are given."""
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    nodes = materialize(prints.groupBy("fp").agg(F.min("id").alias("id")))
    groups = connected_components(fingerprint_links(nodes.where("id is not null"), max_bits))
    named = nodes.join(groups, "id", "left").select("fp", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fp").select(F.col("id").alias(id_col), "fp", "component_id")
