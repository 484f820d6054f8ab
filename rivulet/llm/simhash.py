"""Near-duplicate documents by SimHash, linked through a generalised pigeonhole search.

Fingerprints of two near copies differ in few of 64 bits. The bits are dealt
into parts, bits that vary together into the same one. If two fingerprints
differ in at most ``d`` bits, then for any thresholds that add up to
``d - parts + 1`` there is a part in which they differ by no more than its
threshold. A dynamic programme picks the thresholds that promise the fewest
candidates; each part is then probed within its threshold and every candidate
is verified on all 64 bits.

Work never grows with the square of a group. Equal fingerprints are one.
Fingerprints of a crowded probe value are linked by a shared neighbour
instead of pair by pair: two of them differ in at most two bits exactly if
some 64-bit value is within one bit of both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rivulet.session import checkpoint_root

SEED = 42
SAMPLE = 20_000  # fingerprints that parts and thresholds are chosen by; results do not depend on them
CROWD = 64  # fingerprints of one probe value that are still compared pair by pair


def fingerprint(text: str | None, shingle: int) -> int:
    """64 majority bits over the hashes of all word shingles; zero without words."""
    words = (text or "").encode().lower().split()  # of bytes: only A-Z change, only ASCII white space parts
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    last = max(len(words) - shingle, 0)
    spans = zip(starts[:last + 1], starts[min(shingle, len(words)):])
    hashes = np.array([xxh64_intdigest(joined[a:b - 1], SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(shingle: int):
    """A column function from text to its SimHash, as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return simhash


@dataclass
class Part:
    """Some of the 64 bits, and how many of them may differ between a value and its probes."""

    bits: list[int]
    threshold: int

    @property
    def mask(self) -> int:
        return _signed(sum(1 << b for b in self.bits))

    def flips(self) -> list[int]:
        """What to exclusive-or to a fingerprint to reach each value within the threshold."""
        return [_signed(sum(1 << b for b in some)) for size in range(self.threshold + 1)
                for some in combinations(self.bits, size)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def plan_parts(sample: np.ndarray, total: int, distance: int) -> list[Part]:
    """Parts of correlated bits, with the thresholds of least estimated work for ``total`` fingerprints.

    Every number of parts up to ``distance + 1`` is considered. Work is the
    number of candidates, carried on from the pairs of the sample, plus the
    probes sent out.
    """
    sample = sample if len(sample) else np.zeros(1, np.uint64)
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    spread = bits.std(0)
    centred = (bits - bits.mean(0)) / np.where(spread > 0, spread, 1)
    together = np.abs(centred.T @ centred) / max(len(sample), 1)
    best: tuple[float, list[Part]] = (np.inf, [])
    for parts in range(1, distance + 2):
        groups = _group_bits(together, parts)
        costs = [[_work(sample, group, t, total) for t in range(distance + 1)] for group in groups]
        # budget[s]: least work of the parts so far whose thresholds, each plus one, add up to s.
        budget: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for cost in costs:
            grown: dict[int, tuple[float, list[int]]] = {}
            for used, (work, chosen) in budget.items():
                for t in range(-1, distance + 1):
                    option = (work + (cost[t] if t >= 0 else 0.0), [*chosen, t])
                    key = used + t + 1
                    if key <= distance + 1 and (key not in grown or option < grown[key]):
                        grown[key] = option
            budget = grown
        work, thresholds = budget[distance + 1]
        if work < best[0]:
            best = work, [Part(g, t) for g, t in zip(groups, thresholds) if t >= 0]
    return best[1]


def _group_bits(together: np.ndarray, parts: int) -> list[list[int]]:
    """Deal 64 bits into equal parts, each grown by the bit that varies most with those it has."""
    left, groups = set(range(64)), []
    for k in range(parts):
        size = (64 * (k + 1)) // parts - (64 * k) // parts
        group = [max(sorted(left), key=lambda b: together[b, sorted(left)].sum())]
        while len(group) < size:
            group.append(max(sorted(left - set(group)), key=lambda b: together[b, group].sum()))
        left -= set(group)
        groups.append(sorted(group))
    return groups


def _work(sample: np.ndarray, bits: list[int], threshold: int, total: int) -> float:
    """Estimated candidates and probes of one part among ``total`` fingerprints."""
    kept = sample & np.uint64(sum(1 << b for b in bits))
    pairs = 0.0
    if threshold < 2:
        for drop in [[], *([b] for b in bits if threshold)]:
            _, n = np.unique(kept & ~np.uint64(sum(1 << b for b in drop)), return_counts=True)
            pairs += float((n.astype(float) * (n - 1) / 2).sum())
    else:  # many values are within reach: compare some pairs directly
        half = len(kept) // 2
        near = np.bitwise_count(kept[:half] ^ kept[half:2 * half]) <= threshold
        pairs = float(near.mean() if half else 0) * len(sample) ** 2 / 2
    probes = len(Part(bits, threshold).flips())
    likely = max(pairs / max(len(sample), 1) ** 2, probes / 2.0 ** (len(bits) + 1))
    return likely * float(total) ** 2 + probes * float(total)


def near_pairs(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``a`` > ``b`` that connect all fingerprints ``fp`` within ``distance`` bits of each other.

    ``prints`` holds each fingerprint once. Any two at that distance are
    linked directly or through others that are just as near.
    """
    if not 0 <= distance <= 2:
        raise ValueError("distances of 0 to 2 bits are supported")
    total = prints.count()
    drawn = F.shiftrightunsigned(F.xxhash64("fp"), 11) / 2.0**53
    sample = prints.where(drawn * total < 2 * SAMPLE).orderBy(F.xxhash64("fp")).limit(SAMPLE).toArrow()["fp"].to_numpy().view(np.uint64)
    links = []
    for part in plan_parts(sample, total, distance):
        value = F.col("fp").bitwiseAND(F.lit(part.mask))
        sizes = prints.groupBy(value.alias("value")).count()
        held = prints.select("fp", value.alias("value"))
        reach = held.select("fp", F.explode(F.array(*map(F.lit, part.flips()))).alias("flip"))
        probes = reach.select(F.col("fp").alias("other"), F.col("fp").bitwiseAND(F.lit(part.mask))
                              .bitwiseXOR(F.col("flip")).alias("value"))
        thin = held.join(sizes.where(F.col("count").between(2 if part.threshold == 0 else 1, CROWD)).select("value"), "value")
        links.append(thin.join(probes, "value")
                     .where((F.col("fp") < F.col("other")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= distance))
                     .select(F.col("other").alias("a"), F.col("fp").alias("b")))
        crowded = sizes.where(F.col("count") > CROWD).select("value")
        links.append(_through_neighbours(probes.join(crowded, "value").select(F.col("other").alias("fp")).distinct(),
                                         distance))
    found = links[0]
    for more in links[1:]:
        found = found.unionAll(more)
    return found.distinct()


def _through_neighbours(prints: DataFrame, distance: int) -> DataFrame:
    """Link fingerprints to the least one that shares a value within one bit; no pairs are listed."""
    flips = [0, *(_signed(1 << b) for b in range(64))][:1 + 64 * (distance > 0)]
    near = prints.select("fp", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
    near = near.select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("value"))
    if distance < 2:  # then the shared value is one of the fingerprints themselves
        links = near.join(prints.select(F.col("fp").alias("value")), "value")
        return links.select(F.greatest("fp", "value").alias("a"), F.least("fp", "value").alias("b")).where("a > b")
    # At most 65 fingerprints are within one bit of a value.
    groups = near.groupBy("value").agg(F.collect_set("fp").alias("members")).where(F.size("members") > 1)
    return (groups.select(F.array_min("members").alias("b"), F.explode("members").alias("a"))
            .where("a > b").select("a", "b").distinct())


def components(links: DataFrame) -> DataFrame:
    """The least ``root`` that each node ``a`` of the links ``a`` > ``b`` can reach.

    Rounds of re-linking a node's neighbours to the least of them, first the
    greater ones, then the others, until each node links to its root alone.
    The number of rounds grows with the logarithm of the longest chain. Links
    are written to the checkpoint folder after each round.
    """
    checkpoint_root(links.sparkSession)
    links, before = links.checkpoint(), None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        up = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a")
        links = (down.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
                 .unionAll(down.select("a", F.col("m").alias("b"))).distinct().checkpoint())
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select("a", F.col("b").alias("root"))
        before = now


def with_roots(prints: DataFrame, distance: int) -> DataFrame:
    """Add the ``root`` fingerprint of its group to each row; ``prints`` holds each ``fp`` once."""
    roots = components(near_pairs(prints.select("fp"), distance)).withColumnRenamed("a", "fp")
    return prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every document.

    ``component_id`` is the least ``doc_id`` reachable over fingerprints that
    differ in at most ``distance`` bits. Texts without words have fingerprint
    zero and are linked like any other; a null ``doc_id`` takes part but names
    no group. Repeated rows stay repeated.
    """
    checkpoint_root(docs.sparkSession)
    hashed = docs.select("doc_id", fingerprints(shingle)("text").alias("fp")).checkpoint()
    joined = with_roots(hashed.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint(), distance)
    named = joined.join(joined.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return hashed.join(named.select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row of each group of near copies: that of least ``doc_id``, or one without if none has any.

    Rows are told apart by ``doc_id`` and text, so ids may be null or repeated.
    """
    checkpoint_root(docs.sparkSession)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash"))
    hashed = docs.select(row.alias("row"), fingerprints(shingle)("text").alias("fp")).checkpoint()
    # Rows of equal fingerprints are in one group, so the least of them can stand for all.
    first = with_roots(hashed.groupBy("fp").agg(F.min("row").alias("row")).checkpoint(), distance)
    kept = first.groupBy("root").agg(F.min("row").alias("row")).select("row")
    # The input's own columns travel in a struct, so that none can clash with `row`.
    whole = docs.select(row.alias("row"), F.struct("*").alias("own")).join(kept, "row", "left_semi")
    return whole.dropDuplicates(["row"]).select("own.*")


def hexadecimal(fp: Column) -> Column:
    """16 lower-case hexadecimal digits of a signed 64-bit integer."""
    return F.lpad(F.lower(F.hex(fp)), 16, "0")


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", hexadecimal(F.col("fp")).alias("fingerprint"), "component_id")
