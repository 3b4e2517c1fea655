"""Finding near-duplicate texts by the Jaccard similarity of their word shingles.

A text is the set of its runs of consecutive words.  Two texts that are similar
enough share nearly all shingles, so they must share some of the first few of
any common order; only texts that do are compared.

* The order puts rare shingles first.  A shingle is as rare as its rarest word,
  and a table of the commonest words, bounded in size, tells how rare that is.
* A rare shingle is a key by itself.  Common ones are keys only in pairs: the
  prefix grows until it makes up for the shingle that each group of pairs can
  lose without leaving a shared pair.
* Among many texts, keys shared by chance connect most of them.  So texts with
  shared keys are first compared by short sketches, which tell how much two sets
  differ at least.
* Texts that are still connected are compared exactly, in blocks of bounded size.

The table and the keys decide how much work there is, never which links exist.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navflow.llm.common import connected_components, stored
from navflow.llm.words import mixed, shingle_hashes, text_chunks, word_hashes
from navflow.operators.joins import bounded_broadcast
from navflow.runtime import ship_package

# Most entries of the table of common words (16 bytes each), which every task gets.
COMMON_WORDS = 1 << 19

# A shingle whose rarest word occurs in more documents than this is a key only in pairs.
SINGLE_KEY_DOCS = 64

# Sets of this size class (the bits of their number of shingles) and above have keys only in
# pairs: two long texts often share some rare shingle by chance, but seldom two of one group.
PAIRS_FROM_CLASS = 11

# Texts and shingles that one comparing task holds of a group, at most two blocks of these.
BLOCK_DOCS = 2000
BLOCK_SHINGLES = 4_000_000

# Texts and 64-bit words of their sketches that one task compares, at most two blocks of these.
SKETCH_DOCS = 50_000
SKETCH_WORDS = 10_000_000

# Shingles that are counted together.
RANGE_SHINGLES = 1_000_000

# Keys that one task compares at a time, about, and keys that are dealt to these ranges together.
RANGE_KEYS = 2_000_000
PORTION_KEYS = 1_000_000

_U = np.uint64


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word the number of documents of the partition with it."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        words, where = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
        return words, np.bincount(where, np.concatenate([n for _, n in held])).astype(np.int64)

    for batch in batches:
        for _, data, offsets in text_chunks(batch.column(0)):
            words, first = word_hashes(data, offsets)
            if len(words):
                own = [np.unique(words[a:b]) for a, b in zip(first[:-1], first[1:]) if b > a]
                held.append(np.unique(np.concatenate(own), return_counts=True))
        if sum(len(w) for w, _ in held) > 4_000_000:
            held[:] = [merged()]
            if len(held[0][0]) > 2_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(held[0][0].view(np.int64)), pa.array(held[0][1])], ["word", "docs"])
                held.clear()
    if held:
        words, n = merged()
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "docs"])


def common_words(texts: DataFrame, most: int = COMMON_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (sorted) and document counts of the commonest words, ``most`` at most."""
    counts = texts.mapInArrow(_word_counts, "word long, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))
    counts = stored(counts.where("docs > 1"), "word-counts")
    # Counts from 1 to 1024 are told apart, higher ones by powers of two.
    level = F.when(F.col("docs") <= 1024, F.col("docs")).otherwise(F.pow(2, F.floor(F.log2("docs"))).cast("long"))
    least, total = 1 << 62, 0
    for row in sorted(counts.groupBy(level.alias("docs")).count().collect(), key=lambda r: -r["docs"]):
        total += row["count"]
        if total > most:
            break
        least = row["docs"]
    table = counts.where(F.col("docs") >= least).toArrow()
    words = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], table["docs"].to_numpy()[order]


def may_miss(n: int, percent: int) -> int:
    """Most shingles of a set of ``n`` that a set at least ``percent`` similar lacks."""
    return n - -(-percent * n // 100)


def keys_of(shingles: np.ndarray, rarity: np.ndarray, percent: int) -> np.ndarray:
    """Keys of one set: similar sets that are not equal share at least one.

    ``rarity`` is the document count of each shingle's rarest word.  Pairs are
    only built within groups of common shingles, as many groups as half of the
    shingles that a similar set may lack.  As that number follows from the size, a
    set near the lower end of its size class has keys of the class below too.
    """
    n = len(shingles)
    need = may_miss(n, percent) + 1
    # Rarity first, then hash: the same order in every set.
    order = np.argsort((np.minimum(rarity, (1 << 20) - 1).astype(np.uint64) << _U(44)) | (shingles >> _U(20)), kind="stable")
    shingles, rare = shingles[order], rarity[order] <= SINGLE_KEY_DOCS
    keys = []
    for size_class in range((-(-percent * n // 100)).bit_length(), n.bit_length() + 1):
        salt = _U(size_class << 8)
        single = rare if size_class < PAIRS_FROM_CLASS else np.zeros(n, bool)
        if single[:need].sum() >= need:
            keys.append(mixed(shingles[:need] + salt))
            continue
        groups = max(1, (1 << (size_class - 1)) * (100 - percent) // 200)
        group = (mixed(shingles) % _U(groups)).astype(np.int64)
        common = np.flatnonzero(~single)
        gain = np.ones(n, np.int64)
        gain[common[np.unique(group[common], return_index=True)[1]]] = 0  # the first of a group makes no pair
        end = int(np.searchsorted(np.cumsum(gain), need)) + 1
        keys.append(mixed(shingles[:end][single[:end]] + salt))
        common = common[common < end]
        common = common[np.lexsort((shingles[common], group[common]))]
        members, group = mixed(shingles[common]), group[common]
        for apart in range(1, len(common)):
            pair = np.flatnonzero(group[:-apart] == group[apart:])
            if not len(pair):
                break
            keys.append(mixed(members[pair] + shingles[common[pair + apart]] + salt))
    return np.unique(np.concatenate(keys))


def sketch_of(shingles: np.ndarray) -> np.ndarray:
    """A bit for each remainder of the hashes, set if an odd number of them leave it.

    The sketches of two sets differ in at most as many bits as the sets do in shingles.  There are more bits than
    shingles, a power of two.
    """
    bits = max(64, 1 << len(shingles).bit_length())
    odd = np.bincount((shingles & _U(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def _folded(sketch: np.ndarray, words: int) -> np.ndarray:
    """The sketch of the same set with fewer bits."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, words), axis=0)


def _sets_and_keys(words_per_shingle: int, percent: int, table):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, docs = table.value
        for batch in batches:
            ids = batch.column(0)
            for at, data, offsets in text_chunks(batch.column(1)):
                words, first = word_hashes(data, offsets)
                count = np.zeros(len(words), np.int64)
                if len(common):
                    where = np.minimum(np.searchsorted(common, words), len(common) - 1)
                    count = np.where(common[where] == words, docs[where], 0)
                sizes, digests, sketches, keys = [], [], [], []
                for a, b in zip(first[:-1], first[1:]):
                    size = min(words_per_shingle, b - a)
                    if not size:
                        sizes.append(0), digests.append(None), sketches.append(None), keys.append(None)
                        continue
                    hashes, which = shingle_hashes(words[a:b], words_per_shingle, index=True)
                    rarity = count[a + which]
                    for i in range(1, size):
                        rarity = np.minimum(rarity, count[a + which + i])
                    sizes.append(len(hashes))
                    digests.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
                    sketches.append(sketch_of(hashes).tobytes())
                    keys.append(keys_of(hashes, rarity, percent).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, len(sizes)), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary()),
                     pa.array([0 if k is None else len(k) for k in keys], pa.int32()), pa.array(keys, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "digest", "sketch", "n_keys", "keys"],
                )

    return run


def _packed(values: np.ndarray) -> bytes:
    """Integers from 0 on in the fewest bytes that hold them all: first the lowest byte of each, then the next ones.

    Of sorted values the highest bytes hardly change, so they compress to next to nothing.
    """
    width = max(1, -(-int(values.max()).bit_length() // 8))
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(data: bytes, n: int) -> np.ndarray:
    """The ``n`` integers of ``_packed``."""
    values = np.zeros((n, 8), np.uint8)
    values[:, : len(data) // n] = np.frombuffer(data, np.uint8).reshape(-1, n).T
    return values.view("<u8").ravel()


_DEALT = pa.schema([("range", pa.int32()), ("n", pa.int32()), ("keys", pa.binary()), ("least", pa.int64()), ("docs", pa.binary())])


def _deal(ranges: int):
    """Deals the keys of documents to ranges, a row for each range and portion of the input.

    Of a key its range and 40 more bits are kept.  Keys that only differ in others count as shared: that costs
    a comparison, never a link.
    """

    def dealt(portion: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        keys, docs = map(np.concatenate, zip(*portion))
        place = ((keys % _U(ranges)) << _U(40)) | (keys >> _U(24))
        order = np.argsort(place)
        place, docs = place[order], docs[order]
        number = (place >> _U(40)).astype(np.int64)
        cuts = np.r_[0, np.flatnonzero(np.diff(number)) + 1, len(number)]
        rows = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            least = int(docs[a:b].min())
            above = docs[a:b].view(np.uint64) - _U(least % 2**64)  # ids may lie further apart than 2**63
            rows.append((int(number[a]), b - a, _packed(place[a:b] & _U(2**40 - 1)), least, _packed(above)))
        for at in range(0, len(rows), 256):
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows[at : at + 256]), _DEALT)], schema=_DEALT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portion, size = [], 0
        for batch in batches:
            lists = batch.column(1)
            keys = lists.flatten().to_numpy().view(np.uint64)
            if len(keys):
                portion.append((keys, np.repeat(batch.column(0).to_numpy(), lists.value_lengths().to_numpy())))
                size += len(keys)
            if size >= PORTION_KEYS:
                yield from dealt(portion)
                portion, size = [], 0
        if portion:
            yield from dealt(portion)

    return run


def _sharing(entries: pa.Table) -> pa.Table:
    """Each document that shares a key of one range with a smaller one, and the smallest that has the key."""
    keys, docs = [], []
    for n, k, least, d in zip(*(entries.column(c).to_pylist() for c in ("n", "keys", "least", "docs"))):
        keys.append(_unpacked(k, n))
        docs.append((_unpacked(d, n) + _U(least % 2**64)).view(np.int64))
    keys, docs = np.concatenate(keys), np.concatenate(docs)
    order = np.argsort(keys)
    keys, docs = keys[order], docs[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    first = np.repeat(np.minimum.reduceat(docs, starts), np.diff(np.r_[starts, len(keys)]))
    later = docs != first
    first, docs = first[later], docs[later]
    order = np.lexsort((docs, first))
    first, docs = first[order], docs[order]
    new = np.ones(len(docs), bool)
    new[1:] = (first[1:] != first[:-1]) | (docs[1:] != docs[:-1])
    return pa.table({"a": first[new], "b": docs[new]})


def _alike_rows(sizes: np.ndarray, sketches: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first one it is connected with, through sets whose sketches allow them to be similar; ``sizes`` ascend."""
    root, left = np.arange(len(sizes)), np.arange(len(sizes))  # left: those not reached yet
    while len(left):
        first, todo, left = left[0], [left[0]], left[1:]
        while todo and len(left):
            row = todo.pop()
            # Similar sets have similar sizes.
            a = np.searchsorted(left, np.searchsorted(sizes, -(-percent * sizes[row] // 100)))
            b = np.searchsorted(left, np.searchsorted(sizes, 100 * sizes[row] // percent, "right"))
            near = left[a:b]
            apart = np.bitwise_count(sketches[near] ^ sketches[row]).sum(axis=1, dtype=np.int64)
            # Of sets that are similar enough, apart / (size + size) <= (100 - percent) / (100 + percent).
            reached = (100 + percent) * apart <= (100 - percent) * (sizes[near] + sizes[row])
            if reached.any():
                new = near[reached]
                root[new] = first
                todo.extend(new.tolist())
                left = np.concatenate([left[:a], near[~reached], left[b:]])
    return root


def _alike(percent: int):
    """Connects the texts of each ``group`` whose sketches don't rule out that they are similar enough."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("n_shingles", "ascending")])
        group, ids, sizes = (table[c].to_numpy() for c in ("group", "doc_id", "n_shingles"))
        sketches = [np.frombuffer(s, np.uint64) for s in table["sketch"].to_pylist()]
        root = np.arange(len(ids))
        cuts = np.r_[0, np.flatnonzero(np.diff(group)) + 1, len(group)]
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if b - a > 1:
                words = len(sketches[a])  # that of the smallest set
                root[a:b] = a + _alike_rows(sizes[a:b], np.stack([_folded(s, words) for s in sketches[a:b]]), percent)
        linked = root != np.arange(len(root))
        return pa.table({"a": ids[root[linked]], "b": ids[linked]})

    return run


def _in_blocks(texts: DataFrame, size: Column, most_docs: int, most_size: int) -> DataFrame:
    """Adds ``blocks``: into how many blocks each ``component`` is cut, so that a block has about ``most_docs`` texts and ``most_size`` at most."""
    large = texts.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / most_docs), F.ceil(F.sum(size) / most_size)).cast("int").alias("blocks")
    ).where("blocks > 1")
    return texts.join(bounded_broadcast(stored(large, "large-groups")), "component", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))


def _every_two_blocks(texts: DataFrame) -> DataFrame:
    """Copies texts so that every two blocks of a component meet: those of blocks ``i`` and ``j``."""
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    copies = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return copies.withColumns({"i": F.least(block, "other"), "j": F.greatest(block, "other")}).drop("blocks", "other")


def candidate_groups(sharing: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Groups of texts (``doc_id``, ``n_shingles``, ``component``) outside of which no two are similar enough.

    ``sharing`` connects texts with a shared key (``a``, ``b``), and ``sets`` has ``doc_id``, ``n_shingles`` and ``sketch``.
    """
    sets = sets.select("doc_id", "n_shingles", "sketch")
    texts = connected_components(sharing).withColumnRenamed("node", "doc_id").join(sets, "doc_id")
    texts = stored(texts, "sharing-keys")
    tasks = max(32, texts.count() // SKETCH_DOCS)
    texts = _every_two_blocks(_in_blocks(texts, F.length("sketch") / 8, SKETCH_DOCS, SKETCH_WORDS))
    # Similar sets have a size class in common, as in keys_of.
    least = F.length(F.bin(F.ceil(F.col("n_shingles") * percent / 100)))
    texts = texts.withColumn("class", F.explode(F.sequence(least, F.length(F.bin("n_shingles")))))
    # Most groups are tiny, so a task takes many at a time.  Groups with equal hashes would only be compared together.
    texts = texts.select("doc_id", "n_shingles", "sketch", F.xxhash64("component", "class", "i", "j").alias("group"))
    alike = texts.groupBy(F.pmod("group", F.lit(tasks))).applyInArrow(_alike(percent), "a long, b long")
    groups = stored(connected_components(alike), "candidates").withColumnRenamed("node", "doc_id")
    return groups.join(sets.select("doc_id", "n_shingles"), "doc_id")


def _shingle_sets(words_per_shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_chunks(batch.column("text")):
                words, first = word_hashes(data, offsets)
                sets = [shingle_hashes(words[a:b], words_per_shingle).tobytes() for a, b in zip(first[:-1], first[1:])]
                part = batch.slice(at, len(sets)).drop_columns(["text"])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(sets, pa.binary())], [*part.schema.names, "shingles"])

    return run


def _add_shared(shared: np.ndarray, sets: list[np.ndarray]) -> None:
    """Adds the number of hashes that each two of ``sets`` share to ``shared``.

    Hashes that many of the sets hold are counted by one matrix product, the others
    through lists of the sets that hold them.
    """
    n = len(sets)
    owner = np.repeat(np.arange(n, dtype=np.int32), [len(s) for s in sets])
    _, token, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    frequent = held > max(8, n // 16)
    column = np.cumsum(frequent) - 1
    for low in range(0, int(frequent.sum()), 1024):
        pick = frequent[token] & (column[token] >= low) & (column[token] < low + 1024)
        matrix = np.zeros((n, 1024), np.float32)
        matrix[owner[pick], column[token[pick]] - low] = 1
        shared += matrix @ matrix.T
    pick = np.flatnonzero(~frequent[token] & (held[token] > 1))
    pick = pick[np.argsort(token[pick], kind="stable")]
    length, owners = held[token[pick]], owner[pick]
    for size in np.unique(length):
        rows = owners[length == size].reshape(-1, size)
        for i in range(size):
            for j in range(size):
                if i != j:
                    np.add.at(shared, (rows[:, i], rows[:, j]), 1)


def linked_rows(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each sorted set the first one that it is linked with, directly or through others."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    shared = np.zeros((n, n), np.float32)
    # Large groups are counted one range of hashes after the other.
    ranges = -(-int(sizes.sum()) // RANGE_SHINGLES)
    inner = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)
    cuts = [np.concatenate([[0], np.searchsorted(s, inner), [len(s)]]).astype(int) for s in sets]
    for k in range(ranges):
        _add_shared(shared, [s[c[k] : c[k + 1]] for s, c in zip(sets, cuts)])
    root = np.full(n, -1)
    for i in range(n):
        if root[i] < 0:
            root[i], todo = i, [i]
            while todo:
                row = todo.pop()
                # shared / (size + size - shared) >= percent / 100, in whole numbers
                link = (100 + percent) * shared[row].astype(np.int64) >= percent * (sizes[row] + sizes)
                new = np.flatnonzero(link & (root < 0))
                root[new] = i
                todo.extend(new.tolist())
    return root


def _links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        order = np.argsort(ids)
        values = table["shingles"]
        sets = [np.frombuffer(values[i].as_buffer(), np.uint64) for i in order.tolist()]
        ids, root = ids[order], linked_rows(sets, percent)
        linked = root != np.arange(len(root))
        return pa.table({"a": ids[root[linked]], "b": ids[linked]})

    return run


def near_duplicate_classes(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """The class of near-duplicates that each document is in.

    ``docs`` has ``doc_id`` (long) and ``text``.  Two documents are linked when the
    Jaccard similarity of their sets of shingles is at least ``percent`` (60 to
    100) in a hundred; a text with fewer words is one shingle.  Returns one row
    for each row of ``docs``: ``doc_id``, ``n_shingles`` (distinct ones) and
    ``component_id``, the smallest id that can be reached over links, the
    document's own included.  Texts that are null or without words, and rows
    without an id, are linked with nothing.
    """
    if not 60 <= percent <= 100:
        raise ValueError("percent must be from 60 to 100")
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    table = spark.sparkContext.broadcast(common_words(texts.select("text")))
    sets = stored(
        texts.mapInArrow(_sets_and_keys(words_per_shingle, percent, table), "doc_id long, n_shingles long, digest binary, sketch binary, n_keys int, keys array<long>"),
        "shingle-sets",
    )
    # Texts with the same set: the smallest id stands for all of them.
    known = sets.where("doc_id is not null and digest is not null")
    equal = stored(known.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "equal-sets")
    # Keys are most of what is shuffled here, so they go once, packed.  Copies have the same keys, so the
    # smallest document with a key always stands for its set; other copies needn't be compared.
    ranges = max(32, (known.agg(F.sum("n_keys")).first()[0] or 0) // RANGE_KEYS)
    dealt = known.select("doc_id", "keys").mapInArrow(_deal(ranges), "range int, n int, keys binary, least long, docs binary")
    sharing = dealt.groupBy("range").applyInArrow(_sharing, "a long, b long")
    sharing = sharing.join(equal.select(F.col("first_id").alias("b")), "b", "left_semi")
    candidates = stored(candidate_groups(sharing, known, percent), "candidates")

    # Groups too large for one task are cut into blocks, and every two blocks meet.
    placed = _in_blocks(candidates, F.col("n_shingles"), BLOCK_DOCS, BLOCK_SHINGLES).drop("n_shingles")
    compared = texts.join(bounded_broadcast(stored(placed, "compared")), "doc_id").select("doc_id", "component", "blocks", "text")
    compared = _every_two_blocks(compared.mapInArrow(_shingle_sets(words_per_shingle), "doc_id long, component long, blocks int, shingles binary"))
    links = compared.groupBy("component", "i", "j").applyInArrow(_links(percent), "a long, b long")
    classes = stored(connected_components(links), "classes")
    firsts = equal.select("digest", "first_id").join(classes.withColumnRenamed("node", "first_id"), "first_id", "left")
    firsts = stored(firsts.select("digest", F.coalesce("component", "first_id").alias("class_id")), "class-of-set")
    return sets.select("doc_id", "n_shingles", "digest").join(firsts, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("component_id")
    )
