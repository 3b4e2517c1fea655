"""Each corpus operator against a brute-force version, an exact round trip or held-out accuracy."""

from __future__ import annotations

import glob
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from navflow.llm import jobs
from navflow.llm.fingerprints import fingerprint_edits
from navflow.llm.jaccard_join import _deal, _sharing, candidate_groups, keys_of, near_duplicate_classes, sketch_of
from navflow.llm.language import fit_languages, identify_languages, sample_shares
from navflow.llm.line_dedup import remove_repeated_lines
from navflow.llm.mixing import mix_sources, mixed_documents, permuted, plan_mix, target_sizes
from navflow.llm.packing import Plan, pack_documents
from navflow.llm.token_files import Segment, pack, read_token_files, unpack, write_segment, write_token_files
from navflow.llm.tokens import Encoder
from navflow.llm.toxicity import toxicity
from navflow.llm.vector_links import link_vectors
from navflow.llm.warc import MAGIC, reachable, read_archives, write_archives

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, h string, part int, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Texts made up for the tests: null, empty, blank, one letter, repeats, other scripts, white space of all kinds.
ODD_TEXTS = [
    None, "", " \n\t ", "a", "A", "one two", "one two three four five six", "ONE two three four five six", "1234 !!! ...",
    "x " * 3000, "no break   wide　space  two  \n\n three\x1c\x1d four\r\n", "日本語 の テキスト です", "naïve café ʼn 'tis it's we'll",
    "l1\nl2\nl3\nl4\nl5", "l0\nl2\nl3\nl4\nl9", "same\nsame\nsame\nsame\nsame", "l1\nl2\n\nl3\nl4\nl5\n", "<|endoftext|> is one token <|endoftext|>\n\n<|endoftext|><|endoftext|>s <|endoftext|",
]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd documents with columns that clash with names inside the operators."""
    rows = [(i * 3, t, None if i % 4 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, "h", 1, "size") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))


def components(links: dict[int, set[int]]) -> dict[int, int]:
    found: dict[int, int] = {}
    for start in sorted(links):
        todo = [start]
        while todo:
            at = todo.pop()
            if at not in found:
                found[at] = start
                todo.extend(links[at])
    return found


# --- Lines ------------------------------------------------------------------


def without_repeats(texts: dict[int, str]) -> dict[int, str]:
    """Removes later windows one document after the other."""
    lines = {i: re.split(r"\n(?=[^\S\n]*\S)", t) for i, t in texts.items()}
    first: dict[tuple, tuple[int, int]] = {}
    gone = defaultdict(set)
    for i in sorted(lines):
        own = [x.strip(" \t\r\n") for x in lines[i]]
        for k in range(max(len(own) - 2, any(own))):
            seen = first.setdefault(tuple(own[k : k + 3]), (i, k))
            if seen != (i, k):
                kept = range(seen[1], seen[1] + 3) if seen[0] == i else ()
                gone[i] |= {x for x in range(k, k + 3) if x not in kept}
    return {i: "\n".join(x for k, x in enumerate(own) if k not in gone[i]) for i, own in lines.items()}


@pytest.mark.parametrize("table", ["odd", "documents"])
def test_repeated_lines_go_but_the_first_stay(table, request):
    docs = request.getfixturevalue(table)
    expected = without_repeats({r["doc_id"]: r["text"] for r in docs.collect() if r["text"] is not None})
    result = remove_repeated_lines(docs)
    assert result.columns == [*docs.columns, "n_lines", "removed_lines"]
    found = {r["doc_id"]: r["text"] for r in result.collect()}
    assert len(found) == docs.count()
    assert {i: t for i, t in found.items() if t is not None} == expected


def test_whole_copies_of_short_documents_go(spark):
    texts = ["one line", "one line ", "two\nlines", "two\nlines", "two", " ", " "]
    found = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r["text"] for r in sorted(found)] == ["one line", "", "two\nlines", "", "two", " ", " "]


def test_names_inside_the_operator_may_be_taken(spark):
    text = "one\ntwo\nthree"
    docs = spark.createDataFrame([(1, text, "a", "b"), (2, text + "\nfour", "c", "d")], "doc_id long, text string, _covered string, _result string")
    found = {tuple(r)[:4] for r in remove_repeated_lines(docs).collect()}
    assert found == {(1, text, "a", "b"), (2, "four", "c", "d")}


# --- Vectors ----------------------------------------------------------------


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("navflow.llm.vector_links.CELL_VECTORS", 40)
    monkeypatch.setattr("navflow.llm.vector_links.BLOCK_VECTORS", 30)
    random = np.random.default_rng(0)
    centres = random.normal(size=(12, 8))
    vectors = [(centres[i % 12] + random.normal(size=8) * 0.3).tolist() for i in range(400)] + [centres[0].tolist()] * 50
    rows = [(i, v, i % 12 % 3) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, [None] + [1.0] * 7, 1), (904, vectors[0], None), (905, vectors[0][:4], 0), (906, [], 0)]
    found = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = [(i, np.array(v), l) for i, v, l in rows if i < 900]
    links = {i: set() for i, _, _ in rows}
    for i, v, l in usable:
        for j, w, m in usable:
            if i != j and l == m and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.93:
                links[i].add(j)
    classes = components(links)
    assert {i: (r["n_links"], r["component_id"], r["kept"]) for i, r in found.items()} == {i: (len(links[i]), classes[i], classes[i] == i) for i in links}
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


# --- Fingerprints -----------------------------------------------------------


@pytest.mark.parametrize("table", ["odd", "documents"])
def test_fingerprints_follow_edits(table, request):
    docs = request.getfixturevalue(table)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    ids = sorted(texts, reverse=True)
    rows = {r["doc_id"]: r for r in fingerprint_edits(docs).collect()}
    assert set(rows) == set(ids)
    by_text = {}
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, r = texts[i], rows[i]
        k = len(text) // 3
        edited = text[: len(text) - k] + texts[after][:k]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert by_text.setdefault(text, r["fingerprint"]) == r["fingerprint"]
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
        assert edited != text or r["near_edited"] == 1
    if table == "documents":
        long = [r for r in rows.values() if r["n_chars"] > 1000]
        assert 0.55 < np.mean([r["near_edited"] for r in long]) < 0.8
        assert np.median([r["near_next"] for r in long]) < 0.1


# --- Toxicity and language --------------------------------------------------


def test_toxic_texts_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    truth = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in jobs.toxic_documents(spark, folder).collect()]
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) and r["predicted"] == (r["score"] >= 0.7) for r in rows)
    held = [(r["predicted"], truth[r["doc_id"]]) for r in rows if r["held_out"] and r["doc_id"] in truth]
    assert np.mean([p == t for p, t in held]) > 0.95
    assert sum(p and t for p, t in held) / sum(t for _, t in held) > 0.7


def test_toxicity_of_odd_texts_and_without_labels(spark, odd):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    rows = toxicity(odd, labels, held_out=F.lit(False)).collect()
    assert len(rows) == len(ODD_TEXTS) and all(r["score"] == 0.5 for r in rows)


def test_languages_are_told_apart(spark, documents):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    truth = {r["doc_id"]: r["lang"] for r in documents.collect()}
    rows = jobs.document_languages(spark, folder).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows)
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in rows if r["held_out"]]) > 0.9


def test_language_model_adds_up_to_one_and_odd_texts_are_unknown(odd, documents):
    model = fit_languages(documents)
    unseen = 257 - model.size  # bytes that share the last symbol
    total = np.exp2(-model.bits.astype(float)).reshape(-1, model.size, len(model.languages))
    total[:, -1] *= unseen
    assert np.allclose(total.sum(axis=1), 1, atol=1e-3)
    rows = {r["doc_id"]: r for r in identify_languages(odd, model).collect()}
    assert [rows[3 * i]["lang_pred"] == "und" for i in range(9)] == [True] * 3 + [False] * 5 + [True]
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    assert {r["lang_pred"] for r in identify_languages(odd, fit_languages(odd.where("false"))).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    # Texts made up for the test: 3 of 3,003 documents are in a language of their own.
    rows = [(i, f"the house number {i} and the garden", "en") for i in range(3000)]
    rows += [(i, f"дом номер {i} и сад", "ru") for i in range(3000, 3003)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs, fit_languages(docs, most=40)).where("lang != lang_pred")
    assert found.count() == 0


def test_languages_share_the_sample():
    assert sample_shares({"a": 1000, "b": 10, "c": 500}, 210) == {"a": 0.1, "b": 1, "c": 0.2}
    assert sample_shares({}, 10) == {} and sample_shares({"a": 200, "b": 10**9}, 2) == {"a": 0.1, "b": 20 / 10**9}


# --- Tokens -----------------------------------------------------------------


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(jobs.vocabulary_path())


def whole_ids(tokenizer, text) -> np.ndarray:
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")


def test_encoding_by_words_equals_encoding_whole_texts(tokenizer, documents):
    with open(jobs.vocabulary_path(), encoding="utf-8") as f:
        own = Encoder(f.read())
    texts = ODD_TEXTS + [r["text"] for r in documents.limit(60).collect()]
    random = np.random.default_rng(3)
    alphabet = list("ab'sé1²³,.;:!?)<>_$%-Ġ") + [" ", " ", "\n", "\t", "\x1c", "\x85", "\xa0", " ", "　", "́", "日", "\U0001f600", "\x00"]
    texts += ["".join(random.choice(alphabet, 30)) for _ in range(2000)]
    texts += ["".join(random.choice([*alphabet, "<|endoftext|>", "<|endoftext|>"], 30)) for _ in range(500)]
    assert own.encode(["<|endoftext|>"])[0].tolist() == [50256]
    ids, begin = own.encode_documents(texts, 2)
    for text, a, b in zip(texts, begin, begin[1:]):
        assert ids[a:b].tolist() == whole_ids(tokenizer, text).tolist(), repr(text)


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 29, 32])
def test_bits_and_segments_round_trip(bits, monkeypatch):
    monkeypatch.setattr("navflow.llm.token_files.BLOCK_IDS", 100)
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1234, dtype=np.uint64).astype(np.uint32)
    assert (unpack(np.frombuffer(pack(ids, bits), np.uint8), bits, 5, 1200) == ids[5:1200]).all()
    begin = np.array([0, 10, 10, 700, 1234])
    segment = Segment(b"xx" + write_segment(np.arange(4), begin, ids, bits), 2)
    assert all((segment.document(k) == ids[begin[k] : begin[k + 1]]).all() for k in range(4))


def test_token_files_round_trip(spark, odd, tokenizer, scratch_dir):
    write_token_files(odd, jobs.vocabulary_path(), f"{scratch_dir}/tokens", 2)
    found = {r["doc_id"]: bytes(r["ids"]) for r in read_token_files(spark, f"{scratch_dir}/tokens").collect()}
    assert found == {3 * i: whole_ids(tokenizer, t).tobytes() for i, t in enumerate(ODD_TEXTS)}


def test_token_places_follow_ids(spark, documents, tokenizer):
    start = 0
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    for r in sorted(jobs.token_file_round_trip(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).collect()):
        ids = whole_ids(tokenizer, texts.pop(r["doc_id"]))
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not texts


# --- Packing ----------------------------------------------------------------


@pytest.mark.parametrize("seed", range(40))
def test_plans_place_every_piece_without_gaps(seed):
    random = np.random.default_rng(seed)
    capacity = int(random.integers(4, 60))
    lengths = random.integers(1, capacity + 1, int(random.integers(0, 400)))
    if seed % 2:
        lengths = np.minimum(lengths, capacity // 3 + 1)
    plan = Plan(Counter(lengths.tolist()), capacity)
    held = defaultdict(list)
    for length, count, sequence, offset in plan.runs:
        for k in range(count):
            held[sequence + k].append((offset, length))
    assert sorted(held) == list(range(plan.sequences))
    assert sorted(x for own in held.values() for _, x in own) == sorted(lengths.tolist())
    for own in held.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    gaps: list[int] = []  # plain best-fit, longest first
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = min((g for g in gaps if g >= length), default=None)
        gaps.remove(fitting) if fitting else None
        gaps.append((fitting or capacity) - length)
    assert plan.sequences <= len(gaps)


@pytest.mark.parametrize("table", ["odd", "documents"])
def test_packed_pieces_hold_all_tokens(table, request, tokenizer):
    docs = request.getfixturevalue(table)
    texts = {r["doc_id"]: whole_ids(tokenizer, r["text"]) for r in docs.collect()}
    rows = pack_documents(docs, jobs.vocabulary_path(), 2).collect()
    ends, places = defaultdict(int), defaultdict(list)
    for r in sorted(rows):
        ids = texts[r["doc_id"]]
        assert r["start"] == ends[r["doc_id"]] and zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) == r["ids_crc32"]
        assert r["length"] == 1024 or r["piece"] == 0
        ends[r["doc_id"]] += r["length"]
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert ends == {i: len(x) for i, x in texts.items()}
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist() and sum(own[-1]) <= 1024
    assert len(places) <= 1.03 * sum(map(len, texts.values())) / 1024 + 2


# --- Near-duplicates --------------------------------------------------------


def shingle_set(text, size: int) -> set:
    words = [w.translate(ASCII_LOWER) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def classes_of(texts: dict, size: int, percent: int) -> dict:
    sets = {i: shingle_set(t, size) for i, t in texts.items()}
    links = {i: {j for j, b in sets.items() if a and b and 100 * len(a & b) >= percent * len(a | b)} for i, a in sets.items()}
    found = components(links)
    return {i: (len(s), found.get(i, i)) for i, s in sets.items()}


def edited_texts(seed: int, n: int) -> dict[int, str]:
    """Groups of texts, each a few edits from another one of its group."""
    random = np.random.default_rng(seed)
    texts: list[str] = []
    for i in range(n):
        words = texts[random.integers(len(texts))].split() if texts and random.random() < 0.85 else [f"w{x}" for x in random.integers(0, 300, random.integers(1, 120))]
        for k in random.integers(0, len(words), random.integers(0, 4)):
            words[k] = f"w{random.integers(0, 300)}"
        texts.append(" ".join(words))
    return dict(enumerate(texts))


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, odd, documents, monkeypatch, size, percent):
    monkeypatch.setattr("navflow.llm.jaccard_join.BLOCK_DOCS", 40)
    monkeypatch.setattr("navflow.llm.jaccard_join.SINGLE_KEY_DOCS", 4)
    monkeypatch.setattr("navflow.llm.jaccard_join.RANGE_SHINGLES", 900)
    made = spark.createDataFrame(list(edited_texts(percent, 500).items()), "doc_id long, text string")
    for docs in (odd, documents, made):
        texts = {r["doc_id"]: r["text"] for r in docs.collect()}
        found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_classes(docs, size, percent).collect()}
        assert found == classes_of(texts, size, percent)


@pytest.mark.parametrize("percent", [60, 80, 90, 100])
def test_similar_sets_share_a_key(percent):
    random = np.random.default_rng(percent)
    universe = np.sort(random.integers(0, 2**63, 4000, dtype=np.uint64))
    rarity = random.integers(0, 200, 4000)
    for _ in range(1500):
        n = int(np.exp(random.uniform(0, 6)))
        a = set(random.integers(0, 4000, n).tolist())
        b = set(list(a)[int(len(a) * random.uniform(0, 0.5)) :]) | set(random.integers(0, 4000, int(random.uniform(0, 0.3) * n)).tolist())
        if b and a != b and 100 * len(a & b) >= percent * len(a | b):
            x, y = (np.array(sorted(s)) for s in (a, b))
            assert np.intersect1d(keys_of(universe[x], rarity[x], percent), keys_of(universe[y], rarity[y], percent)).size


@pytest.mark.parametrize("percent", [80, 90])
def test_keys_shared_by_chance_put_no_texts_in_a_group(spark, monkeypatch, percent):
    monkeypatch.setattr("navflow.llm.jaccard_join.SKETCH_DOCS", 30)
    random = np.random.default_rng(percent)
    sets = []
    for _ in range(60):
        first = random.integers(0, 2**64, int(np.exp(random.uniform(3, 7))), dtype=np.uint64)
        sets += [first, first[int(len(first) * random.uniform(0, 0.3)) :]]
    rows = [(i, len(s), bytearray(sketch_of(s).tobytes())) for i, s in enumerate(sets)]
    sharing = spark.createDataFrame([(0, i) for i in range(1, len(sets))], "a long, b long")
    found = candidate_groups(sharing, spark.createDataFrame(rows, "doc_id long, n_shingles long, sketch binary"), percent)
    group = {r["doc_id"]: r["component"] for r in found.collect()}
    similar = [i for i in range(0, len(sets), 2) if 100 * len(sets[i + 1]) >= percent * len(sets[i])]
    assert 10 < len(similar) < 60 and all(group[i] == group[i + 1] == i for i in similar)
    assert all(c == i - i % 2 for i, c in group.items())


# --- Mixing -----------------------------------------------------------------


def test_documents_that_share_keys_are_found_from_few_bytes(monkeypatch):
    monkeypatch.setattr("navflow.llm.jaccard_join.PORTION_KEYS", 30_000)
    rng = np.random.default_rng(5)
    common = rng.integers(-(2**63), 2**63, 2000)
    ids = [int(i) for i in rng.permutation(600) - 300] + [-(2**63), 2**63 - 1]
    keys = [np.r_[rng.integers(-(2**63), 2**63, 150), rng.choice(common, 2)] for _ in ids]
    batches = [pa.record_batch({"doc_id": ids[a : a + 50], "keys": [k.tolist() for k in keys[a : a + 50]]}) for a in range(0, len(ids), 50)]
    dealt = pa.Table.from_batches(_deal(7)(iter(batches)))
    # A key and its document take no more than 8 bytes, except where ids lie far apart.
    near = pa.Table.from_batches(_deal(7)(iter(batches[:-1])))
    assert near.select(["keys", "docs"]).nbytes <= 8 * sum(map(len, keys[:600]))
    found = {pair for k in range(7) for pair in map(tuple, map(dict.values, _sharing(dealt.filter(pc.equal(dealt["range"], k))).to_pylist()))}
    holders = defaultdict(set)
    for i, own in zip(ids, keys):
        for key in own.tolist():
            holders[key].add(i)
    assert found == {(min(h), i) for h in holders.values() for i in h if i != min(h)}


def test_targets_stop_at_three_times_the_size(spark):
    def targets(sizes, weights):
        rows = [(i, *r) for i, r in enumerate(zip(sizes, weights))]
        return [r["target"] for r in target_sizes(spark.createDataFrame(rows, "i int, size long, weight int")).orderBy("i").collect()]

    assert targets([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    assert targets([10, 1000, 0], [3, 1, 2]) == [30, 980, 0]
    assert targets([10, 30, 1000, 5], [3, 3, 1, 1]) == [30, 90, 910, 15]
    assert targets([], []) == [] and targets([0], [1]) == [0]


def test_permutations_meet_every_number_once():
    for size in [1, 2, 3, 5, 64, 1000]:
        orders = [permuted(np.arange(size), np.full(size, size), np.full(size, key)).tolist() for key in (1, 2)]
        assert [sorted(o) for o in orders] == [list(range(size))] * 2
        assert size < 64 or orders[0] != orders[1]


def test_shards_draw_blocks_anew_with_each_seed(documents):
    mixes = [plan_mix(documents, block_words=20, shard_blocks=500, seed=seed) for seed in (0, 0, 1)]
    slots = [sorted(map(tuple, m.slots.select("shard", "source_no", "block").collect())) for m in mixes]
    assert slots[0] == slots[1] != slots[2]
    counts = [Counter(s[:2] for s in each) for each in slots]
    assert counts[0] != counts[2] and len({shard for shard, _ in counts[0]}) > 3
    # Each source gives all its blocks before it repeats any.
    for _, numbers in mixes[0].slots.groupBy("source_no").agg(F.collect_list("block")).collect():
        assert max(Counter(numbers).values()) - min(Counter(numbers).values()) <= 1
    # The words of each document in the mix are those of its blocks, as often as they were drawn.
    drawn = Counter((s, b) for _, s, b in slots[0])
    for r in mixes[0].parts.collect():
        assert r["times"] == drawn[r["source_no"], r["block"]] == len(r["shards"])


@pytest.mark.parametrize("table", ["odd", "documents"])
def test_mixes_come_near_their_targets(table, request):
    docs = request.getfixturevalue(table)
    sizes = {r["doc_id"]: len(WORD.findall(r["text"] or "")) for r in docs.collect()}
    sources = {r["doc_id"]: r["source"] for r in docs.collect()}
    rows = mix_sources(docs).collect()
    assert sorted(rows) == sorted(mix_sources(docs).collect())
    assert {r["doc_id"]: r["size"] for r in rows} == sizes and all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[sources[r["doc_id"]]] += r["taken"]
        target[sources[r["doc_id"]]] = r["target"]
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - t) <= 400 + 0.02 * t for s, t in target.items())
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r["doc_id"]] += len(WORD.findall(r["text"]))
    assert words == {r["doc_id"]: r["taken"] for r in rows if r["taken"]}


def test_small_sources_come_near_their_targets(spark):
    rows = [(i, "word " * 50, f"s{i // 2:02}") for i in range(120)] + [(200, "word", "t")]
    taken, target = Counter(), {}
    for r in mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        taken[r["doc_id"] // 2] += r["taken"]
        target[r["doc_id"] // 2] = r["target"]
    assert min(target.values()) < 51 and all(taken[s] and abs(taken[s] - t) <= 8 for s, t in target.items())


# --- Archives ---------------------------------------------------------------


def test_archives_round_trip_with_records_in_payloads(spark, scratch_dir):
    # Payloads made up to look like records, whole, cut off and with lengths that lead astray.
    inner = f"{MAGIC}WARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    html = [None, "", "short", "short", "long " * 40, "long " * 40, inner * 3, f"x{MAGIC}", MAGIC, f"a{MAGIC}Content-Length: 999999\r\n\r\nb", "é" * 60, "é" * 60, "\r\n\r\n" * 5, "end\r\n\r\n"]
    rows = [(i, None if i % 2 else f"http://example.com/\r\n{i}" + "x" * 100_000 * (i in (0, 6, 8)), h) for i, h in enumerate(html)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2), f"{scratch_dir}/warc")
    found = {r["record_id"]: r for r in read_archives(spark, f"{scratch_dir}/warc").collect()}
    assert len(found) == len(html)
    first = {}
    for i, h in enumerate(html):
        payload, r = (h or "").encode(), found[f"<urn:page:{i}>"]
        earlier = first.setdefault(payload, i) if len(payload) >= 100 else i
        assert r["record_type"] == ("response" if earlier == i else "revisit")
        assert r["refers_to"] == (None if earlier == i else f"<urn:page:{earlier}>")
        assert bytes(r["payload"]) == (payload if earlier == i else b"")
        assert r["uri"] == (rows[i][1] and rows[i][1].replace("\r\n", " "))
        assert (r["payload_length"], r["payload_digest"]) == (len(payload), "sha256:" + hashlib.sha256(payload).hexdigest())


def test_every_record_is_a_gzip_member_and_split_plain_archives_are_read_whole(spark, scratch_dir):
    # Payloads made up for the test, some of which hold the line that begins a record.
    rows = [(i, f"http://example.com/{i}", f"{i} " * (i * 7 % 400) + f"{MAGIC}Content-Length: 3\r\n\r\n" * (i % 5 == 0)) for i in range(300)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), f"{scratch_dir}/warc")
    [name] = glob.glob(f"{scratch_dir}/warc/*.warc.gz")
    with open(name, "rb") as f:
        rest, members = f.read(), []
    while rest:
        member = zlib.decompressobj(31)
        members.append(member.decompress(rest))
        rest = member.unused_data
    assert len(members) == 300
    assert all(m.startswith(MAGIC.encode()) and m.endswith(b"\r\n\r\n") for m in members)
    os.makedirs(f"{scratch_dir}/plain")
    with open(f"{scratch_dir}/plain/all.warc", "wb") as f:
        f.write(b"".join(members))
    settings = {"spark.sql.files.maxPartitionBytes": "3001", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert spark.read.text(f"{scratch_dir}/plain").rdd.getNumPartitions() > 50
        found = {r["record_id"]: bytes(r["payload"]).decode() for r in read_archives(spark, f"{scratch_dir}/plain").collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert found == {f"<urn:page:{i}>": html for i, _, html in rows}


def test_only_the_chain_from_the_start_is_reached():
    random = np.random.default_rng(5)
    for n in [1, 2, 3, 50, 257]:
        successor = np.array([random.integers(i + 1, min(n, i + 4) + 1) for i in range(n)])
        on, at = np.zeros(n, bool), 0
        while at < n:
            on[at], at = True, successor[at]
        assert (reachable(successor) == on).all()
