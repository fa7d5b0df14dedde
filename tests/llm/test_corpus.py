"""Every corpus operator against a brute-force version on small made-up rows.

The rows include nulls, empty and long texts, repeated rows, ties and extra
columns whose names an operator might use itself.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tiffin.llm import decontamination, encoding, exact_dedup, features, packing, quality, repeats, secret_scan, simhash, token_counts, token_files, toxicity
from tiffin.llm.encoding import TokenizerFile
from tiffin.session import checkpoint_dir

BYTE_BPE, WORD_BPE = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json"))
PASSAGE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree near the quiet river bank tonight"
LONG = " ".join(f"word{i * 7919 % 4001}" for i in range(9000))
TEXTS = [
    None, "", " ", "Short text", "short TEXT", "ÉCOLE ok", "école ok", PASSAGE, PASSAGE.upper(), f"before it {PASSAGE} and after",
    f"{PASSAGE} x {PASSAGE}", LONG, LONG + " end", "a  b\n\n c <|endoftext|> d", "aaaa" * 80, "tick tock " * 40, PASSAGE.replace("fox", "cat"),
]
SCHEMA = "doc_id long, text string, row_id string, length int, fp double"


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    rows = [(i, t, "x", 1, None) for i, t in enumerate(TEXTS)]
    path = str(tmp_path_factory.mktemp("docs") / "docs")
    spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id").write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null and repeated identifiers, and a repeated row."""
    return spark.createDataFrame([(None, PASSAGE, "a", 1, None), (None, None, "b", None, None), (5, PASSAGE, "c", 1, 0.0), (5, PASSAGE, "c", 1, 0.0)], SCHEMA)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def token_ids(path: str) -> list[np.ndarray]:
    return [np.array([*e.ids, 0], "<u4") for e in Tokenizer.from_file(path).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def test_exact_duplicates(docs, empty, odd):
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(TEXTS):
        groups.setdefault(lower(t), []).append(i)
    for keep, pick in (("largest", max), ("smallest", min)):
        rows = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs, keep=keep, runs=5, fan_in=2).collect()}
        for i, t in enumerate(TEXTS):
            same = groups[lower(t)]
            assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (pick(same), len(same), i == pick(same))
            assert rows[i].text_sha256 == hashlib.sha256(lower(t).encode()).hexdigest()
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {min(g) for g in groups.values()}
    assert exact_dedup.exact_duplicates(empty).count() == 0
    found = exact_dedup.exact_duplicates(odd).collect()
    assert sorted(r.group_size for r in found) == [1, 3, 3, 3] and sum(r.kept for r in found) == 2
    assert {r.keep_id for r in found if r.group_size == 3} == {5}


def test_near_duplicates(docs, empty, odd):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in TEXTS]
    label = list(range(len(TEXTS)))
    for _ in TEXTS:
        label = [min(label[j] for j, g in enumerate(prints) if (f ^ g).bit_count() <= 3) for f in prints]
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [rows[i].fingerprint for i in range(len(TEXTS))] == [f"{f:016x}" for f in prints]
    assert [rows[i].component_id for i in range(len(TEXTS))] == label
    assert simhash.near_duplicates(empty).count() == 0
    assert sum(r.kept for r in simhash.near_duplicates(odd).collect()) == 2


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_every_close_pair_meets_at_a_value(distance):
    masks, rng = simhash._masks(distance, 4), np.random.default_rng(distance)
    for _ in range(30):
        a = int(rng.integers(0, 1 << 63))
        b = a
        for bit in rng.choice(64, distance, replace=False):
            b ^= 1 << int(bit)
        assert {(a & k) ^ f for k, f in masks} & {(b & k) ^ f for k, f in masks}


def test_packing(docs, empty, odd):
    tokenizer, ids = TokenizerFile.read(BYTE_BPE), token_ids(BYTE_BPE)
    rows = packing.pack(packing.token_pieces(docs, tokenizer)).collect()
    assert sum(r.length for r in rows) == sum(map(len, ids))
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        assert r.piece == 0 or r.length == 2048
    assert max(filled.values()) <= 2048 and len(filled) == -(-sum(map(len, ids)) // 2048)
    assert packing.pack(packing.token_pieces(empty, tokenizer)).count() == 0
    assert packing.pack(packing.token_pieces(odd, tokenizer)).count() == 4


def test_plan_uses_exact_complements():
    counts = np.zeros(101, int)
    counts[[100, 60, 40, 50, 30, 20, 7]] = [2, 3, 1, 1, 2, 3, 1]
    patterns = packing.plan(counts)
    used = np.bincount([a for times, p in patterns for a in p for _ in range(times)], minlength=101)
    assert (used == counts).all() and all(sum(p) <= 100 for _, p in patterns)
    assert sum(times for times, _ in patterns) == -(-int(counts @ np.arange(101)) // 100)


def test_token_files_round_trip(docs, empty, odd, scratch):
    tokenizer, ids = TokenizerFile.read(BYTE_BPE), token_ids(BYTE_BPE)
    manifest = token_files.write_token_files(docs, f"{scratch}/a", tokenizer)
    rows, start = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r.start), 0
    for i, (r, expected) in enumerate(zip(rows, ids, strict=True)):
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (i, start, len(expected), zlib.crc32(expected.tobytes()))
        start += len(expected)
    for file in manifest.collect():
        table = pa.ipc.open_file(pa.memory_map(f"{file.path}.arrow")).read_all()
        assert table["tokens"].type.list_size == 2048 and sum(sum(m) for m in table["mask"].to_pylist()) == file.n_tokens
    assert token_files.read_token_files(token_files.write_token_files(empty, f"{scratch}/b", tokenizer)).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(odd, f"{scratch}/c", tokenizer)).count() == 4


def test_token_counts_come_from_the_cache(spark, docs, empty, odd, scratch):
    tokenizer, cache = TokenizerFile.read(WORD_BPE), f"{scratch}/cache"
    first = {r.doc_id: r for r in token_counts.count_tokens(docs, tokenizer, cache).collect()}
    assert [first[i].n_tokens for i in range(len(TEXTS))] == [len(x) - 1 for x in token_ids(WORD_BPE)]
    assert [first[i].n_bytes for i in range(len(TEXTS))] == [len((t or "").encode()) for t in TEXTS]
    stored = spark.read.parquet(cache).count()
    assert stored == len({t or "" for t in TEXTS})
    token_counts.count_tokens(docs, tokenizer, cache).collect()
    assert spark.read.parquet(cache).count() == stored
    assert token_counts.count_tokens(empty, tokenizer, cache).count() == 0
    assert token_counts.count_tokens(odd, tokenizer, cache).count() == 4


def test_contamination(spark, docs, empty, odd):
    items = [(1, PASSAGE), (2, "Short"), (3, None), (4, ""), (5, " ".join(LONG.split()[100:130])), (1, PASSAGE), (6, "never seen anywhere")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    rows = {r.doc_id: r for r in decontamination.find_contamination(docs, benchmark).collect()}
    for i, t in enumerate(TEXTS):
        own, hit, found = words(t), set(), set()
        for item, text in items:
            w = words(text)
            for k in range(max(1, len(w) - 9)) if w else []:
                window = w[k : k + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(item))
        assert (rows[i].n_words, rows[i].n_hit, rows[i].items) == (len(own), len(hit), sorted(found)), t
    assert decontamination.find_contamination(empty, benchmark).count() == 0
    assert not any(r.contaminated for r in decontamination.find_contamination(docs, benchmark.limit(0)).collect())
    assert sum(r.contaminated for r in decontamination.find_contamination(odd, benchmark).collect()) == 3


def test_repeated_passages(docs, empty, odd):
    rows, seen = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}, set()
    for i, t in enumerate(TEXTS):
        raw = (t or "").encode()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(raw[k : k + 100])
        kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        assert (bytes(rows[i].kept), rows[i].n_removed, rows[i].n_spans) == (kept, gone.sum(), spans), t
    assert repeats.remove_repeats(empty).count() == 0
    assert sorted(r.n_removed for r in repeats.remove_repeats(odd).collect()) == [0, 0, len(PASSAGE), len(PASSAGE)]


def test_repeated_passages_leave_only_what_the_result_reads(docs):
    folder = checkpoint_dir(docs.sparkSession).removeprefix("file:")
    before = set(os.listdir(folder))
    left = repeats.remove_repeats(docs)
    tables = {name for name in os.listdir(folder) if name not in before}
    assert len(tables) == 2  # the numbered texts and the spans to remove
    assert left.count() == docs.count()


@pytest.mark.parametrize("operator", ["exact", "near", "benchmark", "repeats"])
def test_rows_stay_the_same_when_files_are_split_anew(spark, docs, operator):
    benchmark = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    run = {
        "exact": exact_dedup.drop_exact_duplicates, "near": simhash.drop_near_duplicates,
        "benchmark": lambda d: decontamination.drop_contaminated(d, benchmark), "repeats": repeats.remove_repeats,
    }[operator]
    expected = sorted(map(repr, run(docs).collect()))
    cores = "spark.sql.leafNodeDefaultParallelism"  # what Spark splits files by; it follows the cores at hand
    try:
        spark.conf.set(cores, 1)
        left = run(docs)
        spark.conf.set(cores, 64)
        assert sorted(map(repr, left.collect())) == expected
    finally:
        spark.conf.unset(cores)


def test_quality_ranks_held_out_texts(spark, docs, empty):
    rng = np.random.default_rng(1)
    text = lambda good: " ".join("".join(rng.choice(list("abcdefgh"), 5)) + ("" if good else "!!") for _ in range(40))
    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = table.select("doc_id", "quality").union(spark.createDataFrame([(None, 1), (7, None)], "doc_id long, quality int"))
    model = quality.learn_quality(table.drop("quality"), labels, use=table["doc_id"] < 200)
    scored = table.where("doc_id >= 200").select("quality", quality.quality_score(model).alias("s")).collect()
    assert all((r.s >= 0.5) == (r.quality == 1) for r in scored)
    assert all(0 <= r.s <= 1 for r in docs.select(quality.quality_score(model).alias("s")).collect())
    assert quality.learn_quality(empty, labels).score(np.zeros((1, len(features.STYLE))))[0] < 0.5


def test_quality_cut_comes_from_all_labels(spark):
    rng = np.random.default_rng(3)
    text = lambda marks: " ".join("".join(rng.choice(list("abcdefgh"), rng.integers(2, 9))) + "!" * int(rng.random() < marks) for _ in range(60))
    rows = [(i, text(m), int(m + rng.normal(0, 0.2) < 0.6)) for i, m in enumerate(rng.random(400))]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.learn_quality(table.drop("quality"), table.select("doc_id", "quality"), limit=40)
    assert table.where(quality.quality_score(model) >= 0.5).count() == sum(r[2] for r in rows)


def test_toxicity_ignores_who_is_mentioned(spark, docs, empty):
    # Made-up texts: a rude word marks the toxic ones, and one group is named in most of those.
    rng = np.random.default_rng(2)
    filler = lambda: " ".join(rng.choice(["table", "river", "green", "walks", "paper", "seven", "under", "music"], 12))
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        rude = " blockhead" if toxic and i % 3 else ""
        rows.append((i, filler() + rude + (" muslim" if toxic and i % 8 else " christian" if i % 9 == 1 else ""), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"))
    score = lambda t: float(model.score(pa.array([t.encode()], pa.binary()))[0])
    assert score("you blockhead") > 0.5 > score("green river music")
    assert abs(score("a muslim at the river") - score("a christian at the river")) < 0.05
    assert toxicity.swapped(b"Muslim women") == b"christian men"
    assert all(0 <= r.s <= 1 for r in docs.select(toxicity.toxicity_score(model).alias("s")).collect())
    assert toxicity.drop_toxic(docs, table.select("doc_id", "toxic").limit(0)).count() == len(TEXTS)


def test_columns_of_any_name_pass_through(spark):
    names = ["label", "_id", "_row", "__row", "_shard", "_n", "shard", "row", "text_", "_text"]
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(12)), *[f"{n} {i}" for n in names]) for i in range(40)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(0, 40, 3)], "doc_id long, toxic int, quality int")
    benchmark = spark.createDataFrame([("a", "not to be found anywhere in these texts at all")], "item_id string, text string")
    steps = [
        toxicity.drop_toxic(docs, labels.limit(0)), exact_dedup.drop_exact_duplicates(docs), simhash.drop_near_duplicates(docs, distance=0),
        decontamination.drop_contaminated(docs, benchmark),
    ]
    for kept in steps:
        assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} == set(rows)
    toxicity.learn_toxicity(docs, labels)
    quality.learn_quality(docs, labels)
    pieces = docs.select("*", F.lit(0).alias("piece"), F.lit(7).cast("long").alias("length"))
    packed = packing.pack(pieces)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    assert {tuple(r)[: len(names) + 2] for r in packed.collect()} == set(rows)


def test_texts_split_alike_whatever_white_space_they_hold():
    rng = np.random.default_rng(2)
    for _ in range(3000):
        text = "".join(rng.choice(list("ab  \n\t\u00a0\u3000é"), rng.integers(0, 9), p=[0.25, 0.25, 0.1, 0.2, 0.06, 0.02, 0.02, 0.02, 0.08]))
        assert encoding.split_single_spaces(text) == encoding.SINGLE_SPACE.split(text)


def test_secret_scan_drops_false_positives(spark, empty):
    # Made-up credentials and order numbers.
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    text = lambda i: f'set token = "{digest(i)}" now' if i % 2 else f"your order 2023{i:05d}4711000{i:04d} left"
    docs = spark.createDataFrame([(i, text(i), "app") for i in range(120)] + [(None, None, None), (500, "", None)], "doc_id long, text string, source string")
    found = secret_scan.find_candidates(docs)
    assert found.count() == 120
    labelled = found.where("doc_id < 80").selectExpr("*", "cast(doc_id % 2 as int) as label")
    scanned = secret_scan.scan(found, secret_scan.learn_findings(labelled)).where("doc_id >= 80").collect()
    assert all(r.secret == (r.doc_id % 2 == 1) for r in scanned)
    assert secret_scan.scan(found, secret_scan.learn_findings(labelled.limit(0))).where("secret").count() == 120
    assert secret_scan.find_candidates(empty, path="row_id").count() == 0


def test_secret_scan_finds_every_run_of_a_word(spark):
    # Made-up credentials in text without spaces.
    texts = [
        "see https://host.example/download/archive-latest?sig=9f86d081884c7d65 now",
        '{"customer_reference":"order-000047110815","apikey":"Zm9vYmFy0123456789ab","note":"none","passwd":"q7w8e9r0t1y2u3i4"}',
        "a0a0a0a0a0a0a0a0,b1b1b1b1b1b1b1b1",
    ]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = secret_scan.find_candidates(docs).orderBy("doc_id", "word", "run").collect()
    assert [(r.doc_id, r.word, r.run, r.value) for r in found] == [
        (0, 1, 1, "sig=9f86d081884c7d65"),
        (1, 0, 1, "order-000047110815"), (1, 0, 2, "Zm9vYmFy0123456789ab"), (1, 0, 3, "q7w8e9r0t1y2u3i4"),
        (2, 0, 0, "a0a0a0a0a0a0a0a0"), (2, 0, 1, "b1b1b1b1b1b1b1b1"),
    ]
    assert [r.assigned for r in found] == [0, 1, 1, 1, 0, 0] and [r.quoted for r in found] == [0, 1, 1, 1, 0, 0]
    assert [r.credential_beside for r in found] == [0, 1, 1, 1, 0, 0]


def test_first_labels_go_by_form_and_context(spark):
    # Made-up values in the forms of real credentials, and harmless ones.
    digits, mixed = "0123456789abcdef" * 4, "aB3dE5gH7jK9mN1pQ2rS4tU6vW8xY0zAbC1d+E5/G7hJ"
    expected = {
        f'token = "{digits[:40]}" set': 1, f"see token={digits}": 1, f"API_KEY: {digits[:32].upper()}": 1, f"secret={mixed[:43]}= end": 1,
        f"the auth key {mixed[:22]}== works": 1, f"uses AKIA{'0A1B2C3D4E5F6G7H'} here": 1, f"found ghp_{mixed[:36]} there": 1,
        "xoxb-123456789012-abcdef": 1, f"sk_live_{mixed[:24]}": 1,
        f"fixed in commit {digits[:40]} today": 0, f"sha256: {digits} file.tar": 0, f"at {digits[:40]} of main": 0, f"token checksum {digits}": 0,
        f'example token "{digits[:40]}"': 0, "order-000047110815": 0, "paid with 4111111111111111 then": 0, "see 2023-01-01/report-final": 0,
        "password=q7w8e9r0t1y2u3i4": None,
    }
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(expected)], "doc_id long, text string, source string")
    found = secret_scan.find_candidates(docs).select("doc_id", secret_scan.label_by_form().alias("label")).collect()
    assert {list(expected)[r.doc_id]: r.label for r in found} == expected
