"""The corpus operators on small tables: brute-force results, round trips, held-out accuracy and odd rows."""

import gzip
import hashlib
import io
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import exact_dedup, language, mixing, packing, quality_network, quality_rules, secrets, sharding, simhash, warc
from tessera.llm.graph import connected_components
from tessera.llm.samples import labelled_sample
from tessera.llm.text import prefix_sums
from tessera.session import run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, digest int, size string, place string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: nulls, empty and repeated texts, a very long text, repeated rows, and clashing column names."""
    long = " ".join(f"word{i % 7000} and" for i in range(40_000))
    texts = ["a b\tc", "a  b c", None, "", "  \n ", long, long + " x", "One two three. " * 30, "été\x0bnaïve"]
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "s", i, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[0], rows[0]], SCHEMA).cache()


def _docs(spark, sf):
    return spark.read.parquet(os.path.join(sf, "documents.parquet"))


def _texts(df):
    return {r["doc_id"]: r["text"] or "" for r in df.select("doc_id", "text").collect()}


def test_rule_counts_match_a_plain_count(spark, sf, odd_docs):
    for docs in (_docs(spark, sf), odd_docs):
        texts = _texts(docs)
        for row in quality_rules.judge(docs).collect():
            ws = WORD.findall(texts[row["doc_id"]])
            windows = Counter(tuple(ws[i : i + 3]) for i in range(len(ws) - 2))
            repeated = {i + k for i in range(len(ws) - 2) if windows[tuple(ws[i : i + 3])] > 1 for k in range(3)}
            lines = [x for x in texts[row["doc_id"]].split("\n") if WORD.search(x)]
            assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(ws), sum(map(len, ws)), len(repeated))
            assert row["n_dup_lines"] == len(lines) - len(set(lines))
            assert row["base_failed"] == (len(ws) < 50 or 100 * len(repeated) > 50 * len(ws))
            assert not (row["kept"] and row["base_failed"])


def test_rules_drop_low_quality_and_keep_the_rest(spark, sf):
    labels = spark.read.parquet(os.path.join(sf, "labels.parquet"))
    rows = quality_rules.judge(_docs(spark, sf)).join(labels, "doc_id").where("n_words >= 50").collect()
    assert all(not r["kept"] for r in rows if r["quality"] == 0)
    assert np.mean([r["kept"] for r in rows if r["quality"] == 1]) > 0.97


@pytest.mark.parametrize("rare", [1, 12, 99, 100])
def test_long_words_of_a_rare_language_are_kept(spark, rare):
    """Made-up words: short ones in a common language, long ones in a rare one."""
    draw = random.Random(rare)
    text = lambda low, high: " ".join("".join(draw.choices("aeioklmnrst", k=draw.randint(low, high))) for _ in range(80))
    rows = [(i, text(2, 8), "en", "web") for i in range(300)] + [(1000 + i, text(10, 24), "kl", "web") for i in range(rare)]
    rows.append((2000, text(40, 60), "en", "web"))
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not kept.pop(2000) and all(kept.values())


def test_network_tells_held_out_quality(spark, sf):
    found = quality_network.quality_of_documents(spark, sf).join(spark.read.parquet(os.path.join(sf, "labels.parquet")), "doc_id")
    rows = found.where("held_out").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.9


def test_network_reads_the_whole_text():
    network = quality_network.QualityNetwork()
    network.params["out"] += 0.1
    text = "plain words " * 60_000
    assert network.score(text) != network.score(text + "### $$$")
    assert 0 <= network.score("") <= 1


def test_network_reads_the_last_byte():
    network = quality_network.QualityNetwork()
    network.params["out"] += 0.1
    assert network.score("plain wor") != network.score("plain wo#")


def test_network_learns_from_texts_up_to_a_length(spark):
    docs = spark.createDataFrame([("plain words here", 1), ("### $$$ ### $$$", 0)], "text string, quality int")
    assert quality_network.train(docs).params["out"].any()
    assert not quality_network.train(docs, longest=10).params["out"].any()


def test_shards_are_level_and_few_rows_move(spark):
    rows = spark.range(4000).withColumnRenamed("id", "k")
    before = {r["k"]: (r["shard"], r["slot"]) for r in sharding.assign_shards(rows, "k", 12, nodes_per_shard=64).collect()}
    after = {r["k"]: r["shard"] for r in sharding.assign_shards(rows, "k", 13, nodes_per_shard=64).collect()}
    sizes = Counter(s for s, _ in before.values())
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert set(before.values()) == {(s, i) for s, n in sizes.items() for i in range(n)}
    assert sum(after[k] != s for k, (s, _) in before.items()) < 0.25 * len(before)


def test_shards_of_repeated_and_missing_rows(spark):
    rows = spark.createDataFrame([(1,)] * 30 + [(None,)] * 3, "k long")
    assert Counter(r["shard"] for r in sharding.assign_shards(rows, "k", 3, nodes_per_shard=8).collect()) == {0: 11, 1: 11, 2: 11}
    assert sharding.assign_shards(rows.where("false"), "k", 3, nodes_per_shard=8).collect() == []


def test_languages_of_held_out_documents(spark, sf):
    found = language.languages_of_documents(spark, sf).join(_docs(spark, sf).select("doc_id", "lang"), "doc_id")
    rows = found.where("held_out").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97


def test_samples_hold_different_texts(spark):
    docs = spark.range(2000).selectExpr("concat('text ', id % 100) AS text", "'en' AS lang")
    assert len({r["text"] for r in labelled_sample(docs, "lang", 50)}) == 50


def test_languages_of_odd_texts(spark, sf, odd_docs):
    model = language.train(_docs(spark, sf), rows_per_language=20)
    rows = odd_docs.select("doc_id", language.identify(F.col("text"), model).alias("f")).select("doc_id", "f.*").collect()
    assert {r["doc_id"] for r in rows if r["lang_pred"] == "und"} == {2, 3, 4}
    nobody = language.train(odd_docs.where("false"))
    assert odd_docs.select(language.identify(F.col("text"), nobody)["lang_pred"]).distinct().collect() == [("und",)]


@pytest.mark.parametrize("languages", [2, 3, 5, 9, 40])
def test_codewords_differ(languages):
    book = language.codebook(languages)
    assert len({tuple(row) for row in book}) == languages
    assert (np.abs(book.sum(axis=0)) < languages).all()


def _simhash(text):
    ws = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(ws[i : i + 3]) for i in range(len(ws) - 2)] or ([" ".join(ws)] if ws else [])
    hashes = [simhash.xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints, radius):
    root = {i: i for i in prints}
    for a in sorted(prints):
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= radius and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return root


def test_near_groups_match_all_pairs(spark, sf):
    docs = _docs(spark, sf).where("length(text) < 3000").limit(300).cache()
    prints = {i: _simhash(t) for i, t in _texts(docs).items()}
    got = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in simhash.near_groups(docs).collect()}
    expected = _groups(prints, 2)
    assert got == {i: (p, expected[i]) for i, p in prints.items()}


@pytest.mark.parametrize("most", [1000, 4])
@pytest.mark.parametrize("radius", [1, 2, 3])
def test_crowded_fingerprints_are_linked_exactly(spark, most, radius):
    if radius == 3 and most == 4:
        pytest.skip("thousands of patterns per point; the smaller radii cover this path")
    draw = random.Random(radius)
    points = {draw.getrandbits(12) << 40 | draw.getrandbits(3) for _ in range(120)}
    prints = dict(enumerate(sorted(points)))
    table = spark.createDataFrame([(p, i) for i, p in prints.items()], "fingerprint long, node long")
    found = {r["node"]: r["component"] for r in connected_components(simhash.near_links(table, radius, most)).collect()}
    assert {i: found.get(i, i) for i in prints} == _groups(prints, radius)


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 60).selectExpr("id * 7 % 61 AS a", "(id + 1) * 7 % 61 AS b")
    assert {r["component"] for r in connected_components(chain).collect()} == {1}


def test_near_copies_of_odd_rows(spark, odd_docs):
    kept = simhash.without_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {2, 5} <= {r["doc_id"] for r in kept.collect()} and not {3, 4} & {r["doc_id"] for r in kept.collect()}
    assert simhash.without_near_copies(odd_docs.where("false")).count() == 0


def test_texts_that_share_an_id_are_judged_apart(spark):
    a, b, c = (" ".join(f"{name}{i * i}" for i in range(60)) for name in ("oak", "elm", "fir"))
    rows = [(1, a), (5, a.upper()), (5, b), (7, b.upper()), (8, c), (8, c.upper()), (None, a), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter((r["doc_id"], (r["text"] or "").lower()) for r in simhash.without_near_copies(docs).collect())
    assert kept == {(1, a): 1, (5, b): 1, (8, c): 1, (None, a): 2}
    groups = Counter((r["doc_id"], r["component_id"]) for r in simhash.near_groups(docs).collect())
    assert groups == {(1, 1): 1, (5, 1): 1, (5, 5): 1, (7, 5): 1, (8, 8): 2, (None, None): 2}


def test_archives_round_trip(spark, odd_docs):
    pages = odd_docs.select(F.col("doc_id").alias("page_id"), F.col("lang").alias("url"), F.col("text").alias("html"))
    pages = pages.union(spark.createDataFrame([(90, "u\r\nX: y", "same " * 40), (80, None, "same " * 40)], pages.schema))
    found = warc.read_archives(warc.write_archives(pages, run_dir(spark, "warc"))).collect()
    html = {str(r["page_id"]): (r["html"] or "").encode() for r in pages.collect()}
    assert len(found) == pages.count() and all(r["problem"] is None for r in found)
    for r in found:
        assert r["payload_bytes"] == len(html[r["record_id"]])
        assert r["payload_digest"] == hashlib.sha256(html[r["record_id"]]).hexdigest()
        assert r["refers_to"] == ("80" if r["record_id"] == "90" else None)


@pytest.mark.parametrize("compressed", [True, False])
def test_damaged_archive_loses_only_damaged_records(compressed):
    draw = random.Random(4)
    whole = [warc.record(str(i), f"u{i}", draw.randbytes(draw.randint(0, 3000)), "-", None, "d") for i in range(50)]
    parts = [gzip.compress(r) if compressed else r for r in whole]  # deliberately corrupted below
    data, starts = bytearray(b"".join(parts)), np.cumsum([0, *map(len, parts)])
    hit = {49}
    for _ in range(6):
        at = draw.randrange(len(data))
        data[at] ^= 0x55
        hit.add(int(np.searchsorted(starts, at, side="right")) - 1)
    rows = list(warc.salvage(io.BytesIO(bytes(data[:-3]))))
    assert {int(r["record_id"]) for r in rows if "record_id" in r} == set(range(50)) - hit
    assert sum(r["bytes"] for r in rows) == len(data) - 3
    assert list(warc.salvage(io.BytesIO(b""))) == []


def test_mixture_meets_its_targets(spark, sf):
    rows = mixing.mixture_of_documents(spark, sf).collect()
    assert sorted(rows) == sorted(mixing.mixture_of_documents(spark, sf).collect())
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    taken = Counter()
    for r in rows:
        taken[r["source_size"], r["target"]] += r["taken"]
    assert all(abs(n - target) < 0.1 * target for (_, target), n in taken.items())


def test_targets_stop_at_their_limit(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sources, (5, 2, 1), 3.0).collect()}
    assert got == pytest.approx({"a": 30, "b": 1980 * 2 / 3, "c": 1980 / 3, None: 0})


def test_mixture_keeps_columns(spark, odd_docs):
    assert mixing.mix(odd_docs).columns == odd_docs.columns
    assert mixing.mix(odd_docs.where("false")).count() == 0


def test_packed_tokens_round_trip(spark, odd_docs):
    path = packing.default_tokenizer()
    rows = sorted(packing.pack(odd_docs, path, length=128).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    tokenizer, at = packing.Tokenizer.from_file(path), 0
    ids = {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 2], "<u4") for i, t in _texts(odd_docs).items()}
    for r in rows:
        assert r["sequence_id"] * 128 + r["offset"] == at and r["doc_tokens"] == len(ids[r["doc_id"]])
        assert bytes(r["ids"]) == ids[r["doc_id"]][r["start"] : r["start"] + r["length"]].tobytes()
        at += r["length"]
    assert at == sum(len(ids[r["doc_id"]]) for r in odd_docs.collect())
    digest = packing.piece_digests(packing.pack(odd_docs.where("doc_id = 3"), path)).first()
    assert digest["ids_crc32"] == zlib.crc32(b"\x02\0\0\0")
    assert packing.pack(odd_docs.where("false"), path).count() == 0


@pytest.mark.parametrize("text", ["It's O'Neil 12,5 <|endoftext|>ab  É.\t\x0bx\x1cy", "ΑΣ. İs %%%, ÀÉ,", "́ a ́b", ""])
def test_words_have_the_tokenizer_ids(text):
    known = packing.WordIds(packing.default_tokenizer())
    assert known.direct
    assert known.encode(text) == np.array(known.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_known_secrets_match_plain_patterns(spark):
    """All credentials here are made up for the test."""
    texts = [
        'é😀 token: "secret=abcdefghij" password=short API-key', "secret: token: abcdefghij", "AKIA" * 900,
        "password=abcdefgh1 " * 3000, None, "", "passwd='x9' " + "0123456789abcdef" * 3, "key xq7Zk29LmPw0RtY4uVb8NcE1 here",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    draw, signs = random.Random(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    samples = [("read_configuration_file", False), ("international-settlement", False)] * 20
    samples += [("".join(draw.choices(signs, k=40)), True) for _ in range(100)]
    model = secrets.train(spark.createDataFrame(samples, "value string, random boolean"))
    forms = [(re.compile(p.replace("(?i:", "(?:"), re.I | re.A if name == "assign" else 0), n) for name, p, n in secrets.FORMS]
    for row in secrets.find_secrets(docs, model).collect():
        text = texts[row["doc_id"]] or ""
        expected = [(m.start(), i, m.end()) for i, (p, n) in enumerate(forms) for m in p.finditer(text) if len(m[1]) >= n]
        assert [(s["start"], s["rank"], s["end"]) for s in row["known"]] == sorted(expected)
        if row["doc_id"] == 7:
            assert [(s["start"], s["end"]) for s in row["random"]] == [(4, 28)]


def test_models_learn_from_every_document(spark):
    """The credential is made up for the test."""
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), F.lit("password=abcdefgh1 read_configuration").alias("text"))
    assert dict(secrets.labelled_samples(docs).groupBy("random").count().collect()) == {True: 25_000, False: 25_000}


def test_prefix_sums_over_many_blocks(spark):
    values = list(range(1000))
    got = spark.createDataFrame([(values,), ([],)], "v array<bigint>").select(prefix_sums(F.col("v")).alias("s")).collect()
    assert [r["s"] for r in got] == [[sum(values[:i]) for i in range(1000)], []]


def test_exact_copies_match_a_plain_grouping(spark, odd_docs):
    kept = exact_dedup.without_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([0, 2, 4, 5, 6, 7, 8])
    assert exact_dedup.without_copies(odd_docs.where("false")).count() == 0


def test_copies_are_found_across_updates_and_digest_collisions(spark, scratch):
    docs = spark.createDataFrame([(5, "ab"), (6, "cd"), (7, "ab")], "doc_id long, text string")
    log = exact_dedup.DocumentLog(spark, scratch, digest=lambda text: F.length(text).cast("string"))  # "ab" and "cd" collide
    log.land(docs)
    log.update()
    log = exact_dedup.DocumentLog(spark, scratch, digest=log.digest)
    log.land(spark.createDataFrame([(1, "ab"), (9, "e")], docs.schema))
    log.update()
    got = sorted((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in log.verdicts().collect())
    assert got == [(1, 1, 3, True), (5, 1, 3, False), (6, 6, 1, True), (7, 1, 3, False), (9, 9, 1, True)]


def test_pipeline_stages_keep_the_documents_columns(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        path = run_dir(spark, "stage")
        stage(spark, docs, data_root).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns and docs.count() > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, data_root).count() > 0
