"""Text operators on small tables that the tests build, odd rows included. All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import data_folder
from touchpoint.llm import bpe, html_text, language_id, near_duplicates, packing, repeated_passages, sharding, toxicity

SCHEMA = "doc_id long, text string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("na", "pel", "dor", "vi", "sha", "gun")]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words))


def tokenizer() -> Tokenizer:
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    found.no_truncation()
    found.no_padding()
    return found


ODD_TEXTS = [None, "", "   \n", "É𝄞 ß\x1cΣΑΣ <|endoftext|>x <|startoftext|>", "a" * 5000, "it's 10,000!! ​́e", prose(1, 20_000)]


def test_passages_of_earlier_texts_are_cut(spark):
    passage = "\n".join(prose(i, 15) for i in range(5))
    single = prose(9, 60)
    docs = [(i, f"{prose(100 + i, 12)}\n{passage}\n{prose(200 + i, 12)}\nAll rights reserved.") for i in range(5)]
    docs += [(10, f"{prose(300, 9)}\n{single}"), (11, f"{single}\n{prose(301, 9)}"), (12, None), (13, ""), (14, docs[0][1])]
    frame = spark.createDataFrame([(i, t, 7) for i, t in docs], f"{SCHEMA}, _key int")
    found = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(frame, removed="cut").collect()}
    texts = dict(docs)
    assert found[0]["text"] == found[14]["text"] == texts[0]
    for i in range(1, 5):
        assert found[i]["text"] == texts[i].replace(passage + "\n", "") and found[i]["cut"] == 5 and found[i]["_key"] == 7
    assert found[10]["text"] == texts[10] and found[11]["text"] == prose(301, 9)
    assert found[12]["text"] is None and found[13]["text"] == ""


def test_passages_beside_others_as_frequent_are_cut(spark):
    passages = [prose(i, 60) for i in range(24)]
    docs = [(i, f"{prose(100 + i, 9)}\n{p}\n{prose(200 + i, 9)}") for i, p in enumerate(passages)]
    docs += [(100 + i, f"{prose(300 + i, 9)}\n{passages[i]}\n{passages[i + 1]}") for i in range(0, 24, 2)]
    found = {r["doc_id"]: r["text"] for r in repeated_passages.remove_repeated_passages(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert found == {i: t if i < 100 else prose(200 + i, 9) for i, t in docs}


def test_lines_without_repeats_leave_before_the_shuffle(spark, monkeypatch, capsys):
    def explained(table, name, stored=repeated_passages.stored):
        if name == "chunks":
            table.explain()
        return stored(table, name)

    monkeypatch.setattr(repeated_passages, "stored", explained)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = spark.createDataFrame([(i, f"{prose(i, 9)}\n{prose(99, 60)}") for i in range(3)], SCHEMA)
        found = {r["doc_id"]: r["text"] for r in repeated_passages.remove_repeated_passages(docs).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert found == {0: f"{prose(0, 9)}\n{prose(99, 60)}", 1: prose(1, 9), 2: prose(2, 9)}
    plan = capsys.readouterr().out
    # Plans are printed from the last step to the first.
    assert 0 < plan.find("SortMergeJoin") < plan.find("BroadcastHashJoin")


def test_only_near_copies_keep_shared_passages(spark):
    passage, story = prose(1, 60), "\n".join(prose(10 + i, 40) for i in range(6))
    edited = story.replace(prose(12, 40), f"{prose(12, 40)} changed")
    texts = {
        0: f"{passage}\n{prose(2, 50)}",
        1: f"{prose(3, 50)}\n{passage}",  # half of it is shared
        2: f"{story}\n{passage}",
        3: f"{edited}\n{passage}",  # a near copy of the one before, and both hold the passage
        4: f"{prose(4, 20)}\n{passage}\n{passage}",
        5: f"{prose(5, 70)}\n{story}",  # three quarters of it are shared
    }
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(list(texts.items()), SCHEMA), near_percent=80).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {0: texts[0], 1: prose(3, 50), 2: story, 3: edited, 4: prose(4, 20), 5: prose(5, 70)}


def test_near_duplicates_equal_brute_force(spark):
    docs, sets = [], []
    for i in range(60):
        words = prose(i // 6, 120).split()
        for place in random.Random(i).sample(range(120), i % 6):
            words[place] = f"changed{i}"
        docs.append((i, " ".join(words)))
        sets.append({tuple(words[k : k + 5]) for k in range(len(words) - 4)})
    group = list(range(60))
    for _ in range(60):
        group = [min(group[j] for j in range(60) if j == i or 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])) for i in range(60)]
    frame = spark.createDataFrame([*docs, (60, None), (61, ""), (62, "One two"), (63, "one  TWO")], SCHEMA)
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(frame, percent=85).collect()}
    assert [found[i]["component_id"] for i in range(60)] == group
    assert [found[i]["n_shingles"] for i in range(60)] == list(map(len, sets))
    assert [(found[i]["component_id"], found[i]["n_shingles"]) for i in range(60, 64)] == [(60, 0), (61, 0), (62, 1), (62, 1)]
    # Every row twice: one row of each group stays, and all rows without words.
    kept = near_duplicates.distinct_documents(frame.union(frame), percent=85).collect()
    assert sorted(found[r["doc_id"]]["component_id"] for r in kept) == sorted([*set(group), 60, 60, 61, 61, 62])


def test_encoding_equals_the_tokenizers_library():
    encoder, decoder = bpe.Encoder(bpe.tokenizer_json()), bpe.Decoder(bpe.tokenizer_json())
    for text in ODD_TEXTS:
        expected = tokenizer().encode(text or "", add_special_tokens=False).ids
        ids = [i for run in encoder.runs(text) for i in run]
        assert ids == expected
        assert "".join(decoder.stream(ids)) == tokenizer().decode(expected, skip_special_tokens=False)


def test_packed_ids_equal_the_tokenizers_library():
    # Made-up texts: control characters, special tokens inside words, letters that change length in lower case.
    texts = ["\x00a b\x7f", "x<|endoftext|>y z", "\x1ca\x1db", "ΑΣ ΟΔΟΣ İstanbul ẞ e\u0301", "don't I'LL 12ab__", "日本語 🙂👍🏽", "", prose(5, 300)]
    ids_of, library = packing.WordIds(bpe.tokenizer_json()), tokenizer()
    for text in texts:
        assert ids_of(text) == packing.pack_ids(library.encode(text, add_special_tokens=False).ids)


def test_packed_sequences_hold_every_token_once(spark):
    docs = spark.createDataFrame([*enumerate(ODD_TEXTS), *[(100 + i, prose(i, 40 * i)) for i in range(60)]], SCHEMA).repartition(5)
    rows = packing.pack(docs).collect()
    assert sum(r["length"] for r in rows) == sum(len(tokenizer().encode(t["text"] or "", add_special_tokens=False).ids) + 1 for t in docs.collect())
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        ends = [0, *[o + n for o, n in sorted(pieces)]]
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 2048
    assert sum(max(o + n for o, n in p) < 2048 for p in sequences.values()) <= 1


def test_shards_are_even_and_keep_equal_texts_together(spark):
    docs = sharding.keyed(spark.createDataFrame([(i, prose(i % 900, 30)) for i in range(3000)] + [(3000, None)], SCHEMA))
    rows = sharding.shard_rows(docs, 4).collect()
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(4)]
    assert max(sizes) <= 1.02 * min(sizes)
    assert all(sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows))) for s in range(4))
    assert len({(r["text"], r["shard"]) for r in rows}) == 901


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("<nav><a href=/>Home</a></nav>", ""),
        (
            "<body><nav><a>Home</a> <a>News</a></nav><article><h1>Title &amp; more</h1><p>A first   paragraph with <b>bold</b> words that runs on for a while.<p>Another one, unclosed, "
            "that also says something.</article><footer>All rights reserved</footer><script>var x = '<p>no</p>'</script>",
            "Title & more A first paragraph with bold words that runs on for a while. Another one, unclosed, that also says something.",
        ),
        (f"<div class='content has-sidebar'><article><p>{prose(1, 40)}</article><div class='sidebar'>{prose(2, 20)}</div></div>", prose(1, 40)),
        (f"<div class='sidebar-right'><article><header><h1>Title</h1></header><p>{prose(1, 40)}</article><div class='comments'>{prose(2, 30)}</div></div>", f"Title {prose(1, 40)}"),
        (f"<article><p>{prose(1, 40)}</article><div class='comments'><p>{prose(2, 90)}</div>", prose(1, 40)),
    ],
)
def test_main_text_of_a_page(page, text):
    assert html_text.main_text(page) == text


def test_classifiers_on_held_out_rows(spark):
    folder = data_folder("sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    languages = language_id.document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    assert languages.selectExpr("avg(cast(lang = lang_pred as int))").first()[0] > 0.99
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    toxic = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    assert toxic.selectExpr("avg(cast(toxic = predicted as int))").first()[0] > 0.94


def test_classifiers_on_odd_and_unlabelled_rows(spark):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(ODD_TEXTS)], f"{SCHEMA}, score string")
    trees = language_id.learn(docs.selectExpr("text", "'xx' AS lang", "doc_id"), "text", "lang", docs["doc_id"])
    found = language_id.identify(docs, trees, prefix="found_").orderBy("doc_id").collect()
    assert [r["found_lang_pred"] for r in found] == ["und", "und", "und", "xx", "xx", "xx", "xx"] and found[0]["score"] == "own"
    index = toxicity.learn(docs.selectExpr("doc_id", "text", "cast(null as int) AS toxic"))
    assert {r["found_score"] for r in toxicity.score(docs, index, prefix="found_").collect()} == {0.0}


def test_nearest_examples_are_exact_and_few_are_compared_exactly(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "COMMON_TERMS", 12)
    docs = [(i, " ".join(random.Random(i).choices(WORDS[:24] if i % 2 else WORDS[12:], k=30)), i % 2) for i in range(600)]
    index = toxicity.learn(spark.createDataFrame(docs, f"{SCHEMA}, toxic int"))
    assert len(index.terms) > 12
    examples = np.zeros((len(index.ids), len(index.terms)))
    examples[np.repeat(np.arange(len(index.ids)), np.diff(index.starts)), index.term] = index.weight
    texts = np.random.default_rng(1).random((40, len(index.terms))) * (np.random.default_rng(2).random((40, len(index.terms))) < 0.5)
    texts /= np.linalg.norm(texts, axis=1)[:, None]
    compared, exact = [], toxicity.Index._cosines
    monkeypatch.setattr(toxicity.Index, "_cosines", lambda self, row, *rest: compared.append(len(row)) or exact(self, row, *rest))
    row, term = np.nonzero(texts)
    near, found, cosine = index.nearest(row, term, texts[row, term], len(texts))
    expected = np.sort(texts @ examples.T, axis=1)[:, ::-1][:, : toxicity.NEIGHBOURS]
    assert np.allclose(cosine.reshape(expected.shape), expected, rtol=1e-12)
    assert np.allclose((texts[near] * examples[found]).sum(axis=1), cosine, rtol=1e-12)
    assert sum(compared) < 1.1 * expected.size


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_pipeline_stages_on_odd_and_empty_tables(spark, tmp_path, rows):
    folder = data_folder("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.limit(0) if rows == "none" else docs.withColumn("_removed", docs["doc_id"])
    for name, stage in corpus_pipeline.STAGES:
        columns, path = docs.columns, str(tmp_path / name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert name == "packing" or docs.columns == columns
    assert (docs.count() > 0) == (rows == "odd")
