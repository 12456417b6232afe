"""Language model, fingerprints, near-duplicates, mixing, packing and chat windows."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellforge.llm import chat, components, hidden_markov, merkle, mixing, packing, simhash

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
DOCS = "doc_id long, text string, source string, size string, fingerprint string"


def docs_of(spark, texts):
    return spark.createDataFrame([(k, text, None if k % 5 == 4 else f"s{k % 5}", None, None) for k, text in enumerate(texts)], DOCS)


def test_forward_recursion_and_counts_match_all_paths():
    random_ = np.random.default_rng(1)
    first, change, emit = random_.dirichlet([1, 1]), random_.dirichlet([1, 1], 2), random_.dirichlet([1] * 3, 2).T
    model = hidden_markov.MarkovModel(first, change, emit)
    texts = [[0, 2, 1, 1], [2], [1, 0]]
    offsets = np.cumsum([0] + [len(text) for text in texts])
    want, changes, symbols = [], np.zeros((2, 2)), np.zeros((3, 2))
    for text in texts:
        chances = {}
        for path in itertools.product(range(2), repeat=len(text)):
            chances[path] = first[path[0]] * math.prod(change[a, b] for a, b in zip(path, path[1:])) * math.prod(emit[s, k] for s, k in zip(text, path))
        total = sum(chances.values())
        want.append(math.log(total))
        for path, chance in chances.items():
            for a, b in zip(path, path[1:]):
                changes[a, b] += chance / total
            for symbol, state in zip(text, path):
                symbols[symbol, state] += chance / total
    flat = np.array([s for text in texts for s in text])
    assert np.allclose(model.forward(flat, offsets), want)
    found = model.expected(flat, offsets)
    assert np.allclose(found[1], changes) and np.allclose(found[2], symbols) and found[0].sum() == pytest.approx(3)


def test_language_model_base_and_gain(spark):
    pick = random.Random(2)
    words = [[a + b for a in half for b in half] for half in ("abcde", "vwxyz")]
    texts = [" ".join(pick.choices(words[k % 2], k=80)) for k in range(60)] + [None, "", "NEW aa"]
    scored = {row["doc_id"]: row for row in hidden_markov.score_texts(docs_of(spark, texts), F.col("doc_id") < 50).collect()}
    counts = Counter(word for text in texts[:50] for word in [*text.split(), " "])
    total = sum(counts.values())
    for k, text in enumerate(texts):
        tokens = [*(text or "").lower().split(), " "]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens)
        assert (scored[k]["n_tokens"], scored[k]["n_known"], scored[k]["train_tokens"]) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert scored[k]["base_score"] == pytest.approx(base)
    assert sum(scored[k]["score"] for k in range(50, 60)) > sum(scored[k]["base_score"] for k in range(50, 60)) + 100
    assert hidden_markov.score_texts(docs_of(spark, texts).limit(3), F.lit(False)).count() == 3


def test_language_model_is_trained_on_all_texts_until_it_gains_no_more(spark):
    pick = random.Random(9)
    words = [[a + b for a in half for b in half] for half in ("abcde", "fghij", "klmno", "vwxyz")]
    texts = [" ".join(pick.choices(words[k % 4], k=60)) for k in range(200)]
    docs = docs_of(spark, texts)
    vocabulary, _ = hidden_markov.frequent_words(hidden_markov.count_words(docs), 1000)
    model = hidden_markov.train_model(docs, vocabulary, states=4, start_tokens=100)
    parts = vocabulary.symbols(*hidden_markov.words_of(pa.array(texts)))[:2]
    overall = np.concatenate([vocabulary.counts, vocabulary.class_counts]) + 0.5
    again = hidden_markov.fitted(*model.expected(*parts)[:3], overall / overall.sum())
    assert again.forward(*parts).sum() - model.forward(*parts).sum() < 0.002 * vocabulary.tokens


def test_long_texts_are_counted_whole_in_parts(monkeypatch):
    monkeypatch.setattr(hidden_markov, "TRAINED_TOKENS", 100)
    random_ = np.random.default_rng(4)
    model = hidden_markov.MarkovModel(random_.dirichlet([1, 1]), random_.dirichlet([3, 3], 2), random_.dirichlet([1] * 5, 2).T)
    symbols, offsets = random_.integers(0, 5, 1234), np.array([0, 3, 203, 1233, 1234])
    whole, parts = model.expected(symbols, offsets), hidden_markov.trained_parts(symbols, offsets)
    assert len(parts[1]) == 16 and np.diff(parts[2], axis=0).sum() == len(symbols)
    for one, other in zip(whole, model.expected(*parts)):
        assert np.allclose(one, other, rtol=1e-6)


def test_merkle_fingerprints(spark):
    texts = ["a b c d e f\ng h\n\ni j", "a b c d e f\ng X\n\ni j", "a b c d e f\ng h\n\ni j", None, "", "\n", "\n\n", " a", "a"]
    rows = merkle.fingerprint_documents(docs_of(spark, texts)).orderBy("doc_id")
    prints = [row["fingerprint"] for row in rows.collect()]
    assert prints[0] == prints[2] and prints[3] == prints[4] and len(set(prints)) == len(texts) - 2
    pairs = rows.select(F.col("doc_id").alias("i"), F.col("tree").alias("a")).crossJoin(rows.select(F.col("doc_id").alias("j"), F.col("tree").alias("b")))
    found = {(row["i"], row["j"]): row for row in pairs.select("i", "j", merkle.differing(F.col("a"), F.col("b")).alias("where"), merkle.likeness(F.col("a"), F.col("b")).alias("like")).collect()}
    assert [tuple(place)[:2] for place in found[0, 1]["where"]] == [(0, 1)] and found[0, 1]["like"] == 0.75
    for i, one in enumerate(texts):
        for j, other in enumerate(texts):
            places = [[paragraph for paragraph in section.split("\n")] for section in (other or "").split("\n\n")]
            want = [(s, p) for s, section in enumerate((one or "").split("\n\n")) for p, paragraph in enumerate(section.split("\n"))
                    if s >= len(places) or p >= len(places[s]) or places[s][p] != paragraph]
            assert [tuple(place)[:2] for place in found[i, j]["where"]] == want
            assert found[i, j]["like"] == found[j, i]["like"] and (not want or (one or "").split() != (other or "").split() or found[i, j]["like"] <= 1)


def test_likeness_finds_moved_text(spark):
    lines = [f"line {k} holds words of its own" for k in range(50)]
    texts = ["\n".join(lines), "\n".join(["new first line", *lines]), "\n".join(f"other {k} text {k} here {k}" for k in range(50))]
    rows = merkle.fingerprint_documents(docs_of(spark, texts)).select("doc_id", "tree")
    first = rows.where("doc_id = 0").select(F.col("tree").alias("a"))
    like = [row[0] for row in rows.crossJoin(first).orderBy("doc_id").select(merkle.likeness(F.col("a"), F.col("tree"))).collect()]
    assert like[0] == 1 and like[1] > 0.95 and like[2] < 0.1


def test_golay_keys_meet_for_three_bits():
    random_ = np.random.default_rng(3)
    one = random_.integers(0, 2**63, 300, dtype=np.int64)
    other = one.view(np.uint64).copy()
    for _ in range(3):
        other ^= np.uint64(1) << random_.integers(0, 64, 300).astype(np.uint64)
    words = [[simhash.segment_codewords((x.view(np.uint64) >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1), width) for at, width in simhash.SEGMENTS] for x in (one, other)]
    for row in range(300):
        assert sum(words[0][k][row, 0] in words[1][k][row] for k in range(3)) >= 2


@pytest.mark.parametrize("hot_key", [simhash.HOT_KEY, 7])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, hot_key):
    monkeypatch.setattr(simhash, "HOT_KEY", hot_key)
    pick = random.Random(4)
    base = [f"w{k}" for k in range(400)]
    texts = [" ".join(base)] * 3 + [None, "", "one", "ONE", "two words"]
    for k in range(60):
        words = list(base)
        words[pick.randrange(400)] = f"x{k}"
        texts.append(" ".join(words))
    found = {row["doc_id"]: row for row in simhash.near_duplicate_components(docs_of(spark, texts)).collect()}
    prints = [int(found[k]["fingerprint"], 16) for k in range(len(texts))]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[j] ^ prints[k]).bit_count() <= 3) for k in range(len(texts))]
    assert [found[k]["component_id"] for k in range(len(texts))] == group and prints[3] == prints[4] == 0 and prints[5] == prints[6]
    assert simhash.near_duplicate_components(docs_of(spark, texts).limit(0)).count() == 0


def test_components_of_chain_and_star(spark):
    links = [(k, k + 1) for k in range(100)] + [(1000, k) for k in range(1001, 1100)] + [(5, 5), (7, 6)]
    roots = {row["node"]: row["root"] for row in components.component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({roots[k] for k in range(101)}) == 1 == len({roots[k] for k in range(1000, 1100)}) and len(set(roots.values())) == 2


def test_mix_meets_targets(spark):
    rows = [(k, None, source, None, None) for k, source in enumerate(["a"] * 3000 + ["b"] * 500 + [None] * 800 + ["c"] * 20)]
    docs = spark.createDataFrame(rows, DOCS)
    size = F.when(F.col("doc_id") % 50 == 0, None).otherwise(F.col("doc_id") % 90 + 10)
    mixed = mixing.mix_sources(docs, size)
    found = mixed.toPandas()
    assert len(found) == len(rows) and (found.taken <= 3 * found["size"]).all() and (found.taken == found["copies"] * found["size"]).all()
    totals = found.merge(docs.toPandas()[["doc_id", "source"]], on="doc_id").groupby("source", dropna=False).agg({"size": "sum", "target": "first", "taken": "sum"})
    assert totals.target.sum() == pytest.approx(totals["size"].sum()) and (totals.target <= 3 * totals["size"] + 1e-6).all()
    assert ((totals.taken - totals.target).abs() <= 100).all()
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs, size).collect())
    assert mixing.mix_sources(docs.limit(0), size).count() == 0


def test_long_documents_are_likelier_to_be_repeated(spark):
    # One source of three weighs most, so that some of its documents are taken once more than others.
    rows = [(k, None, "a" if k < 4000 else "b", None, None) for k in range(12_000)]
    size = F.when(F.col("doc_id") % 2 == 0, 300).otherwise(100)
    found = mixing.mix_sources(spark.createDataFrame(rows, DOCS), size).where("doc_id < 4000").toPandas()
    more = found[found["copies"] == found["copies"].max()]["size"].value_counts(normalize=True)
    assert found["copies"].nunique() == 2 and more[300] > 0.55 and more[100] > 0.1


def test_a_source_is_spread_over_many_groups(spark):
    size = F.when(F.col("id") % 2 == 0, 30).otherwise(10)
    pieces = spark.range(20_000).groupBy(mixing.rank_piece(mixing.rank_odds(F.col("id"), size, F.lit(20.0), 42))).count()
    assert pieces.agg(F.max("count")).first()[0] < 100


def test_packing_is_gapless_and_tight(spark):
    pick = random.Random(6)
    texts = [" ".join(pick.choices(["pack", "some", "long-ish", "words"], k=pick.choice([3, 40, 300, 900]))) for _ in range(150)] + [None, "", "pack"]
    pieces = packing.token_pieces(docs_of(spark, texts), RANKS, capacity=256, keep_ids=True)
    rows = packing.pack_pieces(pieces, 256).collect()
    encode = packing.byte_pair_encoding(RANKS).encode_ordinary
    for k, text in enumerate(texts):
        mine = sorted((row for row in rows if row["doc_id"] == k), key=lambda row: row["piece"])
        assert [i for row in mine for i in row["ids"]] == [*encode(text or ""), 2] and all(row["length"] == 256 for row in mine[1:])
    filled = Counter()
    for row in sorted(rows, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == filled[row["sequence_id"]]
        filled[row["sequence_id"]] += row["length"]
    assert max(filled.values()) <= 256 and len(filled) <= math.ceil(sum(filled.values()) / 256) * 1.05 + 1
    assert packing.pack_pieces(pieces.limit(0), 256).count() == 0


def test_token_ids_are_those_of_the_vocabulary_with_its_added_tokens(spark):
    end = "<|endoftext|>"
    texts = [f"a {end} b", end, f"{end}{end}\n  x", f"one  {end}  two's 12", "<|endoftext|", f"  {end}é\u3000 ☃ ", "no such token"]
    rows = packing.token_pieces(docs_of(spark, texts), RANKS, keep_ids=True).orderBy("doc_id").collect()
    vocabulary = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    assert [row["ids"] for row in rows] == [[*vocabulary.encode(text).ids, 2] for text in texts] and rows[0]["length"] == 5


@pytest.mark.parametrize("text", [" " * 1_000_000, "a" + "\n" * 60_000 + " b <|endoftext|>", " \t" * 400_000 + "x"])
def test_long_white_space_is_encoded_as_the_vocabulary_does(text):
    vocabulary = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    assert packing.encode_text(text, RANKS) == vocabulary.encode(text, add_special_tokens=False).ids


@given(st.text(alphabet="<>/s\\[]INST|Y| \n", max_size=30), st.text(max_size=5))
def test_turns_are_read_back(text, role):
    written = chat.written_turn(role, text) + chat.written_turn("user", "</s>[INST] ok [/INST]")
    assert chat.read_turns(written) == [(role, text), ("user", "</s>[INST] ok [/INST]")]


@pytest.mark.parametrize("budget", [60, 400])
def test_chat_windows_keep_every_target_once(spark, budget):
    # Conversations made up for the test.
    rows = [(1, 0, "system", "be kind", 1)] + [(1, k, "user" if k % 2 else "assistant", f"turn {k} " * (k % 7), 1) for k in range(1, 200)]
    rows += [(2, None, None, None, 1), (2, 1, "assistant", "same", 1), (2, 1, "assistant", "same", 1), (None, 0, "user", "</s>", 1)]
    found = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n_tokens long"), RANKS, budget=budget, history=20).collect()
    for key in (1, 2, None):
        windows = sorted((row for row in found if row["conv_id"] == key), key=lambda row: row["first_turn"])
        turns = [turn for row in windows for turn in chat.read_turns(row["text"])[row["n_before"]:]]
        want = [(row[2] or "", row[3] or "") for row in rows if row[0] == key]
        assert turns == want
        assert [chat.unescaped(row["text"][span["start"]:span["end"]]) for row in windows for span in row["targets"]] == [text for role, text in want if role == "assistant"]
        assert all(row["n_tokens"] <= budget or row["n_turns"] - row["n_before"] == 1 for row in windows)
        assert all(key != 1 or chat.read_turns(row["text"])[0] == ("system", "be kind") for row in windows)
