"""Compare the document operators with plain-Python versions on small tables."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from cardlake.llm import language, ngram_join, quality
from cardlake.llm.exact_dedup import build_index, exact_dedup
from cardlake.llm.mixing import mix_sources, mixed_texts
from cardlake.llm.ngram_join import Similarity, similar_components
from cardlake.llm.pieces import encode_and_decode
from cardlake.llm.sharding import balanced_shards, difference
from cardlake.llm.token_counts import token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows(frame):
    return {row["doc_id"]: row.asDict() for row in frame.collect()}


@pytest.mark.parametrize("bucket_entries", [1 << 18, 4])
def test_exact_dedup(docs, corpus, bucket_entries):
    groups = defaultdict(list)
    for doc_id, text, _ in corpus:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    found = rows(exact_dedup(docs, bucket_entries=bucket_entries))
    assert len(found) == len(corpus)
    for text, members in groups.items():
        keep = min(members)[1]
        for _, doc_id in members:
            assert found[doc_id] == {
                "doc_id": doc_id, "keep_id": keep, "group_size": len(members), "kept": doc_id == keep,
                "text_sha256": hashlib.sha256(text.encode()).hexdigest(),
            }


def test_colliding_keys_form_a_chain(spark):
    placed = spark.createDataFrame([(1, 5, "aa", 9, 0), (2, 6, "aa", 9, 0), (3, 1, "bb", 9, 0), (4, 1, "bb", 8, 0)], "doc_id long, n_chars int, text_sha256 string, key long, bucket long")
    chains = {row["key"]: sorted(map(tuple, row["chain"])) for row in build_index(placed).collect()}
    assert chains == {9: [("aa", 2, 2), ("bb", 3, 1)], 8: [("bb", 4, 1)]}


def model_components(corpus, similarity):
    sets = {}
    for doc_id, text, _ in corpus:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(similarity.words, len(words))
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
    component = {doc_id: doc_id for doc_id in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= similarity.percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {d: low if c == high else c for d, c in component.items()}
    return {doc_id: (len(sets[doc_id]), component[doc_id]) for doc_id in sets}


@pytest.mark.parametrize("similarity", [Similarity(3, 90), Similarity()])
def test_similar_components(docs, corpus, similarity, monkeypatch):
    monkeypatch.setattr("cardlake.llm.ngram_join.BLOCK", 5)  # several blocks in the large group
    found = rows(similar_components(docs, similarity))
    assert {d: (r["n_shingles"], r["component_id"]) for d, r in found.items()} == model_components(corpus, similarity)


@pytest.mark.parametrize("percent", [50, 30])
def test_similar_sets_of_very_different_sizes(spark, percent):
    corpus = [(i, " ".join(f"w{i % 3}x{n}" for n in range(size)), "s") for i, size in enumerate([10, 9, 40, 20, 31, 13, 60, 70, 3, 1, 2])]
    docs = spark.createDataFrame(corpus, "doc_id long, text string, source string")
    found = rows(similar_components(docs, Similarity(1, percent)))
    assert found[3]["component_id"] == 0
    assert {d: (r["n_shingles"], r["component_id"]) for d, r in found.items()} == model_components(corpus, Similarity(1, percent))


def test_mix_sources(docs, corpus):
    sizes = {doc_id: len(WORD.findall(text or "")) for doc_id, text, _ in corpus}
    of_source = Counter()
    for doc_id, _, source in corpus:
        of_source[source] += sizes[doc_id]
    weights = {"": 5, "a": 2, "b": 1, None: 5}
    targets, left, open_sources = {}, 1.5 * sum(sizes.values()), set(weights)
    while True:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] > 2 * of_source[s]}
        if not full:
            break
        targets |= {s: 2.0 * of_source[s] for s in full}
        left -= sum(2 * of_source[s] for s in full)
        open_sources -= full
    targets |= {s: level * weights[s] for s in open_sources}
    found = rows(mix_sources(docs, block_words=4).documents)
    taken = Counter()
    for doc_id, _, source in corpus:
        row = found[doc_id]
        assert (row["size"], row["source_size"]) == (sizes[doc_id], of_source[source])
        assert math.isclose(row["target"], targets[source])
        assert 0 <= row["taken"] <= 2 * row["size"]
        taken[source] += row["taken"]
    assert all(abs(taken[s] - targets[s]) <= 0.05 * targets[s] + 8 for s in targets)
    assert found == rows(mix_sources(docs.repartition(5), block_words=4).documents)


def test_slots_use_blocks_evenly(docs):
    mixed = mix_sources(docs, block_words=4, shard_slots=50)
    sources = {r["source_no"]: r for r in mixed.sources.collect()}
    uses = defaultdict(Counter)
    for slot in mixed.slots.collect():
        uses[slot["source_no"]][slot["block"]] += 1
    for number, blocks in uses.items():
        assert sum(blocks.values()) == sources[number]["slots"]
        assert max(blocks.values()) <= -(-sources[number]["slots"] // sources[number]["blocks"])
        assert set(blocks) <= set(range(sources[number]["blocks"]))


def test_pieces_give_the_words_of_each_slot(docs, corpus):
    texts = {doc_id: WORD.findall(text or "") for doc_id, text, _ in corpus}
    mixed = mix_sources(docs, block_words=4, shard_slots=50)
    blocks = defaultdict(list)
    for piece in mixed.pieces.collect():
        words = texts[piece["doc_id"]][piece["first_word"] :][: piece["words"]]
        assert len(words) == piece["words"]
        blocks[piece["source_no"], piece["block"]] += [(piece["doc_id"], word) for word in words]
    assert Counter(doc_id for words in blocks.values() for doc_id, _ in words) == {d: len(words) for d, words in texts.items() if words}
    assert all(len(words) <= 4 for words in blocks.values())
    taken = Counter(doc_id for slot in mixed.slots.collect() for doc_id, _ in blocks[slot["source_no"], slot["block"]])
    assert taken == {d: r["taken"] for d, r in rows(mixed.documents).items() if r["taken"]}


def test_mixed_texts_have_the_words_that_the_mix_takes(docs, corpus):
    texts = {doc_id: text for doc_id, text, _ in corpus}
    mixed = mix_sources(docs, block_words=4)
    found = defaultdict(list)
    for row in mixed_texts(docs, mixed).collect():
        found[row["doc_id"]].append(row["text"])
    uses = Counter((s["source_no"], s["block"]) for s in mixed.slots.collect())
    expected = defaultdict(Counter)
    for piece in mixed.pieces.collect():
        for word in WORD.findall(texts[piece["doc_id"]])[piece["first_word"] :][: piece["words"]]:
            expected[piece["doc_id"]][word] += uses[piece["source_no"], piece["block"]]
    for doc_id, text in texts.items():
        if WORD.search(text or ""):
            assert Counter(word for copy in found[doc_id] for word in WORD.findall(copy)) == +expected[doc_id]
        else:
            assert found[doc_id] == [text]


def test_pipeline_mix_takes_parts_of_long_documents(spark):
    # Made-up texts: one document has nearly all words of its source, and some rows share an id or have none.
    long = " ".join(f"w{i}" for i in range(20_000))
    made_up = [(1, long, "a"), (2, "one two", "a"), (3, long, "b"), (3, long + " ", "b"), (None, long, None), (None, " ".join(["x"] * 700), None), (4, long, "c")]
    docs = spark.createDataFrame([(*row, len(row[1])) for row in made_up], "doc_id long, text string, source string, n_chars int")
    taken, found = Counter(), Counter()
    for row in mix_sources(docs).documents.collect():
        taken[row["source"]] += row["taken"]
    for row in corpus_pipeline.mix(spark, docs, "").collect():
        found[row["source"]] += len(row["text"].split())
        assert row["n_chars"] == len(row["text"])
    assert found == taken


def test_balanced_shards(docs, corpus):
    found = rows(balanced_shards(docs, 4, groups_per_task=10))
    home, slots, sizes = {}, defaultdict(list), Counter()
    for doc_id, text, _ in corpus:
        row = found[doc_id]
        assert row["size"] == len((text or "").encode()) + 1
        assert home.setdefault(text or "", row["shard"]) == row["shard"]
        slots[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    others = [size for shard, size in sizes.items() if shard != home["ab" * 3000]]
    assert max(others) - min(others) <= 0.1 * max(others)


def test_differencing_beats_the_largest_item():
    random = np.random.default_rng(1)
    sizes = random.integers(1, 1000, 500)
    partials = np.zeros((500, 8), np.int64)
    partials[:, 0] = sizes
    sums = np.bincount(difference(partials)[:, 0], sizes, 8)
    assert sums.sum() == sizes.sum() and sums.max() - sums.min() <= 5


def test_token_counts(docs, corpus):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    found = rows(token_counts(docs, path))
    for doc_id, text, _ in corpus:
        assert found[doc_id]["n_tokens"] == len(library.encode(text or "", add_special_tokens=False).ids)
        assert found[doc_id]["n_bytes"] == len((text or "").encode())


ODD_TEXTS = [
    "a   b", " a ", "\n\n x", "a <|endoftext|>b", "x   <|endoftext|>", "it's 12½ they'LL", "   ", "a　b\x85c", "\x1c x", "é" * 99,
    "a▁b", "<s>x</s>", "a\0b", "🙂🙂", "=" * 500, "▁", " " * 40 + "the", "é",
]


def test_odd_texts_are_tokenised_as_the_libraries_do(spark):
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    bpe, piece = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    counts, coded = rows(token_counts(docs, bpe)), rows(encode_and_decode(docs, piece))
    count, code = tokenizers.Tokenizer.from_file(bpe), sentencepiece.SentencePieceProcessor(model_file=piece)
    for doc_id, text in enumerate(ODD_TEXTS):
        assert counts[doc_id]["n_tokens"] == len(count.encode(text, add_special_tokens=False).ids), text
        assert coded[doc_id]["ids"] == code.encode(text), text
        assert coded[doc_id]["decoded"] == code.decode(code.encode(text)), text


def test_encoding_round_trip(docs, corpus):
    found = rows(encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    assert {d: r["decoded"] for d, r in found.items()} == {d: text or "" for d, text, _ in corpus}


# Made-up sentences in two languages.
ENGLISH, GERMAN = "the weather was good and they walked through the town", "das wetter war gut und sie gingen durch die stadt"


def test_languages_and_spans(spark):
    def shuffled(text, i):
        words = text.split()
        return " ".join(words[i % len(words) :] + words[: i % len(words)])

    rows_ = [(i, shuffled(ENGLISH if i % 2 else GERMAN, i), "en" if i % 2 else "de") for i in range(40)]
    rows_ += [(40, None, "en"), (41, "12 !", "de"), (42, ENGLISH, None), (43, "½ ② Ⅷ", "en")]
    docs = spark.createDataFrame(rows_, "doc_id long, text string, lang string")
    model = language.fit(docs)
    found = rows(language.identify_languages(docs, model))
    assert all(found[i]["lang_pred"] == ("en" if i % 2 else "de") for i in range(40))
    assert found[42]["lang_pred"] == "en" and [found[i]["lang_pred"] for i in (40, 41, 43)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language.spans(model, f"{ENGLISH}. {GERMAN}") == [(0, len(ENGLISH), "en"), (len(ENGLISH) + 2, len(ENGLISH) + 2 + len(GERMAN), "de")]


def test_words_of_another_script_get_its_language():
    # Made-up sentences; the Chinese one is a single word without spaces.
    russian, chinese = "погода была хорошая и они шли через город", "天气很好他们走过城市"
    model = language.train(pd.Series([ENGLISH, GERMAN, russian, chinese]), pd.Series(["en", "de", "ru", "zh"]))
    for foreign, name in (("город", "ru"), ("и", "ru"), (chinese, "zh"), ("они шли", "ru")):
        text = f"{ENGLISH} {foreign} {ENGLISH}"
        start = len(ENGLISH) + 1
        assert language.spans(model, text) == [(0, start - 1, "en"), (start, start + len(foreign), name), (start + len(foreign) + 1, len(text), "en")]
    assert language.spans(model, f"{ENGLISH} αβγ {ENGLISH}") == [(0, 2 * len(ENGLISH) + 5, "en")]  # no language here uses Greek letters


def test_quality_on_held_out_rows(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    model = quality.fit(docs.where("doc_id % 4 <> 1"), labels)
    scored = rows(quality.score_quality(docs, model))
    held_out = [(r["quality"], scored[r["doc_id"]]["score"]) for r in labels.where("doc_id % 4 = 1").collect()]
    good, bad = ([s for label, s in held_out if label == value] for value in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in scored.values())
    assert len(quality.score(model, ["", "x"])) == 2


def test_empty_tables(no_docs, spark):
    model = language.fit(no_docs)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    tokenizers = os.environ["TOKENIZER_DIR"]
    for result in (
        exact_dedup(no_docs), similar_components(no_docs), mix_sources(no_docs).documents, balanced_shards(no_docs, 4),
        token_counts(no_docs, f"{tokenizers}/byte_bpe_50k.json"), encode_and_decode(no_docs, f"{tokenizers}/piece_bpe_32k.model"),
        language.identify_languages(no_docs, model), quality.score_quality(no_docs, quality.fit(no_docs, labels)),
    ):
        assert result.count() == 0


def test_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c", "s"), (1, "a b c", "s"), (None, None, None), (1, "a b c", "s")], "doc_id long, text string, source string")
    assert sorted(r["group_size"] for r in exact_dedup(docs).collect()) == [1, 3, 3, 3]
    assert sorted(str(r["component_id"]) for r in similar_components(docs).collect()) == ["1", "1", "None", "None"]
    assert mix_sources(docs).documents.count() == balanced_shards(docs, 2).count() == 4


def test_sets_with_few_common_signatures_are_no_candidates(spark, monkeypatch):
    # Made-up texts: each two share two fifths of their words, far below the threshold.
    texts = [(2 * pair + side, " ".join([f"p{pair}w{n}" for n in range(45)] + [f"own{pair}x{side}x{n}" for n in range(55)])) for pair in range(10) for side in range(2)]
    texts += [(100, "an exact match " * 3 + texts[0][1]), (101, "an exact match " * 3 + texts[0][1] + " more")]
    candidates, links = [], ngram_join._links
    monkeypatch.setattr(ngram_join, "_likely", lambda batches, similarity: (batch[["a", "b"]] for batch in batches))
    monkeypatch.setattr(ngram_join, "_links", lambda texts, groups, similarity: candidates.extend(row["first"] for row in groups.collect()) or links(texts, groups, similarity))
    found = rows(similar_components(spark.createDataFrame(texts, "doc_id long, text string")))
    assert {100, 101} <= set(candidates) <= {0, 100, 101}
    assert found[101]["component_id"] == found[100]["component_id"] == found[0]["component_id"] == 0


def test_a_mix_moves_each_text_once(docs):
    plan = mixed_texts(docs, mix_sources(docs))._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange" in line and "hashpartitioning(_key" in line and "_nth" in line for line in plan.splitlines()) == 0


def test_every_similar_document_counts_as_a_link(spark, monkeypatch):
    monkeypatch.setattr("cardlake.llm.ngram_join.BLOCK", 5)
    # Made-up near copies: neighbours in the row are similar, distant ones are not.
    texts = [(i, " ".join(f"w{n}" for n in range(i, i + 40))) for i in range(20)] + [(50, " ".join(f"w{n}" for n in range(40)))]
    sets = {i: frozenset(text.split()) for i, text in texts}
    found = rows(similar_components(spark.createDataFrame(texts, "doc_id long, text string"), Similarity(1, 80)))
    for i, own in sets.items():
        assert found[i]["n_links"] == sum(100 * len(own & other) >= 80 * len(own | other) for j, other in sets.items() if j != i)
        assert found[i]["component_id"] == 0


def test_texts_that_share_an_id_keep_their_links(spark):
    one, two = (" ".join(f"{name}{n}" for n in range(40)) for name in "ab")
    texts = [(5, one), (5, two), (3, two + " more"), (7, one + " more"), (5, ""), (9, "alone"), (None, one)]
    found = similar_components(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], r["n_links"], str(r["component_id"])) for r in found) == [
        ("3", 37, 1, "3"), ("5", 0, 0, "5"), ("5", 36, 1, "3"), ("5", 36, 1, "3"), ("7", 37, 1, "3"), ("9", 1, 0, "9"), ("None", 36, 0, "None")]
