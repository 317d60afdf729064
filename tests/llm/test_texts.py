"""Text operators against plain Python versions. All texts are made up for the tests."""

import itertools
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from paddock.llm import jaccard_join, mixing, segmentation, sharding, substrings, token_counts, toxicity
from paddock.llm.words import mix

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
ODD = [None, "", " ", "\n\t ", "a", "  a  b ", "x" * 3000, "é ñ 😀😀 ▁ b", "a\x00b </s>\r\n\n<s>", "the cat sat " * 40]


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Random texts over few words, with shared passages, near copies, repeats and odd ones."""
    random.seed(5)
    word = lambda: random.choice("ab ba abc cab bca Aa bb cc dd ee ff".split())
    passage = [word() for _ in range(12)]
    out = list(ODD)
    for _ in range(60):
        own = [word() for _ in range(random.randint(1, 40))]
        out.append(" ".join(own + passage * random.randint(0, 1) + [word()]))
        if random.random() < 0.5:
            near = out[-1].split(" ")
            near[random.randrange(len(near))] = "zz"
            out.append("\n".join(near))
    return out + out[-5:]


def table(spark, texts):
    """The texts with columns whose names clash with those of results."""
    rows = [(i, t, i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words long, score string").repartition(3)


def test_token_counts_match_the_library(spark, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    random.seed(1)
    noise = ["".join(random.choice(" ▁\nabethé😀\t") for _ in range(random.randint(1, 50))) for _ in range(300)]
    got = token_counts.count_tokens(table(spark, texts + noise), "text", MODEL, limit=50).collect()
    assert len(got) == len(texts + noise)
    for r in got:
        n = len(model.encode(r.text or ""))
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len((r.text or "").encode()), n > 50)
    assert token_counts.count_tokens(table(spark, []), "text", MODEL).count() == 0


@pytest.mark.parametrize("window", [3, 8, 20])
def test_repeated_windows_go_and_other_words_stay(spark, texts, window):
    words = [split(t) for t in texts]
    windows = [tuple(w[k:k + window]) for w in words for k in range(len(w) - window + 1)]
    often = {x for x in windows if windows.count(x) > 1}
    got = {r.doc_id: r for r in substrings.remove_repeats(table(spark, texts), "text", window).collect()}
    assert len(got) == len(texts)
    for i, w in enumerate(words):
        gone = {k + j for k in range(len(w)) if tuple(w[k:k + window]) in often for j in range(window)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i]._n_words, got[i].n_removed, got[i].kept_text) == (len(w), len(gone), kept)
    assert substrings.remove_repeats(table(spark, []), "text", window).count() == 0


@pytest.mark.parametrize("n, percent", [(1, 80), (2, 60), (4, 85)])
def test_similar_documents_share_a_component(spark, texts, n, percent):
    def shingles(t):
        w = split((t or "").translate({c: c + 32 for c in range(65, 91)}))
        return {tuple(w[k:k + n]) for k in range(max(len(w) - n + 1, 1))} if w else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] | sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = jaccard_join.link_similar(table(spark, texts), "doc_id", "text", n, percent).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), group[i]) for i, s in enumerate(sets)]


def test_shingles_that_no_set_enters_early_are_not_looked_up(spark):
    early, late, alone, *fill = np.random.default_rng(2).integers(-2**63, 2**63, 60).tolist()
    lists = [[early, *fill[:10], late], [*fill[10:20], early, late], [alone, *fill[20:30], late]]
    classes = spark.createDataFrame([(100, x) for x in lists], "n_shingles long, lists array<long>").repartition(3)
    found = jaccard_join.useful_lists(classes, percent=85)
    assert found.holds(mix(np.array([early, late, alone]).view(np.uint64))).tolist() == [True, False, False]


def test_pairs_that_differ_too_much_are_not_compared(spark):
    whole = np.random.default_rng(4).integers(0, 2**64, 400, np.uint64)
    sets = [whole[:200], whole[16:216], whole[17:217], whole[200:]]  # 184, 183 and no common ones with the first
    rows = [(k, len(s), jaccard_join._parity(s).view(np.int64).tolist()) for k, s in enumerate(sets)]
    classes = spark.createDataFrame(rows, "class long, n_shingles long, parity array<long>")
    pairs = spark.createDataFrame([(0, 1), (0, 3), (3, 2), (2, 1)], "a long, b long")
    left = {tuple(r) for r in jaccard_join.plausible(pairs, classes, percent=85).collect()}
    assert {(0, 1), (2, 1)} <= left and (0, 3) not in left and (3, 2) not in left


def test_short_texts_whose_hashes_agree_in_48_bits_are_not_linked(spark):
    alike = ["10348321", "21181317", "20011678", "38042717", "27106868", "42463593"]
    got = jaccard_join.link_similar(table(spark, alike), "doc_id", "text", n=1).collect()
    assert all(r.component_id == r.doc_id for r in got) and len(got) == len(alike)


def test_similar_documents_of_an_empty_table(spark):
    assert jaccard_join.link_similar(table(spark, []), "doc_id", "text").count() == 0


def test_toxicity_is_learned_from_documents_and_found_in_sentences(spark):
    random.seed(3)
    word = lambda: "".join(random.choice("abcdefgh") for _ in range(4))
    made = []
    for i in range(400):
        sentences = [[word() for _ in range(6)] for _ in range(random.randint(1, 8))]
        if toxic := i % 4 == 0:
            random.choice(sentences)[2] = random.choice(["grumbled", "grumbling"])  # stands for an insult
        made.append((". ".join(map(" ".join, sentences)), int(toxic)))
    model = toxicity.train([t for t, _ in made[:300]], [y for _, y in made[:300]])
    assert all((model.score(t) >= 0.5) == bool(y) for t, y in made[300:])
    assert [s for s, p in model.sentence_scores("abcd efgh. You grumbled! Fine.") if p >= 0.5] == [" You grumbled!"]
    got = {r.doc_id: r._score for r in toxicity.score(table(spark, ODD), "text", model).collect()}
    assert len(got) == len(ODD) and all(0 <= s <= 1 for s in got.values()) and got[0] == got[1] == 0
    assert toxicity.train([], []).score("a b") < 0.01
    found = toxicity.offending_sentences(table(spark, ["Yes. So grumbling.", None]), "doc_id", "text", model).collect()
    assert [(r.doc_id, r.position) for r in found] == [(0, 1)]


def test_samples_are_distinct_repeatable_and_decode_to_the_text(spark, texts):
    df = table(spark, texts)
    got = segmentation.sample_segmentations(df, "doc_id", "text", MODEL, k=3)
    again = segmentation.sample_segmentations(df.repartition(1), "doc_id", "text", MODEL, k=3)
    rows = sorted(map(tuple, got.collect()))
    assert rows == sorted(map(tuple, again.collect()))
    seen = {}
    for doc, sample, probability, inclusion, n, pieces in rows:
        assert n == len(pieces) and probability <= 1e-6 and inclusion <= 0
        assert tuple(pieces) not in seen.setdefault(doc, set())
        seen[doc].add(tuple(pieces))
        assert sample == len(seen[doc])
    assert len(seen) == len(texts) and max(map(len, seen.values())) == 3
    for r in segmentation.decode(got, "pieces", MODEL).collect():
        assert r.text == (texts[r.doc_id] or "").replace("▁", " ")


def test_short_texts_get_all_their_segmentations(spark):
    short = ["A.", "a", "ab", "the", "of a", "1."]
    pieces = set(segmentation.Vocabulary(MODEL).ids)

    def ways(text):
        return sum(ways(text[n:]) for n in range(1, len(text) + 1) if text[:n] in pieces) if text else 1

    got = segmentation.sample_segmentations(table(spark, short), "doc_id", "text", MODEL, k=200).groupBy("doc_id")
    found = got.agg(F.count_distinct("pieces").alias("n"), F.min("log_inclusion").alias("least")).collect()
    assert {r.doc_id: r.n for r in found} == {i: ways("▁" + t.replace(" ", "▁")) for i, t in enumerate(short)}
    assert all(r.least == 0 for r in found)


def test_marks_and_unknown_ids_are_decoded_into_a_column_of_its_own(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    ids = [model.bos_id(), *model.encode("a b"), model.unk_id(), model.eos_id(), 10 ** 6]
    df = spark.createDataFrame([(ids, "kept"), ([], "kept"), (None, "kept")], "ids array<int>, text string")
    rows = segmentation.decode(df, "ids", MODEL).collect()
    assert [(r.text, r._text) for r in rows] == [("kept", "a b⁇"), ("kept", ""), ("kept", None)]


def test_samples_are_as_likely_as_all_segmentations_listed(spark):
    vocabulary, text, rows = segmentation.Vocabulary(MODEL, 0.3), "▁an", 4000

    def ways(text):
        if not text:
            return {(): 1.0}
        first = [text[:n] for n in range(1, len(text) + 1) if text[:n] in vocabulary.ids]
        return {(vocabulary.ids[p], *rest): np.exp(vocabulary.log_weight[vocabulary.ids[p]]) * weight
                for p in first for rest, weight in ways(text[len(p):]).items()}

    weight = ways(text)
    share = {pieces: w / sum(weight.values()) for pieces, w in weight.items()}
    got = segmentation.sample_segmentations(table(spark, ["an"] * rows), "doc_id", "text", MODEL, k=2, power=0.3).collect()
    assert all(abs(np.exp(r.log_probability) - share[tuple(r.pieces)]) < 1e-5 for r in got)
    for pieces, expected in share.items():
        found = [r for r in got if tuple(r.pieces) == pieces]
        assert abs(sum(r.sample == 1 for r in found) / rows - expected) < 0.04
        # Weighed by its inclusion score, each segmentation is found as often as its probability says.
        assert abs(sum(np.exp(r.log_probability - r.log_inclusion) for r in found) / rows - expected) < 0.04


def test_mix_reaches_targets_within_the_cap(spark):
    random.seed(2)
    rows = [(i, random.choice(["b", "a", "a", "a", None, "é"]), int(random.lognormvariate(4, 1))) for i in range(3000)]
    rows += [(9000, "tiny", 5), (9001, "zero", 0)]
    df = spark.createDataFrame(rows, "id long, source string, size long")
    run = lambda d: {r.id: r for r in mixing.copies(d, F.col("id"), F.col("size"), F.col("source")).collect()}
    got = run(df)
    assert {i: r.copies for i, r in got.items()} == {i: r.copies for i, r in run(df.repartition(5)).items()}
    sizes, weights = {}, {}
    for _, source, size in rows:
        sizes[source] = sizes.get(source, 0) + size
    for k, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or ""))):
        weights[source] = (5, 2, 1)[k % 3]
    target, left, total = {}, set(sizes), sum(sizes.values())
    while left:
        share = {s: (total - sum(target.values())) * weights[s] / sum(weights[x] for x in left) for s in left}
        over = {s for s in left if share[s] > 3 * sizes[s]}
        target |= {s: 3.0 * sizes[s] for s in over} if over else share
        left = left - over if over else set()
    for source in sizes:
        mine = [got[i] for i, s, _ in rows if s == source]
        assert all(abs(r.target - target[source]) <= 1e-6 * target[source] + 1e-9 for r in mine)
        assert abs(sum(r.size * r.copies for r in mine) - target[source]) <= max(0.02 * target[source], 1)
        assert all(0 <= r.copies <= 3 and r.source_size == sizes[source] for r in mine)
    assert run(df.limit(0)) == {}


def test_shards_are_even_and_few_keys_move(spark):
    names = [f"s{i}" for i in range(10)]
    owner = sharding.fill_table(names, 1009)
    assert {owner.count(i) for i in range(10)} == {100, 101}
    fewer = sharding.fill_table(names[:-1], 1009)
    assert sum(a != b for a, b in zip(owner, fewer)) < 250  # a tenth must move
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            sharding.fill_table(bad, 1009)
    df = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "id long, shard string")
    got = sharding.place(df, F.col("id"), names, 1009).collect()
    assert len(got) == 3 and all(r._shard in names for r in got)
    assert len({r._shard for r in got if r.id == 1}) == 1
