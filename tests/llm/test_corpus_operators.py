"""Text operators against plain Python on small made-up documents, among them null, empty, repeated and very long ones."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import benchmark_overlap, jaccard_join, labelled, line_quality, mixing, quality_model
from millrace.llm import repeated_passages, shards, token_trees, topics, toxicity
from millrace.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, label string, component_id string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=45))
    texts = [None, "", " \t\n", "one", "Two words", "a b c d e " * 30, "THE END " * 3000]
    for k in range(40):
        base = rng.choices(vocabulary, k=rng.choice([12, 60, 150]))
        texts.append(" ".join(base) + ".\n" + " ".join(rng.choices(vocabulary, k=15)))
        if k % 4 == 0:  # near copies with growing numbers of changed words
            for changes in (1, 3, 8):
                copy = list(base)
                for at in rng.sample(range(len(copy)), changes):
                    copy[at] = "changed"
                texts.append(" ".join(copy) + ".\n" + texts[-1].split("\n")[1])
        if k % 5 == 0:
            texts.append(" ".join(rng.choices(vocabulary, k=20)) + " " + passage)
        if k % 9 == 0:
            texts.append(texts[-1])
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "en" if k % 3 else None, f"s{k % 4}", "x", "y") for k, text in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[8], (None, "no id here", "en", None, None, None)], SCHEMA).repartition(5).cache()


def by_id(rows):
    return {row["doc_id"]: row for row in rows if row["doc_id"] is not None}


@pytest.mark.parametrize("region_shingles", [2_000_000, 500])
def test_groups_equal_all_pairs(docs, region_shingles):
    rows = docs.collect()
    sets = {}
    for row in rows:
        words = WORD.findall((row.text or "").lower())
        sets[row.doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets if k is not None}
    for a in sorted(group):
        for b in sorted(group):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    found = jaccard_join.near_duplicate_groups(docs, region_shingles=region_shingles).collect()
    assert len(found) == len(rows)
    assert {k: (r.n_shingles, r.component_id) for k, r in by_id(found).items()} == {
        k: (len(sets[k]), g) for k, g in group.items()}


def test_removed_words_equal_all_windows(docs):
    first, want = {}, {}
    for doc_id, row in sorted(by_id(docs.collect()).items()):
        words = WORD.findall(row.text or "")
        gone = set()
        for k in range(len(words) - 19):
            if first.setdefault(tuple(words[k:k + 20]), (doc_id, k)) < (doc_id, k):
                gone.update(range(k, k + 20))
        want[doc_id] = (" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone))
    found = repeated_passages.remove_repeated_passages(docs).collect()
    assert len(found) == docs.count()
    assert {k: (r.text, r.n_words, r.n_removed) for k, r in by_id(found).items()} == want


def test_line_figures(docs):
    found = by_id(line_quality.clean_lines(docs).collect())
    for doc_id, given in by_id(docs.collect()).items():
        row, words = found[doc_id], WORD.findall(given.text or "")
        runs = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        again = {k + i for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for i in range(5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert row.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))


def test_failed_lines(spark):
    lines = {"Home | Shop | News | About | Contact": True, "A plain sentence about pumps.": False, "": False,
             "BUY NOW!! BEST PRICE EVER!!": True, "All rights reserved": True, "Privacy Policy": True,
             "The court found that the company had changed its privacy policy without telling its users.": False,
             "भारत एक विशाल देश है जहाँ अनेक भाषाएँ बोली जाती हैं और हर राज्य की अपनी संस्कृति और अपना इतिहास है।": False,
             "ประเทศไทยมีประชากรจำนวนมากและมีวัฒนธรรมที่หลากหลายซึ่งสืบทอดกันมาหลายชั่วอายุคนจนถึงปัจจุบัน": False,
             "قرأ الطالب الكتاب في المكتبة ثم عاد إلى البيت وتحدث مع أصدقائه عن القصة التي أعجبته كثيرا في ذلك اليوم": False,
             "home products services news about contact careers support downloads partners events press": True}
    rows = spark.createDataFrame(list(lines.items()), "line string, want boolean")
    assert rows.where(line_quality.failed_line(F.col("line")) != F.col("want")).count() == 0


def near(a: str, b: str, edits: int) -> bool:
    """Whether the texts become equal by changing, adding or leaving out so many characters."""
    while a and b and a[0] == b[0]:
        same = next((k for k in (1024, 64, 8, 1) if a[:k] == b[:k]))
        a, b = a[same:], b[same:]
    if not edits or not a or not b:
        return max(len(a), len(b)) <= edits
    return abs(len(a) - len(b)) <= edits and any(near(x, y, edits - 1) for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:])))


def test_documents_keep_their_own_columns(spark, docs):
    names = ["score", "topic", "weight", "copies", "_key", "_part", "_offset", "others", "any", "a.b"]
    given = docs.where("doc_id > 2").select("doc_id", "text", "lang", "source", *(F.concat(F.lit(n), "doc_id").alias(n) for n in names))
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)], "doc_id long, toxic int")
    rows = {row.doc_id: row for row in given.collect()}
    for result in (toxicity.drop_toxic(given, labels, 2.0), mixing.sample_mixture(given), shards.assign_shards(given).drop("shard", "slot")):
        found = result.collect()
        assert result.columns == given.columns and found and all(row == rows[row.doc_id] for row in found)


def test_passages_can_be_filtered(spark, docs):
    text = docs.where("doc_id = 20").first().text
    items = spark.createDataFrame([(1, "an unseen start " + " ".join(text.split()[:10])), (2, " ".join(text.split()[:13]))], "item_id long, text string")
    assert benchmark_overlap.find_passages(docs, items).where("exact").count() > 0


def test_passages_of_items(spark, docs):
    rows = by_id(docs.collect())
    source = re.findall(r"\w+", rows[20].text)
    items = [(1, " ".join(source[5:30])), (2, "Two WORDS"), (3, None), (4, "words that no document has in this order")]
    found = by_id(benchmark_overlap.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect())
    windows = defaultdict(set)
    for item_id, text in items:
        words = re.findall(r"[a-z0-9]+", (text or "").lower())
        for k in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[k:k + 13])].add(str(item_id))
    for doc_id, row in rows.items():
        words, hit, seen = re.findall(r"[a-z0-9]+", (row.text or "").lower()), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if match := windows.get(tuple(words[k:k + size])):
                    hit.update(range(k, k + size))
                    seen |= match
        assert (found[doc_id].n_words, found[doc_id].n_hit, found[doc_id]["items"]) == (len(words), len(hit), sorted(seen))


def test_shards_move_only_to_the_new_one(docs):
    keys = np.arange(20_000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    before, after = shards.jump_hash(keys, 24), shards.jump_hash(keys, 25)
    assert set(after[before != after]) == {24} and 0.03 < (before != after).mean() < 0.05
    slots = defaultdict(list)
    for row in shards.assign_shards(docs, 4, 3).collect():
        slots[row.shard].append(row.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert sum(map(len, slots.values())) == docs.count()


def test_mixture_keeps_the_asked_share(spark):
    rows = [(k, "word " * 50, "en", "big" if k % 10 else "small") for k in range(4000)]
    mixed = mixing.mixing_probabilities(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    share = {r.source: r.p for r in mixed.groupBy("source").agg(F.avg("probability").alias("p")).collect()}
    assert share["small"] > share["big"] and abs(0.9 * share["big"] + 0.1 * share["small"] - 0.5) < 0.01
    assert abs(mixed.where("sampled").count() - 2000) < 150


def test_mixture_meets_target_shares(spark):
    rows = [(k, "word " * 50, "en" if k % 3 else "fr", "big" if k % 10 else "small") for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    wanted = spark.createDataFrame([("small", 0.5), ("big", 0.5)], "value string, share double")
    mixed = mixing.mixing_probabilities(docs, targets={"source": wanted})
    words = {r.source: r for r in mixed.groupBy("source").agg(F.sum("expected_copies").alias("due"), F.sum("copies").alias("n")).collect()}
    for source in ("small", "big"):
        assert abs(words[source].due - 750) < 1 and abs(words[source].n - 750) < 80


def test_mixture_weights_fit_until_all_shares_hold(spark):
    wanted = {"lang": spark.sql("select * from values ('x', 0.7d), ('y', 0.3d) as t(value, share)"),
              "source": spark.sql("select * from values ('a', 0.5d), ('b', 0.5d) as t(value, share)")}
    table = "select * from values ('a', 'x', 't', 1000L), ('b', 'y', 't', 1000L){} as t(source, lang, topic, n_tokens)"
    linked = spark.sql(table.format(", ('a', 'y', 't', 1L), ('b', 'x', 't', 1L)"))
    rows = mixing.fitted_weights(linked, targets=wanted).collect()
    for side, value, share in (("source", "a", 0.5), ("lang", "x", 0.7)):
        assert abs(sum(r.n_tokens * r.weight for r in rows if r[side] == value) / 2002 - share) < 0.001
    with pytest.raises(ValueError, match="contradict"):
        mixing.fitted_weights(spark.sql(table.format("")), targets=wanted)


def test_topics_follow_subjects_in_each_language(spark):
    """Made-up texts on two subjects in two languages: half common words of the language, half words of the subject."""
    draw, texts = random.Random(4), [None, "", " \n"]
    for k in range(400):
        usual, subject = [f"{k % 2}-usual{n}" for n in range(30)], [f"{k % 2}-{k // 2 % 2}-subject{n}" for n in range(80)]
        texts.append(" ".join(draw.sample(usual, 25) + draw.sample(subject, 25)))
    docs = spark.createDataFrame([(k, text, str(k % 2)) for k, text in enumerate(texts)], "doc_id long, text string, lang string")
    path = scratch_path(spark, "topics")
    mixing.measured(docs, token_trees.read_vocabulary()).write.parquet(path)
    found = {row.doc_id: row.topic for row in topics.with_topics(spark.read.parquet(path), F.col("lang"), topics=2).collect()}
    assert [found.pop(k) for k in range(3)] == ["none"] * 3
    groups = Counter(((k - 3) % 4, topic) for k, topic in found.items())
    assert len(groups) == 4 and len({topic for _, topic in groups}) == 2
    assert groups.keys() in [{(k, f"topic {k // 2 ^ turned & k % 2 ^ swapped}") for k in range(4)} for turned in (0, 1) for swapped in (0, 1)]


def test_token_counts_of_mixture(spark, docs):
    encoding = token_trees.PieceCounts(token_trees.read_vocabulary()).encoding
    for row in mixing.mixing_probabilities(docs, topic=F.lit("all")).collect():
        assert row.n_tokens == len(encoding.encode_ordinary(row.text or "")) and row.topic == "all"


def test_fitted_weights_equal_plain_raking(spark):
    draw = random.Random(6)
    cells = {(s, x, t): draw.randint(1, 900) for s in "ab" for x in "xyz" for t in "pqr"}
    rows = spark.createDataFrame([(*cell, n) for cell, n in cells.items()], "source string, lang string, topic string, n_tokens long")
    total, fit = sum(cells.values()), {cell: float(n) for cell, n in cells.items()}
    for _ in range(200):
        for side in range(3):
            own, now = Counter(), Counter()
            for cell, n in cells.items():
                own[cell[side]] += n
                now[cell[side]] += fit[cell]
            power = {value: n ** mixing.EVENNESS for value, n in own.items()}
            fit = {cell: n * total * power[cell[side]] / sum(power.values()) / now[cell[side]] for cell, n in fit.items()}
    for row in mixing.fitted_weights(rows).collect():
        cell = (row.source, row.lang, row.topic)
        assert abs(row.weight * cells[cell] / fit[cell] - 1) < 0.005


def test_mixture_repeats_documents_of_small_groups(spark):
    rows = [(k, "word " * 50, "en", "big" if k > 1 else "small") for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    due = 2000 * 2 ** 0.7 / (2 ** 0.7 + 3998 ** 0.7)
    sample = mixing.sample_mixture(docs)
    assert sample.columns == docs.columns and abs(sample.where("source = 'small'").count() - due) < 2
    assert sample.where("source = 'big'").groupBy("doc_id").count().where("count > 1").isEmpty()


def test_token_trees_follow_edits():
    counts, rng = token_trees.PieceCounts(token_trees.read_vocabulary()), random.Random(1)
    parts = ["a", "b ", "  ", "\n\n", "'s", "12", "é", "!", " the", "word", "\t", "日本"]
    for _ in range(200):
        text = "".join(rng.choices(parts, k=rng.choice([0, 1, 50, 2000])))
        tree = token_trees.TokenTree.build(text, counts)
        for _ in range(4):
            start, removed, added = rng.randint(0, len(text) + 2), rng.choice([0, 1, 300]), "".join(rng.choices(parts, k=3))
            text, _ = tree.edit(text, start, removed, added, counts)
            assert tree.total == len(counts.encoding.encode_ordinary(text))


def test_classifiers_on_held_out_rows(spark):
    rng, rows = random.Random(2), []
    for k in range(1500):  # made up for the test: "vile" marks toxic texts, "|" menus poor ones
        words = [f"w{rng.randint(0, 300)}" for _ in range(40)]
        toxic, poor = k % 5 == 0, k % 3 == 0
        rows.append((k, " ".join([*words[:20], *(["vile"] if toxic else []), *words[20:], *(["|"] * 20 if poor else ["."])]),
                     int(not poor), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")
    for scores, label, folds in ((toxicity.toxicity_scores(docs, labels), "toxic", (5, 0)),
                                 (quality_model.quality_scores(docs, labels), "quality", (4, 2))):
        unseen = scores.join(labels, "doc_id").where(F.crc32(F.col("doc_id").cast("string")) % folds[0] == folds[1])
        right = unseen.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col(label)).cast("int"))).first()[0]
        assert right > 0.95


def test_pair_weights_equal_sum_over_all_pairs():
    random_values, texts = np.random.default_rng(3), [b"one two three. four", b"", b"| a | b | a |"]
    rows, columns, values = quality_model.features(texts)
    size = (1 << quality_model.WORD_BITS) + quality_model.STRUCTURE
    weight, vectors = random_values.normal(size=size), random_values.normal(size=(size, quality_model.FACTORS))
    odds, _ = quality_model.margins(weight, vectors, rows, columns, values, len(texts))
    for k in range(len(texts)):
        own = [(c, v) for r, c, v in zip(rows, columns, values, strict=True) if r == k]
        pairs = sum(vectors[c] @ vectors[d] * v * w for n, (c, v) in enumerate(own) for d, w in own[:n])
        assert abs(odds[k] - sum(weight[c] * v for c, v in own) - pairs) < 1e-9


def test_toxicity_weights_equal_plain_steps():
    """The published update of one coordinate at a time, on made-up texts."""
    texts, targets = [b"vile words here", b"kind words here", b"vile vile again", b"", b"kind again"] * 12, [1, 0, 1, 0, 0] * 12
    rows = [np.frombuffer(row, np.int32).tolist() + [1 << toxicity.BITS] for row in toxicity.describe(texts)]
    z, n = defaultdict(float), defaultdict(float)
    rate = (sum(targets) + 1) / (len(targets) + 10)

    def weight(i):
        if abs(z[i]) <= toxicity.L1:
            return 0.0
        return -(z[i] - math.copysign(toxicity.L1, z[i])) / ((toxicity.SMOOTHING + math.sqrt(n[i])) / toxicity.RATE + toxicity.L2)

    for _ in range(toxicity.EPOCHS):
        for row, target in zip(rows, targets, strict=True):
            old = {i: weight(i) for i in row}
            slope = 1 / (1 + math.exp(-math.log(rate / (1 - rate)) - sum(old.values()))) - target
            for i in row:
                z[i] += slope - (math.sqrt(n[i] + slope ** 2) - math.sqrt(n[i])) / toxicity.RATE * old[i]
                n[i] += slope ** 2
    found = np.frombuffer(toxicity.learn(toxicity.describe(texts), targets), [("at", np.int32), ("weight", np.float32)])
    wanted = {i: weight(i) for i in z if weight(i)}
    wanted[1 << toxicity.BITS] = weight(1 << toxicity.BITS) + math.log(rate / (1 - rate))
    assert len(wanted) > 3 and dict(zip(found["at"].tolist(), found["weight"].tolist(), strict=True)) == pytest.approx(wanted, rel=1e-5)


def test_labels_without_documents_take_no_place_in_the_sample(spark):
    docs = spark.createDataFrame([(k, f"text {k}") for k in (1, 2, 3, 3)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1) for k in range(200)], "doc_id long, toxic int")
    seen = labelled.fit(docs, labels, "toxic", 3, lambda texts: texts, lambda features, targets: b",".join(sorted(features)))
    assert seen == b"text 1,text 2,text 3"


def test_jump_hash_equals_plain_jumps():
    def jump(key, shards):
        at, following = -1, 0
        while following < shards:
            at = following
            key = (key * 2862933555777941757 + 1) % 2 ** 64
            following = int((at + 1) * (2 ** 31 / ((key >> 33) + 1)))
        return at

    keys = [0, 1, 2 ** 64 - 1, *(random.Random(1).getrandbits(64) for _ in range(500))]
    for count in (1, 24, 25, 1000):
        assert shards.jump_hash(np.array(keys, np.uint64), count).tolist() == [jump(key, count) for key in keys]
