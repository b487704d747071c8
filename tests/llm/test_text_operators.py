"""The text operators against brute force, exact round trips and separable made-up data, with odd rows."""

from __future__ import annotations

import collections
import itertools
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from eventide.llm import (
    byte_pairs,
    contamination,
    language_model,
    languages,
    near_duplicates,
    repeats,
    secrets,
    sharding,
    toxicity,
    vector_search,
)

SCHEMA = "doc_id long, text string, score double, shard string, id int"


def texts_of(spark, texts):
    """Made-up documents, with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, None, "x", 7) for i, text in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up texts: null, empty, without words, repeated, very long, nearly equal, and of other scripts."""
    random.seed(4)
    words = ["".join(random.choices("abcdefgh", k=random.randint(2, 7))) for _ in range(300)]
    plain = [" ".join(random.choices(words, k=random.randint(3, 120))) for _ in range(40)]
    near = plain[3].split() * 3
    changed = [" ".join(near[:i] + ["changed"] + near[i + 1 :]) for i in (5, 60)]
    return [None, "", " \n\t", "!!! ...", *plain, plain[0], plain[0], " ".join(near), *changed, "x" * 3000, "日本語 текст é" * 30, " ".join(random.choices(words, k=9000))]


def test_empty_tables(spark):
    none = texts_of(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    assert contamination.verbatim_matches(none, items).count() == 0
    assert near_duplicates.duplicate_classes(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert sharding.assign_shards(none, 4, key="doc_id").count() == 0
    assert language_model.score_texts(none, F.lit(True)).count() == 0
    assert languages.identify(none, languages.learn_profiles(none.withColumn("lang", F.lit("a")))).count() == 0
    assert toxicity.score(none, toxicity.train(none.select("text", F.lit(1).alias("toxic")), language_column=None)).count() == 0
    assert secrets.scan(none).count() == 0
    assert byte_pairs.encode(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.top_products(vectors, F.lit(True)).count() == 0


def test_byte_pairs_equal_the_tokenizer_library(spark, odd_texts):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_pairs.decode(byte_pairs.encode(texts_of(spark, odd_texts), check_column="same")).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        text = odd_texts[row["doc_id"]] or ""
        assert np.frombuffer(bytes(row["tokens"]), "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["bytes"]) == text.encode() and row["same"]


def test_repeats_equal_brute_force(spark, odd_texts):
    rows = {row["doc_id"]: row for row in repeats.remove_repeats(texts_of(spark, odd_texts), block_bytes=20_000).collect()}
    seen = set()
    for i, text in enumerate(odd_texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            piece = data[start : start + 100]
            gone[start : start + 100] |= piece in seen
            seen.add(piece)
        assert bytes(rows[i]["kept"]) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert rows[i]["n_removed"] == gone.sum()


def test_difference_cover():
    assert {(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER} == set(range(repeats.PERIOD))


def test_contamination_equals_brute_force(spark, odd_texts):
    items = [odd_texts[5][:200], "Only Three Words", None, "", odd_texts[6], odd_texts[6], "only"]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [*odd_texts, "here only three words follow", "ONLY!"]
    split = lambda text: re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    for block_bytes in (1 << 20, 300):  # the second needs several blocks of items
        found = {row["doc_id"]: row["matches"] for row in contamination.verbatim_matches(texts_of(spark, texts), table, block_bytes=block_bytes).collect()}
        for i, text in enumerate(texts):
            words, hits = split(text), collections.defaultdict(set)
            for item, wanted in enumerate(map(split, items)):
                size = min(10, len(wanted))
                windows = {tuple(wanted[a : a + size]) for a in range(len(wanted) - size + 1)} if size else set()
                for a in range(len(words) - size + 1):
                    if tuple(words[a : a + size]) in windows:
                        hits[str(item)] |= set(range(a, a + size))
            got = collections.defaultdict(set)
            for match in found[i]:
                got[match["item_id"]] |= set(range(match["doc_word"], match["doc_word"] + match["words"]))
            assert got == hits


def test_signatures_agree_as_often_as_bags_overlap():
    rng, errors = np.random.default_rng(3), []
    for _ in range(150):
        shingles = rng.integers(0, 2**63, 100).astype(np.uint64)
        one = rng.integers(0, 6, 100)
        two = np.where(rng.random(100) < 0.7, one, rng.integers(0, 6, 100))
        sign = lambda counts: near_duplicates.signatures(shingles[counts > 0], counts[counts > 0], np.array([0, (counts > 0).sum()]))[0]
        errors.append((sign(one) == sign(two)).mean() - np.minimum(one, two).sum() / np.maximum(one, two).sum())
    assert abs(np.mean(errors)) < 0.015


def test_near_duplicates(spark, odd_texts):
    rows = {row["doc_id"]: row for row in near_duplicates.duplicate_classes(texts_of(spark, odd_texts)).collect()}
    first = odd_texts.index(odd_texts[4])
    assert {i for i, row in rows.items() if row["class_id"] == first} == {i for i, text in enumerate(odd_texts) if text == odd_texts[4]}
    changed = [i for i, text in enumerate(odd_texts) if text and "changed" in text]
    assert {rows[i]["class_id"] for i in changed} == {changed[0] - 1}
    assert all(rows[i]["class_size"] == 1 for i in range(4))


def _bag(text):
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return collections.Counter(tuple(words[at : at + 5]) for at in range(max(len(words) - 4, min(len(words), 1))))


def test_near_duplicates_equal_brute_force(spark):
    # Made-up texts, with some words of earlier ones changed; ids are null or repeated now and then.
    random.seed(8)
    words = ["".join(random.choices("abcdefgh", k=4)) for _ in range(500)]
    texts = [None, "", "?!", None]
    for _ in range(150):
        own = random.choices(words, k=random.randint(60, 200))
        texts.append(" ".join(own))
        for _ in range(random.randint(0, 3)):
            own = list(own)
            for at in random.sample(range(len(own)), random.choice([0, 0, 1, 2, 8])):
                own[at] = "changed"
            texts.append(" ".join(own))
    ids = [None if i % 11 == 0 else i - i % 3 for i in range(len(texts))]
    table = spark.createDataFrame(list(zip(ids, texts, range(len(texts)))), "doc_id long, text string, key int").repartition(5)
    bags, group = [_bag(text) for text in texts], list(range(len(texts)))
    links = 0
    for a, b in itertools.combinations(range(len(texts)), 2):
        if bags[a] and bags[b] and (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total():
            links += 1
            group = [group[a] if own == group[b] else own for own in group]
    classes = collections.defaultdict(list)
    for i, own in enumerate(group):
        classes[own].append(ids[i])
    least = lambda own: min((i for i in own if i is not None), default=None)
    want = sorted(((ids[i], least(classes[own]), len(classes[own])) for i, own in enumerate(group)), key=repr)
    got = sorted(map(tuple, near_duplicates.duplicate_classes(table).collect()), key=repr)
    missed = sum(a != b for a, b in zip(want, got, strict=True))
    assert links > 100 and missed <= 0.05 * len(want), (links, missed)
    kept = near_duplicates.keep_one_of_each(table).collect()
    assert [sum(row["text"] == text for row in kept) for text in (None, "", "?!")] == [2, 1, 1]
    assert len({row["key"] for row in kept}) == len(kept) and abs(len(kept) - len(classes)) <= 0.05 * len(classes)
    held = {group[row["key"]] for row in kept}
    assert held == set(classes)


def test_shards_are_even_and_stable(spark, odd_texts):
    rows = sharding.assign_shards(texts_of(spark, odd_texts * 20), 7, key="doc_id").collect()
    slots = collections.defaultdict(list)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    before = {row["doc_id"]: row["shard"] for row in rows}
    after = {row["doc_id"]: row["shard"] for row in sharding.assign_shards(texts_of(spark, odd_texts * 20), 8, key="doc_id").collect()}
    assert np.mean([before[i] != after[i] for i in before]) < 0.5


def test_language_model_counts_are_exact(spark, odd_texts):
    rows = {row["doc_id"]: row for row in language_model.score_texts(texts_of(spark, odd_texts), F.col("doc_id") % 2 == 0, block_bytes=20_000).collect()}
    tokens = [[*re.findall("[^ \t-\r]+", text or ""), None] for text in odd_texts]
    counts = collections.Counter(token for i, own in enumerate(tokens) if i % 2 == 0 for token in own)
    total = sum(counts.values())
    for i, own in enumerate(tokens):
        base = sum(np.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))) for token in own)
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(own), sum(counts[token] > 0 for token in own), total)
        assert rows[i]["base_score"] == pytest.approx(base) and rows[i]["score"] < 0


def test_language_model_uses_every_pair(spark, odd_texts):
    texts = [*odd_texts, "often " * 300, "often " * 300]
    rows = language_model.score_texts(texts_of(spark, texts), F.col("doc_id") % 2 == 0, block_bytes=20_000).collect()
    tokens = [[None, *re.findall("[^ \t-\r]+", text or ""), None] for text in texts]
    words = collections.Counter(token for own in tokens[::2] for token in own[1:])
    pairs = collections.Counter(pair for own in tokens[::2] for pair in itertools.pairwise(own))
    assert 1 in pairs.values() and max(words.values()) > 255
    for row in rows:
        score = 0
        for before, token in itertools.pairwise(tokens[row["doc_id"]]):
            weight = language_model.PAIR_WEIGHT * words[before] / (words[before] + language_model.PAIR_PRIOR)
            single = (words[token] + 0.5) / (words.total() + 0.5 * (len(words) + 1))
            score += np.log10(weight * pairs[before, token] / max(words[before], 1) + (1 - weight) * single)
        assert row["score"] == pytest.approx(score)


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [rng.normal(0, 1, 8).round(1).tolist() for _ in range(900)]
    vectors[50:400] = [vectors[50]] * 350  # ties
    vectors[7:12] = [None, [], [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8]
    table = spark.createDataFrame([(i, v, 0.0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, score double")
    found = collections.defaultdict(list)
    for row in vector_search.top_products(table, F.col("vec_id") % 20 == 0, block_rows=30).orderBy("query_id", "rank").collect():
        found[row["query_id"]].append((row["vec_id"], row["score"]))
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in enumerate(vectors) if i not in range(7, 12)}
    for query in range(0, 900, 20):
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:10]
        assert found[query] == [(i, -score) for score, i in scores]


def test_languages_and_toxicity_on_separable_texts(spark):
    # Made-up languages with letters of their own, and a made-up insult.
    random.seed(2)
    rows = []
    for i in range(400):
        letters, lang = (("abcdefg", "one"), ("nopqrst", "two"))[i % 2]
        words = ["".join(random.choices(letters, k=5)) for _ in range(30)]
        toxic = int(i % 5 == 0)
        rows.append((i, " ".join(words[:9] + ["zzinsult"] * toxic + words[9:]), lang, toxic))
    table = spark.createDataFrame([*rows, (400, None, None, None), (401, "12 34", "one", None)], "doc_id long, text string, lang string, toxic int")
    learn, test = table.where("doc_id < 300"), table.where("doc_id >= 300")
    named = languages.identify(test, languages.learn_profiles(learn)).collect()
    assert all(row["lang_pred"] == (row["lang"] if row["doc_id"] < 400 else "und") for row in named)
    scored = toxicity.score(test, toxicity.train(learn)).collect()
    assert all((row["score"] >= toxicity.DECISION) == bool(row["toxic"]) for row in scored)


def test_secrets_are_found_and_masked(spark):
    # Made-up credentials and other long numbers.
    random.seed(9)
    digits = lambda k: "".join(random.choices("0123456789abcdef", k=k))
    texts = [f"some words password=a1{digits(18)} and more" if i % 2 else f"the invoice {random.randrange(10**15, 10**16)} was paid" for i in range(60)]
    table = texts_of(spark, [*texts, None, "", "plain words"])
    found = secrets.scan(table)
    assert all(row["secret"] == bool(row["doc_id"] % 2) for row in found.collect()) and found.count() == 60
    masked = secrets.mask_secrets(table, found)
    assert masked.columns == table.columns and masked.count() == table.count()
    assert masked.where(F.col("text").contains(f"password={secrets.MASK}")).count() == 30


def test_names_of_other_numbers_count_as_whole_words_before_a_secret(spark):
    # Made-up tokens.
    value = "0123456789abcdef0123456789abcdef01234567"
    texts = [f'token = "{value}" theshast', f'rehashed token "{value}" commits', f"the sha256 {value} of a token", f"commit_hash={value}"]
    found = {row["doc_id"]: row for row in secrets.label_findings(secrets.find_candidates(texts_of(spark, texts))).collect()}
    assert [found[i]["other_name"] for i in range(4)] == [0, 0, 1, 1]
    assert [found[i]["label"] for i in range(4)] == [1, 1, 0, 0]


def test_findings_are_compared_with_the_words_of_the_whole_text(spark):
    # Made-up names and numbers.
    filler = " ".join(["so it is"] * 200)
    texts = [f"Harbour, then {filler} see harbour-lantern-20250303 {filler} (lantern) and harbour.", "see harbour-lantern-20250303 here", "password: sunshine",
             "one harbour-lantern-20250303 two harbour-20250303-copper", "password=a1b2c3d4e5f6a7b8 and password=b1b2c3d4e5f6a7b8"]
    found = secrets.find_candidates(texts_of(spark, texts)).orderBy("doc_id", "word").select("doc_id", "dictionary").collect()
    assert [(row[0], round(row[1], 9)) for row in found] == [
        (0, round(14 / 24, 9)), (1, 0), (2, 0), (3, round(7 / 24, 9)), (3, round(7 / 23, 9)), (4, 0), (4, 0)]


def test_forest_removes_findings_that_people_labelled_as_false(spark):
    # Made-up settings: long values next to a credential's name are real, those in a path of examples are not.
    random.seed(4)
    value = lambda: "".join(random.choices("abcdefghijk0123456789", k=24)) + "7"
    texts = [f"set password={value()} here" if i % 2 else f"see token=/docs/examples/{value()} here" for i in range(80)]
    found = secrets.find_candidates(texts_of(spark, texts[:60]))
    labelled = found.withColumn("label", (F.col("doc_id") % 2).cast("double"))
    judged = secrets.scan(texts_of(spark, texts), labelled).where("doc_id >= 60").collect()
    assert judged and all(row["secret"] == bool(row["doc_id"] % 2) for row in judged)
    by_rules = secrets.label_findings(secrets.find_candidates(texts_of(spark, texts)))
    assert by_rules.where("label = 1 and doc_id % 2 = 0").count() > 0


def test_long_passphrases_are_masked_whole(spark):
    # Made-up passphrases, one of them longer than any line of a book.
    long = " ".join(f"word{i}" for i in range(60))
    texts = [f'first secret = "{long}" then', f"password='{long}',token='four more made up words' end", f'an open "quote and {long}']
    found = secrets.find_candidates(texts_of(spark, texts)).where("assigned = 1").select("doc_id", "value").collect()
    assert sorted((row[0], row[1]) for row in found) == sorted([(0, long), (1, long), (1, "four more made up words")])


def test_assigned_secrets_of_any_form_are_masked(spark):
    # Made-up credentials, few among many long tokens.
    random.seed(6)
    values = ["Tr0ub4dor&3", "hunter2hunter", "9f8e7d6c5b4a", "aB3$kL9!mN2@pQ7#", "correct-horse-battery-staple", "don't tell  anyone", "s3cr3t!"]
    forms = ["password={}", "password: {}", "api_key={}", "pwd = {}", 'secret="{}"', 'so passphrase = "{}" it is', '{{"user":"me","dbPassword":"{}","port":1}}']
    plain = ["password: required", "token = get_token(user)", "the secretary: Johnson", "max_tokens=100000"]
    tokens = [f'token = "{random.randbytes(20).hex()}" and invoice {random.randrange(10**15, 10**16)}' for _ in range(200)]
    texts = [*(form.format(value) for form, value in zip(forms, values, strict=True)), *plain, *tokens]
    table = texts_of(spark, texts)
    masked = {row["doc_id"]: row["text"] for row in secrets.mask_secrets(table, secrets.scan(table)).collect()}
    assert [masked[i] for i in range(len(forms))] == [form.format(secrets.MASK) for form in forms]
    assert [masked[len(forms) + i] for i in range(len(plain))] == plain
