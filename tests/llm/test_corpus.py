"""The corpus operators against plain-Python versions, on small rows that each test builds."""

from __future__ import annotations

import collections
import gzip
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

from clickledger.llm import (components, decontaminate, lm_scores, mixing, near_texts, near_vectors, quality,
                             sharding, surrogates, token_counts, warc)

DOCS = "doc_id long, text string, source string, size int, place string, label string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def make_texts(count=60, seed=1):
    """Made-up texts: random words, exact and near copies, odd white space."""
    draw = random.Random(seed)
    texts = [" ".join(f"w{draw.randrange(400)}" for _ in range(draw.randrange(1, 90))) for _ in range(count)]
    for i in range(0, count, 5):
        parts = texts[i].split()
        texts.append(" ".join(parts).upper())
        parts[draw.randrange(len(parts))] = "changed"
        texts.append("\n".join(parts))
    return texts + ["", None, " \t\n", "one", "One", "a\xa0b c", "x" * 30_000, "long " * 12_000]


@pytest.fixture(scope="module")
def rows():
    texts = make_texts()
    rows = [(i, t, f"s{i % 4}" if i % 9 else None, 1, "x", "y") for i, t in enumerate(texts)]
    return rows + [rows[3], (None, texts[5], "s1", None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def roots(links, nodes):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_components(spark):
    draw = random.Random(3)
    links = [(i, i + 1) for i in range(100, 140)] + [(draw.randrange(60), draw.randrange(60)) for _ in range(40)]
    found = components.connected_components(
        spark.createDataFrame([*links, (None, 4), (7, 7)], "a long, b long")).collect()
    nodes = {x for link in links for x in link if link[0] != link[1]}
    assert sorted(map(tuple, found)) == sorted(roots(links, nodes).items())


def test_near_texts(docs, rows, no_docs):
    sets = {}
    for doc_id, text, *_ in rows:
        w = words(text)
        sets.setdefault(doc_id, []).append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    ids = [i for i in sets if i is not None]
    links = [(a, b) for a in ids for b in ids if a < b and any(
        x and y and 100 * len(x & y) >= 85 * len(x | y) for x in sets[a] for y in sets[b])]
    group = roots(links, ids)
    found = near_texts.near_text_groups(docs, 85).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.component_id, r.kept) == (group.get(r.doc_id), r.doc_id == group.get(r.doc_id))
        assert r.doc_id is None or r.n_shingles == len(sets[r.doc_id][0])
    kept = near_texts.drop_near_texts(docs, 85)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(group.values()))
    assert near_texts.near_text_groups(no_docs).count() == 0 == near_texts.drop_near_texts(no_docs).count()


def test_near_texts_links_a_large_group_once(spark, monkeypatch):
    monkeypatch.setattr(near_texts, "BLOCK_TEXTS", 40)
    base = [f"b{i}" for i in range(200)]
    texts = [(i, " ".join(base[:i] + ["other"] + base[i + 1:])) for i in range(150)]
    found = near_texts.near_text_groups(spark.createDataFrame(texts, "doc_id long, text string"), 85)
    assert [tuple(r) for r in found.select("component_id").distinct().collect()] == [(0,)]


def test_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 10)
    random_ = np.random.default_rng(0)
    base = random_.standard_normal((12, 16))
    vectors = [(base[i % 12] + random_.standard_normal(16) * 0.05).tolist() for i in range(120)]
    vectors += [vectors[0], vectors[0], (np.array(vectors[1]) * 1000).tolist()]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 8]
    data = [(i, v, 0) for i, v in enumerate(vectors + odd)]
    found = {r.vec_id: r for r in near_vectors.near_vector_groups(
        spark.createDataFrame([*data, (None, vectors[0], 1)], "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array(vectors, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group = roots(list(zip(*np.nonzero(near))), range(len(vectors)))
    for i in range(len(vectors)):
        assert (found[i].n_links, found[i].component_id) == (near[i].sum() - 1, group[i])
    for i in range(len(vectors), len(data)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    assert found[None].component_id is None
    assert near_vectors.near_vector_groups(
        spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_leaks(spark, docs, no_docs):
    draw = random.Random(5)
    items = [(i, " ".join(f"q{draw.randrange(900)}" for _ in range(n))) for i, n in enumerate((14, 20, 30, 57))]
    near = items[3][1].split()
    near[-2:] = ["new", "end"]
    texts = [(0, f"before {items[0][1].upper()} after"), (1, "x " * 3000 + items[2][1].replace(" ", "\n")),
             (2, " ".join(near)), (3, " ".join(items[1][1].split()[:9]) + " then something else"), (4, None), (5, "")]
    table = spark.createDataFrame([*items, (8, None), (9, "too short"), (10, "")], "item_id long, text string")
    planted = spark.createDataFrame(texts, "doc_id long, text string")
    found = decontaminate.find_leaks(planted, table).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.n_words) for r in found) == [
        (0, 0, 1, 14), (1, 2, 3000, 30), (2, 3, 0, 57)]
    assert [r.doc_id for r in decontaminate.drop_leaks(planted, table).orderBy("doc_id").collect()] == [3, 4, 5]
    assert decontaminate.find_leaks(docs, table).count() == 0 == decontaminate.find_leaks(no_docs, table).count()
    assert decontaminate.find_leaks(planted, table.limit(0)).count() == 0


def test_fingerprint_index_finds_all_within_radius():
    random_ = np.random.default_rng(2)
    index = decontaminate.ItemIndex([(i, " ".join(f"{i}-{k}" for k in range(12))) for i in range(300)], 0.8)
    for _ in range(50):
        query = index.prints[random_.integers(300)] ^ np.uint64(sum(
            1 << int(b) for b in random_.choice(64, random_.integers(0, 30), replace=False)))
        expected = np.flatnonzero(np.bitwise_count(index.prints ^ query) <= decontaminate.RADIUS)
        assert sorted(index.near(query)) == expected.tolist()


def test_mix(docs, rows, no_docs, spark):
    sizes, by_source = {}, collections.Counter()
    for _, text, source, *_ in rows:
        by_source[source] += len(words(text))
    order = sorted((s for s in by_source if s), key=str.encode) + [None]
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    targets, left = {}, set(by_source)
    while left:
        level = (sum(by_source.values()) - sum(targets.values())) / sum(weights[s] for s in left)
        full = {s for s in left if 3 * by_source[s] < level * weights[s]}
        targets |= {s: 3 * by_source[s] for s in full} or {s: level * weights[s] for s in left}
        left = left - full if full else set()
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r for r in rows if r[0] is not None}
    taken = collections.Counter()
    for r in found:
        assert 0 <= r.taken <= 3 * r.size and r.taken == r.copies * r.size
        if r.doc_id is not None:
            source = texts[r.doc_id][2]
            assert (r.size, r.source_size) == (len(words(texts[r.doc_id][1])), by_source[source])
            assert r.target == pytest.approx(targets[source])
            taken[source] += r.taken
    assert taken["s2"] == pytest.approx(targets["s2"], abs=100)
    mixed = mixing.take_mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in found)
    only = spark.createDataFrame([("s2", 1.0)], "source string, weight double")
    assert {r.target for r in mixing.mix_sources(docs, only).where("source_size > 0").collect()} == {0.0, 3.0 * by_source["s2"]}
    assert mixing.mix_sources(no_docs).count() == 0


def test_language_model(docs, rows, no_docs):
    tokens = [words(text) for _, text, *_ in rows]
    one = collections.Counter(w for t in tokens for w in t)
    two = collections.Counter(p for t in tokens for p in zip(t, t[1:]))
    expected = []
    for t in tokens:
        own, pairs, score = collections.Counter(t), collections.Counter(zip(t, t[1:])), 0.0
        for i, w in enumerate(t):
            s = max(one[w] - own[w], 0.5) / max(1, sum(one.values()) - len(t))
            if i:
                seen = two[t[i - 1], w] - pairs[t[i - 1], w]
                s = seen / (one[t[i - 1]] - own[t[i - 1]]) if seen else 0.4 * s
            score += math.log(s)
        expected.append((len(t), round(score, 4)))
    found = lm_scores.score_documents(docs).collect()
    assert sorted((r.n_words, round(r.log_score, 4)) for r in found) == sorted(expected)
    assert lm_scores.score_documents(no_docs).count() == 0


def test_grades(spark, no_docs):
    """Made-up reviews: bad words lower the grade. The model is judged on rows it hasn't seen."""
    draw = random.Random(4)
    data = []
    for i in range(900):
        grade = draw.randrange(3)
        text = [f"w{draw.randrange(200)}" for _ in range(draw.randrange(5, 60))] + ["awful", "poor"][grade:]
        draw.shuffle(text)
        data.append((i, " ".join(text), grade))
    docs = spark.createDataFrame(data, "doc_id long, text string, grade int")
    model = quality.train_grades(docs, docs.where("doc_id < 600").union(
        spark.createDataFrame([(1, None, None), (5000, None, 1)], docs.schema)))
    assert list(model.thresholds) == sorted(model.thresholds)
    found = quality.grade_documents(docs.where("doc_id >= 600"), model, 0.5).collect()
    assert np.mean([r.selected == (data[r.doc_id][2] == 2) for r in found]) > 0.95
    assert np.corrcoef([r.expected_grade for r in found], [data[r.doc_id][2] for r in found])[0, 1] > 0.9
    odd = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    assert quality.grade_documents(odd, model).where("top_chance between 0 and 1").count() == 2
    assert quality.grade_documents(no_docs, model).count() == 0
    assert quality.select_documents(odd, quality.train_grades(no_docs, docs), 0.0).count() == 2


def test_surrogates(spark, no_docs):
    """All personal data here is made up for the test."""
    texts = [
        "Call Mr. John Smith at +1 (212) 555-0101 or 212-555-0101, mail Jo.S@Mail.example.com.",
        "jo.s@mail.example.com, JO.S@MAIL.EXAMPLE.COM and al.t@mail.example.com; Mr. Smith, г-жа Анна Белова",
        'card 4539 1488 0343 6467 or 4539148803436467, host 10.1.2.3, password=hunter22 token = "a1b2c3d4e5f60718"',
        "a@x.io b@x.io c@x.io d@x.io e@x.io f@x.io g@x.io h@x.io", "version 1.2.3 of 2024-05-06, 100 Mr", "", None,
        'TOKEN = "A1B2C3D4E5F60718"!! Password: opensesame']
    found = [r.text for r in surrogates.replace_entities(spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"), "test key").orderBy("doc_id").collect()]
    assert found[4:7] == texts[4:7]
    secret = re.search(r'token = "([0-9a-f]{16})"', found[2])[1]
    assert re.fullmatch(rf'TOKEN = "{secret.upper()}"!! Password: (?!opensesame)[a-z]{{10}}', found[7])
    assert not re.search(r"Smith|555|Jo\.S|al\.t@|Белова|4539 1488|10\.1\.2\.3|hunter22|a1b2c3", " ".join(found[:4]))
    first = re.fullmatch(r"Call Mr\. (\w+) (\w+) at \+1 \((\d{3})\) (\d{3}-\d{4}) or (\d{3})-(\d{3}-\d{4}), mail (\S+)\.", found[0])
    assert first[1] in surrogates.GIVEN["m", "latin"] and (first[3], first[4]) == (first[5], first[6])
    mails = re.findall(r"\S+@[\w.]+\w", found[1])
    assert mails[0] == first[7] == mails[1].lower() != mails[2] and mails[1].isupper()
    assert f"Mr. {first[2]}," in found[1]
    assert re.search(r"г-жа (\w+) [а-яА-Я]+$", found[1])[1] in surrogates.GIVEN["f", "cyrillic"]
    card = re.search(r"card (\d{4} \d{4} \d{4} \d{4}) or (\d{16})", found[2])
    assert card[1].replace(" ", "") == card[2] and card[2][0] == "4"
    digits = [int(c) * (2 - i % 2) for i, c in enumerate(card[2])]
    assert sum(d - 9 if d > 9 else d for d in digits) % 10 == 0
    short = found[3].split()
    assert len(set(short)) == 8 and not set(short) & set(texts[3].split())
    assert surrogates.replace_entities(no_docs, "k").count() == 0


def test_surrogates_of_other_forms(spark):
    """All personal data and secrets here are made up for the test."""
    texts = [
        """access_token=q1w2e3r4t5 client_secret: zxcvbn99 {"token": "k9j8h7g6"} {'api_key': 'm5n4b3v2'}""",
        "+33 1 42 68 53 00, 01 42 68 53 00, +49 30 1234567, 030 1234567, +34 612 345 678 or 612 34 56 78.",
        "Mr. John Smith came. John Smith sat; Smith's hat, Smithson and a smith stayed.", "John Smith, 1 time"]
    rows = surrogates.replace_entities(spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"), "test key").orderBy("doc_id").collect()
    found = [r.text for r in rows]
    assert [r.n_entities for r in rows] == [4, 6, 3, 0] and found[3] == texts[3]
    assert not re.search("q1w2|zxcv|k9j8|m5n4", found[0])
    assert re.fullmatch(
        r"""access_token=\w{10} client_secret: \w{8} {"token": "\w{8}"} {'api_key': '\w{8}'}""", found[0])
    phones = re.fullmatch(r"\+33 (\d \d\d \d\d \d\d \d\d), 0(\d \d\d \d\d \d\d \d\d), \+49 (\d\d \d{7}), "
                          r"0(\d\d \d{7}), \+34 (\d{3} \d{3} \d{3}) or (\d{3} \d\d \d\d \d\d)\.", found[1]).groups()
    numbers = [p.replace(" ", "") for p in phones]
    assert numbers[::2] == numbers[1::2] and not {"142685300", "301234567", "612345678"} & set(numbers)
    name = re.match(r"Mr\. (\w+) (\w+) came", found[2])
    assert found[2] == texts[2].replace("John", name[1]).replace("Smith ", name[2] + " ").replace("Smith'", name[2] + "'")


def test_surrogates_of_masked_and_crowded_secrets(spark):
    """All secrets here are made up for the test; the codes use up all there are of two digits."""
    texts = ["password: ******** and token: ------", "password: ***a****"]
    texts += [f"token: ----{i:02}----" for i in range(100)]
    found = [r.text for r in surrogates.replace_entities(spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"), "test key").orderBy("doc_id").collect()]
    assert found[0] == texts[0] and found[1] != texts[1]
    assert len(set(found[2:])) == 100 and not set(found[2:]) & set(texts)


def test_surrogates_keep_people_together(spark):
    """Made-up people: every new surname belongs to one old one, with and without a given name."""
    letters = "abcdefghij"
    names = ["X" + "".join(letters[int(c)] for c in f"{i:04}") for i in range(3_000)]
    given = ["Y" + "".join(letters[int(c)] for c in f"{i:03}") for i in range(200)]
    texts = [f"Mr. {given[i % 200]} {name} met Mr. {name} and Mrs. {given[i * 7 % 200]} {name}." for i, name in enumerate(names)]
    found = surrogates.replace_entities(spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"), "test key").orderBy("doc_id").collect()
    people = [re.fullmatch(r"Mr\. (\S+) (\w+) met Mr\. (\w+) and Mrs\. (\S+) (\w+)\.", r.text).groups() for r in found]
    assert all(a == b == c for _, a, b, _, c in people)
    assert len({p[1] for p in people}) == 3_000
    assert len({(i % 200, p[0]) for i, p in enumerate(people)}) == len({p[0] for p in people}) == 200
    assert len({(i * 7 % 200, p[3]) for i, p in enumerate(people)}) == len({p[3] for p in people}) == 200


def test_shards(docs, rows, no_docs):
    found = sharding.shard_documents(docs, 5).collect()
    size = {r[0]: len((r[1] or "").encode()) + 8 for r in rows}
    assert len(found) == len(rows) and {r.law for r in found} == {"bytes"}
    assert all(r["size"] == size[r.doc_id] for r in found if r.doc_id is not None)
    text = {r[0]: r[1] for r in rows if r[0] is not None}
    homes, slots = collections.defaultdict(set), collections.defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        if r.doc_id is not None:
            homes[text[r.doc_id]].add(r.shard)
            assert r.text_crc32 == zlib.crc32((text[r.doc_id] or "").encode())
    assert all(len(shards) == 1 for shards in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(no_docs).count() == 0


def test_schedule_balances():
    loads = [(i, 1 + i * 37 % 101) for i in range(400)]
    total = collections.Counter()
    for unit, shard in sharding.schedule(loads, 7):
        total[shard] += loads[unit][1]
    assert max(total.values()) - min(total.values()) <= 1


def test_archives(spark, tmp_path):
    large, other = "<p>é</p>" * 200, "<b>x</b>" * 200
    pages = [(1, "http://a.example/ä b", large), (5, "http://b.example/", large), (3, None, large), (4, "u", other),
             (6, "v", "small"), (7, "w", "small"), (8, "x", None), (9, "y", ""), (2**62 + 1, "z", other)]
    table = spark.createDataFrame([*pages, (None, "q", large)], "page_id long, url string, html string").repartition(2)
    index = warc.write_archives(table, str(tmp_path / "archives"))
    found = warc.read_records(index).collect()
    assert len(found) == len(pages) + 1
    html = {p[0]: (p[2] or "").encode() for p in pages} | {None: large.encode()}
    refers = {1: 5, 3: 5, 4: 2**62 + 1}
    for r in found:
        body = html[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", refers[r.page_id]) if r.page_id in refers else ("response", None))
        assert (None if r.payload is None else bytes(r.payload)) == (None if r.page_id in refers else body)
    assert [r.page_id for r in warc.read_records(index.where("page_id = 7")).collect()] == [7]
    for name in {r.file for r in index.collect()}:
        with gzip.open(name) as archive:
            assert archive.read().startswith(b"WARC/1.1\r\nWARC-Type: re")
    assert warc.archive_round_trip(table.limit(0)).count() == 0


def test_token_counts(docs, rows, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counter = token_counts.PrefixCounter(path)
    draw = random.Random(6)
    odd = ["  two  spaces ", "▁a ▁▁b▁", " ", "", "tab\tand\nline  end \n", "<s> </s> é漢字 🙂", "a " * 50]
    for text in odd + ["".join(draw.choice("ab  ▁\nc.é") for _ in range(60)) for _ in range(60)]:
        table = counter.prefixes(text)
        assert [table.at(i) for i in range(len(text) + 1)] == [len(counter.model.encode(text[:i])) for i in range(len(text) + 1)]
        assert len(counter.model.encode(text[:table.cut(5)])) <= 5
    for text in ("\n".join(draw.choice(["made", "up", "words"]) for _ in range(800)), "漢字仮名" * 800):
        table = counter.prefixes(text)
        length = table.cut(500)
        assert len(counter.model.encode(text[:length])) <= 500 < len(counter.model.encode(text[:length + 1]))
    # Texts without spaces leave no partial copies behind.
    assert sum(map(len, counter._seen)) < 10_000
    found = token_counts.count_tokens(docs, path, 1000).collect()
    text = {r[0]: r[1] or "" for r in rows if r[0] is not None}
    for r in found:
        if r.doc_id is not None:
            n = len(counter.model.encode(text[r.doc_id]))
            assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text[r.doc_id].encode()), n, n > 1000)
    assert len(found) == len(rows) and token_counts.count_tokens(no_docs, path).count() == 0
