"""The training-data operators against plain versions, with odd rows.

All texts, names and credentials here are made up for the tests."""

import hashlib
import os

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from seatwise.llm import (bpe, language, licences, mixing, neighbours, repeats, simhash, surrogates,
                          text_quality, topk)
from seatwise.llm.components import connected_components

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def passages():
    """Texts with shared passages, near copies and odd rows."""
    rng = np.random.default_rng(7)
    words = ["".join(rng.choice(list("abcdefgh é"), 5)) for _ in range(300)]
    texts = [" ".join(rng.choice(words, 60)) for _ in range(40)]
    shared = " ".join(rng.choice(words, 40))
    texts += [t[:90] + shared + t[100:] for t in texts[:12]]
    texts += [texts[3], texts[3], texts[5].replace("a", "b", 1), None, "", " \n", "ab" * 300, "ab" * 200]
    return texts


def rows_of(texts):
    return [(i, t, "en" if i % 2 else None, f"s{i % 3}") for i, t in enumerate(texts)]


def test_components(spark):
    edges = [(1, 2), (2, 3), (3, 9), (20, 10), (10, 11), (5, 5), (7, None), (2, 1)]
    found = connected_components(spark.createDataFrame(edges, "x long, y long"), "x", "y").collect()
    assert {tuple(r) for r in found} == {(1, 1), (2, 1), (3, 1), (9, 1), (10, 10), (11, 10), (20, 10)}
    assert not connected_components(spark.createDataFrame([], "x long, y long"), "x", "y").count()


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_near_duplicates(spark, passages, bits):
    texts = passages + ["One two", "one TWO", "x"]
    docs = spark.createDataFrame(rows_of(texts) + [(3, texts[3], "en", "s0")], DOCS)
    found = {r.doc_id: r for r in simhash.near_duplicates(docs, max_bits=bits).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= bits) for p in prints]
    assert [found[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == group
    kept = simhash.keep_one(docs, max_bits=bits)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert kept.columns == docs.columns


def test_near_duplicates_without_ids_or_rows(spark):
    docs = spark.createDataFrame([(None, "a b c", None, None), (4, "a b c", None, None)], DOCS)
    assert {r.component_id for r in simhash.near_duplicates(docs).collect()} == {4}
    assert simhash.keep_one(docs).count() == 2
    assert simhash.keep_one(docs.limit(0)).count() == 0


def test_byte_pairs_agree_with_a_reference_encoder(spark):
    ranks = bpe.read_ranks(bpe.default_ranks())
    encoder = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = np.random.default_rng(3)
    signs = list("ab's'tre'vel  \n\t1٣é!?日😀\x85\x1c")
    texts = ["".join(rng.choice(signs, rng.integers(0, 40))) for _ in range(800)]
    texts += ["", "it's 'tis we'll", "a" * 20_000, "\n" * 500, "<|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(-1, None)], "doc_id long, text string")
    path = bpe.default_ranks()
    ids = bpe.token_ids(spark, path, "text")
    found = docs.select("doc_id", ids.alias("ids"), bpe.decoded(spark, path, ids).alias("back"),
                        bpe.round_trip(spark, path, "text").alias("t")).collect()
    for row in found:
        text = texts[row.doc_id] if row.doc_id >= 0 else ""
        assert row.ids == encoder.encode_ordinary(text) and bytes(row.back) == text.encode()
        assert row.t.n_tokens == len(row.ids)
        assert row.t.ids_sha256 == hashlib.sha256(np.array(row.ids, "<u4").tobytes()).hexdigest()
        assert row.t.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_languages_on_held_out_texts(spark, small):
    found = language.languages_job(spark, small).join(
        spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang", "text"), "doc_id")
    held = found.where(F.col("held_out") & (F.length("text") > 60)).collect()
    assert held and np.mean([r.lang == r.lang_pred for r in held]) > 0.97


def test_mixed_and_missing_languages(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    model = language.fit(docs)
    long_ones = {r.lang: r.text for r in docs.where("n_chars > 1500").groupBy("lang").agg(
        F.min("text").alias("text")).collect()}
    texts = [long_ones["en"][:1500] + long_ones["de"][:1500], long_ones["en"], None, "", "12 !!"]
    found = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select(
        "i", language.detected(spark, model, "text").alias("d")).orderBy("i").collect()
    assert set(found[0].d.shares) == {"de", "en"} and min(found[0].d.shares.values()) > 0.4
    assert set(found[1].d.shares) == {"en"} and found[1].d.score > 0.9
    assert [(r.d.lang, r.d.score) for r in found[2:]] == [("und", 0.0)] * 3


def test_surrogates_keep_kind_form_and_identity(spark):
    texts = ["Write to Ann.B1@mail.example.org or ann.b1@mail.example.org, Mrs. Jane Smith.",
             "Frau Smith: +1 (437) 555-0689, +14375550689, card 4111 1111 1111 1111, 10.1.2.3",
             'token = "0123456789abcdef0123456789abcdef" Госпожа Анна Иванова', None, "", "nobody 2.0"]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)] + [(0, texts[0], 9)],
                                 "doc_id int, text string, n_entities int")
    found = surrogates.with_surrogates(docs, b"key").collect()
    new = {r.doc_id: r.text for r in found}
    assert new[3] is None and new[4] == "" and new[5] == texts[5] and len(found) == 7
    old_values = [[t[a:b] for a, b, _ in surrogates.entities(t)] for t in texts]
    new_values = [[new[i][a:b] for a, b, _ in surrogates.entities(new[i])] for i in range(6)]
    assert [len(v) for v in new_values] == [len(v) for v in old_values] == [3, 5, 2, 0, 0, 0]
    assert not {v for vs in old_values for v in vs} & {v for vs in new_values for v in vs}
    first, second, name = new_values[0]
    assert first.lower() == second and name.split()[-1] == new_values[1][0]
    assert name.split()[0] in surrogates.GIVEN["LATIN", "f"]
    digits = ["".join(c for c in v if c.isdigit()) for v in new_values[1]]
    assert digits[1] == digits[2] and surrogates._check_sum(digits[3]) == 0
    assert new_values[2][1].split()[0] in surrogates.GIVEN["CYRILLIC", "f"]


def test_surrogates_stay_distinct_when_few_are_free(spark):
    values = [("email", f"{a}@x.org") for a in "bcdfghjklmnprstv"]
    drawn = surrogates.distinct_surrogates(
        spark.createDataFrame(values, "kind string, value string"), b"key").collect()
    new = {r.surrogate for r in drawn}
    assert len(new) == len(values) and not new & {v for _, v in values}


@pytest.mark.parametrize("kind, value", [
    ("phone", "+1 (437) 555-0689"), ("phone", "(437) 555-0689"), ("iban", "DE12 3456 7890 1234 5678 90"),
    ("account", "4111 1111 1111 1111"), ("ssn", "123-45-6789"), ("email", "Ann.B1@Mail.example.org"),
    ("family", "O'Brien"), ("given_f", "Anna Maria Keller")])
def test_the_checked_surrogate_is_the_written_one(kind, value):
    for attempt in (0, 1, 9):
        checked = surrogates.surrogate(b"key", kind, surrogates.canonical(kind, value), attempt)
        written = surrogates.surrogate(b"key", kind, value, attempt)
        assert surrogates.canonical(kind, written) == checked


def test_ibans_keep_valid_check_digits():
    for value, rest in (("GB82 WEST 1234 5698 7654 32", 1), ("DE89370400440532013000", 1), ("DE12 3456 7890 1234 5678 90", None)):
        for attempt in range(5):
            new = surrogates.surrogate(b"key", "iban", value, attempt)
            assert new != value and [c.isalpha() for c in new] == [c.isalpha() for c in value]
            assert rest is None or surrogates._iban_rest(surrogates.canonical("iban", new)) == rest


def test_a_session_without_a_key_draws_one(spark):
    drawn = surrogates.secret_key(spark)
    assert len(drawn) == 64 and surrogates.secret_key(spark) == drawn
    spark.conf.unset(surrogates.KEY_SETTING)
    assert surrogates.secret_key(spark) != drawn
    spark.conf.unset(surrogates.KEY_SETTING)


def test_international_numbers_stay_distinct(spark):
    numbers = [f"+1 {i // 100:02} {i % 100:02}" for i in range(0, 10_000, 20)]
    docs = spark.createDataFrame([(i, f"call {n}") for i, n in enumerate(numbers)], "doc_id int, text string")
    new = {r.text[5:] for r in surrogates.with_surrogates(docs, b"key").collect()}
    assert len(new) == len(numbers) and not new & set(numbers)


def test_a_family_keeps_its_surrogate_under_all_titles(spark):
    texts = ["Mr Smith", "Mrs Smith", "Dr Smith", "Mr John Smith", "Mr Jack Smith", "Herr SMITH", "Mr Jones"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    new = {r.doc_id: r.text for r in surrogates.with_surrogates(docs, b"key").collect()}
    families = [new[i].split()[-1].lower() for i in range(7)]
    assert len(set(families[:6])) == 1 and families[6] != families[0] != "smith"
    assert new[3] != new[4] and new[5].split()[-1].isupper()


def test_later_mentions_of_a_name_are_found():
    text = ("Keller wrote. Prof. Dr. Anna B. Keller's aide met Mr O'Brien. KELLER-Haus; Anna Keller; Anna; "
            "O'Brien and Kellermann, a keller")
    found = [text[a:b] for a, b, _ in surrogates.entities(text)]
    assert found == ["Keller", "Anna B. Keller", "O'Brien", "KELLER", "Anna", "Keller", "Anna", "O'Brien"]
    new = [surrogates.replacement(b"key", kind, value, text[a:b], {}) for a, b, kind, value in surrogates.spans(text)]
    given, _, family = new[1].split(" ")
    assert [new[0], *new[3:7]] == [family, family.upper(), given, family, given]
    assert new[2] == new[7] and not {*found} & {*new}


@pytest.mark.parametrize("label", ['token="{}"', '"token": "{}"', "API_KEY = '{}'", "api-key: {}", "DB_PASSWORD={}",
                                   'client_secret := "{}"', "'Password' => '{}'", 'token = "{}"'])
def test_labelled_secrets_are_found_in_any_spelling(label):
    for secret in ("a1b2c3d4e5f6a7b8c9d0", "eyJh.bGci0i.J9-x_y"):  # made up for the test
        text = f"x {label.format(secret)} y"
        assert [text[a:b] for a, b, _ in surrogates.entities(text)] == [secret]
    assert not surrogates.entities("The secret: nobody has a token, and the password is gone.")


def test_budgets_go_to_siblings_before_other_branches(spark):
    leaves = spark.createDataFrame(
        [("a", "x", "1", 100), ("a", "x", "2", 10), ("a", "y", "3", 50), ("b", "x", "4", 1000),
         ("b", None, "5", 5)], "d string, l string, s string, capacity long")

    def shares(total, weights=None):
        found = mixing.budgets(leaves, ["d", "l", "s"], total, weights).collect()
        return {r.s: r.budget for r in found}

    assert shares(200) == {"1": 40, "2": 10, "3": 50, "4": 95, "5": 5}
    assert shares(400) == {"1": 100, "2": 10, "3": 50, "4": 235, "5": 5}
    assert shares(100, {("a",): 3, ("a", "y"): 0}) == {"1": 65, "2": 10, "3": 0, "4": 20, "5": 5}
    assert sum(shares(10_000).values()) == 1165


def test_mixing_takes_prefixes_of_seeded_epochs(spark, monkeypatch):
    rows = [(i, "x" * 40, "en" if i % 10 else "de", "big1" if i % 3 else None) for i in range(300)]
    rows += [(300, None, None, "s"), (300, None, None, "s"), (301, "", None, "s")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], DOCS + ", epoch int")
    found = mixing.mixed(docs, mixing.source_tree(), total=2400, epochs=2)
    sums = {(r.lang, r.source): r.n for r in found.groupBy("lang", "source").agg(
        F.sum("tokens").alias("n")).collect()}
    assert sums[("de", None)] == 200 and sums[("de", "big1")] == 400  # twice all they have
    assert abs(sum(sums.values()) - 2400) <= 40
    again = mixing.mixed(docs, mixing.source_tree(), total=2400, epochs=2)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    first = found.where("epoch = 1").groupBy("doc_id").count().where("count > 1 and doc_id < 300")
    assert first.count() == 0
    assert mixing.mixed(docs.limit(0), mixing.source_tree()).count() == 0


def plain_repeats(texts, length):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(data[i:i + length])
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(data), sum(gone), runs, bytes(d for d, g in zip(data, gone) if not g)))
    return out


@pytest.mark.parametrize("most", [2, 10_000])
def test_repeats_agree_with_all_windows(spark, passages, most):
    docs = spark.createDataFrame(rows_of(passages) + [(None, passages[0], None, None)], DOCS)
    found = repeats.without_repeats(docs, most_contexts=most).collect()
    plain = plain_repeats(passages, repeats.LENGTH)
    assert sum(p[1] for p in plain) > 5000
    for row in found:
        whole = (len(passages[0].encode()), 0, 0, passages[0].encode())
        want = whole if row.doc_id is None else plain[row.doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == want


def vectors(n, copies):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).astype("f4").tolist()) for i in range(n)]
    rows += [(n + i, rows[0][1]) for i in range(copies)]
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    return rows, [(10_000 + i, v) for i, v in enumerate(odd)] + rows[:1]


@pytest.mark.parametrize("n", [3, 400])
def test_searches_agree_with_all_pairs(spark, tmp_path, n):
    rows, odd = vectors(n, n // 4)
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").write.parquet(
        str(tmp_path / "embeddings.parquet"))
    ids, points = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], "f8")
    whole = np.floor(points * 256).astype("i8")
    for job, every, k, score in ((topk.top_k_job, 50, 5, lambda i: -(whole @ whole[i])),
                                 (neighbours.nearest_job, 100, 10,
                                  lambda i: np.sqrt(((points - points[i]) ** 2).sum(axis=1)))):
        found = {}
        for r in job(spark, str(tmp_path)).orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        right = total = 0
        for i in np.flatnonzero(ids % every == 0):
            values = score(i)
            want = [(int(ids[j]), abs(values[j])) for j in np.lexsort((ids, values)) if j != i][:k]
            got = found[ids[i]]
            assert len(got) == len(want)
            total, right = total + len(want), right + len({g[0] for g in got} & {w[0] for w in want})
            if k == 5:
                assert got == [(j, int(-values[j])) for j, _ in want]
        assert right >= 0.9 * total


def test_neighbours_are_found_through_many_lists():
    """Vectors without clusters are the hardest case for an index of lists."""
    points = np.random.default_rng(2).normal(size=(30_000, 16))
    index = neighbours.Centroids.fit(points[::2], -(-len(points) // neighbours.LIST_SIZE))
    stored = index.stored_in(points)
    assert len(index.centres) >= 50 and max(map(len, stored)) > 1
    found = read = 0
    for i in range(0, len(points), 300):
        lists = set(index.read_by(points[i]).tolist())
        near = np.argsort(((points - points[i]) ** 2).sum(axis=1))[1:neighbours.K + 1]
        found += sum(not lists.isdisjoint(stored[j].tolist()) for j in near)
        read += len(lists) / len(index.centres)
    assert found >= 0.9 * 100 * neighbours.K and read < 0.6 * 100


def test_sorted_lists_are_read_until_no_other_row_can_qualify():
    rng = np.random.default_rng(5)
    for rows, share in ((np.floor(rng.pareto(1, (4000, 6)) * 100).astype("i8"), 0.2),  # few large values
                        (rng.integers(-9, 9, (500, 8)), 1), (np.ones((40, 3), "i8"), 1)):
        lists, entries = topk.SortedLists(rows), 0
        for own in range(20):
            query = rows[own] if share == 1 else rng.integers(1, 9, 6)
            able, read = lists.best_rows(query, 5, own)
            scores = rows @ query
            others = np.delete(np.arange(len(rows)), own)
            fifth = np.sort(scores[others])[-5]
            assert own not in able and set(others[scores[others] >= fifth]) <= set(able)
            entries += read / 20
        assert entries <= share * rows.size
    assert len(lists.best_rows(np.zeros(3, "i8"), 5)[0]) == 40
    assert not len(topk.SortedLists(rows[:1]).best_rows(rows[0], 5, 0)[0])
    with pytest.raises(ValueError):
        topk.SortedLists(rows << 40).best_rows(rows[0] << 40, 5)


def test_licences_of_files_and_directories(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"),
             ("a/b/y.py", f"# {notice}\ncode"), ("z.py", None), (None, "code"), ("a/b/c/x.py", "code"),
             ("a/b/d/COPYING", "This work is licensed under the GNU General Public License, version 3."),
             ("a/b/d/e/f.c", ""), ("b/f.c", "the licence of a driver was long, and he drove on and on")]
    docs = spark.createDataFrame([(*f, 1) for f in files], "path string, text string, score int")
    found = [(r.path, r.licence, r.licence_from) for r in licences.file_licences(docs).collect()]
    assert sorted(found, key=repr) == sorted([
        ("a/LICENSE", "MIT", "file"), ("a/b/c/x.py", "MIT", "a"), ("a/b/c/x.py", "MIT", "a"),
        ("a/b/y.py", "Apache-2.0", "file"), ("z.py", None, None), (None, None, None),
        ("a/b/d/COPYING", "GPL-3.0", "file"), ("a/b/d/e/f.c", "GPL-3.0", "a/b/d"),
        ("b/f.c", None, None)], key=repr)


def test_whole_licence_texts_and_headers(spark):
    texts = dict(licences.whole_texts()[len(licences.HEADERS):])
    gpl = licences.HEADERS["GPL-2.0"]
    bsd = texts["BSD-3-Clause"]
    files = [("a/LICENSE", bsd[bsd.index("Redistribution"):], "BSD-3-Clause"), ("a/b/x.py", "code", "BSD-3-Clause"),
             ("a/x.c", f"/* x.c, made by Ann\n{gpl}\n*/\nint x;", "GPL-2.0"), ("b.c", "/* adds numbers */ int x;", None),
             ("a/y.py", "#!/bin/python\n# " + gpl.replace("version 2", "version 3").replace("\n", "\n# ") + "\ncode",
              "GPL-3.0")]
    files += [(f"{name}/COPYING", f"Copyright 2020 Ann\n{text}", name) for name, text in texts.items()]
    docs = spark.createDataFrame(files, "path string, text string, want string")
    assert [(r.path, r.licence) for r in licences.file_licences(docs).collect() if r.licence != r.want] == []


def test_quality_of_held_out_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    odd = spark.createDataFrame([(-1, None, None, None)], DOCS)
    scores = text_quality.quality_scores(docs.select("doc_id", "text", "lang", "source").union(odd),
                                         labels.where("doc_id % 3 != 0"))
    assert scores.count() == docs.count() + 1
    held = scores.join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    assert ((held["score"] > 0.5) == (held["quality"] == 1)).mean() > 0.95


def test_views_choose_among_all_unlabelled_documents(spark, monkeypatch):
    values = np.random.default_rng(5).permutation(1000) / 50 - 10
    free = spark.createDataFrame([(i, i / 1000, [float(v)], [float(-v)]) for i, v in enumerate(values)],
                                 "doc_id long, draw double, words array<float>, page array<float>")
    models = [text_quality.Linear(np.ones(1), 0.0)] * 2
    found = text_quality.sure_rows(free, models, 0.1, 0.5)
    order = np.argsort(values)
    assert set(order[:50]) <= set(found["doc_id"][found["m0"] == 0]) <= set(order[:52])
    assert set(order[-50:]) <= set(found["doc_id"][found["m0"] == 1]) <= set(order[-52:])
    assert set(order[-50:]) <= set(found["doc_id"][found["m1"] == 0])
    monkeypatch.setattr(text_quality, "UNLABELLED", 10)
    assert text_quality.sure_rows(free, models, 0.1, 0.5)["doc_id"].tolist() == sorted(found["doc_id"])[:10]


def test_rank_files_are_read_by_path(tmp_path):
    path = os.path.join(tmp_path, "ranks")
    with open(path, "w") as out:
        out.write("YQ== 0\nYg== 1\nYWI= 2\n")
    assert bpe.read_ranks(path) == {b"a": 0, b"b": 1, b"ab": 2}


def test_mixing_equals_a_plain_walk(spark):
    """Every source's rows in their seeded order, one after the other."""
    rng = np.random.default_rng(12)
    rows = [(int(i), "x" * int(rng.integers(0, 90)), "en", f"s{min(int(rng.integers(0, 6)), 3)}") for i in range(900)]
    docs = spark.createDataFrame(rows, DOCS)
    found = mixing.mixed(docs, {"source": F.col("source")}, total=9000, weights={("s1",): 3, ("s2",): 0}, epochs=3)
    got = sorted((r.source, r.epoch, r.doc_id) for r in found.collect())
    leaf = F.xxhash64("source", F.lit(False))
    places = {(e, r.doc_id): r.p for e in (1, 2, 3) for r in docs.select("doc_id", F.xxhash64(
        F.lit(0), F.lit(e), "doc_id", leaf).alias("p")).collect()}
    supply = {s: sum(-(-len(t) // 4) for _, t, _, x in rows if x == s) for s in ("s0", "s1", "s2", "s3")}
    budget = {r.source: r.budget for r in mixing.budgets(spark.createDataFrame(
        [(s, 3 * n) for s, n in supply.items()], "source string, capacity long"), ["source"], 9000,
        {("s1",): 3, ("s2",): 0}).collect()}
    want = []
    for source, left in budget.items():
        own = [(i, -(-len(t) // 4)) for i, t, _, s in rows if s == source]
        for epoch, (i, n) in [(e, d) for e in (1, 2, 3) for d in sorted(own, key=lambda d: places[e, d[0]])]:
            if left > 0:
                want.append((source, epoch, i))
            left -= n
    assert max(e for _, e, _ in want) > 1 and got == sorted(want)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None, "s"), (2, None, None, None)], DOCS)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    for rows in (docs, docs.limit(0)):
        n = rows.count()
        scores = text_quality.quality_scores(rows, labels).collect()
        assert len(scores) == n and all(r.score is None for r in scores)
        found = rows.select(language.detected(spark, language.fit(rows), "text").alias("d")).collect()
        assert len(found) == n and all(r.d.lang == "und" for r in found)
        assert language.keep_identified(spark, rows).isEmpty()


def test_number_signs_are_no_letters(spark, small):
    model = language.fit(spark.read.parquet(f"{small}/documents.parquet"))
    docs = spark.createDataFrame([("½ ² ①",), ("½ a",)], "text string")
    found = [r.d.lang == "und" for r in docs.select(language.detected(spark, model, "text").alias("d")).collect()]
    assert found == [True, False]
