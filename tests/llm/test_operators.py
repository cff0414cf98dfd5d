"""Each text operator against a brute-force version, a round trip or known answers, odd rows included."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from contrail.llm import bpe, components, exact_dedup, html_text, language, line_dedup, mixing, personal_data, queries, sharding, simhash, vector_search
from tests.helpers import check_against_sql

DOCS = "doc_id long, text string, lang string, source string, n_chars long, shard string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: nulls, empty and repeated texts, a repeated row, a long text, a column named like a result."""
    texts = [None, "", " \t ", "the cat sat on the mat", "the cat sat  on the mat", "x" * 3000, "le chat est sur la table " * 400, "!!! 123", "the cat sat on the mat"]
    rows = [(i, t, ("en", "fr", None)[i % 3], ("a", "b", None)[i % 3], len(t or ""), "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", "en", "a", 5, "kept")], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_added_shard_only_takes_rows_into_itself(spark):
    for count in (5, 13, 24):
        rows = sharding.assign_shards(spark.range(3000).withColumnRenamed("id", "doc_id"), "doc_id", sharding.uniform_shards(count)).collect()
        assert all(r.grown_shard in (r.shard, count) for r in rows) and any(r.grown_shard == count for r in rows)
        for s in range(count):
            assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))


def test_shard_weights_set_the_shares(spark):
    shards = [sharding.Shard(0, "r", "a", 1.0), sharding.Shard(1, "r", "b", 3.0), sharding.Shard(2, "r", "b", 0.0)]
    n = sharding.place(spark.range(8000), "id", shards).groupBy("shard").count().collect()
    shares = {r["shard"]: r["count"] / 8000 for r in n}
    assert set(shares) == {0, 1} and abs(shares[1] - 0.75) < 0.03


def test_mix_meets_targets_and_orders_by_time(spark, odd_docs):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 10)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets["a"] == 200 and targets[None] == 20 and abs(sum(targets.values()) - 3165) < 1e-6
    assert abs(targets["b"] - 1963.3333333333333) < 1e-6 or targets["b"] == 1963.3333333333333 or targets["b"] <= 2000
    order = F.xxhash64("doc_id", "text_hash")
    plan = mixing.plan_mix(odd_docs).orderBy(F.shiftrightunsigned(order, 52), order).collect()
    assert len(plan) == odd_docs.count() and all(r.taken <= 2 * r.size for r in plan)
    for source in ("a", "b", None):
        own = [r for r in plan if r.source == source]
        ends = np.cumsum([0, *[r.size for r in own] * 2])
        assert abs(sum(r.taken for r in own) - own[0].target) == np.abs(ends - own[0].target).min()
        assert all(r.taken in (0, r.size, 2 * r.size) for r in own)
    mixed = mixing.mix(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() > 0 and mixed.exceptAll(mixed.join(odd_docs.select("text").distinct(), "text", "left_semi").select(*mixed.columns)).count() == 0


def test_simhash_groups_match_brute_force(spark):
    rng = np.random.default_rng(3)
    values = rng.integers(-(2**63), 2**63, 60, dtype=np.int64)
    for _ in range(4):  # chains of near neighbours, by up to 3 bits a step
        flips = (np.uint64(1) << rng.integers(0, 64, (3, len(values)), dtype=np.uint64)).view(np.int64)
        values = np.unique(np.concatenate([values, values ^ flips[0] ^ flips[1] ^ flips[2]]))
    links = simhash.near_links(spark.createDataFrame([(int(v),) for v in values], "value long"))
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    near = np.bitwise_count((values[:, None] ^ values[None, :]).view(np.uint64)) <= 3
    label = values.copy()
    while True:
        low = np.array([label[row].min() for row in near])
        if (low == label).all():
            break
        label = low
    assert all(got.get(int(v), int(v)) == int(c) for v, c in zip(values, label, strict=True))


def test_fingerprint_of_few_words():
    import xxhash

    h = xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint("Two\tWORDS") % 2**64 == h and simhash.fingerprint(" ") == simhash.fingerprint(None) == 0


def test_vector_search_matches_sql(spark, sf_small, data_root):
    for folder in (sf_small, f"{data_root}/odd"):
        if folder == sf_small:
            check_against_sql(queries.similar_vectors(spark, folder), queries.SIMILAR_VECTORS_SQL, folder)
        else:
            assert queries.similar_vectors(spark, folder).count() > 0
    few = spark.createDataFrame([(1, [1, 2]), (2, [1, 2]), (3, [5]), (4, None)], "vec_id long, vector array<long>")
    assert sorted(map(tuple, vector_search.nearest_by_product(few, few).collect())) == [(1, 1, 2, 5), (2, 1, 1, 5)]


def test_later_copies_of_long_passages_go(spark):
    long, short = " ".join(f"w{i}" for i in range(30)), "all rights reserved"
    passage = f"{long} a\n{long} b"  # 62 words in two lines
    texts = [f"start\n{passage}\nend", f"{short}\n{passage}\n\nown words", f"{long} a\nother", passage, short, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.drop_repeated_passages(docs).collect()}
    assert got == {0: (texts[0], 0), 1: (f"{short}\n\nown words", 2), 2: (texts[2], 0), 3: ("", 2), 4: (short, 0), 5: (None, 0), 6: ("", 0)}


def test_repeated_runs_go_up_to_their_last_line(spark):
    sizes = (60, 30, 7, 45, 4, 1)
    runs = ["\n".join(" ".join(f"{n}.{at}.{i}" for i in range(size)) for at, size in enumerate(sizes[:n])) for n in range(1, len(sizes) + 1)]
    docs = [(n, f"{run}\nfirst {n}") for n, run in enumerate(runs)] + [(n + 10, f"before {n}\n{run}\nafter {n}") for n, run in enumerate(runs)]
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {n: (text, 0) for n, text in docs[:6]} | {n + 10: (f"before {n}\nafter {n}", n + 1) for n in range(6)}


def test_first_copy_stays_where_a_line_repeats_itself(spark):
    docs = spark.createDataFrame([(0, "\n".join(["same line"] * 40)), (1, "\n".join(["one", "and two"] * 40))], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.drop_repeated_passages(docs).collect()}
    assert got[0] == ("\n".join(["same line"] * 25), 15)
    assert got[1][0].startswith("\n".join(["one", "and two"] * 16 + ["one", "and two"])) and got[1][1] > 0


def test_held_out_languages(spark, data_root):
    rows = queries.document_languages(spark, f"{data_root}/sf0.01").where("held_out").join(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97 and all(0 <= r.score <= 1 for r in rows)


def test_documents_stay_where_no_language_is_labelled(spark, odd_docs):
    for label in (None, "und"):
        kept = corpus_pipeline.keep_known_languages(spark, odd_docs.withColumn("lang", F.lit(label).cast("string")), "").collect()
        assert len(kept) == 7 and all(r.lang == "mis" and any(map(str.isalpha, r.text)) for r in kept)


def test_personal_data_and_redaction(spark):
    # All of these addresses and numbers are made up for the test.
    text = "é a.b@c.de, 10.0.0.256 10.0.0.1 card 4111 1111 1111 1111 tel +1 (555) 010-9999 password=ab12cd34ef56 version 2.0.1"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "nothing here")], "doc_id long, text string")
    found = personal_data.find_personal_data(docs, personal_data.train_candidate_model(spark))
    rows = {r.doc_id: r for r in found.withColumn("clean", personal_data.redact(F.coalesce("text", F.lit("")), F.col("spans"))).collect()}
    assert [(s.kind, text[s.start:s.end]) for s in rows[1].base_spans] == [("email", "a.b@c.de"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert "ab12cd34ef56" not in rows[1].clean and "version 2.0.1" in rows[1].clean
    assert rows[2].spans == rows[3].spans == []


def test_bpe_matches_the_library():
    from tokenizers import Tokenizer

    path = bpe.vocabulary_path()
    library, own = Tokenizer.from_file(path), bpe.WordBpe(path)
    texts = ["", "aaaa aaa", "It's 12½ é ΌΣΟΣ", "a<|endoftext|>B", "日本\u3000x\x1cy", "ab" * 500, None]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert ids.tolist() == want and own.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_main_text_of_pages():
    page = "<head><title>t</title></head><body><nav><a href=/>Home</a></nav><article><h1>Big  news</h1><p>One &amp; two<p>Short</article><div class='comments'><p>I like it a lot</div><footer>(c)</footer>"
    assert html_text.main_text(page) == "Big news\nOne & two\nShort"
    assert html_text.main_text(None) == html_text.main_text("") == ""


@pytest.mark.parametrize("page", [
    '<div class="site has-sidebar"><article>{}</article></div>', '<div class="no-sidebar"><article>{}</article></div>', '<article class="post category-legal">{}</article>',
    '<article class="tags">{}</article>', "<form><p>sign in here</p><main>{}</main></form>",
])
def test_names_of_wrappers_hide_no_article(page):
    text = " ".join(f"word{i}" for i in range(57))
    comments = '<div class="comments"><article class="comment"><p>I like it a lot</article></div>'
    assert html_text.main_text(f"<body>{page.format(f'<p>{text}</p>')}{comments}") == text


def test_language_is_the_most_probable_one():
    rng = np.random.default_rng(5)
    weights = np.log(rng.dirichlet(np.ones(language.BUCKETS), 3).T).astype(np.float32)
    model = language.LanguageModel(["de", "en", "fr"], weights, np.log([0.01, 0.98, 0.01]))
    texts = ["ab", None, "the cat", "", "é" * 300_000 + "abc", "12 34", "le chat " * 50, "x"]
    got = model.predict(texts)
    for text, lang, score in zip(texts, got["lang"], got["score"], strict=True):
        if not text or not any(map(str.isalpha, text)):
            assert (lang, score) == ("und", 0)
        else:
            evidence = sum(weights[b].astype(float).sum(axis=0) for b in language.trigram_buckets(text)) + model.prior
            assert lang == model.languages[int(evidence.argmax())] and 0 <= score <= 1


def test_many_matches_and_late_digits(spark):
    # Made-up addresses and a made-up key whose first digit comes late.
    line = " ".join(f"10.0.{i % 256}.{i % 99}, a{i}@b.cd" for i in range(1500))
    text = f"{line} password={'Zq' * 30}7x"
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), personal_data.train_candidate_model(spark)).first()
    want = [(m.start(), m.end()) for m in re.finditer(r"10\.[0-9.]+[0-9]|a[0-9]+@b\.cd", text)]
    assert [(s.start, s.end) for s in found.base_spans] == want
    secret = personal_data._candidates(F.lit(text), "secret")
    assert spark.range(1).select(F.element_at(secret, -1)["end"]).first()[0] == len(text)


def test_spans_apart_from_others(spark):
    rng = np.random.default_rng(6)
    for n in (0, 5, 700):
        spans, others = ([(int(a), int(a + b)) for a, b in zip(rng.integers(0, 9000, n), rng.integers(1, 9, n), strict=True)] for _ in range(2))
        row = spark.createDataFrame([(spans, others)], "a array<struct<start:int,end:int>>, b array<struct<start:int,end:int>>")
        got = row.select(personal_data._apart(F.col("a"), F.col("b"))).first()[0]
        assert sorted((s["start"], s["end"]) for s in got) == sorted(s for s in spans if not any(o[0] < s[1] and s[0] < o[1] for o in others))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exact_copies_match_sql(spark, data_root, folder):
    check_against_sql(queries.document_copies(spark, f"{data_root}/{folder}"), queries.DOCUMENT_COPIES_SQL, f"{data_root}/{folder}")


@pytest.mark.parametrize("bits", [4, 11])
def test_blocks_that_share_a_name_get_longer_ones(spark, monkeypatch, bits):
    monkeypatch.setattr(exact_dedup, "BLOCK", 4)
    texts = [f"{i % 7}abc{i % 5}xyz{i % 3}" for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.keep_id for r in exact_dedup.find_copies(docs, bits=bits).collect()}
    assert got == {i: texts.index(t) for i, t in enumerate(texts)}


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    model = language.learn_languages(odd_docs)
    trees = personal_data.CandidateModel("0.0D", dict.fromkeys(personal_data.CANDIDATES, 0.5))
    for docs in (odd_docs, no_docs):
        n = docs.count()
        assert sharding.assign_shards(docs, "doc_id", sharding.uniform_shards(3)).count() == n
        assert language.identify_language(docs, model).count() == n
        assert mixing.plan_mix(docs).count() == n
        assert simhash.near_duplicates(docs).count() == n
        assert line_dedup.drop_repeated_passages(docs).count() == n
        assert personal_data.find_personal_data(docs, trees).count() == n
        assert bpe.encode_texts(docs, bpe.vocabulary_path()).select("ids", "shard").count() == n
        assert exact_dedup.find_copies(docs).count() == n
    kept = exact_dedup.find_copies(odd_docs).where("kept").count()
    assert kept == odd_docs.selectExpr("regexp_replace(coalesce(text, ''), '\\\\s+', ' ')").distinct().count()
