"""Pages, addresses, mixing, packing and the whole corpus pipeline on small invented rows."""

from collections import Counter, defaultdict

import corpus_pipeline
from pyspark.sql import functions as F

from lakeform.llm import html_text, mixing, packing, url_filter


def test_rules_come_before_the_classifier(spark):
    rows = [
        (1, "https://Shop.Example.com/en/a?b#c", "shop.example.com", "/en/a", "example.com/en/", "block"),
        (2, "http://www.example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        (3, "http://example.com/de/1", "example.com", "/de/1", "com/", "allow"),
        (4, "http://x.net/es/", "x.net", "/es/", "net/es/", "block"),
        (5, "http://x.net?/es/", "x.net", "", None, None),
        (6, "no address", "", "", None, None),
        (7, None, "", "", None, None),
        (8, "http://online-casino.org/play", "online-casino.org", "/play", None, "block"),
        (9, "http://botany.org/en/3", "botany.org", "/en/3", None, "allow"),
    ]
    pages = spark.createDataFrame([(r[0], r[1], "other") for r in rows], "page_id int, url string, rule string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, url_filter.train(url_filter.labelled_urls(spark)), url_filter.RULES).collect()}
    for k, _, host, path, rule, verdict in rows:
        assert (got[k]["host"], got[k]["path"], got[k]["rule"]) == (host, path, rule)
        assert got[k]["verdict"] == (verdict or got[k]["verdict"]) and got[k]["verdict"] in ("allow", "block")


def test_templates_go_and_articles_stay(spark):
    site = "<div>Our site since 1990</div>"
    plain = [(k, "http://a.test/%d" % k, f"<body>{site}<div>text &amp; number  {k}\n</div>") for k in range(12)]
    article = "<nav>menu</nav><article><h1>Title</h1><p>one<p>two<br></article><div class='ad'>buy</div>"
    marked = [(20 + k, "http://a.test/x", article) for k in range(12)]
    odd = [(40, None, None), (41, "http://b.test/", ""), (42, "http://b.test/", f"{site}<p>few pages"), (43, "x", "<p>cut <b off")]
    pages = spark.createDataFrame(plain + marked + odd, "page_id int, url string, html string").withColumn("text", F.lit("old"))
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    assert [got[k] for k in range(12)] == [f"text & number {k}" for k in range(12)]
    assert {got[20 + k] for k in range(12)} == {"Title\none\ntwo"}
    assert (got[40], got[41], got[42]) == ("", "", "Our site since 1990\nfew pages")
    assert got[43].startswith("cut")


def test_articles_inside_other_elements_stay(spark):
    rows = [(k, f"http://a.test/{k}", f"<div id=page><article><h1>Title {k}</h1><p>one {k}<p>two {k}</article></div>") for k in range(12)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {k: f"Title {k}\none {k}\ntwo {k}" for k in range(12)}


def test_only_what_much_of_a_site_repeats_is_template(spark):
    site = "<div>Our site</div>"
    rows = [(k, f"http://a.test/{k}", f"{site}{'<h2>Summary</h2>' if k < 12 else ''}<p>text {k}") for k in range(100)]
    rows += [(100 + k, f"http://a.test/copy/{k}", f"<head><link href={k}></head>{site}<h1>Title</h1><p>printed often") for k in range(30)]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert [got[k] for k in range(100)] == [f"Summary\ntext {k}" if k < 12 else f"text {k}" for k in range(100)]
    assert {got[100 + k] for k in range(30)} == {"Title\nprinted often"}


def test_notices_go_from_articles_and_republished_articles_stay(spark):
    notice = "<div><p>Read our terms</div>"
    rows = [(k, f"http://a.test/{k}", f"<main><article><h1>Title {k}</h1><p>text {k}</p>{notice}</article></main>") for k in range(12)]
    rows += [(20 + k, f"http://a.test/again/{k}", f"<main><p>Page {k}</p><article><p>printed often</p>{notice}</article></main>") for k in range(12)]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {k: f"Title {k}\ntext {k}" for k in range(12)} | {20 + k: f"Page {k}\nprinted often" for k in range(12)}


def test_sequences_hold_no_conflict(spark):
    rows = [(k, None if k % 50 == 0 else "hot" if k % 3 else f"s{k % 11}", (k * 37) % 300, k % 40) for k in range(600)] + [(600, "s", 1000, 999), (600, "s", 1000, 999)]
    measured = spark.createDataFrame(rows, "id long, source string, n_words long, copies long")
    placed = packing.pack(measured, capacity=256, shard_docs=200).collect()
    info = {r[0]: r for r in rows}
    sequences = defaultdict(list)
    total = defaultdict(int)
    for r in placed:
        total[r["id"]] += r["length"]
        if r["sequence"] is None:
            assert r["length"] == 0
        else:
            sequences[r["sequence"]].append(r)
    assert total == {k: v[2] * (2 if k == 600 else 1) for k, v in info.items()}
    for held in sequences.values():
        held.sort(key=lambda r: r["place"])
        assert [r["place"] for r in held] == [sum(x["length"] for x in held[:k]) for k in range(len(held))]
        assert sum(r["length"] for r in held) <= 256
        assert len({info[r["id"]][1] for r in held}) == len({info[r["id"]][3] for r in held}) == len(held)


def test_best_fit_takes_the_tightest_compatible_bin():
    # 60 and 70 open bins with 40 and 30 left; 30 fits the second but shares its source.
    bins, _ = packing.best_fit([60, 70, 30], [0, 1, 1], [0, 1, 2], 100)
    assert bins[2] == bins[0] != bins[1]


def test_rates_meet_the_targets(spark):
    shares = spark.createDataFrame([(k, 100 + k, [0.9, 0.1] if k % 2 else [0.05, 0.95]) for k in range(400)] + [(400, 0, [0.5, 0.5])], "id long, n_tokens long, p array<double>")
    rated = mixing.fit_rates(shares, ["a", "b"], {"a": 0.8, "b": 0.2})
    a, b, least = rated.agg(F.sum(F.expr("rate * n_tokens * p[0]")), F.sum(F.expr("rate * n_tokens * p[1]")), F.min("rate")).first()
    assert abs(a / (a + b) - 0.8) < 0.005 and least >= 0


def test_pipeline_on_few_rows(spark, scratch):
    # Made-up prose; "scum idiot" stands for toxic language, the symbols for noise.
    prose = [" ".join(f"word{(k * 7 + i * (k + 3)) % 211}" for i in range(40)) for k in range(60)]
    rows = [(k, t, "en" if k % 2 else None, f"s{k % 4}", len(t)) for k, t in enumerate(prose)]
    rows += [(60, prose[5], "en", "s1", 9), (61, None, None, None, None), (62, "", "en", "s1", 0), (63, "1 2 3", "en", "s1", 5)]
    rows += [(70 + k, " ".join(["scum", "idiot"] * 10 + [f"word{k + i}" for i in range(20)]), "en", "s2", 9) for k in range(10)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(k, 1, 0) for k in range(30)] + [(70 + k, 1, 1) for k in range(10)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    placed = {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).where("length > 0").collect()}
    assert set(range(60)) <= placed and not placed & {61, 62, 63}


def test_missing_labels_leave_documents_alone(spark, documents):
    none = spark.createDataFrame([], "label string, text string")
    assert {r["copies"] for r in mixing.mix(documents([(1, "a b"), (2, None)]), none).collect()} == {1}


def test_mixing_keeps_documents_without_an_id(spark, documents, scratch):
    rows = [(k if k % 3 else None, " ".join(f"word{(k + i) % 50}" for i in range(30))) for k in range(40)]
    spark.createDataFrame([(k, 1, 0) for k in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    mixed = corpus_pipeline.mix_domains(spark, documents(rows), scratch).select("doc_id", "text").collect()
    assert Counter(map(tuple, mixed)) == Counter(rows)


def test_names_that_only_contain_a_telling_word_lose_nothing(spark):
    html = '<div class="entry-header"><h1>A title</h1></div><div id="search-results-explained"><p>How it works</p></div><div class="wide sidebar">links</div>'
    page = spark.createDataFrame([(1, "http://a.test/", html)], "page_id int, url string, html string")
    assert html_text.extract_text(page).first()["text"] == "A title\nHow it works"
