import math
import re
from collections import Counter

import corpus_pipeline
import pytest
from pyspark.sql import functions as F
from taskspan.llm import (decontamination, html_extraction, jaccard_join, labelled_pages, language_id, language_model, personal_data,
                          queries, toxicity)

WORDS = [f"w{i}" for i in range(400)]


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else ({tuple(words)} if words else set())


def test_groups_equal_brute_force(spark, odd_documents):
    import random
    random.seed(1)
    rows = [(r["doc_id"], r["text"]) for r in odd_documents.collect() if r["doc_id"] is not None]
    for family in range(12):  # copies with one to a few words changed, made up for the test
        base = [random.choice(WORDS) for _ in range(random.choice([6, 40, 120]))]
        for copy in range(8):
            text = list(base)
            for _ in range(copy // 2):
                text[random.randrange(len(text))] = random.choice(WORDS)
            rows.append((100 + family * 10 + copy, " ".join(text)))
    sets, group = [shingles(text) for _, text in rows], list(range(len(rows)))

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                group[top(a)] = top(b)
    smallest = {}
    for at, (doc_id, _) in enumerate(rows):
        smallest[top(at)] = min(doc_id, smallest.get(top(at), doc_id))
    expected = sorted((doc_id, len(sets[at]), smallest[top(at)]) for at, (doc_id, _) in enumerate(rows))
    got = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == expected


def test_near_copies_are_not_paired_at_every_shared_shingle(spark):
    words = [f"w{number}" for number in range(80)]
    texts = spark.createDataFrame([(at, " ".join([*words[:at * 10], f"new{at}", *words[at * 10 + 1:]])) for at in range(8)], "doc_id long, text string")
    candidates = jaccard_join.candidate_sets(texts, 8 * 76, 0.75).persist()
    keys = candidates.select("set_id", "size", F.explode("prefix").alias("key"), F.col("set_id").alias("group"))
    pairs = [tuple(sorted(row)) for row in jaccard_join._pairs_between_groups(keys, candidates, 75).collect()]
    ids = sorted(row["set_id"] for row in candidates.collect())
    assert set(pairs) == {(a, b) for a in ids for b in ids if a < b} and len(ids) == 8
    assert len(pairs) < 2 * len(set(pairs))


def test_base_scores_are_exact(spark, odd_documents):
    rows = [r for r in odd_documents.collect()]
    tokens = [[*(r["text"] or "").encode().lower().split(), None] for r in rows]
    counts = Counter(word for r, found in zip(rows, tokens) if r["doc_id"] is not None and r["doc_id"] % 2 == 0 for word in found)
    total, different = sum(counts.values()), len(counts)
    expected = sorted((len(found), sum(counts[w] > 0 for w in found), round(sum(math.log10((counts[w] + .1) / (total + .1 * (different + 1))) for w in found), 4))
                      for found in tokens)
    got = language_model.score(odd_documents, "doc_id % 2 = 0").collect()
    assert sorted((r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in got) == expected
    assert all(r["train_tokens"] == total and r["score"] < 0 for r in got)


def test_scores_are_close_to_those_of_exact_bigram_counts(spark, monkeypatch):
    import random
    random.seed(5)
    monkeypatch.setattr(language_model, "SLICE_BYTES", 20_000)  # several slices
    texts = [" ".join(WORDS[int(random.paretovariate(0.6)) % 400] for _ in range(random.randrange(60))) for _ in range(600)]
    tokens = [[*text.split(), None] for text in texts]
    words = Counter(word for found in tokens for word in found)
    pairs = Counter(pair for found in tokens for pair in zip([None, *found], found))
    total = sum(words.values())

    def exact(found):
        return sum(math.log10((pairs[before, word] + 500 * words[word] / (total + 1)) / (words[before] + 500)) for before, word in zip([None, *found], found))

    got = language_model.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4), "true").collect()
    assert len(got) == len(texts) and all(r["train_tokens"] == total for r in got)
    # A level stands for counts up to twice as high, which moves a token's score by a few hundredths.
    assert all(abs(r["score"] - exact(tokens[r["doc_id"]])) < 0.05 * r["n_tokens"] + 0.2 for r in got)


def test_words_and_bigrams_seen_once_count_in_a_large_corpus(spark):
    long = spark.range(10).select("id", F.expr("repeat('so ', 900000)").alias("text"))
    short = spark.createDataFrame([(10, "red fox"), (11, "red fox"), (12, "fox red"), (13, "grey cat")], "id long, text string")
    scores = {r["doc_id"]: r["score"] for r in language_model.score(long.union(short), "doc_id <= 10", id_column="id").where("doc_id > 9").collect()}
    assert scores[10] == scores[11] > scores[12] + 1 > scores[13] + 2


def test_personal_data_is_found_and_redacted(spark):
    # Addresses and numbers made up for the test.
    texts = ["mail jo.do@mail1.example.com, or ring +1 (555) 010-9999 now", "host 10.0.0.255 and 10.0.0.256", "card 4111 1111 1111 1111 or 4111 1111 1111 1112",
             "é\U0001f600 a@b.example_c@d.example", None, "", "9" * 5000, "a" * 5000 + "@x"]
    found = personal_data.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), personal_data.WideJudge())
    got = {r["doc_id"]: (r["s"], r["r"]) for r in found.select("doc_id", personal_data.spans_as_text(F.col("strict")).alias("s"),
                                                              personal_data.redact(F.col("text"), F.col("spans")).alias("r")).collect()}
    assert got[0] == ("email:5:28,phone:38:55", "mail [EMAIL], or ring [PHONE] now")
    assert got[1][0] == "ip:5:15" and got[2][0] == "card:5:24" and got[3][0] == "email:3:14,email:14:26"
    assert got[4] == ("", None) and got[5] == ("", "") and got[6][0] == got[7][0] == ""


def test_disguised_addresses_and_local_phone_numbers_are_found(spark):
    # Addresses and numbers made up for the test.
    sample = [f"text {i} has {i * 37} words, write to p{i}@mail{i % 7}.example.com or call +1 (555) 010-{1000 + i}, token a{i * 7919}f" for i in range(200)]
    judge = personal_data.fit(spark.createDataFrame([(text,) for text in sample], "text string"))
    texts = {"write to jo.do [at] example [dot] org today": "write to [EMAIL] today", "ask ann(at)mail.example.com": "ask [EMAIL]", "or a.b @ c.example": "or [EMAIL]",
             "ring (555) 010-9999 now": "ring [PHONE] now", "or 555-010-9999 later": "or [PHONE] later",
             **{text: text for text in ("on 2023-11-05 at 10:30", "on 05.11.2023 we sold 1 300 000 of 42", "host 10.0.0.256", "token ab566348173212f", "pay 3 @ 1.75 each", "card 4111 1111 1111 1112")}}
    found = personal_data.find(spark.createDataFrame([(text,) for text in texts], "text string"), judge)
    assert {r["text"]: r["clean"] for r in found.select("text", personal_data.redact(F.col("text"), F.col("spans")).alias("clean")).collect()} == texts


def test_personal_data_is_learnt_from_every_text(spark, tmp_path, monkeypatch):
    spark.range(20_500).selectExpr("id doc_id", "concat('text ', id) text", "7L n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    learnt = []

    def fit(texts):
        learnt.append(texts.select("text").distinct().count())
        return personal_data.WideJudge()

    monkeypatch.setattr(personal_data, "fit", fit)
    queries.personal_data_spans(spark, str(tmp_path))
    corpus_pipeline.redact_personal_data(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    assert learnt == [20_500, 20_500]


def test_passages_are_found_in_any_case_and_with_marks(spark):
    passage = " ".join(WORDS[:20])
    docs = spark.createDataFrame([(1, "before it " + passage.upper() + " after"), (2, re.sub(r"(w\d+)", r"\1###", passage)), (3, " ".join(WORDS[30:80])), (4, None)],
                                 "doc_id long, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame([(7, passage), (8, None), (9, "")], "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["similarity"]) for r in found) == [(1, 7, 1.0), (2, 7, 1.0)]


def test_changed_passages_are_found_down_to_the_limit(spark, monkeypatch):
    import random
    random.seed(3)
    passages, docs, expected = [], [], set()
    for number in range(500):  # passages made up for the test, with words replaced at the end or in one place
        passage = [random.choice(WORDS) + random.choice("abcdefgh") for _ in range(random.choice([25, 40, 40, 90, 200]))]
        changed, first = list(passage), random.choice([0, random.randrange(len(passage))])
        for at in range(random.randrange(1, len(passage) // 5)):
            changed[first - at - 1] = f"new{at}"
        passages.append((number, " ".join(passage)))
        docs.append((number, " ".join(["before"] * random.randrange(9) + changed + ["after", "it"])))
        kept, size = shingles(" ".join(passage)), len(passage) - 4
        both = len(kept & shingles(" ".join(changed)))
        if both >= 0.75 * (2 * size - both):
            expected.add((number, number))
    frame, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(passages * 2, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in decontamination.find_passages(frame, benchmark).collect()}
    assert 200 < len(expected) < 450 and len(expected - set(found)) <= 1
    assert all(a == b and similarity >= 0.75 for (a, b), similarity in found.items())
    monkeypatch.setattr(decontamination, "ITEMS_PER_BLOCK", 400)
    assert found == {(r["doc_id"], r["item_id"]): r["similarity"] for r in decontamination.find_passages(frame, benchmark).collect()}


def test_shingles_of_several_passages_weigh_the_same_in_any_blocks(spark, monkeypatch):
    opening = " ".join(f"o{i}" for i in range(12))
    benchmark = spark.createDataFrame([(i, f"{opening} " + " ".join(f"p{i}x{j}" for j in range(20))) for i in range(6)] + [(7, ""), (8, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{opening} " + " ".join(f"p2x{j}" for j in range(18)) + " and more"), (2, opening), (3, None), (None, "")], "doc_id long, text string")

    def found():
        return sorted((r["doc_id"], r["item_id"], r["similarity"]) for r in decontamination.find_passages(docs, benchmark).collect())

    whole = found()
    assert [row[:2] for row in whole] == [(1, 2)]
    monkeypatch.setattr(decontamination, "ITEMS_PER_BLOCK", 2)
    assert found() == whole
    assert decontamination.find_passages(docs, benchmark.limit(0)).count() == decontamination.find_passages(docs.limit(0), benchmark).count() == 0


def test_main_text_leaves_out_everything_else(spark):
    field = html_extraction.fit(labelled_pages.pages())
    page = ("<body><nav><ul><li><a href='/'>Home</a></li></ul></nav><article><h1>A  title</h1><p>One &amp; two\n three.<p>Four<br>five.</article>"
            "<div class='comments'><p>Nice one!</p></div><script>var a='<p>no</p>'</script><footer>&copy; me</footer>")
    frame = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, "")], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in html_extraction.extract(frame, field).collect()} == {1: "A title\nOne & two three.\nFour five.", 2: "", 3: ""}


def test_languages_and_toxicity_on_held_out_rows(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    models = language_id.fit(documents.where("doc_id % 5 <> 0"))
    held = documents.where("doc_id % 5 = 0")
    right = language_id.identify(held, models).join(held, "doc_id").select(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.95
    odd = spark.createDataFrame([(1, None), (2, "123 !?")], "doc_id long, text string")
    assert {r["language"] for r in language_id.identify(odd, models).collect()} == {"und"}
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    model = toxicity.fit(toxicity.labelled_sample(documents, labels.where("doc_id % 4 <> 2")))
    means = {r["toxic"]: r["m"] for r in toxicity.score(held, model).join(labels, "doc_id").groupBy("toxic").agg(F.avg("toxicity").alias("m")).collect()}
    assert means[1] > means[0] + 0.3


def test_corpus_drops_what_counts_as_toxic(spark, small, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda labelled: None)
    monkeypatch.setattr(toxicity, "score", lambda docs, model, score_column: docs.withColumn(score_column, F.col("doc_id") / 10))
    docs = spark.range(10).select(F.col("id").alias("doc_id"), F.lit("a text").alias("text"))
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_toxic(spark, docs, small).collect()) == [0, 1, 2]


@pytest.mark.parametrize("run", [jaccard_join.similar_groups, lambda x: language_model.score(x, "true"),
                                 lambda x: personal_data.find(x, personal_data.WideJudge()), lambda x: language_id.identify(x, language_id.fit(x))])
def test_no_documents_give_no_rows(no_documents, run):
    assert run(no_documents).count() == 0
