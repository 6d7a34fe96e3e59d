"""Each stage of the corpus pipeline keeps and drops the right documents, on texts made up for the test."""

import corpus_pipeline as cp

COLUMNS = "doc_id long, text string, n_chars int, quality_chance string, quality_grade string, cut string, cut_ string"


def documents(spark, texts):
    """Documents that also carry columns named like those the stages work with."""
    return spark.createDataFrame([(i, t, len(t or ""), f"a{i}", f"b{i}", f"c{i}", f"d{i}") for i, t in texts.items()], COLUMNS)


def left(result):
    rows = {r.doc_id: r for r in result.collect()}
    assert result.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    assert all((r.quality_chance, r.quality_grade, r.cut, r.cut_) == (f"a{i}", f"b{i}", f"c{i}", f"d{i}") for i, r in rows.items())
    return rows


def test_poor_documents_go(spark, monkeypatch):
    good, poor = "a careful account of the harbour and its history", "click here buy now cheap pills"
    texts = {i: f"{good if i % 2 else poor} number {i}" for i in range(200)}
    grades = spark.createDataFrame([(i, i % 2) for i in range(150)], "doc_id long, grade int")
    monkeypatch.setattr(cp, "grades", lambda spark, folder: grades)
    assert set(left(cp.good_documents(spark, documents(spark, texts), ""))) == {i for i in texts if i % 2}


def test_one_of_near_copies_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    docs = documents(spark, {3: text, 5: text, 7: text.upper(), 8: "something else altogether that nobody copied", 9: None})
    assert set(left(cp.one_of_each_group(spark, docs, ""))) == {3, 8, 9}


def test_repeated_passages_are_cut_once(spark):
    shared = "This passage stands in several documents and is quite a bit longer than fifty bytes."
    rows = left(cp.new_passages(spark, documents(spark, {1: f"First. {shared}", 2: f"{shared}Second é", 3: shared, 4: None, 5: ""}), ""))
    assert {i: (r.text, r.n_chars) for i, r in rows.items()} == {1: (f"First. {shared}", 7 + len(shared)), 2: ("Second é", 8), 4: (None, 0), 5: ("", 0)}


def test_benchmark_items_go(spark, scratch):
    item = "how many apples does the farmer keep when half of them are sold at the market"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, {1: f"so {item} today", 2: "the farmer went to the market", 3: None})
    assert set(left(cp.clean_of_benchmarks(spark, docs, str(scratch)))) == {2, 3}


def test_tokens_of_what_is_left(spark):
    import sentencepiece

    texts = {1: "Hello world, again", 2: "", 3: None}
    rows = {r.doc_id: r for r in cp.tokens(spark, documents(spark, texts), "").collect()}
    model = sentencepiece.SentencePieceProcessor(model_file=cp.vocabulary("piece_bpe_32k.model"))
    assert {i: list(r.token_ids or []) for i, r in rows.items()} == {i: model.encode(t or "") for i, t in texts.items()}
