"""The corpus pipeline over a folder of tables."""

import corpus_pipeline


def test_each_stage_keeps_the_columns_and_only_documents_of_its_input(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, kept = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, sf0001).cache()
        left = {r.doc_id for r in after.select("doc_id").collect()}
        assert left and left <= kept
        if name != "packing":
            assert after.columns == columns
        docs, kept = after, left


def test_one_document_of_each_group_stays_once(spark):
    """Documents delivered twice, without an id, or with an id that names two texts; all made up for the test."""
    text = " ".join(f"word{i}" for i in range(100))
    rows = [(7, text), (3, text.replace("word99", "changed")), (None, text), (4, "a text of its own"), (4, "and another text"), (None, "no id here"), (None, None), (5, "")]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([r for r in rows if r[1] != text], key=str)


def test_columns_of_any_name_come_back_and_leaks_without_an_id_go(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(200)
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").where("length(text) > 100").orderBy("item_id").first().text
    leak = spark.createDataFrame([(None, item)], "doc_id long, text string")
    docs = docs.unionByName(leak, allowMissingColumns=True).selectExpr("*", "'mine' key", "'mine' score", "'mine' lang_pred", "'mine' doc", "'mine' rest").cache()
    for name, stage in corpus_pipeline.STAGES[:4]:
        after = stage(spark, docs, sf0001)
        assert after.columns == docs.columns
        assert after.where("key = 'mine' AND score = 'mine' AND lang_pred = 'mine' AND doc = 'mine' AND rest = 'mine'").count() == after.count() > 0
        if name == "decontamination":
            assert after.where("doc_id IS NULL").count() == 0


def test_texts_in_languages_without_labels_go_and_others_stay(spark, sf001):
    """One sentence each of Turkish, Finnish, Italian and Polish, made up for the test."""
    unknown = [
        "Bugün hava çok güzel olduğu için çocuklar parkta oynuyor ve anneleri onları izliyor.",
        "Tänään on kaunis päivä ja lapset leikkivät puistossa ystäviensä kanssa iltaan asti.",
        "Oggi è una bella giornata e i bambini giocano nel parco con i loro amici fino a sera.",
        "Dzisiaj jest piękny dzień i dzieci bawią się w parku ze swoimi przyjaciółmi do wieczora.",
    ]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    more = spark.createDataFrame([(-i, text, None) for i, text in enumerate(unknown, 1)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs.unionByName(more), sf001).select("doc_id").collect()}
    assert min(kept) >= 0
    assert len(kept) >= 0.995 * docs.count()
