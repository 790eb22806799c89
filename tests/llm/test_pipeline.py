"""The corpus pipeline, stage by stage."""

import corpus_pipeline
from contrail.llm.jaccard import join_similar
from contrail.llm.tables import staged


def test_stages(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, mid_dir), f"test-{name}")
        kept[name] = docs
        assert name == "tokens" or docs.columns == columns
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").dropDuplicates(["doc_id"])
    good = labels.where("quality = 1")
    assert kept["quality"].join(good, "doc_id").count() >= 0.98 * good.count()
    groups = join_similar(kept["quality"].select("doc_id", "text")).select("component_id").distinct().count()
    assert kept["similar_texts"].count() == groups
    assert join_similar(kept["similar_texts"]).where("doc_id != component_id").count() == 0
    assert kept["benchmark"].count() < groups
    assert kept["tokens"].count() == kept["mixture"].count()


def test_token_files_keep_the_training_order(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    mixed = corpus_pipeline.mix_sources(spark, docs, mid_dir)
    tokens = corpus_pipeline.write_token_files(spark, staged(mixed, "test-mixed"), mid_dir)
    want = [r["doc_id"] for r in mixed.select("doc_id").collect()]
    assert want != sorted(want)
    assert [r["doc_id"] for r in tokens.orderBy("start").collect()] == want


def test_odd_rows_and_clashing_columns(spark, mid_dir):
    """Nulls, repeated rows, a very long text and columns named like those that stages compute."""
    clashing = ["score", "items", "hits", "n_words", "n_hit", "contaminated", "size", "source_size", "target", "taken", "position", "row", "component_id"]
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").where("doc_id % 5 = 0")  # fewer rows, for a short test
    long_text = docs.selectExpr("-1L doc_id", "repeat(concat(text, ' '), 200) text", "lang", "source", "n_chars").limit(1)
    none = docs.selectExpr("-2L doc_id", "cast(null as string) text", "cast(null as string) lang", "cast(null as string) source", "n_chars").limit(2)
    docs = docs.unionByName(docs.limit(3)).unionByName(long_text).unionByName(none)
    docs = staged(docs.selectExpr("*", *(f"concat('{c} of ', doc_id) {c}" for c in clashing)), "test-clashing")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = staged(stage(spark, docs, mid_dir), f"test-{name}")
        assert docs.columns == columns and docs.count() > 0
        assert docs.join(before.distinct(), "doc_id", "left_anti").count() == 0
        assert docs.where(" or ".join(f"not {c} <=> concat('{c} of ', doc_id)" for c in clashing)).count() == 0


def test_empty_table(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, mid_dir), f"test-{name}")
        assert docs.count() == 0
