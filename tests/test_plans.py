"""Physical plans: one pass of parsing, filters at the scan, no Python, pruned columns."""

from pyspark.sql import functions as F

from tables import data_dir
from docstream.plans import feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_payload_parsed_twice_at_most(spark):
    docs = feed.converted(spark, data_dir("sf0.001"))
    q = docs.where(F.col("reason").isNull() & (F.col("topic") == "family-intake")).select(
        "offset", F.to_json("doc").alias("j"))
    plan = _plan(q)
    assert plan.count("from_xml(") == 1
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,family-intake)]" in plan


def test_values_are_typed_only_where_needed(spark):
    for job in (feed.sequential_names, feed.ingest_counts, feed.root_element_counts, feed.records_per_hour):
        assert "variant" not in _plan(job(spark, data_dir("sf0.001"))).lower()


def test_conversion_stays_in_the_jvm(spark):
    for df in (feed.xml_to_document(spark, data_dir("sf0.001")), feed.assign_ids(spark, data_dir("sf0.001")),
               feed.word_count(spark, data_dir("sf0.001"))):
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_key_only_jobs_read_only_keys(spark):
    plan = _plan(feed.redelivered_records(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in plan
    plan = _plan(feed.offset_gaps(spark, data_dir("sf0.001")))
    assert "value:binary" not in plan


def test_payloads_not_shuffled_for_small_outputs(spark):
    plan = _plan(feed.sequential_names(spark, data_dir("sf0.001")))
    for exchange in [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]:
        assert "value" not in exchange


def test_latest_records_are_chosen_without_payloads(spark):
    plan = feed.latest_value_per_key(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    choice = plan[plan.index("max(offset"):]  # the branch that picks the latest offsets
    assert "Join LeftSemi" in plan and "value#" not in choice.split("Relation")[0]


def test_range_scan_reads_a_clustered_copy(spark, tmp_path):
    from docstream.operators.collection import range_scan, write_clustered

    # Made-up rows where one last name is very common.
    rows = [(f"id{i}", "Hot" if i % 3 == 0 else f"N{i:04d}") for i in range(600)]
    docs = spark.createDataFrame(rows, "id string, lastName string")
    write_clustered(docs, str(tmp_path / "c"), "lastName", files=6)
    hot_files = spark.read.parquet(str(tmp_path / "c")).where("lastName = 'Hot'").selectExpr(
        "input_file_name() AS f").distinct().count()
    assert hot_files > 1
    df = range_scan(spark, str(tmp_path / "c"), "lastName", "B", "H")
    assert "GreaterThanOrEqual(lastName,B)" in _plan(df) and "LessThan(lastName,H)" in _plan(df)
    assert sorted(r.id for r in df.collect()) == []
    assert range_scan(spark, str(tmp_path / "c"), "lastName", "H", "I").count() == 200
