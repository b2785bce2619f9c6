"""Physical plan shape: broadcasts for dimensions, pruned scans, pushed
filters, top-k without a full sort, no Python outside the path search."""


from cabflow.plans import features, profiling, trip_rows


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_every_dimension(spark, sf001):
    plan = plan_of(features.enriched(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_routes_reads_two_columns_and_takes_ordered(spark, sf001):
    df = profiling.top_routes(spark, sf001)
    plan = plan_of(df)
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<PULocationID:int,DOLocationID:int>" in plan


def test_sign_rules_are_pushed_into_the_scan(spark, sf001):
    plan = plan_of(trip_rows.drop_negative_rows(spark, sf001))
    assert "PushedFilters: [Or(GreaterThanOrEqual(fare_amount,0.0),IsNull(fare_amount))" in plan


def test_profile_is_a_single_aggregate(spark, sf001):
    plan = plan_of(profiling.trip_profile_report(spark, sf001))
    assert plan.count("FileScan parquet") == 1


def test_sigma_bounds_reach_the_snapshot_scan(spark, sf001):
    snap = features.write_enriched(spark, sf001)
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = plan_of(features.clean(snap))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(duration_h," in plan and "LessThanOrEqual(duration_h," in plan
