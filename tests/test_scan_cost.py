"""Where full scans of the feed do their work."""

from feedspark.plans import decoding, loading, models, payables


def _plan(df, optimized=True) -> str:
    execution = df._jdf.queryExecution()
    return (execution.optimizedPlan() if optimized else execution.executedPlan()).toString()


def test_file_values_are_joined_before_decoding(spark, small):
    decoded, _, raw = _plan(payables.standardize_payables_feed(spark, small)).partition("MapInArrow")
    assert "Join" not in decoded and "Join LeftOuter" in raw


def test_the_root_struct_is_decoded_in_batches(spark, small):
    assert "MapInArrow" in _plan(decoding.scan_root_policy(spark, small))


def test_duplicate_flags_are_scored_from_stored_features(spark, small):
    scored = models.duplicate_flag_model(spark, small, split_day="20260305")
    assert scored.count() > 0 and "Exchange" not in _plan(scored, optimized=False)


def test_slices_of_a_partition_are_gathered_before_decoding(spark, small):
    decoded, _, raw = _plan(payables.standardize_payables_feed(spark, small)).partition("MapInArrow")
    assert "Repartition" not in decoded and raw.count("Repartition") == 1


def test_partition_values_are_found_without_decoding(spark, small, monkeypatch):
    plans, write = [], loading.write_partitioned

    def noted(rows, *args, values=None):
        plans.append(_plan(rows if values is None else values))
        return write(rows, *args, values=values)

    monkeypatch.setattr(loading, "write_partitioned", noted)
    rows = {r.partn_key_yr_hr: (r.outcome, r.rows) for r in loading.write_error_if_exists(spark, small).collect()}
    assert "MapInArrow" in plans[0] and "MapInArrow" not in plans[1]
    counts = payables.standardize_payables_feed(spark, small).groupBy("partn_key_yr_hr").count().collect()
    assert rows == {r[0]: ("exists" if r[0] < "2026030500" else "written", r[1]) for r in counts}


def test_an_overwriting_batch_is_read_from_the_table(spark, small, monkeypatch):
    plans, write = [], loading.write_partitioned

    def noted(rows, *args):
        plans.append(_plan(rows))
        return write(rows, *args)

    monkeypatch.setattr(loading, "write_partitioned", noted)
    loading.write_overwrite_partition(spark, small)
    assert ["MapInArrow" in p for p in plans] == [True, False]
