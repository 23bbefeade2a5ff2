import pytest
from pyspark.sql import functions as F

from civicledger.plans import target_log, targets
from civicledger.sources.tables import read_table
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_log_equals_a_comparison_of_all_snapshots(spark, request, which, scratch):
    data_dir = request.getfixturevalue(which)
    changes = target_log.recorded_target_changes_job(spark, data_dir, scratch)
    assert_same(changes, data_dir, targets.CONSECUTIVE_TARGET_CHANGES_SQL)
    assert_same(target_log.recorded_target_history_job(spark, data_dir, scratch), data_dir, targets.TARGET_HISTORY_SQL)


def test_a_new_snapshot_is_compared_with_the_last_one_only(spark, sf_small, scratch, monkeypatch):
    rows = read_table(spark, sf_small, "target_snapshots")
    *earlier, last = sorted(r[0] for r in rows.select("snapshot").distinct().collect())
    assert target_log.record_new_snapshots(rows.filter(F.col("snapshot") != last), scratch) == earlier
    folders, read = target_log.log_folders(spark, scratch), []
    stored = target_log.stored
    monkeypatch.setattr(target_log, "stored", lambda s, path, folder: read.append(folder) or stored(s, path, folder))
    assert target_log.record_new_snapshots(rows, scratch) == [last]
    assert folders["snapshots"][earlier[-1]] in read
    assert not {folders["snapshots"][label] for label in earlier[:-1]} & set(read)
    assert target_log.record_new_snapshots(rows, scratch) == []


def test_late_and_corrected_snapshots(spark, sf_small, scratch):
    rows = read_table(spark, sf_small, "target_snapshots")
    first, second, *others = sorted(r[0] for r in rows.select("snapshot").distinct().collect())
    wrong = rows.withColumn("target_cy", F.lit("1"))
    for label in (*others, first):
        target_log.record_snapshot(wrong if label == others[0] else rows, scratch, label)
    target_log.record_snapshot(rows, scratch, second)
    target_log.record_snapshot(rows, scratch, others[0])
    assert_same(target_log.recorded_changes(spark, scratch), sf_small, targets.CONSECUTIVE_TARGET_CHANGES_SQL)
    assert_same(target_log.recorded_history(spark, scratch), sf_small, targets.TARGET_HISTORY_SQL)


def test_a_stopped_run_leaves_the_log_as_it_was(spark, sf_small, scratch, monkeypatch):
    rows = read_table(spark, sf_small, "target_snapshots")
    labels = sorted(r[0] for r in rows.select("snapshot").distinct().collect())
    assert target_log.recorded_changes(spark, scratch).isEmpty() and target_log.recorded_history(spark, scratch).isEmpty()
    target_log.record_snapshot(rows, scratch, labels[0])
    before = target_log.log_folders(spark, scratch)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(target_log, "compare_snapshots", stop)
        with pytest.raises(RuntimeError):
            target_log.record_snapshot(rows, scratch, labels[1])
    assert target_log.log_folders(spark, scratch) == before
    assert target_log.record_new_snapshots(rows, scratch) == labels[1:]
    assert_same(target_log.recorded_history(spark, scratch), sf_small, targets.TARGET_HISTORY_SQL)
