"""Plan shape: Python only at ingest, no Cartesian products, pushed-down scans."""

from __future__ import annotations

from tracksmith.plans import jobs, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _outside_cache(plan: str, marks: tuple[str, ...]) -> list[str]:
    """Lines with one of ``marks`` that don't sit below a cached relation."""
    found, cached_depths = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-|"))
        cached_depths = [d for d in cached_depths if d < depth]
        if "InMemoryRelation" in line:
            cached_depths.append(depth)
        if any(mark in line for mark in marks) and not cached_depths:
            found.append(line)
    return found


def test_matching_decodes_each_input_once(spark, small):
    df = jobs.build_tracks(spark, small)
    # Parsed inputs are read from the cache: every header UDF and record
    # parser line sits below a cached relation, never in a join branch itself.
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "ArrowEvalPython" in plan and not _outside_cache(plan, ("ArrowEvalPython", "regexp_extract_all"))
    physical = _plan(df)
    assert "CartesianProduct" not in physical and "BroadcastNestedLoopJoin" not in physical


def test_top_tracks_limits_before_the_shuffle(spark, small):
    plan = _plan(jobs.top_tracks(spark, small))
    assert "WindowGroupLimit" in plan


def test_library_scan_reads_only_needed_columns(spark, small):
    plan = _plan(reports.rating_distribution(spark, small))
    assert "ReadSchema: struct<library_id:bigint,snapshot_at:timestamp_ntz,record_key:string,record_xml:string>" in plan
    assert "ReadSchema: struct<library_id:bigint,snapshot_at:timestamp_ntz>" in plan


def test_artist_rows_need_one_match(spark, tiny):
    """The match is kept, not planned again for the credits that the catalog lacks."""
    plan = jobs.expand_tracks_by_artist(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert "file_key" in plan and not _outside_cache(plan, ("file_key",))
