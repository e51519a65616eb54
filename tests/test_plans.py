"""The physical plans are the ones wanted at scale."""

import contextlib
import io

import pytest
from firmlake.plans import jobs
from firmlake.session import stored
from tests.conftest import data_root


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_lookups_are_broadcast_and_branch_scan_is_pruned(spark):
    plan = _plan(jobs.company_branches(spark, f"{data_root()}/sf0.01"))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line and "branch_no" in line][0]
    assert "email" not in scan and "secondary_activities" not in scan


def test_tax_id_reaches_the_scan(spark):
    plan = _plan(jobs.search_by_tax_id(spark, f"{data_root()}/sf0.01"))
    assert "PushedFilters: [IsNotNull(company_id), EqualTo(company_id,99912300)]" in plan
    assert "TakeOrderedAndProject" in plan


def test_capped_batch_search_limits_before_shuffle(spark):
    plan = _plan(jobs.search_batch(spark, f"{data_root()}/sf0.01"))
    assert plan.count("WindowGroupLimit") >= 2
    assert "CartesianProduct" not in plan


@pytest.mark.parametrize(
    "job",
    [
        "company_branches", "dossiers", "dossier_batch", "search_batch", "resolve_requests",
        "companies_sharing_partners", "approx_distinct_partners_by_state", "validate_extracts",
        "activity_code_from_trade_name", "branch_counts_by_municipality",
    ],
)
def test_no_python_evaluation(spark, job):
    plan = _plan(getattr(jobs, job)(spark, f"{data_root()}/sf0.01"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_archive_check_is_the_one_python_step(spark):
    plan = _plan(jobs.audit_archives(spark, f"{data_root()}/sf0.01"))
    assert "ArrowEvalPython" in plan


def test_stored_rows_are_known_to_be_few(spark):
    many = spark.range(10**8)
    few = stored(many.filter("id % 50000000 = 0"), "few")
    plan = _plan(many.join(few, "id"))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert sorted(r.id for r in few.collect()) == [0, 50000000]
