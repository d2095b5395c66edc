"""Plan shape: no cartesian products, no row-at-a-time Python, pruned scans."""

import importlib
import inspect

import pytest

MODULES = ["answers", "gold", "files", "completions", "pii", "ocr", "reports", "analysis"]
# Jobs whose work includes Python tasks by design (image bytes and pixels).
PYTHON_JOBS = {"decode_image_documents", "quarantine_invalid_files", "blur_sender_regions"}
# Jobs that write tables and return what they wrote.
WRITING_JOBS = {"clean_fenced_answers", "route_outcome", "split_array_valued",
                "build_sender_analysis", "build_document_analysis", "publish_gold_tables",
                "upsert_document_analysis", "quarantine_invalid_files", "land_bronze",
                "register_documents", "store_completions_as_answers", "blur_sender_regions"}


def jobs():
    for module in MODULES:
        mod = importlib.import_module(f"missive.plans.{module}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "tables_dir"]:
                if name not in WRITING_JOBS:
                    yield name, fn


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", sorted(jobs()), ids=lambda v: v if isinstance(v, str) else "")
def test_plan_has_no_cartesian_product_or_row_python(spark, data_root, name, job):
    plan = plan_of(job(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name not in PYTHON_JOBS:
        assert "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_listing_does_not_read_content(spark, data_root):
    from missive.plans.files import daily_intake, list_documents
    for job in (list_documents, daily_intake):
        plan = plan_of(job(spark, f"{data_root}/sf0.001"))
        read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
        assert "content" not in read_schema


def test_task_filter_reaches_the_scan(spark, data_root):
    from missive.plans.gold import resolve_verdict
    plan = plan_of(resolve_verdict(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(task), EqualTo(task,classification)]" in plan


def test_reports_do_not_read_masked_letters(spark, data_root):
    from missive.plans.reports import complaint_report_by_category
    assert "mask" not in plan_of(complaint_report_by_category(spark, f"{data_root}/sf0.001"))
