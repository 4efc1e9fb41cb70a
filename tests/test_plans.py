"""Physical plans: no Python in the row path, no cartesian products, and
reports read only the nested fields they use."""

import contextlib
import inspect
import io

import pytest

from reviewlake.jobs import activity, cleaning, crawl, graphs, quality


def report_jobs():
    """Every job ``(spark, root) -> DataFrame`` of the report, scan,
    cleaning, quality and graph modules."""
    jobs = []
    for module in (activity, cleaning, crawl, graphs, quality):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "root"]):
                jobs.append(fn)
    return jobs


JOBS = report_jobs()

# Physical operators that would mean rows leave the JVM for Python, or that
# every row meets every other row.
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "Pandas",
             "InArrow", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_every_report_module_is_covered():
    names = {j.__name__ for j in JOBS}
    assert {"contributor_activity", "team_activity", "collaboration_components",
            "duplicate_landed_rows", "running_comment_tally", "clean_pull_diff"} <= names
    assert len(JOBS) >= 60


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cartesian(spark, roots, job):
    plan = plan_text(job(spark, roots["sf0.001"]))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_activity_reads_only_user_id_and_login(spark, roots):
    df = activity.contributor_activity(spark, roots["sf0.001"])
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    schemas = [line for line in out.getvalue().splitlines() if line.startswith("ReadSchema")]
    user_scans = [s for s in schemas if "user:" in s]
    assert len(user_scans) == 3
    for s in user_scans:
        assert "user:struct<id:bigint,login:string>>" in s


def test_top_k_is_limited_before_the_shuffle(spark, roots):
    df = activity.top_contributors_per_org(spark, roots["sf0.001"])
    df.collect()
    assert "WindowGroupLimit" in plan_text(df)
