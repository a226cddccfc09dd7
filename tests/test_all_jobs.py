"""What must hold for every job, and the shape of the plans that matter most at scale."""

import io
import re
from contextlib import redirect_stdout
from functools import partial

import pytest

from payglass import cli
from payglass.cluster import run_concurrently
from payglass.plans import discovery, history, lookups, meetings
from payglass.sources.tables import SCHEMAS
from tests import samples
from tests.support import write_input_tables, collect_sorted_values


def plan_of(df):
    with redirect_stdout(io.StringIO()) as text:
        df.explain("formatted")
    return text.getvalue()


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """The plans of everything that a job writes or checkpoints on the way to its result."""
    plans, frame = [], type(spark.range(0))
    write = frame.write.fget
    checkpoint = frame.checkpoint

    def noted(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return df

    monkeypatch.setattr(frame, "write", property(lambda df: write(noted(df))))
    monkeypatch.setattr(frame, "checkpoint", lambda df: checkpoint(noted(df)))
    return plans


def find_nested_loop_plans(plans):
    return [
        plan for plan in plans if "CartesianProduct" in plan or "NestedLoop" in plan
    ]


def test_every_job_takes_empty_tables_and_plans_no_nested_loop(
    spark, tmp_path, stored_plans
):
    inputs = write_input_tables(tmp_path, **dict.fromkeys(SCHEMAS, ()))

    def run(job):
        result = job(spark, inputs)
        assert result.collect() == [], job.__name__
        return result

    results = run_concurrently(
        spark, [partial(run, job) for job in cli.discover_jobs().values()]
    )
    assert len(stored_plans) > len(results) and not find_nested_loop_plans(
        [*stored_plans, *map(plan_of, results)]
    )


def test_no_step_of_the_joining_jobs_is_a_nested_loop_on_filled_tables(
    spark, input_dir, stored_plans, any_scale
):
    jobs = [
        lookups.lookup_pay_as_of,
        lookups.suggest_unmatched_addresses,
        meetings.ingest_meetings,
        meetings.meeting_circles,
    ]
    results = run_concurrently(spark, [partial(job, spark, input_dir) for job in jobs])
    assert len(stored_plans) > len(results) and not find_nested_loop_plans(
        [*stored_plans, *map(plan_of, results)]
    )


@pytest.mark.parametrize(
    "job",
    [
        lookups.lookup_pay,
        meetings.parse_invites,
        discovery.listing_latest_releases,
        history.pay_spikes,
    ],
)
def test_matching_and_text_parsing_stay_in_the_jvm(spark, input_dir, job, stored_plans):
    plan = plan_of(job(spark, input_dir)) + "".join(stored_plans)
    assert not re.search("Python|InPandas|InArrow", plan)


def test_the_command_line_passes_options_and_saves_the_result(spark, tmp_path):
    inputs = write_input_tables(
        tmp_path / "in", **samples.stored_payroll({"ANA LIMA": 10.0})
    )
    addresses = write_input_tables(
        tmp_path / "asked",
        lookup_requests=[samples.lookup_request(1, "ana.lima@es.gov.test")],
    )
    runs = {
        "monthly_pay": [
            "lookup_pay",
            "--addresses",
            f"{addresses}/lookup_requests.parquet",
        ],
        "age_days": ["snapshot_freshness", "--as-of", "2024-01-11"],
    }
    for column, arguments in runs.items():
        cli.main([*arguments, "--input-dir", inputs, "--save", str(tmp_path / column)])
        assert collect_sorted_values(
            spark.read.parquet(str(tmp_path / column)), column
        ) == [10]
